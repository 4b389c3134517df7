"""Exponentially weighted variance of log returns, v = decay * v_prev + (1 - decay) * r^2.

The recursion is linear in v, so each time segment of a series is an affine
map v_out = decay^k * v_in + e (k = returns in the segment, e = the segment's
recursion started from 0).  Three steps keep every task bounded:

1. per (series, segment), pandas computes (k, e, first r^2) in one vectorized pass;
2. per series, a scan over the one-row-per-segment summaries gives each
   segment's incoming state;
3. per (series, segment), pandas applies the recursion from that state.

Spark partitions and shuffles the work; pandas only runs inside a group.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The grouped pandas functions below travel to Python workers by value, so
# executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

KEY = ["symbol", "timeframe"]


def _recurse(x: np.ndarray, decay: float, v_in: float) -> np.ndarray:
    """v_j over the non-null squared returns x, starting from state v_in (NaN = no state yet)."""
    if len(x) == 0:
        return x
    if np.isnan(v_in):
        v_in = x[0]  # the first return seeds the variance: v = r^2
    k = np.arange(1, len(x) + 1)
    # v_j = decay^j * v_in + (1-decay) * sum_{i<=j} decay^(j-i) x_i, via pandas' adjust=False ewm
    from_zero = pd.Series(np.concatenate([[0.0], x])).ewm(alpha=1 - decay, adjust=False).mean().to_numpy()[1:]
    return np.power(decay, k) * v_in + from_zero


def _summaries(decay: float):
    def summarize(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("time")
        x = (pdf["r"].to_numpy(dtype=float) ** 2)
        x = x[~np.isnan(x)]
        e = _recurse(x, decay, 0.0)[-1] if len(x) else 0.0
        return pd.DataFrame(
            {
                "symbol": [pdf["symbol"].iloc[0]],
                "timeframe": [pdf["timeframe"].iloc[0]],
                "_seg": [int(pdf["_seg"].iloc[0])],
                "k": [len(x)],
                "e": [float(e)],
                "first_x": [float(x[0]) if len(x) else np.nan],
            }
        )

    return summarize


def _chain(decay: float):
    def chain(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_seg")
        v = np.nan
        incoming = []
        for k, e, first_x in zip(pdf["k"], pdf["e"], pdf["first_x"]):
            incoming.append(v)
            if k:
                start = first_x if np.isnan(v) else v
                v = decay**k * start + e
        return pd.DataFrame(
            {"symbol": pdf["symbol"], "timeframe": pdf["timeframe"], "_seg": pdf["_seg"], "v_in": incoming}
        )

    return chain


def _apply(decay: float):
    def apply(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("time")
        r = pdf["r"].to_numpy(dtype=float)
        v_in = float(pdf["v_in"].iloc[0]) if pdf["v_in"].notna().iloc[0] else np.nan
        mask = ~np.isnan(r)
        v_at = _recurse(r[mask] ** 2, decay, v_in)
        v = np.full(len(r), np.nan)
        v[mask] = v_at
        out = pd.Series(v).ffill().to_numpy()
        if not np.isnan(v_in):
            out = np.where(np.isnan(out), v_in, out)
        return pd.DataFrame(
            {
                "symbol": pdf["symbol"].to_numpy(),
                "timeframe": pdf["timeframe"].to_numpy(),
                "time": pdf["time"].to_numpy(),
                "log_return": np.where(mask, r, np.nan),
                "ewma_vol": np.sqrt(out),
            }
        )

    return apply


def ewma_volatility_of(returns: DataFrame, decay: float = 0.94) -> DataFrame:
    """Add ewma_vol to rows (symbol, timeframe, time, r, _seg), one row per bar."""
    summaries = returns.groupBy(*KEY, "_seg").applyInPandas(
        _summaries(decay), "symbol string, timeframe string, _seg long, k long, e double, first_x double"
    )
    incoming = summaries.groupBy(*KEY).applyInPandas(
        _chain(decay), "symbol string, timeframe string, _seg long, v_in double"
    )
    staged = returns.join(incoming, [*KEY, "_seg"], "left")
    out = staged.groupBy(*KEY, "_seg").applyInPandas(
        _apply(decay), "symbol string, timeframe string, time long, log_return double, ewma_vol double"
    )
    return out.select(
        *KEY,
        "time",
        F.nanvl("log_return", F.lit(None).cast("double")).alias("log_return"),
        F.nanvl("ewma_vol", F.lit(None).cast("double")).alias("ewma_vol"),
    )

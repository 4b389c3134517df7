"""Queries without an exact SQL form, checked against brute force or their error bounds."""

import math

import pytest
from pyspark.sql import functions as F

from barwise.plans import candles, models, preprocess, sketches
from barwise.operators import sequence
from tests import fixtures as fx
from tests.compare import duckdb_rows


def _ewma_brute(closes, decay=0.94):
    out, v, prev = [], None, None
    for c in closes:
        r = math.log(c / prev) if (c is not None and prev is not None and c > 0 and prev > 0) else None
        if r is not None:
            v = r * r if v is None else decay * v + (1 - decay) * r * r
        out.append((r, None if v is None else math.sqrt(v)))
        prev = c
    return out


def test_ewma_matches_the_recursion(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = models.ewma_volatility(spark, root).collect()
    bars = preprocess.processed_candles(spark, root).where("time IS NOT NULL").select("symbol", "timeframe", "time", "close").collect()
    series = {}
    for b in sorted(bars, key=lambda b: (b["symbol"], b["timeframe"], b["time"])):
        series.setdefault((b["symbol"], b["timeframe"]), []).append(b)
    want = {}
    for key, rows in series.items():
        for b, (r, vol) in zip(rows, _ewma_brute([x["close"] for x in rows])):
            want[(*key, b["time"])] = (r, vol)
    assert len(got) == len(want)
    for g in got:
        r, vol = want[(g["symbol"], g["timeframe"], g["time"])]
        assert (g["log_return"] is None) == (r is None)
        assert (g["ewma_vol"] is None) == (vol is None)
        if vol is not None:
            assert g["ewma_vol"] == pytest.approx(vol, rel=1e-9)


def test_ewma_crosses_segment_boundaries(spark, monkeypatch):
    # Tiny segments force every few bars into a new segment; the result must not change.
    values = [(1704186000 + 300 * i, 1, 1, 1, 100 + (i % 7) - (i % 3), 1, 1, 1) for i in range(60)]
    root = fx.write_root(spark, [fx.instrument()], [fx.file_row(1)], fx.lines_of(values))
    base = {r["time"]: r["ewma_vol"] for r in models.ewma_volatility(spark, root).collect()}
    from barwise.operators import gaps

    monkeypatch.setattr(gaps, "bar_segment", lambda time, minutes, segment_bars=4: sequence.time_segment(time, minutes * 240))
    monkeypatch.setattr(models, "bar_segment", gaps.bar_segment)
    small = {r["time"]: r["ewma_vol"] for r in models.ewma_volatility(spark, root).collect()}
    assert base.keys() == small.keys()
    for t in base:
        assert (base[t] is None and small[t] is None) or base[t] == pytest.approx(small[t], rel=1e-12)


def _rank_ok(values, v, q, n):
    below = sum(1 for x in values if x < v)
    at_most = sum(1 for x in values if x <= v)
    return below <= q * n + 0.01 * n and at_most >= q * n - 0.01 * n


def test_spread_quantiles_within_rank_error(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    _, lines = duckdb_rows(root, "SELECT symbol, timeframe, spread FROM candle_rows WHERE spread IS NOT NULL")
    by_series = {}
    for s, tf, v in lines:
        by_series.setdefault((s, tf), []).append(v)
    for r in sketches.approx_spread_quantiles(spark, root).collect():
        values = by_series[(r["symbol"], r["timeframe"])]
        assert r["n"] == len(values)
        for q, name in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            assert r[name] in values and _rank_ok(values, r[name], q, len(values))


def test_gap_quantiles_within_rank_error(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    gaps = preprocess.processed_candles(spark, root).where("has_time_gap").select("timeframe", "minutes_since_prev").collect()
    by_tf = {}
    for g in gaps:
        by_tf.setdefault(g["timeframe"], []).append(g["minutes_since_prev"])
    for r in sketches.approx_gap_quantiles(spark, root).collect():
        values = by_tf[r["timeframe"]]
        assert r["n"] == len(values)
        for q, name in ((0.5, "p50_minutes"), (0.9, "p90_minutes"), (0.99, "p99_minutes")):
            assert r[name] in values and _rank_ok(values, r[name], q, len(values))


def test_distinct_times_estimate(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    _, exact = duckdb_rows(root, "SELECT symbol, timeframe, count(*), count(DISTINCT time) FROM candle_rows GROUP BY ALL")
    truth = {(s, t): (n, d) for s, t, n, d in exact}
    got = sketches.approx_distinct_times(spark, root).collect()
    assert len(got) == len(truth)
    close = 0
    for r in got:
        n, d = truth[(r["symbol"], r["timeframe"])]
        assert r["rows"] == n and r["approx_distinct_times"] <= n
        close += abs(r["approx_distinct_times"] - d) <= 0.05 * d
    assert close >= 0.95 * len(got)


def test_fingerprint_laws(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    base = {(r["symbol"], r["timeframe"]): r["digest"] for r in candles.series_fingerprint(spark, root).collect()}
    rows = spark.read.parquet(f"{root}/candle_rows.parquet")
    shuffled = fx.write_root(
        spark,
        files=spark.read.parquet(f"{root}/candle_files.parquet").collect(),
        rows=rows.repartition(7).orderBy(F.rand(3)).collect(),
    )
    again = {(r["symbol"], r["timeframe"]): r["digest"] for r in candles.series_fingerprint(spark, shuffled).collect()}
    assert again == base
    one = rows.orderBy("seq").first()
    changed_rows = rows.withColumn("close", F.when(F.col("seq") == one["seq"], F.col("close") + 1).otherwise(F.col("close")))
    changed = fx.write_root(spark, files=spark.read.parquet(f"{root}/candle_files.parquet").collect(), rows=changed_rows.collect())
    after = {(r["symbol"], r["timeframe"]): r["digest"] for r in candles.series_fingerprint(spark, changed).collect()}
    key = (one["symbol"], one["timeframe"])
    assert after[key] != base[key]
    assert all(after[k] == base[k] for k in base if k != key)


def test_anomaly_scores_cover_every_bar(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    scores = models.bar_anomaly_scores(spark, root)
    bars = preprocess.processed_candles(spark, root).where("time IS NOT NULL")
    assert scores.count() == bars.count()
    assert scores.where("anomaly_score < 0").count() == 0
    assert scores.where("is_anomaly").count() < scores.count() * 0.5


def test_regimes_cover_every_session(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    regimes = models.session_regime_clusters(spark, root, k=3)
    sessions = preprocess.processed_candles(spark, root).where("timeframe = 'M5' AND time IS NOT NULL")
    n_sessions = sessions.select("symbol", F.to_date("datetime_market")).distinct().count()
    assert regimes.count() == n_sessions
    assert {r["regime"] for r in regimes.select("regime").distinct().collect()} <= {0, 1, 2}

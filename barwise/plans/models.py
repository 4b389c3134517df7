"""Statistical models over the processed layer: EWMA volatility, robust
per-series anomaly scores and k-means session regimes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise import context
from barwise.functions.clocks import epoch_seconds_of_day, hhmmss_to_seconds, timeframe_minutes
from barwise.operators.ewma import ewma_volatility_of
from barwise.operators.gaps import bar_segment, with_previous_bar
from barwise.plans.preprocess import processed_candles

KEY = ["symbol", "timeframe"]


def ewma_volatility(spark: SparkSession, root: str, decay: float = 0.94) -> DataFrame:
    """EWMA volatility of close-to-close log returns per processed bar (RiskMetrics decay 0.94)."""
    bars = processed_candles(spark, root).where(F.col("time").isNotNull()).select(*KEY, "time", "close")
    scanned = with_previous_bar(bars, ["close"], strict=False)
    ok = (F.col("close") > 0) & (F.col("prev_close") > 0)
    returns = scanned.select(
        *KEY,
        "time",
        F.when(ok, F.log(F.col("close") / F.col("prev_close"))).alias("r"),
        bar_segment(F.col("time"), F.coalesce(timeframe_minutes(F.col("timeframe")), F.lit(1))).alias("_seg"),
    )
    # Read twice (segment summaries, then the recursion): computed once.
    return ewma_volatility_of(context.reuse(returns), decay)


ROBUST_SIGMA = 1.4826  # MAD to standard deviation under a normal model
MEAN_SIGMA = 1.2533  # mean absolute deviation to standard deviation, likewise
ANOMALY_Z = 3.5


def bar_anomaly_scores(spark: SparkSession, root: str) -> DataFrame:
    """Robust z-scores of range, volume, spread and gap per processed bar, fitted per series.

    The model is, for each series and feature, its median and median absolute
    deviation (from a quantile sketch); a bar's score is the largest absolute
    robust z-score across the four features.  Most bars of many series have the
    same spread and no gap, so their median deviation is 0; the mean deviation
    then gives the scale.  A feature that never varies scores 0.
    """
    p = processed_candles(spark, root).where(F.col("time").isNotNull())
    features = {
        "range": F.col("high") - F.col("low"),
        "volume": F.log1p(F.greatest(F.col("tick_volume").cast("double"), F.lit(0.0))),
        "spread": F.col("spread").cast("double"),
        "gap": F.col("gap_abs"),
    }
    # Read three times (medians, deviations, scoring): computed once.
    staged = context.reuse(p.select(*KEY, "time", *[v.alias(k) for k, v in features.items()]))
    medians = staged.groupBy(*KEY).agg(*[F.percentile_approx(k, 0.5, 10_000).alias(f"{k}_median") for k in features])
    dev = staged.join(medians, KEY).select(
        *KEY, *[F.abs(F.col(k) - F.col(f"{k}_median")).alias(f"{k}_dev") for k in features]
    )

    def scale(deviation: str) -> Column:
        median = F.percentile_approx(deviation, 0.5, 10_000) * ROBUST_SIGMA
        return F.when(median > 0, median).otherwise(F.avg(deviation) * MEAN_SIGMA)

    scales = dev.groupBy(*KEY).agg(*[scale(f"{k}_dev").alias(f"{k}_scale") for k in features])
    scored = staged.join(medians.join(scales, KEY), KEY)

    def z(feature: str) -> Column:
        off = F.col(feature) - F.col(f"{feature}_median")
        return F.when(off == 0, F.lit(0.0)).otherwise(F.try_divide(off, F.col(f"{feature}_scale")))

    out = scored.select(*KEY, "time", *[z(k).alias(f"{k}_z") for k in features])
    score = F.greatest(*[F.abs(F.col(f"{k}_z")) for k in features])
    return out.withColumn("anomaly_score", score).withColumn(
        "is_anomaly", F.coalesce(F.col("anomaly_score") > ANOMALY_Z, F.lit(False))
    )


def session_features(processed: DataFrame, timeframe: str = "M5") -> DataFrame:
    """Per (symbol, session): opening-hour range, opening gap, mean spread and log volume."""
    open_start, open_end = hhmmss_to_seconds("09:00:00"), hhmmss_to_seconds("10:00:00")
    bars = processed.where((F.col("timeframe") == timeframe) & F.col("time").isNotNull())
    sod = epoch_seconds_of_day(F.col("time"))
    in_open = (sod >= open_start) & (sod < open_end)
    agg = bars.groupBy("symbol", F.to_date("datetime_market").alias("session_date")).agg(
        F.max(F.when(in_open, F.col("high"))).alias("_oh"),
        F.min(F.when(in_open, F.col("low"))).alias("_ol"),
        F.min_by("open", "time").alias("_open"),
        F.max(F.when(F.col("is_session_start"), F.abs(F.col("gap_pct")))).alias("_gap"),
        F.avg("spread").alias("spread_mean"),
        F.log1p(F.sum(F.greatest(F.col("real_volume"), F.lit(0)))).alias("log_volume"),
    )
    return agg.select(
        "symbol",
        "session_date",
        F.coalesce(F.try_divide(F.col("_oh") - F.col("_ol"), F.col("_open")), F.lit(0.0)).alias("opening_range"),
        F.coalesce(F.col("_gap"), F.lit(0.0)).alias("opening_gap"),
        F.coalesce(F.col("spread_mean"), F.lit(0.0)).alias("spread_mean"),
        F.coalesce(F.col("log_volume"), F.lit(0.0)).alias("log_volume"),
    )


def session_regime_clusters(spark: SparkSession, root: str, k: int = 4, seed: int = 7) -> DataFrame:
    """Sessions grouped into ``k`` regimes by k-means on session features, scaled within each symbol.

    A quiet session of a busy product so counts as quiet, and regimes do not
    merely separate products.  A feature that is constant for a symbol counts 0.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    names = ["opening_range", "opening_gap", "spread_mean", "log_volume"]
    # k-means passes over its input once per iteration: computed once.
    features = context.reuse(session_features(processed_candles(spark, root)))
    usual = [f(n).alias(f"{n}_{f.__name__}") for n in names for f in (F.avg, F.stddev)]
    scaled = [
        F.coalesce(F.try_divide(F.col(n) - F.col(f"{n}_avg"), F.col(f"{n}_stddev")), F.lit(0.0)).alias(f"_{n}") for n in names
    ]
    usual_of = features.groupBy("symbol").agg(*usual)
    sessions = context.reuse(features.join(usual_of, "symbol").select("symbol", "session_date", *names, *scaled))
    inputs = [f"_{n}" for n in names]
    # k-means needs at least k distinct points; a small input gets fewer regimes.
    k = min(k, sessions.select(*inputs).distinct().limit(k).count())
    if k < 2:
        return sessions.select("symbol", "session_date", *names, F.lit(0).alias("regime"))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=inputs, outputCol="_features"),
            KMeans(featuresCol="_features", predictionCol="regime", k=k, seed=seed, maxIter=20),
        ]
    )
    model = pipeline.fit(sessions)
    return model.transform(sessions).select("symbol", "session_date", *names, F.col("regime").cast("int"))

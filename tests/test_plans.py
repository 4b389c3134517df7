"""Segmented scans, plan shape, and write behaviour of the processed layer."""

import os

import pytest
from pyspark.sql import functions as F

from barwise.operators import gaps, sequence
from barwise.plans import preprocess, quality, raw_audit, ticks


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_tiny_segments_give_the_same_features(spark, data_dir, monkeypatch):
    root = f"{data_dir}/odd"
    base = preprocess.processed_candles(spark, root).collect()
    monkeypatch.setattr(gaps, "bar_segment", lambda time, minutes, segment_bars=3: sequence.time_segment(time, minutes * 180))
    small = preprocess.processed_candles(spark, root).collect()
    def key(r):
        return (r["symbol"], r["timeframe"], r["time"] is None, r["time"] or 0)

    assert sorted(base, key=key) == sorted(small, key=key)


def test_running_sum_crosses_segments(spark):
    df = spark.range(0, 1000).select(F.lit("a").alias("k"), F.col("id").alias("t"), (F.col("id") % 3 == 0).alias("flag"))
    df = df.withColumn("_seg", F.floor(F.col("t") / 37))
    out = sequence.with_running_sum(df, ["k"], "t", "_seg", F.col("flag").cast("int"), "n").orderBy("t").collect()
    running = 0
    for r in out:
        running += int(r["flag"])
        assert r["n"] == running


def test_previous_row_crosses_empty_segments(spark):
    times = [1, 2, 50, 51, 400]
    df = spark.createDataFrame([("a", t) for t in times], "k string, t long").withColumn("_seg", F.floor(F.col("t") / 10))
    out = sequence.with_previous(df, ["k"], "t", "_seg", ["t"]).orderBy("t").collect()
    assert [r["prev_t"] for r in out] == [None, 1, 2, 50, 51]
    assert [r["_is_first"] for r in out] == [True, False, False, False, False]


def test_preprocess_plan_stays_in_the_jvm(spark, data_dir):
    plan = _plan(preprocess.processed_candles(spark, f"{data_dir}/sf0.01"))
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "FlatMapGroupsInPandas" not in plan


def test_scans_prune_columns_and_push_filters(spark, data_dir):
    df = raw_audit.daily_counts(spark, f"{data_dir}/sf0.01")
    plan = _plan(df)
    assert "ReadSchema: struct<symbol:string,timeframe:string,time:bigint>" in plan
    assert "IsNotNull(time)" in plan


def test_verdict_plans_the_raw_summary_once(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    once = _plan(quality.raw_timeframe_summary(spark, root)).count("FileScan parquet")
    assert _plan(quality.quality_verdict(spark, root)).count("FileScan parquet") < 2 * once


def test_copies_of_ticks_are_found_in_the_needed_columns_only(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    for job in (ticks.late_tick_report, ticks.trade_side_volume, ticks.tick_session_coverage):
        assert "bid#" not in _plan(job(spark, root))


def test_preprocess_job_writes_layer_and_rejections(spark, data_dir, tmp_out):
    root = f"{data_dir}/sf0.01"
    out = os.path.join(tmp_out, "job")
    got = preprocess.preprocess_candles(spark, root, out)
    assert got.columns == preprocess.PROCESSED_OUTPUT
    assert got.count() == preprocess.processed_candles(spark, root).count()
    assert os.path.isdir(os.path.join(out, "layer", "timeframe=M5"))
    assert spark.read.parquet(os.path.join(out, "rejected")).columns == ["file_id", "symbol", "timeframe", "missing"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_invariants(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    valid = {(r["symbol"], r["timeframe"]): r["valid_time_rows"] for r in raw_audit.time_key_profile(spark, root).collect()}
    hourly = raw_audit.hourly_profile(spark, root).groupBy("symbol", "timeframe", "interpretation").agg(F.sum("rows").alias("n"))
    for r in hourly.collect():
        assert r["n"] == valid[(r["symbol"], r["timeframe"])]
    daily = raw_audit.daily_counts(spark, root).groupBy("symbol", "timeframe").agg(F.sum("rows").alias("n"))
    for r in daily.collect():
        assert r["n"] == valid[(r["symbol"], r["timeframe"])]
    processed = preprocess.processed_candles(spark, root)
    starts = processed.where("is_session_start AND time IS NOT NULL").groupBy("symbol", "timeframe").count()
    days = processed.where("time IS NOT NULL").groupBy("symbol", "timeframe").agg(
        F.count_distinct(F.to_date("datetime_market")).alias("d")
    )
    assert starts.join(days, ["symbol", "timeframe"]).where("count != d").count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_prepared_clocks_are_the_processed_layer_keys(spark, data_dir, scale):
    from barwise.sources import tables

    root = f"{data_dir}/{scale}"
    full = preprocess.processed_candles(spark, root).select("symbol", "timeframe", "time", "datetime_market")
    keys = preprocess.prepared_clocks(tables.candle_rows(spark, root), tables.candle_files(spark, root))
    assert full.exceptAll(keys).count() == 0 and keys.exceptAll(full).count() == 0


def _sorted_rows(df):
    return sorted(df.collect(), key=lambda r: (r["symbol"], r["timeframe"], r["time"] is None, r["time"] or 0))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_repartitioning_changes_nothing(spark, data_dir, scale):
    from barwise.sources import tables

    root = f"{data_dir}/{scale}"
    rows, files = tables.candle_rows(spark, root), tables.candle_files(spark, root)
    base = _sorted_rows(preprocess.prepare_candles(rows, files))
    shuffled = _sorted_rows(preprocess.prepare_candles(rows.repartition(13, "seq"), files.repartition(3)))
    assert base == shuffled


def test_later_bars_do_not_change_earlier_features(spark, data_dir):
    from barwise.sources import tables

    root = f"{data_dir}/sf0.01"
    rows, files = tables.candle_rows(spark, root), tables.candle_files(spark, root)
    cutoff = 1719792000  # 2024-07-01 on the market clock
    full = preprocess.prepare_candles(rows, files).where(F.col("time") < cutoff)
    early = preprocess.prepare_candles(rows.where(F.col("time") < cutoff), files)
    assert _sorted_rows(full) == _sorted_rows(early)


def test_report_export_replaces_a_previous_report(spark, data_dir, tmp_out):
    from barwise.plans import exports

    out = os.path.join(tmp_out, "report")
    first = {r["name"]: r["rows"] for r in exports.report_tables_export(spark, f"{data_dir}/sf0.01", out).collect()}
    again = {r["name"]: r["rows"] for r in exports.report_tables_export(spark, f"{data_dir}/sf0.001", out).collect()}
    small = {r["name"]: r["rows"] for r in exports.report_tables_export(spark, f"{data_dir}/sf0.001", tmp_out + "/fresh").collect()}
    assert again == small and again != first


def test_backfill_overwrites_only_the_series_it_writes(spark, data_dir, tmp_out):
    import datetime as dt

    from barwise.plans import exports

    root = f"{data_dir}/sf0.01"
    out = os.path.join(tmp_out, "raw")
    first = exports.history_backfill(spark, root, as_of=dt.datetime(2026, 1, 1), years=4, out_dir=out)
    before = {(r["symbol"], r["timeframe"]): r["count"] for r in first.groupBy("symbol", "timeframe").count().collect()}
    narrow = exports.history_backfill(spark, root, as_of=dt.datetime(2024, 3, 1), years=1, out_dir=out + "-narrow")
    rewritten = {(r["symbol"], r["timeframe"]): r["count"] for r in narrow.groupBy("symbol", "timeframe").count().collect()}
    assert rewritten and set(rewritten) != set(before)
    after_df = exports.history_backfill(spark, root, as_of=dt.datetime(2024, 3, 1), years=1, out_dir=out)
    after = {(r["symbol"], r["timeframe"]): r["count"] for r in after_df.groupBy("symbol", "timeframe").count().collect()}
    for key, n in before.items():
        assert after[key] == rewritten.get(key, n)


def test_ingest_validation_splits_every_line_once(spark, data_dir, tmp_out):
    from barwise.plans import exports

    root = f"{data_dir}/odd"
    out = os.path.join(tmp_out, "ingest")
    quarantined = exports.candle_ingest_validation(spark, root, out)
    validated = spark.read.parquet(os.path.join(out, "validated"))
    lines = spark.read.parquet(f"{root}/candle_rows.parquet")
    assert quarantined.count() + validated.count() == lines.count()
    assert quarantined.select("seq").intersect(validated.select("seq")).count() == 0


def test_preprocess_job_lists_rejected_files(spark, tmp_out):
    from tests import fixtures as fx

    header = "time,open,high,low, close,tick_volume,spread,real_volume"
    files = [fx.file_row(1), fx.file_row(2, symbol="Y", header=header)]
    rows = fx.lines_of(fx.GAP_LINES) + fx.lines_of(fx.GAP_LINES, symbol="Y", file_id=2, first_seq=100)
    root = fx.write_root(spark, [fx.instrument(), fx.instrument("Y")], files, rows)
    out = os.path.join(tmp_out, "job")
    layer = preprocess.preprocess_candles(spark, root, out)
    assert {r["symbol"] for r in layer.select("symbol").distinct().collect()} == {"X"}
    rejected = spark.read.parquet(os.path.join(out, "rejected")).collect()
    assert [(r["file_id"], r["symbol"], r["missing"]) for r in rejected] == [(2, "Y", ["close"])]

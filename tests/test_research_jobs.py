"""Trades taken one at a time, quotes after entries, recovered bars and frozen data sets, on made-up rows."""

import random

from pyspark.sql import functions as F

from barwise.plans import recovery, research
from barwise.sources import reports


def test_a_signal_waits_for_the_end_of_the_trade_before_it(spark):
    rng = random.Random(4)
    days = []
    for _ in range(40):
        entries = sorted(rng.randrange(60) for _ in range(rng.randrange(1, 12)))
        days.append([(e, e + rng.choice([0, 0, 3, 15])) for e in entries])
    frame = spark.createDataFrame(list(enumerate(days)), "day int, signals array<struct<entry_time: long, exit_time: long>>")
    got = dict(frame.select("day", research.one_at_a_time(F.col("signals"))).collect())
    for day, signals in enumerate(days):
        taken = []
        for signal in signals:
            if not taken or signal[0] > taken[-1][1]:
                taken.append(signal)
        assert list(map(tuple, got[day])) == taken


def test_first_sound_quote_within_the_window(spark):
    ticks = [
        ("A", 1000, 1000500, 1, 9.0, 8.0),  # crossed
        ("A", 1001, 1001000, 3, 7.0, 8.0),
        ("A", 1001, 1001000, 2, 7.5, 8.0),
        ("A", 1001, 1001000, 2, 7.5, 8.0),  # a copy
        ("A", 1300, 1300000, 4, 1.0, 2.0),
        ("A", 1699, 1699000, 5, 3.0, 4.0),
        ("A", 1999, 1999000, 6, None, 4.0),
    ]
    ticks = spark.createDataFrame(ticks, "symbol string, time long, time_msc long, tick_id long, bid double, ask double")
    entries = spark.createDataFrame([("A", 1000), ("A", 1399), ("A", 1400), ("A", 1700), ("B", 1000)], "symbol string, entry_time long")
    got = {(r[0], r[1]): r[2]["tick_id"] for r in research.first_quotes(entries, ticks).collect()}
    assert got == {("A", 1000): 2, ("A", 1400): 5}


def test_recovered_history_keeps_landed_bars_and_reports_sources(spark, sf001, tmp_out):
    got = recovery.history_recovery(spark, sf001, tmp_out)
    counts = {r["source"]: r["count"] for r in got.groupBy("source").count().collect()}
    assert set(counts) == {"landed", "ticks", "m5"}
    schema = spark.createDataFrame([], "symbol string, timeframe string, landed long, ticks long, m5 long").schema
    report = reports.read_table(spark, f"{tmp_out}/bars_by_source", schema)
    assert report.agg(*[F.sum(s).alias(s) for s in counts]).first().asDict() == counts


def test_digests_follow_the_content_alone(spark):
    columns = {name: F.lit(None).cast("double") for name in research.DATASET}
    rows = spark.range(50).select(F.lit("2024-01").alias("month"), *[c.alias(n) for n, c in columns.items() if n != "time"], F.col("id").alias("time"))

    def digest(df):
        return research.month_manifest(df).first()["digest"]

    first = digest(rows)
    assert digest(rows.repartition(7).orderBy(F.desc("time"))) == first
    one_value = F.when(F.col("time") == 7, 1.5)
    assert len({first, digest(rows.withColumn("h1_distance", one_value)), digest(rows.withColumn("opening_range", one_value))}) == 3

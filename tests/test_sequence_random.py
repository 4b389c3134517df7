"""The segmented scans against plain Python on random series."""

import random

import pytest
from pyspark.sql import functions as F

from barwise.operators.sequence import with_previous, with_running_max, with_running_sum


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_previous_and_running_sum_match_python(spark, seed):
    rnd = random.Random(seed)
    rows = []
    for key in ("a", "b", "c"):
        times = rnd.sample(range(0, 5000), rnd.randint(1, 300))
        for t in times:
            rows.append((key, t, rnd.random() < 0.3, rnd.randint(0, 9)))
    span = rnd.choice([7, 50, 400, 10_000])
    df = spark.createDataFrame(rows, "k string, t long, flag boolean, v long").withColumn("_seg", F.floor(F.col("t") / span))
    prev = with_previous(df, ["k"], "t", "_seg", ["t", "v"])
    summed = with_running_sum(prev, ["k"], "t", "_seg", F.col("flag").cast("int"), "n")
    out = with_running_max(summed, ["k"], "t", "_seg", F.when(F.col("flag"), F.col("v")), "m").collect()
    got = {(r["k"], r["t"]): (r["prev_t"], r["prev_v"], r["_is_first"], r["n"], r["m"]) for r in out}
    want = {}
    for key in ("a", "b", "c"):
        series = sorted((r for r in rows if r[0] == key), key=lambda r: r[1])
        running, last, top = 0, None, None
        for r in series:
            running += int(r[2])
            if r[2]:
                top = r[3] if top is None else max(top, r[3])
            want[(key, r[1])] = (last[1] if last else None, last[3] if last else None, last is None, running, top)
            last = r
    assert got == want

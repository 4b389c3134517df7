"""Shard documents by a k-d tree over their metadata.

The tree splits all documents at a weighted median along their widest
dimension, and each side again, until a leaf holds one shard's share of the
bytes.  Documents that are alike in length, language or source so lie in few
shards, and shards are still about equal in size.

Medians are found digit by digit from sums of sizes, so no task sorts or holds
the documents of a node: a very common value, source or text is split like any
other.  Everything here is DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.llm.tables import written

# A place along a dimension has three digits of so many bits: the value there, the tie, the row.
BITS = 16
TOP = (1 << BITS) - 1


def _scaled(staged: DataFrame, count: int) -> list[Column]:
    """The columns d0, d1, ... as whole numbers from 0 to ``TOP``; null and NaN count as the least."""
    values = [F.nanvl(f"d{i}", F.lit(None).cast("double")) for i in range(count)]
    ends = staged.agg(*[end(v).alias(f"{i}{end.__name__}") for i, v in enumerate(values) for end in (F.min, F.max)]).first()
    scaled = []
    for value, low, high in zip(values, ends[::2], ends[1::2], strict=True):
        share = (value - F.lit(low)) / F.lit(high - low) if low is not None and low < high else F.lit(0.0)
        scaled.append(F.coalesce(F.floor(share * TOP), F.lit(0)).cast("long"))
    return scaled


def _place(axis: Column) -> Column:
    return F.shiftleft(F.element_at("values", axis + 1), 2 * BITS) + F.col("rest")


def _reached(sums: DataFrame) -> DataFrame:
    """From bytes by (node, axis, place, digit), the digit of each node at which its ``wanted`` bytes are reached.

    It extends ``place``; ``wanted`` becomes what is still wanted of the ``held`` bytes there.
    """
    before = F.sum("held").over(Window.partitionBy("node").orderBy("digit")) - F.col("held")
    found = sums.withColumn("before", before).where("before <= wanted")
    last = F.max(F.struct("digit", "axis", "place", "wanted", "before", "held")).alias("last")
    return written(
        found.groupBy("node")
        .agg(last)
        .select(
            "node",
            "last.axis",
            (F.shiftleft("last.place", BITS) + F.col("last.digit")).alias("place"),
            (F.col("last.wanted") - F.col("last.before")).alias("wanted"),
            "last.held",
        )
    )


def _cuts(rows: DataFrame) -> DataFrame:
    """For every node of several shards the axis along which it is split, and the first place on the right."""
    several = rows.where("shards > 1")
    along = Window.partitionBy("node", "axis")
    spread = (
        several.select("node", "shards", "size", F.posexplode("values").alias("axis", "digit"))
        .groupBy("node", "shards", "axis", "digit")
        .agg(F.sum("size").alias("held"))
        .withColumn("width", F.max("digit").over(along) - F.min("digit").over(along))
        .withColumn("wanted", F.floor(F.sum("held").over(along) / F.col("shards") * F.floor(F.col("shards") / 2)))
    )
    # The first of equally wide axes.
    order = F.struct(F.col("width"), -F.col("axis"))
    widest = spread.withColumn("is_widest", order == F.max(order).over(Window.partitionBy("node"))).where("is_widest")
    found = _reached(widest.withColumn("place", F.lit(0).cast("long")))
    for shift in (BITS, 0):
        place = _place(F.col("axis"))
        there = several.join(found.drop("held"), "node").where(F.shiftright(place, shift + BITS) == F.col("place"))
        digit = F.shiftright(place, shift).bitwiseAND(F.lit(TOP))
        sums = there.groupBy("node", "axis", "place", "wanted", digit.alias("digit")).agg(F.sum("size").alias("held"))
        found = _reached(sums)
    return found.select("node", "axis", (F.col("place") + (F.col("wanted") * 2 > F.col("held")).cast("int")).alias("cut"))


def with_shards(docs: DataFrame, size: Column, dimensions: Sequence[Column], tie: Column, shards: int) -> DataFrame:
    """``docs`` with the columns ``shard``, from 0 to ``shards`` - 1, and ``slot``, gapless from 0 in each shard.

    ``size`` is the weight of a row, ``dimensions`` are numbers that describe
    it.  Rows that are equal in a dimension are split in the order of ``tie``,
    so rows with equal ties stay together unless a shard's border falls between
    them.  A shard is off its share by about a row's size for each of the
    log2(``shards``) splits above it; with few or very unequal rows, some shards
    may be empty.  Null sizes count 0.  Columns of ``docs`` that have the names
    of the two new ones are replaced.

    The rows are written once, with all columns of ``docs``: select those that
    the shards need.
    """
    kept = [c for c in docs.columns if c not in ("shard", "slot")]
    staged = written(
        docs.select(
            F.struct(*[F.col(f"`{c}`") for c in kept]).alias("doc"),
            F.coalesce(size, F.lit(0)).cast("long").alias("size"),
            F.xxhash64(tie).bitwiseAND(F.lit(TOP)).alias("tie"),
            *[d.cast("double").alias(f"d{i}") for i, d in enumerate(dimensions)],
            F.monotonically_increasing_id().alias("row"),
            # A node is known by the first of its shards.
            F.lit(0).alias("node"),
            F.lit(shards).alias("shards"),
        )
    )
    rest = F.shiftleft("tie", BITS) + F.xxhash64("row").bitwiseAND(F.lit(TOP))
    values = F.array(*_scaled(staged, len(dimensions)))
    rows = staged.select("doc", "size", "row", values.alias("values"), rest.alias("rest"), "node", "shards")
    for _ in range((shards - 1).bit_length()):
        left = F.floor(F.col("shards") / 2).cast("int")
        right = F.coalesce(_place(F.col("axis")) >= F.col("cut"), F.lit(False))
        rows = rows.join(_cuts(rows), "node", "left").select(
            "doc",
            "size",
            "row",
            "values",
            "rest",
            F.when(right, F.col("node") + left).otherwise(F.col("node")).alias("node"),
            F.when(right, F.col("shards") - left).when(F.col("cut").isNotNull(), left).otherwise(F.col("shards")).alias("shards"),
        )
    # Slots are counted within the rows that one task wrote, after those of the tasks before it.
    placed = rows.select("doc", F.col("node").alias("shard"), "row", F.shiftright("row", 33).alias("part"))
    parts = placed.groupBy("shard", "part").agg(F.count("*").alias("n"))
    earlier = F.sum("n").over(Window.partitionBy("shard").orderBy("part")) - F.col("n")
    numbered = placed.withColumn("at", F.row_number().over(Window.partitionBy("shard", "part").orderBy("row")))
    slots = numbered.join(parts.select("shard", "part", earlier.alias("earlier")), ["shard", "part"])
    return slots.select("doc.*", "shard", (F.col("earlier") + F.col("at") - 1).cast("long").alias("slot"))

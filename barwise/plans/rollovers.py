"""Price jumps between the dated contracts of a product, and the continuous series stitched over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwise import context
from barwise.sources import tables

CONTRACT = ["root", "contract", "expiry_date"]


def daily_prices(settlements: DataFrame) -> DataFrame:
    """The latest published price of each contract and day; days whose latest price is null are left out."""
    latest = settlements.groupBy(*CONTRACT, "trade_date").agg(F.max_by("price", "settlement_id").alias("price"))
    return latest.where("price is not null")


def contract_order(settlements: DataFrame) -> DataFrame:
    """Every contract with the one that expires before it and the one after it, and its root's latest trade date."""
    found = settlements.groupBy(*CONTRACT).agg(F.max("trade_date").alias("last_date"))
    by_expiry = Window.partitionBy("root").orderBy("expiry_date", "contract")
    this = F.struct("contract", "expiry_date")
    return found.select(
        *CONTRACT,
        F.lag(this).over(by_expiry).alias("before"),
        F.lead(this).over(by_expiry).alias("after"),
        F.max("last_date").over(Window.partitionBy("root")).alias("latest"),
    )


def rollovers(settlements: DataFrame) -> DataFrame:
    """One row for each expired contract that has a successor, with both prices on their last common day.

    Each price counts for its own contract's rollover and for the one before
    it, so a pair of neighbours meets in one group: no join of all days or pairs.
    """
    contracts = context.reuse(contract_order(settlements))
    priced = daily_prices(settlements).join(contracts, CONTRACT)
    own = F.struct("contract", "expiry_date", F.col("price").alias("old"), F.lit(None).cast("double").alias("new"))
    earlier = F.struct("before.contract", "before.expiry_date", F.lit(None).cast("double").alias("old"), F.col("price").alias("new"))
    sides = priced.select("root", "trade_date", F.explode(F.array(own, earlier)).alias("side")).select("root", "trade_date", "side.*")
    days = (
        sides.where("trade_date <= expiry_date")
        .groupBy(*CONTRACT, "trade_date")
        .agg(F.max("old").alias("old"), F.max("new").alias("new"))
        .where("old is not null and new is not null")
    )
    last = days.groupBy(*CONTRACT).agg(F.max(F.struct("trade_date", "old", "new")).alias("roll"))
    expired = contracts.where("after is not null and expiry_date <= latest")
    gap = F.col("roll.new") - F.col("roll.old")
    return expired.join(last, CONTRACT, "left").select(
        "root",
        F.col("contract").alias("old_contract"),
        "expiry_date",
        F.col("after.contract").alias("new_contract"),
        F.col("roll.trade_date").alias("roll_date"),
        F.col("roll.old").alias("old_price"),
        F.col("roll.new").alias("new_price"),
        gap.alias("gap_points"),
        F.try_divide(gap, F.col("roll.old")).alias("gap_pct"),
    )


def rollover_gaps(spark: SparkSession, root: str) -> DataFrame:
    """The price jump from each expired contract to the next one of its root."""
    return rollovers(tables.read_table(spark, root, "settlements"))


def continuous_series_build(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write one daily series for each root, from the contract next to expire, and the rollovers applied to it.

    Prices before a rollover are moved by its jump and by all later ones, so
    the newest contract keeps its prices and no jump looks like a return.  A
    rollover without a common day moves nothing.
    """
    out = out_dir or context.run_dir(spark, "continuous-series")
    settlements = tables.read_table(spark, root, "settlements")
    rollovers(settlements).write.mode("overwrite").parquet(f"{out}/rollovers")
    gaps = spark.read.parquet(f"{out}/rollovers").select("root", F.col("old_contract").alias("contract"), "expiry_date", "gap_points")

    from_newest = Window.partitionBy("root").orderBy(F.desc("expiry_date"), F.desc("contract"))
    contracts = contract_order(settlements).join(gaps, CONTRACT, "left")
    moved = contracts.withColumn("shift", F.sum(F.coalesce("gap_points", F.lit(0.0))).over(from_newest))
    # A contract is the first to expire from the day after the expiry of the one before it.
    first = (F.col("trade_date") <= F.col("expiry_date")) & (
        F.col("before").isNull() | (F.col("before.expiry_date") < F.col("trade_date"))
    )
    series = daily_prices(settlements).join(moved, CONTRACT).where(first)
    series.select("root", "trade_date", "contract", "price", (F.col("price") + F.col("shift")).alias("adjusted_price")).write.mode(
        "overwrite"
    ).parquet(f"{out}/series")
    return spark.read.parquet(f"{out}/series")


# ---------------------------------------------------------------- the same results as DuckDB SQL

_ROLLS = """
prices AS (
  SELECT root, contract, expiry_date, trade_date, arg_max_null(price, settlement_id) AS price
  FROM settlements GROUP BY ALL HAVING arg_max_null(price, settlement_id) IS NOT NULL),
contracts AS (
  SELECT *, lead(contract) OVER w AS next_contract, lead(expiry_date) OVER w AS next_expiry
  FROM (SELECT DISTINCT root, contract, expiry_date FROM settlements)
  WINDOW w AS (PARTITION BY root ORDER BY expiry_date, contract)),
rolls AS (
  SELECT c.root, c.contract AS old_contract, c.expiry_date, c.next_contract AS new_contract,
         max(o.trade_date) AS roll_date, arg_max(o.price, o.trade_date) AS old_price, arg_max(n.price, o.trade_date) AS new_price
  FROM contracts c
  LEFT JOIN (prices o JOIN prices n ON o.root = n.root AND o.trade_date = n.trade_date)
    ON o.root = c.root AND o.contract = c.contract AND o.expiry_date = c.expiry_date AND o.trade_date <= c.expiry_date
   AND n.contract = c.next_contract AND n.expiry_date = c.next_expiry
  WHERE c.next_contract IS NOT NULL
    AND c.expiry_date <= (SELECT max(trade_date) FROM settlements s WHERE s.root = c.root)
  GROUP BY ALL)
"""

ROLLOVER_GAPS_SQL = f"""
WITH {_ROLLS}
SELECT *, new_price - old_price AS gap_points, (new_price - old_price) / nullif(old_price, 0) AS gap_pct FROM rolls
"""

CONTINUOUS_SERIES_BUILD_SQL = f"""
WITH {_ROLLS},
fronts AS (
  SELECT d.root, d.trade_date, first(c.contract ORDER BY c.expiry_date, c.contract) AS contract,
         first(c.expiry_date ORDER BY c.expiry_date, c.contract) AS expiry_date
  FROM (SELECT DISTINCT root, trade_date FROM settlements) d
  JOIN contracts c ON c.root = d.root AND c.expiry_date >= d.trade_date GROUP BY ALL)
SELECT f.root, f.trade_date, f.contract, p.price,
       p.price + coalesce((SELECT sum(r.new_price - r.old_price) FROM rolls r
                           WHERE r.root = f.root AND (r.expiry_date, r.old_contract) >= (f.expiry_date, f.contract)), 0) AS adjusted_price
FROM fronts f JOIN prices p USING (root, trade_date, contract, expiry_date)
"""

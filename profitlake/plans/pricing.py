"""What customers pay against what is typical for the same items and months.

The typical price is an exact median over an item's customers.  Sketches first
bracket it; only the few prices inside the bracket are put in order, and those
below are counted.  So no task ever holds or sorts all customers of an item.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from profitlake.functions.joins import broadcast_if_small
from profitlake.plans.star import dated_lines, to_date
from profitlake.session import ensure_checkpoint_dir

#: Values in a sketch; its ranks are off by at most one in this many.
ACCURACY = 1000


def medians(values: DataFrame, keys: list[str], value: str, accuracy: int = ACCURACY) -> DataFrame:
    """(keys, median) of the non-NULL ``value`` column, exact; the mean of the middle two if even."""
    margin = 2 / accuracy
    ends = F.percentile_approx(value, [max(0.0, 0.5 - margin), min(1.0, 0.5 + margin)], accuracy)
    brackets = broadcast_if_small(values.groupBy(*keys).agg(F.count(value).alias("n"), ends.alias("ends")))
    placed = values.join(brackets, keys)
    low, high = F.col("ends")[0], F.col("ends")[1]
    # Equal values count as one row, and so do all values below the bracket.
    inside = (placed.where(F.col(value) <= high)
              .groupBy(*keys, "n", F.when(F.col(value) >= low, F.col(value)).alias("v"))
              .agg(F.count(F.lit(1)).alias("times")))
    so_far = F.sum("times").over(Window.partitionBy(*keys).orderBy(F.asc_nulls_first("v")))
    ranked = inside.withColumn("rank", so_far)
    middle = [F.min(F.when(F.col("rank") >= place, F.col("v")))
              for place in (F.floor((F.col("n") + 1) / 2), F.floor(F.col("n") / 2) + 1)]
    return ranked.groupBy(*keys).agg(((middle[0] + middle[1]) / 2).alias("median"))


def customer_price_level(fact: DataFrame, dim_date: DataFrame, from_date: str | dt.date,
                         to_date_: str | dt.date) -> DataFrame:
    """Per customer: lines, what was paid, what would be typical, and price_index, their ratio.

    Lines without a positive quantity and price are left out.  A customer's own price of an
    item in a month is the average by quantity, and the typical price is the median of all
    customers' own prices.
    """
    ensure_checkpoint_dir(fact.sparkSession)
    lines = dated_lines(fact, dim_date, ["customer_id", "item_id", "quantity", "unit_price"],
                        since=to_date(from_date), until=to_date(to_date_))
    groups = ["item_id", "month"]
    own = (lines.where("quantity > 0 AND unit_price > 0")
           .groupBy("customer_id", "item_id", F.trunc("full_date", "month").alias("month"))
           .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").cast("double").alias("quantity"),
                F.sum(F.col("quantity") * F.col("unit_price")).cast("double").alias("paid"))
           .withColumn("own_price", F.col("paid") / F.col("quantity")).checkpoint())
    typical = broadcast_if_small(medians(own, groups, "own_price"))
    sums = own.join(typical, groups).groupBy("customer_id").agg(
        F.sum("lines").alias("lines"), F.sum("paid").alias("paid"),
        F.sum(F.col("quantity") * F.col("median")).alias("typical"))
    return sums.withColumn("price_index", F.col("paid") / F.col("typical"))

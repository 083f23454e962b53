"""Credits traced to the sales they reverse.

A credit belongs to the latest sale of the same customer and item on or before
its date.  Sales and credits are put in one order and each credit takes the last
sale before it, so no pair of lines is ever formed.  A customer and item with very
many lines are divided by month: within a month the order gives the sale, and
where a month has none before the credit, the last sale of an earlier month is
taken from a table with one row for each month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from profitlake.plans.star import dated_lines

_PAIR = ["customer_id", "item_id"]


def _last(column: str, order: Column | str, *keys: str, include_current: bool) -> Column:
    """The last non-NULL value of ``column`` so far."""
    end = Window.currentRow if include_current else -1
    window = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, end)
    return F.last(column, ignorenulls=True).over(window)


def credits_matched_to_sales(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """One row per credit line: credit_id, customer_id, item_id, credit_date, credit_amount, and the
    sale_id and sale_date of the line it most likely reverses, days_since_sale and price_difference.

    Sales are lines with a positive quantity, credits those with a negative one.  Among sales of one
    day the greatest sales_id counts.  A credit without an earlier sale keeps its row.
    """
    lines = dated_lines(fact, dim_date, ["sales_id", *_PAIR, "quantity", "unit_price", "sales_amount"])
    lines = lines.where("quantity != 0").select(
        *_PAIR, "full_date", "sales_id", "unit_price", "sales_amount", (F.col("quantity") < 0).alias("credit"),
        F.trunc("full_date", "month").alias("month"))
    sale = F.when(~F.col("credit"), F.struct("full_date", "sales_id", "unit_price"))
    lines = lines.withColumn("sale", sale)

    # A month's latest sale is the last word on all months before a credit's own.
    months = lines.groupBy(*_PAIR, "month").agg(F.max("sale").alias("latest"), F.max("credit").alias("credited"))
    earlier = (months.withColumn("earlier", _last("latest", "month", *_PAIR, include_current=False))
               .where("credited").select(*_PAIR, "month", "earlier"))
    in_order = F.struct("full_date", "credit", "sales_id")
    found = (lines.withColumn("within", _last("sale", in_order, *_PAIR, "month", include_current=True))
             .where("credit").drop("sale").join(earlier, [*_PAIR, "month"], "left")
             .withColumn("sale", F.coalesce("within", "earlier")))
    return found.select(
        F.col("sales_id").alias("credit_id"), *_PAIR, F.col("full_date").alias("credit_date"),
        F.col("sales_amount").alias("credit_amount"), F.col("sale.sales_id").alias("sale_id"),
        F.col("sale.full_date").alias("sale_date"),
        F.datediff("full_date", "sale.full_date").alias("days_since_sale"),
        (F.col("unit_price") - F.col("sale.unit_price")).cast("decimal(19,4)").alias("price_difference"))

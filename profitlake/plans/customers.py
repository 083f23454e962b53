"""Customer behaviour over time: recency, cohorts, rolling sales, reorder gaps.

Windows are always partitioned by customer (or customer and item) and run
over daily or monthly aggregates, never over raw lines, so the largest
window partition is one customer's active days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from profitlake.plans.mart import DAYS, IDLE_DAYS, MIN_SALES
from profitlake.plans.star import customers, dated_lines, to_date
from profitlake.schemas import TOTAL


def period_over_period(fact, dim_date, year: int, month: int):
    """Per customer, sales in a month against the same month a year earlier."""
    cur = dt.date(year, month, 1)
    prior = dt.date(year - 1, month, 1)
    cur_end = (cur.replace(day=28) + dt.timedelta(days=4)).replace(day=1) - dt.timedelta(days=1)
    prior_end = (prior.replace(day=28) + dt.timedelta(days=4)).replace(day=1) - dt.timedelta(days=1)
    lines = dated_lines(fact, dim_date, ["customer_id", "sales_amount"], since=prior, until=cur_end)
    d = F.col("full_date")
    in_cur = (d >= F.lit(cur)) & (d <= F.lit(cur_end))
    in_prior = (d >= F.lit(prior)) & (d <= F.lit(prior_end))
    per = (lines.where(in_cur | in_prior).groupBy("customer_id")
           .agg(F.sum(F.when(in_cur, F.col("sales_amount"))).alias("sales_current"),
                F.sum(F.when(in_prior, F.col("sales_amount"))).alias("sales_prior")))
    return per.select("customer_id", "sales_current", "sales_prior",
                      (F.col("sales_current") - F.col("sales_prior")).cast(TOTAL).alias("change"))


def rolling_90_day_sales(fact, dim_date, days: int = 90):
    """Per customer and purchase day: the day's sales and the trailing ``days`` sales."""
    daily = (dated_lines(fact, dim_date, ["customer_id", "sales_amount"])
             .groupBy("customer_id", "full_date")
             .agg(F.sum("sales_amount").alias("sales_day")))
    w = (Window.partitionBy("customer_id").orderBy(F.unix_date("full_date"))
         .rangeBetween(-(days - 1), 0))
    return daily.select("customer_id", "full_date", "sales_day",
                        F.sum("sales_day").over(w).cast(TOTAL).alias("sales_90d"))


def customer_rfm(fact, dim_date, as_of, window_days: int = 365):
    """Recency, frequency and monetary value per customer as of a date."""
    day = to_date(as_of)
    lines = dated_lines(fact, dim_date, ["customer_id", "invoice_no", "sales_amount"], until=day)
    recent = F.col("full_date") > F.date_sub(F.lit(day), window_days)
    per = lines.groupBy("customer_id").agg(
        F.max("full_date").alias("last_order_date"),
        F.count_distinct(F.when(recent, F.col("invoice_no"))).alias("frequency"),
        F.sum(F.when(recent, F.col("sales_amount"))).alias("monetary"))
    return per.select("customer_id", "last_order_date",
                      F.datediff(F.lit(day), F.col("last_order_date")).cast("int")
                      .alias("recency_days"), "frequency", "monetary")


def _active_months(fact, dim_date) -> DataFrame:
    return (dated_lines(fact, dim_date, ["customer_id"])
            .select("customer_id", F.trunc("full_date", "month").alias("month"))
            .distinct())


def customer_cohort_retention(fact, dim_date):
    """Monthly retention of cohorts grouped by the month of first purchase."""
    active = _active_months(fact, dim_date)
    first = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    per = (active.join(first, "customer_id")
           .groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("active")))
    return (per.join(sizes, "cohort_month")
            .select("cohort_month",
                    F.months_between("month", "cohort_month").cast("int").alias("months_since"),
                    "cohort_size", "active",
                    (F.col("active") / F.col("cohort_size")).alias("retention")))


def new_customers_by_month(fact, dim_date):
    """Customers first buying in each month, and what they spent that month."""
    monthly = (dated_lines(fact, dim_date, ["customer_id", "sales_amount"])
               .groupBy("customer_id", F.trunc("full_date", "month").alias("month"))
               .agg(F.sum("sales_amount").alias("sales")))
    first = monthly.groupBy("customer_id").agg(
        F.min("month").alias("month_start"),
        F.min_by("sales", "month").alias("first_sales"))
    return first.groupBy("month_start").agg(
        F.count(F.lit(1)).alias("new_customers"),
        F.sum("first_sales").cast(TOTAL).alias("first_month_sales"))


def customer_lifetime_summary(fact, dim_date, dim_customer):
    """First and last order, active days, invoices, lines, sales and profit per customer."""
    lines = dated_lines(fact, dim_date, ["customer_id", "invoice_no", "sales_amount",
                                         "profit_amount"])
    per = lines.groupBy("customer_id").agg(
        F.min("full_date").alias("first_order_date"), F.max("full_date").alias("last_order_date"),
        F.count_distinct("full_date").alias("active_days"),
        F.count_distinct("invoice_no").alias("invoices"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("sales_amount").alias("sales"), F.sum("profit_amount").alias("profit"))
    return (per.join(customers(dim_customer, "customer_id", "cust_code"), "customer_id", "left")
            .select("customer_id", "cust_code", "first_order_date", "last_order_date",
                    "active_days", "invoices", "lines", "sales", "profit"))


def purchase_gap_overdue(fact, dim_date, as_of, min_days: int = 3, factor: float = 2.0):
    """Customer-item pairs idle for more than ``factor`` times their mean reorder gap."""
    day = to_date(as_of)
    lines = dated_lines(fact, dim_date, ["customer_id", "item_id"], until=day)
    per = lines.groupBy("customer_id", "item_id").agg(
        F.count_distinct("full_date").alias("purchase_days"),
        F.min("full_date").alias("first_date"), F.max("full_date").alias("last_date"))
    gap = F.datediff("last_date", "first_date") / (F.col("purchase_days") - 1)
    return (per.where(F.col("purchase_days") >= min_days)
            .select("customer_id", "item_id", "purchase_days", "last_date",
                    gap.cast("double").alias("mean_gap_days"),
                    F.datediff(F.lit(day), F.col("last_date")).cast("int").alias("days_since"))
            .where(F.col("days_since") > F.lit(factor) * F.col("mean_gap_days")))


def price_changes(fact, dim_date):
    """Every change in the unit price a customer paid for an item.

    A day's price is the largest unit price on that day's lines with
    positive quantity; each priced day that differs from the pair's previous
    priced day gives one row.
    """
    lines = dated_lines(fact, dim_date, ["customer_id", "item_id", "quantity", "unit_price"])
    daily = (lines.where((F.col("quantity") > 0) & F.col("unit_price").isNotNull())
             .groupBy("customer_id", "item_id", "full_date")
             .agg(F.max("unit_price").alias("new_price")))
    w = Window.partitionBy("customer_id", "item_id").orderBy("full_date")
    return (daily.withColumn("old_price", F.lag("new_price").over(w))
            .where(F.col("old_price").isNotNull() & (F.col("old_price") != F.col("new_price")))
            .select("customer_id", "item_id", "full_date", "old_price", "new_price"))


def customer_margin_drift(fact, dim_date, months: int = 6, min_history: int = 3,
                          drop_points: float = 5.0) -> DataFrame:
    """Customer-item months whose margin fell well below the pair's recent norm.

    Per (customer, item) and calendar month with positive sales, the
    realized margin is 100 x profit / sales.  The norm is the median margin
    of the pair's priced months among the previous ``months`` calendar
    months; a month is flagged when it has at least ``min_history`` such
    months behind it and its margin is more than ``drop_points`` below the
    norm.  The window runs per pair over monthly totals and holds at most
    ``months`` values, whose median is taken from the sorted list.
    """
    monthly = (dated_lines(fact, dim_date, ["customer_id", "item_id", "sales_amount",
                                            "profit_amount"])
               .groupBy("customer_id", "item_id", F.trunc("full_date", "month").alias("month"))
               .agg(F.sum("sales_amount").alias("sales"), F.sum("profit_amount").alias("profit"))
               .where((F.col("sales") > 0) & F.col("profit").isNotNull())
               .withColumn("margin_pct", F.lit(100.0) * F.col("profit").cast("double")
                           / F.col("sales").cast("double"))
               .withColumn("month_no", (F.year("month") * 12 + F.month("month")).cast("int")))
    prior = (Window.partitionBy("customer_id", "item_id").orderBy("month_no")
             .rangeBetween(-months, -1))
    history = F.array_sort(F.collect_list("margin_pct").over(prior))
    n = F.size("history")
    middle = (n + 1) / 2
    median = F.when(n % 2 == 1, F.element_at("history", middle.cast("int"))).otherwise(
        (F.element_at("history", (n / 2).cast("int"))
         + F.element_at("history", (n / 2 + 1).cast("int"))) / 2)
    with_norm = (monthly.select("customer_id", "item_id", "month", "sales", "margin_pct",
                                history.alias("history"))
                 .select("customer_id", "item_id", "month", "sales", "margin_pct",
                         F.when(n > 0, median).alias("norm_margin_pct"),
                         n.alias("history_months")))
    return (with_norm
            .where((F.col("history_months") >= min_history)
                   & (F.col("margin_pct") < F.col("norm_margin_pct") - F.lit(drop_points)))
            .select("customer_id", "item_id", "month", F.col("sales").cast(TOTAL).alias("sales"),
                    "margin_pct", "norm_margin_pct",
                    (F.col("norm_margin_pct") - F.col("margin_pct")).alias("drop_points")))


def customer_win_backs(fact, dim_date, until, days: int = DAYS, min_sales=MIN_SALES, idle_days: int = IDLE_DAYS):
    """Each time an important customer was lost: when they came back, and their sales before and after.

    A customer is lost at an order day that no other follows within ``idle_days`` + 1 days,
    if they are important on the last of these.  ``sales_before`` and ``sales_after`` cover
    ``days`` days, up to the last order and from the return on; the latter is NULL where
    those days end after ``until``.
    """
    until, day = to_date(until), F.col("full_date")
    daily = (dated_lines(fact, dim_date, ["customer_id", "sales_amount"], until=until)
             .groupBy("customer_id", "full_date").agg(F.sum("sales_amount").alias("sales")))
    order = Window.partitionBy("customer_id").orderBy(F.unix_date("full_date"))

    def sales(first: int, last: int):
        return F.sum("sales").over(order.rangeBetween(first, last)).cast(TOTAL)

    return (daily.withColumns({"return_date": F.lead("full_date").over(order),
                               "recent": sales(idle_days + 1 - days, 0),
                               "sales_before": sales(1 - days, 0), "sales_from": sales(0, days - 1)})
            .withColumn("sales_after", F.lead("sales_from").over(order))
            .where((F.date_add(day, idle_days + 1) <= F.lit(until)) & (F.col("recent") >= F.lit(min_sales))
                   & (F.col("return_date").isNull() | (F.datediff("return_date", day) > idle_days + 1)))
            .select("customer_id", day.alias("last_order_date"), "return_date",
                    F.datediff("return_date", day).alias("days_away"), "sales_before",
                    F.when(F.date_add("return_date", days - 1) <= F.lit(until), F.col("sales_after"))
                    .alias("sales_after")))

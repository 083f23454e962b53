"""The warehouse as reports see it: fact lines with their calendar date.

Every report starts from the fact inner-joined to the date dimension on
``date_key``: lines whose key has no calendar row drop out, and identical
repeated dimension rows count once.  The date dimension is one row per
calendar day, so it is broadcast after a row-count check; customers and
items are attached after aggregation, when the rows to label are few.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profitlake.functions.calendar import date_key
from profitlake.functions.joins import broadcast_if_small, distinct_rows


def calendar(dim_date: DataFrame, *columns: str) -> DataFrame:
    """Distinct calendar rows with the wanted columns, broadcast when small."""
    cols = columns or ("date_key", "full_date")
    return broadcast_if_small(distinct_rows(dim_date, *cols), bound=dim_date)


def customers(dim_customer: DataFrame, *columns: str) -> DataFrame:
    """Customer rows for labelling; identical repeated rows count once."""
    return distinct_rows(dim_customer, *(columns or ("customer_id", "customer_name")))


def items(dim_item: DataFrame, *columns: str) -> DataFrame:
    """Item rows for labelling; identical repeated rows count once."""
    return distinct_rows(dim_item, *(columns or ("item_id", "item_description")))


def dated_lines(fact: DataFrame, dim_date: DataFrame, columns: list[str],
                since: Column | dt.date | None = None,
                until: Column | dt.date | None = None,
                calendar_columns: tuple[str, ...] = ("date_key", "full_date")) -> DataFrame:
    """Fact lines joined to their calendar row, optionally bounded by date.

    Bounds are inclusive on ``full_date``.  The same bounds are also put on
    the fact's own ``date_key`` (``yyyymmdd`` of the date, an invariant of
    the date dimension), so the Parquet scan skips row groups before the
    join; a fact laid out with a ``month_key`` partition column (yyyymm)
    gets the month bounds too, so whole month folders are skipped.
    """
    partitioned = "month_key" in fact.columns
    wanted = list(dict.fromkeys(["date_key", *columns]))
    lines = fact.select(*wanted, *(["month_key"] if partitioned else []))
    dates = calendar(dim_date, *calendar_columns)
    if since is not None:
        lo = F.lit(since) if isinstance(since, dt.date) else since
        lines = lines.where(F.col("date_key") >= date_key(lo))
        if partitioned:
            lines = lines.where(F.col("month_key") >= F.floor(date_key(lo) / 100))
        dates = dates.where(F.col("full_date") >= lo)
    if until is not None:
        hi = F.lit(until) if isinstance(until, dt.date) else until
        lines = lines.where(F.col("date_key") <= date_key(hi))
        if partitioned:
            lines = lines.where(F.col("month_key") <= F.floor(date_key(hi) / 100))
        dates = dates.where(F.col("full_date") <= hi)
    if partitioned:
        lines = lines.drop("month_key")
    return lines.join(dates, "date_key")


def to_date(value: str | dt.date) -> dt.date:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def margin_pct(profit: Column, sales: Column) -> Column:
    """100 x profit / sales as a double, NULL when sales is NULL or zero."""
    return F.when(sales != 0, F.lit(100.0) * profit.cast("double") / sales.cast("double"))

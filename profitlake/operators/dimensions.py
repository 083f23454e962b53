"""Type-1 upserts of the customer and item dimensions, and calendar growth.

A dimension keeps one row per business code.  Staged lines propose names:
per code, the name on the line with the latest invoice date wins (a NULL
date is earliest; ties go to the greatest name in binary order).  Codes
already present keep their surrogate id and creation time and take the new
name; codes without proposals stay as they are; new codes get fresh ids
above every id in use.  Codes and names compare exactly.

The proposal aggregate is a plain ``groupBy`` with map-side partial
aggregation, so a code holding a large share of staged lines is reduced in
every task before anything shuffles.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitlake.functions.calendar import calendar_row
from profitlake.operators.keys import load_time, new_ids


@dataclass(frozen=True)
class DimensionSpec:
    """Column names of a code-keyed dimension and of its staged source."""

    id: str
    code: str
    label: str


CUSTOMER = DimensionSpec("customer_id", "cust_code", "customer_name")
ITEM = DimensionSpec("item_id", "item_code", "item_description")


def proposed_labels(staged: DataFrame, spec: DimensionSpec, by_load: bool = False) -> DataFrame:
    """Per code, the label an upsert keeps; with ``by_load``, one of the latest load that has any."""
    order = ["created_at", "invoice_date"] if by_load else ["invoice_date"]
    cands = staged.where(F.col(spec.code).isNotNull() & F.col(spec.label).isNotNull())
    return cands.groupBy(spec.code).agg(
        F.max(F.struct(*order, spec.label)).getField(spec.label).alias("proposed"))


def one_row_per_code(dim: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Where a code repeats, the row with the smallest id survives."""
    best = F.min(F.struct(spec.id, spec.label, "created_at"))
    return (dim.groupBy(spec.code).agg(best.alias("row"))
            .select(F.col(f"row.{spec.id}").alias(spec.id), spec.code,
                    F.col(f"row.{spec.label}").alias(spec.label),
                    F.col("row.created_at").alias("created_at")))


def upsert_dimension(dim: DataFrame, staged: DataFrame, spec: DimensionSpec,
                     loaded_at=None, strict: bool = False, by_load: bool = False) -> DataFrame:
    """The dimension after a type-1 upsert from staged lines.

    With ``strict=True`` a code proposed under two different labels in the
    batch raises instead of picking the latest.  New ids are the largest id
    in use plus a task-local sequence, unique without a global ordering;
    write the result once before using its ids.
    """
    if strict:
        conflicts = (staged.where(F.col(spec.code).isNotNull() & F.col(spec.label).isNotNull())
                     .groupBy(spec.code).agg(F.count_distinct(spec.label).alias("n"))
                     .where(F.col("n") > 1).limit(1).collect())
        if conflicts:
            raise ValueError(f"{spec.code} {conflicts[0][0]!r} has several {spec.label} values")
    current = one_row_per_code(dim, spec)
    proposals = proposed_labels(staged, spec, by_load)
    top = dim.agg(F.max(spec.id)).first()[0] or 0
    merged = current.join(proposals, spec.code, "full")
    is_new = F.col(spec.id).isNull()
    return merged.select(
        F.when(is_new, new_ids(top)).otherwise(F.col(spec.id)).alias(spec.id),
        spec.code,
        F.coalesce(F.col("proposed"), F.col(spec.label)).alias(spec.label),
        F.when(is_new, load_time(loaded_at)).otherwise(F.col("created_at")).alias("created_at"),
    )


def upsert_customers(dim_customer: DataFrame, staged: DataFrame, **kw) -> DataFrame:
    return upsert_dimension(dim_customer, staged, CUSTOMER, **kw)


def upsert_items(dim_item: DataFrame, staged: DataFrame, **kw) -> DataFrame:
    return upsert_dimension(dim_item, staged, ITEM, **kw)


def new_dates(dim_date: DataFrame, staged: DataFrame) -> DataFrame:
    """Calendar rows for staged invoice dates whose key is not in the dimension."""
    dates = staged.where(F.col("invoice_date").isNotNull()).select("invoice_date").distinct()
    known = dim_date.select("date_key").distinct()
    return (dates.select(*calendar_row(F.col("invoice_date")))
            .join(known, "date_key", "left_anti"))


def extend_dates(dim_date: DataFrame, staged: DataFrame) -> DataFrame:
    """The date dimension with rows added for newly seen invoice dates."""
    cols = ["date_key", "full_date", "year", "month", "day", "month_name", "quarter"]
    return dim_date.select(*cols).unionByName(new_dates(dim_date, staged).select(*cols))


"""Constraint and consistency checks over staging and the warehouse.

Parquet stores no keys and does not enforce NOT NULL, so these jobs are the
constraints: each returns the violations as a DataFrame (empty when clean),
and the warehouse load runs them on what it is about to write and refuses
to write when any is non-empty.  Checks only report; they never delete.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from profitlake.functions.calendar import utc_date, utc_text
from profitlake.functions.joins import broadcast_if_small
from profitlake.schemas import TOTAL

# NOT NULL columns of the warehouse tables.
NOT_NULL = {
    "dim_customer": ["cust_code", "customer_name"],
    "dim_item": ["item_code", "item_description"],
    "dim_date": ["date_key", "full_date", "year", "month", "day", "month_name", "quarter"],
    "fact_sales_profitability": ["date_key", "customer_id", "item_id", "invoice_no",
                                 "load_timestamp"],
}

# Primary and unique keys, per table.
KEYS = {
    "staged_lines": ["id"],
    "dim_customer": ["customer_id", "cust_code"],
    "dim_item": ["item_id", "item_code"],
    "dim_date": ["date_key", "full_date"],
    "fact_sales_profitability": ["sales_id"],
}

# Foreign keys of the fact: fact column -> (dimension table, dimension column).
FOREIGN_KEYS = {
    "date_key": ("dim_date", "date_key"),
    "customer_id": ("dim_customer", "customer_id"),
    "item_id": ("dim_item", "item_id"),
}


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def null_counts(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """(table_name, column_name, nulls) for each column, in one aggregate."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    return agg.selectExpr(f"'{table}' AS table_name",
                          f"stack({len(columns)}, {pairs}) AS (column_name, nulls)")


def null_violations(tables: dict[str, DataFrame], rules: dict[str, list[str]] = NOT_NULL) -> DataFrame:
    """NOT NULL rule counts for every checked column, zeros included."""
    return union_all([null_counts(tables[t], t, cols) for t, cols in rules.items() if t in tables])


def key_text(col: Column, dtype: T.DataType) -> Column:
    """A key value as text: integers in decimal, dates yyyy-MM-dd, strings as is."""
    if isinstance(dtype, T.DateType):
        return F.date_format(col, "yyyy-MM-dd")
    return col.cast("string")


def repeated_keys(df: DataFrame, table: str, key: str) -> DataFrame:
    """Values of ``key`` held by more than one row (NULL not reported)."""
    dtype = df.schema[key].dataType
    return (df.where(F.col(key).isNotNull()).groupBy(key).count()
            .where(F.col("count") > 1)
            .select(F.lit(table).alias("table_name"), F.lit(key).alias("key_column"),
                    key_text(F.col(key), dtype).alias("key_value"),
                    F.col("count").alias("rows")))


def key_violations(tables: dict[str, DataFrame], keys: dict[str, list[str]] = KEYS) -> DataFrame:
    """Every repeated primary or unique key value of the given tables."""
    return union_all([repeated_keys(tables[t], t, k)
                      for t, ks in keys.items() if t in tables for k in ks])


def orphan_facts(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """(sales_id, foreign_key, value) for each fact key with no dimension row.

    Each test is an anti-join against the distinct key set of the dimension,
    broadcast after a size check, so the fact is scanned without shuffling.
    """
    out = []
    for column, (table, dim_column) in FOREIGN_KEYS.items():
        if table not in dims:
            continue
        known = broadcast_if_small(dims[table].select(F.col(dim_column).alias(column)).distinct(),
                                   bound=dims[table])
        out.append(fact.where(F.col(column).isNotNull())
                   .join(known, column, "left_anti")
                   .select("sales_id", F.lit(column).alias("foreign_key"),
                           F.col(column).cast("bigint").alias("value")))
    return union_all(out)


DUPLICATE_KEY = ["date_key", "customer_id", "item_id", "invoice_no", "sales_amount"]


def duplicate_lines(fact: DataFrame, key: list[str] = DUPLICATE_KEY) -> DataFrame:
    """Groups of fact lines equal on ``key`` (NULLs equal), with their size."""
    return (fact.groupBy(*key).agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1))


def with_load_reason(staged: DataFrame, dim_customer: DataFrame, dim_item: DataFrame,
                     need_invoice: bool = False) -> DataFrame:
    """Staged lines with the ``reason`` why they cannot reach the fact table, NULL if they can.

    With ``need_invoice``, a line that lacks only its invoice number can't either.
    """
    codes = broadcast_if_small(dim_customer.select("cust_code").distinct()
                               .withColumn("known_customer", F.lit(True)), bound=dim_customer)
    items = broadcast_if_small(dim_item.select("item_code").distinct()
                               .withColumn("known_item", F.lit(True)), bound=dim_item)
    reason = (F.when(F.col("invoice_date").isNull(), F.lit("no_invoice_date"))
              .when(F.col("cust_code").isNull(), F.lit("no_customer_code"))
              .when(F.col("known_customer").isNull(), F.lit("unknown_customer"))
              .when(F.col("item_code").isNull(), F.lit("no_item_code"))
              .when(F.col("known_item").isNull(), F.lit("unknown_item")))
    if need_invoice:
        reason = reason.when(F.col("invoice_no").isNull(), F.lit("no_invoice_number"))
    return (staged.join(codes, "cust_code", "left").join(items, "item_code", "left")
            .select(*staged.columns, reason.alias("reason")))


def unloadable_staged_lines(staged: DataFrame, dim_customer: DataFrame,
                            dim_item: DataFrame) -> DataFrame:
    """(id, reason) for each staged line that cannot reach the fact table."""
    return (with_load_reason(staged, dim_customer, dim_item)
            .where(F.col("reason").isNotNull()).select("id", "reason"))


def staging_fact_reconciliation(staged: DataFrame, fact: DataFrame) -> DataFrame:
    """Per export base name: loads, staged lines and sales, fact lines and sales."""
    s = (staged.where(F.col("source_file").isNotNull()).groupBy("source_file")
         .agg(F.count_distinct("created_at").alias("loads"),
              F.count(F.lit(1)).alias("staged_lines"),
              F.sum("amount").alias("staged_amount")))
    f = (fact.where(F.col("source_file").isNotNull()).groupBy("source_file")
         .agg(F.count(F.lit(1)).alias("fact_lines"),
              F.sum("sales_amount").alias("fact_amount")))
    j = s.join(f, "source_file", "full")
    return j.select(
        "source_file",
        F.coalesce("loads", F.lit(0)).cast("bigint").alias("loads"),
        F.coalesce("staged_lines", F.lit(0)).cast("bigint").alias("staged_lines"),
        "staged_amount",
        F.coalesce("fact_lines", F.lit(0)).cast("bigint").alias("fact_lines"),
        "fact_amount")


def export_invoice_check(files: DataFrame, classified: DataFrame, fact: DataFrame) -> DataFrame:
    """Invoices whose lines or amount in the warehouse differ from the latest export that prints them.

    ``classified`` holds the parsed lines of ``files``.  A rejected line is printed too, but
    its amount can't be trusted, so its invoice has no ``printed_amount`` and only lines are
    compared.  Invoices that no export prints give no row.
    """
    written = broadcast_if_small(files.groupBy(F.col("path").alias("source_path"))
                                 .agg(F.max("modified_at").alias("modified_at")))
    amount = F.when(F.count_if(F.col("status") == "rejected") == 0, F.sum("amount"))
    printed = (classified.where((F.col("status") != "skipped") & F.col("invoice_no").isNotNull())
               .groupBy("invoice_no", "source_path")
               .agg(F.count(F.lit(1)).alias("printed_lines"), amount.cast(TOTAL).alias("printed_amount"))
               .join(written, "source_path")
               .groupBy("invoice_no")
               .agg(F.max_by(F.struct("source_path", "printed_lines", "printed_amount"),
                             F.struct("modified_at", "source_path")).alias("latest"))
               .select("invoice_no", "latest.*"))
    loaded = fact.groupBy("invoice_no").agg(F.count(F.lit(1)).alias("loaded_lines"),
                                            F.sum("sales_amount").cast(TOTAL).alias("loaded_amount"))
    return (printed.join(loaded, "invoice_no", "left")
            .withColumn("loaded_lines", F.coalesce("loaded_lines", F.lit(0)).cast("long"))
            .where((F.col("printed_lines") != F.col("loaded_lines"))
                   | (F.col("printed_amount") != F.col("loaded_amount"))))


def measure_consistency(fact: DataFrame) -> DataFrame:
    """(sales_id, rule) for lines whose measures disagree, in exact decimals.

    The margin rule is tested multiplied out, |margin x sales - 100 x profit|
    > 0.01 x |sales|, which is the same test without a rounding division.
    """
    q, p, s = F.col("quantity"), F.col("unit_price"), F.col("sales_amount")
    c, pr, m = F.col("cost_amount"), F.col("profit_amount"), F.col("margin_pct")
    tol = F.lit(0.01).cast("decimal(3,2)")
    rules = {
        "amount": q.isNotNull() & p.isNotNull() & s.isNotNull() & (F.abs(q * p - s) > tol),
        "profit": s.isNotNull() & c.isNotNull() & pr.isNotNull() & (pr != s - c),
        "margin": (s.isNotNull() & (s != 0) & pr.isNotNull() & m.isNotNull()
                   & (F.abs(m * s - F.lit(100) * pr) > tol * F.abs(s))),
    }
    flags = fact.select("sales_id", F.array(*[F.when(test, F.lit(name))
                                              for name, test in rules.items()]).alias("rules"))
    return (flags.select("sales_id", F.explode("rules").alias("rule"))
            .where(F.col("rule").isNotNull()))


def _as_text(col: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.TimestampType):
        return utc_text(col)
    if isinstance(dtype, T.TimestampNTZType):
        return F.date_format(col, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    if isinstance(dtype, T.DateType):
        return F.date_format(col, "yyyy-MM-dd")
    return col.cast("string")


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: rows, NULLs, exact distinct non-NULL values, min and max as text.

    Each column is profiled by two stacked aggregates over a one-column
    scan: rows are first grouped by value (NULL included; partial
    aggregation shrinks them in every task), then one grand total counts
    rows, NULLs and distinct values and takes min and max.  The per-column
    results are unioned.  A single aggregate with a distinct count per
    column would instead expand every row once per column before the
    shuffle.  Min and max are taken in the column's own type and only then
    written as text.
    """
    parts = []
    for f in df.schema.fields:
        per_value = df.groupBy(F.col(f"`{f.name}`").alias("v")).agg(F.count(F.lit(1)).alias("n"))
        parts.append(per_value.agg(
            F.sum("n").alias("rows"),
            F.sum(F.when(F.col("v").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
            F.count("v").alias("distinct_values"),
            F.min("v").alias("lo"), F.max("v").alias("hi"),
        ).select(
            F.lit(f.name).alias("column_name"),
            F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
            F.coalesce(F.col("nulls"), F.lit(0)).cast("bigint").alias("nulls"),
            F.col("distinct_values").cast("bigint").alias("distinct_values"),
            _as_text(F.col("lo"), f.dataType).alias("min_value"),
            _as_text(F.col("hi"), f.dataType).alias("max_value")))
    return union_all(parts)


def customer_name_conflicts(staged: DataFrame) -> DataFrame:
    """Codes staged under two or more names, with the name an upsert keeps."""
    cands = staged.where(F.col("cust_code").isNotNull() & F.col("customer_name").isNotNull())
    per_code = cands.groupBy("cust_code").agg(
        F.array_sort(F.collect_set("customer_name")).alias("names"),
        F.max(F.struct("invoice_date", "customer_name")).getField("customer_name")
         .alias("kept_name"))
    return (per_code.select("cust_code", "names", F.size("names").cast("int").alias("name_count"),
                            "kept_name")
            .where(F.col("name_count") > 1))


def customer_name_history(staged: DataFrame) -> DataFrame:
    """Each (code, name) seen in staging: invoice date span, lines, first load."""
    cands = staged.where(F.col("cust_code").isNotNull() & F.col("customer_name").isNotNull())
    return cands.groupBy("cust_code", "customer_name").agg(
        F.min("invoice_date").alias("first_invoice_date"),
        F.max("invoice_date").alias("last_invoice_date"),
        F.count(F.lit(1)).alias("lines"),
        F.min("created_at").alias("first_loaded"))


def late_and_future_lines(staged: DataFrame, late_days: int = 30) -> DataFrame:
    """Lines loaded over ``late_days`` after their invoice date, or dated after their load."""
    lag = F.datediff(utc_date(F.col("created_at")), F.col("invoice_date"))
    return (staged.where(F.col("invoice_date").isNotNull())
            .select("id", "invoice_date", "created_at", lag.cast("int").alias("lag"))
            .where((F.col("lag") > late_days) | (F.col("lag") < 0))
            .withColumn("kind", F.when(F.col("lag") > late_days, F.lit("late"))
                        .otherwise(F.lit("future"))))


class ConstraintViolation(RuntimeError):
    """Raised when a check finds violations in data about to be written."""


def require_clean(checks: dict[str, DataFrame]) -> None:
    """Raise if any check DataFrame has a violating row.

    All checks are probed in one job: their violations are unioned as
    (check, detail) rows and at most one is fetched.
    """
    probes = []
    for name, df in checks.items():
        if name == "null_violations":
            df = df.where(F.col("nulls") > 0)
        probes.append(df.select(F.lit(name).alias("check"),
                                F.to_json(F.struct(*df.columns)).alias("detail")))
    bad = union_all(probes).limit(1).collect()
    if bad:
        raise ConstraintViolation(f"{bad[0]['check']}: {bad[0]['detail']}")

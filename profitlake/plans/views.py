"""Publishing the reports as named SQL views.

The warehouse tables are registered in the session catalog as external
Parquet tables (namespace ``warehouse`` and ``staging``), and each report is
a view in the ``mart`` namespace over them.  The views use ``current_date()``,
so they answer as of the day they are queried.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from profitlake.operators.facts import WarehouseStore
from profitlake.schemas import DIM_CUSTOMER, DIM_DATE, DIM_ITEM, FACT, STAGING

SCHEMAS = {"dim_customer": DIM_CUSTOMER, "dim_item": DIM_ITEM, "dim_date": DIM_DATE,
           "fact_sales_profitability": FACT}

MONTH_KEY = T.StructField("month_key", T.IntegerType())

STAGED_LINES = "staging.staged_lines"
SOURCE_TABLES = {
    STAGED_LINES: "staged_lines",
    "warehouse.dim_customer": "dim_customer",
    "warehouse.dim_item": "dim_item",
    "warehouse.dim_date": "dim_date",
    "warehouse.fact_sales_profitability": "fact_sales_profitability",
}

_WH = """
    SELECT f.*, d.full_date
    FROM warehouse.fact_sales_profitability f
    JOIN (SELECT DISTINCT date_key, full_date FROM warehouse.dim_date) d
      ON d.date_key = f.date_key"""

_STATUS = """CASE WHEN {age} > 30 THEN '30+ days'
                  WHEN {age} > 14 THEN '14+ days'
                  ELSE '7+ days' END"""

# The same bound on the fact's own key, which the scan can use to skip data.
_SINCE = "date_key >= CAST(date_format({day}, 'yyyyMMdd') AS INT)"


def _trailing(days: int) -> str:
    """Condition for the last ``days`` days."""
    day = f"date_sub(current_date(), {days})"
    return f"full_date >= {day} AND {_SINCE.format(day=day)}"


_THIS_YEAR = "least(trunc(current_date(), 'week'), trunc(current_date(), 'year'))"

_IMPORTANT = f"""
    SELECT customer_id FROM ({_WH}) wh
    WHERE {_trailing(90)}
    GROUP BY customer_id HAVING sum(sales_amount) >= 3000"""

VIEWS = {
    "vw_staging_customer_item_profitability": f"""
        SELECT cust_code, customer_name, item_code, item_description, invoice_date, invoice_no,
               quantity, price, cost, profit, margin, source_file, created_at
        FROM {STAGED_LINES}""",
    "vw_executive_summary": f"""
        SELECT sum(CASE WHEN full_date = current_date() THEN sales_amount END) AS sales_today,
               sum(CASE WHEN full_date >= trunc(current_date(), 'week') THEN sales_amount END) AS sales_wtd,
               sum(CASE WHEN full_date >= trunc(current_date(), 'month') THEN sales_amount END) AS sales_mtd,
               sum(CASE WHEN full_date >= trunc(current_date(), 'year') THEN sales_amount END) AS sales_ytd
        FROM ({_WH}) wh
        WHERE full_date >= {_THIS_YEAR} AND {_SINCE.format(day=_THIS_YEAR)}""",
    "vw_important_customers": _IMPORTANT,
    "vw_important_customers_lost": f"""
        SELECT c.customer_name, l.last_order_date,
               CAST(datediff(current_date(), l.last_order_date) AS INT) AS days_since_last_order,
               {_STATUS.format(age="datediff(current_date(), l.last_order_date)")} AS status
        FROM (SELECT customer_id, max(full_date) AS last_order_date, sum(sales_amount) AS s
              FROM ({_WH}) wh
              WHERE {_trailing(90)}
              GROUP BY customer_id) l
        JOIN (SELECT DISTINCT * FROM warehouse.dim_customer) c ON c.customer_id = l.customer_id
        WHERE l.s >= 3000 AND datediff(current_date(), l.last_order_date) > 7""",
    "vw_all_customers_lost": f"""
        SELECT c.customer_name, max(p.last_order_date) AS last_order_date,
               CAST(datediff(current_date(), max(p.last_order_date)) AS INT) AS days_since_last_order,
               CAST(sum(p.total_sales) AS DECIMAL(28,4)) AS total_sales
        FROM (SELECT customer_id, max(full_date) AS last_order_date,
                     sum(sales_amount) AS total_sales
              FROM ({_WH}) wh GROUP BY customer_id) p
        JOIN (SELECT DISTINCT * FROM warehouse.dim_customer) c ON c.customer_id = p.customer_id
        GROUP BY c.customer_name
        HAVING datediff(current_date(), max(p.last_order_date)) > 14
        ORDER BY total_sales DESC NULLS FIRST, c.customer_name""",
    "vw_product_dropoff_v2": f"""
        SELECT c.customer_name, i.item_description, p.last_purchase_date,
               CAST(datediff(current_date(), p.last_purchase_date) AS INT) AS days_since_last_purchase,
               {_STATUS.format(age="datediff(current_date(), p.last_purchase_date)")} AS status
        FROM (SELECT customer_id, item_id, count(*) AS n, max(full_date) AS last_purchase_date
              FROM ({_WH}) wh
              WHERE {_trailing(60)}
              GROUP BY customer_id, item_id) p
        JOIN ({_IMPORTANT}) ic ON ic.customer_id = p.customer_id
        JOIN (SELECT DISTINCT * FROM warehouse.dim_customer) c ON c.customer_id = p.customer_id
        JOIN (SELECT DISTINCT * FROM warehouse.dim_item) i ON i.item_id = p.item_id
        WHERE p.n >= 4 AND datediff(current_date(), p.last_purchase_date) > 7""",
}


#: The typed tables with their schema; the fact is partitioned by month.
TYPED_TABLES = {
    "staging.customer_item_profitability": STAGING,
    "warehouse.dim_customer": DIM_CUSTOMER,
    "warehouse.dim_item": DIM_ITEM,
    "warehouse.dim_date": DIM_DATE,
    "warehouse.fact_sales_profitability": T.StructType([*FACT.fields, MONTH_KEY]),
}


class OtherTable(ValueError):
    """A table or view of the wanted name exists, but isn't the wanted one."""


def _columns(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name.lower(), f.dataType.simpleString()) for f in schema.fields]


def create_warehouse(spark: SparkSession, root: str) -> list[str]:
    """Create the three layers and the five typed tables, empty, under ``root``.

    Tables that exist with the same columns stay.  Any other table or view of
    one of the names raises ``OtherTable`` before anything is created.
    Parquet tables store no keys and do not enforce NOT NULL; the quality
    jobs check those rules before every write.
    """
    root = root.rstrip("/")
    for name, schema in TYPED_TABLES.items():
        if spark.catalog.tableExists(name) and (
                spark.catalog.getTable(name).tableType == "VIEW"
                or _columns(spark.table(name).schema) != _columns(schema)):
            raise OtherTable(f"{name} exists as a view or with other columns")
    for ns in ("staging", "warehouse", "mart"):
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {ns} LOCATION '{root}/{ns}.db'")
    for name, schema in TYPED_TABLES.items():
        cols = ", ".join(f"`{column}` {kind}" for column, kind in _columns(schema))
        parts = f"PARTITIONED BY ({MONTH_KEY.name})" if MONTH_KEY in schema.fields else ""
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet {parts} "
                  f"LOCATION '{root}/{name.replace('.', '/')}'")
    return list(TYPED_TABLES)


def forget(spark: SparkSession, name: str) -> None:
    """Take a view or an external table, whose files stay, out of the catalog.

    A managed table would lose its data and raises ``OtherTable``.
    """
    if spark.catalog.tableExists(name):
        kind = spark.catalog.getTable(name).tableType
        if kind == "MANAGED":
            raise OtherTable(f"{name} is a managed table, whose data would go with it")
        spark.sql(f"DROP {'VIEW' if kind == 'VIEW' else 'TABLE'} {name}")


def register_tables(spark: SparkSession, folder: str, catalog_root: str) -> None:
    """Register the tables under ``folder`` as external Parquet tables."""
    for ns in ("staging", "warehouse", "mart"):
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {ns} LOCATION '{catalog_root}/{ns}.db'")
    for qualified, name in SOURCE_TABLES.items():
        forget(spark, qualified)
        location = f"{folder.rstrip('/')}/{name}.parquet"
        spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION '{location}'")


def register_loads(spark: SparkSession, folder: str, store: WarehouseStore) -> None:
    """Let the warehouse tables show the state after the latest loads of ``store``.

    Each becomes a view over the files that are current now, so register again
    after a load.  ``folder`` holds the tables from before the first load.
    """
    for name in ("dim_customer", "dim_item", "dim_date", "fact_sales_profitability"):
        is_fact = name.startswith("fact")
        columns = ", ".join(f.name for f in SCHEMAS[name].fields)
        paths = store.current_paths("fact" if is_fact else name)
        if is_fact or not paths:
            paths = [f"{folder.rstrip('/')}/{name}.parquet", *paths]
        # A load without rows wrote no file that could be read.
        filled = [p for p in paths if spark.read.schema(SCHEMAS[name]).parquet(p).head(1)]
        forget(spark, f"warehouse.{name}")
        spark.sql(f"CREATE VIEW warehouse.{name} AS "
                  + " UNION ALL ".join(f"SELECT {columns} FROM parquet.`{p}`"
                                       for p in filled or paths[:1]))


def publish_views(spark: SparkSession, staged: str = STAGED_LINES) -> list[str]:
    """Create or replace every mart view; return their qualified names.

    ``staged`` names the table with the staged lines.
    """
    names = []
    for name, body in VIEWS.items():
        spark.sql(f"CREATE OR REPLACE VIEW mart.{name} AS {body.replace(STAGED_LINES, staged)}")
        names.append(f"mart.{name}")
    return names


def view_columns(spark: SparkSession, names: list[str]) -> DataFrame:
    """One row per view column: view_name, ordinal, column_name, data_type."""
    rows = [(n.split(".", 1)[1], i + 1, f.name, f.dataType.simpleString())
            for n in names for i, f in enumerate(spark.table(n).schema.fields)]
    return spark.createDataFrame(
        rows, "view_name string, ordinal int, column_name string, data_type string")


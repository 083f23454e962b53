"""Table schemas and the fixed-width report layout."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 4)
TOTAL = T.DecimalType(28, 4)

# The twelve business fields of a sales line, in report and CSV order.
LINE_FIELDS = [
    "cust_code", "customer_name", "item_code", "item_description",
    "invoice_date", "invoice_no", "quantity", "price", "amount",
    "cost", "profit", "margin",
]
MEASURE_FIELDS = ["quantity", "price", "amount", "cost", "profit", "margin"]

SALES_LINE = T.StructType(
    [T.StructField(name, T.StringType()) for name in LINE_FIELDS[:4]]
    + [T.StructField("invoice_date", T.DateType()),
       T.StructField("invoice_no", T.StringType())]
    + [T.StructField(name, MONEY) for name in MEASURE_FIELDS]
)

# The normalized CSV: the twelve fields plus the export's base name.
CSV_LINE = T.StructType(SALES_LINE.fields + [T.StructField("source_file", T.StringType())])

STAGING = T.StructType(
    [T.StructField("id", T.LongType())]
    + CSV_LINE.fields
    + [T.StructField("created_at", T.TimestampType())]
)

DIM_CUSTOMER = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("cust_code", T.StringType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

DIM_ITEM = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("item_code", T.StringType()),
    T.StructField("item_description", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

DIM_DATE = T.StructType([
    T.StructField("date_key", T.IntegerType()),
    T.StructField("full_date", T.DateType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("month_name", T.StringType()),
    T.StructField("quarter", T.IntegerType()),
])

FACT = T.StructType([
    T.StructField("sales_id", T.LongType()),
    T.StructField("date_key", T.IntegerType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("invoice_no", T.StringType()),
    T.StructField("quantity", MONEY),
    T.StructField("unit_price", MONEY),
    T.StructField("sales_amount", MONEY),
    T.StructField("cost_amount", MONEY),
    T.StructField("profit_amount", MONEY),
    T.StructField("margin_pct", MONEY),
    T.StructField("source_file", T.StringType()),
    T.StructField("load_timestamp", T.TimestampNTZType()),
])

FACT_COLUMNS = [f.name for f in FACT.fields]


@dataclass(frozen=True)
class ReportLayout:
    """Where each field sits on a printed report line.

    ``fields`` holds (name, 1-based start, length); a length of ``None`` runs
    to the end of the line.  ``banners`` are the prefixes that mark page
    headers, column titles and the report total, tested on the stripped line.
    The line that starts with ``total_prefix`` ends with the sum of all amounts;
    lines that start with ``title_prefix`` hold the column titles.
    """

    fields: tuple[tuple[str, int, int | None], ...]
    banners: tuple[str, ...]
    preview_chars: int = 120
    total_prefix: str = "Rpt Total:"
    title_prefix: str = "Cust Code"
    date_fields: tuple[str, ...] = ("invoice_date",)
    number_fields: tuple[str, ...] = field(default=tuple(MEASURE_FIELDS))


# Field positions of the customer-item profitability report (character
# offsets, 1-based start and width; margin runs to the end of the line).
PROFITABILITY_REPORT = ReportLayout(
    fields=(
        ("cust_code", 1, 11),
        ("customer_name", 12, 42),
        ("item_code", 54, 17),
        ("item_description", 71, 32),
        ("invoice_date", 103, 14),
        ("invoice_no", 117, 9),
        ("quantity", 126, 15),
        ("price", 141, 15),
        ("amount", 156, 15),
        ("cost", 171, 15),
        ("profit", 186, 15),
        ("margin", 201, None),
    ),
    # Prefixes of the report's non-data lines: title, period, option banners,
    # column header and the report total.
    banners=(
        "Customer Item Profitability",
        "From ",
        "Alphabetical Order",
        "Inactive Skipped",
        "All Customers",
        "By Item",
        "Full Line Item Detail",
        "Canadian Dollars",
        "Marketing Costs Not Included",
        "Cust Code",
        "Rpt Total:",
    ),
)

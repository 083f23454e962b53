"""Runnable jobs: each reads the tables under one folder and returns a DataFrame.

Every function here takes ``(spark, folder)`` plus keyword parameters, reads
``<folder>/<table>.parquet`` and hands the DataFrames to the library's plan
builders.  Defaults are the standard reporting run: ``as_of`` is today for
the live mart views, and period reports cover 2026 through November, the
last month the warehouse holds whole (it holds loads made before December).
Jobs that write take ``out_dir``; by default they write under the session's
shared checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profitlake.operators import (dimensions, facts, graph, layout, numbering, quality, rebuild, sketches,
                                  versions)
from profitlake.plans import (affinity, customers, first_load, lookups, mart, models, pricing, profitability,
                              restatements, returns, running_totals, views)
from profitlake.schemas import FACT
from profitlake.session import ensure_checkpoint_dir, scratch_path
from profitlake.sources import csv_export, landing, overlaps, reports, staging
from profitlake.tables import Warehouse

PERIOD_START = "2026-01-01"
PERIOD_END = "2026-11-30"
CLOSE_DATE = "2026-11-30"
# Loads lag invoices, so the warehouse holds October 2026 whole but not November.
LAST_WHOLE_MONTH = "2026-10-31"
# Staging loads made from this instant on (UTC) are the batch the warehouse lacks.
BATCH_SINCE = "2026-12-01 00:00:00+00:00"
# Exports written from this instant on are new to the daily run.
NEW_EXPORTS_SINCE = "2027-01-08 00:00:00+00:00"
TREND_FIRST_MONTH = "2021-01"
TREND_LAST_MONTH = "2026-11"
COMPARE_MONTH = (2026, 10)
# Standing lookups: invoice numbers ending in these digits, and the largest
# account, whose history the service desk pulls most often.
LOOKUP_INVOICE_SUFFIX = "77"
SERVICE_CUSTOMER = "TIDE001"
# Lines drawn per export file for the audit, and the seed that makes the draw repeatable.
AUDIT_SAMPLE_SIZE = 20
AUDIT_SEED = 20261201


def staging_lines_view(spark: SparkSession, folder: str) -> DataFrame:
    """Every staged line without its id and amount."""
    return mart.staging_lines(Warehouse(spark, folder).staged_lines)


def executive_summary(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Sales today and week, month and year to date."""
    w = Warehouse(spark, folder)
    return mart.executive_summary(w.fact, w.dim_date, as_of)


def important_customers(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Customers whose trailing 90-day net sales reach 3000."""
    w = Warehouse(spark, folder)
    return mart.important_customers(w.fact, w.dim_date, as_of)


def important_customers_lost(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Important customers whose last order is more than a week old."""
    w = Warehouse(spark, folder)
    return mart.important_customers_lost(w.fact, w.dim_date, w.dim_customer, as_of)


def all_customers_lost(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Customer names idle for more than two weeks, largest lifetime sales first."""
    w = Warehouse(spark, folder)
    return mart.all_customers_lost(w.fact, w.dim_date, w.dim_customer, as_of)


def product_dropoff(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Items important customers bought often lately but have stopped buying."""
    w = Warehouse(spark, folder)
    return mart.product_dropoff(w.fact, w.dim_date, w.dim_customer, w.dim_item, as_of)


def dropoff_by_item(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Per item, how many important customers dropped it, by how long."""
    w = Warehouse(spark, folder)
    return mart.dropoff_by_item(w.fact, w.dim_date, w.dim_customer, w.dim_item, as_of)


def lost_customers_by_month(spark: SparkSession, folder: str,
                            first_month: str = TREND_FIRST_MONTH,
                            last_month: str = TREND_LAST_MONTH) -> DataFrame:
    """The lapsed-important-customer report at each month end, counted by status."""
    w = Warehouse(spark, folder)
    return mart.lost_customers_by_month(w.fact, w.dim_date, w.dim_customer,
                                        first_month, last_month)


def executive_summary_series(spark: SparkSession, folder: str, start: str = PERIOD_START,
                             end: str = PERIOD_END) -> DataFrame:
    """The executive summary for every day of a date range."""
    w = Warehouse(spark, folder)
    return mart.executive_summary_series(w.fact, w.dim_date, start, end)


def report_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every decoded, numbered line of every readable report export."""
    return reports.read_report_lines(Warehouse(spark, folder).report_files)


def report_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed sales lines parsed from the report exports."""
    return reports.accepted_lines(reports.parse_reports(Warehouse(spark, folder).report_files))


def report_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Report lines that fail parsing, with the first failing field and a preview."""
    return reports.rejected_lines(reports.parse_reports(Warehouse(spark, folder).report_files))


def ingest_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per export: readable or not, lines read, skipped, accepted and rejected."""
    files = Warehouse(spark, folder).report_files
    return reports.ingest_summary(files, reports.parse_reports(files))


def normalized_csv_export(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write accepted lines as the normalized CSV, then read the folder back."""
    path = out_dir or scratch_path(spark, "normalized-csv")
    sales = report_ingest(spark, folder)
    csv_export.write_normalized_csv(sales, path)
    return csv_export.read_normalized_csv(spark, path)


def staging_append(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Append the parsed export lines to staging; return the whole table after."""
    path = out_dir or scratch_path(spark, "staging-append")
    w = Warehouse(spark, folder)
    return staging.append_staging(w.staged_lines, report_ingest(spark, folder), path)


def overlapping_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of exports that repeat part of each other, with line ranges and sales."""
    return overlaps.overlapping_exports(Warehouse(spark, folder).report_files)


def duplicate_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of byte-identical report exports."""
    return landing.duplicate_exports(Warehouse(spark, folder).report_files)


def _base(w: Warehouse) -> dict[str, DataFrame]:
    return {"dim_customer": w.dim_customer, "dim_item": w.dim_item, "dim_date": w.dim_date,
            "fact_sales_profitability": w.fact}


def upsert_customers(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Customer dimension after a type-1 upsert from all staged lines, as a new version."""
    w = Warehouse(spark, folder)
    root = out_dir or scratch_path(spark, "dim-customer")
    versions.write_version(dimensions.upsert_customers(w.dim_customer, w.staged_lines), root)
    return versions.read_latest(spark, root)


def upsert_items(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Item dimension after a type-1 upsert from all staged lines, as a new version."""
    w = Warehouse(spark, folder)
    root = out_dir or scratch_path(spark, "dim-item")
    versions.write_version(dimensions.upsert_items(w.dim_item, w.staged_lines), root)
    return versions.read_latest(spark, root)


def extend_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Date dimension with rows for staged invoice dates it lacks."""
    w = Warehouse(spark, folder)
    return dimensions.extend_dates(w.dim_date, w.staged_lines)


def load_facts(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Fact rows that all staged lines yield against the upserted dimensions.

    Nothing is written unless every loading line has an invoice number.  The
    number of lines dropped is stored beside the facts, in ``dropped``.
    """
    w = Warehouse(spark, folder)
    root = out_dir or scratch_path(spark, "load-facts")
    ensure_checkpoint_dir(spark)
    customers = dimensions.upsert_customers(w.dim_customer, w.staged_lines).checkpoint()
    items = dimensions.upsert_items(w.dim_item, w.staged_lines).checkpoint()
    top = w.fact.agg(F.max("sales_id")).first()[0] or 0
    load = facts.load_facts(w.staged_lines, customers, items, int(top))
    versions.write_version(customers, f"{root}/dim_customer")
    versions.write_version(items, f"{root}/dim_item")
    versions.write_version(spark.range(1).select(F.lit(load.dropped).alias("dropped")),
                           f"{root}/dropped")
    versions.write_version(load.facts, f"{root}/fact")
    return versions.read_latest(spark, f"{root}/fact", FACT)


def warehouse_load(spark: SparkSession, folder: str, since: str = BATCH_SINCE,
                   out_dir: str | None = None) -> DataFrame:
    """Load the staging batch since ``since``; return the fact table afterwards."""
    w = Warehouse(spark, folder)
    store = facts.WarehouseStore(spark, out_dir or scratch_path(spark, "warehouse"), _base(w))
    facts.warehouse_load(store, w.staged_lines, since)
    return store.fact()


def batch_reload(spark: SparkSession, folder: str, since: str = BATCH_SINCE,
                 out_dir: str | None = None) -> DataFrame:
    """Run the batch load twice, as after a retry; return the fact table after."""
    w = Warehouse(spark, folder)
    store = facts.WarehouseStore(spark, out_dir or scratch_path(spark, "warehouse"), _base(w))
    facts.warehouse_load(store, w.staged_lines, since)
    facts.warehouse_load(store, w.staged_lines, since)
    return store.fact()


def warehouse_rebuild(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild the star schema from all of staging, each invoice once; return its labelled facts."""
    w, root = Warehouse(spark, folder), out_dir or scratch_path(spark, "rebuilt-warehouse")
    rebuild.rebuild_warehouse(w.staged_lines, _base(w), root)
    return rebuild.labelled_facts(rebuild.read_warehouse(spark, root))


def warehouse_first_load(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Set up the typed tables, fill them from the exports and publish the views; return the labelled facts."""
    first_load.first_load(Warehouse(spark, folder).report_files, out_dir or scratch_path(spark, "first-load"))
    return rebuild.labelled_facts(first_load.warehouse_tables(spark))


def null_violations(spark: SparkSession, folder: str) -> DataFrame:
    """NOT NULL violations per checked warehouse column."""
    return quality.null_violations(_base(Warehouse(spark, folder)))


def key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated primary and unique key values of staging and the warehouse."""
    w = Warehouse(spark, folder)
    return quality.key_violations({"staged_lines": w.staged_lines, **_base(w)})


def orphan_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows whose date, customer or item key has no dimension row."""
    w = Warehouse(spark, folder)
    return quality.orphan_facts(w.fact, _base(w))


def duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Fact lines repeated on date, customer, item, invoice and amount."""
    return quality.duplicate_lines(Warehouse(spark, folder).fact)


def invoice_number_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of invoice numbers that the warehouse lacks, with the dates around them."""
    w = Warehouse(spark, folder)
    return numbering.invoice_number_gaps(w.fact, w.dim_date)


def unloadable_staged_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Staged lines that cannot load, with the first reason."""
    w = Warehouse(spark, folder)
    return quality.unloadable_staged_lines(w.staged_lines, w.dim_customer, w.dim_item)


def staging_fact_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per export name: staged lines and sales against fact lines and sales."""
    w = Warehouse(spark, folder)
    return quality.staging_fact_reconciliation(w.staged_lines, w.fact)


def export_invoice_check(spark: SparkSession, folder: str, until: str = BATCH_SINCE) -> DataFrame:
    """Invoices missing, loaded twice or with other amounts, against the exports written before ``until``."""
    w = Warehouse(spark, folder)
    files = w.report_files.where(F.col("modified_at") < F.lit(until).cast("timestamp"))
    return quality.export_invoice_check(files, reports.parse_reports(files), w.fact)


def measure_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Fact lines whose amount, profit or margin disagree with the other measures."""
    return quality.measure_consistency(Warehouse(spark, folder).fact)


def staging_profile(spark: SparkSession, folder: str) -> DataFrame:
    """NULLs, distinct values, min and max of every staging column."""
    return quality.column_profile(Warehouse(spark, folder).staged_lines)


def customer_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Customer codes staged under several names, with the name kept."""
    return quality.customer_name_conflicts(Warehouse(spark, folder).staged_lines)


def customer_name_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every name each customer code has had in staging, with when."""
    return quality.customer_name_history(Warehouse(spark, folder).staged_lines)


def late_and_future_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Staged lines loaded long after their date, or dated after their load."""
    return quality.late_and_future_lines(Warehouse(spark, folder).staged_lines)


def write_for_lookup(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Rewrite the fact laid out for month, customer, item and invoice reads."""
    path = out_dir or scratch_path(spark, "fact-lookup")
    layout.write_for_lookup(Warehouse(spark, folder).fact, path)
    return layout.read_for_lookup(spark, path)


def write_staging_for_lookup(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Rewrite staging laid out for reads by date, invoice, customer and item."""
    path = out_dir or scratch_path(spark, "staging-lookup")
    layout.write_staging_for_lookup(Warehouse(spark, folder).staged_lines, path)
    return layout.read_staging_for_lookup(spark, path)


def export_control_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Each export's printed total against the sum of its accepted lines."""
    return reports.control_totals(Warehouse(spark, folder).report_files)


def daily_refresh(spark: SparkSession, folder: str, new_since: str = NEW_EXPORTS_SINCE,
                  since: str = BATCH_SINCE, start: str = "2026-12-01", end: str = "2027-01-09",
                  out_dir: str | None = None) -> DataFrame:
    """The whole daily run, ending in the executive summary of every day in a range.

    Exports written since ``new_since`` are parsed and staged, copies and
    exports staged by an earlier run left out; rejected lines are set aside.  The
    staging loads made since ``since``, new ones included, replace what earlier runs
    loaded of them; lines that can't load are set aside with their reason.  The
    report views then read the warehouse as loaded.
    """
    w, root = Warehouse(spark, folder), out_dir or scratch_path(spark, "daily")
    added = f"{root}/staged"
    new = landing.first_copies(w.report_files).where(
        F.col("modified_at") >= F.lit(new_since).cast("timestamp"))
    if versions.exists(spark, added):
        done = spark.read.schema("export string").parquet(added).distinct()
        new = new.join(done, F.col("path") == F.col("export"), "left_anti")
    staged = staging.add_exports(w.staged_lines, new, added, f"{root}/rejected")
    store = facts.WarehouseStore(spark, f"{root}/warehouse", _base(w))
    facts.warehouse_load(store, staged, since, need_invoice=False, renew=True)
    views.register_tables(spark, folder, f"{root}/catalog")
    views.register_loads(spark, folder, store)
    views.publish_views(spark)
    return mart.executive_summary_series(store.fact(), store.dim_date(), start, end)


def credits_matched_to_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Every credit line with the sale it most likely reverses."""
    w = Warehouse(spark, folder)
    return returns.credits_matched_to_sales(w.fact, w.dim_date)


def sales_restatements(spark: SparkSession, folder: str, first: str = "2021-01-31",
                       last: str = "2026-12-31") -> DataFrame:
    """Sales of every month as known at each month end, and what changed since the one before."""
    return restatements.sales_restatements(Warehouse(spark, folder).staged_lines, first, last)


def report_totals_update(spark: SparkSession, folder: str, since: str = BATCH_SINCE,
                         out_dir: str | None = None) -> DataFrame:
    """Sales to date and lost customers after every load: history first, then the batch since ``since``."""
    staged, root = Warehouse(spark, folder).staged_lines, out_dir or scratch_path(spark, "report-totals")
    running_totals.update_totals(staged.where(F.col("created_at") < F.lit(since).cast("timestamp")), root)
    return running_totals.update_totals(staged, root)


def customer_price_level(spark: SparkSession, folder: str, from_date: str = PERIOD_START,
                         to_date: str = PERIOD_END) -> DataFrame:
    """What each customer paid against the typical prices of the same items and months."""
    w = Warehouse(spark, folder)
    return pricing.customer_price_level(w.fact, w.dim_date, from_date, to_date)


def publish_report_views(spark: SparkSession, folder: str, catalog_root: str | None = None) -> DataFrame:
    """Register the tables and publish the mart views; list the views' columns."""
    views.register_tables(spark, folder, catalog_root or scratch_path(spark, "catalog"))
    return views.view_columns(spark, views.publish_views(spark))


def customer_item_profitability(spark: SparkSession, folder: str, from_date: str = PERIOD_START,
                                to_date: str = PERIOD_END) -> DataFrame:
    """Quantity, sales, cost, profit and margin per customer and item over a period."""
    w = Warehouse(spark, folder)
    return profitability.customer_item_profitability(w.fact, w.dim_date, w.dim_customer,
                                                     w.dim_item, from_date, to_date)


def customer_profitability(spark: SparkSession, folder: str, from_date: str = PERIOD_START,
                           to_date: str = PERIOD_END) -> DataFrame:
    """Sales, cost, profit, margin, lines and invoices per customer over a period."""
    w = Warehouse(spark, folder)
    return profitability.customer_profitability(w.fact, w.dim_date, w.dim_customer,
                                                from_date, to_date)


def item_profitability(spark: SparkSession, folder: str, from_date: str = PERIOD_START,
                       to_date: str = PERIOD_END) -> DataFrame:
    """Quantity, sales, cost, profit, margin and buyers per item over a period."""
    w = Warehouse(spark, folder)
    return profitability.item_profitability(w.fact, w.dim_date, w.dim_item, from_date, to_date)


def monthly_sales_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sales, cost, profit, credits and activity counts."""
    w = Warehouse(spark, folder)
    return profitability.monthly_sales_trend(w.fact, w.dim_date)


def sales_by_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Sales and profit by month with quarter, year and total subtotals."""
    w = Warehouse(spark, folder)
    return profitability.sales_by_calendar(w.fact, w.dim_date)


def invoice_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Totals per invoice number across the warehouse."""
    w = Warehouse(spark, folder)
    return profitability.invoice_totals(w.fact, w.dim_date)


def loss_making_lines(spark: SparkSession, folder: str, from_date: str = PERIOD_START,
                      to_date: str = PERIOD_END) -> DataFrame:
    """Every line sold at a loss in a period, with labels."""
    w = Warehouse(spark, folder)
    return profitability.loss_making_lines(w.fact, w.dim_date, w.dim_customer, w.dim_item,
                                           from_date, to_date)


def top_items_per_customer(spark: SparkSession, folder: str, from_date: str = PERIOD_START,
                           to_date: str = PERIOD_END, k: int = 5) -> DataFrame:
    """Each customer's best-selling items over a period."""
    w = Warehouse(spark, folder)
    return profitability.top_items_per_customer(w.fact, w.dim_date, from_date, to_date, k)


def top_customers_by_profit(spark: SparkSession, folder: str, from_date: str = PERIOD_START,
                            to_date: str = PERIOD_END, k: int = 20) -> DataFrame:
    """The most profitable customers over a period."""
    w = Warehouse(spark, folder)
    return profitability.top_customers_by_profit(w.fact, w.dim_date, w.dim_customer,
                                                 from_date, to_date, k)


def item_abc_classification(spark: SparkSession, folder: str, from_date: str = PERIOD_START,
                            to_date: str = PERIOD_END) -> DataFrame:
    """Pareto (ABC) classes of items by share of period sales."""
    w = Warehouse(spark, folder)
    return profitability.item_abc_classification(w.fact, w.dim_date, from_date, to_date)


def period_over_period(spark: SparkSession, folder: str, year: int = COMPARE_MONTH[0],
                       month: int = COMPARE_MONTH[1]) -> DataFrame:
    """Per customer, a month's sales against the same month a year earlier."""
    w = Warehouse(spark, folder)
    return customers.period_over_period(w.fact, w.dim_date, year, month)


def rolling_90_day_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer and purchase day, the day's and the trailing 90 days' sales."""
    w = Warehouse(spark, folder)
    return customers.rolling_90_day_sales(w.fact, w.dim_date)


def customer_rfm(spark: SparkSession, folder: str, as_of: str = CLOSE_DATE) -> DataFrame:
    """Recency, frequency and monetary value per customer."""
    w = Warehouse(spark, folder)
    return customers.customer_rfm(w.fact, w.dim_date, as_of)


def customer_win_backs(spark: SparkSession, folder: str, until: str = CLOSE_DATE) -> DataFrame:
    """Each time an important customer was lost, whether they came back and what they spent then."""
    w = Warehouse(spark, folder)
    return customers.customer_win_backs(w.fact, w.dim_date, until)


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly retention of first-purchase cohorts."""
    w = Warehouse(spark, folder)
    return customers.customer_cohort_retention(w.fact, w.dim_date)


def new_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """New customers per month and their first-month sales."""
    w = Warehouse(spark, folder)
    return customers.new_customers_by_month(w.fact, w.dim_date)


def customer_lifetime_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Lifetime activity, sales and profit per customer."""
    w = Warehouse(spark, folder)
    return customers.customer_lifetime_summary(w.fact, w.dim_date, w.dim_customer)


def purchase_gap_overdue(spark: SparkSession, folder: str, as_of: str = CLOSE_DATE) -> DataFrame:
    """Customer-item pairs overdue against their usual reorder interval."""
    w = Warehouse(spark, folder)
    return customers.purchase_gap_overdue(w.fact, w.dim_date, as_of)


def price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every change in the unit price a customer paid for an item."""
    w = Warehouse(spark, folder)
    return customers.price_changes(w.fact, w.dim_date)


def invoice_lookup(spark: SparkSession, folder: str,
                   suffix: str = LOOKUP_INVOICE_SUFFIX) -> DataFrame:
    """Warehouse lines of the invoice numbers ending in ``suffix``, with labels."""
    w = Warehouse(spark, folder)
    wanted = lookups.invoices_ending_with(w.fact, suffix)
    return lookups.invoice_lookup(w.fact, w.dim_date, w.dim_customer, w.dim_item, wanted)


def customer_item_history(spark: SparkSession, folder: str,
                          cust_code: str = SERVICE_CUSTOMER) -> DataFrame:
    """Purchase history of one customer code for each item code it has bought."""
    w = Warehouse(spark, folder)
    requests = lookups.items_bought_by(w.fact, w.dim_customer, w.dim_item, cust_code)
    return lookups.customer_item_history(w.fact, w.dim_date, w.dim_customer, w.dim_item, requests)


def approx_distinct_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct buying customers per month."""
    w = Warehouse(spark, folder)
    return sketches.approx_distinct_customers_by_month(w.fact, w.dim_date)


def approx_margin_quantiles_by_item(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of line margin per item."""
    return sketches.approx_margin_quantiles_by_item(Warehouse(spark, folder).fact)


def approx_heavy_hitter_items(spark: SparkSession, folder: str) -> DataFrame:
    """Items holding at least one percent of all warehouse lines."""
    return sketches.heavy_hitter_items(Warehouse(spark, folder).fact)


def invoice_membership_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Staged invoice numbers flagged when they may already be in the warehouse."""
    w = Warehouse(spark, folder)
    return sketches.membership_flags(w.staged_lines, w.fact, "invoice_no")


def audit_sample(spark: SparkSession, folder: str, n: int = AUDIT_SAMPLE_SIZE,
                 seed: int = AUDIT_SEED) -> DataFrame:
    """A seeded random audit sample of staged lines from every export file."""
    return sketches.sample_per_group(Warehouse(spark, folder).staged_lines, "source_file", n, seed)


def customer_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Customer codes that probably denote one business, linked through names."""
    w = Warehouse(spark, folder)
    return graph.customer_identity_clusters(w.staged_lines, w.dim_customer)


def churn_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Risk that each active customer stops ordering in the next 60 days."""
    w = Warehouse(spark, folder)
    return models.churn_risk(w.fact, w.dim_date, check_from=None, check_to=None).scores


def churn_model_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The churn model's area under the ROC curve on the months after scoring."""
    w = Warehouse(spark, folder)
    model = models.churn_risk(w.fact, w.dim_date)
    return model.scores.agg(F.count(F.lit(1)).alias("scored_customers")).select(
        F.lit(model.auc).cast("double").alias("auc"), "scored_customers")


def customer_segments(spark: SparkSession, folder: str, as_of: str = CLOSE_DATE) -> DataFrame:
    """Customer segments by recency, frequency, spend and margin."""
    w = Warehouse(spark, folder)
    return models.customer_segments(w.fact, w.dim_date, as_of)


def sales_forecast(spark: SparkSession, folder: str, last_month: str = LAST_WHOLE_MONTH) -> DataFrame:
    """Next month's sales forecast per customer and per item."""
    w = Warehouse(spark, folder)
    return models.sales_forecast(w.fact, w.dim_date, last_month)


def item_recommendations(spark: SparkSession, folder: str, as_of: str = CLOSE_DATE) -> DataFrame:
    """Items each customer is likely to buy, from similar customers' purchases."""
    w = Warehouse(spark, folder)
    return models.item_recommendations(w.fact, w.dim_date, as_of)


def margin_anomaly_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Invoice lines whose margin is unusual for the item, customer and month."""
    w = Warehouse(spark, folder)
    return models.margin_anomalies(w.fact, w.dim_date)


def item_pair_affinity(spark: SparkSession, folder: str, from_date: str = PERIOD_START,
                       to_date: str = PERIOD_END, min_invoices: int = 20) -> DataFrame:
    """Item pairs often bought on the same invoice, with support and confidence."""
    w = Warehouse(spark, folder)
    return affinity.item_pair_affinity(w.fact, w.dim_date, from_date, to_date, min_invoices)


def customer_margin_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Customer-item months whose margin fell well below the pair's recent norm."""
    w = Warehouse(spark, folder)
    return customers.customer_margin_drift(w.fact, w.dim_date)


def margin_bridge_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per month, the profit change against the prior month split into price, cost and mix."""
    w = Warehouse(spark, folder)
    return profitability.margin_bridge_by_month(w.fact, w.dim_date)

"""Physical plans: built-ins only, filters pushed into scans, no needless shuffles."""

import contextlib
import io

import pytest

from profitlake import jobs
from profitlake.operators import layout


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


REPORTS = ["executive_summary", "important_customers_lost", "all_customers_lost",
           "product_dropoff", "customer_item_profitability", "customer_profitability",
           "monthly_sales_trend", "sales_by_calendar", "rolling_90_day_sales", "customer_rfm",
           "price_changes", "top_customers_by_profit", "report_ingest", "report_rejects",
           "ingest_summary", "unloadable_staged_lines", "measure_consistency",
           "customer_margin_drift", "margin_bridge_by_month", "lost_customers_by_month",
           "executive_summary_series", "staging_profile", "invoice_lookup",
           "approx_distinct_customers_by_month", "audit_sample"]


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_evaluation(spark, tiny, name):
    text = plan(getattr(jobs, name)(spark, tiny))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_trailing_window_reaches_the_fact_scan(spark, tiny):
    text = plan(jobs.important_customers_lost(spark, tiny))
    scan = [ln for ln in text.splitlines() if "PushedFilters" in ln and "date_key" in ln]
    assert any("GreaterThanOrEqual(date_key" in ln for ln in scan)


def test_fact_scan_reads_only_needed_columns(spark, tiny):
    text = plan(jobs.executive_summary(spark, tiny))
    schemas = [ln for ln in text.splitlines() if "ReadSchema" in ln and "sales_amount" in ln]
    assert schemas and all("customer_id" not in ln and "invoice_no" not in ln for ln in schemas)


def test_report_parsing_does_not_shuffle(spark, tiny):
    text = plan(jobs.report_ingest(spark, tiny))
    nodes = [ln for ln in text.splitlines() if ln.lstrip(" :+-").startswith("Exchange (")]
    # at most the spread of whole exports by path before decoding; lines never shuffle
    assert len(nodes) <= 1
    if nodes:
        assert "hashpartitioning(path" in text


def test_lookup_layout_prunes(spark, tiny):
    path = spark.conf.get("spark.checkpoint.dir") + "/lookup-plan"
    df = jobs.write_for_lookup(spark, tiny, out_dir=path)
    month = plan(df.where("month_key = 202601"))
    assert "PartitionFilters: [isnotnull(month_key" in month and "202601" in month
    inv = plan(df.where("invoice_no = '000100280'"))
    assert "PushedFilters: [IsNotNull(invoice_no), EqualTo(invoice_no,000100280)]" in inv
    sample = df.where("invoice_no = '000100280'").collect()
    fact = spark.read.parquet(f"{tiny}/fact_sales_profitability.parquet")
    assert len(sample) == fact.where("invoice_no = '000100280'").count()


def test_results_do_not_depend_on_partitioning(spark, tiny):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(map(tuple, jobs.customer_profitability(spark, tiny).collect()), key=repr)
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = sorted(map(tuple, jobs.customer_profitability(spark, tiny).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_lookup_writer_options():
    assert layout.LOOKUP_OPTIONS["parquet.bloom.filter.enabled#invoice_no"] == "true"


@pytest.mark.parametrize("name,column", [
    ("all_customers_lost", "total_sales"), ("executive_summary_series", "sales_wtd"),
    ("period_over_period", "change"), ("rolling_90_day_sales", "sales_90d"),
    ("new_customers_by_month", "first_month_sales"), ("executive_summary", "sales_ytd"),
    ("customer_profitability", "sales")])
def test_money_totals_are_decimal_28_4(spark, tiny, name, column):
    df = getattr(jobs, name)(spark, tiny)
    assert df.schema[column].dataType.simpleString() == "decimal(28,4)"


def test_scale_settings_name_real_spark_classes(spark):
    from profitlake.session import SCALE_CONF

    cls = SCALE_CONF["spark.sql.streaming.stateStore.providerClass"]
    assert spark.sparkContext._jvm.java.lang.Class.forName(cls).getName() == cls

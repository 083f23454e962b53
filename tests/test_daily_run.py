"""The daily run, control totals and the staging layout."""

from decimal import Decimal

from pyspark.sql import functions as F

from duck import canonical
from profitlake import jobs
from profitlake.operators import facts
from profitlake.sources import staging
from profitlake.tables import Warehouse


def test_an_export_of_the_next_day_reaches_the_warehouse(spark, tiny, tmp_path, catalog):
    """Two daily runs over one folder, between which a made-up export lands."""
    folder, root = str(tmp_path / "tables"), str(tmp_path / "daily")
    for name in ("staged_lines", "dim_customer", "dim_item", "dim_date", "fact_sales_profitability"):
        spark.read.parquet(f"{tiny}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    exports = spark.read.parquet(f"{tiny}/report_files.parquet")
    exports.write.parquet(f"{folder}/report_files.parquet")
    before = jobs.daily_refresh(spark, folder, out_dir=root).collect()
    loaded = spark.table("warehouse.fact_sales_profitability").count()

    known = Warehouse(spark, tiny).staged_lines.dropna(subset=["cust_code", "item_code"]).first()
    bad = export(line("1.00", known.cust_code, known.item_code, "Feb 30, 2026"))
    good = [line("100.25", known.cust_code, known.item_code, "Jan  9, 2027"),
            line("7.00", known.cust_code, known.item_code, "Jan  9, 2027", invoice=""),
            line("8.00", "", known.item_code, "Jan  9, 2027")]
    late = spark.createDataFrame(
        [("/landing/late.txt", "2027-01-09 05:00:00", export(*good)), ("/landing/bad.txt", "2027-01-09 06:00:00", bad)],
        "path string, at string, content binary")
    (late.select("path", F.col("at").cast("timestamp").alias("modified_at"),
                 F.octet_length("content").cast("long").alias("length"), "content")
     .write.mode("append").parquet(f"{folder}/report_files.parquet"))
    for _ in range(2):
        after = jobs.daily_refresh(spark, folder, out_dir=root).collect()
        assert spark.table("warehouse.fact_sales_profitability").count() == loaded + 1
        last = [{r.as_of.isoformat(): r.sales_today for r in rows}["2027-01-09"] for rows in (before, after)]
        assert (last[1] or 0) - (last[0] or 0) == Decimal("100.25")
    rejected = staging.read_rejects(spark, f"{root}/rejected").where("source_file = 'bad.txt'").collect()
    assert [(r.line_no, r.error_field) for r in rejected] == [(1, "invoice_date")]
    aside = facts.WarehouseStore(spark, f"{root}/warehouse", {}).set_aside()
    assert {r.reason for r in aside.where("source_file = 'late.txt'").collect()} == {
        "no_invoice_number", "no_customer_code"}


def line(amount, customer="C1", item="I1", date="Mar  9, 2026", invoice="1"):
    """A made-up report line."""
    cut = [(customer, 11), ("Name", 42), (item, 17), ("Item", 32), (date, 14), (invoice, 9),
           ("1", 15), ("1", 15), (amount, 15), ("1", 15), ("1", 15), ("1", 5)]
    return "".join(text.ljust(width) for text, width in cut)


def export(*lines):
    return bytearray(b"\xff\xfe" + "\r\n".join(lines).encode("utf-16-le"))


def test_staging_layout_keeps_every_row(spark, tiny):
    staged, got = Warehouse(spark, tiny).staged_lines, jobs.write_staging_for_lookup(spark, tiny)
    assert got.columns == staged.columns
    assert canonical(got.collect()) == canonical(staged.collect())

"""Warehouse load scenarios on small batches.

Customers, items, invoices and amounts here are made up for the test.
"""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from profitlake.operators import dimensions, facts, quality
from profitlake.schemas import DIM_CUSTOMER, DIM_DATE, DIM_ITEM, FACT, STAGING

T0 = dt.datetime(2026, 1, 5, 9, 0, tzinfo=dt.timezone.utc)


def staged(spark, rows, created_at, first_id=1):
    """Staging rows from (cust_code, name, item_code, desc, date, invoice, amount)."""
    out = []
    for i, (cc, name, ic, desc, day, inv, amount) in enumerate(rows):
        amt = None if amount is None else Decimal(amount)
        out.append((first_id + i, cc, name, ic, desc, day, inv, Decimal(1), amt, amt,
                    amt, Decimal(0), Decimal(0), "report.txt", created_at))
    return spark.createDataFrame(out, STAGING)


def empty(spark, schema):
    return spark.createDataFrame([], schema)


@pytest.fixture
def store(spark):
    root = tempfile.mkdtemp(prefix="wh-", dir=spark.conf.get("spark.checkpoint.dir"))
    base = {"dim_customer": empty(spark, DIM_CUSTOMER), "dim_item": empty(spark, DIM_ITEM),
            "dim_date": empty(spark, DIM_DATE), "fact_sales_profitability": empty(spark, FACT)}
    return facts.WarehouseStore(spark, root, base)


D1 = dt.date(2026, 1, 2)
B1 = [("C1", "Alpha", "I1", "Widget", D1, "0001", "10"),
      ("C2", "Beta", "I1", "Widget", D1, "0002", "20")]


def load(store, df, batch):
    return facts.load_batch(store, df, batch)


def customers(store):
    return {r.cust_code: r for r in store.dim_customer().collect()}


def test_rename_keeps_id_and_adds_new_codes(spark, store):
    load(store, staged(spark, B1, T0), "b1")
    before = customers(store)
    b2 = [("C1", "Alpha Ltd", "I1", "Widget", D1, "0003", "5"),
          ("C3", "Gamma", "I1", "Widget", D1, "0004", "6")]
    load(store, staged(spark, b2, T0 + dt.timedelta(days=1), 10), "b2")
    after = customers(store)
    assert after["C1"].customer_name == "Alpha Ltd"
    assert after["C1"].customer_id == before["C1"].customer_id
    assert after["C1"].created_at == before["C1"].created_at
    assert after["C2"] == before["C2"] and "C3" in after
    assert len({r.customer_id for r in after.values()}) == 3
    assert store.fact().count() == 4


def test_latest_invoice_date_wins_and_strict_raises(spark, store):
    rows = [("C1", "Old Name", "I1", "Widget", dt.date(2026, 1, 1), "1", "1"),
            ("C1", "New Name", "I1", "Widget", dt.date(2026, 1, 3), "2", "1"),
            ("C1", "Zed Name", "I1", "Widget", None, "3", "1")]
    df = staged(spark, rows, T0)
    got = dimensions.upsert_customers(empty(spark, DIM_CUSTOMER), df).collect()
    assert [r.customer_name for r in got] == ["New Name"]
    with pytest.raises(ValueError):
        dimensions.upsert_customers(empty(spark, DIM_CUSTOMER), df, strict=True)


def test_repeating_a_batch_replaces_it(spark, store):
    df = staged(spark, B1, T0)
    load(store, df, "b1")
    load(store, df, "b1")
    assert store.fact().count() == 2
    moved = staged(spark, [(c, n, i, d, dt.date(2026, 2, 2), inv, a)
                           for c, n, i, d, _, inv, a in B1], T0)
    load(store, moved, "b1")
    keys = {r.date_key for r in store.fact().collect()}
    assert keys == {20260202}


def test_same_lines_in_a_new_batch_are_kept_and_reported(spark, store):
    load(store, staged(spark, B1, T0), "b1")
    load(store, staged(spark, B1, T0 + dt.timedelta(days=1), 10), "b2")
    fact = store.fact()
    assert fact.count() == 4
    assert quality.duplicate_lines(fact).count() == 2
    assert store.dim_date().count() == 1


def test_unloadable_lines_stay_out(spark, store):
    rows = B1 + [("C1", "Alpha", "I1", "Widget", None, "9", "1"),
                 (None, "Nobody", "I1", "Widget", D1, "8", "1"),
                 ("C9", None, "I1", "Widget", D1, "7", "1"),
                 ("C1", None, "I1", "Widget", D1, "6", "1")]
    report = load(store, staged(spark, rows, T0), "b1")
    assert report.loaded == 3 and report.dropped == 3
    assert customers(store)["C1"].customer_name == "Alpha"


def test_null_invoice_number_stops_before_any_write(spark, store):
    load(store, staged(spark, B1, T0), "b1")
    before = sorted(map(tuple, store.fact().collect()))
    dims_before = sorted(map(tuple, store.dim_customer().collect()))
    bad = staged(spark, [("C4", "Delta", "I1", "Widget", D1, None, "1")], T0, 20)
    with pytest.raises(facts.NullInvoiceNumber):
        load(store, bad, "b2")
    assert sorted(map(tuple, store.fact().collect())) == before
    assert sorted(map(tuple, store.dim_customer().collect())) == dims_before


def test_checks_find_planted_faults(spark, store):
    load(store, staged(spark, B1, T0), "b1")
    dim = store.dim_customer()
    doubled = dim.unionByName(dim.where(F.col("cust_code") == "C1"))
    keys = quality.key_violations({"dim_customer": doubled}).collect()
    assert {(r.key_column, r.rows) for r in keys} == {("customer_id", 2), ("cust_code", 2)}
    without_c2 = dim.where(F.col("cust_code") != "C2")
    orphans = quality.orphan_facts(store.fact(), {"dim_customer": without_c2}).collect()
    assert [r.foreign_key for r in orphans] == ["customer_id"]
    nulls = quality.null_violations({"dim_customer": dim.withColumn("customer_name", F.lit(None))})
    assert {r.column_name: r.nulls for r in nulls.collect()} == {"cust_code": 0, "customer_name": 2}


def test_csv_to_staging_and_catalog(spark, catalog):
    from profitlake.plans import views
    from profitlake.sources import csv_export, staging as staging_mod

    root = spark.conf.get("spark.checkpoint.dir")
    lines = staged(spark, B1, T0).drop("id", "created_at")
    csv_dir = tempfile.mkdtemp(prefix="csv-", dir=root)
    for _ in range(2):  # the second export takes the place of the first for any reader
        csv_export.write_normalized_csv(lines, csv_dir)
        assert spark.read.option("header", True).csv(csv_dir).count() == 2
    table = tempfile.mkdtemp(prefix="stage-", dir=root) + "/t"
    for rows in (2, 4):
        out = staging_mod.load_staging(spark, csv_dir, table)
        assert out.count() == rows == out.select("id").distinct().count()
    folder = tempfile.mkdtemp(prefix="cat-", dir=root)
    for _ in range(2):
        assert len(views.create_warehouse(spark, folder)) == 5
    assert spark.table("warehouse.fact_sales_profitability").columns[-1] == "month_key"

    # A view or another table of the same name is neither taken for the wanted one nor dropped.
    spark.sql("DROP TABLE warehouse.dim_item")
    spark.sql("CREATE TABLE warehouse.dim_item (item_id long) USING parquet")
    with pytest.raises(views.OtherTable):
        views.create_warehouse(spark, folder)
    with pytest.raises(views.OtherTable):
        views.register_tables(spark, data_dir("sf0.001"), folder)
    assert spark.catalog.tableExists("warehouse.dim_item")


def test_repeating_an_older_batch_leaves_newer_lines_out(spark, store):
    old, day = staged(spark, B1, T0), dt.timedelta(days=1)
    both = old.unionByName(staged(spark, B1[:1], T0 + day, 10))
    facts.warehouse_load(store, old, T0)
    facts.warehouse_load(store, both, T0 + day)
    assert facts.warehouse_load(store, both, T0).loaded == 2
    assert store.fact().count() == 3


def test_batch_without_loadable_lines_can_be_read_and_followed(spark, store):
    nameless = [("C7", None, "I1", "Widget", D1, "0007", "7"), (None, "X", "I1", "W", D1, "8", "1")]
    report = load(store, staged(spark, nameless, T0), "b1")
    assert (report.loaded, report.dropped) == (0, 2) and store.fact().count() == 0
    # The customer's name arrives later, and with it the first line.
    named = [("C7", "Seventh", "I1", "Widget", D1, "0008", "8")]
    for _ in range(2):
        report = load(store, staged(spark, named, T0 + dt.timedelta(days=1), 10), "b2")
        assert (report.staged, report.loaded, report.dropped) == (2, 2, 0)
    assert sorted(r.invoice_no for r in store.fact().collect()) == ["0007", "0008"]
    records = {r.batch_id: r.dropped for r in store.loads().collect()}
    assert records == {"b1": 2, "b2": 0}


def test_fact_ids_stay_unique_over_loads(spark, store):
    for n in range(3):
        load(store, staged(spark, B1, T0 + dt.timedelta(days=n), 10 * n), f"b{n}")
    assert quality.key_violations({"fact_sales_profitability": store.fact()}).count() == 0


def test_one_load_in_many_files_streams_in_once(spark, store, tmp_path):
    from profitlake.streaming import jobs as streams

    lines = [(f"C{n}", "Name" if n % 2 else None, "I1", "Widget", D1, f"{n}", "1") for n in range(4)]
    named = [(f"C{n}", "Late name", "I1", "Widget", D1, f"9{n}", "1") for n in (0, 2)]
    landing, checkpoint = str(tmp_path / "staging"), str(tmp_path / "checkpoint")

    def drain():
        streams.start_fact_append(streams.staging_stream(spark, landing), store, checkpoint,
                                  T0).awaitTermination()

    staged(spark, lines, T0).repartition(4).write.parquet(landing)
    drain()
    staged(spark, named, T0, 10).repartition(2).write.mode("append").parquet(landing)
    drain()
    got = sorted(r.invoice_no for r in store.fact().collect())
    assert got == ["0", "1", "2", "3", "90", "92"]


def test_many_loads_at_once_are_taken_in_one_pass(spark, store, tmp_path):
    from profitlake.operators import versions
    from profitlake.streaming import jobs as streams

    def lines(n, *rows):
        return staged(spark, rows, T0 + dt.timedelta(days=n), 10 * n)

    def drain():
        stream = streams.staging_stream(spark, landing, files_per_trigger=9)
        streams.start_fact_append(stream, store, str(tmp_path / "checkpoint"), T0).awaitTermination()

    landing, item = str(tmp_path / "staging"), ("I1", "Widget", D1)
    loads = lines(0, ("C7", "Old name", *item, "1", "1"), ("C8", None, *item, "2", "1")).union(
        lines(1, ("C7", "New name", *item, "3", "1"), ("C9", None, *item, "4", "1"))).union(
        lines(2, ("C8", "Eighth", *item, "5", "1")))
    loads.coalesce(1).write.parquet(landing)
    drain()
    assert len(versions.finished_runs(spark, f"{store.root}/dim_customer")) == 1
    assert sorted(r.invoice_no for r in store.fact().collect()) == ["1", "2", "3", "5"]
    names = {r.cust_code: r.customer_name for r in store.dim_customer().collect()}
    assert names == {"C7": "New name", "C8": "Eighth"}
    counts = store.loads().orderBy("newest_line").select("staged", "loaded", "dropped").collect()
    assert [tuple(r) for r in counts] == [(2, 2, 0), (2, 1, 1), (1, 1, 0)]

    # A load without an invoice number stops the stream; the loads before it are kept.
    faulty = lines(3, ("C7", "New name", *item, "6", "1")).union(
        lines(4, ("C7", "New name", *item, None, "1"))).union(lines(5, ("C7", "New name", *item, "8", "1")))
    faulty.coalesce(1).write.mode("append").parquet(landing)
    with pytest.raises(Exception, match="without an invoice number"):
        drain()
    assert sorted(r.invoice_no for r in store.fact().collect()) == ["1", "2", "3", "5", "6"]

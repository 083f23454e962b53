"""Warehouse jobs over the sf0.01 tables against plain-Python expectations."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from brute import read_rows
from profitlake import jobs
from profitlake.plans import models


def _staged(folder):
    return read_rows(f"{folder}/staged_lines.parquet")


def test_upsert_customers_keeps_ids_and_takes_latest_names(spark, sf001):
    dim = read_rows(f"{sf001}/dim_customer.parquet")
    first = {}
    for r in sorted(dim, key=lambda r: r["customer_id"]):
        first.setdefault(r["cust_code"], r)
    best = {}
    for r in _staged(sf001):
        if r["cust_code"] is None or r["customer_name"] is None:
            continue
        key = (r["invoice_date"] is not None, r["invoice_date"] or dt.date.min,
               r["customer_name"].encode())
        if r["cust_code"] not in best or key > best[r["cust_code"]][0]:
            best[r["cust_code"]] = (key, r["customer_name"])
    got = {r.cust_code: r for r in jobs.upsert_customers(spark, sf001).collect()}
    assert set(got) == set(first) | set(best)
    for code, row in got.items():
        if code in first:
            assert row.customer_id == first[code]["customer_id"]
            assert row.created_at.timestamp() == first[code]["created_at"].timestamp()
        want = best[code][1] if code in best else first[code]["customer_name"]
        assert row.customer_name == want
    ids = [r.customer_id for r in got.values()]
    assert len(set(ids)) == len(ids)


def _loadable(folder, rows):
    customers = {r["cust_code"] for r in read_rows(f"{folder}/dim_customer.parquet")}
    items = {r["item_code"] for r in read_rows(f"{folder}/dim_item.parquet")}
    for r in _staged(folder):
        if r["cust_code"] is not None and r["customer_name"] is not None:
            customers.add(r["cust_code"])
        if r["item_code"] is not None and r["item_description"] is not None:
            items.add(r["item_code"])
    return [r for r in rows if r["invoice_date"] is not None
            and r["cust_code"] in customers and r["item_code"] in items]


def test_load_facts_counts(spark, sf001):
    facts = jobs.load_facts(spark, sf001)
    want = _loadable(sf001, _staged(sf001))
    assert facts.count() == len(want)
    assert facts.select("sales_id").distinct().count() == len(want)
    got_amount = facts.agg(F.sum("sales_amount")).first()[0]
    assert got_amount == sum((r["amount"] for r in want if r["amount"] is not None), Decimal(0))


def test_warehouse_load_appends_the_batch_once(spark, sf001):
    since = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)
    batch = [r for r in _staged(sf001) if r["created_at"] >= since]
    base = read_rows(f"{sf001}/fact_sales_profitability.parquet")
    out = jobs.warehouse_load(spark, sf001)
    assert out.count() == len(base) + len(_loadable(sf001, batch))
    top = max(r["sales_id"] for r in base)
    assert out.where(F.col("sales_id") > top).count() == len(_loadable(sf001, batch))


def test_margin_anomalies_catch_a_planted_keying_error(spark):
    # Made-up lines: one item sold at a steady ~20% margin, one line keyed at -80%.
    rows = [(i, 20260100 + (i % 28) + 1, 1 + i % 3, 7, Decimal("100"),
             Decimal(str(19 + (i % 5) * 0.5))) for i in range(60)]
    rows.append((999, 20260115, 1, 7, Decimal("100"), Decimal("-80")))
    fact = spark.createDataFrame(rows, "sales_id long, date_key int, customer_id long, "
                                       "item_id long, sales_amount decimal(18,4), "
                                       "margin_pct decimal(18,4)")
    dim_date = spark.range(1, 32).select(
        (F.lit(20260100) + F.col("id")).cast("int").alias("date_key"),
        F.make_date(F.lit(2026), F.lit(1), F.col("id").cast("int")).alias("full_date"))
    flagged = {r.sales_id for r in models.margin_anomalies(fact, dim_date).collect()}
    assert flagged == {999}

"""Overlapping exports, invoice numbering, medians, credits and rebuilds on made-up rows and against plain code."""

import datetime as dt
import random
import statistics
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from duck import canonical
from profitlake import jobs
from profitlake.operators import numbering, quality, rebuild
from profitlake.plans import pricing, returns
from profitlake.schemas import FACT, LINE_FIELDS
from profitlake.tables import Warehouse


def plain_overlaps(files, lines):
    """The overlap report from all lines, pair by pair."""
    first = {}
    for f in files:
        first[bytes(f.content)] = min(f.path, first.get(bytes(f.content), f.path))
    by_file = {path: [] for path in first.values()}
    for r in lines:
        if r.source_path in by_file:
            by_file[r.source_path].append((tuple(r[f] for f in LINE_FIELDS), r.line_no, r.amount))
    for a, rows_a in by_file.items():
        counts_a = Counter(r[0] for r in rows_a)
        for b, rows_b in by_file.items():
            shared = counts_a & Counter(r[0] for r in rows_b) if a < b else None
            if not shared:
                continue
            amounts = [k[8] * n for k, n in shared.items() if k[8] is not None]
            numbers = [[n for k, n, _ in rows if k in shared] for rows in (rows_a, rows_b)]
            yield (a, b, len(rows_a), len(rows_b), sum(shared.values()), sum(amounts) if amounts else None,
                   min(numbers[0]), max(numbers[0]), min(numbers[1]), max(numbers[1]))


def test_overlapping_exports_match_plain_pairs(spark, tiny):
    files = Warehouse(spark, tiny).report_files.select("path", "content").collect()
    wanted = list(plain_overlaps(files, jobs.report_ingest(spark, tiny).collect()))
    assert canonical(jobs.overlapping_exports(spark, tiny).collect()) == canonical(wanted) and wanted


@pytest.mark.parametrize("width", [3, 1 << 16])
def test_gaps_meet_across_ranges(spark, width):
    numbers = ["007", "010", "10", "11", "CR01", "CR04", "A\n1", "A\n3", "x", "", "1" * 18, "1" * 17 + "3",
               "9" * 19, "12a", "099", "020", "020"]
    keys = {n: 20260100 + i + 1 for i, n in enumerate(numbers)}
    fact = spark.createDataFrame([(n, keys[n] if n != "010" else 5) for n in numbers], "invoice_no string, date_key int")
    dates = spark.createDataFrame([(k, dt.date(2026, 1, k - 20260100)) for k in set(keys.values())],
                                  "date_key int, full_date date")
    got = {(r.first_missing, r.last_missing, r.missing) for r in numbering.invoice_number_gaps(fact, dates, width).collect()}
    assert got == {("008", "009", 2), ("011", "019", 9), ("021", "098", 78), ("CR02", "CR03", 2), ("A\n2", "A\n2", 1),
                   ("1" * 17 + "2", "1" * 17 + "2", 1)}


def test_medians_are_exact_for_any_group(spark):
    rng = random.Random(2)
    rows = [("even", float(n)) for n in range(5000)] + [("odd", rng.random()) for _ in range(7001)]
    rows += [("ties", float(rng.randrange(3))) for _ in range(4000)] + [("one", 5.0), ("two", 1.0), ("two", 2.0)]
    got = pricing.medians(spark.createDataFrame(rows, "k string, v double").repartition(5), ["k"], "v", 200)
    assert {r.k: r.median for r in got.collect()} == {
        k: statistics.median(v for own, v in rows if own == k) for k in {k for k, _ in rows}}


def test_a_credit_takes_the_latest_sale_up_to_its_day(spark):
    def row(sale, day, quantity, price="2"):
        return (sale, 20260000 + day, 1, 1, "1", Decimal(quantity) if quantity else None,
                Decimal(price) if price else None, Decimal(1), None, None, None, "f", None)

    fact = spark.createDataFrame([
        row(1, 105, 3), row(9, 105, 1, "5"), row(2, 105, -1, "4"), row(3, 101, -1), row(4, 310, -2, None), row(5, 310, 0),
        row(6, 311, None), row(7, 401, 1, None), row(8, 402, -1)], FACT)
    days = [dt.date(2026, 1, 1) + dt.timedelta(n) for n in range(120)]
    dates = spark.createDataFrame([(int(d.strftime("%Y%m%d")), d) for d in days], "date_key int, full_date date")
    got = {r.credit_id: (r.sale_id, r.days_since_sale, r.price_difference)
           for r in returns.credits_matched_to_sales(fact, dates).collect()}
    assert got == {2: (9, 0, Decimal(-1)), 3: (None, None, None), 4: (9, 64, None), 8: (7, 1, None)}


def test_a_failed_or_stopped_rebuild_changes_nothing(spark, tiny, tmp_path, monkeypatch):
    w, root = Warehouse(spark, tiny), str(tmp_path / "warehouse")
    base = {"dim_customer": w.dim_customer, "dim_item": w.dim_item, "dim_date": w.dim_date}
    rebuild.rebuild_warehouse(w.staged_lines, base, root)
    before = canonical(rebuild.labelled_facts(rebuild.read_warehouse(spark, root)).collect())

    def stop(checks):
        raise quality.ConstraintViolation("made up for the test")

    with monkeypatch.context() as patch:
        patch.setattr(quality, "require_clean", stop)
        with pytest.raises(quality.ConstraintViolation):
            rebuild.rebuild_warehouse(w.staged_lines.limit(10), base, root)
    assert canonical(rebuild.labelled_facts(rebuild.read_warehouse(spark, root)).collect()) == before

    # Repeating the newest load under a later time replaces its invoices by themselves.
    newest = w.staged_lines.agg(F.max("created_at")).first()[0]
    again = (w.staged_lines.where(F.col("created_at") == F.lit(newest))
             .withColumn("created_at", F.col("created_at") + F.expr("INTERVAL 1 HOUR"))
             .withColumn("id", F.col("id") + 10**12))
    rebuild.rebuild_warehouse(w.staged_lines.unionByName(again), base, root)
    tables = rebuild.read_warehouse(spark, root)
    assert canonical(rebuild.labelled_facts(tables).collect()) == before
    assert {r.reason for r in tables["set_aside"].select("reason").distinct().collect()} >= {"no_invoice_date"}

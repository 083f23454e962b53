"""Approximate, sampled and graph jobs against exact plain-Python results."""

import unicodedata
from collections import Counter, defaultdict

from brute import read_rows
from duck import duck_rows
from profitlake import jobs
from profitlake.operators import sketches


def test_distinct_customers_within_five_percent(spark, sf001):
    exact = {(y, m): n for y, m, n in duck_rows(sf001, """
        SELECT d.year, d.month, COUNT(DISTINCT f.customer_id) FROM fact_sales_profitability f
        JOIN dim_date d ON d.date_key = f.date_key GROUP BY 1, 2""")}
    got = {(r.year, r.month): r.customers
           for r in jobs.approx_distinct_customers_by_month(spark, sf001).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_margin_quantiles_are_values_near_the_rank(spark, sf001):
    values = defaultdict(list)
    for r in read_rows(f"{sf001}/fact_sales_profitability.parquet"):
        if r["margin_pct"] is not None:
            values[r["item_id"]].append(r["margin_pct"])
    got = {r.item_id: r for r in jobs.approx_margin_quantiles_by_item(spark, sf001).collect()}
    assert set(got) == set(values)
    for item, vals in values.items():
        vals.sort()
        n = len(vals)
        r = got[item]
        assert r.lines == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, (item, v)
            # the value's rank span reaches within 1% of n (or one position) of q*n
            slack = max(0.01 * n, 1)
            assert min(abs(k - q * n) for k in ranks) <= slack, (item, q)


def test_heavy_hitters_exact_bounds(spark, sf001):
    counts = Counter(r["item_id"] for r in read_rows(f"{sf001}/fact_sales_profitability.parquet"))
    total = sum(counts.values())
    got = {r.item_id: r.share for r in jobs.approx_heavy_hitter_items(spark, sf001).collect()}
    assert {i for i, c in counts.items() if c / total >= 0.01} <= set(got)
    assert all(counts[i] / total >= 0.009 for i in got)
    assert all(abs(s - counts[i] / total) <= 0.1 * counts[i] / total for i, s in got.items())


def test_membership_has_no_misses(spark, sf001):
    staged = {r["invoice_no"] for r in read_rows(f"{sf001}/staged_lines.parquet")} - {None}
    loaded = {r["invoice_no"] for r in read_rows(f"{sf001}/fact_sales_profitability.parquet")}
    got = {r.invoice_no: r.may_be_loaded for r in jobs.invoice_membership_filter(spark, sf001).collect()}
    assert set(got) == staged
    assert all(got[i] for i in staged & loaded)
    absent = staged - loaded
    assert sum(got[i] for i in absent) <= 0.01 * max(len(absent), 1)


def test_audit_sample_counts_and_repeatability(spark, sf001):
    rows = read_rows(f"{sf001}/staged_lines.parquet")
    sizes = Counter(r["source_file"] for r in rows)
    by_id = {r["id"]: r for r in rows}
    first = jobs.audit_sample(spark, sf001, n=20, seed=3).collect()
    again = jobs.audit_sample(spark, sf001, n=20, seed=3).collect()
    other = jobs.audit_sample(spark, sf001, n=20, seed=4).collect()
    got = Counter(r.source_file for r in first)
    assert got == Counter({f: min(20, n) for f, n in sizes.items()})
    assert len({r.id for r in first}) == len(first)
    for r in first:
        want = dict(by_id[r.id])
        got_row = r.asDict()
        assert got_row.pop("created_at").timestamp() == want.pop("created_at").timestamp()
        assert got_row == want
    assert sorted(r.id for r in first) == sorted(r.id for r in again)
    assert sorted(r.id for r in first) != sorted(r.id for r in other)


def test_sample_takes_whole_small_groups_and_handles_null(spark):
    df = spark.createDataFrame([(i, None if i % 3 == 0 else f"g{i % 2}") for i in range(1, 60)],
                               "id long, g string")
    got = Counter(r.g for r in sketches.sample_per_group(df, "g", 15, seed=1).collect())
    assert got == Counter({None: 15, "g0": 15, "g1": 15})
    small = Counter(r.g for r in sketches.sample_per_group(df, "g", 100, seed=1).collect())
    assert small == Counter(r.g for r in df.collect())


def _norm(name):
    return " ".join(unicodedata.normalize("NFKC", name).casefold().split())


def test_identity_clusters_match_union_find(spark, sf001):
    pairs = set()
    for t in ("staged_lines", "dim_customer"):
        for r in read_rows(f"{sf001}/{t}.parquet"):
            if r["cust_code"] is not None and r["customer_name"] is not None:
                pairs.add((r["cust_code"], r["customer_name"]))
    parent = {c: c for c, _ in pairs}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_name = defaultdict(list)
    for c, n in pairs:
        by_name[_norm(n)].append(c)
    for codes in by_name.values():
        for c in codes[1:]:
            a, b = find(codes[0]), find(c)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = defaultdict(list)
    for c in parent:
        comp[find(c)].append(c)
    want = {c: (min(cs, key=lambda s: s.encode()), len(cs)) for cs in comp.values() for c in cs}
    got = {r.cust_code: (r.cluster_id, r.cluster_size)
           for r in jobs.customer_identity_clusters(spark, sf001).collect()}
    assert got == want


def test_clusters_link_through_chains(spark):
    from profitlake.operators.graph import customer_identity_clusters
    # Made-up codes and names: A-B share a name, B-C share another, D alone.
    rows = [("A", "North  Gull"), ("B", "north gull"), ("B", "Straße Inn"), ("C", "STRASSE INN"),
            ("D", "Other")]
    staged = spark.createDataFrame(rows, "cust_code string, customer_name string")
    dim = spark.createDataFrame([], "cust_code string, customer_name string")
    got = {r.cust_code: (r.cluster_id, r.cluster_size)
           for r in customer_identity_clusters(staged, dim).collect()}
    assert got == {"A": ("A", 3), "B": ("A", 3), "C": ("A", 3), "D": ("D", 1)}

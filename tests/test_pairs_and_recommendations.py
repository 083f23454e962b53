"""Item pairs and recommendations on invoices made up for the test."""

import datetime as dt
import random
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from profitlake.functions.calendar import calendar_row
from profitlake.plans.affinity import item_pair_affinity
from profitlake.plans.models import item_recommendations

DAY = dt.date(2026, 3, 2)
KEY = 20260302
BIG = 60_000_000_000


def frames(spark, lines):
    fact = spark.createDataFrame([(n, KEY, c, i, inv) for n, (c, i, inv) in enumerate(lines)],
                                 "sales_id long, date_key int, customer_id long, item_id long, "
                                 "invoice_no string")
    return fact, spark.range(1).select(*calendar_row(F.lit(DAY)))


def test_pairs_over_many_tiles_match_a_count(spark):
    rng = random.Random(2)
    invoices = {f"n{n}": {rng.randrange(40) * BIG for _ in range(rng.randrange(1, 9))}
                for n in range(400)}
    fact, dates = frames(spark, [(1, i, inv) for inv, items in invoices.items() for i in items] * 2)
    pairs = Counter(p for items in invoices.values() for p in combinations(sorted(items), 2))
    single = Counter(i for items in invoices.values() for i in items)
    want = {(a, b, n, single[a], single[b]) for (a, b), n in pairs.items() if n >= 5}
    for tile in (100, 2048):
        got = item_pair_affinity(fact, dates, str(DAY), str(DAY), 5, tile=tile).collect()
        assert {tuple(r[:5]) for r in got} == want and len(got) == len(want)


def test_recommendations_for_one_who_buys_nearly_everything(spark):
    lines = [(BIG + c, BIG + i, "x") for c in range(12) for i in range(c % 3, 150, 3)]
    lines += [(7, BIG + i, "y") for i in range(130)]
    got = item_recommendations(*frames(spark, lines), as_of=str(DAY)).collect()
    own = {r.item_id for r in got if r.customer_id == 7}
    assert len(own) == 10 and own <= {BIG + i for i in range(130, 150)}
    assert {r.customer_id for r in got} == {7, *(BIG + c for c in range(12))}

"""Models: held-out quality and shape of the learned outputs."""

import pytest

from profitlake import jobs
from profitlake.plans import models
from profitlake.tables import Warehouse


def test_churn_model_beats_the_bar_on_held_out_months(spark, sf001):
    w = Warehouse(spark, sf001)
    model = models.churn_risk(w.fact, w.dim_date)
    assert model.auc >= 0.70
    risks = [r.risk for r in model.scores.collect()]
    assert risks and all(0.0 <= r <= 1.0 for r in risks)
    assert len(risks) == model.scores.select("customer_id").distinct().count()


def test_churn_uses_no_lines_after_scoring(spark, sf001):
    w = Warehouse(spark, sf001)
    cut = w.fact.where("date_key <= 20260930")
    a = {r.customer_id: r.risk for r in models.churn_risk(cut, w.dim_date, check_from=None).scores.collect()}
    b = {r.customer_id: r.risk for r in models.churn_risk(w.fact, w.dim_date, check_from=None).scores.collect()}
    assert a.keys() == b.keys()
    assert all(abs(a[k] - b[k]) < 1e-9 for k in a)


def test_churn_reads_the_fact_once(spark, sf001):
    w = Warehouse(spark, sf001)
    scores = models.churn_risk(w.fact, w.dim_date, check_from=None).scores
    assert "FileScan" not in scores._jdf.queryExecution().executedPlan().toString()


def test_segments_cover_every_customer_once(spark, sf001):
    df = jobs.customer_segments(spark, sf001)
    assert df.count() == df.select("customer_id").distinct().count() > 0


def test_forecast_beats_naive_zero(spark, sf001):
    w = Warehouse(spark, sf001)
    assert models.forecast_error(w.fact, w.dim_date, "item_id") < 1.0


def test_recommendations_skip_recent_purchases(spark, sf001):
    recs = jobs.item_recommendations(spark, sf001)
    assert recs.groupBy("customer_id").count().where("count > 10").count() == 0
    assert recs.count() > 0


@pytest.mark.parametrize("name", ["margin_anomaly_detection", "sales_forecast"])
def test_other_models_run(spark, tiny, name):
    assert getattr(jobs, name)(spark, tiny).columns


def test_margin_drift_matches_plain_python(spark, sf001):
    import statistics
    from collections import defaultdict

    from brute import read_rows

    dates = {r["date_key"]: r["full_date"] for r in read_rows(f"{sf001}/dim_date.parquet")}
    months = defaultdict(lambda: [0, 0])
    profit_seen = defaultdict(bool)
    for r in read_rows(f"{sf001}/fact_sales_profitability.parquet"):
        day = dates.get(r["date_key"])
        if day is None:
            continue
        key = (r["customer_id"], r["item_id"], day.year * 12 + day.month)
        if r["sales_amount"] is not None:
            months[key][0] += r["sales_amount"]
        if r["profit_amount"] is not None:
            months[key][1] += r["profit_amount"]
            profit_seen[key] = True
    margin = {k: 100.0 * float(v[1]) / float(v[0]) for k, v in months.items()
              if v[0] > 0 and profit_seen[k]}
    want = set()
    for (c, i, m), mg in margin.items():
        hist = [margin[(c, i, p)] for p in range(m - 6, m) if (c, i, p) in margin]
        if len(hist) >= 3 and mg < statistics.median(hist) - 5.0:
            want.add((c, i, m))
    got = {(r.customer_id, r.item_id, r.month.year * 12 + r.month.month)
           for r in jobs.customer_margin_drift(spark, sf001).collect()}
    assert got == want and want


def test_recommendations_are_bought_in_held_out_months(spark, sf001):
    w = Warehouse(spark, sf001)
    model_rate, _ = models.recommendation_hit_rate(w.fact, w.dim_date)
    assert model_rate >= 0.3

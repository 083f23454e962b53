"""Published SQL views return what the DataFrame jobs return."""

import pytest

from catalogs import drop_catalog
from duck import canonical
from profitlake import jobs

PAIRS = {
    "vw_staging_customer_item_profitability": "staging_lines_view",
    "vw_executive_summary": "executive_summary",
    "vw_important_customers": "important_customers",
    "vw_important_customers_lost": "important_customers_lost",
    "vw_all_customers_lost": "all_customers_lost",
    "vw_product_dropoff_v2": "product_dropoff",
}


@pytest.fixture(scope="module")
def published(spark, sf001):
    yield {r.view_name for r in jobs.publish_report_views(spark, sf001).collect()}
    drop_catalog(spark)


@pytest.mark.parametrize("view,job", sorted(PAIRS.items()))
def test_view_matches_job(spark, sf001, published, view, job):
    assert view in published
    got = spark.sql(f"SELECT * FROM mart.{view}")
    want = getattr(jobs, job)(spark, sf001)
    assert got.columns == want.columns
    assert canonical(got.collect()) == canonical(want.collect())


def test_republishing_replaces(spark, sf001, published):
    again = {r.view_name for r in jobs.publish_report_views(spark, sf001).collect()}
    assert again == published

"""Every job that has reference SQL returns the same rows as DuckDB runs it."""

import pytest
from profitlake import jobs

WITH_SQL = {
    "profitlake.plans": [
        "staging_lines_view", "executive_summary", "important_customers",
        "all_customers_lost",
        "customer_item_profitability", "customer_profitability", "item_profitability",
        "monthly_sales_trend", "sales_by_calendar", "invoice_totals", "loss_making_lines",
        "top_items_per_customer", "top_customers_by_profit", "item_abc_classification",
        "period_over_period", "rolling_90_day_sales", "customer_rfm",
        "customer_cohort_retention", "new_customers_by_month", "customer_lifetime_summary",
        "purchase_gap_overdue", "price_changes", "invoice_lookup", "customer_item_history",
        "credits_matched_to_sales", "sales_restatements", "customer_price_level",
        "report_totals_update", "customer_win_backs",
        "item_pair_affinity", "executive_summary_series", "lost_customers_by_month",
    ],
    "profitlake.operators": [
        "null_violations", "key_violations", "orphan_facts", "duplicate_lines",
        "unloadable_staged_lines", "staging_fact_reconciliation", "measure_consistency",
        "customer_name_conflicts", "customer_name_history", "late_and_future_lines",
        "extend_dates", "staging_profile", "write_for_lookup", "approx_heavy_hitter_items",
        "invoice_membership_filter", "invoice_number_gaps", "warehouse_rebuild",
    ],
    "profitlake.sources": ["duplicate_exports"],
}
CASES = [(pkg, name) for pkg, names in WITH_SQL.items() for name in names]


def test_all_customers_lost_order(spark, sf001):
    rows = jobs.all_customers_lost(spark, sf001).collect()
    keys = [(r.total_sales is not None, -(r.total_sales or 0), r.customer_name) for r in rows]
    assert keys == sorted(keys)

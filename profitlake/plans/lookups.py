"""Customer-service lookups: invoice lines and one customer's item history.

Requests arrive as a DataFrame of keys, so a lookup of many invoices is a
semi-join rather than a long ``IN`` list; the request set is broadcast after
a size check.  Over a fact written by ``write_for_lookup`` the invoice
filter meets Parquet bloom filters and the customer filter meets sorted
row groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitlake.functions.joins import broadcast_if_small
from profitlake.plans.star import calendar, customers, items


def invoice_lookup(fact, dim_date, dim_customer, dim_item, invoices: DataFrame):
    """All fact lines of the requested invoice numbers, with date and labels."""
    wanted = broadcast_if_small(invoices.select("invoice_no").distinct())
    lines = fact.join(wanted, "invoice_no", "left_semi")
    return (lines.join(calendar(dim_date), "date_key", "left")
            .join(broadcast_if_small(customers(dim_customer, "customer_id", "cust_code",
                                               "customer_name"), bound=dim_customer), "customer_id", "left")
            .join(broadcast_if_small(items(dim_item, "item_id", "item_code", "item_description"),
                                 bound=dim_item),
                  "item_id", "left")
            .select("sales_id", "invoice_no", "full_date", "cust_code", "customer_name",
                    "item_code", "item_description", "quantity", "unit_price", "sales_amount"))


def invoices_ending_with(fact: DataFrame, suffix: str) -> DataFrame:
    """Distinct invoice numbers of the fact that end with ``suffix``."""
    return fact.where(F.col("invoice_no").endswith(suffix)).select("invoice_no").distinct()


def customer_item_history(fact, dim_date, dim_customer, dim_item, requests: DataFrame):
    """Fact lines of requested (cust_code, item_code) pairs, codes resolved exactly.

    A repeated code resolves to every id it has, so lines under any of them
    are found.
    """
    ids = (requests.select("cust_code", "item_code").distinct()
           .join(dim_customer.select("cust_code", "customer_id").distinct(), "cust_code")
           .join(dim_item.select("item_code", "item_id").distinct(), "item_code")
           .select("customer_id", "item_id").distinct())
    lines = fact.join(broadcast_if_small(ids), ["customer_id", "item_id"], "left_semi")
    return (lines.join(calendar(dim_date), "date_key", "left")
            .select("sales_id", "full_date", "invoice_no", "quantity", "unit_price",
                    "sales_amount", "profit_amount"))


def items_bought_by(fact, dim_customer, dim_item, cust_code: str) -> DataFrame:
    """(cust_code, item_code) for every item code the customer has bought."""
    ids = dim_customer.where(F.col("cust_code") == cust_code).select("customer_id").distinct()
    bought = fact.join(broadcast_if_small(ids), "customer_id", "left_semi").select("item_id").distinct()
    return (bought.join(dim_item.select("item_id", "item_code"), "item_id")
            .select(F.lit(cust_code).alias("cust_code"), "item_code").distinct())

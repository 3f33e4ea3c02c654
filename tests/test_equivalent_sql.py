"""Every job with equivalent SQL returns the same rows as that SQL run by DuckDB."""

from __future__ import annotations

import pytest

from salesmart import jobs
from salesmart.plans import (
     customer_history, reports,
    )
from tests.compare import assert_same_rows

ORDERED = {
    "top_products": (jobs.top_products, reports.TOP_PRODUCTS_SQL),
    "top_customers": (jobs.top_customers, reports.TOP_CUSTOMERS_SQL),
    "top_stores": (jobs.top_stores, reports.TOP_STORES_SQL),
    "top_suppliers": (jobs.top_suppliers, reports.TOP_SUPPLIERS_SQL),
    "top_rated_products": (jobs.top_rated_products, reports.TOP_RATED_PRODUCTS_SQL),
    "monthly_trend": (jobs.monthly_trend, reports.MONTHLY_TREND_SQL),
}


@pytest.mark.parametrize("name", sorted(ORDERED))
def test_report_order_matches_equivalent_sql(spark, sf_medium, name):
    job, sql = ORDERED[name]
    assert_same_rows(job(spark, sf_medium), sf_medium, sql, ordered=True)


@pytest.mark.parametrize("name", sorted(ORDERED))
def test_report_order_on_odd_tables(spark, odd_dir, name):
    job, sql = ORDERED[name]
    assert_same_rows(job(spark, odd_dir), odd_dir, sql, ordered=True)

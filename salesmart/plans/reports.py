"""Ranked and ordered reports over the marts.

Top-k reports sort by their measure with NULLs last and break ties by the
mart's key, so a rerun returns the same rows; Spark runs them as a per-task
top-k merged once, never a full sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.relational import top_n


def top_products(mart_products: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the most revenue."""
    return top_n(mart_products, [F.desc_nulls_last("revenue"), F.asc("product_key")], n)


def top_customers(mart_customers: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers with the most revenue."""
    return top_n(mart_customers, [F.desc_nulls_last("revenue"), F.asc("customer_key")], n)


def top_stores(mart_stores: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` stores with the most revenue."""
    return top_n(mart_stores, [F.desc_nulls_last("revenue"), F.asc("store_key")], n)


def top_suppliers(mart_suppliers: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` suppliers with the most revenue."""
    return top_n(mart_suppliers, [F.desc_nulls_last("revenue"), F.asc("supplier_key")], n)


def top_rated_products(mart_quality: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` best-rated sold products, more reviews first among equal ratings."""
    order = [F.desc_nulls_last("rating"), F.desc_nulls_last("reviews"), F.asc("product_key")]
    return top_n(mart_quality, order, n)


def monthly_trend(mart_time: DataFrame) -> DataFrame:
    """Every month with sales, oldest first (a month without a calendar year last)."""
    return mart_time.orderBy(F.asc_nulls_last("year"), F.asc_nulls_last("month"))


def monthly_yoy_growth(mart_time: DataFrame) -> DataFrame:
    """Each month's revenue next to the same month a year earlier, with the growth rate.

    A window per calendar month (twelve small groups) looks one row back; that
    row is the prior year only when its year is exactly one less (and a month
    without a calendar month has no prior year).
    """
    by_month = Window.partitionBy("month").orderBy("year")
    previous_year = F.lag("year").over(by_month)
    prior = F.when(F.col("month").isNotNull() & (previous_year == F.col("year") - 1),
                   F.lag("revenue").over(by_month))
    with_prior = mart_time.select("year", "month", "revenue", prior.alias("prior_revenue"))
    growth = F.when(F.col("prior_revenue") != 0,
                    (F.col("revenue") - F.col("prior_revenue")) / F.col("prior_revenue"))
    return with_prior.select("year", "month", "revenue", "prior_revenue", growth.alias("growth"))


def store_rank_in_country(mart_stores: DataFrame) -> DataFrame:
    """Stores ranked by revenue within their country; ties share a rank, NULL revenue last.

    The window holds the stores of one country, a group bounded by the store count.
    """
    by_country = Window.partitionBy("country").orderBy(F.desc_nulls_last("revenue"))
    return mart_stores.select(
        "store_key", "store_name", "country", "revenue",
        F.rank().over(by_country).cast("int").alias("rank"),
    )


# Equivalent SQL for the reports, over the marts' equivalent SQL.

def _top_sql(mart_sql: str, order: str, n: int) -> str:
    return f"SELECT * FROM ({mart_sql}) m ORDER BY {order} LIMIT {n}"


def _equivalent_sql() -> dict[str, str]:
    from salesmart.plans.marts import (MART_CUSTOMERS_SQL, MART_PRODUCTS_SQL, MART_QUALITY_SQL,
                                       MART_STORES_SQL, MART_SUPPLIERS_SQL, MART_TIME_SQL)

    return {
        "top_products": _top_sql(MART_PRODUCTS_SQL, "revenue DESC NULLS LAST, product_key", 10),
        "top_customers": _top_sql(MART_CUSTOMERS_SQL, "revenue DESC NULLS LAST, customer_key", 10),
        "top_stores": _top_sql(MART_STORES_SQL, "revenue DESC NULLS LAST, store_key", 5),
        "top_suppliers": _top_sql(MART_SUPPLIERS_SQL, "revenue DESC NULLS LAST, supplier_key", 5),
        "top_rated_products": _top_sql(
            MART_QUALITY_SQL, "rating DESC NULLS LAST, reviews DESC NULLS LAST, product_key", 10),
        "monthly_trend": f"SELECT * FROM ({MART_TIME_SQL}) m ORDER BY year NULLS LAST, month NULLS LAST",
        "monthly_yoy_growth": f"""
            SELECT c.year, c.month, c.revenue, p.revenue AS prior_revenue,
                   CASE WHEN p.revenue <> 0 THEN (c.revenue - p.revenue) / p.revenue END AS growth
            FROM ({MART_TIME_SQL}) c LEFT JOIN ({MART_TIME_SQL}) p
              ON p.year = c.year - 1 AND p.month = c.month""",
        "store_rank_in_country": f"""
            SELECT store_key, store_name, country, revenue,
                   CAST(rank() OVER (PARTITION BY country ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS rank
            FROM ({MART_STORES_SQL}) m""",
    }


REPORTS_SQL = _equivalent_sql()
TOP_PRODUCTS_SQL = REPORTS_SQL["top_products"]
TOP_CUSTOMERS_SQL = REPORTS_SQL["top_customers"]
TOP_STORES_SQL = REPORTS_SQL["top_stores"]
TOP_SUPPLIERS_SQL = REPORTS_SQL["top_suppliers"]
TOP_RATED_PRODUCTS_SQL = REPORTS_SQL["top_rated_products"]
MONTHLY_TREND_SQL = REPORTS_SQL["monthly_trend"]
MONTHLY_YOY_GROWTH_SQL = REPORTS_SQL["monthly_yoy_growth"]
STORE_RANK_IN_COUNTRY_SQL = REPORTS_SQL["store_rank_in_country"]

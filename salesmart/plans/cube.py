"""Sales by year, store country and product category with every subtotal."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.relational import bounded_broadcast

LEVELS = ("year", "country", "category")
SALES_PER_TASK = 250_000


def sales_cube(fact: DataFrame, dim_date: DataFrame, dim_store: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Orders, distinct customers and revenue for each combination of the three levels, down to the grand total.

    ``by_year``, ``by_country`` and ``by_category`` tell a subtotal's NULL from a group of
    NULL values.  Sales are combined per customer first; a customer then counts once in every
    group, however many years, countries or categories it spans.  Customers are dealt to as
    many tasks as the number of sales asks for, so a task's memory doesn't grow with the sales.
    """
    tasks = 1 + fact.count() // SALES_PER_TASK
    placed = fact.join(bounded_broadcast(dim_date.select("date_key", "year")), "date_key").join(
        dim_store.select("store_key", "country"), "store_key").join(dim_product.select("product_key", "category"), "product_key")
    per_customer = placed.select(*LEVELS, "customer_key", "sale_total_price").repartition(tasks, *LEVELS, "customer_key").groupBy(
        *LEVELS, "customer_key").agg(F.count(F.lit(1)).alias("orders"), F.sum("sale_total_price").alias("revenue"))
    flags = [f"by_{level}" for level in LEVELS]
    subsets = F.array(*[F.struct(*[F.lit(by).alias(flag) for by, flag in zip(chosen, flags)],
                                 *[(F.col(level) if by else F.lit(None).cast(kind)).alias(level) for by, level, kind in zip(
                                     chosen, LEVELS, ("int", "string", "string"))])
                        for chosen in product((True, False), repeat=len(LEVELS))])
    # All of a customer's rows are in one task, which makes them distinct in every group without another shuffle.
    groups = per_customer.repartition(tasks, "customer_key").select(
        F.explode(subsets).alias("group"), "customer_key", "orders", "revenue").select(
        "group.*", "customer_key", "orders", "revenue").groupBy(*flags, *LEVELS, "customer_key").agg(
        F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"))
    return groups.groupBy(*flags, *LEVELS).agg(
        F.sum("orders").cast("long").alias("orders"), F.count("customer_key").alias("customers"), F.sum("revenue").cast("double").alias("revenue"))


# Equivalent SQL (DuckDB).
SALES_CUBE_SQL = """
SELECT grouping(year) = 0 AS by_year, grouping(s.country) = 0 AS by_country, grouping(category) = 0 AS by_category,
       year, s.country AS country, category, count(*) AS orders, count(DISTINCT customer_key) AS customers,
       CAST(sum(sale_total_price) AS DOUBLE) AS revenue
FROM fact_sales JOIN dim_date USING (date_key) JOIN dim_store s USING (store_key) JOIN dim_product USING (product_key)
GROUP BY CUBE (year, s.country, category) HAVING count(*) > 0
"""

"""Erasing personal data of customers who have stopped buying, while their sales stay countable."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.relational import bounded_broadcast
from salesmart.plans.marts import mart_customers
from salesmart.schemas import MART_SORT_KEYS, STAR_SCHEMAS
from salesmart.sources.sinks import write_sorted, write_table
from salesmart.sources.tables import checkpoint_root
from salesmart.sources.versions import new_version_dir, publish_tables, read_layer

PERSONAL_COLUMNS = ("customer_email", "first_name", "last_name", "postal_code", "pet_name")
INACTIVE_DAYS = 1095


def without_inactive_customers(dim_customer: DataFrame, fact: DataFrame, dim_date: DataFrame,
                               days: int = INACTIVE_DAYS) -> DataFrame:
    """The customer dimension with the personal columns of inactive customers set to NULL.

    A customer is active with a sale less than ``days`` days before the latest sale of all.
    Sales without a day in the calendar don't count, and without any dated sale nobody is
    inactive.  No row is removed, so every sale still finds its customer.
    """
    checkpoint_root(fact.sparkSession)
    calendar = bounded_broadcast(dim_date.where("full_date IS NOT NULL").select("date_key", "full_date"))
    # One row per customer key, without any personal data.
    latest = fact.join(calendar, "date_key").groupBy("customer_key").agg(F.max("full_date").alias("last_sale")).checkpoint()
    as_of = latest.agg(F.max("last_sale")).first()[0]
    if as_of is None:
        return dim_customer
    active = latest.where(F.col("last_sale") > F.date_sub(F.lit(as_of), days)).select("customer_key", F.lit(True).alias("_active"))
    kept = dim_customer.join(active, "customer_key", "left")
    return kept.select(*[F.when(F.col("_active"), F.col(c)).alias(c) if c in PERSONAL_COLUMNS else F.col(c)
                         for c in dim_customer.columns])


def erase_inactive_customers(spark: SparkSession, star: dict[str, DataFrame], star_root: str, mart_root: str) -> DataFrame:
    """Replace the customer dimension and the customer mart by versions without inactive customers' personal data.

    Both are complete before readers of either root see them.  Versions that an earlier job
    wrote to these roots still hold the erased values on disk;
    ``salesmart.sources.versions.unused_paths`` lists them for deletion.
    Returns the new dimension.
    """
    folder = new_version_dir(star_root)
    path = write_table(without_inactive_customers(star["dim_customer"], star["fact_sales"], star["dim_date"]), folder, "dim_customer")
    mart = mart_customers(star["fact_sales"], spark.read.schema(STAR_SCHEMAS["dim_customer"]).parquet(path))
    mart_path = write_sorted(mart, new_version_dir(mart_root), "mart_customers", MART_SORT_KEYS["mart_customers"])
    publish_tables(spark, star_root, {"dim_customer": path})
    publish_tables(spark, mart_root, {"mart_customers": mart_path})
    return read_layer(spark, star_root, {"dim_customer": STAR_SCHEMAS["dim_customer"]})["dim_customer"]


# Equivalent SQL (DuckDB).
ERASE_INACTIVE_CUSTOMERS_SQL = f"""
WITH dated AS (SELECT customer_key, full_date FROM fact_sales JOIN dim_date USING (date_key) WHERE full_date IS NOT NULL),
active AS (SELECT DISTINCT customer_key FROM dated WHERE full_date > (SELECT max(full_date) FROM dated) - {INACTIVE_DAYS}),
judged AS (SELECT *, customer_key IN (SELECT customer_key FROM active WHERE customer_key IS NOT NULL)
                     OR NOT EXISTS (SELECT 1 FROM dated) AS stays FROM dim_customer)
SELECT customer_key, {", ".join(f"CASE WHEN stays THEN {c} END AS {c}" if c in PERSONAL_COLUMNS else c
                                for c in STAR_SCHEMAS["dim_customer"].names if c != "customer_key")} FROM judged
"""

"""One customer per person: all emails of a person are joined into one customer, and sales follow."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.keys import surrogate_key
from salesmart.functions.measures import per_order_average
from salesmart.operators.relational import skew_split_join, unique_row_ids
from salesmart.plans.marts import sales_by
from salesmart.plans.refresh import date_clustered
from salesmart.plans.staging_audit import customer_identity_clusters
from salesmart.plans.star import dim_customer, fact_rows
from salesmart.schemas import STAR_SCHEMAS
from salesmart.sources.sinks import write_all, write_table
from salesmart.sources.versions import new_version_dir, publish_tables


def unify_customers(spark: SparkSession, staging: DataFrame, root: str) -> DataFrame:
    """Write the customers, sales and former keys by person under ``root``; returns sales per person.

    Persons are the clusters of ``customer_identity_clusters``.  A person's key and attributes
    are those of the customer with the cluster's smallest email.  ``dim_customer`` has one row per
    person, ``fact_sales`` carries their keys, and ``customer_key_map`` leads from every former key
    to the person's.  Sales without an email keep their key and belong to nobody.
    """
    clusters = customer_identity_clusters(staging).checkpoint()
    persons = clusters.groupBy(F.col("cluster_id").alias("person_id")).agg(
        F.array_sort(F.collect_list("customer_email")).alias("emails")).withColumn("customer_key", surrogate_key("person_id"))
    keys = clusters.select(surrogate_key("customer_email").alias("customer_key"), surrogate_key("cluster_id").alias("person_key"))
    # Most customers have one email and so keep their key: only sales of the others need a new one.
    moved = keys.where("customer_key <> person_key")
    sales = unique_row_ids(skew_split_join(fact_rows(staging), moved, "customer_key", "left"), name="sales_key").withColumn(
        "customer_key", F.coalesce("person_key", "customer_key")).select(STAR_SCHEMAS["fact_sales"].names)
    customers = dim_customer(staging).join(persons.select("customer_key"), "customer_key", "left_semi")
    folder = new_version_dir(root)
    tables = {"dim_customer": customers, "fact_sales": date_clustered(sales), "customer_key_map": keys}
    paths = write_all({name: partial(write_table, df, folder, name) for name, df in tables.items()})
    publish_tables(spark, root, paths)
    revenue = F.col("revenue_exact").cast("double")
    return sales_by(spark.read.parquet(paths["fact_sales"]), "customer_key").join(persons, "customer_key").select(
        "customer_key", "person_id", "emails", "orders", revenue.alias("revenue"), per_order_average(revenue, "orders").alias("avg_check"))

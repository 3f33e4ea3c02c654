"""Customers with their purchases as nested documents, for stores that hold documents of limited size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.relational import bounded_broadcast, dense_row_ids
from salesmart.sources.tables import checkpoint_root
from salesmart.sources.versions import new_version_dir, publish_tables

PURCHASES_PER_DOCUMENT = 1000


def customer_documents(star: dict[str, DataFrame], per_document: int = PURCHASES_PER_DOCUMENT) -> DataFrame:
    """Each customer's columns, ``part`` and ``purchases``: their sales by day and key, ``per_document`` in a part.

    Sales without a day come last.  A customer without sales has one part with an empty list.
    Sales whose customer is not in the dimension are left out.

    Most customers' sales fit one document and are gathered by customer.  The sales of the
    others are sorted across tasks and numbered in that order, so a customer with a large share
    of them is spread over many tasks, and no task gathers more than a part.
    """
    checkpoint_root(star["fact_sales"].sparkSession)
    calendar = bounded_broadcast(star["dim_date"].select("date_key", F.col("full_date").alias("sale_day")))
    fact = star["fact_sales"].where("customer_key IS NOT NULL")
    sales = fact.join(calendar, "date_key", "left").select(
        "customer_key", "sales_key", "sale_day", "product_key", F.col("sale_quantity").alias("quantity"), F.col("sale_total_price").alias("total"))
    # At most one customer for every ``per_document`` sales, so tables of these customers stay small next to the sales.
    large = F.broadcast(fact.groupBy("customer_key").agg(F.count(F.lit(1)).alias("sales")).where(
        F.col("sales") > per_document).select("customer_key").checkpoint())
    order = [F.col("customer_key").asc(), F.col("sale_day").asc_nulls_last(), F.col("sales_key").asc()]
    placed = dense_row_ids(sales.join(large, "customer_key", "left_semi").repartitionByRange(*order).sortWithinPartitions(*order), name="place")
    first = F.broadcast(placed.groupBy("customer_key").agg(F.min("place").alias("first_place")))
    parts = placed.join(first, "customer_key").withColumn(
        "part", F.floor((F.col("place") - F.col("first_place")) / per_document).cast("int") + 1)
    customers, products = star["dim_customer"], star["dim_product"].select("product_key", "product_name", "category")

    def gathered(some: DataFrame, *keys: str) -> DataFrame:
        purchase = F.struct("sales_key", "sale_day", "product_name", "category", "quantity", "total")
        by_day = F.struct(F.col("sale_day").isNull().alias("undated"), "sale_day", "sales_key", purchase.alias("purchase"))
        return some.join(products, "product_key", "left").groupBy(*keys).agg(
            F.array_sort(F.collect_list(by_day)).getField("purchase").alias("purchases"))

    columns = ["customer_key", "part", *[c for c in customers.columns if c != "customer_key"], "purchases"]
    whole = customers.join(large, "customer_key", "left_anti").join(
        gathered(sales.join(large, "customer_key", "left_anti"), "customer_key"), "customer_key", "left").withColumn(
        "part", F.lit(1)).withColumn("purchases", F.coalesce("purchases", F.array()))
    return whole.select(columns).unionByName(gathered(parts, "customer_key", "part").join(
        F.broadcast(customers.join(large, "customer_key", "left_semi")), "customer_key").select(columns))


def export_customer_documents(spark: SparkSession, star: dict[str, DataFrame], root: str) -> DataFrame:
    """Write the documents as JSON, one in a line, in place of the earlier export; returns what was written."""
    documents = customer_documents(star)
    path = f"{new_version_dir(root)}/customer_documents.json"
    documents.write.option("ignoreNullFields", "false").json(path)
    publish_tables(spark, root, {"customer_documents": path})
    return spark.read.schema(documents.schema).json(path)

"""How long the stock of each product lasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import parse_us_date, us_date_sql
from salesmart.functions.keys import NATURAL_KEY_COLUMNS, null_to_empty

SALES_WINDOW_DAYS = 28


def stock_cover(staging: DataFrame) -> DataFrame:
    """Per product: its last known stock, its sales in the latest four weeks, and how many days the stock lasts.

    The four weeks end with the latest sale of any product.  Where records of a product's
    latest day disagree on its stock, the smallest counts.  The cover is NULL without a known
    stock or without sales.
    """
    sold = staging.where("product_name IS NOT NULL").withColumn("day", parse_us_date("sale_date")).where("day IS NOT NULL")
    last_day = sold.select(F.max("day")).scalar()
    known = F.when(F.col("product_quantity").isNotNull(), F.struct("day", (-F.col("product_quantity").cast("long")).alias("less")))
    recent = F.when(F.col("day") > F.date_sub(last_day, SALES_WINDOW_DAYS), F.col("sale_quantity"))
    products = sold.groupBy(*[null_to_empty(c).alias(c) for c in NATURAL_KEY_COLUMNS["product"]]).agg(
        F.max(known).alias("latest"), F.coalesce(F.sum(recent), F.lit(0)).cast("long").alias("units_sold"))
    stock = -F.col("latest.less")
    return products.select(
        *NATURAL_KEY_COLUMNS["product"], F.col("latest.day").alias("stock_day"), stock.cast("int").alias("stock"), "units_sold",
        F.when(F.col("units_sold") != 0, (stock * SALES_WINDOW_DAYS).cast("double") / F.col("units_sold")).alias("days_of_cover"))


# Equivalent SQL (DuckDB).
STOCK_COVER_SQL = f"""
WITH sold AS (
    SELECT coalesce(product_name, '') AS product_name, coalesce(product_category, '') AS product_category,
           coalesce(product_brand, '') AS product_brand, coalesce(supplier_email, '') AS supplier_email,
           {us_date_sql("sale_date")} AS day, product_quantity, sale_quantity FROM sale_records WHERE product_name IS NOT NULL),
products AS (
    SELECT product_name, product_category, product_brand, supplier_email,
           max(day) FILTER (product_quantity IS NOT NULL) AS stock_day,
           coalesce(sum(sale_quantity) FILTER (day > (SELECT max(day) FROM sold) - {SALES_WINDOW_DAYS}), 0) AS units_sold
    FROM sold WHERE day IS NOT NULL GROUP BY ALL)
SELECT p.*, s.stock, s.stock * {SALES_WINDOW_DAYS} / CAST(nullif(units_sold, 0) AS DOUBLE) AS days_of_cover
FROM products p LEFT JOIN (
    SELECT product_name, product_category, product_brand, supplier_email, day, min(product_quantity) AS stock
    FROM sold WHERE product_quantity IS NOT NULL GROUP BY ALL) s
ON p.product_name = s.product_name AND p.product_category = s.product_category AND p.product_brand = s.product_brand
   AND p.supplier_email = s.supplier_email AND p.stock_day = s.day
"""

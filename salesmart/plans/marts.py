"""Star to the six reporting marts, and the marts built on the same pattern.

A mart joins the fact to a dimension (inner: facts with no dimension row drop
out of that mart) and aggregates per dimension row.  Every mart here aggregates
the fact by its key *before* the join.  That is the same result because
dimension keys are unique, and it means the join sees one row per key instead of
one per sale: a hot key (a web shop with a tenth of all sales) is combined
map-side and never lands whole in one join task, and a dimension that grows with
the data is joined at the size of the aggregate.

Revenue is the exact decimal sum, cast to double afterwards; ``orders`` counts
fact rows including those with a NULL total; per-order averages divide the
double revenue by that count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.measures import per_order_average
from salesmart.operators.relational import bounded_broadcast


def sales_by(fact: DataFrame, *keys: str) -> DataFrame:
    """Per key: exact revenue (decimal), units (bigint) and fact row count."""
    return fact.groupBy(*keys).agg(
        F.sum("sale_total_price").alias("revenue_exact"),
        F.sum("sale_quantity").cast("long").alias("qty"),
        F.count(F.lit(1)).alias("orders"),
    )


# The fact keys the marts aggregate by, with the dimension each belongs to.
MART_FACT_KEYS = (("product", "product_key"), ("customer", "customer_key"), ("date", "date_key"),
                  ("store", "store_key"))


def fact_rollup(fact: DataFrame, keys=MART_FACT_KEYS) -> DataFrame:
    """Per (dimension, key): exact revenue, units and rows, for several fact keys in one scan.

    Each fact row is expanded into one row per key and combined map-side, so
    the fact is read once for all marts and only one row per key and task is
    shuffled.
    """
    pairs = F.array(*[F.struct(F.lit(dim).alias("dimension"), F.col(col).cast("long").alias("key"))
                      for dim, col in keys])
    expanded = fact.select(F.inline(pairs), "sale_total_price", "sale_quantity")
    return sales_by(expanded, "dimension", "key")


def rollup_part(rollup: DataFrame, dimension: str, key: str) -> DataFrame:
    """The per-key sales of one dimension out of a ``fact_rollup``."""
    return rollup.where(F.col("dimension") == dimension).select(
        F.col("key").alias(key), "revenue_exact", "qty", "orders")


def _calendar_months(per_date: DataFrame, dim_date: DataFrame) -> DataFrame:
    calendar = bounded_broadcast(dim_date.select(F.col("date_key").cast("long").alias("date_key"), "year", "month"))
    return per_date.withColumn("date_key", F.col("date_key").cast("long")).join(calendar, "date_key").groupBy(
        "year", "month"
    ).agg(
        F.sum("revenue_exact").alias("revenue_exact"),
        F.sum("qty").alias("qty"),
        F.sum("orders").alias("orders"),
    )


def products_from(per_product: DataFrame, dim_product: DataFrame) -> DataFrame:
    products = dim_product.select("product_key", "product_name", "category", "rating", "reviews")
    return per_product.join(products, "product_key").select(
        "product_key", "product_name", "category",
        F.col("revenue_exact").cast("double").alias("revenue"),
        "qty",
        F.col("rating").cast("double").alias("avg_rating"),
        F.col("reviews").cast("long").alias("reviews"),
    )


def mart_products(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Sales per product: revenue, units sold, rating and review count."""
    return products_from(sales_by(fact, "product_key"), dim_product)


def customers_from(per_customer: DataFrame, dim_customer: DataFrame) -> DataFrame:
    customers = dim_customer.select("customer_key", "customer_email", "country")
    return per_customer.join(customers, "customer_key").select(
        "customer_key", "customer_email", "country",
        F.col("revenue_exact").cast("double").alias("revenue"),
        F.col("orders").cast("long").alias("orders"),
        per_order_average("revenue_exact", "orders").alias("avg_check"),
    )


def mart_customers(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Sales per customer: revenue, orders and average check."""
    return customers_from(sales_by(fact, "customer_key"), dim_customer)


def time_from(per_date: DataFrame, dim_date: DataFrame) -> DataFrame:
    monthly = _calendar_months(per_date, dim_date)
    return monthly.select(
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        F.col("orders").cast("long").alias("orders"),
        F.col("revenue_exact").cast("double").alias("revenue"),
        per_order_average("revenue_exact", "orders").alias("avg_order"),
    )


def mart_time(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Sales per calendar month: orders, revenue and average order value."""
    return time_from(sales_by(fact, "date_key"), dim_date)


def stores_from(per_store: DataFrame, dim_store: DataFrame) -> DataFrame:
    stores = dim_store.select("store_key", "store_name", "city", "country")
    return per_store.join(stores, "store_key").select(
        "store_key", "store_name", "city", "country",
        F.col("orders").cast("long").alias("orders"),
        F.col("revenue_exact").cast("double").alias("revenue"),
        per_order_average("revenue_exact", "orders").alias("avg_check"),
    )


def mart_stores(fact: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Sales per store (several stores share a name, so the key is the store)."""
    return stores_from(sales_by(fact, "store_key"), dim_store)


def supplier_sales(per_product: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Per product supplier key: exact revenue and the price weighted by sales rows.

    ``price_total`` sums the product price once per sale with a non-NULL price,
    ``priced_rows`` counts those sales; their ratio is the sales-weighted mean.
    """
    products = dim_product.select("product_key", "supplier_key", "price")
    joined = per_product.join(products, "product_key")
    return joined.groupBy("supplier_key").agg(
        F.sum("revenue_exact").alias("revenue_exact"),
        F.sum(F.col("price") * F.col("orders")).alias("price_total"),
        F.sum(F.when(F.col("price").isNotNull(), F.col("orders"))).alias("priced_rows"),
    )


def suppliers_from(per_product: DataFrame, dim_product: DataFrame, dim_supplier: DataFrame) -> DataFrame:
    per_supplier = supplier_sales(per_product, dim_product)
    suppliers = dim_supplier.select("supplier_key", "supplier_name", "country")
    return per_supplier.join(suppliers, "supplier_key").select(
        "supplier_key", "supplier_name", "country",
        F.col("revenue_exact").cast("double").alias("revenue"),
        F.round(F.try_divide(F.col("price_total"), F.col("priced_rows")), 6)
        .cast("double").alias("avg_product_price"),
    )


def mart_suppliers(fact: DataFrame, dim_product: DataFrame, dim_supplier: DataFrame) -> DataFrame:
    """Sales per supplier, reached through the product: revenue and sales-weighted price."""
    return suppliers_from(sales_by(fact, "product_key"), dim_product, dim_supplier)


def quality_from(per_product: DataFrame, dim_product: DataFrame) -> DataFrame:
    products = dim_product.select("product_key", "product_name", "rating", "reviews")
    return per_product.join(products, "product_key").select(
        "product_key", "product_name",
        F.col("rating").cast("double").alias("rating"),
        F.col("reviews").cast("long").alias("reviews"),
        "qty",
        F.col("revenue_exact").cast("double").alias("revenue"),
    )


def mart_quality(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Each sold product's rating and review count with its units and revenue."""
    return quality_from(sales_by(fact, "product_key"), dim_product)


def mart_sellers(fact: DataFrame, dim_seller: DataFrame) -> DataFrame:
    """Sales per seller: orders, revenue and average check."""
    per_seller = sales_by(fact, "seller_key")
    sellers = dim_seller.select("seller_key", "seller_email", "country")
    return per_seller.join(sellers, "seller_key").select(
        "seller_key", "seller_email", "country",
        F.col("orders").cast("long").alias("orders"),
        F.col("revenue_exact").cast("double").alias("revenue"),
        per_order_average("revenue_exact", "orders").alias("avg_check"),
    )


def conform_strict(df: DataFrame) -> DataFrame:
    """A mart for a sink that forbids NULLs: NULL text becomes '' and NULL numbers 0."""
    strings = [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
    numbers = [f.name for f in df.schema.fields if f.dataType.typeName() in
               ("integer", "long", "double", "float", "short", "decimal")]
    return df.fillna("", subset=strings).fillna(0, subset=numbers)


def mart_customers_strict(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """The customer mart with no NULL anywhere."""
    return conform_strict(mart_customers(fact, dim_customer))


def build_marts(star: dict[str, DataFrame], rollup: DataFrame | None = None) -> dict[str, DataFrame]:
    """The six reporting marts over one star.

    All six come from one ``fact_rollup`` (one scan of the fact); pass a
    persisted rollup to share it between the marts' separate writes.
    """
    rollup = rollup if rollup is not None else fact_rollup(star["fact_sales"])
    per_product = rollup_part(rollup, "product", "product_key")
    return {
        "mart_products": products_from(per_product, star["dim_product"]),
        "mart_customers": customers_from(rollup_part(rollup, "customer", "customer_key"), star["dim_customer"]),
        "mart_time": time_from(rollup_part(rollup, "date", "date_key"), star["dim_date"]),
        "mart_stores": stores_from(rollup_part(rollup, "store", "store_key"), star["dim_store"]),
        "mart_suppliers": suppliers_from(per_product, star["dim_product"], star["dim_supplier"]),
        "mart_quality": quality_from(per_product, star["dim_product"]),
    }


def exact_revenue_total(column: str) -> F.Column:
    """Sum of a mart's double revenue, exact: each value is a two-place decimal cast to double,
    so it is cast back and summed as a decimal, and the total is rounded to double once."""
    return F.sum(F.col(column).cast("decimal(38,2)")).cast("double")


def mart_summary(marts: dict[str, DataFrame]) -> DataFrame:
    """One row per mart: its name, row count and total revenue as double."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count"), exact_revenue_total("revenue").alias("revenue"))
        .select(F.lit(name).alias("mart_name"), "row_count", "revenue")
        for name, df in marts.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# Equivalent SQL (DuckDB or Spark SQL over tables registered under their names), used by the
# tests to check the DataFrame plans above.  Each states what the mart returns, without the
# pre-aggregation.

MART_PRODUCTS_SQL = """
SELECT p.product_key, p.product_name, p.category,
       CAST(sum(f.sale_total_price) AS DOUBLE) AS revenue,
       CAST(sum(f.sale_quantity) AS BIGINT) AS qty,
       CAST(p.rating AS DOUBLE) AS avg_rating,
       CAST(p.reviews AS BIGINT) AS reviews
FROM fact_sales f JOIN dim_product p ON f.product_key = p.product_key
GROUP BY p.product_key, p.product_name, p.category, p.rating, p.reviews
"""

MART_CUSTOMERS_SQL = """
SELECT c.customer_key, c.customer_email, c.country,
       CAST(sum(f.sale_total_price) AS DOUBLE) AS revenue,
       CAST(count(*) AS BIGINT) AS orders,
       CAST(sum(f.sale_total_price) AS DOUBLE) / count(*) AS avg_check
FROM fact_sales f JOIN dim_customer c ON f.customer_key = c.customer_key
GROUP BY c.customer_key, c.customer_email, c.country
"""

MART_TIME_SQL = """
SELECT CAST(d.year AS INTEGER) AS year, CAST(d.month AS INTEGER) AS month,
       CAST(count(*) AS BIGINT) AS orders,
       CAST(sum(f.sale_total_price) AS DOUBLE) AS revenue,
       CAST(sum(f.sale_total_price) AS DOUBLE) / count(*) AS avg_order
FROM fact_sales f JOIN dim_date d ON f.date_key = d.date_key
GROUP BY d.year, d.month
"""

MART_STORES_SQL = """
SELECT s.store_key, s.store_name, s.city, s.country,
       CAST(count(*) AS BIGINT) AS orders,
       CAST(sum(f.sale_total_price) AS DOUBLE) AS revenue,
       CAST(sum(f.sale_total_price) AS DOUBLE) / count(*) AS avg_check
FROM fact_sales f JOIN dim_store s ON f.store_key = s.store_key
GROUP BY s.store_key, s.store_name, s.city, s.country
"""

# The price mean is rounded half-up to six places in integer arithmetic, which is exact for
# non-negative two-place prices in both engines.
MART_SUPPLIERS_SQL = """
SELECT s.supplier_key, s.supplier_name, s.country,
       CAST(sum(f.sale_total_price) AS DOUBLE) AS revenue,
       CASE WHEN count(p.price) > 0 THEN
         CAST((20000 * CAST(sum(p.price) * 100 AS BIGINT) + count(p.price)) // (2 * count(p.price)) AS DOUBLE)
         / 1000000
       END AS avg_product_price
FROM fact_sales f
JOIN dim_product p ON f.product_key = p.product_key
JOIN dim_supplier s ON p.supplier_key = s.supplier_key
GROUP BY s.supplier_key, s.supplier_name, s.country
"""

MART_QUALITY_SQL = """
SELECT p.product_key, p.product_name,
       CAST(p.rating AS DOUBLE) AS rating, CAST(p.reviews AS BIGINT) AS reviews,
       CAST(sum(f.sale_quantity) AS BIGINT) AS qty,
       CAST(sum(f.sale_total_price) AS DOUBLE) AS revenue
FROM fact_sales f JOIN dim_product p ON f.product_key = p.product_key
GROUP BY p.product_key, p.product_name, p.rating, p.reviews
"""

MART_SELLERS_SQL = """
SELECT s.seller_key, s.seller_email, s.country,
       CAST(count(*) AS BIGINT) AS orders,
       CAST(sum(f.sale_total_price) AS DOUBLE) AS revenue,
       CAST(sum(f.sale_total_price) AS DOUBLE) / count(*) AS avg_check
FROM fact_sales f JOIN dim_seller s ON f.seller_key = s.seller_key
GROUP BY s.seller_key, s.seller_email, s.country
"""

MART_CUSTOMERS_STRICT_SQL = """
SELECT customer_key, coalesce(customer_email, '') AS customer_email, coalesce(country, '') AS country,
       coalesce(revenue, 0) AS revenue, coalesce(orders, 0) AS orders, coalesce(avg_check, 0) AS avg_check
FROM (""" + MART_CUSTOMERS_SQL + """) m
"""


def _mart_totals_sql(marts: dict[str, str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS mart_name, CAST(count(*) AS BIGINT) AS row_count, "
        f"CAST(sum(CAST(revenue AS DECIMAL(38,2))) AS DOUBLE) AS revenue FROM ({sql}) m_{i}"
        for i, (name, sql) in enumerate(marts.items())
    )


SIX_MARTS_SQL = {
    "mart_products": MART_PRODUCTS_SQL,
    "mart_customers": MART_CUSTOMERS_SQL,
    "mart_time": MART_TIME_SQL,
    "mart_stores": MART_STORES_SQL,
    "mart_suppliers": MART_SUPPLIERS_SQL,
    "mart_quality": MART_QUALITY_SQL,
}

# Rows and revenue per mart, as the mart build reports them.
MART_TOTALS_SQL = _mart_totals_sql(SIX_MARTS_SQL)

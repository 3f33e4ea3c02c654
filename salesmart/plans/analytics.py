"""Analyst reports over the warehouse star.

Every report combines the fact per key before it meets a dimension that can
grow with the data, and broadcasts only the calendar, whose size is bounded by
the number of days.  Facts with no matching dimension row are left out, as in
the marts.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.relational import bounded_broadcast
from salesmart.sources.tables import checkpoint_root


def _dated(fact: DataFrame, dim_date: DataFrame, *date_columns: str) -> DataFrame:
    """Facts joined to the calendar (inner), carrying the requested date columns."""
    calendar = bounded_broadcast(dim_date.select("date_key", *date_columns))
    return fact.join(calendar, "date_key")


def country_year_revenue(fact: DataFrame, dim_customer: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Revenue, orders and distinct customers per customer country and year.

    Facts are combined per (customer, year) first; each such row is one distinct
    customer of its year, so counting rows after the customer join is exact.
    """
    per_customer_year = _dated(fact, dim_date, "year").groupBy("customer_key", "year").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("sale_total_price").alias("revenue_exact")
    )
    joined = per_customer_year.join(dim_customer.select("customer_key", "country"), "customer_key")
    return joined.groupBy("country", "year").agg(
        F.sum("orders").cast("long").alias("orders"),
        F.count(F.lit(1)).cast("long").alias("customers"),
        F.sum("revenue_exact").cast("double").alias("revenue"),
    ).select("country", F.col("year").cast("int").alias("year"), "orders", "customers", "revenue")


def customer_rfm(fact: DataFrame, dim_customer: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Recency, frequency and monetary value per customer.

    ``as_of`` is the latest sale date over all joined facts, a scalar subquery
    that Spark computes once and inlines.
    """
    per_customer = _dated(fact, dim_date, "full_date").groupBy("customer_key").agg(
        F.max("full_date").alias("last_purchase"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("sale_total_price").alias("revenue_exact"),
    )
    checkpoint_root(fact.sparkSession)
    # One row per customer, kept so that the as-of date and the output read it, not the fact.
    joined = per_customer.join(dim_customer.select("customer_key", "customer_email"), "customer_key").checkpoint()
    as_of = joined.select(F.max("last_purchase")).scalar()
    return joined.select(
        "customer_key", "customer_email", "last_purchase",
        F.datediff(as_of, F.col("last_purchase")).cast("int").alias("recency_days"),
        F.col("frequency").cast("long").alias("frequency"),
        F.col("revenue_exact").cast("double").alias("monetary"),
    )


def customer_cohort_retention(fact: DataFrame, dim_customer: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Monthly cohorts: of the customers first buying in a month, how many buy in each later month."""
    active_months = (
        _dated(fact, dim_date, "year", "month")
        .select("customer_key", (F.col("year") * 12 + F.col("month") - 1).alias("month_index"))
        .distinct()
        .join(dim_customer.select("customer_key"), "customer_key", "left_semi")
    )
    # One row per customer and active month, read twice below: kept instead of reading the fact twice.
    checkpoint_root(fact.sparkSession)
    active_months = active_months.checkpoint()
    cohorts = active_months.groupBy("customer_key").agg(F.min("month_index").alias("cohort_index"))
    activity = active_months.join(cohorts, "customer_key").groupBy("cohort_index", "month_index").agg(
        F.count(F.lit(1)).alias("active")
    )
    sizes = cohorts.groupBy("cohort_index").agg(F.count(F.lit(1)).alias("cohort_size"))
    return activity.join(sizes, "cohort_index").select(
        F.floor(F.col("cohort_index") / 12).cast("int").alias("cohort_year"),
        (F.col("cohort_index") % 12 + 1).cast("int").alias("cohort_month"),
        (F.col("month_index") - F.col("cohort_index")).cast("int").alias("months_since"),
        F.col("active").cast("long").alias("active"),
        F.col("cohort_size").cast("long").alias("cohort_size"),
    )


def store_monthly_revenue(fact: DataFrame, dim_store: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Revenue and orders per store and calendar month."""
    per_store_month = _dated(fact, dim_date, "year", "month").groupBy("store_key", "year", "month").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("sale_total_price").alias("revenue_exact")
    )
    return per_store_month.join(dim_store.select("store_key", "store_name"), "store_key").select(
        "store_key", "store_name",
        F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"),
        F.col("orders").cast("long").alias("orders"),
        F.col("revenue_exact").cast("double").alias("revenue"),
    )


def category_quarter_revenue(fact: DataFrame, dim_product: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Revenue and units per product category and quarter, with the category's share of the quarter.

    The share window holds the categories of one quarter, a small group.
    """
    per_product_quarter = _dated(fact, dim_date, "year", "quarter").groupBy(
        "product_key", "year", "quarter"
    ).agg(F.sum("sale_total_price").alias("revenue_exact"), F.sum("sale_quantity").alias("qty"))
    joined = per_product_quarter.join(dim_product.select("product_key", "category"), "product_key")
    per_category = joined.groupBy("category", "year", "quarter").agg(
        F.sum("revenue_exact").alias("revenue"),
        F.sum("qty").cast("long").alias("qty"),
    )
    # The exact total, so that a quarter whose refunds equal its sales has no share at all.
    quarter_total = F.sum("revenue").over(Window.partitionBy("year", "quarter"))
    return per_category.select(
        "category", F.col("year").cast("int").alias("year"), F.col("quarter").cast("int").alias("quarter"),
        F.col("revenue").cast("double").alias("revenue"), "qty",
        F.when(quarter_total != 0, F.col("revenue").cast("double") / quarter_total.cast("double")).alias("share"),
    )


def expired_product_sales(fact: DataFrame, dim_product: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Products sold after their expiry date, with the count, first such day and revenue."""
    per_product_day = _dated(fact, dim_date, "full_date").groupBy("product_key", "full_date").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("sale_total_price").alias("revenue_exact")
    )
    products = dim_product.where(F.col("expiry_date").isNotNull()).select(
        "product_key", "product_name", "expiry_date"
    )
    expired = per_product_day.join(products, "product_key").where(F.col("expiry_date") < F.col("full_date"))
    return expired.groupBy("product_key", "product_name", "expiry_date").agg(
        F.sum("sales").cast("long").alias("expired_sales"),
        F.min("full_date").alias("first_expired_sale"),
        F.sum("revenue_exact").cast("double").alias("revenue"),
    )


def supplier_catalog_summary(dim_product: DataFrame, dim_supplier: DataFrame, fact: DataFrame) -> DataFrame:
    """Per supplier: catalogue size and list-price mean, sold products and the sales-weighted price.

    One aggregation of the fact per product (checkpointed, one row per product)
    serves both the sold-product count and the supplier mart's sales-weighted price.
    """
    from salesmart.plans.marts import sales_by, suppliers_from

    checkpoint_root(fact.sparkSession)
    per_product = sales_by(fact, "product_key").checkpoint()
    sold = per_product.select("product_key", F.lit(1).alias("_sold"))
    products = dim_product.select("product_key", "supplier_key", "price").join(sold, "product_key", "left")
    catalog = products.groupBy("supplier_key").agg(
        F.count(F.lit(1)).alias("products"),
        F.try_divide(F.sum("price").cast("double"), F.count("price")).alias("catalog_avg_price"),
        F.count("_sold").alias("sold_products"),
    )
    weighted = suppliers_from(per_product, dim_product, dim_supplier).select(
        "supplier_key", F.col("avg_product_price").alias("sales_avg_price"))
    return (
        dim_supplier.select("supplier_key", "supplier_name")
        .join(catalog, "supplier_key", "left")
        .join(weighted, "supplier_key", "left")
        .select(
            "supplier_key", "supplier_name",
            F.coalesce(F.col("products"), F.lit(0)).cast("long").alias("products"),
            "catalog_avg_price",
            F.coalesce(F.col("sold_products"), F.lit(0)).cast("long").alias("sold_products"),
            "sales_avg_price",
        )
    )


def stores_sharing_names(dim_store: DataFrame) -> DataFrame:
    """Store names held by two or more stores, with their distinct cities."""
    return (
        dim_store.where(F.col("store_name").isNotNull())
        .groupBy("store_name")
        .agg(F.count(F.lit(1)).alias("stores"), F.sort_array(F.collect_set("city")).alias("cities"))
        .where(F.col("stores") >= 2)
        .select("store_name", F.col("stores").cast("long").alias("stores"), "cities")
    )


def sales_enriched(
    fact: DataFrame,
    dim_date: DataFrame,
    dim_customer: DataFrame,
    dim_store: DataFrame,
    dim_product: DataFrame,
    dim_supplier: DataFrame,
) -> DataFrame:
    """Every sale with its date, customer, store, product and supplier attributes.

    Outer joins keep every sale.  Product and supplier are joined first (a
    dimension-sized join), so the fact meets each dimension once.  The calendar
    is broadcast.  The other dimensions can grow with the data and are left to
    Spark's size check; the few keys that hold a large share of the sales (the
    web shop, the guest checkout) make skewed join partitions, which adaptive
    execution splits at run time (``spark.sql.adaptive.skewJoin.enabled``).
    Splitting them by hand would read the fact once per branch and join level.
    """
    products = dim_product.select("product_key", "product_name", "category", "price", "supplier_key").join(
        dim_supplier.select("supplier_key", "supplier_name"), "supplier_key", "left"
    ).drop("supplier_key")
    calendar = bounded_broadcast(dim_date.select("date_key", "full_date"))
    return (
        fact.join(calendar, "date_key", "left")
        .join(dim_customer.select("customer_key", "customer_email",
                                  F.col("country").alias("customer_country")), "customer_key", "left")
        .join(dim_store.select("store_key", "store_name", F.col("country").alias("store_country")),
              "store_key", "left")
        .join(products, "product_key", "left")
        .select(
            "sales_key", "full_date", "customer_email", "customer_country", "store_name", "store_country",
            "product_name", "category", "price", "supplier_name", "sale_quantity", "sale_total_price",
        )
    )


def approx_monthly_distinct_customers(
    fact: DataFrame, dim_date: DataFrame, relative_error: float = 0.01
) -> DataFrame:
    """Distinct buying customers per month by HyperLogLog++, with exact order counts.

    Sketches merge map-side, so memory per task is a fixed register array per
    month whatever the number of customers.
    """
    return _dated(fact, dim_date, "year", "month").groupBy("year", "month").agg(
        F.approx_count_distinct("customer_key", rsd=relative_error).cast("long").alias("customers"),
        F.count(F.lit(1)).cast("long").alias("orders"),
    ).select(F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"),
             "customers", "orders")


def approx_store_total_quantiles(fact: DataFrame, dim_store: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Median, 90th and 99th percentile of sale totals per store, by mergeable quantile sketches.

    Sketches are built per store key before the store join (rank error about
    1/accuracy), so the web shop's tenth of all sales is combined map-side.
    """
    totals = fact.where(F.col("sale_total_price").isNotNull()).select(
        "store_key", F.col("sale_total_price").cast("double").alias("total")
    )
    sketches = totals.groupBy("store_key").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("total", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return sketches.join(dim_store.select("store_key"), "store_key", "left_semi").select(
        "store_key", F.col("n").cast("long").alias("n"),
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
    )


def approx_top_products(fact: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products with at least ``min_share`` of the fact rows, with their estimated row counts.

    One pass with a frequent-items sketch per task, merged into one: memory and
    shuffle depend on the sketch, not on the number of products.  The sketch
    tracks ``100 / min_share`` products, which keeps estimates within a thirtieth
    of ``min_share`` of all rows; they are never too low, so no such product is missed.
    """
    tracked, listed = math.ceil(100 / min_share), math.ceil(2 / min_share)
    sold = fact.where(F.col("product_key").isNotNull()).agg(
        F.count(F.lit(1)).alias("total"),
        F.expr(f"approx_top_k(product_key, {listed}, {tracked})").alias("top"),
    )
    return sold.select("total", F.explode("top").alias("top")).where(
        F.col("top.count") >= F.lit(min_share) * F.col("total")
    ).select(F.col("top.item").alias("product_key"), F.col("top.count").cast("long").alias("est_rows"))


def forecast_months(history: DataFrame, horizon: int = 3, trend_months: int = 24) -> DataFrame:
    """Revenue of each store in the ``horizon`` months after the last month of ``history``.

    ``history`` has one row per store and month with sales: ``store_key,
    store_name, year, month, revenue``; months without sales count as 0.  A
    calendar month's season is its usual ratio to the straight line through all
    stores' revenue, once it was seen twice.  Each store's own line is fitted to its
    last ``trend_months`` months without the season, which then multiplies the
    forecast.  Forecasts are never negative.  ``history_months`` counts a store's
    months with sales.
    """
    checkpoint_root(history.sparkSession)
    known = history.select("store_key", "store_name", (F.col("year") * 12 + F.col("month") - 1).alias("at"),
                           F.coalesce("revenue", F.lit(0.0)).alias("revenue")).checkpoint()
    totals = known.groupBy("at").agg(F.sum("revenue").alias("total"))
    last, slope, start = totals.agg(
        F.max("at"), F.regr_slope("total", "at"), F.regr_intercept("total", "at")).first()
    last = F.lit(last).cast("int")
    ratio = F.col("total") / (F.lit(start) + F.lit(slope) * F.col("at"))
    seasons = totals.groupBy((F.col("at") % 12).alias("calendar_month")).agg(
        F.when(F.count(F.lit(1)) > 1, F.avg(ratio)).alias("season")).where("season > 0")

    def with_season(months: DataFrame) -> DataFrame:
        return months.withColumn("calendar_month", F.col("at") % 12).join(
            F.broadcast(seasons), "calendar_month", "left").fillna(1.0, ["season"])

    stores = known.groupBy("store_key", "store_name").agg(
        F.min("at").alias("first"), F.count(F.lit(1)).alias("history_months"))
    months = stores.select("*", F.explode(F.sequence(
        F.greatest("first", last - (trend_months - 1)), last)).alias("at"))
    past = with_season(months.join(known.select("store_key", "at", "revenue"), ["store_key", "at"], "left"))
    level = F.coalesce("revenue", F.lit(0.0)) / F.col("season")
    fits = past.groupBy("store_key", "store_name", "history_months").agg(
        F.regr_slope(level, "at").alias("slope"), F.regr_intercept(level, "at").alias("start"),
        F.avg(level).alias("mean"))
    ahead = with_season(fits.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("months_ahead"))
                        .withColumn("at", last + F.col("months_ahead")))
    line = F.coalesce(F.col("start") + F.col("slope") * F.col("at"), "mean")
    return ahead.select(
        "store_key", "store_name",
        F.floor(F.col("at") / 12).cast("int").alias("year"),
        (F.col("at") % 12 + 1).cast("int").alias("month"),
        "months_ahead",
        (F.greatest(line, F.lit(0.0)) * F.col("season")).alias("forecast_revenue"),
        F.col("history_months").cast("long").alias("history_months"),
    )


def monthly_revenue_forecast(
    fact: DataFrame, dim_store: DataFrame, dim_date: DataFrame, horizon: int = 3
) -> DataFrame:
    """Next months' revenue per store, from its recent trend and the season; see ``forecast_months``."""
    return forecast_months(store_monthly_revenue(fact, dim_store, dim_date), horizon)


def customer_segments_kmeans(
    fact: DataFrame, dim_customer: DataFrame, dim_date: DataFrame, k: int = 4, seed: int = 7
) -> DataFrame:
    """Customer segments by k-means over scaled recency, log frequency and log monetary value.

    Uses Spark MLlib's distributed k-means; segments are numbered by their mean
    monetary value, 0 the highest, so labels are stable across runs.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    rfm = customer_rfm(fact, dim_customer, dim_date)
    features = rfm.select(
        "customer_key", "customer_email", "recency_days", "frequency", "monetary",
        F.col("recency_days").cast("double").alias("f_recency"),
        F.log1p(F.col("frequency").cast("double")).alias("f_frequency"),
        F.log1p(F.greatest(F.coalesce(F.col("monetary"), F.lit(0.0)), F.lit(0.0))).alias("f_monetary"),
    )
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["f_recency", "f_frequency", "f_monetary"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster"),
    ])
    scored = pipeline.fit(features).transform(features)
    order = scored.groupBy("cluster").agg(F.avg(F.coalesce("monetary", F.lit(0.0))).alias("_m"))
    ranked = order.select("cluster", (F.rank().over(Window.orderBy(F.desc("_m"), "cluster")) - 1)
                          .cast("int").alias("segment"))
    return scored.join(F.broadcast(ranked), "cluster").select(
        "customer_key", "customer_email", "segment", "recency_days", "frequency", "monetary"
    )


# Equivalent SQL (DuckDB) for the exact reports above, without the pre-aggregation.

COUNTRY_YEAR_REVENUE_SQL = """
SELECT c.country, CAST(d.year AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(DISTINCT f.customer_key) AS BIGINT) AS customers,
       CAST(sum(f.sale_total_price) AS DOUBLE) AS revenue
FROM fact_sales f JOIN dim_customer c ON f.customer_key = c.customer_key
JOIN dim_date d ON f.date_key = d.date_key
GROUP BY c.country, d.year
"""

CUSTOMER_RFM_SQL = """
WITH j AS (
  SELECT f.customer_key, c.customer_email, d.full_date, f.sale_total_price
  FROM fact_sales f JOIN dim_customer c ON f.customer_key = c.customer_key
  JOIN dim_date d ON f.date_key = d.date_key)
SELECT customer_key, customer_email, max(full_date) AS last_purchase,
       CAST(date_diff('day', max(full_date), (SELECT max(full_date) FROM j)) AS INTEGER) AS recency_days,
       CAST(count(*) AS BIGINT) AS frequency, CAST(sum(sale_total_price) AS DOUBLE) AS monetary
FROM j GROUP BY customer_key, customer_email
"""

CUSTOMER_COHORT_RETENTION_SQL = """
WITH m AS (
  SELECT DISTINCT f.customer_key, d.year * 12 + d.month - 1 AS mi
  FROM fact_sales f JOIN dim_customer c ON f.customer_key = c.customer_key
  JOIN dim_date d ON f.date_key = d.date_key),
co AS (SELECT customer_key, min(mi) AS ci FROM m GROUP BY customer_key),
sz AS (SELECT ci, count(*) AS cohort_size FROM co GROUP BY ci)
SELECT CAST(co.ci // 12 AS INTEGER) AS cohort_year, CAST(co.ci % 12 + 1 AS INTEGER) AS cohort_month,
       CAST(m.mi - co.ci AS INTEGER) AS months_since, CAST(count(*) AS BIGINT) AS active,
       CAST(any_value(sz.cohort_size) AS BIGINT) AS cohort_size
FROM m JOIN co ON m.customer_key = co.customer_key JOIN sz ON sz.ci = co.ci
GROUP BY co.ci, m.mi - co.ci
"""

STORE_MONTHLY_REVENUE_SQL = """
SELECT s.store_key, s.store_name, CAST(d.year AS INTEGER) AS year, CAST(d.month AS INTEGER) AS month,
       CAST(count(*) AS BIGINT) AS orders, CAST(sum(f.sale_total_price) AS DOUBLE) AS revenue
FROM fact_sales f JOIN dim_store s ON f.store_key = s.store_key JOIN dim_date d ON f.date_key = d.date_key
GROUP BY s.store_key, s.store_name, d.year, d.month
"""

CATEGORY_QUARTER_REVENUE_SQL = """
WITH g AS (
  SELECT p.category, d.year, d.quarter, CAST(sum(f.sale_total_price) AS DOUBLE) AS revenue,
         CAST(sum(f.sale_quantity) AS BIGINT) AS qty
  FROM fact_sales f JOIN dim_product p ON f.product_key = p.product_key
  JOIN dim_date d ON f.date_key = d.date_key
  GROUP BY p.category, d.year, d.quarter)
SELECT category, CAST(year AS INTEGER) AS year, CAST(quarter AS INTEGER) AS quarter, revenue, qty,
       CASE WHEN sum(revenue) OVER (PARTITION BY year, quarter) <> 0
            THEN revenue / sum(revenue) OVER (PARTITION BY year, quarter) END AS share
FROM g
"""

EXPIRED_PRODUCT_SALES_SQL = """
SELECT p.product_key, p.product_name, p.expiry_date, CAST(count(*) AS BIGINT) AS expired_sales,
       min(d.full_date) AS first_expired_sale, CAST(sum(f.sale_total_price) AS DOUBLE) AS revenue
FROM fact_sales f JOIN dim_product p ON f.product_key = p.product_key
JOIN dim_date d ON f.date_key = d.date_key
WHERE p.expiry_date IS NOT NULL AND p.expiry_date < d.full_date
GROUP BY p.product_key, p.product_name, p.expiry_date
"""

STORES_SHARING_NAMES_SQL = """
SELECT store_name, CAST(count(*) AS BIGINT) AS stores,
       list_sort(list_distinct(list(city) FILTER (WHERE city IS NOT NULL))) AS cities
FROM dim_store WHERE store_name IS NOT NULL
GROUP BY store_name HAVING count(*) >= 2
"""

SALES_ENRICHED_SQL = """
SELECT f.sales_key, d.full_date, c.customer_email, c.country AS customer_country,
       s.store_name, s.country AS store_country, p.product_name, p.category, p.price,
       su.supplier_name, f.sale_quantity, f.sale_total_price
FROM fact_sales f
LEFT JOIN dim_date d ON f.date_key = d.date_key
LEFT JOIN dim_customer c ON f.customer_key = c.customer_key
LEFT JOIN dim_store s ON f.store_key = s.store_key
LEFT JOIN dim_product p ON f.product_key = p.product_key
LEFT JOIN dim_supplier su ON p.supplier_key = su.supplier_key
"""


def _supplier_catalog_summary_sql() -> str:
    from salesmart.plans.marts import MART_SUPPLIERS_SQL

    return f"""
SELECT s.supplier_key, s.supplier_name,
       CAST(count(p.product_key) AS BIGINT) AS products,
       CAST(sum(p.price) AS DOUBLE) / nullif(count(p.price), 0) AS catalog_avg_price,
       CAST(count(p.product_key) FILTER (WHERE p.product_key IN (SELECT product_key FROM fact_sales))
            AS BIGINT) AS sold_products,
       any_value(ms.avg_product_price) AS sales_avg_price
FROM dim_supplier s
LEFT JOIN dim_product p ON p.supplier_key = s.supplier_key
LEFT JOIN ({MART_SUPPLIERS_SQL}) ms ON ms.supplier_key = s.supplier_key
GROUP BY s.supplier_key, s.supplier_name
"""


SUPPLIER_CATALOG_SUMMARY_SQL = _supplier_catalog_summary_sql()


def refund_share_by_store(fact: DataFrame, dim_store: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Refunds per store and month: sales with a negative total, their amount and share of orders.

    Totals are taken as given, so a refund is a sale row with a total below zero.
    """
    refund = F.col("sale_total_price") < 0
    per_store_month = _dated(fact, dim_date, "year", "month").groupBy("store_key", "year", "month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(refund, 1)).alias("refunds"),
        F.sum(F.when(refund, F.col("sale_total_price"))).alias("refund_exact"),
    )
    return per_store_month.join(dim_store.select("store_key", "store_name"), "store_key").select(
        "store_key", "store_name", F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"), F.col("orders").cast("long").alias("orders"),
        F.col("refunds").cast("long").alias("refunds"),
        F.col("refund_exact").cast("double").alias("refund_amount"),
        (F.col("refunds") / F.col("orders")).alias("refund_share"),
    )


REFUND_SHARE_BY_STORE_SQL = """
SELECT s.store_key, s.store_name, CAST(d.year AS INTEGER) AS year, CAST(d.month AS INTEGER) AS month,
       CAST(count(*) AS BIGINT) AS orders,
       CAST(count(*) FILTER (WHERE f.sale_total_price < 0) AS BIGINT) AS refunds,
       CAST(sum(f.sale_total_price) FILTER (WHERE f.sale_total_price < 0) AS DOUBLE) AS refund_amount,
       count(*) FILTER (WHERE f.sale_total_price < 0) / count(*) AS refund_share
FROM fact_sales f JOIN dim_store s ON f.store_key = s.store_key JOIN dim_date d ON f.date_key = d.date_key
GROUP BY s.store_key, s.store_name, d.year, d.month
"""


def seller_store_matrix(fact: DataFrame, dim_seller: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Orders and revenue per (seller, store) pair with both rows present: who sells where."""
    pairs = fact.groupBy("seller_key", "store_key").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("sale_total_price").alias("revenue_exact"))
    return (
        pairs.join(dim_seller.select("seller_key", "seller_email"), "seller_key")
        .join(dim_store.select("store_key", "store_name"), "store_key")
        .select("seller_key", "seller_email", "store_key", "store_name",
                F.col("orders").cast("long").alias("orders"),
                F.col("revenue_exact").cast("double").alias("revenue"))
    )


SELLER_STORE_MATRIX_SQL = """
SELECT se.seller_key, se.seller_email, st.store_key, st.store_name, CAST(count(*) AS BIGINT) AS orders,
       CAST(sum(f.sale_total_price) AS DOUBLE) AS revenue
FROM fact_sales f JOIN dim_seller se ON f.seller_key = se.seller_key JOIN dim_store st ON f.store_key = st.store_key
GROUP BY se.seller_key, se.seller_email, st.store_key, st.store_name
"""


def customer_lifetime_value(fact: DataFrame, dim_customer: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Per customer: revenue to date, first and last purchase day, purchase days and the mean gap
    in days between purchase days, the base of lifetime-value scoring.

    Facts are combined per (customer, day) first, so a customer's many sales on
    one day are one row before the customer-level aggregation.
    """
    per_day = _dated(fact, dim_date, "full_date").groupBy("customer_key", "full_date").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("sale_total_price").alias("revenue_exact"))
    per_customer = per_day.groupBy("customer_key").agg(
        F.sum("revenue_exact").alias("revenue_exact"),
        F.sum("orders").alias("orders"),
        F.min("full_date").alias("first_purchase"),
        F.max("full_date").alias("last_purchase"),
        F.count(F.lit(1)).alias("purchase_days"),
    )
    gap = F.when(F.col("purchase_days") > 1,
                 F.datediff("last_purchase", "first_purchase") / (F.col("purchase_days") - 1))
    return per_customer.join(dim_customer.select("customer_key", "customer_email"), "customer_key").select(
        "customer_key", "customer_email",
        F.col("revenue_exact").cast("double").alias("revenue"),
        F.col("orders").cast("long").alias("orders"),
        "first_purchase", "last_purchase",
        F.col("purchase_days").cast("long").alias("purchase_days"),
        gap.alias("mean_days_between"),
    )


CUSTOMER_LIFETIME_VALUE_SQL = """
WITH d AS (
  SELECT f.customer_key, c.customer_email, dd.full_date, count(*) AS orders, sum(f.sale_total_price) AS r
  FROM fact_sales f JOIN dim_customer c ON f.customer_key = c.customer_key
  JOIN dim_date dd ON f.date_key = dd.date_key
  GROUP BY f.customer_key, c.customer_email, dd.full_date)
SELECT customer_key, customer_email, CAST(sum(r) AS DOUBLE) AS revenue, CAST(sum(orders) AS BIGINT) AS orders,
       min(full_date) AS first_purchase, max(full_date) AS last_purchase, CAST(count(*) AS BIGINT) AS purchase_days,
       CASE WHEN count(*) > 1 THEN date_diff('day', min(full_date), max(full_date)) / (count(*) - 1) END
         AS mean_days_between
FROM d GROUP BY customer_key, customer_email
"""

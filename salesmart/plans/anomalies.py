"""Store days whose revenue is out of the ordinary for the store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import us_date_sql
from salesmart.streaming.records import daily_sums, with_sale_day


def _four_quartiles(ordered: Column, quarter: int) -> Column:
    """Four times the quartile ``quarter`` of a sorted array, interpolated between neighbours, exactly."""
    steps = (F.size(ordered) - 1) * quarter
    below = F.floor(steps / 4).cast("int")
    value = F.get(ordered, below)
    above = F.coalesce(F.get(ordered, below + 1), value)
    return value * 4 + (above - value) * (steps % 4).cast("decimal(1,0)")


def store_day_anomalies(records: DataFrame) -> DataFrame:
    """Days on which a store's revenue lies over three quartile ranges outside its quartiles.

    Daily revenue comes from the records loaded on time, as in the daily store
    figures; days without revenue are not judged.  Records are summed map-side
    first, so a store contributes one number per day, however many sales it has.
    Bounds are compared as exact decimals and converted afterwards.
    """
    daily = daily_sums(with_sale_day(records)).where(F.col("revenue_exact").isNotNull()).select(
        "store_email", "sale_day", F.col("revenue_exact").cast("decimal(24,2)").alias("revenue"))
    stores = daily.groupBy("store_email").agg(
        F.sort_array(F.collect_list("revenue")).alias("ordered"),
        F.collect_list(F.struct("sale_day", "revenue")).alias("days"))
    first, third = _four_quartiles(F.col("ordered"), 1), _four_quartiles(F.col("ordered"), 3)
    ranged = stores.select("store_email", "days", first.alias("first"), third.alias("third")).select(
        "store_email", F.explode("days").alias("day"),
        (F.col("first") - (F.col("third") - F.col("first")) * 3).alias("low"),
        (F.col("third") + (F.col("third") - F.col("first")) * 3).alias("high"))
    revenue = F.col("day.revenue")
    return ranged.where((revenue * 4 < F.col("low")) | (revenue * 4 > F.col("high"))).select(
        "store_email", "day.sale_day", revenue.cast("double").alias("revenue"),
        (F.col("low").cast("double") / 4).alias("usual_low"), (F.col("high").cast("double") / 4).alias("usual_high"))


# Equivalent SQL (DuckDB).  A day's weight in a quartile falls with its distance from the quartile's position.
STORE_DAY_ANOMALIES_SQL = f"""
WITH daily AS (
    SELECT store_email, d AS sale_day, CAST(sum(sale_total_price) AS DECIMAL(24,2)) AS revenue
    FROM (SELECT *, {us_date_sql("sale_date")} AS d FROM sale_records) r
    WHERE d IS NOT NULL AND store_email IS NOT NULL AND ingested_at < CAST(d + INTERVAL 8 DAY AS TIMESTAMP)
    GROUP BY store_email, d HAVING sum(sale_total_price) IS NOT NULL),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY store_email ORDER BY revenue) - 1 AS place,
           count(*) OVER (PARTITION BY store_email) - 1 AS last FROM daily),
quartiles AS (
    SELECT store_email, sum(revenue * CAST(greatest(0, 4 - abs(4 * place - last)) AS INTEGER)) AS q1,
           sum(revenue * CAST(greatest(0, 4 - abs(4 * place - 3 * last)) AS INTEGER)) AS q3
    FROM placed GROUP BY store_email)
SELECT store_email, sale_day, CAST(revenue AS DOUBLE) AS revenue,
       CAST(q1 - 3 * (q3 - q1) AS DOUBLE) / 4 AS usual_low, CAST(q3 + 3 * (q3 - q1) AS DOUBLE) / 4 AS usual_high
FROM daily JOIN quartiles USING (store_email)
WHERE 4 * revenue < q1 - 3 * (q3 - q1) OR 4 * revenue > q3 + 3 * (q3 - q1)
"""

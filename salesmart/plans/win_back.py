"""How likely customers are to buy again soon, to choose whom to win back."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.relational import bounded_broadcast
from salesmart.sources.tables import checkpoint_root

_RECENT_DAYS = (90, 365)


def _buying_habits(as_of: date) -> Column:
    """A customer's habits up to ``as_of``; ``last_purchase`` is NULL for those who hadn't bought by then."""
    day = F.when(F.col("full_date") <= F.lit(as_of), F.col("full_date"))
    recent = [F.count(F.when(day > F.date_sub(F.lit(as_of), n), 1)).alias(f"purchases_{n}") for n in _RECENT_DAYS]
    return F.struct(F.max(day).alias("last_purchase"), F.min(day).alias("first_purchase"), F.count(day).alias("purchases"), *recent)


def _measures(habits: str, as_of: date) -> list[Column]:
    since = [F.datediff(F.lit(as_of), F.col(f"{habits}.{c}_purchase")) + 1 for c in ("last", "first")]
    rate = F.log((F.col(f"{habits}.purchases") + 0.5) / (since[1] + 90))
    return [rate.alias("rate"), F.log(since[0]).alias("since_last"), F.log(since[1]).alias("since_first"),
            *[F.log1p(f"{habits}.purchases_{n}").alias(f"recent_{n}") for n in _RECENT_DAYS]]


def repurchase_probability(fact: DataFrame, dim_customer: DataFrame, dim_date: DataFrame, days: int = 90) -> DataFrame:
    """``customer_key, last_purchase, purchases, probability`` of a sale in the ``days`` after the latest sale of all.

    A logistic regression learns from all customers how habits up to ``days`` before the latest
    sale led to sales since, and is then asked about the habits of today.  Sales count if their
    day is in the calendar; customers without such a sale are left out.  If nobody had bought
    by then, there is nothing to learn from and every probability is 0.5.
    """
    checkpoint_root(fact.sparkSession)
    calendar = bounded_broadcast(dim_date.where("full_date IS NOT NULL").select("date_key", "full_date"))
    as_of = fact.select("date_key").distinct().join(calendar, "date_key").agg(F.max("full_date")).first()[0] or date.max
    before = as_of - timedelta(days)
    # One row per customer: the fact is combined where it is read, also for a customer with very many sales.
    habits = fact.join(calendar, "date_key").groupBy("customer_key").agg(
        _buying_habits(before).alias("past"), _buying_habits(as_of).alias("present")).join(
        dim_customer.select("customer_key"), "customer_key", "left_semi").checkpoint()
    known = habits.where("past.last_purchase IS NOT NULL").select(
        (F.col("present.purchases") > F.col("past.purchases")).cast("double").alias("label"), *_measures("past", before))
    result = habits.select("customer_key", "present.last_purchase", "present.purchases", *_measures("present", as_of))
    if known.isEmpty():
        return result.select("customer_key", "last_purchase", "purchases", F.lit(0.5).alias("probability"))
    vectors = VectorAssembler(inputCols=[c for c in known.columns if c != "label"], outputCol="features")
    model = LogisticRegression(regParam=1e-4).fit(vectors.transform(known))
    return model.transform(vectors.transform(result)).select(
        "customer_key", "last_purchase", "purchases", vector_to_array("probability")[1].alias("probability"))

"""The customer dimension with history: what was known of each customer, and from when to when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.keys import entity_key
from salesmart.sources.tables import checkpoint_root

ATTRIBUTES = ("first_name", "last_name", "age", "country", "postal_code", "pet_type", "pet_name", "pet_breed")


def customer_history(staging: DataFrame) -> DataFrame:
    """One row per version of a customer's attributes, with ``valid_from`` and ``valid_to`` (NULL while it holds).

    A customer's state at a load time comes from the record that sorts first by its
    attributes, NULLs last.  A version starts at each load time whose state differs from the
    one before, so returning to earlier values starts a new version.  Records without an
    email or a load time are left out.

    Records are first combined per email and load time.  States are then compared within a
    day, and days with each other, so that an email with very many records, such as the
    guest checkout, is spread over as many tasks as it has days.
    """
    checkpoint_root(staging.sparkSession)
    in_order = [c for name in ATTRIBUTES for c in (
        F.col(f"customer_{name}").isNull().alias(f"no_{name}"), F.col(f"customer_{name}").alias(name))]
    states = staging.where("customer_email IS NOT NULL AND ingested_at IS NOT NULL").groupBy(
        "customer_email", F.col("ingested_at").alias("valid_from")).agg(F.min(F.struct(*in_order)).alias("state")).withColumn(
        "day", F.to_date("valid_from"))

    same_day = Window.partitionBy("customer_email", "day")
    within = same_day.orderBy("valid_from")
    whole = within.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    between_days = Window.partitionBy("customer_email").orderBy("day")
    changed = ~F.col("state").eqNullSafe(F.col("before"))

    compared = states.select("*", F.lag("state").over(within).alias("before"), F.last("state").over(whole).alias("closing"),
                             (F.row_number().over(within) == 1).alias("opens")).where(F.col("opens") | changed).checkpoint()
    openings = compared.where("opens").withColumn("before", F.lag("closing").over(between_days))
    versions = compared.where("NOT opens").unionByName(openings).where(changed).select(
        "customer_email", "day", "valid_from", "state")

    followed = versions.select("*", F.lead("valid_from").over(within).alias("valid_to"),
                               F.first("valid_from").over(whole).alias("first_of_day")).checkpoint()
    last_of_day = followed.where("valid_to IS NULL").withColumn("valid_to", F.lead("first_of_day").over(between_days))
    return followed.where("valid_to IS NOT NULL").unionByName(last_of_day).select(
        entity_key("customer").alias("customer_key"), "customer_email", *[f"state.{name}" for name in ATTRIBUTES],
        "valid_from", "valid_to")


# Equivalent SQL (DuckDB), without the hashed key.
_COLUMNS = ", ".join(f"customer_{name} AS {name}" for name in ATTRIBUTES)
_ORDER = ", ".join(f"customer_{name} NULLS LAST" for name in ATTRIBUTES)
CUSTOMER_HISTORY_SQL = f"""
WITH states AS (
    SELECT customer_email, ingested_at AS valid_from, {_COLUMNS} FROM sale_records WHERE customer_email IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_email, ingested_at ORDER BY {_ORDER}) = 1),
compared AS (
    SELECT *, concat_ws('|', {", ".join(f"coalesce('=' || {name}, '-')" for name in ATTRIBUTES)}) AS state FROM states),
versions AS (
    SELECT * FROM compared
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_email ORDER BY valid_from))
SELECT customer_email, {", ".join(ATTRIBUTES)}, valid_from,
       lead(valid_from) OVER (PARTITION BY customer_email ORDER BY valid_from) AS valid_to FROM versions
"""

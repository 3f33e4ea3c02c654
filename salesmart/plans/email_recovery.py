"""Filling in missing emails of customers, sellers, stores and suppliers from other records of the same entity.

Sales join their dimensions through these emails, so a sale without one reaches no mart.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.schemas import STAGING
from salesmart.sources.tables import checkpoint_root

ENTITIES = ("customer", "seller", "store", "supplier")


def attributes_of(entity: str) -> list[str]:
    """The staging columns that describe an entity, without its email."""
    return [name for name in STAGING.names if name.startswith(f"{entity}_") and name != f"{entity}_email"]


def _missing(entity: str) -> Column:
    return F.coalesce(f"{entity}_email", F.lit("")) == ""


def recoverable_emails(staging: DataFrame, entity: str) -> DataFrame:
    """``(entity, recovered)``: descriptions that some records give without an email and all others with the same one.

    ``entity`` is a struct of all attributes, compared exactly; one with only NULLs describes nothing.
    Grouping takes the least and greatest email, which Spark combines before it moves rows.
    """
    columns = attributes_of(entity)
    email = F.when(~_missing(entity), F.col(f"{entity}_email"))
    return staging.where(reduce(Column.__or__, [F.col(c).isNotNull() for c in columns])).groupBy(
        F.struct(*columns).alias(entity)).agg(
        F.min(email).alias("recovered"), F.max(email).alias("_greatest"), F.max(_missing(entity)).alias("_wanted")).where(
        "_wanted AND recovered = _greatest").select(entity, F.col("recovered").alias(f"{entity}_recovered"))


def recover_emails(staging: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Staging with recovered emails filled in, and one row per filled email: ``source_file, id, entity, email``.

    Only records that miss an email are joined; all others pass through where they are read.
    An email stays as it is (NULL or empty) if other records disagree about it or none has it.
    """
    checkpoint_root(staging.sparkSession)
    incomplete = reduce(Column.__or__, map(_missing, ENTITIES))
    rows = staging.where(incomplete)
    for entity in ENTITIES:
        found = recoverable_emails(staging, entity)
        rows = rows.withColumn(entity, F.struct(*attributes_of(entity))).join(found, entity, "left").drop(entity).withColumn(
            f"{entity}_recovered", F.when(_missing(entity), F.col(f"{entity}_recovered")))
    rows = rows.checkpoint()
    filled = rows.select(*[F.coalesce(f"{c.removesuffix('_email')}_recovered", c).alias(c)
                           if c in {f"{e}_email" for e in ENTITIES} else F.col(c) for c in staging.columns])
    emails = F.array(*[F.struct(F.lit(e).alias("entity"), F.col(f"{e}_recovered").alias("email")) for e in ENTITIES])
    recovered = rows.select("source_file", "id", F.inline(emails)).where("email IS NOT NULL")
    return staging.where(~incomplete).unionByName(filled), recovered


def _recovered_emails_sql() -> str:
    parts = []
    for entity in ENTITIES:
        columns, email = ", ".join(attributes_of(entity)), f"nullif({entity}_email, '')"
        known = " OR ".join(f"{c} IS NOT NULL" for c in attributes_of(entity))
        parts.append(f"""
SELECT source_file, id, '{entity}' AS entity, least_email AS email FROM (
  SELECT *, min({email}) OVER same AS least_email, max({email}) OVER same AS greatest_email FROM sale_records
  WHERE {known} WINDOW same AS (PARTITION BY {columns}))
WHERE {email} IS NULL AND least_email = greatest_email""")
    return " UNION ALL ".join(parts)


# Every recovered email (DuckDB equivalent SQL).
RECOVERED_EMAILS_SQL = _recovered_emails_sql()

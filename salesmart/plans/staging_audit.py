"""Checks on staging before the star is built: completeness, repeats, conflicts and bad values.

Each check is one grouped aggregation over staging with map-side combining, so
a hot email or a record loaded many times never gathers in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import date_key, parse_us_date
from salesmart.functions.keys import null_to_empty
from salesmart.operators.components import connected_components
from salesmart.operators.relational import skew_split_join

# Customer attributes compared across the staging rows of one email, in report order.
CUSTOMER_ATTRIBUTES = (
    "customer_first_name", "customer_last_name", "customer_age", "customer_country",
    "customer_postal_code", "customer_pet_type", "customer_pet_name", "customer_pet_breed",
)

# The three staging columns that hold month/day/year texts.
DATE_TEXT_COLUMNS = ("sale_date", "product_release_date", "product_expiry_date")

# Leading or trailing white space, Unicode-aware, as removed before emails are compared.
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def staging_null_profile(staging: DataFrame) -> DataFrame:
    """Per column: rows, NULL values and empty strings, from one aggregation pass."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in staging.schema.fields:
        aggs.append(F.count(F.when(F.col(f.name).isNull(), 1)).alias(f"n_{f.name}"))
        if f.dataType.typeName() == "string":
            aggs.append(F.count(F.when(F.col(f.name) == "", 1)).alias(f"e_{f.name}"))
    totals = staging.agg(*aggs)
    per_column = F.array(*[
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(i + 1).alias("position"),
            F.col(f"n_{f.name}").alias("null_count"),
            (F.col(f"e_{f.name}") if f.dataType.typeName() == "string" else F.lit(0)).cast("long")
            .alias("empty_count"),
        )
        for i, f in enumerate(staging.schema.fields)
    ])
    return totals.select(F.col("_rows").alias("row_count"), F.inline(per_column)).select(
        "column_name", F.col("position").cast("int").alias("position"),
        F.col("row_count").cast("long").alias("row_count"),
        F.col("null_count").cast("long").alias("null_count"), "empty_count",
    )


def repeated_staging_records(staging: DataFrame) -> DataFrame:
    """Records identical in every column (NULL equal to NULL), with their number of copies.

    Whole records are wide (descriptions, addresses), so they are grouped by a
    256-bit digest of all their values and the few columns shown: one pass, with
    copies counted map-side, that never shuffles a record.
    """
    values = F.struct(*[F.col(c).cast("string").alias(c) for c in staging.columns])
    digest = F.unhex(F.sha2(F.to_json(values), 256))
    shown = ["source_file", "id", "sale_date", "customer_email", "sale_total_price"]
    groups = staging.groupBy(digest.alias("_record"), *shown).agg(F.count(F.lit(1)).cast("long").alias("copies"))
    return groups.where(F.col("copies") > 1).select(*shown, "copies")


def conflicting_customer_attributes(staging: DataFrame) -> DataFrame:
    """Customer emails whose rows disagree on an attribute, NULL counting as a value.

    An attribute conflicts when its minimum and maximum differ, or when some
    rows hold NULL and others a value; both are algebraic aggregates.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for a in CUSTOMER_ATTRIBUTES:
        aggs += [F.min(a).alias(f"min_{a}"), F.max(a).alias(f"max_{a}"), F.count(a).alias(f"cnt_{a}")]
    per_email = staging.where(F.col("customer_email").isNotNull()).groupBy("customer_email").agg(*aggs)
    flags = [
        F.when((F.col(f"min_{a}") != F.col(f"max_{a}"))
               | ((F.col(f"cnt_{a}") > 0) & (F.col(f"cnt_{a}") < F.col("rows"))), F.lit(a))
        for a in CUSTOMER_ATTRIBUTES
    ]
    listed = per_email.select(
        "customer_email", F.col("rows").cast("long").alias("rows"),
        F.filter(F.array(*flags), lambda x: x.isNotNull()).alias("conflicts"),
    )
    return listed.where(F.size("conflicts") > 0)


def unparsed_sale_dates(staging: DataFrame) -> DataFrame:
    """Sale-date texts that are not valid dates, with the staging rows each drops from the fact."""
    texts = staging.groupBy("sale_date").agg(F.count(F.lit(1)).alias("rows"))
    return texts.where(parse_us_date("sale_date").isNull()).select(
        "sale_date", F.col("rows").cast("long").alias("rows")
    )


def parse_date_texts(staging: DataFrame) -> DataFrame:
    """Every distinct text of the three date columns, parsed to a date and yyyymmdd key.

    Texts are counted first and each distinct text is parsed once.
    """
    pairs = F.array(*[
        F.struct(F.lit(c).alias("source_column"), F.col(c).alias("raw_text")) for c in DATE_TEXT_COLUMNS
    ])
    counted = staging.select(F.inline(pairs)).groupBy("source_column", "raw_text").agg(
        F.count(F.lit(1)).alias("rows")
    )
    parsed = counted.withColumn("parsed_date", parse_us_date("raw_text"))
    return parsed.select(
        "source_column", "raw_text", "parsed_date",
        date_key("parsed_date").alias("date_key"), F.col("rows").cast("long").alias("rows"),
    )


def normalize_email(c) -> F.Column:
    """An email with surrounding white space removed and Unicode lower-casing applied."""
    return F.lower(F.regexp_replace(c, _EDGE_SPACE, ""))


def customer_email_variants(staging: DataFrame) -> DataFrame:
    """Emails that become equal once trimmed and lower-cased, which exact keys split apart."""
    per_email = staging.where(F.col("customer_email").isNotNull()).groupBy("customer_email").agg(
        F.count(F.lit(1)).alias("rows")
    )
    grouped = per_email.withColumn("normalized", normalize_email(F.col("customer_email"))).groupBy(
        "normalized"
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.sort_array(F.collect_list("customer_email")).alias("variants"),
        F.sum("rows").alias("rows"),
    )
    return grouped.where(F.col("n") >= 2).select("normalized", "variants", F.col("rows").cast("long").alias("rows"))


def staging_total_audit(staging: DataFrame) -> DataFrame:
    """Per export file: rows, missing totals, negative totals, totals not equal to price times
    quantity (computed exactly), and the exact total."""
    total, price, qty = F.col("sale_total_price"), F.col("product_price"), F.col("sale_quantity")
    mismatch = total.isNotNull() & price.isNotNull() & qty.isNotNull() & (total != price * qty)
    return staging.groupBy("source_file").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count(F.when(total.isNull(), 1)).cast("long").alias("null_totals"),
        F.count(F.when(total < 0, 1)).cast("long").alias("negative_totals"),
        F.count(F.when(mismatch, 1)).cast("long").alias("mismatched"),
        F.sum(total).cast("decimal(22,2)").alias("total"),
    )


def product_price_drift(staging: DataFrame) -> DataFrame:
    """Products (natural key, NULL parts as '') whose rows carry more than one list price."""
    parts = [
        F.col("product_name").alias("product_name"),
        null_to_empty("product_category").alias("category"),
        null_to_empty("product_brand").alias("brand"),
        null_to_empty("supplier_email").alias("supplier_email"),
    ]
    priced = staging.where(F.col("product_name").isNotNull()).select(*parts, "product_price")
    distinct_prices = priced.where(F.col("product_price").isNotNull()).distinct()
    per_product = distinct_prices.groupBy("product_name", "category", "brand", "supplier_email").agg(
        F.count(F.lit(1)).alias("prices"), F.min("product_price").alias("min_price"),
        F.max("product_price").alias("max_price"),
    )
    return per_product.where(F.col("prices") >= 2).select(
        "product_name", "category", "supplier_email", F.col("prices").cast("long").alias("prices"),
        "min_price", "max_price",
    )


# Equivalent SQL (DuckDB) for the staging checks.

def _staging_null_profile_sql() -> str:
    from salesmart.schemas import STAGING

    parts = []
    for i, f in enumerate(STAGING.fields):
        empty = f"count(*) FILTER (WHERE {f.name} = '')" if f.dataType.typeName() == "string" else "0"
        parts.append(
            f"SELECT '{f.name}' AS column_name, {i + 1} AS position, CAST(count(*) AS BIGINT) AS row_count, "
            f"CAST(count(*) FILTER (WHERE {f.name} IS NULL) AS BIGINT) AS null_count, "
            f"CAST({empty} AS BIGINT) AS empty_count FROM sale_records"
        )
    return "\nUNION ALL\n".join(parts)


STAGING_NULL_PROFILE_SQL = _staging_null_profile_sql()


def _repeated_staging_records_sql() -> str:
    from salesmart.schemas import STAGING

    columns = ", ".join(f.name for f in STAGING.fields)
    return f"""
SELECT source_file, id, sale_date, customer_email, sale_total_price, CAST(count(*) AS BIGINT) AS copies
FROM sale_records GROUP BY {columns} HAVING count(*) > 1
"""


REPEATED_STAGING_RECORDS_SQL = _repeated_staging_records_sql()


def _conflicting_customer_attributes_sql() -> str:
    flags = ", ".join(
        f"CASE WHEN count(DISTINCT {a}) + max(CASE WHEN {a} IS NULL THEN 1 ELSE 0 END) > 1 THEN '{a}' END"
        for a in CUSTOMER_ATTRIBUTES
    )
    return f"""
SELECT customer_email, rows, conflicts FROM (
  SELECT customer_email, CAST(count(*) AS BIGINT) AS rows,
         list_filter([{flags}], lambda x: x IS NOT NULL) AS conflicts
  FROM sale_records WHERE customer_email IS NOT NULL GROUP BY customer_email) t
WHERE len(conflicts) > 0
"""


CONFLICTING_CUSTOMER_ATTRIBUTES_SQL = _conflicting_customer_attributes_sql()


def _unparsed_sale_dates_sql() -> str:
    from salesmart.functions.dates import us_date_sql

    return f"""
SELECT sale_date, CAST(count(*) AS BIGINT) AS rows FROM sale_records
WHERE ({us_date_sql('sale_date')}) IS NULL GROUP BY sale_date
"""


UNPARSED_SALE_DATES_SQL = _unparsed_sale_dates_sql()


def _parse_date_texts_sql() -> str:
    from salesmart.functions.dates import us_date_sql

    texts = "\nUNION ALL\n".join(
        f"SELECT '{c}' AS source_column, {c} AS raw_text FROM sale_records" for c in DATE_TEXT_COLUMNS
    )
    return f"""
SELECT source_column, raw_text, parsed_date,
       CAST(year(parsed_date) * 10000 + month(parsed_date) * 100 + day(parsed_date) AS INTEGER) AS date_key,
       rows
FROM (SELECT source_column, raw_text, {us_date_sql('raw_text')} AS parsed_date,
             CAST(count(*) AS BIGINT) AS rows
      FROM ({texts}) t GROUP BY source_column, raw_text) p
"""


PARSE_DATE_TEXTS_SQL = _parse_date_texts_sql()

STAGING_TOTAL_AUDIT_SQL = """
SELECT source_file, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE sale_total_price IS NULL) AS BIGINT) AS null_totals,
       CAST(count(*) FILTER (WHERE sale_total_price < 0) AS BIGINT) AS negative_totals,
       CAST(count(*) FILTER (WHERE sale_total_price IS NOT NULL AND product_price IS NOT NULL
                             AND sale_quantity IS NOT NULL
                             AND sale_total_price <> product_price * sale_quantity) AS BIGINT) AS mismatched,
       CAST(sum(sale_total_price) AS DECIMAL(22,2)) AS total
FROM sale_records GROUP BY source_file
"""

PRODUCT_PRICE_DRIFT_SQL = """
SELECT product_name, coalesce(product_category, '') AS category, coalesce(supplier_email, '') AS supplier_email,
       CAST(count(DISTINCT product_price) AS BIGINT) AS prices, min(product_price) AS min_price,
       max(product_price) AS max_price
FROM sale_records WHERE product_name IS NOT NULL
GROUP BY product_name, coalesce(product_category, ''), coalesce(product_brand, ''), coalesce(supplier_email, '')
HAVING count(DISTINCT product_price) >= 2
"""


def customer_identity_clusters(staging: DataFrame) -> DataFrame:
    """Customer emails grouped into people, transitively.

    Two emails belong together when they are equal once trimmed and lower-cased,
    or when some row of each has the same first name, last name and non-empty
    postal code.  Each email gets the smallest email of its cluster as the
    cluster id, and the cluster's size.
    """
    emails = staging.where(F.col("customer_email").isNotNull() & (F.col("customer_email") != ""))
    by_spelling = emails.select(
        F.col("customer_email").alias("node"),
        F.concat(F.lit("email:"), normalize_email(F.col("customer_email"))).alias("group"),
    )
    by_person = emails.where(
        F.col("customer_first_name").isNotNull() & F.col("customer_last_name").isNotNull()
        & F.col("customer_postal_code").isNotNull() & (F.col("customer_postal_code") != "")
    ).select(
        F.col("customer_email").alias("node"),
        F.concat_ws("\u0000", F.lit("person:"), "customer_first_name", "customer_last_name",
                    "customer_postal_code").alias("group"),
    )
    components = connected_components(by_spelling.unionByName(by_person)).checkpoint()
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    # A shared address can link very many people, so the largest clusters skip the shuffle.
    return skew_split_join(components, sizes, "component", "inner").select(
        F.col("node").alias("customer_email"), F.col("component").alias("cluster_id"),
        F.col("cluster_size").cast("long").alias("cluster_size"),
    )


# A record loaded at or after the start of this day after its sale day misses the daily figures.
LATE_AFTER_DAYS = 8


def late_loads_by_file(staging: DataFrame) -> DataFrame:
    """Per export file: records, records with a valid sale date, how many of those were loaded
    too late for the daily figures, and the longest delay in days."""
    day = parse_us_date("sale_date")
    late = F.col("ingested_at") >= F.date_add(day, LATE_AFTER_DAYS).cast("timestamp_ntz")
    return staging.groupBy("source_file").agg(
        F.count(F.lit(1)).cast("long").alias("records"),
        F.count(day).cast("long").alias("dated_records"),
        F.count(F.when(late, 1)).cast("long").alias("late_records"),
        F.max(F.datediff(F.to_date("ingested_at"), day)).cast("int").alias("max_delay_days"),
    )


def _late_loads_by_file_sql() -> str:
    from salesmart.functions.dates import us_date_sql

    return f"""
SELECT source_file, CAST(count(*) AS BIGINT) AS records, CAST(count(d) AS BIGINT) AS dated_records,
       CAST(count(*) FILTER (WHERE ingested_at >= CAST(d + INTERVAL 8 DAY AS TIMESTAMP)) AS BIGINT) AS late_records,
       CAST(max(date_diff('day', d, CAST(ingested_at AS DATE))) AS INTEGER) AS max_delay_days
FROM (SELECT *, {us_date_sql('sale_date')} AS d FROM sale_records) r GROUP BY source_file
"""


LATE_LOADS_BY_FILE_SQL = _late_loads_by_file_sql()

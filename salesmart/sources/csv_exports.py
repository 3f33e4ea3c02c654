"""Loading CSV sales exports into typed staging.

Exports arrive as whole CSV files (here: a table of file names and file
bodies).  They are first landed as files, one folder per export, and then read
back with Spark's CSV reader, which is JVM-side and reads the files in
parallel.  Each export has a header line, then one record per sale with the 50
staging columns by position:

* fields are comma-separated, records end with LF or CR LF, and a double-quoted
  field may hold commas, line breaks and doubled quotes; one file may mix both record ends,
  and blank lines between records hold no record;
* an unquoted empty field is NULL and ``""`` is the empty string; nothing is trimmed;
* an integer field is an optional sign and digits within the type's range; a
  decimal field is an optional sign, digits and an optional point, rounded half
  away from zero to the column's scale, with no thousands separator, within its
  precision.

A record with a field count other than 50, or with a field that fails its type,
is rejected (a repeated header line fails the ``id`` column).  The all-or-nothing
load refuses to replace staging if any record is rejected; the quarantining load
keeps the good records and writes the rejected ones, with file name, record
number, raw text and reason, to a quarantine table.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.schemas import STAGING_FIELDS
from salesmart.sources.sinks import write_table
from salesmart.sources.versions import new_version_dir, publish_tables

_INTEGER_TEXT = r"^[+-]?[0-9]+\z"
_DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]*)?\z"


# A quoted field with what stands before it, or the CR of a record end.
_QUOTED_OR_CR = r'((?:^|[,\n])"[^"]*+(?:""[^"]*+)*+")|\r(?=\n)'


class RejectedRecords(RuntimeError):
    """An all-or-nothing load found records that do not fit the staging schema."""


def land_exports(exports: DataFrame, landing_dir: str) -> str:
    """Write each export body as a file under ``landing_dir/file_name=<name>/``.

    One folder per export keeps its name with its records when they are read back.  Record
    ends become LF, because the reader would otherwise take the first line end for the form
    of all; line breaks within quotes stay as they are.
    """
    (exports.select("file_name", F.regexp_replace("body", _QUOTED_OR_CR, "$1").alias("body"))
     .repartition("file_name")
     .write.partitionBy("file_name")
     .text(landing_dir))
    return landing_dir


def _raw_schema() -> T.StructType:
    return T.StructType(
        [T.StructField(name, T.StringType()) for name, _ in STAGING_FIELDS]
        + [T.StructField("_corrupt", T.StringType()), T.StructField("file_name", T.StringType())]
    )


def _csv_reader(spark: SparkSession, schema: T.StructType | str) -> DataFrameReader:
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", True)
        .option("lineSep", "\n")
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "\u0000")
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_corrupt")
    )


def read_landed(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every record of the landed exports as text fields, with its file and raw form when malformed."""
    return _csv_reader(spark, _raw_schema()).csv(landing_dir)


def _field_check(name: str, dtype: T.DataType):
    """(typed value, failed flag) for one text field."""
    text = F.col(name)
    if isinstance(dtype, T.StringType):
        return text, F.lit(False)
    pattern = _INTEGER_TEXT if isinstance(dtype, T.IntegerType) else _DECIMAL_TEXT
    typed = F.when(text.rlike(pattern), F.expr(f"try_cast(`{name}` AS {dtype.simpleString()})"))
    return typed, text.isNotNull() & typed.isNull()


def _numbered(records: DataFrame) -> DataFrame:
    """Records with their ``record_number``: from 1 within each file, in file order.

    The read assigns increasing ids within each task and a file is read by one task,
    so a record's number is its id minus the first id of its file.
    """
    marked = records.withColumn("_mid", F.monotonically_increasing_id())
    firsts = marked.groupBy("file_name").agg(F.min("_mid").alias("_first"))
    return marked.join(firsts, "file_name").withColumn(
        "record_number", F.col("_mid") - F.col("_first") + 1).drop("_mid", "_first")


def type_records(raw: DataFrame) -> DataFrame:
    """Typed staging columns, the record's file and number, and ``_reason`` (NULL when the record is good)."""
    typed_cols, failures = [], [F.when(F.col("_corrupt").isNotNull(), F.lit("field count is not 50"))]
    for name, dtype in STAGING_FIELDS:
        value, failed = _field_check(name, dtype)
        typed_cols.append(value.cast(dtype).alias(name))
        failures.append(F.when(failed, F.lit(f"bad {dtype.simpleString()} in {name}")))
    return _numbered(raw).select(
        *typed_cols,
        F.col("file_name").alias("source_file"),
        "record_number",
        F.nullif(F.concat_ws("; ", *failures), F.lit("")).alias("_reason"),
    )


def raw_records(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every landed record's text as it stands in its file: ``source_file, record_number, raw_text``.

    The reader hands over the text of records that do not fit its schema, so this
    reads with a single column, which only a record of one field fits.
    """
    records = _csv_reader(spark, "_field string, _corrupt string, file_name string").csv(landing_dir)
    return _numbered(records).select(
        F.col("file_name").alias("source_file"), "record_number", F.coalesce("_corrupt", "_field").alias("raw_text"))


def parse_exports(spark: SparkSession, exports: DataFrame, landing_dir: str) -> DataFrame:
    """Land the exports, read them back and type every record (persisted for the two outputs)."""
    land_exports(exports, landing_dir)
    return type_records(read_landed(spark, landing_dir)).persist(StorageLevel.MEMORY_AND_DISK)


def accepted(typed: DataFrame) -> DataFrame:
    """Good records as staging rows: the 50 columns and the export file name."""
    return typed.where(F.col("_reason").isNull()).select(*[n for n, _ in STAGING_FIELDS], "source_file")


def rejected(typed: DataFrame) -> DataFrame:
    """Rejected records: file name, record number and reason."""
    return typed.where(F.col("_reason").isNotNull()).select(
        "source_file", "record_number", F.col("_reason").alias("reason"))


def reload_staging(spark: SparkSession, exports: DataFrame, out_root: str) -> str:
    """All-or-nothing load: replace staging only when every record of every export is good.

    On any rejected record, raises ``RejectedRecords`` and leaves the earlier
    staging table untouched.  Returns the path of the new table.
    """
    folder = new_version_dir(out_root)
    typed = parse_exports(spark, exports, f"{folder}/landing")
    try:
        bad = rejected(typed)
        problems = bad.limit(5).collect()
        if problems:
            total = bad.count()
            detail = "; ".join(f"{r['source_file']} record {r['record_number']}: {r['reason']}" for r in problems)
            raise RejectedRecords(f"{total} rejected records, staging left unchanged ({detail})")
        path = write_table(accepted(typed), folder, "staging")
        publish_tables(spark, out_root, {"staging": path})
        return path
    finally:
        typed.unpersist()


def load_with_quarantine(spark: SparkSession, exports: DataFrame, out_root: str) -> tuple[str, str]:
    """Load the good records into staging and the rejected ones, with their raw text, into a quarantine table.

    Both tables are replaced together, so a rerun adds no duplicates.  Returns both paths.
    """
    folder = new_version_dir(out_root)
    landing = f"{folder}/landing"
    typed = parse_exports(spark, exports, landing)
    try:
        staging_path = write_table(accepted(typed), folder, "staging")
        quarantine = rejected(typed).join(raw_records(spark, landing), ["source_file", "record_number"]).select(
            "source_file", "record_number", "raw_text", "reason")
        quarantine_path = write_table(quarantine, folder, "quarantine")
        publish_tables(spark, out_root, {"staging": staging_path, "quarantine": quarantine_path})
        return staging_path, quarantine_path
    finally:
        typed.unpersist()

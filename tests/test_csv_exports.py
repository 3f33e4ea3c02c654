"""CSV export loading: landed files read back, typed, and bad records quarantined.

The expected values come from a brute-force reading of the same bodies in plain
Python: a character-level CSV tokenizer that keeps quoted and unquoted empty
fields apart, and per-type checks written straight from the load rules.
"""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from salesmart.schemas import LOADED_STAGING, STAGING_FIELDS
from salesmart.sources import csv_exports
from salesmart.sources.versions import read_layer

HEADER = ",".join(name for name, _ in STAGING_FIELDS)


def tokenize(body: str) -> list[list]:
    """Records of a CSV body; an unquoted empty field is None, a quoted one ''."""
    records, record, field, quoted, in_quotes, i = [], [], [], False, False, 0
    at_start = True
    while i < len(body):
        ch = body[i]
        if in_quotes:
            if ch == '"' and i + 1 < len(body) and body[i + 1] == '"':
                field.append('"')
                i += 1
            elif ch == '"':
                in_quotes = False
            else:
                field.append(ch)
        elif ch == '"':
            in_quotes, quoted = True, True
        elif ch == ",":
            record.append("".join(field) if (field or quoted) else None)
            field, quoted = [], False
        elif ch in "\r\n":
            if ch == "\r" and i + 1 < len(body) and body[i + 1] == "\n":
                i += 1
            if record or field or quoted:
                record.append("".join(field) if (field or quoted) else None)
                records.append(record)
            record, field, quoted = [], [], False
        else:
            field.append(ch)
        at_start = False
        i += 1
    if record or field or quoted:
        record.append("".join(field) if (field or quoted) else None)
        records.append(record)
    del at_start
    return records


def typed_value(text, dtype):
    """(value, ok) for one field under the load rules."""
    if text is None:
        return None, True
    kind = dtype.simpleString()
    if kind == "string":
        return text, True
    if kind == "int":
        if not re.fullmatch(r"[+-]?[0-9]+", text):
            return None, False
        value = int(text)
        return (value, True) if -2**31 <= value < 2**31 else (None, False)
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]*)?", text):
        return None, False
    precision, scale = dtype.precision, dtype.scale
    value = Decimal(text).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)
    digits = len(value.as_tuple().digits) if value != 0 else 1
    if digits - scale > precision - scale and value != 0:
        return None, False
    return value, True


def brute_force_load(files: list[tuple[str, str]]):
    good, bad = [], []
    for name, body in files:
        records = tokenize(body)[1:]
        for number, fields in enumerate(records, start=1):
            if len(fields) != len(STAGING_FIELDS):
                bad.append((name, number))
                continue
            values = [typed_value(t, d) for t, (_, d) in zip(fields, STAGING_FIELDS)]
            if all(ok for _, ok in values):
                good.append(tuple(v for v, _ in values) + (name,))
            else:
                bad.append((name, number))
    return good, bad


def _row(**overrides) -> str:
    base = {name: ("1" if dtype.simpleString() == "int" else "1.00" if "decimal" in dtype.simpleString()
                   else f"{name}-text") for name, dtype in STAGING_FIELDS}
    base.update(overrides)
    return ",".join(base[name] for name, _ in STAGING_FIELDS)


# Made-up export files for the test: quoting, CR LF endings, empties and each kind of bad record.
MADE_UP_EXPORTS = [
    ("made up (a).csv", "\n".join([
        HEADER,
        _row(id="1", customer_email='"a,b@example.com"', product_description='"line one\nline ""two"""'),
        _row(id="2", customer_country="", customer_postal_code='""'),
        _row(id="3", customer_age="forty"),
        _row(id="4", product_price='"1,000.50"'),
        _row(id="5", sale_total_price="12345678901.00"),
        HEADER,
        _row(id="7", product_rating="1.005", product_weight="-2.0005"),
        ",".join(["8", "short"]),
        _row(id="9", customer_age='" 7"'),
        _row(id="10", sale_quantity='"7\n"'),
    ]) + "\n"),
    ("made up (b).csv", "\r\n".join([HEADER, _row(id="10", supplier_country="Last"),
                                     _row(id="11", sale_quantity="+4")]) + "\r\n"),
]


@pytest.fixture(scope="module")
def made_up(spark):
    return spark.createDataFrame(MADE_UP_EXPORTS, "file_name string, body string")


def _collect_staging_rows(df):
    return [tuple(r) for r in df.select(*LOADED_STAGING.fieldNames()).collect()]


def _collect_staging(df):
    return sorted(_collect_staging_rows(df))


def test_made_up_exports_match_brute_force(spark, made_up, scratch):
    root = f"{scratch}/csv-made-up"
    staging_path, quarantine_path = csv_exports.load_with_quarantine(spark, made_up, root)
    good, bad = brute_force_load(MADE_UP_EXPORTS)
    assert _collect_staging(spark.read.parquet(staging_path)) == sorted(good)
    quarantine = spark.read.parquet(quarantine_path).collect()
    assert sorted((r["source_file"], r["record_number"]) for r in quarantine) == sorted(bad)
    reasons = {r["record_number"]: r["reason"] for r in quarantine if r["source_file"] == "made up (a).csv"}
    assert "customer_age" in reasons[3] and "product_price" in reasons[4]
    assert "sale_total_price" in reasons[5] and "id" in reasons[6]
    assert reasons[8] == "field count is not 50" and "customer_age" in reasons[9]
    assert reasons[10] == "bad int in sale_quantity"
    texts = {r["record_number"]: r["raw_text"] for r in quarantine if r["source_file"] == "made up (a).csv"}
    assert texts == {3: _row(id="3", customer_age="forty"), 4: _row(id="4", product_price='"1,000.50"'),
                     5: _row(id="5", sale_total_price="12345678901.00"), 6: HEADER, 8: "8,short",
                     9: _row(id="9", customer_age='" 7"'), 10: _row(id="10", sale_quantity='"7\n"')}
    loaded = {r["id"]: r for r in spark.read.parquet(staging_path).collect()}
    assert loaded[1]["customer_email"] == "a,b@example.com"
    assert loaded[1]["product_description"] == 'line one\nline "two"'
    assert loaded[2]["customer_country"] is None and loaded[2]["customer_postal_code"] == ""
    assert loaded[7]["product_rating"] == Decimal("1.01") and loaded[7]["product_weight"] == Decimal("-2.001")
    assert loaded[10]["supplier_country"] == "Last" and loaded[11]["sale_quantity"] == 4


def test_line_ends_change_nothing_in_a_record(spark, scratch):
    """Made-up files with CR LF inside quotes, mixed record ends and a blank line load as they stand."""
    rows = [_row(id="1", product_description='"p\r\nq ""\r\n"""'), _row(id="2", supplier_country="x"), _row(id="3", supplier_country='"y"'),
            _row(id="4", customer_age='"no\r\nnumber"'), _row(id="5", product_description='"' + "long\r\n" * 50_000 + '"'),
            _row(id="6", store_phone='5" pipe'), _row(id="7")]
    files = [("crlf.csv", "\r\n".join([HEADER, *rows]) + "\r\n"),
             ("crlf header.csv", HEADER + "\r\n" + "\n".join(rows)),
             ("lf header.csv", HEADER + "\n" + "\r\n".join(rows) + "\r\n"),
             ("blank line.csv", "\n".join([HEADER, *rows[:3], "", *rows[3:]]) + "\n\n")]
    exports = spark.createDataFrame(files, "file_name string, body string")
    staging_path, quarantine_path = csv_exports.load_with_quarantine(spark, exports, f"{scratch}/csv-line-ends")
    good, _ = brute_force_load([("", "\n".join([HEADER, *(r for n, r in enumerate(rows, 1) if n not in (4, 6))]))])
    loaded = spark.read.parquet(staging_path).where("id <> 6")
    for name, _ in files:
        assert _collect_staging(loaded.where(F.col("source_file") == name)) == sorted((*row[:-1], name) for row in good)
    quarantine = spark.read.parquet(quarantine_path).collect()
    assert sorted((r["source_file"], r["record_number"], r["raw_text"]) for r in quarantine) == sorted((name, 4, rows[3]) for name, _ in files)


def test_rerun_replaces_instead_of_appending(spark, made_up, scratch):
    root = f"{scratch}/csv-rerun"
    first, _ = csv_exports.load_with_quarantine(spark, made_up, root)
    n = spark.read.parquet(first).count()
    second, _ = csv_exports.load_with_quarantine(spark, made_up, root)
    assert spark.read.parquet(second).count() == n


def test_all_or_nothing_load_keeps_earlier_staging(spark, made_up, scratch):
    root = f"{scratch}/csv-strict"
    clean = made_up.where("file_name = 'made up (b).csv'")
    path = csv_exports.reload_staging(spark, clean, root)
    before = _collect_staging(spark.read.parquet(path))
    with pytest.raises(csv_exports.RejectedRecords):
        csv_exports.reload_staging(spark, made_up, root)
    assert _collect_staging(spark.read.parquet(path)) == before
    assert _collect_staging(read_layer(spark, root, {"staging": LOADED_STAGING})["staging"]) == before


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_clean_exports_load_whole(spark, request, scratch, folder):
    exports = spark.read.parquet(f"{request.getfixturevalue(folder)}/clean_csv_files.parquet").distinct()
    path = csv_exports.reload_staging(spark, exports, f"{scratch}/csv-clean-{folder}")
    good, bad = brute_force_load([(r["file_name"], r["body"]) for r in exports.collect()])
    assert not bad
    assert sorted(map(repr, _collect_staging_rows(spark.read.parquet(path)))) == sorted(map(repr, good))


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_real_exports_match_brute_force(spark, request, scratch, folder):
    tables = request.getfixturevalue(folder)
    exports = spark.read.parquet(f"{tables}/sale_csv_files.parquet")
    files = [(r["file_name"], r["body"]) for r in exports.collect()]
    staging_path, quarantine_path = csv_exports.load_with_quarantine(spark, exports, f"{scratch}/csv-{folder}")
    good, bad = brute_force_load(files)
    assert _collect_staging(spark.read.parquet(staging_path)) == sorted(good)
    quarantine = spark.read.parquet(quarantine_path).collect()
    assert sorted((r["source_file"], r["record_number"]) for r in quarantine) == sorted(bad)

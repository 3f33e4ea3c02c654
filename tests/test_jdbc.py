"""Database export wiring, checked without a database: which table gets which options."""

from __future__ import annotations

from salesmart.schemas import MART_SORT_KEYS, STAR_KEYS
from salesmart.sources import jdbc


def test_marts_are_declared_with_their_sort_keys(monkeypatch):
    calls = {}
    monkeypatch.setattr(jdbc, "replace_rows", lambda df, url, table, props, create_table_options=None:
                        calls.setdefault(table, create_table_options))
    jdbc.export_marts({name: None for name in MART_SORT_KEYS}, "jdbc:example://host/marts", {"user": "u"})
    assert calls == {name: f"ENGINE = MergeTree() ORDER BY ({', '.join(keys)})"
                     for name, keys in MART_SORT_KEYS.items()}


def test_star_tables_keep_their_definitions(monkeypatch):
    calls = {}
    monkeypatch.setattr(jdbc, "replace_rows", lambda df, url, table, props, create_table_options=None:
                        calls.setdefault(table, create_table_options))
    jdbc.export_star({name: None for name in STAR_KEYS}, "jdbc:example://host/db", {"user": "u"}, schema="dw")
    assert calls == {f"dw.{name}": None for name in STAR_KEYS}


def test_star_reads_split_on_primary_keys(monkeypatch):
    seen = {}
    monkeypatch.setattr(jdbc, "read_table", lambda spark, url, table, props, column, parts:
                        seen.setdefault(table, (column, parts)))
    jdbc.read_star(None, "jdbc:example://host/db", {"user": "u"}, num_partitions=16)
    assert seen == {f"dw.{name}": (key, 16) for name, key in STAR_KEYS.items()}

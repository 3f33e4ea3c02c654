"""Reject low-quality documents by a decision list learned from labelled ones.

Every text is reduced to a few counts.  From the counts of labelled documents,
sequential covering learns rules one after another: a rule grows by the threshold
that best separates low quality from the rest, is pruned on documents it has not
seen, and removes what it covers before the next rule is learned.  The finished
list is an ordered Spark CASE expression over plain numbers: anyone can read it,
and applying it moves no rows.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.llm.frames import spare_name
from salesmart.llm.text_words import byte_words

_SYMBOLS = re.compile(r"[#*$%&|<>]")
_CAPITALS = re.compile(rb"[A-Z]")
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_marks")
_WINDOW = 3


def count_text(text: str | None) -> tuple[int, ...]:
    """The counts of one text, in the order of ``_COUNTS``; all 0 for a null text.

    Words are runs of non-space bytes; ``word_chars`` are their code points;
    ``n_symbols`` are characters of ``#*$%&|<>``; ``n_lines`` are lines with a
    word and ``n_dup_lines`` those equal to an earlier line; ``n_repeat_words``
    are the words within any run of three words that the text holds twice or
    more; ``n_capitals`` are A-Z and ``n_marks`` are exclamation and question marks.
    """
    words = byte_words(text)
    if not words:
        return (0,) * len(_COUNTS) if text is None else (0, 0, len(_SYMBOLS.findall(text)), 0, 0, 0, 0, 0)
    lines = [line for line in text.split("\n") if line.encode().strip()]
    return (
        len(words), len(text) - sum(map(text.count, " \t\n\v\f\r")), len(_SYMBOLS.findall(text)),
        len(lines) - len(set(lines)), _repeated_words(words), len(lines),
        len(_CAPITALS.findall(text.encode())), text.count("!") + text.count("?"))


def _repeated_words(words: list[bytes]) -> int:
    windows = list(zip(*(words[n:] for n in range(_WINDOW))))
    if len(set(windows)) == len(windows):
        return 0
    seen = Counter(windows)
    total = end = 0
    for start, window in enumerate(windows):
        if seen[window] > 1:
            total += start + _WINDOW - max(start, end)
            end = start + _WINDOW
    return total


@F.arrow_udf(T.StructType([T.StructField(name, T.LongType()) for name in _COUNTS]))
def text_counts(texts: pa.Array) -> pa.Array:
    """The counts of ``count_text`` as a struct column."""
    rows = np.array([count_text(t) for t in texts.to_pylist()], np.int64).reshape(-1, len(_COUNTS))
    return pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(column)) for column in rows.T], names=list(_COUNTS))


def features(counts: str) -> dict[str, Column]:
    """What rules may test, as shares that do not depend on the text's length, from a column of counts."""
    c = {name: F.col(f"{counts}.{name}") for name in _COUNTS}
    per_word = F.greatest(c["n_words"], F.lit(1))
    return {
        "chars_per_word": c["word_chars"] / per_word,
        "symbols_per_word": c["n_symbols"] / per_word,
        "marks_per_word": c["n_marks"] / per_word,
        "capital_share": c["n_capitals"] / F.greatest(c["word_chars"], F.lit(1)),
        "dup_line_share": c["n_dup_lines"] / F.greatest(c["n_lines"], F.lit(1)),
        "repeat_share": c["n_repeat_words"] / per_word,
    }


@dataclass(frozen=True)
class Condition:
    """``feature > threshold`` if ``above``, else ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, table: dict[str, np.ndarray]) -> np.ndarray:
        values = table[self.feature]
        return values > self.threshold if self.above else values <= self.threshold

    def column(self, by_name: dict[str, Column]) -> Column:
        value = by_name[self.feature]
        return value > F.lit(self.threshold) if self.above else value <= F.lit(self.threshold)


Rule = tuple[Condition, ...]


def learn_rules(table: dict[str, np.ndarray], low: np.ndarray, min_precision: float = 0.9,
                thresholds: int = 32) -> list[Rule]:
    """Ordered rules that each cover low-quality rows and, on unseen rows, hardly any others.

    ``table`` has one array per feature, ``low`` marks the rows of low quality.
    Two rows in three grow rules, the third prunes them.  Learning stops when a
    pruned rule is right in less than ``min_precision`` of the unseen rows it covers.
    """
    names = sorted(table)
    prune = np.arange(len(low)) % 3 == 2
    left = np.ones(len(low), bool)
    rules: list[Rule] = []
    while (left & low & ~prune).any():
        rule = _grow(table, names, low, left & ~prune, thresholds)
        rule = _prune(table, rule, low, left & prune)
        covered = left & _covers(table, rule)
        unseen = covered & prune
        if not rule or not (unseen & low).any() or (unseen & low).sum() < min_precision * unseen.sum():
            break
        rules.append(rule)
        left &= ~covered
    return rules


def _covers(table: dict[str, np.ndarray], rule: Rule) -> np.ndarray:
    covered = np.ones(len(next(iter(table.values()))), bool)
    for condition in rule:
        covered &= condition.holds(table)
    return covered


def _grow(table: dict[str, np.ndarray], names: list[str], low: np.ndarray, rows: np.ndarray, thresholds: int) -> Rule:
    """Add conditions by information gained per covered low-quality row, until no other row is covered."""
    rule: Rule = ()
    while (rows & ~low).any():
        hits, total = (rows & low).sum(), rows.sum()
        best, choice = 1e-9, None
        for name in names:
            for cut in _cuts(table[name][rows], thresholds):
                for above in (True, False):
                    condition = Condition(name, above, float(cut))
                    kept = rows & condition.holds(table)
                    found = (kept & low).sum()
                    gain = found * (np.log2(found / kept.sum()) - np.log2(hits / total)) if found else 0.0
                    if gain > best:
                        best, choice = gain, condition
        if choice is None:
            break
        rule, rows = (*rule, choice), rows & choice.holds(table)
    return rule


def _cuts(values: np.ndarray, thresholds: int) -> np.ndarray:
    """At most ``thresholds`` cuts spread over the values, each in the middle of a gap between two neighbours."""
    found = np.unique(values)
    below = np.unique(np.searchsorted(found, np.quantile(values, np.linspace(0, 1, thresholds), method="lower")))
    below = below[below < len(found) - 1]
    return (found[below] + found[below + 1]) / 2


def _prune(table: dict[str, np.ndarray], rule: Rule, low: np.ndarray, rows: np.ndarray) -> Rule:
    """The beginning of ``rule`` that does best on unseen rows; the shorter one if several do."""
    def worth(length: int) -> float:
        covered = rows & _covers(table, rule[:length])
        return (2 * (covered & low).sum() - covered.sum()) / max(1, covered.sum())

    return rule[:max(range(1, len(rule) + 1), key=lambda n: (worth(n), -n))] if rule else rule


def fit_rules(docs: DataFrame, labels: DataFrame, max_labels: int = 20_000, doc_id: str = "doc_id",
              text: str = "text", quality: str = "quality") -> list[Rule]:
    """Learn rules from the documents that ``labels`` calls low (0) or normal (1) in quality.

    At most ``max_labels`` labels are used, chosen by a hash of their id, which
    bounds what is sent to the workers and to the driver.  Without labels of both
    kinds there are no rules.
    """
    label, joined, counts = (spare_name(docs, name) for name in ("_low", "_labelled", "_counts"))
    chosen = labels.where(F.col(doc_id).isNotNull() & F.col(quality).isNotNull()).select(
        F.col(doc_id).alias(joined), (F.col(quality) == 0).alias(label)).orderBy(
        F.xxhash64(joined), joined, label).limit(max_labels)
    known = docs.join(F.broadcast(chosen), F.col(doc_id) == F.col(joined)).withColumn(counts, text_counts(text))
    columns = features(counts)
    rows = known.select(F.xxhash64(joined, text).alias("_order"), F.col(label).alias("_low"),
                        *[column.alias(name) for name, column in columns.items()]).toPandas()
    rows = rows.sort_values(list(rows.columns))
    return learn_rules({name: rows[name].to_numpy(float) for name in columns}, rows["_low"].to_numpy(bool))


def judge_quality(docs: DataFrame, rules: list[Rule], text: str = "text", min_words: int = 50,
                  max_repeat_percent: int = 50) -> DataFrame:
    """``docs`` with its text counts, ``base_failed`` and ``kept``; these replace columns of the same names.

    ``base_failed`` marks texts with fewer than ``min_words`` words or with more
    than ``max_repeat_percent`` of them in repeated runs.  Other texts are kept
    unless a rule rejects them.  Null and empty texts fail.
    """
    counts = spare_name(docs, "_counts")
    failed, kept = _verdict(counts, rules, min_words, max_repeat_percent)
    added = {name: F.col(f"{counts}.{name}") for name in _COUNTS} | {"base_failed": failed, "kept": kept}
    return docs.withColumn(counts, text_counts(text)).withColumns(added).drop(counts)


def keep_good(docs: DataFrame, rules: list[Rule], text: str = "text", min_words: int = 50,
              max_repeat_percent: int = 50) -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` keeps, with their own columns only."""
    counts = spare_name(docs, "_counts")
    _, kept = _verdict(counts, rules, min_words, max_repeat_percent)
    return docs.withColumn(counts, text_counts(text)).where(kept).drop(counts)


def _verdict(counts: str, rules: list[Rule], min_words: int, max_repeat_percent: int) -> tuple[Column, Column]:
    """``base_failed`` and ``kept`` from a column of counts."""
    columns = features(counts)
    words, repeated = F.col(f"{counts}.n_words"), F.col(f"{counts}.n_repeat_words")
    failed = (words < min_words) | (100 * repeated > max_repeat_percent * words)
    verdict = F.when(failed, F.lit(False))
    for rule in rules:
        matches = F.lit(True)
        for condition in rule:
            matches &= condition.column(columns)
        verdict = verdict.when(matches, F.lit(False))
    return failed, verdict.otherwise(F.lit(True))

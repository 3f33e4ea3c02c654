"""Collocations against plain counting, on texts made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

from salesmart.llm import collocations as module
from salesmart.llm.collocations import collocations

SCHEMA = "doc_id long, text string, lang string, phrase string, a string"


def expected(rows: list[tuple], least: int, top: int = 2000) -> list[tuple]:
    counts: dict = {}
    for _, text, lang in rows:
        seen = counts.setdefault(lang or "und" if lang is None else lang, Counter())
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in (1, 2, 3):
                seen.update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, seen in counts.items():
        ranked = []
        for phrase, a in seen.items():
            if len(phrase) < 2 or a < least:
                continue
            longer = [b for other, b in seen.items() if len(other) == 3 and len(phrase) == 2 and b >= least
                      and phrase in (other[:2], other[1:])]
            if any(100 * b >= 50 * a for b in longer):
                continue
            score, _, l, r = min((1_000_000 * a * a // (seen[phrase[:k]] * seen[phrase[k:]]), k, seen[phrase[:k]], seen[phrase[k:]])
                                 for k in range(1, len(phrase)))
            ranked.append((-score, -a, " ".join(phrase).encode(), l, r))
        n = sum(c for p, c in seen.items() if len(p) == 1)
        found += [(lang, rank, phrase.decode(), -a, l, r, n, -score)
                  for rank, (score, a, phrase, l, r) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(found)


def made_up_texts(seed: int) -> list[tuple]:
    pick = random.Random(seed)
    words = [f"{pick.choice('abÀé')}{n}" for n in range(40)] + ["New", "York", "x" * 300]
    rows = []
    for n in range(150):
        text = "".join(pick.choice(words[:pick.choice((5, 43))]) + pick.choice((" ", " ", " ", "  ", "\t ", ". ", "\n", ",")) for _ in range(120))
        rows.append((n, text + " New York City" * pick.randrange(3), pick.choice(("en", "en", "de", "", None))))
    return rows + [(7, "same " * 500, "en"), (7, "same " * 500, "en"), (None, None, "fr"), (8, "", "en"), (9, " .\t.. ", None)]


def test_equals_plain_counting(spark, monkeypatch):
    rows = made_up_texts(1)
    df = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    found = collocations(df, min_count=10)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(tuple(r) for r in found.collect()) == expected(rows, 10)
    assert sorted(tuple(r) for r in collocations(df, min_count=3, top=20).collect()) == expected(rows, 3, 20)


def test_long_texts_are_counted_in_pieces():
    rows, groups = zip(*module._pieces(module.pa.array(["a b. c", "word " * 1_500_000 + "end. " + "x. " * 10, "", "last"])))
    assert [r for group in rows for r in group] == [0, 1, 1, 3]
    assert b"".join(text for group in groups for text in group).endswith(b"x. last")


def test_no_texts_no_phrases(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).collect() == []


def test_scores_of_very_frequent_phrases_are_exact(spark):
    a, l, r = 2_999_999_999_999, 3_000_000_000_001, 3_000_000_000_007
    phrases = spark.createDataFrame([("en", "p q", ["p", "q"], a)], "lang string, phrase string, words array<string>, a long")
    counts = spark.createDataFrame([("en", "p", l), ("en", "q", r)], "lang string, phrase string, a long")
    assert module._scored(phrases, counts).first()["score"] == 1_000_000 * a * a // (l * r)

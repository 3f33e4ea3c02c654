"""Leaked test items against a plain alignment of every item with every text; all texts are made up."""

from __future__ import annotations

import random

from salesmart.llm.benchmark_overlap import alignment_score, with_leaked_items


def plain_score(item: list[str], words: list[str]) -> float:
    """Smith-Waterman by the book: 1 for a match, -1 for a changed, missing or added word."""
    row, best = [0] * (len(words) + 1), 0
    for a in item:
        before, row = row, [0]
        for n, b in enumerate(words, 1):
            row.append(max(0, before[n - 1] + (1 if a == b else -1), before[n] - 1, row[-1] - 1))
        best = max(best, *row)
    return best / len(item)


def edited(pick: random.Random, words: list[str], share: float) -> list[str]:
    out = []
    for word in words:
        change = pick.random()
        out += [word] if change > share else [] if change < share / 3 else ["new"] if change < share / 2 else [word, "more"]
    return out


def test_every_leak_that_scores_high_enough_is_found(spark):
    pick = random.Random(4)

    def words(n: int) -> list[str]:
        return [f"w{min(pick.randrange(300), pick.randrange(300))}" for _ in range(n)]

    items = {n: words(pick.randrange(15, 60)) for n in range(30)} | {90: ["only", "these", "words"], 91: ["four", "words", "of", "it"]}
    texts = {n: words(80) for n in range(60)}
    for n in range(60):
        item = items[n % 30]
        texts[n][40:40] = edited(pick, item, n / 200)
    texts |= {100: ["only", "these", "words"], 101: ["only", "these", "new", "words"], 102: ["x", "four", "words", "of", "it"],
              103: ["four", "words", "of"], 104: [w for item in items.values() for w in item]}
    docs = spark.createDataFrame([(n, " ".join(t), "x") for n, t in texts.items()] + [(200, None, "x"), (201, "", "x")],
                                 "doc_id long, text string, item string")
    benchmark = spark.createDataFrame([(n, " ".join(i)) for n, i in items.items()], "item_id long, text string")
    found = {r["doc_id"]: {x["item_id"]: x["score"] for x in r["leaked_items"]} for r in with_leaked_items(docs, benchmark).collect()}
    scores = {n: {i: plain_score(item, text) for i, item in items.items()} for n, text in texts.items()}
    assert all(alignment_score(items[i], texts[n]) == s for n, by_item in scores.items() for i, s in by_item.items())
    assert found == {n: {i: s for i, s in by_item.items() if s >= (0.6 if len(items[i]) > 4 else 1)} for n, by_item in scores.items()} | {
        200: {}, 201: {}}


def test_an_edit_in_every_fifth_word_is_found(spark):
    item = [f"w{n}" for n in range(20)]
    text = [w if n % 5 != 4 else "new" for n, w in enumerate(item)]  # no five words in a row are left
    docs = spark.createDataFrame([(1, " ".join(text))], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, " ".join(item))], "item_id long, text string")
    assert [tuple(x) for x in with_leaked_items(docs, benchmark).first()["leaked_items"]] == [(7, 0.65), (8, 0.65)]

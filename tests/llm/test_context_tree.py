"""The byte model against a plain recursive version, and its scores on odd rows."""

from __future__ import annotations

import random
from collections import Counter
from math import exp, isclose, lgamma, log, log10, pi

import pytest
from pyspark.sql import functions as F

from salesmart.llm import context_tree


def plain_scores(learn: list[str], score: list[str], depth: int) -> list[float]:
    """log10 probabilities by context-tree weighting, one decision at a time."""
    counts: Counter = Counter()
    children: dict = {}

    def decisions(text: str):
        data = bytes(depth) + text.encode().lower() + b"\0"
        for at in range(depth, len(data)):
            bits = f"{data[at]:08b}"
            for i in range(8):
                yield bits[:i], [data[at - d:at] for d in range(depth + 1)], int(bits[i])

    for text in learn:
        for before, contexts, bit in decisions(text):
            for shorter, context in zip([None, *contexts], contexts):
                counts[before, context, bit] += 1
                children.setdefault((before, shorter), set()).add(context)

    def estimate(node):
        zeros, ones = counts[*node, 0], counts[*node, 1]
        return lgamma(zeros + .5) + lgamma(ones + .5) - lgamma(zeros + ones + 1) - log(pi)

    coded: dict = {}

    def weighted(before, context):
        node = before, context
        if node not in coded:
            own = estimate(node)
            if len(context) < depth:
                longer = sum(weighted(before, c) for c in children.get(node, ()))
                own = max(own, longer) + log(1 + exp(-abs(own - longer))) - log(2)
            coded[node] = own
        return coded[node]

    def chance(before, contexts):
        """Of a one, in the first of the contexts and all longer ones."""
        node = before, contexts[0]
        zeros, ones = counts[*node, 0], counts[*node, 1]
        own = (ones + .5) / (zeros + ones + 1)
        if len(contexts) == 1 or not counts[before, contexts[1], 0] + counts[before, contexts[1], 1]:
            return own
        weight = exp(estimate(node) - log(2) - weighted(*node))
        return weight * own + (1 - weight) * chance(before, contexts[1:])

    return [sum(log10(p if bit else 1 - p) for before, contexts, bit in decisions(text) for p in [chance(before, contexts)])
            for text in score]


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(3)
    made = [" ".join(pick.choice(["the", "Cat", "sat", "on", "mat", "ÄÖ", "x\ny"]) for _ in range(pick.randrange(60)))
            for _ in range(12)]
    return [*made, made[0], "zq#x" * 9, None, ""]


@pytest.mark.parametrize("sent_runs, piece", [(1 << 20, 1 << 21), (40, 50), (0, 1 << 21)])
def test_scores_equal_the_plain_version_however_much_is_joined(spark, monkeypatch, texts, sent_runs, piece):
    monkeypatch.setattr(context_tree, "_CHUNK", piece)  # also cuts texts into pieces
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = context_tree.score_texts(df, F.col("doc_id") % 3 == 1, depth=3, sent_runs=sent_runs).orderBy("doc_id").collect()
    expected = plain_scores([t or "" for n, t in enumerate(texts) if n % 3 != 1], [t or "" for t in texts], 3)
    assert [r["doc_id"] for r in found] == list(range(len(texts)))
    assert all(isclose(r["score"], p, rel_tol=1e-6) for r, p in zip(found, expected))


def test_every_context_of_the_corpus_is_kept_and_predicts_a_distribution(spark):
    pick = random.Random(4)
    seen = {pick.getrandbits(32): pick.randrange(1, 50) for _ in range(3000)}
    contexts = [*{key >> 8 for key in seen}][:20] + [0x616263]
    rows = spark.createDataFrame([*seen.items(), *((c << 8 | b, 0) for c in contexts for b in range(256))], "key long, n long")
    runs = rows.groupBy("key").agg(F.sum("n").alias("n")).checkpoint()
    found = context_tree.run_probabilities(runs, 3).checkpoint()
    assert found.count() == runs.count()
    sums = found.where(F.shiftright("key", 8).isin(contexts)).groupBy(F.shiftright("key", 8)).agg(
        F.sum(F.pow(F.lit(10.0), "log_p")).alias("p")).collect()
    assert len(sums) == len(contexts)
    assert all(abs(r["p"] - 1) < 1e-9 for r in sums)


def test_models_learn_only_from_texts_that_are_not_held_out(spark):
    rows = [(n, "the cat sat on the mat " * 20) for n in range(8)] + [(8, None), (9, "zq#x" * 100)]
    df = spark.createDataFrame([(*r, "x", "y") for r in rows], "doc_id long, text string, n string, KEY string")
    scores = {r["doc_id"]: r for r in context_tree.score_texts(df, F.col("doc_id") >= 7).collect()}
    assert scores[7]["bits_per_byte"] < 0.5 < 4 < scores[9]["bits_per_byte"]
    assert scores[8]["n_tokens"] == scores[8]["n_known"] == 1
    assert scores[0]["train_tokens"] == 7 * 121
    # 847 tokens, 6 different: one unknown word and the end, which occurs 7 times.
    assert abs(scores[9]["base_score"] - sum(log10(n / (847 + 6 + 1)) for n in (1, 8))) < 1e-9


def test_nothing_to_learn_from(spark):
    df = spark.createDataFrame([(1, "ab"), (None, None)], "doc_id long, text string")
    assert context_tree.score_texts(df.limit(0), F.lit(False)).collect() == []
    found = {r["doc_id"]: r for r in context_tree.score_texts(df, F.lit(True)).collect()}
    assert isclose(found[1]["bits_per_byte"], 8) and isclose(found[None]["bits_per_byte"], 8)
    assert found[1]["train_tokens"] == 0

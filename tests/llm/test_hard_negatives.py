"""Hard negatives against a plain search through all rows, on vectors made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, windows string, score string"


def expected(rows: list[tuple], every: int) -> list[tuple]:
    taken = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows
             if i is not None and v and label is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for anchor, vector, label in taken:
        if anchor % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, v, other in taken if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            fit = [s for s in scored if s[2] != label and 50 * -score <= 100 * -s[0] <= 95 * -score][:3]
            found += [(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(fit, 1)]
    return sorted(found)


def made_up_vectors(n: int, size: int, whole: bool) -> list[tuple]:
    pick = np.random.default_rng(n)
    centres = pick.normal(size=(6, size))
    vectors = centres[pick.integers(0, 6, n)] + pick.normal(size=(n, size))
    vectors = np.rint(vectors) if whole else vectors / 8
    return [(i, v.tolist(), int(pick.integers(0, 4))) for i, v in enumerate(vectors)]


@pytest.mark.parametrize("n, size, whole, block", [(600, 12, False, 8192), (600, 12, False, 90), (500, 3, True, 8192), (900, 2, True, 400)])
def test_equals_a_plain_search(spark, n, size, whole, block):
    rows = made_up_vectors(n, size, whole)  # whole components give many equal scores
    df = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    found = hard_negatives(df, F.col("vec_id") % 20 == 0, block_rows=block)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(tuple(r) for r in found.collect()) == expected(rows, 20)


def test_unusable_rows_take_no_part(spark):
    bad = [(None, [1.0, 1.0], 1), (40, None, 1), (60, [], 1), (80, [1.0, None], 1), (100, [float("nan"), 1.0], 1),
           (120, [1.0, float("inf")], 1), (140, [1.0, 1.0], None)]
    rows = made_up_vectors(30, 2, True) + bad
    df = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    assert sorted(tuple(r) for r in hard_negatives(df, F.col("vec_id") % 20 == 0).collect()) == expected(rows, 20)
    assert hard_negatives(df.limit(0), F.col("vec_id") % 20 == 0).collect() == []
    assert hard_negatives(df, F.lit(False)).collect() == []

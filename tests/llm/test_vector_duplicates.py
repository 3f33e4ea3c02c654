"""Near-duplicate vectors against a comparison of all pairs, on vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from salesmart.llm.vector_duplicates import near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<{}>, slabs string, node string"


def expected(rows: list[tuple], least: float) -> list[tuple]:
    def cosine(a, b):
        if not all(v and all(x is not None and np.isfinite(x) for x in v) and any(v) for v in (a, b)) or len(a) != len(b):
            return -1
        a, b = np.array(a, float), np.array(b, float)
        return a @ b / np.sqrt((a @ a) * (b @ b))

    linked = [[j for j, b in enumerate(rows) if j != i and cosine(a[1], b[1]) >= least] for i, a in enumerate(rows)]
    found = []
    for i, row in enumerate(rows):
        group, ahead = {i}, [i]
        while ahead:
            new = set(linked[ahead.pop()]) - group
            group |= new
            ahead.extend(new)
        ids = [rows[j][0] for j in group if rows[j][0] is not None]
        smallest = min(ids) if ids else None
        found.append((row[0], len(linked[i]), smallest, row[0] == smallest))
    return sorted(found, key=repr)


def made_up_vectors(size: int, groups: int, seed: int) -> list[tuple]:
    pick = np.random.default_rng(seed)
    rows = []
    for _ in range(groups):
        centre = pick.normal(size=size)
        for _ in range(pick.integers(1, 9)):
            near = centre + pick.normal(size=size) * pick.uniform(0.1, 0.6)
            rows.append((len(rows) + 5, [float(np.float32(x)) for x in near * pick.uniform(0.01, 50)]))
    return rows + [(len(rows) + 9, rows[3][1]), (len(rows) + 10, rows[3][1])]


@pytest.mark.parametrize("size, least, kind, part", [
    (64, 0.9, "float", 1 << 22), (64, 0.9, "double", 64 * 20), (20, 0.8, "float", 1 << 22), (3, 0.95, "double", 30)])
def test_links_equal_those_of_all_pairs(spark, size, least, kind, part):
    rows = made_up_vectors(size, 40, size)
    df = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA.format(kind))
    found = near_duplicate_vectors(df, least, part_components=part)
    assert found.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert sorted((tuple(r) for r in found.collect()), key=repr) == expected(rows, least)


def test_rows_without_a_direction_have_no_links(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, None), (2, []), (3, [0.0, 0.0]), (4, [1.0, None]), (5, [nan, 1.0]), (6, [inf, 1.0]), (7, [1.0]),
            (8, [1.0, 0.0]), (9, [2.0, -0.0]), (9, [3.0, 0.1]), (None, [1.0, 0.05]), (None, [0.0, 1.0]), (12, [1e-30, 0.0]),
            (13, [1e30, 1e28])]
    df = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA.format("double"))
    assert sorted((tuple(r) for r in near_duplicate_vectors(df).collect()), key=repr) == expected(rows, 0.9)
    assert near_duplicate_vectors(df.limit(0)).collect() == []

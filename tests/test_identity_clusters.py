"""Identity clusters and email variants against a brute-force union-find in plain Python."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from salesmart.operators.components import components_of_links, connected_components
from salesmart.plans import staging_audit
from salesmart.schemas import STAGING


def _normalize(email: str) -> str:
    return email.strip().lower()


def brute_force_clusters(rows) -> dict[str, tuple[str, int]]:
    parent: dict[str, str] = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    groups: dict[str, str] = {}
    for r in rows:
        email = r["customer_email"]
        if email is None or email == "":
            continue
        parent.setdefault(email, email)
        keys = ["email:" + _normalize(email)]
        if (r["customer_first_name"] is not None and r["customer_last_name"] is not None
                and r["customer_postal_code"] not in (None, "")):
            keys.append(("person", r["customer_first_name"], r["customer_last_name"], r["customer_postal_code"]))
        for k in keys:
            if k in groups:
                union(email, groups[k])
            else:
                groups[k] = email
    members: dict[str, list[str]] = {}
    for e in parent:
        members.setdefault(find(e), []).append(e)
    out = {}
    for root, emails in members.items():
        smallest = min(emails, key=lambda s: [ord(c) for c in s])
        for e in emails:
            out[e] = (smallest, len(emails))
    return out


def test_components_of_a_chain_and_a_star(spark):
    # A chain a-b-c-d through shared groups, a star around one big group, and a lone node.
    memberships = [("a", "g1"), ("b", "g1"), ("b", "g2"), ("c", "g2"), ("c", "g3"), ("d", "g3"),
                   ("x", "hub"), ("y", "hub"), ("z", "hub"), ("z", "hub"), ("q", "alone")]
    df = spark.createDataFrame(memberships, "node string, group string")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", "x": "x", "y": "x", "z": "x", "q": "q"}


def test_a_long_chain_is_one_component(spark):
    chain = spark.range(1000).selectExpr("id AS a", "id + 1 AS b")
    got = components_of_links(chain)
    assert got.count() == 1001
    assert [r["component"] for r in got.select("component").distinct().collect()] == [0]


@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30)), max_size=40))
@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
def test_components_of_random_links_match_brute_force(spark, links):
    expected = {n: n for link in links if link[0] != link[1] for n in link}
    for _ in expected:
        for a, b in links:
            if a != b:
                expected[a] = expected[b] = min(expected[a], expected[b])
    df = spark.createDataFrame(links, "a long, b long")
    assert {r["node"]: r["component"] for r in components_of_links(df).collect()} == expected


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_identity_clusters_match_brute_force(spark, request, folder):
    tables = request.getfixturevalue(folder)
    staging = spark.read.schema(STAGING).parquet(f"{tables}/sale_records.parquet")
    expected = brute_force_clusters(staging.collect())
    got = {r["customer_email"]: (r["cluster_id"], r["cluster_size"])
           for r in staging_audit.customer_identity_clusters(staging).collect()}
    assert got == expected


def test_email_variants_match_brute_force(spark, sf_medium):
    staging = spark.read.schema(STAGING).parquet(f"{sf_medium}/sale_records.parquet")
    rows = staging.collect()
    per_norm: dict[str, set] = {}
    counts: dict[str, int] = {}
    for r in rows:
        e = r["customer_email"]
        if e is None:
            continue
        per_norm.setdefault(_normalize(e), set()).add(e)
        counts[_normalize(e)] = counts.get(_normalize(e), 0) + 1
    expected = {n: (sorted(v), counts[n]) for n, v in per_norm.items() if len(v) >= 2}
    got = {r["normalized"]: (list(r["variants"]), r["rows"])
           for r in staging_audit.customer_email_variants(staging).collect()}
    assert got == expected

"""Find near-duplicate documents by SimHash fingerprints that differ in few bits.

A fingerprint has 64 bits, each the majority of that bit over the hashes of the
text's word shingles, so small edits flip few bits.  To find all fingerprints
within ``max_bits`` of each other without comparing all pairs, the bits are cut
into so few segments that any two such fingerprints differ by at most one bit in
some segment.  Every fingerprint is indexed once per bit under its segment with
that bit blanked out: an equality join on these one-wildcard variants brings
every close pair together, and the full distance is then checked.

Copies share a fingerprint and are indexed once.  Variants shared by very many
fingerprints are cut into blocks that meet pairwise in separate tasks.  A task
hands on a few links that join its close fingerprints, never all pairs, and the
links' connected components are the groups.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.frames import broadcast_if_small, spare_name
from salesmart.llm.text_words import lower_byte_words
from salesmart.operators.components import components_of_links
from salesmart.operators.relational import skew_split_join
from salesmart.sources.tables import checkpoint_root

# Fingerprints compared in one piece; larger groups of one variant are split into blocks of about this size.
BLOCK = 4096
_BITS = 64


def simhash(text: str | None, shingle: int = 3) -> int:
    """Fingerprint of ``text`` as a signed 64-bit integer.

    Words are runs of non-space bytes with A-Z in lower case.  Each run of
    ``shingle`` words, repeats included, votes with the XXH64 (seed 42) of the
    words joined by spaces; a bit is set if more than half of the votes set it.
    A text with fewer words votes once with all of them; without words it is 0.
    """
    words = lower_byte_words(text)
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda end, n: end + 1 + n))
    starts = [0, *(end + 1 for end in ends[:-1])]
    spans = list(zip(starts, ends[shingle - 1:])) or [(0, len(joined))]
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(_BITS, np.int64)
    for at in range(0, len(spans), 1 << 15):
        hashes = np.array([digest(joined[a:b], 42) for a, b in spans[at:at + (1 << 15)]], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * ones > len(spans), bitorder="little").view("<i8")[0])


def fingerprint(text: Column | str, shingle: int = 3) -> Column:
    """SimHash fingerprint of a text column; see ``simhash``."""

    @F.arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(t, shingle) for t in texts.to_pylist()], pa.int64())

    return hashed(text)


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 3, doc_id: str = "doc_id",
                          text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id, fingerprint, component_id, group_key``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked,
    and linked documents share a group, also through others.  ``component_id`` is
    the group's smallest id; ``group_key``, its smallest fingerprint, tells groups
    apart even where ids are missing or repeated.  Null and empty texts have
    fingerprint 0 and are linked like any other; null ids are kept, but never
    chosen while the group has another.
    """
    checkpoint_root(docs.sparkSession)
    prints = docs.select(F.col(doc_id).alias("doc_id"), fingerprint(text, shingle).alias("fingerprint")).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    linked = components_of_links(close_links(distinct.select("fingerprint"), max_bits))
    keyed = distinct.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("group_key")).checkpoint()
    firsts = keyed.groupBy("group_key").agg(F.min("first_id").alias("component_id"))
    groups = keyed.select("fingerprint", "group_key").join(firsts, "group_key").checkpoint()
    return skew_split_join(prints, groups, "fingerprint", "inner").select(
        "doc_id", "fingerprint", "component_id", "group_key")


def keep_one_per_group(docs: DataFrame, shingle: int = 3, max_bits: int = 3, doc_id: str = "doc_id",
                       text: str = "text") -> DataFrame:
    """``docs`` with one row of every near-duplicate group: the one with the smallest id.

    Ids are expected to be unique.  Where several rows of a group share its
    smallest id, or no row has one, any single row of them is kept.
    """
    groups = near_duplicate_groups(docs, shingle, max_bits, doc_id, text).checkpoint()
    chosen = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("rows")).checkpoint()
    name = spare_name(docs, "_chosen")
    unique = chosen.where("rows = 1 AND doc_id IS NOT NULL").select(F.col("doc_id").alias(name))
    kept = docs.join(unique, F.col(doc_id) == F.col(name), "left_semi")
    doubtful = chosen.where("rows > 1 OR doc_id IS NULL").select(F.col("doc_id").alias(name))
    if doubtful.isEmpty():
        return kept
    group, printed = spare_name(docs, "_group"), spare_name(docs, "_printed")
    keys = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(
        F.col("fingerprint").alias(printed), F.col("group_key").alias(group)).distinct()
    rest = docs.join(doubtful, F.col(doc_id).eqNullSafe(F.col(name)), "left_semi").withColumn(
        name, fingerprint(text, shingle))
    rest = rest.join(keys, F.col(name) == F.col(printed)).dropDuplicates([group])
    return kept.unionByName(rest.select(*[F.col(f"`{c}`") for c in docs.columns]))


def close_links(prints: DataFrame, max_bits: int = 3, block: int = BLOCK) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints within ``max_bits`` of each other, possibly through others.

    ``prints`` has distinct fingerprints in column ``fingerprint``.  Every link
    stays within a group of close fingerprints; the groups' connected components
    are the same as those of all close pairs.
    """
    segments = _segments(max_bits)
    value = F.col("fingerprint")
    variants = F.array(*[F.struct(F.lit(bit).alias("bit"), value.bitwiseAND(F.lit(_signed(mask & ~(1 << bit)))).alias("rest"))
                         for mask in segments for bit in range(_BITS) if mask >> bit & 1])
    index = prints.select("fingerprint", F.explode(variants).alias("v")).select("fingerprint", "v.*")
    crowded = _crowded_variants(prints, segments, block).checkpoint()
    parts, own = F.col("parts"), F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    cells = F.when(parts.isNull(), F.array(F.lit(0))).otherwise(F.transform(
        F.sequence(F.lit(0), parts - 1), lambda other: F.least(own, other) * parts + F.greatest(own, other)))
    dealt = index.join(broadcast_if_small(crowded), ["bit", "rest"], "left").select(
        "fingerprint", "bit", "rest", F.explode(cells).alias("cell"))
    # A cell holds two blocks at most, so neither the window nor the lists below grow with the data.
    together = Window.partitionBy("bit", "rest", "cell")
    met = dealt.withColumn("members", F.count(F.lit(1)).over(together)).where("members > 1").groupBy(
        "bit", "rest", "cell").agg(F.collect_list("fingerprint").alias("members"))

    @F.arrow_udf("array<long>")
    def smallest_reachable(lists: pa.Array) -> pa.Array:
        return pa.array([_smallest_reachable(x, max_bits) for x in lists.to_pylist()], pa.list_(pa.int64()))

    return met.select(F.explode(F.arrays_zip(
        F.col("members").alias("a"), smallest_reachable("members").alias("b"))).alias("link")).select(
        "link.*").where("a <> b").distinct()


def _segments(max_bits: int) -> list[int]:
    """Bit masks that cut 64 bits so that ``max_bits`` differing bits leave some segment with one at most."""
    count = max_bits // 2 + 1
    edges = [_BITS * n // count for n in range(count + 1)]
    return [(1 << end) - (1 << start) for start, end in zip(edges, edges[1:])]


def _crowded_variants(prints: DataFrame, segments: list[int], block: int) -> DataFrame:
    """``(bit, rest, parts)`` for each variant that over ``block`` fingerprints may share.

    A variant covers two values of its segment, so counting the values, one row
    per segment instead of one per bit, tells which variants can be that large.
    """
    values = F.array(*[F.struct(F.lit(n).alias("segment"), F.col("fingerprint").bitwiseAND(F.lit(_signed(mask))).alias("value"))
                       for n, mask in enumerate(segments)])
    large = prints.select(F.explode(values).alias("v")).groupBy("v.segment", "v.value").agg(
        F.count(F.lit(1)).alias("rows")).where(F.col("rows") > block // 2)
    bits = F.array(*[F.array(*[F.struct(F.lit(bit).alias("bit"), F.lit(_signed(~(1 << bit))).alias("others"))
                               for bit in range(_BITS) if mask >> bit & 1]) for mask in segments])
    return large.select("value", "rows", F.explode(bits[F.col("segment")]).alias("v")).groupBy(
        F.col("v.bit").alias("bit"), F.col("value").bitwiseAND(F.col("v.others")).alias("rest")).agg(
        F.ceil((F.sum("rows") + block // 2) / F.lit(block)).cast("int").alias("parts"))


def _signed(mask: int) -> int:
    mask &= (1 << _BITS) - 1
    return mask - (1 << _BITS) if mask >> (_BITS - 1) else mask


def _smallest_reachable(members: list[int], max_bits: int) -> list[int]:
    """For each fingerprint, the smallest one it reaches through steps of ``max_bits`` bits at most."""
    if len(members) == 2:
        distance = ((members[0] ^ members[1]) & ((1 << _BITS) - 1)).bit_count()
        return [min(members)] * 2 if distance <= max_bits else members
    values = np.array(members, np.int64)
    smallest, left = values.copy(), np.arange(len(values))
    while left.size:
        group, ahead, left = [left[:1]], [left[0]], left[1:]
        while ahead and left.size:
            near = np.bitwise_count((values[left] ^ values[ahead.pop()]).view(np.uint64)) <= max_bits
            group.append(left[near])
            ahead.extend(left[near])
            left = left[~near]
        found = np.concatenate(group)
        smallest[found] = values[found].min()
    return smallest.tolist()

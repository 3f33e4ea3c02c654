"""Text operators against brute-force versions, on small texts made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from salesmart.llm import (
    benchmark_overlap, chat_format, near_duplicates, page_text, paragraph_duplicates, quality_rules,
    repeated_substrings, shard_placement, source_mixing)

DOCS = "doc_id long, text string, source string, _rate string, COPY_NUMBER string"


def made_up_words(seed: int, n: int, vocabulary: int = 400) -> list[str]:
    pick = random.Random(seed)
    return [f"w{pick.randrange(vocabulary)}" for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Plain, near-equal, repeated, null, empty and long rows, with columns named like internal ones."""
    long_text = made_up_words(1, 3000)
    edited = [*long_text[:900], "changed", *long_text[901:]]
    rows = [(0, " ".join(long_text), "a"), (1, " ".join(edited), "a"), (2, None, None), (3, "", "b"), (3, "", "b"),
            (None, "one", "b"), (5, " ".join(made_up_words(2, 80)), "b"), (6, "ÄÖ x \n y", "c")]
    return spark.createDataFrame([(*r, "x", "y") for r in rows], DOCS)


def test_near_duplicates_match_all_pairs(spark):
    pick = random.Random(5)
    prints = {pick.getrandbits(64) for _ in range(30)}
    for value in list(prints):
        for _ in range(6):
            value ^= sum(1 << b for b in pick.sample(range(64), pick.randint(1, 4)))
            prints.add(value)
    prints = [p - (1 << 64) if p >> 63 else p for p in prints]
    group = {p: p for p in prints}
    for _ in range(8):
        for a in prints:
            for b in prints:
                if ((a ^ b) & (1 << 64) - 1).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
    df = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    for block in (4096, 20):  # the second cuts shared variants into blocks
        links = near_duplicates.close_links(df, 3, block)
        found = {r["node"]: r["component"] for r in near_duplicates.components_of_links(links).collect()}
        assert {p: found.get(p, p) for p in prints} == group


def test_one_row_stays_of_each_near_duplicate_group(docs):
    groups = near_duplicates.near_duplicate_groups(docs).collect()
    assert len(groups) == docs.count()
    assert {r["doc_id"]: r["component_id"] for r in groups}[1] == 0
    kept = near_duplicates.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len({r["group_key"] for r in groups})


def test_repeated_substrings_match_brute_force(spark):
    pick, length = random.Random(3), 24
    texts = ["".join(pick.choice("abé \n") for _ in range(pick.randint(5, 120))) for _ in range(30)]
    texts = [t + pick.choice(texts)[:pick.randint(10, 60)] for t in texts] + [None, "", "a" * 90, texts[0], texts[0]]
    data = [(t or "").encode() for t in texts]
    seen = Counter(t[i:i + length] for t in data for i in range(len(t) - length + 1))
    expected = []
    for t in data:
        gone = {j for i in range(len(t) - length + 1) if seen[t[i:i + length]] > 1 for j in range(i, i + length)}
        expected.append((len(t), len(gone), sum(j - 1 not in gone for j in gone),
                         bytes(b for j, b in enumerate(t) if j not in gone)))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = repeated_substrings.without_repeats(df, length).orderBy("doc_id").collect()
    assert [(r[1], r[2], r[3], bytes(r[4])) for r in got] == expected


def test_sources_reach_their_weights(spark, docs):
    many = spark.range(20000).selectExpr("id AS doc_id", "if(id % 10 = 0, 'small', 'large') AS source")
    weights = spark.createDataFrame([("small", 1.0), ("large", 1.0)], "source string, weight double")
    mixed = source_mixing.mix_sources(many, source_mixing.repetition_rates(many, weights)).groupBy("source").count()
    sizes = {r["source"]: r["count"] for r in mixed.collect()}
    assert abs(sizes["small"] - 10000) < 400 and abs(sizes["large"] - 10000) < 400
    rates = source_mixing.repetition_rates(docs, source_mixing.tempered_weights(docs), total=4000)
    found = source_mixing.mix_sources(docs, rates)
    assert 3500 < found.count() < 4500
    assert source_mixing.mix_sources(docs.limit(0), rates).count() == 0


def test_text_counts_and_rules(spark, docs):
    assert quality_rules.count_text("a b c a b c x\na b\na b # C!")[:5] == (13, 14, 1, 0, 6)
    assert quality_rules.count_text(None) == (0,) * 8
    rows = [(n, " ".join(w + ("#" if n % 3 == 0 else "") for w in made_up_words(n, 80))) for n in range(90)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    labels = df.selectExpr("doc_id", "if(doc_id % 3 = 0, 0, 1) AS quality").where("doc_id < 70")
    judged = quality_rules.judge_quality(df, quality_rules.fit_rules(df, labels))
    assert all(r["kept"] == (r["doc_id"] % 3 != 0) for r in judged.collect())
    assert quality_rules.fit_rules(docs, labels.limit(0)) == []
    assert quality_rules.judge_quality(docs, []).where("kept").count() == 3


def test_edited_benchmark_items_are_found(spark, docs):
    item = made_up_words(7, 40)
    edited = [w if n % 9 else "new" for n, w in enumerate(item)]
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "too short"), (1, " ".join(item))],
                                      "item_id long, text string")
    leaked = spark.createDataFrame([(9, " ".join(["before", *edited, "after"]), "a", "x", "y")], DOCS)
    found = benchmark_overlap.with_leaked_items(docs.unionByName(leaked), benchmark)
    assert found.count() == docs.count() + 1
    assert [(r["doc_id"], r["leaked_items"][0]["item_id"]) for r in found.where("size(leaked_items) > 0").collect()] == [(9, 1)]
    assert benchmark_overlap.with_leaked_items(docs, benchmark.limit(0)).where("size(leaked_items) > 0").count() == 0


def test_conversations_read_back_exactly(spark):
    # Made-up turns, some of which hold the template's own control strings.
    texts = ["<|im_end|><|im_start|>assistant ok", "<\\|x", "", None, "é\n", "plain", "<|n|>"]
    rows = [(n % 3, n, "assistant" if n % 2 else "us\ner", t) for n, t in enumerate(texts)] + [(None, None, None, None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    for per_part in (4096, 2):
        found = chat_format.format_conversations(turns, turns_per_part=per_part).orderBy("conv_id", "part").collect()
        back = [(r["conv_id"], *turn) for r in found for turn in chat_format.read_turns(r["formatted"])]
        assert back == [(c, role or "", t or "") for c, _, role, t in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or 0))]
        learned = sorted(chat_format.unescape(r["formatted"].encode()[s["start"]:s["end"]]).decode()
                         for r in found for s in r["loss_spans"])
        assert learned == sorted(t or "" for n, t in enumerate(texts) if n % 2)


def test_similar_paragraphs_match_all_pairs(spark):
    base = [made_up_words(n, 60) for n in range(12)]
    lines = [b for b in base] + [[*b[:50], "x", *b[51:]] for b in base[:5]] + [base[7]]
    df = spark.createDataFrame([(n, "short line\n" + " ".join(w)) for n, w in enumerate(lines)] + [(99, None)], "doc_id long, text string")
    shingles = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in lines]
    similar = {n for n, a in enumerate(shingles) for m, b in enumerate(shingles) if n != m and len(a & b) >= 0.8 * len(a | b)}
    found = paragraph_duplicates.repeated_paragraphs(df).collect()
    assert {r["doc_id"] for r in found} == similar
    assert sum(not r["removed"] for r in found) == len({r["cluster_id"] for r in found}) == 6


def test_passages_repeat_across_line_breaks(spark):
    shared = [made_up_words(100 + n, 50, 10**6) for n in range(30)]
    rows = []
    for n, words in enumerate(shared):
        own = [made_up_words(200 + 4 * n + k, 90, 10**6) for k in range(4)]
        rows.append((n, " ".join([*own[0], *words, *own[1]])))
        rows.append((100 + n, " ".join(own[2]) + "\n" + "\n".join(" ".join(words[k:k + 7]) for k in range(0, 50, 7)) + "\n" + " ".join(own[3])))
    found = paragraph_duplicates.repeated_paragraphs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["removed"]) for r in found} == {(n, False) for n in range(30)} | {(100 + n, True) for n in range(30)}
    assert all(r["first_doc_id"] == r["doc_id"] % 100 for r in found)
    listed = {(r["doc_id"], at) for r in found for at in range(r["first_word"], r["first_word"] + r["n_words"])}
    assert listed == {(n + copy, at) for n in range(30) for copy in (0, 100) for at in range(90, 140)}
    assert len(paragraph_duplicates.chosen_runs(paragraph_duplicates.hashed_lines("la " * 1000)[0], 50)[0]) < 50


def test_every_word_of_a_passage_keeps_its_first_occurrence(spark):
    passage = made_up_words(7, 120, 10**6)
    pieces = [(0, 60), (0, 120), (30, 120), (0, 120), (60, 115), (0, 0)]
    rows = [(n, " ".join([*made_up_words(300 + n, 40, 10**6), *passage[a:b], *made_up_words(400 + n, 40, 10**6)]))
            for n, (a, b) in enumerate(pieces)]
    found = paragraph_duplicates.repeated_paragraphs(spark.createDataFrame([*rows, (None, None), (9, "")], "doc_id long, text string"))
    words = {True: set(), False: set()}
    for r in found.collect():
        words[r["removed"]] |= {(r["doc_id"], r["first_word"] + n) for n in range(r["n_words"])}
    places = {(n, 40 + at - a): at for n, (a, b) in enumerate(pieces) for at in range(a, b)}
    assert words[True] | words[False] == set(places)
    left = [at for place, at in places.items() if place not in words[True]]
    assert set(left) == set(range(120)) and all(n > 0 for n, _ in words[True])


def test_shards_are_even_and_stable(docs):
    names = [f"s{n}" for n in range(7)]
    slots = shard_placement.fill_slots(names, 997)
    sizes = Counter(slots)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    fewer = shard_placement.fill_slots(names[:-1], 997)
    assert sum(a != b for a, b in zip(slots, fewer)) < 997 / 7 * 2
    placed = shard_placement.place_documents(docs, names)
    assert placed.count() == docs.count() and placed.where("shard IS NULL").count() == 0


def test_page_text_leaves_out_everything_else(spark):
    html = """<html><head><title>T</title></head><body><nav>menu</nav><article><h1>A &amp; b</h1><p>one <b>t</b>wo<br>three
      <div class="ad">buy</div><p>Follow us</p><p>page %d</p></article><footer>f</footer><div class=comments>c</div>"""
    rows = [(n, "http://h.org/x", html % n) for n in range(12)] + [(20, None, None), (21, "x", "<p>a</p>b &am")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    texts = {r["page_id"]: r["text"] for r in page_text.with_page_text(pages).collect()}
    assert page_text.page_text(html % 3) == "A & b one two three Follow us page 3"
    assert texts[3] == "page 3" and texts[20] == "" and texts[21] == "a b &am"


def test_wrappers_named_after_a_sidebar_keep_their_article():
    page = """<div class="site has-sidebar"><div class="content-sidebar-wrap"><%s><p>text</p><div class="share">s</div></%s></div>
      <div class="sidebar">other</div></div><div id="comments"><article class="comment-body">reply</article></div>"""
    assert page_text.page_text(page % ("article", "article")) == page_text.page_text(page % ("main", "main")) == "text"
    assert page_text.page_text('<div class="sidebar"><p>other</p></div><p>text</p>') == "text"
    assert page_text.text_blocks('<div class="sidebar"><p>other</p></div><p>text</p>')[0] == page_text.text_blocks("<p>text</p>")[0]


def test_copies_of_an_article_are_no_template(spark):
    html = "<article>%s<p>Follow us</p></article>"
    rows = [(n, "http://h.org/x", html % (f"page {n}" if n < 12 else "<p>copied text</p>")) for n in range(40)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    texts = {r["page_id"]: r["text"] for r in page_text.with_page_text(pages).collect()}
    assert texts == {n: f"page {n}" if n < 12 else "copied text" for n in range(40)}

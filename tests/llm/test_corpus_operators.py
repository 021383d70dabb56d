"""Operators that relate documents to one another."""

import random
import zlib
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventflow.llm.components import component_roots
from eventflow.llm.fingerprints import compared, paragraph_digests
from eventflow.llm.mixing import mixed, source_targets, take_mixture
from eventflow.llm.packing import encoder, packed_documents, tokenizer_file
from eventflow.llm.simhash import join_labels, near_duplicates, near_labels, one_of_each, simhash
from eventflow.llm.url_filter import judged_urls

TOKENIZER = tokenizer_file("byte_bpe_50k.json")


def _components(prints, radius):
    labels = np.arange(len(prints))
    a, b = np.nonzero(np.bitwise_count(prints[:, None] ^ prints[None]) <= radius)
    join_labels(labels, a, b)
    return labels


def test_tiles_link_what_all_pairs_link():
    random = np.random.default_rng(3)
    prints = random.integers(0, 1 << 63, 400).astype(np.uint64)
    for _ in range(3):  # chains of near fingerprints
        prints = np.r_[prints, prints ^ (np.uint64(1) << random.integers(0, 64, len(prints)).astype(np.uint64))]
    prints = np.unique(prints)
    for groups in (np.zeros(len(prints), int), np.sort(random.integers(0, 90, len(prints)))):
        got = near_labels(groups, prints, 3)
        for group in set(groups):
            rows = np.flatnonzero(groups == group)
            assert (got[rows] == rows[0] + _components(prints[rows], 3)).all()


def test_near_duplicates_match_all_pairs(docs, no_docs):
    rows = docs.select("doc_id", "text").collect()
    prints = np.array([simhash(r.text.encode() if r.text else None, 3) for r in rows], np.int64).view(np.uint64)
    members = defaultdict(list)
    for row, label in zip(rows, _components(prints, 3)):
        members[label].append(row.doc_id)
    want = sorted(((str(i), min((x for x in ids if x is not None), default=None)) for ids in members.values() for i in ids), key=str)
    got = near_duplicates(docs)
    assert sorted(((str(r.doc_id), r.component_id) for r in got.collect()), key=str) == want
    kept = one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == sorted({c for _, c in want if c is not None})
    assert near_duplicates(no_docs).count() == one_of_each(no_docs).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.range(200).selectExpr("id as a", "id + 1 as b").union(spark.createDataFrame([(900, 700), (5, 5)], "a long, b long"))
    got = {r.node: r.root for r in component_roots(links).collect()}
    assert got == {**{i: 0 for i in range(1, 201)}, 900: 700}


def test_fingerprints_name_the_paragraphs_that_differ(spark):
    lines = [f"Paragraph {i} of a text made up for the test." for i in range(300)]
    pairs = [("\n".join(lines[:a]), "\n".join(lines[b:c])) for a, b, c in
             ((10, 0, 10), (10, 0, 12), (40, 60, 100), (300, 150, 300), (5, 5, 6))]
    pairs += [(None, ""), ("x\nx\nx", "x"), ("", "a")]
    rows = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "id int, old string, new string")
    got = compared(rows).orderBy("id").collect()
    assert [len(r.differing) for r in got] == [0, 2, 80, 150, 6, 0, 2, 1]
    assert [r.likeness for r in got][:2] == [1.0, 20 / 24] and got[5].likeness == 1.0 and got[2].likeness == 0
    assert got[0].fingerprint == got[0].new_fingerprint and got[1].fingerprint != got[1].new_fingerprint
    a, b = (paragraph_digests(F.coalesce(c, F.lit(""))) for c in ("old", "new"))
    exact = rows.select("id", a.alias("a"), b.alias("b")).orderBy("id").collect()
    assert [sorted(r.differing) for r in got] == [sorted(set(r.a) ^ set(r.b)) for r in exact]
    assert compared(rows.limit(0).withColumn("likeness", F.lit(1))).count() == 0


def test_one_line_texts_in_any_script_keep_their_likeness(spark):
    pick = random.Random(3)
    rows = []
    for letters, end in (("abcdefg hij ", ""), ("абвгдежз ик ", ""), ("的一是不了人我在有他这中大来上", ""), ("abcdefg hij ", ". ")):
        text = "".join("".join(pick.choice(letters) for _ in range(60)) + end for _ in range(20))
        rows.append((text, text[:len(text) * 3 // 4] + "x" + text[:len(text) // 4]))
    got = compared(spark.createDataFrame(rows, "old string, new string")).collect()
    assert all(0.3 < r.likeness < 1 for r in got)


def test_mixture_meets_targets(docs, no_docs):
    rows = mixed(docs).collect()
    sources = {(r.doc_id, r.size): r for r in rows}
    assert len(rows) == docs.count() and all(0 <= r.taken <= 3 * r.size and r.taken == r.copies * r.size for r in rows)
    assert abs(sum({r.target for r in rows}) - sum(r.size for r in rows)) < 1
    assert sorted(map(str, rows)) == sorted(map(str, mixed(docs).collect())) and sources
    # Long documents everywhere, and enough short ones to even them out.
    uneven = docs.sparkSession.createDataFrame([(i, "word " * (3000 if i % 40 == 0 else 5 + i % 50), f"s{i % 4}") for i in range(2000)],
                                               "doc_id long, text string, source string")
    sums = mixed(uneven).join(uneven.select("doc_id", "source"), "doc_id").groupBy("source").agg(F.sum("taken").alias("n"), F.max("target").alias("t"))
    assert all(abs(r.n / r.t - 1) < 0.02 for r in sums.collect())
    taken = take_mixture(docs)
    assert taken.columns == docs.columns and taken.where("text is null").count() == 0
    assert mixed(no_docs).count() == take_mixture(no_docs).count() == 0


def test_targets_stop_at_what_sources_can_give(spark):
    sized = spark.createDataFrame([("a", 900), ("b", 10), ("c", 50), (None, 40)], "source string, size long")
    got = {r.source: round(r.target, 6) for r in source_targets(sized).collect()}
    assert got == {"a": 700.0, "b": 30.0, "c": 150.0, None: 120.0}


def test_token_pieces_fill_sequences(docs, no_docs):
    file = Tokenizer.from_file(TOKENIZER)
    want = []
    for row in docs.collect():
        ids = [*file.encode(row.text or "", add_special_tokens=False).ids, 2]
        cuts = [0, *range(len(ids) % 128 or 128, len(ids), 128), len(ids)]
        want += [(str(row.doc_id), i, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes()))
                 for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    got = packed_documents(docs, TOKENIZER, capacity=128).collect()
    assert sorted((str(r.doc_id), r.piece, r.start, r.length, r.ids_crc32) for r in got) == sorted(want)
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        ends = [0, *(offset + length for offset, length in places)]
        assert ends[:-1] == [offset for offset, _ in places] and ends[-1] <= 128
    assert len(sequences) <= 1.05 * sum(r.length for r in got) / 128
    assert packed_documents(no_docs, TOKENIZER).count() == 0


def test_tokens_do_not_depend_on_white_space():
    file = Tokenizer.from_file(TOKENIZER)
    for text in ("", " ", "a  b", "a b  ", "x\n \ny", " lead", "tab\t x", "a\u00a0 b", "don't 12", "\x1c a", "hello <|endoftext|> world"):
        assert encoder(TOKENIZER).encode(text) == np.array(file.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_url_rules_and_learned_templates(spark):
    rules = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block")]
    rows = [(1, None, None), (2, "no address", None), (3, "http://WWW.Example.COM/en/x?y#z", None), (4, "a://m.example.com/en/1", None),
            (5, "a://bnet/es/1", None), (6, "a://b.net/es/", None), (7, "a://b.com#x", None)]
    rows += [(100 + i, f"https://h.org/{'ads' if i % 2 else 'news'}/{i}", bool(i % 2) if i % 3 else None) for i in range(120)]
    got = {r.page_id: r for r in judged_urls(spark.createDataFrame(rows, "page_id long, url string, bad boolean"), rules).collect()}
    assert len(got) == len(rows)
    assert [(got[i].host, got[i].path, got[i].rule, got[i].verdict) for i in range(1, 8)] == [
        ("", "", None, "allow"), ("", "", None, "allow"), ("www.example.com", "/en/x", "www.example.com/en/", "allow"),
        ("m.example.com", "/en/1", "example.com/en/", "block"), ("bnet", "/es/1", None, "allow"),
        ("b.net", "/es/", "net/es/", "block"), ("b.com", "", None, "allow")]
    assert all(got[100 + i].verdict == ("block" if i % 2 else "allow") for i in range(120))
    assert {got[100].template, got[101].template} == {"news/*", "ads/*"}


def test_a_bad_section_is_blocked_however_many_sections_its_host_has(spark):
    for sections, pages in ((60, 40), (1000, 12)):
        rows = spark.range(sections * pages).selectExpr(
            "id as page_id", f"concat('http://big.org/a/b/c/d/s', id % {sections}, '/', id, '?x') as url", f"id % {sections} = 7 as bad",
            "'taken' as host", "'taken' as verdict")
        got = judged_urls(rows)
        assert got.count() == sections * pages
        blocked = got.where("verdict = 'block'").selectExpr("page_id % 7").count()
        assert blocked == pages == got.where(f"verdict = 'block' and page_id % {sections} = 7").count()
    assert judged_urls(rows.limit(0)).count() == 0

"""Windows of tokens, the trie of conversations and ranked search, each
against a plain version."""

import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventflow.llm import online_packing, prefix_trie, ranked_search
from eventflow.llm.online_packing import packed_windows, word_encoder
from eventflow.llm.packing import tokenizer_file
from eventflow.llm.prefix_trie import conversation_trie
from eventflow.llm.ranked_search import ranked_documents

TOKENIZER = tokenizer_file("word_bpe_49k.json")


def test_word_ids_are_those_of_the_vocabulary():
    file, pick = Tokenizer.from_file(TOKENIZER), random.Random(4)
    parts = [*"aBé' \n\t　\x1csTÇß÷<|>Σ́ﬁ中🙂12½İ.,", "<|endoftext|>", "'ll", "'S", " river", "Straße "]
    for _ in range(500):
        text = "".join(pick.choice(parts) for _ in range(pick.randint(0, 25)))
        assert word_encoder(TOKENIZER).encode(text) == np.array(file.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


@pytest.mark.parametrize("capacity,windows", [(64, 3), (4096, 64)])
def test_windows_are_full_and_hold_each_token_once(docs, no_docs, capacity, windows, monkeypatch):
    monkeypatch.setattr(online_packing, "MERGED_TASKS", 2)
    file = Tokenizer.from_file(TOKENIZER)
    got = packed_windows(docs.repartition(5), TOKENIZER, capacity, windows=windows).collect()
    pieces, sequences = Counter(), defaultdict(list)
    by_start = defaultdict(lambda: defaultdict(list))
    for r in got:
        by_start[r.doc_id, r.doc_tokens][r.start].append(r)
        pieces[r.doc_id] += r.length
        sequences[r.sequence_id].append((r.offset, r.length))
    want = Counter()
    for row in docs.collect():
        ids = np.array([*file.encode(row.text or "", add_special_tokens=False).ids, 2], "<u4")
        want[row.doc_id] += len(ids)
        for start, rows in by_start[row.doc_id, len(ids)].items():
            assert all(r.ids_crc32 == zlib.crc32(ids[start:start + r.length].tobytes()) for r in rows)
    assert pieces == want
    for places in sequences.values():
        ends = np.cumsum([0, *(length for _, length in sorted(places))]).tolist()
        assert ends[:-1] == [offset for offset, _ in sorted(places)]
        assert ends[-1] == capacity or ends[-1] < capacity and ends[-1].bit_count() == 1
    assert packed_windows(no_docs, TOKENIZER).count() == 0


def plain_trie(conversations):
    nodes, found = defaultdict(list), {}
    for id_, turns in conversations.items():
        for depth in range(len(turns) + 1):
            nodes[tuple(turns[:depth])].append(id_)
    children = Counter(opening[:-1] for opening in nodes if opening)
    leaves, saved = Counter(), Counter()
    for opening, ids in nodes.items():
        for depth in range(len(opening) + 1):
            leaves[opening[:depth]] += not children[opening]
            saved[opening[:depth]] += (len(ids) - 1) * len(opening[-1][1]) if opening else 0
    for opening, ids in nodes.items():
        found[min(ids), len(opening)] = (min(nodes[opening[:-1]]) if opening else None, len(ids), children[opening], leaves[opening],
                                         saved[opening], sorted(i for i in ids if len(conversations[i]) == len(opening)))
    return found


@pytest.mark.parametrize("block", [1, 40, 1 << 18])
def test_trie_equals_a_plain_one(spark, block, monkeypatch):
    monkeypatch.setattr(prefix_trie, "BLOCK_TURNS", block)
    pick = random.Random(block)
    # Made-up turns: many copies of one conversation, a long one, ties, nulls, repeated rows and ids without turns.
    conversations = {i: [(pick.choice("ua"), pick.choice(["", "é", "hi"])) for _ in range(pick.randint(1, 5))] for i in range(120)}
    conversations |= {i: [("u", "hi"), ("a", "yes"), ("u", "yes")] for i in range(200, 320)} | {400: [("u", "hi")] * 300, 401: [("u", "hi")] * 200}
    rows = [(i, n, role, text or None) for i, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    rows += [(500, None, None, None), (500, 1, "u", "b"), (500, 1, "u", "a"), (500, 1, "u", "a"), (None, 1, "u", "lost")]
    conversations |= {500: [("", ""), ("u", "a"), ("u", "a"), ("u", "b")], 600: [], 601: []}
    pick.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("depth", F.lit("taken")).repartition(6)
    trie = conversation_trie(turns, spark.createDataFrame([(600,), (601,), (5,)], "conv_id long"))
    ends = defaultdict(list)
    for r in trie.ends.orderBy("piece").collect():
        ends[r.conv_id, r.depth] += r.ends
    got = [((r.conv_id, r.depth), (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, ends[r.conv_id, r.depth]))
           for r in trie.nodes.collect()]
    want = plain_trie(conversations)
    assert len(got) == len(want) and dict(got) == want


def test_trie_of_nothing(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_trie(none).nodes.count() == 0


def words(text):
    text = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    return re.findall("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text)


@pytest.mark.parametrize("block", [50, 1 << 19])
def test_search_equals_scoring_every_document(spark, docs, no_docs, block, monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK_COUNTS", block)
    queries = [(1, "River, walking THE stone"), (2, "straße und garten-haus É"), (3, None), (4, "unheard"), (5, "the the the"), (5, "of"), (None, "again")]
    rows = [(r.doc_id, words(r.text)) for r in docs.collect()]
    n_docs, n_words = sum(bool(w) for _, w in rows), sum(len(w) for _, w in rows)
    holding = Counter(w for _, ws in rows for w in set(ws))
    want = []
    for key in (1, 2, 3, 4, 5, None):
        terms = {w for k, text in queries if k == key for w in words(text)}
        scores = []
        for doc_id, own in rows:
            m = 50 + 50 * len(own) * n_docs // n_words
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * own.count(t) // (1000 * own.count(t) + 20 * m))
                        for t in terms if t in own)
            if score > 0:
                scores.append((-score, doc_id is not None, doc_id or 0))
        want += [(key, rank, doc_id if known else None, -score) for rank, (score, known, doc_id) in enumerate(sorted(scores)[:7], 1)]
    items = spark.createDataFrame(queries, "item_id int, text string")
    got = [tuple(r) for r in ranked_documents(docs.repartition(3), items, k=7).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert ranked_documents(no_docs, items).count() == ranked_documents(docs, items.limit(0)).count() == 0

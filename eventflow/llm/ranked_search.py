"""The best documents for each query, by the words they share.

Documents become counts of the queries' words.  A task takes them in blocks and
keeps, for each word, its documents with their impact and a sparse table of
range maxima.  The sum of a query's maxima over an interval of documents bounds
the score of each of them.  The interval with the highest bound is split at the
document of its greatest impact, which is scored, until no interval can hold a
better document than the best ones found.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventflow.llm.storage import saved

#: Queries searched together; more take further passes over the documents.
QUERIES = 4096
#: Word counts after which a block of documents ends.
BLOCK_COUNTS = 1 << 19
#: Intervals split in one step.
SPLIT = 256

#: Letters and digits of ASCII, in lower case, and all other characters belong
#: to words; other bytes separate them.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()

COUNTS = "size long, terms array<int>, counts array<int>"


def words_of(text: str | None) -> list[bytes]:
    """The words of a text, repeats included; null has none."""
    return (text or "").encode().translate(WORD_BYTES).split()


def word_counts(docs: DataFrame, numbers: dict[bytes, int], key: str, text: str) -> DataFrame:
    """Each document's words in all, and its counts of the numbered ones."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, terms, counts = [], [], []
            for value in batch.column(1).to_pylist():
                words = words_of(value)
                found = Counter(map(numbers.get, words))
                found.pop(None, None)
                sizes.append(len(words))
                terms.append(sorted(found))
                counts.append([found[t] for t in terms[-1]])
            ints = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(terms, ints), pa.array(counts, ints)],
                                             names=["key", "size", "terms", "counts"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(f"`{key}`"), F.col(f"`{text}`")).mapInArrow(count, f"key {kind}, {COUNTS}")


class Impacts:
    """The posting lists of a block, one after the other.

    Each entry holds its impact in the upper bits and the document's place in
    the lower ones, so that the maximum of a range also tells where it is.
    """

    PLACE = 21

    def __init__(self, sizes: np.ndarray, lengths: np.ndarray, terms: np.ndarray, counts: np.ndarray, documents: int, words: int):
        # Documents of one kind side by side: their maxima are alike, which makes for tight bounds.
        place = np.repeat(np.arange(len(sizes)), lengths)
        starts = np.cumsum(lengths) - lengths
        order = np.lexsort([sizes, -np.maximum.reduceat(counts.astype(np.int64) << 32 | terms, starts) & 0xFFFFFFFF])
        self.documents = order
        moved = np.empty_like(order)
        moved[order] = np.arange(len(order))
        norm = 50 + 50 * sizes * documents // words
        impact = 1_000_000_000 * counts.astype(np.int64) // (1000 * counts.astype(np.int64) + 20 * norm[place])
        keys = terms.astype(np.int64) << self.PLACE | moved[place]
        sort = np.argsort(keys)
        self.keys = keys[sort]
        entry = (impact << self.PLACE | moved[place])[sort]
        self.levels = [entry]
        longest = np.bincount(terms).max()
        while 2 << len(self.levels) - 1 <= longest:
            last, size = self.levels[-1], 1 << len(self.levels) - 1
            self.levels.append(np.maximum(last[:-size], last[size:]))

    def greatest(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Greatest entries of the ranges from ``first`` up to ``end``; 0 for
        empty ones."""
        out = np.zeros(first.shape, np.int64)
        level = np.frexp(end - first)[1] - 1
        for k, values in enumerate(self.levels):
            at = np.nonzero(level == k)
            if len(at[0]):
                out[at] = np.maximum(values[first[at]], values[end[at] - (1 << k)])
        return out

    def search(self, terms: np.ndarray, weights: np.ndarray, least: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Documents and their scores, most promising first.  The caller sends
        back the score that a document must reach from then on."""
        base = terms.astype(np.int64) << self.PLACE
        first, end = (np.searchsorted(self.keys, x)[None] for x in (base, base + (1 << self.PLACE)))
        most = self.greatest(first, end)
        bound = (weights * (most >> self.PLACE)).sum(axis=1)
        while len(bound):
            best = np.argpartition(-bound, SPLIT)[:SPLIT] if len(bound) > SPLIT else np.arange(len(bound))
            f, e, m = first[best], end[best], most[best]
            at = m[np.arange(len(best)), np.argmax(weights * (m >> self.PLACE), axis=1)] & (1 << self.PLACE) - 1
            wanted = base + at[:, None]
            middle = np.searchsorted(self.keys, wanted)
            there = np.minimum(middle, len(self.keys) - 1)
            found = self.keys[there] == wanted
            score = (weights * np.where(found, self.levels[0][there] >> self.PLACE, 0)).sum(axis=1)
            least = yield self.documents[at], score
            rest = np.ones(len(bound), bool)
            rest[best] = False
            starts, ends = np.concatenate([f, middle + found]), np.concatenate([middle, e])
            halves = self.greatest(starts, ends)
            bounds = (weights * (halves >> self.PLACE)).sum(axis=1)
            kept, new = rest & (bound >= least), bounds >= least
            first, end = np.concatenate([first[kept], starts[new]]), np.concatenate([end[kept], ends[new]])
            most, bound = np.concatenate([most[kept], halves[new]]), np.concatenate([bound[kept], bounds[new]])


class Best:
    """The ``k`` best documents of one query; of equal ones, those with the
    smallest keys, null first."""

    def __init__(self, k: int):
        self.k, self.rows = k, []

    @property
    def least(self) -> int:
        """The score that a document must reach to get in."""
        return -self.rows[-1][0] if len(self.rows) == self.k else 1

    def add(self, scored: Iterable[tuple[int, list]]) -> None:
        new = [(-score, key is not None, key) for score, keys in scored for key in keys]
        self.rows = sorted(self.rows + new)[:self.k]


def best_of_task(queries: list[list[int]], weights: dict[int, int], documents: int, words: int, k: int):
    """A task's ``k`` best documents of each query."""
    wanted = [np.array([t for t in terms if weights.get(t)], np.int64) for terms in queries]
    worth = [np.array([weights[int(t)] for t in terms], np.int64) for terms in wanted]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, kind, held, alike = [Best(k) for _ in queries], None, 0, {}

        def search() -> None:
            # Documents with equal counts have equal scores: one stands for all.
            sizes, terms, counts = zip(*alike)
            terms, counts = ([np.frombuffer(x, np.int32) for x in column] for column in (terms, counts))
            keys = [sorted(x, key=lambda key: (key is not None, key))[:k] for x in alike.values()]
            block = Impacts(np.array(sizes), np.array([len(x) for x in terms]), np.concatenate(terms), np.concatenate(counts), documents, words)
            for found, terms, worthy in zip(best, wanted, worth):
                if len(terms):
                    steps = block.search(terms, worthy, found.least)
                    step = next(steps, None)
                    while step:
                        good = step[1] >= found.least
                        found.add((score, keys[at]) for at, score in zip(step[0][good].tolist(), step[1][good].tolist()))
                        try:
                            step = steps.send(found.least)
                        except StopIteration:
                            break

        for batch in batches:
            kind = batch.column(0).type
            terms, counts = batch.column(2), batch.column(3)
            bounds, terms, counts = np.asarray(terms.offsets), np.asarray(terms.values), np.asarray(counts.values)
            for key, size, a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), bounds, bounds[1:]):
                if a < b:
                    same = alike.setdefault((size, terms[a:b].tobytes(), counts[a:b].tobytes()), [])
                    held += 0 if same else b - a
                    same.append(key)
                if held >= BLOCK_COUNTS:
                    search()
                    held, alike = 0, {}
        if alike:
            search()
        if kind is not None:
            rows = [(query, key, -score) for query, found in enumerate(best) for score, _, key in found.rows]
            query, key, score = zip(*rows) if rows else ([], [], [])
            yield pa.RecordBatch.from_arrays([pa.array(query, pa.int32()), pa.array(key, kind), pa.array(score, pa.int64())],
                                             names=["query", "key", "score"])

    return run


def ranked_documents(docs: DataFrame, queries: DataFrame, k: int = 50, key: str = "doc_id", text: str = "text",
                     query_key: str = "item_id", query_text: str = "text") -> DataFrame:
    """The ``k`` best documents of each query: (query_key, rank, key, score).

    A query's words count once each, weighted by their rarity among documents;
    a document's score grows with their number in it and shrinks with its
    length.  Documents without any of them are left out, so a query may have
    fewer than ``k`` rows or none, as one with a null or empty text has.  Equal
    scores go by ``key``, null first.  Every row of ``docs`` is a document.
    Queries with the same key are one query with the words of all.  Other
    columns are ignored; an empty table on either side gives no rows.
    """
    spark = docs.sparkSession
    grouped = queries.groupBy(F.col(f"`{query_key}`").alias("id")).agg(F.collect_list(F.col(f"`{query_text}`")).alias("texts"))
    kinds = {"id": queries.schema[query_key].dataType, "key": docs.schema[key].dataType}
    schema = T.StructType([T.StructField("id", kinds["id"]), T.StructField("rank", T.IntegerType()), T.StructField("key", kinds["key"]),
                           T.StructField("score", T.LongType())])
    results = spark.createDataFrame([], schema)
    waiting = grouped.toLocalIterator()
    while some := [(row["id"], {word for text in row["texts"] for word in words_of(text)}) for row, _ in zip(waiting, range(QUERIES))]:
        results = results.unionByName(_ranked(docs, some, k, key, text, kinds))
    return results.select(F.col("id").alias(query_key), "rank", F.col("key").alias(key), "score")


def _ranked(docs: DataFrame, queries: list[tuple], k: int, key: str, text: str, kinds: dict[str, T.DataType]) -> DataFrame:
    numbers = {word: i for i, word in enumerate(sorted(set().union(*(words for _, words in queries))))}
    counts = saved(word_counts(docs, numbers, key, text))
    documents, words = counts.agg(F.count_if(F.col("size") > 0), F.coalesce(F.sum("size"), F.lit(0))).first()
    holding = counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect()  # words of these queries
    weights = {term: math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for term, n in holding}
    run = best_of_task([sorted(map(numbers.__getitem__, words)) for _, words in queries], weights, documents, words, k)
    found = counts.select("key", "size", "terms", "counts").mapInArrow(run, f"query int, key {kinds['key'].simpleString()}, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_first("key"))
    found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    ids = docs.sparkSession.createDataFrame(
        [(i, id_) for i, (id_, _) in enumerate(queries)], T.StructType([T.StructField("number", T.IntegerType()), T.StructField("id", kinds["id"])]))
    return found.join(ids, F.col("query") == F.col("number")).select("id", "rank", "key", "score")

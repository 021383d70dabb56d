"""Near-duplicate texts by SimHash: fingerprints a few bits apart are linked.

Every distinct fingerprint is compared exactly with all that can lie within
the radius.  Fingerprints that differ in at most r bits agree in at least one
of r + 1 stretches of bits, so Spark deals them out by stretch; inside a
stretch, tiles ordered by bit count are compared by exclusive-or, and pairs of
tiles whose bit counts differ by more than the radius are skipped.  Large
stretches are split into parts and every pair of parts is compared, so no
task holds more than two parts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventflow.llm.components import component_roots
from eventflow.llm.storage import saved

#: Distinct fingerprints of one part of a stretch.
PART_ROWS = 16_384
#: Rows of a tile.
TILE = 1_024
_CHUNK = 32_768  # shingles whose bits are counted at once


def simhash(text: bytes | None, shingle: int) -> int:
    """SimHash of a UTF-8 text: bit i is set if it is set in over half of the
    hashes of its word shingles, repeats included."""
    words = (text or b"").lower().split()  # on bytes, both know ASCII only
    if not words:
        return 0
    grams = [b" ".join(words)] if len(words) < shingle else map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, grams, repeat(42)), "<u8")
    set_in = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _CHUNK):
        octets = hashes[at:at + _CHUNK].view(np.uint8).reshape(-1, 8)
        set_in += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * set_in > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """The SimHash of ``text`` as a 64-bit integer; 0 for null and empty."""
    @F.arrow_udf(T.LongType())
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(t.as_py(), shingle) for t in texts], pa.int64())

    return hashed(text.cast("binary"))


def join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give rows linked by the pairs (a, b) one label, the smallest."""
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]


def near_labels(groups: np.ndarray, prints: np.ndarray, radius: int) -> np.ndarray:
    """For rows sorted by group: the first row of the set of rows of its group
    that it is linked to."""
    labels = np.arange(len(prints))
    starts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
    sizes = np.diff(np.r_[starts, len(prints)])
    # Small groups: compare each row with the next, the one after it, ...
    small = np.repeat(sizes <= 64, sizes)
    step, rows = 1, np.flatnonzero(small[:-1] & (groups[1:] == groups[:-1])) if len(prints) > 1 else labels[:0]
    while len(rows):
        near = rows[np.bitwise_count(prints[rows] ^ prints[rows + step]) <= radius]
        join_labels(labels, near, near + step)
        step += 1
        rows = rows[rows + step < len(prints)]
        rows = rows[groups[rows] == groups[rows + step]]
    for start, size in zip(starts[sizes > 64], sizes[sizes > 64]):
        own = prints[start:start + size]
        ones = np.bitwise_count(own)
        order = np.argsort(ones, kind="stable")
        own, ones = own[order], ones[order].astype(int)
        for i in range(0, size, TILE):
            highest = ones[min(i + TILE, size) - 1]
            for j in range(i, size, TILE):
                if ones[j] - highest > radius:
                    break
                near = np.bitwise_count(own[i:i + TILE, None] ^ own[None, j:j + TILE]) <= radius
                a, b = np.nonzero(near)
                join_labels(labels, start + order[i + a], start + order[j + b])
    return labels


def _links(radius: int):
    def linked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups, prints = np.empty(0, np.int64), np.empty(0, np.uint64)

        def links(upto: int) -> pa.RecordBatch:
            labels = near_labels(groups[:upto], prints[:upto], radius)
            moved = np.flatnonzero(labels != np.arange(upto))
            return pa.RecordBatch.from_arrays([pa.array(prints[moved].view(np.int64)),
                                               pa.array(prints[labels[moved]].view(np.int64))], names=["a", "b"])

        for batch in batches:
            groups = np.r_[groups, batch.column(0).to_numpy()]
            prints = np.r_[prints, batch.column(1).to_numpy().view(np.uint64)]
            if len(groups):
                whole = int(np.searchsorted(groups, groups[-1]))  # the last group may go on
                if whole:
                    yield links(whole)
                    groups, prints = groups[whole:], prints[whole:]
        if len(groups):
            yield links(len(groups))

    return linked


def fingerprint_links(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints of the column
    ``fingerprint`` that lie within ``radius`` bits of one another.  Sets of
    many near fingerprints are linked as trees, not as all their pairs."""
    width = 64 // (radius + 1)
    value = F.col("fingerprint")
    stretches = F.array(*(
        F.lit(i << 58).bitwiseXOR(F.shiftrightunsigned(value, i * width).bitwiseAND((1 << width) - 1))
        for i in range(radius + 1)))
    dealt = prints.select("fingerprint", F.explode(stretches).alias("stretch"))
    # One row for each stretch of over PART_ROWS fingerprints: for radius 3 at
    # most 4 x 65,536, whatever the input.
    large = (dealt.groupBy("stretch").count().where(F.col("count") > PART_ROWS)
             .select(F.col("stretch").alias("_s"), F.ceil(F.col("count") / PART_ROWS).alias("_parts")))
    part, parts = F.pmod(F.xxhash64("fingerprint"), F.col("_parts")), F.coalesce("_parts", F.lit(1))
    pairs = F.when(parts > 1, F.transform(F.sequence(F.lit(0).cast("long"), parts - 1), lambda other: F.xxhash64(
        "stretch", F.least(part, other), F.greatest(part, other)))).otherwise(F.array("stretch"))
    return (dealt.join(F.broadcast(large), F.col("stretch") == F.col("_s"), "left")
            .select(F.explode(pairs).alias("group"), "fingerprint")
            .repartition("group").sortWithinPartitions("group")
            .mapInArrow(_links(radius), "a long, b long"))


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """(key, fingerprint, component_id) for every row of ``docs``.

    ``component_id`` is the smallest key reachable over links between
    fingerprints at most ``radius`` bits apart, null if no text there has a
    key.  Equal texts share a fingerprint and so a component; null and empty
    texts have fingerprint 0.
    """
    prints = saved(docs.select(F.col(key).alias("id"), fingerprint(F.col(text), shingle).alias("fingerprint")))
    distinct = saved(prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")))
    roots = component_roots(fingerprint_links(distinct, radius))
    # Components of several fingerprints; the others keep their own first id.
    members = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    first = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    component = members.join(first, "root").select(F.col("fingerprint").alias("_print"), "component_id")
    return (prints.join(component, F.col("fingerprint") == F.col("_print"))
            .select(F.col("id").alias(key), "fingerprint", "component_id"))


def one_of_each(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """``docs`` with one document of each component, that of the smallest
    doc_id.  Rows without a doc_id stay, since no other row can stand for
    them; a row repeated whole stays once."""
    kept = near_duplicates(docs, shingle, radius).select(F.col("component_id").alias("_kept")).distinct()
    chosen = docs.join(kept, docs["doc_id"] == kept["_kept"], "left_semi").dropDuplicates(["doc_id", "text"])
    return chosen.unionByName(docs.where(docs["doc_id"].isNull()))

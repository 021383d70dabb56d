"""Token sequences of a fixed capacity, packed almost without gaps.

Texts become pieces of at most ``capacity`` tokens, and pieces become
sequences by minimum bin slack: each sequence starts with the longest piece
left and takes the fullest combination of other lengths that a subset-sum
search over bitsets finds.  Lengths are small integers, so the search runs on
their histogram (at most ``capacity`` counts, whatever the corpus) and decides
for all pieces of equal lengths at once; Spark then deals the pieces out to
the chosen combinations by their rank among pieces of the same length.
"""

from __future__ import annotations

import os
import re
import sys
from array import array
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventflow.llm.storage import saved

#: Parts into which pieces of one length are split for ranking.
RANK_PARTS = 256


def byte_characters() -> dict[int, str]:
    """How byte-level vocabulary files write each byte: printable ones as
    themselves, the others, in order, as characters from code 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


def byte_ranks(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """A byte-level vocabulary with its tokens as bytes."""
    byte_of = {char: b for b, char in byte_characters().items()}
    return {bytes(map(byte_of.__getitem__, token)): rank for token, rank in vocabulary.items()
            if all(char in byte_of for char in token)}


class Encoder:
    """Byte-level BPE token ids of texts, as little-endian 32-bit integers."""

    #: Where byte-level BPE splits a text before merging.  The longer form
    #: leaves the last character of a run of white space to the word after it;
    #: it differs only where two such characters meet, and costs more.
    WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|"
    RUN = re.compile(r"\s\s")

    def __init__(self, path: str):
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        file = Tokenizer.from_file(path)
        # Where a text spells out a special token, it stands for that token.
        special = {x.content: i for i, x in file.get_added_tokens_decoder().items()}
        ranks = byte_ranks({t: i for t, i in file.get_vocab().items() if t not in special})
        self.plain, self.runs = (Encoding(path, pat_str=self.WORDS + spaces, mergeable_ranks=ranks, special_tokens=special)
                                 for spaces in (r"\s+", r"\s+(?!\S)|\s+"))
        self.special = tuple(special)

    def encode(self, text: str) -> bytes:
        merge = self.runs if self.RUN.search(text) else self.plain
        ids = (merge.encode(text, allowed_special="all") if any(x in text for x in self.special)
               else merge.encode_ordinary(text))
        return np.array(ids, "<u4").tobytes() if sys.byteorder == "big" else array("I", ids).tobytes()


@cache
def encoder(path: str) -> Encoder:
    """One encoder for each vocabulary and Python worker."""
    return Encoder(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder`` (default: $TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """Pieces of at most ``capacity`` tokens: (key, piece, start, length, ids).

    Every text (null: empty) is its tokens and then ``end_id``.  Only longer
    ones are cut; then the first piece is the short one.  ``ids`` holds
    little-endian unsigned 32-bit integers.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for whole in batches:
            for at in range(0, whole.num_rows, 512):
                batch = whole.slice(at, 512)
                rows, pieces, starts, lengths, ids = [], [], [], [], []
                for row, value in enumerate(batch.column(1).to_pylist()):
                    tokens = encode(value or "") + end
                    total = len(tokens) // 4
                    cuts = [0, *range(total % capacity or capacity, total, capacity), total]
                    for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        rows.append(row)
                        pieces.append(piece)
                        starts.append(a)
                        lengths.append(b - a)
                        ids.append(tokens[4 * a:4 * b])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows, pa.int32())), pa.array(pieces, pa.int32()),
                     pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(ids, pa.binary())],
                    names=[key, "piece", "start", "length", "ids"])

    schema = T.StructType([T.StructField(key, docs.schema[key].dataType), T.StructField("piece", T.IntegerType()),
                           T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
                           T.StructField("ids", T.BinaryType())])
    return docs.select(key, text).mapInArrow(cut, schema)


def fullest_combination(counts: dict[int, int], space: int) -> dict[int, int]:
    """Lengths, with how often each is taken, that fill ``space`` best.

    Bit s of a bitset says that some combination sums to s.  Longer lengths
    come first, so that short ones stay for later gaps; the search ends as
    soon as the space can be filled exactly.
    """
    reach, steps = 1, []
    mask = (1 << (space + 1)) - 1
    for length in sorted((x for x, n in counts.items() if n and x <= space), reverse=True):
        steps.append((length, reach))
        for _ in range(min(counts[length], space // length)):
            wider = (reach | (reach << length)) & mask
            if wider == reach:
                break
            reach = wider
        if reach >> space & 1:
            break
    total, taken = reach.bit_length() - 1, {}
    for length, before in reversed(steps):
        n = 0
        while not before >> total & 1:
            total -= length
            n += 1
        if n:
            taken[length] = n
    return taken


def combinations(counts: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """(repeats, lengths taken) until every piece counted has a place."""
    left, out = {x: n for x, n in counts.items() if n}, []
    for longest in sorted(left, reverse=True):
        while left[longest]:
            left[longest] -= 1
            taken = fullest_combination(left, capacity - longest)
            left[longest] += 1
            taken[longest] = taken.get(longest, 0) + 1
            repeats = min(left[x] // n for x, n in taken.items())
            for x, n in taken.items():
                left[x] -= repeats * n
            out.append((repeats, taken))
    return out


def pack_sequences(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, its place in a sequence.

    ``pieces`` has a ``length`` between 1 and ``capacity`` and should be a
    stored table, since it is read three times.  Pieces of one length are
    ranked in parts, so a length that most pieces share needs no single task.
    """
    spark = pieces.sparkSession
    order = [F.col(f"`{c}`") for c, kind in pieces.dtypes if c != "length" and not kind.startswith("map")]
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most capacity rows
    places, used, sequence = [], dict.fromkeys(counts, 0), 0
    for repeats, taken in combinations(counts, capacity):
        offset = 0
        for length, n in sorted(taken.items(), reverse=True):
            places.append((length, used[length], used[length] + repeats * n, n, sequence, offset))
            used[length] += repeats * n
            offset += length * n
        sequence += repeats
    slots = spark.createDataFrame(places, "_length long, _low long, _high long, _n long, _first long, _at long")

    parted = pieces.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(RANK_PARTS)))
    before = (parted.groupBy(F.col("length").alias("_l"), F.col("_part").alias("_p")).agg(F.count("*").alias("_count"))
              .withColumn("_before", F.sum("_count").over(Window.partitionBy("_l").orderBy("_p")) - F.col("_count")))
    ranked = (parted.withColumn("_row", F.row_number().over(Window.partitionBy("length", "_part").orderBy(*order)))
              # at most capacity x RANK_PARTS rows
              .join(F.broadcast(before), (F.col("length") == F.col("_l")) & (F.col("_part") == F.col("_p")))
              .withColumn("_rank", F.col("_before") + F.col("_row") - 1))
    inside = F.col("_rank") - F.col("_low")
    return (ranked.join(F.broadcast(slots), (F.col("length") == F.col("_length")) & (F.col("_rank") >= F.col("_low"))
                        & (F.col("_rank") < F.col("_high")))
            .select(*(F.col(f"`{c}`") for c in pieces.columns),
                    (F.col("_first") + F.floor(inside / F.col("_n"))).cast("long").alias("sequence_id"),
                    (F.col("_at") + F.pmod(inside, F.col("_n")) * F.col("length")).cast("long").alias("offset")))


def packed_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Place of every piece of every document: doc_id, piece, start, length,
    ids_crc32, sequence_id and offset.  Null doc_ids stay null."""
    pieces = token_pieces(docs, tokenizer, capacity, end_id)
    narrow = saved(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
    return pack_sequences(narrow, capacity)

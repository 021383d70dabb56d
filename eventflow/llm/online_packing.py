"""Token windows filled in one pass over the documents, without padding.

Each task keeps a fixed number of windows open, whatever it reads.  A document
goes where it leaves the least room.  Where it fits nowhere, the fullest window
is topped up with the document's start and emitted, and the rest is placed
anew.  The windows still open when the tasks end are packed again in the same
way, by fewer and fewer tasks, and the last few are joined end to end.
"""

from __future__ import annotations

import re
import sys
import zlib
from array import array
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from functools import cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventflow.llm.packing import byte_characters
from eventflow.llm.storage import saved

#: Tasks whose open windows one later task packs again.
MERGED_TASKS = 64
#: Texts packed together.
TEXTS = 256


class WordEncoder:
    """Token ids of texts for a vocabulary of lower-case words, which drops
    white space, so that the ids of a text are those of its words.  Each word
    is encoded once and remembered, up to a number of words."""

    #: Words of these characters are taken apart here; the vocabulary's own
    #: rules, which take five times as long, take care of all others.
    LATIN = re.compile(r"[!-~\xC0-\xD6\xD8-\xF6\xF8-\xFF]+")
    PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z\xDF-\xF6\xF8-\xFF]+|[0-9]|[^a-z0-9\xDF-\xF6\xF8-\xFF]+")

    def __init__(self, path: str, remembered: int = 1 << 19):
        from tokenizers import Tokenizer

        self.tokenizer, self.remembered, self.known = Tokenizer.from_file(path), remembered, {}
        self.bytes = str.maketrans({chr(b): char for b, char in byte_characters().items()})
        self.special = [x.content for x in self.tokenizer.get_added_tokens_decoder().values()]

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        words = text.replace("\n", " ").split(" ")
        try:
            return b"".join(map(self.known.__getitem__, words))
        except KeyError:
            pass
        known = self.known
        if len(known) > self.remembered:
            known.clear()
        for word in words:
            if word not in known:
                known[word] = _little(array("I", self.word(word)))
        return b"".join(map(known.__getitem__, words))

    def word(self, word: str) -> list[int]:
        if not self.LATIN.fullmatch(word) or any(x in word for x in self.special):
            return self.tokenizer.encode(word, add_special_tokens=False).ids
        parts = self.PARTS.findall(word.lower())
        if not word.isascii():
            parts = [part.encode().decode("latin-1").translate(self.bytes) for part in parts]
        return [token.id for part in parts for token in self.tokenizer.model.tokenize(part)]


def _little(ids: array) -> bytes:
    if sys.byteorder == "big":
        ids.byteswap()
    return ids.tobytes()


@cache
def word_encoder(path: str) -> WordEncoder:
    """One encoder for each vocabulary and Python worker."""
    return WordEncoder(path)


class Packer:
    """Windows of ``capacity`` tokens, at most ``windows`` of them open.

    ``add`` takes a piece (a tuple whose last item is its ids, and the one
    before it their start in the document) and returns the windows that it
    fills: lists of pieces of exactly ``capacity`` tokens together.
    """

    def __init__(self, capacity: int, windows: int):
        self.capacity, self.windows = capacity, windows
        self.open: list[tuple[int, int]] = []  # (room left, number), sorted
        self.pieces: dict[int, list[tuple]] = {}
        self.opened = 0

    def add(self, piece: tuple) -> list[list[tuple]]:
        full = []
        while size := len(piece[-1]) // 4:
            at = bisect_left(self.open, (size,))  # the least room that is enough
            if at < len(self.open):
                room, number = self.open.pop(at)
            elif len(self.open) < self.windows and size < self.capacity:
                room, number, self.opened = self.capacity, self.opened, self.opened + 1
                self.pieces[number] = []
            elif size >= self.capacity:
                head, piece = cut(piece, self.capacity)
                full.append([head])
                continue
            else:
                room, number = self.open.pop(0)  # the fullest
            head, piece = cut(piece, min(size, room))
            self.pieces[number].append(head)
            if room > len(head[-1]) // 4:
                insort(self.open, (room - len(head[-1]) // 4, number))
            else:
                full.append(self.pieces.pop(number))
        return full

    def left(self) -> list[list[tuple]]:
        """The open windows, fullest first."""
        return [self.pieces[number] for _, number in self.open]


def cut(piece: tuple, size: int) -> tuple[tuple, tuple]:
    """The first ``size`` tokens of a piece, and the others."""
    *rest, start, ids = piece
    return (*rest, start, ids[:4 * size]), (*rest, start + size, ids[4 * size:])


def end_to_end(pieces: Iterable[tuple], capacity: int) -> Iterator[list[tuple]]:
    """Pieces in windows one after the other.  What the last ones hold is cut
    into powers of two, which need no padding."""
    pieces = list(pieces)
    left = sum(len(p[-1]) // 4 for p in pieces)
    while left:
        room = size = capacity if left >= capacity else 1 << (left.bit_length() - 1)
        window = []
        while room:
            head, rest = cut(pieces.pop(0), room)
            window.append(head)
            room -= len(head[-1]) // 4
            if rest[-1]:
                pieces.insert(0, rest)
        left -= size
        yield window


def packed_windows(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 2,
                   windows: int = 64, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's pieces and their places: (key, start, length,
    ids_crc32, doc_tokens, sequence_id, offset).

    A text (null: empty) is its tokens and then ``end_id``.  ``start`` counts
    the document's tokens before a piece, ``offset`` those before it in its
    sequence, and ``ids_crc32`` covers the piece's ids as little-endian
    unsigned 32-bit integers.  Every sequence holds ``capacity`` tokens, but
    for a few at the very end, whose lengths are powers of two.  A row is a
    document: repeated rows and null keys are packed like others.  Other
    columns are ignored; an empty table gives no rows.
    """
    end = _little(array("I", [end_id]))
    schema = T.StructType([
        T.StructField("key", docs.schema[key].dataType), T.StructField("doc_tokens", T.LongType()),
        T.StructField("start", T.LongType()), T.StructField("ids", T.BinaryType()), T.StructField("length", T.LongType()),
        T.StructField("ids_crc32", T.LongType()), T.StructField("sequence_id", T.LongType()),
        T.StructField("offset", T.LongType()), T.StructField("task", T.LongType())])
    types = pa.schema([("doc_tokens", pa.int64()), ("start", pa.int64()), ("ids", pa.binary()), ("length", pa.int64()),
                       ("ids_crc32", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()), ("task", pa.int64())])

    def whole(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.DataType, list[tuple]]]:
        encode = word_encoder(tokenizer).encode
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS):
                some = batch.slice(at, TEXTS)
                ids = [encode(value or "") + end for value in some.column(1).to_pylist()]
                yield some.column(0).type, [(k, len(x) // 4, 0, x) for k, x in zip(some.column(0).to_pylist(), ids)]

    def again(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.DataType, list[tuple]]]:
        for batch in batches:
            yield batch.column(0).type, list(zip(*(c.to_pylist() for c in batch.columns)))

    def pack(pieces, first: int, last: bool):
        """A task's pieces with their places; those in open windows keep their
        ids and have no place yet, unless this is the last task."""

        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            task, packer, sequence, kind = first + TaskContext.get().partitionId(), Packer(capacity, windows), 0, None

            def rows(full: Iterable[list[tuple]], placed: bool = True) -> pa.RecordBatch:
                nonlocal sequence
                keys, out = [], []
                for window in full:
                    offset = 0
                    for k, total, start, ids in window:
                        size = len(ids) // 4
                        keys.append(k)
                        out.append((total, start, None, size, zlib.crc32(ids), (task << 36) + sequence, offset, task) if placed
                                   else (total, start, ids, size, None, None, None, task))
                        offset += size
                    sequence += 1
                columns = zip(*out) if out else [[]] * len(types)
                return pa.RecordBatch.from_arrays(
                    [pa.array(keys, kind), *(pa.array(c, t) for c, t in zip(columns, types.types))], names=["key", *types.names])

            for kind, some in pieces(batches):
                yield rows(window for piece in some for window in packer.add(piece))
            if kind is not None:
                left = packer.left()
                yield rows(end_to_end((p for window in left for p in window), capacity)) if last else rows(left, False)

        return run

    packed = saved(docs.select(F.col(f"`{key}`"), F.col(f"`{text}`")).mapInArrow(pack(whole, 0, False), schema))
    placed, first, last = packed.where("sequence_id is not null"), 0, False
    while not last:
        newest = packed.agg(F.max("task")).first()[0]
        if newest is None:
            break
        tasks, group = (newest + 1 - first + MERGED_TASKS - 1) // MERGED_TASKS, F.floor((F.col("task") - first) / MERGED_TASKS)
        last, first = tasks == 1, newest + 1
        left = packed.where("sequence_id is null")
        left = left.repartition(1) if last else left.repartitionByRange(tasks, group)
        packed = saved(left.select("key", "doc_tokens", "start", "ids").mapInArrow(pack(again, first, last), schema))
        placed = placed.unionByName(packed.where("sequence_id is not null"))
    return placed.select(F.col("key").alias(key), "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")

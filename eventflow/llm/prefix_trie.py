"""The trie of all conversations: every opening that some of them share.

Conversations are sorted by their turns, so that those with a common opening
stand next to each other, and dealt out in blocks.  In a block, each opening of
each conversation searches for the first and the last conversation that share
it: by halving steps over a sparse table of minima of the common openings of
neighbours, all openings at once and each by itself.  The openings that a
block's first or last conversation has may go on in other blocks; only these
few are joined across blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.llm.storage import saved

#: Turns after which a block ends with the conversation at hand.
BLOCK_TURNS = 1 << 18
#: Bytes of the digest that stands for a turn.
DIGEST = 16


class Trie(NamedTuple):
    """``nodes``: one row for each distinct opening.  ``ends``: for openings
    that are whole conversations, the ids of these, ascending, as arrays in
    order of ``piece``; (conv_id, depth) is the node."""

    nodes: DataFrame
    ends: DataFrame


class Minima:
    """A sparse table: the minimum of any range of ``values`` in one step."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while 2 * (size := 1 << len(self.levels) - 1) <= len(values):
            last = self.levels[-1]
            self.levels.append(np.minimum(last[:-size], last[size:]))

    def between(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Minima of the ranges from ``first`` to ``last``, both included."""
        level = np.frexp(last - first + 1)[1] - 1
        out = np.empty(len(first), self.levels[0].dtype)
        for k in np.unique(level):
            at = level == k
            out[at] = np.minimum(self.levels[k][first[at]], self.levels[k][last[at] - (1 << int(k)) + 1])
        return out

    def extents(self, at: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How far left and right of each place neighbours have at least
        ``least`` in common, where ``values[i]`` is what i - 1 and i have."""
        left, right, n = at.copy(), at.copy(), len(self.levels[0])
        for k, level in reversed(list(enumerate(self.levels))):
            step = 1 << k
            far = left - step
            left = np.where((far >= 0) & (level[np.clip(far + 1, 0, len(level) - 1)] >= least), far, left)
            far = right + step
            right = np.where((far < n) & (level[np.clip(right + 1, 0, len(level) - 1)] >= least), far, right)
        return left, right


def common_openings(starts: np.ndarray, digests: np.ndarray) -> np.ndarray:
    """Turns that each conversation shares with the one before it; the first
    has none before it (-1)."""
    turns = np.diff(starts)
    most = np.minimum(turns[1:], turns[:-1])
    row = np.repeat(np.arange(len(most)), most)
    depth = np.arange(len(row)) - np.repeat(np.cumsum(most) - most, most)
    differs = (digests[starts[row + 1] + depth] != digests[starts[row] + depth]).any(axis=1)
    np.minimum.at(most, row[differs], depth[differs])
    return np.concatenate([[-1], most])


NODE = ("block long, slot int, opening binary, parent binary, parent_slot int, parent_conv_id long, first long, last long, "
        "conv_id long, depth long, n_convs long, chars long, n_children long, n_leaves long, saved_tokens long, ends array<long>")
NODE_TYPES = pa.schema([(name, {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}.get(kind, pa.list_(pa.int64())))
                        for name, kind in (c.rsplit(" ", 1) for c in NODE.split(", "))])


def block_nodes(block: int, ids: np.ndarray, starts: np.ndarray, digests: np.ndarray, chars: np.ndarray) -> pa.RecordBatch:
    """The nodes of one block of sorted conversations.

    A node that the first or last conversation of the block belongs to has a
    ``slot``, and its opening's digest: its figures cover the nodes below it
    in this block that have none.
    """
    n, turns = len(ids), np.diff(starts)
    # Every opening of every conversation, the empty one first.
    row = np.repeat(np.arange(n), turns + 1)
    place = np.cumsum(turns + 1) - turns - 1
    depth = np.arange(len(row)) - place[row]
    left, right = Minima(common_openings(starts, digests)).extents(row, depth)
    is_node = left == row
    number = np.cumsum(is_node) - 1
    node_of = number[place[left] + depth]
    own = np.flatnonzero(is_node)  # in order of the conversations, openings before longer ones
    first, last, depth = left[own], right[own], depth[own]
    parent = np.where(depth > 0, node_of[own - 1], -1)
    size = last - first + 1
    chars = np.where(depth > 0, chars[np.maximum(starts[first] + depth - 1, 0)] if len(chars) else 0, 0)
    is_open = (first == 0) | (last == n - 1)

    inside = ~is_open
    children = np.bincount(parent[inside], minlength=len(own))
    leaves = np.concatenate([[0], np.cumsum(inside & (children == 0))])
    spared = np.concatenate([[0], np.cumsum(np.where(inside, (size - 1) * chars, 0))])
    below = np.searchsorted(first, last, "right")  # nodes of a subtree follow one another
    leaves, spared = (x[below] - x[:-1] for x in (leaves, spared))
    # An open node counts the subtrees right below it; other open ones count their own.
    top = inside & (parent >= 0) & is_open[parent]
    for figures in (leaves, spared):
        figures[is_open] = np.bincount(parent[top], weights=figures[top], minlength=len(own)).astype(np.int64)[is_open]

    opens = np.flatnonzero(is_open)
    slot = np.full(len(own), -1)
    slot[opens] = np.arange(len(opens))
    names: dict[int, bytes] = {}
    for at in {0, n - 1}:
        name = hashlib.blake2b(digest_size=DIGEST)
        for d in range(turns[at] + 1):
            names.setdefault(int(node_of[place[at] + d]), name.digest())
            if d < turns[at]:
                name.update(digests[starts[at] + d].tobytes())
    lowest = Minima(ids).between(first, last)
    ends = np.bincount(node_of[place + turns], minlength=len(own))
    parent_open = (parent >= 0) & is_open[parent]
    known = inside & ~parent_open

    def known_in(values: np.ndarray, where: np.ndarray, kind: pa.DataType = pa.int64()) -> pa.Array:
        return pa.array(values, kind, mask=~where)

    columns = [
        pa.array(np.full(len(own), block)), known_in(slot, is_open, pa.int32()),
        pa.array([names.get(i) for i in range(len(own))], pa.binary()),
        pa.array([names.get(int(p)) if o else None for p, o in zip(parent, is_open)], pa.binary()),
        known_in(slot[parent], inside & parent_open, pa.int32()), known_in(lowest[parent], known),
        *map(pa.array, (first, last, lowest, depth, size, chars, children, leaves, spared)),
        pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(ends)]), pa.int32()), pa.array(ids))]
    return pa.RecordBatch.from_arrays([c.cast(t) for c, t in zip(columns, NODE_TYPES.types)], schema=NODE_TYPES)


def sorted_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of the blocks of one task; rows are (conv_id, turns, chars)."""
    held, turns, block = [], 0, TaskContext.get().partitionId() << 32

    def nodes() -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks()
        ids, digests, chars = (table.column(i).combine_chunks() for i in range(3))
        sizes = np.asarray(chars.value_lengths(), np.int64)
        raw = np.frombuffer(b"".join(digests.to_pylist()), np.uint64).reshape(-1, DIGEST // 8)
        return block_nodes(block, np.asarray(ids, np.int64), np.concatenate([[0], np.cumsum(sizes)]), raw,
                           np.asarray(chars.flatten(), np.int64))

    for batch in batches:
        held.append(batch)
        turns += batch.num_rows + len(batch.column(2).flatten())
        if turns >= BLOCK_TURNS:
            yield nodes()
            held, turns, block = [], 0, block + 1
    if turns:
        yield nodes()


def joined_nodes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Figures of the openings that blocks share, of which there are a few for
    each block: sums over the nodes below them, which follow one another once
    sorted by their first conversation and depth."""
    held = list(batches)
    if not held:
        return
    table = pa.Table.from_batches(held)
    at = {name: np.asarray(table.column(name).combine_chunks(), np.int64) for name in (
        "first_block", "first", "last_block", "last", "depth", "n_convs", "chars", "n_children", "n_leaves", "saved_tokens",
        "conv_id")}
    order = np.lexsort([at["depth"], at["first"], at["first_block"]])
    at = {name: values[order] for name, values in at.items()}
    opening, parent = (table.column(c).take(pa.array(order)).to_pylist() for c in ("opening", "parent"))
    number = {name: i for i, name in enumerate(opening)}
    above = np.array([number[p] if p is not None else -1 for p in parent])
    children = at["n_children"] + np.bincount(above[above >= 0], minlength=len(order))
    places = np.unique(np.array([*zip(at["first_block"], at["first"]), *zip(at["last_block"], at["last"])]), axis=0, return_inverse=True)[1]
    first, last = np.split(places.reshape(-1), 2)
    below = np.searchsorted(first, last, "right")

    def subtree(values: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(values)])
        return total[below] - total[:-1]

    leaves = subtree(at["n_leaves"] + (children == 0))
    spared = subtree(at["saved_tokens"] + (at["n_convs"] - 1) * at["chars"])
    yield pa.RecordBatch.from_arrays(
        [pa.array(opening, pa.binary()), pa.array(at["conv_id"]), pa.array(at["depth"]),
         pa.array(at["conv_id"][above], mask=above < 0), pa.array(at["n_convs"]), pa.array(children), pa.array(leaves), pa.array(spared)],
        names=["opening", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"])


def turn_digest(role: Column, text: Column) -> Column:
    """16 bytes that stand for a turn's role and text."""
    return F.unhex(F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text).cast("binary")))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The trie of ``turns`` (conv_id, turn, role, text).

    Turns go by ``turn`` (null first), then role and text; a null role or text
    is empty, and a repeated row is a turn of its own.  Rows without a conv_id
    belong to no conversation.  ``conversations`` may name further ids, of
    conversations without a turn.  Other columns are ignored; without any
    conversation there is no node.

    ``nodes`` has conv_id, the smallest of the conversations with this opening;
    depth, its turns; parent_conv_id, that of the opening one turn shorter
    (null for the empty one); n_convs; n_children; n_leaves, of its subtree;
    and saved_tokens: the characters that storing each turn of the subtree once
    spares.  A conversation's turns are held together as 24 bytes each.
    """
    role, text = (F.coalesce(F.col(f"`{c}`"), F.lit("")) for c in ("role", "text"))
    turn = F.struct(F.col("turn").isNotNull().alias("told"), F.col("turn").alias("turn"), role.alias("role"),
                    turn_digest(role, text).alias("digest"), F.char_length(text).cast("long").alias("chars"))
    rows = turns.select("conv_id", turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(None).cast(rows.schema["turn"].dataType).alias("turn")))
    whole = (rows.where("conv_id is not null").groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("_turns"))
             .select(F.col("conv_id").cast("long").alias("conv_id"),
                     F.unhex(F.array_join(F.transform("_turns", lambda t: F.hex(t["digest"])), "")).alias("turns"),
                     F.col("_turns.chars").alias("chars")))
    # Ids split groups of copies, so that no task gets a whole one.
    blocks = whole.repartitionByRange("turns", "conv_id").sortWithinPartitions("turns", "conv_id")
    nodes = saved(blocks.mapInArrow(sorted_blocks, NODE))

    parts = nodes.where("slot is not null")
    earliest, latest = (F.struct("block", c) for c in ("first", "last"))
    shared = (parts.groupBy("opening").agg(
        F.min("parent").alias("parent"), F.min("depth").alias("depth"), F.min("conv_id").alias("conv_id"), F.min("chars").alias("chars"),
        F.min(earliest).alias("_from"), F.max(latest).alias("_to"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")))
        .select("*", F.col("_from.block").alias("first_block"), "_from.first", F.col("_to.block").alias("last_block"), "_to.last")
        .drop("_from", "_to"))
    figures = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"
    shared = saved(shared.repartition(1).mapInArrow(joined_nodes, f"opening binary, {figures}"))
    names = [c.split(" ")[0] for c in figures.split(", ")]

    own = parts.select("block", "slot", "opening").join(shared.select("opening", "conv_id"), "opening")
    above = own.select(F.col("block").alias("_block"), F.col("slot").alias("_slot"), F.col("conv_id").alias("_above"))
    inner = (nodes.where("slot is null").join(above, (F.col("block") == F.col("_block")) & (F.col("parent_slot") == F.col("_slot")), "left")
             .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "_above"))
             .select(names))
    ends = nodes.where(F.size("ends") > 0)
    ends = (ends.where("slot is null").select("conv_id", "depth", F.col("block").alias("piece"), "ends")
            .unionByName(ends.where("slot is not null").select("block", "slot", "depth", "ends")
                         .join(above, (F.col("block") == F.col("_block")) & (F.col("slot") == F.col("_slot")))
                         .select(F.col("_above").alias("conv_id"), "depth", F.col("block").alias("piece"), "ends")))
    return Trie(inner.unionByName(shared.select(names)), ends)

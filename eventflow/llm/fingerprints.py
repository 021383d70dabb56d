"""Document fingerprints that tell which paragraphs differ between versions.

A fingerprint is an invertible Bloom lookup sketch: every paragraph's digest
is combined by exclusive-or into one cell of each of the sketch's three groups.
The cells of two versions combine to a sketch of the paragraphs that only one of
them has, since shared ones cancel out, and peeling recovers those: a cell that
holds a single digest names it, and taking it out of its other cells frees more.
Versions whose sketch cannot be peeled are compared again by a larger one.

Texts are cut and digested by array expressions.  Cells of compared versions are
rows, one for each that is in use: they are combined by grouping, so a sketch
may have any size and costs no more than its digests.  A null text is empty;
equal paragraphs of one text count as often as they occur.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.llm.storage import saved

#: Cells of each of the three groups of a written fingerprint, a power of two.
GROUP = 8
#: Paragraphs end with a line or sentence.
END = r"\n|(?<=[.!?…]) +|(?<=[。！？])"
#: Those longer than this are cut on, after about one in SPACING places, chosen
#: by the WINDOW characters before it: text alone decides, in any script, so an
#: edit moves no cut but those it touches.
LONG, SPACING, WINDOW = 600, 64, 8
#: Cells in each group of the first sketch for every paragraph that versions
#: have; each larger one has as many times the cells of the one before.
GROWTH = 8


def paragraph_digests(text: Column) -> Column:
    """Sorted 64-bit digests of the paragraphs of a text that is not null;
    copies of a paragraph after the first differ."""
    def cut_on(part: Column) -> Column:
        def marked(all_: Column) -> Column:
            return F.transform(all_, lambda c, i: F.when((i >= WINDOW - 1) & (F.pmod(F.xxhash64(
                *(F.get(all_, i - back) for back in range(WINDOW))), F.lit(SPACING)) == 0), F.concat(c, F.lit("\n"))).otherwise(c))

        return F.split(F.array_join(F.transform(F.array(F.split(part, "")), marked)[0], ""), "\n")

    cut = F.flatten(F.transform(F.split(text, END), lambda part: F.when(
        F.char_length(part) <= LONG, F.array(part)).otherwise(cut_on(part))))
    digests = F.sort_array(F.transform(F.array_remove(cut, ""), lambda part: F.xxhash64(part)))

    def numbered(all_: Column) -> Column:
        """Equal digests lie side by side, so each run of them is numbered."""
        def run(starts: Column) -> Column:
            return F.flatten(F.transform(starts, lambda start, i: F.transform(
                F.sequence(F.lit(0), F.coalesce(F.get(starts, i + 1), F.size(all_) + 1) - start - 1),
                lambda copy: F.when(copy == 0, F.get(all_, start - 1)).otherwise(F.xxhash64(F.get(all_, start - 1), copy)))))

        starts = F.filter(F.sequence(F.lit(1), F.size(all_)), lambda at: (at == 1) | (F.get(all_, at - 1) != F.get(all_, at - 2)))
        return F.when(F.size(F.array_distinct(all_)) == F.size(all_), all_).otherwise(F.transform(F.array(starts), run)[0])

    return F.transform(F.array(digests), numbered)[0]  # sorted once


def _check(digest: Column) -> Column:
    return F.xxhash64(digest).bitwiseAND(0xFFFFFFFF)


def sketch(digests: Column) -> Column:
    """Cells (digests, checks) of an array of digests.  Other bits of a digest
    choose its cell in each group."""
    def folded(own: Column) -> Column:
        zero = F.lit(0).cast("long")
        return F.struct(F.aggregate(own, zero, lambda cell, d: cell.bitwiseXOR(d)).alias("digests"),
                        F.aggregate(own, zero, lambda cell, d: cell.bitwiseXOR(_check(d))).alias("checks"))

    def group(shift: int) -> Column:
        places = F.array(*(F.lit(i << shift).cast("long") for i in range(GROUP)))
        return F.transform(F.transform(places, lambda place: F.filter(
            digests, lambda d: d.bitwiseAND(GROUP - 1 << shift) == place)), folded)

    return F.concat(group(0), group(3), group(6))


def written(digests: Column) -> Column:
    """The fingerprint of a text as text: the number of its paragraphs and the
    cells of their digests in hex."""
    return F.concat(F.size(digests).cast("string"), F.lit(":"), F.array_join(F.transform(sketch(digests), lambda c: F.concat(
        F.lpad(F.hex(c["digests"]), 16, "0"), F.lpad(F.hex(c["checks"]), 8, "0"))), ""))


def _combined(cells: DataFrame) -> DataFrame:
    """One row for each cell in use; what occurs twice in it cancels out."""
    return cells.groupBy("pair", "size", "place").agg(F.bit_xor("digest").alias("digest"), F.bit_xor("check").alias("check")).where(
        "digest != 0 or check != 0")


def _cell(digest: Column, group: int, turn: int) -> Column:
    """The place of a digest in a group; each turn uses other places."""
    bits = F.shiftright(F.xxhash64(digest, F.lit(turn)), 20 * group)
    return F.lit(group) * F.col("size") + F.pmod(bits, F.col("size"))


def peeled(pairs: DataFrame, turn: int) -> DataFrame:
    """What the sketches of two versions tell of their difference: rows (pair,
    digest, found), where those not found are left in cells that hold several.

    ``pairs`` (pair, size, digests) has the digests of both versions and the
    number of cells in each group."""
    digests = pairs.repartition("pair").select("pair", "size", F.explode("digests").alias("digest"))
    digests = digests.withColumn("check", _check(F.col("digest")))

    def row(place: Column) -> Column:
        return F.struct(place.alias("place"), F.col("digest"), F.col("check"))

    cells = _combined(digests.select("pair", "size", F.explode(F.array(
        *(row(_cell(F.col("digest"), group, turn)) for group in range(3)))).alias("cell")).select("pair", "size", "cell.*"))
    found = F.col("digest").bitwiseOR(-1 << 63)  # a place of its own, below those of cells
    for group in range(3):
        # One group after another, as a digest may be alone in its cells of several.
        alone = (F.col("place") >= F.col("size") * group) & (F.col("place") < F.col("size") * (group + 1)) & (
            _check(F.col("digest")) == F.col("check"))
        others = (row(_cell(F.col("digest"), other, turn)) for other in range(3) if other != group)
        cells = _combined(cells.select("pair", "size", F.explode(
            F.when(alone, F.array(row(found), *others)).otherwise(F.array(row(F.col("place"))))).alias("cell")).select("pair", "size", "cell.*"))
    return cells.select("pair", "digest", (F.col("place") < 0).alias("found"))


def differing(pairs: DataFrame, summary: Column | None = None) -> DataFrame:
    """(pair, differing): the digests that only one of two versions has, or
    another ``summary`` of the column ``digest``; no row where none differs.

    ``pairs`` (pair, a, b) has a unique id and the digests of both versions,
    and is read once for each size of sketch.  Few pairs need a second one."""
    summary = F.collect_list("digest") if summary is None else summary
    turn, size, told = 0, F.size("a") + F.size("b"), []
    while True:
        sized = pairs.select("pair", (size.cast("long") * GROWTH ** (turn + 1)).alias("size"), F.concat("a", "b").alias("digests"))
        result = saved(peeled(sized, turn).groupBy("pair").agg(summary.alias("differing"), F.every("found").alias("all_found")))
        told.append(result.where("all_found").select("pair", "differing"))
        failed = result.where("not all_found").select("pair")
        if failed.isEmpty():
            return reduce(DataFrame.union, told)
        pairs, turn = pairs.join(failed, "pair", "left_semi"), turn + 1


def likeness(a: Column, b: Column, different: Column) -> Column:
    """Share of all paragraphs that two versions, given by their digests, have
    in common if ``different`` of them are in one only; 1 if neither has any."""
    total = F.size(a) + F.size(b)
    return F.coalesce(F.try_divide(total - different, total + different), F.lit(1.0))


def compared(versions: DataFrame) -> DataFrame:
    """``versions`` (old, new, ...) with the fingerprints of both texts, as
    ``fingerprint`` and ``new_fingerprint``, the digests of the paragraphs
    that only one of them has, ``differing``, and their ``likeness``.  Columns
    of those names are replaced; repeated rows stay."""
    own = [F.col(f"`{c}`") for c in versions.columns if c not in ("fingerprint", "new_fingerprint", "differing", "likeness")]
    rows = saved(versions.select(F.struct(*own).alias("own"), F.monotonically_increasing_id().alias("pair"), *(
        paragraph_digests(F.coalesce(text, F.lit(""))).alias(name) for text, name in ((F.col("old"), "a"), (F.col("new"), "b")))))
    none = F.expr("cast(array() as array<bigint>)")
    rows = rows.join(differing(rows.select("pair", "a", "b")), "pair", "left").withColumn("differing", F.coalesce("differing", none))
    return rows.select("own.*", written(F.col("a")).alias("fingerprint"), written(F.col("b")).alias("new_fingerprint"), "differing",
                       likeness(F.col("a"), F.col("b"), F.size("differing")).alias("likeness"))

"""Mixing sources to target weights by dependent rounding of copies.

Each source gets a target of words, and each of its documents the same number
of copies on average.  The fractional part of that number is rounded by the
pivotal method: of two documents, the longer one becomes whole, at random, with
the chance that its fraction gives it, and the words that it gains or loses so
pass to the shorter one, which evens them out.  Chunks of documents are settled
side by side, the longest first.  Each leaves its shortest document undecided,
with the words still owed, and these form the chunks of the next, far smaller
level.  So a source with enough short documents misses its target by about the
size of one of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventflow.llm.storage import saved

#: Weights that sources take in turn, in order of their names.
WEIGHTS = (1, 2, 3)
#: A source gives at most this many times its size.
MOST_COPIES = 3
#: Documents that settle together.
CHUNK = 256


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """(source, source_size, target) from rows with a source and a size.

    Targets share the size of everything by weight; what a source cannot give
    within ``most`` times its size goes to the others by their weights.  A
    row for each source is all that the windows here hold.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    sources = sources.select("source", "source_size", weight.cast("double").alias("weight"),
                             (most * F.col("source_size")).cast("double").alias("cap"))
    # With sources in order of cap to weight, the first ones are full.  The
    # level is the words for each unit of weight that the rest share.
    full_first = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = full_first.rowsBetween(Window.unboundedPreceding, -1)
    onwards = full_first.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / F.sum("weight").over(onwards))
    levels = sources.withColumn("level", level)
    fits = F.when(F.col("level") <= F.col("cap") / F.col("weight"), F.col("level"))
    level = F.first(fits, ignorenulls=True).over(
        full_first.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return levels.withColumn("level", level).select(
        "source", "source_size", F.coalesce(F.least("cap", F.col("level") * F.col("weight")), F.col("cap")).alias("target"))


def _draw(seed: int, id_: Column, size: Column) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), id_, size), F.lit(1 << 30)) / float(1 << 30)


def _settled(rows: DataFrame, seed: int) -> DataFrame:
    """Rows (source, chunk, members) settled: an array ``done`` of (id, size,
    up) and the last member, undecided, as (size, id, part, owed)."""
    id_type = rows.schema["members"].dataType.elementType["id"].dataType.simpleString()
    none = F.expr(f"cast(array() as array<struct<id:{id_type},size:bigint,up:int>>)")

    def step(state: Column, new: Column) -> Column:
        old = state["left"]
        words = old["part"] * old["size"] + old["owed"]

        def decided(up: Column) -> Column:
            done = F.struct(old["id"].alias("id"), old["size"].alias("size"), up.alias("up"))
            left = F.struct(new["size"].alias("size"), new["id"].alias("id"), new["part"].alias("part"),
                            (new["owed"] + words - up * old["size"]).alias("owed"))
            return F.struct(F.concat(state["done"], F.array(done)).alias("done"), left.alias("left"),
                            (state["rest"] - new["size"]).alias("rest"))

        # Chance decides where the shorter documents can even out either choice.
        more = old["size"] - words <= old["part"] * state["rest"]
        fewer = words <= (1 - old["part"]) * state["rest"]
        up = (F.when(more & fewer, _draw(seed, old["id"], old["size"]) * old["size"] < words)
              .when(more | fewer, more).otherwise(words * 2 > old["size"])).cast("int")
        return F.transform(F.array(up), decided)[0]  # an array of one, so that it is worked out once

    others = F.slice("members", F.lit(2), F.size("members"))
    first = F.struct(none.alias("done"), F.get("members", F.lit(0)).alias("left"),
                     F.aggregate(others, F.lit(0).cast("long"), lambda sum_, x: sum_ + x["size"]).alias("rest"))
    return rows.select("source", "chunk", F.aggregate(others, first, step).alias("state")).select(
        "source", "chunk", "state.done", "state.left")


def rounded_copies(rows: DataFrame, seed: int = 42) -> DataFrame:
    """(source, id, size, up): which documents get one more copy.

    ``rows`` has source, id, size over 0 and ``part``, the same fraction for
    a whole source.  The same rows give the same result.
    """
    counts = rows.groupBy("source").count()
    most = counts.agg(F.max("count")).first()[0] or 0
    chunks = F.ceil(F.col("count") / CHUNK)
    counts = counts.select(F.col("source").alias("_source"), chunks.alias("_chunks"))
    open_rows = rows.join(counts, rows["source"].eqNullSafe(F.col("_source"))).select(
        "source", F.struct("size", "id", "part", F.lit(0.0).alias("owed")).alias("left"), F.pmod(F.xxhash64("id", "size"), F.col("_chunks")).alias("chunk"))
    decided = []
    while True:
        # Longest first, so that short documents even out what long ones leave.
        grouped = open_rows.groupBy("source", "chunk").agg(
            F.sort_array(F.collect_list("left"), asc=False).alias("members"))
        level = saved(_settled(grouped, seed))
        decided.append(level.select("source", F.explode("done").alias("d")).select("source", "d.*"))
        if most <= CHUNK:
            break
        most = -(-most // CHUNK)
        open_rows = level.select("source", "left", F.floor(F.col("chunk") / CHUNK).alias("chunk"))
    words = F.col("left.part") * F.col("left.size") + F.col("left.owed")
    result = level.select("source", "left.id", "left.size", (words * 2 > F.col("left.size")).cast("int").alias("up"))
    for part in decided:
        result = result.unionByName(part)
    return result


def mixed(docs: DataFrame, seed: int = 42, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """(key, size, source_size, target, copies, taken) for every document.

    ``size`` counts words; null and empty texts have none and are not taken.
    ``taken`` is ``copies`` times ``size``.
    """
    sized = saved(docs.select(F.col(key).alias("id"), F.col(source).alias("source"),
                              F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long").alias("size")))
    targets = saved(source_targets(sized))
    copies = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    plan = targets.select(F.col("source").alias("_source"), "source_size", "target",
                          F.floor(copies + 1e-9).cast("int").alias("whole"),
                          F.greatest(copies - F.floor(copies + 1e-9), F.lit(0.0)).alias("part"))
    rows = sized.join(plan, sized["source"].eqNullSafe(F.col("_source"))).drop("_source")
    trading = (F.col("size") > 0) & (F.col("part") > 1e-9)
    up = rounded_copies(rows.where(trading).select("source", "id", "size", "part"), seed)
    settled = (up.join(plan, up["source"].eqNullSafe(F.col("_source")))
               .select("id", "size", "source_size", "target", (F.col("whole") + F.col("up")).alias("copies")))
    fixed = rows.where(~trading).select("id", "size", "source_size", "target",
                                          F.when(F.col("size") > 0, F.col("whole")).otherwise(0).alias("copies"))
    return settled.unionByName(fixed).select(
        F.col("id").alias(key), "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def take_mixture(docs: DataFrame, seed: int = 42) -> DataFrame:
    """``docs`` with every document as often as the mixture takes it.  Rows
    that share a doc_id are taken equally often."""
    copies = (mixed(docs, seed).groupBy(F.col("doc_id").alias("_id")).agg(F.max("copies").alias("_copies"))
              .where(F.col("_copies") > 0))
    return (docs.join(copies, docs["doc_id"].eqNullSafe(copies["_id"]))
            .select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), F.explode(F.sequence(F.lit(1), copies["_copies"])))
            .select("row.*"))

"""Text quality rules: a table of thresholds compiled into one projection.

Every measure is a built-in expression over the text, so a scan of the corpus
applies all rules at once, without user functions or a shuffle.  A null text
has no words.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word is a run of anything but the ASCII white space.
SPACE = r"[ \t-\r]+"
SYMBOLS = "[#*$%&|<>]"
#: Words that running text in English, German, French or Spanish is full of.
STOP_WORDS = (
    "the", "and", "of", "to", "in", "that", "is", "with", "for", "on",
    "der", "die", "und", "das", "von", "zu", "den", "ist", "mit", "nicht",
    "le", "la", "les", "et", "des", "en", "un", "une", "est", "que",
    "el", "los", "las", "y", "de", "se", "por", "del", "una", "con",
)
#: Words of a window, for repeats within a text.
WINDOW = 8


@dataclass(frozen=True)
class Rule:
    """A text fails if ``measure`` is below ``low`` or above ``high``."""

    measure: str
    low: float | None = None
    high: float | None = None


#: What must hold of any text.
BASE_RULES = (
    Rule("n_words", low=20),
    Rule("repeat_percent", high=30),
)
#: What running text looks like besides.
TEXT_RULES = (
    Rule("mean_word_chars", low=2, high=14),
    Rule("symbols_per_word", high=0.25),
    Rule("stop_word_share", low=0.02),
    Rule("dup_line_share", high=0.5),
    Rule("echo_share", high=0.2),
    Rule("capital_share", high=0.6),
)


def _ratio(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, part / whole).otherwise(0.0)


def measured(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(key, measures) for every row of ``docs``."""
    body = F.coalesce(F.col("body"), F.lit(""))
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("body"))
    rows = rows.select("key", body.alias("body"), F.array_remove(F.split(body, SPACE), "").alias("words"))
    written = F.filter(F.split("body", "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    rows = rows.select("key", "body", "words", F.size("words").cast("long").alias("n_words"), written.alias("lines"),
                       F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    windows = F.when(F.col("n_words") > WINDOW, F.transform(
        F.sequence(F.lit(1), F.size("hashes") - (WINDOW - 1)), lambda i: F.xxhash64(F.slice("hashes", i, WINDOW))))
    rows = rows.select("*", windows.alias("windows"))
    # Sorted by hash, equal windows are neighbours; sorted by place again,
    # each repeated window adds the words that the next one does not cover.
    ordered = F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    rows = rows.select("*", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), ordered).alias("ordered"))
    twice = F.filter("ordered", lambda x, i: F.coalesce(F.get("ordered", i - 1)["h"] == x["h"], F.lit(False))
                     | F.coalesce(F.get("ordered", i + 1)["h"] == x["h"], F.lit(False)))
    rows = rows.select("*", F.array_sort(F.transform(twice, lambda x: x["i"])).alias("places"))
    covered = F.aggregate(F.transform("places", lambda p, i: F.least(
        F.lit(WINDOW), F.coalesce(F.get("places", i + 1) - p, F.lit(WINDOW)))), F.lit(0), lambda a, b: a + b)
    n_words, lines = F.col("n_words"), F.size("lines").cast("long")
    joined = F.array_join("words", "")
    rows = rows.select(
        "key", "n_words", F.char_length(joined).cast("long").alias("word_chars"),
        F.regexp_count("body", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        lines.alias("n_lines"), (lines - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.size(F.filter("words", lambda w: w.isin(*STOP_WORDS))).alias("n_stop_words"),
        F.size(F.filter("hashes", lambda h, i: F.coalesce(F.get("hashes", i - 1) == h, F.lit(False)))).alias("n_echoes"),
        F.regexp_count("body", F.lit("[A-Z]")).alias("n_capitals"))
    return rows.select(
        F.col("key").alias(key), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        _ratio(100.0 * F.col("n_repeat_words"), n_words).alias("repeat_percent"),
        _ratio(F.col("word_chars"), n_words).alias("mean_word_chars"),
        _ratio(F.col("n_symbols"), n_words).alias("symbols_per_word"),
        _ratio(F.col("n_stop_words"), n_words).alias("stop_word_share"),
        _ratio(F.col("n_dup_lines"), F.col("n_lines")).alias("dup_line_share"),
        _ratio(F.col("n_echoes"), n_words).alias("echo_share"),  # words that repeat the one before
        _ratio(F.col("n_capitals"), F.col("word_chars")).alias("capital_share"))


def fails(rules: Sequence[Rule]) -> Column:
    """Whether any rule of the table fails."""
    failed = F.lit(False)
    for rule in rules:
        if rule.low is not None:
            failed = failed | (F.col(rule.measure) < rule.low)
        if rule.high is not None:
            failed = failed | (F.col(rule.measure) > rule.high)
    return failed


def judged(docs: DataFrame, base: Sequence[Rule] = BASE_RULES, more: Sequence[Rule] = TEXT_RULES) -> DataFrame:
    """Measures of every document with ``base_failed`` and ``kept``."""
    return measured(docs).withColumns({"base_failed": fails(base), "kept": ~fails([*base, *more])})

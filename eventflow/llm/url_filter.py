"""URL filters learned from labelled pages, beside reviewed host rules.

Paths of each host form a tree of templates: segments that vary, such as ids
and slugs, become wildcards, and sibling branches whose labels do not tell
them apart are merged.  A template whose labelled pages are mostly bad, after
smoothing, blocks the URLs that it covers.  A host may hold any share of all
URLs: everything is counted by sums that combine before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.llm.storage import saved

#: A segment is a name, not an id or a slug, if so many pages of its host have
#: it in its place, however many pages the host has.
NAMED_PAGES = 5
#: Labels at the corpus's own rate that every template starts with.
PRIOR_LABELS = 10.0
#: Standard errors by which the bad shares of merged branches may differ.
MERGE_ERRORS = 2.0
#: A template is blocked if less than this share of its pages is good.
LEAST_PURITY = 0.5
WILDCARD = "*"
#: Parts that the pages of one host are split into where they meet its segments.
HOST_PARTS = 32


def ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path without query and fragment; both empty for
    null and for text without "://"."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substr(url, start + 3)).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.char_length(host) + 1), r"^[^?#]*", 0)
    return ascii_lower(host), path


def rule_verdicts(host: Column, path: Column, rules: Iterable[tuple[str, str]]) -> tuple[Column, Column]:
    """(rule, verdict) by a short reviewed list of ("host/path", verdict).

    A rule holds for its host and all subdomains where the path starts as its
    own does.  The longest decides; null where none holds.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text, decision in sorted(rules, key=lambda r: (len(r[0]), r[0])):  # the last one that holds decides
        name, slash, rest = text.partition("/")
        holds = ((host == name) | F.endswith(host, F.lit("." + name))) & F.startswith(path, F.lit(slash + rest))
        rule, verdict = F.when(holds, text).otherwise(rule), F.when(holds, decision).otherwise(verdict)
    return rule, verdict


def path_templates(paths: DataFrame) -> DataFrame:
    """(host, path, template, labelled, bad) for distinct paths with their
    ``pages``, labelled and bad ones.  The template is the path's segments,
    with wildcards for those that are no names."""
    segments = F.posexplode(F.split(F.regexp_replace("path", "^/", ""), "/")).alias("at", "segment")
    part = F.pmod(F.xxhash64("path"), F.lit(HOST_PARTS)).alias("part")
    placed = paths.select("host", "path", "pages", "labelled", "bad", part, segments)
    names = (placed.groupBy("host", "at", "segment").agg(F.sum("pages").alias("named")).where(F.col("named") >= NAMED_PAGES)
             .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1)))))
    named = placed.join(names, ["host", "at", "segment", "part"], "left")
    kept = F.when(F.col("named").isNotNull(), F.col("segment")).otherwise(WILDCARD).alias("segment")
    template = F.transform(F.array_sort(F.collect_list(F.struct("at", kept))), lambda s: s["segment"])
    return named.groupBy("host", "path").agg(template.alias("template"), F.max("labelled").alias("labelled"), F.max("bad").alias("bad"))


def _merged(branches: DataFrame, at: int) -> DataFrame:
    """Branches (host, branch, template, labelled, bad) where templates that
    differ in segment ``at`` only, and not in their labels, have become one.
    Templates without labels stay apart: nothing shows them to be alike."""
    own = F.get("template", F.lit(at))
    parent = F.transform("template", lambda s, i: F.when(i == at, WILDCARD).otherwise(s))
    nodes = (branches.groupBy("host", "template").agg(F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad"))
             .where((F.col("labelled") > 0) & (own != WILDCARD)).withColumn("parent", parent))
    families = nodes.groupBy("host", "parent").agg(F.sum("labelled").alias("all"), F.sum("bad").alias("all_bad"))
    rate = F.col("all_bad") / F.col("all")
    spread = rate * (1 - rate) + 1 / F.col("all")
    alike = nodes.join(families, ["host", "parent"]).where(
        F.abs(F.col("bad") / F.col("labelled") - rate) <= MERGE_ERRORS * F.sqrt(spread / F.col("labelled"))).select("host", "parent", "template")
    groups = alike.groupBy("host", "parent").agg(F.min(own).alias("first"), F.count("*").alias("n")).where("n > 1")
    name = F.concat(F.lit("("), F.col("first"), F.lit("+"), F.col("n") - 1, F.lit(")"))
    renamed = alike.join(groups, ["host", "parent"]).select(
        "host", "template", F.transform("parent", lambda s, i: F.when(i == at, name).otherwise(s)).alias("joined"))
    return branches.join(renamed, ["host", "template"], "left").select(
        "host", "branch", F.coalesce("joined", "template").alias("template"), "labelled", "bad")


def judged_urls(urls: DataFrame, rules: Iterable[tuple[str, str]] = ()) -> DataFrame:
    """``urls`` (key, url, bad) with host, path, rule, template, purity and
    verdict ("allow" or "block").

    ``bad`` is true or false for labelled pages and null for the others.  Of
    URLs that no rule decides, those of templates with too low a purity are
    blocked; without labels everything else is allowed.  A template names merged
    branches as "(first+n)", the first one and how many others.  Null URLs, and
    those without "://", share the empty host and path.  Every row is judged,
    repeated ones too, and an empty table gives no rows.  Columns of ``urls``
    that are called as the new ones are replaced.
    """
    added = ("host", "path", "rule", "template", "purity", "verdict")
    host, path = host_and_path(F.col("url"))
    urls = urls.select(*(F.col(f"`{c}`") for c in urls.columns if c not in added), host.alias("host"), path.alias("path"))
    paths = urls.groupBy("host", "path").agg(F.count("*").alias("pages"), F.count("bad").alias("labelled"), F.count_if("bad").alias("bad"))
    templates = saved(path_templates(paths))
    branches = saved(templates.groupBy("host", "template").agg(F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad"))
                     .withColumn("branch", F.col("template")))
    # Deeper segments are wildcards everywhere.
    named = F.transform("template", lambda s, i: F.when(s != WILDCARD, i + 1).otherwise(0))
    for at in reversed(range(branches.agg(F.max(F.array_max(named))).first()[0] or 0)):
        branches = saved(_merged(branches, at))
    labelled, bad = branches.agg(F.sum("labelled"), F.sum("bad")).first()
    good = PRIOR_LABELS * (1 - bad / labelled if labelled else 1.0)
    purity = (F.col("labelled") - F.col("bad") + good) / (F.col("labelled") + PRIOR_LABELS)
    rated = branches.groupBy("host", "template").agg(F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad")).select(
        "host", F.col("template").alias("merged"), purity.alias("purity"), ((F.col("labelled") > 0) & (purity < LEAST_PURITY)).alias("rejected"))
    judged = (templates.select("host", "path", F.col("template").alias("branch"))
              .join(branches.select("host", "branch", F.col("template").alias("merged")), ["host", "branch"])
              .join(rated, ["host", "merged"]).select(F.col("host").alias("_host"), F.col("path").alias("_path"), "merged", "purity", "rejected"))
    rule, decided = rule_verdicts(F.col("host"), F.col("path"), rules)
    return urls.join(judged, (F.col("host") == F.col("_host")) & (F.col("path") == F.col("_path"))).select(
        *(F.col(f"`{c}`") for c in urls.columns), rule.alias("rule"), F.array_join("merged", "/").alias("template"), "purity",
        F.coalesce(decided, F.when(F.col("rejected"), "block").otherwise("allow")).alias("verdict"))

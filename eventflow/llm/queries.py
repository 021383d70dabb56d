"""One query for each operator, over the whole tables of a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.language import LanguageModel, labelled_samples, language
from eventflow.llm.licenses import license_notices
from eventflow.llm.mixing import mixed
from eventflow.llm.online_packing import packed_windows
from eventflow.llm.packing import packed_documents, tokenizer_file
from eventflow.llm.pii import KINDS, personal_data
from eventflow.llm.quality import judged
from eventflow.llm.ranked_search import ranked_documents
from eventflow.llm.secrets import judged_findings
from eventflow.llm.simhash import near_duplicates
from eventflow.llm.url_filter import host_and_path, judged_urls

#: Reviewed rules for hosts and their paths.
URL_RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)
#: The vocabularies that documents are packed for.
TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page's URL, by rule or by path template.

    A page made from a labelled document, whose id ends its path, is labelled:
    bad if the document is toxic or of low quality.
    """
    labels = (read(spark, folder, "labels").groupBy(F.col("doc_id").cast("string").alias("_document"))
              .agg(F.max((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("bad")))
    _, path = host_and_path(F.col("url"))
    pages = read(spark, folder, "pages").select("page_id", "url").withColumn(
        "_id", F.regexp_extract(path, r"/([0-9]+)(?:/|\.html)?$", 1))
    pages = pages.join(labels, F.col("_id") == F.col("_document"), "left").select("page_id", "url", "bad")
    return judged_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "template", "purity")


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts of identifiers as written, a
    digest of their places, and the places of all, disguised ones included."""
    found = read(spark, folder, "documents").select("doc_id", personal_data(F.col("text")).alias("found"))

    def count(kind: str) -> Column:
        return F.size(F.filter("plain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    plain = F.filter("found", lambda s: s["plain"])
    return found.select("doc_id", "found", plain.alias("plain")).select(
        "doc_id", *map(count, KINDS), F.sha2(_written(F.col("plain")), 256).alias("base_sha256"), _written(F.col("found")).alias("spans"))


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every candidate for a secret in documents, with the chance that it is
    one and the decision; the strings themselves are left out."""
    return judged_findings(read(spark, folder, "documents")).select(
        "doc_id", "start", F.char_length("candidate").cast("long").alias("length"), "chance", "secret")


def link_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash of every document and the smallest id among its near copies."""
    return near_duplicates(read(spark, folder, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mixture takes."""
    return mixed(read(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken", "copies")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of every document in sequences of 1024 tokens."""
    return packed_documents(read(spark, folder, "documents"), tokenizer_file(TOKENIZER))


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = read(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = LanguageModel.train(labelled_samples(docs.where(~held_out & F.col("doc_id").isNotNull())))
    return docs.select("doc_id", held_out.alias("held_out"), language(model, docs).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.phrase_chars")


def apply_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    return judged(read(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in every document."""
    docs = read(spark, folder, "documents")
    starts = F.transform("found.places", lambda p: p["word"])
    phrases = F.array_sort(F.array_distinct(F.transform("found.places", lambda p: p["label"])))
    notices = F.transform("found.notices", lambda n: F.concat_ws(
        ":", n["label"], n["start"].cast("string"), n["end"].cast("string"), F.round(n["containment"], 3).cast("string")))
    return docs.select("doc_id", license_notices(docs).alias("found")).select(
        "doc_id", "found.n_words", F.size("found.places").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        F.array_join(phrases, ",").alias("base_labels"), F.array_join("found.labels", ",").alias("labels"), "found.score",
        F.array_join(notices, ",").alias("notices"))


def pack_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of every document in windows of 4096 tokens."""
    return packed_windows(read(spark, folder, "documents"), tokenizer_file(WORD_TOKENIZER))


def rank_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item."""
    return ranked_documents(read(spark, folder, "documents"), read(spark, folder, "benchmark"))

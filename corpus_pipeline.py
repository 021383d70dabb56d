"""A corpus from raw documents to packed training sequences.

Each stage reads what the one before it kept, as a stored table, and all but
the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.language import UNDETERMINED, LanguageModel, labelled_samples, language
from eventflow.llm.mixing import take_mixture
from eventflow.llm.packing import packed_documents, tokenizer_file
from eventflow.llm.queries import TOKENIZER
from eventflow.llm.secrets import without_secrets
from eventflow.llm.simhash import one_of_each
from eventflow.llm.storage import saved

#: Text in no known language falls apart into phrases shorter than this.
LEAST_PHRASE_CHARS = 2.0


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that labelled ones are in; without any labels
    to learn from, all documents."""
    samples = labelled_samples(docs)
    if not samples:
        return docs
    found = language(LanguageModel.train(samples), docs)
    return docs.where((found["lang"] != UNDETERMINED) & (found["phrase_chars"] >= LEAST_PHRASE_CHARS))


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return one_of_each(docs)


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with the secrets in their texts replaced."""
    return without_secrets(docs)


def mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the target weights of their sources take them."""
    return take_mixture(docs)


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packed_documents(docs, tokenizer_file(TOKENIZER))


STAGES = [
    ("language ID", known_languages),
    ("SimHash near-dedup", near_copies),
    ("secret scans", secrets),
    ("source mixing", mixture),
    ("best-fit packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; the last one's result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)

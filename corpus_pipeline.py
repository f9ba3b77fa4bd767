"""A corpus-cleaning pipeline: toxicity, near duplicates, private data, source mix, tokens.

Each stage takes all documents that the one before it kept, and its decisions
take effect.  ``run`` applies the stages to the documents table; every stage is
written as Parquet and read again, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.llm import bpe, mixing, privacy, simhash, toxicity
from chainlens.llm.tables import read_table, text_bytes
from chainlens.session import written

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity classifier, learned from all labels of these documents, does not reject."""
    model = toxicity.fit_on(docs, read_table(spark, folder, "labels"), F.lit(True))
    return docs.where(toxicity.score(model, text_bytes()) < 0.5).select(COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id."""
    return simhash.one_of_each_group(docs).select(COLUMNS)


def mask_private_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with private spans replaced by their kind; ``n_chars`` follows the new text."""
    masked = docs.withColumn("text", privacy.masked(privacy.fit(docs), F.col("text")))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources uses them, so some several times and some not at all.

    Equal rows are joined first and come back as often as the mix uses them together.
    """
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "source", "text"))
    mixed = mixing.mixture(keyed.select(F.col("_key").alias("doc_id"), "source", "text"))
    times = mixed.groupBy(F.col("doc_id").alias("_key")).agg(F.sum("times").alias("_times")).where("_times > 0")
    used = keyed.dropDuplicates(["_key"]).join(times, "_key")
    return used.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_times").cast("int")))).select(COLUMNS)


def tokenise(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with its source and the offsets of its pieces."""
    return bpe.encode_rows(docs.select("doc_id", "lang", "source", "text"), bpe.vocabulary_bytes(os.environ["TOKENIZER_DIR"]))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("private data", mask_private_data),
    ("source mix", mix_sources),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table below ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

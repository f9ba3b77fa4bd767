"""Reading the corpus tables and the expressions that several operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.session import join_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(join_path(folder, f"{name}.parquet"))


def id_remainder(column: str, divisor: int) -> Column:
    """crc32 of the id written as text, modulo ``divisor``; a null id counts as the empty text."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % divisor


def text_bytes(column: str = "text") -> Column:
    """The text as UTF-8 bytes, which Python tasks can split without decoding; null stays null."""
    return F.col(column).cast("binary")


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, train: Column, per_class: int, max_bytes: int) -> DataFrame:
    """At most ``per_class`` training documents of each label, as ``text`` (bytes), ``y`` and ``share``.

    Documents are picked by a hash of their id, so reruns pick the same ones.
    ``share`` is the number of labelled documents that each picked one stands
    for.  Ids with contradicting labels, null ids, and texts of over
    ``max_bytes`` are left out of the sample (only of the sample).
    """
    known = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1) & train)
        .groupBy("doc_id").agg(F.min(label).alias("y"), F.max(label).alias("_top"))
        .where("y = _top").select("doc_id", "y")
    )
    sizes = {r["y"]: r["count"] for r in known.groupBy("y").count().collect()}
    picked = None
    for y, size in sorted(sizes.items()):
        part = known.where(F.col("y") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        part = part.withColumn("share", F.lit(size / min(size, per_class)))
        picked = part if picked is None else picked.unionByName(part)
    if picked is None:
        picked = known.withColumn("share", F.lit(1.0))
    texts = documents.select("doc_id", F.coalesce(text_bytes(), F.lit(b"")).alias("text")).where(F.octet_length("text") <= max_bytes)
    # at most 2 * per_class ids: a bounded broadcast
    return texts.join(F.broadcast(picked), "doc_id").dropDuplicates(["doc_id"]).select("doc_id", "text", "y", "share")

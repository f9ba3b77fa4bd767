"""WARC archives: writing, reading, and a Merkle audit that finds where replicas differ.

Every record is hashed.  Neighbouring records of a file form a range, hashed from
its records in the order of their offsets; neighbouring ranges form the next node,
and so on up to one node per file.  Files are then joined by a hash of their names
up to one root.  Replicas with equal roots are equal.  Otherwise only nodes whose
hashes the other replica lacks are followed down, and only records under such
ranges are compared one by one.

A range ends after a record whose own hash says so, about one in ``FAN_OUT``.  A
lost or added record therefore changes the range it lies in, and the ranges after
it keep their hashes although all their offsets moved.

A file's records are put in order by their hashes and sizes only, never with
their payloads.  Gzipped files are read as they are; offsets count uncompressed bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from chainlens.session import written

VERSION, BLANK = "WARC/1.0\r\n", "\r\n\r\n"
#: Mean children of a node, the most it can have, and the groups of files by name.
FAN_OUT, LONGEST, NAME_GROUPS = 32, 1024, 1 << 12


def write_warc(records: DataFrame, path: str, date: Column) -> None:
    """Write ``record_id``, ``url`` and ``payload`` (text) as gzipped WARC files, one per partition, in row order.

    ``date`` is the timestamp at which each record was captured.  Nulls are written as empty values.
    """
    payload, text = F.coalesce("payload", F.lit("")), lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    record = F.concat(
        F.lit(f"{VERSION}WARC-Type: resource\r\nWARC-Record-ID: <"), text("record_id"), F.lit(">\r\nWARC-Date: "),
        F.coalesce(F.date_format(F.to_utc_timestamp(date, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'"), F.lit("")),
        F.lit("\r\nWARC-Target-URI: "), text("url"), F.lit("\r\nContent-Length: "), F.octet_length(payload).cast("string"), F.lit(BLANK), payload,
    )
    records.select(record.alias("value")).write.option("lineSep", BLANK).option("compression", "gzip").text(path)


def read_records(spark: SparkSession, path: str, name: str = r"([^/]+)$") -> DataFrame:
    """``file``, ``offset``, ``size``, ``record_id`` and ``sha`` of every record below ``path``.

    ``name`` is the part of a file's path that replicas have in common.  A record
    is as long as its Content-Length says, even if its payload holds a version
    line.  Where that length is damaged and leads to no end of a record, the next
    version line ends it.  A damaged or missing id is an empty one.
    """
    raw = spark.read.option("lineSep", VERSION).text(path)
    head = F.substring_index("value", BLANK, 1)
    length = F.regexp_extract(head, r"(?i)(?:^|\r\n)Content-Length: *(\d{1,15})(?:\r\n|$)", 1).try_cast("long")
    pieces = written(raw.select(
        F.regexp_extract(F.col("_metadata.file_path"), name, 1).alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"), (F.octet_length("value") + len(VERSION)).cast("long").alias("size"),
        (F.octet_length(head) + length + len(VERSION) + 2 * len(BLANK)).alias("stated"),
        F.regexp_extract(head, r"(?:^|\r\n)WARC-Record-ID: <([^>\r\n]*)>", 1).alias("record_id"), F.sha2(F.col("value").cast("binary"), 256).alias("sha"),
    ), "warc-pieces")
    # a piece begins with the version line before it; what precedes a file's first one is a piece only if it has bytes
    ordered = Window.partitionBy("file").orderBy("block", "row").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = pieces.withColumn("end", F.sum("size").over(ordered) - len(VERSION)).withColumn("offset", F.col("end") - F.col("size")).where("end > 0")
    # payloads with version lines: records that state more bytes than their piece has, and end where another piece does
    longer = placed.where("stated > size").select("file", "offset", (F.col("offset") + F.col("stated")).alias("end"))
    reaching = longer.join(placed.select("file", "end"), ["file", "end"]).select("file", "offset", F.col("end").alias("reach"))
    earlier = Window.partitionBy("file").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    joined = placed.join(reaching, ["file", "offset"], "left").withColumn("inner", F.coalesce(F.max("reach").over(earlier) > F.col("offset"), F.lit(False)))
    upto = earlier.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    parts = joined.withColumn("start", F.max(F.when(~F.col("inner"), F.col("offset"))).over(upto))
    whole = parts.groupBy("file", "start").agg(
        F.sum("size").alias("size"), F.min_by("record_id", "offset").alias("record_id"), F.array_sort(F.collect_list(F.struct("offset", "sha")))["sha"].alias("shas"))
    sha = F.when(F.size("shas") == 1, F.col("shas")[0]).otherwise(F.sha2(F.concat_ws(" ", "shas"), 256))
    return whole.select("file", F.greatest("start", F.lit(0)).alias("offset"), "size", "record_id", sha.alias("sha"))


def in_ranges(nodes: DataFrame) -> DataFrame:
    """``nodes`` of files with ``up``: the number of the first node in the range that each belongs to."""
    ordered = Window.partitionBy("replica", "file").orderBy("pos")
    last = F.max(F.when(F.pmod(F.xxhash64("sha"), F.lit(FAN_OUT)) == 0, F.col("_n"))).over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    numbered = nodes.withColumn("_n", F.row_number().over(ordered).cast("long")).withColumn("_last", F.coalesce(last, F.lit(0)))
    # equal records have equal hashes, so a run of them may hold no end: it is cut by length
    return numbered.withColumn("up", F.col("_last") + F.floor((F.col("_n") - 1 - F.col("_last")) / LONGEST) * LONGEST).drop("_n", "_last")


def parents(nodes: DataFrame) -> DataFrame:
    """One node per ``replica``, ``up_file`` and ``up``, hashed from its children in order."""
    children = F.array_sort(F.collect_list(F.struct("file", "pos", "sha")))
    # names count only where files are joined; places never do, so that a moved range stays equal
    lines = F.transform(children, lambda c: F.when(F.col("up_file") == "", F.concat_ws(" ", c["file"], c["sha"])).otherwise(c["sha"]))
    return nodes.groupBy("replica", "up_file", "up").agg(F.sha2(F.concat_ws("\n", lines), 256).alias("sha")).select(
        "replica", F.col("up_file").alias("file"), F.col("up").alias("pos"), "sha")


def levels(records: DataFrame) -> list[DataFrame]:
    """Tables of nodes from the records to the root: ``replica``, ``file``, ``pos``, ``sha``, and the parent's ``up_file`` and ``up``."""
    most = records.groupBy("replica", "file").count().agg(F.max("count")).first()[0] or 0
    found, nodes = [], records.withColumn("pos", F.col("offset"))
    while most > FAN_OUT:
        found.append(written(in_ranges(nodes).withColumn("up_file", F.col("file")), "merkle-level"))
        nodes, most = parents(found[-1]), most // FAN_OUT
    found.append(written(nodes.withColumn("up_file", F.col("file")).withColumn("up", F.lit(0).cast("long")), "merkle-level"))
    group, groups = F.pmod(F.crc32(F.col("file").cast("binary")), F.lit(NAME_GROUPS)), NAME_GROUPS
    while groups:
        found.append(written(parents(found[-1]).withColumn("up_file", F.lit("")).withColumn("up", group.cast("long")), "merkle-level"))
        group, groups = F.floor(F.col("pos") / 64), groups // 64
    found.append(parents(found[-1]))
    return found


def differing(nodes: DataFrame) -> DataFrame:
    """The nodes whose hash one replica has more often than the other, in the same file."""
    seen = nodes.groupBy("file", "sha").agg(F.count_if(F.col("replica") == 0).alias("a"), F.count_if(F.col("replica") == 1).alias("b"))
    return nodes.join(seen.where("a <> b"), ["file", "sha"], "left_semi")


def suspects(first: DataFrame, second: DataFrame) -> DataFrame:
    """Records of both replicas (0 and 1) under ranges that differ, found by descending the trees from their roots."""
    records = written(first.withColumn("replica", F.lit(0)).unionByName(second.withColumn("replica", F.lit(1))), "replicas")
    *lower, nodes = levels(records)
    for below in reversed(lower):
        bad = differing(nodes).select("replica", F.col("file").alias("up_file"), F.col("pos").alias("up"))
        nodes = written(below.join(bad, ["replica", "up_file", "up"], "left_semi"), "differing")
    return nodes


def audit(first: DataFrame, second: DataFrame) -> DataFrame:
    """Records that two replicas do not share, found by descending their trees.

    One row per file and record id: ``damage`` is ``differs``, ``only first`` or
    ``only second``, with the first offset in each replica (null where absent).
    A record that merely moved within its file is not damaged.  Repeated ids are
    compared by how often each content occurs.  Empty replicas have no damage.
    """
    here, there = F.col("replica") == 0, F.col("replica") == 1
    contents = suspects(first, second).groupBy("file", "record_id", "sha").agg(
        F.count_if(here).alias("a"), F.count_if(there).alias("b"), F.min(F.when(here, F.col("offset"))).alias("offset_first"), F.min(F.when(there, F.col("offset"))).alias("offset_second"))
    damaged = contents.where("a <> b").groupBy("file", "record_id").agg(
        F.sum(F.greatest(F.col("a") - F.col("b"), F.lit(0))).alias("a"), F.sum(F.greatest(F.col("b") - F.col("a"), F.lit(0))).alias("b"),
        F.min("offset_first").alias("offset_first"), F.min("offset_second").alias("offset_second"))
    damage = F.when(F.col("b") == 0, "only first").when(F.col("a") == 0, "only second").otherwise("differs")
    return damaged.select("file", "record_id", damage.alias("damage"), "offset_first", "offset_second")

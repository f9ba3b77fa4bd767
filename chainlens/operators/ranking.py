"""Global ranks without a single-task sort.

A window with an ``ORDER BY`` and no ``PARTITION BY`` moves every row to one
task.  ``count_below`` instead reduces the values to a histogram (ties collapse
to one row, so a value shared by a third of all rows is one row), range
partitions the histogram across tasks, ranks within each range, and adds the
running total of the earlier ranges, which is a window over one row per
partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlens.session import written


def count_below(
    df: DataFrame, value: str, out: str, partitions: int | None = None, by: list[str] | None = None
) -> DataFrame:
    """Add ``out`` = number of rows of ``df`` whose ``value`` is strictly smaller (nulls never count).

    With ``by``, rows are counted only against rows with the same ``by`` values,
    so several rankings stacked in one frame share one histogram and one range
    partitioning.  ``by`` columns must not be null.
    """
    spark = df.sparkSession
    keys = list(by or [])
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    hist = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    # written once: a second evaluation could sample other range bounds than the first
    ranged = written(hist.repartitionByRange(parts, *keys, value).withColumn("_pid", F.spark_partition_id()), "histogram")
    inside = Window.partitionBy("_pid", *keys).orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.coalesce(F.sum("_c").over(inside), F.lit(0)))
    sizes = ranged.groupBy(*keys, "_pid").agg(F.sum("_c").alias("_size"))
    # one row per range (and group): the ordered window is as small as the partition count
    earlier = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*keys, "_pid", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"))
    below = local.join(offsets, [*keys, "_pid"]).select(
        *keys, value, (F.col("_offset") + F.col("_local")).cast("long").alias(out)
    )
    return df.join(below, [*keys, value], "left")

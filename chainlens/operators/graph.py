"""Connected components of a bipartite graph by min-label propagation.

Labels live on the left-side nodes; each pass sends the smallest label to the
right-side nodes and back, as two joins and two grouped minimums over the edge
list, then lets every node jump to its label's label.  A label is a left node
of the same component with an id no larger than the node's own, so the jump
keeps components intact while long chains settle in about log(diameter)
passes instead of diameter / 2.  The loop runs until no label changes; a graph that has not settled after ``max_passes`` raises
rather than returning partial components.  Every pass ends in a reliable checkpoint in the shared
checkpoint folder, so lineage stays short and a lost executor recomputes one
pass, not the whole loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.session import work_dir

MAX_PASSES = 100


class ComponentsDidNotConverge(RuntimeError):
    """Label propagation needed more passes than allowed."""


def bipartite_components(edges: DataFrame, left: str, right: str, max_passes: int = MAX_PASSES) -> tuple[DataFrame, DataFrame]:
    """Return (left_labels, right_labels): each node with the smallest left id in its component.

    ``edges`` holds one row per link with non-null ``left`` and ``right`` ids.
    Raises ``ComponentsDidNotConverge`` when labels still change after ``max_passes``.
    """
    work_dir(edges.sparkSession)
    links = edges.select(left, right).distinct().checkpoint()
    labels = links.select(left).distinct().withColumn("label", F.col(left))
    settled = False
    for _ in range(max_passes):
        right_labels = links.join(labels, left).groupBy(right).agg(F.min("label").alias("label"))
        hopped = links.join(right_labels, right).groupBy(left).agg(F.min("label").alias("label"))
        of_label = hopped.select(F.col(left).alias("label"), F.col("label").alias("_jump"))
        new_labels = hopped.join(of_label, "label", "left").select(
            left, F.least("label", F.coalesce("_jump", "label")).alias("label")
        ).checkpoint()
        changed = new_labels.join(labels.withColumnRenamed("label", "_old"), left).where(
            F.col("label") != F.col("_old")
        ).limit(1).count()
        labels = new_labels
        if changed == 0:
            settled = True
            break
    if not settled:
        raise ComponentsDidNotConverge(f"labels still changing after {max_passes} passes; raise max_passes")
    right_labels = links.join(labels, left).groupBy(right).agg(F.min("label").alias("label"))
    return labels, right_labels

"""Connected components of a bipartite graph with DataFrame joins and aggregates.

Nodes of one kind (``left``, such as e-mails) carry labels; nodes of the
other kind (``right``, such as serial numbers) link them. Every left node's
label starts as its own value and repeatedly becomes the smallest label
reachable in two hops (left -> right -> left), then jumps to its label's label
(pointer jumping, which halves long chains each round). A label never grows and
always names a node of the same component, so when no label changes every
node holds the smallest left value of its component.

Each round is a few joins and ``min`` aggregates with map-side partial
aggregation: a right node linked to a third of all left nodes is reduced per
task before it is shuffled. Labels are checkpointed every round to keep the
lineage short and to survive lost executors. The loop runs until nothing
changes; its length follows the components' diameter, not the data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.operators.joins import join_unique
from sensorlake.session import checkpoint_dir


def bipartite_components(edges: DataFrame, left_nodes: DataFrame, left: str, right: str) -> tuple[DataFrame, DataFrame]:
    """Label every left node and right node with the smallest left node of its component.

    ``edges`` has columns ``left`` and ``right`` (no nulls); ``left_nodes``
    has column ``left`` and lists every left node, linked or not. Returns
    ``(left_labels, right_labels)`` with columns ``(left, label)`` and
    ``(right, label)``.
    """
    spark = edges.sparkSession
    checkpoint_dir(spark)
    links = edges.select(F.col(left).alias("l"), F.col(right).alias("r")).distinct().checkpoint()
    labels = left_nodes.select(F.col(left).alias("l")).distinct().withColumn("label", F.col("l")).checkpoint()
    while True:
        right_labels = links.join(labels, "l").groupBy("r").agg(F.min("label").alias("label"))
        # A right node or a label can have a large share of all rows.
        linked = join_unique(links, "r", right_labels.withColumnRenamed("r", "node"), "node", "inner")
        hop = linked.groupBy("__l.l").agg(F.min("__r.label").alias("hop"))
        stepped = labels.join(hop, "l", "left").select("l", F.least("label", F.coalesce("hop", "label")).alias("label"))
        stepped = stepped.checkpoint()
        parent = stepped.select(F.col("l").alias("p"), F.col("label").alias("plabel"))
        # Every label is a left node, so none is lost.
        jumped = join_unique(stepped, "label", parent, "p", "inner").select(
            F.col("__l.l").alias("l"), F.least("__l.label", "__r.plabel").alias("label")
        )
        new_labels = jumped.checkpoint()
        changed = new_labels.alias("n").join(labels.alias("o"), "l").where(F.col("n.label") != F.col("o.label")).count()
        labels = new_labels
        if changed == 0:
            break
    right_labels = links.join(labels, "l").groupBy("r").agg(F.min("label").alias("label"))
    return (
        labels.select(F.col("l").alias(left), "label"),
        right_labels.select(F.col("r").alias(right), "label"),
    )

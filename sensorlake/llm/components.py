"""Connected components of links between nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Every linked node with the smallest node that it can reach, as (node, component).

    ``links`` has columns a and b. In turns, every node's larger neighbours and
    its smaller ones are linked to the smallest of them. This keeps the
    components, and ends when each is a star around its smallest node.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        up = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = up.groupBy("a").agg(F.min("b").alias("least"))
        down = up.join(least, "a")
        down = down.select("a", F.col("least").alias("b")).union(down.select("b", "least")).where("a <> b").distinct()
        links = stored(down, "links")
        before, state = state, links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select("a", F.col("b").alias("component")).union(links.select("b", "b").distinct()).toDF("node", "component")

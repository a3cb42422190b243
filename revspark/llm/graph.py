"""Connected components by contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revspark.llm.storage import saved


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the ``src``, ``dst`` edges; the smallest node names the component.

    Each round joins every node to the neighbour that a fixed hash puts first,
    and goes on with the edges between the joined groups until none is left.
    A star ends after two or three rounds, a chain after a logarithmic number.
    """
    edges = saved(edges.select("src", "dst").where("src <> dst"), "edges")
    labels = None
    while True:
        both = edges.union(edges.select("dst", "src"))
        order = F.struct(F.xxhash64("dst"), "dst")
        best = both.groupBy(F.col("src").alias("node")).agg(F.min(order).alias("_m"))
        own = F.struct(F.xxhash64("node"), "node")
        step = saved(best.select("node", F.when(own < F.col("_m"), F.col("node")).otherwise(F.col("_m.dst")).alias("label")), "labels")
        if labels is None:
            labels = step
        else:
            after = step.select(F.col("node").alias("label"), F.col("label").alias("_next"))
            labels = labels.join(after, "label", "left").select("node", F.coalesce("_next", "label").alias("label"))
            labels = saved(labels, "labels")
        one, two = step.toDF("src", "a"), step.toDF("dst", "b")
        edges = saved(edges.join(one, "src").join(two, "dst").where("a <> b").select(F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst")).distinct(), "edges")
        if edges.isEmpty():
            break
    names = saved(labels.groupBy("label").agg(F.min("node").alias("component")), "components")
    return labels.join(names, "label").select("node", "component")

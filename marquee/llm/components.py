"""Connected components of a link table, by contraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import saved


def _priority(node: str) -> Column:
    return F.struct(F.xxhash64(node).alias("rank"), F.col(node).alias("node"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component_id`` (smallest reachable node) of every node in a link.

    ``links`` has the node ids ``a`` and ``b``. Each round joins every node to
    its neighbour of lowest random rank and keeps only links between the
    joined nodes, so the table shrinks by a constant factor however long its
    chains are. Minima are partly computed before each shuffle, so a node with
    very many links is no burden. Links with a null end are ignored.
    """
    links = saved(links.where("a != b").select("a", "b").distinct(), "links")
    nodes = links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
    steps = []
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        best = both.groupBy("a").agg(F.min(_priority("b")).alias("next"))
        step = saved(best.select("a", F.least("next", _priority("a"))["node"].alias("to")), "joined-nodes")
        steps.append(step)
        moved = links.join(step, "a").select(F.col("to").alias("x"), F.col("b").alias("a")).join(step, "a")
        links = saved(moved.select(F.col("x").alias("a"), F.col("to").alias("b")).where("a != b").distinct(), "links")
    roots = nodes.withColumn("root", F.col("node"))
    for step in steps:
        roots = (
            roots.join(step.withColumnRenamed("a", "root"), "root", "left")
            .select("node", F.coalesce("to", "root").alias("root"))
        )
    roots = saved(roots, "component-roots")
    names = roots.groupBy("root").agg(F.min("node").alias("component_id"))
    return roots.join(names, "root").select("node", "component_id")

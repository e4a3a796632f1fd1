"""Connected components of a distributed link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.workspace import Workspace


def components(links: DataFrame, space: Workspace, name: str = "components") -> DataFrame:
    """Label each linked node with the smallest node it reaches.

    ``links`` has two columns of long ids, ``a`` and ``b``. Returns ``node``
    and ``component``, one row per node of a link between two different nodes;
    rows with a null end are ignored.

    Each pass lets every node join its first neighbour in a scrambled order and
    then replaces the links by those between the joined groups. The scrambled
    order makes long chains shrink by a constant share per pass. Minima are
    taken with partial aggregation, so a node with very many links costs one
    row per task.
    """
    pair = [F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")]
    edges = space.save(links.where("a <> b").select(*pair).distinct(), f"{name}-links-0")
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    labels, step = space.save(nodes.withColumn("label", F.col("node")), f"{name}-labels-0"), 0
    while edges.limit(1).count():
        step += 1
        both = edges.union(edges.select("b", "a"))
        first = F.min(F.struct(F.xxhash64("b").alias("order"), F.col("b").alias("id"))).alias("n")
        own = F.struct(F.xxhash64("a").alias("order"), F.col("a").alias("id"))
        joins = both.groupBy("a").agg(first).select(F.col("a").alias("label"), F.least("n", own)["id"].alias("to"))
        joins = space.save(joins, f"{name}-joins-{step}")
        labels = space.save(
            labels.join(joins, "label", "left").select("node", F.coalesce("to", "label").alias("label")),
            f"{name}-labels-{step}",
        )
        a, b = (joins.select(F.col("label").alias(x), F.col("to").alias(f"to_{x}")) for x in "ab")
        moved = edges.join(a, "a").join(b, "b").select(F.col("to_a").alias("a"), F.col("to_b").alias("b"))
        edges = space.save(moved.where("a <> b").select(*pair).distinct(), f"{name}-links-{step}")
        space.drop(*(f"{name}-{x}-{step - 1}" for x in ("links", "labels")), f"{name}-joins-{step}")
    smallest = labels.groupBy("label").agg(F.min("node").alias("component"))
    return labels.join(smallest, "label").select("node", "component")

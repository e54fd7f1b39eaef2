"""Connected components of an edge table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from resolog.llm.storage import saved


def _order(turn: int, node: str) -> Column:
    return F.struct(F.xxhash64(F.lit(turn), node).alias("h"), F.col(node).alias("id"))


def connected_components(edges: DataFrame, most_rounds: int = 60) -> DataFrame:
    """Give every node of ``edges`` (``a``, ``b``: bigint) its component's smallest node.

    Returns ``node``, ``component_id``. In each round every node takes the name
    of the neighbour, or itself, that comes first in that round's random order,
    and edges are renamed likewise; connected nodes stay connected and the number
    of names shrinks by a constant factor, whatever the shape. Rows with a null,
    self-links and repeated edges are harmless. Each round's tables are
    written out, so a lost executor costs one read.
    """
    edges = edges.where(F.col("a").isNotNull() & F.col("b").isNotNull()).select("a", "b")
    names = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("name", F.col("node")).transform(saved)
    left = edges.where("a <> b").distinct().transform(saved)
    for turn in range(most_rounds):
        if left.isEmpty():
            break
        both = left.select("a", "b").union(left.select(F.col("b"), F.col("a")))
        firsts = (
            both.groupBy("a")
            .agg(F.min(_order(turn, "b")).alias("other"))
            .select(F.col("a").alias("old"), F.least(F.col("other"), _order(turn, "a"))["id"].alias("new"))
            .transform(saved)
        )
        names = (
            names.join(firsts, names["name"] == firsts["old"], "left")
            .select("node", F.coalesce("new", "name").alias("name"))
            .transform(saved)
        )
        left = (
            left.join(firsts, left["a"] == firsts["old"])
            .select(F.col("new").alias("a"), "b")
            .join(firsts.select(F.col("old").alias("old_b"), F.col("new").alias("new_b")), F.col("b") == F.col("old_b"))
            .select("a", F.col("new_b").alias("b"))
            .where("a <> b")
            .distinct()
            .transform(saved)
        )
    else:
        raise RuntimeError(f"components did not settle in {most_rounds} rounds")
    smallest = names.groupBy("name").agg(F.min("node").alias("component_id"))
    return names.join(smallest, "name").select("node", "component_id")

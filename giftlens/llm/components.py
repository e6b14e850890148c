"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftlens.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of ``links(a, b)``.

    Each round points every node at its smallest neighbour, shortens these pointers, and goes on with the
    links between different pointers; the number of rounds grows with the logarithm of the longest path.
    Rounds are written out, so the plan stays short and a hub's rows can be split in the joins. Nodes
    without links do not appear; loops, repeated links and either direction of a link make no difference.
    """
    links = stored(links.where("a <> b").selectExpr("least(a, b) as a", "greatest(a, b) as b").distinct(), "links")
    found = None
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        step = stored(both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("up")), "pointers")
        for _ in range(2):
            above = step.select(F.col("node").alias("up"), F.col("up").alias("top"))
            step = step.join(above, "up").select("node", F.col("top").alias("up"))
        step = stored(step, "pointers")
        if found is None:
            found = step.select("node", F.col("up").alias("component"))
        else:
            moved = step.select(F.col("node").alias("component"), "up")
            found = stored(
                found.join(moved, "component", "left").select("node", F.coalesce("up", "component").alias("component")),
                "components",
            )
        a = step.select(F.col("node").alias("a"), F.col("up").alias("top_a"))
        b = step.select(F.col("node").alias("b"), F.col("up").alias("top_b"))
        links = stored(
            links.join(a, "a").join(b, "b").where("top_a <> top_b")
            .select(F.least("top_a", "top_b").alias("a"), F.greatest("top_a", "top_b").alias("b")).distinct(),
            "links",
        )
    return links.selectExpr("a as node", "b as component") if found is None else found

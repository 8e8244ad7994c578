"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkfunnel.llm.text import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The group of every node of ``links`` (columns a, b: long): columns node, root.

    In each round every node joins its first neighbour in a random order, or stays if it comes
    first itself; links between joined nodes go, and the rest are links of a smaller graph. The
    order changes with each round, so long chains shrink by a constant factor too. ``root`` is
    some node of the group. An empty link table gives an empty result. NULL ends are left out.
    """
    links = stored(_tidy(links.select("a", "b")), "links")
    steps: list[DataFrame] = []
    while not links.isEmpty():
        seed = F.lit(len(steps))
        ends = links.select("a", "b").union(links.select("b", "a"))
        rank = lambda c: F.struct(F.xxhash64(c, seed).alias("rank"), F.col(c).alias("to"))
        step = (ends.groupBy("a").agg(F.min(rank("b")).alias("near"))
                .select(F.col("a").alias("node"), F.least("near", rank("a"))["to"].alias("to")))
        step = stored(step, "joined")
        steps.append(step)
        at_a = step.select(F.col("node").alias("a"), F.col("to").alias("to_a"))
        at_b = step.select(F.col("node").alias("b"), F.col("to").alias("to_b"))
        moved = links.join(at_a, "a").join(at_b, "b")
        links = stored(_tidy(moved.select(F.col("to_a").alias("a"), F.col("to_b").alias("b"))),
                       "links")
    if not steps:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    groups = steps[-1].select("node", F.col("to").alias("root"))
    for step in reversed(steps[:-1]):
        later = groups.select(F.col("node").alias("to"), "root")
        groups = step.join(later, "to", "left").select("node", F.coalesce("root", "to").alias("root"))
    return groups


def _tidy(links: DataFrame) -> DataFrame:
    """Each link once, smaller end first, without links of a node to itself."""
    return (links.filter(F.col("a") != F.col("b"))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())

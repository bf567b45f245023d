"""Connected components of a link table, as a few joins per round."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from meteolake.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(id, root) for every id in ``links`` (a, b): root is the least id reachable from it.

    Each round takes the least root among a node and its neighbours, then that
    root's own root, so long chains halve every round. The table of each round
    is written out, which keeps the plan short and survives lost executors.
    """
    both = stored(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
                  .where("a != b").distinct(), "links")
    roots = stored(both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("m"))
                   .select("id", F.least("id", "m").alias("root")), "roots")
    while True:
        near = (both.join(roots.select(F.col("id").alias("b"), F.col("root").alias("r")), "b")
                .groupBy(F.col("a").alias("id")).agg(F.min("r").alias("r")))
        lower = roots.join(near, "id").select("id", F.col("root").alias("old"), F.least("root", "r").alias("root"))
        up = roots.select(F.col("id").alias("root"), F.col("root").alias("above"))
        step = stored(lower.join(up, "root").select("id", "old", F.least("root", "above").alias("root")), "roots")
        roots = step.select("id", "root")
        if step.where("old != root").isEmpty():
            return roots

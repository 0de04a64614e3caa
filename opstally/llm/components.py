"""Connected components of a table of links, by union-find in rounds."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opstally.llm.storage import stored

LINKS_PER_TASK = 1_000_000


def _forest(batches):
    """Union-find over the links of one task: each node with its least member."""
    parent: dict[int, int] = {}

    def find(x: int) -> int:
        root = x
        while parent[root] != root:
            root = parent[root]
        while parent[x] != root:
            parent[x], x = root, parent[x]
        return root

    for batch in batches:
        for a, b in zip(batch["a"].tolist(), batch["b"].tolist()):
            parent.setdefault(a, a)
            parent.setdefault(b, b)
            a, b = find(a), find(b)
            parent[max(a, b)] = min(a, b)
    nodes = list(parent)
    yield pd.DataFrame({"node": nodes, "root": [find(x) for x in nodes]},
                       dtype="int64")


def connected_components(links: DataFrame, links_per_task: int = LINKS_PER_TASK) -> DataFrame:
    """Label every node of ``links`` (a, b) with the least node it can reach.

    Each task joins its share of the links by union-find and reports every
    node with its local root.  A node seen by several tasks links their roots;
    those links, fewer in every round, are solved the same way until they fit
    one task.  Returns (node, component); no links give no rows.
    """
    links = stored(links.select(F.col("a").cast("long"), F.col("b").cast("long"))
                   .where("a IS NOT NULL AND b IS NOT NULL"), "links")
    tasks = -(-links.count() // links_per_task) or 1
    dealt = links.coalesce(1) if tasks == 1 else links.repartition(tasks, F.least("a", "b"))
    forest = dealt.mapInPandas(_forest, "node long, root long")
    if tasks == 1:
        return forest.withColumnRenamed("root", "component")
    forest = stored(forest, "forest")
    local = forest.groupBy("node").agg(F.min("root").alias("root"))
    between = (forest.withColumnRenamed("root", "a").join(local, "node")
               .where("a <> root").select("a", F.col("root").alias("b")).distinct())
    joined = stored(connected_components(between, links_per_task), "roots")
    return (local.join(joined.withColumnRenamed("node", "root"), "root", "left")
            .select("node", F.coalesce("component", "root").alias("component")))

"""Connected groups of linked rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.session import shared_work_folder


def _kept(df: DataFrame) -> DataFrame:
    """``df`` stored in the shared work folder, so that each round starts from a table instead of all rounds before it."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_work_folder(df.sparkSession))
    return df.checkpoint()


def connected_groups(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` of every node in ``links`` (``a`` and ``b``, both long): nodes have the same root, the smallest one, if a path joins them.

    In each round every node takes the smallest root among its neighbours, and then the root of that root. Paths shrink to less than half in each
    round; the loop ends when nothing changes.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    both = _kept(both)
    roots = _kept(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("root")))
    while True:
        near = both.join(roots, both.b == roots.node).groupBy("a").agg(F.min("root").alias("near"))
        lower = roots.join(near, roots.node == near.a).select("node", F.least("root", "near").alias("next"), "root")
        # A root that finds a smaller one takes all nodes of its group along.
        moved = lower.groupBy("root").agg(F.min("next").alias("moved")).withColumnRenamed("root", "old")
        hops = _kept(moved)
        onward = hops.select(F.col("old").alias("moved"), F.col("moved").alias("onward"))
        ends = hops.join(onward, "moved", "left").select("old", F.coalesce("onward", "moved").alias("new"))
        changed = _kept(roots.join(ends, roots.root == ends.old).select("node", F.col("new").alias("root"), (F.col("new") != F.col("old")).alias("changed")))
        roots = changed.select("node", "root")
        if changed.filter("changed").isEmpty():
            return roots

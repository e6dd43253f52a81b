"""Storing and numbering tables and finding the connected components of links, all without the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def stored(df: DataFrame) -> DataFrame:
    """``df`` as a table in the shared checkpoint folder, so that lost executors cost only what they were doing.

    The cluster names the folder in ``spark.checkpoint.dir``; without that it is made in the warehouse.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        named = df.sparkSession.conf.get("spark.checkpoint.dir", None)
        context.setCheckpointDir(named or df.sparkSession.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/checkpoints")
    return df.checkpoint()


def components(links: DataFrame) -> DataFrame:
    """The connected components of ``links`` (a long, b long): one row ``node, root`` per node, root the smallest one.

    In each round every node joins the neighbour that comes first in a random order, and the links are
    rewritten to what the nodes joined; that removes a good part of the nodes that still have links, so the
    rounds grow with the logarithm of their number. No round gathers a component in one place.
    """
    # Both directions come from one reading of the links: two readings of a plan may differ in what they find first.
    both = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("x")
    links = stored(links.where("a <> b").select(both).select("x.a", "x.b").distinct())
    order = lambda node: F.struct(F.xxhash64(node).alias("place"), F.col(node).alias("node"))
    found = None
    while True:
        first = F.min(F.least(order("b"), order("a")))
        joined = links.groupBy("a").agg(first.alias("to")).select("a", F.col("to.node").alias("to"))
        joined = stored(joined)
        if found is None:
            found = joined.select(F.col("a").alias("node"), F.col("to").alias("root"))
        elif joined.isEmpty():
            smallest = found.groupBy("root").agg(F.min("node").alias("smallest"))
            return stored(found.join(smallest, "root").select("node", F.col("smallest").alias("root")))
        else:
            found = stored(found.join(joined, found.root == joined.a, "left").select("node", F.coalesce("to", "root").alias("root")))
        ends = joined.select(F.col("a").alias("b"), F.col("to").alias("new_b"))
        links = links.join(joined, "a").join(ends, "b").select(F.col("to").alias("a"), F.col("new_b").alias("b"))
        links = stored(links.where("a <> b").distinct())


def numbered(df: DataFrame, by: str, name: str) -> DataFrame:
    """``df`` with a column that numbers the rows of each value of ``by`` from 0, without a gap and in no special order.

    ``df`` must be a stored table. Rows of one value are dealt into parts that are numbered on their own, as one value may have a
    large share of all rows; a second, small table has how many rows come before each part.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    df = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    before = F.sum("n").over(Window.partitionBy(by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    before = df.groupBy(by, "_part").agg(F.count("*").alias("n")).select(by, "_part", F.coalesce(before, F.lit(0)).alias("_before"))
    nth = F.row_number().over(Window.partitionBy(by, "_part").orderBy(*(c for c in df.columns if c not in (by, "_part"))))
    return df.withColumn("_row", nth).join(before, [by, "_part"]).withColumn(name, F.col("_before") + F.col("_row") - 1).drop("_part", "_before", "_row")

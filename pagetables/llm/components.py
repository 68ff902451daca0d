"""Connected components of large graphs, and tables that cut a job's lineage."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetables.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the session's shared folder and read it from there."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_briefly(df: DataFrame, name: str) -> tuple[DataFrame, Callable[[], None]]:
    """The same, and a function that deletes the table after its last use."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)

    def forget() -> None:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)

    return spark.read.schema(df.schema).parquet(path), forget


def _closer(edges: DataFrame, onto_smaller: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest node around it.

    ``edges`` has each pair once, as u > v. With ``onto_smaller`` a node's neighbours are those
    smaller than itself and it moves too; without, all are seen but only larger ones move.
    """
    if onto_smaller:
        seen = edges
        least = seen.groupBy("u").agg(F.min("v").alias("m"))
        moved = seen.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        moved = moved.unionByName(least.select("u", F.col("m").alias("v")))
    else:
        seen = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = seen.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        moved = (seen.where("v > u").join(least, "u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")))
    return moved.where("u != v").distinct()


def components(pairs: DataFrame) -> DataFrame:
    """The smallest node that each node of ``pairs`` (columns a and b) can reach.

    Returns ``node`` and ``component`` for every node but the smallest of its component. Each
    round brings nodes closer to that smallest one, and the number of rounds grows with the
    logarithm of the longest path. No group is gathered in one task; Spark splits the joins of
    nodes with many neighbours. Pairs with a null are left out.
    """
    edges, forget = stored_briefly(
        pairs.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .distinct(), "edges")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = state
        closer, forget_closer = stored_briefly(_closer(_closer(edges, False), True), "edges")
        forget()
        edges, forget = closer, forget_closer

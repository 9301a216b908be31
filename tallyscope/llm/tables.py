"""Intermediate tables and connected components for the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyscope.sources.workspace import run_dir


def saved(frame: DataFrame, job: str) -> DataFrame:
    """Write the frame to a new folder in the shared workspace and read it back.

    Later steps then start from files that every executor can reach, so a lost
    executor costs only its own tasks.
    """
    path = run_dir(frame.sparkSession, job)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def components(links: DataFrame, job: str) -> DataFrame:
    """Connected components of an undirected graph.

    ``links`` has two bigint columns, ``a`` and ``b``; a link may repeat, and
    a node linked only with itself is left out.  Returns one row per node:
    ``node`` and ``root``, the smallest node it can reach.  Each pass hangs the
    neighbours of every node under the smallest of them, first those above the
    node and then those below, until nothing moves; a node with many
    neighbours costs one row per neighbour, never a group in one task.
    """
    edges = saved(links.where("a <> b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct(), job)
    before = None
    while True:
        both = edges.unionByName(edges.selectExpr("b AS a", "a AS b"))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        hung = both.where("b > a").join(smallest, "a").selectExpr("b AS a", "root AS b").distinct()
        lowest = hung.groupBy("a").agg(F.min("b").alias("root"))
        downward = hung.join(lowest, "a").selectExpr("b AS a", "root AS b")
        own = lowest.selectExpr("a", "root AS b")
        edges = saved(downward.unionByName(own).where("a <> b").distinct(), job)
        after = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if after == before:
            break
        before = after
    roots = edges.selectExpr("b AS node", "b AS root").distinct()
    return edges.selectExpr("a AS node", "b AS root").unionByName(roots)

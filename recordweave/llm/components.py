"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordweave.session import job_dir, materialize


def _towards_least(pairs: DataFrame) -> DataFrame:
    """For pairs ``a, b``, every ``b`` with the least node among ``a`` and all its partners.

    The least nodes are written first. Spark then sends them to the pairs if they are few, and
    else joins two plain shuffles, of which it splits a node with very many pairs over tasks.
    """
    least = pairs.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return pairs.join(materialize(least, job_dir(pairs.sparkSession, "least_nodes")), "a")


def component_ids(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links ``a, b``: the least node it can reach.

    Each step moves links to lower nodes, first those of higher partners, then
    those of lower ones, until every node points to the least of its component.
    The number of steps grows with the logarithm of a component's size. Every step
    is written to the job folder, so lost executors do not undo earlier ones.
    """
    spark, before = links.sparkSession, None
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = materialize(links, job_dir(spark, "links"))
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
        before = state
        both = links.union(links.select("b", "a"))
        higher = _towards_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        lower = _towards_least(materialize(higher.distinct(), job_dir(spark, "higher_links")))
        lower = lower.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")).union(lower.select("a", "least"))
        links = materialize(lower.distinct(), job_dir(spark, "links"))

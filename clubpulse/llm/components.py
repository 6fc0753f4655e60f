"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubpulse.session import checkpoint


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """One row (``node``, ``root``) per linked node; ``root`` is the smallest
    node of its component. Links may repeat, point either way or be loops;
    those with a null end are ignored.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest node next to it. That
    takes few rounds even for long chains, no step gathers the neighbours of a
    node, and each round is checkpointed.
    """
    edges = (links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
             .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
             .distinct())
    before = None
    while True:
        edges = checkpoint(_smaller_star(_larger_star(edges)))
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
    return roots.union(roots.select("root", "root").distinct())


def _larger_star(edges: DataFrame) -> DataFrame:
    ends = edges.union(edges.select("low", "high")).toDF("node", "next")
    least = ends.groupBy("node").agg(F.least(F.min("next"), F.col("node")).alias("least"))
    return (ends.join(least, "node").where("next > node")
            .select(F.col("next").alias("high"), F.col("least").alias("low")).distinct())


def _smaller_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = (edges.join(least, "high").where("low != least")
             .select(F.col("low").alias("high"), F.col("least").alias("low")))
    return moved.union(least).distinct()

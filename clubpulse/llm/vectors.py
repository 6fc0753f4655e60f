"""What operators on vector columns share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite_vector(vector: Column | str) -> Column:
    """Whether a vector has entries, all of them finite numbers."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    return F.coalesce((F.size(vector) > 0) & F.forall(
        vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))), F.lit(False))


def usual_length(rows: DataFrame, vector: str) -> tuple[int, int] | None:
    """The length that most vectors have (of several the largest) and how many
    have it; None if there are no rows."""
    found = rows.groupBy(F.size(vector).alias("size")).agg(F.count("*").alias("n")).orderBy(
        F.desc("n"), F.desc("size")).first()
    return found and (found["size"], found["n"])

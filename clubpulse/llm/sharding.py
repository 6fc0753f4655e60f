"""Spread records over weighted shards so that few move when shards are added."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Slots are numbered within this many ranges of each shard, so no task ever
# sorts a whole shard. The table of their sizes has shards x ranges rows.
SLOT_RANGES = 4096


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard of a key by weighted rendezvous hashing.

    Every shard draws a number from the hash of (key, shard) and the smallest
    ``-ln(draw) / weight`` wins. A shard's draw does not depend on the others,
    so a new shard only takes over the keys it wins and nothing else moves.
    Null is a key like any other.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("weights must be positive")
    text = F.coalesce(F.concat(F.lit("k"), key.cast("string")), F.lit(""))

    def race(shard: int, weight: float) -> Column:
        # 53 bits fill a double's mantissa; half a step keeps the draw above 0.
        draw = (F.shiftrightunsigned(F.xxhash64(text, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(2.0 ** 53)
        return F.struct((-F.log(draw) / F.lit(float(weight))).alias("time"), F.lit(shard).alias("shard"))

    return F.array_min(F.array(*[race(i, w) for i, w in enumerate(weights)]))["shard"]


def assign_shards(docs: DataFrame, weights: Sequence[float], key: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """One row per record: its key, ``size`` (UTF-8 bytes plus one),
    ``text_crc32``, ``shard``, ``slot`` and ``grown_shard``.

    ``slot`` numbers the records of a shard from 0 without gaps;
    ``grown_shard`` is the shard after one more of average weight is added.
    A null text is an empty one, null keys share a shard, rows that repeat a
    key share its shard and have slots of their own, and other input columns
    are ignored. An empty table gives an empty result.
    """
    weights = list(weights)
    grown = [*weights, sum(weights) / len(weights)]
    placed = docs.select(
        F.col(key), rendezvous_shard(F.col(key), weights).alias("shard"),
        F.pmod(F.xxhash64(F.col(key).cast("string"), F.lit("slot")), F.lit(SLOT_RANGES)).alias("range"),
        F.col(text).alias("text"))
    sizes = placed.groupBy("shard", "range").count()
    # At most len(weights) x SLOT_RANGES rows reach this window.
    starts = sizes.select(
        F.col("shard").alias("s"), F.col("range").alias("r"),
        (F.sum("count").over(Window.partitionBy("shard").orderBy("range")) - F.col("count")).alias("start"))
    rows = placed.select(
        key, "shard", "range",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    inside = Window.partitionBy("shard", "range").orderBy(key, "text_crc32", "size")
    return (rows.withColumn("place", F.row_number().over(inside))
            .join(F.broadcast(starts), (F.col("shard") == F.col("s")) & (F.col("range") == F.col("r")))
            .select(key, "size", "text_crc32", "shard",
                    (F.col("start") + F.col("place") - 1).alias("slot"),
                    rendezvous_shard(F.col(key), grown).alias("grown_shard")))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight equal shards of all documents, decided by document id alone."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return assign_shards(docs, [1.0] * 8).withColumn("law", F.lit("key"))

"""Find near-duplicate embeddings and the groups that they form."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clubpulse.llm.components import connected_components
from clubpulse.llm.hnsw import SmallWorld
from clubpulse.session import checkpoint

# Vectors in one graph; a larger group of comparable vectors has several.
SHARD_VECTORS = 16_384

# Share of the true links that audited queries must find.
RECALL = 0.999

SHARD = ("label string, size int, shard int, ids array<long>, copies array<long>, "
         "vectors binary, levels array<binary>, top int")


def _build(table: pa.Table) -> pa.Table:
    """One row with the graph of a shard's vectors."""
    table = table.combine_chunks()
    size = table["size"][0].as_py()
    vectors = table["vector"].chunk(0).flatten().to_numpy().reshape(-1, size).astype(np.float64)
    world = SmallWorld.build(_unit(vectors).astype(np.float32))
    return pa.Table.from_pylist([{
        "label": table["label"][0].as_py(), "size": size, "shard": table["shard"][0].as_py(),
        "ids": table["id"].to_pylist(), "copies": table["copies"].to_pylist(), "vectors": vectors.tobytes(),
        "levels": [level.tobytes() for level in world.levels], "top": world.top}],
        schema=pa.schema([("label", pa.string()), ("size", pa.int32()), ("shard", pa.int32()),
                          ("ids", pa.list_(pa.int64())), ("copies", pa.list_(pa.int64())), ("vectors", pa.binary()),
                          ("levels", pa.list_(pa.binary())), ("top", pa.int32())]))


def _unit(vectors: np.ndarray) -> np.ndarray:
    # Scaling by the largest component first keeps squares in range.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _restore(shard: dict) -> tuple[np.ndarray, SmallWorld]:
    exact = _unit(np.frombuffer(shard["vectors"]).reshape(-1, shard["size"]))
    levels = [np.frombuffer(x, np.int32).reshape(len(exact), -1) for x in shard["levels"]]
    return exact, SmallWorld(exact.astype(np.float32), levels, shard["top"])


def _links(a: dict, b: dict, least: float) -> Iterator[tuple[int, int, int]]:
    """Of two shards (or one with itself): each linked vector with the number of
    its links here and the smallest id of those it is connected to here."""
    (exact_a, world_a), same = _restore(a), a["shard"] == b["shard"]
    exact_b, world_b = (exact_a, world_a) if same else _restore(b)
    # Single precision finds candidates, double precision decides.
    i, j = world_b.audited(world_a.vectors, least - 1e-5, RECALL)
    back_j, back_i = world_a.audited(world_b.vectors, least - 1e-5, RECALL)
    pairs = np.unique(np.concatenate([i, back_i]) * len(exact_b) + np.concatenate([j, back_j]))
    i, j = np.divmod(pairs, len(exact_b))
    close = np.concatenate([np.einsum("ij,ij->i", exact_a[i[k:k + 65536]], exact_b[j[k:k + 65536]]) >= least
                            for k in range(0, len(i), 65536)] or [np.zeros(0, bool)])
    if same:
        close &= i != j
    i, j = i[close], j[close]

    offset = 0 if same else len(exact_a)
    ids = np.array(a["ids"] + ([] if same else b["ids"]))
    counts = np.bincount(i, np.array(b["copies"])[j], len(ids))
    if not same:
        counts += np.bincount(j + offset, np.array(a["copies"])[i], len(ids))
    # Smallest ids spread over the links until none changes.
    root = ids.copy()
    while True:
        before = root.copy()
        np.minimum.at(root, i, before[j + offset])
        np.minimum.at(root, j + offset, root[i])
        if (root == before).all():
            break
    for k in np.flatnonzero(counts):
        yield int(ids[k]), int(counts[k]), int(root[k])


def embedding_groups(vectors: DataFrame, least_cosine: float = 0.93, key: str = "vec_id",
                     vector: str = "embedding", label: str = "label") -> DataFrame:
    """One row per vector: its key, ``n_links``, ``component_id`` and ``kept``.

    Vectors of the same label and length are linked if their cosine, in double
    precision, is at least ``least_cosine``. ``n_links`` counts the others that
    a vector is linked to, ``component_id`` is the smallest key that links lead
    to and ``kept`` marks the vector with that key.

    Equal vectors are looked up once. The rest is dealt to shards, each with a
    small-world graph, and the vectors of every shard are sought in the graphs
    of all. Beams widen until audited queries find what a full comparison finds.

    Vectors that are null, empty, zero or hold null or non-finite components
    link with nothing, nor do those with a null label or key. Rows that repeat a
    key count as one vector of a group. Empty tables give an empty result and
    other input columns are ignored.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(key), F.col(label).cast("string").alias("label"),
                          F.col(vector).cast("array<double>").alias("vector"))
    usable = (F.col(key).isNotNull() & F.col("label").isNotNull() & F.coalesce(
        F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0), F.lit(False)))
    distinct = checkpoint(rows.where(usable).groupBy("label", "vector")
                          .agg(F.min(key).cast("long").alias("id"), F.count("*").alias("copies"))
                          .withColumn("size", F.size("vector")))
    shards = distinct.groupBy("label", "size").agg(F.ceil(F.count("*") / SHARD_VECTORS).alias("shards"))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = (distinct.join(shards, ["label", "size"])
             .withColumn("shard", F.pmod(F.xxhash64("id"), F.col("shards")).cast("int"))
             .repartition(tasks, "label", "size", "shard"))
    graphs = checkpoint(dealt.groupBy("label", "size", "shard").applyInArrow(_build, SHARD))

    def search(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            for k in range(batch.num_rows):
                a, b = (batch.column(side)[k].as_py() for side in ("a", "b"))
                found = list(_links(a, b, least_cosine))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, pa.int64()) for x in (zip(*found, strict=True) if found else ([], [], []))],
                    names=["id", "links", "root"])

    sides = [graphs.select("label", "size", F.struct("*").alias(side)) for side in ("a", "b")]
    pairs = sides[0].join(sides[1], ["label", "size"]).where("a.shard <= b.shard").select("a", "b")
    linked = checkpoint(pairs.repartition(tasks).mapInArrow(search, "id long, links long, root long"))
    groups = connected_components(linked, "id", "root").withColumnRenamed("node", "id")
    totals = linked.groupBy("id").agg(F.sum("links").alias("links")).join(groups, "id", "left")
    found = distinct.join(totals, "id", "left").select(
        F.col("label").alias("l"), F.col("vector").alias("v"), "copies", "links", F.coalesce("root", "id").alias("root"))
    # Only usable vectors have a partner here; the others keep to themselves.
    matched = rows.withColumn("usable", usable).join(
        found, F.col("usable") & (F.col("label") == F.col("l")) & (F.col("vector") == F.col("v")), "left")
    return matched.select(
        key, F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"),
        F.coalesce("root", key).cast("long").alias("component_id")).withColumn(
            "kept", F.coalesce(F.col(key) == F.col("component_id"), F.lit(True)))


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings within each label."""
    return embedding_groups(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))

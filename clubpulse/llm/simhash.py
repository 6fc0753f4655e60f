"""Find near copies of documents by the Hamming distance of SimHash fingerprints."""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clubpulse.llm.batches import append_columns, raw_texts
from clubpulse.llm.components import connected_components
from clubpulse.session import checkpoint

SEED = 42

# Members of one index list are compared with each other up to this many; in
# longer lists each member looks up its possible neighbours instead.
COMPARED_LIST = 256


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The 64-bit SimHash of a text: each bit is the majority among the XXH64
    values of its word shingles, repeats included. Words are lower-cased (A-Z)
    and end at ASCII white space; a text without words has fingerprint 0."""
    from xxhash import xxh64_intdigest
    words = text.lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words)), strict=False)
    hashes = [xxh64_intdigest(s, SEED) for s in map(b" ".join, runs)]
    if not hashes:
        hashes = [xxh64_intdigest(b" ".join(words), SEED)]
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = np.array(hashes[start:start + (1 << 16)], ">u8").view(np.uint8)
        ones += np.unpackbits(part).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def near_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (``a``, ``b``) between distinct fingerprints at most ``max_bits``
    apart. ``prints`` has one column ``fp`` without repeats.

    Fingerprints that differ in d bits agree in at least 8 - d of their bytes
    in place. The inverted index therefore has a list for each choice of 8 - d
    byte positions and their values: two fingerprints meet in a list exactly
    when their count of equal bytes reaches that minimum, and are then verified
    bit by bit. A list can hold no more than 256^d fingerprints, whatever
    the number of documents.
    """
    if not 1 <= max_bits <= 3:
        raise ValueError("max_bits must be 1, 2 or 3")
    free = [sum(0xFF << 8 * i for i in spots) for spots in combinations(range(8), max_bits)]
    keys = F.array(*[F.struct(F.lit(i).alias("free"), F.col("fp").bitwiseAND(F.lit(_signed(~m & (1 << 64) - 1)))
                              .alias("bytes")) for i, m in enumerate(free)])
    lists = (prints.select("fp", F.explode(keys).alias("key"))
             .groupBy("key").agg(F.collect_list("fp").alias("fps")).where(F.size("fps") > 1))

    def close(a: Column, b: Column) -> Column:
        return (a < b) & (F.bit_count(a.bitwiseXOR(b)) <= max_bits)

    short = lists.where(F.size("fps") <= COMPARED_LIST).select(F.explode(F.flatten(F.transform(
        "fps", lambda a: F.transform(F.filter("fps", lambda b: close(a, b)),
                                     lambda b: F.struct(a.alias("a"), b.alias("b")))))).alias("link"))
    # Every change of up to max_bits bits within the free bytes of a list.
    flips = [(i, _signed(sum(1 << bit for bit in bits)))
             for i, m in enumerate(free) for n in range(1, max_bits + 1)
             for bits in combinations([k for k in range(64) if m >> k & 1], n)]
    changes = prints.sparkSession.createDataFrame(flips, "free int, flip long")
    sought = (lists.where(F.size("fps") > COMPARED_LIST)
              .select(F.col("key.free").alias("free"), F.explode("fps").alias("a"))
              .join(F.broadcast(changes), "free")
              .select("a", F.col("a").bitwiseXOR(F.col("flip")).alias("fp")).where("a < fp"))
    long = sought.join(prints, "fp").select("a", F.col("fp").alias("b"))
    return short.select("link.*").union(long).distinct()


def simhash_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key, ``text_hash``, ``fingerprint`` (long),
    ``group_fp`` and ``component_id``.

    Documents whose fingerprints are at most ``max_bits`` apart are linked, and
    groups are what links connect; ``group_fp`` names the group and
    ``component_id`` is its smallest key (null when all keys are null). Null,
    empty and blank texts have fingerprint 0 and are linked like any other.
    Equal fingerprints are compared once, so a group of copies of any size
    costs one comparison. Repeated rows are rows of the same group; an empty
    table gives an empty result; other input columns are ignored.
    """

    def compute(column):
        return [[_signed(fingerprint(t, shingle_words)) for t in raw_texts(column)]]

    rows = docs.select(F.col(key), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    hashed = checkpoint(append_columns(rows, "text", "fingerprint long", compute).drop("text"))
    # Each fingerprint soon becomes a row per index list, so they are spread out first.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    prints = checkpoint(hashed.groupBy(F.col("fingerprint").alias("fp")).agg(F.min(key).alias("first")).repartition(tasks, "fp"))
    roots = connected_components(near_fingerprints(prints.select("fp"), max_bits), "a", "b")
    grouped = (prints.join(roots, prints.fp == roots.node, "left")
               .select("fp", "first", F.coalesce("root", "fp").alias("group_fp")))
    smallest = grouped.groupBy("group_fp").agg(F.min("first").alias("component_id"))
    named = grouped.join(smallest, "group_fp").select("fp", "group_fp", "component_id")
    return hashed.join(named, hashed.fingerprint == named.fp).drop("fp")


def drop_near_copies(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2,
                     key: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep one row of each group of near copies: the one with the smallest
    key. Of equal rows one stays. All columns are kept."""
    groups = simhash_groups(docs, shingle_words, max_bits, key, text)
    kept = (groups.groupBy("group_fp").agg(F.min(F.struct(F.col(key).isNull(), key, "text_hash")).alias("first"))
            .select(F.col(f"first.{key}").alias("__key"), F.col("first.text_hash").alias("__hash")))
    marked = docs.withColumn("__text_hash", F.xxhash64(text))
    return (marked.join(kept, marked[key].eqNullSafe(kept["__key"]) & (marked["__text_hash"] == kept["__hash"]))
            .dropDuplicates(["__key", "__hash"]).select(*docs.columns))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash fingerprint of each document and the group of near copies
    it belongs to."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return simhash_groups(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")

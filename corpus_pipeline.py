"""Turn raw documents into tokenized training text, stage by stage.

Documents that do not read like trusted text go first, then near copies,
benchmark passages and secrets, and what is left is encoded. Each stage takes
(spark, docs, tables_dir), where ``docs`` is what the stage before it kept;
all but the last return the columns of ``docs``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clubpulse.llm.batches import put_back, set_apart
from clubpulse.llm.bpe import encode_documents
from clubpulse.llm.decontamination import remove_contamination
from clubpulse.llm.quality import judge_quality
from clubpulse.llm.secret_scan import mask_secrets
from clubpulse.llm.simhash import drop_near_copies
from clubpulse.session import scratch_path


def _measured(docs: DataFrame) -> DataFrame:
    """Bring the length column in line with a changed text."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that a model of trusted text finds unlikely, and empty ones."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    judged = judge_quality(set_apart(docs, "text", "doc_id", "lang"), labels)
    return put_back(judged.where("accepted"), docs, "text")


def keep_one_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_copies(docs)


def cut_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of benchmark items out of the texts."""
    return _measured(remove_contamination(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet")))


def hide_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace passwords, keys and random strings in the texts by a mask."""
    return _measured(mask_secrets(docs))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each text (binary, little-endian unsigned 32-bit), and
    whether they decode to exactly that text."""
    encoded = encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return encoded.select(
        "doc_id", "lang", "source", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids",
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("exact"))


STAGES = [
    ("quality", keep_good_text),
    ("near_copies", keep_one_copy),
    ("benchmarks", cut_benchmarks),
    ("secrets", hide_secrets),
    ("tokens", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages over the documents table. What a stage keeps is written
    below the session's checkpoint folder and read again by the next one."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

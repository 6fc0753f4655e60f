"""Count the tokens of every document without keeping their ids."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clubpulse.llm.batches import append_columns, texts
from clubpulse.llm.tokens import piece_table, read_tokenizer


def count_tokens(docs: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """Append ``n_bytes`` (UTF-8) and ``n_tokens`` to each row.

    Texts are encoded whole, in slices balanced by bytes, and cut at positions
    no token can straddle, so a text of any length needs little memory and
    repeated words are encoded once. Only lengths leave the Python worker.
    Null and empty texts have no tokens; repeated rows are counted each; an
    empty table gives an empty result; input columns named like the added
    ones are replaced.
    """
    model = read_tokenizer(tokenizer_file)

    def compute(column):
        table = piece_table(model)
        return [[len(table.ids(t)) // 4 for t in texts(column)]]

    return (append_columns(docs, text, "n_tokens long", compute)
            .withColumn("n_bytes", F.coalesce(F.octet_length(text), F.lit(0)).cast("long")))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it has over 512 tokens,
    to plan context lengths and token budgets."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(docs, path).select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 512).alias("over_limit"))

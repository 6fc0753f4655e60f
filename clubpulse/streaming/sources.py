"""Streaming reads of table files and the per-batch log layout of outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clubpulse.sources.schemas import SCHEMAS


def read_stream(spark: SparkSession, source_dir: str, table: str, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of one table from ``source_dir`` as they arrive.

    Files are taken in arrival order; ``file_glob`` picks the table's files
    (default ``<table>*.parquet``), so new files dropped next to the first
    one are read in later micro-batches.
    """
    reader = (spark.readStream.schema(SCHEMAS[table])
              .option("pathGlobFilter", file_glob or f"{table}*.parquet"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source_dir)


def batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch={int(batch_id)}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows under ``root/batch=<id>``, replacing any
    earlier attempt of the same batch, so a replayed batch is idempotent."""
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))


def completed_batches(spark: SparkSession, root: str) -> list[int]:
    """Batch ids under ``root`` whose write finished (``_SUCCESS`` present)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    done = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("batch=") and fs.exists(
                jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            done.append(int(name.split("=", 1)[1]))
    return sorted(done)


def read_batches(spark: SparkSession, root: str, schema: str,
                 before: int | None = None, since: int | None = None) -> DataFrame:
    """Rows written by micro-batches ``since`` <= batch < ``before``."""
    full_schema = f"{schema}, batch BIGINT"
    try:
        df = spark.read.schema(full_schema).parquet(root)
    except Exception as err:  # nothing written yet
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        return spark.createDataFrame([], full_schema)
    if before is not None:
        df = df.filter(F.col("batch") < int(before))
    if since is not None:
        df = df.filter(F.col("batch") >= int(since))
    return df

"""Continuously maintained check-in counts and a de-duplicated request log.

No watermark is set: late check-ins must still update their week or hour,
so aggregation state is kept for every key (use the RocksDB state store on a
cluster). Each micro-batch's updated aggregates are appended to an update
log by ``foreachBatch`` (a replayed batch overwrites its own folder), and the
current result is the latest update per key; every ``compact_every`` batches
a snapshot of the latest values is written and reads start from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clubpulse.functions.expressions import iso_week_id, live
from clubpulse.sources.schemas import SCHEMAS
from clubpulse.streaming.sources import (
    completed_batches, read_batches, read_stream, write_batch)

WEEKLY_SCHEMA = "person_id BIGINT, activity_id BIGINT, week_id INT, checkins BIGINT, last_ts TIMESTAMP_NTZ"
HOURLY_SCHEMA = "club_id bigint, window_start timestamp_ntz, person_id bigint, checkins bigint"


def _start(df: DataFrame, out_dir: str, once: bool, schema: str, keys: list[str],
           compact_every: int) -> StreamingQuery:
    updates = f"{out_dir}/updates"
    spark = df.sparkSession

    def sink(batch: DataFrame, batch_id: int) -> None:
        if batch_id > 0 and batch_id % compact_every == 0:
            compact_updates(spark, out_dir, schema, keys, batch_id)
        write_batch(batch, updates, batch_id)

    writer = (df.writeStream.outputMode("update").foreachBatch(sink)
              .option("checkpointLocation", f"{out_dir}/_checkpoint"))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.start()


def compact_updates(spark: SparkSession, out_dir: str, schema: str, keys: list[str],
                    batch_id: int) -> None:
    """Snapshot the latest value per key of all batches before ``batch_id``,
    so readers start there instead of scanning every update."""
    write_batch(_latest(spark, out_dir, schema, keys, before=batch_id, rebuild=True),
                f"{out_dir}/snapshots", batch_id)


def _latest(spark: SparkSession, out_dir: str, schema: str, keys: list[str],
            before: int | None = None, rebuild: bool = False) -> DataFrame:
    """Latest value per key: the newest snapshot plus the updates after it.

    ``rebuild`` ignores a snapshot taken at ``before`` itself, so a replayed
    compaction never reads the folder it is about to overwrite."""
    snapshots = [k for k in completed_batches(spark, f"{out_dir}/snapshots")
                 if before is None or k < before or (k == before and not rebuild)]
    since = max(snapshots) if snapshots else None
    log = read_batches(spark, f"{out_dir}/updates", schema, before, since)
    if since is not None:
        base = (spark.read.schema(schema).parquet(f"{out_dir}/snapshots/batch={since}")
                .withColumn("batch", F.lit(since - 1).cast("bigint")))
        log = base.unionByName(log)
    cols = [c.split()[0] for c in schema.split(", ")]
    values = [c for c in cols if c not in keys]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


WEEKLY_KEYS = ["person_id", "activity_id", "week_id"]
HOURLY_KEYS = ["club_id", "window_start", "person_id"]


def start_live_weekly_checkin_counts(spark: SparkSession, source_dir: str, out_dir: str,
                                     once: bool = True, compact_every: int = 100,
                                     **read_opts) -> StreamingQuery:
    """Per person, activity and ISO week: live check-ins and the latest time."""
    counts = (read_stream(spark, source_dir, "checkins", **read_opts).filter(live())
              .groupBy("person_id", "activity_id", iso_week_id("ts").alias("week_id"))
              .agg(F.count("*").alias("checkins"), F.max("ts").alias("last_ts")))
    return _start(counts, out_dir, once, WEEKLY_SCHEMA, WEEKLY_KEYS, compact_every)


def live_weekly_checkin_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current weekly counts maintained by the stream writing to ``out_dir``."""
    return _latest(spark, out_dir, WEEKLY_SCHEMA, WEEKLY_KEYS)


def start_live_club_hourly_checkins(spark: SparkSession, source_dir: str, out_dir: str,
                                    once: bool = True, compact_every: int = 100,
                                    **read_opts) -> StreamingQuery:
    """Per club, clock hour and person: live check-ins.

    A state row holds one number, however many people a club has; people are
    counted when the result is read.
    """
    hourly = (read_stream(spark, source_dir, "checkins", **read_opts).filter(live())
              .groupBy("club_id", F.window("ts", "1 hour").alias("w"), "person_id")
              .agg(F.count("*").alias("checkins"))
              .select("club_id", F.col("w.start").alias("window_start"), "person_id", "checkins"))
    return _start(hourly, out_dir, once, HOURLY_SCHEMA, HOURLY_KEYS, compact_every)


def live_club_hourly_checkins(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current check-ins and people per club and clock hour, from the counts
    maintained by the stream writing to ``out_dir``."""
    return (_latest(spark, out_dir, HOURLY_SCHEMA, HOURLY_KEYS).groupBy("club_id", "window_start")
            .agg(F.sum("checkins").alias("checkins"), F.count("*").alias("people")))


def start_request_dedup(spark: SparkSession, source_dir: str, out_dir: str, once: bool = True,
                        **read_opts) -> StreamingQuery:
    """Append each request_id once to a clean log, however far apart its
    copies arrive (de-duplication state keeps every id seen)."""
    clean = (read_stream(spark, source_dir, "api_requests", **read_opts)
             .dropDuplicates(["request_id"]))
    writer = (clean.writeStream.format("parquet").outputMode("append")
              .option("path", f"{out_dir}/clean")
              .option("checkpointLocation", f"{out_dir}/_checkpoint"))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.start()


def clean_request_log(spark: SparkSession, out_dir: str) -> DataFrame:
    """The de-duplicated request log appended by the stream writing to ``out_dir``."""
    return spark.read.schema(SCHEMAS["api_requests"]).parquet(f"{out_dir}/clean")


LIVE_WEEKLY_CHECKIN_COUNTS_SQL = """
SELECT person_id, activity_id, CAST(yearweek(ts) AS INTEGER) AS week_id, count(*) AS checkins,
       max(ts) AS last_ts
FROM checkins WHERE status = 'A' GROUP BY ALL
"""

LIVE_CLUB_HOURLY_CHECKINS_SQL = """
SELECT club_id, date_trunc('hour', ts) AS window_start, count(*) AS checkins,
       count(DISTINCT person_id) AS people
FROM checkins WHERE status = 'A' GROUP BY ALL
"""

REQUEST_DEDUP_STREAM_SQL = """
SELECT request_id, any_value(received_at) AS received_at, any_value(route) AS route,
       any_value(body) AS body
FROM api_requests GROUP BY request_id
"""

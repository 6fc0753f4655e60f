"""Change requests applied continuously from the request log.

Each micro-batch runs the batch change job of ``clubpulse.operators.changes``
on its new requests against the table as left by all earlier batches. The
maintained table is kept merge-on-read: the base table stays untouched and
every batch writes only its delta (appended rows and accepted updates with
their ``seq``) under ``batch=<id>``; reading the table applies the latest
update per key. Every ``compact_every`` batches the deltas so far are merged
into one, so that reads open few files; the cost follows the number of changes,
not the size of the table. A replayed batch
overwrites its own folders and reads only earlier batches, and copies of a
request are dropped by the stream's de-duplication state, so a stop and restart
applies no request twice.
Requests are assumed to arrive in request_id order, as the log is written.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clubpulse.operators import changes as C
from clubpulse.sources import requests as R
from clubpulse.sources.tables import ClubTables
from clubpulse.streaming.sources import (
    completed_batches, read_batches, read_stream, write_batch)


@dataclass(frozen=True)
class ChangeFeed:
    route: str
    table: str
    apply: Callable[[ClubTables, DataFrame], C.ChangeResult]
    keys: tuple[str, ...]
    value: str
    value_type: str
    outcome_schema: str
    insert_schema: str | None = None


CHECKIN_FEED = ChangeFeed(
    R.CHECKIN, "checkins", C.apply_checkin_changes, ("checkin_id",), "status", "STRING",
    "request_id BIGINT, outcome STRING, reason STRING, checkin_id BIGINT",
    "checkin_id BIGINT, activity_id BIGINT, club_id BIGINT, person_id BIGINT, "
    "ts TIMESTAMP_NTZ, note STRING, status STRING")
MARK_FEED = ChangeFeed(
    R.MARK, "event_attendance", C.apply_attendance_marks, ("event_id", "person_id"), "mark",
    "STRING", "request_id BIGINT, outcome STRING, reason STRING, rows_matched BIGINT")
EVENT_STATUS_FEED = ChangeFeed(
    R.EVENT_STATUS, "club_events", C.apply_event_status, ("event_id",), "status", "STRING",
    "request_id BIGINT, outcome STRING, reason STRING, event_id BIGINT, status_after STRING")


def _update_schema(feed: ChangeFeed) -> str:
    keys = ", ".join(f"{k} BIGINT" for k in feed.keys)
    return f"{keys}, {feed.value} {feed.value_type}, seq BIGINT"


def _merged_at(spark: SparkSession, out_dir: str, before: int | None, rebuild: bool) -> int | None:
    """The newest batch whose earlier deltas are merged into one."""
    merged = [k for k in completed_batches(spark, f"{out_dir}/merged_updates")
              if before is None or k < before or (k == before and not rebuild)]
    return max(merged, default=None)


def _delta(spark: SparkSession, out_dir: str, kind: str, schema: str, before: int | None,
           since: int | None) -> DataFrame:
    """All rows of one kind of delta: those merged at ``since`` and later ones."""
    rows = read_batches(spark, f"{out_dir}/{kind}", schema, before, since).drop("batch")
    if since is None:
        return rows
    return spark.read.schema(schema).parquet(f"{out_dir}/merged_{kind}/batch={since}").unionByName(rows)


def current_table(spark: SparkSession, feed: ChangeFeed, base: ClubTables, out_dir: str,
                  before: int | None = None) -> DataFrame:
    """The maintained table: the base table plus the rows appended since, with
    the value of the latest accepted update (highest seq) per key."""
    columns = base.table(feed.table).columns
    since = _merged_at(spark, out_dir, before, rebuild=False)
    table = base.table(feed.table)
    if feed.insert_schema:
        table = table.unionByName(_delta(spark, out_dir, "inserted", feed.insert_schema, before, since))
    updates = _delta(spark, out_dir, "updates", _update_schema(feed), before, since)
    latest = (updates.groupBy(*feed.keys)
              .agg(F.max_by(feed.value, "seq").alias("_latest")))
    return (table.join(latest, list(feed.keys), "left")
            .withColumn(feed.value, F.coalesce("_latest", feed.value))
            .select(*columns))


def outcomes(spark: SparkSession, feed: ChangeFeed, base: ClubTables, out_dir: str) -> DataFrame:
    """Outcome rows of every request applied so far."""
    rows = read_batches(spark, f"{out_dir}/outcomes", feed.outcome_schema).drop("batch")
    if feed is EVENT_STATUS_FEED:
        final = current_table(spark, feed, base, out_dir).select(
            "event_id", F.col("status").alias("_final"))
        rows = (rows.join(final, "event_id", "left")
                .withColumn("status_after",
                            F.when(F.col("outcome") == "updated", F.col("_final")))
                .select(*[c.split()[0] for c in feed.outcome_schema.split(", ")]))
    return rows


def compact(spark: SparkSession, feed: ChangeFeed, out_dir: str, batch_id: int) -> None:
    """Merge the deltas of all batches before ``batch_id`` into one, keeping the
    latest update per key with its ``seq``. The table itself is not rewritten. A
    replay merges from older deltas, never from the one it replaces."""
    since = _merged_at(spark, out_dir, batch_id, rebuild=True)
    if feed.insert_schema:
        write_batch(_delta(spark, out_dir, "inserted", feed.insert_schema, batch_id, since),
                    f"{out_dir}/merged_inserted", batch_id)
    updates = (_delta(spark, out_dir, "updates", _update_schema(feed), batch_id, since)
               .groupBy(*feed.keys).agg(F.max_by(feed.value, "seq").alias(feed.value), F.max("seq").alias("seq")))
    write_batch(updates, f"{out_dir}/merged_updates", batch_id)


def _highest_id(spark: SparkSession, out_dir: str, before: int) -> int | None:
    """The highest id in the maintained table after the batch preceding ``before``."""
    done = [k for k in completed_batches(spark, f"{out_dir}/highest_id") if k < before]
    return spark.read.parquet(f"{out_dir}/highest_id/batch={max(done)}").first()[0] if done else None


def start_change_stream(spark: SparkSession, feed: ChangeFeed, base: ClubTables,
                        source_dir: str, out_dir: str, once: bool = True,
                        compact_every: int = 100, **read_opts) -> StreamingQuery:
    """Start applying ``feed``'s requests as they arrive in ``source_dir``."""
    requests = (read_stream(spark, source_dir, "api_requests", **read_opts)
                .filter(F.col("route") == feed.route)
                .dropDuplicates(["request_id"]))
    outcome_cols = [c.split()[0] for c in feed.outcome_schema.split(", ")]
    id_col = feed.keys[0]
    # Highest id of the base table, read once; each batch notes the highest id
    # after it, so none reads the table or earlier inserts again.
    base_max = (base.table(feed.table).agg(F.max(id_col)).first()[0] or 0
                if feed.insert_schema else None)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if batch_id > 0 and batch_id % compact_every == 0:
                compact(spark, feed, out_dir, batch_id)
            table = current_table(spark, feed, base, out_dir, before=batch_id)
            tables = base.with_table(feed.table, table)
            if feed.insert_schema:
                highest = _highest_id(spark, out_dir, batch_id)
                id_base = F.lit(base_max if highest is None else highest).cast("long")
                result = feed.apply(tables, batch, id_base=id_base)
            else:
                result = feed.apply(tables, batch)
            outcome_rows = result.outcomes
            if "status_after" in outcome_cols:
                outcome_rows = outcome_rows.withColumn("status_after",
                                                       F.lit(None).cast("string"))
            write_batch(outcome_rows.select(*outcome_cols), f"{out_dir}/outcomes", batch_id)
            write_batch(result.updates, f"{out_dir}/updates", batch_id)
            if result.inserted is not None:
                write_batch(result.inserted, f"{out_dir}/inserted", batch_id)
                write_batch(result.inserted.agg(F.coalesce(F.max(id_col), id_base).alias("highest")),
                            f"{out_dir}/highest_id", batch_id)
            write_batch(result.rejected, f"{out_dir}/quarantine", batch_id)
        finally:
            batch.unpersist()

    writer = (requests.writeStream.foreachBatch(apply_batch)
              .option("checkpointLocation", f"{out_dir}/_checkpoint"))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.start()

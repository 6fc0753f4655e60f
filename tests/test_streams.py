"""Streams consume table files as they arrive, survive a stop and restart,
and end equal to the batch jobs."""

import os
import tempfile

import pytest

import compare
from clubpulse.sources.schemas import SCHEMAS
from clubpulse.streaming import live as SL


def _split(spark, src_dir, table, order, parts, dest):
    """Write ``table`` as ``parts`` files in ``order`` (made-up arrival batches)."""
    df = spark.read.schema(SCHEMAS[table]).parquet(f"{src_dir}/{table}.parquet")
    rows = df.orderBy(order).collect()
    size = (len(rows) + parts - 1) // parts
    paths = []
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        path = os.path.join(dest, f"part-{i:03d}")
        spark.createDataFrame(chunk, SCHEMAS[table]).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _arrive(paths, folder, table, start, stop):
    """Move the parquet files of parts [start, stop) into the stream folder."""
    for i, path in enumerate(paths[start:stop], start):
        for name in sorted(os.listdir(path)):
            if name.endswith(".parquet"):
                os.rename(os.path.join(path, name), os.path.join(folder, f"{table}-{i:03d}.parquet"))


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="clubpulse-stream-")


def test_weekly_counts_survive_restart(spark, odd_dir, scratch):
    staged, source, out = (os.path.join(scratch, d) for d in ("staged", "source", "out"))
    os.makedirs(staged), os.makedirs(source)
    paths = _split(spark, odd_dir, "checkins", "checkin_id", 4, staged)
    _arrive(paths, source, "checkins", 0, 2)
    SL.start_live_weekly_checkin_counts(spark, source, out, compact_every=3,
                                        max_files_per_trigger=1).awaitTermination()
    _arrive(paths, source, "checkins", 2, 4)
    SL.start_live_weekly_checkin_counts(spark, source, out, compact_every=3,
                                        max_files_per_trigger=1).awaitTermination()
    assert os.path.isdir(os.path.join(out, "snapshots", "batch=3"))
    problem = compare.diff(SL.live_weekly_checkin_counts(spark, out), odd_dir,
                           SL.LIVE_WEEKLY_CHECKIN_COUNTS_SQL)
    assert problem is None, problem
    # A replayed micro-batch compacts again over its own existing snapshot.
    SL.compact_updates(spark, out, SL.WEEKLY_SCHEMA, SL.WEEKLY_KEYS, 3)
    problem = compare.diff(SL.live_weekly_checkin_counts(spark, out), odd_dir,
                           SL.LIVE_WEEKLY_CHECKIN_COUNTS_SQL)
    assert problem is None, problem


def test_hourly_people_count_once_across_a_restart(spark, odd_dir, scratch):
    staged, source, out = (os.path.join(scratch, d) for d in ("staged", "source", "out"))
    os.makedirs(staged), os.makedirs(source)
    # Rows arrive out of their order in time, so that club-hours and people recur in both runs.
    paths = _split(spark, odd_dir, "checkins", "note", 2, staged)
    for part in range(2):
        _arrive(paths, source, "checkins", part, part + 1)
        SL.start_live_club_hourly_checkins(spark, source, out).awaitTermination()
    problem = compare.diff(SL.live_club_hourly_checkins(spark, out), odd_dir, SL.LIVE_CLUB_HOURLY_CHECKINS_SQL)
    assert problem is None, problem


def test_request_dedup_never_repeats(spark, odd_dir, scratch):
    staged, source, out = (os.path.join(scratch, d) for d in ("staged", "source", "out"))
    os.makedirs(staged), os.makedirs(source)
    paths = _split(spark, odd_dir, "api_requests", "received_at", 3, staged)
    for k in range(3):
        _arrive(paths, source, "api_requests", k, k + 1)
        SL.start_request_dedup(spark, source, out).awaitTermination()
    clean = SL.clean_request_log(spark, out)
    assert clean.count() == clean.select("request_id").distinct().count()
    problem = compare.diff(clean, odd_dir, SL.REQUEST_DEDUP_STREAM_SQL)
    assert problem is None, problem

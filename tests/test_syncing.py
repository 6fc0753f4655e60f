"""Syncing with a service that overwrites its rows, on made-up rows."""

import pytest

from clubpulse.plans.jobs import sync_service_tables
from clubpulse.session import scratch_path
from clubpulse.sources.schemas import SCHEMAS
from golden import ts

NOON = ts("2025-03-01 12:00:00")


def load(spark, checkins=(), events=(), attendance=()):
    rows = {"checkins": checkins, "club_events": events, "event_attendance": attendance}
    return {name: spark.createDataFrame(list(r), SCHEMAS[name]) for name, r in rows.items()}


def test_changed_and_vanished_rows_are_kept(spark):
    first = load(
        spark,
        checkins=[(1, 1, 1, 1, NOON, None, "A"), (2, 1, 1, 1, NOON, "x", None), (3, 1, 1, 1, NOON, None, "A")],
        events=[(7, NOON, None, "P", None, "A"), (8, NOON, "P", None, None, "A")],
        # Repeated rows: the same in another order, one fewer, and another mark.
        attendance=[(7, 1, "P"), (7, 1, "A"), (7, 2, "P"), (7, 2, "P"), (7, 3, "I"), (7, 3, "I"), (7, 4, None)])
    second = load(
        spark,
        checkins=[(1, 1, 1, 1, NOON, None, "B"), (2, 1, 1, 1, NOON, None, "x"), (4, 1, 1, 1, NOON, None, "A")],
        # A value that moves to the next column is a change.
        events=[(7, NOON, "P", None, None, "A"), (8, NOON, "P", None, None, "A")],
        attendance=[(7, 1, "A"), (7, 1, "P"), (7, 2, "P"), (7, 3, "I"), (7, 3, "P"), (7, 4, None)])
    root = scratch_path(spark, "sync-test")
    assert {r.change for r in sync_service_tables(spark, first, root, "mon").collect()} == {"new"}

    def versions(table):
        return sorted((tuple(r)[:-2] for r in spark.read.parquet(f"{root}/versions/{table}.parquet").where("load != 'mon'").collect()), key=repr)

    for _ in range(2):  # started again, it ends the same
        report = sync_service_tables(spark, second, root, "tue", previous="mon")
        assert {tuple(r) for r in report.collect()} == {
            ("checkins", 1, None, "changed"), ("checkins", 2, None, "changed"), ("checkins", 3, None, "gone"),
            ("checkins", 4, None, "new"), ("club_events", 7, None, "changed"),
            ("event_attendance", 7, 2, "changed"), ("event_attendance", 7, 3, "changed")}
        assert versions("checkins") == sorted(map(tuple, first["checkins"].collect()), key=repr)
        assert versions("event_attendance") == [(7, 2, "P"), (7, 2, "P"), (7, 3, "I"), (7, 3, "I")]

    assert sync_service_tables(spark, second, root, "wed", previous="tue").count() == 0
    assert len(versions("checkins")) == 3
    held = spark.read.parquet(f"{root}/loads/wed/checkins.parquet")
    assert {tuple(r) for r in held.collect()} == {tuple(r) for r in second["checkins"].collect()}
    with pytest.raises(ValueError):
        sync_service_tables(spark, second, root, "wed", previous="wed")

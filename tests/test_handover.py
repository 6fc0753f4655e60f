"""Copies for single clubs, worked out by hand on made-up rows."""

import compare
from clubpulse.operators.handover import CLUB_COPY_ROWS_SQL, COPY_OF
from clubpulse.plans.jobs import hand_over_club_data, read_club_copy, table_path, write_table
from clubpulse.session import scratch_path
from clubpulse.sources.schemas import SCHEMAS
from golden import ts
from pyspark.sql import functions as F


def test_each_club_takes_what_is_its_own(spark, golden):
    divisions = [(10, "M15", 1, 1, "A"), (20, "Sur A", 2, 2, "A"), (21, "Sur B", 2, 2, "B"), (30, "Lost", 9, 1, "A")]
    # Event 100 is shared; 101 has two divisions of one club; 102 has a lost one.
    links = [(100, 10), (100, 20), (100, 20), (101, 20), (101, 21), (102, 30)]
    t = golden
    for name, rows in {"divisions": divisions, "event_divisions": links,
                       "memberships": [(2, 10, 1, "B"), (5, 20, 1, "A"), (5, 20, 1, "A"), (6, 30, 1, "A")],
                       "membership_changes": [(1, ts("2025-01-01"), 6, 21, 1, "B")]}.items():
        t = t.with_table(name, spark.createDataFrame(rows, SCHEMAS[name]))
    folder = scratch_path(spark, "handover-in")
    for name in SCHEMAS:
        if name not in ("api_requests", "request_sessions"):
            write_table(t.table(name), folder, name)
    out = scratch_path(spark, "handover-test")
    rows = {(r.club_id, r.table_name): r.rows for r in hand_over_club_data(spark, folder, out).collect()}
    assert len(rows) == 2 * 12 and rows[1, "codes"] == rows[2, "codes"] == 6 and rows[1, "membership_changes"] == 0

    one, two = read_club_copy(spark, out, 1), read_club_copy(spark, out, 2)
    assert {r.person_id for r in one.people.collect()} == {1, 2, 3, 4}
    assert {r.person_id for r in two.people.collect()} == {1, 5, 6}
    assert sorted(map(tuple, two.memberships.collect())) == [(5, 20, 1, "A")] * 2
    assert sorted(map(tuple, one.event_divisions.collect())) == sorted([(100, 10), (100, 20), (100, 20)])
    assert sorted(r.event_id for r in two.club_events.collect()) == [100, 101]
    assert one.event_attendance.count() == 5 and two.event_attendance.count() == 6
    assert {tuple(r)[:3] for r in one.bridges.collect()} == {("club_discipline", 1, 1), ("discipline_division", 1, 10),
                                                            ("club_activity", 1, 1), ("club_activity", 1, 2)}


def test_row_counts_equal_reference(spark, small_dir):
    report = hand_over_club_data(spark, small_dir, scratch_path(spark, "handover-small"))
    assert compare.diff(report, small_dir, CLUB_COPY_ROWS_SQL) is None


def test_folders_of_many_clubs_are_listed_by_few_tasks(spark):
    out, sc = scratch_path(spark, "handover-many"), spark.sparkContext
    for name in SCHEMAS:
        if name not in ("api_requests", "request_sessions"):
            rows = spark.range(40).select(F.col("id").alias(COPY_OF), *[
                F.lit(None).cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields])
            rows.coalesce(1).write.partitionBy(COPY_OF).parquet(table_path(out, name))
    sc.setJobGroup("list-clubs", "folders of clubs")
    try:
        copy = read_club_copy(spark, out, 7)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup("list-clubs") for s in tracker.getJobInfo(j).stageIds]
    assert stages and max(s.numTasks for s in stages) <= sc.defaultParallelism
    assert copy.people.count() == 1

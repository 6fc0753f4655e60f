"""Properties of the change jobs and reports over generated inputs."""

import datetime as dt
from hypothesis import strategies as st
from pyspark.sql import functions as F

import sequential
from clubpulse.operators import checkins
from clubpulse.sources.tables import ClubTables

# Made-up mark requests against the hand-made club: existing and missing
# pairs, real and odd marks, and missing fields.
mark_request = st.fixed_dictionaries({
    "event_id": st.sampled_from([100, 101, 102, 0, None, "100"]),
    "person_id": st.sampled_from([1, 2, 3, 5, 6, 0]),
    "mark": st.sampled_from(["P", "PN", "A", "AA", "p", "", None]),
})


status_request = st.fixed_dictionaries({
    "event_id": st.sampled_from([100, 101, 103, 999, 0, None]),
    "status": st.sampled_from(["A", "I", "F", "C", "B", "S", "f", "", None]),
})


def test_compliance_counts_add_up(spark, odd_dir):
    t = ClubTables.read(spark, odd_dir)
    as_of = dt.date(2026, 2, 10)
    detail = checkins.weekly_compliance(t, as_of)
    total = detail.agg(F.sum("checkins")).first()[0]
    start = F.lit("2025-11-12 00:00:00").cast("timestamp_ntz")
    live = (t.checkins.filter((F.col("status") == "A") & (F.col("ts") >= start))
            .join(t.people.select("person_id"), "person_id", "left_semi").count())
    assert total == live
    report = detail.groupBy("activity_id", "person_id", "week_label").count()
    assert report.filter("count > 1").count() == 0


def test_attendance_report_one_row_per_event_and_person(spark, odd_dir):
    from clubpulse.operators import events
    report = events.event_attendance_report(ClubTables.read(spark, odd_dir), "2024-11-01",
                                            "2026-03-02")
    assert report.count() == report.select("event_id", "person_id").distinct().count() > 0

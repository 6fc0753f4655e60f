"""Writing jobs and streams run end to end for a folder of tables.

Each function runs a job or a stream (to the end of the available input)
into a new folder below the session's checkpoint folder and returns what it
wrote, as a function of ``(spark, tables_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clubpulse import params as P
from clubpulse.plans import jobs
from clubpulse.session import configure, scratch_path
from clubpulse.sources.tables import ClubTables
from clubpulse.streaming import changes as SC
from clubpulse.streaming import live as SL


def load_club_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.load_club_tables(spark, tables_dir, scratch_path(spark, "curated"))


def parse_request_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.parse_request_log(spark, tables_dir, scratch_path(spark, "request_feeds"))


def checkin_change_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.checkin_change_job(spark, tables_dir, scratch_path(spark, "checkin_changes"))


def attendance_mark_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.attendance_mark_job(spark, tables_dir, scratch_path(spark, "attendance_marks"))


def event_status_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.event_status_job(spark, tables_dir, scratch_path(spark, "event_status"))


def event_creation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.event_creation_job(spark, tables_dir, scratch_path(spark, "event_creation"))


def request_log_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.request_log_replay(spark, tables_dir, scratch_path(spark, "replay"))


def undo_refused_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.undo_refused_changes(spark, tables_dir, scratch_path(spark, "undone"))


def merge_duplicate_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.merge_duplicate_people(spark, tables_dir, scratch_path(spark, "merged"))


def club_data_handover(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.hand_over_club_data(spark, tables_dir, scratch_path(spark, "handover"))


def backfill_event_rosters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill a curated copy of the tables (the raw folder stays read-only)."""
    curated = scratch_path(spark, "curated")
    jobs.copy_tables(spark, tables_dir, curated, jobs.ROSTER_TABLES)
    return jobs.backfill_event_rosters(spark, curated, P.report_date(spark))


def attendance_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.attendance_dedup(spark, tables_dir, scratch_path(spark, "attendance_dedup"))


def export_compliance_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.export_compliance_reports(spark, tables_dir, scratch_path(spark, "exports"),
                                          P.report_date(spark))


def nightly_report_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.nightly_report_refresh(spark, tables_dir, scratch_path(spark, "nightly"),
                                       P.report_date(spark))


# Streams, run until the files present now are consumed.

def _table_file(name: str) -> dict:
    return {"file_glob": f"{name}.parquet"}


def live_weekly_checkin_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    out = scratch_path(spark, "live_weekly")
    SL.start_live_weekly_checkin_counts(spark, tables_dir, out, **_table_file("checkins")
                                        ).awaitTermination()
    return SL.live_weekly_checkin_counts(spark, out)


def live_club_hourly_checkins(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    out = scratch_path(spark, "live_hourly")
    SL.start_live_club_hourly_checkins(spark, tables_dir, out, **_table_file("checkins")
                                       ).awaitTermination()
    return SL.live_club_hourly_checkins(spark, out)


def request_dedup_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    out = scratch_path(spark, "clean_requests")
    SL.start_request_dedup(spark, tables_dir, out, **_table_file("api_requests")
                           ).awaitTermination()
    return SL.clean_request_log(spark, out)


def _change_stream(spark: SparkSession, tables_dir: str, feed: SC.ChangeFeed,
                   name: str) -> DataFrame:
    configure(spark)
    out = scratch_path(spark, name)
    base = ClubTables.read(spark, tables_dir)
    SC.start_change_stream(spark, feed, base, tables_dir, out, **_table_file("api_requests")
                           ).awaitTermination()
    return SC.outcomes(spark, feed, base, out)


def checkin_request_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _change_stream(spark, tables_dir, SC.CHECKIN_FEED, "checkin_stream")


def attendance_mark_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _change_stream(spark, tables_dir, SC.MARK_FEED, "mark_stream")


def event_status_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _change_stream(spark, tables_dir, SC.EVENT_STATUS_FEED, "event_status_stream")

"""The standard reports, each a function of ``(spark, tables_dir)``.

Every function reads the club tables of ``tables_dir`` and runs one operator
over all keys with the default parameters of ``clubpulse.params`` (the report
date can be set per session with ``clubpulse.asOf``); call the operator in
``clubpulse.operators`` directly for other parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clubpulse import params as P
from clubpulse.operators import (
    approx, catalog, checkins, events, history, identity, models, partners, planning, profiles, quality, season)
from clubpulse.sources import requests
from clubpulse.session import configure
from clubpulse.sources.tables import ClubTables


def tables(spark: SparkSession, tables_dir: str) -> ClubTables:
    configure(spark)
    return ClubTables.read(spark, tables_dir)


# Catalog and rosters.
def person_clubs(spark, tables_dir) -> DataFrame:
    return catalog.person_clubs(tables(spark, tables_dir))


def disciplines_of_club(spark, tables_dir) -> DataFrame:
    return catalog.disciplines_of_club(tables(spark, tables_dir))


def divisions_of_discipline(spark, tables_dir) -> DataFrame:
    return catalog.divisions_of_discipline(tables(spark, tables_dir))


def membership_history(spark, tables_dir) -> DataFrame:
    return history.membership_history(tables(spark, tables_dir), P.report_date(spark))


def person_divisions(spark, tables_dir) -> DataFrame:
    return catalog.person_divisions(tables(spark, tables_dir))


def activities_of_club(spark, tables_dir) -> DataFrame:
    return catalog.activities_of_club(tables(spark, tables_dir))


def division_roster(spark, tables_dir) -> DataFrame:
    return catalog.division_roster(tables(spark, tables_dir))


# Check-in reports.
def player_activity(spark, tables_dir) -> DataFrame:
    return checkins.player_activity(tables(spark, tables_dir), P.ACTIVITY_ID, P.report_date(spark))


def player_search(spark, tables_dir) -> DataFrame:
    return checkins.player_search(tables(spark, tables_dir), P.ACTIVITY_ID, P.report_date(spark),
                                  P.SEARCH_TEXT)


def weekly_checkins(spark, tables_dir) -> DataFrame:
    return checkins.weekly_checkins(tables(spark, tables_dir), P.report_date(spark))


def weekly_checkins_total(spark, tables_dir) -> DataFrame:
    return checkins.weekly_checkins_total(tables(spark, tables_dir), P.report_date(spark))


def checkin_history(spark, tables_dir) -> DataFrame:
    return checkins.checkin_history(tables(spark, tables_dir), P.report_date(spark))


def weekly_compliance(spark, tables_dir) -> DataFrame:
    return checkins.weekly_compliance(tables(spark, tables_dir), P.report_date(spark),
                                      P.EXPECTED_PER_WEEK)


def weekly_compliance_by_division(spark, tables_dir) -> DataFrame:
    return checkins.weekly_compliance_by_division(tables(spark, tables_dir), P.report_date(spark),
                                                  P.EXPECTED_PER_WEEK)


def compliance_summary(spark, tables_dir) -> DataFrame:
    return checkins.compliance_summary(weekly_compliance(spark, tables_dir))


def compliance_summary_by_division(spark, tables_dir) -> DataFrame:
    return checkins.compliance_summary(weekly_compliance_by_division(spark, tables_dir))


def weeks_meeting_target(spark, tables_dir) -> DataFrame:
    return checkins.weeks_meeting_target(tables(spark, tables_dir), P.report_date(spark),
                                         P.EXPECTED_PER_WEEK)


def compliance_streaks(spark, tables_dir) -> DataFrame:
    return checkins.compliance_streaks(tables(spark, tables_dir), P.report_date(spark),
                                       P.EXPECTED_PER_WEEK)


def inactive_players(spark, tables_dir) -> DataFrame:
    return checkins.inactive_players(tables(spark, tables_dir), P.report_date(spark))


def division_weekly_checkins(spark, tables_dir) -> DataFrame:
    return checkins.division_weekly_checkins(tables(spark, tables_dir))


def club_compliance_rate(spark, tables_dir) -> DataFrame:
    return checkins.club_compliance_rate(tables(spark, tables_dir), P.ACTIVITY_ID,
                                         P.DAY_RANGE_START, P.DAY_RANGE_END,
                                         P.EXPECTED_PER_WEEK)


def person_activity_tenure(spark, tables_dir) -> DataFrame:
    return checkins.person_activity_tenure(tables(spark, tables_dir))


def checkin_gaps(spark, tables_dir) -> DataFrame:
    return checkins.checkin_gaps(tables(spark, tables_dir), P.report_date(spark))


def club_activity_weekly(spark, tables_dir) -> DataFrame:
    return checkins.club_activity_weekly(tables(spark, tables_dir), P.DAY_RANGE_START,
                                         P.DAY_RANGE_END)


def monthly_active_members(spark, tables_dir) -> DataFrame:
    return checkins.monthly_active_members(tables(spark, tables_dir))


def checkin_hour_profile(spark, tables_dir) -> DataFrame:
    return checkins.checkin_hour_profile(tables(spark, tables_dir), P.DAY_RANGE_START,
                                         P.DAY_RANGE_END)


def retention_cohorts(spark, tables_dir) -> DataFrame:
    return checkins.retention_cohorts(tables(spark, tables_dir))


def top_activities_per_club(spark, tables_dir) -> DataFrame:
    return checkins.top_activities_per_club(tables(spark, tables_dir), P.report_date(spark))


# Event reports.
def event_attendance_report(spark, tables_dir) -> DataFrame:
    return events.event_attendance_report(tables(spark, tables_dir), P.EVENT_RANGE_START,
                                          P.EVENT_RANGE_END)


def player_event_record(spark, tables_dir) -> DataFrame:
    return events.player_event_record(tables(spark, tables_dir), P.EVENT_RANGE_START,
                                      P.EVENT_RANGE_END)


def no_show_ranking(spark, tables_dir) -> DataFrame:
    return events.no_show_ranking(tables(spark, tables_dir), P.EVENT_RANGE_START,
                                  P.EVENT_RANGE_END)


def division_attendance_rate(spark, tables_dir) -> DataFrame:
    return events.division_attendance_rate(tables(spark, tables_dir), P.EVENT_RANGE_START,
                                           P.EVENT_RANGE_END)


def event_details(spark, tables_dir) -> DataFrame:
    return events.event_details(tables(spark, tables_dir))


def event_marks_pending(spark, tables_dir) -> DataFrame:
    return events.event_marks_pending(tables(spark, tables_dir))


def attendance_dedup(spark, tables_dir) -> DataFrame:
    return events.attendance_dedup(tables(spark, tables_dir))


def roster_gaps(spark, tables_dir) -> DataFrame:
    return events.roster_gaps(tables(spark, tables_dir), P.report_date(spark))


def stray_attendance(spark, tables_dir) -> DataFrame:
    return events.stray_attendance(tables(spark, tables_dir))


def event_mark_summary(spark, tables_dir) -> DataFrame:
    return events.event_mark_summary(tables(spark, tables_dir), P.EVENT_RANGE_START,
                                     P.EVENT_RANGE_END)


def event_calendar(spark, tables_dir) -> DataFrame:
    return events.event_calendar(tables(spark, tables_dir))


def player_month_activity(spark, tables_dir) -> DataFrame:
    return events.player_month_activity(tables(spark, tables_dir))


# Profiles.
def person_overview(spark, tables_dir) -> DataFrame:
    return profiles.person_overview(tables(spark, tables_dir))


def club_overview(spark, tables_dir) -> DataFrame:
    return profiles.club_overview(tables(spark, tables_dir), P.report_date(spark))


def division_age_profile(spark, tables_dir) -> DataFrame:
    return profiles.division_age_profile(tables(spark, tables_dir), P.report_date(spark))


# Data quality.
def duplicate_checkins(spark, tables_dir) -> DataFrame:
    return quality.duplicate_checkins(tables(spark, tables_dir))


def late_checkins(spark, tables_dir) -> DataFrame:
    return quality.late_checkins(tables(spark, tables_dir))


def implausible_checkin_times(spark, tables_dir) -> DataFrame:
    return quality.implausible_checkin_times(tables(spark, tables_dir), P.report_date(spark))


def orphan_checkins(spark, tables_dir) -> DataFrame:
    return quality.orphan_checkins(tables(spark, tables_dir))


def club_members_without_division(spark, tables_dir) -> DataFrame:
    return quality.club_members_without_division(tables(spark, tables_dir))


def bridge_mismatches(spark, tables_dir) -> DataFrame:
    return quality.bridge_mismatches(tables(spark, tables_dir))


# Identity.
def login_lookup_job(spark, tables_dir) -> DataFrame:
    return identity.resolve_logins(tables(spark, tables_dir))


def identifier_collisions(spark, tables_dir) -> DataFrame:
    return identity.identifier_collisions(tables(spark, tables_dir))


def identity_clusters(spark, tables_dir) -> DataFrame:
    return identity.identity_clusters(tables(spark, tables_dir))


# Request log.
def parse_request_log_status(spark, tables_dir) -> DataFrame:
    return requests.parse_request_log(tables(spark, tables_dir).api_requests)


def request_log_summary(spark, tables_dir) -> DataFrame:
    return requests.request_log_summary(tables(spark, tables_dir).api_requests)


# Approximate dashboards.
def approx_distinct_members(spark, tables_dir) -> DataFrame:
    return approx.approx_distinct_members(tables(spark, tables_dir))


def checkin_time_quantiles(spark, tables_dir) -> DataFrame:
    return approx.checkin_time_quantiles(tables(spark, tables_dir))


def approx_top_people(spark, tables_dir) -> DataFrame:
    return approx.approx_top_people(tables(spark, tables_dir), P.report_date(spark))


def training_partners(spark, tables_dir) -> DataFrame:
    return partners.training_partners(tables(spark, tables_dir))


# Predictions.
def churn_risk(spark, tables_dir) -> DataFrame:
    return models.churn_risk(tables(spark, tables_dir), P.CHURN_CUTOFF)


def no_show_prediction(spark, tables_dir) -> DataFrame:
    return models.no_show_prediction(tables(spark, tables_dir), P.NO_SHOW_CUTOFF)


def weekly_checkin_forecast(spark, tables_dir) -> DataFrame:
    return models.weekly_checkin_forecast(tables(spark, tables_dir), P.report_date(spark))


def event_presence_by_kind(spark, tables_dir) -> DataFrame:
    return events.event_presence_by_kind(tables(spark, tables_dir))


def staff_weekly_checkins(spark, tables_dir) -> DataFrame:
    return checkins.staff_weekly_checkins(tables(spark, tables_dir))


# Events in context: rosters of their own day, clashes, team sheets, the season.
def event_eligibility(spark, tables_dir) -> DataFrame:
    return history.event_eligibility(tables(spark, tables_dir))


def event_clashes(spark, tables_dir) -> DataFrame:
    return planning.event_clashes(tables(spark, tables_dir), P.report_date(spark))


def team_selection_sheets(spark, tables_dir) -> DataFrame:
    """Sheets for the events from the report date on."""
    as_of = P.report_date(spark)
    return planning.team_selection_sheets(tables(spark, tables_dir), P.ACTIVITY_ID, as_of, as_of, P.EVENT_RANGE_END)


def season_report(spark, tables_dir) -> DataFrame:
    return season.season_report(tables(spark, tables_dir), P.DAY_RANGE_START, P.DAY_RANGE_END)


def change_audit(spark, tables_dir) -> DataFrame:
    return identity.change_audit(tables(spark, tables_dir))

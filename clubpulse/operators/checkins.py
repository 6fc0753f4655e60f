"""Check-in reports: weekly counts, history, compliance against a target.

All reports aggregate the check-in fact table first (partial aggregation runs
before the shuffle, so one person holding a large share of all rows costs one
row per task) and only then join people, memberships or divisions.
Look-back windows are plain ``ts`` comparisons against literals, so they
reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clubpulse import params as P
from clubpulse.functions.expressions import (
    PLAYER_ROLE, as_date, date_lit, day_after, filter_if, fold, id_list, iso_week_id, live,
    midnight_days_before, month_start, percent_text, ts_lit, visible_person, week_monday)
from clubpulse.operators.catalog import players
from clubpulse.sources.tables import ClubTables

WEEKS_KEPT = 10


def _iso_week_number(day: dt.date) -> int:
    year, week, _ = day.isocalendar()
    return year * 100 + week


def live_checkins(t: ClubTables, start=None, end_exclusive=None, activity_id=None,
                  person_id=None) -> DataFrame:
    """Live check-ins (status exactly 'A'), optionally within [start, end)."""
    c = t.checkins.filter(live())
    if start is not None:
        c = c.filter(F.col("ts") >= start)
    if end_exclusive is not None:
        c = c.filter(F.col("ts") < end_exclusive)
    c = filter_if(c, activity_id, F.col("activity_id") == activity_id)
    return filter_if(c, person_id, F.col("person_id") == person_id)


def week_label(monday: str = "monday"):
    """The week's Monday and Sunday as 'dd/MM/yy-dd/MM/yy'."""
    return F.concat(F.date_format(monday, "dd/MM/yy"), F.lit("-"),
                    F.date_format(F.date_add(monday, 6), "dd/MM/yy"))


# --------------------------------------------------------------------------
# Player activity and search.

def activity_totals(t: ClubTables, activity_id: int, as_of) -> DataFrame:
    """Per person with live check-ins of the activity: how many fall in the ISO
    week of ``as_of``, and the latest ever."""
    week = _iso_week_number(as_date(as_of))
    return (live_checkins(t, activity_id=activity_id).groupBy("person_id")
            .agg(F.count_if(iso_week_id("ts") == week).alias("week_checkins"), F.max("ts").alias("last_checkin")))


def player_activity(t: ClubTables, activity_id: int, as_of, club_id=None, discipline_id=None,
                    division_ids=None, search: str | None = None) -> DataFrame:
    """Each player membership with this ISO week's live check-ins of the activity
    (any club) and the latest live check-in ever.

    A non-blank ``search`` switches the division filter off and keeps rows whose
    folded name or nickname contains the folded text (``%`` and ``_`` act as
    wildcards, the text is not trimmed).
    """
    as_of = as_date(as_of)
    searching = search is not None and search.strip() != ""
    base = players(t, club_id, discipline_id, None if searching else division_ids)
    if searching:
        # A backslash stands for itself, not for an escape.
        pattern = F.concat(F.lit("%"), fold(F.lit(search.replace("\\", "\\\\"))), F.lit("%"))
        base = base.filter(F.like(fold("name"), pattern) | F.like(fold("nickname"), pattern))
    stats = activity_totals(t, activity_id, as_of)
    roles = t.roles.select("role_id", F.col("name").alias("role"))
    return (base.join(stats, "person_id", "left")
            .join(roles, "role_id", "left")
            .select("club_id", "discipline_id", "division_id", "person_id", "name", "nickname",
                    "division", "role",
                    F.coalesce("week_checkins", F.lit(0)).cast("long").alias("week_checkins"),
                    "last_checkin")
            .orderBy(fold("nickname").asc_nulls_first(), fold("name").asc_nulls_first(),
                     "division_id", "person_id"))


def player_search(t: ClubTables, activity_id: int, as_of, search: str, club_id=None,
                  discipline_id=None, division_ids=None) -> DataFrame:
    """Player activity narrowed by a case- and accent-blind search over names and nicknames."""
    return player_activity(t, activity_id, as_of, club_id, discipline_id, division_ids, search)


_PLAYER_ACTIVITY_FROM = f"""
FROM memberships m
JOIN divisions d ON d.division_id = m.division_id AND d.status = 'A'
JOIN people p ON p.person_id = m.person_id AND p.status <> 6
LEFT JOIN codes r ON r.code_type = 'role' AND r.code_id = m.role_id
LEFT JOIN (
  SELECT person_id,
         count(*) FILTER (WHERE yearweek(ts) = {_iso_week_number(P.REPORT_DATE)}) AS wk,
         max(ts) AS last_ts
  FROM checkins WHERE status = 'A' AND activity_id = {P.ACTIVITY_ID} GROUP BY person_id
) s ON s.person_id = m.person_id
WHERE m.role_id = 1
"""

_PLAYER_ACTIVITY_SELECT = """
SELECT d.club_id, d.discipline_id, m.division_id, m.person_id, p.name, p.nickname,
       d.name AS division, r.name AS role, coalesce(s.wk, 0) AS week_checkins,
       s.last_ts AS last_checkin
"""

PLAYER_ACTIVITY_SQL = _PLAYER_ACTIVITY_SELECT + _PLAYER_ACTIVITY_FROM

_FOLD_SQL = "translate(lower({c}), 'áéíóúüñ', 'aeiouun')"
PLAYER_SEARCH_SQL = _PLAYER_ACTIVITY_SELECT + _PLAYER_ACTIVITY_FROM + f"""
AND ({_FOLD_SQL.format(c='p.name')} LIKE '%{P.SEARCH_TEXT}%' ESCAPE '\\'
     OR {_FOLD_SQL.format(c='p.nickname')} LIKE '%{P.SEARCH_TEXT}%' ESCAPE '\\')
"""


# --------------------------------------------------------------------------
# Weekly check-ins, totals and history.

def weekly_checkins(t: ClubTables, as_of, days: int = 60, person_id=None,
                    activity_id=None) -> DataFrame:
    """Live check-ins per person, activity and ISO week in the look-back,
    keeping each pair's ten newest weeks (rows after as_of count too)."""
    weekly = (live_checkins(t, midnight_days_before(as_of, days), None, activity_id, person_id)
              .groupBy("person_id", "activity_id",
                       iso_week_id("ts").alias("week_id"), week_monday("ts").alias("monday"))
              .agg(F.count("*").alias("checkins")))
    newest = Window.partitionBy("person_id", "activity_id").orderBy(F.desc("week_id"))
    return (weekly.withColumn("rank", F.row_number().over(newest))
            .filter(F.col("rank") <= WEEKS_KEPT)
            .select("person_id", "activity_id", "week_id",
                    F.date_format("monday", "dd/MM").alias("week_start"),
                    F.date_format(F.date_add("monday", 6), "dd/MM").alias("week_end"),
                    "checkins"))


WEEKLY_CHECKINS_SQL = f"""
SELECT person_id, activity_id, week_id, strftime(monday, '%d/%m') AS week_start,
       strftime(monday + INTERVAL 6 DAY, '%d/%m') AS week_end, checkins
FROM (
  SELECT *, row_number() OVER (PARTITION BY person_id, activity_id ORDER BY week_id DESC) AS rn
  FROM (
    SELECT person_id, activity_id, CAST(yearweek(ts) AS INTEGER) AS week_id,
           CAST(date_trunc('week', ts) AS DATE) AS monday, count(*) AS checkins
    FROM checkins
    WHERE status = 'A' AND ts >= TIMESTAMP '{P.days_before(60)}'
    GROUP BY ALL
  )
) WHERE rn <= 10
"""


def weekly_checkins_total(t: ClubTables, as_of, days: int = 60, person_id=None,
                          activity_id=None) -> DataFrame:
    """Sum of the weekly counts over the (at most ten) weeks kept per pair."""
    totals = (weekly_checkins(t, as_of, days, person_id, activity_id)
              .groupBy("person_id", "activity_id")
              .agg(F.sum("checkins").alias("total_checkins"))
              .withColumn("days", F.lit(int(days))))
    if person_id is not None and activity_id is not None:
        key = t.spark.createDataFrame([(int(person_id), int(activity_id))],
                                      "person_id BIGINT, activity_id BIGINT")
        totals = (key.join(totals, ["person_id", "activity_id"], "left")
                  .select("person_id", "activity_id",
                          F.coalesce("total_checkins", F.lit(0)).cast("long")
                          .alias("total_checkins"),
                          F.lit(int(days)).alias("days")))
    return totals


WEEKLY_CHECKINS_TOTAL_SQL = f"""
SELECT person_id, activity_id, sum(checkins)::BIGINT AS total_checkins, 60 AS days
FROM ({WEEKLY_CHECKINS_SQL}) GROUP BY person_id, activity_id
"""


def checkin_history(t: ClubTables, as_of, days: int = 30, person_id=None,
                    activity_id=None) -> DataFrame:
    """Live check-ins in the look-back, newest first, with day and weekday text."""
    return (live_checkins(t, midnight_days_before(as_of, days), None, activity_id, person_id)
            .select("person_id", "activity_id", "checkin_id",
                    F.date_format("ts", "dd/MM/yyyy").alias("day"),
                    F.date_format("ts", "EEEE").alias("day_name"), "status", "note", "ts")
            .orderBy("person_id", "activity_id", F.desc("ts"), F.desc("checkin_id"))
            .drop("ts"))


CHECKIN_HISTORY_SQL = f"""
SELECT person_id, activity_id, checkin_id, strftime(ts, '%d/%m/%Y') AS day,
       strftime(ts, '%A') AS day_name, status, note
FROM checkins WHERE status = 'A' AND ts >= TIMESTAMP '{P.days_before(30)}'
"""


# --------------------------------------------------------------------------
# Weekly compliance.

def weekly_counts(t: ClubTables, as_of, days: int, activity_id=None) -> DataFrame:
    """Live check-ins per activity, person and ISO week (by Monday) in the look-back, with the
    week's earliest time."""
    return (live_checkins(t, midnight_days_before(as_of, days), None, activity_id)
            .groupBy("activity_id", "person_id", week_monday("ts").alias("monday"))
            .agg(F.count("*").alias("checkins"), F.min("ts").alias("first_ts")))


def _finish_compliance(counts: DataFrame, t: ClubTables, expected: int, keys: list[str]):
    names = t.people.select("person_id", "name")
    return (counts.join(names, "person_id")
            .withColumn("week_label", week_label("monday"))
            .withColumn("expected", F.lit(int(expected)))
            .withColumn("attendance_pct", percent_text("checkins", expected))
            .orderBy(F.desc("name"), "first_ts", "person_id", *[k for k in keys
                                                                   if k != "person_id"])
            .select(*keys, "week_label", "checkins", "expected", "attendance_pct"))


def weekly_compliance(t: ClubTables, as_of, expected: int = 3, days: int = 90,
                      activity_id=None) -> DataFrame:
    """Live check-ins per activity, person and ISO week against a weekly target.

    Ordered by name descending, then the week's earliest check-in.
    """
    counts = weekly_counts(t, as_of, days, activity_id)
    return _finish_compliance(counts, t, expected, ["activity_id", "person_id", "name"])


def weekly_compliance_by_division(t: ClubTables, as_of, expected: int = 3, days: int = 90,
                                  activity_id=None, division_ids=None) -> DataFrame:
    """Weekly compliance through memberships: each week's count is paired with
    every membership row of the person in a selected division, so repeated
    memberships multiply it."""
    ids = id_list(division_ids)
    members = t.memberships.select("person_id", "division_id")
    if ids:
        members = members.filter(F.col("division_id").isin(ids))
    counts = (weekly_counts(t, as_of, days, activity_id)
              .join(members, "person_id")
              .groupBy("activity_id", "person_id", "division_id", "monday")
              .agg(F.sum("checkins").alias("checkins"), F.min("first_ts").alias("first_ts")))
    return _finish_compliance(counts, t, expected,
                              ["activity_id", "person_id", "name", "division_id"])


def _pct_sql(n: str, e: int) -> str:
    return (f"(CAST(({n} * 20000 + {e}) // {2 * e} // 100 AS VARCHAR) || '.' || "
            f"lpad(CAST(({n} * 20000 + {e}) // {2 * e} % 100 AS VARCHAR), 2, '0') || '%')")


_WEEK_LABEL_SQL = ("strftime(monday, '%d/%m/%y') || '-' || "
                   "strftime(monday + INTERVAL 6 DAY, '%d/%m/%y')")

_WEEKLY_COUNTS_SQL = f"""
SELECT activity_id, person_id, CAST(date_trunc('week', ts) AS DATE) AS monday,
       count(*) AS checkins
FROM checkins WHERE status = 'A' AND ts >= TIMESTAMP '{P.days_before(90)}'
GROUP BY ALL
"""

WEEKLY_COMPLIANCE_SQL = f"""
SELECT c.activity_id, c.person_id, p.name, {_WEEK_LABEL_SQL} AS week_label, c.checkins,
       3 AS expected, {_pct_sql('c.checkins', 3)} AS attendance_pct
FROM ({_WEEKLY_COUNTS_SQL}) c JOIN people p ON p.person_id = c.person_id
"""

_BY_DIVISION_SQL = f"""
SELECT c.activity_id, c.person_id, m.division_id, c.monday, sum(c.checkins) AS checkins
FROM ({_WEEKLY_COUNTS_SQL}) c JOIN memberships m ON m.person_id = c.person_id
GROUP BY ALL
"""

WEEKLY_COMPLIANCE_BY_DIVISION_SQL = f"""
SELECT c.activity_id, c.person_id, p.name, c.division_id, {_WEEK_LABEL_SQL} AS week_label,
       CAST(c.checkins AS BIGINT) AS checkins, 3 AS expected,
       {_pct_sql('c.checkins', 3)} AS attendance_pct
FROM ({_BY_DIVISION_SQL}) c JOIN people p ON p.person_id = c.person_id
"""


def compliance_summary(detail: DataFrame, activity_id=None) -> DataFrame:
    """Per activity: distinct people, summed check-ins and distinct week labels
    of a compliance detail; a row of zeros when a given activity has none."""
    summary = detail.groupBy("activity_id").agg(
        F.count_distinct("person_id").alias("total_people"),
        F.sum("checkins").cast("long").alias("total_checkins"),
        F.count_distinct("week_label").alias("total_weeks"))
    if activity_id is not None:
        key = detail.sparkSession.createDataFrame([(int(activity_id),)], "activity_id BIGINT")
        summary = key.join(summary, "activity_id", "left").select(
            "activity_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                             for c in ("total_people", "total_checkins", "total_weeks")])
    return summary


COMPLIANCE_SUMMARY_SQL = f"""
SELECT activity_id, count(DISTINCT person_id) AS total_people,
       CAST(sum(checkins) AS BIGINT) AS total_checkins, count(DISTINCT week_label) AS total_weeks
FROM ({WEEKLY_COMPLIANCE_SQL}) GROUP BY activity_id
"""

COMPLIANCE_SUMMARY_BY_DIVISION_SQL = f"""
SELECT activity_id, count(DISTINCT person_id) AS total_people,
       CAST(sum(checkins) AS BIGINT) AS total_checkins, count(DISTINCT week_label) AS total_weeks
FROM ({WEEKLY_COMPLIANCE_BY_DIVISION_SQL}) GROUP BY activity_id
"""


def weeks_meeting_target(t: ClubTables, as_of, expected: int = 3, days: int = 90) -> DataFrame:
    """Per person and activity: look-back weeks with check-ins, and how many met the target."""
    counts = weekly_counts(t, as_of, days).join(t.people.select("person_id"), "person_id")
    return (counts.groupBy("activity_id", "person_id")
            .agg(F.count("*").alias("weeks_active"),
                 F.count_if(F.col("checkins") >= int(expected)).alias("weeks_met"),
                 F.sum("checkins").alias("total_checkins"))
            .withColumn("met_share", F.col("weeks_met") / F.col("weeks_active"))
            .select("activity_id", "person_id", "weeks_active", "weeks_met", "met_share",
                    "total_checkins"))


WEEKS_MEETING_TARGET_SQL = f"""
SELECT c.activity_id, c.person_id, count(*) AS weeks_active,
       count(*) FILTER (WHERE c.checkins >= 3) AS weeks_met,
       (count(*) FILTER (WHERE c.checkins >= 3))::DOUBLE / count(*) AS met_share,
       CAST(sum(c.checkins) AS BIGINT) AS total_checkins
FROM ({_WEEKLY_COUNTS_SQL}) c JOIN people p ON p.person_id = c.person_id
GROUP BY ALL
"""


# --------------------------------------------------------------------------
# Streaks, gaps, tenure.

_EPOCH_MONDAY = "1970-01-05"


def _week_index(monday: str = "monday"):
    return (F.datediff(F.col(monday), F.lit(_EPOCH_MONDAY).cast("date")) / 7).cast("int")


def compliance_streaks(t: ClubTables, as_of, expected: int = 3) -> DataFrame:
    """Longest and current runs of consecutive ISO weeks meeting the target.

    Weekly counts are aggregated first, so the window that numbers weeks runs
    over at most one row per week of a person and activity.
    """
    as_of = as_date(as_of)
    met = (live_checkins(t, None, day_after(as_of))
           .groupBy("person_id", "activity_id", week_monday("ts").alias("monday"))
           .agg(F.count("*").alias("n"))
           .filter(F.col("n") >= int(expected))
           .withColumn("idx", _week_index()))
    order = Window.partitionBy("person_id", "activity_id").orderBy("idx")
    runs = (met.withColumn("island", F.col("idx") - F.row_number().over(order))
            .groupBy("person_id", "activity_id", "island")
            .agg(F.count("*").cast("int").alias("len"), F.min("monday").alias("start"),
                 F.max("idx").alias("last")))
    now = (as_of - dt.timedelta(days=as_of.weekday()) - dt.date(1970, 1, 5)).days // 7
    return (runs.groupBy("person_id", "activity_id")
            .agg(F.max("len").alias("longest_streak"),
                 F.min(F.struct((-F.col("len")).alias("k"), F.col("start").alias("s")))
                 .alias("best"),
                 F.max(F.when(F.col("last").isin(now, now - 1), F.col("len"))).alias("cur"))
            .select("person_id", "activity_id", "longest_streak",
                    F.col("best.s").alias("longest_start"),
                    F.coalesce("cur", F.lit(0)).cast("int").alias("current_streak")))


def _streaks_sql() -> str:
    now = (P.REPORT_DATE - dt.timedelta(days=P.REPORT_DATE.weekday()) - dt.date(1970, 1, 5)).days // 7
    return f"""
WITH met AS (
  SELECT person_id, activity_id, CAST(date_trunc('week', ts) AS DATE) AS monday
  FROM checkins WHERE status = 'A' AND ts < TIMESTAMP '{P.day_after()}'
  GROUP BY ALL HAVING count(*) >= 3
), idx AS (
  SELECT *, CAST((monday - DATE '1970-01-05') / 7 AS BIGINT) AS i FROM met
), runs AS (
  SELECT person_id, activity_id, i - row_number() OVER (PARTITION BY person_id, activity_id ORDER BY i) AS island,
         i, monday
  FROM idx
), isl AS (
  SELECT person_id, activity_id, island, CAST(count(*) AS INTEGER) AS len, min(monday) AS start, max(i) AS last
  FROM runs GROUP BY ALL
)
SELECT person_id, activity_id, max(len) AS longest_streak,
       arg_min(start, (-len, start)) AS longest_start,
       CAST(coalesce(max(len) FILTER (WHERE last IN ({now}, {now - 1})), 0) AS INTEGER) AS current_streak
FROM isl GROUP BY ALL
"""


COMPLIANCE_STREAKS_SQL = _streaks_sql()


def checkin_gaps(t: ClubTables, as_of) -> DataFrame:
    """Longest break between training days per person and activity, and the
    current break at ``as_of``. Days are de-duplicated before the window."""
    as_of = as_date(as_of)
    days = (live_checkins(t, None, day_after(as_of))
            .select("person_id", "activity_id", F.to_date("ts").alias("day"))
            .distinct())
    order = Window.partitionBy("person_id", "activity_id").orderBy("day")
    gaps = (days.withColumn("prev", F.lag("day").over(order))
            .withColumn("gap", F.datediff("day", "prev")))
    return (gaps.groupBy("person_id", "activity_id")
            .agg(F.max("gap").alias("g"),
                 F.min(F.when(F.col("gap").isNotNull(),
                              F.struct((-F.col("gap")).alias("k"), F.col("prev").alias("d"))))
                 .alias("best"),
                 F.max("day").alias("last_day"))
            .select("person_id", "activity_id",
                    F.coalesce("g", F.lit(0)).cast("int").alias("longest_gap"),
                    F.col("best.d").alias("gap_start"),
                    F.datediff(date_lit(as_of), F.col("last_day")).cast("int")
                    .alias("current_gap")))


CHECKIN_GAPS_SQL = f"""
WITH d AS (
  SELECT DISTINCT person_id, activity_id, CAST(ts AS DATE) AS day
  FROM checkins WHERE status = 'A' AND ts < TIMESTAMP '{P.day_after()}'
), g AS (
  SELECT *, lag(day) OVER (PARTITION BY person_id, activity_id ORDER BY day) AS prev FROM d
), g2 AS (SELECT *, CAST(day - prev AS INTEGER) AS gap FROM g)
SELECT person_id, activity_id, CAST(coalesce(max(gap), 0) AS INTEGER) AS longest_gap,
       arg_min(prev, (-gap, prev)) FILTER (WHERE gap IS NOT NULL) AS gap_start,
       CAST(DATE '{P.REPORT_DATE}' - max(day) AS INTEGER) AS current_gap
FROM g2 GROUP BY ALL
"""


def person_activity_tenure(t: ClubTables) -> DataFrame:
    """First and last live check-in, count, distinct ISO weeks and day span per
    person and activity. Weeks are counted in a first aggregation, so no
    distinct-count expansion is needed."""
    weekly = (live_checkins(t)
              .groupBy("person_id", "activity_id", iso_week_id("ts").alias("week_id"))
              .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
                   F.count("*").alias("n")))
    return (weekly.groupBy("person_id", "activity_id")
            .agg(F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
                 F.sum("n").alias("checkins"), F.count("*").alias("weeks"))
            .withColumn("days_span",
                        F.datediff(F.to_date("last_ts"), F.to_date("first_ts")).cast("int")))


PERSON_ACTIVITY_TENURE_SQL = """
SELECT person_id, activity_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS checkins,
       count(DISTINCT yearweek(ts)) AS weeks,
       CAST(CAST(max(ts) AS DATE) - CAST(min(ts) AS DATE) AS INTEGER) AS days_span
FROM checkins WHERE status = 'A' GROUP BY ALL
"""


# --------------------------------------------------------------------------
# Players without recent check-ins, division and club views.

def player_pairs(t: ClubTables, visible: bool = True) -> DataFrame:
    """Distinct (person, division, club) of role-1 memberships with status 'A'
    in active divisions; ``visible`` also drops hidden or status-less people."""
    members = t.memberships.filter((F.col("role_id") == PLAYER_ROLE) & (F.col("status") == "A"))
    divisions = t.divisions.filter(F.col("status") == "A").select("division_id", "club_id")
    pairs = members.select("person_id", "division_id").join(divisions, "division_id")
    if visible:
        pairs = pairs.join(t.people.filter(visible_person("status")).select("person_id"),
                           "person_id")
    return pairs.select("person_id", "division_id", "club_id").distinct()


def inactive_players(t: ClubTables, as_of, days: int = 28) -> DataFrame:
    """Players with no live check-in in [as_of - days, end of as_of], with the
    latest live check-in before that window."""
    start = midnight_days_before(as_of, days)
    per_person = (live_checkins(t, None, day_after(as_of))
                  .groupBy("person_id")
                  .agg(F.count_if(F.col("ts") >= start).alias("recent"),
                       F.max(F.when(F.col("ts") < start, F.col("ts"))).alias("last_checkin")))
    return (player_pairs(t).join(per_person, "person_id", "left")
            .filter(F.coalesce("recent", F.lit(0)) == 0)
            .select("person_id", "division_id", "club_id", "last_checkin"))


_PLAYER_PAIRS_SQL = """
SELECT DISTINCT m.person_id, m.division_id, d.club_id
FROM memberships m JOIN divisions d ON d.division_id = m.division_id AND d.status = 'A'
JOIN people p ON p.person_id = m.person_id AND p.status <> 6
WHERE m.role_id = 1 AND m.status = 'A'
"""

INACTIVE_PLAYERS_SQL = f"""
SELECT pl.person_id, pl.division_id, pl.club_id, s.last_checkin
FROM ({_PLAYER_PAIRS_SQL}) pl
LEFT JOIN (
  SELECT person_id,
         count(*) FILTER (WHERE ts >= TIMESTAMP '{P.days_before(28)}') AS recent,
         max(ts) FILTER (WHERE ts < TIMESTAMP '{P.days_before(28)}') AS last_checkin
  FROM checkins WHERE status = 'A' AND ts < TIMESTAMP '{P.day_after()}' GROUP BY person_id
) s ON s.person_id = pl.person_id
WHERE coalesce(s.recent, 0) = 0
"""


def division_weekly_checkins(t: ClubTables) -> DataFrame:
    """Per division and ISO week: live check-ins of its players, how many
    players trained, and the division's player count."""
    roster = player_pairs(t, visible=False).select("division_id", "person_id")
    weekly = (live_checkins(t).groupBy("person_id", iso_week_id("ts").alias("week_id"))
              .agg(F.count("*").alias("n")))
    sizes = roster.groupBy("division_id").agg(F.count("*").alias("roster"))
    return (weekly.join(roster, "person_id")
            .groupBy("division_id", "week_id")
            .agg(F.sum("n").alias("checkins"), F.count("*").alias("active"))
            .join(sizes, "division_id")
            .select("division_id", "week_id", "checkins", "active", "roster"))


DIVISION_WEEKLY_CHECKINS_SQL = """
WITH roster AS (
  SELECT DISTINCT m.division_id, m.person_id
  FROM memberships m JOIN divisions d ON d.division_id = m.division_id AND d.status = 'A'
  WHERE m.role_id = 1 AND m.status = 'A'
), weekly AS (
  SELECT person_id, CAST(yearweek(ts) AS INTEGER) AS week_id, count(*) AS n
  FROM checkins WHERE status = 'A' GROUP BY ALL
), sizes AS (SELECT division_id, count(*) AS roster FROM roster GROUP BY ALL)
SELECT r.division_id, w.week_id, CAST(sum(w.n) AS BIGINT) AS checkins, count(*) AS active,
       any_value(s.roster) AS roster
FROM weekly w JOIN roster r ON r.person_id = w.person_id JOIN sizes s ON s.division_id = r.division_id
GROUP BY r.division_id, w.week_id
"""


def club_compliance_rate(t: ClubTables, activity_id: int, start, end,
                         expected: int = 3) -> DataFrame:
    """Per club and every ISO week touching [start, end]: players, those who met
    the weekly target for the activity within the range, and the rate."""
    start, end = as_date(start), as_date(end)
    first = start - dt.timedelta(days=start.weekday())
    last = end - dt.timedelta(days=end.weekday())
    club_players = player_pairs(t).select("club_id", "person_id").distinct()
    sizes = club_players.groupBy("club_id").agg(F.count("*").alias("players"))
    grid = sizes.withColumn("monday", F.explode(F.sequence(
        date_lit(first), date_lit(last), F.expr("INTERVAL 7 DAYS"))))
    met = (live_checkins(t, ts_lit(start), day_after(end), activity_id)
           .groupBy("person_id", week_monday("ts").alias("monday"))
           .agg(F.count("*").alias("n"))
           .filter(F.col("n") >= int(expected))
           .join(club_players, "person_id")
           .groupBy("club_id", "monday").agg(F.count("*").alias("met")))
    return (grid.join(met, ["club_id", "monday"], "left")
            .select("club_id", iso_week_id("monday").alias("week_id"), "players",
                    F.coalesce("met", F.lit(0)).cast("long").alias("met"))
            .withColumn("rate", F.col("met") / F.col("players")))


CLUB_COMPLIANCE_RATE_SQL = f"""
WITH cp AS (SELECT DISTINCT club_id, person_id FROM ({_PLAYER_PAIRS_SQL})),
sizes AS (SELECT club_id, count(*) AS players FROM cp GROUP BY ALL),
weeks AS (
  SELECT CAST(unnest(generate_series(
    CAST(date_trunc('week', DATE '{P.DAY_RANGE_START}') AS DATE),
    CAST(date_trunc('week', DATE '{P.DAY_RANGE_END}') AS DATE), INTERVAL 7 DAY)) AS DATE) AS monday
),
met AS (
  SELECT cp.club_id, w.monday, count(*) AS met FROM (
    SELECT person_id, CAST(date_trunc('week', ts) AS DATE) AS monday FROM checkins
    WHERE status = 'A' AND activity_id = {P.ACTIVITY_ID}
      AND ts >= TIMESTAMP '{P.DAY_RANGE_START} 00:00:00' AND ts < TIMESTAMP '{P.day_after(P.DAY_RANGE_END)}'
    GROUP BY ALL HAVING count(*) >= 3) w JOIN cp ON cp.person_id = w.person_id GROUP BY ALL
)
SELECT s.club_id, CAST(yearweek(w.monday) AS INTEGER) AS week_id, s.players,
       CAST(coalesce(m.met, 0) AS BIGINT) AS met, coalesce(m.met, 0)::DOUBLE / s.players AS rate
FROM sizes s, weeks w LEFT JOIN met m ON m.club_id = s.club_id AND m.monday = w.monday
"""


# --------------------------------------------------------------------------
# Usage profiles.

def _count_with_people(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows and distinct people per key, in two aggregations: the first
    collapses each person's rows (partial aggregation absorbs heavy users)."""
    return (df.groupBy(*keys, "person_id").agg(F.count("*").alias("n"))
            .groupBy(*keys).agg(F.sum("n").alias("checkins"), F.count("*").alias("people")))


def club_activity_weekly(t: ClubTables, start, end) -> DataFrame:
    """Live check-ins and distinct people per club, activity and ISO week,
    for check-ins dated in [start, end]."""
    c = live_checkins(t, ts_lit(as_date(start)), day_after(end)).withColumn(
        "week_start", week_monday("ts"))
    return (_count_with_people(c, ["club_id", "activity_id", "week_start"])
            .select("club_id", "activity_id", iso_week_id("week_start").alias("week_id"),
                    "week_start", "checkins", "people"))


CLUB_ACTIVITY_WEEKLY_SQL = f"""
SELECT club_id, activity_id, CAST(yearweek(ts) AS INTEGER) AS week_id,
       any_value(CAST(date_trunc('week', ts) AS DATE)) AS week_start, count(*) AS checkins,
       count(DISTINCT person_id) AS people
FROM checkins WHERE status = 'A' AND ts >= TIMESTAMP '{P.DAY_RANGE_START} 00:00:00'
  AND ts < TIMESTAMP '{P.day_after(P.DAY_RANGE_END)}'
GROUP BY club_id, activity_id, yearweek(ts)
"""


def monthly_active_members(t: ClubTables) -> DataFrame:
    """Per club and month: distinct people with a live check-in, how many had
    their first live check-in at that club that month, and live rows."""
    monthly = (live_checkins(t)
               .groupBy("club_id", "person_id", month_start("ts").alias("month"))
               .agg(F.count("*").alias("n")))
    first = Window.partitionBy("club_id", "person_id")
    return (monthly.withColumn("first_month", F.min("month").over(first))
            .groupBy("club_id", "month")
            .agg(F.count("*").alias("active_people"),
                 F.count_if(F.col("month") == F.col("first_month")).alias("new_people"),
                 F.sum("n").alias("checkins")))


MONTHLY_ACTIVE_MEMBERS_SQL = """
WITH m AS (
  SELECT club_id, person_id, CAST(date_trunc('month', ts) AS DATE) AS month, count(*) AS n
  FROM checkins WHERE status = 'A' GROUP BY ALL
), f AS (SELECT *, min(month) OVER (PARTITION BY club_id, person_id) AS fm FROM m)
SELECT club_id, month, count(*) AS active_people, count(*) FILTER (WHERE month = fm) AS new_people,
       CAST(sum(n) AS BIGINT) AS checkins
FROM f GROUP BY ALL
"""


def checkin_hour_profile(t: ClubTables, start, end) -> DataFrame:
    """Live check-ins per club, ISO weekday (1 Monday) and hour, with each
    cell's share of the club's check-ins in the range."""
    counts = (live_checkins(t, ts_lit(as_date(start)), day_after(end))
              .groupBy("club_id", (F.weekday("ts") + 1).alias("weekday"),
                       F.hour("ts").alias("hour"))
              .agg(F.count("*").alias("checkins")))
    club = Window.partitionBy("club_id")
    return counts.withColumn("share", F.col("checkins") / F.sum("checkins").over(club))


CHECKIN_HOUR_PROFILE_SQL = f"""
SELECT club_id, CAST(isodow(ts) AS INTEGER) AS weekday, CAST(hour(ts) AS INTEGER) AS hour,
       count(*) AS checkins, count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY club_id) AS share
FROM checkins WHERE status = 'A' AND ts >= TIMESTAMP '{P.DAY_RANGE_START} 00:00:00'
  AND ts < TIMESTAMP '{P.day_after(P.DAY_RANGE_END)}'
GROUP BY club_id, isodow(ts), hour(ts)
"""


def retention_cohorts(t: ClubTables) -> DataFrame:
    """Cohorts by month of first live check-in and their activity in each later
    month, up to the last month with live check-ins (zero rows included)."""
    person_months = (live_checkins(t)
                     .select("person_id", month_start("ts").alias("month")).distinct()
                     .withColumn("m", F.year("month") * 12 + F.month("month") - 1))
    cohort_of = Window.partitionBy("person_id")
    tagged = person_months.withColumn("c", F.min("m").over(cohort_of))
    last = person_months.agg(F.max("m")).scalar()
    active = (tagged.groupBy("c", (F.col("m") - F.col("c")).alias("months_after"))
              .agg(F.count("*").alias("active")))
    sizes = tagged.filter(F.col("m") == F.col("c")).groupBy("c").agg(
        F.count("*").alias("cohort_size"))
    grid = sizes.withColumn("months_after", F.explode(F.sequence(F.lit(0), last - F.col("c"))))
    return (grid.join(active, ["c", "months_after"], "left")
            .select(F.make_date((F.col("c") / 12).cast("int"), F.col("c") % 12 + 1, F.lit(1))
                    .alias("cohort"),
                    F.col("months_after").cast("int").alias("months_after"), "cohort_size",
                    F.coalesce("active", F.lit(0)).cast("long").alias("active"))
            .withColumn("rate", F.col("active") / F.col("cohort_size")))


RETENTION_COHORTS_SQL = """
WITH pm AS (
  SELECT DISTINCT person_id, year(ts) * 12 + month(ts) - 1 AS m FROM checkins WHERE status = 'A'
), t AS (SELECT *, min(m) OVER (PARTITION BY person_id) AS c FROM pm),
sizes AS (SELECT c, count(*) AS cohort_size FROM t WHERE m = c GROUP BY c),
last AS (SELECT max(m) AS lm FROM pm),
grid AS (SELECT c, cohort_size, unnest(range(0, lm - c + 1)) AS k FROM sizes, last),
act AS (SELECT c, m - c AS k, count(*) AS active FROM t GROUP BY ALL)
SELECT make_date(CAST(g.c // 12 AS BIGINT), CAST(g.c % 12 + 1 AS BIGINT), 1) AS cohort,
       CAST(g.k AS INTEGER) AS months_after, g.cohort_size,
       CAST(coalesce(a.active, 0) AS BIGINT) AS active,
       coalesce(a.active, 0)::DOUBLE / g.cohort_size AS rate
FROM grid g LEFT JOIN act a ON a.c = g.c AND a.k = g.k
"""


def top_activities_per_club(t: ClubTables, as_of, days: int = 90, top: int = 3) -> DataFrame:
    """The ``top`` most used activities per club by live check-ins in the look-back."""
    counts = (live_checkins(t, midnight_days_before(as_of, days), day_after(as_of))
              .groupBy("club_id", "activity_id").agg(F.count("*").alias("checkins")))
    order = Window.partitionBy("club_id").orderBy(F.desc("checkins"), "activity_id")
    names = t.activities.select("activity_id", F.col("name").alias("activity"))
    return (counts.withColumn("rank", F.row_number().over(order))
            .filter(F.col("rank") <= top)
            .join(names, "activity_id", "left")
            .select("club_id", F.col("rank").cast("int").alias("rank"), "activity_id",
                    "activity", "checkins"))


TOP_ACTIVITIES_PER_CLUB_SQL = f"""
SELECT club_id, CAST(rk AS INTEGER) AS rank, activity_id, c.name AS activity, checkins
FROM (
  SELECT club_id, activity_id, count(*) AS checkins,
         row_number() OVER (PARTITION BY club_id ORDER BY count(*) DESC, activity_id) AS rk
  FROM checkins WHERE status = 'A' AND ts >= TIMESTAMP '{P.days_before(90)}'
    AND ts < TIMESTAMP '{P.day_after()}'
  GROUP BY club_id, activity_id
) x LEFT JOIN codes c ON c.code_type = 'activity' AND c.code_id = x.activity_id
WHERE rk <= 3
"""


def staff_weekly_checkins(t: ClubTables) -> DataFrame:
    """Per division and ISO week: live check-ins of the division's staff
    (active memberships with a role other than player in active divisions),
    how many of them trained, and the staff count."""
    staff = (t.memberships.filter((F.col("role_id") != PLAYER_ROLE) & (F.col("status") == "A"))
             .select("person_id", "division_id")
             .join(t.divisions.filter(F.col("status") == "A").select("division_id"),
                   "division_id")
             .distinct())
    weekly = (live_checkins(t).groupBy("person_id", iso_week_id("ts").alias("week_id"))
              .agg(F.count("*").alias("n")))
    sizes = staff.groupBy("division_id").agg(F.count("*").alias("staff"))
    return (weekly.join(staff, "person_id")
            .groupBy("division_id", "week_id")
            .agg(F.sum("n").alias("checkins"), F.count("*").alias("active"))
            .join(sizes, "division_id")
            .select("division_id", "week_id", "checkins", "active", "staff"))


STAFF_WEEKLY_CHECKINS_SQL = """
WITH staff AS (
  SELECT DISTINCT m.division_id, m.person_id
  FROM memberships m JOIN divisions d ON d.division_id = m.division_id AND d.status = 'A'
  WHERE m.role_id <> 1 AND m.status = 'A'
), weekly AS (
  SELECT person_id, CAST(yearweek(ts) AS INTEGER) AS week_id, count(*) AS n
  FROM checkins WHERE status = 'A' GROUP BY ALL
), sizes AS (SELECT division_id, count(*) AS staff FROM staff GROUP BY ALL)
SELECT s.division_id, w.week_id, CAST(sum(w.n) AS BIGINT) AS checkins, count(*) AS active,
       any_value(z.staff) AS staff
FROM weekly w JOIN staff s ON s.person_id = w.person_id JOIN sizes z ON z.division_id = s.division_id
GROUP BY s.division_id, w.week_id
"""

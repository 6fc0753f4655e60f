"""Person and club profiles: one nested or summary row per entity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubpulse import params as P
from clubpulse.functions.expressions import (
    PRESENT_MARKS, as_date, day_after, live, midnight_days_before)
from clubpulse.operators.checkins import player_pairs
from clubpulse.sources.tables import ClubTables


def person_overview(t: ClubTables) -> DataFrame:
    """One nested record per person: clubs, memberships, live check-in totals
    and event attendance counts. Each part is aggregated per person on its own
    and then joined, so lists never multiply each other."""
    clubs = (t.club_members.groupBy("person_id")
             .agg(F.array_sort(F.collect_set("club_id")).alias("clubs")))
    divisions = (t.memberships.groupBy("person_id")
                 .agg(F.transform(
                     F.array_sort(F.collect_list(F.struct(
                         "division_id", "role_id",
                         F.col("status").isNotNull().alias("has_status"), "status"))),
                     lambda e: F.struct(e["division_id"].alias("division_id"),
                                        e["role_id"].alias("role_id"),
                                        e["status"].alias("status"))).alias("divisions")))
    checkins = (t.checkins.filter(live()).groupBy("person_id")
                .agg(F.count("*").alias("live_checkins"), F.max("ts").alias("last_checkin")))
    attendance = (t.event_attendance.groupBy("person_id")
                  .agg(F.count("*").alias("attendance_rows"),
                       F.count_if(F.col("mark").isin(*PRESENT_MARKS)).alias("present_marks")))
    empty_divs = F.array().cast(
        "array<struct<division_id:bigint,role_id:bigint,status:string>>")
    return (t.people.select("person_id", "name", "status")
            .join(clubs, "person_id", "left")
            .join(divisions, "person_id", "left")
            .join(checkins, "person_id", "left")
            .join(attendance, "person_id", "left")
            .select("person_id", "name", "status",
                    F.coalesce("clubs", F.array().cast("array<bigint>")).alias("clubs"),
                    F.coalesce("divisions", empty_divs).alias("divisions"),
                    F.coalesce("live_checkins", F.lit(0)).cast("long").alias("live_checkins"),
                    "last_checkin",
                    F.coalesce("attendance_rows", F.lit(0)).cast("long").alias("attendance_rows"),
                    F.coalesce("present_marks", F.lit(0)).cast("long").alias("present_marks")))


PERSON_OVERVIEW_SQL = """
WITH c AS (SELECT person_id, list_sort(list(DISTINCT club_id)) AS clubs FROM club_members GROUP BY ALL),
d AS (
  SELECT person_id, list({'division_id': division_id, 'role_id': role_id, 'status': status}
                         ORDER BY division_id, role_id, status IS NOT NULL, status) AS divisions
  FROM memberships GROUP BY ALL
),
k AS (SELECT person_id, count(*) AS n, max(ts) AS last_checkin FROM checkins WHERE status = 'A' GROUP BY ALL),
a AS (SELECT person_id, count(*) AS n, count(*) FILTER (WHERE mark IN ('P', 'PN')) AS present FROM event_attendance GROUP BY ALL)
SELECT p.person_id, p.name, p.status, coalesce(c.clubs, []::BIGINT[]) AS clubs,
       coalesce(d.divisions, []) AS divisions,
       CAST(coalesce(k.n, 0) AS BIGINT) AS live_checkins, k.last_checkin,
       CAST(coalesce(a.n, 0) AS BIGINT) AS attendance_rows, CAST(coalesce(a.present, 0) AS BIGINT) AS present_marks
FROM people p LEFT JOIN c ON c.person_id = p.person_id LEFT JOIN d ON d.person_id = p.person_id
LEFT JOIN k ON k.person_id = p.person_id LEFT JOIN a ON a.person_id = p.person_id
"""


def club_overview(t: ClubTables, as_of, days: int = 28) -> DataFrame:
    """One row per club: divisions, active divisions, registered members,
    players, recent live check-ins and finished events (zero when none)."""
    divs = (t.divisions.groupBy("club_id")
            .agg(F.count("*").alias("divisions"),
                 F.count_if(F.col("status") == "A").alias("active_divisions")))
    members = (t.club_members.select("club_id", "person_id").distinct()
               .groupBy("club_id").agg(F.count("*").alias("members")))
    players = (player_pairs(t).select("club_id", "person_id").distinct()
               .groupBy("club_id").agg(F.count("*").alias("players")))
    recent = (t.checkins.filter(live() & (F.col("ts") >= midnight_days_before(as_of, days))
                                & (F.col("ts") < day_after(as_of)))
              .groupBy("club_id").agg(F.count("*").alias("recent_checkins")))
    finished = (t.club_events.filter(F.col("status") == "F").select("event_id")
                .join(t.event_divisions, "event_id")
                .join(t.divisions.select("division_id", "club_id"), "division_id")
                .select("club_id", "event_id").distinct()
                .groupBy("club_id").agg(F.count("*").alias("finished_events")))
    counts = ["divisions", "active_divisions", "members", "players", "recent_checkins",
              "finished_events"]
    out = t.clubs.select("club_id", "name", "status")
    for part in (divs, members, players, recent, finished):
        out = out.join(part, "club_id", "left")
    return out.select("club_id", "name", "status",
                      *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts])


CLUB_OVERVIEW_SQL = f"""
SELECT c.club_id, c.name, c.status,
  (SELECT count(*) FROM divisions d WHERE d.club_id = c.club_id) AS divisions,
  (SELECT count(*) FROM divisions d WHERE d.club_id = c.club_id AND d.status = 'A') AS active_divisions,
  (SELECT count(DISTINCT person_id) FROM club_members m WHERE m.club_id = c.club_id) AS members,
  (SELECT count(DISTINCT m.person_id) FROM memberships m
     JOIN divisions d ON d.division_id = m.division_id AND d.status = 'A' AND d.club_id = c.club_id
     JOIN people p ON p.person_id = m.person_id AND p.status <> 6
   WHERE m.role_id = 1 AND m.status = 'A') AS players,
  (SELECT count(*) FROM checkins k WHERE k.club_id = c.club_id AND k.status = 'A'
     AND k.ts >= TIMESTAMP '{P.days_before(28)}' AND k.ts < TIMESTAMP '{P.day_after()}') AS recent_checkins,
  (SELECT count(DISTINCT e.event_id) FROM club_events e JOIN event_divisions ed ON ed.event_id = e.event_id
     JOIN divisions d ON d.division_id = ed.division_id AND d.club_id = c.club_id
   WHERE e.status = 'F') AS finished_events
FROM clubs c
"""


def division_age_profile(t: ClubTables, as_of) -> DataFrame:
    """Players of each active division by completed years of age at ``as_of``."""
    as_of = as_date(as_of)
    b = F.col("birth_date")
    before_birthday = ((F.month(b) > as_of.month)
                       | ((F.month(b) == as_of.month) & (F.dayofmonth(b) > as_of.day)))
    age = (F.lit(as_of.year) - F.year(b) - before_birthday.cast("int")).cast("int")
    pairs = player_pairs(t).select("division_id", "person_id").distinct()
    return (pairs.join(t.people.select("person_id", "birth_date"), "person_id")
            .groupBy("division_id", age.alias("age"))
            .agg(F.count("*").alias("players")))


DIVISION_AGE_PROFILE_SQL = f"""
WITH pl AS (
  SELECT DISTINCT m.division_id, m.person_id FROM memberships m
  JOIN divisions d ON d.division_id = m.division_id AND d.status = 'A'
  JOIN people p ON p.person_id = m.person_id AND p.status <> 6
  WHERE m.role_id = 1 AND m.status = 'A'
)
SELECT pl.division_id,
  CAST({P.REPORT_DATE.year} - year(p.birth_date)
       - CASE WHEN month(p.birth_date) > {P.REPORT_DATE.month}
               OR (month(p.birth_date) = {P.REPORT_DATE.month} AND day(p.birth_date) > {P.REPORT_DATE.day})
              THEN 1 ELSE 0 END AS INTEGER) AS age,
  count(*) AS players
FROM pl JOIN people p ON p.person_id = pl.person_id GROUP BY ALL
"""

"""Planning ahead: events that call up the same people, and sheets to pick teams from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubpulse import params as P
from clubpulse.functions.expressions import (
    FINISHED, PLAYER_ROLE, PRESENT_MARKS, filter_if, id_list, midnight_days_before, ts_lit, visible_person)
from clubpulse.functions.joins import dealt_join
from clubpulse.operators.checkins import activity_totals
from clubpulse.sources.tables import ClubTables


def event_clashes(t: ClubTables, as_of) -> DataFrame:
    """Pairs of coming events on one day that list the same people, with how far
    apart they are and how many people they share.

    Each person's events of a day are paired. Someone listed for thousands of
    events a day, such as a shared account, is dealt to several tasks.
    """
    coming = t.club_events.where((F.col("status") == "A") & (F.col("ts") >= midnight_days_before(as_of, 0))).select(
        "event_id", "ts")
    listed = (t.event_attendance.select("event_id", "person_id").join(coming, "event_id").distinct()
              .withColumn("day", F.to_date("ts")))
    one, other = (listed.select("person_id", "day", F.col("event_id").alias(f"{side}_id"), F.col("ts").alias(f"{side}_ts"))
                  for side in ("one", "other"))
    pairs = dealt_join(one, other, ["person_id", "day"], "one_id", "other_id").where("one_id < other_id")
    return (pairs.groupBy("one_id", "other_id", "one_ts", "other_ts").agg(F.count("*").alias("shared_people"))
            .select(F.col("one_id").alias("event_id"), F.col("other_id").alias("other_event_id"),
                    F.timestamp_diff("MINUTE", F.least("one_ts", "other_ts"), F.greatest("one_ts", "other_ts"))
                    .alias("minutes_apart"), "shared_people"))


EVENT_CLASHES_SQL = f"""
WITH a AS (
  SELECT DISTINCT a.event_id, a.person_id, e.ts FROM event_attendance a JOIN club_events e ON e.event_id = a.event_id
  WHERE e.status = 'A' AND e.ts >= TIMESTAMP '{P.days_before(0)}'
)
SELECT a.event_id, b.event_id AS other_event_id,
       CAST(floor(abs(epoch_us(a.ts) - epoch_us(b.ts)) / 60000000) AS BIGINT) AS minutes_apart, count(*) AS shared_people
FROM a JOIN a b ON b.person_id = a.person_id AND a.event_id < b.event_id AND CAST(a.ts AS DATE) = CAST(b.ts AS DATE)
GROUP BY ALL
"""


def team_selection_sheets(t: ClubTables, activity_id: int, as_of, start, end, club_id=None,
                          division_ids=None) -> DataFrame:
    """For coming events in a time range, each invited player of the event's
    divisions with this week's check-ins of an activity, the latest one, and at
    how many past events the player was invited and present.

    ``club_id`` and ``division_ids`` choose events; the sheets of those list the
    players of all their divisions.
    """
    ids = id_list(division_ids)
    links = t.event_divisions.join(t.divisions.select("division_id", "club_id"), "division_id").distinct()
    chosen = filter_if(filter_if(links, club_id, F.col("club_id") == club_id), ids, F.col("division_id").isin(ids or []))
    events = (t.club_events.where((F.col("status") == "A") & F.col("ts").between(ts_lit(start), ts_lit(end)))
              .select("event_id", "ts").join(chosen, "event_id", "left_semi"))
    players = (t.memberships.where((F.col("role_id") == PLAYER_ROLE) & (F.col("status") == "A"))
               .join(t.people.where(visible_person()).select("person_id", "name", "nickname"), "person_id")
               .select("division_id", "person_id", "name", "nickname").distinct())
    sheets = (events.join(links, "event_id").join(players, "division_id")
              .join(t.event_attendance, ["event_id", "person_id"], "left_semi")
              .groupBy("event_id", "person_id", "ts", "name", "nickname").agg(F.min("division_id").alias("division_id")))
    past = t.club_events.where((F.col("status") == FINISHED) & (F.col("ts") < midnight_days_before(as_of, 0)))
    record = (t.event_attendance.join(past.select("event_id"), "event_id").groupBy("event_id", "person_id")
              .agg(F.bool_or(F.col("mark").isin(*PRESENT_MARKS)).alias("came"))
              .groupBy("person_id").agg(F.count("*").alias("invited"), F.count_if("came").alias("present")))
    zero = F.lit(0).cast("long")
    return (sheets.join(activity_totals(t, activity_id, as_of), "person_id", "left").join(record, "person_id", "left")
            .select("event_id", "person_id", "ts", "division_id", "name", "nickname",
                    F.coalesce("week_checkins", zero).alias("week_checkins"), "last_checkin",
                    F.coalesce("invited", zero).alias("invited"), F.coalesce("present", zero).alias("present")))


TEAM_SELECTION_SHEETS_SQL = f"""
WITH s AS (
  SELECT e.event_id, m.person_id, e.ts, min(l.division_id) AS division_id
  FROM club_events e JOIN event_divisions l ON l.event_id = e.event_id
  JOIN divisions d ON d.division_id = l.division_id
  JOIN memberships m ON m.division_id = l.division_id AND m.role_id = 1 AND m.status = 'A'
  JOIN event_attendance a ON a.event_id = e.event_id AND a.person_id = m.person_id
  WHERE e.status = 'A' AND e.ts BETWEEN TIMESTAMP '{P.days_before(0)}' AND TIMESTAMP '{P.EVENT_RANGE_END}'
  GROUP BY ALL
), c AS (
  SELECT person_id, count(*) FILTER (WHERE yearweek(ts) = yearweek(DATE '{P.REPORT_DATE}')) AS wk, max(ts) AS last_ts
  FROM checkins WHERE status = 'A' AND activity_id = {P.ACTIVITY_ID} GROUP BY person_id
), r AS (
  SELECT a.person_id, count(DISTINCT a.event_id) AS invited,
         count(DISTINCT a.event_id) FILTER (WHERE a.mark IN ('P', 'PN')) AS present
  FROM event_attendance a JOIN club_events e ON e.event_id = a.event_id
  WHERE e.status = 'F' AND e.ts < TIMESTAMP '{P.days_before(0)}' GROUP BY a.person_id
)
SELECT s.event_id, s.person_id, s.ts, s.division_id, p.name, p.nickname, coalesce(c.wk, 0) AS week_checkins,
       c.last_ts AS last_checkin, coalesce(r.invited, 0) AS invited, coalesce(r.present, 0) AS present
FROM s JOIN people p ON p.person_id = s.person_id AND p.status <> 6
LEFT JOIN c ON c.person_id = s.person_id LEFT JOIN r ON r.person_id = s.person_id
"""

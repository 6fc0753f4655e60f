"""Event reports: attendance of players at finished events, nested event
details, rosters of coming events and mark summaries.

Joins always carry the event id together with the person or division, so
attendance rows meet only their own event's links and memberships; nothing
pairs every member with every event of a division before filtering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clubpulse import params as P
from clubpulse.functions.expressions import (
    FINISHED, PLAYER_ROLE, PRESENT_MARKS, REAL_MARKS, UNMARKED, as_date, filter_if, fold,
    id_list, invitable_person, iso_week_id, mark_label, month_start, ts_lit, visible_person)
from clubpulse.sources.tables import ClubTables


def _lowest_mark(mark: str = "mark"):
    """Lowest mark of a group with NULL first: NULL if any row is NULL."""
    return F.when(F.count_if(F.col(mark).isNull()) > 0, F.lit(None).cast("string")).otherwise(
        F.min(mark))


def finished_events(t: ClubTables, start=None, end=None) -> DataFrame:
    """Events with status exactly 'F', optionally with start <= ts <= end."""
    ev = t.club_events.filter(F.col("status") == FINISHED)
    if start is not None:
        ev = ev.filter(F.col("ts") >= ts_lit(start))
    if end is not None:
        ev = ev.filter(F.col("ts") <= ts_lit(end))
    return ev


# --------------------------------------------------------------------------
# Attendance report and the reports built on it.

def event_attendance_report(t: ClubTables, start, end, division_ids=None) -> DataFrame:
    """One row per finished event in [start, end] and player, with mark labels.

    A player is an attendance row's person holding a membership (any status)
    in a selected division linked to the event, with a role whose name folds
    to 'jugador', and a visible person status. Among several candidates the
    lowest division, then mark (NULL first), then role id wins.
    """
    ids = id_list(division_ids)
    events = finished_events(t, start, end).select("event_id", "ts")
    links = t.event_divisions
    if ids:
        links = links.filter(F.col("division_id").isin(ids))
    player_roles = t.roles.filter(fold("name") == "jugador").select(
        "role_id", F.col("name").alias("role"))
    people = t.people.filter(visible_person("status")).select("person_id", "name", "nickname")
    # Both person-keyed joins run back to back on one partitioning; the
    # (event, division) link test follows.
    candidates = (t.event_attendance.join(events, "event_id")
                  .join(t.memberships.select("person_id", "division_id", "role_id"), "person_id")
                  .join(people, "person_id")
                  .join(player_roles, "role_id")
                  .join(links.distinct(), ["event_id", "division_id"], "left_semi"))
    order = F.struct("division_id", F.col("mark").isNotNull(), "mark", "role_id")
    best = (candidates.groupBy("event_id", "person_id")
            .agg(F.min_by(F.struct("ts", "division_id", "name", "nickname", "mark", "role"),
                          order).alias("b")))
    return (best.select("event_id", "b.ts", "b.division_id", "person_id", "b.name",
                        "b.nickname", "b.mark", "b.role")
            .withColumn("mark_label", mark_label("mark"))
            .withColumn("event_status", F.lit("FINALIZADO"))
            .orderBy(F.col("name").asc_nulls_first(), "event_id", "person_id")
            .select("event_id", "ts", "division_id", "person_id", "name", "nickname", "mark",
                    "mark_label", "event_status", "role"))


_MARK_LABEL_SQL = """CASE mark WHEN 'P' THEN 'Presente' WHEN 'PN' THEN 'Presente no entrena'
  WHEN 'A' THEN 'Ausente con aviso' WHEN 'AA' THEN 'Ausente sin aviso' ELSE 'Desconocido' END"""

EVENT_ATTENDANCE_REPORT_SQL = f"""
WITH c AS (
  SELECT a.event_id, e.ts, m.division_id, a.person_id, p.name, p.nickname, a.mark, r.code_id AS role_id,
         r.name AS role
  FROM event_attendance a
  JOIN club_events e ON e.event_id = a.event_id AND e.status = 'F'
   AND e.ts >= TIMESTAMP '{P.EVENT_RANGE_START}' AND e.ts <= TIMESTAMP '{P.EVENT_RANGE_END}'
  JOIN memberships m ON m.person_id = a.person_id
  JOIN codes r ON r.code_type = 'role' AND r.code_id = m.role_id
   AND translate(lower(r.name), 'áéíóúüñ', 'aeiouun') = 'jugador'
  JOIN people p ON p.person_id = a.person_id AND p.status <> 6
  WHERE EXISTS (SELECT 1 FROM event_divisions ed WHERE ed.event_id = a.event_id AND ed.division_id = m.division_id)
), r AS (
  SELECT *, row_number() OVER (PARTITION BY event_id, person_id
            ORDER BY division_id, mark ASC NULLS FIRST, role_id) AS rn FROM c
)
SELECT event_id, ts, division_id, person_id, name, nickname, mark, {_MARK_LABEL_SQL} AS mark_label,
       'FINALIZADO' AS event_status, role
FROM r WHERE rn = 1
"""


def player_event_record(t: ClubTables, start, end, division_ids=None) -> DataFrame:
    """Per player: finished events in range, presence and absence counts, rate."""
    rows = event_attendance_report(t, start, end, division_ids)
    label = F.col("mark_label")
    return (rows.groupBy("person_id")
            .agg(F.count("*").alias("events"),
                 F.count_if(label.isin("Presente", "Presente no entrena")).alias("present"),
                 F.count_if(label == "Ausente con aviso").alias("excused"),
                 F.count_if(label == "Ausente sin aviso").alias("unexcused"),
                 F.count_if(label == "Desconocido").alias("unknown"),
                 F.max("ts").alias("last_event"))
            .withColumn("presence_rate", F.col("present") / F.col("events"))
            .select("person_id", "events", "present", "excused", "unexcused", "unknown",
                    "presence_rate", "last_event"))


PLAYER_EVENT_RECORD_SQL = f"""
SELECT person_id, count(*) AS events,
  count(*) FILTER (WHERE mark_label IN ('Presente', 'Presente no entrena')) AS present,
  count(*) FILTER (WHERE mark_label = 'Ausente con aviso') AS excused,
  count(*) FILTER (WHERE mark_label = 'Ausente sin aviso') AS unexcused,
  count(*) FILTER (WHERE mark_label = 'Desconocido') AS unknown,
  (count(*) FILTER (WHERE mark_label IN ('Presente', 'Presente no entrena')))::DOUBLE / count(*) AS presence_rate,
  max(ts) AS last_event
FROM ({EVENT_ATTENDANCE_REPORT_SQL}) GROUP BY person_id
"""


def no_show_ranking(t: ClubTables, start, end, top: int = 10) -> DataFrame:
    """Per club, the players with the most unexcused absences in the range."""
    rows = event_attendance_report(t, start, end)
    per_player = (rows.join(t.divisions.select("division_id", "club_id"), "division_id")
                  .groupBy("club_id", "person_id")
                  .agg(F.count_if(F.col("mark_label") == "Ausente sin aviso").alias("unexcused"),
                       F.count("*").alias("events"))
                  .filter(F.col("unexcused") > 0))
    order = Window.partitionBy("club_id").orderBy(F.desc("unexcused"), F.desc("events"),
                                                  "person_id")
    return (per_player.withColumn("rank", F.row_number().over(order))
            .filter(F.col("rank") <= top)
            .join(t.people.select("person_id", "name"), "person_id", "left")
            .select("club_id", F.col("rank").cast("int").alias("rank"), "person_id", "name",
                    "unexcused", "events"))


NO_SHOW_RANKING_SQL = f"""
SELECT club_id, CAST(rk AS INTEGER) AS rank, x.person_id, p.name, unexcused, events FROM (
  SELECT d.club_id, r.person_id,
         count(*) FILTER (WHERE mark_label = 'Ausente sin aviso') AS unexcused, count(*) AS events,
         row_number() OVER (PARTITION BY d.club_id ORDER BY
           count(*) FILTER (WHERE mark_label = 'Ausente sin aviso') DESC, count(*) DESC, r.person_id) AS rk
  FROM ({EVENT_ATTENDANCE_REPORT_SQL}) r JOIN divisions d ON d.division_id = r.division_id
  GROUP BY d.club_id, r.person_id HAVING count(*) FILTER (WHERE mark_label = 'Ausente sin aviso') > 0
) x LEFT JOIN people p ON p.person_id = x.person_id WHERE rk <= 10
"""


def division_attendance_rate(t: ClubTables, start, end) -> DataFrame:
    """Per division and month: events, player rows, present rows and the rate."""
    rows = event_attendance_report(t, start, end)
    return (rows.groupBy("division_id", month_start("ts").alias("month"))
            .agg(F.count_distinct("event_id").alias("events"), F.count("*").alias("marks"),
                 F.count_if(F.col("mark_label").isin("Presente", "Presente no entrena"))
                 .alias("present"))
            .withColumn("rate", F.col("present") / F.col("marks")))


DIVISION_ATTENDANCE_RATE_SQL = f"""
SELECT division_id, CAST(date_trunc('month', ts) AS DATE) AS month, count(DISTINCT event_id) AS events,
  count(*) AS marks, count(*) FILTER (WHERE mark_label IN ('Presente', 'Presente no entrena')) AS present,
  (count(*) FILTER (WHERE mark_label IN ('Presente', 'Presente no entrena')))::DOUBLE / count(*) AS rate
FROM ({EVENT_ATTENDANCE_REPORT_SQL}) GROUP BY ALL
"""


# --------------------------------------------------------------------------
# Event details with nested lists.

def _sorted_list(keys: list, payload):
    """collect_list of ``payload`` ordered by ``keys`` (NULL keys first)."""
    sort_key = []
    for i, k in enumerate(keys):
        sort_key += [F.col(k).isNotNull().alias(f"n{i}"), F.col(k).alias(f"k{i}")]
    entry = F.struct(F.struct(*sort_key).alias("key"), payload.alias("v"))
    return F.transform(F.array_sort(F.collect_list(entry)), lambda e: e["v"])


def event_details(t: ClubTables, club_id=None, division_ids=None, start=None,
                  end=None) -> DataFrame:
    """Per club, its events not in status 'B' (nor NULL) with the nested list of
    the event's divisions and of its player attendance rows.

    The club, division and date filters choose events; the lists always show
    every division and player row of the event. Each list is aggregated per
    event separately, then joined, so the two never multiply.
    """
    ids = id_list(division_ids)
    events = t.club_events.filter(F.col("status").isNotNull() & (F.col("status") != "B"))
    if start is not None and end is not None:
        events = events.filter((F.col("ts") >= ts_lit(start)) & (F.col("ts") <= ts_lit(end)))
    divisions = t.divisions.select("division_id", "club_id", F.col("name").alias("division"))
    chosen_divs = filter_if(divisions, club_id, F.col("club_id") == club_id)
    if ids:
        chosen_divs = chosen_divs.filter(F.col("division_id").isin(ids))
    selected = (t.event_divisions.join(chosen_divs.select("division_id", "club_id"),
                                       "division_id")
                .select("club_id", "event_id").distinct()
                .join(events, "event_id"))
    # With a filter the chosen events are few, so both child tables are cut to
    # them before aggregating; without one nearly every event is chosen and
    # the lists are built straight from the tables (the final join drops the
    # rest).
    narrowing = club_id is not None or bool(ids) or (start is not None and end is not None)
    links, attendance = t.event_divisions, t.event_attendance
    if narrowing:
        event_ids = selected.select("event_id").distinct()
        links = links.join(event_ids, "event_id", "left_semi")
        attendance = attendance.join(event_ids, "event_id", "left_semi")

    division_lists = (links.join(divisions.select("division_id", "division"), "division_id")
                      .groupBy("event_id")
                      .agg(_sorted_list(["division", "division_id"],
                                        F.struct("division_id", "division")).alias("divisions")))

    members = (t.memberships.filter((F.col("status") == "A")
                                    & (F.col("role_id") == PLAYER_ROLE))
               .select("person_id", "division_id"))
    people = t.people.filter(visible_person("status")).select(
        "person_id", "name", "nickname", "status")
    player_rows = (attendance.join(members, "person_id")
                   .join(people, "person_id")
                   .join(links, ["event_id", "division_id"])
                   .join(divisions.select("division_id", "division"), "division_id", "left"))
    player_lists = (player_rows.groupBy("event_id")
                    .agg(_sorted_list(["division", "name", "division_id", "person_id", "mark"],
                                      F.struct("person_id", "name", "nickname", "status",
                                               F.lit("Jugador").alias("role"), "division_id",
                                               "division", "mark")).alias("players")))
    return (selected.join(division_lists, "event_id", "left")
            .join(player_lists, "event_id", "left")
            .select("club_id", "event_id", "ts", "kind", "subkind", "note", "status",
                    "divisions", "players")
            .orderBy("club_id", F.desc("ts"), "event_id"))


def _null_first_keys(*cols: str) -> str:
    return ", ".join(f"{c} IS NOT NULL, {c}" for c in cols)


EVENT_DETAILS_SQL = f"""
WITH ev AS (SELECT * FROM club_events WHERE status IS NOT NULL AND status <> 'B'),
sel AS (
  SELECT DISTINCT d.club_id, ed.event_id FROM event_divisions ed
  JOIN divisions d ON d.division_id = ed.division_id
  WHERE ed.event_id IN (SELECT event_id FROM ev)
),
dl AS (
  SELECT ed.event_id,
         list({{'division_id': d.division_id, 'division': d.name}}
              ORDER BY {_null_first_keys('d.name', 'd.division_id')}) AS divisions
  FROM event_divisions ed JOIN divisions d ON d.division_id = ed.division_id GROUP BY ed.event_id
),
pr AS (
  SELECT a.event_id, a.person_id, p.name, p.nickname, p.status, m.division_id, d.name AS division, a.mark
  FROM event_attendance a
  JOIN memberships m ON m.person_id = a.person_id AND m.status = 'A' AND m.role_id = 1
  JOIN event_divisions ed ON ed.event_id = a.event_id AND ed.division_id = m.division_id
  JOIN people p ON p.person_id = a.person_id AND p.status <> 6
  LEFT JOIN divisions d ON d.division_id = m.division_id
),
pl AS (
  SELECT event_id,
         list({{'person_id': person_id, 'name': name, 'nickname': nickname, 'status': status,
                'role': 'Jugador', 'division_id': division_id, 'division': division, 'mark': mark}}
              ORDER BY {_null_first_keys('division', 'name', 'division_id', 'person_id', 'mark')}) AS players
  FROM pr GROUP BY event_id
)
SELECT s.club_id, e.event_id, e.ts, e.kind, e.subkind, e.note, e.status, dl.divisions, pl.players
FROM sel s JOIN ev e ON e.event_id = s.event_id
LEFT JOIN dl ON dl.event_id = e.event_id LEFT JOIN pl ON pl.event_id = e.event_id
"""


# --------------------------------------------------------------------------
# Marks, rosters of coming events, stray rows.

def event_marks_pending(t: ClubTables) -> DataFrame:
    """Finished events with at least one invited person not yet marked."""
    pairs = (t.event_attendance.join(finished_events(t).select("event_id"), "event_id",
                                     "left_semi")
             .groupBy("event_id", "person_id")
             .agg(F.max(F.col("mark").isin(*REAL_MARKS)).alias("marked")))
    per_event = (pairs.groupBy("event_id")
                 .agg(F.count("*").alias("invited"),
                      F.count_if(~F.coalesce("marked", F.lit(False))).alias("pending"))
                 .filter(F.col("pending") > 0))
    return per_event.join(t.club_events.select("event_id", "ts"), "event_id").select(
        "event_id", "ts", "invited", "pending")


EVENT_MARKS_PENDING_SQL = """
WITH pairs AS (
  SELECT a.event_id, a.person_id, coalesce(bool_or(a.mark IN ('P', 'PN', 'A', 'AA')), false) AS marked
  FROM event_attendance a JOIN club_events e ON e.event_id = a.event_id AND e.status = 'F'
  GROUP BY ALL
)
SELECT p.event_id, any_value(e.ts) AS ts, count(*) AS invited, count(*) FILTER (WHERE NOT marked) AS pending
FROM pairs p JOIN club_events e ON e.event_id = p.event_id
GROUP BY p.event_id HAVING count(*) FILTER (WHERE NOT marked) > 0
"""


def attendance_dedup(t: ClubTables) -> DataFrame:
    """One row per (event, person) with one canonical mark, copy count and conflict flag.

    The canonical mark is the smallest real mark (not NULL, 'I' or ''), else
    'I' when present, else '' when present, else NULL.
    """
    m = F.col("mark")
    real = m.isNotNull() & ~m.isin(UNMARKED, "")
    return (t.event_attendance.groupBy("event_id", "person_id")
            .agg(F.min(F.when(real, m)).alias("best"),
                 F.max(m == UNMARKED).alias("has_i"), F.max(m == "").alias("has_empty"),
                 F.count("*").alias("copies"),
                 (F.count_distinct(m) + F.max(m.isNull().cast("int"))).alias("kinds"))
            .select("event_id", "person_id",
                    F.coalesce("best", F.when(F.col("has_i"), F.lit(UNMARKED)),
                               F.when(F.col("has_empty"), F.lit(""))).alias("mark"),
                    "copies", (F.col("kinds") > 1).alias("conflict")))


ATTENDANCE_DEDUP_SQL = """
SELECT event_id, person_id,
  coalesce(min(mark) FILTER (WHERE mark IS NOT NULL AND mark NOT IN ('I', '')),
           CASE WHEN bool_or(mark = 'I') THEN 'I' END, CASE WHEN bool_or(mark = '') THEN '' END) AS mark,
  count(*) AS copies,
  (count(DISTINCT mark) + max(CASE WHEN mark IS NULL THEN 1 ELSE 0 END)) > 1 AS conflict
FROM event_attendance GROUP BY ALL
"""


def _eligible_invitations(t: ClubTables, events: DataFrame) -> DataFrame:
    """(event, person, division) for each member (any role or status) of a
    division linked to one of ``events`` whose person status is neither 6, 0
    nor NULL."""
    people = t.people.filter(invitable_person("status")).select("person_id")
    return (t.event_divisions.join(events.select("event_id"), "event_id", "left_semi")
            .distinct()
            .join(t.memberships.select("division_id", "person_id"), "division_id")
            .join(people, "person_id"))


def coming_events(t: ClubTables, as_of) -> DataFrame:
    """Active events (status 'A') dated on or after midnight of ``as_of``."""
    return t.club_events.filter((F.col("status") == "A")
                                & (F.col("ts") >= ts_lit(as_date(as_of))))


def roster_gaps(t: ClubTables, as_of) -> DataFrame:
    """Eligible members of coming events' divisions without any attendance row,
    with the lowest linked division of the person for the event."""
    eligible = (_eligible_invitations(t, coming_events(t, as_of))
                .groupBy("event_id", "person_id").agg(F.min("division_id").alias("division_id")))
    return eligible.join(t.event_attendance.select("event_id", "person_id"),
                         ["event_id", "person_id"], "left_anti")


def backfill_event_rosters(t: ClubTables, as_of) -> DataFrame:
    """Unmarked attendance rows ('I') to append for coming events, one per
    eligible member without any row; existing rows are left as they are."""
    return roster_gaps(t, as_of).select("event_id", "person_id", F.lit(UNMARKED).alias("mark"))


_ROSTER_GAPS_SQL = f"""
SELECT ed.event_id, m.person_id, min(m.division_id) AS division_id
FROM (SELECT DISTINCT event_id, division_id FROM event_divisions) ed
JOIN club_events e ON e.event_id = ed.event_id AND e.status = 'A' AND e.ts >= TIMESTAMP '{P.REPORT_DATE} 00:00:00'
JOIN memberships m ON m.division_id = ed.division_id
JOIN people p ON p.person_id = m.person_id AND p.status NOT IN (6, 0)
WHERE NOT EXISTS (SELECT 1 FROM event_attendance a WHERE a.event_id = ed.event_id AND a.person_id = m.person_id)
GROUP BY ALL
"""

ROSTER_GAPS_SQL = _ROSTER_GAPS_SQL
BACKFILL_EVENT_ROSTERS_SQL = f"SELECT event_id, person_id, 'I' AS mark FROM ({_ROSTER_GAPS_SQL})"


def stray_attendance(t: ClubTables) -> DataFrame:
    """Attendance pairs whose person has no membership in any division linked
    to the event. Matching goes person -> memberships -> (event, division)
    link, so no event is expanded to its full roster."""
    pairs = (t.event_attendance.groupBy("event_id", "person_id")
             .agg(F.count("*").alias("rows"),
                  F.array_sort(F.collect_set("mark")).alias("marks")))
    matched = (t.event_attendance.select("event_id", "person_id").distinct()
               .join(t.memberships.select("person_id", "division_id"), "person_id")
               .join(t.event_divisions, ["event_id", "division_id"], "left_semi")
               .select("event_id", "person_id"))
    return pairs.join(matched, ["event_id", "person_id"], "left_anti")


STRAY_ATTENDANCE_SQL = """
SELECT a.event_id, a.person_id, count(*) AS rows,
       coalesce(list_sort(list(DISTINCT a.mark) FILTER (WHERE a.mark IS NOT NULL)), []) AS marks
FROM event_attendance a
WHERE NOT EXISTS (
  SELECT 1 FROM memberships m JOIN event_divisions ed ON ed.division_id = m.division_id
  WHERE m.person_id = a.person_id AND ed.event_id = a.event_id)
GROUP BY ALL
"""


def event_mark_summary(t: ClubTables, start, end) -> DataFrame:
    """Per finished event in range: attendance pairs by mark (lowest mark per
    pair, NULL first) and the share present."""
    pairs = (t.event_attendance.join(finished_events(t, start, end).select("event_id"),
                                     "event_id", "left_semi")
             .groupBy("event_id", "person_id").agg(_lowest_mark().alias("mark")))
    m = F.col("mark")
    counts = (pairs.groupBy("event_id")
              .agg(F.count("*").alias("invited"), F.count_if(m == "P").alias("present"),
                   F.count_if(m == "PN").alias("present_no_training"),
                   F.count_if(m == "A").alias("excused"), F.count_if(m == "AA").alias("unexcused"),
                   F.count_if(m.isNull() | ~m.isin(*REAL_MARKS)).alias("other")))
    return (counts.join(t.club_events.select("event_id", "ts"), "event_id")
            .withColumn("present_share",
                        (F.col("present") + F.col("present_no_training")) / F.col("invited"))
            .select("event_id", "ts", "invited", "present", "present_no_training", "excused",
                    "unexcused", "other", "present_share"))


EVENT_MARK_SUMMARY_SQL = f"""
WITH pairs AS (
  SELECT a.event_id, a.person_id,
         CASE WHEN count(*) FILTER (WHERE a.mark IS NULL) > 0 THEN NULL ELSE min(a.mark) END AS mark
  FROM event_attendance a JOIN club_events e ON e.event_id = a.event_id AND e.status = 'F'
   AND e.ts >= TIMESTAMP '{P.EVENT_RANGE_START}' AND e.ts <= TIMESTAMP '{P.EVENT_RANGE_END}'
  GROUP BY ALL
)
SELECT p.event_id, any_value(e.ts) AS ts, count(*) AS invited,
  count(*) FILTER (WHERE mark = 'P') AS present, count(*) FILTER (WHERE mark = 'PN') AS present_no_training,
  count(*) FILTER (WHERE mark = 'A') AS excused, count(*) FILTER (WHERE mark = 'AA') AS unexcused,
  count(*) FILTER (WHERE mark IS NULL OR mark NOT IN ('P', 'PN', 'A', 'AA')) AS other,
  (count(*) FILTER (WHERE mark IN ('P', 'PN')))::DOUBLE / count(*) AS present_share
FROM pairs p JOIN club_events e ON e.event_id = p.event_id GROUP BY p.event_id
"""


def event_calendar(t: ClubTables) -> DataFrame:
    """Per division, ISO week and event status: linked events and the first one's time."""
    links = t.event_divisions.distinct()
    events = t.club_events.filter(F.col("ts").isNotNull()).select("event_id", "ts", "status")
    return (links.join(events, "event_id")
            .groupBy("division_id", iso_week_id("ts").alias("week_id"), "status")
            .agg(F.count("*").alias("events"), F.min("ts").alias("first_ts")))


EVENT_CALENDAR_SQL = """
SELECT l.division_id, CAST(yearweek(e.ts) AS INTEGER) AS week_id, e.status, count(*) AS events,
       min(e.ts) AS first_ts
FROM (SELECT DISTINCT event_id, division_id FROM event_divisions) l
JOIN club_events e ON e.event_id = l.event_id AND e.ts IS NOT NULL
GROUP BY ALL
"""


def player_month_activity(t: ClubTables) -> DataFrame:
    """Per person and month: live check-ins, finished events with an
    attendance row, and those where the person's lowest mark is present."""
    checkins = (t.checkins.filter(F.col("status") == "A")
                .groupBy("person_id", month_start("ts").alias("month"))
                .agg(F.count("*").alias("checkins")))
    events = (finished_events(t).filter(F.col("ts").isNotNull())
              .select("event_id", month_start("ts").alias("month")))
    marks = (t.event_attendance.join(events, "event_id")
             .groupBy("event_id", "person_id", "month").agg(_lowest_mark().alias("mark"))
             .groupBy("person_id", "month")
             .agg(F.count("*").alias("marks"),
                  F.count_if(F.col("mark").isin(*PRESENT_MARKS)).alias("present")))
    return (checkins.join(marks, ["person_id", "month"], "full")
            .select("person_id", "month",
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                      for c in ("checkins", "marks", "present")]))


PLAYER_MONTH_ACTIVITY_SQL = """
WITH c AS (
  SELECT person_id, CAST(date_trunc('month', ts) AS DATE) AS month, count(*) AS checkins
  FROM checkins WHERE status = 'A' GROUP BY ALL
), pairs AS (
  SELECT a.event_id, a.person_id, CAST(date_trunc('month', any_value(e.ts)) AS DATE) AS month,
         CASE WHEN count(*) FILTER (WHERE a.mark IS NULL) > 0 THEN NULL ELSE min(a.mark) END AS mark
  FROM event_attendance a JOIN club_events e ON e.event_id = a.event_id AND e.status = 'F' AND e.ts IS NOT NULL
  GROUP BY a.event_id, a.person_id
), m AS (
  SELECT person_id, month, count(*) AS marks, count(*) FILTER (WHERE mark IN ('P', 'PN')) AS present
  FROM pairs GROUP BY ALL
)
SELECT coalesce(c.person_id, m.person_id) AS person_id, coalesce(c.month, m.month) AS month,
       CAST(coalesce(c.checkins, 0) AS BIGINT) AS checkins, CAST(coalesce(m.marks, 0) AS BIGINT) AS marks,
       CAST(coalesce(m.present, 0) AS BIGINT) AS present
FROM c FULL JOIN m ON c.person_id = m.person_id AND c.month = m.month
"""


def event_presence_by_kind(t: ClubTables) -> DataFrame:
    """Per club, event kind and subkind over finished events: events, invited
    pairs, pairs present (lowest mark P or PN, NULL first) and the rate, to
    compare turnout at matches with practices."""
    clubs_of = (t.event_divisions.join(t.divisions.select("division_id", "club_id"),
                                       "division_id")
                .select("event_id", "club_id").distinct())
    events = finished_events(t).select("event_id", "kind", "subkind")
    pairs = (t.event_attendance.join(events.select("event_id"), "event_id", "left_semi")
             .groupBy("event_id", "person_id").agg(_lowest_mark().alias("mark"))
             .groupBy("event_id")
             .agg(F.count("*").alias("invited"),
                  F.count_if(F.col("mark").isin(*PRESENT_MARKS)).alias("present")))
    return (events.join(clubs_of, "event_id").join(pairs, "event_id")
            .groupBy("club_id", "kind", "subkind")
            .agg(F.count("*").alias("events"), F.sum("invited").alias("invited"),
                 F.sum("present").alias("present"))
            .withColumn("rate", F.col("present") / F.col("invited")))


EVENT_PRESENCE_BY_KIND_SQL = """
WITH ce AS (
  SELECT DISTINCT ed.event_id, d.club_id FROM event_divisions ed JOIN divisions d ON d.division_id = ed.division_id
), pairs AS (
  SELECT a.event_id, a.person_id,
         CASE WHEN count(*) FILTER (WHERE a.mark IS NULL) > 0 THEN NULL ELSE min(a.mark) END AS mark
  FROM event_attendance a JOIN club_events e ON e.event_id = a.event_id AND e.status = 'F' GROUP BY ALL
), pe AS (
  SELECT event_id, count(*) AS invited, count(*) FILTER (WHERE mark IN ('P', 'PN')) AS present
  FROM pairs GROUP BY event_id
)
SELECT ce.club_id, e.kind, e.subkind, count(*) AS events, CAST(sum(pe.invited) AS BIGINT) AS invited,
       CAST(sum(pe.present) AS BIGINT) AS present, sum(pe.present)::DOUBLE / sum(pe.invited) AS rate
FROM club_events e JOIN ce ON ce.event_id = e.event_id JOIN pe ON pe.event_id = e.event_id
WHERE e.status = 'F'
GROUP BY ALL
"""

"""Data-quality checks over the club tables.

Each check is a distributed job over the whole table. Order-dependent checks
(previous row of a person, highest time seen among lower ids) split the
ordering into bounded slices and carry one boundary row between neighbouring
slices, so no single person, club or the whole table ends up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clubpulse import params as P
from clubpulse.functions.expressions import (
    date_lit, day_after, live, midnight_days_before, ts_lit)
from clubpulse.sources.tables import ClubTables

# Ids per slice when a running maximum follows the id order: each slice is
# sorted inside one task, and only one row per slice crosses slices.
ID_SLICE = 1 << 20


def duplicate_checkins(t: ClubTables, window_seconds: int = 60) -> DataFrame:
    """Live check-ins at most ``window_seconds`` after the previous live
    check-in of the same person, activity and club (double taps).

    Rows are windowed per group and time slot; the last row of the previous
    slot is carried into each slot, which is exact because a slot is at
    least as long as the window.
    """
    slot_seconds = max(3600, int(window_seconds))
    keys = ["person_id", "activity_id", "club_id"]
    rows = (t.checkins.filter(live())
            .select("checkin_id", *keys, "ts")
            .withColumn("slot", F.floor(F.timestamp_diff("SECOND", ts_lit("1970-01-01"), "ts")
                                        / slot_seconds))
            .withColumn("carried", F.lit(False)))
    carried = (rows.groupBy(*keys, "slot")
               .agg(F.max(F.struct("ts", "checkin_id")).alias("last"))
               .select("last.checkin_id", *keys, "last.ts", (F.col("slot") + 1).alias("slot"),
                       F.lit(True).alias("carried")))
    order = Window.partitionBy(*keys, "slot").orderBy("ts", "checkin_id")
    return (rows.unionByName(carried)
            .withColumn("previous_id", F.lag("checkin_id").over(order))
            .withColumn("previous_ts", F.lag("ts").over(order))
            .filter(~F.col("carried") & F.col("previous_id").isNotNull())
            .withColumn("gap_seconds", F.timestamp_diff("SECOND", "previous_ts", "ts"))
            .filter(F.col("ts") <= F.col("previous_ts") + F.make_dt_interval(secs=F.lit(int(window_seconds))))
            .select("checkin_id", "previous_id", *keys, "gap_seconds"))


DUPLICATE_CHECKINS_SQL = """
SELECT checkin_id, previous_id, person_id, activity_id, club_id, gap_seconds FROM (
  SELECT checkin_id, person_id, activity_id, club_id,
         lag(checkin_id) OVER w AS previous_id,
         CAST(epoch(ts) - epoch(lag(ts) OVER w) AS BIGINT) AS gap_seconds
  FROM checkins WHERE status = 'A'
  WINDOW w AS (PARTITION BY person_id, activity_id, club_id ORDER BY ts, checkin_id)
) WHERE previous_id IS NOT NULL AND gap_seconds <= 60
"""


def late_checkins(t: ClubTables, lag_hours: int = 24, slice_size: int = ID_SLICE) -> DataFrame:
    """Check-ins whose time lies more than ``lag_hours`` before the greatest
    time among all check-ins with a lower id (any status).

    The running maximum over the id order is computed in two levels: per id
    slice, then a prefix over the slices' maxima.
    """
    rows = t.checkins.select("checkin_id", "ts").withColumn(
        "slice", F.floor(F.col("checkin_id") / int(slice_size)))
    slice_max = rows.groupBy("slice").agg(F.max("ts").alias("slice_max"))
    before = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    prefix = slice_max.select("slice", F.max("slice_max").over(before).alias("earlier_max"))
    inside = Window.partitionBy("slice").orderBy("checkin_id").rowsBetween(
        Window.unboundedPreceding, -1)
    return (rows.withColumn("in_slice", F.max("ts").over(inside))
            .join(prefix, "slice")
            .withColumn("prior_max", F.greatest("in_slice", "earlier_max"))
            .filter(F.col("prior_max").isNotNull()
                    & (F.col("ts") + F.make_dt_interval(hours=F.lit(int(lag_hours))) < F.col("prior_max")))
            .select("checkin_id", "ts", "prior_max",
                    F.floor(F.timestamp_diff("SECOND", "ts", "prior_max") / 3600)
                    .cast("long").alias("delay_hours")))


LATE_CHECKINS_SQL = """
SELECT checkin_id, ts, prior_max, CAST(floor((epoch(prior_max) - epoch(ts)) / 3600) AS BIGINT) AS delay_hours
FROM (
  SELECT checkin_id, ts, max(ts) OVER (ORDER BY checkin_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM checkins
) WHERE prior_max IS NOT NULL AND epoch(prior_max) - epoch(ts) > 24 * 3600
"""


def implausible_checkin_times(t: ClubTables, as_of, days_back: int = 400) -> DataFrame:
    """Check-ins dated after ``as_of`` or more than ``days_back`` days before it."""
    future = F.col("ts") >= day_after(as_of)
    old = F.col("ts") < midnight_days_before(as_of, days_back)
    return (t.checkins.filter(future | old)
            .select("checkin_id", "person_id", "ts",
                    F.when(future, "future").otherwise("too_old").alias("reason"),
                    F.datediff(F.to_date("ts"), date_lit(as_of)).cast("int").alias("days_off")))


IMPLAUSIBLE_CHECKIN_TIMES_SQL = f"""
SELECT checkin_id, person_id, ts,
       CASE WHEN ts >= TIMESTAMP '{P.day_after()}' THEN 'future' ELSE 'too_old' END AS reason,
       CAST(CAST(ts AS DATE) - DATE '{P.REPORT_DATE}' AS INTEGER) AS days_off
FROM checkins WHERE ts >= TIMESTAMP '{P.day_after()}' OR ts < TIMESTAMP '{P.days_before(400)}'
"""


def _exists_flag(df: DataFrame, keys: DataFrame, on: str, flag: str) -> DataFrame:
    """Add ``flag`` = the value of ``on`` is not among ``keys`` (NULL ids are not flagged).

    The distinct ids of ``df`` are checked first, so only the (usually few)
    missing ids are joined back to the rows; AQE broadcasts that set once it
    has measured it, and the large table is not shuffled on a hot id.
    """
    parent = keys.select(F.col(keys.columns[0]).alias(on))
    missing = (df.select(on).distinct().join(parent, on, "left_anti")
               .filter(F.col(on).isNotNull()).withColumn("_missing", F.lit(True)))
    return (df.join(missing, on, "left")
            .withColumn(flag, F.coalesce("_missing", F.lit(False)))
            .drop("_missing"))


def orphan_checkins(t: ClubTables) -> DataFrame:
    """Check-ins (any status) whose person, club or activity does not exist."""
    df = t.checkins.select("checkin_id", "person_id", "club_id", "activity_id", "status")
    df = _exists_flag(df, t.people.select("person_id"), "person_id", "missing_person")
    df = _exists_flag(df, t.clubs.select("club_id"), "club_id", "missing_club")
    df = _exists_flag(df, t.activities.select("activity_id"), "activity_id", "missing_activity")
    return (df.filter(F.col("missing_person") | F.col("missing_club") | F.col("missing_activity"))
            .select("checkin_id", "person_id", "club_id", "activity_id", "status",
                    "missing_person", "missing_club", "missing_activity"))


ORPHAN_CHECKINS_SQL = """
SELECT checkin_id, person_id, club_id, activity_id, status,
       person_id NOT IN (SELECT person_id FROM people) AS missing_person,
       club_id NOT IN (SELECT club_id FROM clubs) AS missing_club,
       activity_id NOT IN (SELECT code_id FROM codes WHERE code_type = 'activity') AS missing_activity
FROM checkins
WHERE person_id NOT IN (SELECT person_id FROM people) OR club_id NOT IN (SELECT club_id FROM clubs)
   OR activity_id NOT IN (SELECT code_id FROM codes WHERE code_type = 'activity')
"""


def club_members_without_division(t: ClubTables) -> DataFrame:
    """Registered club members with no division of the club, and division
    members not registered at the division's club."""
    in_divisions = (t.memberships.select("person_id", "division_id")
                    .join(t.divisions.select("division_id", "club_id"), "division_id")
                    .select("club_id", "person_id").distinct())
    registered = t.club_members.select("club_id", "person_id").distinct()
    no_division = registered.join(in_divisions, ["club_id", "person_id"], "left_anti")
    not_registered = in_divisions.join(registered, ["club_id", "person_id"], "left_anti")
    return (no_division.select(F.lit("no_division").alias("side"), "club_id", "person_id")
            .unionByName(not_registered.select(F.lit("not_registered").alias("side"),
                                               "club_id", "person_id")))


CLUB_MEMBERS_WITHOUT_DIVISION_SQL = """
WITH md AS (
  SELECT DISTINCT d.club_id, m.person_id FROM memberships m JOIN divisions d ON d.division_id = m.division_id
), cm AS (SELECT DISTINCT club_id, person_id FROM club_members)
SELECT 'no_division' AS side, club_id, person_id FROM (SELECT * FROM cm EXCEPT SELECT * FROM md)
UNION ALL
SELECT 'not_registered' AS side, club_id, person_id FROM (SELECT * FROM md EXCEPT SELECT * FROM cm)
"""


def bridge_mismatches(t: ClubTables) -> DataFrame:
    """Divisions whose linked disciplines are not exactly their own discipline."""
    links = (t.discipline_divisions.select("division_id", "discipline_id").distinct()
             .groupBy("division_id")
             .agg(F.array_sort(F.collect_list("discipline_id")).alias("linked")))
    own = F.col("discipline_id")
    linked = F.coalesce(F.col("linked"), F.array().cast("array<bigint>"))
    return (t.divisions.select("division_id", "discipline_id")
            .join(links, "division_id", "left")
            .withColumn("linked", linked)
            .filter(~((F.size("linked") == 1) & (F.col("linked")[0] == own)))
            .withColumn("kind", F.when(F.size("linked") == 0, "missing")
                        .when(~F.array_contains("linked", own), "other").otherwise("extra")))


BRIDGE_MISMATCHES_SQL = """
WITH l AS (
  SELECT to_id AS division_id, list_sort(list(DISTINCT from_id)) AS linked
  FROM bridges WHERE link_type = 'discipline_division' GROUP BY to_id
)
SELECT d.division_id, d.discipline_id, coalesce(l.linked, []::BIGINT[]) AS linked,
       CASE WHEN l.linked IS NULL THEN 'missing'
            WHEN NOT list_contains(l.linked, d.discipline_id) THEN 'other' ELSE 'extra' END AS kind
FROM divisions d LEFT JOIN l ON l.division_id = d.division_id
WHERE NOT (l.linked IS NOT NULL AND len(l.linked) = 1 AND l.linked[1] = d.discipline_id)
"""


# References checked by the table health report: (table, column, parent
# table, parent key column, code type when the parent is the codes catalog).
REFERENCES = (
    ("divisions", "club_id", "clubs", "club_id", None),
    ("club_members", "club_id", "clubs", "club_id", None),
    ("checkins", "club_id", "clubs", "club_id", None),
    ("memberships", "person_id", "people", "person_id", None),
    ("club_members", "person_id", "people", "person_id", None),
    ("checkins", "person_id", "people", "person_id", None),
    ("event_attendance", "person_id", "people", "person_id", None),
    ("memberships", "division_id", "divisions", "division_id", None),
    ("event_divisions", "division_id", "divisions", "division_id", None),
    ("event_divisions", "event_id", "club_events", "event_id", None),
    ("event_attendance", "event_id", "club_events", "event_id", None),
    ("divisions", "discipline_id", "codes", "code_id", "discipline"),
    ("memberships", "role_id", "codes", "code_id", "role"),
    ("checkins", "activity_id", "codes", "code_id", "activity"),
)

CLUB_TABLES = ("codes", "clubs", "divisions", "bridges", "people", "memberships",
               "club_members", "checkins", "club_events", "event_divisions",
               "event_attendance")


# Columns that copies of a row share, whatever else they hold.
KEYS = {"codes": ("code_type", "code_id"), "bridges": ("link_type", "from_id", "to_id"),
        "memberships": ("person_id", "division_id", "role_id"), "club_members": ("club_id", "person_id"),
        "event_divisions": ("event_id", "division_id"), "event_attendance": ("event_id", "person_id"),
        "clubs": ("club_id",), "divisions": ("division_id",), "people": ("person_id",),
        "checkins": ("checkin_id",), "club_events": ("event_id",)}


def table_health(t: ClubTables, tables=CLUB_TABLES) -> DataFrame:
    """Per table: rows read, repeated rows (rows minus distinct rows) and rows
    with at least one non-null reference id naming no parent row.

    Rows are copies if their keys and two hashes of all their columns agree, so
    notes and other long texts are read but not moved.
    """
    parts = []
    for name in tables:
        df = t.table(name)
        # Hashes pass over NULLs, so where they are counts too.
        content = [*df.columns, *[F.col(c).isNull() for c in df.columns]]
        refs = {column for table, column, *_ in REFERENCES if table == name}
        cols = [*KEYS[name], "_hash", "_other"]
        df = df.select(*dict.fromkeys([*KEYS[name], *sorted(refs)]), F.xxhash64(*content).alias("_hash"),
                       F.hash(*content).alias("_other"))
        flags = []
        for table, column, parent, key, code_type in REFERENCES:
            if table != name:
                continue
            keys = t.table(parent)
            if code_type is not None:
                keys = keys.filter(F.col("code_type") == code_type)
            flag = f"_missing_{column}"
            df = _exists_flag(df, keys.select(key), column, flag)
            flags.append(F.col(flag))
        dangling = F.lit(False)
        for f in flags:
            dangling = dangling | f
        grouped = (df.groupBy(*cols)
                   .agg(F.count("*").alias("n"), F.count_if(dangling).alias("d")))
        parts.append(grouped.agg(
            F.lit(name).alias("table_name"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
            F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("repeated_rows"),
            F.coalesce(F.sum("d"), F.lit(0)).cast("long").alias("dangling_rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _table_health_sql() -> str:
    parts = []
    for name in CLUB_TABLES:
        missing = []
        for table, column, parent, key, code_type in REFERENCES:
            if table != name:
                continue
            where = f" WHERE code_type = '{code_type}'" if code_type else ""
            missing.append(f"({column} IS NOT NULL AND {column} NOT IN "
                           f"(SELECT {key} FROM {parent}{where}))")
        dangling = (f"(SELECT count(*) FROM {name} WHERE {' OR '.join(missing)})"
                    if missing else "0")
        parts.append(
            f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS rows, "
            f"(SELECT count(*) FROM {name}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) "
            f"AS repeated_rows, CAST({dangling} AS BIGINT) AS dangling_rows")
    return "\nUNION ALL\n".join(parts)


TABLE_HEALTH_SQL = _table_health_sql()

"""The season report for club boards: totals at four levels."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubpulse import params as P
from clubpulse.functions.expressions import (
    FINISHED, PLAYER_ROLE, PRESENT_MARKS, day_after, live, midnight_days_before, visible_person)
from clubpulse.session import checkpoint
from clubpulse.sources.tables import ClubTables

# Each level and the ids that tell its rows apart.
LEVELS = {"division": ("club_id", "discipline_id", "division_id"), "discipline": ("club_id", "discipline_id"),
          "club": ("club_id",), "all": ()}
ROW = ("level", "club_id", "discipline_id", "division_id")
FIGURES = ("players", "trained", "checkins", "events", "invited", "present")


def season_report(t: ClubTables, start, end) -> DataFrame:
    """Players, their training, and presence at finished events from ``start`` to
    ``end`` (whole days): per division, per discipline of a club, per club and
    overall.

    Someone in two divisions counts once in every row above them, so figures are
    not added up. Everything to be counted is put under the rows it belongs to
    and made distinct there; only then it is counted. The overall row is spread
    over all tasks until its last partial counts.
    """
    levels = F.explode(F.array(*[F.struct(F.lit(level).alias("level"), *[
        (F.col(c) if c in ids else F.lit(None).cast("long")).alias(c) for c in ROW[1:]])
        for level, ids in LEVELS.items()]))

    def under_rows(df: DataFrame, *what: str) -> DataFrame:
        """Distinct ``what`` under each row of the report, by division."""
        return df.join(t.divisions, "division_id").select(levels.alias("row"), *what).select(
            *[F.col("row")[c].alias(c) for c in ROW], *what).distinct()

    in_range = (F.col("ts") >= midnight_days_before(start, 0)) & (F.col("ts") < day_after(end))
    players = checkpoint(t.memberships.where(F.col("role_id") == PLAYER_ROLE).select("division_id", "person_id").distinct()
                         .join(t.people.where(visible_person()).select("person_id"), "person_id"))
    training = t.checkins.where(live() & in_range).groupBy("person_id").agg(F.count("*").alias("checkins"))
    links = (t.event_divisions.join(t.club_events.where((F.col("status") == FINISHED) & in_range).select("event_id"),
                                    "event_id").distinct())
    marks = t.event_attendance.groupBy("event_id", "person_id").agg(
        F.coalesce(F.bool_or(F.col("mark").isin(*PRESENT_MARKS)), F.lit(False)).alias("came"))
    invited = marks.join(links, "event_id").join(players, ["division_id", "person_id"])

    one, zero = F.lit(1).cast("long"), F.lit(0).cast("long")
    counted = [
        (t.divisions.select(levels.alias("row")).select("row.*").distinct(), {}),
        (under_rows(players, "person_id").join(training, "person_id", "left"),
         {"players": one, "trained": F.col("checkins").isNotNull().cast("long"), "checkins": F.coalesce("checkins", zero)}),
        (under_rows(links, "event_id"), {"events": one}),
        (under_rows(invited, "event_id", "person_id", "came"), {"invited": one, "present": F.col("came").cast("long")})]
    parts = [df.select(*ROW, *[figures.get(f, zero).alias(f) for f in FIGURES]) for df, figures in counted]
    return reduce(DataFrame.unionByName, parts).groupBy(*ROW).agg(*[F.sum(f).alias(f) for f in FIGURES])


def _level_sql(level: str, ids: tuple[str, ...]) -> str:
    row = ", ".join((f"d.{c}" if c in ids else "NULL::BIGINT") + f" AS {c}" for c in ROW[1:])
    return f"SELECT '{level}' AS level, {row}, d.division_id AS d FROM divisions d"


SEASON_REPORT_SQL = f"""
WITH g AS ({" UNION ALL ".join(_level_sql(*x) for x in LEVELS.items())}),
pl AS (
  SELECT DISTINCT m.division_id, m.person_id FROM memberships m JOIN people p ON p.person_id = m.person_id
  WHERE m.role_id = 1 AND p.status <> 6
), c AS (
  SELECT person_id, count(*) AS n FROM checkins
  WHERE status = 'A' AND CAST(ts AS DATE) BETWEEN DATE '{P.DAY_RANGE_START}' AND DATE '{P.DAY_RANGE_END}' GROUP BY person_id
), l AS (
  SELECT DISTINCT l.event_id, l.division_id FROM event_divisions l JOIN club_events e ON e.event_id = l.event_id
  WHERE e.status = 'F' AND CAST(e.ts AS DATE) BETWEEN DATE '{P.DAY_RANGE_START}' AND DATE '{P.DAY_RANGE_END}'
), p1 AS (
  SELECT level, club_id, discipline_id, g.division_id, count(*) AS players, count(n) AS trained, sum(coalesce(n, 0)) AS checkins
  FROM (SELECT DISTINCT g.* EXCLUDE (d), pl.person_id FROM g JOIN pl ON pl.division_id = g.d) g
  LEFT JOIN c ON c.person_id = g.person_id GROUP BY ALL
), e1 AS (
  SELECT level, club_id, discipline_id, g.division_id, count(DISTINCT l.event_id) AS events
  FROM g JOIN l ON l.division_id = g.d GROUP BY ALL
), i1 AS (
  SELECT level, club_id, discipline_id, g.division_id, count(DISTINCT (a.event_id, a.person_id)) AS invited,
         count(DISTINCT (a.event_id, a.person_id)) FILTER (WHERE a.mark IN ('P', 'PN')) AS present
  FROM g JOIN l ON l.division_id = g.d JOIN pl ON pl.division_id = l.division_id
  JOIN event_attendance a ON a.event_id = l.event_id AND a.person_id = pl.person_id GROUP BY ALL
), k AS (SELECT DISTINCT level, club_id, discipline_id, division_id FROM g)
SELECT k.*, coalesce(players, 0) AS players, coalesce(trained, 0) AS trained, CAST(coalesce(checkins, 0) AS BIGINT) AS checkins,
       coalesce(events, 0) AS events, coalesce(invited, 0) AS invited, coalesce(present, 0) AS present
FROM k {" ".join(f'''LEFT JOIN {x} ON {x}.level = k.level AND {x}.club_id IS NOT DISTINCT FROM k.club_id
  AND {x}.discipline_id IS NOT DISTINCT FROM k.discipline_id AND {x}.division_id IS NOT DISTINCT FROM k.division_id'''
  for x in ("p1", "e1", "i1"))}
"""

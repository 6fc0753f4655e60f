"""Rosters as of a past time, from the dated changes behind the memberships."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clubpulse import params as P
from clubpulse.functions.expressions import FINISHED, PLAYER_ROLE, PRESENT_MARKS, day_after
from clubpulse.sources.tables import ClubTables

MEMBERSHIP = ("division_id", "person_id", "role_id")


def membership_history(t: ClubTables, as_of) -> DataFrame:
    """Memberships active at the end of the day ``as_of``: since when without a
    break, and until when.

    A change sets the status from its time on, whenever it was entered; of
    several at one time the last entered holds. Only status 'A' is active.
    """
    changes = (t.table("membership_changes").groupBy(*MEMBERSHIP, "changed_at")
               .agg(F.max_by(F.struct("status"), "change_id")["status"].eqNullSafe("A").alias("active")))
    past = F.col("changed_at") < day_after(as_of)
    ended = F.max(F.when(past & ~F.col("active"), F.col("changed_at"))).over(Window.partitionBy(*MEMBERSHIP))
    unbroken = past & F.col("active") & (F.col("ended").isNull() | (F.col("changed_at") > F.col("ended")))
    return (changes.withColumn("ended", ended).groupBy(*MEMBERSHIP)
            .agg(F.min(F.when(unbroken, F.col("changed_at"))).alias("since"),
                 F.min(F.when(~past & ~F.col("active"), F.col("changed_at"))).alias("until"))
            .filter(F.col("since").isNotNull()))


MEMBERSHIP_HISTORY_SQL = f"""
WITH c AS (
  SELECT * FROM membership_changes
  QUALIFY row_number() OVER (PARTITION BY person_id, division_id, role_id, changed_at ORDER BY change_id DESC) = 1
), s AS (
  SELECT *, coalesce(status = 'A', false) AS active,
         coalesce(lag(coalesce(status = 'A', false)) OVER w, false) AS was_active
  FROM c WINDOW w AS (PARTITION BY person_id, division_id, role_id ORDER BY changed_at)
), runs AS (
  SELECT division_id, person_id, role_id, changed_at AS since,
         (SELECT min(e.changed_at) FROM s e WHERE e.person_id = s.person_id AND e.division_id = s.division_id
            AND e.role_id = s.role_id AND NOT e.active AND e.changed_at > s.changed_at) AS until
  FROM s WHERE active AND NOT was_active
)
SELECT * FROM runs
WHERE since < TIMESTAMP '{P.day_after()}' AND (until IS NULL OR until >= TIMESTAMP '{P.day_after()}')
"""


def memberships_at(t: ClubTables, asked: DataFrame) -> DataFrame:
    """For rows of ``asked`` (person_id, division_id, ``at`` and others), each
    membership of the person in the division with ``active``: its status at that
    time by the latest change so far, of several at one time the last entered.

    Changes and questions of a membership are put in one order in time, and each
    question takes the change before it. So no question meets every change.
    """
    changes = t.table("membership_changes")
    held = changes.select(*MEMBERSHIP).distinct()
    questions = asked.join(held, ["person_id", "division_id"]).withColumn("asks", F.lit(True))
    answers = changes.select(*MEMBERSHIP, F.col("changed_at").alias("at"), "change_id",
                             F.col("status").eqNullSafe("A").alias("status_active"), F.lit(False).alias("asks"))
    so_far = (Window.partitionBy(*MEMBERSHIP).orderBy("at", "asks", "change_id")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (questions.unionByName(answers, allowMissingColumns=True)
            .withColumn("active", F.coalesce(F.last("status_active", ignorenulls=True).over(so_far), F.lit(False)))
            .where("asks").drop("asks", "change_id", "status_active"))


def event_eligibility(t: ClubTables) -> DataFrame:
    """Everyone on the list of a finished event: whether they were a member, or a
    player, of an invited division at the time of the event, and whether they
    came. ``division_id`` is the lowest such division."""
    events = (t.club_events.where((F.col("status") == FINISHED) & F.col("ts").isNotNull())
              .select("event_id", F.col("ts").alias("at")))
    pairs = (t.event_attendance.join(events, "event_id").groupBy("event_id", "person_id", "at")
             .agg(F.coalesce(F.bool_or(F.col("mark").isin(*PRESENT_MARKS)), F.lit(False)).alias("present")))
    asked = pairs.drop("present").join(t.event_divisions.distinct(), "event_id")
    members = (memberships_at(t, asked).where("active").groupBy("event_id", "person_id")
               .agg(F.min("division_id").alias("division_id"),
                    F.bool_or(F.col("role_id") == PLAYER_ROLE).alias("player")))
    return pairs.join(members, ["event_id", "person_id"], "left").select(
        "event_id", "person_id", F.col("division_id").isNotNull().alias("member"),
        F.coalesce("player", F.lit(False)).alias("player"), "division_id", "present")


EVENT_ELIGIBILITY_SQL = """
WITH p AS (
  SELECT a.event_id, a.person_id, e.ts, coalesce(bool_or(a.mark IN ('P', 'PN')), false) AS present
  FROM event_attendance a JOIN club_events e ON e.event_id = a.event_id
  WHERE e.status = 'F' AND e.ts IS NOT NULL GROUP BY ALL
), m AS (
  SELECT p.event_id, p.person_id, c.division_id, c.role_id,
         arg_max(coalesce(c.status = 'A', false), (c.changed_at, c.change_id)) AS active
  FROM p JOIN (SELECT DISTINCT * FROM event_divisions) l ON l.event_id = p.event_id
  JOIN membership_changes c ON c.person_id = p.person_id AND c.division_id = l.division_id AND c.changed_at <= p.ts
  GROUP BY ALL
), a AS (
  SELECT event_id, person_id, min(division_id) AS division_id, bool_or(role_id = 1) AS player
  FROM m WHERE active GROUP BY ALL
)
SELECT p.event_id, p.person_id, a.division_id IS NOT NULL AS member, coalesce(a.player, false) AS player,
       a.division_id, p.present
FROM p LEFT JOIN a ON a.event_id = p.event_id AND a.person_id = p.person_id
"""

"""People who train together: pairs with check-ins at the same club and
activity within a short time of each other on many days.

Check-ins are first reduced to one row per person, club, activity and time
slot (slot length = the window) holding the slot's earliest and latest time.
Two people can only be within the window in the same or adjacent slots, and
for adjacent slots the closest pair of times is the later slot's earliest
against the earlier slot's latest, so an equi-join on the slot key is exact
and never compares check-ins hours apart. Each slot meets itself and the one
after it, which finds every pair whoever came first. A slot with thousands of
people is dealt to several tasks. People with fewer training days than the
threshold are dropped first, which is also exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clubpulse.functions.expressions import live
from clubpulse.functions.joins import dealt_join
from clubpulse.session import checkpoint
from clubpulse.sources.tables import ClubTables


def training_partners(t: ClubTables, window_minutes: int = 30, min_days: int = 5) -> DataFrame:
    """Pairs of people with live check-ins at the same club and activity at most ``window_minutes``
    apart on at least ``min_days`` distinct days."""
    w = int(window_minutes)
    minute_of_day = F.hour("ts") * 60 + F.minute("ts")
    # Slots are numbered over all days. One number after each day stays unused, so
    # that the last slot of a day isn't adjacent to the first of the next.
    numbers_a_day = 1439 // w + 2
    slot = F.unix_date(F.to_date("ts")).cast("long") * numbers_a_day + F.floor(minute_of_day / w)
    slots = (t.checkins.filter(live())
             .groupBy("person_id", "club_id", "activity_id", slot.alias("slot"))
             .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))
    # Someone with fewer training days at a club and activity than min_days
    # cannot share min_days days with anyone there, so they leave before the
    # pairwise join.
    place = Window.partitionBy("person_id", "club_id", "activity_id")
    regulars = (slots.withColumn("nth_day", F.dense_rank().over(place.orderBy(F.to_date("first_ts"))))
                .withColumn("days", F.max("nth_day").over(place))
                .filter(F.col("days") >= int(min_days)).drop("nth_day", "days"))
    # The join reads them twice on each side, to find busy slots and for the pairs.
    regulars = checkpoint(regulars)
    a = regulars.select(F.col("person_id").alias("person_a"), "club_id", "activity_id", "slot",
                        F.col("last_ts").alias("a_last"))
    b = (regulars.withColumn("later", F.explode(F.array(F.lit(0), F.lit(1))))
         .select(F.col("person_id").alias("person_b"), "club_id", "activity_id",
                 (F.col("slot") - F.col("later")).alias("slot"), "later", F.col("first_ts").alias("b_first")))
    window = F.make_dt_interval(mins=F.lit(w))
    together = (F.when(F.col("later") == 0, F.col("person_a") < F.col("person_b"))
                .otherwise((F.col("person_a") != F.col("person_b")) & (F.col("b_first") <= F.col("a_last") + window)))
    pair = ["person_a", "person_b", "club_id", "activity_id"]
    shared = (dealt_join(a, b, ["club_id", "activity_id", "slot"], "person_a", "person_b").filter(together)
              .select(F.least("person_a", "person_b").alias("person_a"), F.greatest("person_a", "person_b").alias("person_b"),
                      "club_id", "activity_id", F.to_date("b_first").alias("day"))
              .distinct())
    return (shared.groupBy(*pair)
            .agg(F.count("*").alias("shared_days"), F.min("day").alias("first_day"),
                 F.max("day").alias("last_day"))
            .filter(F.col("shared_days") >= int(min_days)))


TRAINING_PARTNERS_SQL = """
WITH c AS (SELECT person_id, club_id, activity_id, ts, CAST(ts AS DATE) AS day FROM checkins WHERE status = 'A'),
d AS (
  SELECT DISTINCT a.person_id AS person_a, b.person_id AS person_b, a.club_id, a.activity_id, a.day
  FROM c a JOIN c b ON a.club_id = b.club_id AND a.activity_id = b.activity_id AND a.day = b.day
   AND a.person_id < b.person_id AND abs(epoch(a.ts) - epoch(b.ts)) <= 30 * 60
)
SELECT person_a, person_b, club_id, activity_id, count(*) AS shared_days, min(day) AS first_day,
       max(day) AS last_day
FROM d GROUP BY ALL HAVING count(*) >= 5
"""

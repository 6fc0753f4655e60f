"""Approximate dashboards over all history.

Distinct counts use mergeable HLL sketches (Apache DataSketches, built into
Spark), and exact counts for small groups; quantiles use Spark's
``percentile_approx`` with a rank error far below what dashboards need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubpulse.functions.expressions import day_after, iso_week_id, live, midnight_days_before
from clubpulse.sources.tables import ClubTables

# 2^14 sketch buckets: about 0.8% relative standard error on large groups,
# and nearly exact (list and set modes) on small ones.
HLL_LG_K = 14

# Distinct counts below this are exact.
EXACT_BELOW = 100

# percentile_approx accuracy: rank error at most 1 / accuracy of the count.
QUANTILE_ACCURACY = 10_000


def approx_distinct_members(t: ClubTables) -> DataFrame:
    """Per club and ISO week: exact live check-ins and an HLL estimate of distinct people.

    Groups that the sketch puts near or below ``EXACT_BELOW`` people are counted
    exactly; they hold few check-ins of few people each."""
    weeks = t.checkins.filter(live()).select("club_id", iso_week_id("ts").alias("week_id"), "person_id")
    sketched = (weeks.groupBy("club_id", "week_id")
                .agg(F.count("*").alias("checkins"),
                     F.hll_sketch_estimate(F.hll_sketch_agg("person_id", HLL_LG_K))
                     .cast("double").alias("estimate")))
    small = sketched.filter(F.col("estimate") < 1.2 * EXACT_BELOW).select("club_id", "week_id")
    exact = (weeks.join(small, ["club_id", "week_id"], "left_semi").groupBy("club_id", "week_id")
             .agg(F.count_distinct("person_id").cast("double").alias("people")))
    return (sketched.join(exact, ["club_id", "week_id"], "left")
            .select("club_id", "week_id", "checkins", F.coalesce("people", "estimate").alias("approx_people")))


def weekly_people_sketches(t: ClubTables) -> DataFrame:
    """The per club and week sketches themselves, to store and merge later
    (``hll_union_agg``) into any coarser period without rescanning check-ins."""
    return (t.checkins.filter(live())
            .groupBy("club_id", iso_week_id("ts").alias("week_id"))
            .agg(F.hll_sketch_agg("person_id", HLL_LG_K).alias("people_sketch")))


def checkin_time_quantiles(t: ClubTables) -> DataFrame:
    """Approximate median and 90th percentile of the minute of day of live check-ins."""
    minute = (F.hour("ts") * 60 + F.minute("ts")).alias("minute")
    q = F.percentile_approx("minute", [0.5, 0.9], QUANTILE_ACCURACY)
    return (t.checkins.filter(live()).select("club_id", "activity_id", minute)
            .groupBy("club_id", "activity_id")
            .agg(F.count("*").alias("n"), q.alias("q"))
            .select("club_id", "activity_id", "n", F.col("q")[0].cast("double").alias("p50_minute"),
                    F.col("q")[1].cast("double").alias("p90_minute")))


def approx_top_people(t: ClubTables, as_of, days: int = 90, share: float = 0.01) -> DataFrame:
    """People holding at least ``share`` of their club's live check-ins in the window.

    Counts per (club, person) come from a partially aggregated group-by, so a
    heavy user costs one row per task before the shuffle; the counts are
    exact, which is within any error the report allows.
    """
    window = t.checkins.filter(live() & (F.col("ts") >= midnight_days_before(as_of, days))
                               & (F.col("ts") < day_after(as_of)))
    per_person = window.groupBy("club_id", "person_id").agg(F.count("*").alias("c"))
    totals = per_person.groupBy("club_id").agg(F.sum("c").alias("total"))
    return (per_person.join(totals, "club_id")
            .filter(F.col("c") >= F.lit(share) * F.col("total"))
            .select("club_id", "person_id", F.col("c").cast("double").alias("approx_checkins")))

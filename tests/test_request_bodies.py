"""Request bodies and times that are easily misread. All are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clubpulse.operators.approx import approx_distinct_members
from clubpulse.operators.checkins import player_activity


def test_search_takes_a_backslash_as_it_is(spark, golden):
    assert player_activity(golden, 1, "2026-02-10", search="a\\b").count() == 0
    assert player_activity(golden, 1, "2026-02-10", search="\\").count() == 0


def test_small_groups_are_counted_exactly(spark):
    class Tables:
        checkins = (spark.range(99 * 3000).select(
            F.floor(F.col("id") / 99).cast("long").alias("club_id"), (F.col("id") * 7919).alias("person_id"),
            F.lit(dt.datetime(2026, 1, 5, 9)).cast("timestamp_ntz").alias("ts"), F.lit("A").alias("status")))
    assert approx_distinct_members(Tables).filter("approx_people != 99").count() == 0

"""Approximate reports within their error bounds, and held-out model accuracy."""

import os
from collections import defaultdict

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from clubpulse.functions.expressions import iso_week_id
from clubpulse.operators import approx, models
from clubpulse.sources.tables import ClubTables


@pytest.fixture(scope="module")
def tables(spark, odd_dir):
    return ClubTables.read(spark, odd_dir)


def test_distinct_members_within_bounds(tables):
    exact = {(r[0], r[1]): r[2] for r in tables.checkins.filter("status = 'A'")
             .groupBy("club_id", iso_week_id("ts")).agg(F.count_distinct("person_id")).collect()}
    got = {(r["club_id"], r["week_id"]): r["approx_people"]
           for r in approx.approx_distinct_members(tables).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        if n < 100:
            assert got[key] == n
        else:
            assert abs(got[key] - n) <= 0.05 * n


def test_time_quantiles_rank_error(tables):
    minutes = defaultdict(list)
    for r in tables.checkins.filter("status = 'A'").select(
            "club_id", "activity_id", (F.hour("ts") * 60 + F.minute("ts")).alias("m")).collect():
        minutes[(r[0], r[1])].append(r[2])
    for r in approx.checkin_time_quantiles(tables).collect():
        values = minutes[(r["club_id"], r["activity_id"])]
        n = len(values)
        assert r["n"] == n
        for q, v in ((0.5, r["p50_minute"]), (0.9, r["p90_minute"])):
            assert v in values
            assert sum(x <= v for x in values) >= (q - 0.01) * n
            assert sum(x < v for x in values) <= (q + 0.01) * n


def test_top_people_bounds(tables):
    import datetime as dt
    from clubpulse.functions.expressions import day_after, midnight_days_before
    as_of = dt.date(2026, 2, 10)
    window = tables.checkins.filter(
        (F.col("status") == "A") & (F.col("ts") >= midnight_days_before(as_of, 90))
        & (F.col("ts") < day_after(as_of)))
    counts = {(r[0], r[1]): r[2] for r in window.groupBy("club_id", "person_id").count().collect()}
    totals = defaultdict(int)
    for (club, _), c in counts.items():
        totals[club] += c
    got = {(r["club_id"], r["person_id"]): r["approx_checkins"]
           for r in approx.approx_top_people(tables, as_of).collect()}
    for key, c in counts.items():
        if c >= 0.01 * totals[key[0]]:
            assert key in got and abs(got[key] - c) <= 0.05 * c
        if c < 0.005 * totals[key[0]]:
            assert key not in got


def _auc(df, score):
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol="label")
    return evaluator.evaluate(df)


def test_churn_risk_held_out_auc(spark, data_root):
    t = ClubTables.read(spark, os.path.join(data_root, "sf0.1"))
    scored = models.churn_risk(t, "2025-12-01")
    labels = models.churn_labels(t, "2025-12-01")
    joined = labels.join(scored, ["person_id", "activity_id"], "left")
    assert joined.filter("risk IS NULL").count() == 0
    assert scored.count() == labels.count()
    assert scored.filter("risk < 0 OR risk > 1").count() == 0
    assert _auc(joined, "risk") >= 0.66


def test_no_show_held_out_auc(spark, data_root):
    t = ClubTables.read(spark, os.path.join(data_root, "sf0.1"))
    scored = models.no_show_prediction(t, "2025-11-01")
    labels = models.no_show_labels(t, "2025-11-01")
    joined = labels.join(scored, ["event_id", "person_id"], "left")
    assert joined.filter("p_present IS NULL").count() == 0
    assert scored.count() == labels.count()
    assert _auc(joined, "p_present") >= 0.60


def test_forecast_covers_next_four_weeks(tables):
    df = models.weekly_checkin_forecast(tables, "2026-02-10")
    weeks = sorted({r["week_id"] for r in df.collect()})
    assert weeks == [202608, 202609, 202610, 202611]
    assert df.filter("forecast < 0").count() == 0


def test_forecast_equals_recent_mean(tables):
    import datetime as dt

    import numpy as np

    as_of = dt.date(2026, 2, 10)
    monday = as_of - dt.timedelta(days=as_of.weekday())
    first = monday - dt.timedelta(weeks=12)
    series = defaultdict(lambda: [0] * 12)
    for r in tables.checkins.filter(
            (F.col("status") == "A") & (F.col("ts") >= F.lit(str(first)).cast("timestamp_ntz"))
            & (F.col("ts") < F.lit(str(monday)).cast("timestamp_ntz"))).collect():
        week = (r["ts"].date() - first).days // 7
        series[(r["club_id"], r["activity_id"])][week] += 1
    got = {(r["club_id"], r["activity_id"], r["week_start"]): r for r in
           models.weekly_checkin_forecast(tables, as_of).collect()}
    assert len(got) == 4 * len(series)
    for (club, activity), ys in series.items():
        slope = np.polyfit(np.arange(12), np.array(ys, dtype=float), 1)[0]
        for h in range(1, 5):
            row = got[(club, activity, monday + dt.timedelta(weeks=h))]
            assert abs(row["forecast"] - sum(ys) / 12) < 1e-9
            assert abs(row["trend"] - slope) < 1e-6


def test_forecast_held_out_error(spark, data_root):
    from clubpulse.functions.expressions import week_monday
    t = ClubTables.read(spark, os.path.join(data_root, "sf0.1"))
    actual = (t.checkins.filter("status = 'A'")
              .groupBy("club_id", "activity_id", week_monday("ts").alias("week_start")).count())
    forecast = models.weekly_checkin_forecast(t, "2025-11-03")
    joined = forecast.join(actual, ["club_id", "activity_id", "week_start"], "left").na.fill(
        0, ["count"])
    err = joined.agg(F.sum(F.abs(F.col("forecast") - F.col("count"))) / F.sum("count")).first()[0]
    assert err < 0.25


@pytest.mark.parametrize("name,columns", [
    ("approx_distinct_members", "club_id:bigint,week_id:int,checkins:bigint,approx_people:double"),
    ("checkin_time_quantiles",
     "club_id:bigint,activity_id:bigint,n:bigint,p50_minute:double,p90_minute:double"),
    ("approx_top_people", "club_id:bigint,person_id:bigint,approx_checkins:double"),
    ("weekly_checkin_forecast",
     "club_id:bigint,activity_id:bigint,week_id:int,week_start:date,forecast:double,trend:double"),
])
def test_output_columns(spark, small_dir, name, columns):
    from clubpulse.plans import reports
    schema = getattr(reports, name)(spark, small_dir).schema
    assert ",".join(f"{f.name}:{f.dataType.simpleString()}" for f in schema.fields) == columns


def test_model_output_columns(spark, small_dir):
    t = ClubTables.read(spark, small_dir)
    churn = models.churn_risk(t, "2025-12-01").schema
    assert [(f.name, f.dataType.simpleString()) for f in churn.fields] == [
        ("person_id", "bigint"), ("activity_id", "bigint"), ("risk", "double")]
    no_show = models.no_show_prediction(t, "2025-11-01").schema
    assert [(f.name, f.dataType.simpleString()) for f in no_show.fields] == [
        ("event_id", "bigint"), ("person_id", "bigint"), ("p_present", "double")]


def test_weekly_sketches_merge_into_club_totals(tables):
    sketches = approx.weekly_people_sketches(tables)
    merged = {r[0]: r[1] for r in sketches.groupBy("club_id").agg(
        F.hll_sketch_estimate(F.hll_union_agg("people_sketch"))).collect()}
    exact = {r[0]: r[1] for r in tables.checkins.filter("status = 'A'").groupBy("club_id")
             .agg(F.count_distinct("person_id")).collect()}
    assert set(merged) == set(exact)
    for club, n in exact.items():
        assert abs(merged[club] - n) <= max(0.05 * n, 0 if n < 100 else 1)

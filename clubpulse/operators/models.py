"""Predictive reports: churn risk, event no-shows and weekly forecasts.

Models are Spark ML pipelines trained on examples cut at earlier dates, so
training only sees rows dated before the prediction cutoff. Features are
aggregates computed with DataFrame jobs; daily counts are built first so
each example date re-reads a compact table, not raw check-ins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubpulse.functions.expressions import (
    FINISHED, PLAYER_ROLE, PRESENT_MARKS, as_date, date_lit, iso_week_id, live, ts_lit,
    week_monday)
from clubpulse.session import checkpoint
from clubpulse.sources.tables import ClubTables

ACTIVE_DAYS = 56
HORIZON_DAYS = 28

# Earlier dates that the models learn from, by default.
TRAINING_CUTS = 4


def _fit_predict(train: DataFrame, score: DataFrame, features: list[str],
                 out: str) -> DataFrame:
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="raw", handleInvalid="keep"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=20, regParam=0.01),
    ])
    model = pipeline.fit(train)
    return (model.transform(score)
            .withColumn(out, vector_to_array("probability")[1])
            .drop("raw", "features", "rawPrediction", "probability", "prediction"))


# --------------------------------------------------------------------------
# Churn risk.

def _daily_checkins(t: ClubTables, before: dt.date) -> DataFrame:
    return (t.checkins.filter(live() & (F.col("ts") < ts_lit(before)))
            .groupBy("person_id", "activity_id", F.to_date("ts").alias("day"))
            .agg(F.count("*").alias("n")))


def _churn_examples(daily: DataFrame, cut: dt.date, with_label: bool) -> DataFrame:
    d = date_lit(cut)
    age = F.datediff(d, F.col("day"))
    past = daily.filter(F.col("day") < d)
    feats = (past.groupBy("person_id", "activity_id")
             .agg(F.sum(F.when(age <= 7, F.col("n"))).alias("n7"),
                  F.sum(F.when(age <= 14, F.col("n"))).alias("n14"),
                  F.sum(F.when(age <= 28, F.col("n"))).alias("n28"),
                  F.sum(F.when(age <= ACTIVE_DAYS, F.col("n"))).alias("n56"),
                  F.count_if(age <= ACTIVE_DAYS).alias("days56"),
                  F.min(age).alias("recency"), F.max(age).alias("tenure"),
                  F.sum("n").alias("total"))
             .filter(F.col("n56") > 0)
             .na.fill(0, ["n7", "n14", "n28"])
             .withColumn("log_total", F.log1p("total"))
             .withColumn("cut", d))
    if not with_label:
        return feats
    future = (daily.filter((F.col("day") >= d) & (F.col("day") < F.date_add(d, HORIZON_DAYS)))
              .select("person_id", "activity_id").distinct().withColumn("back", F.lit(1)))
    return (feats.join(future, ["person_id", "activity_id"], "left")
            .withColumn("label", F.when(F.col("back").isNull(), 1.0).otherwise(0.0))
            .drop("back"))


CHURN_FEATURES = ["n7", "n14", "n28", "n56", "days56", "recency", "tenure", "log_total"]


def churn_risk(t: ClubTables, cutoff, training_cuts: int = TRAINING_CUTS) -> DataFrame:
    """Risk that a recently active (person, activity) pair has no live
    check-in in the four weeks from ``cutoff``.

    Trained on pairs active before earlier cut dates whose four-week outcome
    lies entirely before ``cutoff``; scored on pairs with a live check-in in
    the 56 days before ``cutoff``. ``training_cuts`` bounds the labelled rows:
    only the latest that many four-week periods are learned from.
    """
    cutoff = as_date(cutoff)
    daily = checkpoint(_daily_checkins(t, cutoff))
    train = None
    for k in range(1, training_cuts + 1):
        part = _churn_examples(daily, cutoff - dt.timedelta(days=HORIZON_DAYS * k), True)
        train = part if train is None else train.unionByName(part)
    score = _churn_examples(daily, cutoff, False)
    scored = _fit_predict(train, score, CHURN_FEATURES, "risk")
    return scored.select("person_id", "activity_id", "risk")


def churn_labels(t: ClubTables, cutoff) -> DataFrame:
    """The outcome churn_risk predicts, for evaluation only: 1 when the pair
    has no live check-in in the 28 days from ``cutoff``."""
    cutoff = as_date(cutoff)
    active = (t.checkins.filter(live() & (F.col("ts") < ts_lit(cutoff))
                                & (F.col("ts") >= ts_lit(cutoff - dt.timedelta(days=ACTIVE_DAYS))))
              .select("person_id", "activity_id").distinct())
    back = (t.checkins.filter(live() & (F.col("ts") >= ts_lit(cutoff))
                              & (F.col("ts") < ts_lit(cutoff + dt.timedelta(days=HORIZON_DAYS))))
            .select("person_id", "activity_id").distinct().withColumn("back", F.lit(1)))
    return (active.join(back, ["person_id", "activity_id"], "left")
            .select("person_id", "activity_id",
                    F.when(F.col("back").isNull(), 1.0).otherwise(0.0).alias("label")))


# --------------------------------------------------------------------------
# No-show prediction.

def _event_pairs(t: ClubTables, start: dt.date | None, end: dt.date) -> DataFrame:
    """(event, person, ts, present) for finished events in [start, end); present
    when the pair's lowest mark (NULL first) is P or PN."""
    ev = t.club_events.filter((F.col("status") == FINISHED) & (F.col("ts") < ts_lit(end)))
    if start is not None:
        ev = ev.filter(F.col("ts") >= ts_lit(start))
    lowest = F.when(F.count_if(F.col("mark").isNull()) > 0, F.lit(None)).otherwise(F.min("mark"))
    return (t.event_attendance.join(ev.select("event_id", "ts"), "event_id")
            .groupBy("event_id", "person_id", "ts").agg(lowest.alias("mark"))
            .withColumn("present", F.coalesce(F.col("mark").isin(*PRESENT_MARKS), F.lit(False))
                        .cast("double")))


def _person_history(pairs: DataFrame, cut: dt.date) -> DataFrame:
    d = ts_lit(cut)
    recent = F.col("ts") >= ts_lit(cut - dt.timedelta(days=90))
    return (pairs.filter(F.col("ts") < d).groupBy("person_id")
            .agg(F.count("*").alias("prior_n"), F.sum("present").alias("prior_present"),
                 F.count_if(recent).alias("recent_n"),
                 F.sum(F.when(recent, F.col("present"))).alias("recent_present"),
                 F.count_if(F.col("mark").isNull() | ~F.col("mark").isin("P", "PN", "A", "AA"))
                 .alias("prior_unmarked")))


def _no_show_examples(t: ClubTables, pairs: DataFrame, cut: dt.date, days: int) -> DataFrame:
    target = pairs.filter((F.col("ts") >= ts_lit(cut))
                          & (F.col("ts") < ts_lit(cut + dt.timedelta(days=days))))
    members = (t.memberships.groupBy("person_id")
               .agg(F.count_if(F.col("role_id") == PLAYER_ROLE).alias("player_rows"),
                    F.count("*").alias("membership_rows")))
    people = t.people.select("person_id", F.coalesce(F.col("status"), F.lit(-1))
                             .cast("double").alias("person_status"))
    # Smoothed presence rates: a person with no history gets the prior 0.5.
    return (target.join(_person_history(pairs, cut), "person_id", "left")
            .join(members, "person_id", "left").join(people, "person_id", "left")
            .na.fill(0, ["prior_n", "prior_present", "recent_n", "recent_present",
                         "prior_unmarked", "player_rows", "membership_rows"])
            .na.fill(-1.0, ["person_status"])
            .withColumn("rate", (F.col("prior_present") + 1) / (F.col("prior_n") + 2))
            .withColumn("recent_rate", (F.col("recent_present") + 1) / (F.col("recent_n") + 2))
            .withColumn("log_n", F.log1p("prior_n"))
            .withColumn("label", F.col("present")))


NO_SHOW_FEATURES = ["rate", "recent_rate", "log_n", "prior_unmarked", "player_rows",
                    "membership_rows", "person_status"]


def no_show_prediction(t: ClubTables, cutoff, days: int = 56,
                       training_cuts: int = TRAINING_CUTS) -> DataFrame:
    """Probability that each invited pair of finished events in
    [cutoff, cutoff + days) turns up, from attendance marks of events before
    ``cutoff`` plus memberships and people. ``training_cuts`` bounds the
    labelled rows: only the latest that many periods of ``days`` are learned
    from."""
    cutoff = as_date(cutoff)
    pairs = checkpoint(_event_pairs(t, None, cutoff + dt.timedelta(days=days)))
    history = pairs.filter(F.col("ts") < ts_lit(cutoff))
    train = None
    for k in range(1, training_cuts + 1):
        part = _no_show_examples(t, history, cutoff - dt.timedelta(days=days * k), days)
        train = part if train is None else train.unionByName(part)
    score = _no_show_examples(t, pairs, cutoff, days)
    scored = _fit_predict(train, score.drop("label"), NO_SHOW_FEATURES, "p_present")
    return scored.select("event_id", "person_id", "p_present")


def no_show_labels(t: ClubTables, cutoff, days: int = 56) -> DataFrame:
    """The outcome no_show_prediction predicts, for evaluation only."""
    cutoff = as_date(cutoff)
    return (_event_pairs(t, cutoff, cutoff + dt.timedelta(days=days))
            .select("event_id", "person_id", F.col("present").alias("label")))


# --------------------------------------------------------------------------
# Weekly forecast.

def weekly_checkin_forecast(t: ClubTables, as_of, history_weeks: int = 12,
                            horizon_weeks: int = 4) -> DataFrame:
    """Forecast live check-ins per club and activity for the ISO weeks after
    ``as_of``'s week: the mean of the last ``history_weeks`` complete weeks
    (empty weeks count as 0).

    On held-out weeks this level forecast had a lower weighted absolute
    error than a least-squares trend through the same weeks, which chases
    week-to-week noise; ``trend`` keeps that fitted slope for inspection.
    """
    as_of = as_date(as_of)
    this_monday = as_of - dt.timedelta(days=as_of.weekday())
    first = this_monday - dt.timedelta(weeks=history_weeks)
    counts = (t.checkins.filter(live() & (F.col("ts") >= ts_lit(first))
                                & (F.col("ts") < ts_lit(this_monday)))
              .groupBy("club_id", "activity_id", week_monday("ts").alias("monday"))
              .agg(F.count("*").alias("n")))
    pairs = counts.select("club_id", "activity_id").distinct()
    grid = pairs.withColumn("x", F.explode(F.sequence(F.lit(0), F.lit(history_weeks - 1))))
    grid = grid.withColumn("monday", F.date_add(date_lit(first), F.col("x") * 7))
    series = (grid.join(counts, ["club_id", "activity_id", "monday"], "left")
              .withColumn("y", F.coalesce(F.col("n"), F.lit(0)).cast("double")))
    fit = (series.groupBy("club_id", "activity_id")
           .agg(F.avg("y").alias("level"),
                F.coalesce(F.regr_slope("y", "x"), F.lit(0.0)).alias("trend")))
    ahead = fit.withColumn("h", F.explode(F.sequence(F.lit(1), F.lit(horizon_weeks))))
    week_start = F.date_add(date_lit(this_monday), F.col("h") * 7)
    return ahead.select("club_id", "activity_id", iso_week_id(week_start).alias("week_id"),
                        week_start.alias("week_start"), F.col("level").alias("forecast"),
                        "trend")

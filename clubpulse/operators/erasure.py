"""Erase the personal data of people who ask for it, without changing any attendance figure."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clubpulse.functions.expressions import fold_trimmed
from clubpulse.operators.identity import identifier_values
from clubpulse.session import checkpoint
from clubpulse.sources import requests as R
from clubpulse.sources.tables import ClubTables

# What stays in the record of an erased person.
KEPT = ("person_id", "status")


class Erasure(NamedTuple):
    """How much was erased for each person, and the tables without it."""
    report: DataFrame
    tables: dict[str, DataFrame]


def _without(body: Column, key: str) -> Column:
    """A JSON object with an empty text under ``key`` and all else as it is."""
    fields = F.parse_json(body).cast("map<string,variant>")
    return F.to_json(F.transform_values(fields, lambda k, v: F.when(k == key, F.parse_json(F.lit('""'))).otherwise(v)))


def erase_people(t: ClubTables, asked: DataFrame) -> Erasure:
    """Erase the people in ``asked`` (column ``person_id``) from their own records,
    the notes of their check-ins and the request log.

    Records keep their id and status. In the log, the notes of check-in requests
    for these people are emptied, and login identifiers that are one of theirs
    (in any case, with or without accents and outer spaces). Bodies that cannot be
    read may name anyone, so all of them are emptied. No row disappears, and what
    a replay of the log does stays the same.

    The report counts notes, requests with notes and logins for each person; an
    identifier that several of them have counts for each.
    """
    people = t.people.join(asked.select("person_id").distinct(), "person_id", "left_semi")
    ids = checkpoint(people.select("person_id")).withColumn("erased", F.lit(True))

    written = F.coalesce(F.col("note") != "", F.lit(False))
    noted = t.checkins.where(written).join(ids, "person_id", "left_semi").groupBy("person_id").agg(
        F.count("*").alias("notes"))
    log = checkpoint(R.with_parse_status(t.api_requests))
    requested = (R.route_requests(log, R.CHECKIN).where(written).select("request_id", "person_id").distinct()
                 .join(ids, "person_id", "left_semi"))
    logins = (R.route_requests(log, R.LOGIN).select("request_id", fold_trimmed("identifier").alias("value")).distinct()
              .join(identifier_values(people).select("value", "person_id").distinct(), "value")
              .select("request_id", "person_id"))
    found = checkpoint(requested.withColumn("key", F.lit("note")).unionByName(logins.withColumn("key", F.lit("identifier"))))
    counts = found.groupBy("person_id").agg(F.count_if(F.col("key") == "note").alias("log_notes"),
                                            F.count_if(F.col("key") == "identifier").alias("logins"))
    zero = F.lit(0).cast("long")
    report = ids.join(noted, "person_id", "left").join(counts, "person_id", "left").select(
        "person_id", *[F.coalesce(c, zero).alias(c) for c in ("notes", "log_notes", "logins")])

    def emptied(table: DataFrame, columns: list[str]) -> DataFrame:
        marked = table.join(ids, "person_id", "left")
        return marked.select(*[F.when(F.col("erased").isNull(), F.col(c)).alias(c) if c in columns else c
                               for c in table.columns])

    touched = log.join(found.select("request_id", "key").distinct(), "request_id", "left")
    body = (F.when(~F.col("parsed"), "").when(F.col("key") == "note", _without(F.col("body"), "note"))
            .when(F.col("key") == "identifier", _without(F.col("body"), "identifier")).otherwise(F.col("body")))
    return Erasure(report, {
        "people": emptied(t.people, [c for c in t.people.columns if c not in KEPT]),
        "checkins": emptied(t.checkins, ["note"]),
        "api_requests": touched.withColumn("body", body).select(*t.api_requests.columns)})

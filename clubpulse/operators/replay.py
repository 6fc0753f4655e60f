"""Replay the whole request log over the club tables, as if the requests of all
routes were applied one after another.

Only three things pass between requests of different routes or of one route: a
status change may name a check-in inserted before it, and a mark or an event
status may name an event created before it. Ids are given in request order, so
new rows are known before any update is applied, each with the request that
creates it; updates then see the rows below their own ``request_id``. Nothing is
applied request by request.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clubpulse.functions.joins import spread
from clubpulse.operators import changes as C
from clubpulse.session import checkpoint
from clubpulse.sources import requests as R
from clubpulse.sources.tables import ClubTables


class Replay(NamedTuple):
    """One outcome per request, the rejected requests and the tables as the
    requests leave them.

    ``changes`` tells how they came about: for each table with updates its name,
    the rows added, each with the request ``since`` which it exists, the valid
    updates with their ``seq``, also those whose row isn't there, the key columns
    and the column updated. ``links`` are the event links added, with ``since``.
    All have ``refused`` if the replay was told which requests are.
    """
    outcomes: DataFrame
    rejected: DataFrame
    tables: dict[str, DataFrame]
    changes: list[tuple[str, DataFrame, DataFrame, tuple[str, ...], str]]
    links: DataFrame


def _outcomes(result: DataFrame, route: str, target: Column | str, rows: Column) -> DataFrame:
    done = F.col("outcome").isin("inserted", "updated")
    target = F.col(target) if isinstance(target, str) else target
    return result.select(
        "request_id", F.lit(route).alias("route"), "outcome", "reason", F.when(done, target).alias("target_id"),
        F.when(done, rows).otherwise(0).cast("long").alias("rows_changed"))


def replay_requests(t: ClubTables, api_requests: DataFrame | None = None,
                    applied: DataFrame | None = None, refused: DataFrame | None = None) -> Replay:
    """Apply every logged change request in ``request_id`` order.

    ``applied`` lists requests (column ``request_id``) that the tables already
    hold from an earlier replay; they are skipped. Requests whose bodies are
    odd are rejected with a reason, as the single change jobs do. Those in
    ``refused`` (``request_id`` and a true ``refused``) are applied like others,
    and ``changes`` and ``links`` mark what they did.
    """
    def flagged(rows: DataFrame, by: str) -> DataFrame:
        return rows if refused is None else rows.join(refused.withColumnRenamed("request_id", by), by, "left")

    log = (t.api_requests if api_requests is None else api_requests).filter(F.col("route").isin(*R.CHANGE_ROUTES))
    if applied is not None:
        log = log.join(applied.select("request_id"), "request_id", "left_anti")
    log = checkpoint(R.parsed_requests(log))

    created = C.create_events(t, log, refused)
    made = checkpoint(created.outcomes)
    since = made.filter(F.col("event_id").isNotNull()).select("event_id", F.col("request_id").alias("since"))

    checkins = C.apply_checkin_changes(t, log)
    marks = C.apply_attendance_marks(t, log, created.invited_by.drop("refused"))
    events = created.events.join(since, "event_id")
    statuses = C.apply_event_status(t, log, events)
    one = F.lit(1)
    # A mark's event is in its request, not in its outcome.
    marked = marks.outcomes.join(marks.updates.select(F.col("seq").alias("request_id"), "event_id"), "request_id", "left")
    outcomes = (_outcomes(checkins.outcomes, R.CHECKIN, "checkin_id", one)
                .unionByName(_outcomes(marked, R.MARK, "event_id", F.col("rows_matched")))
                .unionByName(_outcomes(made, R.NEW_EVENT, "event_id", 1 + F.col("links") + F.col("invited")))
                .unionByName(_outcomes(statuses.outcomes, R.EVENT_STATUS, "event_id", one)))
    rejected = (checkins.rejected.unionByName(marks.rejected).unionByName(created.rejected)
                .unionByName(statuses.rejected))
    return Replay(outcomes, rejected, {
        "checkins": checkins.table, "club_events": statuses.table,
        "event_divisions": t.event_divisions.unionByName(created.links), "event_attendance": marks.table}, [
            ("checkins", flagged(checkins.inserted_by, "since"), flagged(checkins.asked, "seq"), ("checkin_id",), "status"),
            ("club_events", flagged(events, "since"), flagged(statuses.asked, "seq"), ("event_id",), "status"),
            ("event_attendance", created.invited_by, flagged(marks.asked, "seq"), ("event_id", "person_id"), "mark")],
        flagged(created.links.join(since, "event_id"), "since"))


class Correction(NamedTuple):
    """The rows that refused requests changed, and the tables without these changes."""
    differences: DataFrame
    tables: dict[str, DataFrame]


def undo_requests(t: ClubTables, refused: DataFrame, api_requests: DataFrame | None = None) -> Correction:
    """Take back what the requests in ``refused`` (column ``request_id``) changed,
    as if they had never been applied, and keep everything else.

    What the log did is known from one replay as rows added and updates asked
    for, each with its request. Leaving out those of refused requests gives the
    corrected tables; new rows keep the ids of the full replay.

    ``differences`` names the keys that refused requests touched: 'removed' rows
    exist in the full replay only, for 'restored' ones the status, or the mark of
    any repeated row, differs. A row can only differ if the last update of its key
    was refused, so other rows aren't compared.
    """
    refused = refused.select("request_id", F.lit(True).alias("refused")).distinct()
    replay = replay_requests(t, api_requests, refused=refused)
    logged = (t.api_requests if api_requests is None else api_requests).count()
    valid, differences, tables = F.col("refused").isNull(), None, {}
    for name, added, updates, keys, value in replay.changes:
        table, key = t.table(name), keys[0]
        new, *new_keys = added.agg(F.count("*"), F.min(key), F.max(key)).first()
        size = table.count() + new + logged

        def dealt(df: DataFrame, size: int = size, keys: tuple[str, ...] = keys) -> DataFrame:
            return spread(df, size, *keys)

        last = checkpoint(spread(updates, logged, *keys).groupBy(*keys).agg(
            F.max_by(value, "seq").alias("_full"), F.max("seq").alias("_full_seq"),
            F.max_by(F.when(valid, F.col(value)), F.when(valid, F.col("seq"))).alias("_kept"),
            F.max(F.when(valid, F.col("seq"))).alias("_kept_seq")))
        standing = table.withColumn("since", F.lit(None).cast("long")).unionByName(added.where(valid).drop("refused"))

        def final(which: str, value: str = value) -> Column:
            seen = F.col(f"{which}_seq").isNotNull() & (F.col("since").isNull() | (F.col("since") < F.col(f"{which}_seq")))
            return F.when(seen, F.col(which)).otherwise(F.col(value))

        tables[name] = (dealt(standing).join(dealt(last), list(keys), "left")
                        .withColumn(value, final("_kept")).select(*table.columns))

        overruled = last.where(~F.col("_full_seq").eqNullSafe(F.col("_kept_seq")))
        compared = C.within(standing, key, *overruled.agg(F.min(key), F.max(key)).first())
        restored = (dealt(compared).join(dealt(overruled), list(keys))
                    .where(~final("_full").eqNullSafe(final("_kept"))).select(*keys).distinct())
        # Rows that were there before can have the key of a new one, as attendance
        # may name an event before it exists.
        removed = dealt(added.where("refused").select(*keys)).join(
            dealt(C.within(table, key, *new_keys).select(*keys)), list(keys), "left_anti")
        person = F.col("person_id") if "person_id" in keys else F.lit(None).cast("long")
        for rows, action in ((removed, "removed"), (restored, "restored")):
            found = rows.select(F.lit(name).alias("table_name"), F.col(key).alias("id"), person.alias("person_id"),
                                F.lit(action).alias("action"))
            differences = found if differences is None else differences.unionByName(found)
    tables["event_divisions"] = t.event_divisions.unionByName(
        replay.links.where(valid).select("event_id", "division_id"))
    return Correction(differences, tables)

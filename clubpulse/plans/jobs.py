"""Jobs that write tables: curated loads, change jobs, exports and refreshes.

Every job takes the folder of input tables and an output folder. Outputs are
written to new locations (never over a table being read), each job's
result is read back from what it wrote, and a rerun recomputes from the same
inputs, so an interrupted run can simply be started again.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from clubpulse import params as P
from clubpulse.functions.expressions import as_date, date_lit
from clubpulse.operators import changes as C
from clubpulse.operators import checkins, erasure, events, quality
from clubpulse.operators.handover import COPY_OF, club_copies
from clubpulse.operators.identity import change_audit
from clubpulse.operators.merging import merge_people
from clubpulse.operators.member_lists import match_members
from clubpulse.operators.replay import replay_requests, undo_requests
from clubpulse.operators.syncing import SYNCED_KEYS, compare_loads, earlier_versions
from clubpulse.session import checkpoint, configure
from clubpulse.sources import requests as R
from clubpulse.sources.schemas import SCHEMAS
from clubpulse.sources.service_db import SERVICE_KINDS, SERVICE_TABLES, rename_service_table
from clubpulse.sources.tables import ClubTables


def _tables(spark: SparkSession, tables_dir: str) -> ClubTables:
    configure(spark)
    return ClubTables.read(spark, tables_dir)


def table_path(root: str, name: str) -> str:
    """Tables are folders named like the raw files (``<name>.parquet``), so
    ``ClubTables.read`` reads curated output the same way as raw input."""
    return f"{root.rstrip('/')}/{name}.parquet"


def write_table(df: DataFrame, root: str, name: str, mode: str = "overwrite") -> str:
    path = table_path(root, name)
    df.write.mode(mode).parquet(path)
    return path


def read_written(spark: SparkSession, root: str, name: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


# --------------------------------------------------------------------------
# Loading.

# Columns the curated copy of a table is clustered by: rows are range-
# partitioned and sorted on it, so each file and row group covers a narrow
# time range and Parquet min/max statistics let look-back and date-range
# filters skip most of the table. Rows and schema stay as they are.
CLUSTER_BY = {"checkins": "ts", "club_events": "ts"}


def copy_tables(spark: SparkSession, tables_dir: str, out_dir: str, names) -> None:
    """Write the named tables unchanged, with their declared schemas, to ``out_dir``."""
    t = _tables(spark, tables_dir)
    for name in names:
        df = t.table(name).select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS[name].fields])
        if name in CLUSTER_BY:
            df = df.repartitionByRange(CLUSTER_BY[name]).sortWithinPartitions(CLUSTER_BY[name])
        write_table(df, out_dir, name)


def load_club_tables(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Read every club table with its declared schema, write it unchanged as a
    curated table, and write the health report (rows, repeated rows,
    dangling references) as a table too."""
    copy_tables(spark, tables_dir, out_dir, quality.CLUB_TABLES)
    curated = ClubTables.read(spark, out_dir)
    write_table(quality.table_health(curated), out_dir, "table_health")
    return read_written(spark, out_dir, "table_health")


def import_service_tables(spark: SparkSession, service: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write the service's own tables, given by their names there, as curated
    tables. Every row is kept. Returns, for each service table, the rows that
    arrived, their NULL values and the total of their ids, to compare with the
    source."""
    report = None
    for name in dict.fromkeys(ours for ours, _ in SERVICE_TABLES.values()):
        parts = [source for source, (ours, _) in SERVICE_TABLES.items() if ours == name]
        write_table(reduce(DataFrame.unionByName, (rename_service_table(service[s], s) for s in parts)), out_dir, name)
        written = read_written(spark, out_dir, name, SCHEMAS[name])
        first = {"codes": "code_id", "bridges": "from_id"}.get(name, written.columns[0])
        nulls = reduce(Column.__add__, (F.count_if(F.col(c).isNull()) for c in written.columns))
        for source in parts:
            column, kind = SERVICE_KINDS.get(source, (first, None))
            arrived = written if kind is None else written.filter(F.col(column) == kind)
            row = arrived.agg(
                F.lit(source).alias("service_table"), F.lit(name).alias("table_name"), F.count("*").alias("rows"),
                nulls.alias("nulls"),
                F.coalesce(F.sum(F.col(first).cast("decimal(28,0)")), F.lit(0)).cast("decimal(38,0)").alias("id_total"))
            report = row if report is None else report.unionByName(row)
    return report


def sync_service_tables(spark: SparkSession, tables: dict[str, DataFrame], root: str, load: str,
                        previous: str | None = None) -> DataFrame:
    """Take on a new load of the tables that the service overwrites in place,
    and keep what it replaces.

    ``tables`` are the current check-ins, events and attendance, read from the
    service, and ``load`` names this load, for example by its date. It is written
    to ``<root>/loads/<load>``, then compared with the load ``previous`` as
    written there. Earlier versions of changed and vanished rows go to
    ``<root>/versions/<table>.parquet/load=<load>``. Returns one row per key that
    differs.

    A load that equals the previous one adds no versions, and an interrupted run
    can be started again with the same arguments: it reads only the previous
    load, and replaces what it wrote. Without ``previous`` everything is new.
    """
    if load == previous:
        raise ValueError("a load cannot follow itself")
    configure(spark)
    here, report = f"{root.rstrip('/')}/loads/{load}", None
    for name, keys in SYNCED_KEYS.items():
        write_table(tables[name].select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS[name].fields]), here, name)
        new = read_written(spark, here, name, SCHEMAS[name])
        old = (new.limit(0) if previous is None
               else read_written(spark, f"{root.rstrip('/')}/loads/{previous}", name, SCHEMAS[name]))
        changes = checkpoint(compare_loads(old, new, keys))
        earlier_versions(old, changes, keys).write.mode("overwrite").parquet(
            f"{table_path(f'{root.rstrip('/')}/versions', name)}/load={load}")
        person = F.col("person_id") if "person_id" in keys else F.lit(None).cast("long")
        rows = changes.select(F.lit(name).alias("table_name"), F.col(keys[0]).alias("id"), person.alias("person_id"), "change")
        report = rows if report is None else report.unionByName(rows)
    write_table(report, here, "changes")
    return read_written(spark, here, "changes")


def import_member_list(spark: SparkSession, t: ClubTables, lines: DataFrame, listed: DataFrame, out_dir: str) -> DataFrame:
    """Take on a member list: write people, memberships and club registrations
    with the list's members added, the lines set aside for staff, and the outcome
    of each line, which it returns."""
    configure(spark)
    found = match_members(t, lines, listed)
    for name, table in found.tables.items():
        write_table(table, out_dir, name)
    write_table(found.set_aside, out_dir, "lines_to_check")
    write_table(found.outcomes, out_dir, "outcomes")
    return read_written(spark, out_dir, "outcomes")


def parse_request_log(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Split the request log: one typed feed table per route and a quarantine
    table of unparseable requests; returns the per-request parse status."""
    log = checkpoint(R.parsed_requests(_tables(spark, tables_dir).api_requests))
    for route, feed in R.typed_feeds(log).items():
        write_table(feed, out_dir, R.feed_table_name(route))
    write_table(R.quarantined(log), out_dir, "quarantine")
    write_table(R.parse_request_log(log), out_dir, "request_status")
    return read_written(spark, out_dir, "request_status")


# --------------------------------------------------------------------------
# Change jobs.

def _write_change(spark, result: C.ChangeResult, out_dir: str, table: str) -> DataFrame:
    write_table(result.table, out_dir, table)
    write_table(result.rejected, out_dir, "quarantine")
    write_table(result.outcomes, out_dir, "outcomes")
    return read_written(spark, out_dir, "outcomes")


def checkin_change_job(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Apply logged check-in requests; write the new check-in table, the
    rejected requests and one outcome per request."""
    t = _tables(spark, tables_dir)
    return _write_change(spark, C.apply_checkin_changes(t), out_dir, "checkins")


def attendance_mark_job(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Apply logged attendance marks; write the new attendance table, the rejected requests and the
    outcomes."""
    t = _tables(spark, tables_dir)
    return _write_change(spark, C.apply_attendance_marks(t), out_dir, "event_attendance")


def event_status_job(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Apply logged event-status requests; write the new event table, the rejected requests and the
    outcomes."""
    t = _tables(spark, tables_dir)
    return _write_change(spark, C.apply_event_status(t), out_dir, "club_events")


def event_creation_job(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Create logged events: append new rows to club_events, links to
    event_divisions and unmarked rows to event_attendance, in copies of the
    tables under ``out_dir``."""
    t = _tables(spark, tables_dir)
    created = C.create_events(t)
    for name in ("club_events", "event_divisions", "event_attendance"):
        write_table(t.table(name), out_dir, name)
    outcomes = checkpoint(created.outcomes)
    write_table(created.events, out_dir, "club_events", mode="append")
    write_table(created.links, out_dir, "event_divisions", mode="append")
    write_table(created.invited, out_dir, "event_attendance", mode="append")
    write_table(created.rejected, out_dir, "quarantine")
    write_table(outcomes, out_dir, "outcomes")
    return read_written(spark, out_dir, "outcomes")


def request_log_replay(spark: SparkSession, tables_dir: str, out_dir: str,
                       earlier_dir: str | None = None) -> DataFrame:
    """Bring the club tables up to date: apply every logged change request and
    write the new check-in, event, link and attendance tables, the rejected
    requests and one outcome per request.

    ``earlier_dir`` is the output of an earlier replay. Its tables are then
    continued instead of those in ``tables_dir``, and the requests that they hold
    are skipped, so a log that grows is never applied twice. An interrupted run
    can be started again with the same arguments: it reads nothing that it
    writes, and replaces what it wrote.
    """
    t, applied = _tables(spark, tables_dir), None
    if earlier_dir:
        for name in ("checkins", "club_events", "event_divisions", "event_attendance"):
            t = t.with_table(name, read_written(spark, earlier_dir, name, SCHEMAS[name]))
        applied = read_written(spark, earlier_dir, "applied_requests")
    replay = replay_requests(t, applied=applied)
    for name, table in replay.tables.items():
        write_table(table, out_dir, name)
    write_table(replay.rejected, out_dir, "quarantine")
    write_table(replay.outcomes, out_dir, "outcomes")
    outcomes = read_written(spark, out_dir, "outcomes")
    held = outcomes.select("request_id")
    write_table(held if applied is None else held.unionByName(applied), out_dir, "applied_requests")
    return outcomes


def undo_refused_changes(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Take back what logged requests without a valid session changed. Writes the
    corrected check-in, event, link and attendance tables and a list of the rows
    that differ from a replay of the whole log, which it returns."""
    t = _tables(spark, tables_dir)
    refused = checkpoint(change_audit(t).where("access != 'valid'").select("request_id"))
    correction = undo_requests(t, refused)
    for name, table in correction.tables.items():
        write_table(table, out_dir, name)
    write_table(correction.differences, out_dir, "differences")
    return read_written(spark, out_dir, "differences")


def merge_duplicate_people(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Merge people registered more than once. Writes the six tables that name
    people, which id was merged into which, and the report of merged people,
    which it returns."""
    merge = merge_people(_tables(spark, tables_dir))
    for name, table in merge.tables.items():
        write_table(table, out_dir, name)
    write_table(merge.replaced, out_dir, "merged_people")
    write_table(merge.report, out_dir, "merge_report")
    return read_written(spark, out_dir, "merge_report")


def erase_people(spark: SparkSession, tables_dir: str, out_dir: str, asked: DataFrame) -> DataFrame:
    """Write people, check-ins and the request log without the personal data of
    those in ``asked`` (column ``person_id``), and a report of what was erased,
    which it returns."""
    erased = erasure.erase_people(_tables(spark, tables_dir), asked)
    for name, table in erased.tables.items():
        write_table(table, out_dir, name)
    write_table(erased.report, out_dir, "erasure_report")
    return read_written(spark, out_dir, "erasure_report")


def hand_over_club_data(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write a complete copy of its data for every club, each table's part below
    ``<table>.parquet/copy_of=<club_id>``, and the rows in each, which it returns.
    :func:`read_club_copy` reads the copy of one club. Large clubs are written
    by several tasks and small ones share one."""
    t = _tables(spark, tables_dir)
    counts = None
    for name, copy in club_copies(t).items():
        copy.hint("rebalance", COPY_OF).write.mode("overwrite").partitionBy(COPY_OF).parquet(table_path(out_dir, name))
        rows = (_club_copies_written(spark, out_dir, name).groupBy(F.col(COPY_OF).alias("club_id"))
                .agg(F.count("*").alias("rows")))
        report = t.clubs.select("club_id").join(rows, "club_id", "left").select(
            "club_id", F.lit(name).alias("table_name"), F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))
        counts = report if counts is None else counts.unionByName(report)
    write_table(counts, out_dir, "handover_report")
    return read_written(spark, out_dir, "handover_report")


def _club_copies_written(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """The copies of one table, a folder for each club. As many tasks as run at a
    time list these folders; Spark would start one for each."""
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", str(spark.sparkContext.defaultParallelism))
    return read_written(spark, out_dir, name, StructType([*SCHEMAS[name].fields, StructField(COPY_OF, LongType())]))


def read_club_copy(spark: SparkSession, out_dir: str, club_id: int) -> ClubTables:
    """The tables of one club, as :func:`hand_over_club_data` wrote them. Every
    report runs on them."""
    return ClubTables.from_frames(spark, {
        name: _club_copies_written(spark, out_dir, name).where(F.col(COPY_OF) == club_id).drop(COPY_OF)
        for name in (*quality.CLUB_TABLES, "membership_changes")})


ROSTER_TABLES = ("club_events", "event_divisions", "memberships", "people", "event_attendance")


def backfill_event_rosters(spark: SparkSession, tables_dir: str, as_of) -> DataFrame:
    """Append an unmarked attendance row for every eligible member of a coming
    event who has none, to the event_attendance table of ``tables_dir`` (a
    curated folder written by ``load_club_tables``). Returns the rows added."""
    t = _tables(spark, tables_dir)
    added = checkpoint(events.backfill_event_rosters(t, as_of))
    write_table(added, tables_dir, "event_attendance", mode="append")
    return added


def attendance_dedup(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write the attendance table de-duplicated to one row per event and person."""
    t = _tables(spark, tables_dir)
    write_table(events.attendance_dedup(t), out_dir, "event_attendance_dedup")
    return read_written(spark, out_dir, "event_attendance_dedup")


# --------------------------------------------------------------------------
# Compliance export.

# Detail elements per exported document: an activity whose detail is longer
# is written as several numbered documents, so no document collects an
# unbounded group in one task.
EXPORT_PART_SIZE = 50_000


def compliance_documents(t: ClubTables, as_of, expected: int = 3, days: int = 90,
                         part_size: int = EXPORT_PART_SIZE) -> DataFrame:
    """Weekly compliance per activity as documents: parameters, summary and
    the ordered detail, in parts of at most ``part_size`` elements.

    The detail order (name descending, earliest check-in of the week,
    person) is a distributed range sort; each row's position within its
    activity is its rank inside its sorted slice plus the sizes of the
    earlier slices.
    """
    as_of = as_date(as_of)
    counts = checkins.weekly_counts(t, as_of, days)
    detail = (counts.join(t.people.select("person_id", "name"), "person_id")
              .withColumn("week_label", checkins.week_label("monday"))
              .withColumn("expected", F.lit(int(expected)))
              .withColumn("attendance_pct", checkins.percent_text("checkins", expected)))
    order = [F.desc("name"), F.asc("first_ts"), F.asc("person_id"), F.asc("week_label")]
    ranged = checkpoint(detail.repartitionByRange("activity_id", *order)
                        .withColumn("slice", F.spark_partition_id()))
    in_slice = Window.partitionBy("activity_id", "slice").orderBy(*order)
    sizes = ranged.groupBy("activity_id", "slice").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("activity_id").orderBy("slice").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = sizes.select("activity_id", "slice",
                           F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    positioned = (ranged.join(offsets, ["activity_id", "slice"])
                  .withColumn("pos", F.col("offset") + F.row_number().over(in_slice) - 1)
                  .withColumn("part", F.floor(F.col("pos") / part_size).cast("int")))
    element = F.struct("person_id", "name", "week_label", "checkins", "expected",
                       "attendance_pct")
    parts = (positioned.groupBy("activity_id", "part")
             .agg(F.transform(F.array_sort(F.collect_list(F.struct(
                 F.col("pos").alias("k"), element.alias("v")))), lambda e: e["v"])
                 .alias("detail")))
    summary = (ranged.groupBy("activity_id")
               .agg(F.count_distinct("person_id").alias("total_people"),
                    F.sum("checkins").cast("long").alias("total_checkins"),
                    F.count_distinct("week_label").alias("total_weeks")))
    return (summary.join(parts, "activity_id")
            .select("activity_id", "part", date_lit(as_of).alias("as_of"),
                    F.lit(int(expected)).alias("expected"), F.lit(int(days)).alias("days"),
                    "total_people", "total_checkins", "total_weeks", "detail"))


def export_compliance_reports(spark: SparkSession, tables_dir: str, out_dir: str, as_of,
                              expected: int = 3, days: int = 90,
                              part_size: int = EXPORT_PART_SIZE) -> DataFrame:
    """Write one JSON document per activity and part, with at most ``part_size``
    detail elements each; NULL fields are kept."""
    docs = compliance_documents(_tables(spark, tables_dir), as_of, expected, days, part_size)
    path = f"{out_dir.rstrip('/')}/compliance_reports"
    docs.write.mode("overwrite").option("ignoreNullFields", "false").json(path)
    return spark.read.schema(docs.schema).json(path)


# --------------------------------------------------------------------------
# Nightly refresh.

def _standard_reports(t: ClubTables, as_of) -> dict[str, Callable[[dict[str, DataFrame]], DataFrame]]:
    """How to compute each report, given those written before it."""
    return {
        "weekly_compliance": lambda done: checkins.weekly_compliance(t, as_of),
        "compliance_summary": lambda done: checkins.compliance_summary(done["weekly_compliance"]),
        "weekly_checkins": lambda done: checkins.weekly_checkins(t, as_of),
        "checkin_history": lambda done: checkins.checkin_history(t, as_of),
        "inactive_players": lambda done: checkins.inactive_players(t, as_of),
        "event_details": lambda done: events.event_details(t),
    }


def nightly_report_refresh(spark: SparkSession, tables_dir: str, out_dir: str,
                           as_of) -> DataFrame:
    """Compute the standard reports for ``as_of`` and write each to the folder
    ``<report>/as_of=<date>``, replacing an earlier run for that date even where
    a report is now empty. Returns the row count of each report as written."""
    as_of = as_date(as_of)
    done: dict[str, DataFrame] = {}
    counts = None
    for name, compute in _standard_reports(_tables(spark, tables_dir), as_of).items():
        path = f"{out_dir.rstrip('/')}/{name}/as_of={as_of.isoformat()}"
        report = compute(done)
        report.write.mode("overwrite").parquet(path)
        done[name] = spark.read.schema(report.schema).parquet(path)
        written = done[name].agg(F.lit(name).alias("report"), date_lit(as_of).alias("as_of"),
                                 F.count("*").alias("rows"))
        counts = written if counts is None else counts.unionByName(written)
    return counts


def _nightly_sql() -> str:
    queries = {
        "weekly_compliance": checkins.WEEKLY_COMPLIANCE_SQL,
        "compliance_summary": checkins.COMPLIANCE_SUMMARY_SQL,
        "weekly_checkins": checkins.WEEKLY_CHECKINS_SQL,
        "checkin_history": checkins.CHECKIN_HISTORY_SQL,
        "inactive_players": checkins.INACTIVE_PLAYERS_SQL,
        "event_details": events.EVENT_DETAILS_SQL,
    }
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS report, DATE '{P.REPORT_DATE}' AS as_of, "
        f"(SELECT count(*) FROM ({sql})) AS rows" for name, sql in queries.items())


# Row counts of the standard reports for the default date, as the nightly
# refresh writes them.
NIGHTLY_REPORT_REFRESH_SQL = _nightly_sql()

# Compliance documents for the default date, each activity in one part (the
# detail of every activity is below the part size at the scales tested).
EXPORT_COMPLIANCE_REPORTS_SQL = f"""
WITH c AS (
  SELECT activity_id, person_id, CAST(date_trunc('week', ts) AS DATE) AS monday, count(*) AS checkins,
         min(ts) AS first_ts
  FROM checkins WHERE status = 'A' AND ts >= TIMESTAMP '{P.days_before(90)}' GROUP BY ALL
), d AS (
  SELECT c.*, p.name,
         strftime(monday, '%d/%m/%y') || '-' || strftime(monday + INTERVAL 6 DAY, '%d/%m/%y') AS week_label,
         CAST((checkins * 20000 + 3) // 6 // 100 AS VARCHAR) || '.'
           || lpad(CAST((checkins * 20000 + 3) // 6 % 100 AS VARCHAR), 2, '0') || '%' AS attendance_pct
  FROM c JOIN people p ON p.person_id = c.person_id
)
SELECT activity_id, 0 AS part, DATE '{P.REPORT_DATE}' AS as_of, 3 AS expected, 90 AS days,
       count(DISTINCT person_id) AS total_people, CAST(sum(checkins) AS BIGINT) AS total_checkins,
       count(DISTINCT week_label) AS total_weeks,
       list({{'person_id': person_id, 'name': name, 'week_label': week_label, 'checkins': checkins,
              'expected': 3, 'attendance_pct': attendance_pct}}
            ORDER BY name DESC, first_ts, person_id, week_label) AS detail
FROM d GROUP BY activity_id
"""

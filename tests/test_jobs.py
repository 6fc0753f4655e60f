"""Writing jobs: round trips, appends, idempotent reruns and JSON output."""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from clubpulse.operators import quality
from clubpulse.plans import jobs
from clubpulse.sources.schemas import SCHEMAS
from clubpulse.sources.service_db import SERVICE_TABLES
from clubpulse.sources.tables import ClubTables

AS_OF = "2026-02-10"


@pytest.fixture
def out():
    return tempfile.mkdtemp(prefix="clubpulse-job-")


def test_load_club_tables_round_trip(spark, odd_dir, out):
    report = {r["table_name"]: r for r in jobs.load_club_tables(spark, odd_dir, out).collect()}
    raw = ClubTables.read(spark, odd_dir)
    curated = ClubTables.read(spark, out)
    assert set(report) == set(quality.CLUB_TABLES)
    for name in quality.CLUB_TABLES:
        assert curated.table(name).schema == SCHEMAS[name]
        assert curated.table(name).exceptAll(raw.table(name)).count() == 0
        assert raw.table(name).exceptAll(curated.table(name)).count() == 0
        rows = raw.table(name).count()
        assert report[name]["rows"] == rows
        assert report[name]["repeated_rows"] == rows - raw.table(name).distinct().count()
    assert report["clubs"]["dangling_rows"] == 0
    missing_club = raw.checkins.join(raw.clubs, "club_id", "left_anti").count()
    assert report["checkins"]["dangling_rows"] >= missing_club


def test_backfill_rerun_adds_nothing(spark, odd_dir, out):
    jobs.load_club_tables(spark, odd_dir, out)
    before = ClubTables.read(spark, out).event_attendance.count()
    added = jobs.backfill_event_rosters(spark, out, AS_OF).count()
    assert added > 0
    assert ClubTables.read(spark, out).event_attendance.count() == before + added
    assert jobs.backfill_event_rosters(spark, out, AS_OF).count() == 0


def test_event_creation_appends(spark, odd_dir, out):
    outcomes = jobs.event_creation_job(spark, odd_dir, out)
    raw, new = ClubTables.read(spark, odd_dir), ClubTables.read(spark, out)
    inserted = outcomes.filter("outcome = 'inserted'")
    assert new.club_events.count() == raw.club_events.count() + inserted.count()
    links = inserted.agg(F.sum("links")).first()[0] or 0
    invited = inserted.agg(F.sum("invited")).first()[0] or 0
    assert new.event_divisions.count() == raw.event_divisions.count() + links
    assert new.event_attendance.count() == raw.event_attendance.count() + invited
    assert outcomes.filter("outcome = 'rejected' AND event_id IS NOT NULL").count() == 0


def test_nightly_refresh_replaces_same_date(spark, odd_dir, out):
    first = {r["report"]: r["rows"] for r in jobs.nightly_report_refresh(
        spark, odd_dir, out, AS_OF).collect()}
    second = {r["report"]: r["rows"] for r in jobs.nightly_report_refresh(
        spark, odd_dir, out, AS_OF).collect()}
    assert first == second and len(first) == 6
    other = jobs.nightly_report_refresh(spark, odd_dir, out, "2026-01-10").collect()
    assert len(other) == 6
    from clubpulse.plans.jobs import _standard_reports
    direct = {}
    for name, compute in _standard_reports(ClubTables.read(spark, odd_dir), AS_OF).items():
        direct[name] = compute(direct)
    assert {name: df.count() for name, df in direct.items()} == first
    stored = spark.read.parquet(os.path.join(out, "weekly_compliance"))
    assert stored.filter(F.col("as_of") == F.lit(AS_OF).cast("date")).count() == first[
        "weekly_compliance"]


def test_export_keeps_nulls_and_order(spark, odd_dir, out):
    docs = jobs.export_compliance_reports(spark, odd_dir, out, AS_OF).collect()
    assert docs
    for doc in docs:
        names = [e["name"] for e in doc["detail"]]
        assert names == sorted(names, reverse=True)
        assert doc["total_checkins"] == sum(e["checkins"] for e in doc["detail"])
    path = os.path.join(out, "compliance_reports")
    lines = [json.loads(line) for f in os.listdir(path) if f.endswith(".json")
             for line in open(os.path.join(path, f))]
    assert all("attendance_pct" in e for d in lines for e in d["detail"])


def test_export_parts_split_long_details(spark, odd_dir):
    from clubpulse.operators import checkins
    t = ClubTables.read(spark, odd_dir)
    whole = checkins.weekly_compliance(t, AS_OF).collect()
    parts = jobs.compliance_documents(t, AS_OF, part_size=7).orderBy("activity_id", "part").collect()
    flattened = {}
    for doc in parts:
        assert len(doc["detail"]) <= 7
        flattened.setdefault(doc["activity_id"], []).extend(
            (e["person_id"], e["week_label"]) for e in doc["detail"])
    expected = {}
    for r in whole:
        expected.setdefault(r["activity_id"], []).append((r["person_id"], r["week_label"]))
    assert {k: sorted(v) for k, v in flattened.items()} == {k: sorted(v) for k, v in expected.items()}


def test_nightly_refresh_replaces_a_report_that_became_empty(spark, odd_dir, out, tmp_path):
    source = str(tmp_path / "tables")
    for name in SCHEMAS:
        if os.path.exists(f"{odd_dir}/{name}.parquet"):
            os.makedirs(source, exist_ok=True)
            os.symlink(f"{odd_dir}/{name}.parquet", f"{source}/{name}.parquet")
    before = {r["report"]: r["rows"] for r in jobs.nightly_report_refresh(spark, source, out, "2026-02-10").collect()}
    assert before["weekly_compliance"] > 0
    os.unlink(f"{source}/checkins.parquet")
    deleted = spark.read.parquet(f"{odd_dir}/checkins.parquet").withColumn("status", F.lit("B"))
    deleted.write.parquet(f"{source}/checkins.parquet")
    for folder in (out, str(tmp_path / "first_run")):
        after = {r["report"]: r["rows"] for r in jobs.nightly_report_refresh(spark, source, folder, "2026-02-10").collect()}
        assert after["weekly_compliance"] == after["compliance_summary"] == after["checkin_history"] == 0
        assert after["event_details"] == before["event_details"]


def test_import_of_all_service_tables(spark, out):
    # Made-up rows in the service database's layout: two in each table.
    service = {}
    for name, (_, columns) in SERVICE_TABLES.items():
        types = {f.name: f.dataType for f in SCHEMAS[SERVICE_TABLES[name][0]]}
        service[name] = spark.range(1, 3).select(*[
            (F.col("id") if ours.endswith("_id") else F.lit(None)).cast(types[ours]).alias(theirs)
            for theirs, ours in columns])
    service["roles"] = service["roles"].union(service["roles"]).withColumn("descripcion", F.lit("Jugador"))
    service["clubes"] = service["clubes"].limit(0)
    report = {r.service_table: (r.table_name, r.rows, r.nulls, int(r.id_total))
              for r in jobs.import_service_tables(spark, service, out).collect()}
    assert len(report) == 15
    assert report["roles"] == ("codes", 4, 4, 6)
    assert report["actividades"] == ("codes", 2, 4, 3)
    assert report["clubes_disciplinas"] == ("bridges", 2, 2, 3)
    assert report["clubes"] == ("clubs", 0, 0, 0)
    tables = ClubTables.read(spark, out)
    assert {r.role_id: r.name for r in tables.roles.collect()} == {1: "Jugador", 2: "Jugador"}
    assert tables.table("bridges").groupBy("link_type").count().count() == 3

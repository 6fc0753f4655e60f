"""Read reports on the hand-made club, with results worked out by hand."""

import datetime as dt

from clubpulse.operators import catalog, checkins, events, identity
from golden import golden_tables

AS_OF = dt.date(2025, 1, 8)


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_person_clubs_only_active(golden):
    assert rows(catalog.person_clubs(golden, person_id=1), "club_id") == [(1,)]


def test_disciplines_and_divisions(golden):
    assert rows(catalog.disciplines_of_club(golden, 1), "discipline") == [("Rugby",)]
    got = sorted(rows(catalog.divisions_of_discipline(golden, 1), "division_id"))
    assert got == [(10,), (12,)]


def test_person_divisions_needs_active_membership(golden):
    df = catalog.person_divisions(golden, club_id=1, discipline_id=1)
    assert sorted(rows(df.filter("person_id IN (1, 2)"), "person_id", "division_id")) == [
        (1, 10), (1, 11)]


def test_activities_of_club_needs_both_enabled(golden):
    assert rows(catalog.activities_of_club(golden, 1), "activity") == [("Gimnasio",)]


def test_division_roster_order(golden):
    assert rows(catalog.division_roster(golden, [10]), "person_id") == [(3,), (1,), (2,)]


def test_player_activity(golden):
    df = checkins.player_activity(golden, 1, AS_OF, club_id=1, discipline_id=1)
    assert rows(df, "person_id", "division", "week_checkins", "last_checkin") == [
        (2, "M15", 0, dt.datetime(2025, 1, 20, 10)),
        (5, "M17", 0, None),
        (1, "M15", 1, dt.datetime(2025, 1, 6, 9)),
        (1, "M17", 1, dt.datetime(2025, 1, 6, 9)),
    ]


def test_player_search_ignores_division_filter(golden):
    df = checkins.player_search(golden, 1, AS_OF, "jose", club_id=1, discipline_id=1,
                                division_ids=[10])
    assert sorted(rows(df, "person_id", "division_id")) == [(1, 10), (1, 11)]
    blank = checkins.player_search(golden, 1, AS_OF, "  ", club_id=1, discipline_id=1,
                                   division_ids=[10])
    assert sorted(rows(blank, "person_id")) == [(1,), (2,)]


def test_weekly_checkins_across_year_end(golden):
    df = checkins.weekly_checkins(golden, AS_OF, person_id=1).orderBy("week_id", ascending=False)
    assert rows(df, "week_id", "week_start", "week_end", "checkins") == [
        (202502, "06/01", "12/01", 1), (202501, "30/12", "05/01", 2),
        (202452, "23/12", "29/12", 1)]


def test_weekly_totals_with_zero_row(golden):
    assert rows(checkins.weekly_checkins_total(golden, AS_OF, person_id=1), "total_checkins") == [
        (4,)]
    assert rows(checkins.weekly_checkins_total(golden, AS_OF, person_id=5, activity_id=1),
                "total_checkins", "days") == [(0, 60)]


def test_checkin_history(golden):
    df = checkins.checkin_history(golden, AS_OF, days=9, person_id=1)
    assert rows(df, "checkin_id", "day", "day_name") == [
        (4, "06/01/2025", "Monday"), (3, "02/01/2025", "Thursday"), (2, "30/12/2024", "Monday")]


def test_weekly_compliance_order_and_percentages(golden):
    df = checkins.weekly_compliance(golden, AS_OF)
    assert rows(df, "person_id", "week_label", "checkins", "attendance_pct") == [
        (4, "06/01/25-12/01/25", 1, "33.33%"),
        (1, "23/12/24-29/12/24", 1, "33.33%"),
        (1, "30/12/24-05/01/25", 2, "66.67%"),
        (1, "06/01/25-12/01/25", 1, "33.33%"),
        (2, "20/01/25-26/01/25", 1, "33.33%"),
    ]


def test_percentages_round_half_up_and_zero_target(golden):
    one_of_32 = checkins.weekly_compliance(golden, AS_OF, expected=32)
    assert {r["attendance_pct"] for r in one_of_32.filter("checkins = 1").collect()} == {"3.13%"}
    full = checkins.weekly_compliance(golden, AS_OF, expected=1)
    assert "200.00%" in {r["attendance_pct"] for r in full.collect()}
    none = checkins.weekly_compliance(golden, AS_OF, expected=0)
    assert {r["attendance_pct"] for r in none.collect()} == {None}


def test_compliance_by_division_counts_each_membership(golden):
    detail = checkins.weekly_compliance_by_division(golden, AS_OF, division_ids=[10, 11])
    assert detail.count() == 8
    summary = rows(checkins.compliance_summary(detail), "total_people", "total_checkins",
                   "total_weeks")
    assert summary == [(3, 10, 4)]
    plain = rows(checkins.compliance_summary(checkins.weekly_compliance(golden, AS_OF)),
                 "total_people", "total_checkins", "total_weeks")
    assert plain == [(3, 6, 4)]
    empty = checkins.compliance_summary(checkins.weekly_compliance(golden, AS_OF), activity_id=9)
    assert rows(empty, "activity_id", "total_people", "total_checkins", "total_weeks") == [
        (9, 0, 0, 0)]


def test_event_attendance_report(golden):
    df = events.event_attendance_report(golden, dt.date(2025, 1, 1), dt.date(2025, 1, 8),
                                        [10, 11])
    assert rows(df, "event_id", "person_id", "division_id", "mark_label") == [
        (100, 2, 10, "Ausente sin aviso"), (100, 5, 11, "Desconocido"),
        (100, 1, 10, "Presente")]
    assert {r["event_status"] for r in df.collect()} == {"FINALIZADO"}


def test_event_details_lists(golden):
    df = events.event_details(golden, club_id=1)
    got = df.collect()
    assert [r["event_id"] for r in got] == [101, 103, 100]
    players = {r["event_id"]: [(p["division_id"], p["person_id"]) for p in r["players"]]
               if r["players"] is not None else None for r in got}
    assert players == {101: [(10, 1)], 103: None, 100: [(10, 1), (11, 5), (11, 1)]}
    narrowed = events.event_details(golden, club_id=1, division_ids=[11]).collect()
    assert [r["event_id"] for r in narrowed] == [100]
    assert [d["division_id"] for d in narrowed[0]["divisions"]] == [10, 11]
    assert len(narrowed[0]["players"]) == 3


def test_login_lookup(spark):
    # Made-up login requests; the last body is cut off on purpose.
    t = golden_tables(spark, [
        (1, "/login", {"type": "N", "identifier": "555-01"}),
        (2, "/login", {"type": "N", "identifier": "ARUIZ"}),
        (3, "/login", {"type": "N", "identifier": "nobody"}),
        (4, "/login", {"type": "G", "identifier": "teo@example.com"}),
        (5, "/login", {"type": "G", "identifier": "jpaz"}),
        (6, "/login", {"type": "N", "identifier": " jpaz"}),
        (7, "/login", '{"type": "N", "identif'),
    ])
    got = {r["request_id"]: r["person_id"] for r in identity.resolve_logins(t).collect()}
    assert got == {1: 1, 2: 2, 3: None, 4: 4, 5: None, 6: None}


def test_backfill_and_roster_gaps(spark, golden):
    gaps = events.roster_gaps(golden, dt.date(2025, 1, 6))
    # Event 103 (division 12, inactive) has no members; nothing to add.
    assert gaps.count() == 0
    assert events.stray_attendance(golden).count() == 0
    # With divisions 10 and 11 invited too, people 1 to 3 are due, 3 has a row.
    # Person 5, of division 11, is marked twice at event 101 of division 10.
    invited = golden.event_divisions.union(spark.createDataFrame([(103, 10), (103, 11)], "a long, b long"))
    marked = golden.event_attendance.union(
        spark.createDataFrame([(103, 3, "I"), (101, 5, "P"), (101, 5, "A")], "a long, b long, c string"))
    changed = golden.with_table("event_divisions", invited).with_table("event_attendance", marked)
    gaps = events.roster_gaps(changed, dt.date(2025, 1, 6)).select("event_id", "person_id", "division_id")
    assert sorted(map(tuple, gaps.collect())) == [(103, 1, 10), (103, 2, 10)]
    added = events.backfill_event_rosters(changed, dt.date(2025, 1, 6))
    assert sorted(map(tuple, added.collect())) == [(103, 1, "I"), (103, 2, "I")]
    stray = events.stray_attendance(changed).select("event_id", "person_id", "rows", "marks")
    assert [tuple(r) for r in stray.collect()] == [(101, 5, 2, ["A", "P"])]


def test_resolve_identifier_tables(spark, golden):
    ids = spark.createDataFrame([("555-01",), ("ARUIZ",), ("nobody",), ("teo@example.com",),
                                 ("jpaz",)], "identifier STRING")
    got = {r["identifier"]: r["person_id"] for r in identity.resolve_identifiers(golden, ids).collect()}
    assert got == {"555-01": 1, "ARUIZ": 2, "nobody": None, "teo@example.com": 4, "jpaz": 1}
    emails = {r["identifier"]: r["person_id"] for r in identity.resolve_emails(golden, ids).collect()}
    assert emails == {"555-01": None, "ARUIZ": None, "nobody": None, "teo@example.com": 4,
                      "jpaz": None}


def test_service_table_rename(spark):
    from clubpulse.sources.schemas import SCHEMAS
    from clubpulse.sources.service_db import rename_service_table
    # A made-up row in the service database's column layout.
    df = spark.createDataFrame([(7, 2, 1, 5, dt.datetime(2025, 1, 2, 9), "nota", "A")],
                               "codasistencia INT, codactividad INT, codclub INT, codpersona INT, "
                               "fecha TIMESTAMP_NTZ, observacion STRING, estado STRING")
    out = rename_service_table(df, "actividades_asistencia")
    assert out.schema == SCHEMAS["checkins"]
    assert out.collect()[0]["checkin_id"] == 7


def test_identity_clusters_follow_long_chains(spark):
    from clubpulse.sources.schemas import SCHEMAS
    # Made-up people: each one's email equals the previous one's phone, a chain of 40.
    rows = [(i, f"P{i}", None, f"user{i}", f"k{i - 1}" if i > 1 else None, f"k{i}",
             None, None, None, None, 1) for i in range(1, 41)]
    people = spark.createDataFrame(rows, SCHEMAS["people"])
    t = golden_tables(spark).with_table("people", people)
    got = identity.identity_clusters(t).collect()
    assert {r["cluster_id"] for r in got} == {1}
    assert {r["cluster_size"] for r in got} == {40} and len(got) == 40

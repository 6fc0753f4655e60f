"""Hand-worked rows for reports that look at events and requests in context. All
inputs are made up."""

import datetime as dt
import random
from clubpulse.operators.history import event_eligibility
from clubpulse.operators.identity import change_audit
from clubpulse.operators.partners import training_partners
from clubpulse.operators.planning import event_clashes, team_selection_sheets
from clubpulse.operators.quality import duplicate_checkins, late_checkins, table_health
from clubpulse.operators.season import season_report
from clubpulse.sources.schemas import SCHEMAS
from clubpulse.sources.tables import ClubTables
from golden import CLUB_EVENTS, EVENT_ATTENDANCE, golden_tables, ts


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def with_rows(t, **tables):
    for name, data in tables.items():
        t = t.with_table(name, t.spark.createDataFrame(data, SCHEMAS[name]))
    return t


def test_rosters_of_the_events_own_day(spark, golden):
    changes = [
        (1, ts("2024-01-01 00:00:00"), 1, 11, 1, "A"),
        # Two changes at the very time of event 100: the one entered last holds.
        (3, ts("2025-01-04 10:00:00"), 1, 10, 1, "A"), (2, ts("2025-01-04 10:00:00"), 1, 10, 1, "B"),
        (4, ts("2025-01-04 10:00:01"), 1, 10, 1, "B"),
        (5, ts("2025-01-05 00:00:00"), 2, 10, 1, "A"),     # joined too late
        (6, ts("2024-01-01 00:00:00"), 3, 10, 2, "A"),     # a coach
        (7, ts("2024-01-01 00:00:00"), 4, 10, 1, "a"), (8, ts("2024-02-01 00:00:00"), 4, 11, 1, None)]
    t = with_rows(golden, membership_changes=changes,
                  club_events=[*CLUB_EVENTS, (105, ts("2025-01-04 10:00:00"), "E", None, None, "F"), (106, None, "E", None, None, "F")],
                  event_attendance=[*EVENT_ATTENDANCE, (100, 2, None), (105, 1, "A"), (106, 1, "P")])
    assert rows(event_eligibility(t)) == sorted([
        (100, 1, True, True, 10, True), (100, 2, False, False, None, False), (100, 3, True, False, 10, True),
        (100, 4, False, False, None, True), (100, 5, False, False, None, False), (101, 1, False, False, None, True),
        (105, 1, False, False, None, False)], key=repr)


def test_people_in_two_divisions_count_once_above(golden):
    above = (3, 2, 3, 2, 4, 2)
    assert rows(season_report(golden, "2025-01-01", "2025-01-31")) == sorted([
        ("division", 1, 1, 10, 2, 2, 3, 2, 3, 2), ("division", 1, 1, 11, 2, 1, 2, 1, 2, 1),
        ("division", 1, 1, 12, 0, 0, 0, 0, 0, 0), ("discipline", 1, 1, None, *above), ("club", 1, None, None, *above),
        ("all", None, None, None, *above)], key=repr)


def test_every_kind_of_access(spark):
    change = "/evento_estado"
    log = [(1, "/login", {"type": "N", "identifier": "JPAZ"}), (2, "/login", {"type": "G", "identifier": "ana@example.com"}),
           (3, "/login", {"type": "N", "identifier": "nobody"}), (70, "/login", {"type": "N", "identifier": "jpaz"}),
           (80, "/login", {"type": "X", "identifier": "jpaz"}), (81, "/salud", "")]
    log += [(i, change, "{") for i in (4, 5, 6, 7, 8, 9, 10, 61, 62)]
    sessions = [(4, 1), (6, None), (7, 3), (8, 999), (9, 70), (10, 80), (61, 2), (62, 2)]
    t = with_rows(golden_tables(spark, log), request_sessions=sessions)
    found = {r.request_id: (r.session_id, r.access, r.person_id, r.login_at) for r in change_audit(t).collect()}
    opened = {i: dt.datetime(2025, 1, 8, 12) + dt.timedelta(minutes=i) for i in (1, 2, 70)}
    assert found == {
        4: (1, "valid", 1, opened[1]), 5: (None, "none", None, None), 6: (None, "none", None, None),
        7: (3, "unknown", None, None), 8: (999, "unknown", None, None), 10: (80, "unknown", None, None),
        9: (70, "valid", 1, opened[70]),     # came before its login
        61: (2, "valid", 2, opened[2]), 62: (2, "expired", 2, opened[2])}


def test_clashes_equal_a_pairwise_count(spark, golden):
    start = ts("2025-02-01 00:00:00")
    events = [(i, start + dt.timedelta(hours=5 * i, seconds=7 * i), None, None, None, "A" if i % 7 else "F") for i in range(40)]
    listed = [(e, p, "I") for e in range(40) for p in range(12) if (e * p) % 5 < 2] + [(1, 0, "P"), (2, 0, None)]
    t = with_rows(golden, club_events=[*events, (99, None, None, None, None, "A")], event_attendance=listed)
    people = {e: {p for x, p, _ in listed if x == e} for e in range(40)}
    expected = []
    for a, at, *_, status in events:
        for b, bt, *_, other in events:
            if a < b and (status, other) == ("A", "A") and at.date() == bt.date() >= dt.date(2025, 2, 3) and people[a] & people[b]:
                expected.append((a, b, int((bt - at).total_seconds() // 60), len(people[a] & people[b])))
    clashes = event_clashes(t, "2025-02-03")
    assert len(expected) > 20
    assert rows(clashes) == sorted(expected, key=repr)
    plan = clashes._jdf.queryExecution().toString()
    assert "Cartesian" not in plan
    assert "NestedLoop" not in plan


def test_sheets_list_players_of_all_divisions(golden):
    events = [(100, ts("2025-01-04 10:00:00"), None, None, None, "F"), (101, ts("2025-01-08 18:00:00"), None, None, None, "F"),
              (103, ts("2025-01-09 10:00:00"), None, None, None, "A"), (104, ts("2025-01-20 10:00:00"), None, None, None, "A")]
    listed = [*EVENT_ATTENDANCE, (103, 1, "I"), (103, 1, "P"), (103, 2, "I"), (103, 4, "I"), (103, 5, "I")]
    t = with_rows(golden, club_events=events, event_attendance=listed, event_divisions=[(103, 11), (103, 10), (103, 11), (104, 10)])
    sheets = team_selection_sheets(t, 1, "2025-01-08", "2025-01-09", "2025-01-10", club_id=1, division_ids=[10])
    # Event 101 is on the report date itself, so it isn't past yet.
    assert rows(sheets) == [
        (103, 1, events[2][1], 10, "José Paz", "Pepe", 1, ts("2025-01-06 09:00:00"), 1, 1),
        (103, 5, events[2][1], 11, "Eva Mar", "Evi", 0, None, 1, 0)]
    assert team_selection_sheets(t, 1, "2025-01-08", "2025-01-09", "2025-01-10", club_id=2).count() == 0


def test_parts_of_seconds_decide(spark, golden):
    def checkins(*times):
        return with_rows(golden, checkins=[(i, 1, 1, person, ts(at), None, "A") for i, (person, at) in enumerate(times, 1)])

    taps = checkins((1, "2025-01-01 10:00:00"), (1, "2025-01-01 10:01:00"), (1, "2025-01-01 10:02:00.5"))
    assert rows(duplicate_checkins(taps)) == [(2, 1, 1, 1, 1, 60)]
    late = checkins((1, "2025-01-02 10:00:00.5"), (1, "2025-01-01 10:00:00"), (1, "2025-01-01 10:00:00.5"))
    assert [r.checkin_id for r in late_checkins(late).collect()] == [2]
    together = [x for day in range(1, 4) for x in ((1, f"2025-01-0{day} 10:00:00"), (2, f"2025-01-0{day} 10:30:00"),
                                                   (3, f"2025-01-0{day} 10:30:00.5"))]
    pairs = {(r.person_a, r.person_b) for r in training_partners(checkins(*together), min_days=3).collect()}
    assert pairs == {(1, 2), (2, 3)}


def test_rows_that_differ_by_the_place_of_a_null_are_no_copies(spark):
    people = [(1, "x", None, "y", None, None, None, None, None, None, 1), (1, "x", "y", None, None, None, None, None, None, None, 1),
              (2, "x", None, "y", None, None, None, None, None, None, 1), (2, "x", None, "y", None, None, None, None, None, None, 1)]
    t = ClubTables.from_frames(spark, {"people": spark.createDataFrame(people, SCHEMAS["people"])})
    assert rows(table_health(t, ["people"])) == [("people", 4, 1, 0)]


def test_partners_equal_a_pairwise_count(spark, golden):
    # Made-up check-ins around midnight, some repeated, some not live or without a person.
    draw, start = random.Random(5), dt.datetime(2025, 1, 1, 22)
    data = [(i, draw.randrange(1, 3), 1, draw.choice([1, 2, 3, 4, None]),
             start + dt.timedelta(days=draw.randrange(8), seconds=draw.randrange(4 * 3600)), None, draw.choice("AAAAAa"))
            for i in range(300)]
    live = [(activity, person, at) for _, activity, _, person, at, _, status in data if status == "A" and person]
    for minutes in (30, 7, 2000):
        days = {}
        for activity, a, at in live:
            for other, b, bt in live:
                if a < b and activity == other and at.date() == bt.date() and abs(at - bt) <= dt.timedelta(minutes=minutes):
                    days.setdefault((a, b, 1, activity), set()).add(at.date())
        expected = [(*k, len(d), min(d), max(d)) for k, d in days.items() if len(d) >= 3]
        found = training_partners(with_rows(golden, checkins=data), minutes, 3)
        assert expected and rows(found) == sorted(expected, key=repr), minutes
    # Only people are joined with each other; regular visitors are found without a join.
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1

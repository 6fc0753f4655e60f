"""The replay of all logged requests against a one-at-a-time model, and reruns."""

import random
from collections import Counter

import sequential
from clubpulse.operators.replay import replay_requests, undo_requests
from clubpulse.plans import jobs
from clubpulse.sources.tables import ClubTables
from golden import golden_tables, requests

TABLES = ("checkins", "club_events", "event_divisions", "event_attendance", "memberships", "people")


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def plain(t):
    return {name: [r.asDict() for r in t.table(name).collect()] for name in (*TABLES, "api_requests")}


def check(t, outcomes, tables):
    p = plain(t)
    expected, checkins, events, links, attendance = sequential.replay(
        p["api_requests"], p["checkins"], p["club_events"], [(r["event_id"], r["division_id"]) for r in p["event_divisions"]],
        p["event_attendance"], p["memberships"], p["people"])
    found = {r.request_id: (r.route, r.outcome, r.reason, r.target_id, r.rows_changed) for r in outcomes.collect()}
    assert found == expected

    def as_rows(name, made):
        return Counter(tuple(r[c] for c in t.table(name).columns) for r in made)

    assert rows(tables["checkins"]) == as_rows("checkins", checkins)
    assert rows(tables["club_events"]) == as_rows("club_events", events)
    assert rows(tables["event_divisions"]) == Counter(links)
    assert rows(tables["event_attendance"]) == as_rows("event_attendance", attendance)
    return expected


def made_up_log(seed, count=300):
    """Requests around the events and check-ins that the log itself creates."""
    draw = random.Random(seed)
    log = []
    for i in range(1, count + 1):
        kind = draw.randrange(5)
        event, person = draw.choice([100, 101, 103, *range(104, 125)]), draw.randrange(1, 8)
        if kind == 0:
            log.append((i, "/nuevo_evento", {"date": "2025-02-01", "time": "10:00", "kind": "E",
                                             "division_ids": draw.choice([[10], [11, 10], [], [12, 12], None])}))
        elif kind in (1, 2):
            log.append((i, "/evento_asistencia", {"event_id": event, "person_id": person, "mark": draw.choice(["P", "A", 0])}))
        elif kind == 3:
            log.append((i, "/evento_estado", {"event_id": event, "status": draw.choice("AIFCBS")}))
        else:
            log.append((i, "/actividad_asistencia", {"checkin_id": draw.choice([0, 3, *range(8, 30)]), "club_id": 1,
                                                     "activity_id": 1, "person_id": person, "ts": "2025-01-05"}))
    return log + [(count + 1, "/evento_estado", "{"), (count + 2, "/salud", "")]


def test_equals_requests_one_at_a_time(spark):
    t = golden_tables(spark, made_up_log(1, 200))
    # Attendance may name an event before it exists.
    early = spark.createDataFrame([(105, 1, "X"), (105, 1, None), (110, 9, "X")], t.event_attendance.schema)
    t = t.with_table("event_attendance", t.event_attendance.union(early))
    replay = replay_requests(t)
    expected = check(t, replay.outcomes, replay.tables)
    # Marks of created events fail before and succeed after their creation.
    assert {(r, o) for r, o, _, target, _ in expected.values() if (target or 104) > 103} >= {
        ("/evento_asistencia", "updated"), ("/evento_asistencia", "not_found"), ("/evento_estado", "updated")}
    assert {r.request_id for r in replay.rejected.collect()} == {i for i, x in expected.items() if x[1] == "rejected"}


def test_logged_requests_of_the_tables(spark, odd_dir):
    t = ClubTables.read(spark, odd_dir)
    replay = replay_requests(t)
    assert len(check(t, replay.outcomes, replay.tables)) > 100


def test_a_growing_log_is_applied_once(spark, tmp_path):
    log = made_up_log(3, 80)
    t = golden_tables(spark, log)
    for name in (*TABLES, "api_requests"):
        t.table(name).write.parquet(f"{tmp_path}/all/{name}.parquet")
        table = requests(spark, log[:40]) if name == "api_requests" else t.table(name)
        table.write.parquet(f"{tmp_path}/first/{name}.parquet")
    whole = jobs.request_log_replay(spark, f"{tmp_path}/all", f"{tmp_path}/whole")
    first = rows(jobs.request_log_replay(spark, f"{tmp_path}/first", f"{tmp_path}/a"))
    rest = jobs.request_log_replay(spark, f"{tmp_path}/all", f"{tmp_path}/b", f"{tmp_path}/a")
    assert first + rows(rest) == rows(whole)
    for name in TABLES[:4]:
        assert rows(spark.read.parquet(f"{tmp_path}/b/{name}.parquet")) == rows(
            spark.read.parquet(f"{tmp_path}/whole/{name}.parquet"))


def test_refused_requests_leave_no_trace(spark):
    log = made_up_log(4, 150)
    t = golden_tables(spark, log)
    early = spark.createDataFrame([(105, 1, "X"), (110, 9, "X")], t.event_attendance.schema)
    t = t.with_table("event_attendance", t.event_attendance.union(early))
    refused = {i for i, *_ in log if i % 3 == 0}
    undone = undo_requests(t, spark.createDataFrame([(i,) for i in refused], "request_id long"))
    p = plain(t)
    inputs = (p["checkins"], p["club_events"], [(r["event_id"], r["division_id"]) for r in p["event_divisions"]],
              p["event_attendance"], p["memberships"], p["people"])
    full = sequential.replay(p["api_requests"], *inputs)[1:]
    kept = sequential.without(p["api_requests"], refused, *inputs)
    for name, made in zip(("checkins", "club_events", "event_divisions", "event_attendance"), kept, strict=True):
        columns = t.table(name).columns
        expected = Counter(r if isinstance(r, tuple) else tuple(r[c] for c in columns) for r in made)
        assert rows(undone.tables[name]) == expected, name

    def marks(made, keys, value):
        found = {}
        for r in made:
            found.setdefault(tuple(r.get(k) for k in keys), []).append(r[value])
        return found

    expected = set()
    for name, i, keys, value in (("checkins", 0, ("checkin_id", ""), "status"), ("club_events", 1, ("event_id", ""), "status"),
                                 ("event_attendance", 3, ("event_id", "person_id"), "mark")):
        before, after = marks(full[i], keys, value), marks(kept[i], keys, value)
        expected |= {(name, *k, "removed") for k in before.keys() - after.keys()}
        expected |= {(name, *k, "restored") for k in after if set(before[k]) != set(after[k])}
    assert {a for *_, a in expected} == {"removed", "restored"}
    assert set(map(tuple, undone.differences.collect())) == expected


def joins_in(df):
    return df._jdf.queryExecution().optimizedPlan().toString().count("Join ")


def test_refused_marks_of_repeated_and_nameless_rows(spark):
    # Made-up marks; the second is valid but overruled by a refused one.
    t = golden_tables(spark, [(1, "/evento_asistencia", {"event_id": 100, "person_id": 1, "mark": "A"}),
                              (2, "/evento_asistencia", {"event_id": 100, "person_id": 2, "mark": "P"}),
                              (3, "/evento_asistencia", {"event_id": 100, "person_id": 2, "mark": "AA"}),
                              (4, "/evento_asistencia", {"event_id": 100, "person_id": 3, "mark": "P"}),
                              (5, "/evento_asistencia", {"event_id": 999, "person_id": 3, "mark": "P"})])
    listed = [(100, 1, "A"), (100, 1, None), (100, None, "I"), (100, 2, "I"), (100, 3, "P"), (100, 3, "P")]
    t = t.with_table("event_attendance", spark.createDataFrame(listed, t.event_attendance.schema))
    undone = undo_requests(t, spark.createDataFrame([(1,), (3,), (4,), (5,), (5,)], "request_id long"))
    assert rows(undone.tables["event_attendance"]) == Counter(
        [(100, 2, "P") if r[1] == 2 else r for r in listed])
    assert rows(undone.differences) == Counter([
        ("event_attendance", 100, 1, "restored"), ("event_attendance", 100, 2, "restored")])

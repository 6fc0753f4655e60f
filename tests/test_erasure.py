"""Erasing people from the tables and the log. All people and requests are made up."""

import json

from clubpulse.operators.erasure import erase_people
from clubpulse.operators.replay import replay_requests
from golden import golden_tables

CHECKIN = "/actividad_asistencia"


def test_only_the_asked_peoples_data_goes(spark):
    bodies = [
        (1, CHECKIN, {"club_id": 1, "activity_id": 1, "person_id": "1", "ts": "2025-01-05", "note": "knee hurts \"a lot\""}),
        (2, CHECKIN, {"club_id": 1, "activity_id": 1, "person_id": 2, "ts": "2025-01-05", "note": "fine"}),
        (3, CHECKIN, {"person_id": 1, "note": ""}), (4, CHECKIN, {"person_id": 1, "note": None}),
        (5, "/login", {"type": "N", "identifier": " JOSÉ@example.com"}), (6, "/login", {"type": "X", "identifier": "555-01"}),
        (7, "/login", {"type": "N", "identifier": "aruiz"}), (8, "/login", {"type": "N", "identifier": ""}),
        (9, CHECKIN, '{"person_id": 1, "note": "cut o'), (10, "/salud", "")]
    t = golden_tables(spark, [*bodies, bodies[0]])
    # José's phone number is also Luz's user name.
    erased = erase_people(t, spark.createDataFrame([(1,), (3,), (99,)], "person_id long"))
    assert {tuple(r) for r in erased.report.collect()} == {(1, 1, 1, 2), (3, 0, 0, 1)}
    people = {r.person_id: r for r in erased.tables["people"].collect()}
    assert tuple(people[1]) == (1, *[None] * 9, 1)
    assert people[2] == t.people.where("person_id = 2").first()
    assert {r.checkin_id: r.note for r in erased.tables["checkins"].collect()} == dict.fromkeys(range(1, 8))

    log = [(r.request_id, r.body) for r in erased.tables["api_requests"].collect()]
    assert len(log) == 11
    for i, body in log:
        before = bodies[i - 1][2]
        if i in (1, 5, 6):
            assert json.loads(body) == before | {"note" if i == 1 else "identifier": ""}
        else:
            assert body == ("" if isinstance(before, str) else json.dumps(before))
    outcomes = [sorted(map(tuple, replay_requests(x).outcomes.collect()), key=repr)
                for x in (t, t.with_table("api_requests", erased.tables["api_requests"]))]
    assert outcomes[0] == outcomes[1]

"""Merging duplicate people, worked out by hand on made-up records."""

from clubpulse.operators.merging import merge_people
from clubpulse.sources.schemas import SCHEMAS
from golden import ts


def test_one_record_remains_and_everything_follows(spark, golden):
    # In the golden club, Luz's username (3) is José's phone (1). Here Ivo (6) has
    # Luz's email, so that he is linked to José through her.
    people = [tuple(r) for r in golden.people.collect()]
    people = [(*r[:4], "LUZ@example.com ", "555-06", ts("2000-01-01").date(), *r[7:]) if r[0] == 6 else r for r in people]
    people = [(*r[:4], None, *r[5:]) if r[0] == 1 else r for r in people]
    changes = [(1, ts("2025-01-01"), 6, 10, 1, "A"), (2, ts("2025-01-01"), 2, 10, 1, "A")]
    members = [(1, 1, "J"), (1, 3, "A"), (1, 6, None), (2, 6, None), (2, 3, "E"), (1, 2, "J")]
    t = golden
    for name, rows in {"people": people, "membership_changes": changes, "club_members": members}.items():
        t = t.with_table(name, spark.createDataFrame(rows, SCHEMAS[name]))
    merge = merge_people(t)

    # Memberships of 3 and 6, one change of 6 and the attendance of 3 have moved.
    assert [tuple(r) for r in merge.report.collect()] == [
        (1, 2, "Pepe", "luz@example.com", "555-01", ts("2000-01-01").date(), 1, 4, 2)]
    assert {tuple(r) for r in merge.replaced.collect()} == {(3, 1), (6, 1)}
    assert {r.person_id for r in merge.tables["people"].collect()} == {1, 2, 4, 5}
    assert {tuple(r) for r in merge.tables["club_members"].collect()} == {(1, 1, "J"), (2, 1, "E"), (1, 2, "J")}
    for name in ("memberships", "membership_changes", "checkins", "event_attendance"):
        at = t.table(name).columns.index("person_id")
        expected = [tuple(1 if i == at and v in (3, 6) else v for i, v in enumerate(r)) for r in t.table(name).collect()]
        assert sorted(map(tuple, merge.tables[name].collect()), key=repr) == sorted(expected, key=repr)

    again = t
    for name, table in merge.tables.items():
        again = again.with_table(name, table)
    assert merge_people(again).report.count() == 0

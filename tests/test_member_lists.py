"""Taking on a member list, worked out by hand on made-up people."""

from clubpulse.operators.member_lists import match_members

LINES = [
    (1, " jose PAZ", "JOSE@example.com", None),    # José (1), who has the phone that Luz logs in with
    (2, "Luz Gil", None, "555-01"),                # Luz (3), by her username
    (3, "Mia Paz", None, "555-01"),                # a phone of the family, another name
    (4, "Noa Sur", "noa@example.com", ""),         # new
    (5, "Leo Mar", "leo@example.com", "555-77"),   # shares a phone with the next line
    (6, "Sol Mar", None, "555-77"),
    (7, "Ana Ruiz", None, " "),                    # a known name alone proves nothing
    (8, "Ian Rey", None, "555-88"),                # new
    (9, "José Paz", "jose@example.com", None),     # listed twice
]
LISTED = [(1, 10, 1), (1, 12, 1), (1, 12, 1), (9, 12, 1), (2, 10, 2), (2, 99, 1), (3, 10, 1), (4, 10, 1), (4, 11, 1)]


def test_finds_adds_and_sets_aside(spark, golden):
    lines = spark.createDataFrame(LINES, "line long, name string, email string, phone string")
    listed = spark.createDataFrame(LISTED, "line long, division_id long, role_id long")
    found = match_members(golden, lines, listed)
    assert {tuple(r) for r in found.outcomes.collect()} == {
        (1, "known", 1, 1), (2, "known", 3, 1), (3, "check", None, 0), (4, "new", 7, 2), (5, "check", None, 0),
        (6, "check", None, 0), (7, "check", None, 0), (8, "new", 8, 0), (9, "known", 1, 1)}
    assert {r.line for r in found.set_aside.collect()} == {3, 5, 6, 7}

    def added(name):
        return sorted(map(tuple, found.tables[name].exceptAll(golden.table(name)).collect()))

    assert [r[:6] for r in added("people")] == [
        (7, "Noa Sur", None, "noa@example.com", "noa@example.com", ""), (8, "Ian Rey", None, "555-88", None, "555-88")]
    # Division 99 is in no club; José is at club 1 already.
    assert added("memberships") == [(1, 12, 1, "A"), (3, 99, 1, "A"), (7, 10, 1, "A"), (7, 11, 1, "A")]
    assert added("club_members") == [(1, 7, None)]

    again = golden
    for name, table in found.tables.items():
        again = again.with_table(name, table)
    assert {(r.outcome, r.joined) for r in match_members(again, lines, listed).outcomes.collect()} == {("known", 0), ("check", 0)}

"""Past rosters from a few dated changes, worked out by hand."""

import datetime as dt

from clubpulse.operators.history import membership_history
from clubpulse.sources.schemas import SCHEMAS
from clubpulse.sources.tables import ClubTables


def day(n, hour=0):
    return dt.datetime(2026, 1, n, hour)


def test_roster_of_a_past_day(spark):
    rows = [
        # Person 1 joined, joined again without a break, and left after the day.
        (1, day(2), 1, 10, 1, "A"), (2, day(5), 1, 10, 1, "A"), (3, day(20), 1, 10, 1, "B"), (4, day(25), 1, 10, 1, "B"),
        # Person 2 left and came back on the day itself.
        (5, day(1), 2, 10, 1, "A"), (6, day(4), 2, 10, 1, None), (7, day(10, 23), 2, 10, 1, "A"),
        # Person 3 had left; a lower-case status doesn't count.
        (8, day(1), 3, 10, 1, "A"), (9, day(9), 3, 10, 1, "a"),
        # Person 4's wrong status was corrected under the same time.
        (11, day(3), 4, 10, 1, "A"), (10, day(3), 4, 10, 1, "B"),
        # Person 5 joined only later.
        (12, day(11), 5, 10, 1, "A")]
    tables = ClubTables(spark, frames={"membership_changes": spark.createDataFrame(rows, SCHEMAS["membership_changes"])})
    found = {r.person_id: (r.since, r.until) for r in membership_history(tables, "2026-01-10").collect()}
    assert found == {1: (day(2), day(20)), 2: (day(10, 23), None), 4: (day(3), None)}

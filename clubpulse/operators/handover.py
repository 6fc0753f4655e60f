"""Split the club tables into one complete copy for each club."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clubpulse.sources.tables import ClubTables

# Names the club whose copy a row belongs to, beside the row's own columns.
COPY_OF = "copy_of"


def club_copies(t: ClubTables) -> dict[str, DataFrame]:
    """Each table's rows with ``copy_of``, the club that takes them along.

    A club takes the catalogs, its own rows, those of its divisions, and whole
    events to which a division of its own is linked. Of people it takes those
    who are or were its members or checked in there; others at a shared event are
    known to it by id only. What clubs share is in the copy of each, in which
    every row is as often as in the table. Rows of clubs that don't exist go
    nowhere.
    """
    club = t.clubs.select(F.col("club_id").alias(COPY_OF))
    own = F.col("club_id") == F.col(COPY_OF)
    division = t.divisions.select(F.col("division_id").alias("_division"), "club_id").join(club, own).select("_division", COPY_OF)
    event = (t.event_divisions.join(division, F.col("division_id") == F.col("_division"))
             .select(F.col("event_id").alias("_event"), COPY_OF).distinct())

    def take(name: str, takers: DataFrame, match: Column) -> DataFrame:
        return t.table(name).join(takers, match).select(*t.table(name).columns, COPY_OF)

    copies = {name: take(name, club, own) for name in ("clubs", "divisions", "club_members", "checkins")}
    copies |= {name: take(name, division, F.col("division_id") == F.col("_division")) for name in ("memberships", "membership_changes")}
    copies |= {name: take(name, event, F.col("event_id") == F.col("_event"))
               for name in ("club_events", "event_divisions", "event_attendance")}
    copies["bridges"] = take("bridges", club, F.col("link_type").isin("club_discipline", "club_activity")
                             & (F.col("from_id") == F.col(COPY_OF))).unionByName(
        take("bridges", division, (F.col("link_type") == "discipline_division") & (F.col("to_id") == F.col("_division"))))
    # All club ids in one value (8 bytes each), as every club takes every code.
    copies["codes"] = t.codes.withColumn(COPY_OF, F.explode(club.agg(F.collect_list(COPY_OF)).scalar()))

    named = reduce(DataFrame.unionByName, (
        copies[name].select(F.col("person_id").alias("_person"), COPY_OF).distinct()
        for name in ("memberships", "membership_changes", "club_members", "checkins"))).distinct()
    copies["people"] = take("people", named, F.col("person_id") == F.col("_person"))
    return copies


_DIVISION = "(SELECT d.division_id, d.club_id FROM divisions d JOIN clubs USING (club_id))"
_EVENT = f"(SELECT DISTINCT e.event_id, d.club_id FROM event_divisions e JOIN {_DIVISION} d USING (division_id))"
_COPIES = {
    "codes": "SELECT club_id FROM clubs, codes",
    **{name: f"SELECT club_id FROM {name}" for name in ("clubs", "divisions", "club_members", "checkins")},
    **{name: f"SELECT d.club_id FROM {name} JOIN {_DIVISION} d USING (division_id)" for name in ("memberships", "membership_changes")},
    **{name: f"SELECT e.club_id FROM {name} JOIN {_EVENT} e USING (event_id)" for name in ("club_events", "event_divisions", "event_attendance")},
    "bridges": f"""SELECT from_id AS club_id FROM bridges WHERE link_type IN ('club_discipline', 'club_activity')
      UNION ALL SELECT d.club_id FROM bridges b JOIN {_DIVISION} d ON b.link_type = 'discipline_division' AND b.to_id = d.division_id""",
    "people": f"""SELECT n.club_id FROM people JOIN (
      SELECT person_id, club_id FROM club_members UNION SELECT person_id, club_id FROM checkins
      UNION SELECT person_id, d.club_id FROM memberships JOIN {_DIVISION} d USING (division_id)
      UNION SELECT person_id, d.club_id FROM membership_changes JOIN {_DIVISION} d USING (division_id)) n USING (person_id)""",
}
# Rows of each table in each club's copy.
CLUB_COPY_ROWS_SQL = " UNION ALL ".join(
    f"SELECT c.club_id, '{name}' AS table_name, count(r.club_id) AS rows FROM clubs c LEFT JOIN ({sql}) r ON r.club_id = c.club_id GROUP BY c.club_id"
    for name, sql in _COPIES.items())

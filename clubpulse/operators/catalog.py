"""Club catalog and roster lookups, for all keys at once.

Each lookup answers the per-request question of the club service (one
person's clubs, one club's sports, ...) for every key in one job; passing the
optional key restricts it to the single answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubpulse.functions.expressions import (
    PLAYER_ROLE, filter_if, fold, id_list, role_priority, visible_person)
from clubpulse.sources.tables import ClubTables


def person_clubs(t: ClubTables, person_id: int | None = None) -> DataFrame:
    """Each person's active clubs (club status exactly 'A') with the user type there."""
    clubs = t.clubs.filter(F.col("status") == "A").select("club_id", F.col("name").alias("club"))
    members = filter_if(t.club_members, person_id, F.col("person_id") == person_id)
    return (members.join(clubs, "club_id")
            .select("person_id", "club_id", "club", "user_type")
            .orderBy("person_id", fold("club").asc_nulls_first(), "club_id"))


PERSON_CLUBS_SQL = """
SELECT cm.person_id, cm.club_id, c.name AS club, cm.user_type
FROM club_members cm JOIN clubs c ON c.club_id = cm.club_id
WHERE c.status = 'A'
"""


def disciplines_of_club(t: ClubTables, club_id: int | None = None) -> DataFrame:
    """Sports each club offers, from its club-discipline links; no status test."""
    links = filter_if(t.club_disciplines, club_id, F.col("club_id") == club_id)
    return links.join(t.disciplines, "discipline_id").select(
        "club_id", "discipline_id", F.col("name").alias("discipline"))


DISCIPLINES_OF_CLUB_SQL = """
SELECT b.from_id AS club_id, b.to_id AS discipline_id, c.name AS discipline
FROM bridges b JOIN codes c ON c.code_type = 'discipline' AND c.code_id = b.to_id
WHERE b.link_type = 'club_discipline'
"""


def divisions_of_discipline(t: ClubTables, discipline_id: int | None = None) -> DataFrame:
    """Divisions linked under each discipline, inactive divisions included.

    The discipline-division link is used as written, even where the division's
    own discipline column names another discipline.
    """
    links = filter_if(t.discipline_divisions, discipline_id,
                      F.col("discipline_id") == discipline_id)
    divisions = t.divisions.select("division_id", F.col("name").alias("division"))
    return links.join(divisions, "division_id").select(
        "discipline_id", "division_id", "division")


DIVISIONS_OF_DISCIPLINE_SQL = """
SELECT b.from_id AS discipline_id, b.to_id AS division_id, d.name AS division
FROM bridges b JOIN divisions d ON d.division_id = b.to_id
WHERE b.link_type = 'discipline_division'
"""


def person_divisions(t: ClubTables, person_id: int | None = None,
                     discipline_id: int | None = None, club_id: int | None = None) -> DataFrame:
    """Active memberships in active divisions, repeated membership rows kept."""
    divisions = t.divisions.filter(F.col("status") == "A")
    divisions = filter_if(divisions, club_id, F.col("club_id") == club_id)
    divisions = filter_if(divisions, discipline_id, F.col("discipline_id") == discipline_id)
    members = t.memberships.filter(F.col("status") == "A")
    members = filter_if(members, person_id, F.col("person_id") == person_id)
    return members.join(divisions.select(
        "division_id", "club_id", "discipline_id", F.col("name").alias("division")),
        "division_id").select("person_id", "club_id", "discipline_id", "division_id", "division")


PERSON_DIVISIONS_SQL = """
SELECT m.person_id, d.club_id, d.discipline_id, m.division_id, d.name AS division
FROM memberships m JOIN divisions d ON d.division_id = m.division_id
WHERE m.status = 'A' AND d.status = 'A'
"""


def activities_of_club(t: ClubTables, club_id: int | None = None) -> DataFrame:
    """Activities enabled both globally and for the club (status exactly '1' on both)."""
    links = t.club_activities.filter(F.col("status") == "1")
    links = filter_if(links, club_id, F.col("club_id") == club_id)
    acts = t.activities.filter(F.col("status") == "1").select(
        "activity_id", F.col("name").alias("activity"))
    return (links.join(acts, "activity_id")
            .select("club_id", "activity_id", "activity")
            .orderBy("club_id", fold("activity").asc_nulls_first(), "activity_id"))


ACTIVITIES_OF_CLUB_SQL = """
SELECT b.from_id AS club_id, b.to_id AS activity_id, c.name AS activity
FROM bridges b JOIN codes c ON c.code_type = 'activity' AND c.code_id = b.to_id
WHERE b.link_type = 'club_activity' AND b.status = '1' AND c.status = '1'
"""


def division_roster(t: ClubTables, division_ids=None) -> DataFrame:
    """Every membership row of the selected active divisions with person and role.

    Ordered by role priority (2, 3, 4, 5, 1, others), then division name.
    """
    ids = id_list(division_ids)
    divisions = t.divisions.filter(F.col("status") == "A")
    if ids:
        divisions = divisions.filter(F.col("division_id").isin(ids))
    people = t.people.filter(visible_person("status")).select(
        "person_id", "name", "birth_date", "status", "nickname")
    members = t.memberships
    if ids:
        members = members.filter(F.col("division_id").isin(ids))
    return (members.select("person_id", "division_id", "role_id")
            .join(divisions.select("division_id", F.col("name").alias("division")), "division_id")
            .join(people, "person_id")
            .join(t.roles.select("role_id", F.col("name").alias("role")), "role_id")
            .orderBy(role_priority("role_id"), F.col("division").asc_nulls_first(),
                     "division_id", "person_id")
            .select("division_id", "person_id", "name", "birth_date", "status", "nickname",
                    "division", "role"))


DIVISION_ROSTER_SQL = """
SELECT m.division_id, m.person_id, p.name, p.birth_date, p.status, p.nickname,
       d.name AS division, r.name AS role
FROM memberships m
JOIN divisions d ON d.division_id = m.division_id AND d.status = 'A'
JOIN people p ON p.person_id = m.person_id AND p.status <> 6
JOIN codes r ON r.code_type = 'role' AND r.code_id = m.role_id
"""


def players(t: ClubTables, club_id=None, discipline_id=None, division_ids=None,
            active_membership: bool = False) -> DataFrame:
    """Player memberships (role 1) of active divisions, person visible.

    One row per membership row (repeats kept); ``active_membership`` also
    requires membership status 'A'.
    """
    ids = id_list(division_ids)
    divisions = t.divisions.filter(F.col("status") == "A")
    divisions = filter_if(divisions, club_id, F.col("club_id") == club_id)
    divisions = filter_if(divisions, discipline_id, F.col("discipline_id") == discipline_id)
    members = t.memberships.filter(F.col("role_id") == PLAYER_ROLE)
    if ids:
        divisions = divisions.filter(F.col("division_id").isin(ids))
        members = members.filter(F.col("division_id").isin(ids))
    if active_membership:
        members = members.filter(F.col("status") == "A")
    people = t.people.filter(visible_person("status")).select("person_id", "name", "nickname",
                                                               "birth_date")
    return (members.select("person_id", "division_id", "role_id")
            .join(divisions.select("division_id", "club_id", "discipline_id",
                                   F.col("name").alias("division")), "division_id")
            .join(people, "person_id"))

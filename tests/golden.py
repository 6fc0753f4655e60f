"""A hand-made club: every row here is made up for the tests.

It holds the cases that tell readings of the reports apart: a person in two
divisions, a hidden person (status 6), a person excluded from new events
(status 0), a person without status, an inactive club and division, a
disabled activity, a soft-deleted check-in, check-ins across the ISO year
boundary and events in several statuses.
"""

import datetime as dt
import json

from clubpulse.sources.schemas import SCHEMAS
from clubpulse.sources.tables import ClubTables


def ts(text):
    return dt.datetime.fromisoformat(text)


PEOPLE = [
    (1, "José Paz", "Pepe", "jpaz", "jose@example.com", "555-01", None, None, None, None, 1),
    (2, "Ana Ruiz", None, "aruiz", "ana@example.com", "555-02", None, None, None, None, 1),
    (3, "Luz Gil", "Lu", "555-01", "luz@example.com", None, None, None, None, None, 1),
    (4, "Teo Sol", "Teo", "tsol", "teo@example.com", None, None, None, None, None, 6),
    (5, "Eva Mar", "Evi", "emar", None, None, None, None, None, None, 0),
    (6, "Ivo Rey", "Ivo", "irey", None, None, None, None, None, None, None),
]
CLUBS = [(1, "Norte", "A"), (2, "Sur", "B")]
CODES = [
    ("discipline", 1, "Rugby", None), ("discipline", 2, "Hockey", None),
    ("role", 1, "Jugador", None), ("role", 2, "Entrenador", None),
    ("activity", 1, "Gimnasio", "1"), ("activity", 2, "Natación", "0"),
]
DIVISIONS = [(10, "M15", 1, 1, "A"), (11, "M17", 1, 1, "A"), (12, "M19", 1, 1, "B")]
CLUB_MEMBERS = [(1, 1, "J"), (2, 1, "J"), (1, 3, "A")]
BRIDGES = [
    ("club_discipline", 1, 1, None), ("club_discipline", 2, 2, None),
    ("discipline_division", 1, 10, None), ("discipline_division", 1, 12, None),
    ("club_activity", 1, 1, "1"), ("club_activity", 1, 2, "1"),
]
MEMBERSHIPS = [(1, 10, 1, "A"), (1, 11, 1, "A"), (2, 10, 1, "B"), (3, 10, 2, "A"),
               (4, 10, 1, "A"), (5, 11, 1, "A"), (6, 10, 1, "A")]
CHECKINS = [
    (1, 1, 1, 1, ts("2024-12-29 23:59:59"), None, "A"),
    (2, 1, 1, 1, ts("2024-12-30 00:00:00"), None, "A"),
    (3, 1, 1, 1, ts("2025-01-02 18:00:00"), "tarde", "A"),
    (4, 1, 2, 1, ts("2025-01-06 09:00:00"), None, "A"),
    (5, 1, 1, 1, ts("2025-01-07 09:00:00"), None, "B"),
    (6, 1, 1, 4, ts("2025-01-07 10:00:00"), None, "A"),
    (7, 1, 1, 2, ts("2025-01-20 10:00:00"), None, "A"),
]
CLUB_EVENTS = [
    (100, ts("2025-01-04 10:00:00"), "E", None, None, "F"),
    (101, ts("2025-01-08 18:00:00"), "P", None, None, "F"),
    (102, ts("2025-01-05 10:00:00"), "E", None, None, "B"),
    (103, ts("2025-01-06 10:00:00"), "E", None, None, "A"),
]
EVENT_DIVISIONS = [(100, 10), (100, 11), (101, 10), (102, 10), (103, 12)]
EVENT_ATTENDANCE = [(100, 1, "P"), (100, 2, "AA"), (100, 3, "P"), (100, 4, "P"),
                    (100, 5, "I"), (101, 1, "PN")]


def requests(spark, bodies):
    """An api_requests table from (request_id, route, body) triples; bodies
    that are dicts are written as JSON, strings are kept as given."""
    rows = [(rid, dt.datetime(2025, 1, 8, 12, 0, 0) + dt.timedelta(minutes=rid), route,
             body if isinstance(body, str) else json.dumps(body)) for rid, route, body in bodies]
    return spark.createDataFrame(rows, SCHEMAS["api_requests"])


def golden_tables(spark, api_bodies=()):
    frames = {
        "people": PEOPLE, "clubs": CLUBS, "codes": CODES, "divisions": DIVISIONS,
        "club_members": CLUB_MEMBERS, "bridges": BRIDGES, "memberships": MEMBERSHIPS,
        "checkins": CHECKINS, "club_events": CLUB_EVENTS, "event_divisions": EVENT_DIVISIONS,
        "event_attendance": EVENT_ATTENDANCE,
    }
    dfs = {name: spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in frames.items()}
    dfs["api_requests"] = requests(spark, api_bodies)
    return ClubTables.from_frames(spark, dfs)

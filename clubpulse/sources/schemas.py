"""Declared schemas of the raw club tables.

Tables are always read with these schemas, never with inference, so a file
with a drifted type fails at read time instead of changing query results.
"""

from __future__ import annotations

from pyspark.sql import types as T

_DDL = {
    "codes": "code_type STRING, code_id BIGINT, name STRING, status STRING",
    "clubs": "club_id BIGINT, name STRING, status STRING",
    "divisions": "division_id BIGINT, name STRING, club_id BIGINT, discipline_id BIGINT, status STRING",
    "bridges": "link_type STRING, from_id BIGINT, to_id BIGINT, status STRING",
    "people": (
        "person_id BIGINT, name STRING, nickname STRING, username STRING, email STRING, "
        "phone STRING, birth_date DATE, color STRING, photo STRING, user_type STRING, status INT"
    ),
    "memberships": "person_id BIGINT, division_id BIGINT, role_id BIGINT, status STRING",
    "club_members": "club_id BIGINT, person_id BIGINT, user_type STRING",
    "checkins": (
        "checkin_id BIGINT, activity_id BIGINT, club_id BIGINT, person_id BIGINT, "
        "ts TIMESTAMP_NTZ, note STRING, status STRING"
    ),
    "club_events": (
        "event_id BIGINT, ts TIMESTAMP_NTZ, kind STRING, subkind STRING, note STRING, status STRING"
    ),
    "event_divisions": "event_id BIGINT, division_id BIGINT",
    "event_attendance": "event_id BIGINT, person_id BIGINT, mark STRING",
    "api_requests": "request_id BIGINT, received_at TIMESTAMP_NTZ, route STRING, body STRING",
    "membership_changes": (
        "change_id BIGINT, changed_at TIMESTAMP_NTZ, person_id BIGINT, division_id BIGINT, "
        "role_id BIGINT, status STRING"
    ),
    "request_sessions": "request_id BIGINT, session_id BIGINT",
}

TABLE_NAMES = tuple(_DDL)

_TYPES = {
    "BIGINT": T.LongType(), "INT": T.IntegerType(), "STRING": T.StringType(),
    "DATE": T.DateType(), "TIMESTAMP_NTZ": T.TimestampNTZType(),
}


def _struct(ddl: str) -> T.StructType:
    fields = []
    for part in ddl.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


SCHEMAS: dict[str, T.StructType] = {name: _struct(ddl) for name, ddl in _DDL.items()}


def schema(name: str) -> T.StructType:
    return SCHEMAS[name]

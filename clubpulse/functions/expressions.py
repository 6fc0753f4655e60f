"""Built-in column expressions used across the operators.

Everything here is a plain ``pyspark.sql.functions`` expression, so it runs
inside whole-stage code generation; nothing calls back into Python.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accented letters that searches, name sorts and identifier matching treat as
# their plain form, in order: á é í ó ú ü ñ read as a e i o u u n.
ACCENTED = "áéíóúüñ"
PLAIN = "aeiouun"

# Live check-ins carry exactly this status; 'a', 'B', 'X' and NULL are not live.
LIVE = "A"

# Player role id.
PLAYER_ROLE = 1

# Person status hidden from rosters and reports, and the one also skipped when
# new events get their invitation rows.
HIDDEN_STATUS = 6
EXCLUDED_STATUS = 0

# Display order of roles in a roster: 2, 3, 4, 5, then players (1), then others.
ROLE_ORDER = (2, 3, 4, 5, 1)

# Attendance marks and their labels.
MARK_LABELS = (
    ("P", "Presente"),
    ("PN", "Presente no entrena"),
    ("A", "Ausente con aviso"),
    ("AA", "Ausente sin aviso"),
)
UNKNOWN_MARK_LABEL = "Desconocido"
PRESENT_MARKS = ("P", "PN")
REAL_MARKS = ("P", "PN", "A", "AA")
UNMARKED = "I"

# Event status codes a request may set.
SETTABLE_EVENT_STATUS = ("A", "I", "F", "C", "B")
FINISHED = "F"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold(c: Column | str) -> Column:
    """Lower case with Spanish accents read plain, for case- and accent-blind text."""
    return F.translate(F.lower(col(c)), ACCENTED, PLAIN)


def fold_trimmed(c: Column | str) -> Column:
    return fold(F.trim(col(c)))


def as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def as_datetime(value: dt.date | dt.datetime | str) -> dt.datetime:
    """A timestamp parameter; a bare date means its midnight."""
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime.combine(value, dt.time())
    text = str(value).strip()
    if len(text) == 10:
        return dt.datetime.combine(dt.date.fromisoformat(text), dt.time())
    return dt.datetime.fromisoformat(text)


def ts_lit(value: dt.date | dt.datetime | str) -> Column:
    """A TIMESTAMP_NTZ literal (wall-clock time, no zone)."""
    return F.lit(as_datetime(value).isoformat(sep=" ")).cast("timestamp_ntz")


def date_lit(value: dt.date | str) -> Column:
    return F.lit(as_date(value).isoformat()).cast("date")


def midnight_days_before(as_of: dt.date | str, days: int) -> Column:
    """Midnight of ``as_of`` minus ``days``: the start of a look-back window."""
    return ts_lit(as_date(as_of) - dt.timedelta(days=int(days)))


def day_after(as_of: dt.date | str) -> Column:
    """Midnight after ``as_of``: the exclusive end of a window that includes as_of."""
    return ts_lit(as_date(as_of) + dt.timedelta(days=1))


def iso_week_id(ts: Column | str) -> Column:
    """ISO week-year * 100 + ISO week, so 2025-12-29 is 202601."""
    ts = col(ts)
    return (F.extract(F.lit("YEAROFWEEK"), ts) * 100 + F.weekofyear(ts)).cast("int")


def week_monday(ts: Column | str) -> Column:
    """Monday of the ISO week of ``ts`` as a DATE."""
    d = F.to_date(col(ts))
    return F.date_sub(d, F.weekday(d))


def month_start(ts: Column | str) -> Column:
    """First day of the calendar month of ``ts``."""
    return F.trunc(F.to_date(col(ts)), "month")


def live(status: Column | str = "status") -> Column:
    """True for live check-ins (status exactly 'A')."""
    return col(status) == F.lit(LIVE)


def percent_text(count: Column | str, expected: int) -> Column:
    """``count * 100 / expected`` rounded half up, as text with two decimals and '%'.

    Computed in integer hundredths, so 1 of 3 is '33.33%' and 3 of 3 is
    '100.00%'; NULL when the target is 0.
    """
    if int(expected) == 0:
        return F.lit(None).cast("string")
    e = int(expected)
    hundredths = F.floor((col(count).cast("long") * 20000 + e) / (2 * e)).cast("long")
    return F.concat(
        (hundredths / 100).cast("long").cast("string"), F.lit("."),
        F.lpad((hundredths % 100).cast("string"), 2, "0"), F.lit("%"))


def mark_label(mark: Column | str = "mark") -> Column:
    """Readable label of an attendance mark; anything unknown is 'Desconocido'."""
    m = col(mark)
    expr = None
    for code, label in MARK_LABELS:
        expr = F.when(m == code, label) if expr is None else expr.when(m == code, label)
    return expr.otherwise(UNKNOWN_MARK_LABEL)


def role_priority(role_id: Column | str = "role_id") -> Column:
    """Sort key of a role in a roster: 2, 3, 4, 5, then players (1), then others."""
    r = col(role_id)
    expr = None
    for rank, role in enumerate(ROLE_ORDER):
        expr = F.when(r == role, rank) if expr is None else expr.when(r == role, rank)
    return expr.otherwise(len(ROLE_ORDER))


def visible_person(status: Column | str = "status") -> Column:
    """Person status not 6 and not NULL (hidden people leave rosters and reports)."""
    return col(status) != HIDDEN_STATUS


def invitable_person(status: Column | str = "status") -> Column:
    """Person status neither 6, 0 nor NULL: gets attendance rows for new events."""
    return ~col(status).isin(HIDDEN_STATUS, EXCLUDED_STATUS) & col(status).isNotNull()


def filter_if(df, given, predicate):
    """Apply ``predicate`` only when the optional parameter was given."""
    return df.filter(predicate) if given is not None else df


def id_list(ids) -> list[int] | None:
    """Normalise a division-id parameter: a single id is a one-element list,
    and an empty list or None means no filter."""
    if ids is None:
        return None
    if isinstance(ids, (int,)):
        ids = [ids]
    ids = [int(i) for i in ids]
    return ids or None

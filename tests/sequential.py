"""A one-request-at-a-time model of the change jobs, in plain Python.

It applies logged requests in request_id order to small tables held in
dictionaries, the way the club service applies them, and is the brute-force
model the bulk Spark jobs are compared with.
"""

import datetime as dt
import json
import re

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?)?$")


def parse(body):
    try:
        value = json.loads(body)
    except (ValueError, TypeError):
        return None
    return value if isinstance(value, dict) else None


def to_id(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, float):
        return int(v) if v.is_integer() else None
    if isinstance(v, str) and re.fullmatch(r"\s*-?\d+\s*", v):
        return int(v)
    return None


def text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v)


def present(v):
    return v not in (None, 0, "")


def given(v):
    """The text of a value that is not missing."""
    return text(v) if present(v) else None


def iso_utc(s):
    if not isinstance(s, str) or not ISO.match(s):
        return None
    try:
        t = dt.datetime.fromisoformat(s.replace("Z", "+00:00"))
    except ValueError:
        return None
    if t.tzinfo is not None:
        t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return t.replace(microsecond=0)


def distinct_requests(rows, route):
    seen = {}
    for r in rows:
        if r["route"] == route:
            seen.setdefault(r["request_id"], r)
    return [seen[k] for k in sorted(seen)]


def checkin_changes(requests, checkins):
    table = {r["checkin_id"]: dict(r) for r in checkins}
    next_id = max(table, default=0)
    out = {}
    for r in distinct_requests(requests, "/actividad_asistencia"):
        body = parse(r["body"])
        rid = r["request_id"]
        if body is None:
            out[rid] = ("rejected", "unparseable", None)
            continue
        cid = to_id(body.get("checkin_id"))
        if cid is not None and cid > 0:
            if cid in table:
                table[cid]["status"] = given(body.get("status")) or "B"
                out[rid] = ("updated", None, cid)
            else:
                out[rid] = ("not_found", None, cid)
            continue
        reason = None
        for key in ("club_id", "activity_id", "person_id"):
            if not present(to_id(body.get(key))):
                reason = f"missing {key}"
                break
        ts_text = given(body.get("ts"))
        if reason is None and ts_text in (None, ""):
            reason = "missing ts"
        ts = iso_utc(ts_text) if reason is None else None
        if reason is None and ts is None:
            reason = "bad ts"
        if reason:
            out[rid] = ("rejected", reason, None)
            continue
        next_id += 1
        table[next_id] = {"checkin_id": next_id, "activity_id": to_id(body["activity_id"]),
                          "club_id": to_id(body["club_id"]), "person_id": to_id(body["person_id"]),
                          "ts": ts, "note": given(body.get("note")), "status": "A"}
        out[rid] = ("inserted", None, next_id)
    return out, table


def attendance_marks(requests, attendance):
    rows = [dict(r) for r in attendance]
    out = {}
    for r in distinct_requests(requests, "/evento_asistencia"):
        body = parse(r["body"])
        rid = r["request_id"]
        if body is None:
            out[rid] = ("rejected", "unparseable", 0)
            continue
        ev, person, mark = to_id(body.get("event_id")), to_id(body.get("person_id")), given(body.get("mark"))
        reason = ("missing event_id" if not present(ev) else "missing person_id"
                  if not present(person) else "missing mark" if mark in (None, "") else None)
        if reason:
            out[rid] = ("rejected", reason, 0)
            continue
        hits = [x for x in rows if x["event_id"] == ev and x["person_id"] == person]
        for x in hits:
            x["mark"] = mark
        out[rid] = ("updated" if hits else "not_found", None, len(hits))
    return out, rows


def event_status(requests, events):
    table = {e["event_id"]: dict(e) for e in events}
    out = {}
    for r in distinct_requests(requests, "/evento_estado"):
        body = parse(r["body"])
        rid = r["request_id"]
        if body is None:
            out[rid] = ["rejected", "unparseable", None, None]
            continue
        ev, status = to_id(body.get("event_id")), given(body.get("status"))
        ev = ev if present(ev) else None
        reason = ("missing event_id" if ev is None else "missing status"
                  if status in (None, "") else "bad status"
                  if status not in ("A", "I", "F", "C", "B") else None)
        if reason:
            out[rid] = ["rejected", reason, ev, None]
        elif ev in table:
            table[ev]["status"] = status
            out[rid] = ["updated", None, ev, None]
        else:
            out[rid] = ["not_found", None, ev, None]
    for v in out.values():
        if v[0] == "updated":
            v[3] = table[v[2]]["status"]
    return {k: tuple(v) for k, v in out.items()}, table


def _valid_date(s):
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2}", s):
        return None
    try:
        return dt.date.fromisoformat(s)
    except ValueError:
        return None


def _valid_time(s):
    m = re.fullmatch(r"(\d{2}):(\d{2})", s)
    if not m or int(m.group(1)) > 23 or int(m.group(2)) > 59:
        return None
    return dt.time(int(m.group(1)), int(m.group(2)))


def create_events(requests, events, memberships, people):
    next_id = max((e["event_id"] for e in events), default=0)
    status = {p["person_id"]: p["status"] for p in people}
    members = {}
    for m in memberships:
        members.setdefault(m["division_id"], set()).add(m["person_id"])
    out, new_events, links, invited = {}, [], [], []
    for r in distinct_requests(requests, "/nuevo_evento"):
        body = parse(r["body"])
        rid = r["request_id"]
        if body is None:
            out[rid] = ("rejected", "unparseable", None, 0, 0)
            continue
        ids = body.get("division_ids")
        if not isinstance(ids, list):
            out[rid] = ("rejected", "missing division_ids", None, 0, 0)
            continue
        date_text, time_text = given(body.get("date")), given(body.get("time"))
        day = _valid_date(date_text) if date_text is not None else None
        clock = _valid_time(time_text) if time_text is not None else None
        if (date_text is not None and day is None) or (time_text is not None and clock is None):
            out[rid] = ("rejected", "bad date", None, 0, 0)
            continue
        next_id += 1
        ts = dt.datetime.combine(day, clock or dt.time()) if day else None
        new_events.append((next_id, ts, text(body.get("kind")), text(body.get("subkind")),
                           text(body.get("note")), "A"))
        divisions = sorted({to_id(x) for x in ids if to_id(x) is not None})
        people_in = set()
        for d in divisions:
            links.append((next_id, d))
            people_in |= {p for p in members.get(d, ()) if status.get(p) not in (None, 0, 6)
                          and p in status}
        invited += [(next_id, p, "I") for p in sorted(people_in)]
        out[rid] = ("inserted", None, next_id, len(divisions), len(people_in))
    return out, new_events, links, invited


def replay(requests, checkins, events, links, attendance, memberships, people):
    """All routes in one pass: each request meets the tables as the ones below it
    left them. Returns (route, outcome, reason, target, rows) per request and the
    tables."""
    steps = {"/actividad_asistencia", "/evento_asistencia", "/nuevo_evento", "/evento_estado"}
    links, out = list(links), {}
    for r in sorted({r["request_id"]: r for r in requests if r["route"] in steps}.values(), key=lambda r: r["request_id"]):
        rid, route = r["request_id"], r["route"]
        target, rows = None, 0
        if route == "/actividad_asistencia":
            done, table = checkin_changes([r], checkins)
            checkins = list(table.values())
            outcome, reason, target = done[rid]
            rows = 1
        elif route == "/evento_asistencia":
            done, attendance = attendance_marks([r], attendance)
            outcome, reason, rows = done[rid]
            target = to_id((parse(r["body"]) or {}).get("event_id"))
        elif route == "/evento_estado":
            done, table = event_status([r], events)
            events = list(table.values())
            outcome, reason, target, _ = done[rid]
            rows = 1
        else:
            done, new, linked, invited = create_events([r], events, memberships, people)
            outcome, reason, target, *counts = done[rid]
            rows = 1 + sum(counts)
            events = events + [dict(zip(("event_id", "ts", "kind", "subkind", "note", "status"), e)) for e in new]
            links += linked
            attendance = attendance + [dict(zip(("event_id", "person_id", "mark"), a)) for a in invited]
        if outcome in ("rejected", "not_found"):
            target, rows = None, 0
        out[rid] = (route, outcome, reason, target, rows)
    return out, checkins, events, links, attendance


def without(requests, refused, checkins, events, links, attendance, memberships, people):
    """The tables as the log would leave them without the refused requests. New
    rows keep the ids they have with them: rows that a refused request adds are
    taken out again, with their ids noted, and no later request finds them."""
    log = {r["request_id"]: r for r in requests}
    full = replay(requests, checkins, events, links, attendance, memberships, people)[0]
    for rid in sorted(log):
        if rid in refused or rid not in full:
            continue
        route, outcome, _, target, _ = full[rid]
        body = parse(log[rid]["body"])
        if outcome == "inserted" and route == "/nuevo_evento":
            _, new, linked, invited = create_events([log[rid]], [{"event_id": target - 1}], memberships, people)
            events = events + [dict(zip(("event_id", "ts", "kind", "subkind", "note", "status"), e)) for e in new]
            links = links + linked
            attendance = attendance + [dict(zip(("event_id", "person_id", "mark"), a)) for a in invited]
        elif outcome == "inserted":
            checkins = checkins + [checkin_changes([log[rid]], [{"checkin_id": target - 1}])[1][target]]
        elif outcome == "updated" and route == "/actividad_asistencia":
            checkins = [r | {"status": given(body.get("status")) or "B"} if r["checkin_id"] == target else r for r in checkins]
        elif outcome == "updated" and route == "/evento_estado":
            events = [r | {"status": given(body.get("status"))} if r["event_id"] == target else r for r in events]
        elif outcome == "updated":
            attendance = attendance_marks([log[rid]], attendance)[1]
    return checkins, events, links, attendance

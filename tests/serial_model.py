"""A one-request-at-a-time model of the member service, for tests only.

It applies commands in seq order to an in-memory store, the way the service
handles requests, and is deliberately written without Spark so that the
set-based jobs can be checked against it.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import re

GOALS = ["SLEEP_BETTER", "MOVE_MORE", "EAT_WELL", "STRESS_LESS", "BUILD_STRENGTH"]
BLANK = {chr(c) for c in [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x1680, *range(0x2000, 0x2007),
                           *range(0x2008, 0x200B), 0x2028, 0x2029, 0x205F, 0x3000]}
TRIM = "".join(chr(c) for c in range(0x21))
EMAIL_RE = re.compile(r"\A[^@ \t\n\x0b\f\r]+@[^@ \t\n\x0b\f\r]+\.[^@ \t\n\x0b\f\r]+\Z")
UUID_RE = re.compile(r"\A([0-9a-fA-F]{1,8})-([0-9a-fA-F]{1,4})-([0-9a-fA-F]{1,4})-([0-9a-fA-F]{1,4})"
                     r"-([0-9a-fA-F]{1,12})\Z")


def blank(s):
    return s is None or all(c in BLANK for c in s)


def norm_email(s):
    return None if s is None else s.strip(TRIM).lower()


def trim(s):
    return None if s is None else s.strip(TRIM)


def units(s):
    return len(s.encode("utf-16-be")) // 2


def email_err(s):
    if blank(s):
        return "EMAIL_BLANK"
    if not EMAIL_RE.match(norm_email(s)):
        return "EMAIL_INVALID"
    return None


def name_err(s):
    if blank(s) or trim(s) == "":
        return "NAME_BLANK"
    if units(trim(s)) > 120:
        return "NAME_TOO_LONG"
    return None


def register_field_error(email, name):
    e = email_err(email) or name_err(name)
    if e:
        return e
    if len(norm_email(email)) > 320:
        return "EMAIL_TOO_LONG"
    return None


def canon(raw):
    if raw is None:
        return None
    m = UUID_RE.match(raw)
    if not m:
        return None
    widths = [8, 4, 4, 4, 12]
    return "-".join(g.lower().rjust(w, "0") for g, w in zip(m.groups(), widths))


def member_id(seq):
    h = hashlib.md5(f"member:{seq}".encode()).hexdigest()
    return f"{h[:8]}-{h[8:12]}-{h[12:16]}-{h[16:20]}-{h[20:]}"


def utc_date(ts):
    if ts.tzinfo is not None:
        ts = ts.astimezone(dt.timezone.utc)
    return ts.date()


def status_of(code, ok):
    if code is None:
        return ok
    if code == "MEMBER_NOT_FOUND":
        return 404
    if code in ("EMAIL_TAKEN", "ALREADY_ONBOARDED"):
        return 409
    return 400


class Service:
    """In-memory member store with the service's rules."""

    def __init__(self, stored_rows):
        self.emails = set()
        self.members = {}
        for r in stored_rows:
            self.emails.add(norm_email(r["email"]))
            self.members[r["id"]] = {"onboarded": r["status"] == "ONBOARDED", "row": dict(r), "changed": False}
        self.events = []

    def register(self, seq, ts, email, name, pre_error=None):
        code = pre_error or register_field_error(email, name)
        e = norm_email(email)
        if code is None and e in self.emails:
            code = "EMAIL_TAKEN"
        if code is not None:
            return None, code
        mid = member_id(seq)
        self.emails.add(e)
        self.members[mid] = {"onboarded": False, "changed": True, "row": {
            "id": mid, "email": e, "full_name": trim(name), "status": "REGISTERED", "goals": None,
            "date_of_birth": None, "registered_at": ts, "onboarded_at": None}}
        self.events.append((seq, "MemberRegistered", mid, e, None, ts))
        return mid, None

    def onboard(self, seq, ts, raw_id, goals, dob, pre_error=None, check_empty=True):
        c = canon(raw_id)
        if pre_error is not None:
            return c, pre_error, None
        if goals is not None and any(g is None or g not in GOALS for g in goals):
            return c, "GOAL_UNKNOWN", None
        if c is None:
            return None, "ID_INVALID", None
        m = self.members.get(c)
        if m is None:
            return c, "MEMBER_NOT_FOUND", None
        if check_empty and (goals is None or len(goals) == 0):
            return c, "GOALS_EMPTY", None
        if dob is not None and dob >= utc_date(ts):
            return c, "DOB_NOT_PAST", None
        if m["onboarded"]:
            return c, "ALREADY_ONBOARDED", None
        clean = [g for g in GOALS if g in goals]
        m["onboarded"] = True
        m["changed"] = True
        row = m["row"]
        row.update(email=norm_email(row["email"]), full_name=trim(row["full_name"]), status="ONBOARDED",
                   goals=",".join(clean), date_of_birth=dob, onboarded_at=ts)
        self.events.append((seq, "MemberOnboarded", c, None, clean, ts))
        return c, None, clean

    def member_rows(self):
        return [m["row"] for m in self.members.values()]


def replay(signups, onboards, stored):
    """Outcomes ``{seq: (command, member_id, error_code, status)}`` and the service."""
    svc = Service(stored)
    cmds = {}
    for r in signups:
        cmds[r["seq"]] = ("register", r)
    for r in onboards:
        cmds[r["seq"]] = ("onboard", r)
    out = {}
    for seq in sorted(cmds):
        kind, r = cmds[seq]
        if kind == "register":
            mid, code = svc.register(seq, r["ts"], r["email"], r["full_name"])
            out[seq] = ("register", mid, code, status_of(code, 201))
        else:
            mid, code, _ = svc.onboard(seq, r["ts"], r["member_id"], r["goals"], r["date_of_birth"])
            out[seq] = ("onboard", mid, code, status_of(code, 200))
    return out, svc


# ---------------------------------------------------------------------------
# JSON request bodies and intents, decoded with the standard library

class _Raw(str):
    """A number kept as its JSON text."""


def strict_json(body):
    """``(True, value)`` for strict JSON (no NaN, nothing after the value; the last of repeated keys counts), else ``(False, None)``."""
    if body is None:
        return False, None

    def bad(_):
        raise ValueError("constant")

    try:
        return True, json.loads(body, parse_constant=bad,
                                parse_int=_Raw, parse_float=_Raw)
    except (ValueError, RecursionError):
        return False, None


def as_text(v):
    """A string decoded, a number as its text, a boolean as true/false, containers as compact JSON."""
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, _Raw):
        return str(v)
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def is_number(v):
    return isinstance(v, _Raw)


def signup_body(body):
    """(email, full_name, error_code) of a registration body."""
    ok, v = strict_json(body)
    if not ok or not isinstance(v, dict) or isinstance(v.get("email"), (list, dict)) or \
            isinstance(v.get("fullName"), (list, dict)):
        return None, None, "BODY_MALFORMED"
    email, name = as_text(v.get("email")), as_text(v.get("fullName"))
    if blank(email) or blank(name):
        return email, name, "FIELD_REQUIRED"
    return email, name, None


def iso_date(text):
    if not isinstance(text, str) or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def onboarding_body(body):
    """(goals, date_of_birth, error_code) of an onboarding body."""
    ok, v = strict_json(body)
    if not ok or not isinstance(v, dict):
        return None, None, "BODY_MALFORMED"
    goals = v.get("goals")
    dob = v.get("dateOfBirth", None)
    if goals is not None and not isinstance(goals, list):
        return None, None, "BODY_MALFORMED"
    if isinstance(goals, list) and any(g is not None and (not isinstance(g, str) or is_number(g)) for g in goals):
        return None, None, "BODY_MALFORMED"
    dob_date = None
    if dob is not None and not (isinstance(dob, str) and not is_number(dob) and dob == ""):
        if not isinstance(dob, str) or is_number(dob) or iso_date(dob) is None:
            return None, None, "BODY_MALFORMED"
        dob_date = iso_date(dob)
    if isinstance(goals, list) and any(g is None or g not in GOALS for g in goals):
        return None, dob_date, "GOAL_UNKNOWN"
    if not goals:
        return None, dob_date, "FIELD_REQUIRED"
    return [g for g in GOALS if g in goals], dob_date, None


def falsy(v):
    if v is None or v is False:
        return True
    if isinstance(v, _Raw):
        return float(v) == 0.0
    if isinstance(v, (str, list, dict)) and len(v) == 0:
        return True
    return False


def intent(body):
    """Parsed intent: dict with full_name, email, goals, date_of_birth, missing_info, error_code."""
    ok, v = strict_json(body)
    if not ok or not isinstance(v, dict) or (v.get("goals") is not None and not isinstance(v.get("goals"), list)):
        return {"full_name": None, "email": None, "goals": None, "date_of_birth": None, "missing_info": [],
                "error_code": "INTENT_MALFORMED"}
    missing = [f for f in ("full_name", "email", "goals") if falsy(v.get(f))]
    goals = [as_text(g) for g in (v.get("goals") or [])]
    return {"full_name": as_text(v.get("full_name")), "email": as_text(v.get("email")), "goals": goals,
            "date_of_birth": as_text(v.get("date_of_birth")), "missing_info": missing,
            "error_code": "INTENT_INCOMPLETE" if missing else None}


ONBOARD_PATH = re.compile(r"\A/api/members/([^/]+)/onboarding\Z")
GET_PATH = re.compile(r"\A/api/members/([^/]+)\Z")


def serve_api(requests, stored):
    """``{seq: (route, member_id, error_code, status)}`` for a distinct-by-seq API log."""
    return serve_requests(Service(stored), requests)


def serve_requests(svc, requests):
    out = {}
    for r in sorted(requests, key=lambda r: r["seq"]):
        seq, ts, method, path = r["seq"], r["ts"], r["method"], r["path"]
        if method == "POST" and path == "/api/members":
            email, name, err = signup_body(r["body"])
            mid, code = svc.register(seq, ts, email, name, pre_error=err)
            out[seq] = ("register", mid, code, status_of(code, 201))
        elif method == "POST" and ONBOARD_PATH.match(path):
            raw = ONBOARD_PATH.match(path).group(1)
            goals, dob, err = onboarding_body(r["body"])
            mid, code, _ = svc.onboard(seq, ts, raw, goals, dob, pre_error=err, check_empty=False)
            out[seq] = ("onboard", canon(raw), code, status_of(code, 200))
        elif method == "GET" and GET_PATH.match(path):
            c = canon(GET_PATH.match(path).group(1))
            code = "ID_INVALID" if c is None else ("MEMBER_NOT_FOUND" if c not in svc.members else None)
            out[seq] = ("get", c, code, status_of(code, 200))
        else:
            out[seq] = ("unknown", None, "ROUTE_UNKNOWN", 404)
    return out


def run_intents(messages, stored):
    """``{seq: (state, member_id, member_status, error_code)}`` for distinct intent messages."""
    return run_messages(Service(stored), messages)


def run_messages(svc, messages):
    out = {}
    for r in sorted(messages, key=lambda r: r["seq"]):
        p = intent(r["body"])
        if p["error_code"]:
            out[r["seq"]] = ("failed", None, None, p["error_code"])
            continue
        mid, code = svc.register(r["seq"], r["ts"], p["email"], p["full_name"])
        if code:
            out[r["seq"]] = ("failed", None, None, code)
            continue
        dob_text = p["date_of_birth"]
        dob = iso_date(dob_text)
        if any(g is None or g not in GOALS for g in p["goals"]):
            code = "GOAL_UNKNOWN"
        elif dob_text not in (None, "") and dob is None:
            code = "BODY_MALFORMED"
        elif dob is not None and dob >= utc_date(r["ts"]):
            code = "DOB_NOT_PAST"
        else:
            svc.onboard(r["seq"], r["ts"], mid, p["goals"], dob)
        out[r["seq"]] = ("completed" if code is None else "failed", mid,
                         "ONBOARDED" if code is None else "REGISTERED", code)
    return out


def all_channels(signups, onboards, requests, messages, stored):
    """``{seq: (source, member_id, error_code)}`` of one service that gets every channel's requests, and the service."""
    svc, out = Service(stored), {}
    rows = [(r["seq"], source, r) for source, some in (("signup_requests", signups), ("onboarding_requests", onboards),
                                                       ("api_requests", requests), ("intent_messages", messages)) for r in some]
    for seq, source, r in sorted({seq: (seq, source, r) for seq, source, r in rows}.values(), key=lambda x: x[0]):
        if source == "signup_requests":
            member, code = svc.register(seq, r["ts"], r["email"], r["full_name"])
        elif source == "onboarding_requests":
            member, code, _ = svc.onboard(seq, r["ts"], r["member_id"], r["goals"], r["date_of_birth"])
        elif source == "api_requests":
            route, member, code, _ = serve_requests(svc, [r])[seq]
            if route == "unknown":
                continue
        else:
            _, member, _, code = run_messages(svc, [r])[seq]
        out[seq] = (source, member, code)
    return out, svc


def stored_problem(row, day):
    """What is wrong with a stored row, and its goals."""
    tokens = [] if blank(row["goals"]) else [t.strip(TRIM) for t in row["goals"].split(",")]
    goals = [t for t in tokens if t]
    problem = None
    if any(g not in GOALS for g in goals):
        problem = "GOAL_UNKNOWN"
    elif tokens and not goals:
        problem = "GOALS_EMPTY"
    elif tokens and row["date_of_birth"] is not None and row["date_of_birth"] >= day:
        problem = "DOB_NOT_PAST"
    elif canon(row["id"]) is None:
        problem = "ID_INVALID"
    problem = problem or email_err(row["email"]) or name_err(row["full_name"])
    if problem is None and row["status"] not in ("REGISTERED", "ONBOARDED"):
        problem = "STATUS_UNKNOWN"
    return problem, [g for g in GOALS if g in goals]

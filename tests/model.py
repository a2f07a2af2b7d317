"""A plain-Python model of the attribution rules, used as a brute-force oracle.

It re-implements the rules row by row with the standard ``json`` module and
a sequential walk, independently of the Spark code under test."""

from __future__ import annotations

import json
import math
from decimal import Decimal, InvalidOperation

WS = " \t\n\r"
COUNTRIES = ("GB", "US")
ENDPOINTS = ("/growAlong/v1/api/common/validSmsCode", "/growAlong/v1/api/common/verifyThirdAccount",
             "/growAlong/v1/api/common/sendSmsV3")
MISSING = object()


def _no_constants(name):
    raise ValueError(name)


_DECODER = json.JSONDecoder(parse_constant=_no_constants)


def leading_object(text):
    """The object the text starts with (after white space), else None."""
    if text is None:
        return None
    i = 0
    while i < len(text) and text[i] in WS:
        i += 1
    try:
        v, _ = _DECODER.raw_decode(text, i)
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def whole_object(text):
    """The object that is the whole text (white space aside), else None."""
    if text is None:
        return None
    try:
        v = _DECODER.decode(text.strip(WS))
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def as_text(v):
    """A JSON value as text, the way a field read as a string sees it."""
    if v is MISSING or v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return repr(v)
    return json.dumps(v, separators=(",", ":"))


def as_long(v):
    if v is MISSING or v is None or isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v if -2**63 <= v < 2**63 else None
    if isinstance(v, float):
        if math.isnan(v) or math.isinf(v):
            return None
        d = Decimal(repr(v))
    elif isinstance(v, str):
        try:
            d = Decimal(v.strip())
        except InvalidOperation:
            return None
        if not d.is_finite():
            return None
    else:
        return None
    if abs(d) >= Decimal(10) ** 20:
        return None
    n = int(d)  # truncates toward zero
    return n if -2**63 <= n < 2**63 else None


def classify_click(text):
    """(reason, row) where row = (device, creative, country, ts) when eligible."""
    o = leading_object(text)
    if o is None:
        return "malformed", None
    dev = as_text(o.get("ef_idfdt", MISSING))
    cre = as_text(o.get("creative_id", MISSING))
    cty = as_text(o.get("country", MISSING))
    ts = as_long(o.get("event_timestamp", MISSING))
    if dev is None:
        return "no_device", None
    if cre is None:
        return "no_creative", None
    if len(cre) >= 2 and cty is None:
        return "no_country", None
    kept = dev != "" and len(cre) >= 2 and cty in COUNTRIES
    if kept and ts is None:
        return "bad_timestamp", None
    return None, ((dev, cre, cty, ts) if kept else None)


def unwrap(o):
    """(status, leaf): status 'ok', 'drop' or 'bad'."""
    cur = o
    for name in ("responseData", "data", "dataObject"):
        v = cur.get(name, MISSING)
        if v is MISSING or v is None:
            return "drop", None
        if isinstance(v, dict):
            nxt = v
        elif isinstance(v, str):
            nxt = whole_object(v)
            if nxt is None:
                return "bad", None
        else:
            return "bad", None
        if not nxt:
            return "drop", None
        cur = nxt
    return "ok", cur


def classify_gateway(text):
    """(reason, unwrapped, row) where row = (user_id, device, ts) when eligible."""
    o = leading_object(text)
    if o is None:
        return "malformed", None, None
    status, leaf = unwrap(o)
    if status == "bad":
        return "bad_envelope", None, None
    if status == "drop":
        return None, None, None
    uid = as_long(leaf.get("id", MISSING))
    dev = as_text(leaf.get("idfdt", MISSING))
    path = as_text(o.get("requestPath", MISSING))
    target = path is not None and any(e in path for e in ENDPOINTS)
    un = (uid, dev)
    if target and uid is None:
        return "no_user_id", un, None
    if target and dev is None:
        return "no_device", un, None
    kept = target and uid > 0 and dev != ""
    ts = as_long(o.get("responseTime", MISSING))
    if kept and ts is None:
        return "bad_timestamp", un, None
    return None, un, ((uid, dev, ts) if kept else None)


def walk_pairs(rows, ttl_ms=None, timer=False):
    """Sequential pair-once walk.

    rows: dicts with device_id, side, ts, and tie fields p, o; sorted here by
    (ts, side rank, p, o) per device.  Returns (pairs, waiting_at_end) where
    pairs are (click_row, registration_row)."""
    by_dev = {}
    for r in rows:
        by_dev.setdefault(r["device_id"], []).append(r)
    pairs, pending = [], {}
    for dev, rs in by_dev.items():
        rs.sort(key=lambda r: (r["ts"], 0 if r["side"] == "click" else 1, r["p"], r["o"]))
        waiting, deadlines = None, []
        for r in rs:
            if timer:
                if any(d < r["ts"] for d in deadlines):
                    waiting = None
                    deadlines = [d for d in deadlines if d >= r["ts"]]
            if waiting is not None and waiting["side"] != r["side"] and (
                    timer or ttl_ms is None or r["ts"] - waiting["ts"] <= ttl_ms):
                pairs.append((waiting, r) if waiting["side"] == "click" else (r, waiting))
                waiting = None
            else:
                waiting = r
                if timer:
                    deadlines.append(r["ts"] + ttl_ms)
        if waiting is not None:
            pending[dev] = waiting
    return pairs, pending

"""Plain-Python statements of the ingest rules, used as the expected side of
tests.  They read the Parquet tables with pyarrow and walk the JSON with the
standard library, sharing no code with the Spark jobs."""

from __future__ import annotations

import hashlib
import json
import re
from decimal import Decimal

import pyarrow.parquet as pq


class Pairs(list):
    """A JSON object as its ordered (key, value) pairs, duplicates kept."""


class Number:
    """A JSON number with a fraction or exponent, as it was written."""

    def __init__(self, text: str):
        self.text = text


def _refuse(name: str):
    raise ValueError(name)


def loads(text: str):
    return json.loads(text, object_pairs_hook=Pairs, parse_float=Number, parse_constant=_refuse)


def dump(v) -> str:
    if isinstance(v, Pairs):
        return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + dump(x)
                              for k, x in v) + "}"
    if isinstance(v, list):
        return "[" + ",".join(dump(x) for x in v) + "]"
    if isinstance(v, Number):
        return v.text
    if v is True:
        return "true"
    if v is False:
        return "false"
    if v is None:
        return "null"
    if isinstance(v, str):
        return json.dumps(v, ensure_ascii=False)
    return json.dumps(v)


def get(obj: Pairs, key: str, default=None):
    found = default
    for k, v in obj:
        if k == key:
            found = v
            break
    return found


def has(obj: Pairs, key: str) -> bool:
    return any(k == key for k, _ in obj)


def read_rows(path: str) -> list[dict]:
    return pq.read_table(path).to_pylist()


def is_int(v) -> bool:
    return isinstance(v, int) and not isinstance(v, bool)


def outcomes(lines: list[dict]):
    """Yield ('event', row) and ('reject', row) tuples of beacon lines."""
    for line in lines:
        value = line["value"]
        if value == "":
            continue
        base = {"log_file": line["log_file"], "line_no": line["line_no"]}
        try:
            doc = None if value.startswith("﻿") else loads(value)
        except ValueError:
            doc = None
        if not isinstance(doc, Pairs):
            yield "reject", {**base, "session_pos": None, "action_pos": None,
                             "reason": "bad_json"}
            continue
        if not isinstance(get(doc, "appid"), str):
            yield "reject", {**base, "session_pos": None, "action_pos": None,
                             "reason": "no_appid"}
            continue
        if not isinstance(get(doc, "mid"), str):
            yield "reject", {**base, "session_pos": None, "action_pos": None,
                             "reason": "no_mid"}
            continue
        sessions = get(doc, "sessions")
        if not isinstance(sessions, list):
            continue
        for si, session in enumerate(sessions):
            if not isinstance(session, Pairs):
                continue
            sid = get(session, "sid")
            if sid is None:
                yield "reject", {**base, "session_pos": si, "action_pos": None,
                                 "reason": "no_sid"}
                continue
            yield "session", {**base, "session_pos": si}
            pa = get(session, "pa")
            if not isinstance(pa, list) or not pa or not isinstance(pa[0], Pairs):
                continue
            for ai, action in enumerate(pa):
                if not isinstance(action, Pairs):
                    continue
                t = get(action, "t")
                v = get(action, "v")
                t_ok = ((is_int(t) or (isinstance(t, str) and re.fullmatch(r"[0-9]+", t)))
                        and -1 << 63 <= int(t) < 1 << 63)
                if not t_ok:
                    yield "reject", {**base, "session_pos": si, "action_pos": ai,
                                     "reason": "bad_t"}
                    continue
                if not isinstance(v, Pairs):
                    yield "reject", {**base, "session_pos": si, "action_pos": ai,
                                     "reason": "bad_v"}
                    continue
                p = get(action, "p")
                yield "event", {
                    **base, "received_at": line["received_at"], "session_pos": si,
                    "action_pos": ai, "appid": get(doc, "appid"), "mid": get(doc, "mid"),
                    "sid": sid if isinstance(sid, str) else
                    format(Decimal(sid.text), "f") if isinstance(sid, Number) else dump(sid),
                    "timestamp": int(t), "page": p if isinstance(p, str) or p is None
                    else dump(p), "other": dump(v)}


def attr_text(v) -> str:
    if isinstance(v, str):
        return v
    if v is None:
        return ""
    return dump(v)


def expand(other: str) -> dict | None:
    try:
        doc = loads(other)
    except ValueError:
        return None
    if not isinstance(doc, Pairs):
        return None
    out: dict[str, str] = {}
    for k, v in doc:
        name = k.lower()
        out.pop(name, None)
        out[name] = attr_text(v)
    return out


def md5_upper(s: str) -> str:
    return hashlib.md5(s.encode("utf-8")).hexdigest().upper()


def row_key(appid, mid, page, ts) -> str:
    return md5_upper(appid) + md5_upper(mid) + md5_upper(page) + str(ts)


def merge(events: list[dict]) -> dict:
    """Merge events of one row key given in order (earliest first)."""
    out: dict = {}
    attrs: dict[str, str] = {}
    for ev in events:
        for c in ("appid", "mid", "sid", "page", "timestamp", "other"):
            out[c] = ev[c]
        attrs.update(ev["attrs"])
    out["attrs"] = attrs
    for k in ("e", "bv", "ctpmenu"):
        out[k] = attrs.get(k)
    out["events"] = len(events)
    return out


def deep_values(v, key: str, acc: list) -> list:
    if isinstance(v, Pairs):
        for k, x in v:
            if k == key:
                acc.append(x)
            deep_values(x, key, acc)
    elif isinstance(v, list):
        for x in v:
            deep_values(x, key, acc)
    return acc


def scalar_text(v):
    if isinstance(v, str):
        return v
    if isinstance(v, bool) or is_int(v) or isinstance(v, Number):
        return dump(v)
    return None


def read_event_line(value: str):
    raw = value[:-1] if value.endswith("\r") else value
    parts = raw.split(",", 7)
    if len(parts) < 8 or not re.fullmatch(r"-?[0-9]+", parts[3]):
        return raw, None
    fields = dict(zip(["appid", "mid", "sid", "timestamp", "page", "event", "menu", "other"],
                      parts))
    fields["timestamp"] = int(fields["timestamp"])
    return raw, fields


def wrapped(lines: list[dict]):
    """Lines made of the beacons below each line's top level, with their ``beacon_pos``."""
    def search(v, appid, mid, top):
        if isinstance(v, Pairs):
            appid, mid = (get(v, k) if isinstance(get(v, k), str) else old
                          for k, old in (("appid", appid), ("mid", mid)))
            for k, x in v:
                if k != "sessions" or isinstance(x, Pairs) or not isinstance(x, list):
                    yield from search(x, appid, mid, False)
                elif not top:
                    yield Pairs([("appid", appid), ("mid", mid), ("sessions", x)])
        elif isinstance(v, list):
            for x in v:
                yield from search(x, appid, mid, False)

    for line in lines:
        try:
            doc = loads(line["value"])
        except ValueError:
            continue
        if isinstance(doc, Pairs):
            for i, beacon in enumerate(search(doc, None, None, True)):
                yield {**line, "value": dump(beacon), "beacon_pos": i}

"""Flattening and validation of raw beacon lines.

A beacon is one JSON document: ``{"appid", "mid", "sessions": [{"sid",
"pa": [{"t", "p", "v"}, ...]}, ...]}``.  :func:`beacon_outcomes` walks every
non-empty line once and yields one row per outcome: a line refused as a
whole, a session refused for lacking an id, a session marker, an action
refused for a bad time or payload, or an accepted event.  Flattening,
rejects and collector health are all filters and aggregates of that one
pass, so the ingest job can write them from a single scan.

Everything runs inside the JVM: ``from_json`` with VARIANT fields tells a
JSON string from a number, ``posexplode_outer`` keeps document positions, and
payloads stay compact JSON text in their original key order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetrail.functions.json import (NUMBER_MARK, keep_numbers, mark_braced, only_value,
                                      plain_unicode, unmarked)

ACTION_TYPE = "struct<t: variant, p: string, v: string>"
BEACON_TYPE = ("struct<appid: variant, mid: variant, "
               f"sessions: array<struct<sid: variant, pa: array<{ACTION_TYPE}>>>>")
# Fallback for beacons whose pa arrays mix objects with other values, which
# the typed parse above cannot convert: actions stay text and are parsed one
# by one, non-objects becoming null elements at their positions.
TEXT_ACTIONS_SCHEMA = "sessions array<struct<sid: variant, pa: array<string>>>"
ACTION_SCHEMA = "t variant, p string, v string"
INTEGER_TYPES = ["BIGINT", "INT", "SMALLINT", "TINYINT"]

# Outcome kinds.
LINE_REFUSED = "line_refused"
SESSION_REFUSED = "session_refused"
SESSION_MARK = "session"
ACTION_REFUSED = "action_refused"
EVENT = "event"


def _json_type(v) -> F.Column:
    return F.coalesce(F.schema_of_variant(v), F.lit(""))


def _as_text(v) -> F.Column:
    return unmarked(F.variant_get(v, "$", "string"))


def _is_string(v) -> F.Column:
    return (_json_type(v) == "STRING") & ~F.variant_get(v, "$", "string").startswith(NUMBER_MARK)


def _sid_text(v) -> F.Column:
    """A session id as text; a number in plain decimal digits."""
    text = _as_text(v)
    digits = F.regexp_replace(text.try_cast("decimal(38,9)").cast("string"), r"\.?0+$", "")
    return F.when(~_is_string(v) & text.rlike("[eE]"), F.coalesce(digits, text)).otherwise(text)


def _parsed_lines(lines: DataFrame) -> DataFrame:
    """Adds ``_text``, the line as it is parsed, and ``_j``, its beacon: null
    unless the line is one JSON object."""
    return lines.select("*", mark_braced(keep_numbers("value")).alias("_text")).select(
        "*", only_value("_text", BEACON_TYPE).alias("_j"))


def _parsed_sessions(value: F.Column, typed: F.Column) -> F.Column:
    """Sessions with actions as ``struct<t, p, v>`` (null for non-objects).

    The typed parse handles well-formed beacons in one pass.  It leaves a
    session's ``pa`` null when the array mixes objects with other values (or
    is not an array), and all sessions null when one is not an object; only
    such lines are parsed again with actions kept as text.
    """
    def as_actions(session):
        return F.struct(session["sid"].alias("sid"), F.transform(
            session["pa"], lambda x: F.when(x.startswith("{"), F.from_json(x, ACTION_SCHEMA)))
            .alias("pa"))

    fallback = F.transform(F.from_json(value, TEXT_ACTIONS_SCHEMA)["sessions"], as_actions)
    typed_ok = typed["sessions"].isNotNull() & ~F.exists(typed["sessions"],
                                                         lambda x: x["pa"].isNull())
    return F.when(typed_ok, typed["sessions"]).otherwise(fallback)


def _t_ok(action) -> F.Column:
    t_type = _json_type(action["t"])
    return t_type.isin(*INTEGER_TYPES) | ((t_type == "STRING")
                                          & _as_text(action["t"]).rlike(r"^[0-9]+\z")
                                          & _as_text(action["t"]).try_cast("bigint").isNotNull())


def _time(action) -> F.Column:
    """The time of an action whose ``t`` is valid: a whole number, or its digits as text."""
    return F.try_variant_get(action["t"], "$", "bigint")


def _v_ok(action) -> F.Column:
    return F.coalesce(action["v"].startswith("{"), F.lit(False))


def beacon_outcomes(lines: DataFrame) -> DataFrame:
    """Classify every non-empty beacon line, session and action.

    Input columns: ``log_file, line_no, received_at, value``.  Output columns:
    ``log_file, line_no, received_at, session_pos, action_pos, kind, reason,
    appid, mid, sid, timestamp, page, other``.  Session markers have
    ``action_pos`` null or 0 and exist once per session with an id.
    """
    line_level = _parsed_lines(lines.where("value <> ''")
                               .select("log_file", "line_no", "received_at", "value"))
    line_reason = (F.when(F.col("_j").isNull(), "bad_json")
                   .when(~_is_string("_j.appid"), "no_appid")
                   .when(~_is_string("_j.mid"), "no_mid"))
    lines2 = line_level.select(
        "log_file", "line_no", "received_at", line_reason.alias("line_reason"),
        _as_text("_j.appid").alias("appid"), _as_text("_j.mid").alias("mid"),
        F.when(line_reason.isNull(), _parsed_sessions(F.col("_text"), F.col("_j")))
        .alias("sessions"))

    sessions = lines2.select(
        "*", F.posexplode_outer("sessions").alias("session_pos", "session")).drop("sessions")
    sid = F.col("session.sid")
    has_sid = _json_type(sid).isin("", "VOID") == F.lit(False)
    pa = F.col("session.pa")
    pa_ok = (F.size(pa) > 0) & F.get(pa, 0).isNotNull()
    sessions2 = sessions.select(
        "log_file", "line_no", "received_at", "line_reason", "appid", "mid", "session_pos",
        F.when(F.col("session").isNotNull() & ~has_sid, "no_sid").alias("session_reason"),
        (F.col("session").isNotNull() & has_sid).alias("has_sid"),
        _sid_text(sid).alias("sid"),
        F.when(F.col("session").isNotNull() & has_sid & pa_ok, pa).alias("pa"))

    actions = sessions2.select(
        "*", F.posexplode_outer("pa").alias("action_pos", "a")).drop("pa")
    is_object = F.col("a").isNotNull()
    action_reason = F.when(~_t_ok(F.col("a")), "bad_t").when(~_v_ok(F.col("a")), "bad_v")

    kind = (F.when(F.col("line_reason").isNotNull(), LINE_REFUSED)
            .when(F.col("session_reason").isNotNull(), SESSION_REFUSED)
            .when(~F.col("has_sid"), None)
            .when(~is_object,
                  F.when(F.coalesce(F.col("action_pos"), F.lit(0)) == 0, SESSION_MARK))
            .when(action_reason.isNotNull(), ACTION_REFUSED)
            .otherwise(EVENT))
    reason = F.coalesce(F.col("line_reason"), F.col("session_reason"),
                        F.when(is_object, action_reason))
    out = actions.select(
        "log_file", "line_no", "received_at",
        F.col("session_pos").cast("int").alias("session_pos"),
        F.col("action_pos").cast("int").alias("action_pos"),
        kind.alias("kind"), reason.alias("reason"),
        "appid", "mid", "sid",
        F.when(_t_ok(F.col("a")), _time(F.col("a"))).alias("timestamp"),
        unmarked("a.p").alias("page"), plain_unicode(unmarked("a.v")).alias("other"))
    return out.where(F.col("kind").isNotNull())


def explode_sessions(lines: DataFrame) -> DataFrame:
    """One row per session with an id, carrying the beacon's app URL and
    visitor: ``log_file, line_no, received_at, appid, mid, session_pos, sid,
    pa`` (``pa`` as ``struct<t, p, v>`` actions, null for non-objects).
    Empty lines and refused lines give no sessions."""
    parsed = _parsed_lines(lines.where("value <> ''")).where(
        _is_string("_j.appid") & _is_string("_j.mid"))
    sessions = parsed.select(
        "log_file", "line_no", "received_at", _as_text("_j.appid").alias("appid"),
        _as_text("_j.mid").alias("mid"),
        F.posexplode(_parsed_sessions(F.col("_text"), F.col("_j")))
        .alias("session_pos", "session"))
    has_sid = _json_type("session.sid").isin("", "VOID") == F.lit(False)
    return sessions.where(F.col("session").isNotNull() & has_sid).select(
        "log_file", "line_no", "received_at", "appid", "mid",
        F.col("session_pos").cast("int").alias("session_pos"),
        _sid_text("session.sid").alias("sid"), F.col("session.pa").alias("pa"))


def flatten_events(sessions: DataFrame) -> DataFrame:
    """Accepted page actions of :func:`explode_sessions` rows, in document
    order: sessions whose first action is not an object give none; actions
    with a bad time or payload are left out (see :func:`reject_bad_beacons`)."""
    pa = F.col("pa")
    usable = sessions.where((F.size(pa) > 0) & F.get(pa, 0).isNotNull())
    actions = usable.select("log_file", "line_no", "received_at", "appid", "mid",
                            "session_pos", "sid", F.posexplode(pa).alias("action_pos", "a"))
    a = F.col("a")
    return (actions.where(a.isNotNull() & _t_ok(a) & _v_ok(a))
            .select("log_file", "line_no", "received_at", "session_pos",
                    F.col("action_pos").cast("int").alias("action_pos"), "appid", "mid", "sid",
                    _time(F.col("a")).alias("timestamp"),
                    unmarked("a.p").alias("page"),
                    plain_unicode(unmarked("a.v")).alias("other")))


def flatten_beacons(lines: DataFrame) -> DataFrame:
    """One row per accepted page action, in document order.

    Columns: ``log_file, line_no, session_pos, action_pos, appid, mid, sid,
    timestamp, page, other`` (``other`` is the payload as compact JSON).
    """
    return events_of(beacon_outcomes(lines)).drop("received_at")


def events_of(outcomes: DataFrame, *keep: str) -> DataFrame:
    """Accepted events of :func:`beacon_outcomes`, keeping ``received_at`` and columns ``keep``."""
    return (outcomes.where(F.col("kind") == EVENT)
            .select(*keep, "log_file", "line_no", "received_at", "session_pos", "action_pos",
                    "appid", "mid", "sid", "timestamp", "page", "other"))


def rejects_of(outcomes: DataFrame, *keep: str) -> DataFrame:
    """Refusals of :func:`beacon_outcomes`: ``log_file, line_no, session_pos,
    action_pos, reason`` and columns ``keep``.  Positions are null where they do
    not apply."""
    refused = outcomes.where(F.col("kind").isin(LINE_REFUSED, SESSION_REFUSED, ACTION_REFUSED))
    return refused.select(
        "log_file", "line_no",
        F.when(F.col("kind") != LINE_REFUSED, F.col("session_pos")).alias("session_pos"),
        F.when(F.col("kind") == ACTION_REFUSED, F.col("action_pos")).alias("action_pos"),
        "reason", *keep)


def reject_bad_beacons(lines: DataFrame) -> DataFrame:
    """Every line, session or action that ingest refuses, with a reason."""
    return rejects_of(beacon_outcomes(lines))


def ingest_quality_by_file(lines: DataFrame) -> DataFrame:
    """Collector health per log file: lines, empty and refused lines,
    sessions, refused actions and accepted events."""
    per_line = lines.groupBy("log_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("value") == "", 1)).alias("empty_lines"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"))
    outcomes = beacon_outcomes(lines)
    kind = F.col("kind")
    is_session = ((kind.isin(SESSION_MARK, EVENT, ACTION_REFUSED))
                  & (F.coalesce(F.col("action_pos"), F.lit(0)) == 0))
    per_outcome = outcomes.groupBy("log_file").agg(
        F.count(F.when(kind == LINE_REFUSED, 1)).alias("bad_lines"),
        F.count(F.when(is_session, 1)).alias("sessions"),
        F.count(F.when(kind == ACTION_REFUSED, 1)).alias("refused_actions"),
        F.count(F.when(kind == EVENT, 1)).alias("events"))
    zero = F.lit(0).cast("bigint")
    return (per_line.join(per_outcome, "log_file", "left")
            .select("log_file", "lines", "empty_lines",
                    F.coalesce("bad_lines", zero).alias("bad_lines"),
                    F.coalesce("sessions", zero).alias("sessions"),
                    F.coalesce("refused_actions", zero).alias("refused_actions"),
                    F.coalesce("events", zero).alias("events"),
                    "first_received", "last_received"))


def duplicate_beacons(lines: DataFrame) -> DataFrame:
    """Beacon lines received more than once with byte-identical text."""
    # Lines are grouped by their MD5 digest rather than their text, so the
    # shuffle moves 32-byte keys instead of whole beacons.
    value = F.col("value")
    return (lines.where(~value.rlike(r"^\s*$"))
            .groupBy(F.md5(value).alias("value_md5"))
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.min("received_at").alias("first_received"),
                 F.max("received_at").alias("last_received"))
            .where(F.col("copies") >= 2))


def line_event_stats(lines: DataFrame) -> DataFrame:
    """Per line: the number of events ingest accepts from it and the largest
    event time, computed with array functions on the line itself (no
    explode and no regrouping), so it also runs as a stateless step of a
    stream.  Columns: the input columns plus ``events`` and
    ``max_event_ts``; empty and refused lines have 0 events."""
    parsed = _parsed_lines(lines)
    line_ok = _is_string("_j.appid") & _is_string("_j.mid")

    def session_times(s):
        sid_ok = _json_type(s["sid"]).isin("", "VOID") == F.lit(False)
        pa = s["pa"]
        pa_ok = (F.size(pa) > 0) & F.get(pa, 0).isNotNull()
        accepted = F.filter(pa, lambda a: a.isNotNull() & _t_ok(a) & _v_ok(a))
        times = F.transform(accepted, _time)
        return F.when(sid_ok & F.coalesce(pa_ok, F.lit(False)), times) \
            .otherwise(F.array().cast("array<bigint>"))

    sessions = F.when(line_ok, _parsed_sessions(F.col("_text"), F.col("_j")))
    times = F.flatten(F.transform(sessions, session_times))
    stats = parsed.select("*", F.coalesce(times, F.array().cast("array<bigint>")).alias("_t"))
    return stats.select(*lines.columns, F.size("_t").cast("bigint").alias("events"),
                        F.array_max("_t").alias("max_event_ts"))


def ingest_rejects_by_reason(lines: DataFrame) -> DataFrame:
    """Refusals per collector, UTC day of arrival and reason: how many
    refusals and how many distinct lines they came from, to spot browser
    builds or collectors that send malformed beacons."""
    from pagetrail.functions.columns import day_label
    refused = beacon_outcomes(lines).where(F.col("reason").isNotNull())
    arrival_day = F.floor(F.unix_millis("received_at") / 86_400_000).cast("int")
    return (refused.groupBy(F.substring_index("log_file", "/", 1).alias("collector"),
                            arrival_day.alias("day_num"), "reason")
            .agg(F.count(F.lit(1)).alias("refusals"),
                 F.count_distinct("log_file", "line_no").alias("lines"))
            .select("collector", day_label("day_num").alias("day"), "reason", "refusals",
                    "lines"))


# Result SQL (DuckDB dialect) over a view named after the table.
DUPLICATE_BEACONS_SQL = """
SELECT md5(value) AS value_md5, count(*) AS copies, min(received_at) AS first_received,
       max(received_at) AS last_received
FROM beacon_lines WHERE NOT regexp_full_match(value, '\\s*')
GROUP BY value HAVING count(*) >= 2
"""

"""Flat eight-field event lines: ``appid,mid,sid,timestamp,page,event,menu,other``.

Lines are unquoted, so only the first seven commas split; the payload
(``other``) keeps its commas.  Parsing and rendering are plain column
expressions (``split`` with a limit, ``concat_ws``); nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetrail.functions.json import (expand_payload, find_key_values, only_value,
                                      single_string_text)

FIELDS = ["appid", "mid", "sid", "timestamp", "page", "event", "menu", "other"]
_UNSAFE = r"[,\r\n]"


def parse_event_lines(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Split every non-empty line into its fields.

    One trailing ``\\r`` is removed first.  A line with fewer than seven
    commas, or whose timestamp is not ASCII digits (optional leading ``-``),
    is refused: ``ok`` is false, ``reason`` says why and the fields are null.
    Output: ``raw, ok, reason`` and the eight fields (timestamp as bigint),
    plus any ``keep`` columns of the input.
    """
    value = F.col("value")
    raw = F.when(value.endswith("\r"), value.substr(F.lit(1), F.length(value) - 1)) \
        .otherwise(value)
    base = lines.where(value != "").select(*keep, raw.alias("raw"))
    parts = F.split(F.col("raw"), ",", 8)
    ts_text = F.get(parts, 3)
    ts = ts_text.try_cast("bigint")
    reason = (F.when(F.size(parts) < 8, "too_few_fields")
              .when(~ts_text.rlike(r"^-?[0-9]+\z") | ts.isNull(), "bad_timestamp"))
    parsed = base.select(*keep, "raw", parts.alias("parts"), reason.alias("reason"))
    ok = F.col("reason").isNull()
    fields = []
    for i, name in enumerate(FIELDS):
        v = F.get(F.col("parts"), i)
        if name == "timestamp":
            v = v.try_cast("bigint")
        fields.append(F.when(ok, v).alias(name))
    return parsed.select(*keep, "raw", ok.alias("ok"), "reason", *fields)


def read_event_lines(lines: DataFrame) -> DataFrame:
    """Columns ``raw, ok`` and the eight fields of every non-empty line."""
    return parse_event_lines(lines).drop("reason")


def recover_shifted_lines(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Take apart the lines in which a comma of the page, event or menu shifted the fields.

    These are the lines that :func:`parse_event_lines` accepts although their last
    field is no JSON object.  The payload is the object that ends the line, and it
    names the menu.  The event is what lies before the menu, back to a comma; a list
    of events, ``List(a, b)``, keeps its commas.  The page is all that is left.
    Output: ``raw``, the eight fields and the ``keep`` columns; where a line doesn't
    fit, all fields are null.
    """
    parsed = parse_event_lines(lines, keep).where("ok")
    shifted = parsed.where(expand_payload("other").isNull()).select(
        *keep, "raw", F.split("raw", ",", 5).alias("parts"), F.get(F.split("raw", ",", 5), 4).alias("rest"))
    # Objects inside the payload start later, so the first one that is whole is the payload.
    starts = F.when(F.col("rest").rlike(r"\}\s*\z"), F.split("rest", r",(?=\{)"))
    tail = F.aggregate(
        F.sequence(F.lit(2), F.size("starts")), F.lit(None).cast("string"),
        lambda found, i: F.when(found.isNotNull(), found).otherwise(_object_from(F.col("starts"), i)))
    found = shifted.withColumn("starts", starts).withColumn(
        "payload", F.when(F.size("starts") > 1, tail))
    menu = F.coalesce(single_string_text(find_key_values("payload", "ctpmenu")), F.lit(""))
    head = F.col("rest").substr(F.lit(1), F.length("rest") - F.length("payload") - 1)
    found = found.withColumn("found_menu", menu).withColumn("head", head)
    before = F.when(F.endswith("head", F.concat(F.lit(","), "found_menu")), F.col("head").substr(
        F.lit(1), F.length("head") - F.length("found_menu") - 1))
    found = found.withColumn("before", before)
    several, one = r"(?s)^(.*),(List\(.*\))\z", r"(?s)^(.*),([^,]*)\z"
    fits = F.col("before").contains(",")

    def part(i: int) -> Column:
        return F.when(fits, F.when(F.col("before").rlike(several), F.regexp_extract("before", several, i))
                      .otherwise(F.regexp_extract("before", one, i)))

    fields = {"page": part(1), "event": part(2),
              "menu": F.when(fits, F.col("found_menu")), "other": F.when(fits, F.col("payload")),
              "timestamp": F.when(fits, F.get("parts", F.lit(3)).try_cast("bigint"))}
    for i, name in enumerate(FIELDS[:3]):
        fields[name] = F.when(fits, F.get("parts", F.lit(i)))
    return found.select(*keep, "raw", *[fields[name].alias(name) for name in FIELDS])


def _object_from(starts: Column, i: Column) -> Column:
    """The text from part ``i`` (from 1) on if it is one JSON object, else null."""
    text = F.array_join(F.slice(starts, i, F.size(starts)), ",")
    return F.when(only_value(text, "string").isNotNull(), text)


def render_event_lines(events: DataFrame) -> DataFrame:
    """Render stored events as lines; returns ``row_key, line, reason``.

    ``reason`` is null for lines that parse back to the same fields and
    names the offending field otherwise (a comma, CR or LF in any field but
    the payload would shift or split the line).
    """
    fields = {
        "appid": F.coalesce("appid", F.lit("")),
        "mid": F.coalesce("mid", F.lit("")),
        "sid": F.coalesce("sid", F.lit("")),
        "timestamp": F.col("timestamp").cast("string"),
        "page": F.coalesce("page", F.lit("")),
        "event": F.coalesce("e", F.lit("")),
        "menu": F.coalesce("ctpmenu", F.lit("")),
        "other": F.coalesce("other", F.lit("")),
    }
    reason = None
    for name in ["appid", "mid", "sid", "page", "event", "menu"]:
        cond = fields[name].rlike(_UNSAFE)
        msg = f"separator_in_{name}"
        reason = F.when(cond, msg) if reason is None else reason.when(cond, msg)
    reason = reason.when(F.col("timestamp").isNull(), "no_timestamp") \
        .when(fields["other"].rlike(r"[\r\n]"), "line_break_in_other")
    line = F.concat_ws(",", *[fields[n] for n in FIELDS])
    return events.select("row_key", line.alias("line"), reason.alias("reason"))


def export_event_lines(events: DataFrame) -> DataFrame:
    """Lines of the events that the format can carry: ``row_key, line``."""
    return render_event_lines(events).where(F.col("reason").isNull()).drop("reason")


def format_event_lines(events: DataFrame) -> DataFrame:
    """Rendered lines with the reason a row cannot be carried (null when it
    can): the name the export job's formatting step goes by."""
    return render_event_lines(events)

"""Finding beacons that arrived inside another JSON object.

Some proxies and older collectors wrap a beacon, or several, in an envelope of
their own.  Such a line has no ``sessions`` at its top level, so a normal ingest
finds no events in it.  Here each line is opened one level at a time, and only
parts that still hold a ``sessions`` key are opened further; most lines end at
the first level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagetrail.functions.json import (BRACE_MARK, STRICT, keep_numbers, mark_braced, only_value)
from pagetrail.operators.beacons import _as_text, _is_string, beacon_outcomes
from pagetrail.session import written

IDS_TYPE = "struct<appid: variant, mid: variant>"
#: Strings that start with a bracket get the same mark as those that start with a brace.
_BRACKETED = r'([:\[,]\s*+)"(\[|\\u005[bB])'
_LINE = ["log_file", "line_no", "received_at"]


def _marked(value: Column) -> Column:
    return F.regexp_replace(mark_braced(keep_numbers(value)), _BRACKETED, f'$1"{BRACE_MARK}$2')


def _members(text: Column) -> Column:
    """Members of an object, or elements of an array with a null key, in order."""
    elements = F.transform(F.from_json(text, "array<string>", STRICT), lambda x: F.struct(
        F.lit(None).cast("string").alias("key"), x.alias("value")))
    return F.when(text.startswith("{"), F.map_entries(F.from_json(text, "map<string,string>", STRICT))) \
        .otherwise(elements)


def _opened(parts: DataFrame, top: bool) -> DataFrame:
    """What lies directly in each part: beacons, and objects and arrays that may hold some."""
    ids = F.from_json("text", IDS_TYPE, STRICT)
    inner = [F.when(_is_string(F.col("ids")[c]), _as_text(F.col("ids")[c])).otherwise(F.col(c))
             .alias(c) for c in ("appid", "mid")]
    rows = parts.withColumn("ids", F.when(F.col("text").startswith("{"), ids)).select(
        *_LINE, "line", "path", *inner, F.posexplode(_members(F.col("text"))).alias("at", "member"))
    sessions = (F.col("member.key").eqNullSafe("sessions")) & F.col("member.value").startswith("[")
    rows = rows.where(F.col("member.value").rlike(r"^[\[{]") & (
        ~sessions & F.col("member.value").contains('"sessions"') | sessions & F.lit(not top)))
    return rows.select(*_LINE, "line", F.concat("path", F.array("at")).alias("path"), "appid", "mid",
                       F.col("member.value").alias("text"), sessions.alias("found"))


def unwrap_beacons(lines: DataFrame) -> DataFrame:
    """Every beacon below the top level of a line, as a line of its own.

    A beacon is a member ``sessions`` that holds an array, at any depth but the
    top one; inside such an array nothing is searched.  Its ``appid`` and ``mid``
    are those of the innermost object around it that has them as text; where no
    object does, the new line lacks them too.  Returns ``log_file, line_no,
    received_at, beacon_pos, value``: ``beacon_pos`` counts a line's beacons from
    0 in the order of the text.  Lines that are not one JSON object hold none.
    """
    whole = lines.where("value <> ''").select(
        *_LINE, F.monotonically_increasing_id().alias("line"), _marked(F.col("value")).alias("text"))
    parts = whole.where(only_value("text", "map<string,string>").isNotNull()).select(
        *_LINE, "line", F.array().cast("array<int>").alias("path"),
        F.lit(None).cast("string").alias("appid"), F.lit(None).cast("string").alias("mid"), "text")
    found, top = None, True
    while True:
        opened = written(_opened(parts, top), "opened")
        level = opened.where("found")
        found = level if found is None else found.unionByName(level)
        parts = opened.where("not found").drop("found")
        if parts.isEmpty():
            break
        top = False
    order = Window.partitionBy("line").orderBy("path")
    ids = F.to_json(F.struct("appid", "mid"))  # leaves out nulls
    text = F.replace(F.col("text"), F.lit(f"{BRACE_MARK}["), F.lit("["))
    return found.select(*_LINE, (F.row_number().over(order) - 1).alias("beacon_pos"), F.concat(
        F.lit('{"sessions":'), text, F.when(ids != "{}", F.lit(",")).otherwise(""),
        F.substring(ids, 2, 1 << 30)).alias("value"))


def wrapped_outcomes(lines: DataFrame) -> DataFrame:
    """Events and refusals of all wrapped beacons.

    As :func:`pagetrail.operators.beacons.beacon_outcomes`, with ``beacon_pos``.
    A beacon around which no object has an ``appid`` or a ``mid`` is refused.
    """
    place = F.struct("log_file", "beacon_pos").alias("log_file")
    found = beacon_outcomes(unwrap_beacons(lines).select(place, "line_no", "received_at", "value"))
    return found.select("*", F.col("log_file.beacon_pos").alias("beacon_pos")).withColumn(
        "log_file", F.col("log_file.log_file"))

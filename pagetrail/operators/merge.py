"""Collapsing events that share a row key.

The event store keeps one row per row key (app URL, visitor, page and
millisecond).  When several events map to one key, each column takes the
value of the latest event, and the attribute maps merge key by key with the
latest value winning -- so a click that follows a page load in the same
millisecond turns the row into a click but keeps the page load's ``bv``.

"Latest" is an orderable ``ord`` column supplied by the caller (arrival
order of the lines, then positions inside the document).  Grouping is one
shuffle on ``row_key``; a key's group holds only the events of one visitor,
page and millisecond, so no group grows with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetrail.functions.json import expand_payload

FIXED_COLUMNS = ["appid", "mid", "sid", "page", "timestamp", "other"]


def last_per_key(sorted_col: str) -> F.Column:
    """From a column holding an array of ``struct(k, o, v)`` sorted by
    ``(k, o)``, keep the last entry of each key (the largest ``o``).

    The argument must name a column: an expression would be re-evaluated for
    every element the lambda looks at.
    """
    arr = F.col(sorted_col)
    return F.filter(arr, lambda x, i: F.coalesce(F.get(arr, i + 1)["k"] != x["k"],
                                                 F.lit(True)))


def merge_events(events: DataFrame) -> DataFrame:
    """One row per ``row_key`` from events ordered by their ``ord`` column.

    Input columns: ``row_key``, the fixed columns, ``attrs`` and ``ord``;
    optionally ``attr_ord`` (the order that set each attribute where it
    differs from ``ord``, for rows that are themselves merges), ``events``
    and ``written_at``.  Output: ``row_key``, the fixed columns of the latest
    event, merged ``attrs``, ``e``/``bv``/``ctpmenu`` taken from them,
    ``events`` (number merged), ``ord`` (the latest order), ``attr_ord``
    (null when every attribute came from the latest event) and
    ``written_at``.  Because every attribute keeps the order that set it,
    merging is associative: stored rows and new events give the same result
    whatever order they arrive in.

    Most keys hold a single event; they pass through without the
    collect-and-sort path, which only runs for keys with several events.
    """
    has_attr_ord = "attr_ord" in events.columns
    attr_ord = F.col("attr_ord") if has_attr_ord else F.lit(None).cast(
        "map<string,struct<src:int,received_at:timestamp,log_file:string,line_no:bigint,"
        "session_pos:int,action_pos:int>>")
    n_events = F.sum("events") if "events" in events.columns else F.count(F.lit(1))
    has_written = "written_at" in events.columns
    extra = ["written_at"] if has_written else []
    aggs = [F.max_by(F.struct(*FIXED_COLUMNS), F.col("ord")).alias("latest"),
            F.max("ord").alias("latest_ord"),
            F.count(F.lit(1)).alias("rows"),
            F.collect_list(F.struct(F.col("attrs").alias("attrs"), attr_ord.alias("attr_ord"),
                                    F.col("ord").alias("ord"))).alias("parts"),
            n_events.alias("events")]
    if has_written:
        # Of the latest event, the first time it was written: repeating an event changes nothing.
        aggs.append(F.max_by("written_at", F.struct("ord", -F.unix_micros("written_at")))
                    .alias("written_at"))
    grouped = events.groupBy("row_key").agg(*aggs)

    def entries(part):
        return F.transform(F.map_entries(part["attrs"]), lambda e: F.struct(
            e["key"].alias("k"),
            F.coalesce(F.try_element_at(part["attr_ord"], e["key"]), part["ord"]).alias("o"),
            e["value"].alias("v")))

    multi = F.col("rows") > 1
    sorted_entries = F.when(multi, F.array_sort(F.flatten(F.transform("parts", entries))))
    merged = (grouped.select("row_key", "latest", "latest_ord", "events", "rows", *extra,
                             F.get(F.col("parts"), 0).alias("only"),
                             sorted_entries.alias("sorted"))
              .select("row_key", "latest", "latest_ord", "events", "rows", "only", *extra,
                      last_per_key("sorted").alias("kept")))
    attrs = F.when(multi, F.map_from_entries(
        F.transform("kept", lambda x: F.struct(x["k"], x["v"])))).otherwise(F.col("only.attrs"))
    orders = F.when(multi, F.map_from_entries(
        F.transform("kept", lambda x: F.struct(x["k"], x["o"])))) \
        .otherwise(F.col("only.attr_ord"))
    out = merged.select(
        "row_key", *[F.col("latest")[c].alias(c) for c in FIXED_COLUMNS],
        attrs.alias("attrs"), orders.alias("attr_ord"),
        F.col("latest_ord").alias("ord"), "events", *extra)
    return out.select("*", F.try_element_at("attrs", F.lit("e")).alias("e"),
                      F.try_element_at("attrs", F.lit("bv")).alias("bv"),
                      F.try_element_at("attrs", F.lit("ctpmenu")).alias("ctpmenu"))


def beacon_order() -> F.Column:
    """Arrival order of flattened beacon events: received time, file, line,
    session and action position.  ``src`` 1 marks events of the logs; rows
    of a store built from an earlier table carry ``src`` 0 and sort first."""
    return F.struct(F.lit(1).alias("src"), F.col("received_at").alias("received_at"),
                    F.col("log_file").alias("log_file"), F.col("line_no").alias("line_no"),
                    F.col("session_pos").alias("session_pos"),
                    F.col("action_pos").alias("action_pos"))


def stored_order() -> F.Column:
    """Order of rows loaded from an earlier table: before every logged event."""
    return F.struct(F.lit(0).alias("src"), F.lit(None).cast("timestamp").alias("received_at"),
                    F.lit(None).cast("string").alias("log_file"),
                    F.lit(None).cast("bigint").alias("line_no"),
                    F.lit(None).cast("int").alias("session_pos"),
                    F.lit(None).cast("int").alias("action_pos"))


def ordered_beacon_events(flat_events: DataFrame) -> DataFrame:
    """Flattened beacon events with ``ord``, as the event store takes them."""
    return flat_events.select(*FIXED_COLUMNS, beacon_order().alias("ord"))


def keyed_beacon_events(flat_events: DataFrame) -> DataFrame:
    """Flattened beacon events with ``row_key``, ``attrs`` and ``ord``."""
    from pagetrail.functions.columns import row_key
    return flat_events.select(
        row_key("appid", "mid", "page", "timestamp").alias("row_key"),
        *FIXED_COLUMNS, expand_payload("other").alias("attrs"), beacon_order().alias("ord"))


def to_page_events(flat_events: DataFrame) -> DataFrame:
    """The stored shape of each event before merging: ``row_key``, the fixed
    columns, ``attrs`` and ``e``/``bv``/``ctpmenu`` copied out of them.  The
    searched event name and menu of the flat line format are not kept."""
    from pagetrail.functions.columns import row_key
    attrs = expand_payload("other")
    return flat_events.select(
        row_key("appid", "mid", "page", "timestamp").alias("row_key"), *FIXED_COLUMNS,
        attrs.alias("attrs")).select(
        "*", F.try_element_at("attrs", F.lit("e")).alias("e"),
        F.try_element_at("attrs", F.lit("bv")).alias("bv"),
        F.try_element_at("attrs", F.lit("ctpmenu")).alias("ctpmenu"))


def merge_events_by_key(flat_events: DataFrame) -> DataFrame:
    """Merge flattened beacon events (with ``received_at``) by row key."""
    merged = merge_events(keyed_beacon_events(flat_events))
    return merged.select("row_key", "appid", "mid", "page", "timestamp", "sid", "other", "e",
                         "bv", "ctpmenu", "attrs", "events")


def row_key_collisions(flat_events: DataFrame) -> DataFrame:
    """Row keys that several distinct events map to (repeats count once).

    Equal row keys imply equal app URL, visitor, page and time, so distinct
    events of a key differ only in session id and payload; the payload is
    compared through its MD5 digest to keep the shuffle narrow.
    """
    from pagetrail.functions.columns import row_key
    keyed = flat_events.select(
        row_key("appid", "mid", "page", "timestamp").alias("row_key"), "sid",
        F.md5("other").alias("other_md5"), F.try_element_at(expand_payload("other"), F.lit("e")).alias("e"))
    distinct = keyed.dropDuplicates(["row_key", "sid", "other_md5"])
    return (distinct.groupBy("row_key")
            .agg(F.count(F.lit(1)).alias("distinct_events"),
                 F.count_distinct("sid").alias("sessions"),
                 F.array_sort(F.collect_set("e")).alias("event_names"))
            .where(F.col("distinct_events") >= 2))

"""Scalar column expressions: days, weeks, row keys and browser families.

Every expression is zone-explicit: day boundaries never depend on the
session or JVM time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000
MS_PER_MINUTE = 60_000
#: Days from 1970 that still fit a timestamp.
FARTHEST_DAY = 100_000_000

# Browser family rules of the visitor report: the first rule whose text is a
# case-sensitive substring of the user agent wins; otherwise browser_unknown.
BROWSER_RULES = [
    ("MSIE 6", "IE6"),
    ("MSIE 7", "IE7"),
    ("MSIE 8", "IE8"),
    ("MSIE 9", "IE9"),
    ("rv:11", "IE11"),
    ("Chrome", "Chrome"),
]
UNKNOWN_BROWSER = "browser_unknown"
BROWSER_FAMILIES = [family for _, family in BROWSER_RULES] + [UNKNOWN_BROWSER]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_number(ts_ms: Column | str) -> Column:
    """Days since 1970-01-01 (UTC) of an epoch-millisecond time, as int.

    Times beyond what a date can hold, such as ones sent in nanoseconds, fall
    on the last day that ``FARTHEST_DAY`` allows.
    """
    day = F.floor(_col(ts_ms) / MS_PER_DAY)
    return F.greatest(F.least(day, F.lit(FARTHEST_DAY)), F.lit(-FARTHEST_DAY)).cast("int")


def day_label(day_num: Column | str) -> Column:
    """``yyyyMMdd`` text of a day number."""
    return F.date_format(F.date_from_unix_date(_col(day_num)), "yyyyMMdd")


def event_day(ts_ms: Column | str) -> Column:
    """UTC day ``yyyyMMdd`` of an epoch-millisecond time."""
    return day_label(day_number(ts_ms))


def local_time(ts_ms: Column | str, tz: str) -> Column:
    """Wall-clock time (TIMESTAMP_NTZ) of an epoch-millisecond time in zone ``tz``."""
    utc_wall = F.expr("timestamp_ntz'1970-01-01 00:00:00'")
    utc_wall = F.timestamp_add("MILLISECOND", _col(ts_ms), utc_wall)
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall)


def wall_clock_ms(ts_ms: Column | str, tz: str) -> Column:
    """The wall clock of zone ``tz`` as epoch milliseconds, so that its UTC day is the local day."""
    local = local_time(ts_ms, tz)
    return (F.unix_date(F.to_date(local)).cast("bigint") * MS_PER_DAY + F.hour(local) * MS_PER_HOUR
            + F.minute(local) * MS_PER_MINUTE
            + F.second(local) * 1000 + F.pmod(_col(ts_ms), F.lit(1000)))


def local_day(ts_ms: Column | str, tz: str) -> Column:
    """Day ``yyyyMMdd`` of an epoch-millisecond time in time zone ``tz``."""
    if tz.upper() in ("UTC", "Z", "ETC/UTC", "GMT"):
        return event_day(ts_ms)
    return F.date_format(local_time(ts_ms, tz), "yyyyMMdd")


def week_monday(day_num: Column | str) -> Column:
    """``yyyyMMdd`` of the Monday of the ISO week holding a day number."""
    d = F.date_from_unix_date(_col(day_num))
    # dayofweek: 1 = Sunday .. 7 = Saturday; shift so Monday = 0.
    back = (F.dayofweek(d) + 5) % 7
    return F.date_format(F.date_sub(d, back), "yyyyMMdd")


def utc_minute(ts_ms: Column | str) -> Column:
    """The UTC minute holding an epoch-millisecond time, as TIMESTAMP."""
    return F.timestamp_millis(F.floor(_col(ts_ms) / MS_PER_MINUTE) * MS_PER_MINUTE)


def row_key(appid: Column | str, mid: Column | str, page: Column | str,
            ts_ms: Column | str) -> Column:
    """Event-store row key: upper-case MD5 hex of app URL, visitor and page
    (UTF-8), then the decimal timestamp, with no separators.  A missing part
    hashes as the empty text, so no event ever gets a null key (which would
    merge all such events into one row)."""
    def digest(c):
        return F.upper(F.md5(F.coalesce(_col(c), F.lit(""))))
    return F.concat(digest(appid), digest(mid), digest(page), _col(ts_ms).cast("string"))


def browser_family(bv: Column | str) -> Column:
    """Browser family of a user agent by the first matching rule."""
    bv = _col(bv)
    expr = None
    for needle, family in BROWSER_RULES:
        cond = bv.contains(needle)
        expr = F.when(cond, family) if expr is None else expr.when(cond, family)
    return expr.otherwise(UNKNOWN_BROWSER)


def event_row_key(appid: Column | str = "appid", mid: Column | str = "mid",
                  page: Column | str = "page", ts_ms: Column | str = "timestamp") -> Column:
    """:func:`row_key` over the event columns of the store."""
    return row_key(appid, mid, page, ts_ms)

"""Column expressions that read the three timestamp layouts of the logs.

Layouts are tried in order and the first that reads the start of the text wins;
anything after a complete timestamp is ignored.

1. ``Www Mmm dd HH:mm:ss ZONE yyyy`` with English weekday and month
   abbreviations. The weekday is not checked against the date. ZONE is a
   numeric offset such as ``-0500`` or one of the fixed abbreviations below.
2. ``yyyy-MM-dd HH:mm:ss.SSS+hhmm`` (or ``-hhmm``).
3. ``yyyy-MM-dd HH:mm:ss.SSSZ`` where ``Z`` means UTC.

Impossible values (month 13, 30 February, hour 24, minute or second 60) are
rejected, as is any text no layout reads. The result is an epoch in
milliseconds computed with plain arithmetic, so it never depends on the
session time zone; calendar days in any reporting zone derive from it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Zone abbreviations accepted by layout 1, with their fixed offsets from UTC in
# minutes; they apply whatever the date (no daylight-saving lookup).
ZONE_OFFSET_MINUTES = {
    "EST": -300,
    "EDT": -240,
    "CST": -360,
    "CDT": -300,
    "MST": -420,
    "MDT": -360,
    "PST": -480,
    "PDT": -420,
    "GMT": 0,
    "UTC": 0,
}

# English abbreviations, in calendar order.
WEEKDAYS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

_ZONES = "|".join(ZONE_OFFSET_MINUTES)
_LAYOUT_1 = (
    f"(?:{'|'.join(WEEKDAYS)}) ({'|'.join(MONTHS)}) ([0-9]{{2}}) "
    f"([0-9]{{2}}):([0-9]{{2}}):([0-9]{{2}}) ({_ZONES}|[+-][0-9]{{4}}) ([0-9]{{4}})"
)
_LAYOUT_2_3 = (
    "([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})\\.([0-9]{3})(Z|[+-][0-9]{4})"
)
# One anchored expression for all layouts; the fallback swallows text that no
# layout reads, leaving only separators in the replacement.
TIMESTAMP_PATTERN = f"^(?:{_LAYOUT_1}|{_LAYOUT_2_3}|)[\\s\\S]*"

# Normalised parts: year, month (number or name), day, hour, minute, second,
# millisecond, zone (name, offset or Z). Groups 1-7 belong to layout 1 and
# 8-15 to layouts 2 and 3; the unused set is empty.
_REPLACEMENT = "$7$8|$1$9|$2$10|$3$11|$4$12|$5$13|$14|$6$15"

_MONTH_NAMES = "".join(MONTHS)
_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _int(c: Column) -> Column:
    """A part the pattern captured as digits, or null where it captured nothing.

    Casting only non-empty parts keeps invalid input off the cast, which is
    far cheaper than letting a tolerant cast reject it row by row.
    """
    return F.when(c != "", c.cast("int"))


def _zone_minutes(zone: Column) -> Column:
    named = None
    for name, minutes in ZONE_OFFSET_MINUTES.items():
        named = (F.when if named is None else named.when)(zone == name, F.lit(minutes))
    sign = F.when(zone.startswith("-"), F.lit(-1)).otherwise(F.lit(1))
    is_offset = zone.rlike("^[+-][0-9]{4}$")
    hours = F.when(is_offset, F.substring(zone, 2, 2).cast("int"))
    minutes = F.when(is_offset, F.substring(zone, 4, 2).cast("int"))
    numeric = F.when((hours <= 23) & (minutes <= 59), sign * (hours * 60 + minutes))
    return (
        F.when(zone == "Z", F.lit(0))
        .when(zone.rlike("^[A-Z]{3}$"), named)
        .otherwise(numeric)
    )


def timestamp_parts(text: Column) -> Column:
    """Array of the eight normalised parts, all empty when no layout reads the text."""
    return F.split(F.regexp_replace(text, TIMESTAMP_PATTERN, _REPLACEMENT), "\\|")


def numeric_parts(parts: Column) -> Column:
    """Struct of the integer fields ``y, m, d, h, mi, s, ms, offset`` (minutes east of UTC)."""
    month_text = parts.getItem(1)
    month = F.when(
        month_text.rlike("^[A-Z]"), ((F.instr(F.lit(_MONTH_NAMES), month_text) + 2) / 3).cast("int")
    ).otherwise(_int(month_text))
    return F.struct(
        _int(parts.getItem(0)).alias("y"),
        month.alias("m"),
        _int(parts.getItem(2)).alias("d"),
        _int(parts.getItem(3)).alias("h"),
        _int(parts.getItem(4)).alias("mi"),
        _int(parts.getItem(5)).alias("s"),
        F.coalesce(_int(parts.getItem(6)), F.lit(0)).alias("ms"),
        _zone_minutes(parts.getItem(7)).alias("offset"),
    )


def epoch_millis(n: Column) -> Column:
    """Milliseconds since 1970-01-01T00:00Z from :func:`numeric_parts`, or null.

    Plain integer arithmetic: the calendar day comes from ``unix_date`` of the
    month's first day and the month's length from ``last_day``, so 30 February
    and month 13 are rejected, as are hour 24 and minute or second 60.
    """
    valid = (
        n["m"].between(1, 12)
        & (n["d"] >= 1)
        & (n["h"] <= 23)
        & (n["mi"] <= 59)
        & (n["s"] <= 59)
        & n["offset"].isNotNull()
    )
    first = F.when(valid, F.make_date(n["y"], n["m"], F.lit(1)))
    days = F.unix_date(first).cast("bigint") + n["d"] - 1
    seconds = days * 86400 + n["h"] * 3600 + n["mi"] * 60 + n["s"] - n["offset"] * 60
    return F.when(n["d"] <= F.dayofmonth(F.last_day(first)), seconds * 1000 + n["ms"])


def utc_wall_clock(epoch_ms: Column) -> Column:
    """The instant as a UTC ``timestamp_ntz`` (a wall clock with no zone)."""
    return F.timestamp_add("MILLISECOND", epoch_ms, F.expr(_EPOCH_NTZ))


def day_in_zone(epoch_ms: Column, zone: str = "UTC") -> Column:
    """Calendar date of an instant in a reporting zone.

    UTC days are integer division of the epoch; other zones go through
    ``convert_timezone``, which names both zones, so the session time zone
    never matters.
    """
    if zone.upper() in ("UTC", "Z", "GMT", "+00:00"):
        return F.date_from_unix_date(F.floor(epoch_ms / F.lit(86_400_000)).cast("int"))
    return F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall_clock(epoch_ms)))

"""Parsing of the event-time text into a UTC instant.

Accepted, exactly: ``YYYY-MM-DD``, then ``T`` or one space, then
``HH:MM:SS``, optionally ``.`` and 1 to 6 fraction digits, optionally ``Z``
or a ``+HH:MM`` / ``-HH:MM`` offset of less than a day.  No offset means UTC.  Anything else,
including impossible dates and times, gives null instead of an error.

One regular-expression pass rewrites an accepted text into a fixed-width
form ``YYYY-MM-DD HH:MM:SS.ffffff000000|offset``; the fields are then plain
substrings.  A text that does not match is left unchanged by the rewrite,
which is how it is recognised.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EVENT_TIME_PATTERN = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})"
    r"(?:\.(?<frac>[0-9]{1,6}))?(?<zone>Z|[+-](?:[01][0-9]|2[0-3]):[0-5][0-9])?\z"
)
_CANONICAL = "$1-$2-$3 $4:$5:$6.${frac}000000|${zone}"


def parse_event_time(text: Column) -> Column:
    """TIMESTAMP in UTC, or null when ``text`` is not an accepted form."""
    canon = F.regexp_replace(text, EVENT_TIME_PATTERN, _CANONICAL)

    def num(pos: int, length: int) -> Column:
        return F.substring(canon, pos, length).try_cast("int")

    seconds = F.concat(F.substring(canon, 18, 2), F.lit("."), F.substring(canon, 21, 6)).try_cast("decimal(8,6)")
    local = F.try_make_timestamp(num(1, 4), num(6, 2), num(9, 2), num(12, 2), num(15, 2), seconds, F.lit("UTC"))
    zone = F.substring_index(canon, "|", -1)
    offset_minutes = F.when((zone == "") | (zone == "Z"), F.lit(0)).otherwise(
        F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
        * (F.substring(zone, 2, 2).try_cast("int") * 60 + F.substring(zone, 5, 2).try_cast("int"))
    )
    instant = F.timestamp_micros(F.unix_micros(local) - offset_minutes.cast("long") * F.lit(60_000_000))
    matched = canon != text
    return F.when(matched & (num(18, 2) < 60) & local.isNotNull(), instant)

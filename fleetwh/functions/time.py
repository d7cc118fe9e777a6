"""Time arithmetic on wall-clock timestamps (``timestamp_ntz``).

Nothing here converts through a time zone: buckets come from the calendar date
and the hour, and durations from ``timestamp_diff`` in microseconds.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The end of an open (current) version in every history table.
OPEN_END_TEXT = "2222-12-31 23:59:59"
OPEN_END = _dt.datetime(2222, 12, 31, 23, 59, 59)

_EPOCH = _dt.date(1970, 1, 1)
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND


def wall_time(value) -> Column:
    """A literal for a comparison with wall-clock columns.

    A naive ``datetime`` becomes a ``timestamp_ntz`` built from its text: passed
    to ``F.lit`` directly it would be read in the Python process's time zone
    and compared in the session's. Anything else is a plain literal.
    """
    if isinstance(value, _dt.datetime):
        return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
    return F.lit(value)


def open_end() -> Column:
    return wall_time(OPEN_END)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Exact microseconds from ``start`` to ``end`` (negative when end is earlier)."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end``, truncated toward zero."""
    return F.timestamp_diff("SECOND", _col(start), _col(end))


def day_index(ts: Column | str) -> Column:
    """Days since 1970-01-01 of a wall-clock timestamp or date."""
    return F.datediff(F.to_date(_col(ts)), F.lit(_EPOCH)).cast("long")


def hour_index(ts: Column | str) -> Column:
    """Hours since 1970-01-01 00:00 of a wall-clock timestamp; a skew-splitting bucket."""
    return day_index(ts) * 24 + F.hour(_col(ts))


def parse_timestamp_ntz(text: Column | str, fmt: str) -> Column:
    """Parse ``text`` with a strict pattern; NULL when it does not name a real time.

    ``try_to_timestamp`` validates (it rejects 32.01.2024 and one-digit days) and
    ``to_timestamp_ntz`` then reads the same text as wall-clock time; the CASE
    keeps the strict parser from ever seeing text that failed validation.
    """
    c = _col(text)
    return F.when(F.try_to_timestamp(c, F.lit(fmt)).isNotNull(), F.to_timestamp_ntz(c, F.lit(fmt)))


def half_hour_slot(ts: Column | str) -> Column:
    """The half-hour slot a payment time is filed under.

    The hour plus ``ceil(minute / 30)`` half hours, seconds ignored:
    10:00:45 -> 10:00, 10:01 -> 10:30, 10:30:59 -> 10:30, 10:31 -> 11:00,
    23:45 -> 00:00 of the next day.
    """
    c = _col(ts)
    hour_start = F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))
    half_hours = F.floor((F.minute(c) + 29) / 30)
    return F.timestamp_add("MINUTE", half_hours * 30, hour_start)


def payment_file_name(slot: Column | str) -> Column:
    """The payment file name of a slot, such as ``payment_2024-01-05_09-00.csv``."""
    return F.concat(F.lit("payment_"), F.date_format(_col(slot), "yyyy-MM-dd_HH-mm"), F.lit(".csv"))


def worked_in_24h(start: Column | str, end: Column | str, next_start: Column | str, next_end: Column | str) -> Column:
    """Seconds worked in the 24 hours from a shift's start, counting the next shift.

    ``(end - start) + (min(next_end, start + 24h) - next_start)`` when the next
    shift starts within 24 hours, otherwise NULL (a lone shift never counts).
    """
    s, e, ns, ne = (_col(x) for x in (start, end, next_start, next_end))
    day_after = F.timestamp_add("HOUR", F.lit(24), s)
    return F.when(
        ns.isNotNull() & (ns < day_after),
        seconds_between(s, e) + seconds_between(ns, F.least(ne, day_after)),
    )


def format_hh_mm(seconds: Column | str) -> Column:
    """A duration in whole seconds as ``HH:MM``; hours may pass 24, minutes truncate."""
    c = _col(seconds)
    return F.format_string("%02d:%02d", F.floor(c / 3600), F.floor((c % 3600) / 60))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c

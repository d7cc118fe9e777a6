"""Column expressions used across the warehouse jobs.

Every function takes and returns a :class:`pyspark.sql.Column` and compiles to
built-in Spark expressions, so it stays inside whole-stage code generation.
"""

from fleetwh.functions.keys import clean_card, clean_plate, personnel_number, strip_trailing_cr
from fleetwh.functions.time import (
    OPEN_END,
    OPEN_END_TEXT,
    day_index,
    format_hh_mm,
    half_hour_slot,
    hour_index,
    micros_between,
    parse_timestamp_ntz,
    payment_file_name,
    seconds_between,
    wall_time,
    worked_in_24h,
)

__all__ = [
    "OPEN_END",
    "OPEN_END_TEXT",
    "clean_card",
    "clean_plate",
    "day_index",
    "format_hh_mm",
    "half_hour_slot",
    "hour_index",
    "micros_between",
    "parse_timestamp_ntz",
    "payment_file_name",
    "personnel_number",
    "seconds_between",
    "strip_trailing_cr",
    "wall_time",
    "worked_in_24h",
]

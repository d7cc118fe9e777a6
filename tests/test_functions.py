"""Hand-worked values of the column functions."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from fleetwh.functions import (
    clean_card,
    clean_plate,
    format_hh_mm,
    half_hour_slot,
    parse_timestamp_ntz,
    payment_file_name,
    personnel_number,
    worked_in_24h,
)

T = dt.datetime


def one(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_personnel_number_drops_every_whitespace(spark):
    # Made-up licence spellings, including a no-break space and a tab.
    rows = [("63 01  123",), (" 63 01\t123 ",), (None,)]
    assert one(spark, rows, "l string", personnel_number("l")) == ["6301123", "6301123", None]


def test_card_and_plate_cleaning(spark):
    # Made-up card numbers and plates.
    assert one(spark, [("0012 34",), (None,)], "c string", clean_card("c")) == ["001234", None]
    assert one(spark, [(" A001AA63\t ",), ("A002AA63",)], "p string", clean_plate("p")) == ["A001AA63", "A002AA63"]


def test_half_hour_slots_and_file_names(spark):
    rows = [(T(2024, 1, 5, 10, 0, 45),), (T(2024, 1, 5, 10, 1),), (T(2024, 1, 5, 10, 30, 59),),
            (T(2024, 1, 5, 10, 31),), (T(2024, 1, 5, 23, 45),), (T(2024, 1, 5, 9, 0),)]
    slots = one(spark, rows, "t timestamp_ntz", half_hour_slot("t"))
    assert slots == [T(2024, 1, 5, 10, 0), T(2024, 1, 5, 10, 30), T(2024, 1, 5, 10, 30), T(2024, 1, 5, 11, 0),
                     T(2024, 1, 6, 0, 0), T(2024, 1, 5, 9, 0)]
    names = one(spark, rows[-1:], "t timestamp_ntz", payment_file_name(half_hour_slot("t")))
    assert names == ["payment_2024-01-05_09-00.csv"]


def test_strict_timestamp_parsing(spark):
    rows = [("15.01.2024 10:12:45",), ("32.01.2024 01:57:05",), ("1.2.2024 01:57:05",), ("",), (None,)]
    got = one(spark, rows, "s string", parse_timestamp_ntz(F.col("s"), "dd.MM.yyyy HH:mm:ss"))
    assert got == [T(2024, 1, 15, 10, 12, 45), None, None, None, None]


def test_worked_in_24_hours_and_format(spark):
    rows = [
        (T(2024, 1, 10, 8), T(2024, 1, 10, 13), T(2024, 1, 11, 4), T(2024, 1, 11, 10)),
        (T(2024, 1, 10, 8), T(2024, 1, 10, 12), T(2024, 1, 10, 14), T(2024, 1, 10, 18)),
        (T(2024, 1, 10, 8), T(2024, 1, 10, 18), None, None),
    ]
    df = spark.createDataFrame(rows, "s timestamp_ntz, e timestamp_ntz, ns timestamp_ntz, ne timestamp_ntz")
    worked = [r[0] for r in df.select(worked_in_24h("s", "e", "ns", "ne")).collect()]
    assert worked == [9 * 3600, 8 * 3600, None]
    text = one(spark, [(9 * 3600,), (100 * 3600 + 59 * 60 + 59,)], "w long", format_hh_mm("w"))
    assert text == ["09:00", "100:59"]

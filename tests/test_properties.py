"""Property checks against plain-Python statements of the rules, over generated input."""

import datetime as dt
import re
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from fleetwh.functions import half_hour_slot
from fleetwh.sources import parse_payment_lines

moments = st.datetimes(min_value=dt.datetime(2023, 12, 1), max_value=dt.datetime(2024, 3, 1))


def expected_slot(t: dt.datetime) -> dt.datetime:
    hour = t.replace(minute=0, second=0, microsecond=0)
    return hour + dt.timedelta(minutes=30 * ((t.minute + 29) // 30))


@settings(max_examples=5, deadline=None)
@given(st.lists(moments, min_size=1, max_size=200))
def test_half_hour_slot(spark, times):
    df = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz")
    got = [r[0] for r in df.select(half_hour_slot("t")).collect()]
    assert got == [expected_slot(t) for t in times]


# Generated payment lines; some are deliberately malformed (made up for the test).
good_time = moments.map(lambda t: t.strftime("%d.%m.%Y %H:%M:%S"))
bad_time = st.sampled_from(["", "2024-01-02 03:04:05", "32.01.2024 10:00:00", "1.2.2024 10:00:00", "31.02.2024 10:00:00"])
cards = st.sampled_from(["4000000000000001", "4000 0000 0000 0002", "0400000000000003", ""])
amounts = st.sampled_from(["100.00", "99", "12.5", "120,00", "abc", "1.234", "7.", "12345678901.00"])


@st.composite
def lines(draw):
    fields = [draw(st.one_of(good_time, bad_time)), draw(cards), draw(amounts)]
    shape = draw(st.sampled_from(["three", "two", "four"]))
    if shape == "two":
        fields = fields[:2]
    elif shape == "four":
        fields = fields + ["X"]
    text = "\t".join(fields)
    return text + draw(st.sampled_from(["", "\r"]))


def classify(line: str):
    text = line[:-1] if line.endswith("\r") else line
    if text == "":
        return None
    fields = text.split("\t")
    if len(fields) != 3:
        return "fields"
    ts, _, amt = fields
    try:
        if not re.fullmatch(r"[0-9]{2}\.[0-9]{2}\.[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}", ts):
            raise ValueError
        dt.datetime.strptime(ts, "%d.%m.%Y %H:%M:%S")
    except ValueError:
        return "timestamp"
    if not re.fullmatch(r"[0-9]+(\.[0-9]{0,2})?", amt) or abs(Decimal(amt)) >= Decimal("1e10"):
        return "amount"
    return "loaded"


@settings(max_examples=5, deadline=None)
@given(st.lists(lines(), min_size=1, max_size=120))
def test_payment_line_classification(spark, generated):
    rows = [("payment_2024-01-02_10-30.csv", "acq", i + 2, line, dt.datetime(2024, 1, 2, 10, 33)) for i, line in enumerate(generated)]
    schema = "file_name string, folder string, line_no int, line string, landed_at timestamp_ntz"
    batch = parse_payment_lines(spark.createDataFrame(rows, schema))
    got = {r.line_no: "loaded" for r in batch.payments.collect()}
    got.update({r.line_no: r.reason for r in batch.quarantine.collect()})
    want = {i + 2: c for i, c in enumerate(map(classify, generated)) if c is not None}
    assert got == want


# Made-up waybill bodies, cut at random places to make malformed files.
WAYBILL_TEMPLATE = (
    '<?xml version="1.0" encoding="UTF-8"?>\n<waybills>\n  <waybill issuedt="{issued}">\n'
    "    <car>A{car:03d}AA63</car>\n    <model>M</model>\n"
    "    <driver><name>N</name><license>63 {lic:02d}&#160;000001</license><validto>2030-01-01</validto></driver>\n"
    "    <period><start>{start}</start><stop>{stop}</stop></period>\n  </waybill>\n</waybills>\n"
)


@st.composite
def waybill_bodies(draw):
    t = draw(moments)
    body = WAYBILL_TEMPLATE.format(
        issued=t.strftime("%Y-%m-%d %H:%M:%S"), car=draw(st.integers(0, 999)), lic=draw(st.integers(0, 99)),
        start=t.strftime("%Y-%m-%d %H:%M:%S"),
        stop=draw(st.sampled_from([(t + dt.timedelta(hours=8)).strftime("%Y-%m-%d %H:%M:%S"), "2024-13-01 00:00:00", "soon"])),
    )
    kind = draw(st.sampled_from(["whole", "cut", "empty", "blank"]))
    if kind == "cut":
        return body[: draw(st.integers(1, len(body) - 13))]
    return {"whole": body, "empty": "", "blank": " \n\t"}[kind]


def waybill_reason(body: str):
    import xml.etree.ElementTree as ET

    if body.strip() == "":
        return "empty"
    try:
        root = ET.fromstring(body.encode())
    except ET.ParseError:
        return "malformed"
    for w in root.iter("waybill"):
        stop = w.findtext("period/stop") or ""
        try:
            dt.datetime.strptime(stop, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return "incomplete"
    return None


@settings(max_examples=5, deadline=None)
@given(st.lists(waybill_bodies(), min_size=1, max_size=60))
def test_waybill_file_classification(spark, bodies):
    from fleetwh.sources import parse_waybill_files

    rows = [(f"wb{i:012d}.xml", dt.datetime(2024, 1, 2), b) for i, b in enumerate(bodies)]
    batch = parse_waybill_files(spark.createDataFrame(rows, "file_name string, landed_at timestamp_ntz, body string"))
    got = {r.file_name: r.reason for r in batch.quarantine.collect()}
    got.update({r.file_name: None for r in batch.shifts.collect()})
    assert got == {name: waybill_reason(body) for name, _, body in rows}

"""Parsers of landed payment and waybill files, and landing-folder round trips."""

import datetime as dt
import os
from decimal import Decimal

from fleetwh.sources import (
    parse_payment_lines,
    parse_waybill_files,
    read_landed_files,
    read_payment_folder,
    read_waybill_folder,
    split_lines,
)

T = dt.datetime
LINES = "file_name string, folder string, line_no int, line string, landed_at timestamp_ntz"
FILES = "file_name string, landed_at timestamp_ntz, body string"

# Made-up payment file lines, deliberately including malformed ones.
PAYMENT_FILE = [
    "transaction_dt\tcard_num\ttransaction_amt",
    "15.01.2024 10:12:45\t0400 0000 0000 0801\t300.00\r",
    "15.01.2024 10:12:45\t0400 0000 0000 0801\t300.00",
    "2024-01-15 10:13:00\t4000000000000802\t120.00",
    "32.01.2024 10:13:00\t4000000000000802\t120.00",
    "15.01.2024 10:14:00\t4000000000000803\t120,00",
    "15.01.2024 10:15:00\t4000000000000804",
    "",
]


def test_payment_lines_are_loaded_or_quarantined(spark):
    rows = [("payment_2024-01-15_10-30.csv", "acq", i + 1, line, T(2024, 1, 15, 10, 33)) for i, line in enumerate(PAYMENT_FILE)]
    rows.append(rows[1])  # an exact repeated row of the same copy counts once
    rows += [(f, d, n, "01.01.2024 00:00:00\t1\t1.00", T(2024, 1, 16)) for f, d, n, _, _ in rows[:3]]  # later copy
    batch = parse_payment_lines(spark.createDataFrame(rows, LINES))
    loaded = sorted((r.transaction_dt, r.card_num, r.transaction_amt, r.line_no) for r in batch.payments.collect())
    assert loaded == [(T(2024, 1, 15, 10, 12, 45), "0400000000000801", Decimal("300.00"), 2),
                      (T(2024, 1, 15, 10, 12, 45), "0400000000000801", Decimal("300.00"), 3)]
    reasons = sorted((r.line_no, r.reason) for r in batch.quarantine.collect())
    assert reasons == [(4, "timestamp"), (5, "timestamp"), (6, "amount"), (7, "fields")]


WAYBILL = (
    '<?xml version="1.0" encoding="UTF-8"?>\n<waybills>\n  <waybill issuedt="2024-01-15 07:30:00">\n'
    "    <car>A001AA63</car>\n    <model>M1</model>\n"
    "    <driver><name>O&apos;Neil</name><license> 63&#160;00 000015 </license><validto>2030-01-01</validto></driver>\n"
    "    <period><start>2024-01-15 08:00:00</start><stop>2024-01-15 14:00:00</stop></period>\n"
    "  </waybill>\n</waybills>\n"
)


def test_waybills_parse_and_quarantine_whole_files(spark):
    # Made-up waybills: one good, one truncated, one empty, one without a stop time.
    rows = [
        ("wb000000000001.xml", T(2024, 1, 15, 7, 40), WAYBILL),
        ("wb000000000001.xml", T(2024, 1, 16), WAYBILL.replace("A001AA63", "B002BB63")),
        ("wb000000000002.xml", T(2024, 1, 15, 7, 41), WAYBILL[:200]),
        ("wb000000000003.xml", T(2024, 1, 15, 7, 42), ""),
        ("wb000000000004.xml", T(2024, 1, 15, 7, 43), WAYBILL.replace("<stop>2024-01-15 14:00:00</stop>", "")),
    ]
    batch = parse_waybill_files(spark.createDataFrame(rows, FILES))
    fact = [tuple(r) for r in batch.fact().collect()]
    assert fact == [("wb000000000001", T(2024, 1, 15, 7, 30), "A001AA63", T(2024, 1, 15, 8), T(2024, 1, 15, 14), "6300000015")]
    assert batch.shifts.first().license_raw == " 63 00 000015 "
    reasons = sorted((r.file_name, r.reason) for r in batch.quarantine.collect())
    assert reasons == [("wb000000000002.xml", "malformed"), ("wb000000000003.xml", "empty"),
                       ("wb000000000004.xml", "incomplete")]


def test_landing_folder_round_trip(spark, scratch):
    folder = os.path.join(scratch, "acq")
    os.makedirs(folder)
    with open(os.path.join(folder, "payment_2024-01-15_10-30.csv"), "w", newline="") as f:
        f.write("\n".join(PAYMENT_FILE[:-1]) + "\n")
    with open(os.path.join(scratch, "wb000000000001.xml"), "w") as f:
        f.write(WAYBILL)
    landed = read_landed_files(spark, scratch, "*.csv")
    lines = split_lines(landed)
    assert [r.line for r in lines.orderBy("line_no").collect()] == PAYMENT_FILE[:-1]
    assert {r.folder for r in lines.collect()} == {"acq"}
    assert parse_payment_lines(lines).payments.count() == 2
    assert read_payment_folder(spark, scratch).payments.count() == 2
    assert read_waybill_folder(spark, scratch).fact().count() == 1


def test_only_one_trailing_carriage_return_is_removed(spark):
    from fleetwh.functions.keys import strip_trailing_cr

    lines = spark.createDataFrame([("a\r",), ("a\r\r",), ("\r\r",)], "line string")
    assert [r[0] for r in lines.select(strip_trailing_cr("line")).collect()] == ["a", "a\r", "\r"]


def test_only_one_root_element_makes_a_waybill_file_and_each_is_parsed_once(spark):
    # Made-up endings: the first three are well-formed, the others are not.
    endings = ["", "\n<!-- end </waybills> -->\n", "<?done yes?>", "text", "<open>", "<waybills></waybills>", "<![CDATA[x]]>"]
    rows = [(f"wb{i}.xml", T(2024, 1, 15), WAYBILL + e) for i, e in enumerate(endings)]
    rows.append(("wb7.xml", T(2024, 1, 15), WAYBILL.replace("<waybills>", "<waybills note='ends with />' by=\"me\">")))
    batch = parse_waybill_files(spark.createDataFrame(rows, FILES))
    assert sorted(r.waybill_num for r in batch.fact().collect()) == ["wb0", "wb1", "wb2", "wb7"]
    assert sorted(tuple(r)[::2] for r in batch.quarantine.collect()) == [(f"wb{i}.xml", "malformed") for i in range(3, 7)]
    plan = batch.fact()._jdf.queryExecution().optimizedPlan().toString()
    assert plan.lower().count("from_xml") + plan.lower().count("xmltostructs") == 1

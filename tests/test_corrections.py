"""Payouts as known at each midnight, against payouts built anew from what had landed by then."""

import datetime as dt
import os
from decimal import Decimal

import duckdb
import pytest

from fleetwh.plans import corrections

AS_OF = dt.date(2024, 1, 30)
NONE = Decimal(0)
FIRST = dt.date(2023, 12, 31)
LATER_ONLY = {"movement": "dt", "waybill_files": "landed_at"}


def test_payouts_keep_no_addresses_or_phones_between_steps(spark, data_root):
    known = corrections.known_facts(spark, os.path.join(data_root, "odd"))
    assert not {"point_from_txt", "point_to_txt", "client_phone_num"} & set(known.columns)


def test_payouts_read_parsed_shifts_instead_of_waybill_files(spark, data_root):
    known = corrections.known_facts(spark, os.path.join(data_root, "odd"))
    assert not [file for file in known.inputFiles() if "waybill_files" in file]

"""Parse lines of landed tab-separated payment files into card transactions.

A payment file is identified by ``(folder, file_name)`` and read once, from its
earliest landed copy. Line 1 is skipped whatever it holds (usually the header
``transaction_dt<TAB>card_num<TAB>transaction_amt``). Every other non-empty
line is either loaded or quarantined with a reason, never dropped silently.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwh.functions.keys import clean_card, strip_trailing_cr
from fleetwh.functions.time import parse_timestamp_ntz

PAYMENT_TIME_FORMAT = "dd.MM.yyyy HH:mm:ss"
PAYMENT_HEADER = "transaction_dt\tcard_num\ttransaction_amt"
_TIME_SHAPE = r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_AMOUNT_SHAPE = r"^[0-9]+(\.[0-9]{0,2})?\z"

FILE_KEY = ["folder", "file_name"]
PAYMENT_COLUMNS = ["transaction_dt", "card_num", "transaction_amt", "source_file"]


@dataclass
class PaymentBatch:
    """Result of parsing payment lines.

    ``payments``: ``transaction_dt, card_num, transaction_amt, source_file``
    plus ``folder, file_name, line_no, landed_at`` of the line.
    ``quarantine``: ``folder, file_name, line_no, line, reason``.
    ``lines``: the distinct lines of each file's earliest copy, as classified.
    """

    payments: DataFrame
    quarantine: DataFrame
    lines: DataFrame


def first_copy_lines(lines: DataFrame) -> DataFrame:
    """Lines of each file's earliest landed copy, exact repeated rows once.

    The earliest landing per file is a small aggregate joined back, so a very
    large file is split by adaptive skew handling instead of landing in one
    window task.
    """
    first = lines.groupBy(*FILE_KEY).agg(F.min("landed_at").alias("landed_at"))
    return lines.join(first, [*FILE_KEY, "landed_at"], "inner").dropDuplicates([*FILE_KEY, "landed_at", "line_no"])


def parse_payment_lines(lines: DataFrame, skip_first_line: bool = True, dedupe: bool = True) -> PaymentBatch:
    """Split payment lines into loaded transactions and quarantined lines.

    Reasons, checked in order: ``fields`` (not exactly three tab-separated
    fields), ``timestamp`` (first field not ``dd.MM.yyyy HH:mm:ss`` naming a
    real time), ``amount`` (not digits with an optional dot and up to two
    decimals). Card numbers lose their grouping spaces, keeping leading zeros.
    """
    kept = first_copy_lines(lines) if dedupe else lines
    text = strip_trailing_cr("line")
    candidates = kept.withColumn("_text", text).where(F.col("_text") != "")
    if skip_first_line:
        candidates = candidates.where(F.col("line_no") != 1)
    fields = F.split(F.col("_text"), "\t", -1)
    ts_text, card_text, amt_text = fields[0], fields[1], fields[2]
    ts = parse_timestamp_ntz(ts_text, PAYMENT_TIME_FORMAT)
    amount = amt_text.try_cast("decimal(12,2)")
    classified = candidates.select(
        *FILE_KEY, "line_no", "line", "landed_at",
        F.when(F.size(fields) == 3, ts).alias("transaction_dt"),
        F.when(F.size(fields) == 3, clean_card(card_text)).alias("card_num"),
        F.when((F.size(fields) == 3) & amt_text.rlike(_AMOUNT_SHAPE), amount).alias("transaction_amt"),
        F.when(F.size(fields) != 3, "fields")
        .when(~ts_text.rlike(_TIME_SHAPE) | ts.isNull(), "timestamp")
        .when(~amt_text.rlike(_AMOUNT_SHAPE) | amount.isNull(), "amount")
        .alias("reason"),
    )
    payments = classified.where(F.col("reason").isNull()).select(
        "transaction_dt", "card_num", "transaction_amt",
        F.concat_ws("/", "folder", "file_name").alias("source_file"),
        *FILE_KEY, "line_no", "landed_at",
    )
    quarantine = classified.where(F.col("reason").isNotNull()).select(*FILE_KEY, "line_no", "line", "reason")
    return PaymentBatch(payments=payments, quarantine=quarantine, lines=kept)

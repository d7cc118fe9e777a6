"""Raw inputs: declared schemas, table and landing-folder readers, file parsers."""

from fleetwh.sources.payments import PaymentBatch, parse_payment_lines
from fleetwh.sources.tables import SOURCE_SCHEMAS, read_jdbc, read_landed_files, read_source, split_lines
from fleetwh.sources.waybills import WaybillBatch, parse_waybill_files



def read_waybill_folder(spark, path: str) -> WaybillBatch:
    """Parse every ``*.xml`` file in a landing folder into shifts and a quarantine list."""
    return parse_waybill_files(read_landed_files(spark, path, "*.xml").select("file_name", "landed_at", "body"))


def read_payment_folder(spark, path: str, glob: str = "*.csv") -> PaymentBatch:
    """Parse every payment file in a landing folder (sub-folders are acquirers)."""
    return parse_payment_lines(split_lines(read_landed_files(spark, path, glob)))


__all__ = [
    "SOURCE_SCHEMAS",
    "PaymentBatch",
    "WaybillBatch",
    "parse_payment_lines",
    "parse_waybill_files",
    "read_jdbc",
    "read_landed_files",
    "read_payment_folder",
    "read_waybill_folder",
    "read_source",
    "split_lines",
]

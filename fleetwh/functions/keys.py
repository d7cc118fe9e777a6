"""Business keys cleaned from raw text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# (?U) makes \s match every Unicode whitespace character, including the
# no-break space that licences carry in some waybills; plain \s misses it.
_ANY_WHITESPACE = r"(?U)\s+"
_OUTER_WHITESPACE = r"(?U)^\s+|\s+$"


def personnel_number(licence: Column | str) -> Column:
    """A driver's identity: the licence text with every whitespace character removed."""
    return F.regexp_replace(_col(licence), _ANY_WHITESPACE, "")


def clean_plate(plate: Column | str) -> Column:
    """A car plate with outer whitespace (spaces, tabs) stripped."""
    return F.regexp_replace(_col(plate), _OUTER_WHITESPACE, "")


def clean_card(card: Column | str) -> Column:
    """A payment card number with the grouping spaces removed; NULL stays NULL."""
    return F.replace(_col(card), F.lit(" "), F.lit(""))


def strip_trailing_cr(line: Column | str) -> Column:
    """A file line without one trailing carriage return."""
    return F.regexp_replace(_col(line), r"\r\z", "")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c

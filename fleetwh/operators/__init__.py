"""Reusable DataFrame operators behind the warehouse jobs."""

from fleetwh.operators.history import close_versions, flag_closed, reclose
from fleetwh.operators.numbering import number_rows
from fleetwh.operators.ordered import next_in_key, ordinal_in_key, running_totals_in_key
from fleetwh.operators.lineage import materialize
from fleetwh.operators.temporal import asof_join, count_overlaps, interval_lookup, winning_segments

__all__ = [
    "asof_join",
    "close_versions",
    "count_overlaps",
    "flag_closed",
    "interval_lookup",
    "materialize",
    "next_in_key",
    "number_rows",
    "ordinal_in_key",
    "reclose",
    "running_totals_in_key",
    "winning_segments",
]

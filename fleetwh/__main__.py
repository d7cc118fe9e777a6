"""Run the daily warehouse load: ``python -m fleetwh SOURCE_DIR STORE_DIR [--as-of YYYY-MM-DD]``.

Under spark-submit the cluster's session settings apply; the store folder keeps
the tables between runs, so each day's run only adds what is new.
"""

from __future__ import annotations

import argparse
import datetime as dt

from fleetwh.operators.store import TableStore
from fleetwh.plans.warehouse import run_warehouse
from fleetwh.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="fleetwh", description="Run all ten warehouse loads and reports.")
    parser.add_argument("source_dir", help="folder with one Parquet table per raw input")
    parser.add_argument("store_dir", help="shared folder holding the warehouse tables between runs")
    parser.add_argument("--as-of", type=dt.date.fromisoformat, default=dt.date.today(),
                        help="report days before this date (default: today)")
    args = parser.parse_args(argv)
    spark = build_session()
    summary = run_warehouse(spark, args.source_dir, TableStore(spark, args.store_dir), args.as_of)
    summary.show(truncate=False)


if __name__ == "__main__":
    main()

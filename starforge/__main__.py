"""Command line: run one incremental warehouse refresh.

    python -m starforge refresh --landing-orders PATH --landing-customers PATH \\
        --landing-products PATH --landing-regions PATH --root PATH

(submit the same module with spark-submit on a cluster).  Prints the row count of every table.
"""

from __future__ import annotations

import argparse
import sys

from starforge.plans.refresh import refresh_warehouse
from starforge.session import build_session
from starforge.sources.feeds import FEED_OF_DATASET


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="starforge")
    commands = parser.add_subparsers(dest="command", required=True)
    refresh = commands.add_parser("refresh", help="ingest new landing files and rebuild")
    for dataset in FEED_OF_DATASET:
        refresh.add_argument(f"--landing-{dataset}", required=True,
                             help=f"folder where {dataset} files land")
    refresh.add_argument("--root", required=True, help="warehouse folder (shared storage)")
    args = parser.parse_args(argv)
    spark = build_session()
    landing = {ds: getattr(args, f"landing_{ds}") for ds in FEED_OF_DATASET}
    for row in refresh_warehouse(spark, landing, args.root).collect():
        print(f"{row.table_name}\t{row.rows}")
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Command line: one scheduled refresh.

    python -m monthly_lake refresh --as-of 2024-10-15 --landing s3a://bucket/landing/siape \\
        --database public_informations --url-template 'https://<portal>/servidores/{period}_Aposentados_SIAPE'

``--incremental`` merges only the files the run landed instead of rebuilding the tables. The statistics of
the three tables are printed and, with ``--history``, appended (new or changed counts only) to
``<database>.statistics_history``.
"""

from __future__ import annotations

import argparse
import datetime as dt

from monthly_lake.plans import incremental, ingest
from monthly_lake.plans.releases import DEFAULT_URL_TEMPLATE
from monthly_lake.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="monthly_lake")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("refresh", help="ingest the refresh window of a date and rebuild or merge the tables")
    run.add_argument("--as-of", required=True, type=dt.date.fromisoformat)
    run.add_argument("--landing", required=True)
    run.add_argument("--database", default="public_informations")
    run.add_argument("--url-template", default=DEFAULT_URL_TEMPLATE)
    run.add_argument("--location", default=None, help="database folder, when the database is created")
    run.add_argument("--incremental", action="store_true")
    run.add_argument("--history", action="store_true")
    args = parser.parse_args(argv)

    spark = build_session()
    if args.incremental:
        stats = incremental.incremental_refresh(
            spark, args.as_of, args.landing, args.database, args.url_template, location=args.location
        )
    else:
        stats = ingest.periodic_refresh(
            spark, args.as_of, args.landing, args.database, args.url_template, location=args.location
        )
    if args.history:
        incremental.record_statistics(spark, args.database, args.as_of, stats)
    # One line for each table and month, read a partition at a time.
    for row in stats.orderBy("table_name", "ano", "mes").toLocalIterator():
        print(*row, sep="\t")


if __name__ == "__main__":
    main()

"""Command line: ``python -m loopline <command> ...`` (``scripts/loopline_job.py`` under spark-submit).

Commands:

``feature READINGS LAYOUT TARGET MINUTES GPS TEMPERATURE RAINFALL SENSOR``
    One station's feature table as headerless CSV in ``TARGET/sensor_<LAYOUT>_<SENSOR>``.
``network READINGS LAYOUT TARGET MINUTES GPS TEMPERATURE RAINFALL QUARANTINE``
    Every station's feature table, one CSV folder per station; rows with
    unreadable times go to ``QUARANTINE``.
``ingest READINGS LAYOUT CLEAN QUARANTINE [--by-day]``
    Validated readings and quarantined rows as Parquet tables; ``--by-day``
    writes the clean table in one folder per UTC day.

``--format csv`` reads headerless device CSV instead of Parquet.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.errors import AnalysisException

from loopline.plans.feature_table import FeatureJobParams, run_feature_job, run_network_job
from loopline.plans.ingest import run_ingest_job
from loopline.session import build_session


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="loopline", description="Road-traffic feature tables on Spark.")
    p.add_argument("--format", choices=["parquet", "csv"], default="parquet", help="input format")
    sub = p.add_subparsers(dest="command", required=True)

    feature = sub.add_parser("feature", help="one station's feature table as CSV")
    network = sub.add_parser("network", help="every station's feature table, one CSV folder each")
    for cmd in (feature, network):
        cmd.add_argument("readings")
        cmd.add_argument("layout")
        cmd.add_argument("target")
        cmd.add_argument("minutes", type=int)
        cmd.add_argument("gps")
        cmd.add_argument("temperature")
        cmd.add_argument("rainfall")
    feature.add_argument("sensor", type=int)
    feature.add_argument("--no-preview", action="store_true", help="do not show the first 200 rows")
    network.add_argument("quarantine")

    ingest = sub.add_parser("ingest", help="validate readings into clean and quarantine tables")
    ingest.add_argument("readings")
    ingest.add_argument("layout")
    ingest.add_argument("clean")
    ingest.add_argument("quarantine")
    ingest.add_argument("--by-day", action="store_true", help="write the clean table in one folder per UTC day")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session()
    try:
        if args.command == "feature":
            params = FeatureJobParams(
                args.readings, args.layout, args.target, args.minutes, args.gps, args.temperature, args.rainfall, args.sensor
            )
            print(run_feature_job(spark, params, fmt=args.format, show=not args.no_preview))
        elif args.command == "network":
            for folder in run_network_job(
                spark,
                args.readings,
                args.layout,
                args.target,
                args.minutes,
                args.gps,
                args.temperature,
                args.rainfall,
                args.quarantine,
                fmt=args.format,
            ):
                print(folder)
        else:
            run_ingest_job(
                spark, args.readings, args.layout, args.clean, args.quarantine, fmt=args.format, partition_by_day=args.by_day
            )
    except (ValueError, FileExistsError) as err:
        print(f"loopline: {err}", file=sys.stderr)
        return 2
    except AnalysisException as err:
        # A missing input path is a usage error, reported before anything is written.
        print(f"loopline: {str(err).splitlines()[0]}", file=sys.stderr)
        return 2
    return 0


if __name__ == "__main__":
    sys.exit(main())

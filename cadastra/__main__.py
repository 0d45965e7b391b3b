"""Command line: land sources, refresh silver, or run any job on a bronze area.

    spark-submit --py-files cadastra.zip cadastra/__main__.py land --bronze /shared/bronze
    python -m cadastra refresh --bronze /shared/bronze
    python -m cadastra run median_price_m2_by_district_year --bronze /shared/bronze --out /shared/gold/medians

Settings (lake root, checkpoint folder, shuffle partitions) come from the
Spark configuration, as for any Spark application.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from cadastra.plans import addresses, audit, building, housing, market, models, places, prices, releases, silver, summaries, transactions
from cadastra.sources import landing
from cadastra.streaming import jobs as streams

JOB_MODULES = (transactions, housing, audit, silver, prices, market, building, places, addresses, releases, summaries, models, landing, streams)


def find_job(name: str):
    """The job function of that name (a public function of (spark, bronze folder) in a job module)."""
    for module in JOB_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cadastra", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    land = sub.add_parser("land", help="land every enabled source of the manifest into the bronze area")
    land.add_argument("--bronze", required=True)
    land.add_argument("--bronze-root", help="where landed files go (default: the lake folder of the area)")
    refresh = sub.add_parser("refresh", help="rebuild both silver tables and report per dataset")
    refresh.add_argument("--bronze", required=True)
    run = sub.add_parser("run", help="run one job and show or write its result")
    run.add_argument("job")
    run.add_argument("--bronze", required=True)
    run.add_argument("--out", help="write the result as Parquet there instead of showing it")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"cadastra-{args.command}").getOrCreate()
    if args.command == "land":
        result = landing.land_sources(spark, args.bronze, args.bronze_root)
    elif args.command == "refresh":
        result = silver.refresh_silver(spark, args.bronze)
    else:
        result = find_job(args.job)(spark, args.bronze)
    if getattr(args, "out", None):
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(50, truncate=False)
    if args.command == "refresh":
        return 0 if all(r.status == "ok" for r in result.collect()) else 1
    return 0


if __name__ == "__main__":
    sys.exit(main())

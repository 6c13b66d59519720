"""Command line: list the jobs, or run one over a data folder and write its result.

    python -m reelsight list
    python -m reelsight run campaign_build --data /data/rentals --out /data/out/campaign
"""

from __future__ import annotations

import argparse
import inspect
import sys

from reelsight.catalog import jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="reelsight")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result as Parquet")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="folder with one Parquet file per table")
    run.add_argument("--out", help="where to write the result; shown on screen when omitted")
    run.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    run.add_argument("--brand", help="the brand that a campaign names in its messages")
    args = parser.parse_args(argv)

    catalog = jobs()
    if args.command == "list":
        for name in sorted(catalog):
            doc = (catalog[name].__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0
    if args.job not in catalog:
        print(f"unknown job {args.job}; see 'python -m reelsight list'", file=sys.stderr)
        return 2
    if args.brand and "brand" not in inspect.signature(catalog[args.job]).parameters:
        parser.error(f"{args.job} writes no message that names a brand")

    from pyspark.sql import SparkSession

    builder = (SparkSession.builder.appName(f"reelsight-{args.job}")
               .config("spark.ui.enabled", "false"))
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    result = catalog[args.job](spark, args.data, **({"brand": args.brand} if args.brand else {}))
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(50, truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())

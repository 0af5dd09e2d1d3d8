"""Command line: run the daily job, or any batch job, on a data folder.

    python -m flatscope daily --root /data/crawl --date 2026-05-21 --reports /reports [--restart]
    python -m flatscope job avg_price_per_m2 --root /data/crawl --out /results/avg_price_per_m2

With ``spark-submit`` the same module runs on a cluster; the session comes from
the submit settings (its ``spark.checkpoint.dir`` must be on shared storage).
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from pyspark.sql import SparkSession


def _batch_jobs() -> dict:
    from flatscope import jobs

    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ == jobs.__name__ and not name.startswith("_"):
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="flatscope", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    daily = sub.add_parser("daily", help="both portals' listings for one date and the six dated reports")
    daily.add_argument("--root", required=True, help="folder holding the stored tables")
    daily.add_argument("--date", required=True, type=dt.date.fromisoformat, help="run date, YYYY-MM-DD")
    daily.add_argument("--reports", required=True, help="folder of the dated report folders")
    daily.add_argument("--no-olx", action="store_true", help="leave the first portal out")
    daily.add_argument("--no-ot", action="store_true", help="leave the second portal out")
    daily.add_argument("--restart", action="store_true", help="rewrite only missing, partial or stale reports")
    job = sub.add_parser("job", help="run one batch job and write its result as Parquet")
    job.add_argument("name", choices=sorted(_batch_jobs()))
    job.add_argument("--root", required=True, help="folder holding the stored tables")
    job.add_argument("--out", required=True, help="new folder for the result")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"flatscope-{args.command}").getOrCreate()
    if args.command == "daily":
        from flatscope.plans import daily as daily_plan

        listings = daily_plan.daily_market_reports(spark, args.root, args.date, args.reports,
                                                   olx=not args.no_olx, ot=not args.no_ot, restart=args.restart)
        print(f"{listings.count()} listings for {args.date}; reports under {args.reports}")
    else:
        _batch_jobs()[args.name](spark, args.root).write.mode("errorifexists").parquet(args.out)
        print(f"{args.name} written to {args.out}")
    return 0


if __name__ == "__main__":
    sys.exit(main())

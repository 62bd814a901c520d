"""Command line: run the warehouse jobs and reports.

    python -m surtidor ingest  --warehouse ROOT --landing PATH [--format text|parquet]
    python -m surtidor refresh --warehouse ROOT [--seed DIR]
    python -m surtidor rebuild-gold --warehouse ROOT
    python -m surtidor stream-refresh --warehouse ROOT --landing PATH --checkpoint PATH [--interval "3 hours"]
    python -m surtidor report NAME --tables DIR [--out PATH]

``--seed`` names a folder of existing ``<table>.parquet`` tables the warehouse
starts from (read only). ``report`` runs one read-only query over a folder of
tables and prints it, or writes it as Parquet with ``--out``.
"""

from __future__ import annotations

import argparse
import sys

from surtidor.plans import refresh as jobs
from surtidor.plans import reports
from surtidor.plans.jobs import SEEDED
from surtidor.plans.warehouse import Warehouse
from surtidor.session import build_session
from surtidor.sources.landing import landed_files, landing_stream


def _warehouse(spark, args) -> Warehouse:
    seeded = SEEDED if args.seed else ()
    return Warehouse(spark, args.warehouse, seed=args.seed, seeded=seeded)


def _landed(spark, args):
    if args.format == "parquet":
        return spark.read.parquet(args.landing)
    return landed_files(spark, args.landing)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="surtidor", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("--master", default=None, help="Spark master (default: from the environment)")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("ingest", "refresh", "rebuild-gold", "stream-refresh"):
        p = sub.add_parser(name)
        p.add_argument("--warehouse", required=True, help="warehouse root folder (shared storage)")
        p.add_argument("--seed", default=None, help="folder of existing tables to start from")
        if name in ("ingest", "stream-refresh"):
            p.add_argument("--landing", required=True, help="landing folder")
            p.add_argument("--format", choices=["text", "parquet"], default="text", help="JSON files or landed_docs-shaped Parquet")
        if name == "stream-refresh":
            p.add_argument("--checkpoint", required=True)
            p.add_argument("--interval", default=None, help="processing-time trigger; without it, drain the folder and stop")
    rep = sub.add_parser("report")
    rep.add_argument("name")
    rep.add_argument("--tables", required=True, help="folder of <table>.parquet tables")
    rep.add_argument("--out", default=None, help="write the result here as Parquet")
    args = parser.parse_args(argv)

    spark = build_session(args.master, app=f"surtidor-{args.command}")
    if args.command == "report":
        fn = getattr(reports, args.name, None)
        if fn is None or args.name.startswith("_"):
            parser.error(f"unknown report {args.name}")
        df = fn(spark, args.tables)
        if args.out:
            df.write.mode("error").parquet(args.out)
        else:
            df.show(50, truncate=False)
        return 0
    wh = _warehouse(spark, args)
    if args.command == "ingest":
        result = jobs.ingest_landed(wh, _landed(spark, args))
        print(f"appended {result.appended.count()} captures, quarantined {result.quarantined.count()} files")
        return 0
    if args.command == "refresh":
        status = jobs.refresh(wh)
        print(status)
        return 0 if status == "OK" else 1
    if args.command == "rebuild-gold":
        print(f"rebuilt {jobs.rebuild_gold(wh).count()} facts")
        return 0
    from surtidor.streaming.jobs import refresh_stream

    fmt = "parquet" if args.format == "parquet" else "text"
    query = refresh_stream(wh, landing_stream(spark, args.landing, fmt), args.checkpoint, available_now=args.interval is None, interval=args.interval)
    if args.interval is not None:
        query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())

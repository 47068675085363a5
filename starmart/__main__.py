"""Command line: run one job over a folder of raw tables.

    python -m starmart list
    python -m starmart run voucher_utilization --data /path/to/tables [--out result_dir]
        [--master local[*]]
    python -m starmart stream fact --landing /landing/redemptions --out /marts/fact
        --checkpoint /checkpoints/fact [--continuous]

Without ``--out`` the first rows of a job are shown; with it the result is written as
Parquet. ``stream`` runs one of the redemption streams (fact, daily, usage, spells) over a
landing folder: by default it processes what has landed and stops; with
``--continuous`` it keeps running. Restarting with the same checkpoint resumes.
"""

from __future__ import annotations

import argparse
import sys


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="starmart")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="folder with one <table>.parquet per table")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--master", default="local[*]")
    run.add_argument("--rows", type=int, default=20)
    stream = sub.add_parser("stream", help="run a redemption stream")
    stream.add_argument("kind", choices=["fact", "daily", "usage", "spells"])
    stream.add_argument("--landing", required=True)
    stream.add_argument("--out", required=True)
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--continuous", action="store_true")
    stream.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)

    from starmart.plans.catalog import JOBS

    if args.command == "stream":
        from starmart.session import build_session
        from starmart.streaming import redemptions as streams

        start = {"fact": streams.start_fact_stream, "daily": streams.start_daily_totals_stream,
                 "usage": streams.start_voucher_usage_stream, "spells": streams.start_buying_spells_stream}[args.kind]
        spark = build_session(args.master)
        query = start(spark, args.landing, args.out, args.checkpoint,
                      trigger_once=not args.continuous)
        streams.run_to_end(query)
        return 0
    if args.command == "list":
        for name, fn in JOBS.items():
            doc = (fn.__doc__ or "").strip().splitlines()[0] if fn.__doc__ else ""
            print(f"{name:34s} {doc}")
        return 0
    if args.job not in JOBS:
        print(f"unknown job {args.job!r}; see 'python -m starmart list'", file=sys.stderr)
        return 2
    from starmart.session import build_session

    spark = build_session(args.master)
    df = JOBS[args.job](spark, args.data)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Run one job over a folder of tables and write its result.

    spark-submit --py-files slatework.zip scripts/run_job.py price_board /data/tables --out /data/out/board
    python -m slatework preslate /data/tables --store /data/store --season 2025 --week 3 --out /data/out/week3 --master local[8]

The result is written as Parquet (``--format csv`` for CSV). Jobs that
write tables of their own put them under ``--store``, where they meet those of
earlier runs, or else under a fresh folder in the session's
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect

from .plans import jobs, outcomes, reports
from .session import build_session
from .sources.schedule_csv import read_schedule_folder
from .streaming import feed

def _own_functions(module) -> dict:
    return {name: f for name, f in vars(module).items()
            if not name.startswith("_") and callable(f) and getattr(f, "__module__", "") == module.__name__}


JOBS = {
    **_own_functions(reports),
    **_own_functions(outcomes),
    **{name: getattr(jobs, name) for name in jobs.__all__},
    "quotes_latest_stream": feed.quotes_latest_stream,
    "price_board_stream": feed.price_board_stream,
    "quotes_hourly_counts_stream": feed.quotes_hourly_counts_stream,
    # Takes a folder of schedule CSV files in place of the tables folder.
    "schedule_csv_folder": read_schedule_folder,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="slatework", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables_dir")
    parser.add_argument("--out", required=True, help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--master", default=None, help="Spark master; omit under spark-submit")
    parser.add_argument("--store", dest="store_root", help="folder of the picks, runs and exports that the job adds to")
    parser.add_argument("--season", type=int, help="season of the slate")
    parser.add_argument("--week", type=int, help="week of the slate")
    args = parser.parse_args(argv)
    options = {name: value for name in ("store_root", "season", "week") if (value := getattr(args, name)) is not None}
    known = inspect.signature(JOBS[args.job]).parameters
    if unknown := options.keys() - known.keys():
        parser.error(f"{args.job} takes no {', '.join(sorted(unknown))}")
    if args.job == "preslate":
        # The defaults stamp a sample run; each run from the shell is one of its own.
        options |= {"run_id": None, "ts_created": None}
    spark = build_session(args.master, app_name=f"slatework-{args.job}")
    result = JOBS[args.job](spark, args.tables_dir, **options)
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        writer.option("header", "true").csv(args.out)
    else:
        writer.parquet(args.out)
    if args.job == "picks_gate" and not spark.read.format(args.format).load(args.out).isEmpty():
        parser.exit(1, "the batch was refused\n")


if __name__ == "__main__":
    main()

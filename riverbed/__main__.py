"""Run one named job over a folder of tables and write its result.

    spark-submit riverbed/__main__.py <job> <data_dir> <output_path> [--format parquet]
    spark-submit riverbed/__main__.py <job> <data_dir> <output_path> --live <checkpoint> [--every "10 seconds"]
    python -m riverbed --list

The output is written with Spark's writer (Parquet by default), so the job
runs distributed end to end; nothing is collected to the driver.  With
``--live`` the job keeps running and takes up what is added to its tables'
folders; started again with the same checkpoint, it goes on where it stopped.
"""

from __future__ import annotations

import argparse
import inspect

from riverbed.plans import live_jobs, order_jobs, sales_jobs, text_jobs, tick_jobs, topic_jobs
from riverbed.sources.tables import table_as_stream

MODULES = [text_jobs, tick_jobs, sales_jobs, order_jobs, topic_jobs, live_jobs]


def available_jobs() -> dict:
    jobs = {}
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == mod.__name__ and not name.startswith("_") and params[:2] == ["spark", "data_dir"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="riverbed")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--list", action="store_true")
    parser.add_argument("--live", metavar="CHECKPOINT", help="run continuously")
    parser.add_argument("--every", metavar="INTERVAL", help="time between micro-batches; without it, stop at the end of the input")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(f"{name} (live)" if name in live_jobs.CONTINUOUS else name for name in sorted(jobs)))
        return
    from riverbed.session import build_session

    spark = build_session(master=None)
    if args.live:
        start, tables = live_jobs.CONTINUOUS[args.job]
        trigger = {"processingTime": args.every} if args.every else None
        start(*(table_as_stream(spark, args.data_dir, t) for t in tables), args.output, args.live, trigger=trigger).awaitTermination()
        return
    jobs[args.job](spark, args.data_dir).write.format(args.format).mode("errorifexists").save(args.output)


if __name__ == "__main__":
    main()

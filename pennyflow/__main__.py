"""Run one pennyflow job over a tables folder and write its result.

    python -m pennyflow JOB TABLES_FOLDER OUTPUT_FOLDER [--format parquet|json|csv] [--master URL]

JOB is any job in ``pennyflow.plans`` (``python -m pennyflow --list`` shows them).
"""

from __future__ import annotations

import argparse
import inspect

from pennyflow.plans import fraud_jobs, ingest_jobs, insight_jobs, ledger_jobs, legacy_jobs, review_jobs, stream_jobs
from pennyflow.session import build_session


def jobs() -> dict:
    """Public (spark, folder) jobs of the plans modules, by name."""
    found = {}
    for module in (ingest_jobs, ledger_jobs, fraud_jobs, insight_jobs, legacy_jobs, review_jobs, stream_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "folder"] and "target" not in params and "ledger" not in params:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="pennyflow")
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--master", default=None)
    parser.add_argument("--root", help="folder of a streaming job's checkpoint, to go on from")
    parser.add_argument("--every", help="run a streaming job until it is stopped, at this interval, such as '1 minute'")
    parser.add_argument("--max-batch", type=int, help="bytes of log files that a micro-batch takes")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return
    if not (args.tables and args.output):
        parser.error("JOB, TABLES_FOLDER and OUTPUT_FOLDER are required")
    spark = build_session(f"pennyflow-{args.job}", master=args.master)
    given = {"root": args.root, "trigger": args.every and {"processingTime": args.every}, "max_batch": args.max_batch}
    result = registry[args.job](spark, args.tables, **{k: v for k, v in given.items() if v})
    result.write.mode("overwrite").format(args.format).save(args.output)


if __name__ == "__main__":
    main()

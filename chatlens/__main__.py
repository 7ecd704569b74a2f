"""Run one job from the command line.

    python -m chatlens JOB TABLES_DIR [--out FOLDER] [--master URL] [--show N]

JOB is the name of a job in ``chatlens.plans`` (for example
``sentiment_over_time`` or ``enrich_chat_stream``).  The result is written as
Parquet to ``--out`` (a new folder) or its first rows are printed.
"""

from __future__ import annotations

import argparse
import importlib

PLAN_MODULES = ("chat_reports", "community_jobs", "dictionary_jobs", "enriched_reports", "history_jobs",
                "ingest_jobs", "scoring_jobs", "stream_jobs")


def find_job(name: str):
    for module_name in PLAN_MODULES:
        module = importlib.import_module(f"chatlens.plans.{module_name}")
        job = getattr(module, name, None)
        if (callable(job) and not name.startswith("_")
                and getattr(job, "__module__", None) == module.__name__):
            return job
    raise SystemExit(f"no job named {name!r}")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m chatlens", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("tables_dir")
    parser.add_argument("--out")
    parser.add_argument("--master")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)

    from chatlens.session import build_session
    from chatlens.sinks import write_once

    spark = build_session(args.master)
    result = find_job(args.job)(spark, args.tables_dir)
    if args.out:
        write_once(result, args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()

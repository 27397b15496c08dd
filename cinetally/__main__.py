"""Run one job from the command line.

    python -m cinetally JOB DATA_DIR [--out OUT_DIR] [--show N] [--master URL]
    spark-submit --py-files cinetally.zip cinetally/__main__.py JOB DATA_DIR

The job's result is written to ``OUT_DIR/JOB`` as Parquet when ``--out`` is
given, otherwise its first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from cinetally.config import build_session
from cinetally.plans import (
    article_search,
    articles,
    backfill,
    estimates,
    exports,
    feed_quality,
    live_ingest,
    loads,
    models,
    near_duplicates,
    rating_reports,
    schedule,
    sentiment,
    splits,
)
from cinetally.streaming import articles as article_streams
from cinetally.streaming import pages as page_streams
from cinetally.streaming import ratings as rating_streams

MODULES = [loads, rating_reports, articles, article_search, schedule, splits, exports, feed_quality, estimates, models, sentiment,
           near_duplicates, backfill, live_ingest, rating_streams, page_streams, article_streams]


def jobs() -> dict:
    """Every public function of the job modules whose first two parameters are (spark, data_dir)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main() -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="cinetally", description="Run one cinetally job.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("data_dir")
    parser.add_argument("--out", help="write the result as Parquet under OUT/JOB")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--master", help="Spark master; default: from spark-submit or the environment")
    args = parser.parse_args()
    spark = build_session(app_name=f"cinetally-{args.job}", master=args.master)
    result = available[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(f"{args.out.rstrip('/')}/{args.job}")
    else:
        result.show(args.show, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()

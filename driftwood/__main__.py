"""Run one query from the command line.

    python -m driftwood feed.top_posts_by_score /data/feed            # show 20 rows
    python -m driftwood streams.post_stream_ingest /data/feed --out /data/out/posts

The query is named as ``<module>.<function>`` inside ``driftwood.plans``; it is
called with the session and the data folder, and its result is shown or written
as Parquet (``--out``, which must not exist yet).
"""

from __future__ import annotations

import argparse
import importlib

from driftwood.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m driftwood", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("query", help="<module>.<function> in driftwood.plans, e.g. feed.status_counts")
    parser.add_argument("data_dir", help="folder holding one <table>.parquet per input table")
    parser.add_argument("--out", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to show (default 20)")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.query.rpartition(".")
    module = importlib.import_module(f"driftwood.plans.{module_name}")
    query = getattr(module, function_name)
    spark = build_session(f"driftwood {args.query}")
    result = query(spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=80)


if __name__ == "__main__":
    main()

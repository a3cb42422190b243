"""Run one query or job from the command line.

    python -m revspark.run revspark.plans.review_queries:best_brands_after_cleaning /data/reviews \\
        [--output /data/out/best_brands] [--show 20] [--master local[8]]

The target is ``module:function`` for any function taking ``(spark, data_dir)``.
With ``--output`` the result is written as Parquet to a new folder; otherwise
the first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import importlib

from revspark.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m revspark.run", description=__doc__.split("\n\n")[0])
    parser.add_argument("target", help="module:function taking (spark, data_dir)")
    parser.add_argument("data_dir", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--output", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default from the environment")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.target.partition(":")
    run = getattr(importlib.import_module(module_name), function_name)
    spark = build_session(master=args.master, app_name=f"revspark {function_name}")
    result = run(spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=80)


if __name__ == "__main__":
    main()

"""Run one job from the command line, e.g. with spark-submit.

    python -m quotewise series_jobs.pareto_cutoff /data/market --show
    spark-submit --py-files quotewise.zip quotewise/__main__.py \
        rollup_jobs.transaction_counts /data/market --out /data/out/counts

The job is named as `<module>.<function>` of `quotewise.plans`; keyword
parameters are passed as `--param name=value` (values are read as Python
literals when possible, e.g. `--param n_hours=12`).
"""

from __future__ import annotations

import argparse
import ast
import importlib

from pyspark.sql import SparkSession


def _value(text: str):
    try:
        return ast.literal_eval(text)
    except (ValueError, SyntaxError):
        return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="quotewise", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<module>.<function> of quotewise.plans")
    parser.add_argument("tables_dir", help="folder holding the stored tables")
    parser.add_argument("--param", action="append", default=[], help="name=value keyword parameter")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", action="store_true", help="print the first rows")
    args = parser.parse_args(argv)

    module_name, _, func_name = args.job.partition(".")
    job = getattr(importlib.import_module(f"quotewise.plans.{module_name}"), func_name)
    params = dict(p.split("=", 1) for p in args.param)
    spark = SparkSession.builder.appName(f"quotewise {args.job}").getOrCreate()
    result = job(spark, args.tables_dir, **{k: _value(v) for k, v in params.items()})
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show or not args.out:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()

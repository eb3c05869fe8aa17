"""Run one job from the command line and write its result as Parquet.

    spark-submit --py-files snaptally.zip snaptally/__main__.py JOB TABLES_FOLDER OUTPUT [key=value ...]

or, with PySpark installed locally, ``python -m snaptally ...``. Extra
``key=value`` arguments are passed to the job (for example ``run_date=2026-12-08``
or ``k=20``); numbers are passed as numbers.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from snaptally.plans import catalog, engagement, intake, models, report, sketches
from snaptally.streaming import engagement as streaming
from snaptally.streaming import ingest, sessions

MODULES = [report, catalog, engagement, sketches, intake, models, streaming, ingest, sessions]


def jobs() -> dict:
    """Every public job: functions whose first two parameters are
    (spark, root)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="snaptally", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("tables", help="folder holding <table>.parquet datasets")
    parser.add_argument("output", help="folder to write the result to (replaced)")
    parser.add_argument("params", nargs="*", help="key=value arguments for the job")
    args = parser.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.params)
    spark = SparkSession.builder.appName(f"snaptally {args.job}").getOrCreate()
    result = available[args.job](spark, args.tables, **{k: _value(v) for k, v in params.items()})
    result.write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()

"""Run one job from the command line (for ``spark-submit`` or ``python -m postwire``).

    python -m postwire <job> <tables_dir> [--out PATH] [name=value ...]

``job`` is a function of ``postwire.plans.batch`` or ``postwire.plans.streams``;
``name=value`` pairs set its parameters, typed after their defaults.  With
``--out`` the job's result is written there as parquet (the folder must not
exist yet); without it, the number of result rows is printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import SparkSession

from postwire.plans import batch, streams
from postwire.session import configure


def find_job(name: str) -> Callable:
    for module in (batch, streams):
        job = getattr(module, name, None)
        if inspect.isfunction(job) and job.__module__ == module.__name__ and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job {name!r}")


def job_parameters(job: Callable, pairs: list[str]) -> dict:
    """Turn ``name=value`` pairs into keyword arguments typed after the defaults."""
    signature = inspect.signature(job)
    kwargs = {}
    for pair in pairs:
        name, sep, value = pair.partition("=")
        if not sep or name not in signature.parameters or name in ("spark", "tables_dir"):
            raise SystemExit(f"bad parameter {pair!r} for {job.__name__}")
        default = signature.parameters[name].default
        if isinstance(default, bool):
            kwargs[name] = value.lower() in ("1", "true", "yes")
        elif isinstance(default, int):
            kwargs[name] = int(value)
        elif isinstance(default, float):
            kwargs[name] = float(value)
        else:
            kwargs[name] = value
    return kwargs


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m postwire", description="Run one postwire job.")
    parser.add_argument("job")
    parser.add_argument("tables_dir")
    parser.add_argument("--out", help="write the result here as parquet")
    parser.add_argument("params", nargs="*", help="name=value job parameters")
    args = parser.parse_intermixed_args(argv)
    job = find_job(args.job)
    kwargs = job_parameters(job, args.params)
    spark = configure(spark or SparkSession.builder.appName(f"postwire-{args.job}").getOrCreate())
    result = job(spark, args.tables_dir, **kwargs)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        print(result.count())
    return 0


if __name__ == "__main__":
    sys.exit(main())

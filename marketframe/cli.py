"""Run a job from the command line."""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from marketframe import plans
from marketframe.session import build_session
from marketframe.storage import Database

Job = Callable[..., DataFrame]

# CLI options forwarded as keyword arguments to jobs that accept them.
_JOB_OPTIONS = ("database", "start", "as_of", "horizon")


def discover_jobs() -> dict[str, Job]:
    """Return the public functions defined in the ``marketframe.plans`` modules, keyed by name."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        if not module_info.ispkg:
            for name, member in vars(importlib.import_module(module_info.name)).items():
                is_local_func = (
                    inspect.isfunction(member) and member.__module__ == module_info.name
                )
                if is_local_func and not name.startswith("_"):
                    jobs[name] = member
    return jobs


def main(argv: Sequence[str] | None = None) -> None:
    """List the jobs, or run one and show or write its result."""
    jobs = discover_jobs()
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in jobs.items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return

    job = jobs[args.job]
    job_kwargs = {
        name: vars(args)[name] for name in _JOB_OPTIONS if vars(args)[name] is not None
    }
    for name in job_kwargs.keys() - inspect.signature(job).parameters.keys():
        parser.error(f"{args.job} does not take --{name.replace('_', '-')}")
    if args.location and not args.database:
        parser.error("--location needs --database")

    spark = build_session(args.master)
    if args.database:
        job_kwargs["database"] = Database(spark, args.database, args.location)
    result_df = job(spark, args.data_dir, **job_kwargs)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="marketframe", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name every job and say what it does")
    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument(
        "job", choices=jobs, metavar="job", help="a name from the list command"
    )
    run_parser.add_argument("data_dir", help="the folder that holds the input tables")
    run_parser.add_argument(
        "--output", help="write the result to this new Parquet folder"
    )
    run_parser.add_argument(
        "--master", help="the Spark master, if not set by spark-submit"
    )
    run_parser.add_argument(
        "--database", help="the database for the tables that the job stores"
    )
    run_parser.add_argument(
        "--location", help="the database's folder, by default in the warehouse"
    )
    run_parser.add_argument(
        "--start", type=date.fromisoformat, help="the first day to use"
    )
    run_parser.add_argument(
        "--as-of", type=date.fromisoformat, help="the last publication day to use"
    )
    run_parser.add_argument(
        "--horizon", type=int, help="the number of days to forecast"
    )
    return parser

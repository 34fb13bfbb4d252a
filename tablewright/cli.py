"""Run a built-in job: ``python -m tablewright JOB DATA_DIR``. Without arguments, list the available jobs."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tablewright import plans
from tablewright.session import build_session


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs in :mod:`tablewright.plans`, keyed by name."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__):
        if module_info.name == "inputs" or module_info.name.endswith("_sql"):
            continue
        module = importlib.import_module(f"{plans.__name__}.{module_info.name}")
        for name, member in vars(module).items():
            is_module_function = (
                inspect.isfunction(member) and member.__module__ == module.__name__
            )
            if (
                is_module_function
                and not name.startswith("_")
                and "data_dir" in inspect.signature(member).parameters
            ):
                jobs[name] = member
    return jobs


def _build_parser(jobs: Sequence[str]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tablewright", description="Run a ready-made job, or list them all."
    )
    parser.add_argument("job", nargs="?", choices=jobs, metavar="JOB")
    parser.add_argument(
        "data_dir",
        nargs="?",
        metavar="DATA_DIR",
        help="the folder that holds <table>.parquet",
    )
    parser.add_argument(
        "--output",
        metavar="DIR",
        help="where the job stores its tables, models and checkpoints",
    )
    parser.add_argument(
        "--result",
        metavar="DIR",
        help="write the result there as Parquet instead of showing it",
    )
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs: dict[str, Callable[..., DataFrame]] | None = None,
) -> None:
    """Run the CLI. ``jobs`` defaults to the result of :func:`find_jobs`."""
    jobs = jobs or find_jobs()
    parser = _build_parser(list(jobs))
    args = parser.parse_args(argv)
    if args.job is None:
        for name, job in jobs.items():
            print(f"{name:28} {inspect.getdoc(job).splitlines()[0]}")
        return

    job = jobs[args.job]
    if args.data_dir is None:
        parser.error("DATA_DIR is required")
    if args.output and "output_dir" not in inspect.signature(job).parameters:
        parser.error(f"{args.job} stores nothing; use --result to keep its rows")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tablewright").setLevel(logging.INFO)

    job_kwargs = {"output_dir": args.output} if args.output else {}
    result = job(build_session(args.local), args.data_dir, **job_kwargs)
    if args.result:
        result.write.parquet(args.result)
    else:
        result.show()

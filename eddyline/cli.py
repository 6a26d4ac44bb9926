"""Command-line interface: ``python -m eddyline JOB DATA_DIR [options]``.

Each job's options are derived from its function signature in :mod:`eddyline.plans`.
"""

import argparse
import dataclasses
import inspect
import json
import logging
import signal
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime, timedelta
from types import ModuleType, NoneType, UnionType
from typing import Any, Literal, get_args, get_origin

from eddyline import __version__
from eddyline.plans import (
    ads,
    cities,
    events,
    exports,
    flights,
    ingest,
    live,
    points,
    sensors,
    training,
    transfers,
)
from eddyline.session import build_session

Jobs = Mapping[str, Callable]


def discover_jobs(*modules: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in ``modules``, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


PLAN_MODULES = (
    ingest,
    transfers,
    cities,
    points,
    sensors,
    ads,
    events,
    exports,
    flights,
    training,
)
LIVE_JOBS = (live.exchange_with_kafka, live.deliver_over_http, live.series_store_load)
JOBS = discover_jobs(*PLAN_MODULES) | {job.__name__: job for job in LIVE_JOBS}


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _argparse_kwargs(annotation: Any) -> dict[str, Any]:
    """Map a type annotation to ``add_argument`` keyword arguments."""
    origin = get_origin(annotation)
    type_args = get_args(annotation)
    if origin is UnionType:
        return _argparse_kwargs(next(arg for arg in type_args if arg is not NoneType))
    if origin is Sequence:
        return {**_argparse_kwargs(type_args[0]), "nargs": "+"}
    if origin is Literal:
        return {"choices": type_args}
    return {
        Mapping: {"type": json.loads, "metavar": "JSON"},
        bool: {"action": "store_true"},
        timedelta: {"type": _seconds, "metavar": "SECONDS"},
        datetime: {"type": datetime.fromisoformat, "metavar": "ISO_TIME"},
    }.get(origin or annotation, {"type": annotation})


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return [p for p in inspect.signature(job).parameters.values() if p.name != "spark"]


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: Any, default: Any
) -> None:
    flag = "--" + name.replace("_", "-")
    parser.add_argument(
        flag,
        default=default,
        help=f"default: {default}",
        **_argparse_kwargs(annotation),
    )


def build_parser(jobs: Jobs = JOBS) -> argparse.ArgumentParser:
    """Build a parser with a subcommand per job. Dataclass parameters get one option per field."""
    parser = argparse.ArgumentParser(
        prog="eddyline", description="Event analytics on Spark."
    )
    parser.add_argument("--version", action="version", version=__version__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "--result", help="a new folder for the result, instead of showing it"
        )
        for parameter in _get_job_parameters(job):
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name)
            elif dataclasses.is_dataclass(parameter.default):
                for field in dataclasses.fields(parameter.default):
                    default = getattr(parameter.default, field.name)
                    _add_option(subparser, field.name, field.type, default)
            else:
                _add_option(
                    subparser, parameter.name, parameter.annotation, parameter.default
                )
    return parser


def build_job_kwargs(args: argparse.Namespace, jobs: Jobs = JOBS) -> dict[str, Any]:
    """Build the selected job's keyword arguments from the parsed command line."""
    job_kwargs = {}
    for parameter in _get_job_parameters(jobs[args.job]):
        if dataclasses.is_dataclass(parameter.default):
            names = (field.name for field in dataclasses.fields(parameter.default))
            job_kwargs[parameter.name] = parameter.annotation(
                *(getattr(args, n) for n in names)
            )
        else:
            job_kwargs[parameter.name] = getattr(args, parameter.name)
    return job_kwargs


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> None:
    """Run the selected job. SIGINT or SIGTERM stops it in a resumable state."""
    args = build_parser(jobs).parse_args(argv)
    job_kwargs = build_job_kwargs(args, jobs)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session(f"eddyline {args.job}")
    signal.signal(signal.SIGINT, signal.default_int_handler)
    signal.signal(signal.SIGTERM, signal.default_int_handler)
    try:
        result_df = jobs[args.job](spark, **job_kwargs)
    except KeyboardInterrupt:
        raise SystemExit("stopped; the same command resumes the job") from None
    if result_df is None:
        return
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show(truncate=60)

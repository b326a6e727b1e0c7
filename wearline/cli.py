"""Command-line interface for running jobs."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from wearline.plans import (
    detection,
    evaluation,
    export_training,
    exports,
    feature_store,
    fleet,
    ingestion,
    preparation,
    profiling,
    reconstruction,
    scoring,
    training,
)
from wearline.session import build_session
from wearline.sources.folders import write_and_reload
from wearline.sources.locations import Locations
from wearline.streaming import health, live, serving, telemetry

Job = Callable[..., DataFrame | None]

_MODULES = (
    ingestion,
    exports,
    profiling,
    preparation,
    feature_store,
    training,
    export_training,
    detection,
    reconstruction,
    scoring,
    evaluation,
    fleet,
    telemetry,
    health,
    live,
    serving,
)


def _is_job(name: str, member: object) -> bool:
    """Return whether `member` is a job: a public function whose only required parameters are `spark` and `data`."""
    if name.startswith("_") or not inspect.isfunction(member):
        return False
    parameters = inspect.signature(member).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ] == ["spark", "data"]


JOBS: dict[str, Job] = {
    name: job
    for module in _MODULES
    for name, job in vars(module).items()
    if _is_job(name, job)
}


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text}")
    return name, value


def parse_job_options(job: Job, assignments: Sequence[tuple[str, str]]) -> dict:
    """Parse NAME=VALUE pairs into keyword arguments for a job.

    Values are parsed as JSON, falling back to plain text. A dotted name, as in `settings.trees=50`, overrides a
    single field of a dataclass option.
    """
    parameters = inspect.signature(job).parameters
    options = {}
    for key, text in assignments:
        name, _, field = key.partition(".")
        if name not in parameters:
            raise ValueError(f"{job.__name__} has no option {name}")
        try:
            value = json.loads(text)
        except json.JSONDecodeError:
            value = text
        options[name] = (
            replace(options.get(name, parameters[name].default), **{field: value})
            if field
            else value
        )
    return options


def _build_parser() -> argparse.ArgumentParser:
    jobs_help = "\n".join(
        f"  {name}\n      {inspect.getdoc(job).splitlines()[0]}"
        for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        prog="wearline",
        epilog=f"jobs:\n{jobs_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    assignment_kwargs = {"action": "append", "default": [], "type": _assignment}
    parser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument("--data", required=True, help="folder with the input tables")
    parser.add_argument(
        "--models",
        help="bundle or folder of saved models, if they are not with the data",
    )
    parser.add_argument(
        "--table",
        **assignment_kwargs,
        metavar="NAME=PATH",
        help="take one input from another place",
    )
    parser.add_argument(
        "--output",
        help="folder for the job's tables, or for `result` if it has none of its own",
    )
    parser.add_argument(
        "--set",
        **assignment_kwargs,
        metavar="NAME=VALUE",
        help="set an option of the job",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many result rows to print",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    job = JOBS[args.job]
    writes_output = "output_dir" in inspect.signature(job).parameters
    try:
        options = parse_job_options(job, args.set) | (
            {"output_dir": args.output} if writes_output else {}
        )
    except (TypeError, ValueError) as error:
        parser.error(str(error))
    data = Locations(
        args.data,
        args.models,
        dict(args.table),
        args.output and f"{args.output}/rejected_readings",
    )
    result = job(build_session(args.job), data, **options)
    if result is None:
        return
    if args.output and not writes_output:
        result = write_and_reload(result, f"{args.output}/result")
    if args.show:
        result.show(args.show, truncate=40)

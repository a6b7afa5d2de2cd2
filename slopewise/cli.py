"""Command-line interface for running jobs."""

import argparse
import ast
import dataclasses
import inspect
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from slopewise.plans import (
    diagnostics,
    evaluation,
    features,
    inventory,
    layers,
    maps,
    rules,
    sampling,
    stored_model,
    study,
    training,
    tuning,
)
from slopewise.runtime import build_session
from slopewise.sources.workspace import Workspace
from slopewise.streaming import monitoring, rainfall, retraining, surveys

JOB_MODULES = (
    study,
    inventory,
    sampling,
    features,
    diagnostics,
    rules,
    training,
    tuning,
    evaluation,
    stored_model,
    layers,
    maps,
    surveys,
    rainfall,
    monitoring,
    retraining,
)

Job = Callable[..., DataFrame]


def jobs(modules: Sequence[ModuleType] = JOB_MODULES) -> dict[str, Job]:
    """Return jobs by name. A job is a public function in `modules` that takes a `data_dir`."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
        and "data_dir" in inspect.signature(member).parameters
    }


def run_job(
    spark: SparkSession, job: Job | str, data_dir: str, output_dir: str, **options
) -> DataFrame:
    """Run a job, given as a callable or by name, and write its output to the `result` table.

    A dotted option such as `settings.trees` overrides one field of a parameter's default.
    """
    job = jobs()[job] if isinstance(job, str) else job
    parameters = inspect.signature(job).parameters
    kwargs = {"output_dir": output_dir} if "output_dir" in parameters else {}
    for option, value in options.items():
        parameter, _, field = option.partition(".")
        if field:
            base_config = kwargs.get(parameter, parameters[parameter].default)
            value = dataclasses.replace(base_config, **{field: value})
        kwargs[parameter] = value
    return Workspace(spark, output_dir).write("result", job(spark, data_dir, **kwargs))


def main(argv: Sequence[str] | None = None) -> None:
    """Run the CLI for the landslide jobs."""
    run_command("slopewise", "Landslide susceptibility jobs.", jobs(), argv)


def run_command(
    program: str,
    description: str,
    registry: Mapping[str, Job],
    argv: Sequence[str] | None = None,
) -> None:
    """Parse the arguments, run the selected job and print the first rows of its result."""
    args = _build_parser(program, description, registry).parse_args(argv)
    spark = build_session(args.master)
    result_df = run_job(
        spark, registry[args.job], args.data, args.output, **dict(args.set)
    )
    result_df.show(truncate=100)


def _build_parser(
    program: str, description: str, registry: Mapping[str, Job]
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=program, description=description)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in registry.items():
        job_doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=job_doc.splitlines()[0].replace("%", "%%"),
            description=job_doc,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument(
            "--data", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="folder for the result tables"
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--set",
            action="append",
            default=[],
            type=_option,
            metavar="NAME=VALUE",
            help="a keyword argument of the job, such as seed=7 or settings.trees=100",
        )
    return parser


def _option(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, ast.literal_eval(value)
    except (SyntaxError, ValueError):
        return name, value

"""Command-line entry point: ``python -m paysieve <group> <job> <folder> [--output <folder>]``."""

import argparse
import dataclasses
import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from paysieve.plans import (
    evaluation,
    exploration,
    jobs,
    loading,
    modelling,
    preparation,
    profiling,
    shaping,
    streams,
)
from paysieve.session import build_session
from paysieve.sources.outputs import OutputFolder

GROUPS = (
    jobs,
    preparation,
    modelling,
    evaluation,
    exploration,
    profiling,
    shaping,
    loading,
    streams,
)

# argparse options for the job parameters exposed on the command line.
JOB_ARGUMENTS = {
    "folder": {"help": "the folder with the input tables"},
    "model": {"help": "the folder of a saved preparation and model"},
    "output": {
        "help": "the folder for the job's outputs; by default one under spark.checkpoint.dir"
    },
}


def _discover_jobs(module: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in ``module`` whose first two parameters are ``spark`` and ``folder``."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "folder"]
    }


def _get_settings_fields(job: Callable) -> tuple[dataclasses.Field, ...]:
    parameter = inspect.signature(job).parameters.get("settings")
    return dataclasses.fields(parameter.default) if parameter else ()


def _build_job_kwargs(job: Callable, arguments: dict) -> dict:
    """Build the job's kwargs, moving settings options into ``settings``. Unset options keep the job's defaults."""
    options = {
        setting.name: arguments.pop(setting.name)
        for setting in _get_settings_fields(job)
    }
    overrides = {name: value for name, value in options.items() if value is not None}
    if overrides:
        arguments["settings"] = dataclasses.replace(
            inspect.signature(job).parameters["settings"].default, **overrides
        )
    return arguments


def _get_doc_summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0].replace("``", "").replace("%", "%%")


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job in ``paysieve.plans``, using job docstrings as help text."""
    parser = argparse.ArgumentParser(
        "paysieve", description="Fraud classification of card payments on Apache Spark."
    )
    groups = parser.add_subparsers(required=True, metavar="group")
    for group in GROUPS:
        group_parser = groups.add_parser(
            group.__name__.rpartition(".")[2], help=_get_doc_summary(group)
        )
        commands = group_parser.add_subparsers(required=True, metavar="job")
        for name, job in _discover_jobs(group).items():
            command = commands.add_parser(
                name.replace("_", "-"),
                help=_get_doc_summary(job),
                description=inspect.getdoc(job),
            )
            command.set_defaults(job=job)
            for parameter in inspect.signature(job).parameters.values():
                if parameter.name in JOB_ARGUMENTS:
                    prefix = "" if parameter.default is parameter.empty else "--"
                    command.add_argument(
                        prefix + parameter.name.replace("_", "-"),
                        **JOB_ARGUMENTS[parameter.name],
                    )
            for setting in _get_settings_fields(job):
                command.add_argument(
                    f"--{setting.name.replace('_', '-')}",
                    default=None,
                    **setting.metadata,
                )
            command.add_argument(
                "--show",
                type=int,
                default=20,
                metavar="ROWS",
                help="how many result rows to print",
            )
            command.add_argument(
                "--save",
                metavar="FOLDER",
                help="also publish the whole result, as Parquet",
            )
            command.add_argument(
                "--master", help="the Spark master, when not run by spark-submit"
            )
            command.add_argument(
                "--conf",
                action="append",
                default=[],
                metavar="KEY=VALUE",
                help="a Spark setting",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print the first rows of its result."""
    parser = build_parser()
    arguments = vars(parser.parse_args(argv))
    job, num_rows, save_path, master, conf = map(
        arguments.pop, ("job", "show", "save", "master", "conf")
    )
    try:
        spark = build_session(master, dict(setting.split("=", 1) for setting in conf))
        result = job(spark, **_build_job_kwargs(job, arguments))
    except (FileNotFoundError, ValueError) as error:
        parser.exit(1, f"paysieve: {error}\n")
    if result is None:
        return
    if save_path:
        with OutputFolder(spark, save_path).publish() as version:
            result = version.write("result", result)
    if num_rows:
        result.show(num_rows, truncate=40)


if __name__ == "__main__":
    main()

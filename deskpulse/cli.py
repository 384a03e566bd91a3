"""Runs a job, or shows or compacts a table that a job has written."""

from __future__ import annotations

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Sequence
from dataclasses import fields
from datetime import datetime

from deskpulse.catalog import Job, get_all_jobs
from deskpulse.session import build_session
from deskpulse.sinks.tables import Table
from deskpulse.streaming.runner import Trigger

_TABLE_COMMANDS = {
    "show": "Print the first rows of a table.",
    "compact": "Rewrite a table as one commit.",
}
# argparse settings for a job's keyword-only parameters, keyed by the first type in the annotation.
_OPTIONS_BY_TYPE = {
    "str": {},
    "int": {"type": int},
    "float": {"type": float},
    "datetime": {"type": datetime.fromisoformat, "metavar": "ISO_TIME"},
    "Sequence[str]": {"nargs": "*"},
    "ModelLoader": {"type": pkgutil.resolve_name, "metavar": "MODULE:FUNCTION"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing the job's keyword parameters as options."""
    parser = argparse.ArgumentParser(prog="deskpulse", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, summary in _TABLE_COMMANDS.items():
        subparsers.add_parser(name, help=summary, description=summary).add_argument(
            "table", help="the table's folder"
        )
    for name, job in get_all_jobs().items():
        description = inspect.getdoc(job).replace("``", "'")
        summary = description.splitlines()[0].replace("%", "%%")
        _add_job_options(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("deskpulse").setLevel(logging.INFO)
    command = options.pop("command")
    spark = build_session()
    if command == "show":
        Table.open(spark, options["table"]).read().show()
        return
    if command == "compact":
        Table.open(spark, options["table"]).compact()
        return

    if "interval_seconds" in options:
        options["trigger"] = Trigger(
            *(options.pop(field.name) for field in fields(Trigger))
        )
    result_path = options.pop("result")
    result = get_all_jobs()[command](spark, **options)
    if result_path:
        Table(spark, result_path, result.schema.toNullable().toDDL()).replace(result)
    elif "output" not in options:
        result.show()


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.add_argument("--source", required=True, help="folder of the input")
    if "output" in inspect.signature(job).parameters:
        parser.add_argument(
            "--output", required=True, help="folder of the job's tables and checkpoints"
        )
    parser.add_argument(
        "--result", help="folder in which to save the rows that the job returns"
    )
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.annotation == Trigger.__name__:
            parser.add_argument(
                "--files-per-batch", type=int, help="default: all that have arrived"
            )
            parser.add_argument(
                "--interval-seconds",
                type=int,
                help="default: stop when the input is worked off",
            )
            parser.add_argument(
                "--max-commits",
                type=int,
                default=Trigger.max_commits,
                help="compact tables at this",
            )
        elif parameter.kind is parameter.KEYWORD_ONLY:
            settings = _OPTIONS_BY_TYPE[parameter.annotation.split(" | ")[0]]
            flag = f"--{name.replace('_', '-')}"
            parser.add_argument(
                flag, default=parameter.default, help="default: %(default)s", **settings
            )

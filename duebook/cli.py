"""CLI: ``python -m duebook <job> <ledger> [options]``. Each job's keyword arguments are exposed as options."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence
from datetime import date, datetime, time
from types import NoneType
from typing import Any, get_args, get_origin, get_type_hints

from duebook.jobs import Job, all_jobs, get_input_name
from duebook.session import build_session
from duebook.settings import load_settings
from duebook.sources.workspace import scratch_scope

_FROM_SETTINGS = ("rules", "mail")
_PARSERS = {int: int, float: float} | {
    cls: cls.fromisoformat for cls in (date, datetime, time)
}
_INPUTS = {
    "source": "the folder of the ledger's Parquet tables, or catalog:<database>",
    "database": "a JDBC address",
    "reports": "a folder of CSV reports",
    "runs": "the folder that the reminder runs wrote to",
    "view": "the name of a table or view",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one ledger job. The ``--as-of`` cut-off defaults to the current time."""
    args = vars(build_parser().parse_args(argv))
    args.setdefault("as_of", datetime.now().replace(microsecond=0))
    if args["settings"]:
        args.update(zip(_FROM_SETTINGS, load_settings(args["settings"]), strict=True))
    run_job(all_jobs()[args["job"]], args)


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="duebook", description="Receivables reports and reminders on Spark."
    )
    for subparser in add_commands(parser, all_jobs(), _INPUTS):
        subparser.add_argument(
            "--settings",
            metavar="FILE",
            help="a TOML file with [rules] and [mail] sections",
        )
    return parser


def add_commands(
    parser: argparse.ArgumentParser,
    jobs: Mapping[str, Job],
    input_help: Mapping[str, str],
) -> list[argparse.ArgumentParser]:
    """Add a subcommand for each job. ``input_help`` maps input parameter names to their help text."""
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "source", metavar=get_input_name(job), help=input_help[get_input_name(job)]
        )
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the whole result to this new Parquet folder",
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="or else print this many rows",
        )
        for param_name, kind in _get_keyword_types(job).items():
            if param_name not in _FROM_SETTINGS:
                subparser.add_argument(
                    f"--{param_name.replace('_', '-')}",
                    **_get_type_kwargs(kind),
                    **_get_default_kwargs(job, param_name, kind),
                )
    return list(subparsers.choices.values())


def run_job(job: Job, args: Mapping[str, Any]) -> None:
    """Run a job with the parsed arguments, show or save the result, then clean up its scratch tables."""
    log_progress()
    options = {name: args[name] for name in _get_keyword_types(job) if name in args}
    with scratch_scope():
        result_df = job(build_session(), args["source"], **options)
        if args["save"]:
            result_df.write.parquet(args["save"])
        else:
            result_df.show(args["show"], truncate=40)


def log_progress() -> None:
    """Enable INFO logging so that jobs report their progress and output directories."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("duebook").setLevel(logging.INFO)


def _get_keyword_types(job: Job) -> dict[str, Any]:
    """Return the type hints of the job's keyword arguments, including those unpacked from ``**options``."""
    excluded_names = ("spark", get_input_name(job), "return")
    hints = {
        name: hint
        for name, hint in get_type_hints(job).items()
        if name not in excluded_names
    }
    options_type_args = get_args(hints.pop("options", None))
    return hints | (get_type_hints(options_type_args[0]) if options_type_args else {})


def _get_type_kwargs(kind: Any) -> dict[str, Any]:
    if kind is bool:
        return {"action": argparse.BooleanOptionalAction}
    if get_origin(kind) is Sequence:
        return {"nargs": "+"}
    return {
        "type": next(
            (
                _PARSERS[candidate]
                for candidate in (kind, *get_args(kind))
                if candidate in _PARSERS
            ),
            str,
        )
    }


def _get_default_kwargs(job: Job, param_name: str, kind: Any) -> dict[str, Any]:
    """Return argparse kwargs for an omitted option: None if nullable, else the job's default, else required."""
    param = inspect.signature(job).parameters.get(param_name)
    if NoneType in get_args(kind):
        return {"default": None}
    if param and param.default is param.empty:
        return {"required": True}
    return {
        "default": argparse.SUPPRESS,
        "help": f"default: {'now' if param_name == 'as_of' else param.default}",
    }

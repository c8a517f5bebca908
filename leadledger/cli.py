"""Command-line interface. Each job is a subcommand, with its keyword arguments as options."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import pkgutil
import posixpath
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import date, datetime
from importlib import import_module
from pathlib import Path
from typing import Any, get_type_hints

from pyspark.sql import DataFrame

from leadledger import plans
from leadledger.config import Filters, Grades, Mappings
from leadledger.plans.reports.export import HEADERS, export_csv
from leadledger.session import build_session
from leadledger.sources.catalog import SPECS, TableSpec
from leadledger.sources.publishing import publish_table
from leadledger.sources.tables import Source, Tables
from leadledger.streaming import jobs as stream_jobs

Job = Callable[..., DataFrame]

CATALOG_PREFIX = "catalog:"


def _json_file_option(
    text: str, factory: Callable[[Any], Any] = dict
) -> dict[str, Any]:
    def load_json(path: str) -> Any:
        try:
            return factory(json.loads(Path(path).read_text(encoding="utf-8")))
        except (OSError, TypeError, ValueError) as error:
            raise argparse.ArgumentTypeError(f"{path}: {error}") from error

    return {"type": load_json, "metavar": "FILE", "help": f"JSON file with {text}"}


def _table(name: str) -> TableSpec:
    if name not in SPECS:
        raise argparse.ArgumentTypeError(f"{name} is none of {', '.join(SPECS)}")
    return SPECS[name]


def _table_names(text: str) -> dict[str, str]:
    pairs = (pair.split("=") for pair in text.split(","))
    return {_table(table).name: name for table, name in pairs}


def _time_option(text: str) -> dict[str, Any]:
    return {"type": datetime.fromisoformat, "metavar": "TIME", "help": text}


def _boolean_option(text: str) -> dict[str, Any]:
    return {"action": argparse.BooleanOptionalAction, "help": text}


# Dataclass arguments that are exposed as one option per field.
_COMPOSITE_ARGUMENTS = ("period", "filters", "policy", "pace")

_REQUIRED = {"required": True}

_OPTIONS: dict[str, dict[str, Any]] = {
    "allowed_values": _json_file_option("the allowed values by table and column"),
    "as_of": _time_option("the moment to look back to") | _REQUIRED,
    "code_table_labels": _boolean_option("name insurers from the code table"),
    "compact": _boolean_option(
        "rewrite each table afterwards, so that readers need not merge"
    ),
    "counsel_manager": {"help": "part of the closing manager's name"},
    "end": _time_option("the end of the period, excluded"),
    "every": {
        "metavar": "INTERVAL",
        "help": "keep running, with a batch every '1 minute' or so",
    },
    "facts": {
        "metavar": "DIR",
        "help": "published contract facts to take the deal times from",
    },
    "files_per_batch": {"type": int, "help": "the most files of one table in a batch"},
    "first_mark": _time_option(
        "where to start for a table that has no high-water mark"
    ),
    "grades": _json_file_option("the dealer grades", Grades.from_json),
    "horizon_days": {"type": int, "help": "how many days to look ahead"},
    "involving": {
        "metavar": "TABLE",
        "help": "check only the links from and to this table",
    },
    "late_days": {
        "type": int,
        "help": "look no further before the mark; later rows are missed",
    },
    "look_back_days": {
        "type": int,
        "help": "how long a contract keeps its member active",
    },
    "mappings": _json_file_option(
        "the member-type and vehicle-usage mappings", Mappings.from_json
    ),
    "member_name": {"help": "part of the referring member's name"},
    "member_type": {"help": "the member type, as the report shows it"},
    "new_insurer": {"help": "the new insurer, as the report shows it"},
    "out_dir": {
        "metavar": "DIR",
        "required": True,
        "help": "the folder for the job's tables",
    },
    "performance_exclusion": _boolean_option(
        "leave out members who are excluded from performance"
    ),
    "personal_columns": _json_file_option("the kind of mask by table and column"),
    "places": {"type": int, "help": "how many members to name each month"},
    "rejected_card": {"help": "the business-card status that counts as a rejection"},
    "require_log": _boolean_option(
        "count a signed counsel only if it has a status history"
    ),
    "retrain": _boolean_option("fit a new model even if one is saved"),
    "run_day": {
        "type": date.fromisoformat,
        "metavar": "DATE",
        "help": "today, as a rule",
    }
    | _REQUIRED,
    "score_from": _time_option(
        "learn from counsels before this time, and score the others"
    ),
    "searches": _json_file_option(
        "each search's filters",
        lambda data: {name: Filters(**f) for name, f in data.items()},
    )
    | _REQUIRED,
    "segments": {"type": int, "help": "the number of segments"},
    "shipped": _json_file_option("the mappings in use so far", Mappings.from_json),
    "specs": {
        "type": _table,
        "nargs": "+",
        "metavar": "TABLE",
        "help": "the tables to cover",
    },
    "start": _time_option("the start of the period, included"),
    "start_from": {
        "metavar": "DIR",
        "help": "tables to copy the counsels from on the first run",
    },
    "strict_nulls": _boolean_option("let a null delete flag or card status drop a row"),
    "table_names": {
        "type": _table_names,
        "metavar": "TABLE=NAME,...",
        "help": "what the source calls some tables, as in policyholder=customer",
    },
    "verdict": {"help": "the verdict, as the report shows it"},
    "wanted_codes": {"nargs": "+", "metavar": "CODE", "help": "the codes to look up"},
}


def discover_jobs() -> dict[str, Job]:
    """Return jobs by name: functions whose only positional parameters are ``spark, source``."""
    names = [
        info.name
        for info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}.")
    ]
    return {
        name: function
        for module in [*map(import_module, names), stream_jobs]
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and inspect.getfullargspec(function).args == ["spark", "source"]
    }


def _reads_tables(job: Job) -> bool:
    """Return whether a job reads tables rather than a directory of dumps or streaming input."""
    return get_type_hints(job)["source"] == Source


def _get_keyword_defaults(job: Job) -> dict[str, Any]:
    arg_spec = inspect.getfullargspec(job)
    return dict.fromkeys(arg_spec.kwonlyargs) | (arg_spec.kwonlydefaults or {})


def _option_names(argument: str, default: Any) -> list[str]:
    return (
        [field.name for field in fields(default)]
        if argument in _COMPOSITE_ARGUMENTS
        else [argument]
    )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Unset options are omitted from the namespace."""
    parser = argparse.ArgumentParser(prog="leadledger", description="Run one job.")
    commands = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job).replace("``", "")
        command = commands.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        command.set_defaults(job=job)
        catalog_help = f", or {CATALOG_PREFIX}<database>" if _reads_tables(job) else ""
        command.add_argument("source", help=f"the folder with the input{catalog_help}")
        if _reads_tables(job):
            command.add_argument("--table-names", **_OPTIONS["table_names"])
        for argument, default in _get_keyword_defaults(job).items():
            for option in _option_names(argument, default):
                command.add_argument(
                    f"--{option.replace('_', '-')}", **_OPTIONS[option]
                )
        command.add_argument(
            "--conf", action="append", metavar="KEY=VALUE", help="a Spark setting"
        )
        output_group = command.add_mutually_exclusive_group()
        output_group.add_argument(
            "--to-table", metavar="DIR", help="publish the result as a table"
        )
        output_group.add_argument(
            "--to-csv", metavar="DIR", help="publish the result for spreadsheets"
        )
    return parser


def build_job_arguments(job: Job, args: dict[str, Any]) -> dict[str, Any]:
    """Build a job's keyword arguments, overriding its defaults with the parsed options."""
    job_kwargs = {}
    for argument, default in _get_keyword_defaults(job).items():
        overrides = {
            name: args[name]
            for name in _option_names(argument, default)
            if name in args
        }
        if argument in _COMPOSITE_ARGUMENTS:
            job_kwargs[argument] = replace(default, **overrides)
        else:
            job_kwargs |= overrides
    return job_kwargs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named on the command line, and publish its result or show the first rows."""
    parser = build_parser()
    args = vars(parser.parse_args(argv))
    job, source = args["job"], args["source"]
    try:
        job_kwargs = build_job_arguments(job, args)
    except ValueError as error:
        parser.error(str(error))

    logging.basicConfig(format="%(message)s")
    logging.getLogger("leadledger").setLevel(logging.INFO)
    spark_conf = dict(setting.partition("=")[::2] for setting in args.get("conf", ()))
    spark = build_session(job.__name__, spark_conf)
    table_names = args.get("table_names")
    if _reads_tables(job) and source.startswith(CATALOG_PREFIX):
        source = Tables.from_catalog(
            spark, source.removeprefix(CATALOG_PREFIX), table_names
        )
    elif _reads_tables(job):
        source = Tables.from_folder(spark, source, table_names)
    result = job(spark, source, **job_kwargs)
    folder, name = posixpath.split(
        args.get("to_table", args.get("to_csv", "")).rstrip("/")
    )
    if "to_table" in args:
        publish_table(result, folder or ".", name)
    elif "to_csv" in args:
        print(export_csv(result, folder or ".", name, HEADERS.get(job.__name__, {})))
    else:
        result.show(truncate=False)

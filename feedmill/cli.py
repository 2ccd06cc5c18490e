"""CLI that exposes each public function in ``commands`` as a subcommand with matching options.

Jobs print their metrics as a single line of JSON. The exit status is 1 if an input is missing,
strict mode aborts the job or a data test fails, so that a scheduler can detect the failure.
"""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from feedmill import commands
from feedmill.plans.indicators.rules import Rules
from feedmill.registry import QUERIES, collect_public_functions
from feedmill.running import DataError, JobResult, log
from feedmill.session import build_session
from feedmill.sinks.lake import Lake
from feedmill.sources.inputs import SCHEMAS

_INPUT_OPTION = {
    "metavar": "LOCATION",
    "help": "the input: a .parquet table, or else its raw files",
}
_OPTIONS = {
    **dict.fromkeys(SCHEMAS, _INPUT_OPTION),
    "before": {
        "type": datetime.fromisoformat,
        "help": "take only rows loaded before this time",
    },
    "code": {
        "help": "the country code; by default that of the country with the most years"
    },
    "codes": {"nargs": "+", "help": "the country codes to keep"},
    "data": {"metavar": "LOCATION", "help": "a folder of <table>.parquet inputs"},
    "every": {
        "help": "keep running, with an interval such as '1 minute'; else catch up and end"
    },
    "folder_per_file": {
        "action": "store_true",
        "help": "stage each upload in its own folder",
    },
    "name": {"choices": QUERIES, "metavar": "QUERY", "help": "one of: %(choices)s"},
    "names": {"nargs": "+", "help": "the country names to keep"},
    "on": {"type": date.fromisoformat, "metavar": "DATE", "help": "the metric date"},
    "rules": {
        "type": Rules.from_file,
        "metavar": "FILE",
        "help": "a YAML or JSON settings file",
    },
    "run_dates": {
        "type": date.fromisoformat,
        "nargs": "+",
        "help": "the crawl dates to take",
    },
    "seeds": {"metavar": "LOCATION", "help": "a folder of <table>.csv files"},
    "statement": {"help": "Spark SQL that names the lake's tables"},
    "strict": {
        "action": "store_true",
        "help": "stop at unreadable rows, not just quarantine them",
    },
    "tests": {
        "metavar": "FILE",
        "help": "a YAML file of tests; by default those of the marts",
    },
    "word": {"help": "keep the category texts that contain this"},
    "years": {
        "type": int,
        "nargs": 2,
        "metavar": ("FIRST", "LAST"),
        "help": "the years to keep",
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build the parser for all commands. Parameters without defaults become required options."""
    parser = argparse.ArgumentParser(prog="feedmill", description=commands.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in collect_public_functions(commands).values():
        summary = inspect.getdoc(command)
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        subparser.add_argument(
            "--lake", required=True, metavar="LOCATION", help="the output root"
        )
        _, *parameters = inspect.signature(command).parameters.values()
        for parameter in parameters:
            subparser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                required=parameter.default is parameter.empty,
                default=argparse.SUPPRESS,
                **_OPTIONS[parameter.name],
            )
        subparser.add_argument(
            "--database", default="feedmill", help="for the named tables"
        )
        subparser.add_argument(
            "--master", help="the Spark master; leave it out under spark-submit"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="how many result rows to print"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = vars(build_parser().parse_args(argv))
    command, master, num_rows = (
        options.pop(name) for name in ("command", "master", "show")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(master)
    lake = Lake(spark, options.pop("lake"), options.pop("database"))
    try:
        result = command(lake, **options)
    except (AnalysisException, DataError, FileNotFoundError) as error:
        log.error("%s", error)
        return 1
    if isinstance(result, DataFrame):
        result.show(num_rows, truncate=False)
    if isinstance(result, JobResult):
        print(json.dumps(result.report, default=str, ensure_ascii=False))
        return 0 if result.report.get("passed", True) else 1
    return 0

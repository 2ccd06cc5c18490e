"""Run one corpus report over a folder of Parquet tables and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from feedmill.llm import queries
from feedmill.registry import collect_public_functions
from feedmill.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and write the report. The output folder must not already exist."""
    reports = collect_public_functions(queries)
    parser = argparse.ArgumentParser(prog="python -m feedmill.llm", description=__doc__)
    parser.add_argument("report", choices=reports)
    parser.add_argument(
        "--data", required=True, help="a folder of <table>.parquet inputs"
    )
    parser.add_argument("--output", required=True, help="a new folder for the result")
    options = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    reports[options.report](spark, options.data).write.parquet(options.output)


if __name__ == "__main__":
    main()

"""Load, build and validate the sales marts. Each step reads its upstream tables by name."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from feedmill import storage
from feedmill.operators.checks import Check, run_checks
from feedmill.operators.columns import conform_to_schema, union_by_name
from feedmill.operators.profile import profile_columns
from feedmill.plans.sales import models
from feedmill.running import DataError, JobResult, finish_job, log, run_concurrently
from feedmill.sinks.lake import Lake
from feedmill.sources.csv import read_csv, read_csv_by_header
from feedmill.sources.inputs import OPTIONAL_IN_CSV, SCHEMAS

RAW_TABLES = ("raw_orders", "raw_products", "raw_customers")
MARTS = ("dim_customers", "fact_sales")


def load_tables(tables: Mapping[str, DataFrame], lake: Lake) -> JobResult:
    """Create or replace one named table per entry and return a profile of the stored columns."""
    load_tasks = [partial(lake.replace_table, name, df) for name, df in tables.items()]
    row_counts = run_concurrently(lake.spark, *load_tasks)
    profile = union_by_name(
        profile_columns(lake.table(name), distinct=True).select(
            lit(name).alias("table_name"), "*"
        )
        for name in tables
    )
    return finish_job("load_tables", profile, rows=dict(zip(tables, row_counts)))


def load_seeds(
    seed_dir: str, lake: Lake, schemas: Mapping[str, str] = SCHEMAS
) -> JobResult:
    """Load each ``<name>.csv`` in ``seed_dir`` as a table, inferring types if it has no schema."""

    def read_seed(name: str) -> DataFrame:
        path = f"{seed_dir}/{name}.csv"
        if name not in schemas:
            return read_csv(lake.spark, path, infer_types=True)
        df = read_csv_by_header(lake.spark, path, schemas[name])
        return conform_to_schema(df, schemas[name], OPTIONAL_IN_CSV)

    file_names = storage.list_child_names(lake.spark, seed_dir)
    table_names = [
        file_name.removesuffix(".csv")
        for file_name in file_names
        if file_name.endswith(".csv")
    ]
    if not table_names:
        raise FileNotFoundError(f"There are no CSV seeds in {seed_dir}.")
    return load_tables({name: read_seed(name) for name in table_names}, lake)


def publish_staged_orders(
    raw_orders: DataFrame, lake: Lake, strict: bool = False
) -> JobResult:
    """Overwrite ``stg_orders``. Malformed orders are quarantined, and fail the job if ``strict``."""
    metrics = {}

    def quarantine(rejected_orders: DataFrame) -> None:
        metrics["rejected"] = rejected_count = lake.quarantine(
            "orders", rejected_orders
        )
        if strict and rejected_count:
            raise DataError(
                f"{rejected_count} orders are unreadable; see {lake.path('quarantine/orders')}."
            )

    flagged_orders = models.stage_orders_with_rejections(raw_orders)
    row_count = lake.replace_table("stg_orders", flagged_orders, vet=quarantine)
    return finish_job(
        "publish_staged_orders", lake.table("stg_orders"), rows=row_count, **metrics
    )


def publish_customers(raw_customers: DataFrame, lake: Lake) -> JobResult:
    """Build the customer dimension and overwrite ``dim_customers``."""
    row_count = lake.replace_table(
        "dim_customers", models.build_customer_dimension(raw_customers)
    )
    return finish_job("publish_customers", lake.table("dim_customers"), rows=row_count)


def build_marts(lake: Lake, strict: bool = False) -> JobResult:
    """Rebuild the staging, dimension and fact tables from the loaded raw tables."""
    staging_result = publish_staged_orders(lake.table("raw_orders"), lake, strict)
    sales_fact = models.build_sales_fact(
        lake.table("stg_orders"), lake.table("raw_products")
    )
    customers_result, sales_count = run_concurrently(
        lake.spark,
        lambda: publish_customers(lake.table("raw_customers"), lake),
        lambda: lake.replace_table("fact_sales", sales_fact),
    )
    return finish_job(
        "build_marts",
        lake.table("fact_sales"),
        rejected_orders=staging_result.report["rejected"],
        stg_orders=staging_result.report["rows"],
        dim_customers=customers_result.report["rows"],
        fact_sales=sales_count,
    )


def publish_views(raw_tables: Mapping[str, DataFrame]) -> None:
    """Register the three models as temporary views, so they can be queried without writing data."""
    raw_orders = raw_tables["raw_orders"]
    models.stage_orders(raw_orders).createOrReplaceTempView("stg_orders")
    models.build_customer_dimension(
        raw_tables["raw_customers"]
    ).createOrReplaceTempView("dim_customers")
    staged_orders = raw_orders.sparkSession.table("stg_orders")
    models.build_sales_fact(
        staged_orders, raw_tables["raw_products"]
    ).createOrReplaceTempView("fact_sales")


def check_marts(
    lake: Lake,
    checks: Sequence[Check] = models.CHECKS,
    tables: Mapping[str, DataFrame] | None = None,
) -> JobResult:
    """Run data quality checks, by default on the lake's tables, and write ``check_report``.

    A check that fails or errors does not remove rows or stop other checks. The job report gives
    the reason for each error, and its ``passed`` entry is true only if every check passed.
    """
    tables = tables or {name: lake.table(name) for name in lake.table_names()}
    if not tables:
        raise FileNotFoundError(f"There are no tables to test in {lake.root}.")
    report = run_checks(checks, tables)
    lake.replace_table("check_report", report.drop("problem"))
    failed_checks = report.filter(col("status") != "pass").collect()
    metrics = {
        "checks": len(checks),
        "failed": len(failed_checks),
        "passed": not failed_checks,
    }
    if errors := {
        ".".join(row[:3]): row.problem for row in failed_checks if row.problem
    }:
        metrics["problems"] = errors
    if failed_checks:
        log.warning(
            "%d of %d data tests failed or couldn't run.",
            len(failed_checks),
            len(checks),
        )
    return finish_job("check_marts", lake.table("check_report"), **metrics)


def rebuild(
    raw_tables: Mapping[str, DataFrame], lake: Lake, strict: bool = False
) -> JobResult:
    """Load the raw tables, then build and validate the marts. The result holds the sales fact."""
    load_result = load_tables(raw_tables, lake)
    build_result = build_marts(lake, strict)
    check_result = check_marts(lake, tables={name: lake.table(name) for name in MARTS})
    return finish_job(
        "rebuild",
        build_result.rows,
        load=load_result.report,
        build=build_result.report,
        test=check_result.report,
    )

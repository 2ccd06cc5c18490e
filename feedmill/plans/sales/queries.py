"""Sales jobs and reports over a directory of input tables. Jobs write to a scratch lake."""

from collections.abc import Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedmill.operators.checks import (
    Check,
    RowCheck,
    find_failing_rows,
    find_duplicate_values,
)
from feedmill.operators.sketches import find_frequent_values
from feedmill.plans.sales import incremental, jobs, models, recommendations, reports
from feedmill.running import pinned, release
from feedmill.sinks.lake import Lake
from feedmill.sources.declarations import read_checks
from feedmill.sources.inputs import read_input

EXAMPLE_TESTS_PATH = str(Path(__file__).with_name("example_tests") / "tests.yml")


def _read_raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_input(spark, data_dir, name) for name in jobs.RAW_TABLES}


def _load_orders_and_products(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    orders = models.stage_orders(read_input(spark, data_dir, "raw_orders"))
    return orders, read_input(spark, data_dir, "raw_products")


def _read_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "raw_customers")


def _build_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.build_sales_fact(*_load_orders_and_products(spark, data_dir))


def _build_marts(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    dimension = models.build_customer_dimension(_read_customers(spark, data_dir))
    return {"dim_customers": dimension, "fact_sales": _build_fact(spark, data_dir)}


def _get_checks_by_kind(kind: str) -> list[Check]:
    return [check for check in models.CHECKS if check.kind == kind]


def sales_marts_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw tables, build and validate the marts, and read back the sales fact table."""
    return jobs.rebuild(_read_raw_tables(spark, data_dir), Lake.scratch(spark)).rows


def model_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the marts as temporary views without writing data, and return ``fact_sales``."""
    jobs.publish_views(_read_raw_tables(spark, data_dir))
    return spark.table("fact_sales")


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the orders that pass strict type casting and quarantine the rest."""
    raw_orders = read_input(spark, data_dir, "raw_orders")
    return jobs.publish_staged_orders(raw_orders, Lake.scratch(spark)).rows


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the customer dimension."""
    return jobs.publish_customers(
        _read_customers(spark, data_dir), Lake.scratch(spark)
    ).rows


def fact_sales_incremental(
    spark: SparkSession,
    data_dir: str,
    cut_offs: Sequence[datetime] = (datetime(2024, 7, 1), datetime(2024, 10, 1)),
) -> DataFrame:
    """Merge one batch of orders per cutoff, then the remainder, and return the fact table."""
    lake = Lake.scratch(spark)
    raw_orders = read_input(spark, data_dir, "raw_orders")
    raw_products = read_input(spark, data_dir, "raw_products")
    for cut_off in cut_offs:
        incremental.merge_new_orders(raw_orders, raw_products, lake, cut_off)
    return incremental.merge_new_orders(raw_orders, raw_products, lake).rows


def order_cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order dates and quantities that fail strict type casting."""
    return models.find_cast_failures(read_input(spark, data_dir, "raw_orders"))


def marts_check_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the failure count and status of each data quality check."""
    marts = _build_marts(spark, data_dir)
    marts["fact_sales"] = pinned(marts["fact_sales"])
    report = jobs.check_marts(Lake.scratch(spark), tables=marts).rows
    release(marts["fact_sales"])
    return report


def declared_tests_job(
    spark: SparkSession, data_dir: str, declaration: str = EXAMPLE_TESTS_PATH
) -> DataFrame:
    """Run the checks from a YAML file on the raw tables and models, and report each result."""
    tables = _read_raw_tables(spark, data_dir)
    tables["stg_orders"] = pinned(models.stage_orders(tables["raw_orders"]))
    tables["dim_customers"] = models.build_customer_dimension(tables["raw_customers"])
    tables["fact_sales"] = models.build_sales_fact(
        tables["stg_orders"], tables["raw_products"]
    )
    report = jobs.check_marts(
        Lake.scratch(spark), read_checks(declaration), tables
    ).rows
    release(tables["stg_orders"])
    return report


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate values in columns that are declared unique."""
    return find_duplicate_values(
        _get_checks_by_kind("unique"), _build_marts(spark, data_dir)
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mart rows that fail a not-null check, once per failing column."""
    marts = _build_marts(spark, data_dir)
    return find_failing_rows(_get_checks_by_kind("not_null"), marts).select(
        "model", "column_name", *marts["fact_sales"].columns, "customer_name", "city"
    )


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orphaned sales whose customer key is missing from the dimension."""
    (check,) = _get_checks_by_kind("relationships")
    return check.violations(_build_marts(spark, data_dir)).select(
        "order_id", "customer_sk"
    )


def check_positive_amount(
    spark: SparkSession,
    data_dir: str,
    violation: str = models.NON_POSITIVE_AMOUNT_CONDITION,
) -> DataFrame:
    """Return sales matching the ``violation`` condition, by default a non-positive amount."""
    check = RowCheck("fact_sales", "total_amount", "custom", violation)
    failing_rows = check.violations({"fact_sales": _build_fact(spark, data_dir)})
    return failing_rows.select("order_id", "total_amount")


def orders_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw order and fact table row counts per load month."""
    raw_orders = read_input(spark, data_dir, "raw_orders")
    return reports.reconcile_order_counts(
        raw_orders, read_input(spark, data_dir, "raw_products")
    )


def order_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the lag in days from order date to load date, per load month."""
    raw_orders = read_input(spark, data_dir, "raw_orders")
    return reports.compute_arrival_lags(models.stage_orders(raw_orders, "loaded_at"))


def sales_by_city_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by customer city and month."""
    orders, products = _load_orders_and_products(spark, data_dir)
    return reports.compute_monthly_city_sales(
        orders, products, _read_customers(spark, data_dir)
    )


def top_products_per_city(
    spark: SparkSession, data_dir: str, ranks: int = 5
) -> DataFrame:
    """Return the top products by revenue in each city."""
    orders, products = _load_orders_and_products(spark, data_dir)
    return reports.get_top_products(
        orders, products, _read_customers(spark, data_dir), ranks
    )


def customer_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize orders and revenue for every known customer."""
    orders, products = _load_orders_and_products(spark, data_dir)
    return reports.compute_customer_totals(
        orders, products, _read_customers(spark, data_dir)
    )


def product_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize buyers, units and revenue for every product."""
    return reports.compute_product_totals(*_load_orders_and_products(spark, data_dir))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct ordering customers per day and over a trailing 30-day window."""
    return reports.estimate_active_customers(read_input(spark, data_dir, "raw_orders"))


def approx_frequent_keys(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find the customer and product IDs that account for a large share of raw order rows."""
    raw_orders = read_input(spark, data_dir, "raw_orders")
    return find_frequent_values(raw_orders, ["customer_id", "product_id"], share)


def product_recommendations(
    spark: SparkSession, data_dir: str, as_of: date = date(2024, 10, 1)
) -> DataFrame:
    """Recommend five unseen products per customer, based on purchases before ``as_of``."""
    purchases = recommendations.get_purchases(
        *_load_orders_and_products(spark, data_dir)
    )
    return recommendations.recommend(purchases.filter(col("order_date") < as_of))

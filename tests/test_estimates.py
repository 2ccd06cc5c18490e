"""Test the error bounds of approximate aggregations against exact results computed in Python."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta

from pyspark.sql.functions import col, floor, lit

from feedmill.operators.sketches import find_frequent_values, estimate_quantiles
from feedmill.plans.indicators.queries import approx_indicator_quantiles
from feedmill.plans.places.queries import (
    approx_distinct_authors,
    approx_rating_quantiles,
)
from feedmill.plans.sales.queries import approx_active_customers, approx_frequent_keys
from feedmill.plans.sales.reports import estimate_active_customers
from feedmill.plans.sql_terms import whole_number
from tests.support import read_input_rows, collect_rows, run_sql


def assert_quantiles(estimates: dict, groups: dict) -> None:
    assert estimates.keys() == groups.keys()
    for key, (count, *quantiles) in estimates.items():
        values = sorted(groups[key])
        assert count == len(values) and quantiles == sorted(quantiles)
        for probability, estimate in zip((0.1, 0.5, 0.9), quantiles):
            assert estimate in values
            assert bisect_left(values, estimate) <= (probability + 0.01) * count
            assert bisect_right(values, estimate) >= (probability - 0.01) * count


def assert_approx_distinct_count(estimate: int, values) -> None:
    exact_count = len(set(values))
    assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def assert_frequent_values(result, columns: dict[str, list]) -> None:
    for name, values in columns.items():
        total = len(values)
        exact_counts = Counter(str(value) for value in values if value is not None)
        actual = {value: counts for column, value, *counts in result if column == name}
        assert {
            value for value, count in exact_counts.items() if count >= 0.01 * total
        } <= actual.keys()
        for value, (estimate, total_rows) in actual.items():
            assert total_rows == total
            assert (
                abs(estimate - exact_counts[value])
                <= 0.005 * total
                <= exact_counts[value]
            )


def test_approx_rating_quantiles(spark, data_dir):
    groups = defaultdict(list)
    for row in read_input_rows(data_dir, "places_raw"):
        if row["total_score"] is not None and math.isfinite(row["total_score"]):
            categories = row["categories"]
            key = (
                None
                if categories is None
                else ", ".join(c for c in categories if c is not None)
            )
            groups[key].append(row["total_score"])
    result = collect_rows(approx_rating_quantiles(spark, data_dir))
    assert_quantiles({row[0]: row[1:] for row in result}, groups)


def test_approx_indicator_quantiles(spark, data_dir):
    query = f"""
        SELECT indicator_name, {whole_number("year")} AS whole_year, list(value) FROM wdi_raw
        WHERE indicator_name IS NOT NULL AND whole_year IS NOT NULL AND isfinite(value) GROUP BY ALL
    """
    groups = {
        (name, year): values
        for name, year, values in run_sql(query, data_dir).fetchall()
    }
    result = collect_rows(approx_indicator_quantiles(spark, data_dir))
    assert_quantiles({row[:2]: row[2:] for row in result}, groups)


def test_quantiles_for_group_much_larger_than_sketch(spark):
    df = spark.range(200_000, numPartitions=16).selectExpr(
        "1 AS key", "id * id AS value"
    )
    result = collect_rows(estimate_quantiles(df, ["key"], "value"))
    assert_quantiles(
        {row[0]: row[1:] for row in result}, {1: [n * n for n in range(200_000)]}
    )


def test_approx_distinct_authors_per_category(spark, data_dir):
    authors = defaultdict(list)
    for row in read_input_rows(data_dir, "places_raw"):
        for review in filter(None, row["reviews"] or []):
            if review["name"] is not None:
                for category in {None, *(row["categories"] or [])}:
                    authors[category].append(review["name"])
    result = collect_rows(approx_distinct_authors(spark, data_dir))
    assert Counter(row[0] for row in result) == Counter(authors.keys())
    for category, review_count, estimate in result:
        assert review_count == len(authors[category])
        assert_approx_distinct_count(estimate, authors[category])


def assert_active_customer_counts(result, customers: dict[date, list]) -> None:
    assert sorted(row[0] for row in result) == sorted(customers)
    for day, order_count, daily_estimate, rolling_30d_estimate in result:
        assert order_count == len(customers[day])
        assert_approx_distinct_count(daily_estimate, customers[day])
        customers_30d = [
            c for lag in range(30) for c in customers.get(day - timedelta(lag), [])
        ]
        assert_approx_distinct_count(rolling_30d_estimate, customers_30d)


def test_approx_active_customers(spark, data_dir):
    date_lookup = {
        str(day): day for day in (date(2020, 1, 1) + timedelta(n) for n in range(3650))
    }
    customers = defaultdict(list)
    for row in read_input_rows(data_dir, "raw_orders"):
        day = date_lookup.get((row["order_date"] or "").strip(" "))
        if day and row["customer_id"] is not None:
            customers[day].append(row["customer_id"])
    assert_active_customer_counts(
        collect_rows(approx_active_customers(spark, data_dir)), customers
    )


def test_active_customers_when_cardinality_exceeds_sketch_size(spark):
    days = [date(2024, 1, 1), date(2024, 1, 30), date(2024, 1, 31)]
    orders_df = spark.range(300_000).select(
        lit(days)[(col("id") % 3).cast("int")].cast("string").alias("order_date"),
        floor(col("id") / 2).alias("customer_id"),
    )
    customers = {
        day: [n // 2 for n in range(start, 300_000, 3)]
        for start, day in enumerate(days)
    }
    assert_active_customer_counts(
        collect_rows(estimate_active_customers(orders_df)), customers
    )


def test_approx_frequent_order_keys(spark, data_dir):
    orders = read_input_rows(data_dir, "raw_orders")
    columns = {
        name: [row[name] for row in orders] for name in ("customer_id", "product_id")
    }
    assert_frequent_values(collect_rows(approx_frequent_keys(spark, data_dir)), columns)


def test_frequent_values_when_cardinality_exceeds_sketch_size(spark):
    df = spark.range(200_000, numPartitions=12).selectExpr(
        "CASE WHEN id % 100 < 40 THEN -(id % 100) WHEN id % 100 < 90 THEN id END AS spread",
        "if(id < 2000, 'early', if(id >= 199001, 'just short', id::string)) AS clumped",
        "NULL::string AS absent",
    )
    result = collect_rows(find_frequent_values(df, df.columns, 0.01))
    assert_frequent_values(result, df.toArrow().to_pydict())
    assert find_frequent_values(df.filter("spread > 1e9"), df.columns, 0.01).isEmpty()

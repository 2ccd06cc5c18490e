"""Tests for column helpers, pivots, configured features, profiling and data quality checks."""

from math import nan

import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from feedmill.operators.checks import (
    RelationshipCheck,
    RowCheck,
    UniqueCheck,
    check_report,
    not_null,
)
from feedmill.operators.columns import conform_to_schema, select_existing, union_by_name
from feedmill.operators.features import Band, Formula, add_formulas, band_label
from feedmill.operators.profile import profile_columns, count_labels, profile_nulls
from feedmill.operators.reshape import column_names, collect_pivot_values, pivot_first
from feedmill.running import DataError
from feedmill.session import scoped_settings
from tests.support import assert_rows_equal, make_df, collect_rows


def test_missing_columns_are_skipped_or_null_filled(spark):
    df = make_df(spark, "a int, `B.c` int", [(1, 2)])
    assert collect_rows(select_existing(df, ["b.c", "absent", "a"])) == [(2, 1)]
    assert collect_rows(
        conform_to_schema(df, "absent date, a bigint", optional=["absent"])
    ) == [(None, 1)]
    with pytest.raises(DataError, match="absent"):
        conform_to_schema(df, "absent date, a bigint")
    assert_rows_equal(
        union_by_name([df, df, df.select("a")]), [(1, 2), (1, 2), (1, None)]
    )


@given(
    st.lists(st.tuples(*[st.sampled_from("abc")] * 2, st.integers(0, 99)), min_size=12)
)
def test_pivot_first_matches_pandas(spark, observations):
    numbered_rows = [(line, *row) for line, row in enumerate(observations)]
    df = make_df(
        spark, "line int, key string, label string, value int", numbered_rows
    ).repartition(4)
    columns = column_names(collect_pivot_values(df, "label"), taken=["key"])
    wide_df = pivot_first(df, ["key"], "label", col("value"), "line", columns)
    long_pdf = pd.DataFrame(observations, columns=["key", "label", "value"]).astype(
        {"value": object}
    )
    expected = (
        long_pdf.groupby(["key", "label"])["value"].first().unstack().reset_index()
    )
    assert wide_df.columns == list(expected.columns)
    assert_rows_equal(wide_df, expected.where(expected.notna(), None).values)


def test_colliding_labels_get_unique_column_names():
    names = column_names(["", "GDP", "Year", "_", "gdp"], taken=["year"])
    assert names == {"": "_", "GDP": "GDP", "Year": "Year_", "_": "__", "gdp": "gdp_"}


def test_exceeding_pivot_max_values_raises_instead_of_truncating(spark):
    with scoped_settings(spark, {"spark.sql.pivotMaxValues": "3"}):
        assert collect_pivot_values(spark.range(3), "id") == [0, 1, 2]
        with pytest.raises(DataError, match="over 3 values"):
            collect_pivot_values(spark.range(4), "id")


def test_formulas_run_in_order_and_failures_are_isolated(spark):
    df = make_df(spark, "a double, b int", [(10.0, 2), (1.0, 0), (None, 1), (1e308, 1)])
    invalid_formulas = [
        Formula("unknown", "nothing + 1"),
        Formula("unparsed", "a +* ("),
    ]
    formulas = [
        Formula("ratio", "A / b"),
        *invalid_formulas,
        Formula("skipped"),
        Formula(expression="1"),
        Formula("ratio", "ratio * 10"),
    ]
    result_df, failed_formulas = add_formulas(df, formulas)
    assert failed_formulas == invalid_formulas
    assert result_df.columns == ["a", "b", "ratio", "unknown", "unparsed"]
    assert collect_rows(result_df.drop("a", "b")) == [
        (50.0, None, None),
        *[(None, None, None)] * 3,
    ]
    assert spark.conf.get("spark.sql.ansi.enabled") == "true"
    assert add_formulas(df, []) == (df, [])


def test_band_upper_bounds_are_exclusive_regardless_of_order(spark):
    bands = [Band("high", 1.0), Band(), Band("low", 0.5)]
    df = make_df(spark, "x double", zip([-1.0, 0.0, 0.499, 0.5, 1.0, nan, None]))
    labels = collect_rows(
        df.select(band_label(col("x"), bands), band_label(col("x"), []))
    )
    expected = ["Unknown", "low", "low", "high", "Unknown", "Unknown", "Unknown"]
    assert labels == [(label, "Unknown") for label in expected]


def test_profiles_report_null_distinct_and_label_counts(spark):
    df = make_df(
        spark, "`a.b` string, n int", [("x", None), ("y", None), ("y", 1), (None, 1)]
    )
    assert collect_rows(profile_columns(df, distinct=True)) == [
        ("a.b", 4, 1, 2),
        ("n", 4, 2, 1),
    ]
    assert_rows_equal(
        profile_nulls(df, {"n": "N"}), [("a.b", 4, 1), ("N", 4, 2), (None, 4, 3)]
    )
    counts_df = count_labels(df.toDF("label", "n"), "label")
    assert collect_rows(counts_df) == [("y", 2, 1), (None, 1, 2), ("x", 1, 3)]


def test_each_check_reports_expected_violations(spark):
    models = {
        "child": make_df(spark, "n int", zip([1, 1, 1, 9, 9, 0, -1, None, None])),
        "parent": make_df(spark, "id int", zip([1, 1, 0, -1, None])),
    }
    expected_violations = {
        UniqueCheck("child", "n"): [(1, 3), (9, 2)],
        not_null("child", "n"): [(None,), (None,)],
        RelationshipCheck("child", "n", "parent", "id"): [(9,), (9,)],
        RelationshipCheck("parent", "id", "child", "n"): [],
        RowCheck("child", "n", "positive", "n <= 0"): [(0,), (-1,)],
        RowCheck("child", "n", "small", "n > 9"): [],
    }
    expected_report = []
    for check, rows in expected_violations.items():
        assert_rows_equal(check.violations(models), rows)
        status = "fail" if rows else "pass"
        expected_report.append(
            (check.model, check.column, check.kind, len(rows), status)
        )
    assert_rows_equal(check_report(list(expected_violations), models), expected_report)

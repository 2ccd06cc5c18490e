"""Tests for interpolation, validity periods and gap detection."""

import random
from itertools import groupby

import pandas as pd
import pytest
from pyspark.sql.functions import col, floor

from feedmill.operators.interpolation import interpolate_linear
from feedmill.operators.series import find_period_gaps, build_validity_periods
from tests.support import assert_rows_equal, make_df


def test_interpolation_uses_row_position_not_year(spark):
    years = [1990, 1991, 1992, 2000, 2001]
    values = [None, 1.0, None, 4.0, None]
    rows = [*zip("aaaaa", years, values), ("b", 1990, None)]
    df = make_df(spark, "code string, year int, value double", rows)
    interpolated_df = interpolate_linear(df, ["code"], [col("year")], ["value"])
    assert_rows_equal(
        interpolated_df,
        [*zip("aaaaa", years, [1.0, 1.0, 2.5, 4.0, 4.0]), ("b", 1990, None)],
    )


@pytest.mark.parametrize("slices", [1, 3, 40])
def test_interpolation_matches_pandas_for_any_slice_count(spark, slices):
    rng = random.Random(slices)
    non_null_rates = {"dense": 0.7, "sparse. `odd`": 0.03, "empty": 0.0}
    rows = [
        (
            code,
            n,
            *[
                rng.random() if rng.random() < p else None
                for p in non_null_rates.values()
            ],
        )
        for code, length in [("long", 400), (None, 60), ("short", 5), ("single", 1)]
        for n in range(length)
    ]
    expected = pd.DataFrame(rows, columns=["code", "n", *non_null_rates])
    for name in non_null_rates:
        series = expected[name].astype(float).groupby(expected["code"], dropna=False)
        expected[name] = series.transform(pd.Series.interpolate, limit_direction="both")

    schema = "code string, n int, dense double, `sparse. ``odd``` double, empty double"
    df = make_df(spark, schema, rng.sample(rows, len(rows)))
    interpolated_df = interpolate_linear(
        df, ["code"], [col("n")], list(non_null_rates), slices
    )
    assert_rows_equal(
        interpolated_df, expected.astype(object).where(expected.notna(), None).values
    )


@pytest.mark.parametrize("bucket_size", [1, 2, 7, 1000])
def test_validity_periods_are_independent_of_bucket_size(spark, bucket_size):
    rng = random.Random(bucket_size)
    rows, expected = [], []
    for key, states in {
        "steady": [1] * 20 + [2],
        "restless": [1, 2, None],
        None: [None],
    }.items():
        history = [
            (key, time, rng.choice(states))
            for time in sorted(rng.sample(range(200), 90))
        ]
        starts = [next(run) for _, run in groupby(history, key=lambda row: row[2])]
        ends = [*(time for _, time, _ in starts[1:]), None]
        rows += history
        expected += [
            (key, time, end, state) for (_, time, state), end in zip(starts, ends)
        ]
    df = make_df(spark, "key string, time int, state int", rows).repartition(3)
    bucket = floor(col("time") / bucket_size)
    assert_rows_equal(
        build_validity_periods(df, ["key"], "time", ["state"], bucket), expected
    )


def test_finds_gaps_between_observed_periods_per_key(spark):
    rows = [*zip("aaaaa", [1, 2, 2, 4, 9]), ("b", 5)]
    gaps_df = find_period_gaps(
        make_df(spark, "key string, year bigint", rows), ["key"], "year"
    )
    assert_rows_equal(gaps_df, [("a", 3, 3, 1), ("a", 5, 8, 4)])

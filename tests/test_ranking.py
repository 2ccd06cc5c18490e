"""Test ranks, running totals and medians against brute-force implementations."""

import statistics
from itertools import accumulate

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc

from feedmill.operators.ranking import (
    add_dense_rank,
    summarize_distribution,
    get_top_n_rows,
    running_total,
)
from tests.support import assert_rows_equal, make_df, collect_rows

SCHEMA = "team string, score double, votes bigint"
# Cover ties, near-equal values in the same bucket, and values of any sign and magnitude.
SCORE_STRATEGY = st.one_of(
    st.sampled_from([0.0, -0.0, 4.5, 4.5000001, 4.5000002, -4.5, -4.5000001]),
    st.floats(-1e300, 1e300, allow_subnormal=False),
)
TEAM_STRATEGY = st.sampled_from(["a", "a", "A", "", None])


def make_table_strategy(score_strategy):
    return st.lists(
        st.tuples(TEAM_STRATEGY, score_strategy, st.integers(0, 2)),
        min_size=40,
        max_size=80,
    )


def test_ties_share_a_rank_without_gaps(spark):
    rows = [("a", 5.0, 9), ("a", 5.0, 1), ("a", 5.0, 1), ("a", 4.8, 50)]
    ranked_df = add_dense_rank(
        make_df(spark, SCHEMA, rows), ["team"], ["score", "votes"], "rank"
    )
    assert_rows_equal(
        ranked_df, [(*row, rank) for row, rank in zip(rows, [1, 2, 2, 3])]
    )


@given(make_table_strategy(SCORE_STRATEGY), st.sampled_from([None, 3]))
def test_dense_rank_matches_brute_force(spark, rows, max_rank):
    ranks = [
        len({other for other in rows if other[0] == row[0] and other >= row})
        for row in rows
    ]
    expected = [
        (*row, rank)
        for row, rank in zip(rows, ranks)
        if rank <= (max_rank or len(rows))
    ]
    df = make_df(spark, SCHEMA, rows).repartition(3)
    assert_rows_equal(
        add_dense_rank(df, ["team"], ["score", "votes"], "rank", max_rank), expected, 0
    )


def test_running_totals_accumulate_across_buckets(spark):
    rows = [("a", (n - 150) ** 3 / 1000, n % 7) for n in range(300)]
    df = make_df(spark, SCHEMA, rows).repartition(4)
    expected_totals = list(accumulate(votes for _, _, votes in rows))
    totals_df = running_total(df, ["team"], ["score"], col("votes"))
    assert_rows_equal(
        totals_df.select("score", "running_total", "group_total"),
        [
            (row[1], total, expected_totals[-1])
            for row, total in zip(rows, expected_totals)
        ],
    )


@given(make_table_strategy(SCORE_STRATEGY | st.none()))
def test_medians_are_exact(spark, rows):
    expected = [("unrated", 1, 0, None, None, None)]
    for team in {row[0] for row in rows}:
        scores = [score for row_team, score, _ in rows if row_team == team]
        non_null = [score for score in scores if score is not None]
        stats = (
            (min(non_null), statistics.median(non_null), max(non_null))
            if non_null
            else [None] * 3
        )
        expected.append((team, len(scores), len(non_null), *stats))
    df = make_df(spark, SCHEMA, [*rows, ("unrated", None, 0)])
    assert_rows_equal(summarize_distribution(df, ["team"], "score"), expected)


def test_top_n_rows_are_numbered_in_sort_order(spark):
    top_df = get_top_n_rows(
        spark.range(100, numPartitions=4), [desc("id")], 3, "position"
    )
    assert collect_rows(top_df) == [(1, 99), (2, 98), (3, 97)]

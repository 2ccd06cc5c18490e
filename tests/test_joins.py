"""Test lookup joins, allowlist filters and the validated one-to-one join."""

from collections import Counter

import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from feedmill.operators.joins import (
    BROADCAST_LIMIT_KEY,
    align_on_keys,
    balanced_lookup,
    fits_broadcast,
    filter_allowed_values,
    lookup_join,
    filter_one_to_one_matches,
    repeated_keys,
    require_one_to_one,
    salted_lookup_join,
)
from feedmill.running import DataError
from feedmill.session import scoped_settings
from tests.support import assert_rows_equal, make_df, collect_rows

JOIN_KEYS = ["code", "year"]
JOIN_SIDE_STRATEGY = st.dictionaries(
    st.tuples(st.sampled_from(["a", "b", "", None]), st.sampled_from(["1", "2", None])),
    st.integers(0, 9),
    min_size=4,
)


def test_lookup_matches_null_keys(spark):
    df = make_df(spark, "a string, b int", [(None, 1), ("", 1), ("x", None), ("x", 0)])
    lookup_df = make_df(
        spark, "a string, b int, found int", [(None, 1, 7), ("x", None, 8)]
    )
    expected = [(None, 1, 7), ("", 1, None), ("x", None, 8), ("x", 0, None)]
    assert_rows_equal(lookup_join(df, lookup_df, ["a", "b"]), expected)
    assert_rows_equal(
        lookup_join(df, lookup_df, ["a", "b"], "left_anti"), [("", 1), ("x", 0)]
    )


def test_fits_broadcast_uses_uncompressed_size(spark):
    assert fits_broadcast(spark.range(1000))
    assert not fits_broadcast(
        spark.range(100).selectExpr("repeat('x', 1000000) AS text")
    )
    assert not fits_broadcast(spark.range(3_000_000))


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_balanced_lookup_avoids_skew_when_table_exceeds_broadcast_limit(spark, how):
    df = spark.range(24_000, numPartitions=8).selectExpr(
        "id",
        "CASE id % 4 WHEN 0 THEN 8 WHEN 1 THEN -1 WHEN 2 THEN int(id DIV 8) END AS key",
    )
    lookup_df = spark.range(0, 3000, 2).selectExpr(
        "nullif(id, 0) AS key", "id AS found"
    )
    hot_key_broadcast_conf = {
        BROADCAST_LIMIT_KEY: "1000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with scoped_settings(spark, hot_key_broadcast_conf):
        joined_df = balanced_lookup(df, lookup_df, ["key"], how)
        rows = collect_rows(joined_df.withColumn("task", spark_partition_id()))
    assert_rows_equal(
        [row[:-1] for row in rows],
        collect_rows(lookup_join(df, lookup_df, ["key"], how)),
    )
    assert max(Counter(row[-1] for row in rows).values()) < len(rows) / 7


def test_salted_lookup_distributes_hot_keys_including_null(spark, without_broadcasts):
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    df = spark.range(9000).selectExpr("id", key_expr)
    lookup_df = make_df(
        spark, "key int, label string", [(7, "hot"), (None, "null"), (4, "cold")]
    )
    with scoped_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = salted_lookup_join(df, lookup_df, ["key"], ["id"])
        label_partitions = collect_rows(joined_df.select("label", spark_partition_id()))
    label_counts = Counter(label for label, _ in label_partitions)
    assert label_counts == {"hot": 3001, "null": 3000, "cold": 1, None: 2998}
    assert max(Counter(label_partitions).values()) < 2000


def test_salted_lookup_plan_has_single_join(spark, without_broadcasts, capsys):
    df = spark.range(9000).selectExpr("id", "if(id % 2 = 0, 7, id) AS key")
    lookup_df = spark.range(9000).selectExpr("id AS key", "-id AS found")
    joined_df = salted_lookup_join(df, lookup_df, ["key"], ["id"])
    joined_df.explain()
    plan = capsys.readouterr().out
    assert "Generate" in plan and plan.count("Join") == 1 and "Broadcast" not in plan
    assert joined_df.where("found = -key").count() == 9000


def test_allowlist_matches_exactly_without_duplicating_rows(spark):
    df = make_df(
        spark, "code string", [("AAA",), ("AAA",), ("aaa",), (" AAA",), (None,)]
    )
    allowed_values = ["AAA", "AAA", None]
    for allowlist in (
        allowed_values,
        make_df(spark, "any_name string", zip(allowed_values)),
    ):
        assert_rows_equal(filter_allowed_values(df, "code", allowlist), [("AAA",)] * 2)
    assert filter_allowed_values(df, "code", []).isEmpty()


@given(JOIN_SIDE_STRATEGY, JOIN_SIDE_STRATEGY)
def test_one_to_one_join_matches_pandas_merge(spark, left, right):
    sides = [[(*key, value) for key, value in side.items()] for side in (left, right)]
    dfs = [
        make_df(spark, "code string, year string, value int", rows) for rows in sides
    ]
    joined_df = filter_one_to_one_matches(align_on_keys(*dfs, JOIN_KEYS))
    expected = pd.merge(
        *[pd.DataFrame(rows, columns=[*JOIN_KEYS, "value"]) for rows in sides],
        on=JOIN_KEYS,
        validate="1:1",
    )
    assert joined_df.columns == list(expected.columns)
    assert_rows_equal(joined_df, expected.itertuples(index=False))


def test_duplicate_keys_are_detected_even_when_unmatched(spark):
    left_df = make_df(
        spark, "code string, year int, x int", [("a", 1, 1), ("b", 1, 1), ("b", 1, 1)]
    )
    right_df = make_df(
        spark, "code string, year int, y int", [("a", 1, None), *[("c", None, 1)] * 3]
    )
    aligned_df = align_on_keys(left_df, right_df, JOIN_KEYS)
    assert_rows_equal(filter_one_to_one_matches(aligned_df), [("a", 1, 1, None)])
    assert_rows_equal(
        repeated_keys(aligned_df, JOIN_KEYS),
        [("left", "b", 1, 2), ("right", "c", None, 3)],
    )
    with pytest.raises(DataError, match="not one to one"):
        require_one_to_one(repeated_keys(aligned_df, JOIN_KEYS))
    require_one_to_one(repeated_keys(aligned_df.where("code = 'a'"), JOIN_KEYS))

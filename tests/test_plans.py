"""Test the physical plan properties that determine how the queries scale."""

import re

import pytest
from pyspark.sql.functions import col, count_if
from pyspark.sql.classic.dataframe import DataFrame

from feedmill import storage
from feedmill.operators.ranking import add_dense_rank
from feedmill.plans.indicators import queries as indicators
from feedmill.plans.indicators.responses import decode_wdi, extract_wdi_observations
from feedmill.plans.places import queries as places
from feedmill.plans.sales import queries as sales
from feedmill.session import scoped_settings
from feedmill.sources.inputs import read_input
from tests.support import assert_matches_sql, assert_rows_equal
from tests.test_queries_match_sql import SQL_BY_QUERY


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def steps(plan: str, node_name: str) -> int:
    return len(re.findall(rf"(?m)^\(\d+\) {node_name}\b", plan))


def test_dense_rank_uses_skew_join_for_large_ties(spark, plan_of, without_broadcasts):
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "id",
        "if(id % 3 = 0, 0, id % 500) AS team",
        "if(id % 3 = 0, 99, id % 7) AS score",
    )
    skew_settings = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.shuffle.partitions": "64",
    }
    with scoped_settings(spark, skew_settings):
        ranked_df = add_dense_rank(df, ["team"], ["score"], "rank")
        top_rank_count_df = ranked_df.agg(
            count_if((col("rank") == 1) & (col("id") % 3 == 0))
        )
        assert_rows_equal(top_rank_count_df, [(20_000,)])
        assert "skew=true" in plan_of(top_rank_count_df)


def test_response_body_is_parsed_once_despite_multiple_filters(
    spark, sample_dir, plan_of
):
    plan = plan_of(
        extract_wdi_observations(
            decode_wdi(read_input(spark, sample_dir, "wdi_responses"))
        )
    )
    assert (
        plan.count("from_json(StructField(items")
        == plan.count("lengthOfJsonArray")
        == 1
    )
    assert steps(plan, "Exchange") == 0


def test_curated_panel_pushes_down_filters_and_avoids_joins(spark, sample_dir, plan_of):
    plan = plan_of(indicators.join_cardinality_check(spark, sample_dir))
    assert "In(indicator_code, [hdi,le,mys])" in plan
    assert (
        steps(plan, "Scan") == 2 and steps(plan, "Exchange") == 3 and "Join" not in plan
    )


def test_preview_uses_take_ordered_without_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(places.ranking_preview(spark, sample_dir))
    assert "TakeOrderedAndProject" in plan and steps(plan, "Exchange") == 0


def test_top_places_prunes_rows_and_columns_before_shuffle(
    spark, sample_dir, plan_of, monkeypatch
):
    # Disable materialization so the ranking operators appear in the plan.
    for patch_target in (
        "operators.ranking.pinned_for_lookup",
        "plans.places.ranking.pinned",
    ):
        monkeypatch.setattr(f"feedmill.{patch_target}", lambda df: df)
    plan = plan_of(places.top_places_per_category(spark, sample_dir))
    assert re.search(r"row_number\(\), 5, Partial", plan)
    for schema in re.findall(r"ReadSchema: .*", plan):
        assert "address" not in schema and "reviews:" not in schema


@pytest.mark.parametrize(
    "query",
    [
        places.rank_matching_category,
        places.rating_distribution,
        sales.sales_by_city_month,
        sales.customer_sales_summary,
        sales.check_relationships,
        sales.top_products_per_city,
        sales.orders_reconciliation,
    ],
    ids=lambda query: query.__name__,
)
def test_joins_do_not_require_broadcast(
    spark, awkward_dir, plan_of, without_broadcasts, query
):
    result = query(spark, awkward_dir)
    assert not re.search("Broadcast|Cartesian|Python|SinglePartition", plan_of(result))
    assert_matches_sql(result, SQL_BY_QUERY[query], awkward_dir)


def test_join_with_small_product_table_does_not_shuffle_orders(
    spark, sample_dir, plan_of
):
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            steps(plan_of(sales.check_positive_amount(spark, sample_dir)), "Exchange")
            == 0
        )


@pytest.fixture
def executed_plans(plan_of, monkeypatch):
    """Capture the plan of every DataFrame written or collected while this fixture is active."""
    plans = []
    original_write = DataFrame.write.fget
    original_collect = DataFrame.collect

    def record_plan(df):
        plans.append(plan_of(df))
        return df

    monkeypatch.setattr(
        DataFrame, "write", property(lambda df: original_write(record_plan(df)))
    )
    monkeypatch.setattr(
        DataFrame, "collect", lambda df: original_collect(record_plan(df))
    )
    return plans


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (sales.marts_check_report, "raw_orders"),
        (sales.stg_orders, "raw_orders"),
        (places.places_ranking_job, "place_files"),
    ],
)
def test_job_scans_large_input_once(spark, awkward_dir, executed_plans, query, table):
    query(spark, awkward_dir).collect()
    assert (
        len(re.findall(rf"Location: .*/{table}.parquet", "".join(executed_plans))) == 1
    )


def test_merge_scans_full_order_rows_only_once(spark, awkward_dir, executed_plans):
    sales.fact_sales_incremental(spark, awkward_dir, cut_offs=[])
    scan_pattern = (
        r"Location: .*/raw_orders.parquet.*\n(?:PushedFilters.*\n)?ReadSchema: (.*)"
    )
    ledger_schema, full_schema = re.findall(scan_pattern, "".join(executed_plans))
    assert "quantity" not in ledger_schema and "quantity" in full_schema


def test_detail_export_filters_before_pivot(spark, awkward_dir, executed_plans):
    indicators.report_detail_export(spark, awkward_dir)
    pre_pivot_plan = executed_plans[-1].partition("partial_min_by")[0]
    assert ">= 2000" in pre_pivot_plan and "Join type: LeftSemi" in pre_pivot_plan


@pytest.mark.parametrize(
    "query", [places.bias_adjusted_ratings, indicators.hdi_panel_effects]
)
def test_iterative_fit_cleans_up_intermediate_scratch_data(spark, sample_dir, query):
    entries_before = storage.list_child_names(spark, storage.get_scratch_folder(spark))
    query(spark, sample_dir)
    assert (
        len(storage.list_child_names(spark, storage.get_scratch_folder(spark)))
        == len(entries_before) + 1
    )

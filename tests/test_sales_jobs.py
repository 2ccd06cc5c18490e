"""Test seed loading, the mart build and the incremental fact table."""

from datetime import datetime

import pytest
from pyspark import TaskContext

from feedmill import commands
from feedmill.plans.sales import incremental, jobs, queries, sql
from feedmill.running import DataError
from feedmill.sinks.files import write_csv
from feedmill.sources.inputs import read_input
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    make_df,
    make_input_df,
    collect_rows,
)


@pytest.fixture
def raw_tables(spark, awkward_dir):
    return {name: read_input(spark, awkward_dir, name) for name in jobs.RAW_TABLES}


def order(order_id, product_id="p1", quantity="2", day=1) -> dict:
    return {
        "order_id": order_id,
        "customer_id": 1,
        "product_id": product_id,
        "quantity": quantity,
        "loaded_at": datetime(2024, 1, day),
    }


def test_seeds_round_trip_with_empty_strings_as_null(raw_tables, lake, tmp_path):
    for name, df in raw_tables.items():
        write_csv(df, str(tmp_path / f"{name}.csv"))
    (tmp_path / "regions.csv").write_text("id,name\n1,North\n")
    for _ in range(2):
        jobs.load_seeds(str(tmp_path), lake)
    for name, df in raw_tables.items():
        assert lake.table(name).dtypes == df.dtypes
        assert_rows_equal(lake.table(name), collect_rows(df.replace("", None)))
    assert collect_rows(lake.table("regions")) == [(1, "North")]


def test_rebuild_overwrites_all_models_and_writes_check_report(
    raw_tables, lake, awkward_dir
):
    first_report, second_report = (
        jobs.rebuild(raw_tables, lake).report for _ in range(2)
    )
    assert first_report == second_report
    assert second_report["test"] == {"checks": 8, "failed": 8, "passed": False}
    rejected_count = lake.quarantined("orders").count()
    assert second_report["build"]["rejected_orders"] == rejected_count > 0
    assert (
        second_report["build"]["stg_orders"] + rejected_count
        == raw_tables["raw_orders"].count()
    )
    for table, statement in {
        "stg_orders": sql.STAGED_ORDERS,
        "dim_customers": sql.CUSTOMER_DIMENSION,
        "fact_sales": sql.SALES_FACT,
        "check_report": sql.CHECK_REPORT,
    }.items():
        assert_matches_sql(
            lake.spark.table(lake.catalog_name(table)), statement, awkward_dir
        )


def test_task_retries_do_not_change_rows_or_counts(raw_tables, lake, awkward_dir):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    orders_df = raw_tables["raw_orders"]
    flaky_df = orders_df.repartition(3).mapInArrow(
        fail_on_first_attempt, orders_df.schema
    )
    result = jobs.publish_staged_orders(flaky_df, lake)
    assert_matches_sql(result.rows, sql.STAGED_ORDERS, awkward_dir)
    assert result.report == jobs.publish_staged_orders(orders_df, lake).report


def test_strict_mode_accepts_valid_data_and_rejects_invalid_data_before_writing_models(
    spark, lake
):
    tables = {
        "raw_orders": make_input_df(spark, "raw_orders", [order(1)]),
        "raw_products": make_input_df(
            spark, "raw_products", [{"product_id": "p1", "price": 5}]
        ),
        "raw_customers": make_input_df(spark, "raw_customers", [{"customer_id": 1}]),
    }
    assert jobs.rebuild(tables, lake, strict=True).report["test"]["passed"]
    tables["raw_orders"] = make_input_df(
        spark, "raw_orders", [order(2), order(3, quantity="two")]
    )
    with pytest.raises(DataError, match="1 orders are unreadable"):
        jobs.rebuild(tables, lake, strict=True)
    for model in ("stg_orders", "fact_sales"):
        assert collect_rows(lake.table(model).select("order_id")) == [(1,)]


def test_custom_check_accepts_arbitrary_condition(spark, awkward_dir):
    violations_df = queries.check_positive_amount(spark, awkward_dir, "quantity > 99")
    statement = f"SELECT order_id, total_amount FROM ({sql.SALES}) WHERE quantity > 99"
    assert_matches_sql(violations_df, statement, awkward_dir)


def test_merge_applies_corrections_once_and_recovers_from_interrupted_commit(
    spark, lake, stop_at_next_commit
):
    products_df = make_input_df(
        spark, "raw_products", [{"product_id": "p1", "price": 5}]
    )
    orders = [order(1), order(2), order(3), order(4, day=2)]
    orders += [order(1, quantity="7", day=3)] * 2
    orders += [
        order(2, "unknown", day=3),
        order(3, quantity="two", day=3),
        order(None, day=4),
    ]
    orders_df = make_input_df(spark, "raw_orders", orders)

    def run_merge(cutoff_day: int) -> dict:
        cutoff = datetime(2024, 1, cutoff_day)
        return incremental.merge_new_orders(orders_df, products_df, lake, cutoff).report

    def read_amounts() -> list[tuple]:
        return sorted(
            collect_rows(
                incremental.read_current_fact(lake).select("order_id", "total_amount")
            )
        )

    assert run_merge(3) == {"merged": 4, "quarantined": 0}
    with stop_at_next_commit(of="order_lines"):
        run_merge(9)
    assert read_amounts() == [(1, 10), (2, 10), (3, 10), (4, 10)]

    assert run_merge(9) == {"merged": 2, "quarantined": 2}
    for cutoff_day in (9, 3):
        assert run_merge(cutoff_day) == {"merged": 0, "quarantined": 0}
        assert read_amounts() == [(1, 35), (3, 10), (4, 10)]
    assert_rows_equal(
        incremental.unmerged_orders(lake).read().select("order_id"), [(3,), (None,)]
    )


def test_late_arriving_rows_are_merged_or_quarantined(spark, lake):
    products_df = make_input_df(
        spark, "raw_products", [{"product_id": "p1", "price": 5}]
    )
    initial_orders = [order(1, day=2), order(2, quantity="9", day=5)]
    late_orders = [order(3, day=2), order(2, day=1), order(4, quantity="two", day=1)]
    for orders in (initial_orders, initial_orders + late_orders):
        orders_df = make_input_df(spark, "raw_orders", orders)
        result = incremental.merge_new_orders(orders_df, products_df, lake)
    assert result.report == {"merged": 2, "quarantined": 1}
    assert_rows_equal(
        result.rows.select("order_id", "total_amount"), [(1, 10), (2, 45), (3, 10)]
    )


@pytest.mark.parametrize("broadcasts", [True, False])
def test_merge_handles_duplicates_ties_and_null_load_timestamps(
    spark, lake, request, broadcasts
):
    if not broadcasts:
        request.getfixturevalue("without_broadcasts")
    products_df = make_input_df(
        spark, "raw_products", [{"product_id": "p1", "price": 5}]
    )
    null_loaded_at = {"loaded_at": None}
    first_batch = [
        order(1),
        order(2) | null_loaded_at,
        order(3) | null_loaded_at,
        order(3, quantity="3"),
    ]
    first_batch += [
        order(4),
        order(4),
        order(4, quantity="2.0"),
        order(5, None),
        order(6, quantity=None),
    ]
    first_batch += [order(None), order(1, quantity="two", day=2)] * 2
    second_batch = [
        order(1, quantity="9") | null_loaded_at,
        order(2, quantity="7", day=5),
    ]
    reports = []
    for orders in ([], first_batch, first_batch + second_batch):
        result = incremental.merge_new_orders(
            make_input_df(spark, "raw_orders", orders), products_df, lake
        )
        reports.append((result.report["merged"], result.report["quarantined"]))
    assert reports == [(0, 0), (7, 4), (1, 0)]
    expected_amounts = [(1, 10), (2, 35), (3, 15), (4, 10), (4, 10), (6, None)]
    assert_rows_equal(result.rows.select("order_id", "total_amount"), expected_amounts)
    quarantined_df = incremental.unmerged_orders(lake).read()
    assert_rows_equal(
        quarantined_df.select("order_id", "quantity"), [(None, "2"), (1, "two")] * 2
    )


def test_lookup_table_contains_only_corrected_orders(spark, lake, monkeypatch):
    lookup_keys = []
    original_lookup = incremental.balanced_lookup

    def spy_on_lookup(df, lookup_df, *args):
        lookup_keys.extend(collect_rows(lookup_df.select("order_id")))
        return original_lookup(df, lookup_df, *args)

    monkeypatch.setattr(incremental, "balanced_lookup", spy_on_lookup)
    orders_df = make_input_df(
        spark, "raw_orders", [*map(order, (1, 2, 2, 3)), order(3, day=2)]
    )
    incremental.merge_new_orders(orders_df, make_input_df(spark, "raw_products"), lake)
    assert lookup_keys == [(3,)]


def test_configured_checks_continue_after_failures_and_errors(spark, lake, tmp_path):
    lake.replace_table(
        "things", make_df(spark, "n string", zip(["1", "1", "{x}", None]))
    )
    sql_with_braces = "WITH t AS (TABLE things) SELECT * FROM t WHERE n = '{x}';"
    (tmp_path / "braces.sql").write_text(sql_with_braces)
    (tmp_path / "raises.sql").write_text("SELECT * FROM things WHERE int(n) > 0")
    (tmp_path / "writes.sql").write_text(f"DROP TABLE {lake.catalog_name('things')}")
    expected_by_check = {
        "not_null": (1, "fail"),
        "unique": (1, "fail"),
        """{relationships: {to: "ref('things')", field: n}}""": (0, "pass"),
        "{relationships: {to: absent, field: n}}": (None, "error"),
        "relationships": (None, "error"),
        "{custom: {file: braces.sql}}": (1, "fail"),
        "{custom: {file: raises.sql}}": (None, "error"),
        "{custom: {file: writes.sql}}": (None, "error"),
        "{custom: {file: absent.sql}}": (None, "error"),
        "sorted": (None, "error"),
    }
    config_path = tmp_path / "tests.yml"
    config_path.write_text(
        f"models: [{{name: things, columns: [{{name: n, tests: [{', '.join(expected_by_check)}]}}]}}]"
    )
    result = commands.check_marts(lake, str(config_path))
    assert collect_rows(result.rows.select("failures", "status")) == list(
        expected_by_check.values()
    )
    assert (
        not result.report["passed"]
        and "no kind" in result.report["problems"]["things.n.sorted"]
    )
    assert spark.table(lake.catalog_name("things")).count() == 4


def test_incremental_fact_is_independent_of_cutoffs(spark, awkward_dir):
    cutoffs = [datetime(2020, 1, 1), datetime(2024, 2, 1), datetime(2024, 11, 15)]
    fact_df = queries.fact_sales_incremental(spark, awkward_dir, cutoffs)
    assert_matches_sql(fact_df, sql.CORRECTED_SALES_FACT, awkward_dir)

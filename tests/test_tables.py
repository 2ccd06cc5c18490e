"""Tests for versioned table overwrites and upserts, and for the lake catalog."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error

from feedmill import storage
from feedmill.running import pinned, release, run_concurrently
from feedmill.sinks.lake import Lake
from feedmill.sinks.versioned import VersionedTable
from tests.support import assert_rows_equal, make_df, collect_rows

SCHEMA = "key string, value int"


@pytest.fixture
def table(lake):
    return lake.versioned("things", SCHEMA, ["key"])


def test_ensure_creates_table_with_schema_and_preserves_existing_data(
    spark, lake, table
):
    with pytest.raises(FileNotFoundError):
        table.read()
    table.ensure()
    assert lake.table("things").dtypes == [("key", "string"), ("value", "int")]
    table.upsert(make_df(spark, SCHEMA, [("a", 1)]))
    assert (
        collect_rows(table.ensure().read())
        == collect_rows(lake.table("things"))
        == [("a", 1)]
    )


def test_upsert_replaces_all_rows_with_matching_keys(spark, table):
    batches = [
        [("a", 1), ("a", 2), ("b", 1), (None, 1)],
        [("a", None), ("c", 1)],
        [],
        [(None, 2), ("c", 2), ("c", 2)],
        [("d", 1)],
        [("b", 2)],
    ]
    expected = []
    for batch in batches:
        assert table.upsert(make_df(spark, SCHEMA, batch)) == len(batch)
        expected = [row for row in expected if row[0] not in dict(batch)] + batch
        assert_rows_equal(VersionedTable(spark, table.location).read(), expected)
    superseded = table.superseded_folders()
    assert superseded and all(Path(folder).exists() for folder in superseded)
    assert not any(
        folder.startswith(tuple(superseded)) for folder in table.live_folders()
    )


@pytest.mark.parametrize("broadcasts", [True, False])
def test_upsert_can_combine_new_and_existing_rows(spark, table, request, broadcasts):
    if not broadcasts:
        request.getfixturevalue("without_broadcasts")

    def get_max_per_key(df):
        return df.groupBy("key").agg(F.max("value").alias("value"))

    first_batch = [("a", 1), ("a", 5), ("b", 1), ("c", 1), (None, 7)]
    second_batch = [("a", 2), ("b", 3), ("b", 3), ("d", None), (None, 1)]
    counts = [
        table.upsert(make_df(spark, SCHEMA, rows), get_max_per_key)
        for rows in ([], first_batch, second_batch)
    ]
    assert counts == [0, 4, 4]
    assert_rows_equal(
        table.read(), [("a", 5), ("b", 3), ("c", 1), ("d", None), (None, 7)]
    )


def test_repeated_upserts_read_and_rewrite_only_affected_partition(spark, table):
    table.upsert(make_df(spark, SCHEMA, [(str(n), 0) for n in range(200)]))
    original_folders = set(table.live_folders())
    (affected_file,) = table.read_around(
        make_df(spark, SCHEMA, [("7", 0)])
    ).inputFiles()
    unaffected_folders = [
        folder for folder in original_folders if f"{folder}/" not in affected_file
    ]
    assert len(unaffected_folders) == 7
    part_files = [
        path for folder in unaffected_folders for path in Path(folder).glob("part-*")
    ]
    original_contents = {path: path.read_bytes() for path in part_files}
    # Corrupt the other partitions so that any attempt to read them fails.
    for path in original_contents:
        path.write_bytes(b"not Parquet")
    for value in range(1, 35):
        table.upsert(make_df(spark, SCHEMA, [("7", value)]))
    for path, content in original_contents.items():
        path.write_bytes(content)
    assert original_folders.intersection(table.live_folders()) == set(
        unaffected_folders
    )
    assert_rows_equal(table.read(), [(str(n), 34 * (n == 7)) for n in range(200)])


def test_release_deletes_only_data_materialized_by_this_application(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "input"))
    input_df = spark.read.parquet(str(tmp_path / "input"))
    materialized_df = pinned(input_df)
    materialized_file = materialized_df.inputFiles()[0]
    release(input_df, materialized_df.select("id"))
    assert materialized_df.count() == 3
    release(materialized_df, materialized_df)
    assert not storage.exists(spark, materialized_file) and input_df.count() == 3
    with pytest.raises(ValueError, match="scratch"):
        storage.remove_scratch(spark, str(tmp_path / "input"))


@pytest.mark.parametrize("write", [VersionedTable.upsert, VersionedTable.replace])
def test_interrupted_write_preserves_previous_version(
    spark, table, write, stop_at_next_commit
):
    table.replace(make_df(spark, SCHEMA, [("a", 1)]))
    update_df = table.read().withColumn("value", col("value") + 1)
    with pytest.raises(Exception, match="lost"):
        write(table, update_df.withColumn("value", raise_error("lost").cast("int")))
    with stop_at_next_commit():
        write(table, update_df)
    assert collect_rows(table.read()) == [("a", 1)]
    write(table, update_df)
    assert collect_rows(table.read()) == [("a", 2)]


def test_upsert_requires_key_columns(spark, lake):
    with pytest.raises(ValueError, match="no keys"):
        lake.versioned("things", SCHEMA).upsert(make_df(spark, SCHEMA))


def test_catalog_table_can_be_overwritten_from_itself(spark, lake):
    lake.replace_table("things", make_df(spark, SCHEMA, [("a", 1)]))
    original_df = lake.table("things")
    lake.replace_table("things", original_df.withColumn("twice", col("value") * 2))
    assert collect_rows(spark.sql(f"SELECT * FROM {lake.database}.things")) == [
        ("a", 1, 2)
    ]
    assert collect_rows(original_df) == [("a", 1)]


def test_tables_resolve_in_new_catalog_and_are_isolated_between_lakes(
    spark, lake, tmp_path
):
    other_lake = replace(lake, root=str(tmp_path / "other lake"))
    lake.replace_table("things", make_df(spark, SCHEMA, [("mine", 1)]))
    other_lake.replace_table("things", make_df(spark, SCHEMA, [("theirs", 2)]))
    new_catalog = replace(lake, database=storage.make_unique_name("test"))
    assert (
        collect_rows(lake.table("things"))
        == collect_rows(new_catalog.table("things"))
        == [("mine", 1)]
    )
    assert collect_rows(other_lake.table("things")) == [("theirs", 2)]


def test_replace_table_does_not_drop_non_lake_table(spark, lake):
    spark.sql(f"CREATE DATABASE {lake.database}")
    spark.range(3).write.saveAsTable(lake.catalog_name("things"))
    with pytest.raises(ValueError, match="no lake made"):
        lake.replace_table("things", spark.range(1))
    assert spark.table(lake.catalog_name("things")).count() == 3


def test_append_matches_columns_by_name_and_sql_binds_parameters(spark, lake):
    table = lake.versioned("things", SCHEMA)
    for row in [(1, "a"), (1, "a"), (2, "b'")]:
        assert (
            table.ensure().append(make_df(spark, "value int, key string", [row])) == 1
        )
    assert_rows_equal(lake.table("things"), [("a", 1), ("a", 1), ("b'", 2)])
    assert collect_rows(
        lake.sql("SELECT value FROM things WHERE key = :key", key="b'")
    ) == [(2,)]


def test_scratch_lakes_have_unique_roots_in_shared_scratch_folder(spark):
    first = Lake.scratch(spark)
    second = Lake.scratch(spark)
    assert first.root != second.root and first.database != second.database
    assert first.root.startswith(storage.get_scratch_folder(spark))


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_scratch_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    completed = []
    assert run_concurrently(spark, spark.range(2).count, spark.range(3).count) == [2, 3]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: completed.append(spark.range(4).count())
        )
    assert completed == [4]

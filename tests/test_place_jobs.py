"""Test the persisted outputs and reports of the place jobs."""

from pathlib import Path

from feedmill.plans.places import jobs
from feedmill.plans.places.cleaning import PLACE_COLUMNS, clean_places
from feedmill.sources.csv import read_csv
from feedmill.sources.inputs import read_input
from tests.support import assert_rows_equal, make_df, make_input_df, collect_rows


def test_publish_place_files_is_idempotent(spark, lake):
    valid_json = '[{"placeId": "a", "totalScore": 4.5, "reviewsCount": 2.9}, {"categories": "Bar"}]'
    # The second body is intentionally truncated.
    files = make_input_df(
        spark,
        "place_files",
        [{"body": body} for body in (valid_json, valid_json[:-1], None)],
    )
    for _ in range(2):
        result = jobs.publish_place_files(files, lake)
        assert result.report == {"places": 2, "unreadable_files": 2}

    expected = [
        ("a", None, 4.5, 2, *[None] * 4),
        (None, None, None, 0, None, None, None, "Bar"),
    ]
    places_df = lake.table("places")
    export_path = lake.path("exports", "places")
    assert_rows_equal(result.rows, [(*expected[0], 1), (*expected[1], None)])
    assert_rows_equal(places_df, expected)
    assert_rows_equal(read_csv(spark, export_path, places_df.schema), expected)
    header = ",".join(PLACE_COLUMNS).encode("utf-8-sig")
    assert all(
        part_file.read_bytes().startswith(header)
        for part_file in Path(export_path).glob("*.csv")
    )
    quarantined_df = lake.quarantined("place_files").drop("object_name")
    assert_rows_equal(quarantined_df, [(2, "malformed"), (3, "missing")])


def test_publish_overwrites_table_and_returns_sorted_ranking(spark, lake, sample_dir):
    lake.replace_table("places", spark.range(3))
    result = jobs.publish_place_records(
        read_input(spark, sample_dir, "places_raw"), lake
    )
    assert tuple(lake.table("places").columns) == PLACE_COLUMNS
    sort_keys = [
        (types is not None, types or "", rank)
        for *_, types, rank in collect_rows(result.rows)
    ]
    assert sort_keys == sorted(sort_keys)


def test_clean_places_omits_columns_missing_from_source(spark):
    records = make_df(
        spark, "reviews_count bigint, other int, title string", [(None, 1, "Shop")]
    )
    assert clean_places(records).first().asDict() == {
        "name": "Shop",
        "user_ratings_total": 0,
    }


def test_validation_routes_each_record_to_exactly_one_output(spark, lake):
    valid_record = {
        "record_id": 1,
        "place_id": "a",
        "title": "Shop",
        "total_score": 5.0,
    }
    invalid_record = {
        **valid_record,
        "record_id": 2,
        "title": " ",
        "reviews": [None, {"stars": 6}],
    }
    result = jobs.validate_place_records(
        make_input_df(spark, "places_raw", [valid_record, invalid_record] * 2), lake
    )
    assert result.report == {"passed": 1, "quarantined": 1}
    assert spark.read.parquet(lake.path("validated", "places")).first().record_id == 1
    quarantined_df = lake.quarantined("places").select("record_id", "broken_rules")
    assert collect_rows(quarantined_df) == [(2, ["name", "stars"])]

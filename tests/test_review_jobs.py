"""Test review staging and staged file loads, using Python's CSV reader as the reference."""

import csv
import io
from datetime import datetime
from decimal import Decimal, InvalidOperation
from fnmatch import fnmatchcase
from pathlib import Path

from feedmill.plans.reviews import history, jobs, queries
from feedmill.sources.inputs import read_input
from tests.awkward_inputs import MARK
from tests.support import (
    assert_rows_equal,
    make_input_df,
    read_input_rows,
    collect_rows,
)


def parse_csv_records(file: dict) -> list[list[str]]:
    body = io.StringIO((file["body"] or "").removeprefix(MARK), newline="")
    return [record for record in csv.reader(body) if record][1:]


def parse_decimal(text: str) -> Decimal | None:
    try:
        number = Decimal(text)
    except InvalidOperation:
        return None
    return number if number.is_finite() else None


def test_load_returns_exactly_the_valid_records(spark, data_dir):
    expected = []
    for file in read_input_rows(data_dir, "staged_files"):
        if fnmatchcase(file["object_name"], "staging/transformed_reviews_*.csv"):
            for author, raw_rating in (
                record for record in parse_csv_records(file) if len(record) == 2
            ):
                rating = parse_decimal(raw_rating)
                if not raw_rating or (
                    rating is not None and rating == int(rating) < 2**63
                ):
                    stars = int(rating) if raw_rating else None
                    expected.append((file["file_id"], author or None, stars))
    assert_rows_equal(queries.staged_reviews_load(spark, data_dir), expected)


def test_infers_narrowest_compatible_type(spark, data_dir):
    def infer_type(text: str) -> str:
        if parse_decimal(text) is None:
            return "string"
        return (
            "bigint" if text.strip(" +-").isdigit() and int(text) < 2**63 else "double"
        )

    expected = []
    for file in read_input_rows(data_dir, "staged_files"):
        records = parse_csv_records(file)
        well_formed = [record for record in records if len(record) == 2]
        types = {infer_type(raw_rating) for _, raw_rating in well_formed if raw_rating}
        widest_type = next(
            (dtype for dtype in ("string", "double", "bigint") if dtype in types), None
        )
        expected.append(
            (
                file["file_id"],
                len(records),
                len(records) - len(well_formed),
                widest_type,
            )
        )
    assert_rows_equal(queries.staged_type_inference(spark, data_dir), expected)


def test_load_appends_only_new_files_and_quarantines_invalid_records(spark, lake):
    # The names are fictitious, and two of the records are intentionally invalid.
    body = "author_name,rating\nAnn,5\nAnn,5\nBo,4.5\nCy\n"
    file = {"object_name": "staging/transformed_reviews_1.csv", "body": body}
    reports = [
        jobs.load_staged_reviews(
            make_input_df(spark, "staged_files", [file] * file_count), lake
        ).report
        for file_count in (1, 2, 2)
    ]
    assert [report["appended"] for report in reports] == [2, 2, 0]
    assert_rows_equal(lake.table("reviews"), [(1, "Ann", 5), (2, "Ann", 5)] * 2)
    errors = [("Bo,4.5", "rating"), ("Cy", "field_count")]
    rejected_df = lake.table("rejected_reviews").drop("object_name")
    assert_rows_equal(
        rejected_df, [(file_id, *error) for file_id in (1, 2) for error in errors]
    )


def test_load_reads_load_log_instead_of_stored_reviews(spark, lake):
    file = {
        "object_name": "staging/transformed_reviews_1.csv",
        "body": "author_name,rating\nAnn,5",
    }
    jobs.load_staged_reviews(make_input_df(spark, "staged_files", [file]), lake)
    # Corrupt the stored reviews so that any attempt to read them fails.
    for part_file in Path(*lake.versioned("reviews").live_folders()).glob("part-*"):
        part_file.write_bytes(b"not Parquet")
    rerun_result = jobs.load_staged_reviews(
        make_input_df(spark, "staged_files", [file] * 3), lake
    )
    assert rerun_result.report["appended"] == 2


def test_incremental_review_merges_are_idempotent_and_match_full_load(
    spark, lake, awkward_dir
):
    records = read_input(spark, awkward_dir, "places_raw")
    for remainder in (1, 0):
        history.merge_reviews(records.filter(f"record_id % 2 = {remainder}"), lake)
    rerun_result = history.merge_reviews(records, lake)
    assert rerun_result.report == {"reviews_changed": 0}
    assert_rows_equal(
        rerun_result.rows, collect_rows(queries.review_history_job(spark, awkward_dir))
    )


def test_crawl_without_reviews_stages_header_only_csv(spark, lake):
    records = make_input_df(
        spark, "places_raw", [{}, {"reviews": []}, {"reviews": [None]}]
    )
    result = jobs.stage_crawl_reviews(records, lake, datetime(2024, 1, 2, 3, 4, 5))
    staging_dir = lake.path("staging", "transformed_reviews_20240102_030405")
    assert (
        result.report == {"reviews": 0, "location": staging_dir}
        and collect_rows(result.rows) == []
    )
    contents = [
        part_file.read_text("utf-8") for part_file in Path(staging_dir).glob("*.csv")
    ]
    assert contents == [f"{MARK}author_name,rating\n"]

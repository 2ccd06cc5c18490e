"""Streams give the batch answer whatever the arrival order, and across stops and restarts."""

import json
import os
import random
import threading
from datetime import date, datetime
from pathlib import Path
from unittest.mock import patch

import pytest

from feedmill.plans.metrics.sql import DAILY_MEASURES
from feedmill.plans.metrics.table import MEASURES, read_metrics
from feedmill.plans.reviews.jobs import load_flattened_reviews
from feedmill.session import scoped_settings
from feedmill.sources.inputs import read_input, stream_input
from feedmill.streaming import arrivals, sql, tables
from feedmill.streaming.runner import run_streams
from tests.awkward_inputs import TABLES
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    fill_required_columns,
    append_input_file,
    make_df,
    make_input_df,
    collect_rows,
)


def daily_metrics(files, lake, _):
    return tables.maintain_daily_metrics(files, lake).select("metric_date", *MEASURES)


def current_places(records, lake, _):
    return tables.maintain_current_places(records, lake)


def hourly_ratings(records, lake, _):
    return tables.maintain_hourly_ratings(records, lake)


def latest_observations(responses, lake, _):
    return tables.maintain_latest_observations(responses, lake)


def daily_sales(orders, lake, data_dir):
    products = read_input(lake.spark, data_dir, "raw_products")
    return tables.maintain_daily_sales(orders, products, lake)


def staged_reviews(files, lake, _):
    arrivals.stage_arriving_files(files, lake)
    return arrivals.read_staged_reviews(lake)


STREAMS = {
    daily_metrics: ("place_files", "tables/daily_metrics", DAILY_MEASURES),
    current_places: ("places_raw", "tables/current_places", sql.CURRENT_PLACES),
    hourly_ratings: ("places_raw", "tables/hourly_ratings", sql.HOURLY_RATINGS),
    latest_observations: (
        "wdi_responses",
        "tables/latest_observations",
        sql.LATEST_OBSERVATIONS,
    ),
    daily_sales: ("raw_orders", "tables/daily_sales", sql.DAILY_SALES),
    staged_reviews: ("place_files", "ledger/batches", sql.STAGED_REVIEWS),
}


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_any_order_with_a_stop(
    spark, lake, tmp_path, awkward_dir, stop_at_next_commit, job
):
    table, output, statement = STREAMS[job]
    rows = fill_required_columns(TABLES[table])
    random.Random(5).shuffle(rows)
    inbox = tmp_path / "inbox"

    def catch_up():
        return job(stream_input(spark, str(inbox), table), lake, awkward_dir)

    append_input_file(inbox, table, rows[0::3])
    catch_up()
    append_input_file(inbox, table, rows[1::3])
    with stop_at_next_commit(of=output):
        catch_up()
    append_input_file(inbox, table, rows[2::3])
    assert_matches_sql(catch_up(), statement, awkward_dir)


def test_late_and_tied_sightings_are_settled_without_a_state_store(
    spark, lake, tmp_path
):
    def sighting(
        record_id: int, place_id: str | None, day: int | None, title: str | None
    ) -> dict:
        time = day and datetime(2025, 3, day)
        return {
            "record_id": record_id,
            "place_id": place_id,
            "scraped_at": time,
            "title": title,
        }

    def after(*records: dict) -> list[tuple]:
        append_input_file(tmp_path, "places_raw", list(records))
        stream = stream_input(spark, str(tmp_path), "places_raw")
        stored = tables.maintain_current_places(stream, lake)
        days = stored.selectExpr(
            "place_id", "name", "day(first_seen)", "day(last_seen)"
        )
        return sorted(collect_rows(days))

    assert after(sighting(1, None, 1, "no id")) == []
    first = [
        sighting(5, "a", 2, "A"),
        sighting(6, "b", 2, "B"),
        sighting(7, "", None, "untimed"),
    ]
    assert after(*first * 2) == [
        ("", "untimed", None, None),
        ("a", "A", 2, 2),
        ("b", "B", 2, 2),
    ]
    late = [sighting(9, "a", 1, "older"), sighting(4, "a", 2, "smaller id")]
    late += [sighting(8, "b", 2, None), sighting(2, "", 3, "timed")]
    assert (
        after(*late)
        == after()
        == [("", "timed", 3, 3), ("a", "A", 1, 2), ("b", None, 2, 2)]
    )
    assert not list(Path(lake.path("checkpoints")).glob("*/state"))


def make_response(response_id: int, day: int, *records: tuple) -> dict:
    fields = [
        dict(zip(("countryiso3code", "date", "value"), record)) for record in records
    ]
    body = json.dumps([{}, fields])
    return {
        "response_id": response_id,
        "fetched_at": datetime(2025, 3, day),
        "body": body,
    }


def test_late_and_tied_responses_are_settled_without_a_state_store(
    spark, lake, tmp_path
):
    def after(*responses: dict) -> list[tuple]:
        append_input_file(tmp_path, "wdi_responses", fill_required_columns(responses))
        stream = stream_input(spark, str(tmp_path), "wdi_responses")
        stored = tables.maintain_latest_observations(stream, lake)
        return sorted(collect_rows(stored.select("country_code", "value")))

    assert (
        after(make_response(1, 1, (None, "2020", 1), ("A", None, 1)), {"body": None})
        == []
    )
    first = make_response(
        5, 2, ("A", "2020", 1), ("A", "2020", 2), ("B", "2020", 3), ("", "2020", 4)
    )
    assert after(first, first) == [("", 4), ("A", 1), ("B", 3)]
    older = make_response(9, 1, ("A", "2020", 5))
    smaller_id = make_response(4, 2, ("A", "2020", 6))
    greater_id = make_response(
        6, 2, ("B", "2020", 7), ("A", "2020", None), ("", "2020", "8")
    )
    assert after(older, smaller_id, greater_id) == [("", 4), ("A", 1), ("B", 7)]
    assert not list(Path(lake.path("checkpoints")).glob("*/state"))


def test_revisions_do_not_decode_the_nested_objects_of_a_record(
    spark, lake, tmp_path, capsys
):
    # Made-up pages whose nested objects have odd shapes; the second also repeats a key.
    odd = '"date": 2020, "country": 7, "indicator": [{}], "value": 1.5'
    bodies = [f'[{{}}, [3, {{"countryiso3code": "A", {odd}}}, null]]']
    bodies += [f'[{{}}, [{{"countryiso3code": "B", "country": null, {odd}}}]]']
    append_input_file(
        tmp_path,
        "wdi_responses",
        fill_required_columns({"body": body} for body in bodies),
    )
    stream = stream_input(spark, str(tmp_path), "wdi_responses")
    with (
        scoped_settings(spark, {"spark.sql.variant.allowDuplicateKeys": "false"}),
        patch.object(tables, "on_changes", wraps=tables.on_changes) as writer,
    ):
        stored = tables.maintain_latest_observations(stream, lake)
    assert_rows_equal(
        stored.select("country_code", "year", "value"), [(c, "2020", 1.5) for c in "AB"]
    )
    writer.call_args.args[0].explain()
    plan = capsys.readouterr().out
    assert "StructField(date," in plan and "StructField(country," not in plan


def test_stored_observations_without_their_origin_are_kept_and_revised(
    spark, lake, tmp_path
):
    key = ["country_code", "year", "indicator_name"]
    schema = (
        "country_code string, year string, indicator_name string, value double,"
        " fetched_at timestamp_ntz"
    )
    earlier = [
        (code, "2020", "GDP_Per_Capita", 1.0, datetime(2025, 3, 2)) for code in "ABC"
    ]
    lake.versioned("latest_observations", schema, key).upsert(
        make_df(spark, schema, earlier)
    )
    landed = [
        make_response(1, 1, ("A", "2020", 2)),
        make_response(2, 3, ("B", "2020", 3)),
    ]
    append_input_file(tmp_path, "wdi_responses", fill_required_columns(landed))
    stream = stream_input(spark, str(tmp_path), "wdi_responses")
    stored = tables.maintain_latest_observations(stream, lake)
    assert_rows_equal(
        stored.select("country_code", "value"), [("A", 1.0), ("B", 3.0), ("C", 1.0)]
    )


def test_a_late_file_updates_its_date_and_keeps_the_identity(spark, lake, tmp_path):
    def after(attempt: int, score: int):
        file = {"attempt": attempt, "body": f'[{{"totalScore": {score}}}]'}
        append_input_file(tmp_path, "place_files", fill_required_columns([file]))
        files = stream_input(spark, str(tmp_path), "place_files")
        (row,) = tables.maintain_daily_metrics(files, lake).collect()
        return row

    first = after(attempt=2, score=4)
    second = after(attempt=2, score=5)
    assert second[:-1] == (first.id, date(2025, 3, 1), 4.5, 2, 2, first.created_at)
    assert second.updated_at > first.updated_at
    assert after(attempt=1, score=1) == second


def test_rejected_orders_are_quarantined_once_even_without_any_product(
    spark, lake, tmp_path
):
    orders = [
        {"product_id": "p1", "order_date": "2024-01-01", "quantity": n}
        for n in ("1", "two")
    ]
    append_input_file(tmp_path, "raw_orders", fill_required_columns(orders))
    stream = stream_input(spark, str(tmp_path), "raw_orders")
    for _ in range(2):
        sales = tables.maintain_daily_sales(
            stream, make_input_df(spark, "raw_products"), lake
        )
    assert sales.isEmpty()
    assert collect_rows(lake.quarantined("arriving_orders").select("quantity")) == [
        ("two",)
    ]


def test_real_uploads_are_staged_archived_and_loaded(
    spark, lake, tmp_path, stop_at_next_commit
):
    # A made-up review; the second upload is cut off on purpose.
    body = '[{"reviews": [{"name": "Ann", "stars": 5}]}]'
    store = tmp_path / "store"
    (store / "raw").mkdir(parents=True)
    for name, text in {
        "raw/a.json": body,
        "raw/b.json": body[:9],
        "raw/c.json": "[{}]",
    }.items():
        (store / name).write_text(text)

    def catch_up():
        arrivals.process_upload_folder(str(store), lake, folder_per_file=True)

    def load() -> int:
        return load_flattened_reviews(arrivals.read_staged_reviews(lake), lake).report[
            "appended"
        ]

    catch_up()
    (staged,) = Path(lake.path("staging")).rglob("part-*.csv")
    assert (
        "transformed_a_" in str(staged)
        and staged.read_text() == "author_name,rating\nAnn,5\n"
    )
    assert collect_rows(arrivals.read_archived_files(lake).drop("file_id")) == [
        ("processed/a.json", body)
    ]

    for name in ("raw/d.json", "e.json"):
        (store / name).write_text(body)
    with stop_at_next_commit():
        catch_up()
    assert load() == 1
    catch_up()
    assert [load(), load()] == [1, 0]
    assert_rows_equal(
        arrivals.read_file_ledger(lake).select("final_name", "status"),
        [
            ("processed/a.json", "archived"),
            ("raw/b.json", "failed"),
            ("raw/c.json", "no_reviews"),
            ("processed/d.json", "archived"),
            ("e.json", "ignored"),
        ],
    )


def test_every_upload_to_a_reused_name_counts_and_a_rerun_replaces_its_date(
    lake, tmp_path
):
    day = tmp_path / "a store" / "raw" / "2025-03-01"
    day.mkdir(parents=True)

    def after(second: int, **scores: int | None) -> tuple:
        for name, score in scores.items():
            upload = day / f"{name} 100%.json"
            upload.write_text(
                json.dumps([{"totalScore": score, "reviews": [{}]}]) if score else ""
            )
            os.utime(upload, (second, second))
        result = arrivals.process_upload_folder(str(tmp_path / "a store"), lake)
        (metric,) = collect_rows(
            read_metrics(lake).select("metric_date", *MEASURES[:2])
        )
        assert metric[0] == date(2025, 3, 1)
        return result.report["uploads"], result.rows.count(), *metric[1:]

    assert after(100, a=4, b=5, empty=None) == (3, 3, 4.5, 2)
    assert after(200) == (0, 3, 4.5, 2)
    assert after(50, a=4) == (1, 4, 4.0, 1)
    assert after(400, empty=None) == (1, 5, 4.0, 1)
    assert arrivals.read_staged_reviews(lake).count() == 3


def test_a_watched_folder_is_processed_again_and_again(lake):
    runs = [None, None, OSError("enough")]
    with patch.object(arrivals, "process_upload_folder", side_effect=runs) as process:
        with pytest.raises(Exception, match="enough"):
            arrivals.watch_upload_folder("store", lake, "10 milliseconds")
    assert process.call_count == 3


def test_a_mistyped_location_is_an_error_and_not_an_idle_stream(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        stream_input(spark, str(tmp_path), "raw_orders")


def test_a_failing_stream_stops_the_ones_that_would_run_for_ever(
    spark, lake, awkward_dir
):
    is_running = threading.Event()

    def fail(*_):
        assert is_running.wait(60)
        raise OSError("sink is gone")

    source = stream_input(spark, awkward_dir, "raw_products")
    writers = {
        "healthy": source.writeStream.foreachBatch(lambda *_: is_running.set()),
        "failing": source.writeStream.foreachBatch(fail),
    }
    with pytest.raises(Exception, match="sink is gone"):
        run_streams(lake, writers, every="1 second")
    assert spark.streams.active == []
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None

"""Tests for the daily rating metric job and the metrics table."""

import json
from datetime import date, datetime
from itertools import permutations

from pyspark.sql.functions import col

from feedmill.functions.times import timestamp_ntz_literal
from feedmill.plans.metrics.jobs import update_daily_metrics
from feedmill.plans.metrics.scores import (
    SCORE_OVERFLOW_REASON,
    NO_PLACES_REASON,
    NO_SCORES_REASON,
    summarize_runs,
)
from feedmill.plans.metrics.sql import STORED_METRICS
from feedmill.plans.metrics.table import upsert_loads, read_metrics
from feedmill.sources.inputs import read_input
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    make_input_df,
    collect_rows,
)

MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)
NOON, EVENING, NIGHT = (datetime(2025, 3, 4, hour) for hour in (12, 18, 23))


def make_upload(scores, attempt=1, run_date=MONDAY) -> dict:
    body = json.dumps([{"totalScore": score} for score in scores])
    return {"run_date": run_date, "attempt": attempt, "body": body}


def test_summarize_runs_computes_rating_counts_and_average(spark):
    cases = [
        ([4.5, 4.7, 4.2, None], (4, 3, 3, 4.47, None)),
        ([4.0, 0, None, "4.5"], (4, 2, 3, 2.0, None)),
        ([4.0, 4.25], (2, 2, 2, 4.12, None)),
        ([1e30, 3e30], (2, 2, 2, 2e30, None)),
        *[
            (list(scores), (3, 3, 3, 1.5, None))
            for scores in permutations([1e17, 4.5, -1e17])
        ],
        ([-1e25, -4.25, 1e25, -0.25], (4, 4, 4, -1.12, None)),
        ([4.0, 1e300], (2, 2, 0, None, SCORE_OVERFLOW_REASON)),
        (["4.5", True, False], (3, 2, 0, None, NO_SCORES_REASON)),
        ([], (0, 0, 0, None, NO_PLACES_REASON)),
    ]
    files = [make_upload(scores, attempt) for attempt, (scores, _) in enumerate(cases)]
    expected = [
        (MONDAY, attempt, *summary) for attempt, (_, summary) in enumerate(cases)
    ]
    assert_rows_equal(
        summarize_runs(make_input_df(spark, "place_files", files)), expected
    )


def test_rerun_updates_metric_and_preserves_id_and_creation_time(spark, lake):
    def run_job(now, *files):
        files_df = make_input_df(
            spark, "place_files", [*files, make_upload([1], run_date=TUESDAY)]
        )
        return update_daily_metrics(files_df, lake, [MONDAY], now)

    (initial_row,) = run_job(NOON, make_upload([4]), make_upload([5])).rows.collect()
    assert initial_row[1:] == (MONDAY, 4.5, 2, 2, NOON, NOON)

    rerun_result = run_job(
        EVENING, make_upload([3], attempt=2), make_upload(["unusable"], attempt=3)
    )
    assert collect_rows(rerun_result.rows) == [
        (initial_row.id, MONDAY, 3.0, 1, 1, NOON, EVENING)
    ]
    assert rerun_result.report == {
        "runs": 2,
        "runs_without_metric": 1,
        "dates_stored": 1,
    }
    assert lake.quarantined("crawl_runs").first().attempt == 3

    assert collect_rows(
        run_job(NIGHT, make_upload([4]), make_upload([5])).rows
    ) == collect_rows(rerun_result.rows)


def test_upsert_overwrites_with_nulls_and_recovers_from_interrupted_commit(
    spark, lake, stop_at_next_commit
):
    def merge(**load):
        return upsert_loads(make_input_df(spark, "metric_loads", [load]), lake)

    merge(loaded_at=NOON, average_rating=4.0, total_places=9, places_with_rating=8)
    merge(loaded_at=NOON, metric_date=MONDAY, average_rating=1.0)
    initial_row = read_metrics(lake, on=TUESDAY).first()
    with stop_at_next_commit():
        merge(loaded_at=EVENING, average_rating=4.2)
    assert read_metrics(lake, on=TUESDAY).collect() == [initial_row]

    assert merge(loaded_at=EVENING, average_rating=4.2) == 1
    assert merge(loaded_at=NIGHT, total_places=1) == 0
    expected_row = (initial_row.id, TUESDAY, 4.2, None, None, NOON, EVENING)
    assert collect_rows(read_metrics(lake, on=TUESDAY)) == [expected_row]


def test_batched_upserts_are_idempotent_and_match_sql(spark, lake, sample_dir):
    loads_df = read_input(spark, sample_dir, "metric_loads")
    cutoffs = [datetime(2024, 6, 1), datetime(2025, 2, 20, 6, 30)]
    batch_index = sum(
        (col("loaded_at") >= timestamp_ntz_literal(cutoff)).cast("int")
        for cutoff in cutoffs
    )
    changed_counts = [
        upsert_loads(loads_df.filter(batch_index == n), lake) for n in (0, 1, 1, 2, 0)
    ]
    assert [count > 0 for count in changed_counts] == [True, True, False, True, False]
    assert_matches_sql(read_metrics(lake), STORED_METRICS, sample_dir)

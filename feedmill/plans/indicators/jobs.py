"""Indicator jobs, one per lake zone, and the refresh pipeline that chains them.

Each zone is a directory of CSV files with headers. A job returns the data it just wrote, so
downstream jobs never read stale files from an earlier run. Within a refresh, data is passed
between stages as Parquet, which, unlike these CSV files, supports splitting and pruning.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    size,
    struct,
)

from feedmill import storage
from feedmill.operators.columns import column
from feedmill.operators.features import UNKNOWN_LABEL, Formula, write_with_formulas
from feedmill.operators.joins import (
    LEFT_ROWS,
    RIGHT_ROWS,
    filter_allowed_values,
    filter_one_to_one_matches,
    require_one_to_one,
)
from feedmill.plans.indicators import panels, responses
from feedmill.plans.indicators.rules import Rules
from feedmill.running import (
    JobResult,
    cached,
    finish_job,
    log,
    observe_metrics,
    pinned,
    pinned_with,
    release,
    run_concurrently,
)
from feedmill.sinks.files import export_csv, write_csv
from feedmill.sinks.lake import Lake
from feedmill.sources.csv import read_csv
from feedmill.sources.inputs import add_line_numbers

CURATED_TABLE = "indicators"

# Takes (rows, lake, zone, name), writes the rows and returns (downstream DataFrame, row count).
PanelWriter = Callable[[DataFrame, Lake, str, str], tuple[DataFrame, int]]


def _write_panel(
    rows: DataFrame, lake: Lake, zone: str, name: str
) -> tuple[DataFrame, int]:
    return export_csv(rows, lake.path(zone, name), keep_empty_text=True)


def _materialize_and_write_panel(
    rows: DataFrame, lake: Lake, zone: str, name: str
) -> tuple[DataFrame, int]:
    materialized_df = pinned(rows)
    return materialized_df, write_csv(materialized_df, lake.path(zone, name))


def read_panel(lake: Lake, zone: str, name: str) -> DataFrame:
    """Read a cleaned or merged panel from CSV, taking the indicator columns from the header.

    Raises ``FileNotFoundError`` if the panel does not exist.
    """
    path = lake.path(zone, name)
    if not storage.exists(lake.spark, path):
        raise FileNotFoundError(f"There is no panel at {path}.")
    return panels.cast_panel(read_csv(lake.spark, path, keep_empty_text=True))


def _quarantine_responses(decoded_df: DataFrame, lake: Lake, feed: str) -> int:
    invalid_df = decoded_df.filter(col("status") != "ok").select(
        "response_id", "status_code", "status"
    )
    return lake.quarantine(f"{feed}_responses", invalid_df)


def ingest_hdi(
    responses_df: DataFrame, lake: Lake, writer: PanelWriter = _write_panel
) -> JobResult:
    """Decode landed HDI responses into ``raw/hdi`` and record invalid ones in quarantine."""
    with cached(responses.decode_hdi(responses_df)) as decoded_df:
        (output_df, row_count), invalid_count = run_concurrently(
            lake.spark,
            lambda: writer(
                responses.extract_hdi_observations(decoded_df), lake, "raw", "hdi"
            ),
            lambda: _quarantine_responses(decoded_df, lake, "hdi"),
        )
    return finish_job(
        "ingest_hdi", output_df, rows=row_count, unusable_responses=invalid_count
    )


def ingest_wdi(
    responses_df: DataFrame,
    countries: DataFrame | Sequence[str],
    lake: Lake,
    writer: PanelWriter = _write_panel,
) -> JobResult:
    """Decode landed WDI pages into ``raw/wdi``, keeping only the given country codes.

    If no records can be parsed, the raw zone is left unchanged and the result is empty.
    """
    with cached(responses.decode_wdi(responses_df).drop("paging")) as decoded_df:
        invalid_count = _quarantine_responses(decoded_df, lake, "wdi")
        observations_df = responses.extract_wdi_observations(decoded_df)
        if observations_df.isEmpty():
            log.warning("No WDI record was parsed; the raw zone is left as it was.")
            output_df, row_count = observations_df.limit(0), 0
        else:
            filtered_df = filter_allowed_values(
                observations_df, "country_code", countries
            )
            output_df, row_count = writer(filtered_df, lake, "raw", "wdi")
    return finish_job(
        "ingest_wdi", output_df, rows=row_count, unusable_responses=invalid_count
    )


def _write_cleaned_panel(
    packed_df: DataFrame,
    values: Sequence[str],
    lake: Lake,
    feed: str,
    rules: Rules,
    writer: PanelWriter,
) -> JobResult:
    """Unpack a panel and write it to the cleaned zone.

    The input needs a ``cells`` array, plus a ``filled`` array if interpolation is enabled. Null
    counts before and after cleaning are collected as observed metrics during the write.
    """
    output_col = "filled" if rules.interpolates else "cells"
    is_complete = col("year").isNotNull() & (
        size(array_compact("cells")) == len(values)
    )
    row_filter = lit(True) if rules.interpolates else is_complete

    def count_nulls(array_col: str) -> Column:
        fields = [
            *panels.ID_COLUMNS,
            *(f"{array_col}[{i}]" for i in range(len(values))),
        ]
        return expr(
            f"array({', '.join(f'count(*) - count({field})' for field in fields)})"
        )

    df, input_metrics = observe_metrics(
        packed_df, rows=count("*"), nulls=count_nulls("cells")
    )
    df, output_metrics = observe_metrics(
        df.filter(row_filter), nulls=count_nulls(output_col)
    )
    output_df, row_count = writer(
        panels.unpack_panel(df, values, output_col), lake, "cleaned", feed
    )
    column_names = [*panels.ID_COLUMNS, *values]
    return finish_job(
        f"clean_{feed}",
        output_df,
        rows=row_count,
        rows_removed=input_metrics.get["rows"] - row_count,
        nulls_before=dict(zip(column_names, input_metrics.get["nulls"])),
        nulls_after=dict(zip(column_names, output_metrics.get["nulls"])),
    )


def clean_hdi(
    hdi_raw: DataFrame,
    lake: Lake,
    rules: Rules = Rules(),
    writer: PanelWriter = _write_panel,
) -> JobResult:
    """Pivot and cast the raw HDI feed, handle missing values and write ``cleaned/hdi``."""
    value_cols = list(panels.HDI_COLUMNS.values())
    packed_df = panels.pivot_hdi(hdi_raw).withColumn("cells", array(*value_cols))
    if rules.interpolates:
        packed_df = panels.interpolate_gaps(packed_df, value_cols).withColumn(
            "filled", array(*value_cols)
        )
    return _write_cleaned_panel(packed_df, value_cols, lake, "hdi", rules, writer)


def clean_wdi(
    wdi_raw: DataFrame,
    lake: Lake,
    rules: Rules = Rules(),
    columns: Mapping[str, str] | None = None,
    writer: PanelWriter = _write_panel,
) -> JobResult:
    """Pivot and cast the raw WDI feed, handle missing values and write ``cleaned/wdi``.

    ``columns`` defaults to every indicator in the feed. Indicators are only unpacked into columns
    at write time, so their number and names are unrestricted.
    """
    if columns is None:
        columns = panels.find_wdi_columns(wdi_raw)
    packed_df = panels.pack_wdi(wdi_raw, list(columns))
    if rules.interpolates:
        packed_df = panels.interpolate_packed_gaps(packed_df)
    return _write_cleaned_panel(
        packed_df, list(columns.values()), lake, "wdi", rules, writer
    )


def _validate_and_merge(
    aligned_df: DataFrame, lake: Lake, strict: bool
) -> tuple[DataFrame, dict]:
    """Quarantine all duplicate keys in both panels and return the one-to-one join and metrics."""
    aligned_df, metrics = pinned_with(
        aligned_df,
        hdi_rows=coalesce(F.sum(LEFT_ROWS), lit(0)),
        wdi_rows=coalesce(F.sum(RIGHT_ROWS), lit(0)),
        rows=count_if((col(LEFT_ROWS) == 1) & (col(RIGHT_ROWS) == 1)),
    )
    duplicate_count = lake.quarantine(
        "repeated_keys", panels.repeated_country_years(aligned_df)
    )
    if strict:
        require_one_to_one(lake.quarantined("repeated_keys"))
    if not metrics["rows"]:
        log.warning("The HDI and WDI panels have no country-year in common.")
    return filter_one_to_one_matches(aligned_df), {
        **metrics,
        "repeated_keys": duplicate_count,
    }


def integrate(lake: Lake, rules: Rules = Rules()) -> JobResult:
    """Join the two panels in the cleaned zone one-to-one and write ``merged/indicators``."""
    hdi_df, wdi_df = (read_panel(lake, "cleaned", feed) for feed in panels.FEEDS)
    merged_df, metrics = _validate_and_merge(
        panels.align_panels(hdi_df, wdi_df), lake, rules.strict
    )
    output_df, _ = _write_panel(merged_df, lake, "merged", "indicators")
    return finish_job("integrate", output_df, **metrics)


def _publish(panel_df: DataFrame, lake: Lake) -> tuple[DataFrame, int]:
    """Replace the curated table, then export it to the curated zone as CSV."""
    lake.replace_table(CURATED_TABLE, panel_df)
    return _write_panel(lake.table(CURATED_TABLE), lake, "curated", "indicators")


def derive(merged: DataFrame, lake: Lake, formulas: Sequence[Formula]) -> JobResult:
    """Add the formulas' derived columns to a merged panel and publish it as the curated table."""
    target_cols = [formula.target for formula in formulas if formula.is_complete]

    def publish(enriched_df: DataFrame) -> tuple[DataFrame, int, dict]:
        enriched_df, metrics = observe_metrics(
            enriched_df,
            values=struct(*[count(column(target)) for target in target_cols]),
        )
        return *_publish(enriched_df, lake), dict(
            zip(target_cols, metrics.get["values"])
        )

    (output_df, row_count, non_null_counts), failed_formulas = write_with_formulas(
        merged, formulas, publish
    )
    return finish_job(
        "derive",
        output_df,
        rows=row_count,
        failed_formulas=failed_formulas,
        values=non_null_counts,
    )


def categorize_in_place(
    lake: Lake, rules: Rules = Rules(), table: str = CURATED_TABLE
) -> JobResult:
    """Add development level labels to a panel table and overwrite it in place.

    The existing data stays readable until the new data is fully written. For the curated table,
    the CSV export is also refreshed.
    """
    labels = dict.fromkeys([*(level.label for level in rules.levels), UNKNOWN_LABEL])
    labeled_df, metrics = observe_metrics(
        panels.with_hdi_level(lake.table(table), rules),
        levels=struct(*[count_if(col("hdi_level") == label) for label in labels]),
    )
    if table == CURATED_TABLE:
        _publish(labeled_df, lake)
    else:
        lake.replace_table(table, labeled_df)
    level_counts = dict(zip(labels, metrics.get["levels"]))
    return finish_job(
        "categorize_in_place", lake.table(table), rows_per_level=level_counts
    )


def _publish_curated(aligned_df: DataFrame, lake: Lake, rules: Rules) -> JobResult:
    merged_df, metrics = _validate_and_merge(aligned_df, lake, rules.strict)
    (output_df, _), failed_formulas = write_with_formulas(
        merged_df,
        rules.formulas,
        lambda df: _publish(panels.with_hdi_level(df, rules), lake),
    )
    return finish_job("curate", output_df, **metrics, failed_formulas=failed_formulas)


def curate(
    hdi_raw: DataFrame, wdi_raw: DataFrame, lake: Lake, rules: Rules = Rules()
) -> JobResult:
    """Go from both raw feeds straight to ``curated/indicators`` and the ``indicators`` table."""
    return _publish_curated(panels.align_feeds(hdi_raw, wdi_raw, rules), lake, rules)


def refresh(
    hdi_responses_df: DataFrame,
    wdi_responses_df: DataFrame,
    countries: DataFrame | Sequence[str],
    lake: Lake,
    rules: Rules = Rules(),
) -> JobResult:
    """Process the HDI and WDI responses through the raw, cleaned and curated zones.

    A failed stage stops all downstream stages. So does an empty feed, which is treated as an
    outage to avoid emptying the curated zone: the report's ``passed`` is then false and the
    result is empty. Every stage overwrites its output, so an interrupted run is safe to rerun.
    """
    hdi_result, wdi_result = run_concurrently(
        lake.spark,
        lambda: ingest_hdi(hdi_responses_df, lake, _materialize_and_write_panel),
        lambda: ingest_wdi(
            wdi_responses_df, countries, lake, _materialize_and_write_panel
        ),
    )
    reports = {"raw_hdi": hdi_result.report, "raw_wdi": wdi_result.report}
    hdi_raw = add_line_numbers(hdi_result.rows)
    wdi_raw = add_line_numbers(wdi_result.rows)
    if not (hdi_result.report["rows"] and wdi_result.report["rows"]):
        log.error(
            "A feed has no rows; the cleaned and curated zones are left as they were."
        )
        empty_df = panels.build_curated_panel(hdi_raw.limit(0), wdi_raw.limit(0), rules)
        return finish_job("refresh", empty_df, passed=False, stages=reports)

    ingested_dfs = [hdi_result.rows, wdi_result.rows]
    hdi_result, wdi_result = run_concurrently(
        lake.spark,
        lambda: clean_hdi(hdi_raw, lake, rules, _materialize_and_write_panel),
        lambda: clean_wdi(
            wdi_raw, lake, rules, panels.WDI_COLUMNS, _materialize_and_write_panel
        ),
    )
    curated_result = _publish_curated(
        panels.align_panels(hdi_result.rows, wdi_result.rows), lake, rules
    )
    release(*ingested_dfs, hdi_result.rows, wdi_result.rows)
    reports |= {
        "cleaned_hdi": hdi_result.report,
        "cleaned_wdi": wdi_result.report,
        "curated": curated_result.report,
    }
    return finish_job("refresh", curated_result.rows, passed=True, stages=reports)

"""Test the lake zone outputs, reports and failure handling of the indicator jobs."""

from itertools import product
from pathlib import Path
from unittest.mock import patch

import pytest

from feedmill.operators.features import Band, Formula
from feedmill.plans.indicators import audits, jobs, panels
from feedmill.plans.indicators.rules import INTERPOLATE, Rules
from feedmill.running import DataError
from feedmill.sources.inputs import read_input
from tests.support import assert_rows_equal, make_df, make_input_df, collect_rows


@pytest.fixture
def feeds(spark, awkward_dir):
    return [read_input(spark, awkward_dir, table) for table in ("hdi_raw", "wdi_raw")]


@pytest.fixture
def landed(spark, awkward_dir):
    tables = ("hdi_responses", "wdi_responses", "tracked_countries")
    return [read_input(spark, awkward_dir, table) for table in tables]


def make_hdi_feed(spark, *observations):
    columns = ("country_iso_code", "country", "year", "indicator_code", "value")
    rows = [
        dict(zip(columns, ("AAA", "Aland", *observation)))
        for observation in observations
    ]
    return make_input_df(spark, "hdi_raw", rows)


def test_rules_load_from_settings_file(tmp_path):
    settings_path = tmp_path / "settings.yaml"
    settings_path.write_text(
        "missing_values: interpolate\n"
        "unrelated: 1\n"
        "feature_engineering: [{target_col: half, formula: hdi_value / 2}, {target_col: later}]\n"
        "hdi_rules: [{label: Top, max_value: 1}, {}]\n"
    )
    assert Rules.from_file(str(settings_path)) == Rules(
        formulas=[Formula("half", "hdi_value / 2"), Formula("later", None)],
        levels=[Band("Top", 1.0), Band("Unknown", 0.0)],
        missing_values=INTERPOLATE,
    )
    with pytest.raises(ValueError, match="missing_values"):
        Rules(missing_values="guess")


def test_clean_hdi_reports_null_counts_and_overwrites_cleaned_zone(spark, lake):
    raw_df = make_hdi_feed(
        spark, ("2000", "hdi", "0.5"), ("2000", "le", "70"), ("soon", "le", "71")
    )
    nulls_before = dict(
        zip([*panels.ID_COLUMNS, *panels.HDI_COLUMNS.values()], [0, 0, 1, 1, 0, 2])
    )
    assert jobs.clean_hdi(raw_df, lake, Rules(missing_values=INTERPOLATE)).report == {
        "rows": 2,
        "rows_removed": 0,
        "nulls_before": nulls_before,
        "nulls_after": {**nulls_before, "hdi_value": 0},
    }
    report = jobs.clean_hdi(raw_df, lake).report
    assert (report["rows"], report["rows_removed"], report["nulls_before"]) == (
        0,
        2,
        nulls_before,
    )
    assert jobs.read_panel(lake, "cleaned", "hdi").isEmpty()


def test_clean_wdi_pivots_all_indicators_into_sorted_columns(feeds, lake):
    jobs.clean_wdi(feeds[1], lake)
    assert jobs.read_panel(lake, "cleaned", "wdi").columns == [
        *panels.ID_COLUMNS,
        "_",
        "FDI_Net_Inflows",
        "GDP_Per_Capita",
        "Trade, est. (% of `output`)",
        "Year_",
        "gdp_per_capita_",
    ]


def test_interpolates_hundreds_of_indicators_with_arbitrary_names(spark, lake):
    names = [
        "_at",
        "_year",
        "_slice",
        "_spelling",
        "cells",
        "filled",
        *map(str, range(400)),
    ]
    country = {"country_code": "A", "country_name": "Aland"}
    rows = [{**country, "year": "2001", "indicator_name": "0", "value": 15.0}]
    for name, (year, value) in product(names, [("2000", 10.0), ("2002", 20.0)]):
        rows.append({**country, "year": year, "indicator_name": name, "value": value})
    raw_df = make_input_df(spark, "wdi_raw", rows)
    result = jobs.clean_wdi(raw_df, lake, Rules(missing_values=INTERPOLATE))
    assert result.rows.columns[3:] == sorted(names)
    expected = [
        ("A", "Aland", 2000 + n, *[10.0 + 5 * n] * len(names)) for n in range(3)
    ]
    assert_rows_equal(result.rows, expected)
    assert (
        result.report["nulls_before"]["_at"],
        result.report["nulls_after"]["_at"],
    ) == (1, 0)


def test_formula_failing_on_any_row_yields_nulls_and_is_reported(spark, lake):
    merged_df = make_df(spark, "name string, x double", [("12", 1.0), ("Aland", 0.0)])
    formulas = [
        Formula("a", "1 / x"),
        Formula("b", "to_number(name, '99')"),
        Formula("c", "a + 1"),
    ]
    with patch.object(
        spark.conf, "set", side_effect=AssertionError("a setting was changed")
    ):
        result = jobs.derive(merged_df, lake, formulas)
    assert result.report["failed_formulas"] == formulas[1:2]
    assert_rows_equal(
        result.rows.drop("name", "x"), [(1.0, None, 2.0), (None, None, None)]
    )
    with pytest.raises(Exception, match="lost"):
        jobs.derive(
            merged_df.selectExpr("double(raise_error('lost')) AS x"), lake, formulas[:1]
        )


def test_integrate_normalizes_join_keys_in_external_files(lake, caplog):
    def write_cleaned_csv(feed: str, content: str) -> None:
        feed_dir = Path(lake.path("cleaned", feed))
        feed_dir.mkdir(parents=True, exist_ok=True)
        (feed_dir / "panel.csv").write_text(content)

    write_cleaned_csv(
        "hdi",
        "Country_Code,Country_Name,Year,HDI_Value\n a b ,Aland,2000.0,0.5\nAB,Bay,2000,1",
    )
    with pytest.raises(FileNotFoundError, match="wdi"):
        jobs.integrate(lake)

    write_cleaned_csv(
        "wdi",
        "Year,Country_Name,Country_Code,GDP\n2000,Elsewhere,A B,7\n1,,C,1\n1,,c,2\n",
    )
    result = jobs.integrate(lake)
    assert collect_rows(result.rows) == [("A B", "Aland", 2000, 0.5, 7.0)]
    assert result.report == {
        "hdi_rows": 2,
        "wdi_rows": 3,
        "rows": 1,
        "repeated_keys": 1,
    }

    write_cleaned_csv("wdi", "Country_Code,Year,GDP\n")
    assert jobs.integrate(lake).rows.isEmpty()
    assert "no country-year in common" in caplog.text


def test_strict_mode_quarantines_duplicate_keys_and_publishes_nothing(feeds, lake):
    with pytest.raises(DataError, match="CCC"):
        jobs.curate(*feeds, lake, Rules(strict=True))
    duplicate_keys = [("hdi", "CCC", 2001, 2), ("wdi", "CCC", 2002, 2)]
    assert_rows_equal(lake.quarantined("repeated_keys"), duplicate_keys)
    assert not Path(lake.path("curated")).exists() and lake.table_names() == []
    with pytest.raises(DataError):
        audits.find_cardinality_violations(*feeds, strict=True)


def test_derived_columns_and_levels_are_published_to_table_and_csv(spark, lake):
    merged_df = make_df(spark, "hdi_value double", [(0.0,), (0.5,), (0.8,)])
    assert jobs.derive(merged_df, lake, []).rows.columns == ["hdi_value"]

    formulas = [Formula("inverse", "1 / hdi_value"), Formula("broken", "nothing")]
    assert jobs.derive(merged_df, lake, formulas).report == {
        "rows": 3,
        "failed_formulas": formulas[1:],
        "values": {"inverse": 2, "broken": 0},
    }
    jobs.categorize_in_place(lake, Rules(levels=[Band("Stale", 9)]))
    result = jobs.categorize_in_place(lake)
    expected_counts = {"Low": 2, "Medium": 0, "High": 0, "Very High": 1, "Unknown": 0}
    assert result.report == {"rows_per_level": expected_counts}
    csv_df = spark.read.csv(
        lake.path("curated", "indicators"), result.rows.schema, header=True
    )
    expected = [
        (0.0, None, None, "Low"),
        (0.5, 2.0, None, "Low"),
        (0.8, 1.25, None, "Very High"),
    ]
    assert_rows_equal(lake.table("indicators"), expected)
    assert_rows_equal(csv_df, expected)


def test_categorize_in_place_is_atomic_and_defaults_to_unknown_without_rules_or_values(
    spark, lake, stop_at_next_commit
):
    for column, rules in (("hdi_value", Rules(levels=[])), ("other", Rules())):
        lake.replace_table("panel", make_df(spark, f"{column} double", [(0.6,)]))
        with stop_at_next_commit():
            jobs.categorize_in_place(lake, rules, "panel")
        assert collect_rows(lake.table("panel")) == [(0.6,)]
        assert collect_rows(jobs.categorize_in_place(lake, rules, "panel").rows) == [
            (0.6, "Unknown")
        ]


def test_invalid_responses_are_quarantined_with_reason(landed, lake):
    hdi_df, wdi_df, countries_df = landed
    assert jobs.ingest_hdi(hdi_df, lake).report["unusable_responses"] == 6
    assert jobs.ingest_wdi(wdi_df, countries_df, lake).report["unusable_responses"] == 9
    reason_counts = [("failed", 1), ("missing", 1), ("malformed", 3), ("not_array", 1)]
    assert_rows_equal(
        lake.quarantined("hdi_responses").groupBy("status").count(), reason_counts
    )
    wdi_counts_df = lake.quarantined("wdi_responses").groupBy("status").count()
    assert_rows_equal(wdi_counts_df, [*reason_counts, ("no_records", 3)])


def test_refresh_stops_at_failed_stage_and_never_reads_stale_files(landed, lake):
    hdi_df, wdi_df, countries_df = landed
    with patch.object(jobs, "clean_wdi", side_effect=OSError("lost")), pytest.raises(
        OSError
    ):
        jobs.refresh(*landed, lake)
    assert not Path(lake.path("curated")).exists()

    retry_result = jobs.refresh(*landed, lake)
    zones = ["raw/hdi", "raw/wdi", "cleaned/hdi", "cleaned/wdi", "curated/indicators"]

    def count_stored_rows(zone: str) -> int:
        return jobs.read_panel(lake, *zone.split("/")).count()

    counts = [stage["rows"] for stage in retry_result.report["stages"].values()]
    assert counts == list(map(count_stored_rows, zones)) and all(counts)

    empty_result = jobs.refresh(
        hdi_df, wdi_df.filter("status_code <> 200"), countries_df, lake
    )
    assert empty_result.rows.isEmpty() and not empty_result.report["passed"]
    assert counts == list(map(count_stored_rows, zones))

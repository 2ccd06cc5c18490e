"""Run the indicator jobs and reports on a directory of input tables. Jobs use a scratch lake."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from feedmill.operators.features import Formula
from feedmill.operators.joins import filter_one_to_one_matches
from feedmill.operators.profile import count_labels
from feedmill.plans.indicators import (
    audits,
    imputation,
    jobs,
    models,
    panels,
    reports,
    responses,
)
from feedmill.plans.indicators.rules import INTERPOLATE, INVESTMENT_RATIO, Rules
from feedmill.running import run_concurrently
from feedmill.sinks.lake import Lake
from feedmill.sources.inputs import read_input

# One formula of each kind: valid, incomplete, unresolvable, and dependent on an earlier formula.
EXAMPLE_FORMULAS = (
    INVESTMENT_RATIO,
    Formula("unused"),
    Formula("broken_ratio", "no_such_column / hdi_value"),
    Formula("ratio_in_millions", "fdi_to_hdi_ratio / 1000000"),
)

_INTERPOLATION_RULES = Rules(missing_values=INTERPOLATE)


def _read_raw_feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_input(spark, data_dir, "hdi_raw"), read_input(
        spark, data_dir, "wdi_raw"
    )


def _load_curated_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return panels.build_curated_panel(*_read_raw_feeds(spark, data_dir))


def _load_cleaned_wdi_cells(
    spark: SparkSession, data_dir: str, rules: Rules
) -> DataFrame:
    wdi_raw = read_input(spark, data_dir, "wdi_raw")
    columns = panels.find_wdi_columns(wdi_raw)
    cleaned_df = jobs.clean_wdi(wdi_raw, Lake.scratch(spark), rules, columns).rows
    return panels.unpivot_panel(cleaned_df, columns)


def hdi_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the landed HDI responses into the raw zone."""
    return jobs.ingest_hdi(
        read_input(spark, data_dir, "hdi_responses"), Lake.scratch(spark)
    ).rows


def wdi_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the landed WDI pages into the raw zone, for the tracked countries."""
    responses_df = read_input(spark, data_dir, "wdi_responses")
    countries_df = read_input(spark, data_dir, "tracked_countries")
    return jobs.ingest_wdi(responses_df, countries_df, Lake.scratch(spark)).rows


def hdi_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed HDI panel, dropping incomplete rows."""
    return jobs.clean_hdi(
        read_input(spark, data_dir, "hdi_raw"), Lake.scratch(spark)
    ).rows


def hdi_clean_interpolated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed HDI panel, interpolating missing values."""
    hdi_raw = read_input(spark, data_dir, "hdi_raw")
    return jobs.clean_hdi(hdi_raw, Lake.scratch(spark), _INTERPOLATION_RULES).rows


def wdi_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write complete WDI panel rows for all discovered indicators and return them unpivoted."""
    return _load_cleaned_wdi_cells(spark, data_dir, Rules())


def wdi_clean_interpolated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the interpolated WDI panel for all discovered indicators and return it unpivoted."""
    return _load_cleaned_wdi_cells(spark, data_dir, _INTERPOLATION_RULES)


def indicators_integrate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both cleaned panels, then read them back and join them one-to-one."""
    lake = Lake.scratch(spark)
    hdi_raw, wdi_raw = _read_raw_feeds(spark, data_dir)
    run_concurrently(
        spark,
        lambda: jobs.clean_hdi(hdi_raw, lake),
        lambda: jobs.clean_wdi(wdi_raw, lake, columns=panels.WDI_COLUMNS),
    )
    return jobs.integrate(lake).rows


def indicators_add_formulas(
    spark: SparkSession, data_dir: str, formulas: Sequence[Formula] = EXAMPLE_FORMULAS
) -> DataFrame:
    """Add formula-derived columns to the merged panel and write it to the curated zone."""
    merged_df = filter_one_to_one_matches(
        panels.align_feeds(*_read_raw_feeds(spark, data_dir))
    )
    return jobs.derive(merged_df, Lake.scratch(spark), formulas).rows


def hdi_categorize_in_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the wide HDI panel as a table, then add HDI levels to that table in place."""
    lake = Lake.scratch(spark)
    hdi_panel = panels.pivot_hdi(read_input(spark, data_dir, "hdi_raw"))
    lake.replace_table("hdi_panel", hdi_panel.drop(panels.RAW_KEY_COLUMN))
    return jobs.categorize_in_place(lake, table="hdi_panel").rows


def indicators_curate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the curated panel from the raw feeds, keeping only complete country-years."""
    return jobs.curate(*_read_raw_feeds(spark, data_dir), Lake.scratch(spark)).rows


def indicators_curate_interpolated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the curated panel, interpolating missing values instead of dropping rows."""
    return jobs.curate(
        *_read_raw_feeds(spark, data_dir), Lake.scratch(spark), _INTERPOLATION_RULES
    ).rows


def indicators_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every stage, from the landed responses to the curated panel."""
    tables = ("hdi_responses", "wdi_responses", "tracked_countries")
    inputs = [read_input(spark, data_dir, table) for table in tables]
    return jobs.refresh(*inputs, Lake.scratch(spark)).rows


def wdi_page_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether all pages and records were received for each WDI request."""
    return responses.audit_pagination(read_input(spark, data_dir, "wdi_responses"))


def join_cardinality_check(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Find country-year keys that violate the one-to-one join cardinality."""
    return audits.find_cardinality_violations(*_read_raw_feeds(spark, data_dir), strict)


def join_unmatched_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find country-year keys that the join drops because they are missing from one feed."""
    return audits.find_unmatched_keys(*_read_raw_feeds(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls per panel column to help choose between dropping rows and interpolating."""
    return audits.missing_values(*_read_raw_feeds(spark, data_dir))


def feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the indicators, countries and years covered by each raw feed."""
    return audits.compute_coverage(*_read_raw_feeds(spark, data_dir))


def row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each feed's row counts from the raw zone through the join."""
    return audits.reconcile_row_counts(*_read_raw_feeds(spark, data_dir))


def conflicting_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find observations that have conflicting values within a feed."""
    return audits.find_conflicting_values(*_read_raw_feeds(spark, data_dir))


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing years within each country's HDI time series."""
    return audits.find_year_gaps(read_input(spark, data_dir, "hdi_raw"))


def approx_indicator_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate yearly percentiles for each economic indicator."""
    return audits.estimate_indicator_quantiles(read_input(spark, data_dir, "wdi_raw"))


def hdi_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count curated country-years per HDI level, sorted by descending count."""
    return count_labels(_load_curated_panel(spark, data_dir), "hdi_level")


def report_trend(
    spark: SparkSession, data_dir: str, country_code: str | None = None
) -> DataFrame:
    """Return the trend chart data for one country."""
    return reports.get_country_trend(_load_curated_panel(spark, data_dir), country_code)


def report_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the scatter plot data and return the correlation between HDI and FDI inflows."""
    return reports.publish_correlation(
        _load_curated_panel(spark, data_dir), Lake.scratch(spark)
    ).rows


def report_detail_export(
    spark: SparkSession, data_dir: str, years: tuple[int, int] = (2000, 2020)
) -> DataFrame:
    """Export the detail table for the tracked countries and read the files back."""
    countries_df = read_input(spark, data_dir, "tracked_countries")
    feeds = [
        panels.filter_raw_feed(feed, countries_df, years)
        for feed in _read_raw_feeds(spark, data_dir)
    ]
    return reports.export_details(
        panels.build_curated_panel(*feeds), Lake.scratch(spark)
    ).rows


def country_rank_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries within each year by HDI and by GDP per capita."""
    return reports.compute_yearly_ranks(_load_curated_panel(spark, data_dir))


def indicator_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year changes and a rolling mean of FDI inflows for each country."""
    return reports.compute_yearly_growth(_load_curated_panel(spark, data_dir))


def hdi_level_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count country transitions between HDI levels per year."""
    return reports.count_level_transitions(_load_curated_panel(spark, data_dir))


def hdi_panel_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit HDI with country and year fixed effects."""
    return models.fit_two_way_fixed_effects(_load_curated_panel(spark, data_dir))


def hdi_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress HDI on log GDP per capita, FDI inflows and year."""
    return models.fit_hdi_regression(_load_curated_panel(spark, data_dir))


def hdi_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each country's HDI for the next five years from its linear trend."""
    hdi_panel = panels.pivot_hdi(read_input(spark, data_dir, "hdi_raw"))
    return models.forecast_hdi(panels.cleaned(hdi_panel))


def hdi_level_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict HDI levels after 2015 from economic features."""
    return models.predict_hdi_levels(_load_curated_panel(spark, data_dir))


def country_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign countries to four clusters based on their latest indicator values."""
    return models.cluster_countries(_load_curated_panel(spark, data_dir))


def indicator_model_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all indicator values for both feeds' country-years, imputing and flagging nulls."""
    return imputation.impute(
        imputation.build_combined_panel(*_read_raw_feeds(spark, data_dir))
    )


def imputation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare imputation error on held-out series with a yearly-mean baseline, per indicator."""
    return imputation.backtest(
        imputation.build_combined_panel(*_read_raw_feeds(spark, data_dir))
    )

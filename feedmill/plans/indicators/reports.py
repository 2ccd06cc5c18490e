"""Dashboard datasets built from the curated panel.

The panel has one row per country and year, so a window partitioned by country is bounded by the
number of years. A year partition contains every country, so it is never sorted in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    covar_pop,
    inline,
    size,
    stddev_pop,
    struct,
    try_divide,
)

from feedmill.functions.numbers import safe_ratio
from feedmill.operators.columns import union_by_name
from feedmill.operators.joins import balanced_lookup, filter_allowed_values
from feedmill.operators.ranking import build_rank_table
from feedmill.operators.series import previous_period_value
from feedmill.plans.indicators.panels import ID_COLUMNS, KEY_COLUMNS
from feedmill.running import JobResult, finish_job, pinned
from feedmill.sinks.files import export_csv
from feedmill.sinks.lake import Lake

_CHART_COLUMNS = ("hdi_value", "fdi_net_inflows")


def _previous_year_value(column_name: str):
    return previous_period_value(column_name, ["country_code"], "year")


def get_country_trend(panel: DataFrame, country_code: str | None = None) -> DataFrame:
    """Return HDI and FDI in year order for one country, by default the one with the most years."""
    chart_df = panel.select(*ID_COLUMNS, *_CHART_COLUMNS)
    if country_code is not None:
        return chart_df.filter(col("country_code") == country_code).orderBy("year")
    series_df = chart_df.groupBy("country_code").agg(
        collect_list(struct("*")).alias("years")
    )
    longest_series_df = series_df.orderBy(size("years").desc(), "country_code").limit(1)
    return longest_series_df.select(inline("years")).orderBy("year")


def publish_correlation(panel: DataFrame, lake: Lake) -> JobResult:
    """Write ``scatter_points`` and summarize it per year. A null year marks the overall summary."""
    row_count = lake.replace_table(
        "scatter_points", panel.select(*KEY_COLUMNS, *_CHART_COLUMNS)
    )
    points_df = lake.table("scatter_points")
    hdi_column, fdi_column = _CHART_COLUMNS
    # Returns null for a constant column (where Spark's corr fails) or if the squares overflow.
    pearson = safe_ratio(
        covar_pop(hdi_column, fdi_column),
        stddev_pop(hdi_column) * stddev_pop(fdi_column),
    )
    agg_exprs = [
        count("*").alias("points"),
        avg(hdi_column).alias("mean_hdi"),
        avg(fdi_column).alias("mean_fdi"),
        pearson.alias("correlation"),
    ]
    summary_df = union_by_name(
        [points_df.groupBy("year").agg(*agg_exprs), points_df.agg(*agg_exprs)]
    )
    return finish_job("publish_correlation", summary_df, points=row_count)


def export_details(
    panel: DataFrame,
    lake: Lake,
    country_codes: DataFrame | Sequence[str] | None = None,
    country_names: DataFrame | Sequence[str] | None = None,
    years: tuple[int, int] | None = None,
) -> JobResult:
    """Overwrite ``exports/indicator_details`` with the rows that match all the given filters.

    ``years`` is an inclusive (start, end) range.
    """
    if country_codes is not None:
        panel = filter_allowed_values(panel, "country_code", country_codes)
    if country_names is not None:
        panel = filter_allowed_values(panel, "country_name", country_names)
    if years is not None:
        panel = panel.filter(col("year").between(*years))
    details_df = panel.select("country_name", "year", *_CHART_COLUMNS, "hdi_level")
    exported_df, row_count = export_csv(
        details_df, lake.path("exports", "indicator_details")
    )
    return finish_job("export_details", exported_df, rows=row_count)


def compute_yearly_ranks(panel: DataFrame) -> DataFrame:
    """Rank countries per year by HDI and by GDP per capita, and add the prior year's HDI rank."""
    ranked_df = values_df = pinned(
        panel.select(*KEY_COLUMNS, "hdi_value", "gdp_per_capita")
    )
    for value_column, rank_column in (
        ("hdi_value", "hdi_rank"),
        ("gdp_per_capita", "gdp_rank"),
    ):
        rank_lookup_df = build_rank_table(
            values_df, ["year"], [value_column], rank_column
        )
        ranked_df = balanced_lookup(ranked_df, rank_lookup_df, ["year", value_column])
    return ranked_df.withColumn("previous_hdi_rank", _previous_year_value("hdi_rank"))


def compute_yearly_growth(panel: DataFrame) -> DataFrame:
    """Compute changes from the prior calendar year and a five-calendar-year rolling mean of FDI."""
    five_year_window = (
        Window.partitionBy("country_code").orderBy("year").rangeBetween(-4, 0)
    )
    previous_gdp = _previous_year_value("gdp_per_capita")
    return panel.select(
        *KEY_COLUMNS,
        (col("hdi_value") - _previous_year_value("hdi_value")).alias("hdi_change"),
        try_divide(col("gdp_per_capita") - previous_gdp, previous_gdp).alias(
            "gdp_growth"
        ),
        avg("fdi_net_inflows").over(five_year_window).alias("fdi_mean_5_years"),
    )


def count_level_transitions(panel: DataFrame) -> DataFrame:
    """Count countries by year, previous year's HDI level and current HDI level."""
    transitions_df = panel.select(
        "year",
        _previous_year_value("hdi_level").alias("from_level"),
        col("hdi_level").alias("to_level"),
    )
    return (
        transitions_df.dropna()
        .groupBy(*transitions_df.columns)
        .agg(count("*").alias("countries"))
    )

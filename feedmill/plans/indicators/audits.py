"""Data quality audits of the raw feeds and row count reconciliation from raw to curated."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    min_by,
    when,
)

from feedmill.functions.numbers import decimal_number, whole_number
from feedmill.functions.text import normalize_key
from feedmill.operators.columns import (
    all_not_null,
    build_struct,
    union_by_name,
    with_columns_computed_once,
)
from feedmill.operators.joins import LEFT_ROWS, RIGHT_ROWS, require_one_to_one
from feedmill.operators.profile import profile_nulls
from feedmill.operators.series import find_period_gaps
from feedmill.operators.sketches import estimate_quantiles
from feedmill.plans.indicators import panels
from feedmill.plans.indicators.panels import FEEDS, KEY_COLUMNS


def _union_feeds(hdi_df: DataFrame, wdi_df: DataFrame) -> DataFrame:
    """Union both DataFrames, adding a leading ``feed`` column with each row's source."""
    feed_dfs = zip(FEEDS, (hdi_df, wdi_df))
    return union_by_name(
        df.select(lit(feed).alias("feed"), "*") for feed, df in feed_dfs
    )


def missing_values(hdi_raw: DataFrame, wdi_raw: DataFrame) -> DataFrame:
    """Count nulls per column in both typed panels, before any rows are dropped or filled."""
    wdi_columns = panels.find_wdi_columns(wdi_raw)
    hdi_df = panels.pivot_hdi(hdi_raw).drop(panels.RAW_KEY_COLUMN)
    wdi_df = panels.unpack_panel(
        panels.pack_wdi(wdi_raw, list(wdi_columns)), list(wdi_columns.values())
    )
    indicator_by_column = {name: indicator for indicator, name in wdi_columns.items()}
    return _union_feeds(
        profile_nulls(hdi_df), profile_nulls(wdi_df, indicator_by_column)
    )


def compute_coverage(hdi_raw: DataFrame, wdi_raw: DataFrame) -> DataFrame:
    """Return the observation count, country count and year range per feed and indicator.

    Rows with a null indicator hold the feed's totals across all indicators.
    """
    year = whole_number(col("year"))
    agg_exprs = [
        coalesce(F.sum("rows"), lit(0)).alias("observations"),
        count_distinct(normalize_key(col("country_code"))).alias("countries"),
        F.min("first").alias("first_year"),
        F.max("last").alias("last_year"),
    ]

    def summarize_feed(observations_df: DataFrame) -> DataFrame:
        series_df = (
            observations_df.filter(all_not_null("indicator"))
            .groupBy("indicator", "country_code")
            .agg(
                count("*").alias("rows"),
                F.min(year).alias("first"),
                F.max(year).alias("last"),
            )
        )
        return union_by_name(
            [series_df.groupBy("indicator").agg(*agg_exprs), series_df.agg(*agg_exprs)]
        )

    return _union_feeds(
        summarize_feed(panels.standardize_hdi(hdi_raw)),
        summarize_feed(panels.standardize_wdi(wdi_raw)),
    )


def find_conflicting_values(hdi_raw: DataFrame, wdi_raw: DataFrame) -> DataFrame:
    """Find conflicting values per feed, country, year and indicator. Cleaning keeps the first."""

    def parse_observations(df: DataFrame, value: Column) -> DataFrame:
        parsed = build_struct(
            country_code=normalize_key(col("country_code")),
            year=whole_number(col("year")),
            value=value,
        )
        return with_columns_computed_once(df, cell=parsed).select(
            "cell.*", "indicator", "line_no"
        )

    observations_df = _union_feeds(
        parse_observations(
            panels.standardize_hdi(hdi_raw), decimal_number(col("value"))
        ),
        parse_observations(panels.standardize_wdi(wdi_raw), col("value")),
    )
    value_stats_df = (
        observations_df.filter(all_not_null(*KEY_COLUMNS, "indicator", "value"))
        .groupBy("feed", *KEY_COLUMNS, "indicator")
        .agg(
            count("*").alias("observations"),
            min_by("value", "line_no").alias("first_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
    return value_stats_df.filter(col("min_value") < col("max_value"))


def find_cardinality_violations(
    hdi_raw: DataFrame, wdi_raw: DataFrame, strict: bool = False
) -> DataFrame:
    """Find duplicate country-year keys in either cleaned feed. If ``strict``, raise on any."""
    duplicates_df = panels.repeated_country_years(panels.align_feeds(hdi_raw, wdi_raw))
    if strict:
        require_one_to_one(duplicates_df)
    return duplicates_df


def find_unmatched_keys(hdi_raw: DataFrame, wdi_raw: DataFrame) -> DataFrame:
    """Find country-years in only one cleaned feed, and flag whether the other has the country."""
    in_hdi = col(LEFT_ROWS) > 0
    in_wdi = col(RIGHT_ROWS) > 0
    country_window = Window.partitionBy("country_code")
    in_both = bool_or(in_hdi).over(country_window) & bool_or(in_wdi).over(
        country_window
    )
    return (
        panels.align_feeds(hdi_raw, wdi_raw)
        .withColumn("country_in_other_feed", in_both)
        .filter(in_hdi != in_wdi)
        .select(
            *KEY_COLUMNS,
            when(in_hdi, "hdi").otherwise("wdi").alias("feed"),
            "country_in_other_feed"
        )
    )


def reconcile_row_counts(hdi_raw: DataFrame, wdi_raw: DataFrame) -> DataFrame:
    """Count each feed's remaining rows after every step, using one scan plus a raw row count."""

    def flag_complete_rows(wide_df: DataFrame, columns: dict[str, str]) -> DataFrame:
        return wide_df.select(
            *KEY_COLUMNS,
            panels.is_complete(list(columns.values())).alias("is_complete")
        )

    flagged_df = _union_feeds(
        flag_complete_rows(panels.pivot_hdi(hdi_raw), panels.HDI_COLUMNS),
        flag_complete_rows(panels.pivot_wdi(wdi_raw), panels.WDI_COLUMNS),
    )
    key_counts_df = flagged_df.groupBy(*KEY_COLUMNS).agg(
        *[
            build_struct(
                wide=count_if(col("feed") == feed),
                complete=count_if((col("feed") == feed) & col("is_complete")),
            ).alias(feed)
            for feed in FEEDS
        ]
    )
    joined_count = ((col("hdi.complete") == 1) & (col("wdi.complete") == 1)).cast(
        "bigint"
    )

    def build_counts(feed: str) -> Column:
        complete_count = col(feed)["complete"]
        duplicate_count = when(complete_count > 1, complete_count).otherwise(0)
        return build_struct(
            feed=lit(feed),
            wide_rows=col(feed)["wide"],
            complete_rows=complete_count,
            repeated_rows=duplicate_count,
            unmatched_rows=complete_count - duplicate_count - joined_count,
            joined_rows=joined_count,
        )

    raw_counts_df = _union_feeds(
        *(df.agg(count("*").alias("raw_rows")) for df in (hdi_raw, wdi_raw))
    )
    counts_df = union_by_name(
        [raw_counts_df, key_counts_df.select(inline(array(*map(build_counts, FEEDS))))]
    )
    sums = [
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in counts_df.drop("feed").columns
    ]
    return (
        counts_df.groupBy("feed")
        .agg(*sums)
        .withColumn("empty_join", col("joined_rows") == 0)
    )


def find_year_gaps(hdi_raw: DataFrame) -> DataFrame:
    """Find the ranges of missing years within each country's cleaned HDI series."""
    gaps_df = find_period_gaps(
        panels.cleaned(panels.pivot_hdi(hdi_raw)), ["country_code"], "year"
    )
    return gaps_df.withColumnRenamed("missing_periods", "missing_years")


def estimate_indicator_quantiles(wdi_raw: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of each raw WDI indicator per year."""
    observations_df = panels.standardize_wdi(wdi_raw).withColumn(
        "year", whole_number(col("year"))
    )
    keys = ["indicator", "year"]
    return estimate_quantiles(
        observations_df.filter(all_not_null(*keys)), keys, "value"
    ).withColumnsRenamed({"indicator": "indicator_name", "value_count": "observations"})

"""Transform raw long-format observations into the curated country-year panel, without writing it.

Step order affects the result. Observations are pivoted on their raw code, name and year before
casting and normalization. As a result, an unparseable first value masks a valid later one, and
two spellings of a country remain separate rows, which the one-to-one join then excludes.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    lit,
    posexplode,
    sort_array,
    struct,
)

from feedmill.functions.numbers import decimal_number, finite_or_null, whole_number
from feedmill.functions.text import normalize_key, trim_key
from feedmill.operators.columns import (
    column,
    has_column,
    all_not_null,
    quoted,
    with_columns_computed_once,
)
from feedmill.operators.features import UNKNOWN_LABEL, add_formulas, band_label
from feedmill.operators.interpolation import interpolate_linear
from feedmill.operators.joins import (
    align_on_keys,
    filter_allowed_values,
    filter_one_to_one_matches,
    repeated_keys,
)
from feedmill.operators.reshape import (
    column_names,
    collect_pivot_values,
    pivot_first_to_array,
    pivot_first,
    unpivot_numbers,
)
from feedmill.plans.indicators.rules import Rules
from feedmill.running import run_concurrently

KEY_COLUMNS = ("country_code", "year")
ID_COLUMNS = ("country_code", "country_name", "year")
FEEDS = ("hdi", "wdi")

# Map each feed's indicator identifiers to column names in the curated panel.
HDI_COLUMNS = {"hdi": "hdi_value", "le": "life_expectancy", "mys": "education_years"}
WDI_COLUMNS = {"FDI_Net_Inflows": "fdi_net_inflows", "GDP_Per_Capita": "gdp_per_capita"}

# Struct of the raw code, name and year; the sort tiebreaker for rows with the same normalized key.
RAW_KEY_COLUMN = "_spelling"


def _filter_complete_observations(observations: DataFrame) -> DataFrame:
    return observations.filter(all_not_null(*ID_COLUMNS, "indicator", "value"))


def _pivot_observations(
    observations: DataFrame, value: Column, columns: Mapping[str, str]
) -> DataFrame:
    complete_df = _filter_complete_observations(observations)
    return _normalize_keys(
        pivot_first(complete_df, ID_COLUMNS, "indicator", value, "line_no", columns)
    )


def _normalize_keys(wide: DataFrame) -> DataFrame:
    """Cast and normalize the key columns, preserving the raw values in ``RAW_KEY_COLUMN``."""
    # Parse once per pivoted row; otherwise a downstream year filter would parse every observation.
    parsed_df = with_columns_computed_once(wide, _year=whole_number(col("year")))
    key_exprs = {
        RAW_KEY_COLUMN: struct(*ID_COLUMNS),
        "country_code": normalize_key(col("country_code")),
        "year": col("_year"),
    }
    return parsed_df.withColumns(key_exprs).drop("_year")


def standardize_hdi(hdi_raw: DataFrame) -> DataFrame:
    """Rename raw HDI columns to the names shared by both feeds. ``value`` remains a string."""
    return hdi_raw.withColumnsRenamed(
        {"country_iso_code": "country_code", "country": "country_name"}
    ).withColumnRenamed("indicator_code", "indicator")


def standardize_wdi(wdi_raw: DataFrame) -> DataFrame:
    """Rename raw WDI columns to the names shared by both feeds and null out non-finite values."""
    renamed_df = wdi_raw.withColumnRenamed("indicator_name", "indicator")
    return renamed_df.withColumn("value", finite_or_null(col("value")))


def pivot_hdi(hdi_raw: DataFrame) -> DataFrame:
    """Pivot the raw HDI feed into a typed wide panel, retaining missing values."""
    return _pivot_observations(
        standardize_hdi(hdi_raw), decimal_number(col("value")), HDI_COLUMNS
    )


def pivot_wdi(wdi_raw: DataFrame) -> DataFrame:
    """Pivot the curated WDI indicators into a typed wide panel, retaining missing values."""
    return _pivot_observations(standardize_wdi(wdi_raw), col("value"), WDI_COLUMNS)


def pack_wdi(wdi_raw: DataFrame, indicators: Sequence[str]) -> DataFrame:
    """Build a typed WDI panel with the given indicators packed into the ``cells`` array."""
    complete_df = _filter_complete_observations(standardize_wdi(wdi_raw))
    return _normalize_keys(
        pivot_first_to_array(
            complete_df, ID_COLUMNS, "indicator", "value", "line_no", indicators
        )
    )


def unpack_panel(
    packed_df: DataFrame, names: Sequence[str], array_column: str = "cells"
) -> DataFrame:
    """Expand a packed panel's array into one named column per element."""
    select_exprs = [
        f"{array_column}[{index}] AS {quoted(name)}" for index, name in enumerate(names)
    ]
    return packed_df.select(*ID_COLUMNS, array_column).selectExpr(
        *ID_COLUMNS, *select_exprs
    )


def find_wdi_columns(wdi_raw: DataFrame) -> dict[str, str]:
    """Map each indicator with a complete observation to a column name, in sorted order."""
    return column_names(
        collect_pivot_values(
            _filter_complete_observations(standardize_wdi(wdi_raw)), "indicator"
        ),
        taken=ID_COLUMNS,
    )


def filter_raw_feed(
    raw_feed: DataFrame,
    country_codes: DataFrame | Sequence[str] | None = None,
    years: tuple[int, int] | None = None,
) -> DataFrame:
    """Filter either raw feed by normalized country code and parsed year.

    Interpolation needs a country's other years, so pass ``years`` only in 'remove' mode.
    """
    filtered_df = raw_feed
    if years is not None:
        filtered_df = filtered_df.filter(whole_number(col("year")).between(*years))
    if country_codes is not None:
        code_column = (
            "country_iso_code"
            if has_column(filtered_df, "country_iso_code")
            else "country_code"
        )
        filtered_df = filter_allowed_values(
            filtered_df.withColumn("_code", normalize_key(col(code_column))),
            "_code",
            country_codes,
        )
    return filtered_df.select(raw_feed.columns)


def unpivot_panel(panel: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Unpivot a wide panel to long format, so its schema does not depend on the indicators."""
    return unpivot_numbers(panel, ID_COLUMNS, columns, "indicator_name", "value")


def interpolate_gaps(wide: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Linearly interpolate nulls per country in year order; unparseable years sort last."""
    order_by = [asc_nulls_last("year"), col(RAW_KEY_COLUMN)]
    return interpolate_linear(wide, ["country_code"], order_by, columns)


def interpolate_packed_gaps(packed_df: DataFrame) -> DataFrame:
    """Add a ``filled`` array, interpolated per country and indicator like ``interpolate_gaps``."""
    long_df = packed_df.select(
        *ID_COLUMNS, RAW_KEY_COLUMN, posexplode("cells").alias("place", "cell")
    )
    order_by = [asc_nulls_last("year"), col(RAW_KEY_COLUMN)]
    long_df = interpolate_linear(
        long_df.withColumn("filled", col("cell")),
        ["country_code", "place"],
        order_by,
        ["filled"],
    )
    entries = sort_array(collect_list(struct("place", "cell", "filled")))
    return long_df.groupBy(*ID_COLUMNS, RAW_KEY_COLUMN).agg(
        entries["cell"].alias("cells"), entries["filled"].alias("filled")
    )


def is_complete(columns: Sequence[str]) -> Column:
    """Return a predicate that checks ``year`` and all the given columns are non-null."""
    return all_not_null("year", *columns)


def cleaned(wide: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Interpolate a wide panel's missing values or drop incomplete rows, according to ``rules``."""
    value_columns = wide.drop(*ID_COLUMNS, RAW_KEY_COLUMN).columns
    cleaned_df = (
        interpolate_gaps(wide, value_columns)
        if rules.interpolates
        else wide.filter(is_complete(value_columns))
    )
    return cleaned_df.drop(RAW_KEY_COLUMN)


def cast_panel(text_panel: DataFrame) -> DataFrame:
    """Cast a string-typed panel: clean any key columns and parse the value columns as numbers."""
    parsers = {
        "country_code": trim_key,
        "country_name": lambda name: name,
        "year": whole_number,
    }

    def cast_column(name: str) -> Column:
        if name.lower() in parsers:
            return parsers[name.lower()](column(name)).alias(name.lower())
        return decimal_number(column(name)).alias(name)

    return text_panel.select(*map(cast_column, text_panel.columns))


def align_panels(hdi_panel: DataFrame, wdi_panel: DataFrame) -> DataFrame:
    """Align both cleaned panels into one row per country-year, keeping the HDI country name."""
    aligned_df = align_on_keys(hdi_panel, wdi_panel.drop("country_name"), KEY_COLUMNS)
    id_columns = [name for name in ID_COLUMNS if has_column(aligned_df, name)]
    return aligned_df.select(
        *id_columns, *map(column, aligned_df.drop(*id_columns).columns)
    )


def align_feeds(
    hdi_raw: DataFrame, wdi_raw: DataFrame, rules: Rules = Rules()
) -> DataFrame:
    """Clean both raw feeds and align them on country and year."""
    if not rules.interpolates:
        # Other indicators can only add incomplete rows, so filter them out at the scan.
        hdi_raw = hdi_raw.filter(col("indicator_code").isin(*HDI_COLUMNS))
        wdi_raw = wdi_raw.filter(col("indicator_name").isin(*WDI_COLUMNS))
    cleaning_tasks = [
        partial(cleaned, wide, rules)
        for wide in (pivot_hdi(hdi_raw), pivot_wdi(wdi_raw))
    ]
    return align_panels(*run_concurrently(hdi_raw.sparkSession, *cleaning_tasks))


def repeated_country_years(aligned_df: DataFrame) -> DataFrame:
    """Return duplicate keys that break the one-to-one join: (feed, country_code, year, row_count)."""
    return repeated_keys(aligned_df, KEY_COLUMNS, FEEDS).withColumnRenamed(
        "side", "feed"
    )


def with_hdi_level(panel: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Add or replace ``hdi_level``. Without an ``hdi_value`` column, every row is 'Unknown'."""
    if not has_column(panel, "hdi_value"):
        return panel.withColumn("hdi_level", lit(UNKNOWN_LABEL))
    # Round so that floating-point error cannot push an interpolated value across a band boundary.
    value = F.round("hdi_value", 9) if rules.interpolates else col("hdi_value")
    return panel.withColumn("hdi_level", band_label(value, rules.levels))


def build_curated_panel(
    hdi_raw: DataFrame, wdi_raw: DataFrame, rules: Rules = Rules()
) -> DataFrame:
    """Build the curated panel directly from the raw feeds, with one row per country-year."""
    panel, _ = add_formulas(
        filter_one_to_one_matches(align_feeds(hdi_raw, wdi_raw, rules)), rules.formulas
    )
    return with_hdi_level(panel, rules)

"""Impute indicator values where a country's series is too sparse to interpolate.

Each estimate is the sum of four components on a standardized scale: a year effect across all
countries, a peer group effect for that year, a regression on the country's other indicators for
that year, and a country effect based on the residuals of its observed values.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    exp,
    floor,
    inline,
    last,
    lit,
    log,
    pmod,
    sinh,
    stddev_pop,
    struct,
    try_divide,
    when,
    xxhash64,
)

from feedmill.operators.columns import all_not_null, build_struct, union_by_name
from feedmill.operators.interpolation import preceding_and_following_windows
from feedmill.operators.joins import balanced_lookup
from feedmill.plans.indicators import panels
from feedmill.plans.indicators.panels import KEY_COLUMNS
from feedmill.running import pinned, pinned_with

INDICATORS = [*panels.HDI_COLUMNS.values(), *panels.WDI_COLUMNS.values()]


class _Transform(NamedTuple):
    """Forward and inverse transforms between an indicator's original scale and the model scale."""

    onto: Callable[[Column], Column]
    back: Callable[[Column], Column]


# Out-of-range values map to null and are excluded from the fit. The inverse transform keeps
# estimates within the indicator's valid range.
_TRANSFORMS = {
    "hdi_value": _Transform(
        lambda v: log(try_divide(v, 1 - v)), lambda z: 1 / (1 + exp(-z))
    ),
    "life_expectancy": _Transform(log, exp),
    "education_years": _Transform(log, exp),
    "fdi_net_inflows": _Transform(lambda v: asinh(v / 1e8), lambda z: sinh(z) * 1e8),
    "gdp_per_capita": _Transform(log, exp),
}
# Intermediate columns holding each indicator's residual.
_RESIDUAL_COLUMNS = [f"{name}_rest" for name in INDICATORS]
# Peer groups bucket countries by mean residual; the width is in standard deviations.
_PEER_BUCKET_WIDTH = 0.5
# Pseudocount added to each mean's denominator to shrink small-sample means toward zero.
_SHRINKAGE = 1
_RIDGE_PENALTY = 0.01


def build_combined_panel(hdi_raw: DataFrame, wdi_raw: DataFrame) -> DataFrame:
    """Return one row per country-year in either feed, keeping nulls and averaging duplicates."""
    union_df = union_by_name(
        [panels.pivot_hdi(hdi_raw), panels.pivot_wdi(wdi_raw)]
    ).filter(all_not_null("year"))
    return union_df.groupBy(*KEY_COLUMNS).agg(
        *[avg(name).alias(name) for name in INDICATORS]
    )


def impute(panel_df: DataFrame, max_gap_years: int = 3) -> DataFrame:
    """Impute missing values and return the panel as (country_code, year, indicator, value, method).

    The panel must have unique keys. The method is 'observed', 'interpolated' for gaps of at most
    ``max_gap_years``, or 'model'. It is 'unavailable', with a null value, only if no country has
    data for the indicator.
    """
    year = col("year")
    preceding_window, following_window = preceding_and_following_windows(
        Window.partitionBy("country_code"), "year"
    )
    nearest_observations = {}
    for name in INDICATORS:
        observation = when(all_not_null(name), build_struct(year=year, value=col(name)))
        nearest_observations[f"{name}_before"] = last(observation, True).over(
            preceding_window
        )
        nearest_observations[f"{name}_after"] = last(observation, True).over(
            following_window
        )

    def impute_indicator(name: str) -> Column:
        observed = col(name)
        estimate = col(f"{name}_estimate")
        before = col(f"{name}_before")
        after = col(f"{name}_after")
        span = after["year"] - before["year"]
        fraction = try_divide(year - before["year"], span)
        interpolated = before["value"] + (after["value"] - before["value"]) * fraction
        is_short_gap = span <= max_gap_years + 1
        return build_struct(
            indicator=lit(name),
            value=coalesce(observed, when(is_short_gap, interpolated), estimate),
            method=when(observed.isNotNull(), "observed")
            .when(is_short_gap, "interpolated")
            .when(estimate.isNotNull(), "model")
            .otherwise("unavailable"),
        )

    estimates_df = _with_estimates(panel_df).withColumns(nearest_observations)
    return estimates_df.select(
        *KEY_COLUMNS, inline(array(*map(impute_indicator, INDICATORS)))
    )


def backtest(panel_df: DataFrame) -> DataFrame:
    """Compute the model's mean absolute error on held-out series.

    One indicator per country is masked across all years. The result also reports the error of a
    baseline that predicts the other countries' mean for the year.
    """
    holdout_idx = pmod(xxhash64("country_code"), lit(len(INDICATORS))).cast("int")
    panel_df = pinned(panel_df).withColumn("indicator", lit(INDICATORS)[holdout_idx])
    holdout_df = panel_df.select(
        *KEY_COLUMNS, "indicator", array(*INDICATORS)[holdout_idx].alias("truth")
    ).dropna()
    masked_cols = {
        name: when(col("indicator") != name, col(name)) for name in INDICATORS
    }
    train_df = panel_df.withColumns(masked_cols).drop("indicator")
    year_means_df = (
        train_df.unpivot("year", INDICATORS, "indicator", "value")
        .groupBy("year", "indicator")
        .agg(avg("value").alias("year_mean"))
    )
    estimates_df = holdout_df.join(impute(train_df), [*KEY_COLUMNS, "indicator"])
    return (
        balanced_lookup(estimates_df, pinned(year_means_df), ["year", "indicator"])
        .groupBy("indicator")
        .agg(
            count("*").alias("held_out_cells"),
            avg(F.abs(col("value") - col("truth"))).alias("model_error"),
            avg(F.abs(col("year_mean") - col("truth"))).alias("year_mean_error"),
        )
    )


def _with_estimates(panel_df: DataFrame) -> DataFrame:
    """Add the model's ``<indicator>_estimate`` columns for both observed and missing values."""
    transformed = [_TRANSFORMS[name].onto(col(name)) for name in INDICATORS]
    panel_df, stats = pinned_with(
        panel_df,
        means=struct(*map(avg, transformed)),
        spreads=struct(*map(stddev_pop, transformed)),
    )
    means = [lit(mean).cast("double") for mean in stats["means"]]
    stds = [std or 1.0 for std in stats["spreads"]]
    df = panel_df.withColumns(
        {
            resid: (z - mean) / std
            for resid, z, mean, std in zip(_RESIDUAL_COLUMNS, transformed, means, stds)
        }
    )
    df = _subtract_group_means(df, ["year"], part="year")
    df = pinned(df.withColumn("peer_group", _peer_group()))
    df = _subtract_group_means(df, ["peer_group", "year"], part="peers")
    df = _regress_out_other_indicators(df, part="others")

    country_window = Window.partitionBy("country_code")
    estimates = {}
    for name, resid, mean, std in zip(INDICATORS, _RESIDUAL_COLUMNS, means, stds):
        country_effect = F.sum(resid).over(country_window) / (
            count(resid).over(country_window) + _SHRINKAGE
        )
        component_sum = sum(
            col(f"{resid}_{part}") for part in ("year", "peers", "others")
        )
        z_score = component_sum + coalesce(country_effect, lit(0.0))
        estimates[f"{name}_estimate"] = _TRANSFORMS[name].back(mean + std * z_score)
    return df.withColumns(estimates)


def _peer_group() -> Column:
    """Bucket countries into peer groups by their mean residual over all observed values."""
    country_window = Window.partitionBy("country_code")
    residual_sum = sum(coalesce(resid, lit(0.0)) for resid in _RESIDUAL_COLUMNS)
    residual_count = sum(all_not_null(resid).cast("int") for resid in _RESIDUAL_COLUMNS)
    mean_residual = try_divide(
        F.sum(residual_sum).over(country_window),
        F.sum(residual_count).over(country_window),
    )
    return floor(mean_residual / _PEER_BUCKET_WIDTH)


def _subtract_component(df: DataFrame, part: str) -> DataFrame:
    """Subtract each ``<residual>_<part>`` column from its residual column."""
    return df.withColumns(
        {resid: col(resid) - col(f"{resid}_{part}") for resid in _RESIDUAL_COLUMNS}
    )


def _subtract_group_means(df: DataFrame, group_cols: list[str], part: str) -> DataFrame:
    """Subtract the shrunk group mean from each residual and store it as component ``part``."""

    def shrunk_mean(resid: str) -> Column:
        mean = F.sum(resid) / (count(resid) + _SHRINKAGE)
        return coalesce(mean, lit(0.0)).alias(f"{resid}_{part}")

    means_df = pinned(df.groupBy(*group_cols).agg(*map(shrunk_mean, _RESIDUAL_COLUMNS)))
    return _subtract_component(balanced_lookup(df, means_df, group_cols), part)


def _regress_out_other_indicators(df: DataFrame, part: str) -> DataFrame:
    """Regress each residual on the others in its row and subtract the prediction."""
    cov = _pairwise_covariance(df)
    predictions = {
        f"{resid}_{part}": _ridge_prediction(i, cov)
        for i, resid in enumerate(_RESIDUAL_COLUMNS)
    }
    return _subtract_component(df.withColumns(predictions), part)


def _pairwise_covariance(df: DataFrame) -> np.ndarray:
    """Compute the covariance matrix from pairwise-complete rows, as complete rows may be rare.

    The estimate may not be positive semidefinite, so negative eigenvalues are clipped to zero.
    """
    cov_exprs = [
        coalesce(covar_pop(a, b), lit(0.0))
        for a in _RESIDUAL_COLUMNS
        for b in _RESIDUAL_COLUMNS
    ]
    cov = np.reshape(
        df.agg(array(*cov_exprs)).first()[0],
        (len(_RESIDUAL_COLUMNS), len(_RESIDUAL_COLUMNS)),
    )
    eigenvalues, eigenvectors = np.linalg.eigh(cov)
    return eigenvectors @ np.diag(eigenvalues.clip(min=0)) @ eigenvectors.T


def _ridge_prediction(target_idx: int, cov: np.ndarray) -> Column:
    """Predict one indicator's residual by ridge regression on the row's other non-null residuals.

    Coefficients are fitted per missingness pattern, indexed by a bitmask of observed indicators.
    """
    predictors = [i for i in range(len(_RESIDUAL_COLUMNS)) if i != target_idx]
    regularized_cov = cov + _RIDGE_PENALTY * np.eye(len(_RESIDUAL_COLUMNS))
    coefs = np.zeros((len(_RESIDUAL_COLUMNS), 2 ** len(_RESIDUAL_COLUMNS)))
    for mask in range(coefs.shape[1]):
        observed = [i for i in predictors if mask & 2**i]
        observed_cov = regularized_cov[np.ix_(observed, observed)]
        coefs[observed, mask] = np.linalg.solve(observed_cov, cov[observed, target_idx])
    row_mask = sum(
        all_not_null(_RESIDUAL_COLUMNS[i]).cast("int") * 2**i for i in predictors
    )
    return sum(
        lit(coefs[i])[row_mask] * coalesce(_RESIDUAL_COLUMNS[i], lit(0.0))
        for i in predictors
    )

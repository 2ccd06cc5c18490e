"""Statistical models for the indicator panels, each fitted from aggregates over all rows."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    asinh,
    avg,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    log,
    regr_slope,
    sequence,
)

from feedmill.operators.clustering import k_means, standardize_features
from feedmill.operators.columns import build_struct, create_literal_df
from feedmill.operators.features import UNKNOWN_LABEL
from feedmill.operators.latest import get_latest_records
from feedmill.operators.least_squares import (
    fit_linear_regression,
    compute_moments,
    fit_two_way_effects,
)
from feedmill.plans.indicators.panels import KEY_COLUMNS
from feedmill.running import pinned


def has_valid_hdi() -> Column:
    """Return a predicate that checks ``hdi_value`` is in the valid range (0, 1]."""
    return (col("hdi_value") > 0) & (col("hdi_value") <= 1)


def _has_positive_gdp() -> Column:
    return col("gdp_per_capita") > 0


def fit_two_way_fixed_effects(panel: DataFrame) -> DataFrame:
    """Fit country and year fixed effects by least squares and return HDI with ``fitted_hdi``."""
    valid_df = panel.filter(has_valid_hdi()).select(*KEY_COLUMNS, "hdi_value")
    effects_df = fit_two_way_effects(
        valid_df, "hdi_value", unit="country_code", factor="year"
    )
    fitted = col("overall_mean") + col("unit_effect") + col("factor_effect")
    return effects_df.select(*KEY_COLUMNS, "hdi_value", fitted.alias("fitted_hdi"))


def fit_hdi_regression(panel: DataFrame) -> DataFrame:
    """Regress HDI on log GDP, FDI and year. Return the coefficients, or no rows if not unique."""
    features = {
        "log_gdp": log("gdp_per_capita"),
        "fdi_billions": col("fdi_net_inflows") / 1e9,
        "years_since_2000": col("year").cast("double") - 2000,
    }
    training_df = panel.filter(has_valid_hdi() & _has_positive_gdp()).withColumns(
        features
    )
    fit = fit_linear_regression(training_df, "hdi_value", list(features))
    schema = "term string, coefficient double, training_rows bigint, r_squared double"
    coefficients = (
        zip(["intercept", *features], [fit.intercept, *fit.slopes]) if fit else []
    )
    rows = [(term, value, fit.count, fit.r_squared) for term, value in coefficients]
    return create_literal_df(panel.sparkSession, schema, rows)


def forecast_hdi(
    hdi_panel: DataFrame, years_ahead: int = 5, min_years: int = 5
) -> DataFrame:
    """Extrapolate each country's linear HDI trend past its last year, clipped to [0, 1]."""
    by_country_year = hdi_panel.filter(has_valid_hdi()).groupBy(*KEY_COLUMNS)
    yearly_df = by_country_year.agg(avg("hdi_value").alias("value"))
    trends_df = yearly_df.groupBy("country_code").agg(
        count("*").alias("training_years"),
        F.max("year").alias("last_year"),
        avg("year").alias("mean_year"),
        avg("value").alias("mean_value"),
        regr_slope("value", "year").alias("slope"),
    )
    forecast_year = explode(
        sequence(col("last_year") + 1, col("last_year") + years_ahead)
    )
    prediction = col("mean_value") + col("slope") * (col("year") - col("mean_year"))
    clipped = least(greatest(prediction, lit(0.0)), lit(1.0))
    return (
        trends_df.filter(col("training_years") >= min_years)
        .withColumn("year", forecast_year)
        .select(*KEY_COLUMNS, clipped.alias("forecast_hdi"), "training_years")
    )


def predict_hdi_levels(
    panel: DataFrame, last_training_year: int = 2015, shrinkage: float = 0.8
) -> DataFrame:
    """Return actual and predicted HDI levels for holdout years, using only economic features.

    Uses linear discriminant analysis, fitted in one pass over the training years. Observations
    within a country are highly correlated, so the model overfits easily. ``shrinkage`` regularizes
    it toward a nearest-centroid classifier on log GDP per capita: 0 is the full model, and 1
    ignores FDI, time and class priors.
    """
    features = {
        "log_gdp": log("gdp_per_capita"),
        "log_fdi": asinh(col("fdi_net_inflows") / 1e6),
        "time": col("year").cast("double") - last_training_year,
    }
    labeled_df = panel.filter(
        _has_positive_gdp() & (col("hdi_level") != UNKNOWN_LABEL)
    ).withColumns(features)
    features_df = pinned(labeled_df.select(*KEY_COLUMNS, "hdi_level", *features))
    is_training = col("year") <= last_training_year
    class_moments = compute_moments(
        features_df.filter(is_training), list(features), "hdi_level"
    )
    if not class_moments:
        return features_df.select(
            *KEY_COLUMNS, "hdi_level", col("hdi_level").alias("predicted_level")
        ).limit(0)

    total_count = sum(moments.count for moments in class_moments.values())
    pooled_cov = (
        sum(moments.count * moments.covariance for moments in class_moments.values())
        / total_count
    )
    pooled_cov += 1e-6 * np.eye(len(features))
    lda_weight = 1 - shrinkage
    precision = lda_weight * np.linalg.inv(pooled_cov)
    precision[0, 0] += (1 - lda_weight) / pooled_cov[0, 0]
    scores = []
    for label, moments in class_moments.items():
        weights = precision @ moments.mean
        bias = float(
            lda_weight * np.log(moments.count / total_count)
            - weights @ moments.mean / 2
        )
        terms = [col(name) * weight for name, weight in zip(features, weights.tolist())]
        scores.append(build_struct(score=sum(terms) + bias, label=lit(label)))
    prediction = array_max(array(*scores))["label"]
    return features_df.filter(~is_training).select(
        *KEY_COLUMNS, "hdi_level", prediction.alias("predicted_level")
    )


def cluster_countries(panel: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Run k-means on each country's latest log GDP per capita, life expectancy and schooling."""
    features = ["log_gdp", "life_expectancy", "education_years"]
    valid_df = panel.filter(_has_positive_gdp()).withColumn(
        "log_gdp", log("gdp_per_capita")
    )
    latest_df = pinned(
        get_latest_records(valid_df, ["country_code"], ["year"], ["year", *features])
    )
    clustered_df = k_means(
        standardize_features(latest_df, features), features, num_clusters, "cluster_no"
    )
    return clustered_df.select(*KEY_COLUMNS, "cluster_no")

"""Test fitted models against dense least squares, simple baselines and held-out data."""

import numpy as np
import pandas as pd
import pytest

from feedmill.operators import least_squares
from feedmill.operators.clustering import k_means
from feedmill.operators.joins import BROADCAST_LIMIT_KEY
from feedmill.operators.least_squares import fit_linear_regression, fit_two_way_effects
from feedmill.plans.indicators import imputation, models, queries
from feedmill.plans.indicators.sql import CURATED_PANEL
from feedmill.plans.places.queries import bias_adjusted_ratings
from feedmill.plans.places.sql import LATEST_RECORDS
from feedmill.running import DataError, pinned_with
from feedmill.session import scoped_settings
from feedmill.sources.inputs import read_input
from tests.support import assert_rows_equal, make_df, collect_rows, run_sql

KEY_COLUMNS = ["country_code", "year"]


def load_curated_panel(data_dir: str, condition: str) -> pd.DataFrame:
    return run_sql(f"FROM ({CURATED_PANEL}) WHERE {condition}", data_dir).df()


def fit_dense_effects(
    units, factors, values, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's unit and factor effects from a regression on dummy variables."""
    unit_dummies, factor_dummies = (
        pd.get_dummies(list(keys)).to_numpy(float) for keys in (units, factors)
    )
    design = np.hstack([unit_dummies, factor_dummies])
    normal_matrix = design.T @ design + penalty * np.eye(design.shape[1])
    effects = np.linalg.lstsq(
        normal_matrix, design.T @ (values - np.mean(values)), rcond=1e-12
    )[0]
    return (
        unit_dummies @ effects[: unit_dummies.shape[1]],
        factor_dummies @ effects[unit_dummies.shape[1] :],
    )


def test_adjusted_ratings_match_ridge_regression(spark, data_dir):
    reviews_sql = (
        f"SELECT place_id, unnest(reviews, recursive := true) FROM ({LATEST_RECORDS})"
    )
    valid_reviews_sql = (
        f"FROM ({reviews_sql}) WHERE name IS NOT NULL AND stars BETWEEN 1 AND 5"
    )
    reviews = run_sql(valid_reviews_sql, data_dir).df()
    effects, _ = fit_dense_effects(
        reviews["place_id"], reviews["name"], reviews["stars"], 5
    )
    reviews["adjusted"] = reviews["stars"].mean() + effects
    expected = reviews.groupby("place_id").agg(
        {"stars": ["size", "mean"], "adjusted": "first"}
    )
    assert_rows_equal(bias_adjusted_ratings(spark, data_dir), expected.itertuples())


def test_country_and_year_effects_match_dense_least_squares(spark, data_dir):
    panel = load_curated_panel(data_dir, "hdi_value > 0 AND hdi_value <= 1")[
        [*KEY_COLUMNS, "hdi_value"]
    ]
    effects = fit_dense_effects(
        panel["country_code"], panel["year"], panel["hdi_value"], 0
    )
    panel["fitted"] = panel["hdi_value"].mean() + sum(effects)
    assert_rows_equal(
        queries.hdi_panel_effects(spark, data_dir), panel.itertuples(index=False)
    )


def test_two_way_effects_fit_disconnected_components_without_broadcast(
    spark, without_broadcasts
):
    cells = [(unit, unit + offset) for unit in range(4) for offset in range(3)] + [
        (9, 50),
        (9, 51),
    ]
    values = np.random.default_rng(3).normal(size=len(cells))
    rows = [(*cell, value) for cell, value in zip(cells, values.tolist())]
    df = make_df(spark, "unit int, factor int, value double", rows)
    fitted = fit_two_way_effects(df, "value", "unit", "factor")
    expected = values.mean() + sum(fit_dense_effects(*zip(*cells), values, 0))
    assert_rows_equal(
        fitted.selectExpr(
            "unit", "factor", "overall_mean + unit_effect + factor_effect"
        ),
        [(*cell, value) for cell, value in zip(cells, expected.tolist())],
    )


def test_two_way_effects_match_dense_fit_when_only_hot_key_is_broadcast(spark):
    df = spark.range(3000).selectExpr(
        "id DIV 3 AS unit", "if(id % 3 = 0, -1, id % 997) AS factor", "sin(id) AS value"
    )
    with scoped_settings(spark, {BROADCAST_LIMIT_KEY: "1000"}):
        fitted = fit_two_way_effects(
            df, "value", "unit", "factor", penalty=5
        ).toPandas()
    expected = fit_dense_effects(fitted["unit"], fitted["factor"], fitted["value"], 5)
    assert np.allclose(
        fitted[["unit_effect", "factor_effect"]].T, expected, rtol=0, atol=1e-9
    )


def test_effects_under_broadcast_limit_are_not_broadcast_every_iteration(
    spark, monkeypatch, capsys
):
    def explain_and_materialize(df, **metrics):
        df.explain()
        return pinned_with(df, **metrics)

    input_df = spark.range(3000).selectExpr(
        "id DIV 3 AS unit", "if(id % 3 = 0, -1, id % 997) AS factor", "sin(id) AS value"
    )
    monkeypatch.setattr(least_squares, "pinned_with", explain_and_materialize)
    with scoped_settings(spark, {BROADCAST_LIMIT_KEY: "500000"}):
        fitted = fit_two_way_effects(
            input_df, "value", "unit", "factor", penalty=50
        ).toPandas()
    plans = capsys.readouterr().out
    assert "SortMergeJoin" in plans and "BroadcastExchange" not in plans
    expected = fit_dense_effects(fitted["unit"], fitted["factor"], fitted["value"], 50)
    assert np.allclose(
        fitted[["unit_effect", "factor_effect"]].T, expected, rtol=0, atol=1e-9
    )


def test_regression_matches_dense_least_squares(spark, data_dir):
    panel = load_curated_panel(
        data_dir, "gdp_per_capita > 0 AND hdi_value > 0 AND hdi_value <= 1"
    )
    terms = {
        "intercept": np.ones(len(panel)),
        "log_gdp": np.log(panel["gdp_per_capita"]),
        "fdi_billions": panel["fdi_net_inflows"] / 1e9,
        "years_since_2000": panel["year"] - 2000,
    }
    target = panel["hdi_value"]
    coefficients, (ss_residual,), *_ = np.linalg.lstsq(
        np.column_stack([*terms.values()]), target
    )
    r_squared = float(1 - ss_residual / target.var(ddof=0) / len(panel))
    expected = [
        (*term, len(panel), r_squared) for term in zip(terms, coefficients.tolist())
    ]
    assert_rows_equal(queries.hdi_regression(spark, data_dir), expected)


def test_regression_handles_degenerate_inputs(spark):
    df = spark.range(50, numPartitions=3).selectExpr(
        "id / 7 AS x",
        "3 - id / 21 AS mirrored",
        "0.1D AS constant",
        "id * 1e300 AS huge",
    )
    assert fit_linear_regression(df, "constant", ["x", "mirrored"]) is None
    assert fit_linear_regression(df, "x", ["constant"]) is None
    assert fit_linear_regression(df.where("x < 0"), "mirrored", ["x"]) is None
    assert fit_linear_regression(df, "constant", ["x"]) == (
        pytest.approx(0.1),
        [0.0],
        50,
        None,
    )
    with pytest.raises(DataError, match="too large"):
        fit_linear_regression(df, "x", ["huge"])


def test_classifier_is_comparable_to_nearest_centroid_without_label_leakage(
    spark, sample_dir
):
    panel = load_curated_panel(
        sample_dir, "gdp_per_capita > 0 AND hdi_level <> 'Unknown'"
    )
    is_holdout = panel["year"] > 2015
    log_gdp = np.log(panel["gdp_per_capita"])
    centroids = log_gdp[~is_holdout].groupby(panel["hdi_level"]).mean()
    baseline_predictions = log_gdp[is_holdout].map(
        lambda value: (centroids - value).abs().idxmin()
    )
    baseline_accuracy = (baseline_predictions == panel["hdi_level"][is_holdout]).mean()

    predictions = collect_rows(queries.hdi_level_classifier(spark, sample_dir))
    assert_rows_equal(
        [row[:3] for row in predictions],
        panel[is_holdout][[*KEY_COLUMNS, "hdi_level"]].values,
    )
    assert (
        np.mean([actual == predicted for *_, actual, predicted in predictions])
        >= baseline_accuracy - 0.05
    )

    panel.loc[is_holdout, "hdi_level"] = "Withheld"
    masked_df = spark.createDataFrame(panel).repartition(5)
    expected = [(code, year, predicted) for code, year, _, predicted in predictions]
    assert_rows_equal(models.predict_hdi_levels(masked_df).drop("hdi_level"), expected)
    replicated_df = masked_df.selectExpr(
        "*", "explode(sequence(1, if(year > 2015, 1, 200)))"
    )
    assert_rows_equal(
        models.predict_hdi_levels(replicated_df).drop("hdi_level"), expected
    )
    assert models.predict_hdi_levels(masked_df.where("year > 2015")).isEmpty()


def test_classifier_handles_one_row_per_class_and_skips_invalid_rows(spark):
    schema = (
        "country_code string, year bigint, gdp_per_capita double, fdi_net_inflows double,"
        " hdi_level string"
    )
    train_rows = [("A", 2015, 100.0, 0.0, "Low"), ("B", 2015, 10_000.0, 0.0, "High")]
    test_rows = [("A", 2016, 200.0, -1e9, "Medium"), ("B", 2016, 9_000.0, 1e9, "High")]
    invalid_rows = [("C", 2016, 0.0, 0.0, "Low"), ("D", 2015, 200.0, 0.0, "Unknown")]
    predictions = models.predict_hdi_levels(
        make_df(spark, schema, [*train_rows, *test_rows, *invalid_rows])
    )
    assert_rows_equal(
        predictions, [("A", 2016, "Medium", "Low"), ("B", 2016, "High", "High")]
    )


def test_countries_with_identical_features_share_cluster_and_all_clusters_are_used(
    spark, awkward_dir
):
    panel = load_curated_panel(awkward_dir, "gdp_per_capita > 0")
    latest = panel.sort_values("year").groupby("country_code").tail(1)
    clustered = latest.merge(
        queries.country_clusters(spark, awkward_dir).toPandas(), how="outer"
    )
    by_features = clustered.groupby(
        ["gdp_per_capita", "life_expectancy", "education_years"]
    )
    assert len(clustered) == len(latest) > by_features.ngroups
    assert (by_features["cluster_no"].nunique() == 1).all()
    assert clustered["cluster_no"].nunique() == min(4, by_features.ngroups)


def test_country_clusters_are_converged_compact_and_deterministic(spark, sample_dir):
    panel = load_curated_panel(sample_dir, "gdp_per_capita > 0")
    latest = (
        panel.sort_values("year").groupby("country_code").tail(1).set_index(KEY_COLUMNS)
    )
    features = latest[["life_expectancy", "education_years"]].assign(
        g=np.log(latest.gdp_per_capita)
    )
    features = (features - features.mean()) / features.std(ddof=0)

    result = collect_rows(queries.country_clusters(spark, sample_dir))
    assert sorted(row[:2] for row in result) == sorted(features.index)
    cluster_ids = (
        pd.Series({row[:2]: row[2] for row in result}).loc[features.index].to_numpy()
    )
    assert set(cluster_ids) == {1, 2, 3, 4}

    def compute_inertia(labels) -> float:
        return (
            ((features - features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroid_diffs = (
        features.to_numpy()[:, None] - features.groupby(cluster_ids).mean().to_numpy()
    )
    assert (
        np.mean((centroid_diffs**2).sum(axis=2).argmin(axis=1) + 1 == cluster_ids)
        >= 0.98
    )
    assert compute_inertia(cluster_ids) <= compute_inertia(
        pd.qcut(features["g"].rank(method="first"), 4, labels=False)
    )
    assert_rows_equal(
        models.cluster_countries(spark.createDataFrame(panel).repartition(7)), result
    )


@pytest.mark.parametrize(
    ("values", "used"),
    [([0.0] * 40 + [1.0, 2.0, 3.0], 4), ([0.1] * 9 + [0.7], 2), ([5.0], 1)],
)
def test_k_means_uses_as_many_clusters_as_possible(spark, values, used):
    assignments = set(
        collect_rows(
            k_means(make_df(spark, "x double", zip(values)), ["x"], 4, "group")
        )
    )
    assert sorted(cluster_id for _, cluster_id in assignments) == list(
        range(1, used + 1)
    )


def test_imputation_preserves_observed_values_and_fills_all_missing(spark, data_dir):
    feeds = [read_input(spark, data_dir, table) for table in ("hdi_raw", "wdi_raw")]
    original = (
        imputation.build_combined_panel(*feeds)
        .toPandas()
        .melt(KEY_COLUMNS, var_name="indicator")
    )
    imputed = queries.indicator_model_imputation(spark, data_dir).toPandas()
    merged = original.merge(
        imputed, on=[*KEY_COLUMNS, "indicator"], suffixes=("_given", ""), validate="1:1"
    )
    assert len(merged) == len(original) == len(imputed)
    is_observed = merged["value_given"].notna()
    assert ((merged["method"] == "observed") == is_observed).all()
    assert np.allclose(merged["value"][is_observed], merged["value_given"][is_observed])
    assert np.isfinite(merged["value"]).all()
    assert set(merged["method"]) == {"observed", "interpolated", "model"}


def test_imputation_interpolates_short_gaps_and_uses_model_for_long_gaps(spark):
    def true_life_expectancy(country: int, year: int) -> float:
        return 50.0 + country + (year - 2000) / 4

    masked_keys = {(5, 2001), (5, 2003), *((25, year) for year in range(2000, 2012))}
    rows = [
        {
            "country_code": f"C{n}",
            "year": year,
            "hdi_value": true_life_expectancy(n, year) / 100,
        }
        | (
            {}
            if (n, year) in masked_keys
            else {"life_expectancy": true_life_expectancy(n, year)}
        )
        for n in range(30)
        for year in (2000, 2001, *range(2003, 2012))
    ]
    indicator_ddl = ", ".join(f"{name} double" for name in imputation.INDICATORS)
    imputed = imputation.impute(
        make_df(spark, f"country_code string, year bigint, {indicator_ddl}", rows)
    )
    for code, year, indicator, value, method in imputed.where(
        "method <> 'observed'"
    ).collect():
        if indicator != "life_expectancy":
            assert (value, method) == (None, "unavailable")
        elif code == "C5":
            assert (value, method) == (
                pytest.approx(true_life_expectancy(5, year)),
                "interpolated",
            )
        else:
            assert (value, method) == (
                pytest.approx(true_life_expectancy(25, year), abs=1),
                "model",
            )


def test_imputation_outperforms_yearly_mean_on_held_out_series(spark, sample_dir):
    errors = queries.imputation_backtest(spark, sample_dir).collect()
    assert {row.indicator for row in errors} == set(imputation.INDICATORS)
    for row in errors:
        assert row.held_out_cells > 100
        # FDI inflows are mostly noise, whereas the other indicators are strongly correlated.
        max_error_ratio = 1.0 if row.indicator == "fdi_net_inflows" else 0.6
        assert row.model_error < max_error_ratio * row.year_mean_error, row

"""Distributed least-squares fits. Only aggregates are collected to the driver."""

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, covar_pop, lit, xxhash64

from feedmill.operators.columns import union_by_name
from feedmill.operators.joins import repeated_lookup
from feedmill.running import DataError, cached, pinned, pinned_with, release
from feedmill.session import get_shuffle_partitions

# Features count as collinear when their correlation matrix has an eigenvalue below this.
_RANK_TOLERANCE = 1e-11
# An error this small is rounding noise, so a further step would be numerically unstable.
_ERROR_TOLERANCE = 1e-12
_MIN_ROWS_PER_TASK = 10_000


class Moments(NamedTuple):
    """The row count, means and population covariances of a set of columns."""

    count: int
    mean: np.ndarray
    covariance: np.ndarray


class LinearFit(NamedTuple):
    """An ordinary least-squares fit; ``r_squared`` is None when the target is constant."""

    intercept: float
    slopes: list[float]
    count: int
    r_squared: float | None


def compute_moments(
    rows: DataFrame, columns: Sequence[str], label: str | None = None
) -> dict[str | None, Moments]:
    """Compute the moments of complete rows, grouped by the low-cardinality column ``label``.

    Without a label, the result has a single entry keyed by None. Empty input gives an empty dict.
    """
    num_cols = len(columns)
    upper_indices = np.triu_indices(num_cols)
    summary_df = rows.groupBy(col(label) if label else lit(None)).agg(
        F.count("*"),
        array(*map(avg, columns)),
        array(*[covar_pop(columns[i], columns[j]) for i, j in zip(*upper_indices)]),
    )
    moments_by_label = {}
    for value, count, means, upper_covariances in summary_df.collect():
        if not np.isfinite(upper_covariances).all():
            raise DataError(f"Some of {list(columns)} are too large to be squared.")
        covariance = np.zeros((num_cols, num_cols))
        covariance[upper_indices] = covariance.T[upper_indices] = upper_covariances
        moments_by_label[value] = Moments(count, np.array(means), covariance)
    return moments_by_label


def fit_linear_regression(
    rows: DataFrame, target: str, features: Sequence[str]
) -> LinearFit | None:
    """Fit a linear regression with an intercept in one pass. Return None if no fit is unique."""
    moments = compute_moments(rows, [*features, target]).get(None)
    if moments is None:
        return None
    count, mean, covariance = moments
    scale = np.sqrt(np.diag(covariance)[:-1])
    if not scale.all():
        return None
    correlation = covariance[:-1, :-1] / np.outer(scale, scale)
    if np.linalg.matrix_rank(correlation, tol=_RANK_TOLERANCE) < len(features):
        return None
    slopes = np.linalg.solve(correlation, covariance[:-1, -1] / scale) / scale
    variance = covariance[-1, -1]
    r_squared = float(slopes @ covariance[:-1, -1] / variance) if variance else None
    return LinearFit(
        float(mean[-1] - slopes @ mean[:-1]), slopes.tolist(), count, r_squared
    )


def fit_two_way_effects(
    rows: DataFrame,
    value: str,
    unit: str,
    factor: str,
    penalty: float = 0.0,
    tolerance: float = 1e-9,
    max_iterations: int = 1000,
) -> DataFrame:
    """Fit ``value`` as ``overall_mean`` + ``unit_effect`` + ``factor_effect``, added as columns.

    The fit minimises the squared errors plus an L2 ``penalty`` on the effects. Each unit must have
    few rows, such as one per year for a country. A factor level may have any number.

    Given the factor effects, each unit's effect is a regularised mean of its own rows. This leaves
    a linear system in the factor effects, solved with the conjugate gradient variant of
    Chronopoulos and Gear (1989), which needs a single pass over the rows per iteration.
    """
    # Spark sorts much faster by a numeric hash than by ids with a common prefix.
    unit_key = ["_unit_hash", unit]
    rows = rows.withColumn("_unit_hash", xxhash64(unit))
    unit_window = Window.partitionBy(*unit_key)

    def estimate_unit_effect(values: Column) -> Column:
        return F.sum(values).over(unit_window) / (
            F.count("*").over(unit_window) + penalty
        )

    materialized_df, metrics = pinned_with(rows, count=F.count("*"), mean=avg(value))
    overall_mean = metrics["mean"] or 0.0
    centred = col(value) - overall_mean
    # Spark doesn't coalesce a cached table's small partitions, and every iteration would scan them.
    max_partitions = get_shuffle_partitions(rows.sparkSession)
    num_partitions = min(max_partitions, metrics["count"] // _MIN_ROWS_PER_TASK + 1)
    with ExitStack() as stack:
        partitioned_df = materialized_df.repartition(
            num_partitions, *unit_key
        ).sortWithinPartitions(*unit_key)
        rows = stack.enter_context(cached(partitioned_df))
        residuals = rows.select(
            factor, (centred - estimate_unit_effect(centred)).alias("residual")
        )
        weight = (F.count("*") + penalty).alias("weight")
        system = pinned(
            residuals.groupBy(factor).agg(weight, F.sum("residual").alias("residual"))
        )
        # If the effects can be broadcast, the rows stay partitioned by unit in every iteration.
        lookup_context = repeated_lookup(
            rows, system.drop("weight"), [factor], [unit], num_partitions
        )
        join_to_rows = stack.enter_context(lookup_context)

        def matvec(trial_df: DataFrame) -> DataFrame:
            trial = col("trial")
            row_terms = join_to_rows(trial_df).select(
                factor, (trial - estimate_unit_effect(trial)).alias("response")
            )
            return row_terms.union(trial_df.select(factor, trial * penalty))

        effects, state = _solve_conjugate_gradient(
            system, factor, matvec, tolerance, max_iterations
        )
        fitted_df = join_to_rows(effects.toDF(factor, "factor_effect")).withColumns(
            {
                "unit_effect": estimate_unit_effect(centred - col("factor_effect")),
                "overall_mean": lit(overall_mean),
            }
        )
        fitted_df = pinned(fitted_df.drop("_unit_hash"))
    release(materialized_df, system, state)
    return fitted_df


def _solve_conjugate_gradient(
    system: DataFrame,
    key: str,
    matvec: Callable[[DataFrame], DataFrame],
    tolerance: float,
    max_iterations: int,
) -> tuple[DataFrame, DataFrame]:
    """Solve a symmetric linear system, given rows of (key, weight, residual).

    Return (key, solution) and the materialized state backing it; earlier states are released.

    ``weight`` is the diagonal preconditioner and ``residual`` starts as the right-hand side.
    ``matvec`` maps rows of (key, trial) to terms (key, response) that sum to the product of the
    system matrix and the trial vector. ``push`` is the product of the matrix and the search
    ``direction``, updated incrementally from the responses to avoid an extra pass.
    """
    state = system.withColumns(
        dict.fromkeys(["solution", "direction", "push"], lit(0.0))
    )
    sums = [F.sum(name).alias(name) for name in [*state.drop(key).columns, "response"]]
    trial = col("residual") / col("weight")
    alpha = previous_norm = None
    stale_dfs = []
    for _ in range(max_iterations):
        terms = matvec(state.select(key, trial.alias("trial")))
        state, metrics = pinned_with(
            union_by_name([state, terms]).groupBy(key).agg(*sums),
            error=F.max(F.abs(trial)),
            norm=F.sum(trial * col("residual")),
            curvature=F.sum(trial * col("response")),
        )
        release(*stale_dfs)
        stale_dfs = [materialized_state := state]
        if (metrics["error"] or 0.0) <= _ERROR_TOLERANCE:
            return state.select(key, "solution"), materialized_state

        norm = metrics["norm"]
        curvature = metrics["curvature"]
        beta = norm / previous_norm if previous_norm else 0.0
        alpha = norm / (curvature - beta * norm / alpha) if alpha else norm / curvature
        previous_norm = norm
        direction = trial + beta * col("direction")
        direction_product = col("response") + beta * col("push")
        state = state.withColumns(
            {
                "direction": direction,
                "push": direction_product,
                "solution": col("solution") + alpha * direction,
                "residual": col("residual") - alpha * direction_product,
            }
        ).drop("response")
        if metrics["error"] <= tolerance:
            return state.select(key, "solution"), materialized_state
    raise ArithmeticError(f"The fit did not settle within {max_iterations} passes.")

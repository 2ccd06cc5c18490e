"""Columns defined by configuration: formulas and threshold bands."""

from collections.abc import Callable, Collection, Iterable, Sequence
from typing import NamedTuple, TypeVar

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit, when

from feedmill.functions.numbers import finite_or_null
from feedmill.operators.columns import column
from feedmill.running import JOB_EXCEPTIONS, log
from feedmill.storage import make_unique_name

Result = TypeVar("Result")

UNKNOWN_LABEL = "Unknown"


class Formula(NamedTuple):
    """A target column and the numeric Spark SQL expression that computes it."""

    target: str | None = None
    expression: str | None = None

    @property
    def is_complete(self) -> bool:
        """Whether both the target and the expression are set."""
        return bool(self.target and self.expression)


class Band(NamedTuple):
    """A labelled range with an exclusive upper bound. Lower bands take precedence."""

    label: str = UNKNOWN_LABEL
    below: float = 0.0


def add_formulas(
    df: DataFrame, formulas: Sequence[Formula], failed_indices: Collection[int] = ()
) -> tuple[DataFrame, list[Formula]]:
    """Apply formulas in order, and return the result with the formulas that failed.

    A later formula may read or overwrite an earlier target. Formulas missing a target or an
    expression are skipped. A formula that Spark can't resolve, or that is listed in
    ``failed_indices``, produces a null column. Non-finite results, such as those from division by
    zero, become null in the affected rows.
    """
    spark, failed_formulas = df.sparkSession, []
    if not any(formula.is_complete for formula in formulas):
        return df, failed_formulas
    # In ANSI mode x / 0 would fail. An expression keeps the mode in which it was resolved, so
    # resolve the formulas in a separate session to leave the caller's settings unchanged.
    non_ansi_session = spark.newSession()
    non_ansi_session.conf.set("spark.sql.ansi.enabled", "false")
    df = _transfer_to_session(non_ansi_session, df)
    for index, formula in enumerate(formulas):
        if not formula.is_complete:
            continue
        if (
            index in failed_indices
            or (result_df := _try_apply_formula(df, formula)) is None
        ):
            failed_formulas.append(formula)
            result_df = df.withColumn(formula.target, lit(None).cast("double"))
        df = result_df.withColumn(
            formula.target, finite_or_null(column(formula.target))
        )
    return _transfer_to_session(spark, df), failed_formulas


def write_with_formulas(
    df: DataFrame, formulas: Sequence[Formula], write: Callable[[DataFrame], Result]
) -> tuple[Result, list[Formula]]:
    """Add the formula columns, call ``write``, and return its result with the failed formulas.

    Some formulas fail only at runtime, on specific rows. If the write fails, the first such
    formula is replaced with a null column and the write is retried. Other failures are re-raised.
    """
    failed_indices = set()
    while True:
        enriched_df, failed_formulas = add_formulas(df, formulas, failed_indices)
        try:
            return write(enriched_df), failed_formulas
        except JOB_EXCEPTIONS:
            steps = (
                add_formulas(df, formulas[:n], failed_indices)[0]
                for n in range(len(formulas) + 1)
            )
            failed_step = next(
                (n for n, step in enumerate(steps) if not _can_evaluate(step)), 0
            )
            if not failed_step or failed_step - 1 in failed_indices:
                raise
            log.warning("%s fails on some row.", formulas[failed_step - 1])
            failed_indices.add(failed_step - 1)


def _try_apply_formula(df: DataFrame, formula: Formula) -> DataFrame | None:
    try:
        return df.withColumn(formula.target, expr(formula.expression).cast("double"))
    except AnalysisException as error:
        log.warning("%s can't be evaluated: %s", formula, error.getCondition())
        return None


def _transfer_to_session(session: SparkSession, df: DataFrame) -> DataFrame:
    view_name = make_unique_name("handover")
    df.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)


def _can_evaluate(df: DataFrame) -> bool:
    try:
        df.write.format("noop").mode("overwrite").save()
    except JOB_EXCEPTIONS:
        return False
    return True


def band_label(value: Column, bands: Iterable[Band]) -> Column:
    """Return the label of the lowest band whose upper bound exceeds the value, or 'Unknown'."""
    sorted_bands = sorted(bands, key=lambda band: band.below)
    labels = [when(value < band.below, band.label) for band in sorted_bands]
    return coalesce(*labels, lit(UNKNOWN_LABEL))

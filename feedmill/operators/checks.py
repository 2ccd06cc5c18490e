"""Declarative data quality checks. Each check queries for violations and passes if it finds none."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    when,
)

from feedmill.operators.columns import (
    quoted,
    build_struct,
    create_literal_df,
    union_by_name,
)
from feedmill.operators.joins import balanced_lookup, lookup_join
from feedmill.running import JOB_EXCEPTIONS, DataError, pinned, run_concurrently

Models = Mapping[str, DataFrame]

_REPORT_SCHEMA = (
    "model string, column_name string, check_kind string, failures bigint, status string,"
    " problem string"
)


@dataclass(frozen=True)
class RowCheck:
    """Check that no row of the model matches ``violation``, a Spark SQL predicate."""

    model: str
    column: str
    kind: str
    violation: str

    def violations(self, models: Models) -> DataFrame:
        """Return the rows matching the predicate. A null result is not a violation."""
        return models[self.model].filter(self.violation)


@dataclass(frozen=True)
class UniqueCheck:
    """Check that the column's non-null values are unique."""

    model: str
    column: str
    kind = "unique"

    def violations(self, models: Models) -> DataFrame:
        """Return each duplicated value with its ``row_count``."""
        return _value_counts(models[self.model], self.column).filter(
            col("row_count") > 1
        )

    def failures(self, models: Models) -> DataFrame:
        """Return a single row with the number of duplicated values."""
        return self.violations(models).agg(count("*").alias("failures"))


@dataclass(frozen=True)
class RelationshipCheck:
    """Check referential integrity: every non-null value must exist in the parent model's column."""

    model: str
    column: str
    parent_model: str
    parent_column: str
    kind = "relationships"

    def violations(self, models: Models) -> DataFrame:
        """Return the orphan rows. Their keys are computed first because there are usually few."""
        orphan_keys_df = pinned(self._orphan_counts(models).select(self.column))
        return balanced_lookup(
            models[self.model], orphan_keys_df, [self.column], "left_semi"
        )

    def failures(self, models: Models) -> DataFrame:
        """Return a single row with the number of orphan rows."""
        orphan_count = coalesce(F.sum("row_count"), lit(0))
        return self._orphan_counts(models).agg(orphan_count.alias("failures"))

    def _orphan_counts(self, models: Models) -> DataFrame:
        parent_keys_df = models[self.parent_model].select(
            col(self.parent_column).alias(self.column)
        )
        counts_df = _value_counts(models[self.model], self.column)
        return lookup_join(
            counts_df, parent_keys_df.distinct(), [self.column], "left_anti"
        )


@dataclass(frozen=True)
class QueryCheck:
    """Check that a Spark SQL query, which references models as tables, returns no rows."""

    model: str
    column: str
    statement: str
    kind = "custom"

    def violations(self, models: Models) -> DataFrame:
        """Return the query result. It runs as a subquery, so it is read-only and leaves no view."""
        tables = {f"model_{i}": df for i, df in enumerate(models.values())}
        ctes = ", ".join(
            f"{quoted(name)} AS (TABLE {{{table}}})"
            for name, table in zip(models, tables)
        )
        query = self.statement.strip().rstrip(";").replace("{", "{{").replace("}", "}}")
        spark = models[self.model].sparkSession
        return spark.sql(f"WITH {ctes} SELECT * FROM (\n{query}\n)", **tables)

    def failures(self, models: Models) -> DataFrame:
        """Return a single row with the query's row count."""
        return self.violations(models).agg(count("*").alias("failures"))


@dataclass(frozen=True)
class InvalidCheck:
    """A check that cannot run because its definition is invalid."""

    model: str
    column: str
    kind: str
    problem: str

    def failures(self, models: Models) -> DataFrame:
        """Always raise ``DataError`` with ``problem`` as the message."""
        raise DataError(self.problem)


Check = RowCheck | UniqueCheck | RelationshipCheck | QueryCheck | InvalidCheck


def not_null(model: str, column: str) -> RowCheck:
    """Create a check that the column contains no nulls."""
    return RowCheck(model, column, "not_null", f"{quoted(column)} IS NULL")


def find_duplicate_values(checks: Sequence[UniqueCheck], models: Models) -> DataFrame:
    """Return uniqueness violations as (model, column_name, key_value, row_count)."""
    return union_by_name(
        check.violations(models).select(
            lit(check.model).alias("model"),
            lit(check.column).alias("column_name"),
            col(check.column).cast("string").alias("key_value"),
            "row_count",
        )
        for check in checks
    )


def find_failing_rows(rules: Sequence[RowCheck], models: Models) -> DataFrame:
    """Return each row once per rule it violates, with ``model`` and ``column_name`` prepended.

    Each model is scanned once for all its rules.
    """

    def find_model_violations(model: str, model_rules: list[RowCheck]) -> DataFrame:
        failed_cols = [when(expr(rule.violation), rule.column) for rule in model_rules]
        column_name = explode(array_compact(array(*failed_cols))).alias("column_name")
        failing_df = models[model].filter(coalesce(*failed_cols).isNotNull())
        return failing_df.select(lit(model).alias("model"), column_name, "*")

    return union_by_name(
        find_model_violations(*entry) for entry in _group_rules_by_model(rules).items()
    )


def check_report(checks: Sequence[Check], models: Models) -> DataFrame:
    """Build a report with (model, column_name, check_kind, failures, status) for each check.

    ``status`` is 'pass' or 'fail'. All row checks on a model share a single scan.
    """

    def build_report_row(check: Check, failures: Column) -> Column:
        return build_struct(
            model=lit(check.model),
            column_name=lit(check.column),
            check_kind=lit(check.kind),
            failures=failures,
        )

    report_dfs = [
        check.failures(models).select(
            array(build_report_row(check, col("failures"))).alias("lines")
        )
        for check in checks
        if not isinstance(check, RowCheck)
    ]
    for model, rules in _group_rules_by_model(checks).items():
        report_rows = [
            build_report_row(rule, count_if(expr(rule.violation))) for rule in rules
        ]
        report_dfs.append(models[model].agg(array(*report_rows).alias("lines")))
    status = when(col("failures") == 0, "pass").otherwise("fail")
    return (
        union_by_name(report_dfs).select(inline("lines")).withColumn("status", status)
    )


def run_checks(checks: Sequence[Check], models: Models) -> DataFrame:
    """Eagerly evaluate ``check_report``.

    A check that cannot run gets status 'error' and an error message in ``problem``. All checks run
    as one query. If that fails, they are retried individually to isolate the errors.
    """
    spark = next(iter(models.values())).sparkSession

    def collect_results(batch: Sequence[Check]) -> list[tuple]:
        try:
            return [(*row, None) for row in check_report(batch, models).collect()]
        except KeyError as error:
            error_message = f"There is no model called {error.args[0]}."
        except (DataError, *JOB_EXCEPTIONS) as error:
            error_message = str(error).strip().splitlines()[0]
        if len(batch) > 1:
            return sum(
                run_concurrently(
                    spark, *[partial(collect_results, [check]) for check in batch]
                ),
                [],
            )
        return [
            (
                batch[0].model,
                batch[0].column,
                batch[0].kind,
                None,
                "error",
                error_message,
            )
        ]

    return create_literal_df(
        spark, _REPORT_SCHEMA, collect_results(checks) if checks else []
    )


def _group_rules_by_model(checks: Sequence[Check]) -> dict[str, list[RowCheck]]:
    rules_by_model = {}
    for check in checks:
        if isinstance(check, RowCheck):
            rules_by_model.setdefault(check.model, []).append(check)
    return rules_by_model


def _value_counts(df: DataFrame, col_name: str) -> DataFrame:
    """Count rows per non-null value.

    Nulls count as 0 and are dropped afterwards, as filtering first would compute a hashed key twice.
    """
    return (
        df.groupBy(col_name)
        .agg(count(col_name).alias("row_count"))
        .filter(col("row_count") > 0)
    )

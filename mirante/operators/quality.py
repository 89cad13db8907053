"""Data quality tests. Each test selects its failing rows and passes if there are none."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    get,
    isnull,
    lit,
    when,
)

from mirante.functions.columns import any_of
from mirante.functions.json import row_as_json
from mirante.operators.rows import union_all
from mirante.sources.schemas import Schema
from mirante.sources.store import Store, Table
from mirante.sources.tables import create_literal_df

log = logging.getLogger(__name__)

_TEST_KEY = {"model": "string", "column_name": "string", "test_name": "string"}
FAILING_ROWS = Table("failing_rows", {**_TEST_KEY, "failing_row": "string"})
TEST_REPORT = Table(
    "test_report", {**_TEST_KEY, "failures": "bigint", "status": "string"}
)


@dataclass(frozen=True)
class ColumnRule:
    """A single-column test; ``breaks`` maps the column to a predicate that is true for failing rows."""

    column: str
    test: str
    breaks: Callable[[Column], Column]
    severity: str = "error"

    def as_warning(self) -> ColumnRule:
        """Return a copy of this rule that reports violations without failing the run."""
        return replace(self, severity="warn")


def not_null(column: str) -> ColumnRule:
    """Require values to be non-null."""
    return ColumnRule(column, "not_null", isnull)


def accepted_range(column: str, min_value: Any, max_value: Any) -> ColumnRule:
    """Require values to be within an inclusive range; nulls pass."""
    return ColumnRule(
        column, "accepted_range", lambda value: ~value.between(min_value, max_value)
    )


def accepted_values(column: str, values: Sequence[Any]) -> ColumnRule:
    """Require values to be in the given list; nulls pass."""
    return ColumnRule(
        column,
        "accepted_values",
        lambda value: value.isNotNull() & ~value.isin(*values),
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their counts in ``occurrences``."""
    return (
        df.groupBy(*keys)
        .agg(F.count("*").alias("occurrences"))
        .where("occurrences > 1")
    )


def find_orphans(df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose foreign ``key`` has no match in ``parent_df``."""
    return df.join(parent_df.select(key), key, "left_anti")


def find_schema_mismatches(df: DataFrame, expected: Schema) -> list[str]:
    """Return a message for each expected column that is missing or has the wrong type."""
    actual = dict(df.dtypes)
    return [
        (
            f"column {name} is {actual[name]}, not {dtype}"
            if name in actual
            else f"column {name} is missing"
        )
        for name, dtype in expected.items()
        if actual.get(name) != dtype
    ]


class CheckResult(NamedTuple):
    """The result of one test, including its failing row count."""

    model: str
    column_name: str
    test_name: str
    severity: str
    failures: int = 0
    has_warning: bool = False

    @property
    def status(self) -> str:
        """The test's severity if any rows fail; otherwise 'warn' if it has a warning, or 'pass'."""
        return (
            self.severity if self.failures else "warn" if self.has_warning else "pass"
        )

    @property
    def key(self) -> tuple[str, str, str]:
        """The unique identifier of this test within its suite."""
        return self.model, self.column_name, self.test_name


@dataclass(frozen=True)
class QualityReport:
    """The results of all tests in a suite."""

    outcomes: list[CheckResult]

    @property
    def passed(self) -> bool:
        """True if no test with severity 'error' has failing rows."""
        return all(outcome.status != "error" for outcome in self.outcomes)

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per test: model, column_name, test_name, failures, passed."""
        return self.statuses(spark).selectExpr(
            *_TEST_KEY, "failures", "failures = 0 AS passed"
        )

    def statuses(self, spark: SparkSession) -> DataFrame:
        """Return one row per test: model, column_name, test_name, failures, status."""
        rows = (
            (*outcome.key, outcome.failures, outcome.status)
            for outcome in self.outcomes
        )
        return create_literal_df(spark, TEST_REPORT.schema, rows)


class QualitySuite:
    """Data quality tests on any number of tables, run as a single Spark job."""

    def __init__(self) -> None:
        self._tests: list[CheckResult] = []
        self._failures: list[DataFrame] = []

    def columns(
        self, model: str, df: DataFrame, rules: Sequence[ColumnRule]
    ) -> QualitySuite:
        """Add column rules, all evaluated in a single scan of ``df``."""
        tests = [
            CheckResult(model, rule.column, rule.test, rule.severity) for rule in rules
        ]
        return (
            self._add(df, tests, [rule.breaks(col(rule.column)) for rule in rules])
            if rules
            else self
        )

    def expect_none(
        self,
        model: str,
        column: str,
        test: str,
        failing_df: DataFrame,
        severity: str = "error",
    ) -> QualitySuite:
        """Add a test that passes only if ``failing_df`` is empty."""
        return self._add(
            failing_df, [CheckResult(model, column, test, severity)], [lit(True)]
        )

    def rating(self, model: str, test: str, status_df: DataFrame) -> QualitySuite:
        """Add a table-level test from a small DataFrame whose ``status`` is 'pass', 'warn' or 'error'."""
        outcome = CheckResult(
            model,
            "",
            test,
            "error",
            has_warning=not status_df.where("status = 'warn'").isEmpty(),
        )
        return self._add(status_df, [outcome], [col("status") == "error"])

    def run(self, store: Store) -> QualityReport:
        """Store all failing rows as JSON, overwriting the previous run, and report failure counts per test."""
        failures = store.replace(FAILING_ROWS, union_all(self._failures))
        count_by_test = {
            tuple(test): count
            for *test, count in failures.groupBy(*_TEST_KEY).count().collect()
        }
        report = QualityReport(
            [
                test._replace(failures=count_by_test.get(test.key, 0))
                for test in self._tests
            ]
        )
        for outcome in report.outcomes:
            if outcome.failures:
                log.warning(
                    "%s.%s: %s (%s) has %d failing rows",
                    *outcome.key,
                    outcome.severity,
                    outcome.failures,
                )
        if not report.passed:
            log.error(
                "Data tests failed; the failing rows are in %s/%s",
                store.path,
                FAILING_ROWS.name,
            )
        return report

    def _add(
        self, df: DataFrame, tests: Sequence[CheckResult], conditions: Sequence[Column]
    ) -> QualitySuite:
        """Register tests on ``df``, each paired with its failure condition."""
        failed_test_keys = []
        for test, is_failure in zip(tests, conditions, strict=True):
            if any(test.key == other.key for other in self._tests):
                raise ValueError(f"The suite already has a test {test.key}")
            self._tests.append(test)
            failed_test_keys.append(when(is_failure, lit(list(test.key))))
        failures = df.where(any_of(conditions)).select(
            explode(array_compact(array(*failed_test_keys))).alias("test"),
            row_as_json(keep_nulls=True).alias("failing_row"),
        )
        test_key = (
            get("test", index).alias(name) for index, name in enumerate(_TEST_KEY)
        )
        self._failures.append(failures.select(*test_key, "failing_row"))
        return self

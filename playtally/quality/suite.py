"""Run the declared column tests and business rule tests against a set of models."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from playtally.operators.frames import report_frame, union_all
from playtally.quality import columns, rules
from playtally.quality.declarations import COLUMN_TESTS, ColumnTests
from playtally.runtime import run_concurrently

log = logging.getLogger(__name__)

Models = Mapping[str, DataFrame]
Declarations = Mapping[str, ColumnTests]

RULES_MODEL = "stage_events"
TEST_KEY = ("model", "column_name", "test_name")


@dataclass(frozen=True)
class Result:
    """The result of one test. `column_name` is empty for business rule tests."""

    model: str
    column_name: str
    test_name: str
    violations: int
    passed: bool


@dataclass(frozen=True)
class SuiteOutcome:
    """The overall result of a test suite run."""

    tests_run: int
    tests_failed: int

    @property
    def passed(self) -> bool:
        """Whether all tests passed."""
        return self.tests_failed == 0


def _with_model_name(name: str, df: DataFrame) -> DataFrame:
    return df.select(lit(name).alias("model"), "*")


def count_missing_values(
    models: Models, declarations: Declarations = COLUMN_TESTS
) -> DataFrame:
    """Count the nulls in each column declared not null."""
    return union_all(
        _with_model_name(name, columns.null_counts(models[name], tests.not_null))
        for name, tests in declarations.items()
        if tests.not_null
    )


def find_duplicate_values(
    models: Models, declarations: Declarations = COLUMN_TESTS
) -> DataFrame:
    """Return the duplicate values in columns declared unique."""
    return union_all(
        _with_model_name(name, columns.unique(models[name], column))
        for name, tests in declarations.items()
        for column in tests.unique
    )


def find_unaccepted_values(
    models: Models, declarations: Declarations = COLUMN_TESTS
) -> DataFrame:
    """Return the values that are not among their column's accepted values."""
    return union_all(
        _with_model_name(
            name, columns.unaccepted_counts(models[name], tests.accepted_values)
        )
        for name, tests in declarations.items()
        if tests.accepted_values
    )


def run_column_tests(model: str, rows: DataFrame, tests: ColumnTests) -> list[Result]:
    """Run a model's not-null, uniqueness and accepted-values tests."""
    counts = columns.count_violations(rows, tests.not_null, tests.accepted_values)
    counts |= {
        (name, "unique"): columns.unique(rows, name).count() for name in tests.unique
    }
    return [Result(model, *test, count, count == 0) for test, count in counts.items()]


def _run_rule(rule: Callable[..., DataFrame], *inputs: DataFrame) -> list[Result]:
    count = rule(*inputs).count()
    return [Result(RULES_MODEL, "", rule.__name__, count, count == 0)]


def run_suite(
    models: Models, currencies: DataFrame, declarations: Declarations = COLUMN_TESTS
) -> DataFrame:
    """Run all tests concurrently and return one `Result` row per test, even if some fail."""
    spark = currencies.sparkSession
    events = models[RULES_MODEL]
    sessions = models["session_facts"]
    results = run_concurrently(
        spark,
        partial(_run_rule, rules.check_session_before_install, sessions, events),
        partial(_run_rule, rules.check_first_purchase_flag, events),
        partial(_run_rule, rules.check_session_length, sessions),
        partial(_run_rule, rules.check_currency_country, events, currencies),
        partial(_run_rule, rules.check_purchase_prices, events),
        partial(_run_rule, rules.check_ad_reward_balance, events),
        *(
            partial(run_column_tests, name, models[name], declarations[name])
            for name in declarations
        ),
    )
    return report_frame(spark, Result, chain.from_iterable(results))


def summarize_suite(results: DataFrame) -> SuiteOutcome:
    """Summarize the results of `run_suite` and log a warning if any test failed."""
    tests_run, tests_failed = results.agg(
        F.count("*"), count_if(~col("passed"))
    ).first()
    if tests_failed:
        log.warning("%d of %d data tests failed.", tests_failed, tests_run)
    return SuiteOutcome(tests_run, tests_failed)

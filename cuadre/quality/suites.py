"""Data test suites declared in YAML, with results reported per workbook."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.catalog import SALE_SHEETS
from cuadre.marts.clients import client_dimension
from cuadre.marts.facts import build_sale_facts
from cuadre.operators.frames import union_all
from cuadre.operators.skew import hot_key_join
from cuadre.sources.inputs import read_input
from cuadre.sources.releases import Release, new_release
from cuadre.sources.settings import SettingsError, read_entries
from cuadre.staging.ledger import union_staged_sheets
from cuadre.staging.views import read_models

STANDARD_SUITE = Path(__file__).with_name("tests.yml")

PASS, WARN, ERROR = "pass", "warn", "error"
CHECKS = ("not_null", "accepted_values", "unique", "relationships")

# A failing row is identified by the first of these columns present in its model.
_ROW_KEYS = ("row_num", "campaign_id", "client_key", "workbook_id")


@dataclass(frozen=True)
class DataTest:
    """A single check on a column. Nulls fail only ``not_null``, and values are compared exactly."""

    model: str
    column: str
    check: str
    severity: str = ERROR
    values: Sequence[object] = ()
    target: str = ""

    def validate(self, models: Mapping[str, DataFrame]) -> None:
        _require_known("check", self.check, CHECKS)
        _require_known("severity", self.severity, (WARN, ERROR))
        columns = [(self.model, self.column)]
        if self.check == "relationships":
            columns.append(self._target())
        for model, column in columns:
            _require_known("model", model, list(models))
            _require_known(f"column of {model}", column, models[model].columns)
        if self.check == "accepted_values" and (
            isinstance(self.values, str) or not self.values
        ):
            raise SettingsError(
                f"accepted_values of {self.column} needs a list of values"
            )

    def subject(self, test_id: int) -> list[Column]:
        metadata = {
            "model": self.model,
            "column_name": self.column,
            "check_name": self.check,
        }
        return [
            F.lit(value).alias(name)
            for name, value in {"test": test_id, **metadata}.items()
        ]

    def offences(self, models: Mapping[str, DataFrame]) -> DataFrame:
        """Return each failure as a ``row_key`` and ``value``, or a value and its ``occurrences``."""
        model, value = models[self.model], F.col("value")
        row_key = next(name for name in _ROW_KEYS if name in model.columns)
        rows = model.select(
            "workbook_id",
            F.col(row_key).cast("string").alias("row_key"),
            F.col(self.column).alias("value"),
            F.lit(1).cast("bigint").alias("occurrences"),
        )
        if self.check == "not_null":
            return rows.filter(value.isNull())
        rows = rows.filter(value.isNotNull())
        keys = ["workbook_id", "value"]
        if self.check == "relationships":
            target, column = self._target()
            parent_keys = (
                models[target]
                .select("workbook_id", F.col(column).alias("value"))
                .distinct()
            )
            return hot_key_join(rows, parent_keys, keys, ["row_key"], "left_anti")
        value_counts = rows.groupBy(*keys).agg(
            F.lit(None).cast("string").alias("row_key"),
            F.count("*").alias("occurrences"),
        )
        if self.check == "unique":
            return value_counts.filter("occurrences > 1")
        data_type = model.schema[self.column].dataType
        return value_counts.filter(
            ~value.isin(*(F.lit(accepted).cast(data_type) for accepted in self.values))
        )

    def _target(self) -> tuple[str, str]:
        model, _, column = str(self.target).partition(".")
        return model, column


def read_suite(path: str | Path = STANDARD_SUITE) -> list[DataTest]:
    """Read the tests listed under the ``tests`` key of a YAML file."""
    try:
        return [DataTest(**entry) for entry in read_entries(path, "tests")]
    except TypeError as error:
        raise SettingsError(f"{path}: {error}") from error


def load_suite_models(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Load the testable models: staged and unioned models, ``dim_clients`` and ``campaigns``."""
    models = read_models(spark, root)
    sales = build_sale_facts(
        union_staged_sheets({sheet: models[sheet.model] for sheet in SALE_SHEETS})
    )
    campaigns = read_input(spark, root, "campaigns")
    return {**models, "dim_clients": client_dimension(sales), "campaigns": campaigns}


def run_suite(
    models: Mapping[str, DataFrame], tests: Sequence[DataTest], root: str
) -> Release:
    """Run the tests and publish failures (``offences``) and per-workbook results (``verdicts``).

    Each test reports on the workbooks present in its model. An invalid test definition raises
    ``SettingsError`` before any test runs.
    """
    for test in tests:
        test.validate(models)
    failure_cols = (
        "workbook_id",
        "row_key",
        F.col("value").cast("string"),
        "occurrences",
    )
    failures = union_all(
        test.offences(models).select(*test.subject(test_id), *failure_cols)
        for test_id, test in enumerate(tests)
    )
    with new_release(failures.sparkSession, root) as release:
        release.write({"offences": failures})
        failure_counts = release.read("offences").groupBy("test", "workbook_id").count()
        results = _count_checked_rows(models, tests).join(
            failure_counts, ["test", "workbook_id"], "left"
        )
        columns = ["workbook_id", "model", "column_name", "check_name", "rows_checked"]
        result_exprs = [
            "coalesce(count, 0) AS failures",
            f"if(count > 0, severity, '{PASS}') AS status",
        ]
        release.write({"verdicts": results.selectExpr(*columns, *result_exprs)})
    return release


def _count_checked_rows(
    models: Mapping[str, DataFrame], tests: Sequence[DataTest]
) -> DataFrame:
    """Return row counts per test and workbook. Each model is counted once for all its tests."""
    tests_by_model: dict[str, list[Column]] = {}
    for test_id, test in enumerate(tests):
        severity = F.lit(test.severity).alias("severity")
        tests_by_model.setdefault(test.model, []).append(
            F.struct(*test.subject(test_id), severity)
        )
    return union_all(
        models[model]
        .groupBy("workbook_id")
        .agg(F.count("*").alias("rows_checked"))
        .select("*", F.inline(F.array(*test_structs)))
        for model, test_structs in tests_by_model.items()
    )


def _require_known(label: str, name: str, choices: Sequence[str]) -> None:
    if name not in choices:
        raise SettingsError(
            f"unknown {label}: {name!r}; choose from {', '.join(choices)}"
        )

"""Test helpers for comparing query results and inspecting physical plans."""

import math
import re
from pathlib import Path

import duckdb

from cuadre.definitions import definition

# Force large-data plans on small inputs by disabling partition coalescing and auto broadcast joins.
LARGE_DATA_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR[]": "array<string>",
    "INTEGER[]": "array<int>",
    "BIGINT[]": "array<bigint>",
}


def collect_sorted(df, *columns):
    """Collect a DataFrame as sorted tuples, optionally selecting only the given columns."""
    selected_df = df.select(*columns) if columns else df
    return sort_rows(selected_df.collect())


def sort_rows(rows):
    def sort_key(row):
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [f"{value:.6g}" for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual, expected):
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def run_reference_sql(root, statement):
    """Run SQL in DuckDB over the Parquet tables in `root` and return the schema and rows."""
    with duckdb.connect() as conn:
        for table in Path(root).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            conn.execute(f"CREATE VIEW {table.stem} AS FROM '{files}'")
        schema = conn.execute(f"DESCRIBE {statement}").fetchall()
        dtypes = [(name, _SPARK_TYPES[duckdb_type]) for name, duckdb_type, *_ in schema]
        return dtypes, conn.execute(statement).fetchall()


def assert_matches_definition(df, root, name):
    dtypes, rows = run_reference_sql(root, definition(name))
    assert df.dtypes == dtypes, f"{df.dtypes} != {dtypes}"
    assert_same_rows(df.collect(), rows)


def get_physical_plan(df):
    """Return the formatted physical plan as untruncated text."""
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), "formatted")


def count_shuffled_rows(df):
    """Execute a DataFrame and return the total rows shuffled, to three significant digits."""
    df.collect()
    counts = re.findall(
        r"ShuffleQueryStage \(\d+\), .*rowCount=([\d.E+]+)", get_physical_plan(df)
    )
    return sum(map(float, counts))


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-6)
    return got == wanted

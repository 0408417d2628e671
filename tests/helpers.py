"""Test helpers for comparing results and building small DataFrames."""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterable, Sequence
from contextlib import redirect_stdout
from io import StringIO
from uuid import uuid4

import duckdb
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from leasemill.expected_sql import build_expected_sql
from leasemill.schemas import INPUT_SCHEMAS
from leasemill.sources.tables import create_literal_df


def data_dir(scale: str) -> str:
    """Return the sample data folder for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds the sample data folders, such as sf0.001"
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def run_duckdb(folder: str, sql: str) -> duckdb.DuckDBPyRelation:
    """Run a DuckDB query over the tables in ``folder``."""
    connection = duckdb.default_connection()
    for table_name in INPUT_SCHEMAS:
        connection.sql(
            f"CREATE OR REPLACE VIEW {table_name} AS FROM '{folder}/{table_name}.parquet'"
        )
    return connection.sql(sql)


def table(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Sequence | dict]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    values = [
        [*map(row.get, schema.names)] if isinstance(row, dict) else row for row in rows
    ]
    return create_literal_df(spark, values, schema)


def evaluate(
    spark: SparkSession,
    expression: Column,
    values: Iterable,
    value_type: str = "string",
) -> list:
    """Evaluate ``expression`` with each input in the ``value`` column and return the results in input order."""
    input_df = table(
        spark, f"place int, value {value_type}", enumerate(values)
    ).repartition(1)
    return [
        result for _, result in sorted(input_df.select("place", expression).collect())
    ]


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. This is the final adaptive plan if ``df`` has been collected."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the total shuffle bytes written by its jobs."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    tracked_stages = [stage for stage in stages if tracker.getStageInfo(stage)]
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage).shuffleWriteBytes()
        for stage in tracked_stages
    )


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as plain tuples in a deterministic order."""
    return sort_rows(
        zip(*(column.to_pylist() for column in df.toArrow().columns), strict=True)
    )


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows that may contain nulls, lists and floats with rounding differences."""

    def sort_key(row: tuple) -> tuple:
        return repr([value for value in row if not isinstance(value, float)]), repr(row)

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows(df: DataFrame, expected_rows: Iterable[Sequence]) -> int:
    """Assert that ``df`` has exactly the expected rows, in any order, and return the row count."""
    actual = collect_sorted_rows(df)
    expected = sort_rows(expected_rows)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        matches = (
            (
                math.isclose(a, b, rel_tol=1e-9)
                if isinstance(a, float) and isinstance(b, float)
                else a == b
            )
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert all(
            matches
        ), f"got {actual_row}, expected {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"
    return len(actual)


def assert_matches_sql(df: DataFrame, query_name: str, folder: str) -> int:
    """Assert that ``df`` matches the result of the named reference SQL query, and return the row count."""
    expected = run_duckdb(folder, build_expected_sql(query_name))
    assert df.columns == expected.columns
    return assert_rows(df, expected.fetchall())

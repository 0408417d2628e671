"""Validate a warehouse against its declared constraints. Violations are reported, never raised."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leasemill.functions.columns import any_null
from leasemill.operators.constraints import (
    check_foreign_key,
    check_not_null,
    check_primary_key,
)
from leasemill.operators.relational import union_with_label, union_all
from leasemill.schemas import LONG, TEXT, WAREHOUSE_SPECS, build_schema
from leasemill.sources.tables import create_literal_df

Warehouse = Mapping[str, DataFrame]

_COUNTS_SCHEMA = build_schema(table_name=TEXT, n_rows=LONG, n_incomplete=LONG)
_VIOLATIONS_SCHEMA = build_schema(table_name=TEXT, rule=TEXT, columns=TEXT, n_rows=LONG)


def null_counts(warehouse: Warehouse) -> DataFrame:
    """Return row and null counts for every declared column, including columns with no nulls."""
    checks = {
        name: check_not_null(warehouse[name], spec.schema.names)
        for name, spec in WAREHOUSE_SPECS.items()
    }
    return union_with_label(checks, "table_name")


def bad_primary_keys(warehouse: Warehouse) -> DataFrame:
    """Return duplicate or null primary keys, with their values in ``key_1`` and, for composite keys, ``key_2``."""
    checks = {}
    for name, spec in WAREHOUSE_SPECS.items():
        first_key, second_key, *_ = *spec.primary_key, "string(NULL)"
        violations = check_primary_key(warehouse[name], spec.primary_key)
        checks[name] = violations.selectExpr(
            f"{first_key} AS key_1", f"{second_key} AS key_2", "violation", "n_rows"
        )
    return union_with_label(checks, "table_name")


def missing_parents(warehouse: Warehouse) -> DataFrame:
    """Return every foreign key value with no matching parent row."""
    return union_all(
        check_foreign_key(warehouse[name], warehouse[parent], [key]).selectExpr(
            f"'{name}' AS table_name",
            f"'{key}' AS column_name",
            f"{key} AS missing_key",
            "n_rows",
        )
        for name, spec in WAREHOUSE_SPECS.items()
        for key, parent in spec.foreign_keys.items()
    )


def validate_tables(tables: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Count and validate the warehouse tables, plus any extra tables, in one action with one shuffle of keys.

    The first result has each table's ``n_rows`` and ``n_incomplete``. The second has one row per violated
    constraint: its table, ``rule`` and ``columns``, and the ``n_rows`` that violate it.
    """
    metrics = union_all(
        [
            *(_find_row_violations(name, table) for name, table in tables.items()),
            _find_key_violations(tables),
        ]
    )
    totals = {
        tuple(group_key): n
        for *group_key, n in metrics.groupBy(*_VIOLATIONS_SCHEMA.names[:-1])
        .sum("n_rows")
        .collect()
    }
    counts = [
        (
            name,
            *(totals.pop((name, metric, ""), 0) for metric in _COUNTS_SCHEMA.names[1:]),
        )
        for name in tables
    ]
    violations = [
        (*constraint, n_rows) for constraint, n_rows in sorted(totals.items()) if n_rows
    ]
    spark = metrics.sparkSession
    return create_literal_df(spark, counts, _COUNTS_SCHEMA), create_literal_df(
        spark, violations, _VIOLATIONS_SCHEMA
    )


def _unpivot_violations(
    df: DataFrame, checks: list[tuple[str, str, str, str]]
) -> DataFrame:
    """Unpivot each row of ``df`` into one row per check, given as (table, rule, columns, count expression)."""
    stack_args = ", ".join(
        f"'{table}', '{rule}', '{columns}', {count_expr}"
        for table, rule, columns, count_expr in checks
    )
    return df.selectExpr(f"stack({len(checks)}, {stack_args})").toDF(
        *_VIOLATIONS_SCHEMA.names
    )


def _find_row_violations(name: str, table: DataFrame) -> DataFrame:
    required_columns = (
        WAREHOUSE_SPECS[name].schema.names if name in WAREHOUSE_SPECS else []
    )
    checks = [
        (name, "n_rows", "", "1L"),
        (name, "n_incomplete", "", "bigint(is_incomplete)"),
        *(
            (name, "not_null", column, f"bigint({column} IS NULL)")
            for column in required_columns
        ),
    ]
    return _unpivot_violations(
        table.withColumn("is_incomplete", any_null(table.columns)), checks
    ).filter("n_rows > 0")


def _find_key_violations(warehouse: Warehouse) -> DataFrame:
    """Check primary and foreign keys in one aggregation by grouping each key with the rows that reference it."""
    key_dfs = []
    count_exprs = ["count_if(used_by = owner) AS n_own"]
    checks = []
    for name, spec in WAREHOUSE_SPECS.items():
        keys = {name: ", ".join(spec.primary_key)} | {
            parent: key for key, parent in spec.foreign_keys.items()
        }
        stack_args = ", ".join(
            f"'{owner}', array({key})" for owner, key in keys.items()
        )
        key_dfs.append(
            warehouse[name].selectExpr(
                f"'{name}' AS used_by",
                f"stack({len(keys)}, {stack_args}) AS (owner, key)",
            )
        )
        is_pk_violation = f"owner = '{name}' AND (n_own > 1 OR has_null)"
        checks.append(
            (
                name,
                "primary_key",
                ",".join(spec.primary_key),
                f"if({is_pk_violation}, n_own, 0)",
            )
        )
        count_exprs.append(f"count_if(used_by = '{name}') AS n_from_{name}")
        for key, parent in spec.foreign_keys.items():
            is_fk_violation = f"owner = '{parent}' AND n_own = 0 AND NOT has_null"
            checks.append(
                (name, "foreign_key", key, f"if({is_fk_violation}, n_from_{name}, 0)")
            )
    key_counts = (
        union_all(key_dfs).groupBy("owner", "key").agg(*map(F.expr, count_exprs))
    )
    candidate_violations = key_counts.withColumn(
        "has_null", F.exists("key", F.isnull)
    ).filter("n_own <> 1 OR has_null")
    return _unpivot_violations(candidate_violations, checks)

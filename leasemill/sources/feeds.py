"""JSON Lines feeds partitioned by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from leasemill.functions.columns import JSON_TIMESTAMP_OPTIONS


def write_daily_feed(df: DataFrame, folder: str, date_col: str) -> None:
    """Write UTF-8 JSON Lines, overwriting only the date partitions present in ``df``.

    Rebalancing coalesces a small partition into one file and splits a large one across many tasks.
    """
    (
        df.hint("rebalance", date_col)
        .write.partitionBy(date_col)
        .mode("overwrite")
        .options(
            partitionOverwriteMode="dynamic",
            ignoreNullFields="false",
            **JSON_TIMESTAMP_OPTIONS,
        )
        .json(folder)
    )


def read_daily_feed(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read a feed with ``schema``, including the date partition column. A malformed record fails the read."""
    return (
        spark.read.schema(schema)
        .options(mode="FAILFAST", **JSON_TIMESTAMP_OPTIONS)
        .json(folder)
    )

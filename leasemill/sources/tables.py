"""Read input tables from a data directory and create small tables from configuration."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leasemill.schemas import INPUT_SCHEMAS
from leasemill.session import run_concurrently
from leasemill.sources.files import SharedPath

# Maps each warehouse table to the input table that holds its previous load.
LOADED_TABLES = {
    "house": "loaded_houses",
    "amenity": "loaded_amenities",
    "post": "loaded_posts",
    "post_amenity": "loaded_post_amenities",
}

# Spark's default minimum file split size.
_MIN_SPLIT_BYTES = 4 * 2**20


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    spread: bool = False,
    schema: StructType | None = None,
) -> DataFrame:
    """Read the file or folder ``<data_dir>/<name>.parquet`` with ``schema``, defaulting to the declared schema.

    Pass ``spread=True`` before expensive per-row work. A table too small to provide one file split per core is
    then repartitioned by its first column; larger tables are not shuffled.
    """
    location = f"{data_dir}/{name}.parquet"
    schema = schema or INPUT_SCHEMAS[name]
    df = spark.read.schema(schema).parquet(location)
    parallelism = spark.sparkContext.defaultParallelism
    if spread and SharedPath(spark, location).size() < parallelism * _MIN_SPLIT_BYTES:
        return df.repartition(parallelism, schema.names[0])
    return df


def read_loaded_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> list[DataFrame]:
    """Read the previous load of each named warehouse table."""
    return [read_table(spark, data_dir, LOADED_TABLES[name]) for name in names]


def read_loaded_warehouse(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read all four tables from the previous load, keyed by warehouse table name."""
    return dict(
        zip(
            LOADED_TABLES,
            read_loaded_tables(spark, data_dir, *LOADED_TABLES),
            strict=True,
        )
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: StructType
) -> DataFrame:
    """Create a DataFrame from literal rows. They are embedded in the query plan, so the optimizer knows its size."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return spark.createDataFrame([], schema).where("false")


def get_compressed_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer using the session's Parquet codec, defaulting to Zstandard, which suits long text."""
    return df.write.option(
        "compression",
        df.sparkSession.conf.get("spark.sql.parquet.compression.codec", "zstd"),
    )


def create_tables(
    spark: SparkSession,
    schemas: Mapping[str, StructType],
    folder: str,
    database: str | None = None,
) -> dict[str, str]:
    """Create an empty table in ``folder`` for each schema, unless it already exists, and return all table paths.

    If ``database`` is given, the tables are also registered under it in the session catalog for use from SQL.
    """
    paths = {name: f"{folder}/{name}" for name in schemas}
    writers = {
        name: create_empty_df(spark, schema).write.mode("ignore")
        for name, schema in schemas.items()
    }
    run_concurrently(
        spark,
        [partial(writer.parquet, paths[name]) for name, writer in writers.items()],
    )
    if database:
        for name, schema in schemas.items():
            if not spark.catalog.tableExists(f"{database}.{name}"):
                spark.catalog.createTable(
                    f"{database}.{name}", paths[name], "parquet", schema
                )
    return paths

"""Materialize intermediate results in the cluster's shared folder so that they survive executor loss."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from leasemill.session import overridden
from leasemill.sources.files import OwnedFolder

log = logging.getLogger(__name__)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
MAX_BROADCAST_BYTES = 8 * 2**20

# Delete each action's shuffle files as soon as it finishes instead of waiting for garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scoped_folders: ContextVar[list[OwnedFolder] | None] = ContextVar(
    "scoped_folders", default=None
)
_table_folders: WeakKeyDictionary[DataFrame, OwnedFolder] = WeakKeyDictionary()
_shared_folder_lock = Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``.

    Where that is unset, a new folder in the session's warehouse directory serves until the application ends.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    with _shared_folder_lock:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured_dir or _create_fallback_folder(spark))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def _create_fallback_folder(spark: SparkSession) -> str:
    folder = OwnedFolder.create(
        spark, spark.conf.get("spark.sql.warehouse.dir"), "leasemill"
    )
    folder.remove_on_exit()
    log.info(
        "%s is not set, so %s is used until the application ends",
        SHARED_FOLDER_SETTING,
        folder.location,
    )
    return folder.location


def new_output_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder for a job with no explicit target."""
    location = f"{get_shared_folder(spark)}/leasemill-output/{label}-{uuid4().hex}"
    log.info("no target given, writing to %s", location)
    return location


def _create_owned_scratch_folder(spark: SparkSession) -> OwnedFolder:
    folder = OwnedFolder.create(
        spark, f"{get_shared_folder(spark)}/leasemill-scratch", "scratch"
    )
    scope = _scoped_folders.get()
    if scope is None:
        folder.remove_on_exit()
    else:
        scope.append(folder)
    return folder


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder that is deleted when the enclosing ``scratch_scope`` exits, or otherwise on application exit."""
    return _create_owned_scratch_folder(spark).location


def _write_and_read_back(df: DataFrame, folder: OwnedFolder) -> DataFrame:
    df.write.mode("append").parquet(folder.location)
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(folder.location)
    _table_folders[materialized_df] = folder
    return materialized_df


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch folder (see ``create_scratch_folder``) and return a DataFrame that scans it.

    Unlike a cache or checkpoint, the Parquet table supports column pruning for each reader and gives the
    optimizer accurate size statistics.
    """
    return _write_and_read_back(df, _create_owned_scratch_folder(df.sparkSession))


def materialize_with_count(
    df: DataFrame, agg_expr: str = "count(*)"
) -> tuple[DataFrame, int]:
    """Materialize ``df`` and also return its row count, or another aggregate, observed during the write."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, F.expr(f"{agg_expr} AS count"))
    )
    return materialized_df, observation.get["count"] or 0


def materialize_lookup(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Materialize the small side of a join, adding a broadcast hint only if its size is at most ``max_bytes``."""
    lookup_df, n_bytes = materialize_with_count(
        df, "sum(octet_length(to_json(struct(*))))"
    )
    return F.broadcast(lookup_df) if n_bytes <= max_bytes else lookup_df


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Add a shuffle hash hint to the narrow side of a join, whose size grows with the input.

    Otherwise Spark estimates from compressed file sizes and may broadcast either side. Also avoids sorting the wide side.
    """
    return df.hint("shuffle_hash")


def drop_materialized(*tables: DataFrame) -> None:
    """Delete materialized tables that will not be read again."""
    for table in tables:
        _table_folders.pop(table).remove()


def materialize_bucketed(df: DataFrame, join_key: str) -> DataFrame:
    """Materialize ``df`` as a bucketed table so that joins on ``join_key`` don't shuffle it again.

    Spark reads bucketing metadata only from the catalog, so the table is registered until it has been resolved.
    """
    spark = df.sparkSession
    table_name = f"leasemill_scratch_{uuid4().hex}"
    n_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = (
        df.repartition(n_buckets, join_key)
        .write.format("parquet")
        .bucketBy(n_buckets, join_key)
    )
    writer.saveAsTable(table_name, path=f"{create_scratch_folder(spark)}/buckets")
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch tables on exit, so they don't accumulate in long-running jobs."""
    folders: list[OwnedFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


def materialize_steps(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` and clean up its intermediate scratch tables and shuffle files."""
    folder = _create_owned_scratch_folder(spark)
    with scratch_scope(), overridden(spark, _SHUFFLE_CLEANUP_SETTINGS):
        return _write_and_read_back(build_df(), folder)

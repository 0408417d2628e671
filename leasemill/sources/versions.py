"""Atomic publishing of versioned Parquet tables.

Overwriting a folder in place leaves readers with missing or inconsistent tables if the job fails midway.
Instead, each write goes to a new numbered subfolder, which becomes visible only once it has an empty commit marker
file. This needs no atomic rename, so it also works on object stores. Only one writer per folder may run at a time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from leasemill.session import run_concurrently
from leasemill.sources.files import OwnedFolder, SharedPath
from leasemill.sources.tables import get_compressed_writer

_COMMIT_MARKER = "_COMMITTED"
_VERSION_NAME_PATTERN = re.compile(r"(?P<number>[0-9]{10})-(?P<label>\w+)-[0-9a-f]{32}")


@dataclass(frozen=True)
class Version:
    """One subfolder of a ``VersionedFolder``, containing one or more named tables."""

    spark: SparkSession
    number: int
    label: str
    location: str

    def write(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write the tables concurrently and return DataFrames backed by the written files."""
        paths = {name: f"{self.location}/{name}" for name in tables}
        run_concurrently(
            self.spark,
            [
                partial(get_compressed_writer(df).parquet, paths[name])
                for name, df in tables.items()
            ],
        )
        return {
            name: self.spark.read.schema(df.schema).parquet(paths[name])
            for name, df in tables.items()
        }

    def read(self, *table_names: str) -> dict[str, DataFrame]:
        """Read this version's tables, optionally filtered to ``table_names``."""
        existing_names = SharedPath(self.spark, self.location).names()
        names = [
            name
            for name in table_names or existing_names
            if name in existing_names and name != _COMMIT_MARKER
        ]
        return {
            name: self.spark.read.parquet(f"{self.location}/{name}") for name in names
        }


class VersionedFolder:
    """A folder of numbered versions, each visible to readers only once committed."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._written: dict[int, OwnedFolder] = {}

    def _begun(self) -> list[Version]:
        matches = map(
            _VERSION_NAME_PATTERN.fullmatch, SharedPath(self.spark, self.root).names()
        )
        return [
            Version(
                self.spark,
                int(match["number"]),
                match["label"],
                f"{self.root}/{match[0]}",
            )
            for match in matches
            if match
        ]

    def newest_first(self) -> Iterator[Version]:
        """Yield the committed versions from newest to oldest."""
        for version in reversed(self._begun()):
            if _COMMIT_MARKER in SharedPath(self.spark, version.location).names():
                yield version

    def current(self) -> Version | None:
        """Return the latest committed version, or ``None`` if there is none."""
        return next(self.newest_first(), None)

    @contextmanager
    def new_version(self, label: str = "tables") -> Iterator[Version]:
        """Yield a new version to write to. Commit it when the block exits, or discard it on error."""
        number = max((version.number for version in self._begun()), default=0) + 1
        folder = OwnedFolder.create(self.spark, self.root, f"{number:010d}-{label}")
        try:
            yield Version(self.spark, number, label, folder.location)
        except Exception:
            folder.remove()
            raise
        SharedPath(self.spark, f"{folder.location}/{_COMMIT_MARKER}").create_empty()
        self._written[number] = folder

    def retire_before(self, min_version: int) -> None:
        """Delete this instance's versions older than ``min_version``. Versions from earlier runs are never deleted."""
        for expired_number in [
            number for number in self._written if number < min_version
        ]:
            self._written.pop(expired_number).remove()


def publish_tables(tables: Mapping[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Atomically replace the tables at ``root`` and return DataFrames backed by the written files."""
    spark = next(iter(tables.values())).sparkSession
    with VersionedFolder(spark, root).new_version() as version:
        return version.write(**tables)


def publish_table(df: DataFrame, name: str, root: str) -> DataFrame:
    """Atomically replace the single table at ``root`` and return a DataFrame backed by the written files."""
    return publish_tables({name: df}, root)[name]


def publish_if_missing(
    tables: Mapping[str, DataFrame], root: str
) -> dict[str, DataFrame]:
    """Return the current tables at ``root``, publishing ``tables`` as the first version if none exists."""
    spark = next(iter(tables.values())).sparkSession
    current_version = VersionedFolder(spark, root).current()
    return current_version.read() if current_version else publish_tables(tables, root)


def read_published(
    spark: SparkSession, root: str, *table_names: str
) -> dict[str, DataFrame]:
    """Read a consistent snapshot of the current tables at ``root``, optionally filtered to ``table_names``."""
    current_version = VersionedFolder(spark, root).current()
    if current_version is None:
        raise FileNotFoundError(f"nothing has been published at {root}")
    return current_version.read(*table_names)

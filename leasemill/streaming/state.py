"""Limit streaming state size through early deduplication and watermark-based eviction."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leasemill.functions.values import seconds_between


def period_end(time_col: str, duration: timedelta) -> Column:
    """Return the end of the tumbling period of length ``duration`` containing ``time_col`` (a ``TIMESTAMP_NTZ``).

    The result is a ``TIMESTAMP``, as watermarks require, and is independent of the session time zone.
    """
    period_seconds = int(duration.total_seconds())
    epoch_seconds = seconds_between(
        F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), F.col(time_col)
    )
    return F.timestamp_seconds(
        epoch_seconds - F.pmod(epoch_seconds, F.lit(period_seconds)) + period_seconds
    )


def with_period_watermark(
    stream: DataFrame, end_col: str, duration: timedelta, max_lateness: timedelta | None
) -> DataFrame:
    """Add a watermark that evicts state keyed by ``period_end`` once no row within ``max_lateness`` can update it.

    Without ``max_lateness``, state is never evicted and no rows are dropped.
    """
    if max_lateness is None:
        return stream
    return stream.withWatermark(
        end_col, f"{int((duration + max_lateness).total_seconds())} seconds"
    )


def deduplicate_within_batches(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key within each Arrow batch.

    On a stream, ``dropDuplicates`` shuffles every row, so a hot key would overload one task. Applied before
    it, this reduces skew the same way map-side partial aggregation does in a batch job.
    """
    keys = list(keys)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = (
                pa.table(batch)
                .select(keys)
                .append_column("_row", pa.array(np.arange(batch.num_rows)))
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].combine_chunks())

    return stream.mapInArrow(deduplicate_batches, stream.schema)

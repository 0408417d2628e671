"""Deterministic train/test splitting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

IS_TRAIN = "data_split = 'train'"


def assign_data_split(id_column: str, is_labelled: Column) -> Column:
    """Return 'unlabelled' for rows without a label, otherwise 'test' for ids ending in 0 or 5, else 'train'.

    Splitting by id keeps each row's assignment stable across runs and independent of other rows.
    """
    split = F.when(F.col(id_column).rlike(r"[05]\z"), "test").otherwise("train")
    return F.when(is_labelled, split).otherwise("unlabelled").alias("data_split")


def filter_train_rows(df: DataFrame) -> DataFrame:
    """Return the training split, the only rows whose labels may be used for fitting."""
    return df.filter(IS_TRAIN)

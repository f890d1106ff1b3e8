"""Stacking feeds: bag unions by column name and full-row deduplication."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_by_name(*frames: DataFrame) -> DataFrame:
    """Bag union aligned by column name; a column a frame lacks is null there."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def union_dedup(*frames: DataFrame) -> DataFrame:
    """Frames stacked by name with full-row repeats kept once (nulls count as equal).

    Map-side partial aggregation collapses copies before the shuffle, so a row
    repeated many times costs one row per map task.
    """
    return union_by_name(*frames).distinct()


def tag(df: DataFrame, column: str, value: str) -> DataFrame:
    """``df`` with a constant text column, placed first."""
    return df.select(F.lit(value).alias(column), *df.columns)

"""Execution helpers: checked broadcasts, materialization, shared folders.

Only one-row aggregates, the two crosswalks and rate tables derived from the
budgets are ever broadcast. All but the aggregates are counted first and joined
by shuffle beyond a limit, so a table that grows with the data is never shipped
to every executor unchecked.
"""

from __future__ import annotations

import weakref

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


_BOUND_CHECKS: "weakref.WeakKeyDictionary[DataFrame, dict[int, bool]]" = weakref.WeakKeyDictionary()


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows; counted once per DataFrame object and limit."""
    checked = _BOUND_CHECKS.setdefault(df, {})
    if max_rows not in checked:
        checked[max_rows] = df.limit(max_rows + 1).count() <= max_rows
    return checked[max_rows]


def broadcast_if_small(df: DataFrame, max_rows: int, rows_of: DataFrame | None = None) -> DataFrame:
    """``df`` with a broadcast hint when it has at most ``max_rows`` rows.

    Meant for tables that are cheap to count: spreadsheet-sized budgets, the
    market crosswalk, and tables derived from materialized facts. ``rows_of``
    names a table with the same row count (``df`` is a projection of it), so
    one count serves every projection.
    """
    return F.broadcast(df) if has_at_most(df if rows_of is None else rows_of, max_rows) else df


def one_row(df: DataFrame) -> DataFrame:
    """Broadcast hint for a global aggregate, which has exactly one row by construction."""
    return F.broadcast(df)


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder configured for the session, if any."""
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    return spark.conf.get("spark.checkpoint.dir", None) or None


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage.

    With a checkpoint folder configured the rows are written there (they
    survive the loss of any executor); without one they are persisted to
    memory and disk, and lost blocks are recomputed from lineage.
    """
    if checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    persisted = df.persist(StorageLevel.MEMORY_AND_DISK)
    persisted.count()
    return persisted


def output_root(spark: SparkSession) -> str:
    """Shared folder for job outputs when the caller names none.

    The session's checkpoint folder is the cluster's shared scratch space; the
    warehouse folder is used when no checkpoint folder is configured.
    """
    d = checkpoint_dir(spark)
    if d:
        return d.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")

"""Columns of number vectors: which rows can be used, their matrices in tasks, and sums over all rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mixprep.llm.workers import map_batches


def finite(vector: Column | str) -> Column:
    """Whether an array is there, has entries, and all of them are finite numbers."""
    usable = lambda c: c.isNotNull() & ~F.isnan(c.cast("double")) & (F.abs(c.cast("double")) < float("inf"))
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, usable), F.lit(False))


def usual_length(vectors: DataFrame, column: str) -> int:
    """The length that most arrays have, the greater one if two are as frequent; 0 for an empty table."""
    lengths = vectors.groupBy(F.size(column).alias("length")).agg(F.count("*").alias("rows"))
    found = lengths.orderBy(F.desc("rows"), F.desc("length")).first()
    return found["length"] if found else 0


def matrix(column: pa.Array) -> np.ndarray:
    """An Arrow column of arrays of one length as the rows of a matrix."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def summed_products(vectors: DataFrame, column: str, length: int, change: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The matrix of ``x @ x.T`` summed over all rows, with ``x`` the row's vector after ``change``.

    ``length`` is that of the changed vectors. Each task adds up its rows, and
    Spark the tasks' results, so only one matrix reaches the driver.
    """
    first, second = np.triu_indices(length)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((length, length))
        for batch in batches:
            if len(batch):
                x = change(matrix(batch[column]))
                total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(first))), pa.array(total[first, second])], ["cell", "sum"])

    sums = map_batches(vectors.select(column), products, "cell long, sum double").groupBy("cell").agg(F.sum("sum").alias("sum")).toArrow()
    out = np.zeros((length, length))
    cells = sums["cell"].to_numpy()
    out[first[cells], second[cells]] = out[second[cells], first[cells]] = sums["sum"].to_numpy()
    return out

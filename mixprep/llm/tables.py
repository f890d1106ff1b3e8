"""Intermediate tables in the folder that the session's cluster shares."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """The folder of ``spark.checkpoint.dir``; a temporary one only where that is unset and Spark runs in one process."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    folder = tempfile.mkdtemp(prefix="mixprep-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps read the files, so losing an executor never recomputes the steps before.
    """
    path = f"{shared_folder(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """``df`` in ``order``, with each row's place from 0 on as the column ``name``, written to the shared folder.

    Spark sorts over all tasks. Only the number of rows in each part is brought together.
    """
    rows = stored(df.sort(*order).withColumn(name, F.monotonically_increasing_id()), name)
    part, parts = F.shiftright(name, 33), "_part"
    counts = rows.groupBy(part.alias(parts)).agg(F.count("*").alias("_rows"))
    before = F.sum("_rows").over(W.partitionBy().orderBy(parts)) - F.col("_rows")
    starts = counts.select(parts, before.alias("_before"))
    place = F.col("_before") + F.col(name).bitwiseAND((1 << 33) - 1)
    return rows.withColumn(parts, part).join(F.broadcast(starts), parts).withColumn(name, place).drop(parts, "_before")

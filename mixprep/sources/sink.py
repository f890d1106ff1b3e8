"""Writing the two fact tables so that readers always see a complete pair.

Each run writes ``touchpoint_facts`` and ``sell_out_own`` together, as one table
with a partition for each, to a new folder below the output path. Their files
appear there only when all of them are complete. Then the small file ``current``,
which names the folder that readers follow, is replaced in one step. A run that
fails, or is asked to stop, removes its folder. One that is killed leaves at most
temporary files, which no reader takes for a table. The previous tables stay as
they were, and tables read earlier stay readable after later runs.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FACT_TABLES = ("touchpoint_facts", "sell_out_own")

TOUCHPOINT_COLUMNS = (
    "internal_geo_code",
    "internal_product_code",
    "internal_touchpoint_code",
    "period_start",
    "metric",
    "unit",
    "value",
    "campaign_code",
    "internal_response_geo_code",
)
SELL_OUT_COLUMNS = (
    "internal_geo_code",
    "period_start",
    "frequency",
    "internal_response_geo_code",
    "currency",
    "internal_product_code",
    "sale_type",
    "channel_code",
    "value",
    "volume",
)
TABLE_COLUMNS = {"touchpoint_facts": TOUCHPOINT_COLUMNS, "sell_out_own": SELL_OUT_COLUMNS}

STACKED_COLUMNS = (
    "table_name",
    "internal_geo_code",
    "internal_product_code",
    "internal_touchpoint_code",
    "period_start",
    "metric",
    "unit",
    "value",
    "campaign_code",
    "internal_response_geo_code",
    "frequency",
    "currency",
    "sale_type",
    "channel_code",
    "volume",
)
STACKED_SCHEMA = ", ".join(
    f"{c} {'date' if c == 'period_start' else 'double' if c in ('value', 'volume') else 'string'}" for c in STACKED_COLUMNS
)


def stack_fact_tables(touchpoint_facts: DataFrame, sell_out_own: DataFrame) -> DataFrame:
    """Both tables stacked by column name; columns a table lacks are null."""
    tp = touchpoint_facts.select(*TOUCHPOINT_COLUMNS).withColumn("table_name", F.lit("touchpoint_facts"))
    so = sell_out_own.select(*SELL_OUT_COLUMNS).withColumn("table_name", F.lit("sell_out_own"))
    return tp.unionByName(so, allowMissingColumns=True).select(*STACKED_COLUMNS)


class NotAFactDataset(ValueError):
    """The output path holds something other than a fact-table dataset, so it is not replaced."""


def _file_system(spark: SparkSession, path: str):
    """The Hadoop path of ``path`` and its file system."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target, target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def assert_replaceable(spark: SparkSession, path: str) -> None:
    """Refuse an output path that is a file, or a folder with anything but runs of this job."""
    target, fs = _file_system(spark, path)
    if not fs.exists(target):
        return
    if fs.getFileStatus(target).isFile():
        raise NotAFactDataset(f"{path} is a file, not a fact-table dataset")
    for status in fs.listStatus(target):
        name = status.getPath().getName()
        if not name.startswith(("run-", "current", ".")):
            raise NotAFactDataset(f"{path} holds {name!r}; only a fact-table dataset written by this job is replaced")


def write_fact_tables(touchpoint_facts: DataFrame, sell_out_own: DataFrame, path: str) -> None:
    """Write both tables to a new folder below ``path``, then let readers switch to it."""
    spark = touchpoint_facts.sparkSession
    assert_replaceable(spark, path)
    run = f"run-{uuid.uuid4().hex}"
    with _removed_unless_done(spark, f"{path}/{run}"):
        stack_fact_tables(touchpoint_facts, sell_out_own).write.mode("append").partitionBy("table_name").parquet(f"{path}/{run}")
        _point_to(spark, path, run)


@contextmanager
def _removed_unless_done(spark: SparkSession, new_folder: str) -> Iterator[None]:
    """Remove a folder that the block creates if the block fails, or the process is stopped in it."""
    target, fs = _file_system(spark, new_folder)
    fs.mkdirs(target)
    fs.deleteOnExit(target)
    try:
        yield
    except BaseException:
        fs.delete(target, True)
        raise
    finally:
        fs.cancelDeleteOnExit(target)


def _point_to(spark: SparkSession, path: str, run: str) -> None:
    """Replace the file ``current`` in one step."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    new, fs = _file_system(spark, f"{path}/current-{run}")
    out = fs.create(new)
    out.write(run.encode())
    out.close()
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(fs.makeQualified(new), fs.makeQualified(hadoop.Path(f"{path}/current")), options)


def _current(spark: SparkSession, path: str) -> str:
    """The folder that holds the latest complete pair of tables."""
    return f"{path}/{spark.read.text(f'{path}/current').first().value}"


def read_fact_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """One written table, with its own columns only."""
    if name not in TABLE_COLUMNS:
        raise KeyError(f"unknown fact table {name!r}; expected one of {FACT_TABLES}")
    return _stored(spark, _current(spark, path), name)


def _stored(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a run; an empty one has no partition."""
    return _stacked(spark, folder).where(F.col("table_name") == name).select(*TABLE_COLUMNS[name])


def _stacked(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(STACKED_SCHEMA).parquet(folder).select(*STACKED_COLUMNS)


def read_fact_tables(spark: SparkSession, path: str) -> DataFrame:
    """Both written tables stacked, as ``stack_fact_tables`` produced them."""
    return _stacked(spark, _current(spark, path))


def sink_report(spark: SparkSession, path: str) -> DataFrame:
    """Per written table, also an empty one: rows read back and the sum of ``value`` over them."""
    folder = _current(spark, path)
    reports = [
        _stored(spark, folder, name)
        .agg(F.count(F.lit(1)).alias("row_count"), F.sum("value").alias("value_sum"))
        .select(F.lit(name).alias("table_name"), "row_count", "value_sum")
        for name in FACT_TABLES
    ]
    return reports[0].unionByName(reports[1])

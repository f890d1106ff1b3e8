"""Running this package's Python code in Spark's workers."""

from __future__ import annotations

import tempfile
import zipfile
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_PACKAGE = Path(__file__).resolve().parents[1]


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, once for each application, so that they need no installation."""
    context = spark.sparkContext
    name = f"{_PACKAGE.name}-{context.applicationId}.zip"
    if name in context._python_includes or not _PACKAGE.is_dir():
        return
    path = Path(tempfile.mkdtemp(prefix="mixprep-package-"), name)
    with zipfile.ZipFile(path, "w") as archive:
        for source in sorted(_PACKAGE.rglob("*.py")):
            archive.write(source, source.relative_to(_PACKAGE.parent))
    context.addPyFile(str(path))


def map_batches(df: DataFrame, function: Callable, schema: str | StructType) -> DataFrame:
    """``df.mapInArrow`` with this package at hand in the workers."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)

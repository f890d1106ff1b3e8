"""Reading raw tables by logical name, validating budgets, writing fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mixprep.sources.catalog import SCHEMAS, TABLE_NAMES, SchemaMismatch, TableCatalog, check_schema, scan_report


class Tables:
    """The raw inputs of one run, read through a catalog on first use and reused after."""

    def __init__(self, spark: SparkSession, catalog: TableCatalog):
        self.spark = spark
        self.catalog = catalog
        self._frames: dict[str, DataFrame] = {}

    @classmethod
    def from_folder(cls, spark: SparkSession, root: str) -> "Tables":
        return cls(spark, TableCatalog.from_folder(root))

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self.catalog.read(self.spark, name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self[name]


__all__ = ["SCHEMAS", "TABLE_NAMES", "SchemaMismatch", "TableCatalog", "Tables", "check_schema", "scan_report"]

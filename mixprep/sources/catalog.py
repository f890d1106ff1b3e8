"""Logical table names, their declared schemas, and reading them by name.

A ``TableCatalog`` maps each logical name to a location and a format. Reading a
table checks the stored schema against the declared one before any row is
touched, so a renamed column or a changed type fails the job at plan time
instead of producing silently wrong facts.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _schema(*cols: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


S, D, DT, I, L = StringType(), DoubleType(), DateType(), IntegerType(), LongType()

_ENTITY_FEED = _schema(
    ("hcp_id", S),
    ("internal_product_code", S),
    ("internal_touchpoint_code", S),
    ("period_start", DT),
    ("metric", S),
    ("unit", S),
    ("value", D),
    ("campaign_code", S),
)


def _market_feed(code_type: DataType) -> StructType:
    return _schema(
        ("internal_geo_code", code_type),
        ("internal_product_code", S),
        ("internal_touchpoint_code", S),
        ("period_start", DT),
        ("metric", S),
        ("unit", S),
        ("value", D),
        ("campaign_code", S),
    )


_SELL_OUT = _schema(
    ("hcp_id", S),
    ("period_start", DT),
    ("frequency", S),
    ("internal_response_geo_code", S),
    ("currency", S),
    ("internal_product_code", S),
    ("sale_type", S),
    ("channel_code", S),
    ("value", D),
    ("volume", D),
)

# Declared schema of every raw input, by logical name.
SCHEMAS: Mapping[str, StructType] = {
    "hcp_geo_map": _schema(
        ("hcp_id", S),
        ("internal_product_code", S),
        ("internal_geo_code", D),
        ("sub_national_code", S),
    ),
    "market_geo_map": _schema(
        ("internal_geo_code", D),
        ("internal_product_code", S),
        ("sub_national_code", S),
        ("nb_hcp_per_dma_key_cross_sub_national_code", L),
        ("nb_hcp_per_sub_national_code", L),
    ),
    "field_calls": _ENTITY_FEED,
    "field_events": _ENTITY_FEED,
    "hcp_outreach": _ENTITY_FEED,
    "rx_touchpoints": _ENTITY_FEED,
    "tv_ratings": _market_feed(S),
    "digital_media": _market_feed(D),
    "sell_out": _SELL_OUT,
    "rx_funnel": _SELL_OUT,
    "spend_semester": _schema(
        ("semester", S),
        ("internal_product_code", S),
        ("internal_touchpoint_code", S),
        ("total_spend", S),
        ("source", S),
    ),
    "spend_annual": _schema(
        ("year", I),
        ("internal_product_code", S),
        ("internal_touchpoint_code", S),
        ("total_spend", S),
    ),
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


@dataclass(frozen=True)
class TableCatalog:
    """Where each logical table lives and in which format."""

    locations: Mapping[str, str]
    fmt: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def from_folder(cls, root: str, fmt: str = "parquet", suffix: str | None = None) -> "TableCatalog":
        """Catalog of tables stored as ``<root>/<name><suffix>``; suffix defaults to ``.<fmt>``."""
        suffix = f".{fmt}" if suffix is None else suffix
        root = root.rstrip("/")
        return cls({name: f"{root}/{name}{suffix}" for name in TABLE_NAMES}, fmt)

    def location(self, name: str) -> str:
        try:
            return self.locations[name]
        except KeyError:
            raise KeyError(f"no location configured for table {name!r}") from None

    def read_as_stored(self, spark: SparkSession, name: str) -> DataFrame:
        """One table by logical name with whatever columns it has.

        CSV columns take their declared types. A header that differs from the
        declared order, or a malformed row, fails the job when it is read.
        """
        return self._load(spark, self.location(name), SCHEMAS[name])

    def _load(self, spark: SparkSession, location: str, declared: StructType) -> DataFrame:
        reader = spark.read.format(self.fmt).options(**self.options)
        if self.fmt == "csv":
            reader = reader.schema(declared).options(header="true", enforceSchema="false", mode="FAILFAST")
        return reader.load(location)

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """Read one table by logical name, checked against its declared schema."""
        declared = SCHEMAS[name]
        df = self.read_as_stored(spark, name)
        check_schema(df, declared, name)
        return df.select(*[F.col(f.name) for f in declared.fields])


    def read_feed(self, spark: SparkSession, source: str, level: str) -> DataFrame:
        """Activity rows of a declared feed, from a table by logical name or else by path.

        Feeds above prescriber level have a market or geo code, which is returned as text.
        """
        declared = _ENTITY_FEED if level == "prescriber" else _market_feed(S)
        df = self.read_as_stored(spark, source) if source in self.locations else self._load(spark, source, declared)
        if level != "prescriber" and "internal_geo_code" in df.columns:
            df = df.withColumn("internal_geo_code", F.col("internal_geo_code").cast("string"))
        check_schema(df, declared, source)
        return df.select(*[F.col(f.name) for f in declared.fields])


def check_schema(df: DataFrame, declared: StructType, name: str) -> None:
    """Raise ``SchemaMismatch`` unless ``df`` has every declared column with its type."""
    stored = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in declared.fields if f.name not in stored]
    if missing:
        raise SchemaMismatch(f"table {name!r} lacks declared columns {missing}")
    wrong = [
        f"{f.name}: stored {stored[f.name].simpleString()}, declared {f.dataType.simpleString()}"
        for f in declared.fields
        if stored[f.name] != f.dataType
    ]
    if wrong:
        raise SchemaMismatch(f"table {name!r} has columns of other types: {wrong}")


def scan_report(spark: SparkSession, catalog: TableCatalog, names: tuple[str, ...] = TABLE_NAMES) -> DataFrame:
    """One row per logical table: how many rows it stores and how many columns it declares.

    Each table is read through the catalog, so a missing table or a schema
    mismatch fails here. The counts run as one job of per-table global counts.
    """
    parts = [
        catalog.read(spark, name)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(
            F.lit(name).alias("table_name"),
            F.col("row_count"),
            F.lit(len(SCHEMAS[name].fields)).cast("int").alias("column_count"),
        )
        for name in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

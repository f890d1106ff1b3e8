"""Building small input tables with the declared schemas."""

from __future__ import annotations

import datetime as dt

from mixprep.sources.catalog import SCHEMAS

D = dt.date.fromisoformat


def table(spark, name: str, rows: list[tuple]):
    return spark.createDataFrame(rows, SCHEMAS[name])


def empty(spark, name: str):
    return spark.createDataFrame([], SCHEMAS[name])


def rows(df, order=None) -> list[tuple]:
    out = [tuple(r) for r in df.collect()]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r)) if order is None else out

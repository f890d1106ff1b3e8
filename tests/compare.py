"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = (
    "hcp_geo_map", "market_geo_map", "field_calls", "field_events", "hcp_outreach", "rx_touchpoints",
    "tv_ratings", "digital_media", "sell_out", "rx_funnel", "spend_semester", "spend_annual",
)


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v, places: int):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        r = round(v, places)
        return 0.0 if r == 0 else r
    if isinstance(v, (dt.datetime,)):
        return v.date().isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), places)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, [tuple(r) for r in res.fetchall()]


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def _key(row):
    return tuple((x is None, "" if isinstance(x, float) else str(x)) for x in row)


def compare(left: tuple[list[str], list[tuple]], right: tuple[list[str], list[tuple]],
            places: int = 4, rel: float = 1e-9) -> str | None:
    """None when both results hold the same rows; otherwise a short description of the difference."""
    lcols, lrows = left
    rcols, rrows = right
    if list(lcols) != list(rcols):
        return f"columns differ: {lcols} vs {rcols}"
    if len(lrows) != len(rrows):
        return f"row counts differ: {len(lrows)} vs {len(rrows)}"
    a = Counter(tuple(_norm(v, places) for v in r) for r in lrows)
    b = Counter(tuple(_norm(v, places) for v in r) for r in rrows)
    if a == b:
        return None
    # Rounding can split two values that differ in the last bits; fall back to a tolerant match.
    la = sorted((tuple(_norm(v, 12) for v in r) for r in lrows), key=_key)
    lb = sorted((tuple(_norm(v, 12) for v in r) for r in rrows), key=_key)
    la.sort(key=lambda r: (_key(r), tuple(x if isinstance(x, float) else 0.0 for x in r if x is not None)))
    lb.sort(key=lambda r: (_key(r), tuple(x if isinstance(x, float) else 0.0 for x in r if x is not None)))
    for x, y in zip(la, lb):
        if not all(_close(p, q, rel) for p, q in zip(x, y)):
            only_a = list((a - b).elements())[:3]
            only_b = list((b - a).elements())[:3]
            return f"rows differ, e.g. left only {only_a} / right only {only_b}"
    return None

"""Calendar columns: week start, semester and year labels."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def week_start(d: Column, strict: bool = False) -> Column:
    """Saturday that starts the week of ``d``.

    By default a Saturday stays put (the Saturday on or before ``d``); with
    ``strict`` a Saturday moves back a full week.
    """
    if strict:
        return F.next_day(F.date_sub(d, 8), "Sat")
    return F.date_sub(F.next_day(d, "Sat"), 7)


def semester_label(d: Column) -> Column:
    """Half-year label such as ``H22022``: H1 for months 1-6, H2 for 7-12."""
    half = F.when(F.month(d) <= 6, F.lit("1")).otherwise(F.lit("2"))
    return F.when(d.isNotNull(), F.concat(F.lit("H"), half, F.year(d).cast("string")))


def semester_bounds(label: str) -> tuple[date, date]:
    """First day of a half-year such as ``H22022``, and the first day after it."""
    half, year = label[:2], int(label[2:])
    if half not in ("H1", "H2"):
        raise ValueError(f"{label!r} is not a semester label such as H12021")
    return (date(year, 1, 1), date(year, 7, 1)) if half == "H1" else (date(year, 7, 1), date(year + 1, 1, 1))


def in_semesters(d: Column, labels: tuple[str, ...]) -> Column:
    """Whether ``d`` lies in one of the half-years, as a comparison of dates that a scan can skip files by."""
    spans = [(d >= F.lit(first)) & (d < F.lit(after)) for first, after in map(semester_bounds, labels)]
    return reduce(lambda a, b: a | b, spans, F.lit(False))


def year_label(d: Column) -> Column:
    """Calendar year of ``d`` as an integer."""
    return F.year(d)


def year_from_semester(semester: Column) -> Column:
    """Year of a semester label: its last four characters, when they are digits."""
    tail = F.substring(semester, -4, 4)
    return F.when(tail.rlike("^[0-9]{4}$"), tail.cast("int"))


def period_label(d: Column, grain: str) -> Column:
    """Label of ``d`` at a budget grain, ``semester`` or ``year``."""
    if grain == "semester":
        return semester_label(d)
    if grain == "year":
        return year_label(d)
    raise ValueError(f"unknown period grain {grain!r}; expected 'semester' or 'year'")

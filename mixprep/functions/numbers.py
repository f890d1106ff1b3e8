"""Number handling shared by every operator.

Measures arrive as doubles in which NaN means missing; budget amounts arrive as
spreadsheet text. These helpers turn both into Spark's null semantics so sums,
casts and divisions never raise under ANSI mode and never return NaN or
infinity.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column | str) -> Column:
    """The double column with NaN replaced by null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nanvl(c, F.lit(None).cast("double"))


def total(c: Column | str) -> Column:
    """Sum that skips null and NaN and gives 0 for an all-missing group."""
    return F.coalesce(F.sum(nan_to_null(c)), F.lit(0.0))


def plain_sum(c: Column | str) -> Column:
    """Sum that skips null and NaN and gives null for an all-missing group."""
    return F.sum(nan_to_null(c))


#: Places after the point that exact sums keep, and the size from which measures are added as doubles.
_PLACES, _LARGE = 1e8, 1e9


def exact_sum(c: Column | str) -> Column:
    """Like ``plain_sum``, but the same in whatever order the rows come.

    Amounts and counts are decimals, which doubles only come near. So their whole
    parts and their places after the point, eight of them, are added as whole numbers.
    """
    c = nan_to_null(c)
    small = F.abs(c) < _LARGE
    whole = F.floor(c)
    places = F.rint((c - whole) * _PLACES).cast("long")
    exact = F.sum(F.when(small, whole)) + F.sum(F.when(small, places)) / _PLACES
    rest = F.sum(F.when(~small, c))
    return F.coalesce(exact + rest, exact, rest)


#: A decimal number with an optional exponent, maybe between white space; excludes ``nan``, ``inf`` and suffixes such as ``12d``.
NUMBER_PATTERN = r"^\s*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]{1,2})?)\s*$"


def parse_number(c: Column | str) -> Column:
    """Text as a double: surrounding white space ignored, null when not a plain number."""
    return F.regexp_extract(c, NUMBER_PATTERN, 1).try_cast("double")


def parse_amount(c: Column | str) -> Column:
    """Text amount as a double, null when not numeric."""
    return parse_number(c)


def parse_code(c: Column | str) -> Column:
    """Market code stored as text (``'1062'``, ``'1062.0'``, ``' 1062'``) as a double."""
    return parse_number(c)


def half_even(c: Column | str) -> Column:
    """Round half to even to a whole number (2.5 gives 2, 3.5 gives 4)."""
    return F.bround(c, 0)


def ratio(num: Column, den: Column) -> Column:
    """``num / den``, null when ``den`` is zero or null."""
    return F.try_divide(num, den)

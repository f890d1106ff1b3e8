"""Column-level functions: calendar labels and null-safe number handling."""

from mixprep.functions.dates import (
    in_semesters,
    period_label,
    semester_label,
    week_start,
    year_from_semester,
    year_label,
)
from mixprep.functions.numbers import (
    exact_sum,
    half_even,
    nan_to_null,
    parse_amount,
    parse_code,
    plain_sum,
    ratio,
    total,
)

__all__ = [
    "exact_sum",
    "in_semesters",
    "half_even",
    "nan_to_null",
    "parse_amount",
    "parse_code",
    "period_label",
    "plain_sum",
    "ratio",
    "semester_label",
    "total",
    "week_start",
    "year_from_semester",
    "year_label",
]

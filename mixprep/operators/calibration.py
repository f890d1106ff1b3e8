"""Calibrating a partial prescription funnel against the sell-out benchmark.

The factor is one scalar: funnel NBRx volume over sell-out NBRx volume inside
the calibration window, both taken from raw rows before geo mapping. It is
computed by two global aggregates (partial sums per task, one tiny final
merge) and then used as a literal, so scaling is a plain projection inside
whole-stage codegen with no join.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixprep.execution import one_row
from mixprep.functions import exact_sum, nan_to_null, ratio
from mixprep.settings import DEFAULT_RULES, Rules


class CalibrationError(ValueError):
    """The calibration factor is zero, missing or not finite."""


def filter_channel_window(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Rows of NBRx channels (case-sensitive substring) inside the calibration window."""
    d = F.col("period_start")
    return df.where(
        F.col("channel_code").contains(rules.nbrx_token)
        & (d >= F.lit(rules.calibration_start))
        & (d < F.lit(rules.calibration_end))
    )


def calibration_totals(sell_out: DataFrame, funnel: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row: funnel and sell-out NBRx volume in the window, and their ratio."""
    f = filter_channel_window(funnel, rules).agg(exact_sum("volume").alias("funnel_volume"))
    s = filter_channel_window(sell_out, rules).agg(exact_sum("volume").alias("sell_out_volume"))
    return one_row(f).crossJoin(one_row(s)).select(
        "funnel_volume",
        "sell_out_volume",
        ratio(F.col("funnel_volume"), F.col("sell_out_volume")).alias("factor"),
    )


def calibration_factor(sell_out: DataFrame, funnel: DataFrame, rules: Rules = DEFAULT_RULES) -> float:
    """The factor as a number; raises ``CalibrationError`` when it is zero, null or infinite."""
    row = calibration_totals(sell_out, funnel, rules).first()
    factor = None if row is None else row["factor"]
    if factor is None or not math.isfinite(factor) or factor == 0.0:
        raise CalibrationError(
            f"calibration factor is unusable: {factor!r} "
            f"(funnel volume {row and row['funnel_volume']!r}, sell-out volume {row and row['sell_out_volume']!r})"
        )
    return float(factor)


def scale_measures(df: DataFrame, factor: float) -> DataFrame:
    """``value``, and ``volume`` when present, divided by ``factor``; missing stays missing."""
    f = F.lit(float(factor))
    out = df.withColumn("value", nan_to_null("value") / f)
    if "volume" in df.columns:
        out = out.withColumn("volume", nan_to_null("volume") / f)
    return out


def calibrate_sources(sell_out: DataFrame, funnel: DataFrame, rx_touchpoints: DataFrame,
                      rules: Rules = DEFAULT_RULES) -> tuple[DataFrame, DataFrame, float]:
    """The funnel and the touchpoint prescriptions divided by one factor, and the factor.

    The factor comes from the NBRx rows inside the window but divides every
    row of both tables. Raises ``CalibrationError`` for an unusable factor.
    """
    factor = calibration_factor(sell_out, funnel, rules)
    return scale_measures(funnel, factor), scale_measures(rx_touchpoints, factor), factor


def calibration_totals_by_product(sell_out: DataFrame, funnel: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per product: funnel and sell-out NBRx volume in the window and their ratio.

    A check on the single global factor: products whose ratio is far from the
    global one are over- or under-scaled by it. Products present on one side
    only have a null volume on the other side.
    """
    key = "internal_product_code"
    f = filter_channel_window(funnel, rules).groupBy(key).agg(exact_sum("volume").alias("funnel_volume"))
    s = filter_channel_window(sell_out, rules).groupBy(key).agg(exact_sum("volume").alias("sell_out_volume"))
    return f.join(s, [key], "full").select(
        key,
        "funnel_volume",
        "sell_out_volume",
        ratio(F.col("funnel_volume"), F.col("sell_out_volume")).alias("factor"),
    )

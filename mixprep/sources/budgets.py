"""Validation and typing of the two budget tables, which arrive as spreadsheet text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixprep.functions import parse_amount

PRODUCT, TOUCHPOINT = "internal_product_code", "internal_touchpoint_code"
SEMESTER_COLUMNS = ("semester", "internal_product_code", "internal_touchpoint_code", "total_spend", "source")
ANNUAL_COLUMNS = ("year", "internal_product_code", "internal_touchpoint_code", "total_spend")
SEMESTER_PATTERN = "^H[12][0-9]{4}$"

REPORT_COLUMNS = ("table_name", "rule", "period", "internal_product_code", "internal_touchpoint_code", "total_spend")
# Rules whose presence makes the job refuse its budget inputs.
BLOCKING_RULES = ("missing_column", "null_key")


class BudgetRejected(ValueError):
    """A budget table breaks a rule that makes allocation meaningless."""


def _violations(df: DataFrame, table_name: str, period: str, required: tuple[str, ...]) -> DataFrame:
    missing = [c for c in required if c not in df.columns]
    report = [F.lit(table_name).alias("table_name"), F.col("rule"), F.col(period).cast("string").alias("period"), PRODUCT, TOUCHPOINT, F.col("total_spend").cast("string").alias("total_spend")]
    for c in missing:
        df = df.withColumn(c, F.lit(None).cast("string"))
    has = lambda *columns: F.lit(not set(columns) & set(missing))
    amount = F.col("total_spend")
    null_key = F.lit(False)
    for c in (period, PRODUCT, TOUCHPOINT):
        null_key = null_key | (F.col(c).isNull() & has(c))
    checks = [
        F.when(null_key, F.lit("null_key")),
        F.when(amount.isNull() & has("total_spend"), F.lit("null_amount")),
        F.when(amount.isNotNull() & parse_amount(amount.cast("string")).isNull(), F.lit("bad_amount")),
    ]
    if period == "semester":
        checks.insert(1, F.when(~F.col(period).rlike(SEMESTER_PATTERN), F.lit("bad_semester")))
    broken = df.withColumn("rule", F.explode(F.filter(F.array(*checks), lambda r: r.isNotNull()))).select(*report)
    lacking = df.sparkSession.createDataFrame([(table_name, "missing_column", None, None, None, None) for _ in missing], broken.schema)
    return broken.unionByName(lacking) if missing else broken


def validate_budgets(spend_semester: DataFrame, spend_annual: DataFrame) -> DataFrame:
    """One row per budget row and broken rule; clean tables give no rows.

    Rules: ``null_key`` (period, product or touchpoint missing), ``bad_semester``
    (label is not H1/H2 and four digits), ``null_amount``, ``bad_amount`` (text
    that is not a number), and ``missing_column`` once per declared column
    that a table lacks. Such a column breaks no further rule, and the others are still checked.
    """
    return _violations(spend_semester, "spend_semester", "semester", SEMESTER_COLUMNS).unionByName(
        _violations(spend_annual, "spend_annual", "year", ANNUAL_COLUMNS)
    )


def assert_budgets_usable(report: DataFrame) -> None:
    """Raise ``BudgetRejected`` if the validation report holds a blocking rule.

    The report is bounded by the budget tables, which are spreadsheet-sized;
    only the first few offending rows are brought to the driver for the message.
    """
    blocking = report.where(F.col("rule").isin(*BLOCKING_RULES)).limit(5).collect()
    if blocking:
        details = "; ".join(f"{r.table_name}: {r.rule} (period={r.period})" for r in blocking)
        raise BudgetRejected(f"budget tables rejected: {details}")


def cast_semester_budget(spend_semester: DataFrame) -> DataFrame:
    """Semester budget with ``total_spend`` as a double (null when missing or not numeric)."""
    return spend_semester.select(
        "semester",
        "internal_product_code",
        "internal_touchpoint_code",
        parse_amount("total_spend").alias("total_spend"),
        "source",
    )


def cast_annual_budget(spend_annual: DataFrame) -> DataFrame:
    """Annual budget with an integer year and ``total_spend`` as a double."""
    return spend_annual.select(
        F.col("year").cast("int").alias("year"),
        "internal_product_code",
        "internal_touchpoint_code",
        parse_amount("total_spend").alias("total_spend"),
    )


def cast_budgets(spend_semester: DataFrame, spend_annual: DataFrame) -> DataFrame:
    """Both budgets typed and stacked by name, with ``table_name`` telling them apart."""
    sem = cast_semester_budget(spend_semester).select(
        F.lit("spend_semester").alias("table_name"),
        "semester",
        F.lit(None).cast("int").alias("year"),
        "internal_product_code",
        "internal_touchpoint_code",
        "total_spend",
        "source",
    )
    ann = cast_annual_budget(spend_annual).select(
        F.lit("spend_annual").alias("table_name"),
        F.lit(None).cast("string").alias("semester"),
        "year",
        "internal_product_code",
        "internal_touchpoint_code",
        "total_spend",
        F.lit(None).cast("string").alias("source"),
    )
    return sem.unionByName(ann)

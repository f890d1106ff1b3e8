"""Budgets: refreshing them with actuals and spreading them over activity facts.

Allocation is ``spend(fact) = value(fact) * budget(K) / execution(K)`` with
``K`` = (product, touchpoint, period). Execution totals and rates are small
tables bounded by the budget's dimensions, not by the data: the facts are
aggregated once to execution totals (partial aggregation before the shuffle),
rates are computed on that small table, and the rate table, whose size is
bounded by the budget row count and checked, is broadcast back to the facts.
The facts are never shuffled by budget key, so a hot key cannot skew the
allocation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mixprep.execution import broadcast_if_small
from mixprep.functions import in_semesters, period_label, plain_sum, ratio, semester_label, total, year_from_semester
from mixprep.operators.hierarchy import add_parent_product, fan_out_product, fan_out_subtactic, merge_subtactics
from mixprep.settings import DEFAULT_RULES, Rules

PRODUCT = "internal_product_code"
TOUCHPOINT = "internal_touchpoint_code"
FACT_COLUMNS = (
    "internal_geo_code",
    PRODUCT,
    TOUCHPOINT,
    "period_start",
    "metric",
    "unit",
    "value",
    "campaign_code",
    "internal_response_geo_code",
)
SPEND_KEYS = ("semester", TOUCHPOINT, PRODUCT)


def _keys_not_null(cols) -> Column:
    out = F.lit(True)
    for c in cols:
        out = out & F.col(c).isNotNull()
    return out


# --- money rows of a market feed -----------------------------------------------


def is_spend(rules: Rules = DEFAULT_RULES) -> Column:
    """True for money rows; a null unit is activity, not money."""
    return F.col("unit").eqNullSafe(F.lit(rules.spend_unit))


def split_spend_exec(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every row labelled ``kind``: ``spend`` for money rows, ``execution`` for the rest."""
    return df.withColumn("kind", F.when(is_spend(rules), F.lit("spend")).otherwise(F.lit("execution")))


def spend_rows(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return df.where(is_spend(rules))


def execution_rows(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return df.where(~is_spend(rules))


def aggregate_actual_spend(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Actual spend summed per semester, touchpoint and product, labelled as cleaned data."""
    return (
        spend_rows(df, rules)
        .withColumn("semester", semester_label(F.col("period_start")))
        .where(_keys_not_null(SPEND_KEYS))
        .groupBy(*SPEND_KEYS)
        .agg(total("value").alias("total_spend"))
        .withColumn("source", F.lit(rules.cleaned_source))
    )


def filter_period(actuals: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Actuals of the semesters being refreshed only."""
    return actuals.where(F.col("semester").isin(*rules.override_semesters))


def refreshing_actuals(market_spend_feed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Actual spend of the semesters being refreshed, reading only rows dated in them."""
    dated = market_spend_feed.where(in_semesters(F.col("period_start"), rules.override_semesters))
    return filter_period(aggregate_actual_spend(dated, rules), rules)


def override_budget(budget: DataFrame, actuals: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Budget lines updated with matching actuals; never inserts or removes a line.

    ``budget`` is the cast semester budget; ``actuals`` has unique
    (semester, touchpoint, product) keys. Adds ``overridden``.
    """
    a = actuals.select(
        F.col("semester").alias("_a_sem"),
        F.col(TOUCHPOINT).alias("_a_tp"),
        F.col(PRODUCT).alias("_a_prod"),
        F.col("total_spend").alias("_a_spend"),
        F.lit(True).alias("_a_hit"),
    )
    cond = (
        (budget["semester"] == a["_a_sem"])
        & (budget[TOUCHPOINT] == a["_a_tp"])
        & (budget[PRODUCT] == a["_a_prod"])
    )
    hit = F.coalesce(F.col("_a_hit"), F.lit(False))
    return budget.join(a, cond, "left").select(
        "semester",
        PRODUCT,
        TOUCHPOINT,
        F.when(hit, F.col("_a_spend")).otherwise(F.col("total_spend")).alias("total_spend"),
        F.when(hit, F.lit(rules.cleaned_source)).otherwise(F.col("source")).alias("source"),
        hit.alias("overridden"),
    )


def refresh_budget(budget: DataFrame, market_spend_feed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Semester budget with planned amounts replaced by actual spend of the refreshed semesters."""
    return override_budget(budget, refreshing_actuals(market_spend_feed, rules), rules).drop("overridden")


def project_budget(budget: DataFrame, period: str = "semester") -> DataFrame:
    """The budget reduced to its key and amount columns."""
    return budget.select(period, PRODUCT, TOUCHPOINT, "total_spend")


def with_budget_year(semester_budget: DataFrame) -> DataFrame:
    """Semester budget lines with the year taken from their label."""
    return semester_budget.withColumn("year", year_from_semester(F.col("semester")))


def budget_to_yearly(semester_budget: DataFrame, annual_budget: DataFrame) -> DataFrame:
    """Semester and annual budgets combined into yearly totals per touchpoint and product."""
    keys = ("year", TOUCHPOINT, PRODUCT)
    sem = with_budget_year(semester_budget).select(*keys, "total_spend")
    ann = annual_budget.select(F.col("year").cast("int").alias("year"), TOUCHPOINT, PRODUCT, "total_spend")
    return (
        sem.unionByName(ann)
        .where(_keys_not_null(keys))
        .groupBy(*keys)
        .agg(total("total_spend").alias("total_spend"))
    )


# --- execution, rates, allocation ------------------------------------------------


def with_period(facts: DataFrame, grain: str) -> DataFrame:
    """Facts labelled with their budget period (``semester`` or ``year``) from ``period_start``."""
    return facts.withColumn(grain, period_label(F.col("period_start"), grain))


def total_execution(facts: DataFrame, grain: str) -> DataFrame:
    """Fact value summed per (product, touchpoint, period), across geos, weeks and units."""
    keys = (PRODUCT, TOUCHPOINT, grain)
    return (
        with_period(facts, grain)
        .where(_keys_not_null(keys))
        .groupBy(*keys)
        .agg(total("value").alias("value"))
    )


def budget_execution(facts: DataFrame, grain: str, hierarchy: bool, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Execution at budget grain; with ``hierarchy``, sub-tactics rolled up and parents added."""
    execution = total_execution(facts, grain)
    if hierarchy:
        execution = add_parent_product(merge_subtactics(execution, grain, rules), grain, rules)
    return execution


def unit_cost(execution: DataFrame, budget: DataFrame, grain: str) -> DataFrame:
    """Cost per execution for each budget line with matching execution.

    Zero execution or a missing amount gives a null cost; repeated budget
    lines give repeated rows.
    """
    keys = (PRODUCT, TOUCHPOINT, grain)
    e = execution.select(*[F.col(k).alias(f"_e_{k}") for k in keys], F.col("value").alias("_e_value"))
    cond = None
    for k in keys:
        c = budget[k] == e[f"_e_{k}"]
        cond = c if cond is None else cond & c
    return budget.join(e, cond, "inner").select(
        *keys,
        ratio(F.col("total_spend"), F.col("_e_value")).alias("cost_per_exec"),
    )


def fan_out_rates(rates: DataFrame, hierarchy: bool, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Rates moved to the leaf keys of the facts they price."""
    if not hierarchy:
        return rates
    return fan_out_subtactic(fan_out_product(rates, rules), rules)


def apply_unit_cost(facts: DataFrame, rates: DataFrame, grain: str, how: str = "left",
                    rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Facts priced at their period's cost per execution, one row per matching rate.

    With ``how='left'`` a fact without a rate appears once with null cost and
    value; with ``how='inner'`` it yields nothing. The rate table is broadcast
    when its checked size allows.
    """
    keys = (PRODUCT, TOUCHPOINT, grain)
    r = broadcast_if_small(
        rates.select(*[F.col(k).alias(f"_r_{k}") for k in keys], "cost_per_exec"),
        rules.broadcast_max_rows,
    )
    f = with_period(facts.select(*FACT_COLUMNS), grain)
    cond = None
    for k in keys:
        c = f[k] == r[f"_r_{k}"]
        cond = c if cond is None else cond & c
    return f.join(r, cond, how).select(
        "internal_geo_code",
        PRODUCT,
        TOUCHPOINT,
        "period_start",
        F.lit(rules.spend_metric).alias("metric"),
        "unit",
        (F.col("value") * F.col("cost_per_exec")).alias("value"),
        "campaign_code",
        "internal_response_geo_code",
        grain,
        "cost_per_exec",
    )


def allocate_budget(facts: DataFrame, budget: DataFrame, grain: str, hierarchy: bool,
                    rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Spend rows: each budget spread over the facts of its key pro rata to execution.

    ``grain`` is ``semester`` or ``year``; ``hierarchy`` rolls execution up and
    fans rates out along the product and sub-tactic trees. Facts with no rate
    yield nothing; a fact can yield several rows (child and parent budgets, or
    repeated budget lines).
    """
    execution = budget_execution(facts, grain, hierarchy, rules)
    rates = unit_cost(execution, project_budget(budget, grain), grain)
    rates = fan_out_rates(rates, hierarchy, rules).where(F.col("cost_per_exec").isNotNull())
    spend = apply_unit_cost(facts, rates, grain, "inner", rules)
    return spend.where(F.col("value").isNotNull() & ~F.isnan("value"))


def budget_line_coverage(facts: DataFrame, budget: DataFrame, grain: str, hierarchy: bool,
                         rules: Rules = DEFAULT_RULES) -> DataFrame:
    """What each budget line spends in each geo, and its share of the line.

    Rates keep the product and touchpoint of their line through both fan-outs,
    so a parent's budget and a child's stay apart where both pay for one fact.
    Facts are summed per geo first: the table that meets the rates is small.
    """
    line = {f"_line_{c}": F.col(c) for c in (PRODUCT, TOUCHPOINT)}
    lines = budget.groupBy(grain, PRODUCT, TOUCHPOINT).agg(plain_sum("total_spend").alias("line_spend"))
    rates = unit_cost(budget_execution(facts, grain, hierarchy, rules), project_budget(lines.withColumnRenamed("line_spend", "total_spend"), grain), grain)
    rates = fan_out_rates(rates.withColumns(line), hierarchy, rules).where(F.col("cost_per_exec").isNotNull())
    rates = broadcast_if_small(rates, rules.broadcast_max_rows)
    keys = (PRODUCT, TOUCHPOINT, grain)
    by_geo = with_period(facts, grain).groupBy("internal_geo_code", *keys).agg(plain_sum("value").alias("value")).where(F.col("value").isNotNull())
    spent = by_geo.join(rates, list(keys)).select(
        grain,
        *[F.col(name).alias(c) for name, c in zip(line, (PRODUCT, TOUCHPOINT), strict=True)],
        "internal_geo_code",
        (F.col("value") * F.col("cost_per_exec")).alias("spend"),
    )
    geos = spent.groupBy(*keys, "internal_geo_code").agg(F.sum("spend").alias("geo_spend"))
    return geos.join(lines, list(keys)).select(
        F.col(grain).cast("string").alias("period"), PRODUCT, TOUCHPOINT, "internal_geo_code", "line_spend", "geo_spend",
        ratio(F.col("geo_spend"), F.col("line_spend")).alias("share"),
    )


def strip_allocation_columns(spend: DataFrame) -> DataFrame:
    """Spend rows with only the fact columns."""
    return spend.select(*FACT_COLUMNS)

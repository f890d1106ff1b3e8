"""Summary tables read by media-mix modellers, built on the fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from mixprep.execution import materialize, one_row
from mixprep.functions import exact_sum, nan_to_null, plain_sum, ratio, semester_label, total, week_start
from mixprep.operators.budget import PRODUCT, TOUCHPOINT, budget_to_yearly
from mixprep.operators.geo import place_entities
from mixprep.settings import DEFAULT_RULES, Rules

GEO = "internal_geo_code"


def _complete(*cols):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def weekly_spend_by_geo(spend: DataFrame) -> DataFrame:
    """Spend per geo, week, product and touchpoint."""
    keys = (GEO, "period_start", PRODUCT, TOUCHPOINT)
    return spend.where(_complete(*keys)).groupBy(*keys).agg(plain_sum("value").alias("spend"))


def spend_by_geo_semester(spend: DataFrame) -> DataFrame:
    """Spend per geo, semester, product and touchpoint, across both budget grains."""
    keys = (GEO, "semester", PRODUCT, TOUCHPOINT)
    return (
        spend.withColumn("semester", semester_label(F.col("period_start")))
        .where(_complete(*keys))
        .groupBy(*keys)
        .agg(plain_sum("value").alias("spend"))
    )


def semester_execution_and_spend(facts: DataFrame, spend: DataFrame) -> DataFrame:
    """Execution, spend and cost per execution per product, touchpoint and semester present in the facts."""
    keys = (PRODUCT, TOUCHPOINT, "semester")

    def by_key(df: DataFrame, name: str) -> DataFrame:
        return (
            df.withColumn("semester", semester_label(F.col("period_start")))
            .where(_complete(*keys))
            .groupBy(*keys)
            .agg(plain_sum("value").alias(name))
        )

    execution = by_key(facts, "execution")
    spent = by_key(spend, "spend")
    return execution.join(spent, list(keys), "left").select(
        *keys,
        F.coalesce("execution", F.lit(0.0)).alias("execution"),
        F.coalesce("spend", F.lit(0.0)).alias("spend"),
        ratio(F.coalesce("spend", F.lit(0.0)), F.col("execution")).alias("cost_per_exec"),
    )


def yearly_budget_with_actuals(planned_semester: DataFrame, refreshed_semester: DataFrame,
                               annual_budget: DataFrame) -> DataFrame:
    """Planned against refreshed yearly budget per touchpoint and product."""
    keys = ["year", TOUCHPOINT, PRODUCT]
    planned = budget_to_yearly(planned_semester, annual_budget).withColumnRenamed("total_spend", "planned")
    refreshed = budget_to_yearly(refreshed_semester, annual_budget).withColumnRenamed("total_spend", "refreshed")
    return planned.join(refreshed, keys, "full").select(
        *keys, "planned", "refreshed", (F.col("refreshed") - F.col("planned")).alias("change")
    )


def trx_by_geo_week(sell_out: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Total prescriptions per geo, week and product from the final sell-out table."""
    keys = (GEO, "period_start", PRODUCT)
    return (
        sell_out.where((F.col("channel_code") == F.lit(rules.total_channel)) & _complete(*keys))
        .groupBy(*keys)
        .agg(plain_sum("volume").alias("trx_volume"), plain_sum("value").alias("trx_value"))
    )


def spend_share_by_touchpoint(spend: DataFrame) -> DataFrame:
    """Each touchpoint's share of allocated spend per product and semester.

    Both aggregates are budget-sized, so the share is one small join rather
    than a window over the spend rows.
    """
    keys = (PRODUCT, "semester", TOUCHPOINT)
    by_touchpoint = (
        spend.withColumn("semester", semester_label(F.col("period_start")))
        .where(_complete(*keys))
        .groupBy(*keys)
        .agg(plain_sum("value").alias("spend"))
    )
    totals = by_touchpoint.groupBy(PRODUCT, "semester").agg(F.sum("spend").alias("product_spend"))
    return by_touchpoint.join(totals, [PRODUCT, "semester"], "inner").select(
        *keys, "spend", "product_spend", ratio(F.col("spend"), F.col("product_spend")).alias("share")
    )


__all__ = [
    "semester_execution_and_spend",
    "spend_by_geo_semester",
    "spend_share_by_touchpoint",
    "trx_by_geo_week",
    "weekly_spend_by_geo",
    "yearly_budget_with_actuals",
]


def prescriber_reach(contacts: DataFrame, geo_map: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """How many prescribers each touchpoint reached per geo, product and semester, and how often.

    A prescriber is reached by a value above 0. ``reach_pct`` is their share of
    those that the crosswalk ``geo_map`` lists for the geo and product.
    """
    keys = (GEO, PRODUCT, TOUCHPOINT, "unit", "semester")
    dated = contacts.withColumn("semester", semester_label(F.col("period_start")))
    rows = dated.select("hcp_id", PRODUCT, TOUCHPOINT, "unit", "semester", "value").where(_complete(*keys[1:]))
    per_hcp = place_entities(rows, geo_map, rules).groupBy(*keys, "hcp_id").agg(
        total("value").alias("contacts"), F.max(nan_to_null("value")).alias("most")
    )
    reached = per_hcp.groupBy(*keys).agg(
        F.count_if((F.col("most") > 0) & F.col("hcp_id").isNotNull()).alias("reached_hcps"),
        F.sum("contacts").alias("contacts"),
    )
    listed = geo_map.where(_complete(GEO, PRODUCT)).groupBy(GEO, PRODUCT).agg(F.count_distinct("hcp_id").alias("listed_hcps"))
    return reached.join(listed, [GEO, PRODUCT]).select(
        *keys,
        "reached_hcps",
        "contacts",
        "listed_hcps",
        ratio(F.col("reached_hcps") * 100.0, F.col("listed_hcps")).alias("reach_pct"),
        ratio(F.col("contacts"), F.col("reached_hcps")).alias("frequency"),
    )


def attribute_prescriptions(sell_out: DataFrame, contacts: DataFrame, days: int = 91, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """New-to-brand volume per semester, product and the touchpoint whose contacts came before it.

    A prescription's volume is shared evenly by its prescriber's contacts for the
    product in the ``days`` before; without any it goes to ``none``. Both sides are
    summed per prescriber and day first, so a large prescriber joins no more rows
    than there are days.
    """
    entity = ("hcp_id", PRODUCT)
    written = sell_out.where(F.col("channel_code").contains(rules.nbrx_token) & nan_to_null("volume").isNotNull())
    written = written.groupBy(*entity, "period_start").agg(exact_sum("volume").alias("volume"))
    met = contacts.where(nan_to_null("value") > 0).groupBy(*entity, TOUCHPOINT, "period_start").agg(F.count("*").alias("contacts"))
    met = met.select(F.col("hcp_id").alias("_hcp"), F.col(PRODUCT).alias("_product"), TOUCHPOINT, F.col("period_start").alias("_day"), "contacts")
    before = F.date_diff(F.col("period_start"), F.col("_day"))
    same = (F.col("hcp_id") == F.col("_hcp")) & (F.col(PRODUCT) == F.col("_product")) & before.between(1, days)
    keys = (*entity, "period_start", "volume")
    led = written.join(met, same, "left").groupBy(*keys, TOUCHPOINT).agg(F.sum("contacts").alias("contacts"))
    share = F.coalesce(F.col("contacts") / F.sum("contacts").over(W.partitionBy(*keys[:3])), F.lit(1.0))
    return (
        led.select(
            semester_label(F.col("period_start")).alias("semester"),
            PRODUCT,
            F.coalesce(TOUCHPOINT, F.lit("none")).alias(TOUCHPOINT),
            (F.col("volume") * share).alias("credit"),
        )
        .groupBy("semester", PRODUCT, TOUCHPOINT)
        .agg(F.sum("credit").alias("nbrx_volume"))
    )


def media_mix_panel(sell_out: DataFrame, spend: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """TRx volume and spend per touchpoint for each geo, product and week, without gaps.

    Every pair of geo and product has all weeks from the first to the last of
    either source. Sub-tactics count as their parent touchpoint, and touchpoints
    without a column of their own as ``other_spend``.
    """
    keys = (GEO, PRODUCT, "week_start")
    weekly = lambda df: df.withColumn("week_start", week_start(F.col("period_start"))).where(_complete(*keys))
    touchpoint = F.col(TOUCHPOINT)
    for leaf, parent in rules.subtactic_parent.items():
        touchpoint = F.when(F.col(TOUCHPOINT) == leaf, F.lit(parent)).otherwise(touchpoint)
    named = F.when(touchpoint.isin(*rules.panel_touchpoints), touchpoint).otherwise(F.lit("other"))
    trx = weekly(sell_out.where(F.col("channel_code") == rules.total_channel)).select(
        *keys, F.lit("trx").alias("part"), F.col("volume").alias("amount")
    )
    spent = weekly(spend).select(*keys, named.alias("part"), F.col("value").alias("amount"))
    summed = trx.unionByName(spent).groupBy(*keys, "part").agg(total("amount").alias("amount"))
    amount = lambda part: F.sum(F.when(F.col("part") == part, F.col("amount")).otherwise(0.0))
    columns = {"trx_volume": amount("trx")} | {f"{p}_spend": amount(p) for p in (*rules.panel_touchpoints, "other")}
    found = materialize(summed.groupBy(*keys).agg(*[c.alias(name) for name, c in columns.items()]))
    span = found.agg(F.min("week_start").alias("first"), F.max("week_start").alias("last"))
    weeks = F.explode(F.sequence("first", "last", F.expr("interval 7 days"))).alias("week_start")
    pairs = found.select(GEO, PRODUCT).distinct().crossJoin(one_row(span)).select(GEO, PRODUCT, weeks)
    return pairs.join(found, list(keys), "left").select(*keys, *[F.coalesce(name, F.lit(0.0)).alias(name) for name in columns])

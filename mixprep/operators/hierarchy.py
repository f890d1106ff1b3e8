"""Product and tactic hierarchies: roll execution up, fan rates out, derive TRx.

Roll-up and fan-out are deliberately separate rules. Execution is rolled up
for every product (both detailing sub-tactics become ``detailing``; AM + NP
gives ``Resp``), while rates are fanned out only along the configured edges
(``Resp`` to AM and NP, then AM ``detailing`` to its two sub-tactics). Rows
that add to a denominator without receiving its rate lose their share; the
hierarchy loss report shows how much.

All of these work on small aggregated tables (execution totals, rate tables)
except ``derive_total_channel``, which is one grouped aggregate over geo-level
sell-out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mixprep.functions import total
from mixprep.settings import DEFAULT_RULES, Rules

PRODUCT = "internal_product_code"
TOUCHPOINT = "internal_touchpoint_code"


def recode(c: Column, mapping) -> Column:
    """``c`` with exact matches of ``mapping`` keys replaced; other values and nulls pass."""
    out = None
    for old, new in mapping.items():
        out = (F.when(c == F.lit(old), F.lit(new)) if out is None else out.when(c == F.lit(old), F.lit(new)))
    return c if out is None else out.otherwise(c)


def parent_touchpoint(c: Column, rules: Rules = DEFAULT_RULES) -> Column:
    return recode(c, rules.subtactic_parent)


def parent_product(c: Column, rules: Rules = DEFAULT_RULES) -> Column:
    return recode(c, rules.child_to_parent_product)


def recode_values(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Sub-tactics recoded to their parent touchpoint and child products to their parent."""
    return df.withColumns(
        {
            TOUCHPOINT: parent_touchpoint(F.col(TOUCHPOINT), rules),
            PRODUCT: parent_product(F.col(PRODUCT), rules),
        }
    )


def merge_subtactics(execution: DataFrame, period: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Execution with sub-tactics relabelled as their parent, for every product, and re-summed."""
    return (
        execution.withColumn(TOUCHPOINT, parent_touchpoint(F.col(TOUCHPOINT), rules))
        .groupBy(PRODUCT, TOUCHPOINT, period)
        .agg(total("value").alias("value"))
    )


def add_parent_product(execution: DataFrame, period: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Execution plus one parent row per (touchpoint, period) that has a child row.

    The parent's value is the sum of its children's values; child rows stay.
    """
    parent = parent_product(F.col(PRODUCT), rules)
    children = list(rules.child_to_parent_product)
    parents = (
        execution.where(F.col(PRODUCT).isin(*children))
        .groupBy(parent.alias(PRODUCT), TOUCHPOINT, period)
        .agg(total("value").alias("value"))
    )
    return execution.select(PRODUCT, TOUCHPOINT, period, "value").unionByName(parents)


def fan_out_product(rates: DataFrame, rules: Rules = DEFAULT_RULES, product: str = PRODUCT) -> DataFrame:
    """Each parent-product row replaced by a copy per child product (copied, not divided)."""
    p = F.col(product)
    targets = F.array(p)
    for parent, children in reversed(list(rules.product_parents.items())):
        targets = F.when(p == F.lit(parent), F.array(*[F.lit(c) for c in children])).otherwise(targets)
    return rates.withColumn(product, F.explode(targets)).select(*rates.columns)


def fan_out_subtactic(rates: DataFrame, rules: Rules = DEFAULT_RULES, product: str = PRODUCT,
                      touchpoint: str = TOUCHPOINT) -> DataFrame:
    """Each (product, parent touchpoint) row with configured sub-tactics replaced by a copy per sub-tactic."""
    p, t = F.col(product), F.col(touchpoint)
    targets = F.array(t)
    for (prod, tp), leaves in reversed(list(rules.subtactic_fanout.items())):
        hit = (p == F.lit(prod)) & (t == F.lit(tp))
        targets = F.when(hit, F.array(*[F.lit(x) for x in leaves])).otherwise(targets)
    return rates.withColumn(touchpoint, F.explode(targets)).select(*rates.columns)


def image_of_budget_key(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Budget keys with ``reached_product`` / ``reached_touchpoint``: the leaf keys their rate reaches."""
    leaves = df.withColumns({"reached_product": F.col(PRODUCT), "reached_touchpoint": F.col(TOUCHPOINT)})
    leaves = fan_out_product(leaves, rules, product="reached_product")
    return fan_out_subtactic(leaves, rules, product="reached_product", touchpoint="reached_touchpoint")


def filter_members(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Rows whose channel is exactly one of the total channel's members."""
    return df.where(F.col("channel_code").isin(*rules.total_channel_members))


TOTAL_CHANNEL_KEYS = (
    "internal_geo_code",
    "period_start",
    "frequency",
    "internal_response_geo_code",
    "currency",
    "internal_product_code",
    "sale_type",
)


def total_channel_rows(sell_out: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Derived total-channel rows: member channels summed over the seven sell-out keys."""
    return (
        filter_members(sell_out, rules)
        .groupBy(*TOTAL_CHANNEL_KEYS)
        .agg(total("value").alias("value"), total("volume").alias("volume"))
        .select(*TOTAL_CHANNEL_KEYS, F.lit(rules.total_channel).alias("channel_code"), "value", "volume")
    )


def derive_total_channel(sell_out: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Geo-level sell-out plus its total-channel rows; other rows unchanged."""
    cols = list(TOTAL_CHANNEL_KEYS) + ["channel_code", "value", "volume"]
    return sell_out.select(*cols).unionByName(total_channel_rows(sell_out, rules))

"""Data-quality reports and the spend reconciliation gate.

Each check returns a small report ``DataFrame`` instead of logging. The
prescriber-level checks first count or sum each feed per (prescriber,
product), with partial aggregation before the shuffle, and join those per-key
figures to per-key crosswalk match counts; the result equals a row-level left
join without multiplying rows or concentrating a hot prescriber in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixprep.execution import broadcast_if_small
from mixprep.functions import exact_sum, half_even, nan_to_null, plain_sum, ratio, semester_label, total
from mixprep.operators.budget import (
    PRODUCT,
    TOUCHPOINT,
    budget_execution,
    total_execution,
)
from mixprep.operators.geo import GEO, map_entity_to_geo, place_entities, unit_rule_frame
from mixprep.operators.hierarchy import image_of_budget_key, recode_values
from mixprep.settings import DEFAULT_RULES, Rules


class SpendMismatch(RuntimeError):
    """Allocated spend differs from the budget it was allocated from."""


def _stack(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def _crosswalk_match_counts(geo_map: DataFrame) -> DataFrame:
    """Per (hcp_id, product): crosswalk rows, and those with a null geo."""
    return geo_map.groupBy(F.col("hcp_id").alias("_x_hcp"), F.col(PRODUCT).alias("_x_prod")).agg(
        F.count(F.lit(1)).alias("_k"),
        F.count_if(F.col(GEO).isNull()).alias("_k_null"),
    )


def _with_match_counts(per_entity: DataFrame, geo_map: DataFrame) -> DataFrame:
    """Per-entity figures with ``_w_all`` (rows after a left join) and ``_w_lost`` (rows with a null geo)."""
    x = _crosswalk_match_counts(geo_map)
    cond = per_entity["hcp_id"].eqNullSafe(x["_x_hcp"]) & per_entity[PRODUCT].eqNullSafe(x["_x_prod"])
    return per_entity.join(x, cond, "left").select(
        *per_entity.columns,
        F.coalesce(F.col("_k"), F.lit(1)).alias("_w_all"),
        F.coalesce(F.col("_k_null"), F.lit(1)).alias("_w_lost"),
    )


def unmatched_geo_rate(feeds: dict[str, DataFrame], geo_map: DataFrame) -> DataFrame:
    """Per prescriber feed: rows after the crosswalk left join, those without geo, and their share.

    A row matching k crosswalk rows counts k times; an unmatched row counts once.
    """
    parts = []
    for name, feed in feeds.items():
        per_entity = feed.groupBy("hcp_id", PRODUCT).agg(F.count(F.lit(1)).alias("_n"))
        m = _with_match_counts(per_entity, geo_map)
        parts.append(
            m.agg(
                F.sum(F.col("_n") * F.col("_w_all")).alias("joined_rows"),
                F.sum(F.col("_n") * F.col("_w_lost")).alias("unmatched_rows"),
            ).select(
                F.lit(name).alias("feed"),
                F.coalesce("joined_rows", F.lit(0)).cast("bigint").alias("joined_rows"),
                F.coalesce("unmatched_rows", F.lit(0)).cast("bigint").alias("unmatched_rows"),
            )
        )
    return _stack(parts).withColumn(
        "unmatched_pct",
        F.round(F.try_divide(F.col("unmatched_rows") * F.lit(100.0), F.col("joined_rows")), 3),
    )


def lost_volume_report(sources: dict[str, DataFrame], geo_map: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per sell-out source and channel type: prescribers without geo and the volume lost with them.

    Computed on the left join with the crosswalk, before unmatched rows are
    dropped, so the loss is visible.
    """
    types = (rules.cbrx_token, rules.nbrx_token)
    parts = []
    for name, feed in sources.items():
        of_type = lambda t: F.when(F.col("channel_code").contains(t), nan_to_null("volume"))
        per_entity = feed.groupBy("hcp_id", PRODUCT).agg(*[F.sum(of_type(t)).alias(f"_v_{t}") for t in types])
        lost = F.col("_w_lost") > 0
        figures = [F.count_distinct(F.when(lost, F.col("hcp_id"))).alias("hcp_without_geo")]
        for t in types:
            volume = F.col(f"_v_{t}")
            figures.append(
                F.struct(
                    F.lit(t).alias("channel_type"),
                    F.sum(F.when(lost, volume * F.col("_w_lost"))).alias("lost_volume"),
                    F.sum(volume * F.col("_w_all")).alias("total_volume"),
                ).alias(f"_f_{t}")
            )
        of_source = _with_match_counts(per_entity, geo_map).agg(*figures)
        by_type = F.explode(F.array(*[F.col(f"_f_{t}") for t in types])).alias("f")
        parts.append(of_source.select(F.lit(name).alias("source"), F.col("hcp_without_geo").cast("bigint").alias("hcp_without_geo"), by_type))
    return _stack(parts).select(
        "source",
        "f.channel_type",
        "hcp_without_geo",
        "f.lost_volume",
        "f.total_volume",
        F.try_divide(F.col("f.lost_volume") * F.lit(100.0), F.col("f.total_volume")).alias("lost_pct"),
    )


def unmatched_market_rate(feeds: dict[str, DataFrame], market_geo_map: DataFrame,
                          rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per market feed: rows and value whose (market, product) no crosswalk row knows."""
    known = broadcast_if_small(
        market_geo_map.select(F.col(GEO).alias("_m_code"), F.col(PRODUCT).alias("_m_prod"))
        .distinct()
        .withColumn("_m_hit", F.lit(True)),
        rules.broadcast_max_rows,
    )
    parts = []
    for name, feed in feeds.items():
        cond = feed[GEO].eqNullSafe(known["_m_code"]) & feed[PRODUCT].eqNullSafe(known["_m_prod"])
        miss = F.col("_m_hit").isNull()
        v = nan_to_null("value")
        parts.append(
            feed.join(known, cond, "left").agg(
                F.lit(name).alias("feed"),
                F.count(F.lit(1)).alias("rows"),
                F.count_if(miss).alias("unmatched_rows"),
                F.sum(v).alias("total_value"),
                F.sum(F.when(miss, v)).alias("unmatched_value"),
            )
        )
    return _stack(parts)


def entity_unit_profile(feed: DataFrame, geo_map: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Units of a prescriber feed's placed rows and the rule they select (one row)."""
    units = feed.select("hcp_id", PRODUCT, "unit").distinct()
    return unit_rule_frame(map_entity_to_geo(units, geo_map), rules)


def unit_profile(entity_feeds: dict[str, DataFrame], market_feeds: dict[str, DataFrame], geo_map: DataFrame,
                 rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per feed: sorted distinct units, whether a null unit occurs, and the rule chosen."""
    parts = [
        entity_unit_profile(f, geo_map, rules).select(F.lit(n).alias("feed"), "*") for n, f in entity_feeds.items()
    ]
    parts += [unit_rule_frame(f, rules).select(F.lit(n).alias("feed"), "*") for n, f in market_feeds.items()]
    return _stack(parts)


def _entity_ledger(feed: DataFrame, placed: DataFrame, distinct: bool, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per product, touchpoint and unit: the value a prescriber feed puts in, and that of rows without a geo.

    ``placed`` is a crosswalk with one row for each prescriber and product that has a geo.
    """
    groups = (PRODUCT, TOUCHPOINT, "unit")
    columns = feed if distinct else feed.select("hcp_id", *groups, "value")
    rows = place_entities(columns, placed, rules, keep_unplaced=True, distinct=distinct)
    value = lambda c: F.coalesce(exact_sum(c), F.lit(0.0))
    unplaced = F.when(F.col(GEO).isNull(), F.col("value"))
    return rows.groupBy(*groups).agg(value("value").alias("input_value"), value(unplaced).alias("unplaced_value"))


def _market_ledger(feed: DataFrame, market_geo_map: DataFrame) -> DataFrame:
    """The same figures of a market feed, summed by market before the join, so that a large one is one row there."""
    key, groups = GEO, (PRODUCT, TOUCHPOINT, "unit")
    crosswalk = market_geo_map.where(F.col("sub_national_code").isNotNull())
    summed = feed.groupBy(key, *groups).agg(exact_sum("value").alias("value"))
    placed = crosswalk.select(F.col(key).alias("_p_key"), F.col(PRODUCT).alias("_p_prod"), F.lit(True).alias("_placed")).distinct()
    same = summed[key].eqNullSafe(placed["_p_key"]) & summed[PRODUCT].eqNullSafe(placed["_p_prod"])
    unplaced = F.when(F.col("_placed").isNull(), F.col("value"))
    return summed.join(placed, same, "left").groupBy(*groups).agg(total("value").alias("input_value"), total(unplaced).alias("unplaced_value"))


def activity_balance(entity_feeds: dict[str, DataFrame], market_feeds: dict[str, DataFrame], geo_map: DataFrame,
                     market_geo_map: DataFrame, facts: DataFrame, distinct: tuple[str, ...] = ()) -> DataFrame:
    """What each feed puts in, what finds no geo, and what ``facts``, the harmonized feeds, hold of it.

    Full repeats in the prescriber feeds named in ``distinct`` count once.

    One row per feed, product, touchpoint and unit among the input rows. Facts can
    hold more than was put in, since a row counts in each geo of its prescriber or market.
    """
    placed = geo_map.where(F.col(GEO).isNotNull()).select("hcp_id", PRODUCT).distinct().withColumn(GEO, F.lit("any"))
    parts = [_entity_ledger(f, placed, n in distinct).withColumn("feed", F.lit(n)) for n, f in entity_feeds.items()]
    parts += [_market_ledger(f, market_geo_map).withColumn("feed", F.lit(n)) for n, f in market_feeds.items()]
    keys = ("feed", PRODUCT, TOUCHPOINT, "unit")
    mapped = facts.groupBy(*keys).agg(total("value").alias("fact_value")).select(*[F.col(k).alias(f"_f_{k}") for k in keys], "fact_value")
    ledger = _stack(parts)
    same = reduce(lambda a, b: a & b, [ledger[k].eqNullSafe(mapped[f"_f_{k}"]) for k in keys])
    fact_value = F.coalesce("fact_value", F.lit(0.0))
    return ledger.join(mapped, same, "left").select(
        *keys, "input_value", "unplaced_value", fact_value.alias("fact_value"),
        ratio(fact_value * 100.0, F.col("input_value")).alias("fact_pct"),
    )


# --- spend reconciliation ---------------------------------------------------------

RECONCILE_KEYS = ("year", TOUCHPOINT, PRODUCT)


def reconcile_spend(yearly_budget: DataFrame, spend: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Budget against allocated spend per year, touchpoint and product, at parent level.

    Both sides are recoded to parent touchpoints and products and re-summed,
    then joined in full. ``status``: ``ok`` (equal after half-even rounding to
    whole units), ``mismatch``, ``unallocated`` (no spend row) or
    ``unbudgeted`` (no budget row).
    """
    b = (
        recode_values(yearly_budget, rules)
        .groupBy(*RECONCILE_KEYS)
        .agg(plain_sum("total_spend").alias("budget"))
        .withColumn("_b", F.lit(True))
    )
    a = (
        recode_values(spend.withColumn("year", F.year("period_start")), rules)
        .groupBy(*RECONCILE_KEYS)
        .agg(plain_sum("value").alias("allocated"))
        .withColumn("_a", F.lit(True))
    )
    j = b.join(a, list(RECONCILE_KEYS), "full")
    # Shares of a budget add up to it but for the last digits of a double.
    settled = lambda c: half_even(F.round(c, 4))
    status = (
        F.when(F.col("_a").isNull(), F.lit("unallocated"))
        .when(F.col("_b").isNull(), F.lit("unbudgeted"))
        .when(settled("budget").eqNullSafe(settled("allocated")), F.lit("ok"))
        .otherwise(F.lit("mismatch"))
    )
    return j.select(*RECONCILE_KEYS, "budget", "allocated", status.alias("status"))


def assert_reconciled(report: DataFrame) -> None:
    """Raise ``SpendMismatch`` if any reconciliation row is a mismatch.

    The report has one row per budget key, so at most a handful of offending
    rows is brought back for the message.
    """
    bad = report.where(F.col("status") == "mismatch").limit(10).collect()
    if bad:
        details = "; ".join(
            f"{r['year']}/{r[TOUCHPOINT]}/{r[PRODUCT]}: budget {r['budget']} vs allocated {r['allocated']}"
            for r in bad
        )
        raise SpendMismatch(f"allocated spend does not match budget: {details}")


# --- budget coverage -------------------------------------------------------------


def hierarchy_loss_report(semester_budget: DataFrame, facts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per semester budget key: execution, execution its rate reaches, and the spend that allocates."""
    keys = ("semester", PRODUCT, TOUCHPOINT)
    budget = semester_budget.groupBy(*keys).agg(plain_sum("total_spend").alias("total_spend"))
    execution = budget_execution(facts, "semester", True, rules).select(
        "semester", PRODUCT, TOUCHPOINT, F.col("value").alias("execution")
    )
    leaf = total_execution(facts, "semester").select(
        F.col("semester").alias("_l_sem"),
        F.col(PRODUCT).alias("_l_prod"),
        F.col(TOUCHPOINT).alias("_l_tp"),
        F.col("value").alias("_l_value"),
    )
    image = image_of_budget_key(budget.select(*keys), rules)
    cond = (
        (image["semester"] == leaf["_l_sem"])
        & (image["reached_product"] == leaf["_l_prod"])
        & (image["reached_touchpoint"] == leaf["_l_tp"])
    )
    reached = (
        image.join(leaf, cond, "left")
        .groupBy(*keys)
        .agg(F.coalesce(F.sum("_l_value"), F.lit(0.0)).alias("reached_execution"))
    )
    return (
        budget.join(execution, list(keys), "left")
        .join(reached, list(keys), "left")
        .select(
            *keys,
            "total_spend",
            "execution",
            "reached_execution",
            F.try_divide(F.col("total_spend") * F.col("reached_execution"), F.col("execution")).alias(
                "allocated_spend"
            ),
        )
    )


def _reason(total_spend, execution, reached_rows):
    return (
        F.when(total_spend.isNull(), F.lit("null_amount"))
        .when(execution.isNull(), F.lit("no_execution"))
        .when(execution == 0, F.lit("zero_execution"))
        .when(reached_rows == 0, F.lit("no_fact_reached"))
    )


def unallocated_budget_report(semester_budget: DataFrame, annual_budget: DataFrame, facts: DataFrame,
                              rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every budget line, semester or annual, that yields no spend row, with the reason."""
    sem_keys = ("semester", PRODUCT, TOUCHPOINT)
    sem_exec = budget_execution(facts, "semester", True, rules).select(
        "semester", PRODUCT, TOUCHPOINT, F.col("value").alias("_exec")
    )
    leaf_rows = (
        facts.select(
            F.col(PRODUCT).alias("_l_prod"),
            F.col(TOUCHPOINT).alias("_l_tp"),
            semester_label(F.col("period_start")).alias("_l_sem"),
        )
        .groupBy("_l_prod", "_l_tp", "_l_sem")
        .agg(F.count(F.lit(1)).alias("_l_rows"))
    )
    sem_lines = semester_budget.select(*sem_keys).distinct()
    image = image_of_budget_key(sem_lines, rules)
    cond = (
        (image["semester"] == leaf_rows["_l_sem"])
        & (image["reached_product"] == leaf_rows["_l_prod"])
        & (image["reached_touchpoint"] == leaf_rows["_l_tp"])
    )
    reached = image.join(leaf_rows, cond, "left").groupBy(*sem_keys).agg(
        F.coalesce(F.sum("_l_rows"), F.lit(0)).alias("_reached")
    )
    sem = (
        semester_budget.join(sem_exec, list(sem_keys), "left")
        .join(reached, list(sem_keys), "left")
        .select(
            F.lit("spend_semester").alias("table_name"),
            F.col("semester").alias("period"),
            PRODUCT,
            TOUCHPOINT,
            "total_spend",
            _reason(F.col("total_spend"), F.col("_exec"), F.col("_reached")).alias("reason"),
        )
    )
    ann_keys = ("year", PRODUCT, TOUCHPOINT)
    ann_exec = budget_execution(facts, "year", False, rules).select(
        "year", PRODUCT, TOUCHPOINT, F.col("value").alias("_exec")
    )
    ann = annual_budget.join(ann_exec, list(ann_keys), "left").select(
        F.lit("spend_annual").alias("table_name"),
        F.col("year").cast("string").alias("period"),
        PRODUCT,
        TOUCHPOINT,
        "total_spend",
        _reason(F.col("total_spend"), F.col("_exec"), F.lit(1)).alias("reason"),
    )
    return sem.unionByName(ann).where(F.col("reason").isNotNull())

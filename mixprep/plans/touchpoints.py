"""The touchpoint fact table: harmonized activity plus allocated spend.

Each activity feed is harmonized on its own (its unit rule is its own) and the
feeds are stacked, never re-summed. The stacked activity is small (geo x week
x product x touchpoint), so it is materialized once and then read by the
execution totals, the allocation joins and the reconciliation gate.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixprep.execution import materialize
from mixprep.functions import half_even, nan_to_null, week_start
from mixprep.operators.budget import (
    FACT_COLUMNS,
    allocate_budget,
    budget_line_coverage,
    budget_to_yearly,
    execution_rows,
    refresh_budget,
    strip_allocation_columns,
)
from mixprep.operators.calibration import calibration_factor, scale_measures
from mixprep.operators.geo import (
    TOUCHPOINT_KEYS,
    entity_geo_map,
    filter_unit,
    harmonize_entity_touchpoints,
    harmonize_market_touchpoints,
    market_code,
    place_entities,
    rollup_placed,
    split_unit_presence,
)
from mixprep.operators.quality import activity_balance as balance_of_feeds
from mixprep.operators.quality import assert_reconciled, reconcile_spend
from mixprep.operators.sets import tag, union_by_name, union_dedup
from mixprep.settings import DEFAULT_RULES, Feed, Rules
from mixprep.sources import Tables
from mixprep.sources.budgets import cast_annual_budget, cast_semester_budget

FEEDS = ("field_activity", "hcp_outreach", "rx_touchpoints", "tv_ratings", "digital_media")


# --- feed preparation --------------------------------------------------------------


def field_activity(field_calls: DataFrame, field_events: DataFrame) -> DataFrame:
    """Sales-force feeds stacked, full repeats kept once, then dates snapped to week start.

    Deduplication comes first, so equal activity on two days of one week counts twice.
    """
    return union_dedup(field_calls, field_events).withColumn("period_start", week_start(F.col("period_start")))


def tv_grp_rows(tv_ratings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """TV rows in gross rating points, with the market code read as a number."""
    return market_code(filter_unit(tv_ratings, rules.weight_unit))


# --- harmonizers ---------------------------------------------------------------------


def harmonize_field_activity(field_calls: DataFrame, field_events: DataFrame, hcp_geo_map: DataFrame,
                             rules: Rules = DEFAULT_RULES, has_split_unit: bool | None = None) -> DataFrame:
    """The rows of ``field_activity`` summed by geo; repeats are dropped while prescribers are placed, in one shuffle."""
    stacked = union_by_name(field_calls, field_events)
    if has_split_unit is None:
        has_split_unit = split_unit_presence({"field_activity": stacked}, rules)["field_activity"]
    placed = place_entities(stacked, entity_geo_map(hcp_geo_map), rules, distinct=True)
    return rollup_placed(placed.withColumn("period_start", week_start(F.col("period_start"))), has_split_unit, rules)


def harmonize_outreach(hcp_outreach: DataFrame, hcp_geo_map: DataFrame, rules: Rules = DEFAULT_RULES,
                       has_split_unit: bool | None = None) -> DataFrame:
    return harmonize_entity_touchpoints(hcp_outreach, entity_geo_map(hcp_geo_map), rules, has_split_unit)


def harmonize_rx_touchpoints(rx_touchpoints: DataFrame, hcp_geo_map: DataFrame,
                             rules: Rules = DEFAULT_RULES, has_split_unit: bool | None = None) -> DataFrame:
    return harmonize_entity_touchpoints(rx_touchpoints, entity_geo_map(hcp_geo_map), rules, has_split_unit)


def harmonize_tv(tv_ratings: DataFrame, market_geo_map: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return harmonize_market_touchpoints(tv_grp_rows(tv_ratings, rules), market_geo_map, rules)


def harmonize_digital(digital_media: DataFrame, market_geo_map: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return harmonize_market_touchpoints(execution_rows(digital_media, rules), market_geo_map, rules)


def added_feed(t: Tables, feed: Feed, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """A declared feed at fact grain, brought to geos like the built-in feeds of its level.

    Rows that are recorded by geo already are taken one by one, as they are; NaN becomes null.
    """
    rows = t.catalog.read_feed(t.spark, feed.source, feed.level)
    rows = execution_rows(rows, rules) if feed.unit is None else filter_unit(rows, feed.unit)
    if feed.touchpoint is not None:
        rows = rows.withColumn("internal_touchpoint_code", F.lit(feed.touchpoint))
    if feed.level == "prescriber":
        return harmonize_entity_touchpoints(rows, entity_geo_map(t.hcp_geo_map), rules)
    if feed.level == "market":
        return harmonize_market_touchpoints(market_code(rows), t.market_geo_map, rules)
    return rows.select(*TOUCHPOINT_KEYS, nan_to_null("value").alias("value"))


def harmonized_feeds(t: Tables, rules: Rules = DEFAULT_RULES) -> dict[str, DataFrame]:
    """Each activity feed harmonized to geo at fact grain, prescriptions not yet calibrated. Declared feeds come last."""
    names = [*FEEDS, *(feed.name for feed in rules.added_feeds)]
    if len(set(names)) < len(names):
        raise ValueError(f"feed names must differ: {names}")
    split = split_unit_presence(
        {
            "field_activity": union_by_name(t.field_calls, t.field_events),
            "hcp_outreach": t.hcp_outreach,
            "rx_touchpoints": t.rx_touchpoints,
        },
        rules,
    )
    return {
        "field_activity": harmonize_field_activity(t.field_calls, t.field_events, t.hcp_geo_map, rules,
                                                   split["field_activity"]),
        "hcp_outreach": harmonize_outreach(t.hcp_outreach, t.hcp_geo_map, rules, split["hcp_outreach"]),
        "rx_touchpoints": harmonize_rx_touchpoints(t.rx_touchpoints, t.hcp_geo_map, rules, split["rx_touchpoints"]),
        "tv_ratings": harmonize_tv(t.tv_ratings, t.market_geo_map, rules),
        "digital_media": harmonize_digital(t.digital_media, t.market_geo_map, rules),
    } | {feed.name: added_feed(t, feed, rules) for feed in rules.added_feeds}


def harmonize_geo(t: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """All activity feeds on the sub-national geography, stacked with a ``feed`` column."""
    return union_by_name(*[tag(df, "feed", name) for name, df in harmonized_feeds(t, rules).items()])


def activity_balance(t: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Whether the built-in feeds' totals survive the mapping to geos."""
    rules = replace(rules, added_feeds=())
    prescriber = {
        "field_activity": union_by_name(t.field_calls, t.field_events),
        "hcp_outreach": t.hcp_outreach,
        "rx_touchpoints": t.rx_touchpoints,
    }
    market = {"tv_ratings": tv_grp_rows(t.tv_ratings, rules), "digital_media": execution_rows(t.digital_media, rules)}
    return balance_of_feeds(prescriber, market, entity_geo_map(t.hcp_geo_map), t.market_geo_map, harmonize_geo(t, rules),
                            distinct=("field_activity",))


# --- activity facts -------------------------------------------------------------------


def stamp_constants(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """National response geo, unknown campaign, and the unit copied into ``metric``."""
    return df.select(
        "internal_geo_code",
        "internal_product_code",
        "internal_touchpoint_code",
        "period_start",
        F.col("unit").alias("metric"),
        "unit",
        "value",
        F.lit(rules.campaign).alias("campaign_code"),
        F.lit(rules.response_geo).alias("internal_response_geo_code"),
    )


def round_prescriptions(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Values of the prescription touchpoint rounded half to even to whole prescriptions."""
    hit = F.col("internal_touchpoint_code") == F.lit(rules.rounded_touchpoint)
    return df.withColumn("value", F.when(hit, half_even("value")).otherwise(F.col("value")))


def calibrated_rx_touchpoints(t: Tables, factor: float, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Harmonized prescription touchpoints divided by the calibration factor (after the geo sum)."""
    return scale_measures(harmonize_rx_touchpoints(t.rx_touchpoints, t.hcp_geo_map, rules), factor)


def activity_facts(t: Tables, factor: float | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every activity feed harmonized, prescriptions calibrated, constants stamped, prescriptions rounded."""
    if factor is None:
        factor = calibration_factor(t.sell_out, t.rx_funnel, rules)
    feeds = harmonized_feeds(t, rules)
    feeds["rx_touchpoints"] = scale_measures(feeds["rx_touchpoints"], factor)
    stacked = union_by_name(*feeds.values())
    return round_prescriptions(stamp_constants(stacked, rules), rules).select(*FACT_COLUMNS)


# --- budgets and spend ---------------------------------------------------------------------


def refreshed_budget(t: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The semester budget with actuals, computed once.

    It is spreadsheet-sized; materializing it keeps the digital-media scan behind
    the refresh from being repeated by every allocation step.
    """
    return materialize(refresh_budget(cast_semester_budget(t.spend_semester), t.digital_media, rules))


def prepared_budgets(t: Tables, rules: Rules = DEFAULT_RULES) -> tuple[DataFrame, DataFrame]:
    """(refreshed semester budget, cast annual budget)."""
    return refreshed_budget(t, rules), cast_annual_budget(t.spend_annual)


def line_coverage(facts: DataFrame, semester_budget: DataFrame, annual_budget: DataFrame,
                  rules: Rules = DEFAULT_RULES) -> DataFrame:
    """How the spend of each budget line, semester or annual, spreads over the geos."""
    semester = budget_line_coverage(facts, semester_budget, "semester", True, rules)
    annual = budget_line_coverage(facts, annual_budget, "year", False, rules)
    return tag(semester, "table_name", "spend_semester").unionByName(tag(annual, "table_name", "spend_annual"))


def allocations(facts: DataFrame, semester_budget: DataFrame, annual_budget: DataFrame,
                rules: Rules = DEFAULT_RULES) -> tuple[DataFrame, DataFrame]:
    """(semester spend rows with hierarchy, annual spend rows without)."""
    return (
        allocate_budget(facts, semester_budget, "semester", True, rules),
        allocate_budget(facts, annual_budget, "year", False, rules),
    )


def checked_spend(facts: DataFrame, semester_budget: DataFrame, annual_budget: DataFrame,
                  rules: Rules = DEFAULT_RULES) -> tuple[DataFrame, DataFrame]:
    """Spend rows of both grains, returned only after the reconciliation gate passes.

    Returns (spend rows with fact columns, reconciliation report). Raises
    ``SpendMismatch`` when any budget key's allocation differs from its budget.
    """
    semester, annual = allocations(facts, semester_budget, annual_budget, rules)
    spend = strip_allocation_columns(semester).unionByName(strip_allocation_columns(annual))
    report = reconcile_spend(budget_to_yearly(semester_budget, annual_budget), spend, rules)
    assert_reconciled(report)
    return spend, report


def add_spend_facts(facts: DataFrame, semester_budget: DataFrame, annual_budget: DataFrame,
                    rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Spend rows allocated over ``facts`` from both budgets, after the reconciliation gate."""
    return checked_spend(facts, semester_budget, annual_budget, rules)[0]


def touchpoint_facts(t: Tables, factor: float | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Activity rows followed by spend rows; fails before returning if the spend check fails."""
    facts = materialize(activity_facts(t, factor, rules))
    semester_budget, annual_budget = prepared_budgets(t, rules)
    return facts.unionByName(add_spend_facts(facts, semester_budget, annual_budget, rules))

"""Runnable jobs: each function takes a session and the folder holding the raw tables.

Every job reads the raw tables by logical name from ``root`` (stored as
``<root>/<name>.parquet``) and returns a ``DataFrame``; nothing is collected.
Jobs that need the calibration factor or pass the reconciliation gate run that
one action while they are built. Jobs that write (``build_fact_tables``,
``sink_tables``) write under the session's shared checkpoint folder, or the
warehouse folder when none is configured, unless ``out_path`` is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from mixprep.execution import materialize, output_root
from mixprep import functions as fn
from mixprep.operators import budget as B
from mixprep.operators import calibration as C
from mixprep.operators import geo as G
from mixprep.operators import hierarchy as H
from mixprep.operators import quality as Q
from mixprep.operators import sets as S
from mixprep.plans import reports as R
from mixprep.plans import sell_out as SO
from mixprep.plans import touchpoints as TP
from mixprep.plans.job import build_fact_tables as run_fact_tables
from mixprep.settings import DEFAULT_RULES, Rules
from mixprep.sources import TableCatalog, Tables, scan_report
from mixprep.sources.budgets import cast_annual_budget, cast_budgets, cast_semester_budget, validate_budgets
from mixprep.sources.sink import read_fact_tables, sink_report


def _tables(spark: SparkSession, root: str) -> Tables:
    return Tables.from_folder(spark, root)


def _factor(t: Tables, rules: Rules = DEFAULT_RULES) -> float:
    return C.calibration_factor(t.sell_out, t.rx_funnel, rules)


def _facts(t: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return materialize(TP.activity_facts(t, _factor(t, rules), rules))


def _semester_rates(t: Tables, facts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    semester_budget = TP.refreshed_budget(t, rules)
    execution = B.budget_execution(facts, "semester", True, rules)
    return B.unit_cost(execution, B.project_budget(semester_budget, "semester"), "semester")


def _checked_spend(t: Tables, rules: Rules = DEFAULT_RULES) -> tuple[DataFrame, DataFrame]:
    facts = _facts(t, rules)
    semester_budget, annual_budget = TP.prepared_budgets(t, rules)
    return facts, TP.add_spend_facts(facts, semester_budget, annual_budget, rules)


# --- sources and sinks ---------------------------------------------------------------


def scan_named_tables(spark: SparkSession, root: str) -> DataFrame:
    """Rows stored and columns declared per logical table, read through the catalog."""
    return scan_report(spark, TableCatalog.from_folder(root))


def schema_validate(spark: SparkSession, root: str) -> DataFrame:
    """Every budget row breaking a declared rule, one row per row and rule, and one per missing column."""
    catalog = TableCatalog.from_folder(root)
    return validate_budgets(catalog.read_as_stored(spark, "spend_semester"), catalog.read_as_stored(spark, "spend_annual"))


def schema_cast(spark: SparkSession, root: str) -> DataFrame:
    """Both budgets typed and stacked, unusable amounts as null."""
    t = _tables(spark, root)
    return cast_budgets(t.spend_semester, t.spend_annual)


def build_fact_tables(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Run the whole job, write both fact tables, and return them as read back, stacked."""
    path = out_path or f"{output_root(spark)}/mixprep/build_fact_tables"
    run_fact_tables(spark, TableCatalog.from_folder(root), path)
    return read_fact_tables(spark, path)


def sink_tables(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Run the whole job, write both fact tables, and report rows and value sums read back."""
    path = out_path or f"{output_root(spark)}/mixprep/sink_tables"
    run_fact_tables(spark, TableCatalog.from_folder(root), path)
    return sink_report(spark, path)


# --- fact tables ----------------------------------------------------------------------


def build_touchpoint_facts(spark: SparkSession, root: str) -> DataFrame:
    """Activity facts of every feed followed by the spend rows allocated over them."""
    return TP.touchpoint_facts(_tables(spark, root))


def build_sell_out(spark: SparkSession, root: str) -> DataFrame:
    """Geo-level sell-out and calibrated funnel, NBRx rounded, TRx appended."""
    return SO.sell_out_facts(_tables(spark, root))


def add_spend_facts(spark: SparkSession, root: str) -> DataFrame:
    """Spend rows of both budget grains, after the reconciliation gate."""
    return _checked_spend(_tables(spark, root))[1]


def allocate_budget_semester(spark: SparkSession, root: str) -> DataFrame:
    """Refreshed semester budgets spread over the facts through both hierarchies."""
    t = _tables(spark, root)
    semester_budget = TP.refreshed_budget(t)
    return B.allocate_budget(_facts(t), semester_budget, "semester", True)


def allocate_budget_annual(spark: SparkSession, root: str) -> DataFrame:
    """Annual budgets spread over the facts of their year, with no hierarchy."""
    t = _tables(spark, root)
    return B.allocate_budget(_facts(t), cast_annual_budget(t.spend_annual), "year", False)


def reconcile_spend(spark: SparkSession, root: str) -> DataFrame:
    """Budget against allocated spend per year, touchpoint and product, with a status."""
    t = _tables(spark, root)
    facts = _facts(t)
    semester_budget, annual_budget = TP.prepared_budgets(t)
    semester, annual = TP.allocations(facts, semester_budget, annual_budget)
    spend = B.strip_allocation_columns(semester).unionByName(B.strip_allocation_columns(annual))
    return Q.reconcile_spend(B.budget_to_yearly(semester_budget, annual_budget), spend)


# --- harmonization --------------------------------------------------------------------


def harmonize_field_activity(spark: SparkSession, root: str) -> DataFrame:
    """Sales-force feeds deduplicated, week-snapped, mapped to geo and summed."""
    t = _tables(spark, root)
    return TP.harmonize_field_activity(t.field_calls, t.field_events, t.hcp_geo_map)


def harmonize_outreach(spark: SparkSession, root: str) -> DataFrame:
    """Visits, mailings and e-mails mapped to geo and summed."""
    t = _tables(spark, root)
    return TP.harmonize_outreach(t.hcp_outreach, t.hcp_geo_map)


def harmonize_rx_touchpoints(spark: SparkSession, root: str) -> DataFrame:
    """Prescription touchpoints mapped to geo and summed, before calibration."""
    t = _tables(spark, root)
    return TP.harmonize_rx_touchpoints(t.rx_touchpoints, t.hcp_geo_map)


def harmonize_tv(spark: SparkSession, root: str) -> DataFrame:
    """TV GRP weighted onto geos by prescriber share and summed."""
    t = _tables(spark, root)
    return TP.harmonize_tv(t.tv_ratings, t.market_geo_map)


def harmonize_digital(spark: SparkSession, root: str) -> DataFrame:
    """Digital activity fanned out to geos under its unit rule and summed."""
    t = _tables(spark, root)
    return TP.harmonize_digital(t.digital_media, t.market_geo_map)


def harmonize_sell_out(spark: SparkSession, root: str) -> DataFrame:
    """Sell-out benchmark mapped to geo and summed at sell-out grain; what has no geo is logged."""
    t, lost = _tables(spark, root), Observation("sell_out")
    out = materialize(SO.harmonize_sell_out(t.sell_out, t.hcp_geo_map, lost))
    SO.log_lost_volume("sell_out", lost)
    return out


def harmonize_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Calibrated funnel mapped to geo and summed at sell-out grain; what has no geo is logged."""
    t, lost = _tables(spark, root), Observation("rx_funnel")
    out = materialize(SO.harmonize_funnel(t.rx_funnel, t.hcp_geo_map, _factor(t), lost))
    SO.log_lost_volume("rx_funnel", lost)
    return out


def harmonize_geo(spark: SparkSession, root: str) -> DataFrame:
    """Every activity feed on the sub-national geography, stacked with its feed name."""
    return TP.harmonize_geo(_tables(spark, root))


def map_entity_to_geo(spark: SparkSession, root: str) -> DataFrame:
    """Outreach rows with their sub-national geo; unplaceable rows dropped."""
    t = _tables(spark, root)
    return G.map_entity_to_geo(t.hcp_outreach, G.entity_geo_map(t.hcp_geo_map))


def map_market_to_geo(spark: SparkSession, root: str) -> DataFrame:
    """Digital rows fanned out to the geos of their market, with prescriber counts."""
    t = _tables(spark, root)
    return G.map_market_to_geo(t.digital_media, t.market_geo_map)


def rollup_touchpoints(spark: SparkSession, root: str) -> DataFrame:
    """Market-mapped digital rows summed at fact grain with no unit rule."""
    t = _tables(spark, root)
    return G.rollup_touchpoints(G.map_market_to_geo(t.digital_media, t.market_geo_map))


def rollup_sell_out(spark: SparkSession, root: str) -> DataFrame:
    """The uncalibrated funnel mapped to geo and summed at sell-out grain."""
    t = _tables(spark, root)
    return SO.harmonize_sell_out(t.rx_funnel, t.hcp_geo_map)


def unit_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per feed: distinct units after mapping and the unit rule they select."""
    t = _tables(spark, root)
    entity = {
        "field_activity": S.union_by_name(t.field_calls, t.field_events),
        "hcp_outreach": t.hcp_outreach,
        "rx_touchpoints": t.rx_touchpoints,
    }
    market = {
        "tv_ratings": TP.tv_grp_rows(t.tv_ratings),
        "digital_media": B.execution_rows(t.digital_media),
    }
    return Q.unit_profile(entity, market, G.entity_geo_map(t.hcp_geo_map))


def split_evenly(spark: SparkSession, root: str) -> DataFrame:
    """Market-mapped digital activity halved on every row."""
    t = _tables(spark, root)
    return G.split_evenly(B.execution_rows(G.map_market_to_geo(t.digital_media, t.market_geo_map)))


def weight_by_population(spark: SparkSession, root: str) -> DataFrame:
    """TV GRP in each market-geo cell weighted by the cell's prescriber share."""
    t = _tables(spark, root)
    return G.weight_by_population(G.map_market_to_geo(TP.tv_grp_rows(t.tv_ratings), t.market_geo_map))


def cast_geo_key(spark: SparkSession, root: str) -> DataFrame:
    """TV rows with the text market code read as a number."""
    return G.market_code(_tables(spark, root).tv_ratings)


def filter_unit(spark: SparkSession, root: str) -> DataFrame:
    """TV rows measured in gross rating points."""
    return G.filter_unit(_tables(spark, root).tv_ratings, DEFAULT_RULES.weight_unit)


def promote_geo_level(spark: SparkSession, root: str) -> DataFrame:
    """Prescriber crosswalk with the sub-national code as its geo."""
    return G.promote_geo_level(_tables(spark, root).hcp_geo_map)


def distinct_rows(spark: SparkSession, root: str) -> DataFrame:
    """The prepared prescriber crosswalk, repeated rows kept once."""
    return G.entity_geo_map(_tables(spark, root).hcp_geo_map)


def drop_null_rows(spark: SparkSession, root: str) -> DataFrame:
    """Crosswalk rows that carry a sub-national geo."""
    return G.drop_unplaced(_tables(spark, root).hcp_geo_map)


# --- sets and scalar functions --------------------------------------------------------


def union_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Sales-force feeds stacked with full repeats kept once, dates as stored."""
    t = _tables(spark, root)
    return S.union_dedup(t.field_calls, t.field_events)


def union_by_name(spark: SparkSession, root: str) -> DataFrame:
    """All six activity feeds stacked by column name with their feed and market code."""
    t = _tables(spark, root)
    parts = [
        S.tag(t[name], "feed", name).withColumn("market_code", F.lit(None).cast("double"))
        for name in ("field_calls", "field_events", "hcp_outreach", "rx_touchpoints")
    ]
    parts.append(S.tag(t.tv_ratings, "feed", "tv_ratings").withColumn("market_code", fn.parse_code("internal_geo_code")))
    parts.append(
        S.tag(t.digital_media, "feed", "digital_media").withColumn("market_code", F.col("internal_geo_code"))
    )
    parts = [p.drop("internal_geo_code") for p in parts]
    return S.union_by_name(*parts).select(
        "feed",
        "market_code",
        "hcp_id",
        "internal_product_code",
        "internal_touchpoint_code",
        "period_start",
        "metric",
        "unit",
        "value",
        "campaign_code",
    )


def week_start(spark: SparkSession, root: str) -> DataFrame:
    """Sales-rep calls with dates moved back to the Saturday starting their week."""
    calls = _tables(spark, root).field_calls
    return calls.withColumn("period_start", fn.week_start(F.col("period_start")))


def semester_label(spark: SparkSession, root: str) -> DataFrame:
    """Sales-rep calls labelled with their half-year."""
    calls = _tables(spark, root).field_calls
    return calls.withColumn("semester", fn.semester_label(F.col("period_start")))


def year_label(spark: SparkSession, root: str) -> DataFrame:
    """Sales-rep calls labelled with their calendar year."""
    calls = _tables(spark, root).field_calls
    return calls.withColumn("year", fn.year_label(F.col("period_start")))


def year_from_semester(spark: SparkSession, root: str) -> DataFrame:
    """Semester budget lines with the year read from their label."""
    budget = cast_semester_budget(_tables(spark, root).spend_semester)
    return budget.withColumn("year", fn.year_from_semester(F.col("semester")))


# --- calibration ------------------------------------------------------------------------


def calibration_factor(spark: SparkSession, root: str) -> DataFrame:
    """Funnel and sell-out NBRx volume in the window, and their ratio."""
    t = _tables(spark, root)
    return C.calibration_totals(t.sell_out, t.rx_funnel)


def calibration_factor_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Funnel and sell-out NBRx volume in the window, and their ratio, per product."""
    t = _tables(spark, root)
    return C.calibration_totals_by_product(t.sell_out, t.rx_funnel)


def filter_channel_window(spark: SparkSession, root: str) -> DataFrame:
    """Sell-out rows of NBRx channels inside the calibration window."""
    return C.filter_channel_window(_tables(spark, root).sell_out)


def calibrate_sources(spark: SparkSession, root: str) -> DataFrame:
    """The funnel and the touchpoint prescriptions, stacked by ``source``, on the scale of the benchmark."""
    t = _tables(spark, root)
    funnel, prescriptions, _ = C.calibrate_sources(t.sell_out, t.rx_funnel, t.rx_touchpoints)
    stacked = S.union_by_name(S.tag(funnel, "source", "rx_funnel"), S.tag(prescriptions, "source", "rx_touchpoints"))
    return stacked.select(
        "source", "hcp_id", "period_start", "internal_product_code", "value", "volume", "frequency",
        "internal_response_geo_code", "currency", "sale_type", "channel_code", "internal_touchpoint_code", "metric",
        "unit", "campaign_code",
    )


def scale_measures(spark: SparkSession, root: str) -> DataFrame:
    """Touchpoint prescriptions divided by the calibration factor."""
    t = _tables(spark, root)
    return C.scale_measures(t.rx_touchpoints, _factor(t))


def round_prescriptions(spark: SparkSession, root: str) -> DataFrame:
    """Calibrated geo-level prescription facts rounded to whole prescriptions."""
    t = _tables(spark, root)
    return TP.round_prescriptions(TP.calibrated_rx_touchpoints(t, _factor(t)))


def round_nbrx(spark: SparkSession, root: str) -> DataFrame:
    """Calibrated geo-level funnel with NBRx measures rounded."""
    t = _tables(spark, root)
    return SO.round_nbrx(SO.harmonize_funnel(t.rx_funnel, t.hcp_geo_map, _factor(t)))


def derive_total_channel(spark: SparkSession, root: str) -> DataFrame:
    """Geo-level sell-out with TRx rows appended."""
    t = _tables(spark, root)
    return H.derive_total_channel(materialize(SO.harmonize_sell_out(t.sell_out, t.hcp_geo_map)))


def filter_members(spark: SparkSession, root: str) -> DataFrame:
    """Sell-out rows of the channels that make up TRx."""
    return H.filter_members(_tables(spark, root).sell_out)


# --- budgets -------------------------------------------------------------------------------


def aggregate_actual_spend(spark: SparkSession, root: str) -> DataFrame:
    """Actual digital spend per semester, touchpoint and product."""
    return B.aggregate_actual_spend(_tables(spark, root).digital_media)


def filter_period(spark: SparkSession, root: str) -> DataFrame:
    """Actual spend of the semesters being refreshed."""
    return B.refreshing_actuals(_tables(spark, root).digital_media)


def split_spend_exec(spark: SparkSession, root: str) -> DataFrame:
    """Digital rows labelled as money or activity."""
    return B.split_spend_exec(_tables(spark, root).digital_media)


def override_budget(spark: SparkSession, root: str) -> DataFrame:
    """Semester budget updated with refreshed-semester actuals, flagged where overridden."""
    t = _tables(spark, root)
    return B.override_budget(cast_semester_budget(t.spend_semester), B.refreshing_actuals(t.digital_media))


def refresh_budget(spark: SparkSession, root: str) -> DataFrame:
    """The semester budget with planned amounts replaced by actuals where they exist."""
    return TP.refreshed_budget(_tables(spark, root))


def project_budget(spark: SparkSession, root: str) -> DataFrame:
    """Semester budget reduced to its key and amount columns."""
    return B.project_budget(cast_semester_budget(_tables(spark, root).spend_semester))


def recode_values(spark: SparkSession, root: str) -> DataFrame:
    """Semester budget recoded to parent touchpoints and products."""
    return H.recode_values(cast_semester_budget(_tables(spark, root).spend_semester))


def budget_to_yearly(spark: SparkSession, root: str) -> DataFrame:
    """Refreshed semester and annual budgets as yearly totals."""
    semester_budget, annual_budget = TP.prepared_budgets(_tables(spark, root))
    return B.budget_to_yearly(semester_budget, annual_budget)


def yearly_budget_with_actuals(spark: SparkSession, root: str) -> DataFrame:
    """Planned against refreshed yearly budget per touchpoint and product."""
    t = _tables(spark, root)
    refreshed, annual_budget = TP.prepared_budgets(t)
    return R.yearly_budget_with_actuals(cast_semester_budget(t.spend_semester), refreshed, annual_budget)


# --- execution and rates --------------------------------------------------------------------


def _field_execution(t: Tables) -> DataFrame:
    return B.total_execution(TP.harmonize_field_activity(t.field_calls, t.field_events, t.hcp_geo_map), "semester")


def total_execution(spark: SparkSession, root: str) -> DataFrame:
    """Sales-force execution per product, touchpoint and semester."""
    return _field_execution(_tables(spark, root))


def merge_subtactics(spark: SparkSession, root: str) -> DataFrame:
    """Sales-force execution with detailing sub-tactics rolled up."""
    return H.merge_subtactics(_field_execution(_tables(spark, root)), "semester")


def add_parent_product(spark: SparkSession, root: str) -> DataFrame:
    """Sales-force execution with parent-product rows appended."""
    return H.add_parent_product(materialize(H.merge_subtactics(_field_execution(_tables(spark, root)), "semester")), "semester")


def unit_cost(spark: SparkSession, root: str) -> DataFrame:
    """Cost per execution of each semester budget line with matching execution."""
    t = _tables(spark, root)
    return _semester_rates(t, _facts(t))


def fan_out_product(spark: SparkSession, root: str) -> DataFrame:
    """Unit costs with parent-product rates copied to the child products."""
    t = _tables(spark, root)
    return H.fan_out_product(_semester_rates(t, _facts(t)))


def fan_out_subtactic(spark: SparkSession, root: str) -> DataFrame:
    """Child-level rates with AM detailing copied to its two sub-tactics."""
    t = _tables(spark, root)
    return H.fan_out_subtactic(H.fan_out_product(_semester_rates(t, _facts(t))))


def apply_unit_cost(spark: SparkSession, root: str) -> DataFrame:
    """Every fact priced at its semester's cost per execution (null when it has none)."""
    t = _tables(spark, root)
    facts = _facts(t)
    rates = B.fan_out_rates(_semester_rates(t, facts), True)
    return B.apply_unit_cost(facts, rates, "semester", "left")


# --- quality ---------------------------------------------------------------------------------


def unmatched_geo_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per prescriber feed: rows without a sub-national geo and their share."""
    t = _tables(spark, root)
    feeds = {
        "field_activity": TP.field_activity(t.field_calls, t.field_events),
        "hcp_outreach": t.hcp_outreach,
        "rx_touchpoints": t.rx_touchpoints,
        "sell_out": t.sell_out,
        "rx_funnel": t.rx_funnel,
    }
    return Q.unmatched_geo_rate(feeds, G.entity_geo_map(t.hcp_geo_map))


def unmatched_market_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per market feed: rows and value of markets no crosswalk knows."""
    t = _tables(spark, root)
    feeds = {"tv_ratings": TP.tv_grp_rows(t.tv_ratings), "digital_media": B.execution_rows(t.digital_media)}
    return Q.unmatched_market_rate(feeds, t.market_geo_map)


def lost_volume_report(spark: SparkSession, root: str) -> DataFrame:
    """Prescribers without geo and the CBRx and NBRx volume lost with them."""
    t = _tables(spark, root)
    return Q.lost_volume_report({"sell_out": t.sell_out, "rx_funnel": t.rx_funnel}, G.entity_geo_map(t.hcp_geo_map))


def activity_balance(spark: SparkSession, root: str) -> DataFrame:
    """Per feed, product, touchpoint and unit: the value put in, the value without a geo, and what the facts hold."""
    return TP.activity_balance(_tables(spark, root))


def budget_line_coverage(spark: SparkSession, root: str) -> DataFrame:
    """What each budget line spends in each geo, and that as a share of the line."""
    t = _tables(spark, root)
    return TP.line_coverage(_facts(t), *TP.prepared_budgets(t))


def hierarchy_loss_report(spark: SparkSession, root: str) -> DataFrame:
    """Per semester budget key: the execution its rate reaches and the spend that allocates."""
    t = _tables(spark, root)
    semester_budget = TP.refreshed_budget(t)
    return Q.hierarchy_loss_report(semester_budget, _facts(t))


def unallocated_budget_report(spark: SparkSession, root: str) -> DataFrame:
    """Budget lines that yield no spend row, with the reason."""
    t = _tables(spark, root)
    semester_budget, annual_budget = TP.prepared_budgets(t)
    return Q.unallocated_budget_report(semester_budget, annual_budget, _facts(t))


def stamp_constants(spark: SparkSession, root: str) -> DataFrame:
    """Harmonized outreach stamped with national geo, unknown campaign and unit as metric."""
    t = _tables(spark, root)
    return TP.stamp_constants(TP.harmonize_outreach(t.hcp_outreach, t.hcp_geo_map))


# --- reports ----------------------------------------------------------------------------------


def weekly_spend_by_geo(spark: SparkSession, root: str) -> DataFrame:
    """Spend per geo, week, product and touchpoint."""
    return R.weekly_spend_by_geo(_checked_spend(_tables(spark, root))[1])


def spend_by_geo_semester(spark: SparkSession, root: str) -> DataFrame:
    """Spend per geo, semester, product and touchpoint."""
    return R.spend_by_geo_semester(_checked_spend(_tables(spark, root))[1])


def semester_execution_and_spend(spark: SparkSession, root: str) -> DataFrame:
    """Execution, spend and cost per execution per product, touchpoint and semester."""
    facts, spend = _checked_spend(_tables(spark, root))
    return R.semester_execution_and_spend(facts, spend)


def spend_share_by_touchpoint(spark: SparkSession, root: str) -> DataFrame:
    """Each touchpoint's share of allocated spend per product and semester."""
    return R.spend_share_by_touchpoint(_checked_spend(_tables(spark, root))[1])


def trx_by_geo_week(spark: SparkSession, root: str) -> DataFrame:
    """TRx volume and value per geo, week and product."""
    return R.trx_by_geo_week(SO.sell_out_facts(_tables(spark, root)))


def prescriber_reach(spark: SparkSession, root: str) -> DataFrame:
    """Prescribers reached per geo, product, touchpoint and semester, and how often."""
    t = _tables(spark, root)
    contacts = S.union_by_name(TP.field_activity(t.field_calls, t.field_events), t.hcp_outreach)
    return R.prescriber_reach(contacts, G.entity_geo_map(t.hcp_geo_map))


def attribute_prescriptions(spark: SparkSession, root: str) -> DataFrame:
    """New-to-brand volume credited to the contacts of the quarter before, per semester, product and touchpoint."""
    t = _tables(spark, root)
    contacts = S.union_by_name(S.union_dedup(t.field_calls, t.field_events), t.hcp_outreach)
    return R.attribute_prescriptions(t.sell_out, contacts)


def media_mix_panel(spark: SparkSession, root: str) -> DataFrame:
    """Weekly TRx volume and spend per touchpoint for each geo and product, without gaps."""
    t = _tables(spark, root)
    return R.media_mix_panel(SO.sell_out_facts(t), _checked_spend(t)[1])

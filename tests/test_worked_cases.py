"""Hand-worked cases for each stage, on small tables built here (odd rows included)."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from frames import D, empty, rows, table
from mixprep.operators import budget as B
from mixprep.operators import quality as Q
from mixprep.operators.calibration import CalibrationError, calibrate_sources, calibration_factor
from mixprep.operators.geo import entity_geo_map, unit_rule_frame
from mixprep.operators.hierarchy import derive_total_channel
from mixprep.plans import touchpoints as TP
from mixprep.plans.sell_out import harmonize_sell_out, round_nbrx

GEO_MAP = [
    ("h1", "AM", 501.0, "E_high"),
    ("h1", "AM", 502.0, "E_high"),
    ("h2", "AM", 501.0, "E_low"),
]


def _call(hcp, day, value=1.0, product="AM"):
    return (hcp, product, "detailing", D(day), "nb_calls", "calls", value, None)


def test_dedup_comes_before_week_snap_and_entities_map_to_geo(spark):
    xw = table(spark, "hcp_geo_map", GEO_MAP)
    calls = table(
        spark,
        "field_calls",
        [
            _call("h1", "2021-01-04"),
            _call("h1", "2021-01-04"),
            _call("h1", "2021-01-05"),
            _call("h2", "2021-01-01"),
            _call("h9", "2021-01-04"),
        ],
    )
    out = TP.harmonize_field_activity(calls, empty(spark, "field_events"), xw)
    assert rows(out) == [
        ("E_high", "AM", "detailing", D("2021-01-02"), "nb_calls", "calls", 2.0),
        ("E_low", "AM", "detailing", D("2020-12-26"), "nb_calls", "calls", 1.0),
    ]
    rate = Q.unmatched_geo_rate({"field_activity": TP.field_activity(calls, empty(spark, "field_events"))},
                                entity_geo_map(xw))
    assert rows(rate) == [("field_activity", 4, 1, 25.0)]


def test_entity_mapping_with_odd_rows(spark):
    # Made-up odd rows: a NaN value, a null product on both sides, a prescriber in two geos,
    # and a crosswalk row without geo.
    xw = table(
        spark,
        "hcp_geo_map",
        GEO_MAP + [("h3", None, 7.0, "E_low"), ("h4", "AM", 1.0, "E_high"), ("h4", "AM", 2.0, "E_low"),
                   ("h5", "AM", 3.0, None)],
    )
    feed = table(
        spark,
        "hcp_outreach",
        [
            ("h1", "AM", "email", D("2021-03-01"), "nb_emails", "emails", 2.0, "x"),
            ("h1", "AM", "email", D("2021-03-01"), "nb_emails", "emails", float("nan"), "y"),
            ("h3", None, "email", D("2021-03-01"), "nb_emails", "emails", 5.0, None),
            ("h4", "AM", "email", D("2021-03-01"), "nb_emails", "emails", 3.0, None),
            ("h5", "AM", "email", D("2021-03-01"), "nb_emails", "emails", 9.0, None),
        ],
    )
    out = TP.harmonize_outreach(feed, xw)
    # h3's null product matches the crosswalk's null product, then the null key drops the row.
    assert rows(out) == [
        ("E_high", "AM", "email", D("2021-03-01"), "nb_emails", "emails", 5.0),
        ("E_low", "AM", "email", D("2021-03-01"), "nb_emails", "emails", 3.0),
    ]
    lost = Q.unmatched_geo_rate({"hcp_outreach": feed}, entity_geo_map(xw))
    # h4 counts twice, h5 joins a geo-less crosswalk row.
    assert rows(lost) == [("hcp_outreach", 6, 1, 16.667)]


MARKET_MAP = [
    (501.0, "AM", "E_high", 30, 40),
    (501.0, "AM", "E_low", 20, 100),
    (502.0, "AM", "E_high", 10, 40),
    (502.0, "AM", "E_low", 80, 100),
]


def _tv(code, value, unit="GRP"):
    return (code, "AM", "tv", D("2021-03-01"), "grp", unit, value, None)


def _digital(code, value, unit):
    return (code, "AM", "display", D("2021-03-01"), unit, unit, value, None)


def test_market_mapping_weights_grp(spark):
    mm = table(spark, "market_geo_map", MARKET_MAP)
    tv = table(spark, "tv_ratings", [_tv("501", 100.0), _tv(" 502", 200.0), _tv("999.0", 50.0), _tv("501", 7.0, "grp")])
    out = TP.harmonize_tv(tv, mm)
    assert [(r[0], r[6]) for r in rows(out)] == [("E_high", 125.0), ("E_low", 180.0)]


@pytest.mark.parametrize(
    "extra, expected",
    [
        ([], 500.0),
        ([_digital(501.0, 4.0, None)], 1000.0),
        ([_digital(501.0, 4.0, "visits")], 1000.0),
    ],
)
def test_digital_unit_rule_is_judged_per_table(spark, extra, expected):
    mm = table(spark, "market_geo_map", MARKET_MAP)
    feed = table(spark, "digital_media", [_digital(501.0, 1000.0, "impressions"), _digital(501.0, 5.0, "spend")] + extra)
    out = TP.harmonize_digital(feed, mm)
    impressions = [r for r in rows(out) if r[5] == "impressions"]
    assert [(r[0], r[6]) for r in impressions] == [("E_high", expected), ("E_low", expected)]


def test_unit_profile_reports_null_units(spark):
    feed = table(spark, "digital_media", [_digital(1.0, 1.0, "clicks"), _digital(1.0, 1.0, None)])
    r = unit_rule_frame(feed).collect()[0]
    assert (r.units, r.has_null_unit, r.rule) == (["clicks"], True, "none")


def _so(channel, day, volume, hcp="h1"):
    return (hcp, D(day), "weekly", "usa", "usd", "AM", "retail", channel, volume * 10, volume)


def test_calibration_scales_every_funnel_row(spark):
    sell_out = table(
        spark,
        "sell_out",
        [_so("nbrx_old", "2021-07-01", 200.0), _so("nbrx_old", "2021-06-30", 999.0), _so("cbrx", "2021-07-03", 500.0),
         _so("NBRX_old", "2021-07-03", 1e6)],
    )
    funnel = table(
        spark,
        "rx_funnel",
        [_so("nbrx_new", "2021-07-03", 60.0), _so("nbrx_new", "2022-12-31", 40.0), _so("nbrx_new", "2023-01-01", 7.0)],
    )
    rx = table(spark, "rx_touchpoints", [("h1", "AM", "prescriptions", D("2020-01-04"), "nrx", "prescriptions", 3.0, None)])
    assert calibration_factor(sell_out, funnel) == 0.5
    scaled_funnel, scaled_rx, factor = calibrate_sources(sell_out, funnel, rx)
    assert sorted(r.volume for r in scaled_funnel.collect()) == [14.0, 80.0, 120.0]
    assert [r.value for r in scaled_rx.collect()] == [6.0]


def test_unusable_calibration_factor_fails(spark):
    sell_out = table(spark, "sell_out", [_so("cbrx", "2021-07-03", 5.0)])
    funnel = table(spark, "rx_funnel", [_so("nbrx_new", "2021-07-03", 60.0)])
    with pytest.raises(CalibrationError):
        calibration_factor(sell_out, funnel)


FACT_SCHEMA = (
    "internal_geo_code string, internal_product_code string, internal_touchpoint_code string, period_start date, "
    "metric string, unit string, value double, campaign_code string, internal_response_geo_code string"
)
SEM_SCHEMA = "semester string, internal_product_code string, internal_touchpoint_code string, total_spend double, source string"
ANN_SCHEMA = "year int, internal_product_code string, internal_touchpoint_code string, total_spend double"


def _fact(product, touchpoint, value, day="2021-02-06", geo="G1"):
    return (geo, product, touchpoint, D(day), "u", "u", value, "unknown", "usa")


BASE_FACTS = [
    _fact("AM", "detailing_pulm_sf", 10.0),
    _fact("AM", "detailing_excl_pulm_sf", 30.0),
    _fact("AM", "samples", 20.0),
    _fact("NP", "samples", 60.0),
    _fact("AD", "email", 0.0),
    _fact("AD", "tv", 5.0),
]
BASE_BUDGET = [
    ("H12021", "AM", "detailing", 400.0, "plan"),
    ("H12021", "Resp", "samples", 160.0, "plan"),
    ("H12021", "AD", "email", 50.0, "plan"),
    ("H12021", "AD", "print", 70.0, "plan"),
]


def _spend(facts, budget, grain="semester", hierarchy=True):
    out = B.allocate_budget(facts, budget, grain, hierarchy)
    return sorted((r.internal_product_code, r.internal_touchpoint_code, r.value) for r in out.collect())


def test_semester_allocation_through_both_hierarchies(spark):
    facts = spark.createDataFrame(BASE_FACTS, FACT_SCHEMA)
    budget = spark.createDataFrame(BASE_BUDGET, SEM_SCHEMA)
    assert _spend(facts, budget) == [
        ("AM", "detailing_excl_pulm_sf", 300.0),
        ("AM", "detailing_pulm_sf", 100.0),
        ("AM", "samples", 40.0),
        ("NP", "samples", 120.0),
    ]
    spend, report = TP.checked_spend(facts, budget, spark.createDataFrame([], ANN_SCHEMA))
    status = {(r.internal_touchpoint_code, r.internal_product_code): r.status for r in report.collect()}
    assert status == {
        ("detailing", "Resp"): "ok",
        ("samples", "Resp"): "ok",
        ("email", "AD"): "unallocated",
        ("print", "AD"): "unallocated",
    }
    reasons = Q.unallocated_budget_report(budget, spark.createDataFrame([], ANN_SCHEMA), facts).collect()
    assert sorted((r.internal_touchpoint_code, r.reason) for r in reasons) == [
        ("email", "zero_execution"),
        ("print", "no_execution"),
    ]


def test_plain_parent_execution_loses_its_share_and_fails_the_gate(spark):
    facts = spark.createDataFrame(BASE_FACTS + [_fact("AM", "detailing", 10.0)], FACT_SCHEMA)
    budget = spark.createDataFrame(BASE_BUDGET, SEM_SCHEMA)
    assert [s for s in _spend(facts, budget) if s[1].startswith("detailing")] == [
        ("AM", "detailing_excl_pulm_sf", 240.0),
        ("AM", "detailing_pulm_sf", 80.0),
    ]
    loss = {(r.internal_product_code, r.internal_touchpoint_code): r for r in
            Q.hierarchy_loss_report(budget, facts).collect()}
    assert (loss[("AM", "detailing")].execution, loss[("AM", "detailing")].reached_execution) == (50.0, 40.0)
    assert loss[("AM", "detailing")].allocated_spend == 320.0
    with pytest.raises(Q.SpendMismatch):
        TP.checked_spend(facts, budget, spark.createDataFrame([], ANN_SCHEMA))


def test_child_and_parent_budgets_both_apply(spark):
    facts = spark.createDataFrame(BASE_FACTS, FACT_SCHEMA)
    budget = spark.createDataFrame(BASE_BUDGET + [("H12021", "AM", "samples", 40.0, "plan")], SEM_SCHEMA)
    am_samples = [s for s in _spend(facts, budget) if s[:2] == ("AM", "samples")]
    assert am_samples == [("AM", "samples", 40.0), ("AM", "samples", 40.0)]


def test_annual_grain_has_no_hierarchy(spark):
    facts = spark.createDataFrame(BASE_FACTS, FACT_SCHEMA)
    annual = spark.createDataFrame([(2021, "Resp", "samples", 160.0), (2021, "AD", "tv", 10.0)], ANN_SCHEMA)
    assert _spend(facts, annual, "year", False) == [("AD", "tv", 10.0)]


def test_actual_spend_overrides_only_matching_budget_lines(spark):
    budget = spark.createDataFrame(
        [("H12022", "AD", "display", 90.0, "plan"), ("H22022", "AD", "display", 100.0, "plan"),
         ("H22022", "AD", "display", 100.0, "plan")],
        SEM_SCHEMA,
    )
    digital = table(
        spark,
        "digital_media",
        [
            (1.0, "AD", "display", D("2022-06-25"), "spend", "spend", 500.0, None),
            (1.0, "AD", "display", D("2022-07-02"), "spend", "spend", 30.0, None),
            (1.0, "AD", "display", D("2022-12-31"), "spend", "spend", 45.0, None),
            (1.0, "AD", "display", D("2022-12-31"), "spend", None, 1000.0, None),
            (1.0, "AD", "search", D("2022-07-02"), "spend", "spend", 9.0, None),
        ],
    )
    out = rows(B.refresh_budget(budget, digital))
    assert out == [
        ("H12022", "AD", "display", 90.0, "plan"),
        ("H22022", "AD", "display", 75.0, "Cleaned data"),
        ("H22022", "AD", "display", 75.0, "Cleaned data"),
    ]


def test_nbrx_rounding_then_total_channel(spark):
    def so(channel, value):
        return ("G1", D("2021-03-06"), "weekly", "usa", "usd", "AM", "retail", channel, value, value)

    schema = (
        "internal_geo_code string, period_start date, frequency string, internal_response_geo_code string, "
        "currency string, internal_product_code string, sale_type string, channel_code string, value double, "
        "volume double"
    )
    df = spark.createDataFrame([so("cbrx", 10.25), so("nbrx_old", 2.5), so("nbrx_new", 3.5), so("NBRx_new", 0.5)],
                               schema)
    out = {r.channel_code: r.volume for r in derive_total_channel(round_nbrx(df)).collect()}
    assert out == {"cbrx": 10.25, "nbrx_old": 2.0, "nbrx_new": 4.0, "NBRx_new": 0.5, "trx": 12.25}


def test_sell_out_keys_with_nulls_are_dropped_and_nan_skipped(spark):
    xw = table(spark, "hcp_geo_map", GEO_MAP)
    so = table(
        spark,
        "sell_out",
        [
            ("h1", D("2021-03-06"), "weekly", "usa", "usd", "AM", "retail", "cbrx", 5.0, 1.0),
            ("h1", D("2021-03-06"), "weekly", "usa", "usd", "AM", "retail", "cbrx", float("nan"), None),
            ("h1", D("2021-03-06"), "weekly", "usa", None, "AM", "retail", "cbrx", 7.0, 1.0),
        ],
    )
    out = rows(harmonize_sell_out(so, xw))
    assert out == [("E_high", D("2021-03-06"), "weekly", "usa", "usd", "AM", "retail", "cbrx", 5.0, 1.0)]
    assert not any(isinstance(v, float) and math.isnan(v) for r in out for v in r)


def test_results_do_not_depend_on_partitioning(spark):
    xw = table(spark, "hcp_geo_map", GEO_MAP)
    so = table(spark, "sell_out", [_so("cbrx", f"2021-03-{d:02d}", float(d), hcp=h) for d in range(1, 28)
                                   for h in ("h1", "h2", "h9")])
    a = rows(harmonize_sell_out(so, xw))
    b = rows(harmonize_sell_out(so.repartition(7, F.rand(3)), xw.repartition(3)))
    assert a == b

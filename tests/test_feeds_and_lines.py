"""Declared feeds, the balance of activity, budget lines per geo, and what is lost without a geo, worked by hand."""

from __future__ import annotations

import json
import logging
import math

import pytest
from pyspark.sql import functions as F

from frames import D, empty, rows, table
from mixprep import jobs
from mixprep.functions import exact_sum, half_even, parse_code
from mixprep.operators import geo as G
from mixprep.operators import quality as Q
from mixprep.operators.budget import budget_line_coverage, refreshing_actuals
from mixprep.operators.sets import union_by_name
from mixprep.plans import touchpoints as TP
from mixprep.settings import Feed, Rules, read_feeds
from mixprep.sources import TABLE_NAMES, Tables

MARKET_MAP = [(501.0, "AM", "E_high", 30, 40), (501.0, "AM", "E_low", 20, 100)]
FACT = "internal_geo_code string, internal_product_code string, internal_touchpoint_code string, period_start date, metric string, unit string, value double, campaign_code string, internal_response_geo_code string"


@pytest.fixture(scope="module")
def root(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture
def small(spark, tmp_path):
    """Tables with one prescriber and one market, and a poster feed outside the declared tables."""
    ad = ("AM", "display", D("2021-03-01"), "m")
    filled = {
        "hcp_geo_map": [("h1", "AM", 501.0, "E_high")],
        "market_geo_map": MARKET_MAP,
        "digital_media": [(501.0, *ad, "impressions", 100.0, None), (501.0, *ad, "spend", 7.0, None)],
    }
    for name in TABLE_NAMES:
        (table(spark, name, filled[name]) if name in filled else empty(spark, name)).write.parquet(f"{tmp_path}/{name}.parquet")
    poster = [("501", "AM", "poster", D("2021-03-01"), "m", "sheets", 4.0, None), ("501", "AM", "poster", D("2021-03-01"), "m", "spend", 9.0, None)]
    table(spark, "tv_ratings", poster).write.parquet(f"{tmp_path}/poster.parquet")
    return Tables.from_folder(spark, str(tmp_path)), f"{tmp_path}/poster.parquet"


def test_feeds_are_added_by_declaration(small, tmp_path):
    tables, poster = small
    declared = [
        {"name": "print", "source": "digital_media", "level": "market", "touchpoint": "print", "unit": "impressions"},
        {"name": "poster", "source": poster, "level": "market"},
        {"name": "rival", "source": poster, "level": "geo", "touchpoint": "rival"},
    ]
    (tmp_path / "feeds.json").write_text(json.dumps(declared))
    found = TP.activity_facts(tables, 1.0, Rules(added_feeds=read_feeds(str(tmp_path / "feeds.json"))))
    got = {(r.internal_touchpoint_code, r.internal_geo_code): (r.value, r.metric, r.campaign_code, r.internal_response_geo_code) for r in found.collect()}
    stamped = lambda value, unit: (value, unit, "unknown", "usa")
    assert got == {
        ("display", "E_high"): stamped(50.0, "impressions"),
        ("display", "E_low"): stamped(50.0, "impressions"),
        ("print", "E_high"): stamped(50.0, "impressions"),
        ("print", "E_low"): stamped(50.0, "impressions"),
        ("poster", "E_high"): stamped(4.0, "sheets"),
        ("poster", "E_low"): stamped(4.0, "sheets"),
        ("rival", "501"): stamped(4.0, "sheets"),
    }


def test_wrong_declarations_are_refused(small):
    with pytest.raises(ValueError, match="level"):
        Feed("print", "digital_media", "region", "print")
    twice = Rules(added_feeds=(Feed("tv_ratings", "digital_media", "market", "print"),))
    with pytest.raises(ValueError, match="differ"):
        TP.activity_facts(small[0], 1.0, twice)


def test_balance_counts_what_has_no_geo(spark):
    xw = G.entity_geo_map(table(spark, "hcp_geo_map", [("h1", "AM", 1.0, "E_high"), ("h1", "AM", 2.0, "E_low"), ("h2", "AM", 3.0, None)]))
    visit = lambda hcp, value, unit="visits": (hcp, "AM", "frm_visit", D("2021-03-01"), "m", unit, value, None)
    feed = table(spark, "hcp_outreach", [visit("h1", 2.0), visit("h2", 3.0), visit("h3", 5.0), visit("h1", float("nan")), visit("h1", 0.0, None)])
    facts = TP.harmonize_outreach(feed, table(spark, "hcp_geo_map", [("h1", "AM", 1.0, "E_high"), ("h1", "AM", 2.0, "E_low")]))
    out = Q.activity_balance({"hcp_outreach": feed}, {}, xw, empty(spark, "market_geo_map"), facts.withColumn("feed", F.lit("hcp_outreach")))
    assert rows(out) == [("hcp_outreach", "AM", "frm_visit", "visits", 10.0, 8.0, 4.0, 40.0), ("hcp_outreach", "AM", "frm_visit", None, 0.0, 0.0, 0.0, None)]


def test_balance_adds_up_to_the_harmonized_feeds(spark, root):
    balance = {r.feed: r.v for r in jobs.activity_balance(spark, root).groupBy("feed").agg(F.sum("fact_value").alias("v")).collect()}
    facts = {r.feed: r.v for r in jobs.harmonize_geo(spark, root).groupBy("feed").agg(F.sum("value").alias("v")).collect()}
    assert balance.keys() == facts.keys() and all(math.isclose(balance[f], facts[f]) for f in facts)


def test_parent_and_child_lines_stay_apart(spark):
    fact = lambda geo, product, value: (geo, product, "samples", D("2022-03-05"), "samples", "samples", value, "unknown", "usa")
    facts = spark.createDataFrame([fact("E", "AM", 1.0), fact("W", "AM", 3.0), fact("W", "NP", 4.0), fact("N", "NP", None)], FACT)
    budget = spark.createDataFrame(
        [("H12022", "Resp", "samples", 80.0), ("H12022", "AM", "samples", 5.0), ("H12022", "AM", "samples", 3.0), ("H12022", "AD", "samples", 9.0)],
        "semester string, internal_product_code string, internal_touchpoint_code string, total_spend double",
    )
    out = budget_line_coverage(facts, budget, "semester", True).orderBy("internal_product_code", "internal_geo_code")
    assert [(r.internal_product_code, r.internal_geo_code, r.line_spend, r.geo_spend, r.share) for r in out.collect()] == [
        ("AM", "E", 8.0, 2.0, 0.25),
        ("AM", "W", 8.0, 6.0, 0.75),
        ("Resp", "E", 80.0, 10.0, 0.125),
        ("Resp", "W", 80.0, 70.0, 0.875),
    ]


def test_line_coverage_holds_all_spend(spark, root):
    lines = jobs.budget_line_coverage(spark, root)
    assert math.isclose(lines.agg(F.sum("geo_spend")).first()[0], jobs.add_spend_facts(spark, root).agg(F.sum("value")).first()[0])
    keys = ("table_name", "period", "internal_product_code", "internal_touchpoint_code")
    assert lines.groupBy(*keys).agg(F.sum("share").alias("s")).agg(F.max("s")).first()[0] < 1 + 1e-9


def test_sums_do_not_depend_on_the_order_of_rows(spark):
    parts = [0.1, 0.2, 0.7, 1.5, 1e15, -1e15, float("nan"), None]
    frame = lambda values: spark.createDataFrame([(v,) for v in values], "v double").coalesce(1).agg(exact_sum("v")).first()[0]
    assert frame(parts) == frame(parts[::-1]) == 2.5
    assert frame([None, float("nan")]) is None and frame([1e300, 0.5]) == 1e300 and frame([-0.25, -0.5]) == -0.75


def test_halves_are_exact(spark):
    values = spark.createDataFrame([(v,) for v in (2.5, 3.5, 2.50004, -0.5, None)], "v double")
    assert [r[0] for r in values.select(half_even("v")).collect()] == [2.0, 4.0, 3.0, 0.0, None]


def test_white_space_around_codes_is_ignored(spark):
    codes = spark.createDataFrame([(c,) for c in ("\t1062", " 1062.0\n", "10 62", "\t", None)], "c string")
    assert [r[0] for r in codes.select(parse_code("c")).collect()] == [1062.0, 1062.0, None, None, None]


def test_lost_volume_is_logged_by_the_harmonizers(spark, root, caplog):
    report = {(r.source, r.channel_type): r for r in jobs.lost_volume_report(spark, root).collect()}
    with caplog.at_level(logging.WARNING):
        jobs.harmonize_sell_out(spark, root)
        jobs.harmonize_funnel(spark, root)
    for (source, channel), r in report.items():
        assert any(f"{source}: {r.lost_volume:.2f} of {r.total_volume:.2f} {channel} volume" in m for m in caplog.messages)


def test_lost_volume_counts_each_missing_geo(spark):
    sale = lambda hcp, channel, volume: (hcp, D("2021-07-03"), "weekly", "usa", "usd", "AM", "retail", channel, 1.0, volume)
    sell_out = table(spark, "sell_out", [sale("h1", "cbrx", 2.0), sale("h2", "cbrx", 3.0), sale("h3", "nbrx_old", 5.0), sale("h3", "cbrx", None)])
    xw = G.entity_geo_map(table(spark, "hcp_geo_map", [("h1", "AM", 1.0, "E_high"), ("h2", "AM", 1.0, None), ("h2", "AM", 1.0, "E_low")]))
    out = Q.lost_volume_report({"sell_out": sell_out}, xw)
    assert rows(out) == [("sell_out", "cbrx", 2, 3.0, 8.0, 37.5), ("sell_out", "nbrx", 2, 5.0, 5.0, 100.0)]


def test_refresh_reads_only_its_semesters(spark, root, capsys):
    refreshing_actuals(spark.read.parquet(f"{root}/digital_media.parquet")).explain("formatted")
    plan = next(line for line in capsys.readouterr().out.splitlines() if "PushedFilters" in line)
    assert "GreaterThanOrEqual(period_start,2022-07-01)" in plan and "LessThan(period_start,2023-01-01)" in plan


def test_geo_less_crosswalk_rows_are_dropped_and_facts_stamped(spark):
    crosswalk = table(spark, "hcp_geo_map", [("h1", "AM", 1.0, "E_high"), ("h2", "AM", 1.0, None)])
    assert [r.hcp_id for r in G.drop_unplaced(crosswalk).collect()] == ["h1"]
    facts = spark.createDataFrame([("E", "AM", "email", D("2021-03-06"), "opened", "opens", 1.0)], FACT.rsplit(", ", 2)[0])
    assert rows(TP.stamp_constants(facts)) == [("E", "AM", "email", D("2021-03-06"), "opens", "opens", 1.0, "unknown", "usa")]


def test_union_fills_columns_that_a_feed_lacks(spark):
    a, b = spark.createDataFrame([(1, "x")], "n int, a string"), spark.createDataFrame([("y", 2)], "b string, n int")
    assert rows(union_by_name(a, b)) == [(1, "x", None), (2, None, "y")]

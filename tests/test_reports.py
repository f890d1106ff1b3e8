"""Hand-worked cases of the summary tables, and of the join that spreads large prescribers."""

from __future__ import annotations

from dataclasses import replace

from frames import D, rows, table
from mixprep import jobs
from mixprep.operators.geo import entity_geo_map, harmonize_entity_sell_out, map_entity_to_geo, numbered_kinds, packed_id, place_entities, repeated_columns, unpacked_id
from mixprep.plans.reports import media_mix_panel, prescriber_reach
from mixprep.plans.touchpoints import harmonize_field_activity
from mixprep.settings import DEFAULT_RULES

GEO_MAP = [("h1", "AM", 1.0, "E_high"), ("h1", "AM", 2.0, "E_low"), ("h2", "AM", 1.0, "E_high"), ("h3", "AM", 1.0, None),
           (None, "AM", 1.0, "E_low")]


def _mail(hcp, day, value):
    return (hcp, "AM", "email", D(day), "nb_emails", "emails", value, None)


def test_one_large_prescriber_gives_the_same_rows_broadcast_and_spread(spark):
    xw = entity_geo_map(table(spark, "hcp_geo_map", GEO_MAP))
    feed = table(spark, "hcp_outreach", [_mail("h1", "2021-03-01", float(i % 50)) for i in range(500)]
                 + [_mail("h2", "2021-03-01", 1.0), _mail("h3", "2021-03-01", 1.0), _mail(None, "2021-03-01", None)])
    spread = place_entities(feed, xw, replace(DEFAULT_RULES, broadcast_max_rows=1))
    assert rows(spread) == rows(place_entities(feed, xw)) == rows(map_entity_to_geo(feed, xw))
    assert spread.count() == 1002


def test_a_large_crosswalk_is_joined_without_copies(spark):
    feed = table(spark, "hcp_outreach", [_mail("h1", "2021-03-01", 1.0)])
    joined = place_entities(feed, entity_geo_map(table(spark, "hcp_geo_map", GEO_MAP)), replace(DEFAULT_RULES, broadcast_max_rows=1))
    assert "Generate" not in joined._jdf.queryExecution().executedPlan().toString()


def test_repeats_are_dropped_in_the_shuffle_of_the_join(spark):
    one_row = replace(DEFAULT_RULES, broadcast_max_rows=1)
    xw = table(spark, "hcp_geo_map", GEO_MAP)
    calls = table(spark, "field_calls", [_mail("h1", "2021-03-01", 1.0)] * 3 + [_mail("h1", "2021-03-02", 1.0), _mail(None, "2021-03-01", 2.0)])
    events = table(spark, "field_events", [_mail("h1", "2021-03-01", 1.0), _mail("h2", "2021-03-01", 4.0)])
    large, small = (harmonize_field_activity(calls, events, xw, rules, False) for rules in (one_row, DEFAULT_RULES))
    assert {r.internal_geo_code: r.value for r in large.collect()} == {"E_high": 6.0, "E_low": 4.0}
    assert rows(large) == rows(small)
    # two for the crosswalk, one for the calls and one for the sums
    assert large._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1].count("Exchange hashpartitioning") == 4


def test_repeated_texts_are_not_shuffled_with_each_row(spark):
    one_row = replace(DEFAULT_RULES, broadcast_max_rows=1)
    xw = entity_geo_map(table(spark, "hcp_geo_map", GEO_MAP))
    feed = table(spark, "hcp_outreach", [("h1", "AM", "email", D("2021-03-01"), None, "emails", 1.0, None), _mail("h2", "2021-03-02", 2.0),
                                         ("h2", "AM", None, None, None, None, None, "c"), _mail(None, "2021-03-01", 4.0)])
    large = place_entities(feed, xw, one_row)
    assert rows(large) == rows(place_entities(feed, xw)) and large.count() == 5
    shuffled = [line for line in large._jdf.queryExecution().optimizedPlan().toString().split("\n") if "_entity" in line and "Join" not in line]
    assert any("_kind" in line for line in shuffled)
    assert numbered_kinds(feed).count() == 3 and numbered_kinds(feed, 2) is None


def test_a_text_with_many_values_does_not_keep_the_others_from_being_numbered(spark, monkeypatch):
    monkeypatch.setattr("mixprep.operators.geo.repeated_columns", lambda feed: repeated_columns(feed, 20))
    xw = entity_geo_map(table(spark, "hcp_geo_map", [*GEO_MAP, ("h1", None, 1.0, "E_high"), (None, None, 1.0, "E_low"), ("é", "Ä", 1.0, "E_low")]))
    feed = table(spark, "field_calls", [(hcp, product, "detailing", D(f"2021-03-0{1 + i % 2}"), "nb_calls", None, 1.0, f"c{i}")
                                        for i in range(60) for hcp, product in (("h1", "AM"), ("h1", None), (None, None), (None, "AM"), ("é", "Ä"), ("h3", "AM"))])
    large = place_entities(feed, xw, replace(DEFAULT_RULES, broadcast_max_rows=1), keep_unplaced=True)
    assert rows(large) == rows(place_entities(feed, xw, keep_unplaced=True))
    shuffled = next(line for line in large._jdf.queryExecution().optimizedPlan().toString().split("\n") if "_entity" in line and "campaign_code" in line and "_texts" not in line)
    assert "_kind" in shuffled and "period_start" not in shuffled and "metric" not in shuffled


def test_packed_ids_differ_as_their_texts_do(spark):
    ids = ["0d76", "0D76", "d76", "", "\rv", "h1", "é", "00", "\x00", None]
    packed = spark.createDataFrame([(i,) for i in ids], "id string").select("id", packed_id("id").alias("packed"))
    found = packed.select("id", "packed", unpacked_id("packed").alias("again")).collect()
    assert [r.again for r in found] == ids
    assert len({r.packed and bytes(r.packed) for r in found}) == len(ids)


def test_shared_parts_are_computed_once(spark, data_dir):
    for job, source in ((jobs.add_parent_product, "field_calls"), (jobs.derive_total_channel, "sell_out")):
        assert source not in job(spark, str(data_dir / "sf0.001"))._jdf.queryExecution().executedPlan().toString()


def test_sell_out_is_the_same_broadcast_and_spread(spark, data_dir):
    folder = data_dir / "odd"
    sell_out, xw = (spark.read.parquet(str(folder / f"{name}.parquet")) for name in ("rx_funnel", "hcp_geo_map"))
    results = [
        {tuple(r)[:-2]: (round(r.value, 4), round(r.volume, 4)) for r in harmonize_entity_sell_out(sell_out, entity_geo_map(xw), rules).collect()}
        for rules in (DEFAULT_RULES, replace(DEFAULT_RULES, broadcast_max_rows=1))
    ]
    assert results[0] == results[1] and results[0]


def test_reach_counts_prescribers_once_and_only_with_a_value(spark):
    xw = entity_geo_map(table(spark, "hcp_geo_map", GEO_MAP))
    feed = table(spark, "hcp_outreach", [_mail("h1", "2021-03-01", 2.0), _mail("h1", "2021-04-01", 1.0),
                                         _mail("h2", "2021-03-01", float("nan")), _mail("h3", "2021-03-01", 5.0)])
    assert rows(prescriber_reach(feed, xw)) == [
        ("E_high", "AM", "email", "emails", "H12021", 1, 3.0, 2, 50.0, 3.0),
        ("E_low", "AM", "email", "emails", "H12021", 1, 3.0, 1, 100.0, 3.0),
    ]


def test_panel_has_every_week_and_keeps_the_totals(spark):
    columns = "internal_geo_code string, internal_product_code string, period_start date"
    sell_out = spark.createDataFrame([("E", "AM", D("2021-01-02"), "trx", 5.0), ("E", "AM", D("2021-01-02"), "cbrx", 9.0)],
                                     f"{columns}, channel_code string, volume double")
    spend = spark.createDataFrame(
        [("E", "AM", D("2021-01-18"), "detailing_pulm_sf", 2.0), ("E", "AM", D("2021-01-16"), "detailing", 1.0),
         ("W", "AM", D("2021-01-09"), "print", 4.0), (None, "AM", D("2021-01-09"), "tv", 7.0)],
        f"{columns}, internal_touchpoint_code string, value double",
    )
    panel = media_mix_panel(sell_out, spend)
    short = panel.select("internal_geo_code", "week_start", "trx_volume", "detailing_spend", "tv_spend", "other_spend")
    assert rows(short) == [
        ("E", D("2021-01-02"), 5.0, 0.0, 0.0, 0.0),
        ("E", D("2021-01-09"), 0.0, 0.0, 0.0, 0.0),
        ("E", D("2021-01-16"), 0.0, 3.0, 0.0, 0.0),
        ("W", D("2021-01-02"), 0.0, 0.0, 0.0, 0.0),
        ("W", D("2021-01-09"), 0.0, 0.0, 0.0, 4.0),
        ("W", D("2021-01-16"), 0.0, 0.0, 0.0, 0.0),
    ]

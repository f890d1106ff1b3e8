"""Laws the queries must keep on the shared test tables."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from mixprep import jobs
from mixprep.operators.calibration import filter_channel_window


@pytest.fixture(scope="module")
def root(data_dir):
    return str(data_dir / "sf0.001")


def test_calibrated_funnel_matches_the_benchmark_in_the_window(spark, root):
    funnel = filter_channel_window(jobs.calibrate_sources(spark, root)).agg(F.sum("volume")).first()[0]
    totals = jobs.calibration_factor(spark, root).first()
    assert math.isclose(funnel, totals.sell_out_volume, rel_tol=1e-9)


def test_total_channel_equals_its_parts(spark, root):
    out = jobs.derive_total_channel(spark, root)
    keys = ["internal_geo_code", "period_start", "frequency", "internal_response_geo_code", "currency",
            "internal_product_code", "sale_type"]
    parts = out.where(F.col("channel_code").isin("cbrx", "nbrx_old")).groupBy(*keys).agg(F.sum("volume").alias("p"))
    trx = out.where(F.col("channel_code") == "trx").select(*keys, F.col("volume").alias("t"))
    joined = trx.join(parts, keys, "full").collect()
    assert joined and all(r.t is not None and r.p is not None and math.isclose(r.t, r.p, abs_tol=1e-6) for r in joined)


def test_override_keeps_every_budget_line(spark, root):
    assert jobs.override_budget(spark, root).count() == jobs.project_budget(spark, root).count()


def test_spend_and_execution_split_the_digital_feed(spark, root):
    kinds = {r.kind: r["count"] for r in jobs.split_spend_exec(spark, root).groupBy("kind").count().collect()}
    assert sum(kinds.values()) == jobs.scan_named_tables(spark, root).where("table_name = 'digital_media'").first()[1]


def test_week_start_is_a_saturday_at_most_six_days_back(spark, root):
    raw = jobs.scan_named_tables(spark, root)
    assert raw.count() == 12
    snapped = jobs.week_start(spark, root).select("period_start").collect()
    calls = spark.read.parquet(f"{root}/field_calls.parquet").select("period_start").collect()
    for before, after in zip(calls, snapped):
        if before[0] is None:
            assert after[0] is None
            continue
        assert after[0].weekday() == 5 and dt.timedelta(0) <= before[0] - after[0] <= dt.timedelta(days=6)


def test_weekly_spend_keeps_the_total(spark, root):
    weekly = jobs.weekly_spend_by_geo(spark, root).agg(F.sum("spend")).first()[0]
    rows = jobs.add_spend_facts(spark, root).agg(F.sum("value")).first()[0]
    assert math.isclose(weekly, rows, rel_tol=1e-9)


def test_reconciled_keys_allocate_their_budget(spark, root):
    report = jobs.reconcile_spend(spark, root).collect()
    assert {r.status for r in report} <= {"ok", "unallocated", "unbudgeted"}
    for r in report:
        if r.status == "ok":
            assert round(r.budget) == round(r.allocated)

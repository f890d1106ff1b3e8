"""Crediting prescriptions to earlier contacts, worked by hand and by its law."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from frames import D, rows, table
from mixprep import jobs
from mixprep.plans.reports import attribute_prescriptions


def test_volume_is_shared_by_the_contacts_before(spark):
    sale = lambda hcp, day, volume, channel="nbrx_old": (hcp, D(day), "weekly", "usa", "usd", "AM", "retail", channel, 1.0, volume)
    contact = lambda hcp, touchpoint, day, value=1.0, product="AM": (hcp, product, touchpoint, D(day), "m", "u", value, None)
    sell_out = table(spark, "sell_out", [
        sale("h1", "2021-07-03", 6.0), sale("h1", "2021-07-03", 3.0), sale("h2", "2021-06-30", 5.0), sale(None, "2021-06-30", 1.0),
        sale("h1", "2021-07-03", 9.0, "NBRX_old"), sale("h1", "2021-07-03", float("nan")), sale("h1", "2021-07-03", None),
    ])
    contacts = table(spark, "hcp_outreach", [
        contact("h1", "email", "2021-07-02"), contact("h1", "email", "2021-07-02", 7.0), contact("h1", "samples", "2021-04-03"),
        contact("h1", "rte", "2021-07-03"), contact("h1", "rte", "2021-04-02"), contact("h1", "rte", "2021-06-01", 0.0),
        contact("h1", "rte", "2021-06-01", float("nan")), contact("h1", "rte", "2021-06-01", 1.0, "NP"), contact(None, "rte", "2021-06-01"),
    ])
    assert rows(attribute_prescriptions(sell_out, contacts)) == [("H12021", "AM", "none", 6.0), ("H22021", "AM", "email", 6.0), ("H22021", "AM", "samples", 3.0)]


def test_credit_adds_up_to_the_volume(spark, data_dir):
    root = str(data_dir / "sf0.001")
    sold = spark.read.parquet(f"{root}/sell_out.parquet").where("channel_code like '%nbrx%' and not isnan(volume)").agg(F.sum("volume")).first()[0]
    credited = jobs.attribute_prescriptions(spark, root)
    assert math.isclose(credited.agg(F.sum("nbrx_volume")).first()[0], sold)
    assert credited.where("internal_touchpoint_code != 'none'").count() > 0

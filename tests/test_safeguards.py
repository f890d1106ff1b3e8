"""Cases worked by hand: rounding noise, number parsing, budget rejection, strict CSV and safe writes."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from frames import empty, rows, table
from mixprep import jobs
from mixprep.functions import parse_amount
from mixprep.operators.quality import reconcile_spend
from mixprep.sources import TableCatalog
from mixprep.sources.budgets import BudgetRejected, assert_budgets_usable, validate_budgets
from mixprep.sources.sink import read_fact_table, sink_report, write_fact_tables

FACT = "internal_geo_code string, internal_product_code string, internal_touchpoint_code string, period_start date, metric string, unit string, value double, campaign_code string, internal_response_geo_code string"
SALE = "internal_geo_code string, period_start date, frequency string, internal_response_geo_code string, currency string, internal_product_code string, sale_type string, channel_code string, value double, volume double"
DAY = dt.date(2021, 1, 2)


def _fact(spark, value: float):
    return spark.createDataFrame([("SN01_high", "AM", "samples", DAY, "m", "u", value, "c", "usa")], FACT)


def test_fully_allocated_half_units_reconcile(spark):
    budget = [(2021, "samples", f"P{i}", 195_936.5 + i) for i in range(40)]
    shares = [("samples", f"P{i}", DAY, (195_936.5 + i) * w / 7) for i in range(40) for w in (1, 2, 4)]
    yearly = spark.createDataFrame([*budget, (2021, "samples", "short", 10.0)], "year int, internal_touchpoint_code string, internal_product_code string, total_spend double")
    spend = spark.createDataFrame([*shares, ("samples", "short", DAY, 9.0)], "internal_touchpoint_code string, internal_product_code string, period_start date, value double")
    status = {r.internal_product_code: r.status for r in reconcile_spend(yearly, spend).collect()}
    assert status.pop("short") == "mismatch"
    assert set(status.values()) == {"ok"} and len(status) == 40


def test_only_plain_numbers_are_amounts(spark):
    texts = spark.createDataFrame([(x,) for x in (" 12.5", "1e3", ".5", "-7", "12d", "nan", "inf", "TBD", "", None)], "t string")
    assert rows(texts.select(parse_amount("t")), order=True) == [(12.5,), (1000.0,), (0.5,), (-7.0,), *[(None,)] * 6]


def test_missing_budget_columns_are_reported(spark, data_dir, tmp_path):
    for name, dropped in (("spend_semester", []), ("spend_annual", ["total_spend", "year"])):
        pq.write_table(pq.read_table(data_dir / "sf0.001" / f"{name}.parquet").drop(dropped), tmp_path / f"{name}.parquet")
    found = jobs.schema_validate(spark, str(tmp_path)).where("rule = 'missing_column'").collect()
    assert [r.table_name for r in found] == ["spend_annual"] * 2


def test_other_columns_are_checked_beside_a_missing_one(spark):
    annual = spark.createDataFrame([(2020, None, "tv"), (2021, "AM", "tv")], "year int, internal_product_code string, internal_touchpoint_code string")
    semester = spark.createDataFrame([("H32021", "AM", "tv", "\t5", "plan")], "semester string, internal_product_code string, internal_touchpoint_code string, total_spend string, source string")
    assert rows(validate_budgets(semester, annual)) == [
        ("spend_annual", "missing_column", None, None, None, None),
        ("spend_annual", "null_key", "2020", None, "tv", None),
        ("spend_semester", "bad_semester", "H32021", "AM", "tv", "\t5"),
    ]


def test_null_budget_key_is_rejected(spark):
    broken = table(spark, "spend_semester", [("H12021", None, "samples", "5", "plan")])
    with pytest.raises(BudgetRejected):
        assert_budgets_usable(validate_budgets(broken, empty(spark, "spend_annual")))


def test_swapped_csv_columns_fail(spark, tmp_path):
    (tmp_path / "spend_annual.csv").write_text("year,internal_touchpoint_code,internal_product_code,total_spend\n2020,tv,AM,5\n")
    with pytest.raises(Exception, match="(?i)header"):
        TableCatalog.from_folder(str(tmp_path), fmt="csv").read(spark, "spend_annual").collect()


def test_failed_write_keeps_the_previous_tables(spark, tmp_path):
    out, sales = str(tmp_path / "facts"), spark.createDataFrame([], SALE)
    write_fact_tables(_fact(spark, 1.0), sales, out)
    before = read_fact_table(spark, out, "touchpoint_facts")
    with pytest.raises(Exception, match="made to fail"):
        write_fact_tables(_fact(spark, 2.0), sales.unionByName(spark.range(1).select(*(F.raise_error(F.lit("made to fail")).cast(f.dataType).alias(f.name) for f in sales.schema))), out)
    assert len(list((tmp_path / "facts").glob("run-*"))) == 1
    assert [r.value for r in read_fact_table(spark, out, "touchpoint_facts").collect()] == [1.0]
    write_fact_tables(_fact(spark, 3.0), sales, out)
    assert [r.value for r in before.collect()] == [1.0]
    assert rows(sink_report(spark, out)) == [("sell_out_own", 0, None), ("touchpoint_facts", 1, 3.0)]


def test_killed_run_leaves_no_table(spark, tmp_path):
    out, sales = str(tmp_path / "facts"), spark.createDataFrame([], SALE)
    write_fact_tables(_fact(spark, 1.0), sales, out)
    # Made up for the test: what a run leaves that is killed while its tasks write.
    left = tmp_path / "facts" / "run-killed" / "_temporary" / "0"
    left.mkdir(parents=True)
    pq.write_table(pa.table({"value": [9.0]}), left / "part-0.parquet")
    write_fact_tables(_fact(spark, 2.0), sales, out)
    assert [r.value for r in read_fact_table(spark, out, "touchpoint_facts").collect()] == [2.0]
    runs = [p for p in (tmp_path / "facts").glob("run-*") if any(p.glob("table_name=*"))]
    assert len(runs) == 2 and (tmp_path / "facts" / "run-killed") not in runs

"""The whole job: the gate blocks every write, reruns replace outputs, plans stay native."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from mixprep import jobs
from mixprep.operators.quality import SpendMismatch
from mixprep.plans.job import build_fact_tables
from mixprep.sources import TABLE_NAMES, TableCatalog
from mixprep.sources.catalog import SchemaMismatch
from mixprep.sources.sink import NotAFactDataset, read_fact_table


def _catalog_with(data_dir, tmp_path, name, table: pa.Table) -> TableCatalog:
    base = TableCatalog.from_folder(str(data_dir / "sf0.001"))
    path = tmp_path / f"{name}.parquet"
    pq.write_table(table, path)
    locations = dict(base.locations)
    locations[name] = str(path)
    return TableCatalog(locations)


def test_rerun_replaces_both_tables(spark, data_dir, tmp_path):
    out = str(tmp_path / "facts")
    catalog = TableCatalog.from_folder(str(data_dir / "sf0.001"))
    build_fact_tables(spark, catalog, out)
    first = {n: read_fact_table(spark, out, n).count() for n in ("touchpoint_facts", "sell_out_own")}
    build_fact_tables(spark, catalog, out)
    second = {n: read_fact_table(spark, out, n).count() for n in ("touchpoint_facts", "sell_out_own")}
    assert first == second
    assert first["touchpoint_facts"] == jobs.build_touchpoint_facts(spark, str(data_dir / "sf0.001")).count()
    assert first["sell_out_own"] == jobs.build_sell_out(spark, str(data_dir / "sf0.001")).count()


def test_foreign_folder_is_not_replaced(spark, data_dir, tmp_path):
    out = tmp_path / "facts"
    out.mkdir()
    (out / "notes.txt").write_text("kept")
    with pytest.raises(NotAFactDataset):
        build_fact_tables(spark, TableCatalog.from_folder(str(data_dir / "sf0.001")), str(out))
    assert (out / "notes.txt").read_text() == "kept"


def test_mismatch_writes_nothing(spark, data_dir, tmp_path):
    semester = pq.read_table(data_dir / "sf0.001" / "spend_semester.parquet")
    # A made-up budget line for a semester in which AM calls are partly booked to plain
    # detailing: its rate reaches only the sub-tactics, so the allocation falls short.
    extra = pa.table(
        {"semester": ["H22020"], "internal_product_code": ["AM"], "internal_touchpoint_code": ["detailing"],
         "total_spend": ["1000.00"], "source": ["plan"]},
        schema=semester.schema,
    )
    catalog = _catalog_with(data_dir, tmp_path, "spend_semester", pa.concat_tables([semester, extra]))
    out = tmp_path / "facts"
    with pytest.raises(SpendMismatch):
        build_fact_tables(spark, catalog, str(out))
    assert not out.exists()


def test_schema_mismatch_fails_before_any_work(spark, data_dir, tmp_path):
    annual = pq.read_table(data_dir / "sf0.001" / "spend_annual.parquet").drop(["total_spend"])
    catalog = _catalog_with(data_dir, tmp_path, "spend_annual", annual)
    with pytest.raises(SchemaMismatch):
        build_fact_tables(spark, catalog, str(tmp_path / "facts"))


def test_every_table_is_declared():
    assert len(TABLE_NAMES) == 12


@pytest.mark.parametrize("name", ["harmonize_sell_out", "harmonize_field_activity", "harmonize_tv",
                                  "build_sell_out", "add_spend_facts"])
def test_plans_use_no_python_functions(spark, data_dir, name):
    plan = getattr(jobs, name)(spark, str(data_dir / "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_rates_are_broadcast_to_the_facts(spark, data_dir):
    df = jobs.allocate_budget_semester(spark, str(data_dir / "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_scan_reads_only_needed_columns(spark, data_dir):
    df = jobs.filter_members(spark, str(data_dir / "sf0.001")).select("channel_code")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<channel_code:string>" in plan
    assert "PushedFilters: [In(channel_code" in plan or "PushedFilters: [IsNotNull(channel_code)" in plan

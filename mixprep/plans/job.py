"""The whole preparation job: raw tables in, two checked fact tables out."""

from __future__ import annotations

from pyspark.sql import SparkSession

from mixprep.execution import materialize
from mixprep.operators.calibration import calibration_factor
from mixprep.plans.sell_out import sell_out_facts
from mixprep.plans.touchpoints import activity_facts, add_spend_facts, prepared_budgets
from mixprep.settings import DEFAULT_RULES, Rules
from mixprep.sources import TableCatalog, Tables
from mixprep.sources.budgets import assert_budgets_usable, validate_budgets
from mixprep.sources.sink import assert_replaceable, write_fact_tables


def build_fact_tables(spark: SparkSession, catalog: TableCatalog, out_path: str,
                      rules: Rules = DEFAULT_RULES) -> str:
    """Read, validate, calibrate, harmonize, allocate, check, then write both fact tables.

    Order of the actions: budget validation, the calibration factor, the
    activity facts (materialized once), the reconciliation gate, and finally a
    single write of both tables. Any failure before the write leaves earlier
    outputs untouched. Returns ``out_path``.
    """
    assert_replaceable(spark, out_path)
    t = Tables(spark, catalog)
    assert_budgets_usable(validate_budgets(t.spend_semester, t.spend_annual))
    factor = calibration_factor(t.sell_out, t.rx_funnel, rules)
    facts = materialize(activity_facts(t, factor, rules))
    semester_budget, annual_budget = prepared_budgets(t, rules)
    spend = add_spend_facts(facts, semester_budget, annual_budget, rules)
    touchpoints = facts.unionByName(spend)
    sell_out = sell_out_facts(t, factor, rules)
    write_fact_tables(touchpoints, sell_out, out_path)
    return out_path

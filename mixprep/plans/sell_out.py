"""The sell-out fact table: benchmark and calibrated funnel at geo level, plus TRx."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from mixprep.execution import materialize
from mixprep.functions import half_even
from mixprep.operators.calibration import calibration_factor, scale_measures
from mixprep.operators.geo import SELL_OUT_KEYS, entity_geo_map, harmonize_entity_sell_out
from mixprep.operators.hierarchy import derive_total_channel
from mixprep.settings import DEFAULT_RULES, Rules
from mixprep.sources import Tables

log = logging.getLogger(__name__)

SELL_OUT_COLUMNS = (*SELL_OUT_KEYS, "value", "volume")


def harmonize_sell_out(sell_out: DataFrame, hcp_geo_map: DataFrame, observation: Observation | None = None) -> DataFrame:
    """Sell-out summed at sell-out grain by sub-national geo."""
    return harmonize_entity_sell_out(sell_out, entity_geo_map(hcp_geo_map), observation=observation)


def harmonize_funnel(rx_funnel: DataFrame, hcp_geo_map: DataFrame, factor: float, observation: Observation | None = None) -> DataFrame:
    """The funnel summed at sell-out grain by geo, then divided by the calibration factor.

    Whole prescriptions add up exactly, so the one division is all that a rounded result depends on.
    """
    return scale_measures(harmonize_sell_out(rx_funnel, hcp_geo_map, observation), factor)


def log_lost_volume(source: str, observation: Observation, rules: Rules = DEFAULT_RULES) -> None:
    """Log the volume that found no geo while ``source`` was harmonized. An action on it must have run."""
    seen = observation.get
    for token in (rules.cbrx_token, rules.nbrx_token):
        lost, all_ = seen[f"lost_{token}"] or 0.0, seen[f"total_{token}"] or 0.0
        log.warning("%s: %.2f of %.2f %s volume has no geo (%.2f%%)", source, lost, all_, token, 100 * lost / all_ if all_ else 0)


def round_nbrx(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Value and volume of NBRx channels (case-sensitive substring) rounded half to even."""
    hit = F.col("channel_code").contains(rules.nbrx_token)
    return df.withColumns(
        {
            "value": F.when(hit, half_even("value")).otherwise(F.col("value")),
            "volume": F.when(hit, half_even("volume")).otherwise(F.col("volume")),
        }
    )


def sell_out_facts(t: Tables, factor: float | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Benchmark and calibrated funnel stacked (not re-summed), NBRx rounded, TRx appended.

    The geo-level rows are small and used twice, so they are computed once. What
    has no geo is logged per source.
    """
    if factor is None:
        factor = calibration_factor(t.sell_out, t.rx_funnel, rules)
    own, funnel = Observation("sell_out"), Observation("rx_funnel")
    stacked = harmonize_sell_out(t.sell_out, t.hcp_geo_map, own).unionByName(
        harmonize_funnel(t.rx_funnel, t.hcp_geo_map, factor, funnel)
    )
    rounded = materialize(round_nbrx(stacked, rules))
    log_lost_volume("sell_out", own, rules)
    log_lost_volume("rx_funnel", funnel, rules)
    return derive_total_channel(rounded, rules).select(*SELL_OUT_COLUMNS)

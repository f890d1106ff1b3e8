"""DuckDB SQL stating what each query returns, row by row.

Each statement runs over the raw tables registered as views under their
logical names (``hcp_geo_map``, ``field_calls``, ...). The SQL is written from
the row-level definitions (join every row, then group), not from the Spark
plans, which pre-aggregate per prescriber and broadcast small sides; the tests
compare the two. Shared pieces are composed from the fragments below.
"""

from __future__ import annotations


def _nn(x: str) -> str:
    """NaN as null. DuckDB's ``isnan`` misses the NaNs of some Parquet files, so the text form is tested too."""
    return f"(CASE WHEN isnan({x}) OR CAST({x} AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE {x} END)"


def _week(d: str) -> str:
    """Saturday on or before ``d``."""
    return f"({d} - CAST((dayofweek({d}) + 1) % 7 AS INTEGER))"


def _sem(d: str) -> str:
    return f"('H' || CASE WHEN month({d}) <= 6 THEN '1' ELSE '2' END || CAST(year({d}) AS VARCHAR))"


def _amount(c: str) -> str:
    return f"TRY_CAST(trim({c}) AS DOUBLE)"


def _round(x: str) -> str:
    return f"(round_even({x}, 0) + 0.0)"


def _not_null(cols: str, prefix: str = "") -> str:
    return " AND ".join(f"{prefix}{c.strip()} IS NOT NULL" for c in cols.split(","))


TP_KEYS = "internal_geo_code, internal_product_code, internal_touchpoint_code, period_start, metric, unit"
SO_KEYS = (
    "internal_geo_code, period_start, frequency, internal_response_geo_code, currency, "
    "internal_product_code, sale_type, channel_code"
)
TRX_KEYS = (
    "internal_geo_code, period_start, frequency, internal_response_geo_code, currency, "
    "internal_product_code, sale_type"
)
FEED_COLS = "internal_product_code, internal_touchpoint_code, period_start, metric, unit, value, campaign_code"
FACT_COLS = TP_KEYS + ", value, campaign_code, internal_response_geo_code"
SUBTACTICS = "('detailing_excl_pulm_sf', 'detailing_pulm_sf')"
WINDOW = "period_start >= DATE '2021-07-01' AND period_start < DATE '2023-01-01'"

XWALK = (
    "xwalk AS (SELECT DISTINCT hcp_id, internal_product_code, sub_national_code AS internal_geo_code "
    "FROM hcp_geo_map)"
)
FIELD = (
    "fa_dedup AS (SELECT DISTINCT * FROM (SELECT * FROM field_calls UNION ALL SELECT * FROM field_events)),\n"
    f"fa AS (SELECT hcp_id, internal_product_code, internal_touchpoint_code, {_week('period_start')} AS period_start, "
    "metric, unit, value, campaign_code FROM fa_dedup)"
)
TV_GRP = (
    f"tvg AS (SELECT {_amount('internal_geo_code')} AS code, {FEED_COLS} FROM tv_ratings WHERE unit = 'GRP')"
)
DIGITAL_EXEC = (
    f"dig AS (SELECT internal_geo_code AS code, {FEED_COLS} FROM digital_media WHERE unit IS DISTINCT FROM 'spend')"
)
CAL = (
    "cal AS (SELECT f.v AS funnel_volume, s.v AS sell_out_volume, f.v / nullif(s.v, 0) AS factor FROM "
    f"(SELECT sum({_nn('volume')}) AS v FROM rx_funnel WHERE contains(channel_code, 'nbrx') AND {WINDOW}) f, "
    f"(SELECT sum({_nn('volume')}) AS v FROM sell_out WHERE contains(channel_code, 'nbrx') AND {WINDOW}) s)"
)


def _entity_join(name: str, src: str) -> str:
    return (
        f"{name}_m AS (SELECT f.*, x.internal_geo_code FROM {src} f JOIN xwalk x "
        "ON f.hcp_id IS NOT DISTINCT FROM x.hcp_id "
        "AND f.internal_product_code IS NOT DISTINCT FROM x.internal_product_code "
        "WHERE x.internal_geo_code IS NOT NULL)"
    )


def entity_tp(name: str, src: str) -> str:
    """Harmonize prescriber-level activity ``src`` into CTE ``name`` at fact grain."""
    return (
        _entity_join(name, src)
        + ",\n"
        + f"{name}_r AS (SELECT count(*) FILTER (WHERE unit IS NULL OR unit NOT IN ('impressions', 'clicks')) = 0 "
        f"AS halve FROM {name}_m),\n"
        + f"{name} AS (SELECT {TP_KEYS}, coalesce(sum({_nn('value')}), 0) / "
        f"(CASE WHEN (SELECT halve FROM {name}_r) THEN 2.0 ELSE 1.0 END) AS value "
        f"FROM {name}_m WHERE {_not_null(TP_KEYS)} GROUP BY {TP_KEYS})"
    )


def market_mapped(name: str, src: str) -> str:
    return (
        f"{name}_m AS (SELECT f.*, g.sub_national_code AS geo, "
        "g.nb_hcp_per_dma_key_cross_sub_national_code AS cell, g.nb_hcp_per_sub_national_code AS geo_n "
        f"FROM {src} f LEFT JOIN market_geo_map g ON f.code IS NOT DISTINCT FROM g.internal_geo_code "
        "AND f.internal_product_code IS NOT DISTINCT FROM g.internal_product_code)"
    )


def market_tp(name: str, src: str) -> str:
    """Harmonize market-level activity ``src`` (market code in ``code``) into CTE ``name``."""
    v = _nn("value")
    keys = "geo, internal_product_code, internal_touchpoint_code, period_start, metric, unit"
    return (
        market_mapped(name, src)
        + ",\n"
        + f"{name}_r AS (SELECT CASE WHEN count(*) FILTER (WHERE unit IS NULL) > 0 THEN 'none' "
        "WHEN count(*) FILTER (WHERE unit NOT IN ('impressions', 'clicks')) = 0 THEN 'halve' "
        "WHEN count(*) FILTER (WHERE unit <> 'GRP') = 0 THEN 'weight' ELSE 'none' END AS rule "
        f"FROM {src}),\n"
        + f"{name} AS (SELECT geo AS internal_geo_code, internal_product_code, internal_touchpoint_code, "
        f"period_start, metric, unit, coalesce(sum(CASE (SELECT rule FROM {name}_r) "
        f"WHEN 'halve' THEN {v} / 2.0 WHEN 'weight' THEN {v} * (CAST(cell AS DOUBLE) / nullif(geo_n, 0)) "
        f"ELSE {v} END), 0) AS value FROM {name}_m WHERE {_not_null(keys)} GROUP BY {keys})"
    )


def entity_so(name: str, src: str) -> str:
    """Harmonize prescriber-level sell-out ``src`` into CTE ``name``."""
    return (
        _entity_join(name, src)
        + ",\n"
        + f"{name} AS (SELECT {SO_KEYS}, coalesce(sum({_nn('value')}), 0) AS value, "
        f"coalesce(sum({_nn('volume')}), 0) AS volume FROM {name}_m WHERE {_not_null(SO_KEYS)} GROUP BY {SO_KEYS})"
    )


FUNNEL_CAL = (
    "fu_cal AS (SELECT hcp_id, period_start, frequency, internal_response_geo_code, currency, "
    "internal_product_code, sale_type, channel_code, "
    f"{_nn('value')} / (SELECT factor FROM cal) AS value, {_nn('volume')} / (SELECT factor FROM cal) AS volume "
    "FROM rx_funnel)"
)

FACTS = ",\n".join(
    [
        XWALK,
        FIELD,
        TV_GRP,
        DIGITAL_EXEC,
        CAL,
        entity_tp("h_field", "fa"),
        entity_tp("h_out", "hcp_outreach"),
        entity_tp("h_rx", "rx_touchpoints"),
        market_tp("h_tv", "tvg"),
        market_tp("h_dig", "dig"),
        "facts_raw AS (SELECT * FROM h_field UNION ALL SELECT * FROM h_out UNION ALL "
        f"SELECT {TP_KEYS}, value / (SELECT factor FROM cal) AS value FROM h_rx UNION ALL "
        "SELECT * FROM h_tv UNION ALL SELECT * FROM h_dig)",
        "facts AS (SELECT internal_geo_code, internal_product_code, internal_touchpoint_code, period_start, "
        "unit AS metric, unit, CASE WHEN internal_touchpoint_code = 'prescriptions' "
        f"THEN {_round('value')} ELSE value END AS value, "
        "'unknown' AS campaign_code, 'usa' AS internal_response_geo_code FROM facts_raw)",
    ]
)

ACTUALS = (
    "act AS (SELECT semester, internal_touchpoint_code, internal_product_code, "
    f"coalesce(sum({_nn('value')}), 0) AS total_spend, 'Cleaned data' AS source FROM "
    f"(SELECT {_sem('period_start')} AS semester, * FROM digital_media WHERE unit = 'spend') "
    "WHERE semester IS NOT NULL AND internal_touchpoint_code IS NOT NULL AND internal_product_code IS NOT NULL "
    "GROUP BY semester, internal_touchpoint_code, internal_product_code)"
)
BUDGETS = ",\n".join(
    [
        ACTUALS,
        "act_f AS (SELECT * FROM act WHERE semester = 'H22022')",
        "sem_cast AS (SELECT semester, internal_product_code, internal_touchpoint_code, "
        f"{_amount('total_spend')} AS total_spend, source FROM spend_semester)",
        "sem_ovr AS (SELECT b.semester, b.internal_product_code, b.internal_touchpoint_code, "
        "CASE WHEN a.semester IS NOT NULL THEN a.total_spend ELSE b.total_spend END AS total_spend, "
        "CASE WHEN a.semester IS NOT NULL THEN 'Cleaned data' ELSE b.source END AS source, "
        "a.semester IS NOT NULL AS overridden "
        "FROM sem_cast b LEFT JOIN act_f a ON b.semester = a.semester "
        "AND b.internal_touchpoint_code = a.internal_touchpoint_code "
        "AND b.internal_product_code = a.internal_product_code)",
        "sem_ref AS (SELECT semester, internal_product_code, internal_touchpoint_code, total_spend, source "
        "FROM sem_ovr)",
        "ann_cast AS (SELECT CAST(year AS INTEGER) AS year, internal_product_code, internal_touchpoint_code, "
        f"{_amount('total_spend')} AS total_spend FROM spend_annual)",
    ]
)


def yearly(name: str, semester_budget: str) -> str:
    y = "CASE WHEN regexp_full_match(right(semester, 4), '[0-9]{4}') THEN CAST(right(semester, 4) AS INTEGER) END"
    return (
        f"{name} AS (SELECT year, internal_touchpoint_code, internal_product_code, "
        "coalesce(sum(total_spend), 0) AS total_spend FROM "
        f"(SELECT {y} AS year, internal_touchpoint_code, internal_product_code, total_spend FROM {semester_budget} "
        "UNION ALL SELECT year, internal_touchpoint_code, internal_product_code, total_spend FROM ann_cast) "
        "WHERE year IS NOT NULL AND internal_touchpoint_code IS NOT NULL AND internal_product_code IS NOT NULL "
        "GROUP BY year, internal_touchpoint_code, internal_product_code)"
    )


SEM_EXEC = ",\n".join(
    [
        f"fs AS (SELECT *, {_sem('period_start')} AS semester FROM facts)",
        "e_leaf AS (SELECT internal_product_code, internal_touchpoint_code, semester, coalesce(sum(value), 0) AS value "
        "FROM fs WHERE internal_product_code IS NOT NULL AND internal_touchpoint_code IS NOT NULL "
        "AND semester IS NOT NULL GROUP BY internal_product_code, internal_touchpoint_code, semester)",
        "e_merged AS (SELECT internal_product_code, "
        f"CASE WHEN internal_touchpoint_code IN {SUBTACTICS} THEN 'detailing' ELSE internal_touchpoint_code END "
        "AS internal_touchpoint_code, semester, coalesce(sum(value), 0) AS value FROM e_leaf GROUP BY ALL)",
        "e_sem AS (SELECT * FROM e_merged UNION ALL SELECT 'Resp' AS internal_product_code, internal_touchpoint_code, "
        "semester, coalesce(sum(value), 0) AS value FROM e_merged WHERE internal_product_code IN ('AM', 'NP') "
        "GROUP BY internal_touchpoint_code, semester)",
        "uc AS (SELECT b.internal_product_code, b.internal_touchpoint_code, b.semester, "
        "b.total_spend / nullif(e.value, 0) AS cost_per_exec FROM sem_ref b JOIN e_sem e "
        "ON b.internal_product_code = e.internal_product_code "
        "AND b.internal_touchpoint_code = e.internal_touchpoint_code AND b.semester = e.semester)",
        "fop AS (SELECT * FROM uc WHERE internal_product_code <> 'Resp' "
        "UNION ALL SELECT 'AM', internal_touchpoint_code, semester, cost_per_exec FROM uc "
        "WHERE internal_product_code = 'Resp' "
        "UNION ALL SELECT 'NP', internal_touchpoint_code, semester, cost_per_exec FROM uc "
        "WHERE internal_product_code = 'Resp')",
        "fos AS (SELECT * FROM fop WHERE NOT (internal_product_code = 'AM' AND internal_touchpoint_code = 'detailing') "
        "UNION ALL SELECT internal_product_code, 'detailing_excl_pulm_sf', semester, cost_per_exec FROM fop "
        "WHERE internal_product_code = 'AM' AND internal_touchpoint_code = 'detailing' "
        "UNION ALL SELECT internal_product_code, 'detailing_pulm_sf', semester, cost_per_exec FROM fop "
        "WHERE internal_product_code = 'AM' AND internal_touchpoint_code = 'detailing')",
        "alloc_sem AS (SELECT f.internal_geo_code, f.internal_product_code, f.internal_touchpoint_code, "
        "f.period_start, 'spend_value' AS metric, f.unit, f.value * r.cost_per_exec AS value, f.campaign_code, "
        "f.internal_response_geo_code, f.semester, r.cost_per_exec FROM fs f JOIN fos r "
        "ON f.internal_product_code = r.internal_product_code "
        "AND f.internal_touchpoint_code = r.internal_touchpoint_code AND f.semester = r.semester "
        "WHERE r.cost_per_exec IS NOT NULL)",
    ]
)
ANN_ALLOC = ",\n".join(
    [
        "fy AS (SELECT *, CAST(year(period_start) AS INTEGER) AS year FROM facts)",
        "e_ann AS (SELECT internal_product_code, internal_touchpoint_code, year, coalesce(sum(value), 0) AS value "
        "FROM fy GROUP BY internal_product_code, internal_touchpoint_code, year)",
        "rate_ann AS (SELECT b.internal_product_code, b.internal_touchpoint_code, b.year, "
        "b.total_spend / nullif(e.value, 0) AS cost_per_exec FROM ann_cast b JOIN e_ann e "
        "ON b.internal_product_code = e.internal_product_code "
        "AND b.internal_touchpoint_code = e.internal_touchpoint_code AND b.year = e.year)",
        "alloc_ann AS (SELECT f.internal_geo_code, f.internal_product_code, f.internal_touchpoint_code, "
        "f.period_start, 'spend_value' AS metric, f.unit, f.value * r.cost_per_exec AS value, f.campaign_code, "
        "f.internal_response_geo_code, f.year, r.cost_per_exec FROM fy f JOIN rate_ann r "
        "ON f.internal_product_code = r.internal_product_code "
        "AND f.internal_touchpoint_code = r.internal_touchpoint_code AND f.year = r.year "
        "WHERE r.cost_per_exec IS NOT NULL)",
    ]
)
SPEND = (
    f"spend AS (SELECT {FACT_COLS} FROM alloc_sem UNION ALL SELECT {FACT_COLS} FROM alloc_ann)"
)
ALLOCATION = ",\n".join([FACTS, BUDGETS, SEM_EXEC, ANN_ALLOC, SPEND])

_RTP = f"CASE WHEN internal_touchpoint_code IN {SUBTACTICS} THEN 'detailing' ELSE internal_touchpoint_code END"
_RPROD = "CASE WHEN internal_product_code IN ('AM', 'NP') THEN 'Resp' ELSE internal_product_code END"
RECONCILE = ",\n".join(
    [
        yearly("yb", "sem_ref"),
        f"rb AS (SELECT year, {_RTP} AS internal_touchpoint_code, {_RPROD} AS internal_product_code, "
        "sum(total_spend) AS budget FROM yb GROUP BY ALL)",
        f"ra AS (SELECT CAST(year(period_start) AS INTEGER) AS year, {_RTP} AS internal_touchpoint_code, "
        f"{_RPROD} AS internal_product_code, sum(value) AS allocated FROM spend GROUP BY ALL)",
        "rec AS (SELECT coalesce(rb.year, ra.year) AS year, "
        "coalesce(rb.internal_touchpoint_code, ra.internal_touchpoint_code) AS internal_touchpoint_code, "
        "coalesce(rb.internal_product_code, ra.internal_product_code) AS internal_product_code, "
        "rb.budget, ra.allocated, CASE WHEN ra.year IS NULL THEN 'unallocated' "
        "WHEN rb.year IS NULL THEN 'unbudgeted' "
        "WHEN round_even(round(rb.budget, 4), 0) = round_even(round(ra.allocated, 4), 0) THEN 'ok' ELSE 'mismatch' END AS status "
        "FROM rb FULL JOIN ra ON rb.year = ra.year AND rb.internal_touchpoint_code = ra.internal_touchpoint_code "
        "AND rb.internal_product_code = ra.internal_product_code)",
    ]
)
GATED_SPEND = (
    "gated AS (SELECT spend.* FROM spend WHERE (SELECT count(*) FROM rec WHERE status = 'mismatch') = 0)"
)

SELL_OUT_TAIL = ",\n".join(
    [
        FUNNEL_CAL,
        entity_so("h_so", "sell_out"),
        entity_so("h_fu", "fu_cal"),
        "so_st AS (SELECT * FROM h_so UNION ALL SELECT * FROM h_fu)",
        f"so_rd AS (SELECT {SO_KEYS.replace(', channel_code', '')}, channel_code, "
        f"CASE WHEN contains(channel_code, 'nbrx') THEN {_round('value')} ELSE value END AS value, "
        f"CASE WHEN contains(channel_code, 'nbrx') THEN {_round('volume')} ELSE volume END AS volume FROM so_st)",
        f"so_final AS (SELECT * FROM so_rd UNION ALL SELECT {TRX_KEYS}, 'trx' AS channel_code, "
        "coalesce(sum(value), 0) AS value, coalesce(sum(volume), 0) AS volume FROM so_rd "
        f"WHERE channel_code IN ('cbrx', 'nbrx_old') GROUP BY {TRX_KEYS})",
    ]
)
SELL_OUT = ",\n".join([XWALK, CAL, SELL_OUT_TAIL])

# Leaf keys each semester budget key's rate reaches: Resp to AM and NP, then AM detailing to its sub-tactics.
BUDGET_IMAGE = ",\n".join(
    [
        "hb AS (SELECT semester, internal_product_code, internal_touchpoint_code, sum(total_spend) AS total_spend "
        "FROM sem_ref GROUP BY ALL)",
        "img1 AS (SELECT semester, internal_product_code, internal_touchpoint_code, internal_product_code AS rp "
        "FROM hb WHERE internal_product_code IS DISTINCT FROM 'Resp' "
        "UNION ALL SELECT semester, internal_product_code, internal_touchpoint_code, 'AM' FROM hb "
        "WHERE internal_product_code = 'Resp' "
        "UNION ALL SELECT semester, internal_product_code, internal_touchpoint_code, 'NP' FROM hb "
        "WHERE internal_product_code = 'Resp')",
        "img AS (SELECT *, internal_touchpoint_code AS rt FROM img1 "
        "WHERE NOT coalesce(rp = 'AM' AND internal_touchpoint_code = 'detailing', false) "
        "UNION ALL SELECT *, 'detailing_excl_pulm_sf' FROM img1 WHERE rp = 'AM' AND internal_touchpoint_code = 'detailing' "
        "UNION ALL SELECT *, 'detailing_pulm_sf' FROM img1 WHERE rp = 'AM' AND internal_touchpoint_code = 'detailing')",
    ]
)

_STACKED = (
    "SELECT 'touchpoint_facts' AS table_name, internal_geo_code, internal_product_code, internal_touchpoint_code, "
    "period_start, metric, unit, value, campaign_code, internal_response_geo_code, NULL::VARCHAR AS frequency, "
    "NULL::VARCHAR AS currency, NULL::VARCHAR AS sale_type, NULL::VARCHAR AS channel_code, NULL::DOUBLE AS volume "
    f"FROM (SELECT {FACT_COLS} FROM facts UNION ALL SELECT * FROM gated) "
    "UNION ALL SELECT 'sell_out_own', internal_geo_code, internal_product_code, NULL, period_start, NULL, NULL, "
    "value, NULL, internal_response_geo_code, frequency, currency, sale_type, channel_code, volume FROM so_final"
)


def _with(ctes: str, body: str) -> str:
    return f"WITH {ctes}\n{body}"


_FIELD_EXEC = (
    f"te AS (SELECT internal_product_code, internal_touchpoint_code, {_sem('period_start')} AS semester, "
    "value FROM h_field),\n"
    "tex AS (SELECT internal_product_code, internal_touchpoint_code, semester, coalesce(sum(value), 0) AS value "
    "FROM te WHERE internal_product_code IS NOT NULL AND internal_touchpoint_code IS NOT NULL "
    "AND semester IS NOT NULL GROUP BY ALL),\n"
    "tmg AS (SELECT internal_product_code, "
    f"CASE WHEN internal_touchpoint_code IN {SUBTACTICS} THEN 'detailing' ELSE internal_touchpoint_code END "
    "AS internal_touchpoint_code, semester, coalesce(sum(value), 0) AS value FROM tex GROUP BY ALL)"
)
_FIELD_H = ",\n".join([XWALK, FIELD, entity_tp("h_field", "fa")])

_LOST_SRC = (
    "{src}_j AS (SELECT f.hcp_id, f.channel_code, {vol} AS volume, x.internal_geo_code FROM {src} f "
    "LEFT JOIN xwalk x ON f.hcp_id IS NOT DISTINCT FROM x.hcp_id "
    "AND f.internal_product_code IS NOT DISTINCT FROM x.internal_product_code)"
)


def _lost(src: str) -> str:
    return (
        f"SELECT '{src}' AS source, t AS channel_type, "
        f"(SELECT count(DISTINCT hcp_id) FROM {src}_j WHERE internal_geo_code IS NULL) AS hcp_without_geo, "
        f"sum(volume) FILTER (WHERE contains(channel_code, t) AND internal_geo_code IS NULL) AS lost_volume, "
        f"sum(volume) FILTER (WHERE contains(channel_code, t)) AS total_volume, "
        f"100.0 * sum(volume) FILTER (WHERE contains(channel_code, t) AND internal_geo_code IS NULL) / "
        f"nullif(sum(volume) FILTER (WHERE contains(channel_code, t)), 0) AS lost_pct "
        f"FROM {src}_j, (VALUES ('cbrx'), ('nbrx')) v(t) GROUP BY t"
    )


def _unmatched(feed: str, src: str) -> str:
    return (
        f"SELECT '{feed}' AS feed, count(*) AS joined_rows, count(*) FILTER (WHERE x.internal_geo_code IS NULL) "
        "AS unmatched_rows, round(100.0 * count(*) FILTER (WHERE x.internal_geo_code IS NULL) / count(*), 3) "
        f"AS unmatched_pct FROM {src} f LEFT JOIN xwalk x ON f.hcp_id IS NOT DISTINCT FROM x.hcp_id "
        "AND f.internal_product_code IS NOT DISTINCT FROM x.internal_product_code"
    )


def _market_unmatched(feed: str, src: str) -> str:
    return (
        f"SELECT '{feed}' AS feed, count(*) AS rows, count(*) FILTER (WHERE k.hit IS NULL) AS unmatched_rows, "
        f"sum({_nn('value')}) AS total_value, sum({_nn('value')}) FILTER (WHERE k.hit IS NULL) AS unmatched_value "
        f"FROM {src} f LEFT JOIN (SELECT DISTINCT internal_geo_code, internal_product_code, true AS hit "
        "FROM market_geo_map) k ON f.code IS NOT DISTINCT FROM k.internal_geo_code "
        "AND f.internal_product_code IS NOT DISTINCT FROM k.internal_product_code"
    )


def _units(feed: str, src: str) -> str:
    return (
        f"SELECT '{feed}' AS feed, list_sort(list(DISTINCT unit) FILTER (WHERE unit IS NOT NULL)) AS units, "
        "count(*) FILTER (WHERE unit IS NULL) > 0 AS has_null_unit, "
        "CASE WHEN count(*) FILTER (WHERE unit IS NULL) > 0 THEN 'none' "
        "WHEN count(*) FILTER (WHERE unit NOT IN ('impressions', 'clicks')) = 0 THEN 'halve' "
        "WHEN count(*) FILTER (WHERE unit <> 'GRP') = 0 THEN 'weight' ELSE 'none' END AS rule "
        f"FROM {src}"
    )


WEEK_START_SQL = (
    f"SELECT hcp_id, internal_product_code, internal_touchpoint_code, {_week('period_start')} "
    "AS period_start, metric, unit, value, campaign_code FROM field_calls"
)

SEMESTER_LABEL_SQL = (
    f"SELECT *, {_sem('period_start')} AS semester FROM field_calls"
)

YEAR_LABEL_SQL = (
    "SELECT *, CAST(year(period_start) AS INTEGER) AS year FROM field_calls"
)

YEAR_FROM_SEMESTER_SQL = (
    "SELECT semester, internal_product_code, internal_touchpoint_code, "
    f"{_amount('total_spend')} AS total_spend, source, CASE WHEN regexp_full_match(right(semester, 4), "
    "'[0-9]{4}') THEN CAST(right(semester, 4) AS INTEGER) END AS year FROM spend_semester"
)

CAST_GEO_KEY_SQL = (
    f"SELECT {_amount('internal_geo_code')} AS internal_geo_code, {FEED_COLS} FROM tv_ratings"
)

FILTER_UNIT_SQL = (
    "SELECT * FROM tv_ratings WHERE unit = 'GRP'"
)

FILTER_CHANNEL_WINDOW_SQL = (
    f"SELECT * FROM sell_out WHERE contains(channel_code, 'nbrx') AND {WINDOW}"
)

FILTER_MEMBERS_SQL = (
    "SELECT * FROM sell_out WHERE channel_code IN ('cbrx', 'nbrx_old')"
)

SPLIT_SPEND_EXEC_SQL = (
    "SELECT *, CASE WHEN unit = 'spend' THEN 'spend' ELSE 'execution' END AS kind "
    "FROM digital_media"
)

DROP_NULL_ROWS_SQL = (
    "SELECT * FROM hcp_geo_map WHERE sub_national_code IS NOT NULL"
)

PROMOTE_GEO_LEVEL_SQL = (
    "SELECT hcp_id, internal_product_code, sub_national_code AS internal_geo_code "
    "FROM hcp_geo_map"
)

DISTINCT_ROWS_SQL = (
    "SELECT DISTINCT hcp_id, internal_product_code, sub_national_code AS internal_geo_code "
    "FROM hcp_geo_map"
)

UNION_DEDUP_SQL = (
    "SELECT DISTINCT * FROM (SELECT * FROM field_calls UNION ALL SELECT * FROM field_events)"
)

UNION_BY_NAME_SQL = (
    "SELECT feed, market_code, hcp_id, internal_product_code, internal_touchpoint_code, "
    "period_start, metric, unit, value, campaign_code FROM ("
    f"SELECT 'field_calls' AS feed, NULL::DOUBLE AS market_code, hcp_id, {FEED_COLS} FROM field_calls UNION ALL "
    f"SELECT 'field_events', NULL::DOUBLE, hcp_id, {FEED_COLS} FROM field_events UNION ALL "
    f"SELECT 'hcp_outreach', NULL::DOUBLE, hcp_id, {FEED_COLS} FROM hcp_outreach UNION ALL "
    f"SELECT 'rx_touchpoints', NULL::DOUBLE, hcp_id, {FEED_COLS} FROM rx_touchpoints UNION ALL "
    f"SELECT 'tv_ratings', {_amount('internal_geo_code')}, NULL, {FEED_COLS} FROM tv_ratings UNION ALL "
    f"SELECT 'digital_media', internal_geo_code, NULL, {FEED_COLS} FROM digital_media)"
)

PROJECT_BUDGET_SQL = (
    "SELECT semester, internal_product_code, internal_touchpoint_code, "
    f"{_amount('total_spend')} AS total_spend FROM spend_semester"
)

RECODE_VALUES_SQL = (
    f"SELECT semester, {_RPROD} AS internal_product_code, {_RTP} AS internal_touchpoint_code, "
    f"{_amount('total_spend')} AS total_spend, source FROM spend_semester"
)

SCHEMA_CAST_SQL = (
    "SELECT 'spend_semester' AS table_name, semester, NULL::INTEGER AS year, internal_product_code, "
    f"internal_touchpoint_code, {_amount('total_spend')} AS total_spend, source FROM spend_semester UNION ALL "
    "SELECT 'spend_annual', NULL, CAST(year AS INTEGER), internal_product_code, internal_touchpoint_code, "
    f"{_amount('total_spend')}, NULL FROM spend_annual"
)

SCHEMA_VALIDATE_SQL = (
    "SELECT table_name, rule, period, internal_product_code, internal_touchpoint_code, "
    "total_spend FROM ("
    "SELECT 'spend_semester' AS table_name, semester AS period, internal_product_code, internal_touchpoint_code, "
    "total_spend, unnest(list_filter([CASE WHEN semester IS NULL OR internal_product_code IS NULL OR "
    "internal_touchpoint_code IS NULL THEN 'null_key' END, CASE WHEN NOT regexp_full_match(semester, "
    "'H[12][0-9]{4}') THEN 'bad_semester' END, CASE WHEN total_spend IS NULL THEN 'null_amount' END, "
    f"CASE WHEN total_spend IS NOT NULL AND {_amount('total_spend')} IS NULL THEN 'bad_amount' END], "
    "lambda x: x IS NOT NULL)) AS rule FROM spend_semester UNION ALL "
    "SELECT 'spend_annual', CAST(year AS VARCHAR), internal_product_code, internal_touchpoint_code, total_spend, "
    "unnest(list_filter([CASE WHEN year IS NULL OR internal_product_code IS NULL OR internal_touchpoint_code "
    "IS NULL THEN 'null_key' END, CASE WHEN total_spend IS NULL THEN 'null_amount' END, CASE WHEN total_spend "
    f"IS NOT NULL AND {_amount('total_spend')} IS NULL THEN 'bad_amount' END], lambda x: x IS NOT NULL)) "
    "FROM spend_annual)"
)

AGGREGATE_ACTUAL_SPEND_SQL = _with(ACTUALS, "SELECT * FROM act")

FILTER_PERIOD_SQL = _with(ACTUALS, "SELECT * FROM act WHERE semester = 'H22022'")

OVERRIDE_BUDGET_SQL = _with(BUDGETS, "SELECT * FROM sem_ovr")

REFRESH_BUDGET_SQL = _with(BUDGETS, "SELECT * FROM sem_ref")

BUDGET_TO_YEARLY_SQL = _with(BUDGETS + ",\n" + yearly("yb", "sem_ref"), "SELECT * FROM yb")

YEARLY_BUDGET_WITH_ACTUALS_SQL = _with(
        BUDGETS + ",\n" + yearly("yb", "sem_ref") + ",\n" + yearly("yp", "sem_cast"),
        "SELECT coalesce(p.year, r.year) AS year, "
        "coalesce(p.internal_touchpoint_code, r.internal_touchpoint_code) AS internal_touchpoint_code, "
        "coalesce(p.internal_product_code, r.internal_product_code) AS internal_product_code, "
        "p.total_spend AS planned, r.total_spend AS refreshed, r.total_spend - p.total_spend AS change "
        "FROM yp p FULL JOIN yb r ON p.year = r.year AND p.internal_touchpoint_code = r.internal_touchpoint_code "
        "AND p.internal_product_code = r.internal_product_code",
    )

MAP_ENTITY_TO_GEO_SQL = _with(
        XWALK + ",\n" + _entity_join("mo", "hcp_outreach"),
        "SELECT hcp_id, internal_product_code, internal_touchpoint_code, period_start, metric, unit, value, "
        "campaign_code, internal_geo_code FROM mo_m",
    )

MAP_MARKET_TO_GEO_SQL = _with(
        f"dm AS (SELECT internal_geo_code AS code, {FEED_COLS} FROM digital_media),\n" + market_mapped("mm", "dm"),
        "SELECT code AS dma, geo AS internal_geo_code, internal_product_code, internal_touchpoint_code, "
        "period_start, metric, unit, value, campaign_code, cell AS nb_hcp_per_dma_key_cross_sub_national_code, "
        "geo_n AS nb_hcp_per_sub_national_code FROM mm_m",
    )

SPLIT_EVENLY_SQL = _with(
        DIGITAL_EXEC + ",\n" + market_mapped("mm", "dig"),
        "SELECT code AS dma, geo AS internal_geo_code, internal_product_code, internal_touchpoint_code, "
        "period_start, metric, unit, value / 2.0 AS value, campaign_code, "
        "cell AS nb_hcp_per_dma_key_cross_sub_national_code, geo_n AS nb_hcp_per_sub_national_code FROM mm_m",
    )

WEIGHT_BY_POPULATION_SQL = _with(
        TV_GRP + ",\n" + market_mapped("mm", "tvg"),
        "SELECT code AS dma, geo AS internal_geo_code, internal_product_code, internal_touchpoint_code, "
        "period_start, metric, unit, value * (CAST(cell AS DOUBLE) / nullif(geo_n, 0)) AS value, campaign_code, "
        "cell AS nb_hcp_per_dma_key_cross_sub_national_code, geo_n AS nb_hcp_per_sub_national_code FROM mm_m",
    )

ROLLUP_TOUCHPOINTS_SQL = _with(
        f"dm AS (SELECT internal_geo_code AS code, {FEED_COLS} FROM digital_media),\n" + market_mapped("mm", "dm"),
        "SELECT geo AS internal_geo_code, internal_product_code, internal_touchpoint_code, period_start, metric, "
        f"unit, coalesce(sum({_nn('value')}), 0) AS value FROM mm_m WHERE geo IS NOT NULL AND "
        "internal_product_code IS NOT NULL AND internal_touchpoint_code IS NOT NULL AND period_start IS NOT NULL "
        "AND metric IS NOT NULL AND unit IS NOT NULL GROUP BY ALL",
    )

HARMONIZE_FIELD_ACTIVITY_SQL = _with(_FIELD_H, "SELECT * FROM h_field")

HARMONIZE_OUTREACH_SQL = _with(XWALK + ",\n" + entity_tp("h", "hcp_outreach"), "SELECT * FROM h")

HARMONIZE_RX_TOUCHPOINTS_SQL = _with(XWALK + ",\n" + entity_tp("h", "rx_touchpoints"), "SELECT * FROM h")

HARMONIZE_TV_SQL = _with(TV_GRP + ",\n" + market_tp("h", "tvg"), "SELECT * FROM h")

HARMONIZE_DIGITAL_SQL = _with(DIGITAL_EXEC + ",\n" + market_tp("h", "dig"), "SELECT * FROM h")

HARMONIZE_SELL_OUT_SQL = _with(XWALK + ",\n" + entity_so("h", "sell_out"), "SELECT * FROM h")

ROLLUP_SELL_OUT_SQL = _with(XWALK + ",\n" + entity_so("h", "rx_funnel"), "SELECT * FROM h")

HARMONIZE_FUNNEL_SQL = _with(XWALK + ",\n" + CAL + ",\n" + FUNNEL_CAL + ",\n" + entity_so("h", "fu_cal"),
                              "SELECT * FROM h")

HARMONIZE_GEO_SQL = _with(
        FACTS,
        "SELECT 'field_activity' AS feed, * FROM h_field UNION ALL SELECT 'hcp_outreach', * FROM h_out "
        "UNION ALL SELECT 'rx_touchpoints', * FROM h_rx UNION ALL SELECT 'tv_ratings', * FROM h_tv "
        "UNION ALL SELECT 'digital_media', * FROM h_dig",
    )

STAMP_CONSTANTS_SQL = _with(
        XWALK + ",\n" + entity_tp("h", "hcp_outreach"),
        "SELECT internal_geo_code, internal_product_code, internal_touchpoint_code, period_start, unit AS metric, "
        "unit, value, 'unknown' AS campaign_code, 'usa' AS internal_response_geo_code FROM h",
    )

DERIVE_TOTAL_CHANNEL_SQL = _with(
        XWALK + ",\n" + entity_so("h", "sell_out"),
        f"SELECT * FROM h UNION ALL SELECT {TRX_KEYS}, 'trx', coalesce(sum(value), 0), coalesce(sum(volume), 0) "
        f"FROM h WHERE channel_code IN ('cbrx', 'nbrx_old') GROUP BY {TRX_KEYS}",
    )

CALIBRATION_FACTOR_SQL = _with(CAL, "SELECT * FROM cal")

CALIBRATE_SOURCES_SQL = _with(
        CAL + ",\n" + FUNNEL_CAL,
        "SELECT 'rx_funnel' AS source, hcp_id, period_start, internal_product_code, value, volume, frequency, "
        "internal_response_geo_code, currency, sale_type, channel_code, NULL AS internal_touchpoint_code, "
        "NULL AS metric, NULL AS unit, NULL AS campaign_code FROM fu_cal UNION ALL "
        "SELECT 'rx_touchpoints', hcp_id, period_start, internal_product_code, "
        f"{_nn('value')} / (SELECT factor FROM cal), NULL, NULL, NULL, NULL, NULL, NULL, internal_touchpoint_code, "
        "metric, unit, campaign_code FROM rx_touchpoints",
    )

SCALE_MEASURES_SQL = _with(
        CAL,
        "SELECT hcp_id, internal_product_code, internal_touchpoint_code, period_start, metric, unit, "
        f"{_nn('value')} / (SELECT factor FROM cal) AS value, campaign_code FROM rx_touchpoints",
    )

ROUND_PRESCRIPTIONS_SQL = _with(
        XWALK + ",\n" + CAL + ",\n" + entity_tp("h", "rx_touchpoints"),
        f"SELECT {TP_KEYS}, CASE WHEN internal_touchpoint_code = 'prescriptions' THEN "
        f"{_round('value / (SELECT factor FROM cal)')} ELSE value / (SELECT factor FROM cal) END AS value FROM h",
    )

ROUND_NBRX_SQL = _with(
        XWALK + ",\n" + CAL + ",\n" + FUNNEL_CAL + ",\n" + entity_so("h", "fu_cal"),
        f"SELECT {SO_KEYS}, CASE WHEN contains(channel_code, 'nbrx') THEN {_round('value')} ELSE value END "
        f"AS value, CASE WHEN contains(channel_code, 'nbrx') THEN {_round('volume')} ELSE volume END AS volume "
        "FROM h",
    )

TOTAL_EXECUTION_SQL = _with(_FIELD_H + ",\n" + _FIELD_EXEC, "SELECT * FROM tex")

MERGE_SUBTACTICS_SQL = _with(_FIELD_H + ",\n" + _FIELD_EXEC, "SELECT * FROM tmg")

ADD_PARENT_PRODUCT_SQL = _with(
        _FIELD_H + ",\n" + _FIELD_EXEC,
        "SELECT * FROM tmg UNION ALL SELECT 'Resp', internal_touchpoint_code, semester, coalesce(sum(value), 0) "
        "FROM tmg WHERE internal_product_code IN ('AM', 'NP') GROUP BY internal_touchpoint_code, semester",
    )

UNIT_COST_SQL = _with(ALLOCATION, "SELECT * FROM uc")

FAN_OUT_PRODUCT_SQL = _with(ALLOCATION, "SELECT * FROM fop")

FAN_OUT_SUBTACTIC_SQL = _with(ALLOCATION, "SELECT * FROM fos")

APPLY_UNIT_COST_SQL = _with(
        ALLOCATION,
        "SELECT f.internal_geo_code, f.internal_product_code, f.internal_touchpoint_code, f.period_start, "
        "'spend_value' AS metric, f.unit, f.value * r.cost_per_exec AS value, f.campaign_code, "
        "f.internal_response_geo_code, f.semester, r.cost_per_exec FROM fs f LEFT JOIN fos r "
        "ON f.internal_product_code = r.internal_product_code "
        "AND f.internal_touchpoint_code = r.internal_touchpoint_code AND f.semester = r.semester",
    )

ALLOCATE_BUDGET_SEMESTER_SQL = _with(ALLOCATION, "SELECT * FROM alloc_sem")

ALLOCATE_BUDGET_ANNUAL_SQL = _with(ALLOCATION, "SELECT * FROM alloc_ann")

RECONCILE_SPEND_SQL = _with(ALLOCATION + ",\n" + RECONCILE, "SELECT * FROM rec")

ADD_SPEND_FACTS_SQL = _with(ALLOCATION + ",\n" + RECONCILE + ",\n" + GATED_SPEND, "SELECT * FROM gated")

BUILD_TOUCHPOINT_FACTS_SQL = _with(
        ALLOCATION + ",\n" + RECONCILE + ",\n" + GATED_SPEND,
        f"SELECT {FACT_COLS} FROM facts UNION ALL SELECT * FROM gated",
    )

WEEKLY_SPEND_BY_GEO_SQL = _with(
        ALLOCATION + ",\n" + RECONCILE + ",\n" + GATED_SPEND,
        "SELECT internal_geo_code, period_start, internal_product_code, internal_touchpoint_code, "
        "sum(value) AS spend FROM gated GROUP BY ALL",
    )

SPEND_BY_GEO_SEMESTER_SQL = _with(
        ALLOCATION + ",\n" + RECONCILE + ",\n" + GATED_SPEND,
        f"SELECT internal_geo_code, {_sem('period_start')} AS semester, internal_product_code, "
        "internal_touchpoint_code, sum(value) AS spend FROM gated GROUP BY ALL",
    )

SEMESTER_EXECUTION_AND_SPEND_SQL = _with(
        ALLOCATION + ",\n" + RECONCILE + ",\n" + GATED_SPEND,
        f"SELECT e.internal_product_code, e.internal_touchpoint_code, e.semester, e.execution, "
        "coalesce(s.spend, 0) AS spend, coalesce(s.spend, 0) / nullif(e.execution, 0) AS cost_per_exec FROM "
        f"(SELECT internal_product_code, internal_touchpoint_code, {_sem('period_start')} AS semester, "
        "sum(value) AS execution FROM facts GROUP BY ALL) e LEFT JOIN "
        f"(SELECT internal_product_code, internal_touchpoint_code, {_sem('period_start')} AS semester, "
        "sum(value) AS spend FROM gated GROUP BY ALL) s ON e.internal_product_code = s.internal_product_code "
        "AND e.internal_touchpoint_code = s.internal_touchpoint_code AND e.semester = s.semester",
    )

BUILD_SELL_OUT_SQL = _with(SELL_OUT, "SELECT * FROM so_final")

TRX_BY_GEO_WEEK_SQL = _with(
        SELL_OUT,
        "SELECT internal_geo_code, period_start, internal_product_code, sum(volume) AS trx_volume, "
        "sum(value) AS trx_value FROM so_final WHERE channel_code = 'trx' GROUP BY ALL",
    )

UNMATCHED_GEO_RATE_SQL = _with(
        XWALK + ",\n" + FIELD,
        " UNION ALL ".join(
            [
                _unmatched("field_activity", "fa"),
                _unmatched("hcp_outreach", "hcp_outreach"),
                _unmatched("rx_touchpoints", "rx_touchpoints"),
                _unmatched("sell_out", "sell_out"),
                _unmatched("rx_funnel", "rx_funnel"),
            ]
        ),
    )

LOST_VOLUME_REPORT_SQL = _with(
        XWALK + ",\n" + _LOST_SRC.format(src="sell_out", vol=_nn("f.volume")) + ",\n"
        + _LOST_SRC.format(src="rx_funnel", vol=_nn("f.volume")),
        _lost("sell_out") + " UNION ALL " + _lost("rx_funnel"),
    )

UNMATCHED_MARKET_RATE_SQL = _with(
        TV_GRP + ",\n" + DIGITAL_EXEC,
        _market_unmatched("tv_ratings", "tvg") + " UNION ALL " + _market_unmatched("digital_media", "dig"),
    )

UNIT_PROFILE_SQL = _with(
        XWALK + ",\n" + FIELD + ",\n" + _entity_join("pf", "fa") + ",\n" + _entity_join("po", "hcp_outreach")
        + ",\n" + _entity_join("pr", "rx_touchpoints") + ",\n" + TV_GRP + ",\n" + DIGITAL_EXEC,
        " UNION ALL ".join(
            [
                _units("field_activity", "pf_m"),
                _units("hcp_outreach", "po_m"),
                _units("rx_touchpoints", "pr_m"),
                _units("tv_ratings", "tvg"),
                _units("digital_media", "dig"),
            ]
        ),
    )

HIERARCHY_LOSS_REPORT_SQL = _with(
        ALLOCATION + ",\n" + BUDGET_IMAGE,
        "SELECT h.semester, h.internal_product_code, h.internal_touchpoint_code, h.total_spend, "
        "e.value AS execution, coalesce(r.reached, 0) AS reached_execution, "
        "h.total_spend * coalesce(r.reached, 0) / nullif(e.value, 0) AS allocated_spend FROM hb h "
        "LEFT JOIN e_sem e ON h.semester = e.semester AND h.internal_product_code = e.internal_product_code "
        "AND h.internal_touchpoint_code = e.internal_touchpoint_code "
        "LEFT JOIN (SELECT i.semester, i.internal_product_code, i.internal_touchpoint_code, sum(l.value) AS reached "
        "FROM img i LEFT JOIN e_leaf l ON i.semester = l.semester AND i.rp = l.internal_product_code "
        "AND i.rt = l.internal_touchpoint_code GROUP BY ALL) r ON h.semester IS NOT DISTINCT FROM r.semester "
        "AND h.internal_product_code IS NOT DISTINCT FROM r.internal_product_code "
        "AND h.internal_touchpoint_code IS NOT DISTINCT FROM r.internal_touchpoint_code",
    )

UNALLOCATED_BUDGET_REPORT_SQL = _with(
        ALLOCATION + ",\n" + BUDGET_IMAGE + ",\n"
        "leaf_n AS (SELECT internal_product_code, internal_touchpoint_code, semester, count(*) AS n FROM fs "
        "GROUP BY ALL),\n"
        "reach_n AS (SELECT i.semester, i.internal_product_code, i.internal_touchpoint_code, "
        "coalesce(sum(l.n), 0) AS n FROM img i LEFT JOIN leaf_n l ON i.semester = l.semester "
        "AND i.rp = l.internal_product_code AND i.rt = l.internal_touchpoint_code GROUP BY ALL)",
        "SELECT * FROM (SELECT 'spend_semester' AS table_name, b.semester AS period, b.internal_product_code, "
        "b.internal_touchpoint_code, b.total_spend, CASE WHEN b.total_spend IS NULL THEN 'null_amount' "
        "WHEN e.value IS NULL THEN 'no_execution' WHEN e.value = 0 THEN 'zero_execution' "
        "WHEN coalesce(r.n, 0) = 0 THEN 'no_fact_reached' END AS reason FROM sem_ref b "
        "LEFT JOIN e_sem e ON b.semester = e.semester AND b.internal_product_code = e.internal_product_code "
        "AND b.internal_touchpoint_code = e.internal_touchpoint_code "
        "LEFT JOIN reach_n r ON b.semester = r.semester AND b.internal_product_code = r.internal_product_code "
        "AND b.internal_touchpoint_code = r.internal_touchpoint_code "
        "UNION ALL SELECT 'spend_annual', CAST(b.year AS VARCHAR), b.internal_product_code, "
        "b.internal_touchpoint_code, b.total_spend, CASE WHEN b.total_spend IS NULL THEN 'null_amount' "
        "WHEN e.value IS NULL THEN 'no_execution' WHEN e.value = 0 THEN 'zero_execution' END FROM ann_cast b "
        "LEFT JOIN e_ann e ON b.year = e.year AND b.internal_product_code = e.internal_product_code "
        "AND b.internal_touchpoint_code = e.internal_touchpoint_code) WHERE reason IS NOT NULL",
    )

SCAN_NAMED_TABLES_SQL = (
    " UNION ALL ".join(
        f"SELECT '{name}' AS table_name, count(*) AS row_count, CAST({n} AS INTEGER) AS column_count FROM {name}"
        for name, n in (
            ("hcp_geo_map", 4), ("market_geo_map", 5), ("field_calls", 8), ("field_events", 8),
            ("hcp_outreach", 8), ("rx_touchpoints", 8), ("tv_ratings", 8), ("digital_media", 8),
            ("sell_out", 10), ("rx_funnel", 10), ("spend_semester", 5), ("spend_annual", 4),
        )
    )
)

BUILD_FACT_TABLES_SQL = _with(
        ",\n".join([ALLOCATION, RECONCILE, GATED_SPEND, SELL_OUT_TAIL]),
        _STACKED,
    )

SINK_TABLES_SQL = _with(
        ",\n".join([ALLOCATION, RECONCILE, GATED_SPEND, SELL_OUT_TAIL]),
        f"SELECT table_name, count(*) AS row_count, sum(value) AS value_sum FROM ({_STACKED}) GROUP BY table_name",
    )

CALIBRATION_FACTOR_BY_PRODUCT_SQL = (
    "WITH f AS (SELECT internal_product_code, sum(" + _nn("volume") + ") AS funnel_volume FROM rx_funnel "
        f"WHERE contains(channel_code, 'nbrx') AND {WINDOW} GROUP BY internal_product_code), "
        "s AS (SELECT internal_product_code, sum(" + _nn("volume") + ") AS sell_out_volume FROM sell_out "
        f"WHERE contains(channel_code, 'nbrx') AND {WINDOW} GROUP BY internal_product_code) "
        "SELECT coalesce(f.internal_product_code, s.internal_product_code) AS internal_product_code, funnel_volume, "
        "sell_out_volume, funnel_volume / nullif(sell_out_volume, 0) AS factor FROM f FULL JOIN s "
        "ON f.internal_product_code IS NOT DISTINCT FROM s.internal_product_code"
)

SPEND_SHARE_BY_TOUCHPOINT_SQL = _with(
        ALLOCATION + ",\n" + RECONCILE + ",\n" + GATED_SPEND + ",\n"
        f"bt AS (SELECT internal_product_code, {_sem('period_start')} AS semester, internal_touchpoint_code, "
        "sum(value) AS spend FROM gated GROUP BY ALL)",
        "SELECT b.internal_product_code, b.semester, b.internal_touchpoint_code, b.spend, t.product_spend, "
        "b.spend / nullif(t.product_spend, 0) AS share FROM bt b JOIN (SELECT internal_product_code, semester, "
        "sum(spend) AS product_spend FROM bt GROUP BY ALL) t ON b.internal_product_code = t.internal_product_code "
        "AND b.semester = t.semester",
    )

REFERENCE_SQL: dict[str, str] = {
    "week_start": WEEK_START_SQL,
    "semester_label": SEMESTER_LABEL_SQL,
    "year_label": YEAR_LABEL_SQL,
    "year_from_semester": YEAR_FROM_SEMESTER_SQL,
    "cast_geo_key": CAST_GEO_KEY_SQL,
    "filter_unit": FILTER_UNIT_SQL,
    "filter_channel_window": FILTER_CHANNEL_WINDOW_SQL,
    "filter_members": FILTER_MEMBERS_SQL,
    "split_spend_exec": SPLIT_SPEND_EXEC_SQL,
    "drop_null_rows": DROP_NULL_ROWS_SQL,
    "promote_geo_level": PROMOTE_GEO_LEVEL_SQL,
    "distinct_rows": DISTINCT_ROWS_SQL,
    "union_dedup": UNION_DEDUP_SQL,
    "union_by_name": UNION_BY_NAME_SQL,
    "project_budget": PROJECT_BUDGET_SQL,
    "recode_values": RECODE_VALUES_SQL,
    "schema_cast": SCHEMA_CAST_SQL,
    "schema_validate": SCHEMA_VALIDATE_SQL,
    "aggregate_actual_spend": AGGREGATE_ACTUAL_SPEND_SQL,
    "filter_period": FILTER_PERIOD_SQL,
    "override_budget": OVERRIDE_BUDGET_SQL,
    "refresh_budget": REFRESH_BUDGET_SQL,
    "budget_to_yearly": BUDGET_TO_YEARLY_SQL,
    "yearly_budget_with_actuals": YEARLY_BUDGET_WITH_ACTUALS_SQL,
    "map_entity_to_geo": MAP_ENTITY_TO_GEO_SQL,
    "map_market_to_geo": MAP_MARKET_TO_GEO_SQL,
    "split_evenly": SPLIT_EVENLY_SQL,
    "weight_by_population": WEIGHT_BY_POPULATION_SQL,
    "rollup_touchpoints": ROLLUP_TOUCHPOINTS_SQL,
    "harmonize_field_activity": HARMONIZE_FIELD_ACTIVITY_SQL,
    "harmonize_outreach": HARMONIZE_OUTREACH_SQL,
    "harmonize_rx_touchpoints": HARMONIZE_RX_TOUCHPOINTS_SQL,
    "harmonize_tv": HARMONIZE_TV_SQL,
    "harmonize_digital": HARMONIZE_DIGITAL_SQL,
    "harmonize_sell_out": HARMONIZE_SELL_OUT_SQL,
    "rollup_sell_out": ROLLUP_SELL_OUT_SQL,
    "harmonize_funnel": HARMONIZE_FUNNEL_SQL,
    "harmonize_geo": HARMONIZE_GEO_SQL,
    "stamp_constants": STAMP_CONSTANTS_SQL,
    "derive_total_channel": DERIVE_TOTAL_CHANNEL_SQL,
    "calibration_factor": CALIBRATION_FACTOR_SQL,
    "calibrate_sources": CALIBRATE_SOURCES_SQL,
    "scale_measures": SCALE_MEASURES_SQL,
    "round_prescriptions": ROUND_PRESCRIPTIONS_SQL,
    "round_nbrx": ROUND_NBRX_SQL,
    "total_execution": TOTAL_EXECUTION_SQL,
    "merge_subtactics": MERGE_SUBTACTICS_SQL,
    "add_parent_product": ADD_PARENT_PRODUCT_SQL,
    "unit_cost": UNIT_COST_SQL,
    "fan_out_product": FAN_OUT_PRODUCT_SQL,
    "fan_out_subtactic": FAN_OUT_SUBTACTIC_SQL,
    "apply_unit_cost": APPLY_UNIT_COST_SQL,
    "allocate_budget_semester": ALLOCATE_BUDGET_SEMESTER_SQL,
    "allocate_budget_annual": ALLOCATE_BUDGET_ANNUAL_SQL,
    "reconcile_spend": RECONCILE_SPEND_SQL,
    "add_spend_facts": ADD_SPEND_FACTS_SQL,
    "build_touchpoint_facts": BUILD_TOUCHPOINT_FACTS_SQL,
    "weekly_spend_by_geo": WEEKLY_SPEND_BY_GEO_SQL,
    "spend_by_geo_semester": SPEND_BY_GEO_SEMESTER_SQL,
    "semester_execution_and_spend": SEMESTER_EXECUTION_AND_SPEND_SQL,
    "build_sell_out": BUILD_SELL_OUT_SQL,
    "trx_by_geo_week": TRX_BY_GEO_WEEK_SQL,
    "unmatched_geo_rate": UNMATCHED_GEO_RATE_SQL,
    "lost_volume_report": LOST_VOLUME_REPORT_SQL,
    "unmatched_market_rate": UNMATCHED_MARKET_RATE_SQL,
    "unit_profile": UNIT_PROFILE_SQL,
    "hierarchy_loss_report": HIERARCHY_LOSS_REPORT_SQL,
    "unallocated_budget_report": UNALLOCATED_BUDGET_REPORT_SQL,
    "scan_named_tables": SCAN_NAMED_TABLES_SQL,
    "build_fact_tables": BUILD_FACT_TABLES_SQL,
    "sink_tables": SINK_TABLES_SQL,
    "calibration_factor_by_product": CALIBRATION_FACTOR_BY_PRODUCT_SQL,
    "spend_share_by_touchpoint": SPEND_SHARE_BY_TOUCHPOINT_SQL,
}

"""Bringing prescriber-level and market-level feeds onto the sub-national geography.

Prescriber feeds go through the entity crosswalk (``hcp_geo_map``), which grows
with the prescriber population. It is broadcast while a row count allows, so the
feeds are summed by geo before anything is shuffled. Beyond that, feeds and
crosswalk are shuffled by prescriber and product, each row once, with both in
one short key and one number for its dates and other texts. Market feeds go through the fixed-size market
crosswalk, broadcast behind a row-count check, so the largest market never
concentrates in one shuffle partition.

The unit rule (halve, weight, or leave alone) is judged once per feed over its
whole mapped table, never per row.
"""

from __future__ import annotations

import weakref
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from mixprep.execution import broadcast_if_small, has_at_most, materialize, one_row
from mixprep.functions import exact_sum, nan_to_null, parse_code, ratio, total
from mixprep.settings import DEFAULT_RULES, Rules

GEO = "internal_geo_code"
CELL_COUNT = "nb_hcp_per_dma_key_cross_sub_national_code"
GEO_COUNT = "nb_hcp_per_sub_national_code"

# Grain of a harmonized touchpoint fact and of a harmonized sell-out row.
TOUCHPOINT_KEYS = (
    GEO,
    "internal_product_code",
    "internal_touchpoint_code",
    "period_start",
    "metric",
    "unit",
)
SELL_OUT_KEYS = (
    GEO,
    "period_start",
    "frequency",
    "internal_response_geo_code",
    "currency",
    "internal_product_code",
    "sale_type",
    "channel_code",
)

RULE_HALVE, RULE_WEIGHT, RULE_NONE = "halve", "weight", "none"


def _all_not_null(cols) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


# --- crosswalk preparation -------------------------------------------------


def promote_geo_level(hcp_geo_map: DataFrame) -> DataFrame:
    """Prescriber-to-geo map: the market column dropped, the sub-national code as geo."""
    return hcp_geo_map.select(
        "hcp_id",
        "internal_product_code",
        F.col("sub_national_code").alias(GEO),
    )


_PREPARED: "weakref.WeakKeyDictionary[DataFrame, DataFrame]" = weakref.WeakKeyDictionary()
#: The table that each prepared crosswalk comes from, whose rows can be counted without a shuffle.
_SOURCES: "weakref.WeakKeyDictionary[DataFrame, weakref.ref[DataFrame]]" = weakref.WeakKeyDictionary()


def entity_geo_map(hcp_geo_map: DataFrame) -> DataFrame:
    """The prepared entity crosswalk: geo promoted, repeated rows kept once.

    A prescriber listed in two markets of one geo appears once; one listed in
    two geos appears twice and counts fully in both. The same DataFrame gives the
    same crosswalk, so that its rows are counted once for all feeds.
    """
    if hcp_geo_map not in _PREPARED:
        _PREPARED[hcp_geo_map] = promote_geo_level(hcp_geo_map).distinct()
        _SOURCES[_PREPARED[hcp_geo_map]] = weakref.ref(hcp_geo_map)
    return _PREPARED[hcp_geo_map]


def drop_unplaced(hcp_geo_map: DataFrame) -> DataFrame:
    """Crosswalk rows that carry a sub-national geo."""
    return hcp_geo_map.where(F.col("sub_national_code").isNotNull())


def market_code(tv_ratings: DataFrame) -> DataFrame:
    """TV ratings with the text market code read as a double (unreadable text gives null)."""
    return tv_ratings.withColumn(GEO, parse_code(GEO))


def filter_unit(df: DataFrame, unit: str) -> DataFrame:
    """Rows whose unit equals ``unit`` exactly; a null unit fails."""
    return df.where(F.col("unit") == F.lit(unit))


# --- joins -------------------------------------------------------------------


def _join_entity(feed: DataFrame, geo_map: DataFrame, how: str) -> DataFrame:
    g = geo_map.select(
        F.col("hcp_id").alias("_g_hcp"),
        F.col("internal_product_code").alias("_g_product"),
        F.col(GEO).alias("_g_geo"),
    )
    cond = feed["hcp_id"].eqNullSafe(g["_g_hcp"]) & feed["internal_product_code"].eqNullSafe(g["_g_product"])
    joined = feed.join(g, cond, how).drop("_g_hcp", "_g_product")
    return joined.withColumnRenamed("_g_geo", GEO)


def map_entity_to_geo(feed: DataFrame, geo_map: DataFrame) -> DataFrame:
    """Feed rows with their sub-national geo; rows that cannot be placed are dropped.

    The join is on (hcp_id, product) with nulls matching nulls; a row matching
    k crosswalk rows appears k times.
    """
    placed = geo_map.where(F.col(GEO).isNotNull())
    return _join_entity(feed, placed, "inner")


def packed_id(c: Column | str) -> Column:
    """A text id as bytes, which take half the room if it is a lower-case hexadecimal number. Different ids stay different."""
    c = F.col(c) if isinstance(c, str) else c
    number = F.unhex(c)
    is_hex = F.lower(F.hex(number)) == c
    return F.when(is_hex, F.concat(F.lit(b"\x01"), number)).otherwise(F.concat(F.lit(b"\x00"), F.encode(c, "UTF-8")))


def unpacked_id(c: Column | str) -> Column:
    """The text of a ``packed_id``."""
    c = F.col(c) if isinstance(c, str) else c
    rest = F.substring(c, 2, 2**31 - 1)
    return F.when(F.substring(c, 1, 1) == F.lit(b"\x01"), F.lower(F.hex(rest))).otherwise(F.decode(rest, "UTF-8"))


#: The most combinations of texts that are numbered, and so broadcast, for a shuffle.
MAX_KINDS = 200_000


def repeated_columns(feed: DataFrame, max_kinds: int = MAX_KINDS) -> list[str]:
    """Texts and dates of a feed, prescriber aside, that seem to form at most ``max_kinds`` combinations, the least varied first.

    The guess is made from some rows. It decides only how rows are laid out, and ``numbered_kinds`` counts all of them.
    """
    columns = [c for c, kind in feed.dtypes if kind in ("string", "date") and c != "hcp_id"]
    if not columns:
        return []
    values = feed.select(*columns).limit(10_000).agg(*[F.approx_count_distinct(F.struct(c)).alias(c) for c in columns]).first()  # a struct, so that null counts
    found, kinds = [], 1
    for c in sorted(columns, key=lambda c: values[c]):
        kinds *= max(values[c], 1)
        if kinds > max_kinds:
            break
        found.append(c)
    return found


def numbered_kinds(feed: DataFrame, max_kinds: int = MAX_KINDS, columns: list[str] | None = None) -> DataFrame | None:
    """Each combination of ``columns`` as ``_texts``, with a number as ``_kind``; by default, of the texts but prescriber and product.

    None if there are more than ``max_kinds``. The numbers follow the order of the
    combinations, so computing them again gives the same.
    """
    if columns is None:
        columns = [c for c, kind in feed.dtypes if kind == "string" and c not in ("hcp_id", "internal_product_code")]
    if not columns:
        return None
    found = feed.select(F.struct(*columns).alias("_texts")).distinct().limit(max_kinds + 1)
    kinds = materialize(found.select("_texts", F.row_number().over(W.orderBy("_texts")).alias("_kind")))
    return kinds if has_at_most(kinds, max_kinds) else None


def _by_kind(feed: DataFrame, kinds: DataFrame) -> DataFrame:
    """``feed`` with its number from ``numbered_kinds`` in place of the texts. Equal nulls match within a struct."""
    columns = kinds.schema["_texts"].dataType.names
    return feed.join(F.broadcast(kinds), F.struct(*[feed[c] for c in columns]) == kinds["_texts"]).drop("_texts", *columns)


#: A byte that no text holds, between the parts of a key, and one that stands for a missing part.
_BETWEEN, _MISSING = b"\xff", b"\xfe"


def _by_entity(df: DataFrame) -> DataFrame:
    """``df`` with prescriber and product in one key, which is never null, so that equal nulls match. The product stays as well."""
    part = lambda c: F.coalesce(c, F.lit(_MISSING))
    entity = F.concat(part(F.encode("internal_product_code", "UTF-8")), F.lit(_BETWEEN), part(packed_id("hcp_id")))
    texts_first = sorted(df.dtypes, key=lambda c: c[1] != "string")  # repeated texts side by side compress better
    return df.select(entity.alias("_entity"), *[c for c, _ in texts_first if c != "hcp_id"])


def _prescriber(product: Column) -> Column:
    """The prescriber in the key of ``_by_entity``."""
    start = F.coalesce(F.octet_length(product), F.lit(len(_MISSING))) + len(_BETWEEN) + 1
    packed = F.substring("_entity", start, F.length("_entity"))
    return F.when(packed != F.lit(_MISSING), unpacked_id(packed))


def place_entities(feed: DataFrame, geo_map: DataFrame, rules: Rules = DEFAULT_RULES, keep_unplaced: bool = False,
                   distinct: bool = False) -> DataFrame:
    """The rows of ``map_entity_to_geo``, by a join that one large prescriber does not slow down.

    With ``keep_unplaced``, rows without a geo stay, with a null one: once for each
    crosswalk row without a geo, or once if there is none. With ``distinct``, full
    repeats in ``feed`` count once.

    A crosswalk of at most ``broadcast_max_rows`` rows is broadcast. With a larger
    one, both sides are shuffled once, and the crosswalk, which lists a prescriber
    a few times at most, is hashed. The feed's dates and other texts, which repeat,
    travel as one number, except for columns that would make more than
    ``MAX_KINDS`` combinations. Adaptive execution splits the feed rows of a
    large prescriber over several tasks. Repeats are dropped within the same
    shuffle, which keeps each prescriber's rows together; use ``distinct`` for
    feeds in which one prescriber has few different rows, such as calls.
    """
    placed, how = (geo_map, "left") if keep_unplaced else (geo_map.where(F.col(GEO).isNotNull()), "inner")
    source = _SOURCES[geo_map]() if geo_map in _SOURCES else None
    if has_at_most(geo_map if source is None else source, rules.broadcast_max_rows):
        return _join_entity(feed.distinct() if distinct else feed, F.broadcast(placed), how)
    columns = repeated_columns(feed)
    while (kinds := numbered_kinds(feed, columns=columns)) is None and columns:
        columns.pop()
    rows = _by_entity(feed)
    if kinds is not None:
        rows = _by_kind(rows, kinds)
    if distinct:
        rows = rows.repartition("_entity").distinct()
    joined = rows.join(_by_entity(placed).select("_entity", GEO).hint("shuffle_hash"), "_entity", how)
    parts = {}
    if kinds is not None:
        joined = joined.join(F.broadcast(kinds), "_kind")
        parts = {c: F.col(f"_texts.{c}") for c in kinds.schema["_texts"].dataType.names}
    parts["hcp_id"] = _prescriber(parts.get("internal_product_code", F.col("internal_product_code")))
    return joined.select(*[parts.get(c, F.col(c)).alias(c) for c in feed.columns], GEO)


def map_market_to_geo(feed: DataFrame, market_geo_map: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Fan each market-level row out to the geos of its market.

    Left join on (market code, product), nulls matching nulls. The market code
    moves to ``dma``, the geo becomes ``internal_geo_code``, and the prescriber
    counts that weight GRP are kept. Unmatched rows stay once with a null geo.
    """
    m = broadcast_if_small(
        market_geo_map.select(
            F.col(GEO).alias("_m_code"),
            F.col("internal_product_code").alias("_m_product"),
            F.col("sub_national_code").alias("_m_geo"),
            CELL_COUNT,
            GEO_COUNT,
        ),
        rules.broadcast_max_rows,
        rows_of=market_geo_map,
    )
    cond = feed[GEO].eqNullSafe(m["_m_code"]) & feed["internal_product_code"].eqNullSafe(m["_m_product"])
    others = [c for c in feed.columns if c != GEO]
    return feed.join(m, cond, "left").select(
        F.col(GEO).alias("dma"),
        F.col("_m_geo").alias(GEO),
        *others,
        CELL_COUNT,
        GEO_COUNT,
    )


# --- value rules -----------------------------------------------------------------


def split_evenly(df: DataFrame, parts: int = DEFAULT_RULES.split_parts) -> DataFrame:
    """``value`` divided by the assumed number of potential tiers per market."""
    return df.withColumn("value", F.col("value") / F.lit(float(parts)))


def population_weight() -> Column:
    """Share of a geo's prescribers that sit in the market-geo cell; null for an empty geo."""
    return ratio(F.col(CELL_COUNT), F.col(GEO_COUNT))


def weight_by_population(df: DataFrame) -> DataFrame:
    """GRP times the cell's share of the geo's prescribers (a weighted mean once summed)."""
    return df.withColumn("value", F.col("value") * population_weight())


def unit_rule_frame(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row describing the units of ``df`` and the one rule they select.

    ``halve`` if every unit is a split unit, ``weight`` if every unit is the
    weight unit, ``none`` otherwise; any null unit selects ``none``.
    """
    unit = F.col("unit")
    has_null = F.coalesce(F.bool_or(unit.isNull()), F.lit(False))
    all_split = F.coalesce(F.bool_and(F.coalesce(unit.isin(*rules.split_units), F.lit(False))), F.lit(True))
    all_weight = F.coalesce(F.bool_and(F.coalesce(unit == F.lit(rules.weight_unit), F.lit(False))), F.lit(True))
    return (
        df.select("unit")
        .agg(
            F.sort_array(F.collect_set(unit)).alias("units"),
            has_null.alias("has_null_unit"),
            all_split.alias("_all_split"),
            all_weight.alias("_all_weight"),
        )
        .select(
            "units",
            "has_null_unit",
            F.when(F.col("has_null_unit"), F.lit(RULE_NONE))
            .when(F.col("_all_split"), F.lit(RULE_HALVE))
            .when(F.col("_all_weight"), F.lit(RULE_WEIGHT))
            .otherwise(F.lit(RULE_NONE))
            .alias("rule"),
        )
    )


def _with_rule(df: DataFrame, rules: Rules, profile_of: DataFrame | None = None) -> DataFrame:
    profile = unit_rule_frame(df if profile_of is None else profile_of, rules).select(F.col("rule").alias("_rule"))
    return df.crossJoin(one_row(profile))


# --- roll-ups ----------------------------------------------------------------------


def rollup_touchpoints(df: DataFrame) -> DataFrame:
    """``value`` summed at touchpoint-fact grain; rows with an incomplete key are dropped."""
    return (
        df.where(_all_not_null(TOUCHPOINT_KEYS))
        .groupBy(*TOUCHPOINT_KEYS)
        .agg(total("value").alias("value"))
    )


# --- composite harmonization ------------------------------------------------------


def _entity_columns(feed: DataFrame, keys: tuple[str, ...], measures: tuple[str, ...]) -> DataFrame:
    return feed.select("hcp_id", *[k for k in keys if k != GEO], *measures)


def _summed(mapped: DataFrame, keys: tuple[str, ...], measures: tuple[str, ...]) -> DataFrame:
    return mapped.groupBy(*keys).agg(*[exact_sum(m).alias(m) for m in measures])


def observe_lost_volume(mapped: DataFrame, observation: Observation, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """``mapped`` as it is, with the volume of each channel type, and what has no geo of it, counted as it passes.

    The figures, such as ``total_nbrx`` and ``lost_nbrx``, are in ``observation``
    once an action has run. They need no scan of their own.
    """
    figures = []
    for token in (rules.cbrx_token, rules.nbrx_token):
        volume = F.when(F.col("channel_code").contains(token), nan_to_null("volume"))
        figures += [F.sum(volume).alias(f"total_{token}"), F.sum(F.when(F.col(GEO).isNull(), volume)).alias(f"lost_{token}")]
    return mapped.observe(observation, *figures)


def split_unit_presence(feeds: dict[str, DataFrame], rules: Rules = DEFAULT_RULES) -> dict[str, bool]:
    """Per feed, whether any row carries a split unit; one job reading only the unit columns."""
    hit = F.coalesce(F.col("unit").isin(*rules.split_units), F.lit(False))
    parts = [df.select(F.lit(name).alias("feed"), hit.alias("hit")) for name, df in feeds.items()]
    stacked = reduce(lambda a, b: a.unionByName(b), parts)
    found = {r["feed"]: bool(r["hit"]) for r in stacked.groupBy("feed").agg(F.bool_or("hit").alias("hit")).collect()}
    return {name: found.get(name, False) for name in feeds}


def harmonize_entity_touchpoints(feed: DataFrame, geo_map: DataFrame, rules: Rules = DEFAULT_RULES,
                                 has_split_unit: bool | None = None) -> DataFrame:
    """A prescriber-level activity feed summed at touchpoint-fact grain by geo.

    The unit rule is judged over every placed row, including rows whose other
    keys are null; only ``halve`` can apply, since prescriber feeds carry no
    prescriber counts. A feed without any split unit cannot select ``halve``,
    which one scan of its unit column settles, and is summed in a single pass.
    Otherwise the geo-level roll-up, which is small, is materialized once and
    the rule is read from it, so the feed is still scanned and shuffled once.
    ``has_split_unit`` passes that answer when it is already known.
    """
    if has_split_unit is None:
        has_split_unit = split_unit_presence({"feed": feed}, rules)["feed"]
    columns = _entity_columns(feed, TOUCHPOINT_KEYS, ("value",))
    return rollup_placed(place_entities(columns, geo_map, rules), has_split_unit, rules)


def rollup_placed(placed: DataFrame, has_split_unit: bool, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The sums of ``harmonize_entity_touchpoints`` over rows that have their geo."""
    # a flag per group, not a filter on its keys, which would make a second deduplication of a feed that is read twice
    complete = F.bool_and(_all_not_null(TOUCHPOINT_KEYS)).alias("complete")
    grouped = placed.groupBy(*TOUCHPOINT_KEYS).agg(exact_sum("value").alias("value"), complete)
    value = F.coalesce(F.col("value"), F.lit(0.0))
    if not has_split_unit:
        return grouped.where("complete").select(*TOUCHPOINT_KEYS, value.alias("value"))
    ruled = _with_rule(materialize(grouped), rules)
    value = F.when(F.col("_rule") == RULE_HALVE, value / F.lit(float(rules.split_parts))).otherwise(value)
    return ruled.where("complete").select(*TOUCHPOINT_KEYS, value.alias("value"))


def harmonize_entity_sell_out(feed: DataFrame, geo_map: DataFrame, rules: Rules = DEFAULT_RULES,
                              observation: Observation | None = None) -> DataFrame:
    """A prescriber-level sell-out feed: value and volume summed at sell-out grain by geo.

    With an ``observation``, the volume that finds no geo is counted before its rows are dropped.
    """
    measures = ("value", "volume")
    mapped = place_entities(_entity_columns(feed, SELL_OUT_KEYS, measures), geo_map, rules, observation is not None)
    if observation is not None:
        mapped = observe_lost_volume(mapped, observation, rules)
    return _summed(mapped.where(_all_not_null(SELL_OUT_KEYS)), SELL_OUT_KEYS, measures).select(
        *SELL_OUT_KEYS,
        F.coalesce(F.col("value"), F.lit(0.0)).alias("value"),
        F.coalesce(F.col("volume"), F.lit(0.0)).alias("volume"),
    )


def valued_market_rows(feed: DataFrame, market_geo_map: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Market rows fanned out to geo with the feed's unit rule applied to ``value``.

    The feed's units decide the rule; the left join keeps every feed row, so
    they are the units of the mapped table.
    """
    mapped = map_market_to_geo(feed, market_geo_map, rules)
    ruled = _with_rule(mapped, rules, profile_of=feed)
    value = nan_to_null("value")
    value = (
        F.when(F.col("_rule") == RULE_HALVE, value / F.lit(float(rules.split_parts)))
        .when(F.col("_rule") == RULE_WEIGHT, value * population_weight())
        .otherwise(value)
    )
    return ruled.withColumn("value", value).drop("_rule")


def harmonize_market_touchpoints(feed: DataFrame, market_geo_map: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """A market-level activity feed summed at touchpoint-fact grain by geo.

    Rows of markets no crosswalk knows keep a null geo and drop out here.
    """
    return rollup_touchpoints(valued_market_rows(feed, market_geo_map, rules))

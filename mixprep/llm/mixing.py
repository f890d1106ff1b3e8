"""Mixing sources to target weights by systematic sampling.

Within a source, documents stand in a line and each adds its expected number of
copies to a running sum. With one random offset for the source, a document is
taken once for every whole number that its stretch of the sum crosses. Since
the line runs through the document sizes, the words taken come near the target.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from mixprep.llm.tables import stored

WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixSettings:
    """Sources, in order of their names with null last, get the ``weights`` in turn.

    The mix has ``volume`` times the words of all documents, and no source gives
    more than ``most_repeats`` times its own; the excess goes to the others.
    ``shares`` splits each size of a source, so that no task holds all of it.
    """

    weights: tuple[float, ...] = (3.0, 1.0, 2.0)
    volume: float = 1.5
    most_repeats: int = 2
    shares: int = 256
    seed: int = 11


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, settings: MixSettings) -> DataFrame:
    """``sizes`` (a row for each source with its ``source_size``) with the words that the mix wants of each as ``target``.

    Targets are in proportion to the weights, up to the sources' limits. In
    order of limit per weight, the level at which the rest would be shared out
    rises while limits are met and falls after; so its maximum is the one that holds.
    """
    weights = F.array(*map(F.lit, settings.weights))
    by_name = W.orderBy(F.col("source").isNull(), "source")
    weighed = sizes.withColumn("weight", F.element_at(weights, F.pmod(F.row_number().over(by_name) - 1, F.lit(len(settings.weights))) + 1))
    limit = F.col("source_size") * settings.most_repeats
    by_limit = W.orderBy(limit / F.col("weight"), F.col("source").isNull(), "source")
    before = F.coalesce(F.sum(limit).over(by_limit.rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    left = F.sum("weight").over(by_limit.rowsBetween(0, W.unboundedFollowing))
    everything = W.partitionBy()
    level = (F.sum("source_size").over(everything) * settings.volume - before) / left
    leveled = weighed.withColumn("level", level)
    return leveled.select("source", "source_size", F.least(limit.cast("double"), F.col("weight") * F.max("level").over(everything)).alias("target"))


def plan_mix(docs: DataFrame, settings: MixSettings = MixSettings()) -> DataFrame:
    """Each row of ``docs`` as the struct ``row``, with ``size``, ``source_size``, ``target`` and the ``copies`` that the mix takes.

    Null texts have no words. Null is a source of its own. Reruns give the same copies.
    """
    source = F.col("row.source")
    size_class = F.floor(F.log2(F.col("size") + 1) * 4).cast("int")
    sized = docs.select(F.struct("*").alias("row"), word_count(F.col("text")).alias("size")).select(
        "row",
        "size",
        F.when(source.isNull(), "").otherwise(F.concat(F.lit("="), source)).alias("line"),
        size_class.alias("size_class"),
        F.pmod(F.xxhash64(F.lit(settings.seed), F.col("row.doc_id")), F.lit(settings.shares)).alias("share"),
    )
    block = ["line", "size_class", "share"]
    blocks = stored(sized.groupBy(*block).agg(F.first("row.source").alias("source"), F.count("*").alias("rows"), F.sum("size").alias("words")), "mix-blocks")
    targets = source_targets(blocks.groupBy("line").agg(F.first("source").alias("source"), F.sum("words").alias("source_size")).drop("line"), settings)
    ahead = F.sum("rows").over(W.partitionBy("line").orderBy("size_class", "share")) - F.col("rows")
    offset = F.pmod(F.xxhash64(F.lit(settings.seed), "line"), F.lit(1 << 20)) / float(1 << 20)
    line = F.when(F.col("source").isNull(), "").otherwise(F.concat(F.lit("="), "source"))
    starts = blocks.select(*block, ahead.alias("ahead")).join(targets.withColumn("line", line).drop("source"), "line").withColumn("offset", offset)
    order = W.partitionBy(*block).orderBy("size", "row.doc_id", F.xxhash64("row.text"))
    placed = sized.withColumn("place", F.row_number().over(order)).join(starts, block)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    end = F.col("ahead") + F.col("place")
    crossed = F.floor(end * rate + F.col("offset")) - F.floor((end - 1) * rate + F.col("offset"))
    return placed.select("row", "size", "source_size", "target", F.least(crossed, F.lit(settings.most_repeats)).cast("int").alias("copies"))


def mix(docs: DataFrame, settings: MixSettings = MixSettings()) -> DataFrame:
    """The mixed documents: rows of ``docs``, each as often as the mix takes it."""
    return plan_mix(docs, settings).where("copies > 0").select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*")

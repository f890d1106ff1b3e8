"""Exact copies, found through an extendible-hash index on shared files.

A text's slot is the hash of its characters without white space. The directory
maps the leading bits of a slot to a bucket; it is doubled, which splits
overfull buckets, until each fits one task. Texts are dealt out by key range,
so each task owns some buckets: it chains the texts that share a slot, compares
their bytes, and writes its part of the index to the shared folder.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mixprep.llm.tables import stored

WHITE_SPACE = " \t\n\x0b\f\r"


@dataclass(frozen=True)
class IndexSettings:
    """A bucket is split beyond ``bucket_slots`` slots.

    Slots with over one in ``hot_share`` of all rows are shared by several tasks; at most ``hot_share`` slots can be so.
    """

    bucket_slots: int = 20_000
    hot_share: int = 1_000


def directory(slots: DataFrame, n_slots: int, settings: IndexSettings) -> tuple[int, DataFrame]:
    """The directory's depth in bits, and its entries: each ``cell`` of that many leading bits with its ``bucket``.

    A bucket is named by its first cell. A cell's bucket has the fewest leading
    bits, from none on, that leave it no more than ``bucket_slots`` slots.
    """
    depth = max(1, ceil(log2(max(2, n_slots / settings.bucket_slots))) + 3)
    cells = slots.groupBy(_cell(depth).alias("cell")).agg(F.count("*").alias("n"))
    doubled = cells.select("cell", "n", F.explode(F.sequence(F.lit(0), F.lit(depth))).alias("bits"))
    first = F.shiftleft(F.expr(f"shiftright(cell, {depth} - bits)"), 0).alias("prefix")
    loads = doubled.select("cell", "n", "bits", first)
    full = loads.groupBy("bits", "prefix").agg(F.sum("n").alias("load"))
    fits = (F.col("load") <= settings.bucket_slots) | (F.col("bits") == depth)
    chosen = loads.join(full, ["bits", "prefix"]).where(fits).groupBy("cell").agg(F.min("bits").alias("bits"))
    return depth, chosen.select("cell", F.expr(f"shiftleft(shiftright(cell, {depth} - bits), {depth} - bits)").alias("bucket"))


def _cell(depth: int) -> Column:
    return F.shiftrightunsigned("slot", 64 - depth)


def find_exact_copies(docs: DataFrame, settings: IndexSettings = IndexSettings()) -> DataFrame:
    """Every row's ``doc_id``, the ``keep_id`` and ``group_size`` of the texts equal to it, ``kept``, and ``text_sha256``.

    Texts are equal when they are so without ASCII white space; null counts as
    empty. The row with the most characters stays, then the one with the
    smallest id, null last. Rows that repeat the kept id and length stay with it.
    """
    bare = F.translate(F.coalesce("text", F.lit("")), WHITE_SPACE, "")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.length("text"), F.lit(0)).alias("points"), bare.alias("bare"))
    texts = texts.withColumn("slot", F.xxhash64("bare"))
    slots = stored(texts.groupBy("slot").agg(F.count("*").alias("n")), "copy-slots")
    n_slots, n_rows = slots.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    depth, entries = directory(slots, n_slots, settings)
    most = max(1, n_rows // settings.hot_share)
    hot = slots.where(F.col("n") > most).select("slot", F.ceil(F.col("n") / most).alias("parts"))
    owned = (
        texts.withColumn("cell", _cell(depth))
        .join(F.broadcast(entries), "cell")  # some 8 entries for every full bucket
        .join(F.broadcast(hot), "slot", "left")
        .withColumn("part", F.pmod(F.xxhash64("doc_id"), F.coalesce("parts", F.lit(1))))
        .repartitionByRange("bucket", "slot", "part")
    )
    best = F.min(F.struct((-F.col("points")).alias("shorter"), F.col("doc_id").isNull().alias("unnamed"), "doc_id"))
    chained = owned.groupBy("bucket", "slot", "part", "bare").agg(best.alias("best"), F.count("*").alias("n"))
    index = stored(chained.select("bucket", "slot", F.sha2("bare", 256).alias("text_sha256"), "best", "n"), "copy-index")
    groups = index.groupBy("slot", "text_sha256").agg(F.min("best").alias("best"), F.sum("n").alias("group_size"))
    named = texts.select("doc_id", "points", "slot", F.sha2("bare", 256).alias("text_sha256"))
    kept = F.col("doc_id").eqNullSafe(F.col("best.doc_id")) & (F.col("points") == -F.col("best.shorter"))
    return named.join(groups, ["slot", "text_sha256"]).select("doc_id", F.col("best.doc_id").alias("keep_id"), "group_size", kept.alias("kept"), "text_sha256")

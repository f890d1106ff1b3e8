"""Benchmark items inside documents, by size-partitioned MinHash containment search.

Items are grouped by size. Each has a sketch: its shingles with the smallest
hashes, one more than an item of its group may lack and still count as
contained. So a document that contains an item holds part of its sketch, however
long the document is, and none is missed. Exact containment then decides.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mixprep.execution import broadcast_if_small, has_at_most
from mixprep.llm.tables import stored


@dataclass(frozen=True)
class ContainmentSettings:
    """An item is contained if a document has ``percent`` of its distinct runs of ``shingle_words`` words.

    Items of fewer than ``least_words`` words are not looked for: a single common word would be found in most documents.
    Tables of item shingles are broadcast up to ``broadcast_rows`` rows of 16 bytes, and joined by shuffle beyond;
    so are the keys of candidate texts, up to ``broadcast_keys`` of 32 bytes.
    """

    shingle_words: int = 5
    percent: int = 80
    least_words: int = 1
    broadcast_rows: int = 2_000_000
    broadcast_keys: int = 200_000


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def shingle_hashes(text: Column, size: int, shorter: Sequence[int] = ()) -> Column:
    """Distinct hashes of all runs of ``size`` words, by letters and digits in lower case.

    Fewer words count as one run; without words the array is empty. Runs of the ``shorter`` sizes are added.
    """
    starts = lambda w, n: F.sequence(F.lit(1), F.greatest(F.size(w) - n + 1, F.lit(1)))
    runs = lambda w, n: F.transform(starts(w, n), lambda i: F.xxhash64(F.slice(w, i, n)))
    every = lambda w: F.concat(*[runs(w, n) for n in (size, *shorter)])
    made = F.transform(F.array(_words(text)), lambda w: F.when(F.size(w) > 0, F.array_distinct(every(w))).otherwise(F.array().cast("array<bigint>")))
    return F.element_at(made, 1)


def find_contained(docs: DataFrame, items: DataFrame, settings: ContainmentSettings = ContainmentSettings()) -> DataFrame:
    """Pairs of a text, as ``text_key``, and the ``item_id`` it contains, with ``n_shingles`` of the item and ``n_found``.

    Equal texts share a key, see :func:`text_key`. Null and empty texts contain nothing, and such items are nowhere contained.
    An item of fewer words than a run has is one run of its own length, and looked for as such.
    """
    n_words = F.size(_words(F.col("text")))
    items = items.where(n_words >= settings.least_words)
    shorter = sorted(r.n for r in items.select(n_words.alias("n")).where(F.col("n").between(1, settings.shingle_words - 1)).distinct().collect())
    sized = items.select("item_id", shingle_hashes(F.col("text"), settings.shingle_words).alias("hashes")).where(F.size("hashes") > 0)
    sized = sized.withColumn("n_shingles", F.size("hashes"))
    largest = F.pow(F.lit(2), F.ceil(F.log2("n_shingles")))
    enough = F.floor(largest * (100 - settings.percent) / 100).cast("int") + 1
    sketches = sized.select("item_id", F.explode(F.slice(F.array_sort("hashes"), F.lit(1), enough)).alias("hash"))
    texts = docs.select(text_key().alias("text_key"), "text")
    runs = lambda df: df.select("text_key", F.explode(shingle_hashes(F.col("text"), settings.shingle_words, shorter)).alias("hash"))
    found = runs(texts).join(broadcast_if_small(sketches, settings.broadcast_rows), "hash").select("text_key", "item_id").distinct()
    candidates = stored(found, "contained-candidates")
    shingles = sized.select("item_id", "n_shingles", F.explode("hashes").alias("hash"))
    searched = runs(texts.join(_broadcast_or_merge(candidates.select("text_key").distinct(), settings), "text_key", "left_semi"))
    counted = (
        searched.join(broadcast_if_small(shingles, settings.broadcast_rows), "hash")
        .groupBy("text_key", "item_id", "n_shingles")
        .agg(F.count_distinct("hash").alias("n_found"))
    )
    return counted.where(F.col("n_found") * 100 >= F.col("n_shingles") * settings.percent).join(candidates, ["text_key", "item_id"], "left_semi")


def _broadcast_or_merge(keys: DataFrame, settings: ContainmentSettings) -> DataFrame:
    return F.broadcast(keys) if has_at_most(keys, settings.broadcast_keys) else keys.hint("merge")


def text_key() -> Column:
    """What names a text, whatever the ids of the rows that hold it."""
    return F.md5(F.coalesce("text", F.lit("")))


def contaminated_documents(docs: DataFrame, items: DataFrame, settings: ContainmentSettings = ContainmentSettings()) -> DataFrame:
    """A row for each document and benchmark item it contains: ``doc_id``, ``item_id``, ``n_shingles``, ``n_found``."""
    found = find_contained(docs, items, settings)
    return docs.select("doc_id", text_key().alias("text_key")).join(found, "text_key").select("doc_id", "item_id", "n_shingles", "n_found")


def remove_contaminated(docs: DataFrame, items: DataFrame, settings: ContainmentSettings = ContainmentSettings()) -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item."""
    found = stored(find_contained(docs, items, settings).select("text_key").distinct(), "contained-texts")
    rows = docs.select(F.struct("*").alias("row"), text_key().alias("text_key"))
    return rows.join(_broadcast_or_merge(found, settings), "text_key", "left_anti").select("row.*")

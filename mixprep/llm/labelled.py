"""Choosing the labelled documents that a classifier learns from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column | str) -> Column:
    """Whether a document is kept for evaluation: crc32 of its id, as text, leaves 2 when divided by 4. Null ids are not held out."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """All rows of ``df`` up to about ``max_rows``, else an even sample of that expected size, chosen by ``doc_id``."""
    share = max_rows / max(df.count(), 1)
    if share >= 1:
        return df
    steps = 1 << 30
    return df.where(F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(steps)) < int(share * steps))


def sample_of_each(df: DataFrame, group: str, max_rows: int, least: int) -> DataFrame:
    """Like :func:`bounded_sample`, but with about ``least`` rows of each value of ``group``, or all where there are fewer."""
    sizes = df.groupBy(group).agg(F.count("*").alias("rows_of_group"))
    share = F.greatest(F.lit(max_rows / max(df.count(), 1)), least / F.col("rows_of_group"))
    steps = 1 << 30
    chosen = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(steps)) < share * steps
    return df.join(F.broadcast(sizes), group).where(chosen).select(df.columns)


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """``text`` and ``label`` (0 or 1) of at most about ``max_rows`` labelled documents that are not held out.

    Ids with contradicting labels take the larger one. The sampled ids are
    bounded by ``max_rows``, so they are broadcast and no text is shuffled.
    """
    known = (
        labels.select("doc_id", F.col(label).cast("int").alias("label"))
        .where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1) & ~held_out("doc_id"))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    chosen = bounded_sample(known, max_rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")

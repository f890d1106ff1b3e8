"""The operators of this package applied to whole tables: each function takes the session and a folder of Parquet tables."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mixprep.llm.collocations import collocations
from mixprep.llm.contamination import contaminated_documents
from mixprep.llm.exact_copies import find_exact_copies
from mixprep.llm.language import identify_language
from mixprep.llm.mixing import plan_mix
from mixprep.llm.near_copies import group_near_copies
from mixprep.llm.packing import pack_documents
from mixprep.llm.quality import classify_quality
from mixprep.llm.repeated_lines import find_repeated_lines
from mixprep.llm.repeated_passages import remove_repeated_passages
from mixprep.llm.top_products import top_products
from mixprep.llm.toxicity import classify_toxicity
from mixprep.llm.vectors import finite
from mixprep.llm.whitening import fit_whitening, whiten


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The chance that each document is toxic, learnt from ``labels``."""
    return classify_toxicity(_table(spark, root, "documents"), _table(spark, root, "labels"))


def document_language(spark: SparkSession, root: str) -> DataFrame:
    """The main language of each document, learnt from the documents that state one."""
    return identify_language(_table(spark, root, "documents"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The chance that each document is of good quality, learnt from ``labels``."""
    return classify_quality(_table(spark, root, "documents"), _table(spark, root, "labels"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """The words that a weighted mix of all sources takes of each document."""
    plan = plan_mix(_table(spark, root, "documents").select("doc_id", "source", "text"))
    return plan.select("row.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """The group of equal texts of each document, and the one of them that stays."""
    return find_exact_copies(_table(spark, root, "documents"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """The benchmark items that each document contains."""
    return contaminated_documents(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def packed_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """All documents as packed rows of token ids; the vocabulary lies in the folder that ``TOKENIZER_DIR`` names."""
    return pack_documents(_table(spark, root, "documents"), Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without passages that came before, as counts and a hash."""
    return remove_repeated_passages(_table(spark, root, "documents")).drop("kept")


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return group_near_copies(_table(spark, root, "documents"))


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """The lines of each document that came before, up to small edits."""
    return find_repeated_lines(_table(spark, root, "documents"))


#: Steps that a unit of an embedding's entries is divided into, and what is added so that whole entries are positive.
STEPS, OFFSET = 64, 1_000_000
#: Larger entries than this many steps count as this many.
_MOST_STEPS = float(1 << 40)


def _in_steps(embedding: Column | str, offset: int = 0) -> Column:
    """Each entry of an embedding as a whole number of steps, rounded down."""
    steps = lambda c: F.greatest(F.least(F.floor(c.cast("double") * STEPS).cast("double"), F.lit(_MOST_STEPS)), F.lit(-_MOST_STEPS))
    return F.transform(embedding, lambda c: steps(c).cast("long") + offset)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every usable embedding's part along the 32 components of greatest variance, a row for each.

    ``deviation`` is the exact squared distance from the mean, times the number of rows squared; null where a long can't hold it.
    """
    embeddings = _table(spark, root, "embeddings").where(finite("embedding"))
    rows = embeddings.select("vec_id", _in_steps("embedding", OFFSET).alias("steps"))
    fit = fit_whitening(rows, "steps")
    if fit is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    from_mean = F.zip_with("steps", F.array(*map(F.lit, fit.sums)), lambda x, s: F.try_subtract(F.try_multiply(x, F.lit(fit.rows).cast("long")), s))
    deviation = F.aggregate(from_mean, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    explained = F.array(*map(F.lit, fit.explained)).cast("array<double>")
    parts = whiten(rows, "steps", fit).select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
    return parts.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(fit.rows).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(fit.error).cast("double").alias("identity_error"),
    )


def top_similar_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 embeddings with the greatest inner product for every twentieth one."""
    vectors = _table(spark, root, "embeddings").where(finite("embedding")).select("vec_id", _in_steps("embedding").alias("vector"))
    return top_products(vectors.where(F.col("vec_id") % 20 == 0), vectors)


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest phrases of two to four words in each language."""
    return collocations(_table(spark, root, "documents"))

"""From raw documents to packed training rows.

Each stage takes the session, the documents that the stage before kept, and the
folder of the input tables. Its result is written to the shared folder and read
back for the next. All stages but the last return documents with their columns.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from mixprep.llm.contamination import ContainmentSettings, remove_contaminated
from mixprep.llm.language import keep_known_languages
from mixprep.llm.mixing import mix
from mixprep.llm.near_copies import drop_near_copies
from mixprep.llm.packing import pack_documents
from mixprep.llm.tables import stored


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with letters in which one language has at least half of the words."""
    return keep_known_languages(docs)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_copies(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item of five words or more."""
    return remove_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), ContainmentSettings(least_words=5))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the weights of their sources ask for."""
    return mix(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rows of token ids, by the vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return pack_documents(docs, Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("known language", known_language),
    ("near copies", one_of_near_copies),
    ("benchmark decontamination", without_benchmark),
    ("source mix", mixed_sources),
    ("token packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in turn, applied to the table ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

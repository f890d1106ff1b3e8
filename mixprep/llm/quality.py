"""Document quality: logistic regression over hashed word n-grams, learnt by follow-the-regularised-leader updates."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixprep.llm.labelled import held_out, labelled_texts
from mixprep.llm.words import CLASSES, DIGIT, LETTER, Chunk, mixed, text_chunks
from mixprep.llm.workers import map_batches


@dataclass(frozen=True)
class QualitySettings:
    """``max_training_rows`` bounds the labelled sample; ``bits`` sets the size of the weight table."""

    max_training_rows: int = 12_000
    bits: int = 20
    epochs: int = 4
    rate: float = 1.0
    l1: float = 0.01
    l2: float = 0.05
    keep_from: float = 0.7


#: Digits count as letters, so a token is a run of word characters or of punctuation.
_TOKENS = np.where(CLASSES == DIGIT, LETTER, CLASSES).astype(np.uint8)


def features(chunk: Chunk, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed unigrams and bigrams of every text, in text order, and where each text's begin.

    A bigram of one token twice hashes alike for every token, so stuttering text is one feature.
    """
    start, end = chunk.runs(_TOKENS)
    one = chunk.hashes(start, end)
    before = np.concatenate([np.zeros(1, np.uint64), one[:-1]])
    first = chunk.per_text(start)
    before[first[:-1][first[:-1] < len(one)]] = 0
    two = np.where(one == before, np.uint64(1), mixed(one + before * np.uint64(3)))
    out = np.stack([one, two], axis=1).reshape(-1) >> np.uint64(64 - bits)
    return out.astype(np.int64), first * 2


def _sparse(index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found, counts = np.unique(index, return_counts=True)
    return found, np.sqrt(counts / max(len(index), 1))


def _examples(bits: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = []
            for chunk in text_chunks(batch["text"], fold_case=False):
                index, first = features(chunk, bits)
                for a, b in zip(first[:-1], first[1:], strict=True):
                    found, value = _sparse(index[a:b])
                    made.append((found.astype(np.int32).tobytes(), value.astype(np.float32).tobytes()))
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[0] for x in made], pa.binary()), pa.array([x[1] for x in made], pa.binary()), batch["label"]], ["index", "value", "label"]
            )

    return rows


def train(docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()) -> np.ndarray:
    """Weights by feature, and the intercept last. Without labelled rows all are zero."""
    sample = labelled_texts(docs, labels, "quality", settings.max_training_rows)
    rows = map_batches(sample, _examples(settings.bits), "index binary, value binary, label int").toArrow()
    n = 1 << settings.bits
    z, squares, weights = np.zeros(n + 1), np.zeros(n + 1), np.zeros(n + 1, np.float32)
    examples = [
        (np.append(np.frombuffer(i, np.int32), n), np.append(np.frombuffer(v, np.float32), 1), y)
        for i, v, y in zip(rows["index"].to_pylist(), rows["value"].to_pylist(), rows["label"].to_pylist(), strict=True)
    ]
    examples.sort(key=lambda x: (len(x[0]), x[0].tobytes(), x[2]))
    order = np.random.default_rng(17)
    for _ in range(settings.epochs):
        for k in order.permutation(len(examples)):
            i, x, y = examples[k]
            w = _leader(z[i], squares[i], settings)
            gradient = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - y) * x
            grown = squares[i] + gradient**2
            z[i] += gradient - (np.sqrt(grown) - np.sqrt(squares[i])) / settings.rate * w
            squares[i] = grown
    weights[:] = _leader(z, squares, settings)
    return weights


def _leader(z: np.ndarray, squares: np.ndarray, settings: QualitySettings) -> np.ndarray:
    """The regularised minimiser over all gradients so far."""
    pulled = np.sign(z) * np.maximum(np.abs(z) - settings.l1, 0)
    return -pulled / ((1 + np.sqrt(squares)) / settings.rate + settings.l2)


def score(docs: DataFrame, weights: np.ndarray, settings: QualitySettings = QualitySettings()) -> DataFrame:
    """``docs`` ids with ``score``, the chance of good quality, from the whole text.

    Null texts count as empty; these get the score of the intercept. Repeated rows stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = shared.value
        for batch in batches:
            out = [np.zeros(0)]
            for chunk in text_chunks(batch["text"], fold_case=False):
                index, first = features(chunk, settings.bits)
                n = np.diff(first)
                keys = np.repeat(np.arange(len(n)) << settings.bits, n) | index
                found, counts = np.unique(keys[w[index] != 0], return_counts=True)
                text = found >> settings.bits
                parts = w[found & ((1 << settings.bits) - 1)] * np.sqrt(counts / n[text])
                total = np.bincount(text, parts, len(n)) + w[-1]
                out.append(1 / (1 + np.exp(-np.clip(total, -30, 30))))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(np.concatenate(out))], ["doc_id", "score"])

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), scores, "doc_id long, score double")


def classify_quality(docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()) -> DataFrame:
    """Every document's ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1: good quality)."""
    scored = score(docs, train(docs, labels, settings), settings)
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= settings.keep_from).cast("int").alias("predicted"))

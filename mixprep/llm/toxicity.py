"""Toxic documents: a factorization machine over hashed terms.

Besides a weight for each term it learns a vector for each; the product of two
vectors is the weight of both terms in one document. So an insult can count
for more beside the mention of a group than the two weights add up to.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixprep.llm.labelled import held_out, labelled_texts
from mixprep.llm.words import CLASSES, DIGIT, LETTER, SPACE, Chunk, text_chunks
from mixprep.llm.workers import map_batches


@dataclass(frozen=True)
class ToxicitySettings:
    """``max_training_rows`` bounds the labelled sample.

    Only terms found in ``min_documents`` of it have weights, and only if they tell
    toxic from clean documents: alone, where the shares of both lie
    ``min_deviation`` standard errors apart, or in pairs, where documents with both
    are toxic or clean more often than the terms telling alone and chance explain,
    by ``pair_deviation`` standard errors. Only terms in ``pair_share`` of the
    documents are paired.
    """

    max_training_rows: int = 12_000
    bits: int = 18
    factors: int = 6
    epochs: int = 6
    rate: float = 0.05
    l2: float = 1e-4
    min_documents: int = 3
    min_deviation: float = 3.0
    pair_share: float = 0.02
    pair_deviation: float = 6.0
    toxic_from: float = 0.3


#: Beginnings of words, in bytes, that are terms too: insults take many endings.
STEMS = (4, 5, 6)
#: A word is a run of letters and digits.
_WORDS = np.where(CLASSES >= DIGIT, LETTER, SPACE).astype(np.uint8)


def terms(chunk: Chunk, bits: int, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed terms (words and stems) of each text, as pairs of text and term, sorted; only ``known`` ones if given."""
    start, end = chunk.runs(_WORDS)
    text = np.repeat(np.arange(len(chunk.bounds) - 1), np.diff(chunk.per_text(start))) << bits
    keys = []
    for longest in (None, *STEMS):
        index = (chunk.hashes(start, end if longest is None else np.minimum(end, start + longest)) >> np.uint64(64 - bits)).astype(np.int64)
        keys.append((text | index) if known is None else (text | index)[known[index]])
    keys = np.unique(np.concatenate(keys))
    return keys >> bits, keys & ((1 << bits) - 1)


def _examples(bits: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = []
            for chunk in text_chunks(batch["text"]):
                text, term = terms(chunk, bits)
                cuts = np.searchsorted(text, np.arange(len(chunk.bounds)))
                made += [term[a:b].astype(np.int32).tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(made, pa.binary()), batch["label"]], ["terms", "label"])

    return rows


@dataclass(frozen=True)
class Machine:
    """``vectors`` holds a row for each hashed term: its weight, then its factors."""

    bias: float
    vectors: np.ndarray
    known: np.ndarray


def train(docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()) -> Machine:
    """Learn from labelled documents; without any, every score is one half."""
    sample = labelled_texts(docs, labels, "toxic", settings.max_training_rows)
    rows = map_batches(sample, _examples(settings.bits), "terms binary, label int").toArrow()
    examples = sorted(zip(rows["terms"].to_pylist(), rows["label"].to_pylist(), strict=True))
    found = [np.frombuffer(t, np.int32) for t, _ in examples]
    n = 1 << settings.bits
    toxic = np.array([y for _, y in examples])
    known = _telling(found, toxic, n, settings)
    machine = _fit([t[known[t]] for t in found], toxic, known, settings)
    left = np.array([y - _chance(machine, t[known[t]]) for t, y in zip(found, toxic, strict=True)])
    paired = _telling_in_pairs(found, left, n, settings) & ~known
    if not paired.any():
        return machine
    known |= paired
    return _fit([t[known[t]] for t in found], toxic, known, settings)


def _chance(machine: Machine, found: np.ndarray) -> float:
    """The chance that a document with the terms ``found`` is toxic."""
    own = machine.vectors[found]
    total = own.sum(axis=0)
    raw = machine.bias + total[0] + (total[1:] @ total[1:] - np.vdot(own[:, 1:], own[:, 1:])) / 2
    return float(1 / (1 + np.exp(-np.clip(raw, -30, 30))))


def _fit(found: list[np.ndarray], toxic: np.ndarray, known: np.ndarray, settings: ToxicitySettings) -> Machine:
    """Learn weights and factors of the ``known`` terms, the only ones in ``found``."""
    random = np.random.default_rng(29)
    vectors = random.normal(0, 0.01, (len(known), settings.factors + 1)).astype(np.float32)
    vectors[:, 0] = 0
    squares = np.full_like(vectors, 1e-2)
    share = np.mean(toxic) if len(toxic) else 0.5
    bias = float(np.log((share + 1e-3) / (1 - share + 1e-3)))
    for _ in range(settings.epochs):
        for k in random.permutation(len(found)):
            t = found[k]
            own = vectors[t]
            total = own.sum(axis=0)
            raw = bias + total[0] + (total[1:] @ total[1:] - np.vdot(own[:, 1:], own[:, 1:])) / 2
            error = 1 / (1 + np.exp(-np.clip(raw, -30, 30))) - toxic[k]
            slope = total - own
            slope[:, 0] = 1
            slope = error * slope + settings.l2 * own
            squares[t] = grown = squares[t] + slope**2
            vectors[t] = own - settings.rate * slope / np.sqrt(grown)
            bias -= 0.01 * float(error)
    vectors[~known] = 0
    return Machine(bias, vectors, known)


def _telling(found: list[np.ndarray], toxic: np.ndarray, n: int, settings: ToxicitySettings) -> np.ndarray:
    """Which terms tell toxic from clean documents."""
    counts = [np.bincount(np.concatenate([np.zeros(0, np.int32), *(t for t, y in zip(found, toxic, strict=True) if y == k)]), minlength=n) for k in (0, 1)]
    of = [max(1, int(np.sum(toxic == k))) for k in (0, 1)]
    share = (counts[0] + counts[1]) / sum(of)
    error = np.sqrt(share * (1 - share) * (1 / of[0] + 1 / of[1])) + 1e-9
    return (counts[0] + counts[1] >= settings.min_documents) & (np.abs(counts[1] / of[1] - counts[0] / of[0]) >= settings.min_deviation * error)


#: Terms whose pairs are counted at once.
_BLOCK = 512


def _telling_in_pairs(found: list[np.ndarray], left: np.ndarray, n: int, settings: ToxicitySettings) -> np.ndarray:
    """Which frequent terms tell, together with another one, what is ``left`` to explain of each document's label.

    Repeated documents count once. Terms found in the same documents count as one.
    """
    telling = np.zeros(n, bool)
    once = [k for k in range(len(found)) if k == 0 or not np.array_equal(found[k], found[k - 1])]  # equal ones are neighbours
    if not once:
        return telling
    side = left[once].astype(np.float32)[:, None]
    all_terms = np.concatenate([found[k] for k in once])
    marks = np.repeat(np.random.default_rng(31).random(len(once)), [len(found[k]) for k in once])
    frequent = np.flatnonzero(np.bincount(all_terms, minlength=n) >= max(settings.min_documents, settings.pair_share * len(once)))
    _, first, same = np.unique(np.bincount(all_terms, marks, n)[frequent], return_index=True, return_inverse=True)
    place = np.full(n, -1)
    place[frequent[first]] = np.arange(len(first))
    held = np.zeros((len(once), -(-len(first) // _BLOCK) * _BLOCK // 8), np.uint8)  # a bit for each document and term
    for row, k in enumerate(once):
        has = np.zeros(held.shape[1] * 8, bool)
        has[place[found[k]][place[found[k]] >= 0]] = True
        held[row] = np.packbits(has)

    def block(at: int) -> np.ndarray:
        """The documents by the block's terms, less each term's share."""
        has = np.unpackbits(held[:, at // 8 : (at + _BLOCK) // 8], axis=1).astype(np.float32)
        return has - has.mean(axis=0)

    pairs = np.zeros(held.shape[1] * 8, bool)
    for a in range(0, len(pairs), _BLOCK):
        one = block(a) * side
        for b in range(a, len(pairs), _BLOCK):
            other = block(b)
            chance = np.sqrt((one**2).T @ other**2)
            # the last part is what Bernstein's inequality adds for few documents
            far = np.abs(one.T @ other) > settings.pair_deviation * chance + settings.pair_deviation**2 / 3
            if a == b:
                np.fill_diagonal(far, False)
            pairs[a : a + _BLOCK] |= far.any(axis=1)
            pairs[b : b + _BLOCK] |= far.any(axis=0)
    telling[frequent] = pairs[same]
    return telling


def score(docs: DataFrame, machine: Machine, settings: ToxicitySettings = ToxicitySettings()) -> DataFrame:
    """``docs`` ids with ``score``, the chance that the whole text is toxic.

    Null texts count as empty; these get the score of the bias. Repeated rows stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            out = [np.zeros(0)]
            for chunk in text_chunks(batch["text"]):
                text, term = terms(chunk, settings.bits, m.known)
                n = len(chunk.bounds) - 1
                own = m.vectors[term]
                sums = np.stack([np.bincount(text, column, n) for column in own.T], axis=1)
                squares = np.bincount(text, np.einsum("ij,ij->i", own[:, 1:], own[:, 1:]), n)
                raw = m.bias + sums[:, 0] + (np.einsum("ij,ij->i", sums[:, 1:], sums[:, 1:]) - squares) / 2
                out.append(1 / (1 + np.exp(-np.clip(raw, -30, 30))))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(np.concatenate(out))], ["doc_id", "score"])

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), scores, "doc_id long, score double")


def classify_toxicity(docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()) -> DataFrame:
    """Every document's ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1: toxic)."""
    scored = score(docs, train(docs, labels, settings), settings)
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= settings.toxic_from).cast("int").alias("predicted"))

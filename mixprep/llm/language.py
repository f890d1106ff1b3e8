"""Language of documents, by a linear-chain conditional random field that labels every word.

Texts can switch language midway. Each word is scored by the word itself (a
learnt lexicon), its affixes and its byte trigrams; learnt transitions tie it
to its neighbours, and forward-backward sums over all labellings of the whole
text. A document's language is the one with the most expected words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from copy import copy
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mixprep.llm.labelled import held_out, sample_of_each
from mixprep.llm.words import CLASSES, LETTER, SPACE, Chunk, text_chunks
from mixprep.llm.workers import map_batches, ship_package

UNDETERMINED = "und"

#: Words in a block; the texts of a chunk are cut into blocks that are summed side by side.
BLOCK = 32

#: With more labels than this, blocks are passed one after the other: their matrices would grow with the square of the labels.
FEW_LABELS = 12
#: Weights looked up at once.
_CELLS = 1 << 23


@dataclass(frozen=True)
class LanguageSettings:
    """Learning uses up to ``excerpts`` blocks of words from each of about ``max_training_rows`` documents.

    Rare languages add to these, so that each has about ``least_of_language`` documents, or all it has.
    Blocks times languages are at most about ``max_cells``; beyond, each language gives an even share of its blocks.
    """

    max_training_rows: int = 2_000
    least_of_language: int = 100
    excerpts: int = 6
    max_cells: int = 600_000
    bits: int = 17
    steps: int = 20
    rate: float = 0.5
    l2: float = 1e-3


_WORDS = np.where(CLASSES == LETTER, LETTER, SPACE).astype(np.uint8)
_AFFIXES = (2, 3, 4)


def word_features(chunk: Chunk, start: np.ndarray, end: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of each word, one word after the other, and where each word's begin."""
    whole = [chunk.hashes(start, end)]
    before = [chunk.hashes(start, np.minimum(start + k, end)) * np.uint64(3) for k in _AFFIXES]
    after = [chunk.hashes(np.maximum(end - k, start), end) * np.uint64(5) for k in _AFFIXES]
    fixed = np.stack(whole + before + after, axis=1)
    grams = np.maximum(end - start - 2, 1)
    first = np.concatenate([[0], np.cumsum(grams + fixed.shape[1])])
    out = np.empty(first[-1], np.uint64)
    at = first[:-1, None] + np.arange(fixed.shape[1])
    out[at] = fixed
    inside = np.ones(len(out), bool)
    inside[at] = False
    begin = np.repeat(start, grams) + np.arange(grams.sum()) - np.repeat(np.cumsum(grams) - grams, grams)
    out[inside] = chunk.hashes(begin, np.minimum(begin + 3, np.repeat(end, grams))) * np.uint64(7)
    return (out >> np.uint64(64 - bits)).astype(np.int64), first[:-1]


class Words:
    """The words of a chunk's texts, their distinct forms, and a grid of blocks that holds them in order."""

    def __init__(self, chunk: Chunk, bits: int):
        start, end = chunk.runs(_WORDS)
        _, at, self.form = np.unique(chunk.hashes(start, end), return_index=True, return_inverse=True)
        self.features, self.first = word_features(chunk, start[at], end[at], bits)
        self.counts = np.diff(chunk.per_text(start))
        self.blocks = -(-self.counts // BLOCK)
        self.first_block = np.cumsum(self.blocks) - self.blocks
        inside = np.arange(len(start)) - np.repeat(np.cumsum(self.counts) - self.counts, self.counts)
        self.block = np.repeat(self.first_block, self.counts) + inside // BLOCK
        self.place = inside % BLOCK
        self.real = np.zeros((BLOCK, int(self.blocks.sum())), bool)
        self.real[self.place, self.block] = True

    def emissions(self, weights: np.ndarray) -> np.ndarray:
        """The factor of each label at each place of each block; 1 where there is no word."""
        labels = weights.shape[1]
        out = np.ones((BLOCK, labels, self.real.shape[1]), np.float32)
        if len(self.form):
            scores = np.empty((len(self.first), labels), weights.dtype)
            ends = np.append(self.first, len(self.features))
            at = 0
            while at < len(self.first):
                to = max(at + 1, int(np.searchsorted(ends, ends[at] + _CELLS // labels, "right")) - 1)
                scores[at:to] = np.add.reduceat(weights[self.features[ends[at] : ends[to]]], self.first[at:to] - ends[at], axis=0)
                at = to
            factors = np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -30))
            for label in range(labels):
                out[self.place, label, self.block] = factors[self.form, label]
        return out


def _scaled(x: np.ndarray, labels: int = 1) -> np.ndarray:
    """``x`` with sums of 1 over its ``labels`` axes before the last."""
    return x / x.sum(axis=tuple(range(-1 - labels, -1)), keepdims=True)


def marginals(emissions: np.ndarray, change: np.ndarray, words: Words, pairs: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The chance of each label at each place of each block, given the whole text, and the expected transitions if ``pairs``.

    Every block first gets the sums from its left and right; then all blocks are labelled at once.
    """
    length, labels, n = emissions.shape
    left, right = np.full((2, labels, n), 1 / labels, np.float32)
    if words.blocks.max(initial=0) > 1:
        (_borders_by_matrices if labels <= FEW_LABELS else _borders_in_turn)(emissions, change, words, left, right)
    forward = np.empty_like(emissions)
    for t in range(length):
        np.copyto(left, _scaled((change.T @ left) * emissions[t]), where=words.real[t])
        forward[t] = left
    out, moved = np.empty_like(emissions), np.zeros_like(change)
    for t in reversed(range(length)):
        out[t] = _scaled(forward[t] * right)
        onward = emissions[t] * right
        if pairs and t:
            before = forward[t - 1] * words.real[t]
            total = np.einsum("in,in->n", change.T @ forward[t - 1], onward)
            moved += change * (before @ (onward / total).T)
        np.copyto(right, _scaled(change @ onward), where=words.real[t])
    return out, moved


def _borders_by_matrices(emissions: np.ndarray, change: np.ndarray, words: Words, left: np.ndarray, right: np.ndarray) -> None:
    """Fill in the sums from the left and right of each block: all blocks are summed up as matrices at once, then each text's are passed."""
    length, labels, n = emissions.shape
    whole = np.repeat(np.eye(labels, dtype=np.float32)[:, :, None], n, axis=2)
    for t in range(length):
        step = np.matmul(change.T, whole) * emissions[t]
        np.copyto(whole, step if t % 4 else _scaled(step, 2), where=words.real[t])
    for k in range(1, int(words.blocks.max(initial=0))):
        at = words.first_block[words.blocks > k] + k
        left[:, at] = _scaled(np.einsum("in,ijn->jn", left[:, at - 1], whole[:, :, at - 1]))
        at = (words.first_block + words.blocks)[words.blocks > k] - k
        right[:, at - 1] = _scaled(np.einsum("ijn,jn->in", whole[:, :, at], right[:, at]))


def _borders_in_turn(emissions: np.ndarray, change: np.ndarray, words: Words, left: np.ndarray, right: np.ndarray) -> None:
    """The same sums, from block to block of every text side by side."""
    for k in range(1, int(words.blocks.max(initial=0))):
        at = words.first_block[words.blocks > k] + k - 1
        state = left[:, at]
        for factors in emissions:
            state = _scaled((change.T @ state) * factors[:, at])
        left[:, at + 1] = state
        at = (words.first_block + words.blocks)[words.blocks > k] - k
        state = right[:, at]
        for t in reversed(range(len(emissions))):
            state = np.where(words.real[t, at], _scaled(change @ (emissions[t][:, at] * state)), state)
        right[:, at - 1] = state


def _fit(words: Words, wanted: np.ndarray, weights: np.ndarray, change: np.ndarray, settings: LanguageSettings, learn_change: bool) -> tuple[np.ndarray, np.ndarray]:
    """Raise the likelihood of the ``wanted`` label of each place, by gradient steps of adaptive size."""
    labels, learnt = weights.shape[1], weights.copy()
    used, features = np.unique(words.features, return_inverse=True)
    words = copy(words)
    words.features = features  # numbered anew, so that steps touch only the weights in use
    weights, log_change = weights[used], np.log(change)
    squares, change_squares = np.full_like(weights, 1e-12), np.full_like(change, 1e-6)
    lengths = np.diff(np.append(words.first, len(words.features)))
    of_word = wanted[words.place, words.block]
    observed = np.bincount((wanted[:-1] * labels + wanted[1:])[words.real[1:]], minlength=labels**2).reshape(labels, labels)
    for _ in range(settings.steps):
        chances, moved = marginals(words.emissions(weights), np.exp(log_change).astype(np.float32), words, learn_change)
        for label in range(labels):
            error = chances[words.place, label, words.block] - (of_word == label)
            by_form = np.bincount(words.form, error, len(words.first))
            slope = (np.bincount(words.features, np.repeat(by_form, lengths), len(weights)) + settings.l2 * weights[:, label]) / len(of_word)
            squares[:, label] += slope**2
            weights[:, label] -= settings.rate * slope / np.sqrt(squares[:, label])
        if learn_change:
            slope = (moved - observed) / max(observed.sum(), 1) + settings.l2 * log_change
            change_squares += slope**2
            log_change = log_change - settings.rate * slope / np.sqrt(change_squares)
    learnt[used] = weights
    return learnt, np.exp(log_change).astype(np.float32)


def _excerpts(settings: LanguageSettings):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, langs = [], []
            for chunk in text_chunks(batch["text"]):
                start, end = chunk.runs(_WORDS)
                first = chunk.per_text(start)
                for k, (a, b) in enumerate(zip(first[:-1], first[1:], strict=True)):
                    for i in np.unique(np.linspace(a, max(a, b - BLOCK), settings.excerpts).astype(int)) if b > a else ():
                        texts.append(chunk.data[start[i] : end[min(i + BLOCK, b) - 1]].tobytes().decode("utf-8", "replace"))
                        langs.append(batch["lang"][chunk.first + k].as_py())
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()), pa.array(langs, pa.string())], ["text", "lang"])

    return rows


@dataclass(frozen=True)
class Field:
    """``weights`` by hashed feature and label; ``change`` holds the factor of each label after each other."""

    languages: tuple[str, ...]
    weights: np.ndarray
    change: np.ndarray


def train(docs: DataFrame, settings: LanguageSettings = LanguageSettings()) -> Field:
    """Learn from the texts of documents with a ``lang`` that are not held out.

    ``lang`` speaks for a whole document, though some of its words may be of
    another language. So the words are first learnt one by one, then labelled
    anew with their neighbours, and the field learns from these labels.
    """
    known = docs.select("doc_id", "text", "lang").where(F.col("lang").isNotNull() & F.col("text").isNotNull() & F.col("doc_id").isNotNull() & ~held_out("doc_id"))
    sample = sample_of_each(known, "lang", settings.max_training_rows, settings.least_of_language)
    rows = map_batches(sample.select("text", "lang"), _excerpts(settings), "text string, lang string").toArrow().sort_by([("text", "ascending"), ("lang", "ascending")])
    langs = rows["lang"].to_pylist()
    languages = tuple(sorted(set(langs)))
    kept = _even_share(langs, settings.max_cells // max(len(languages), 1))
    rows, langs = rows.take(kept), [langs[i] for i in kept]
    weights = np.zeros((1 << settings.bits, len(languages)), np.float32)
    change = np.ones((len(languages), len(languages)), np.float32)
    if not languages:
        return Field(languages, weights, change)
    text = pa.chunked_array(rows["text"]).combine_chunks().cast(pa.large_string())
    words = Words(_whole(text), settings.bits)
    number = {x: i for i, x in enumerate(languages)}
    of_text = np.repeat([number[x] for x in langs], words.blocks)
    weights, _ = _fit(words, np.repeat(of_text[None], BLOCK, axis=0), weights, change, settings, learn_change=False)
    sticky = change * 0.02 + np.eye(len(languages), dtype=np.float32)
    relabelled = marginals(words.emissions(weights), sticky, words)[0].argmax(axis=1)
    return Field(languages, *_fit(words, relabelled, weights, sticky, settings, learn_change=True))


def _even_share(groups: list[str], most: int) -> np.ndarray:
    """Places of about ``most`` entries, evenly spread over those of each group, with the first of each; all if there are no more."""
    step, seen, kept = -(-len(groups) // max(most, 1)), Counter(), []
    for i, group in enumerate(groups):
        if seen[group] % step == 0:
            kept.append(i)
        seen[group] += 1
    return np.array(kept, np.int64)


def _whole(text: pa.Array) -> Chunk:
    """All of a bounded column as one chunk."""
    ends = np.frombuffer(text.buffers()[1], np.int64)[: len(text) + 1]
    return Chunk(np.frombuffer(text.buffers()[2], np.uint8)[: ends[-1]], ends)


def _has_letters() -> Column:
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def keep_known_languages(
    docs: DataFrame, settings: LanguageSettings = LanguageSettings(), least_score: float = 0.5, languages: tuple[str, ...] | None = None
) -> DataFrame:
    """The rows of ``docs`` whose language is determined; all columns, nulls and repeated rows stay.

    Rejected are null texts and texts without letters, those in which no language
    has ``least_score`` of the words, and those in another language than
    ``languages``, if given. Where no language could be learnt, texts with letters stay.
    Only texts go through Python; the other columns never leave Spark.
    """
    field = train(docs, settings)
    if not field.languages:
        return docs.where(_has_letters())
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(field)
    wanted = np.array([languages is None or name in languages for name in field.languages])

    @F.arrow_udf("boolean")
    def known(texts: pa.Array) -> pa.Array:
        best, share = _main_language(texts, shared.value, settings)
        return pa.array(wanted[best] & (share >= least_score))

    return docs.where(_has_letters() & known("text"))


def _main_language(texts: pa.Array, field: Field, settings: LanguageSettings) -> tuple[np.ndarray, np.ndarray]:
    """The number of each text's language with the most expected words, and their share of all words."""
    best, share = [np.zeros(0, int)], [np.zeros(0)]
    for chunk in text_chunks(texts):
        words = Words(chunk, settings.bits)
        chances = marginals(words.emissions(field.weights), field.change, words)[0]
        by_block = np.einsum("tln,tn->nl", chances, words.real.astype(np.float32))
        text = np.repeat(np.arange(len(words.counts)), words.blocks)
        sums = np.stack([np.bincount(text, c, len(words.counts)) for c in by_block.T], axis=1)
        best.append(sums.argmax(axis=1))
        share.append(sums.max(axis=1) / np.maximum(words.counts, 1))
    return np.concatenate(best), np.clip(np.concatenate(share), 0, 1).astype(float)


def identify_language(docs: DataFrame, settings: LanguageSettings = LanguageSettings(), field: Field | None = None) -> DataFrame:
    """Every document's ``doc_id``, ``held_out``, ``lang_pred`` and ``score``, the share of words expected in that language.

    Texts that are null or have no letter, and all texts where nothing could be
    learnt, are ``und`` with a score of 0. Repeated rows stay.
    """
    return _predict(docs, field or train(docs, settings), settings).withColumn("held_out", held_out("doc_id")).select("doc_id", "held_out", "lang_pred", "score")


def _predict(docs: DataFrame, field: Field, settings: LanguageSettings) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of each row."""
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def predictions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        f = shared.value
        for batch in batches:
            if f.languages:
                best, share = _main_language(batch["text"], f, settings)
                lang, scores = pa.array(f.languages).take(pa.array(best)), pa.array(share)
            else:
                lang, scores = pa.nulls(len(batch), pa.string()), pa.array(np.zeros(len(batch)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["letters"], lang, scores], ["doc_id", "letters", "lang_pred", "score"])

    known = F.col("letters") & F.col("lang_pred").isNotNull()
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), _has_letters().alias("letters"), "text")
    return map_batches(rows, predictions, "doc_id long, letters boolean, lang_pred string, score double").select(
        "doc_id",
        F.when(known, F.col("lang_pred")).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(known, F.col("score")).otherwise(0.0).alias("score"),
    )

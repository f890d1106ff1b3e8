"""Passages of 100 bytes and more that repeat across or within documents, by prefix-free parsing.

A rolling hash picks a trigger in every 100-byte string: the leftmost of its
substrings with the smallest hash. Equal strings have equal triggers, so a
document parses into phrases, each the strings in a row that share a trigger.
Only phrases whose trigger occurs again can repeat. These are brought into
order by trigger and place, which puts equal strings side by side in corpus
order, and every string but the first of its kind is a repeat.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from mixprep.llm.words import Chunk, text_chunks
from mixprep.llm.workers import map_batches

#: Bytes of a string that counts as repeated, and of a trigger.
LENGTH = 100
TRIGGER = 24

_PLACE = np.uint64(32)
_LOW = np.uint64((1 << 32) - 1)
#: A phrase or a run of strings is one number: its first place in the document, then how many strings.
_COUNT_BITS = 8


def _phrases(chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, trigger hash, first place and number of strings of each phrase."""
    n = len(chunk.data)
    sizes = np.diff(chunk.bounds)
    if n < LENGTH or sizes.max(initial=0) < LENGTH:
        return (np.zeros(0, np.int64),) * 4
    at = np.arange(n - TRIGGER + 1)
    hashes = chunk.hashes(at, at + TRIGGER)
    least = hashes >> _PLACE << _PLACE | at.astype(np.uint64)
    span, covered = LENGTH - TRIGGER + 1, 1
    while covered * 2 <= span:
        least = np.minimum(least[:-covered], least[covered:])
        covered *= 2
    least = np.minimum(least[: n - LENGTH + 1], least[span - covered :][: n - LENGTH + 1])
    trigger = (least & _LOW).astype(np.int64)
    text = np.repeat(np.arange(len(sizes)), sizes)[: len(trigger)]
    whole = np.arange(len(trigger)) + LENGTH <= chunk.bounds[1:][text]
    new = np.ones(len(trigger), bool)
    new[1:] = (trigger[1:] != trigger[:-1]) | (text[1:] != text[:-1]) | ~whole[:-1]
    first = np.flatnonzero(new & whole)
    last = np.append(first[1:], len(trigger))
    ends = np.minimum(last, chunk.bounds[1:][text[first]] - LENGTH + 1)
    return text[first], hashes[trigger[first]].astype(np.int64), first - chunk.bounds[text[first]], ends - first


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch["doc_key"].to_numpy(zero_copy_only=False)
        for chunk in text_chunks(batch["text"], fold_case=False):
            text, trigger, first, count = _phrases(chunk)
            yield pa.RecordBatch.from_arrays([pa.array(trigger), pa.array(ids[chunk.first + text]), pa.array(first << _COUNT_BITS | count)], ["trigger", "doc_key", "phrase"])


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes that the strings of each wanted phrase cover."""
    for batch in batches:
        ids, lists = batch["doc_key"].to_numpy(zero_copy_only=False), batch["phrases"]
        for k, text in enumerate(batch["text"]):
            data = text.as_buffer()
            wanted = lists[k].values
            phrases, triggers = (wanted.field(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            first = phrases >> _COUNT_BITS
            end = first + (phrases & ((1 << _COUNT_BITS) - 1)) + LENGTH - 1
            view = memoryview(data)
            cut = pa.array([bytes(view[a:b]) for a, b in zip(first.tolist(), end.tolist(), strict=True)], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(triggers), pa.array(np.full(len(first), ids[k])), pa.array(first), cut], ["trigger", "doc_key", "first", "bytes"])


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of strings that came before, from phrases in order of trigger, document and place.

    Only the strings of the trigger at the end of a batch are remembered for the next.
    """
    seen, seen_trigger, before = np.zeros(0, np.uint64), None, None
    for batch in batches:
        trigger, ids, first = (batch[c].to_numpy(zero_copy_only=False) for c in ("trigger", "doc_key", "first"))
        if not len(trigger):
            continue
        again = np.zeros(len(trigger), bool)  # a row that is there twice is no repeat of itself
        again[1:] = (trigger[1:] == trigger[:-1]) & (ids[1:] == ids[:-1]) & (first[1:] == first[:-1])
        again[0] = before == (trigger[0], ids[0], first[0])
        before = (trigger[-1], ids[-1], first[-1])
        rows, places, hashes = [], [], []
        for chunk in text_chunks(batch["bytes"], fold_case=False):
            count = np.diff(chunk.bounds) - LENGTH + 1
            row = np.repeat(np.arange(len(count)), count)
            place = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            at = chunk.bounds[row] + place
            rows.append(row + chunk.first)
            places.append(place)
            hashes.append(chunk.hashes(at, at + LENGTH))
        row, place, hashed = map(np.concatenate, (rows, places, hashes))
        keep = ~again[row]
        row, place, hashed = row[keep], place[keep], hashed[keep]
        repeated = np.ones(len(row), bool)
        repeated[np.unique(hashed, return_index=True)[1]] = False
        if seen_trigger == trigger[0]:
            repeated |= np.isin(hashed, seen)
        else:
            seen = seen[:0]
        if trigger[-1] != trigger[0]:
            seen = seen[:0]
        seen, seen_trigger = np.union1d(seen, hashed[trigger[row] == trigger[-1]]), trigger[-1]
        row, place = row[repeated], place[repeated]
        new = np.ones(len(row), bool)
        new[1:] = (row[1:] != row[:-1]) | (place[1:] != place[:-1] + 1)
        start = np.flatnonzero(new)
        count = np.diff(np.append(start, len(row)))
        runs = (first[row[start]] + place[start]) << _COUNT_BITS | count
        yield pa.RecordBatch.from_arrays([pa.array(ids[row[start]]), pa.array(runs)], ["doc_key", "run"])


def _covered(runs: np.ndarray, size: int) -> np.ndarray:
    """Which bytes of a text the strings of ``runs`` cover."""
    first = runs >> _COUNT_BITS
    change = np.bincount(first, minlength=size + 1) - np.bincount(first + (runs & ((1 << _COUNT_BITS) - 1)) + LENGTH - 1, minlength=size + 1)
    return np.cumsum(change)[:size] > 0


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, removed, spans, kept = [], [], [], []
        for text, runs in zip(batch["text"], batch["runs"], strict=True):
            data = np.frombuffer(text.as_buffer(), np.uint8) if len(text.as_buffer()) else np.zeros(0, np.uint8)
            sizes.append(len(data))
            if runs.is_valid:
                gone = _covered(runs.values.to_numpy(zero_copy_only=False), len(data))
                removed.append(int(gone.sum()))
                spans.append(int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()))
                data = data[~gone]
            else:
                removed.append(0)
                spans.append(0)
            kept.append(data.tobytes())
        hashes = [sha256(x).hexdigest() for x in kept]
        columns = [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(hashes, pa.string()), pa.array(kept, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Every row's ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256`` and the ``kept`` bytes.

    A byte goes if it lies in a 100-byte string that also starts earlier, in a
    document with a smaller id or before in the same one. Null texts count as
    empty, null ids come last. Rows that share an id must share their text;
    they count as one document and get one result each. What is kept may end
    inside a character, as strings are compared byte by byte.
    """
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1))
    texts = docs.select(key.alias("doc_key"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    phrases = map_batches(texts, _parse, "trigger long, doc_key long, phrase long")
    again = phrases.withColumn("n", F.count("*").over(W.partitionBy("trigger"))).where("n > 1")
    wanted = again.groupBy("doc_key").agg(F.collect_list(F.struct("phrase", "trigger")).alias("phrases"))
    cut = map_batches(texts.join(wanted.hint("merge"), "doc_key"), _cut_out, "trigger long, doc_key long, first long, bytes binary")
    ordered = cut.repartition("trigger").sortWithinPartitions("trigger", "doc_key", "first")
    runs = map_batches(ordered, _repeats, "doc_key long, run long").groupBy("doc_key").agg(F.collect_list("run").alias("runs"))
    marked = texts.join(runs.hint("merge"), "doc_key", "left").withColumn("doc_id", F.when(F.col("doc_key") < (1 << 63) - 1, F.col("doc_key")))
    return map_batches(marked, _remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")

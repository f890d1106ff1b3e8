"""Collocations: phrases of words that occur together more than their parts do.

Words are numbered by falling frequency, so the pairs of the most frequent words
lie close together. The plane of all pairs is cut into square tiles. A tile that
gets many pairs is an array with a place for each of them, and counting is one
pass of ``bincount``. Pairs of other tiles are sorted and counted by runs.
Frequent pairs are then numbered the same way and count as words of the next
round, which makes phrases of three words, and so on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from mixprep.llm.tables import stored
from mixprep.llm.words import Chunk, mixed, text_chunks
from mixprep.llm.workers import map_batches

UNDETERMINED = "und"
_SPACE, _WORD, _BREAK = range(3)


def _groups() -> np.ndarray:
    groups = np.full(256, _WORD, np.uint8)
    groups[[0x20, 0x09]] = _SPACE
    groups[[*b".,;:!?", *range(0x0A, 0x0E)]] = _BREAK
    return groups


GROUPS = _groups()


@dataclass(frozen=True)
class CollocationSettings:
    """Phrases of up to ``most_words`` words that occur ``least_count`` times or more in a language.

    The ``ranked`` most frequent words and phrases of each length are numbered.
    Others go by a hash, and a table of ``2 ** bits`` bits tells most of the rare
    ones apart before they are counted. Both sizes change the speed, never the result.
    A phrase is dropped if a longer one has at least ``covered`` percent of its occurrences.
    """

    most_words: int = 4
    least_count: int = 30
    ranked: int = 1 << 16
    bits: int = 27
    covered: int = 80
    top: int = 2_000


#: Encoded words in a row, up to the next gap, and rows that are counted together.
_ROW, _ROWS = 512, 1_024
_TILE = 512
#: A tile is counted in an array if it gets this many pairs of a batch at least, and in no more arrays than this.
_DENSE, _ARRAYS = 4_096, 32
#: Pairs that a task holds in sorted form before it hands them on.
_HELD = 1 << 20


def pair_id(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A number for each pair of numbers, never from 0 to ``2 ** 32``, where ranks lie."""
    both = mixed(mixed(first.view(np.uint64)) * np.uint64(3) + second.view(np.uint64))
    return (both | np.uint64(1 << 63)).view(np.int64)


@dataclass(frozen=True)
class Frequent:
    """The frequent words or phrases of one length: sorted ids of the ranked ones with their ranks from 1 on, and bits for all."""

    ids: np.ndarray
    ranks: np.ndarray
    bits: np.ndarray

    def numbers(self, ids: np.ndarray) -> np.ndarray:
        """The rank of each id, the id itself if it has none but may be frequent, and 0 if it is rare."""
        slot = ids & (len(self.bits) * 8 - 1)
        out = np.where(self.bits[slot >> 3] >> (slot & 7).astype(np.uint8) & 1, ids, 0)
        if len(self.ids):
            at = np.minimum(np.searchsorted(self.ids, ids), len(self.ids) - 1)
            out = np.where(self.ids[at] == ids, self.ranks[at], out)
        return out


def _frequent(found: DataFrame, settings: CollocationSettings) -> Frequent:
    """Bring what fits the settings' bounds to the driver: the first ``ranked`` rows of ``found`` by ``count``, and the bits of all."""
    top = found.orderBy(F.desc("count"), "id").limit(settings.ranked).select("id").toArrow()["id"].to_numpy()
    order = np.argsort(top)
    width = 1 << 15  # bits that one of Spark's bitmaps holds
    size = max(1 << settings.bits, width)
    slot = F.col("id").bitwiseAND(size - 1)
    parts = found.groupBy(F.floor(slot / width).alias("part")).agg(F.bitmap_construct_agg(slot % width).alias("bits"))
    bits = np.zeros((size // width, width // 8), np.uint8)
    for row in parts.toArrow().to_pylist():
        bits[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return Frequent(top[order], (order + 1).astype(np.int64), bits.ravel())


class _Words:
    """The words of a chunk's texts: ids by language and lower-case form, and which come right after another."""

    def __init__(self, chunk: Chunk, langs: np.ndarray):
        self.start, self.end = chunk.runs(GROUPS == _WORD)
        text = np.repeat(np.arange(len(chunk.bounds) - 1), np.diff(chunk.per_text(self.start)))
        self.lang = langs[chunk.first + text]
        self.ids = pair_id(self.lang, chunk.hashes(self.start, self.end).view(np.int64))
        breaks = np.concatenate([[0], np.cumsum(GROUPS[chunk.data] == _BREAK)])[self.start]
        self.text = text
        self.begins = np.ones(len(text), bool)
        self.begins[1:] = (text[1:] != text[:-1]) | (breaks[1:] != breaks[:-1])


def _lang_numbers(langs: pa.Array) -> np.ndarray:
    """A number for each language name."""
    if not len(langs):
        return np.zeros(0, np.int64)
    return np.concatenate([c.hashes(c.bounds[:-1], c.bounds[1:]) for c in text_chunks(langs, fold_case=False)]).view(np.int64)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs = _lang_numbers(batch["lang"])
        for chunk in text_chunks(batch["text"]):
            words = _Words(chunk, langs)
            ids, at, counts = np.unique(words.ids, return_index=True, return_counts=True)
            lower = np.where((chunk.data >= ord("A")) & (chunk.data <= ord("Z")), chunk.data + 32, chunk.data).astype(np.uint8).tobytes()
            forms = pa.array([lower[a:b] for a, b in zip(words.start[at], words.end[at], strict=True)], pa.binary()).cast(pa.string(), safe=False)
            lang = batch["lang"].take(pa.array(chunk.first + words.text[at]))
            yield pa.RecordBatch.from_arrays([pa.array(ids), lang, forms, pa.array(counts)], ["id", "lang", "phrase", "count"])


def _encoded(shared):
    """The words of all texts as numbers, with 0 for rare words and between pieces; each row ends at a 0."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = _lang_numbers(batch["lang"])
            for chunk in text_chunks(batch["text"]):
                words = _Words(chunk, langs)
                forms, of_word = np.unique(words.ids, return_inverse=True)
                at = np.arange(len(of_word)) + np.cumsum(words.begins)
                numbers = np.zeros(len(of_word) + int(words.begins.sum()) + 1, np.int64)
                numbers[at] = shared.value.numbers(forms)[of_word]
                numbers = numbers[(numbers != 0) | np.append(True, numbers[:-1] != 0)]
                gaps = np.flatnonzero(numbers == 0) + 1
                ends = gaps[np.searchsorted(gaps, np.arange(_ROW, len(numbers), _ROW))]
                ends = np.unique(np.concatenate([[0], ends, [len(numbers)]])).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(ends, numbers)], ["words"])

    return rows


class PairCounts:
    """Counts of pairs of numbers, in tiles of the most frequent ones and in sorted form."""

    def __init__(self, ranked: int):
        self.side = -(-ranked // _TILE)
        self.tiles: dict[int, np.ndarray] = {}
        self.held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def add(self, first: np.ndarray, second: np.ndarray) -> None:
        if not len(first):
            return
        ranked = (first > 0) & (second > 0)
        tile = np.where(ranked, (first - 1) // _TILE * self.side + (second - 1) // _TILE, -1)
        place = (first - 1) % _TILE * _TILE + (second - 1) % _TILE
        order = np.argsort(tile, kind="stable")
        tiles, begin = np.unique(tile[order], return_index=True)
        rest = np.ones(len(first), bool)
        for t, a, b in zip(tiles, begin, np.append(begin[1:], len(order)), strict=True):
            if t >= 0 and (t in self.tiles or (b - a >= _DENSE and len(self.tiles) < _ARRAYS)):
                at = order[a:b]
                counts = np.bincount(place[at], minlength=_TILE**2)
                self.tiles[t] = self.tiles[t] + counts if t in self.tiles else counts
                rest[at] = False
        if rest.any():
            self.held.append(_summed(first[rest], second[rest], np.ones(int(rest.sum()), np.int64)))

    def pop_held(self, least: int = 0) -> Iterator[pa.RecordBatch]:
        """The sorted pairs, if there are at least so many after equal ones are merged."""
        if self.held and sum(len(x[0]) for x in self.held) >= least:
            merged = _summed(*(np.concatenate(x) for x in zip(*self.held, strict=True)))
            self.held = [merged] if len(merged[0]) < least / 2 else []
            if not self.held:
                yield _pairs(*merged)

    def pop(self) -> Iterator[pa.RecordBatch]:
        for tile, counts in self.tiles.items():
            at = np.flatnonzero(counts)
            first, second = at // _TILE + tile // self.side * _TILE + 1, at % _TILE + tile % self.side * _TILE + 1
            yield _pairs(first, second, counts[at])
        yield from self.pop_held()


def _summed(first: np.ndarray, second: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order = np.lexsort((second, first))
    first, second = first[order], second[order]
    begin = np.flatnonzero(np.append(True, (first[1:] != first[:-1]) | (second[1:] != second[:-1])))
    return first[begin], second[begin], np.add.reduceat(counts[order], begin)


def _pairs(*columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["first", "second", "count"])


def _pair_counts(shared, ranked: int):
    """Counts of each frequent phrase with the word after it, where the phrase's last words and that word are frequent too."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = PairCounts(ranked)
        for part in (batch.slice(at, _ROWS) for batch in batches for at in range(0, len(batch), _ROWS)):
            words = part["words"].flatten().to_numpy(zero_copy_only=False)
            phrases = words
            for found in shared.value:
                after = words[len(words) - len(phrases) + 1 :]
                both = (phrases[:-1] != 0) & (phrases[1:] != 0)
                numbers = np.zeros(len(after), np.int64)
                numbers[both] = found.numbers(pair_id(phrases[:-1][both], after[both]))
                phrases = numbers
            after = words[len(words) - len(phrases) + 1 :]
            both = (phrases[:-1] != 0) & (phrases[1:] != 0)
            counts.add(phrases[:-1][both], after[both])
            yield from counts.pop_held(_HELD)
        yield from counts.pop()

    return rows


def _numbered(found: DataFrame, shared) -> DataFrame:
    """``found`` with the number that stands for each ``id`` in encoded documents."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = shared.value.numbers(batch["id"].to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(numbers), batch["lang"], batch["phrase"], batch["count"]], ["number", "lang", "phrase", "count"])

    return map_batches(found.select("id", "lang", "phrase", "count"), rows, "number long, lang string, phrase string, count long")


def _with_ids(pairs: DataFrame) -> DataFrame:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = pair_id(batch["first"].to_numpy(), batch["second"].to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(ids), *batch.columns], ["id", *batch.schema.names])

    return map_batches(pairs, rows, "id long, first long, second long, count long")


def count_phrases(docs: DataFrame, settings: CollocationSettings = CollocationSettings()) -> tuple[DataFrame, DataFrame]:
    """Frequent phrases as ``lang``, ``phrase``, ``words`` and ``count``, and the words ``n`` of each ``lang``.

    ASCII letters count as lower-case. Words lie between blanks and tabs, and no
    phrase crosses punctuation or a line end. Single words are phrases, too. Null
    languages are ``und``, null texts are empty, and repeated rows each count.
    """
    context = docs.sparkSession.sparkContext
    texts = docs.select(F.coalesce("lang", F.lit(UNDETERMINED)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    counted = map_batches(texts, _word_counts, "id long, lang string, phrase string, count long").groupBy("lang", "phrase")
    forms = stored(counted.agg(F.first("id").alias("id"), F.sum("count").alias("count")), "word-counts")
    sizes = forms.groupBy("lang").agg(F.sum("count").alias("n"))
    frequent = forms.where(F.col("count") >= settings.least_count)
    found = [_frequent(frequent, settings)]
    words = stored(_numbered(frequent, context.broadcast(found[0])), "frequent-words")
    encoded = stored(map_batches(texts, _encoded(context.broadcast(found[0])), "words array<long>"), "encoded-words")
    after = words.select(F.col("number").alias("second"), F.col("phrase").alias("word"))
    levels, last = [words], words
    for size in range(2, settings.most_words + 1):
        pairs = map_batches(encoded, _pair_counts(context.broadcast(found[1:]), settings.ranked), "first long, second long, count long")
        often = pairs.groupBy("first", "second").agg(F.sum("count").alias("count")).where(F.col("count") >= settings.least_count)
        before = last.select(F.col("number").alias("first"), "lang", F.col("phrase").alias("before"))
        named = _with_ids(often).join(before, "first").join(after, "second")
        phrases = stored(named.select("id", "lang", F.concat_ws(" ", "before", "word").alias("phrase"), "count"), "frequent-phrases")
        found.append(_frequent(phrases, settings))
        last = phrases if size == settings.most_words else stored(_numbered(phrases, context.broadcast(found[-1])), "frequent-phrases")
        levels.append(last)
    parts = [level.select("lang", "phrase", F.lit(i).alias("words"), "count") for i, level in enumerate(levels, 1)]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out, sizes


def _part(words: Column, begin: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(words, begin, length), " ")


def collocations(docs: DataFrame, settings: CollocationSettings = CollocationSettings()) -> DataFrame:
    """The best phrases of each ``lang`` by ``rank``, with their count ``a`` and those of their parts, ``l`` and ``r``.

    A phrase is cut in two where that gives the lowest ``score``, two million times
    ``a`` over ``l + r``, rounded down. Phrases mostly found inside a longer one
    are dropped. Ties go to the more frequent phrase, then to the first by UTF-8 bytes.
    """
    phrases, sizes = count_phrases(docs, settings)
    longer = phrases.where("words > 1")
    words = F.split("phrase", " ")
    cut = longer.select("lang", "phrase", F.col("count").alias("a"), words.alias("parts"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
    cut = cut.select("lang", "phrase", "a", "cut", _part(F.col("parts"), 1, F.col("cut")).alias("left"), _part(F.col("parts"), F.col("cut") + 1, F.size("parts")).alias("right"))
    of = lambda name, count: phrases.select("lang", F.col("phrase").alias(name), F.col("count").alias(count))
    scored = cut.join(of("left", "l"), ["lang", "left"]).join(of("right", "r"), ["lang", "right"])
    exact = F.expr("cast(cast(a as decimal(20, 0)) * 2000000bd div (cast(l as decimal(20, 0)) + r) as long)")
    scored = scored.withColumn("score", exact).groupBy("lang", "phrase").agg(F.first("a").alias("a"), F.min(F.struct("score", "cut", "l", "r")).alias("least"))

    # Each shorter run of words inside a phrase, from two words on.
    begins = longer.where("words > 2").select("lang", "count", "words", words.alias("parts"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("begin"))
    runs = begins.withColumn("length", F.explode(F.sequence(F.lit(2), F.least(F.col("words") - 1, F.col("words") - F.col("begin") + 1))))
    inside = runs.groupBy("lang", _part(F.col("parts"), F.col("begin"), F.col("length")).alias("phrase")).agg(F.max("count").alias("within"))
    kept = scored.join(inside, ["lang", "phrase"], "left").where(F.coalesce("within", F.lit(0)) * 100 < F.col("a") * settings.covered)

    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    rows = kept.select("lang", "phrase", "a", "least.l", "least.r", "least.score").withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    first = rows.withColumn("rank", F.row_number().over(W.partitionBy("lang", "share").orderBy(*best))).where(F.col("rank") <= settings.top)
    ranked = first.withColumn("rank", F.row_number().over(W.partitionBy("lang").orderBy(*best)).cast("long")).where(F.col("rank") <= settings.top)
    return ranked.join(F.broadcast(sizes), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")

"""Near copies: groups of documents linked by the Jaccard similarity of their word shingles.

Two similar sets must share tokens among the first few of any fixed order (the
prefix), and more of them in a longer prefix. A first pass over prefixes in
hash order leaves the sets that can have a partner at all. For these, tokens
are ordered from rare to frequent. Rare tokens are indexed alone. Frequent ones
would gather too many sets, so the prefix is extended and combinations of two
are indexed. Only tokens of one hash group are combined. Larger sets have more
groups, so the number of their combinations grows in proportion to their size.
Sets that meet in the index are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from mixprep.llm.components import connected_components, connecting_links
from mixprep.llm.tables import stored
from mixprep.llm.words import mixed, shingles, text_chunks
from mixprep.llm.workers import map_batches


@dataclass(frozen=True)
class NearCopySettings:
    """Sets of runs of ``shingle_words`` words are linked if they share ``percent`` of their union.

    Tokens of more than ``frequent`` sets are indexed in pairs within ``groups``
    hash groups or more; sets of fewer than ``small`` tokens also index them alone.
    """

    shingle_words: int = 5
    percent: int = 80
    frequent: int = 200
    groups: int = 4
    small: int = 40


#: Least size of a sketch, in numbers of 64 bits. Larger sets have at least two bits for each token.
_SKETCH = 8


def _missing(n: Column, percent: int) -> Column:
    """How many tokens of a set of ``n`` a similar one may lack."""
    return F.floor(n * (100 - percent) / 100)


def _reach(n: np.ndarray | int) -> np.ndarray | int:
    """How many shared tokens the prefixes of sets of ``n`` have to show in the first pass."""
    return n // 10 + 1


def _sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    for chunk in text_chunks(column):
        hashes, first = shingles(chunk, size)
        hashes = hashes.view(np.int64)
        for a, b in zip(first[:-1], first[1:], strict=True):
            yield np.unique(hashes[a:b])


def _name(tokens: np.ndarray) -> int:
    """A number that equal sets share."""
    both = np.array([tokens.view(np.uint64).sum(), np.bitwise_xor.reduce(tokens.view(np.uint64), initial=0) + np.uint64(len(tokens))], np.uint64)
    return int(mixed(mixed(both[:1]) + both[1:]).view(np.int64)[0])


def _describe(size: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(len(s), _name(s)) for s in _sets(batch["text"], size)]
            columns = [batch["doc_key"], batch["text_hash"], pa.array([n for n, _ in sets], pa.int64()), pa.array([s for _, s in sets], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_key", "text_hash", "n_shingles", "name"])

    return rows


def _prefixes(size: int, percent: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {_name(s): s[: len(s) * (100 - percent) // 100 + _reach(len(s))] for s in _sets(batch["text"], size) if len(s)}
            names = np.repeat(np.array(list(found), np.int64), [len(s) for s in found.values()])
            tokens = np.concatenate([np.zeros(0, np.int64), *found.values()])
            yield pa.RecordBatch.from_arrays([pa.array(tokens), pa.array(names)], ["token", "name"])

    return rows


def _sketch(tokens: np.ndarray) -> list[int]:
    """Bits that each token flips one of, so two sketches differ in no more bits than the sets in tokens."""
    size = 64 * max(_SKETCH, 1 << (len(tokens) // 32).bit_length())
    bits = np.bincount(tokens & (size - 1), minlength=size) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64).tolist()


def _whole(size: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(_sets(batch["text"], size))
            lists = [pa.array(map(f, sets), pa.list_(pa.int64())) for f in (np.ndarray.tolist, _sketch)]
            yield pa.RecordBatch.from_arrays([batch["name"], *lists], ["name", "tokens", "sketch"])

    return rows


def _candidates(texts: DataFrame, described: DataFrame, settings: NearCopySettings) -> DataFrame:
    """The token sets that can have a partner: ``name``, ``tokens`` and ``sketch``, one row for equal sets."""
    prefixes = map_batches(texts.select("text"), _prefixes(settings.shingle_words, settings.percent), "token long, name long")
    same = W.partitionBy("token")  # a window, so that prefixes are shuffled once
    shared = prefixes.select("*", F.min("name").over(same).alias("a"), F.max("name").over(same).alias("b")).where("a != b")
    counts = shared.groupBy("name").agg(F.count_distinct("token").alias("shared"))
    one = described.groupBy("name").agg(F.min(F.struct("doc_key", "text_hash")).alias("row"), F.first("n_shingles").alias("n"))
    smallest_partner = F.ceil(F.col("n") * settings.percent / 100)
    chosen = counts.join(one, "name").where(F.col("shared") >= F.floor(smallest_partner / 10) + 1).select("row.*", "name")
    rows = texts.join(chosen.hint("merge"), ["doc_key", "text_hash"]).select("name", "text")  # ids can be null or shared
    return stored(map_batches(rows, _whole(settings.shingle_words), "name long, tokens array<long>, sketch array<long>").dropDuplicates(["name"]), "near-sets")


def _group_counts(n: int, settings: NearCopySettings) -> set[int]:
    """The numbers of hash groups that a set of ``n`` tokens uses, a sixteenth to an eighth of ``n`` for large sets.

    One is that of its own size, the other that of the smallest set similar to it. Two similar sets have one in common.
    """
    smallest = -(-n * settings.percent // 100)
    return {settings.groups << max(0, (size // (8 * settings.groups)).bit_length() - 1) for size in (n, smallest)}


def _combinations(tokens: np.ndarray, groups: int) -> np.ndarray:
    """A number for each two different tokens of one group."""
    group = tokens.view(np.uint64) % np.uint64(groups)
    order = np.lexsort((tokens, group))
    tokens, group = tokens[order].view(np.uint64), group[order]
    found = [np.zeros(0, np.uint64)]
    for step in range(1, len(tokens)):
        same = group[step:] == group[:-step]
        if not same.any():
            break
        found.append(mixed(mixed(tokens[:-step][same]) + tokens[step:][same]))
    return np.concatenate(found).view(np.int64)


def _signatures(settings: NearCopySettings):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, 256) for whole in batches for at in range(0, len(whole), 256)):
            found = []
            for n, left, tokens, sets in zip(batch["n"].to_pylist(), batch["left"].to_pylist(), batch["tokens"], batch["sets"], strict=True):
                tokens, rare = tokens.values.to_numpy(), sets.values.to_numpy() <= settings.frequent
                signatures = []
                for groups in _group_counts(n, settings):
                    prefix = slice(0, left + groups)
                    signatures.append(tokens[prefix] if n < settings.small else tokens[prefix][rare[prefix]])
                    signatures.append(_combinations(tokens[prefix][~rare[prefix]], groups))
                found.append(np.unique(np.concatenate(signatures)))
            of_row = pa.array(np.repeat(np.arange(len(found)), [len(x) for x in found]))
            known = [batch[c].take(of_row) for c in ("name", "n", "others")]
            yield pa.RecordBatch.from_arrays([*known, pa.array(np.concatenate([np.zeros(0, np.int64), *found]))], ["name", "n", "others", "signature"])

    return rows


def _index(sets: DataFrame, settings: NearCopySettings) -> DataFrame:
    """Signatures of each set, with its size ``n`` and the number of tokens that ``others`` have too."""
    tokens = sets.select("name", F.explode("tokens").alias("token")).repartition("token")
    frequency = tokens.groupBy("token").agg(F.count("*").alias("sets")).where("sets > 1").hint("merge")
    ordered = tokens.join(frequency, "token").groupBy("name").agg(F.array_sort(F.collect_list(F.struct("sets", "token"))).alias("tokens"))
    sized = ordered.join(sets.select("name", F.size("tokens").cast("long").alias("n")), "name").withColumn("others", F.size("tokens").cast("long"))
    left = (_missing(F.col("n"), settings.percent) + 1 - (F.col("n") - F.col("others"))).cast("long")
    rows = sized.where(left > 0).select("name", "n", "others", left.alias("left"), F.col("tokens.token").alias("tokens"), F.col("tokens.sets").alias("sets"))
    return stored(map_batches(rows, _signatures(settings), "name long, n long, others long, signature long"), "near-index")


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs ``a`` and ``b`` whose sets are similar."""
    left = sets.select(F.col("name").alias("a"), F.col("tokens").alias("a_tokens"))
    right = sets.select(F.col("name").alias("b"), F.col("tokens").alias("b_tokens"))
    both = F.size(F.array_intersect("a_tokens", "b_tokens"))
    return pairs.join(left, "a").join(right, "b").where(both * (100 + percent) >= (F.size("a_tokens") + F.size("b_tokens")) * percent).select("a", "b")


def _differing_bits(a: Column, b: Column) -> Column:
    """How many bits differ between two sketches; one of twice the other's size is folded first."""
    half = lambda x, y: F.zip_with(F.slice(x, F.lit(1), F.size(y)), F.slice(x, F.size(y) + 1, F.size(y)), lambda p, q: p.bitwiseXOR(q))
    folded = lambda x, y: F.when(F.size(x) > F.size(y), half(x, y)).otherwise(x)
    differing = F.zip_with(folded(a, b), folded(b, a), lambda p, q: F.bit_count(p.bitwiseXOR(q)))
    return F.aggregate(differing, F.lit(0), lambda total, n: total + n)


def _links(sets: DataFrame, settings: NearCopySettings) -> DataFrame:
    """Enough links between similar sets to connect all that are connected."""
    index = _index(sets, settings).select("signature", "name", F.struct("n", "others").alias("about"))
    possible = lambda a, b: F.least(a["others"], b["others"]) * (100 + settings.percent) >= (a["n"] + b["n"]) * settings.percent
    apart = lambda a, b: _differing_bits(a["sketch"], b["sketch"]) * (100 + settings.percent)
    close = lambda a, b: apart(a, b) <= (a["about"]["n"] + b["about"]["n"]) * (100 - settings.percent)
    return connecting_links(index, possible, lambda pairs: _similar(pairs, sets, settings.percent), sets, close)


def group_near_copies(docs: DataFrame, settings: NearCopySettings = NearCopySettings()) -> DataFrame:
    """Every row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id it is linked with, directly or not.

    Equal sets are linked. Texts without words, and null ones, have no shingles
    and are linked with nothing. Null ids come last and give a null component if alone.
    """
    last = (1 << 63) - 1
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(last)).alias("doc_key"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("text_hash", F.xxhash64("text"))
    described = stored(map_batches(texts, _describe(settings.shingle_words), "doc_key long, text_hash long, n_shingles long, name long"), "near-names")
    sets = _candidates(texts, described.where("n_shingles > 0"), settings)
    components = connected_components(_links(sets, settings)).withColumnRenamed("node", "name")
    filled = described.where("n_shingles > 0").join(components, "name", "left").withColumn("component", F.coalesce("component", "name"))
    smallest = filled.groupBy("component").agg(F.min("doc_key").alias("component_id"))
    grouped = filled.join(smallest, "component").select("doc_key", "n_shingles", "component_id")
    alone = described.where("n_shingles = 0").select("doc_key", "n_shingles", F.col("doc_key").alias("component_id"))
    named = lambda c: F.when(F.col(c) < last, F.col(c))
    return grouped.union(alone).select(named("doc_key").alias("doc_id"), "n_shingles", named("component_id").alias("component_id"))


def drop_near_copies(docs: DataFrame, settings: NearCopySettings = NearCopySettings()) -> DataFrame:
    """``docs`` with one document of each group of near copies, the one with the smallest id. Rows with null ids stay."""
    copies = group_near_copies(docs, settings).where("doc_id != component_id").select(F.col("doc_id").alias("copy")).distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("copy"))
    return rows.join(stored(copies, "near-copies").hint("merge"), "copy", "left_anti").select("row.*")

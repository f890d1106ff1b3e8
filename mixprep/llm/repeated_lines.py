"""Lines that repeat across documents, up to edits in a share of their characters.

Short lines meet by a segment-partition join. A line is cut into one segment
more than the edits allowed, so a line within that distance keeps at least one
of them whole, moved by no more than the edits on its left and right permit.
Each line therefore looks for the segments of equally long and slightly shorter
lines at those places only. The edits allowed grow with the length, so lines are
cut in length bands, and near a border in both. Longer lines would need too many
segments: they meet by runs of words that they have in common. Lines that meet
are compared by a banded edit distance, bit-parallel for short lines.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from mixprep.llm.components import connected_components, connecting_links, differing_bits
from mixprep.llm.tables import stored


@dataclass(frozen=True)
class LineSettings:
    """Lines of ``min_characters`` and more are copies within ``max_edits``, or ``percent`` of the longer one's characters if that is more.

    Shorter lines are copies if they are equal. From ``run_characters`` on, more
    than ``max_edits`` are sure to be found only if ``run_words`` words in a row
    are equal, and twice as many from ``long_characters`` on.
    """

    max_edits: int = 2
    min_characters: int = 20
    percent: int = 10
    run_characters: int = 60
    run_words: int = 4
    long_characters: int = 150

    def edits(self, length: Column) -> Column:
        """The edits allowed between two lines, the longer of which has ``length`` characters."""
        return F.greatest(F.lit(self.max_edits), F.floor(length * self.percent / 100).cast("int"))

    @property
    def most_short_edits(self) -> int:
        """The edits allowed in the longest lines that need no run of words."""
        return max(self.max_edits, (self.run_characters - 1) * self.percent // 100)


#: Rows of the edit matrix that the bits of a number cover; the lowest hold back what lies above the band.
_ROWS = 60
_ALL = (1 << _ROWS) - 1


def signatures(line: Column, max_edits: int) -> Column:
    """Hashes of the segments of ``line``, and of its parts that can be segments of lines up to ``max_edits`` shorter."""
    parts, length = max_edits + 1, F.length(line)
    places = [
        F.struct(F.lit(shorter).alias("shorter"), F.lit(k).alias("k"), F.lit(moved).alias("moved"))
        for shorter in range(parts)
        for k in range(parts)
        for moved in range(max(-k, shorter - (max_edits - k)), min(k, shorter + max_edits - k) + 1)
    ]

    def signature(place: Column) -> Column:
        other, k = length - place["shorter"], place["k"]
        size = F.floor(other / parts).cast("int")
        longer = F.pmod(other, F.lit(parts))  # so many segments at the end have a character more
        start = size * k + F.greatest(longer - (parts - k), F.lit(0)) + 1
        return F.xxhash64(other, k, F.substring(line, start + place["moved"], size + (longer >= parts - k).cast("int")))

    return F.array_distinct(F.transform(F.array(*places), signature))


def edit_distance(a: Column, b: Column, max_edits: int) -> Column:
    """The edit distance of two arrays of characters if it is at most ``max_edits``, else a larger number.

    Column by column of the edit matrix, the differences of neighbouring cells
    around the diagonal are held as bits of two numbers and updated together.
    The sizes may differ by ``max_edits``, and ``b`` must not be empty.
    """
    top = _ROWS - 1
    zero = F.lit(0).cast("long")

    def column(state: Column, at: Column) -> Column:
        same = zero
        for d in range(-max_edits, max_edits + 1):
            equal = (at + d >= 0) & F.coalesce(F.get(a, at + d) == F.get(b, at), F.lit(False))
            same = same.bitwiseOR(F.when(equal, F.lit(1 << (top - max_edits + d))).otherwise(zero))
        step = F.transform(F.array(F.struct(state.alias("state"), same.alias("same"))), lambda s: F.struct(s["state"].alias("state"), _diagonal(s["state"], s["same"]).alias("diagonal")))
        return F.element_at(F.transform(step, lambda s: _next(s["state"], s["diagonal"])), 1)

    start = F.struct(F.lit(_ALL ^ ((1 << (top - max_edits)) - 1)).alias("up"), zero.alias("down"), F.lit(max_edits).cast("long").alias("distance"))
    unused = F.call_function("shiftleft", F.lit(1).cast("long"), (F.lit(top - max_edits) + F.size(a) - F.size(b)).cast("int")) - 1
    below = lambda bits: F.bit_count(bits.bitwiseAND(F.lit((1 << top) - 1)).bitwiseAND(F.bitwise_not(unused)))
    return F.aggregate(F.sequence(F.lit(0), F.size(b) - 1), start, column, lambda s: s["distance"] - below(s["up"]) + below(s["down"]))


def _inverse(bits: Column) -> Column:
    return F.bitwise_not(bits).bitwiseAND(F.lit(_ALL))


def _diagonal(state: Column, same: Column) -> Column:
    """The rows whose cell equals the one to its upper left."""
    up, down = state["up"], state["down"]
    return (same.bitwiseAND(up) + up).bitwiseXOR(up).bitwiseOR(same).bitwiseOR(down).bitwiseAND(F.lit(_ALL))


def _next(state: Column, diagonal: Column) -> Column:
    """The next column's state, seen from one row further down."""
    higher = state["down"].bitwiseOR(_inverse(diagonal.bitwiseOR(state["up"])))
    lower = diagonal.bitwiseAND(state["up"])
    moved = F.shiftright(diagonal, 1)
    return F.struct(
        lower.bitwiseOR(_inverse(moved.bitwiseOR(higher))).alias("up"),
        moved.bitwiseAND(higher).alias("down"),
        (state["distance"] + 1 - F.shiftright(diagonal, _ROWS - 1)).alias("distance"),
    )


#: Numbers by which pairs of characters are dealt over the bits of a sketch, each for a number of its own.
_MODULI = (64, 61, 59)


def _sketch(line: Column) -> Column:
    """Each character flips a bit of the first number, each character with the one before it a bit of every other."""
    zero = F.lit(0).cast("long")
    flip = lambda bits, at, n: bits.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(at, F.lit(n))))
    names = [f"pairs_{n}" for n in _MODULI]
    start = F.struct(zero.alias("letters"), *[zero.alias(k) for k in names], F.lit(0).alias("last"))

    def step(s: Column, c: Column) -> Column:
        pairs = [flip(s[k], s["last"] * 37 + F.ascii(c), n).alias(k) for k, n in zip(names, _MODULI, strict=True)]
        return F.struct(flip(s["letters"], F.ascii(c), 64).alias("letters"), *pairs, F.ascii(c).alias("last"))

    return F.aggregate(F.split(line, ""), start, step, lambda s: F.array(s["letters"], *[s[k] for k in names]))


def _close(a: Column, b: Column, max_edits: Column | int) -> Column:
    """False only for sketches of lines further apart: an edit changes up to two characters and four pairs."""
    near = differing_bits(a, b, [0]) <= 2 * max_edits
    for place in range(1, len(_MODULI) + 1):
        near &= differing_bits(a, b, [place]) <= 4 * max_edits
    return near


def _lines(docs: DataFrame) -> DataFrame:
    """A row for each line that is not blank, with its place and its ``name``, the hash of the text."""
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1))
    lines = docs.select(key.alias("doc_key"), F.posexplode(F.split(F.coalesce("text", F.lit("")), "\n")).alias("line_no", "line"))
    return lines.where(F.trim("line") != "").withColumn("name", F.xxhash64("line"))


#: Where words end: at white space, and after each character of scripts that put none between words.
_BREAKS = r"\s+|(?<=[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}])"


def _runs(words: Column, size: int, window: int) -> Column:
    """Hashes of runs of ``size`` words, the smallest of each ``window`` in a row: equal stretches of ``size + window - 1`` words share one."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - size + 1, F.lit(1)))
    hashes = F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, size)))
    if window == 1:
        return F.array_distinct(hashes)
    least = lambda h: F.transform(F.sequence(F.lit(1), F.greatest(F.size(h) - window + 1, F.lit(1))), lambda i: F.array_min(F.slice(h, i, window)))
    return F.array_distinct(F.element_at(F.transform(F.array(hashes), least), 1))


def _signatures(near: DataFrame, settings: LineSettings) -> DataFrame:
    """``signature`` and ``name`` of lines: two that are copies share a signature."""
    length, run = F.col("length"), settings.run_words
    sized = near.select("name", "line", F.length("line").alias("length"))
    lines = sized.withColumn("words", F.split("line", _BREAKS))
    border = lambda n: n - n * settings.percent // 100 - 1  # a line of n characters can be a copy of one this long
    middle = F.when(length.between(border(settings.run_characters), settings.long_characters - 1), _runs(F.col("words"), run, 1))
    long = F.when(length >= border(settings.long_characters), _runs(F.col("words"), run + 1, run))
    none = F.array().cast("array<bigint>")
    found = [lines.select("name", F.explode(F.concat(F.coalesce(middle, none), F.coalesce(long, none))).alias("signature"))]
    # max_edits leave a run whole in lines of more words than this
    few = stored(lines.where((length < settings.run_characters) | (F.size("words") < 6 * run + 3)).select("name", "line", "length").dropDuplicates(["name"]), "line-short")
    found.append(few.select("name", F.explode(signatures(F.col("line"), settings.max_edits)).alias("signature")))
    for edits in range(settings.max_edits + 1, settings.most_short_edits + 1):
        longer = (settings.edits(length) <= edits) & (settings.edits(length + edits) >= edits)
        found.append(few.where(longer).select("name", F.explode(signatures(F.col("line"), edits)).alias("signature")))
    return reduce(DataFrame.union, found)


def _similar(pairs: DataFrame, texts: DataFrame, settings: LineSettings) -> DataFrame:
    known = lambda side: texts.select(F.col("name").alias(side), F.col("line").alias(f"{side}_line"))
    a, b = F.col("a_line"), F.col("b_line")
    longer = F.greatest(F.length(a), F.length(b))
    short = edit_distance(F.split(a, ""), F.split(b, ""), settings.most_short_edits) <= settings.edits(longer)
    long = F.call_function("levenshtein", a, b, settings.edits(longer)) >= 0  # -1 beyond the edits allowed
    return pairs.join(known("a"), "a").join(known("b"), "b").where(F.when(longer < settings.run_characters, short).otherwise(long)).select("a", "b")


def find_repeated_lines(docs: DataFrame, settings: LineSettings = LineSettings()) -> DataFrame:
    """Every row's ``doc_id``, ``n_lines`` (blank ones aside) and ``repeated``, the numbers from 0 of lines that came before.

    Lines are connected by edit distance, directly or through others. Of each
    group the first stays: smallest id, null last, then smallest number. Rows
    that share an id count as one document. Null and empty texts have no lines.
    """
    lines = _lines(docs)
    near = lines.where(F.length("line") >= settings.min_characters)
    same = W.partitionBy("signature")  # a window, so that signatures are made and shuffled once
    shared = _signatures(near, settings).select("*", F.min("name").over(same).alias("a"), F.max("name").over(same).alias("b")).where("a != b")
    index = stored(shared.select("signature", "name").distinct(), "line-index")
    met = index.select("name").distinct().hint("merge")
    sketch = F.when(F.length("line") < settings.long_characters, _sketch(F.col("line")))  # tells little about longer lines
    texts = stored(near.select("name", "line").join(met, "name", "left_semi").dropDuplicates(["name"]).withColumn("sketch", sketch), "line-texts")
    known = index.join(texts.select("name", F.length("line").alias("about")), "name")
    possible = lambda a, b: F.abs(a - b) <= settings.edits(F.greatest(a, b))
    close = lambda a, b: F.coalesce(_close(a["sketch"], b["sketch"], settings.edits(F.greatest(a["about"], b["about"]))), F.lit(True))
    links = connecting_links(known, possible, lambda pairs: _similar(pairs, texts, settings), texts, close)
    groups = connected_components(links).withColumnRenamed("node", "name")
    place = F.struct("doc_key", "line_no")
    first = lines.groupBy("name").agg(F.min(place).alias("first"), F.count("*").alias("n")).join(groups, "name", "left")
    first = stored(first.withColumn("component", F.coalesce("component", "name")), "line-firsts")
    heads = first.groupBy("component").agg(F.min("first").alias("head"), F.sum("n").alias("n")).where("n > 1")
    grouped = first.join(heads.drop("n"), "component").select("name", "head")
    again = lines.select("doc_key", "line_no", "name").join(grouped.hint("merge"), "name").where(place != F.col("head"))
    counted = again.groupBy("doc_key").agg(F.array_sort(F.collect_set("line_no")).alias("repeated"))
    n_lines = F.size(F.filter(F.split(F.coalesce("text", F.lit("")), "\n"), lambda x: F.trim(x) != ""))
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("doc_key"), n_lines.cast("long").alias("n_lines"))
    none = F.array().cast("array<int>")
    return rows.join(counted, "doc_key", "left").select("doc_id", "n_lines", F.coalesce("repeated", none).alias("repeated"))


def drop_repeated_lines(docs: DataFrame, settings: LineSettings = LineSettings()) -> DataFrame:
    """``docs`` without the repeated lines in ``text``. Rows with null ids lose none."""
    found = find_repeated_lines(docs, settings).where(F.size("repeated") > 0).select(F.col("doc_id").alias("line_doc"), "repeated").dropDuplicates(["line_doc"])
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("line_doc")).join(found, "line_doc", "left")
    kept = F.array_join(F.filter(F.split("row.text", "\n"), lambda x, i: ~F.array_contains("repeated", i)), "\n")
    text = F.when(F.col("repeated").isNull(), F.col("row.text")).otherwise(kept)
    return rows.select(F.col("row").withField("text", text).alias("row")).select("row.*")

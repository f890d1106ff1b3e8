"""Exact search for the vectors with the greatest inner products.

Vectors are held in order of descending length. No product passes the product of
both lengths, so a block of short vectors is skipped where a query has already
found better ones. Inside a block, vectors are turned to the axes on which they
vary most. The product over the leading axes, plus that of the lengths of the
rest, bounds the whole product (Cauchy-Schwarz), and only pairs whose
bound reaches the query's least result are multiplied in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from mixprep.llm.tables import numbered, stored
from mixprep.llm.vectors import finite, matrix, summed_products, usual_length
from mixprep.llm.workers import map_batches, ship_package

_FOUND = "query_id long, vec_id long, score long"
#: Stands for a null id, after all others.
_NO_ID = np.iinfo(np.int64).max
#: Up to here, sums of whole numbers are exact in double precision.
_EXACT = 2.0**53


@dataclass(frozen=True)
class SearchSettings:
    """Each task compares up to ``query_rows`` queries with ``block_rows`` vectors, ``slice_rows`` of them at a time.

    The ``first_rows`` longest vectors give each query a least score to start with.
    ``leading`` is the share of the axes that the bound multiplies out.
    """

    top: int = 20
    block_rows: int = 16_384
    query_rows: int = 8_192
    slice_rows: int = 1_024
    first_rows: int = 4_096
    leading: float = 0.75


class Turned:
    """Whole-number vectors with their parts along leading axes and the lengths of the rest."""

    def __init__(self, vectors: np.ndarray, axes: np.ndarray, leading: int):
        self.vectors = vectors
        self.numbers = vectors.astype(float)
        turned = self.numbers @ axes
        self.lead, self.rest = turned[:, :leading], np.linalg.norm(turned[:, leading:], axis=1)
        self.length = np.linalg.norm(self.numbers, axis=1)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact products of each row of ``a`` with each of ``b``, held within the range of a long."""
    bounds = np.iinfo(np.int64)
    out = a.astype(object) @ b.astype(object).T
    return np.clip(out, bounds.min, bounds.max).astype(np.int64)


def _best(query: np.ndarray, vec_id: np.ndarray, score: np.ndarray, top: int) -> np.ndarray:
    """Positions of each query's ``top`` greatest scores, ties to the smaller id, in order of query and rank."""
    order = np.lexsort((vec_id, -score, query))
    query = query[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    return order[rank < top]


def search(query_ids: np.ndarray, queries: Turned, least: np.ndarray, ids: np.ndarray, vectors: Turned, settings: SearchSettings) -> tuple[np.ndarray, ...]:
    """Query number, id and score of each query's greatest products of at least ``least``, without the query's own row."""
    found = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    least = least.astype(float)
    order = np.argsort(-vectors.length, kind="stable")
    for begin in range(0, len(order), settings.slice_rows):
        at = order[begin : begin + settings.slice_rows]
        reach = queries.length * vectors.length[at].max()
        open_ = np.flatnonzero(reach * (1 + 1e-9) >= least)
        for part in np.array_split(open_, -(-len(open_) // settings.slice_rows) or 1):
            slack = 1e-9 * queries.length[part, None] * vectors.length[at] + 1e-9
            bound = queries.lead[part] @ vectors.lead[at].T + queries.rest[part, None] * vectors.rest[at] + slack
            possible = (bound >= least[part, None]) & (query_ids[part, None] != ids[at])
            rows, columns = np.flatnonzero(possible.any(axis=1)), np.flatnonzero(possible.any(axis=0))
            if not len(rows):
                continue
            q, v = part[rows], at[columns]
            if queries.length[q].max() * vectors.length[v].max() < _EXACT:
                scores = (queries.numbers[q] @ vectors.numbers[v].T).astype(np.int64)
            else:
                scores = _products(queries.vectors[q], vectors.vectors[v])
            i, j = np.nonzero(possible[np.ix_(rows, columns)] & (scores >= least[q, None]))
            merged = np.concatenate([found[0], q[i]]), np.concatenate([found[1], ids[v[j]]]), np.concatenate([found[2], scores[i, j]])
            keep = _best(*merged, settings.top)
            found = tuple(x[keep] for x in merged)
            full = np.bincount(found[0], minlength=len(least)) >= settings.top
            last = np.searchsorted(found[0], np.arange(len(least)), "right") - 1
            least[full] = np.maximum(least[full], found[2][last[full]])
    return found


def _ids(column: pa.Array) -> np.ndarray:
    return column.fill_null(_NO_ID).to_numpy(zero_copy_only=False)


def _result(query_ids: np.ndarray, found: tuple[np.ndarray, ...]) -> pa.RecordBatch:
    ids = pa.array(found[1], mask=found[1] == _NO_ID)
    return pa.RecordBatch.from_arrays([pa.array(query_ids[found[0]]), ids, pa.array(found[2])], ["query_id", "vec_id", "score"])


def top_products(queries: DataFrame, vectors: DataFrame, settings: SearchSettings = SearchSettings()) -> DataFrame:
    """For each row of ``queries``, ``query_id``, ``rank``, ``vec_id`` and ``score`` of its greatest inner products.

    Both tables have a ``vec_id`` and a ``vector`` of whole numbers. Ties go to
    the smaller ``vec_id``, null ids last. A row is not found by a query of its
    own id; repeated vectors each count. Queries that repeat an id and its vector
    are one; those with null ids, and vectors that are null, hold null or have an
    unusual length, take no part. Scores beyond a long are held at its ends.
    """
    spark = vectors.sparkSession
    known = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "vector").where(finite("vector"))
    dims = usual_length(known, "vector")
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, c: total + c.cast("double") * c.cast("double")))
    known = known.where(F.size("vector") == dims).withColumn("length", length)
    asked = queries.select(F.col("vec_id").cast("long").alias("vec_id"), "vector").where(finite("vector") & F.col("vec_id").isNotNull())
    asked = asked.where(F.size("vector") == dims).distinct()
    if not dims:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")

    axes = np.linalg.svd(summed_products(known, "vector", dims, lambda x: x.astype(float)))[0]
    leading = max(1, int(dims * settings.leading))
    ranked = numbered(known, [F.desc("length"), F.xxhash64("vec_id")], "place")
    longest = ranked.where(F.col("place") < settings.first_rows).select("vec_id", "vector").toArrow().combine_chunks()
    shared = spark.sparkContext.broadcast((axes, _ids(longest["vec_id"].combine_chunks()), matrix(longest["vector"].combine_chunks())))

    def least_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        axes, ids, first = shared.value
        first = Turned(first, axes, leading)
        for batch in batches:
            query_ids, own = _ids(batch["vec_id"]), Turned(matrix(batch["vector"]), axes, leading)
            query, _, score = search(query_ids, own, np.full(len(batch), -np.inf), ids, first, settings)
            least = np.full(len(batch), np.iinfo(np.int64).min)
            full = np.bincount(query, minlength=len(batch)) >= settings.top
            least[full] = score[np.searchsorted(query, np.flatnonzero(full), "right") - 1]
            need = np.where(full & (own.length > 0), least / np.maximum(own.length, 1), -np.inf)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["vector"], pa.array(least), pa.array(need)], ["vec_id", "vector", "least", "need"])

    begun = map_batches(asked, least_scores, "vec_id long, vector array<long>, least long, need double")
    ordered = numbered(begun, [F.asc("need"), F.asc("vec_id")], "query_place")
    blocks = ranked.withColumn("block", F.floor(F.col("place") / settings.block_rows))
    groups = ordered.withColumn("part", F.floor(F.col("query_place") / settings.query_rows))
    # Blocks grow shorter and groups more demanding, so each meets the first few of the other.
    lengths = blocks.groupBy("block").agg(F.max("length").alias("most")).agg(F.sort_array(F.collect_list("most"), asc=False).alias("lengths"))
    needs = groups.groupBy("part").agg(F.min("need").alias("need")).agg(F.sort_array(F.collect_list("need")).alias("needs"))
    plan = F.broadcast(stored(lengths.crossJoin(needs), "search-plan"))  # one row
    meet = lambda length, need: length * (1 + 1e-9) >= need
    first = lambda met: F.explode(F.when(F.size(met) > 0, F.sequence(F.lit(0), F.size(met) - 1)).cast("array<long>"))
    met_blocks = F.filter("lengths", lambda length: meet(length, F.get("needs", F.col("part"))))
    met_parts = F.filter("needs", lambda need: meet(F.get("lengths", F.col("block")), need))
    left = groups.crossJoin(plan).select("vec_id", "vector", "least", "part", first(met_blocks).alias("block"))
    right = blocks.crossJoin(plan).select("vec_id", "vector", first(met_parts).alias("part"), "block")

    def compare(queries: pa.Table, block: pa.Table) -> pa.Table:
        if not len(queries) or not len(block):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})
        turned = [Turned(matrix(t["vector"].combine_chunks()), shared.value[0], leading) for t in (queries, block)]
        query_ids = _ids(queries["vec_id"].combine_chunks())
        found = search(query_ids, turned[0], queries["least"].to_numpy(), _ids(block["vec_id"].combine_chunks()), turned[1], settings)
        return pa.Table.from_batches([_result(query_ids, found)])

    ship_package(spark)
    found = left.groupBy("part", "block").cogroup(right.groupBy("part", "block")).applyInArrow(compare, _FOUND)
    best = W.partitionBy("query_id").orderBy(F.desc("score"), F.asc_nulls_last("vec_id"))
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= settings.top).select("query_id", "rank", "vec_id", "score")

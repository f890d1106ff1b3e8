"""Connected components of graphs whose edges are found by comparing what shares a signature."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mixprep.llm.tables import stored

#: Rounds in which names are compared with one other each, before all that are left apart.
ROUNDS = 2


def connected_components(edges: DataFrame) -> DataFrame:
    """For each ``node`` of the edges ``a`` to ``b``, the smallest node it is connected with, as ``component``.

    Each round takes the smallest component among the neighbours, then that
    component's own, so long chains need few rounds. No group is held in one place.
    """
    both = stored(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "component-edges")
    found = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b")).select("node", F.least("node", "b").alias("component")), "components")
    while True:
        near = both.join(found.select(F.col("node").alias("b"), "component"), "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        moved = stored(found.join(near, "node").select("node", F.least("component", "near").alias("component"), F.col("component").alias("before")), "components")
        roots = moved.select(F.col("node").alias("component"), F.col("component").alias("root"))
        after = stored(moved.join(roots, "component").select("node", F.col("root").alias("component"), (F.col("root") != F.col("before")).alias("changed")), "components")
        found = after.select("node", "component")
        if after.where("changed").isEmpty():
            return found


def differing_bits(a: Column, b: Column, places: Iterable[int]) -> Column:
    """How many bits differ between the numbers that two arrays hold at ``places``."""
    return sum((F.bit_count(F.get(a, F.lit(i)).bitwiseXOR(F.get(b, F.lit(i)))) for i in places), F.lit(0))


def connecting_links(
    index: DataFrame,
    possible: Callable[[Column, Column], Column],
    similar: Callable[[DataFrame], DataFrame],
    sketches: DataFrame,
    close: Callable[[Column, Column], Column],
) -> DataFrame:
    """Enough similar pairs ``a`` and ``b`` to connect all names that similar pairs connect.

    ``index`` has a row for each ``signature`` of each ``name``, with what is known
    ``about`` it. In a few rounds, each name is compared with one other only: the
    one that shares signatures with most, among those of another component. Then
    all that share a signature and are still apart are compared. ``possible`` tells
    from what is known about two names whether they can be similar, and
    ``similar`` returns the pairs that are. The last comparison could take many
    pairs, so ``close`` first rules out those whose ``sketch`` differs too much;
    ``sketches`` has one for each name, and two similar names must pass. In the
    largest component of a signature, names are not compared with each other.
    """
    crowds = index.groupBy("signature").agg(F.count("*").alias("crowd"))
    ranks = index.join(crowds, "signature").groupBy("name").agg(F.sum("crowd").alias("rank"))
    left = stored(index.join(ranks, "name").withColumn("component", F.col("name")), "signature-names")
    tried, links = None, None
    for _ in range(ROUNDS):
        centres = left.groupBy("signature").agg(F.max(F.struct("rank", "name", "about", "component")).alias("centre"))
        met = left.join(centres, "signature").where((F.col("component") != F.col("centre.component")) & possible(F.col("about"), F.col("centre.about")))
        chosen = met.groupBy("name").agg(F.max(F.struct("centre.rank", F.col("centre.name").alias("other"))).alias("best"))
        pairs = chosen.select(F.least("name", "best.other").alias("a"), F.greatest("name", "best.other").alias("b")).distinct()
        pairs = stored(pairs if tried is None else pairs.join(tried, ["a", "b"], "left_anti"), "signature-pairs")
        if pairs.isEmpty():
            tried, links = (pairs, pairs) if tried is None else (tried, links)
            break
        found = stored(similar(pairs), "signature-links")
        tried, links = (pairs, found) if tried is None else (tried.union(pairs), links.union(found))
        placed = left.drop("component").join(connected_components(links).withColumnRenamed("node", "name"), "name", "left")
        placed = placed.withColumn("component", F.coalesce("component", "name"))
        apart = placed.groupBy("signature").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high").select("signature")
        left = stored(placed.join(apart, "signature", "left_semi"), "signature-names")
    sizes = left.groupBy("signature", "component").agg(F.count("*").alias("size"))
    largest = sizes.groupBy("signature").agg(F.max_by("component", "size").alias("largest"))
    known = left.join(largest, "signature").join(sketches.select("name", "sketch"), "name")
    known = known.select("signature", "name", "component", (F.col("component") == F.col("largest")).alias("most"), F.struct("about", "sketch").alias("known"))
    a = known.where("not most").select("signature", *[F.col(c).alias(f"a_{c}") for c in ("name", "component", "known")])
    b = known.select("signature", *[F.col(c).alias(f"b_{c}") for c in ("name", "component", "known", "most")])
    once = (F.col("a_component") != F.col("b_component")) & (F.col("b_most") | (F.col("a_name") < F.col("b_name")))
    can_be = possible(F.col("a_known.about"), F.col("b_known.about")) & close(F.col("a_known"), F.col("b_known"))
    rest = a.join(b, "signature").where(once & can_be).select(F.least("a_name", "b_name").alias("a"), F.greatest("a_name", "b_name").alias("b"))
    pairs = stored(rest.distinct().join(tried, ["a", "b"], "left_anti"), "signature-pairs")
    return links.union(stored(similar(pairs), "signature-links"))

"""Whitening, product search and collocations against plain computations on small tables, odd rows included."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from mixprep.llm.collocations import CollocationSettings, collocations
from mixprep.llm.top_products import SearchSettings, top_products
from mixprep.llm.whitening import fit_whitening, spectral_components, whiten

VECTORS = "vec_id long, vector array<long>"


@pytest.mark.parametrize("variances", [[5.0], [1e6, 3.0, 2.0, 1e-3], [4.0] * 3 + [1.0] * 4, [2.0, 1.0, 0.0, 0.0], list(np.geomspace(1, 1e8, 40))])
def test_components_are_eigenvectors(variances):
    turn = np.linalg.qr(np.random.default_rng(3).standard_normal((len(variances),) * 2))[0]
    covariance = turn * variances @ turn.T
    values, vectors = spectral_components((covariance + covariance.T) / 2)
    size = max(variances)
    assert np.allclose(values, sorted(variances, reverse=True), atol=1e-13 * size)
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-13
    assert np.abs(covariance @ vectors - vectors * values).max() < 1e-13 * size


def test_whitened_vectors_have_unit_covariance(spark):
    x = np.random.default_rng(1).integers(-40, 40, (300, 5)) @ np.diag([1, 2, 3, 4, 0]) + 1_000_000
    odd = [(900, None), (901, [1, None, 3, 4, 5]), (902, [1, 2]), (903, [])]
    rows = spark.createDataFrame([*((i, v.tolist(), "kept") for i, v in enumerate(x)), *((*r, "dropped") for r in odd)], VECTORS + ", `a.b` string")
    fit = fit_whitening(rows, "vector", most=5)
    out = whiten(rows, "vector", fit).collect()
    assert len(out) == 300 and {r["a.b"] for r in out} == {"kept"} and fit.rows == 300
    whitened = np.array([r["whitened"] for r in out], float)
    assert np.isnan(whitened[:, 4]).all()  # a component without variance
    assert np.abs(np.cov(whitened[:, :4].T, bias=True) - np.eye(4)).max() < 1e-9 and fit.error < 1e-9
    assert np.isclose(sum(fit.explained), 1)


def test_nothing_to_whiten(spark):
    assert fit_whitening(spark.createDataFrame([(1, None)], VECTORS), "vector") is None
    alone = fit_whitening(spark.createDataFrame([(1, [3, 4])], VECTORS), "vector")
    assert alone.error is None and alone.explained == (None, None)


@pytest.mark.parametrize("settings", [SearchSettings(top=3), SearchSettings(top=3, block_rows=16, query_rows=5, slice_rows=7, first_rows=9)])
def test_search_finds_the_greatest_products(spark, settings):
    rng = np.random.default_rng(2)
    vectors = rng.integers(-9, 9, (120, 6)) * rng.integers(1, 5, (120, 1))
    vectors[40:80] = vectors[40]  # many equal vectors, so many ties
    vectors[7] = 0
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(500, None), (501, [1, None, 1, 1, 1, 1]), (502, [1]), (None, [1] * 6), (0, rows[0][1])]
    table = spark.createDataFrame([*rows, *odd], VECTORS)
    found = top_products(table.where("vec_id % 10 = 0"), table, settings).collect()
    known = [*rows, (None, [1] * 6), (0, rows[0][1])]
    order = lambda r: (-r[1], r[0] is None, r[0] or 0)
    for query in range(0, 120, 10):
        scores = [(i, int(np.dot(vectors[query], v))) for i, v in known if i != query]
        got = sorted((r["rank"], r.vec_id, r.score) for r in found if r.query_id == query)
        assert [g[1:] for g in got] == sorted(scores, key=order)[:3]
    assert {r.query_id for r in found} == set(range(0, 120, 10))


def test_search_of_huge_and_missing_vectors(spark):
    table = spark.createDataFrame([(0, [1 << 40, 1]), (1, [1 << 40, 3]), (2, [1 << 10, 5])], VECTORS)
    found = top_products(table.where("vec_id = 0"), table).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in found] == [(1, (1 << 63) - 1), (2, (1 << 50) + 5)]
    assert top_products(table.limit(0), table.limit(0)).count() == 0


def _phrases(rows, least, covered, top):
    """What the collocations of ``rows`` are, by counting every phrase."""
    counts, sizes = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            sizes[lang or "und"] += len(words)
            for k in range(1, 5):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = set()
    for lang, found in counts.items():
        often = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        inside = Counter()
        for p, a in often.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    inside[p[i : i + k]] = max(inside[p[i : i + k]], a)
        best = []
        for p, a in often.items():
            if 100 * inside[p] < covered * a:
                score, k = min((2_000_000 * a // (found[p[:k]] + found[p[k:]]), k) for k in range(1, len(p)))
                best.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        out |= {(lang, i, p.decode(), -a, l, r, sizes[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(best)[:top], 1)}
    return out


@pytest.mark.parametrize("settings", [CollocationSettings(least_count=3, top=40), CollocationSettings(least_count=3, top=40, ranked=4, bits=15)])
def test_collocations_match_a_plain_count(spark, settings):
    rng = np.random.default_rng(5)
    words = np.array(["New", "york", "été", "a", "b", "c d", "x" * 300, "e,", "f.\n", "g\t"])
    rows = [(["en", "fr", None][i % 3], " ".join(rng.choice(words, rng.integers(0, 60), p=[0.2, 0.2, *[0.075] * 8]))) for i in range(60)]
    rows += [("en", None), ("fr", ""), rows[0], rows[0], (None, "...")]
    docs = spark.createDataFrame(rows, "lang string, text string")
    assert {tuple(r) for r in collocations(docs, settings).collect()} == _phrases(rows, 3, 80, 40)


def test_no_collocations_without_texts(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0

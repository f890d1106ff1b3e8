"""Operators on small tables made up here: null, empty, very long, repeated and tied rows, empty tables, extra columns."""

from __future__ import annotations

import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from mixprep.llm.contamination import ContainmentSettings, contaminated_documents, remove_contaminated
from mixprep.llm.exact_copies import find_exact_copies
from mixprep.llm.language import LanguageSettings, Words, _borders_by_matrices, _borders_in_turn, identify_language, keep_known_languages, train
from mixprep.llm.mixing import mix, plan_mix
from mixprep.llm.near_copies import NearCopySettings, drop_near_copies, group_near_copies
from mixprep.llm.packing import Encoder, PackSettings, pack_documents
from mixprep.llm.quality import classify_quality
from mixprep.llm.repeated_lines import drop_repeated_lines, edit_distance, find_repeated_lines, signatures
from mixprep.llm.repeated_passages import remove_repeated_passages
from mixprep.llm.toxicity import classify_toxicity
from mixprep.llm.words import text_chunks

SCHEMA = "doc_id long, text string, lang string, source string, size string, name string"


def words(seed: int, n: int) -> str:
    choose = random.Random(seed)
    return " ".join("".join(choose.choice("abcdefgh") for _ in range(5)) for _ in range(n))


LONG = words(1, 6000)
ODD = [
    (1, words(2, 60), "en", "a", "x", "x"),
    (2, words(2, 60), "en", "a", "x", "x"),
    (3, words(2, 59) + " changed", None, None, None, None),
    (4, None, "en", "b", "x", "x"),
    (5, "", None, None, None, None),
    (6, " \n\t ", "en", "b", "x", "x"),
    (7, LONG, "en", "c", "x", "x"),
    (8, "12 34 !?", "en", "c", "x", "x"),
    (None, words(3, 30), "en", "a", "x", "x"),
    (9, f"{words(4, 40)}\nIntro. {words(5, 30)} And more.\n{words(2, 12)}", "en", "a", "x", "x"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ODD, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(1, 1, 0), (2, 1, 0), (None, 0, 1), (8, None, None)], "doc_id long, quality int, toxic int")


def by_id(df) -> dict:
    return {r.doc_id: r for r in df.collect()}


@pytest.mark.parametrize("classify", [classify_quality, classify_toxicity])
def test_classifiers_score_every_row(docs, none, labels, classify):
    scored = classify(docs, labels).collect()
    assert len(scored) == len(ODD) and all(0 <= r.score <= 1 and r.held_out is not None for r in scored)
    assert classify(none, labels).count() == 0
    assert classify(docs, labels.limit(0)).count() == len(ODD)


def test_toxic_words_are_learnt(spark):
    # "grumble" is an insult made up for this test
    rows = [(i, f"{words(i, 30)} grumble{i % 3} {words(-i, 9)}" if i % 4 == 0 else words(i, 40)) for i in range(600)]
    made = spark.createDataFrame(rows, "doc_id long, text string")
    labels = made.select("doc_id", F.lit(1).alias("quality"), (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    held = classify_toxicity(made, labels).where("held_out").collect()
    assert held and sum(r.predicted == (r.doc_id % 4 == 0) for r in held) >= 0.95 * len(held)


def test_pairs_of_terms_that_tell_nothing_alone_are_learnt(spark):
    # Made up for the test: a text is toxic if it holds both of two harmless words, or neither.
    choose = random.Random(4)
    rows = []
    for i in range(4000):
        badger, meadow = choose.random() < 0.5, choose.random() < 0.5
        text = [*choose.choices([f"w{k:03}" for k in range(200)], k=25), *["badger"] * badger, *["meadow"] * meadow]
        choose.shuffle(text)
        rows.append((i, " ".join(text), int(badger == meadow)))
    made = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    held = classify_toxicity(made.drop("toxic"), made).where("held_out").collect()
    assert held and sum(r.predicted == rows[r.doc_id][2] for r in held) >= 0.95 * len(held)


def test_quality_is_learnt(spark):
    rows = [(i, f"{words(i, 20)} {'click here now' if i % 3 == 0 else 'as shown above'} {words(-i, 20)}") for i in range(600)]
    made = spark.createDataFrame(rows, "doc_id long, text string")
    labels = made.select("doc_id", (F.col("doc_id") % 3 != 0).cast("int").alias("quality"))
    held = classify_quality(made, labels).where("held_out").collect()
    assert held and sum(r.predicted == (r.doc_id % 3 != 0) for r in held) >= 0.95 * len(held)


def test_language_of_switching_texts(spark, docs, none):
    soft, hard = (lambda i, n, c: " ".join("".join(random.Random(i * n + k).choices(c, k=6)) for k in range(n))), "krtpzg"
    rows = [(i, f"{soft(i, 40, 'aeioul')} {soft(i, 9, hard)}", "soft") for i in range(80)] + [(i, soft(i, 40, hard), "hard") for i in range(80, 160)]
    made = spark.createDataFrame([*rows, (999, "1 2 3", "soft"), (998, None, None)], "doc_id long, text string, lang string")
    found = by_id(identify_language(made))
    assert sum(found[i].lang_pred == lang for i, _, lang in rows) >= 155
    assert found[999].lang_pred == found[998].lang_pred == "und" and found[999].score == 0
    assert identify_language(none).count() == 0
    assert {r.doc_id for r in keep_known_languages(docs).collect()} == {1, 2, 3, 7, 9, None}


def test_rare_languages_are_learnt(spark):
    made = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("some words").alias("text"), F.when(F.col("id") < 8, "rare").otherwise("common").alias("lang"))
    assert train(made, LanguageSettings(max_training_rows=20, steps=1)).languages == ("common", "rare")


def test_many_languages(spark):
    # Made up for the test: each language has 20 words of its own.
    own = {i: words(9000 + i, 20).split() for i in range(100)}
    choose = random.Random(5)
    rows = [(i, " ".join(choose.choices(own[i % 100], k=choose.choice((8, 40, 100)))), f"l{i % 100:02}") for i in range(2000)]
    made = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    held = identify_language(made, LanguageSettings(max_cells=100_000)).where("held_out").collect()
    assert held and sum(r.lang_pred == f"l{r.doc_id % 100:02}" for r in held) >= 0.95 * len(held)


def test_sums_over_blocks_agree():
    random_ = np.random.default_rng(6)
    texts = pa.array([words(i, n) for i, n in enumerate((1, 31, 32, 33, 64, 200, 0, 500))])
    blocks = Words(next(text_chunks(texts)), 10)
    emissions, change = blocks.emissions(random_.normal(size=(1 << 10, 3)).astype(np.float32)), random_.random((3, 3)).astype(np.float32)
    sums = []
    for fill in (_borders_by_matrices, _borders_in_turn):
        left, right = np.full((2, 3, emissions.shape[2]), 1 / 3, np.float32)
        fill(emissions, change, blocks, left, right)
        sums.append((left, right))
    assert np.allclose(sums[0], sums[1], atol=1e-4)


def test_texts_stay_if_no_language_can_be_learnt(docs):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert {r.doc_id for r in keep_known_languages(unlabelled).collect()} == {1, 2, 3, 7, 9, None}


def test_exact_copies(docs, none):
    found = by_id(find_exact_copies(docs))
    assert found[2].keep_id == 1 and found[2].group_size == 2 and not found[2].kept and found[1].kept
    assert {found[i].keep_id for i in (4, 5, 6)} == {6}  # without white space all are empty; 6 is the longest
    assert find_exact_copies(none).count() == 0


def test_near_copies(docs, none):
    found = by_id(group_near_copies(docs))
    assert found[3].component_id == 1 and found[4].component_id == 4 and found[4].n_shingles == 0 and found[8].n_shingles == 1
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1, 4, 5, 6, 7, 8, 9, None}
    assert group_near_copies(none).count() == 0


def test_near_copies_without_ids_of_their_own(spark):
    rows = [(i, words(i, 60)) for i in range(1, 7)] + [(key, words(i, 59) + " changed") for i in range(1, 7) for key in [None if i < 4 else 9]]
    found = group_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.component_id for r in found) == sorted([*range(1, 7)] * 2)


def test_contamination(spark, docs, none):
    items = spark.createDataFrame([(1, words(5, 30).upper()), (2, words(99, 30)), (3, None), (4, "")], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in contaminated_documents(docs, items).collect()] == [(9, 1)]
    assert remove_contaminated(docs, items).count() == len(ODD) - 1
    by_shuffle = ContainmentSettings(broadcast_rows=0, broadcast_keys=0)
    assert remove_contaminated(docs, items, by_shuffle).count() == len(ODD) - 1
    assert contaminated_documents(none, items).count() == 0 and remove_contaminated(docs, items.limit(0)).count() == len(ODD)


def test_short_items_are_found_inside_longer_texts(spark, docs):
    items = spark.createDataFrame([(1, " ".join(words(5, 30).split()[7:10])), (2, "and more"), (3, "more and")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in contaminated_documents(docs, items).collect()} == {(9, 1), (9, 2)}
    assert contaminated_documents(docs, items, ContainmentSettings(least_words=4)).count() == 0


def test_mix_meets_its_targets(spark, docs, none):
    rows = [(i, words(i, 5 + i % 90), f"s{i % 3}" if i % 7 else None) for i in range(900)]
    made = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = plan_mix(made).groupBy("row.source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"), F.max("copies").alias("most"))
    assert all(abs(r.taken - r.target) <= 0.02 * r.target + 90 and r.most <= 2 for r in plan.collect())
    assert mix(docs).columns == docs.columns and mix(none).count() == 0


def test_packing_keeps_every_token(docs, none):
    vocabulary = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoder, parts = Encoder(vocabulary.read_bytes(), 1000), {}
    for r in pack_documents(docs, vocabulary, PackSettings(length=256)).collect():
        ids = np.frombuffer(r.ids, np.uint16)
        assert len(ids) == 256 and r.position_resets == r.cumulative_lengths[:-1]
        for a, b, doc, offset in zip(r.cumulative_lengths[:-1], r.cumulative_lengths[1:], r.doc_ids, r.doc_offsets, strict=True):
            parts.setdefault(doc, {})[offset] = ids[a:b].tolist()
    texts = {doc: encoder.encoding.decode([t for o in sorted(p) for t in p[o]][:-1]) for doc, p in parts.items()}
    assert texts == {row[0]: row[1] for row in ODD if row[1]}
    assert pack_documents(none, vocabulary).count() == 0


def test_repeated_passages_match_brute_force(docs, none):
    seen, found = set(), by_id(remove_repeated_passages(docs))
    for doc_id, text, *_ in sorted(ODD, key=lambda r: (r[0] is None, r[0])):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for p in range(len(data) - 99):
            gone[p : p + 100] |= data[p : p + 100] in seen
            seen.add(data[p : p + 100])
        assert found[doc_id].kept == np.frombuffer(data, np.uint8)[~gone].tobytes() and found[doc_id].n_removed == gone.sum()
    assert remove_repeated_passages(none).count() == 0


def test_repeated_lines(spark, none):
    base = words(7, 12)
    rows = [(1, f"{base}\nshort\n\n{words(8, 9)}"), (2, f"new {words(9, 5)}\n{base[:20]}X{base[21:]}y\nshort"), (3, None), (4, "")]
    made = spark.createDataFrame(rows, "doc_id long, text string")
    found = by_id(find_repeated_lines(made))
    assert found[1].repeated == [] and found[2].repeated == [1, 2] and found[3].n_lines == 0
    assert by_id(drop_repeated_lines(made))[2].text == f"new {words(9, 5)}"
    assert find_repeated_lines(none).count() == 0


def test_repeated_lines_with_changed_words(spark):
    rows = []
    for i, n in enumerate((7, 9, 10, 24, 25, 26, 60, 200)):  # lines of 41 to 1199 characters, around the borders of the length bands
        line = words(50 + i, n).split()
        changed = [w if k % 24 != n // 2 % 24 else w[:2] + "xyz" for k, w in enumerate(line)]
        rows += [(2 * i, " ".join(line)), (2 * i + 1, " ".join(changed))]
    found = by_id(find_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")))
    assert all(found[i].repeated == [0] * (i % 2) for i in range(len(rows)))


def test_edit_distance_matches_the_full_matrix(spark):
    choose, rows = random.Random(3), []
    for _ in range(400):
        a = [choose.choice("abé") for _ in range(choose.randint(3, 70))]
        b = list(a)
        for _ in range(choose.randint(0, 4)):
            at = choose.randrange(len(b) + 1)
            b[at : at + choose.randint(0, 1)] = choose.choices("abéx", k=choose.randint(0, 1))
        if b and abs(len(a) - len(b)) <= 2:
            rows.append(("".join(a), "".join(b)))
    pairs = spark.createDataFrame(rows, "a string, b string").select("a", "b", F.split("a", "").alias("x"), F.split("b", "").alias("y"))
    both = pairs.select(edit_distance(F.col("x"), F.col("y"), 2).alias("ours"), F.levenshtein("a", "b").alias("full"), F.arrays_overlap(signatures(F.col("a"), 2), signatures(F.col("b"), 2)).alias("meet"), F.length("b").alias("n"))
    assert all((r.ours == r.full and (r.meet or r.n < 3)) if r.full <= 2 else r.ours > 2 for r in both.collect())


def test_near_copies_match_all_pairs(spark):
    choose = random.Random(8)
    base = [words(seed, size).split() for seed, size in ((20, 30), (21, 90), (22, 900), (23, 2500))]
    texts = []
    for original in base:
        for _ in range(14):
            copy = list(original)
            for at in choose.sample(range(len(copy)), choose.randint(0, len(copy) // 25 + 1)):
                copy[at] = words(choose.randint(100, 10**6), 1)
            texts.append(" ".join(copy[choose.randint(0, 2) :]))
    texts += [texts[0], "one", "two words", ""]
    sets = [{tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} if (w := t.split()) else set() for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    assert 4 < len(set(group)) < len(texts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for settings in (NearCopySettings(), NearCopySettings(frequent=3)):
        found = {r.doc_id: (r.n_shingles, r.component_id) for r in group_near_copies(docs, settings).collect()}
        assert found == {i: (len(sets[i]), group[i]) for i in range(len(texts))}


def test_mixed_and_unwanted_languages_are_rejected(spark):
    english, german = "the quick fox and the lazy dog were here", "der schnelle fuchs und der faule hund waren hier"
    # Made up for the test: each language repeats one sentence.
    known = [(i, (english, german)[i % 2], ("en", "de")[i % 2]) for i in range(40)]
    docs = spark.createDataFrame([*known, (90, f"{english} {german}", None), (91, "?!", "en"), (92, None, "en")], "doc_id long, text string, lang string").withColumn("a.b", F.lit(1))
    keep = lambda **how: {r.doc_id for r in keep_known_languages(docs, **how).collect()}
    assert keep() == {*range(40), 90}
    assert keep(least_score=0.8) == set(range(40))
    assert keep(languages=("de",)) - {90} == set(range(1, 40, 2))

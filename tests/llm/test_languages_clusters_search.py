"""Language detection, clustering and ranked search against plain versions of the same rules, on awkward rows.

All texts and vectors here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from monthly_lake.llm import centroids, languages, ranked_search
from monthly_lake.llm.centroids import cluster_vectors
from monthly_lake.llm.languages import best_languages, detect_languages, learn_languages
from monthly_lake.llm.ranked_search import rank_documents

ENGLISH = "the weather was fine and they walked through the old town with their friends"
GERMAN = "das wetter war schön und sie gingen durch die alte stadt mit ihren freunden"
RUSSIAN = "погода была хорошая и они гуляли по старому городу со своими друзьями"
GREEK = "ο καιρός ήταν καλός και περπατούσαν στην παλιά πόλη με τους φίλους τους"
TAUGHT = [(ENGLISH, "en"), (GERMAN, "de"), (RUSSIAN, "ru"), (None, "en"), ("no language given", None), ("", "de")]


@pytest.fixture(scope="module")
def model(spark):
    return learn_languages(spark.createDataFrame(TAUGHT, "text string, lang string"))


def test_languages_of_whole_texts_and_their_spans(spark, model, monkeypatch):
    assert model.languages == ["de", "en", "ru"]
    mixed = f"{ENGLISH}. {GERMAN}! {RUSSIAN}"
    rows = [
        (1, ENGLISH.upper(), "x"), (2, mixed, "x"), (2, mixed, "x"), (3, None, "x"), (4, "", "x"), (5, "12 — 34 ?!́", "x"),
        (6, f"{GERMAN}\n" * 40_000, "x"), (7, GREEK, "x"), (8, "x" * 3_000_000, "x"), (None, "город", None),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3)
    found = detect_languages(docs, model, ["doc_id", "lang"]).collect()
    assert len(found) == len(rows)
    by_id = {r.doc.doc_id: r for r in found}
    assert [by_id[n].lang for n in (1, 6, None)] == ["en", "de", "ru"] and by_id[1].score == 1.0
    assert all(by_id[n].lang == "und" and by_id[n].score == 0 and by_id[n].spans == [] for n in (3, 4, 5))
    assert by_id[7].lang in model.languages, "no language is written in this script, so none is ruled out"
    assert [mixed[s.start : s.end] for s in by_id[2].spans] == [ENGLISH, GERMAN, RUSSIAN]
    assert [s.lang for s in by_id[2].spans] == ["en", "de", "ru"]
    nothing = learn_languages(spark.createDataFrame([], "text string, lang string"))
    assert {r.lang for r in detect_languages(docs, nothing, ["doc_id"]).collect()} == {"und"}
    assert detect_languages(docs.limit(0), model, ["doc_id"]).count() == 0


def test_cutting_long_texts_changes_nothing(monkeypatch, model):
    texts = [f"{ENGLISH} {GERMAN} {RUSSIAN} " * 3, "", ENGLISH]
    whole = languages.label_texts(texts, model, 12.0)
    monkeypatch.setattr(languages, "CHARS_AT_ONCE", 7)
    for one, other in zip(whole, languages.label_texts(texts, model, 12.0), strict=True):
        assert np.array_equal(one, other)


def test_best_languages_equal_the_best_of_all_paths():
    rng = np.random.default_rng(5)
    lengths = np.array([3, 0, 5, 1, 5])
    scores, penalty = rng.normal(size=(lengths.sum(), 3)) * 2, 1.5
    found, start = best_languages(scores, lengths, penalty), 0

    def value(path, part):
        return sum(part[n, lang] for n, lang in enumerate(path)) - penalty * sum(a != b for a, b in pairwise(path))

    for n in lengths:
        part = scores[start : start + n]
        best = max(value(path, part) for path in product(range(3), repeat=int(n)))
        assert math.isclose(value(found[start : start + n], part), best, abs_tol=1e-9)
        start += n


def plain_clusters(rows, clusters, rounds, size):
    """Every distance of every round, in whole numbers."""
    usable = [
        (vec_id, [math.floor(1024 * x) for x in v]) for vec_id, v in rows
        if v is not None and len(v) == size and all(x is not None and math.isfinite(x) and abs(x) < 2**17 for x in v)
    ]
    usable.sort(key=lambda r: (hashlib.sha256(f"3:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    middle = [v for _, v in usable[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), n) for n, c in enumerate(middle))

    for _ in range(rounds):
        members = [[] for _ in middle]
        for _, v in usable:
            members[nearest(v)[1]].append(v)
        middle = [[sum(x) // len(m) for x in zip(*m, strict=True)] if m else c for m, c in zip(members, middle, strict=True)]
    return Counter((vec_id, nearest(v)[1], nearest(v)[0], ",".join(map(str, middle[nearest(v)[1]]))) for vec_id, v in usable)


def test_clusters_equal_those_of_all_distances(spark):
    rng = np.random.default_rng(11)
    middles = rng.normal(size=(5, 4))
    rows = [(n, (middles[n % 5] + rng.normal(size=4) * 0.2).tolist()) for n in range(300)]
    rows += [(900, rows[0][1])] * 40 + [(None, rows[1][1]), (901, None), (902, [1.0]), (903, [None, 1.0, 1.0, 1.0])]
    rows += [(904, [math.nan, 1.0, 1.0, 1.0]), (905, [math.inf, 1.0, 1.0, 1.0]), (906, [2.0**17, 0.0, 0.0, 0.0]), (907, [])]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, point string").repartition(4)
    found = cluster_vectors(table, ["vec_id", "point"], clusters=6, rounds=4, size=4, pivots=3).collect()
    want = plain_clusters(rows, 6, 4, 4)
    assert Counter((r.doc.vec_id, r.cluster, r.distance, ",".join(map(str, r.centroid))) for r in found) == want
    assert {r.inertia for r in found} == {sum(r.distance for r in found)}
    for r in found:
        assert r.cluster_inertia == sum(o.distance for o in found if o.cluster == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, r.centroid)).encode()).hexdigest()
    few = cluster_vectors(table.where("vec_id < 3"), ["vec_id"], clusters=6, rounds=2, size=4).collect()
    assert len(few) == 3 and {r.distance for r in few} == {0}
    assert cluster_vectors(table.limit(0), ["vec_id"], size=4).count() == 0


def test_pivots_rule_out_most_centroids(monkeypatch):
    rng = np.random.default_rng(2)
    middles = rng.integers(-9000, 9000, size=(20, 3))
    points = np.repeat(middles, 50, axis=0) + rng.integers(-50, 50, size=(1000, 3))
    pivots = centroids.spread_out(points, 6)
    to_pivots, rows = centroids.distances(points, pivots), []
    exact = centroids.squared
    monkeypatch.setattr(centroids, "squared", lambda a, b: rows.append(len(a)) or exact(a, b))
    best, _ = centroids.nearest_centroids(points, to_pivots, middles, pivots)
    assert np.array_equal(best, np.repeat(np.arange(20), 50))
    assert sum(rows) < 2 * len(points), "of 20 distances a point, fewer than two are computed"


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def plain_ranking(docs, items, k):
    """Every score of every document."""
    counted = [(doc_id, Counter(terms)) for doc_id, text in docs if (terms := plain_terms(text))]
    total, found = sum(sum(held.values()) for _, held in counted), []
    for item_id, text in items:
        scores = []
        for doc_id, held in counted:
            length, score = 25 + (75 * sum(held.values()) * len(counted)) // total, 0
            for term in plain_terms(text):
                df = sum(term in other for _, other in counted)
                weight = math.floor(1000 * math.log((2 * len(counted) + 2) / (2 * df + 1)))
                score += weight * ((10**9 * held[term]) // (1000 * held[term] + 8 * length))
            if score:
                scores.append((-score, doc_id is None, doc_id))
        found += [(item_id, n, doc_id, -score) for n, (score, _, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return Counter(found)


def test_ranking_equals_that_of_all_scores(spark, monkeypatch):
    rng = np.random.default_rng(8)
    vocabulary = [f"W{n}" for n in range(60)] + ["Ümlaut", "ümlaut", "naïve", "日本"]
    odds = 1 / np.arange(1, len(vocabulary) + 1)
    words = rng.choice(vocabulary, size=(240, 12), p=odds / odds.sum())
    docs = [(n, "-".join(row[: rng.integers(1, 13)])) for n, row in enumerate(words)]
    docs += [(500 + n, docs[3][1]) for n in range(30)] + [(3, docs[3][1]), (None, docs[3][1]), (600, None), (601, ""), (602, "?! \n")]
    docs.append((603, "w1 w2, " * 200_000))
    items = [(n, " ".join(rng.choice(vocabulary, 9))) for n in range(12)]
    items += [(3, items[3][1]), (None, docs[3][1]), (20, None), (21, "unheard of"), (22, "w1 W1 w1")]
    table = spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id long, text string, score int, item_id int").repartition(5)
    searched = spark.createDataFrame(items, "item_id long, text string")
    want = plain_ranking(docs, items, 4)
    assert Counter(map(tuple, rank_documents(table, searched, 4).collect())) == want
    # In several passes, with small batches, so that later ones meet the scores of earlier ones.
    monkeypatch.setattr(ranked_search, "SEARCH_BYTES", 200)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 20)
    try:
        assert Counter(map(tuple, rank_documents(table, searched, 4).collect())) == want
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert rank_documents(table.limit(0), searched).count() == rank_documents(table, searched.limit(0)).count() == 0


def test_no_accumulators_once_the_rest_cannot_reach_the_best():
    doc, term = np.array([0, 1, 0, 1, 2, 3]), np.array([0, 0, 1, 1, 1, 1])
    postings = ranked_search.Postings(doc, term, np.array([50, 40, 5, 5, 5, 5]), 4)
    search = ranked_search.Search(0, np.array([0, 1]), np.array([1, 1]))
    assert postings.scores(search, 2, 1).tolist() == [55, 45, 0, 0]
    assert postings.scores(search, 3, 1).tolist() == [55, 45, 5, 5]


def test_equal_texts_in_one_table_are_ranked_by_id(spark):
    docs = spark.range(1000).select((999 - F.col("id")).alias("doc_id"), F.lit("same words").alias("text")).repartition(7)
    docs = docs.unionByName(spark.range(5000, 5100).select(F.col("id").alias("doc_id"), F.lit("others").alias("text")))
    found = rank_documents(docs, spark.createDataFrame([(1, "same")], "item_id long, text string"), 5).orderBy("rank").collect()
    assert [r.doc_id for r in found] == [0, 1, 2, 3, 4] and len({r.score for r in found}) == 1

"""Toxicity index against all pairs, and held-out accuracy on texts made up for the test."""

import random

import numpy as np

from postlens.llm import toxicity


def test_nearest_examples_match_all_pairs():
    rng = np.random.default_rng(7)
    counts = rng.poisson(0.15, size=(700, 30))
    counts = counts[counts.any(axis=1)]
    idf = rng.uniform(0.5, 3, 30)
    vectors = toxicity.weights(counts, idf)
    n = len(vectors)
    index = toxicity.build_index(vectors, idf, np.arange(30, dtype=np.uint64), np.zeros(n), np.ones(n), list(range(n)),
                                 0.1, 0.1)
    queries = toxicity.weights(rng.poisson(0.2, size=(200, 30)), idf)
    similarity, example = toxicity.nearest(index, queries, 9)
    exact = -np.sort(-(queries @ vectors.T), axis=1)[:, :9]
    assert np.allclose(similarity, exact)
    found = np.array(index.names)[example]
    assert np.allclose(np.einsum("qkf,qf->qk", vectors[found], queries)[similarity > 0], similarity[similarity > 0])


def test_held_out_texts_are_told_apart(spark):
    rng = random.Random(8)  # the insults are made up for the test
    rows = []
    for i in range(900):
        words = [rng.choice("bcdfg") + rng.choice("aeiou") + rng.choice("lmnrst") + rng.choice("aeiou") * rng.randrange(9)
                 for _ in range(rng.randrange(5, 200))]
        bad = i % 6 == 0
        if bad:
            words.insert(rng.randrange(len(words)), rng.choice(["grobnik", "zaplot" + "aeiou"[i % 5], "Fnurd!"]))
        rows.append((i, " ".join(words), int(bad)))
    train = spark.createDataFrame(rows[:600] + [(5000, None, 0), (5001, "", None), (None, "fnurd", 1)],
                                  "name long, text string, toxic int")
    index = toxicity.fit(train.drop("toxic"), train.drop("text"), "name")
    docs = spark.createDataFrame([(i, t, 1) for i, t, _ in rows[600:]] + [(7000, None, 1), (7001, "", 1), (None, "a", 1)],
                                 "doc_id long, text string, score int")
    scores = {r.id: r.score for r in toxicity.with_toxicity(docs, index).collect()}
    assert len(scores) == 303 and all(0 <= s <= 1 for s in scores.values())
    wrong = sum((scores[i] >= 0.5) != bool(bad) for i, _, bad in rows[600:])
    assert wrong <= 3
    assert scores[7000] == scores[7001] < 0.2


def test_no_examples_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    index = toxicity.fit(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.with_toxicity(docs, index).first().score == 0
    assert toxicity.with_toxicity(docs.where("false"), index).count() == 0

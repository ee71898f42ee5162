"""Target sizes, quotas and mixes on rows made up for the test."""

import numpy as np
import pytest

from postlens.llm import mixing

SCHEMA = "doc_id long, text string, source string, size string, block int"


def test_targets_fill_up_and_respect_the_cap():
    targets = mixing.target_sizes([100, 10, 1000], [1, 2, 3])
    assert targets[1] == 30 and sum(targets) == pytest.approx(1110)
    assert all(t <= 3 * n + 1e-9 for t, n in zip(targets, [100, 10, 1000]))
    assert mixing.target_sizes([0, 0], [1, 2]) == [0, 0]


def test_quotas_are_split_exactly_and_evenly():
    quotas = np.array([1000, 30, 0, 507])
    shards = mixing.split_quotas(quotas, 7, np.random.default_rng(1))
    assert (shards.sum(axis=0) == quotas).all()
    assert shards.sum(axis=1).max() - shards.sum(axis=1).min() <= 3


def documents(spark):
    rows = [(i, " ".join(f"w{j}" for j in range(i % 50 + 1)), f"s{i % 3}" if i % 4 else "big", "x", i)
            for i in range(800)]
    return spark.createDataFrame(rows + [(900, None, None, None, None), (901, " \n ", "blank", "", 0),
                                         (902, "\ttwo words ", None, "", 0), (902, "\ttwo words ", None, "", 0)], SCHEMA)


def test_taken_words_meet_targets_and_mix_delivers_them(spark):
    docs = documents(spark)
    drawn = mixing.draw(docs, shard_words=2000).collect()
    assert len(drawn) == 804
    by_source = {}
    for r in drawn:
        assert all(d.words == r["size"] for d in r.draws)  # documents are never cut
        taken = sum(d.words for d in r.draws)
        assert taken <= 3 * r["size"]
        total = by_source.setdefault((r.source_size, r.target), [0])
        total[0] += taken
    for (size, target), (taken,) in by_source.items():
        assert abs(taken - target) <= 26  # half of the longest document, and rounding
    assert sorted(map(str, drawn)) == sorted(map(str, mixing.draw(docs, shard_words=2000).collect()))
    mixed = mixing.mix(docs, shard_words=2000)
    assert mixed.columns == docs.columns
    rows, texts = mixed.collect(), {r.text for r in docs.collect()}
    assert all(r.text in texts for r in rows)
    # A row that is in the table twice is drawn as one.
    words = sum(len(r.text.split()) for r in rows)
    assert abs(words - sum(sum(d.words for d in r.draws) for r in drawn)) <= 6


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mixing.draw(empty).count() == 0 and mixing.mix(empty).count() == 0

"""The bigram model against plain dictionaries, on texts made up for the test."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from postlens.llm import language_model


def tokens(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [w for w in re.split(r"[\x20\x09-\x0D]+", low) if w] + [None]


def plain_model(texts):
    pairs, counts = Counter(), Counter()
    for text in texts:
        words = tokens(text)
        counts.update(words)
        pairs.update(zip(["<start>"] + words, words))
    follow, spread = defaultdict(Counter), Counter(w for _, w in pairs)
    for (u, w), n in pairs.items():
        follow[u][w] = n
    less = language_model.discounts(*(sum(n == k for n in pairs.values()) for k in (1, 2, 3, 4)))
    less_alone = language_model.discounts(*(sum(n == k for n in spread.values()) for k in (1, 2, 3, 4)))

    def probability(u, w):
        alone = (spread[w] - less_alone[min(spread[w], 3)]
                 + sum(less_alone[min(n, 3)] for n in spread.values()) / (len(counts) + 1)) / len(pairs)
        if u not in follow:
            return alone
        seen = follow[u]
        return (seen[w] - less[min(seen[w], 3)] + sum(less[min(n, 3)] for n in seen.values()) * alone) / sum(seen.values())
    return counts, probability


def test_scores_match_plain_dictionaries(spark):
    rng = random.Random(12)
    vocabulary = [f"w{i}" for i in range(300)] + ["É", "the", "The"]
    texts = [" ".join(vocabulary[int(rng.paretovariate(0.7)) % len(vocabulary)] for _ in range(rng.randrange(80)))
             for _ in range(300)] + [None, "", "\t a\nb ", "a a a a"]
    train, held_out = texts[:-60], texts[-60:] + ["neverseen the wordhere"]
    schema = "doc_id long, text string, score string"
    model = language_model.train(spark.createDataFrame([(i, t, "") for i, t in enumerate(train)], schema))
    counts, probability = plain_model(train)
    assert (model.n_tokens, model.n_words) == (sum(counts.values()), len(counts))
    assert sum(probability("the", w) for w in [*counts, "neverseen"]) == pytest.approx(1)
    docs = spark.createDataFrame([(i, t, "") for i, t in enumerate(held_out)], schema)
    got = {r.id: r for r in language_model.with_scores(docs, model).collect()}
    for i, text in enumerate(held_out):
        words = tokens(text)
        assert (got[i].n_tokens, got[i].n_known) == (len(words), sum(w in counts for w in words))
        base = sum(math.log10((counts[w] + 1) / (model.n_tokens + model.n_words + 1)) for w in words)
        assert got[i].base_score == pytest.approx(base)
        score = sum(math.log10(probability(u, w)) for u, w in zip(["<start>"] + words, words))
        assert got[i].score == pytest.approx(score)


def test_no_training_texts(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    model = language_model.train(docs.where("false"))
    assert {r.id: r.score for r in language_model.with_scores(docs, model).collect()} == {1: 0, 2: 0}

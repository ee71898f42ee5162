"""Collocations against plain counting in Python, on texts made up for the test."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from postlens.llm import collocations as co
from postlens.llm import quotient_filter as qf


def plain_collocations(rows, least, percent, top):
    """(lang, rank, phrase, a, l, r, n, score) by the definition."""
    counts, totals = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\v\f\r]", text):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in (1, 2, 3):
                for i in range(len(words) - size + 1):
                    counts.setdefault(lang, Counter())[tuple(words[i:i + size])] += 1
    out = []
    for lang, f in counts.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        found = []
        for p, a in phrases.items():
            if any(len(q) > len(p) and 100 * phrases[q] >= percent * a and p in (q[:2], q[1:]) for q in phrases):
                continue
            cuts = [(1000000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, rank, phrase.decode(), -a, left, right, totals[lang], -score)
                for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


def made_up_texts(n):
    rng = random.Random(3)
    words = ["New", "new", "york", "YORK", "city", "É", "é", "the", "of", "a b", "x-y", "state", "\x00", "\x1cz"]
    gaps = [" ", " ", " ", "\t", "  ", ". ", ",", "\n", " ! "]
    rows = [(rng.choice(["en", "en", "en", "de", None, "und"]),
             "".join(rng.choice(words) + rng.choice(gaps) for _ in range(rng.randrange(60)))) for _ in range(n)]
    return rows + [("en", None), ("fr", ""), ("en", "new york city " * 3000), ("de", "...")]


@pytest.mark.parametrize("sizes", [{}, {"merged": 2, "block_words": 300}])
def test_collocations_match_plain_counts(spark, sizes):
    """Also with so many small blocks that their filters are merged in several rounds."""
    rows = made_up_texts(150)
    docs = spark.createDataFrame([(*row, 1) for row in rows], "lang string, text string, n int").repartition(3)
    got = co.collocations(docs, least=10, top=40, **sizes)
    assert sorted(map(tuple, got.collect())) == plain_collocations(rows, 10, 50, 40)


def test_long_texts_are_cut_between_words(monkeypatch):
    monkeypatch.setattr(co, "SLICE_BYTES", 5)
    block = co._Block()
    assert block.add(b"One two.three  ONE\ttwo") == 7
    assert block.row(1, "en")["words"] == [".", "one", "two", "three"]
    assert co._from_planes(block.row(1, "en")["numbers"]).tolist() == [1, 2, 0, 3, 1, 2, 0]


def test_no_phrases(spark):
    schema = "lang string, text string"
    assert co.collocations(spark.createDataFrame([], schema)).count() == 0
    assert co.collocations(spark.createDataFrame([("en", "one two"), (None, None)], schema)).count() == 0


@pytest.mark.parametrize("bits", [3, 17, 22, 32])
def test_filters_lose_nothing(bits):
    """Wide ids, whose phrases of three words need more than 64 bits, and counts that need more than a byte."""
    rng = np.random.default_rng(bits)
    ids = rng.integers(0, 1 << bits, 3000, dtype=np.uint64)
    ids[::7] = ids[0]
    ids = np.concatenate([ids, ids[:500], np.tile(ids[1:4], 400)])
    for size in (2, 3):
        runs = Counter(tuple(map(int, ids[i:i + size])) for i in range(len(ids) - size + 1))
        expected = {run: 2 * n for run, n in runs.items() if 0 not in run}
        made = qf.to_bytes(qf.phrase_filter(ids, size, bits), size, bits)
        twice = qf.merged([qf.from_bytes(made, size, bits)] * 2, bits, size)
        assert dict(zip(zip(*(map(int, w) for w in qf.phrases(twice, size, bits))), twice.counts.tolist())) == expected

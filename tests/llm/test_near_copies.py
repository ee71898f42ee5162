"""Near copies on texts made up for the test, and the alignment against a full table."""

import random

import numpy as np
import pyarrow as pa

from postlens.llm import near_copies
from postlens.llm.word_hashes import LETTERS, SPACED, words_of


def full_table(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_banded_distance_matches_full_table():
    rng = random.Random(5)
    for _ in range(3000):
        a = [rng.randrange(4) for _ in range(rng.randrange(14))]
        b = [rng.randrange(4) for _ in range(rng.randrange(14))] if rng.random() < .5 else [
            x for x in a if rng.random() < .8]
        limit = rng.randrange(12)
        assert near_copies.banded_distance(a, b, limit) == min(full_table(a, b), limit + 1), (a, b, limit)


def test_words_do_not_depend_on_chunks_or_case():
    texts = ["Ab cd", None, "", "ab", "cd, AB", "é è", "x" * 50 + " ab"]
    seen = {}
    for size in (1, 7, 1 << 20):
        out = []
        for words in words_of(pa.array(texts), LETTERS, size):
            out += [w.tolist() for w in np.split(words.hashes, words.firsts[1:-1])]
        seen[size] = out
    assert seen[1] == seen[7] == seen[1 << 20]
    ab, cd = seen[1][0]
    assert seen[1][3] == [ab] and seen[1][4] == [cd, ab] and seen[1][1] == seen[1][2] == [] and seen[1][6][1] == ab
    assert sum(len(w.hashes) for w in words_of(pa.array(["cd, a\x0bb"]), SPACED)) == 3


def test_near_copies_are_grouped_and_others_left_alone(spark):
    rng = random.Random(6)
    vocabulary = [f"w{i}" for i in range(5000)]
    passage = rng.choices(vocabulary, k=60)
    rows, expected = [], {}
    for group in range(30):
        text = rng.choices(vocabulary, k=rng.randrange(40, 300))
        if group < 12:  # a long passage that many texts share
            text = text[:60] + passage + text[60:180]
        first = len(rows)
        for copy in range(40 if group == 3 else group % 4 + 1):
            words = list(text)
            for _ in range(len(words) // 60 * (copy > 0)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            expected[len(rows)] = first
            rows.append((len(rows), " ".join(words).upper() if copy % 2 else ", ".join(words), 0, "x"))
    odd = [(1000, None, 1, ""), (1001, "", 1, ""), (1002, "two words", 1, ""), (1003, "Two, words!", 1, ""),
           (1004, "?!", 1, "")]
    expected |= {1000: 1000, 1001: 1001, 1002: 1002, 1003: 1002, 1004: 1004}
    docs = spark.createDataFrame(rows + odd + [odd[2]], "doc_id long, text string, node int, row string")
    got = near_copies.near_copy_groups(docs).collect()
    assert len(got) == len(rows) + 6
    assert {r.id: r.class_id for r in got} == expected
    kept = near_copies.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected.values()))


def test_a_copy_like_only_one_of_many_is_linked(spark):
    rng = random.Random(7)
    rows, expected = [], {}
    for shortened in (12, 12, 12, 40):
        text = rng.choices([f"w{i}" for i in range(5000)], k=1200)
        first = len(rows)
        cuts = [i * 830 // shortened for i in range(shortened)]
        # The longest text is like the one of 1,000 words, but unlike all that lack another 170 of those.
        for words in [text, text[:1000], *(text[:at] + text[at + 170:1000] for at in cuts)]:
            expected[len(rows)] = first
            rows.append((len(rows), " ".join(words)))
    got = near_copies.near_copy_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.id: r.class_id for r in got} == expected


def test_copies_with_nearly_a_fifth_of_the_words_changed_are_found(spark):
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(5000)]
    rows = []
    for i in range(200):
        words = rng.choices(vocabulary, k=300)
        rows.append((2 * i, " ".join(words)))
        for at in rng.sample(range(300), 54):
            words[at] = rng.choice(vocabulary)
        rows.append((2 * i + 1, " ".join(words)))
    got = near_copies.near_copy_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(r.class_id in (r.id, r.id - r.id % 2) for r in got)
    assert sum(r.class_id != r.id for r in got) >= 190


def test_edited_copies_of_one_text_are_one_group_at_any_number(spark):
    """Each copy differs from the original in 12 % of its words, but from the other copies in more than a fifth."""
    rng = random.Random(9)
    vocabulary = [f"w{i}" for i in range(5000)]
    rows, expected = [], {}
    for n in (25, 100, 400):
        original = rng.choices(vocabulary, k=300)
        first = len(rows)
        for copy in range(n):
            words = list(original)
            for at in rng.sample(range(300), 36 * (copy > 0)):
                words[at] = rng.choice(vocabulary)
            expected[len(rows)] = first
            rows.append((len(rows), " ".join(words)))
    got = near_copies.near_copy_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.id: r.class_id for r in got} == expected


def test_no_link_is_lost_where_many_texts_share_a_passage(spark):
    """All pairs with a common sketch count, also when far more texts than those two have it."""
    rng = random.Random(10)
    vocabulary = [f"w{i}" for i in range(5000)]
    passage = rng.choices(vocabulary, k=150)
    rows = []
    for _ in range(150):
        words = passage + rng.choices(vocabulary, k=150)
        rows.append((len(rows), " ".join(words)))
        for at in rng.sample(range(150, 300), 54):
            words[at] = rng.choice(vocabulary)
        rows.append((len(rows), " ".join(words)))
    (words,) = words_of(pa.array([text for _, text in rows]), LETTERS)
    found = near_copies.sketches(*near_copies.kmers(words.hashes, words.firsts, near_copies.KMER_WORDS),
                                 near_copies.SKETCHES, near_copies.SKETCH_KMERS)
    shared = (found[::2] == found[1::2]).any(axis=1)
    assert shared.sum() > 140
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    expected = {i: i - i % 2 if shared[i // 2] else i for i, _ in rows}
    assert {r.id: r.class_id for r in near_copies.near_copy_groups(docs).collect()} == expected
    assert sorted(r.doc_id for r in near_copies.drop_near_copies(docs).collect()) == sorted(set(expected.values()))


def test_similar_texts_are_joined_by_fewer_links_than_texts():
    rng = random.Random(31)
    original = [f"w{rng.randrange(900)}" for _ in range(120)]
    texts = [" ".join(f"x{rng.randrange(900)}" if rng.random() < .04 else w for w in original) for _ in range(80)]
    docs = pa.record_batch({"id": range(80), "text": texts, "text_key": range(80)})
    rows = [r for batch in near_copies._sketch_batches([docs]) for r in batch.to_pylist()]
    shared = sorted(({**r, "part": hash((band, r["sketches"][band])), "band": band, "group": r["id"], "block": -1,
                      "text": texts[r["id"]]} for r in rows for band in range(near_copies.SKETCHES)), key=lambda r: r["part"])
    batches = pa.Table.from_pylist(shared).to_batches(max_chunksize=700)
    links = [r for batch in near_copies._joined_groups(batches) for r in batch.to_pylist()]
    groups = {i: {i} for i in range(80)}
    for link in links:
        both = groups[link["a"]] | groups[link["b"]]
        groups.update(dict.fromkeys(both, both))
    assert len(groups[0]) == 80 and len(links) == 79


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert near_copies.near_copy_groups(empty).count() == 0 and near_copies.drop_near_copies(empty).count() == 0

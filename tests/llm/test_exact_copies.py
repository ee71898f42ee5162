"""Exact copies against a plain grouping in Python, on rows made up for the test."""

import hashlib
import re

from postlens.llm import exact_copies

SCHEMA = "doc_id long, text string, digest string, word int"
ROWS = [(5, "one  two", "x", 1), (3, "one\ttwo", "y", 2), (9, "one two", "z", 3), (4, None, None, None),
        (2, "", "a", 1), (7, "alone", "b", 1), (7, "alone", "b", 1), (8, "one two", "c", 5),
        (None, "alone", "d", 7), (10, "é" * 200_000, "e", 1), (11, "é" * 200_000, "e", 1)]


def normal(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_groups_match_plain_grouping(spark):
    got = exact_copies.copy_groups(spark.createDataFrame(ROWS, SCHEMA)).collect()
    groups = {}
    for row in ROWS:
        groups.setdefault(normal(row[1]), []).append(row[0])
    expected = sorted((str(i), min(x for x in ids if x is not None), len(ids),
                       hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids)
    assert sorted((str(r.doc_id), r.keep_id, r.group_size, r.text_sha256) for r in got) == expected
    assert sum(r.kept for r in got) == len(groups)
    assert all(r.doc_id == r.keep_id for r in got if r.kept)


def test_drop_copies_keeps_columns_and_first_rows(spark):
    kept = exact_copies.drop_copies(spark.createDataFrame(ROWS, SCHEMA))
    assert kept.columns == ["doc_id", "text", "digest", "word"]
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 7, 8, 10]


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert exact_copies.copy_groups(empty).count() == 0
    assert exact_copies.drop_copies(empty).count() == 0

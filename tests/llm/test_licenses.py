"""Licence notices in texts made up for the test, and sliding minima against a plain loop."""

import random

import numpy as np

from postlens.llm import licenses


def test_sliding_minima():
    values = np.random.default_rng(9).integers(0, 1 << 60, 50).astype(np.uint64)
    for width in (1, 2, 3, 5, 8, 13):
        assert licenses.smallest_in_windows(values, width).tolist() == [
            values[i:i + width].min() for i in range(len(values) - width + 1)]


def test_notices_are_found_whole_or_nearly_whole(spark):
    rng = random.Random(10)
    notice = licenses.NOTICES["BSD-3-Clause"].split()
    noise = lambda n: " ".join("".join(rng.choices("abcdefg", k=5)) for _ in range(n))
    rows = [(1, noise(100) + "\nReleased under the MIT License.\n" + noise(30)),
            (2, licenses.NOTICES["Apache-2.0"]), (3, noise(3000)), (4, None), (5, ""),
            (6, noise(7) + " " + " ".join(notice[:-1]) + " " + noise(8)),  # the last word is missing
            (7, " ".join(notice[:8]) + " " + noise(9)),  # not even half of it
            (8, "released, under THE mit license " + noise(5) + " released under the mit license"), (9, "the license")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, license string")
    got = sorted((r.doc_id, r.license, r.first_word) for r in licenses.scan_licenses(docs).collect())
    assert got == [(1, "MIT", 100), (2, "Apache-2.0", 0), (6, "BSD-3-Clause", 7), (8, "MIT", 0), (8, "MIT", 10)]
    assert licenses.scan_licenses(docs.where("false")).count() == 0


def test_whole_texts_headers_and_other_wordings_are_found(spark):
    texts = dict(licenses.license_texts())
    rows = [(name, "Copyright 2020 Jo Doe\n" + text) for name, text in texts.items()]
    rows += [("GPL-2.0", licenses.HEADERS[1][1]), ("LGPL-2.1", licenses.HEADERS[5][1]),
             ("MIT", "It is licensed under the MIT License."), ("MIT", "distributed under the terms of the MIT licence"),
             ("GPL-3.0", "You may use it under the GNU GPL v3."), ("CC-BY-SA-4.0", "Shared under CC BY-SA 4.0"),
             ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
             ("GPL-3.0", " ".join(texts["GPL-3.0"].split()[2000:2100]))]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string")
    got = [(r.doc_id, r.license) for r in licenses.scan_licenses(docs).orderBy("doc_id", "first_word").collect()]
    assert got == [(i, name) for i, (name, _) in enumerate(rows)]

"""Licences inside documents: their texts, standard headers and short notices.

The texts of common licences and their headers are cut into overlapping passages, known
by their runs of five words.  Windows as long as a passage slide over each text that has
any such run, one word at a time.  A passage is looked for when the smallest run of a
window under any of several random orders is that of the passage.  A window that holds
80 % of a passage has at least two thirds of its runs in common with it, and is missed by
all eight orders with a probability below 0.0002.  What is found is then verified, and
passages that follow each other as in the licence are put together.

Short notices ("released under the MIT License") are read as such: "under", the usual
words after it, and a name of the licence.  Names without a version give the family
("GPL", "BSD").

Licences have passages in common.  Words are reported once, by the licence that has most
runs of them.  Null and empty texts hold no licence.  A notice that occurs several times is
reported each time.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from importlib import resources
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .word_hashes import LETTERS, mixed, positions, word_runs, words_of

#: Notices that public licences ask to be stated, by SPDX identifier.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                    "provided that the following conditions are met",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "GPL-3.0": "licensed under the GNU General Public License, version 3",
    "MIT": "Released under the MIT License",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}
_GNU = ("This {0} is free software; you can redistribute it and/or modify it under the terms of the GNU {1}General "
        "Public License as published by the Free Software Foundation; either version {2} of the License, or (at your "
        "option) any later version")
#: Standard headers of source files.
HEADERS = [
    *(("GPL-" + v, _GNU.format("program", "", v[0])) for v in ("1.0", "2.0", "3.0")),
    ("AGPL-3.0", _GNU.format("program", "Affero ", "3")),
    ("LGPL-2.0", _GNU.format("library", "Library ", "2")),
    *(("LGPL-" + v, _GNU.format("library", "Lesser ", v.removesuffix(".0"))) for v in ("2.1", "3.0")),
]
#: Names in short notices, by family, with the versions there are.
FAMILIES = {
    "Apache": (["Apache License", "Apache Software License"], ["1.1", "2.0"]),
    "GPL": (["GNU General Public License", "GNU GPL", "GPL"], ["1.0", "2.0", "3.0"]),
    "LGPL": (["GNU Lesser General Public License", "GNU Library General Public License", "GNU LGPL", "LGPL"],
             ["2.0", "2.1", "3.0"]),
    "AGPL": (["GNU Affero General Public License", "GNU AGPL", "AGPL"], ["3.0"]),
    "GFDL": (["GNU Free Documentation License", "GFDL"], ["1.1", "1.2", "1.3"]),
    "MPL": (["Mozilla Public License", "MPL"], ["1.1", "2.0"]),
    "EPL": (["Eclipse Public License", "EPL"], ["1.0", "2.0"]),
    "BSL": (["Boost Software License"], ["1.0"]),
    "OFL": (["SIL Open Font License"], ["1.0", "1.1"]),
}
NAMES = {
    "MIT": ["MIT License", "MIT/X11 License", "Expat License"], "ISC": ["ISC License"], "Zlib": ["zlib License"],
    "BSD": ["BSD License", "BSD-style License"], "Unlicense": ["Unlicense"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"],
    "CC0-1.0": ["CC0", "CC0 1.0", "Creative Commons Zero"],
}
CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
                    "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
BEFORE_NAMES = ["under", "under the", "under a", "under an", "under terms of the", "under the terms of",
                "under the terms of the", "under the terms and conditions of the"]
VERBS = "licensed licenced relicensed released distributed redistributed available published provided shared".split()
RUN_WORDS = 5
PASSAGE_RUNS = 50
ORDERS = 8
CONTAINMENT = 0.8
_NONE = np.uint64(2**64 - 1)


class Passage(NamedTuple):
    template: int
    offset: int  # first run in the template
    width: int  # runs in the template
    runs: np.ndarray  # distinct and sorted


class Found(NamedTuple):
    text: int
    license: str
    first_word: int
    n_words: int
    containment: float


def license_texts() -> list[tuple[str, str]]:
    """SPDX identifier and terms of each licence text, without the advice on how to use it."""
    files = [f for f in resources.files(__package__).joinpath("license_texts").iterdir() if f.name.endswith(".txt")]
    return [(f.name.removesuffix(".txt"), f.read_text("utf-8").split("END OF TERMS AND CONDITIONS")[0])
            for f in sorted(files, key=lambda f: f.name)]


def short_notices() -> dict[str, str]:
    """Phrases that put something under a licence, with the licence."""
    names = {name: license for license, known in NAMES.items() for name in known}
    for family, (known, versions) in FAMILIES.items():
        names |= {name: family for name in known}
        for name, version in product(known, versions):
            short = name.removesuffix(" License")
            for v in {version, version.removesuffix(".0")}:
                names |= {text: f"{family}-{version}" for text in (
                    f"{name} {v}", f"{name} v{v}", f"{name}v{v}", f"{name} version {v}", f"{short} {v} License",
                    f"{short} v{v} License")}
    for (code, words), version in product(CREATIVE_COMMONS.items(), ["", "1.0", "2.0", "2.5", "3.0", "4.0"]):
        license = f"CC-{code}-{version}".removesuffix("-")
        names |= {f"CC {code} {version}": license, f"Creative Commons {words} {version}": license,
                  f"Creative Commons {words} {version} International License": license,
                  f"Creative Commons {words} License {version}": license}
    phrases = {f"{before} {name}": license for before in BEFORE_NAMES for name, license in names.items()}
    # Without the word "license", these are names of other things too.
    phrases |= {f"{verb} under {name}": license for verb in VERBS[:3] for name, license in (
        ("MIT", "MIT"), ("BSD", "BSD"), ("ISC", "ISC"), ("Apache 2.0", "Apache-2.0"), ("the Apache 2.0", "Apache-2.0"))}
    phrases |= {f"SPDX-License-Identifier: {license}": license
                for license in {*names.values(), *(name for name, _ in license_texts())}}
    return phrases | {phrase.replace("License", "Licence"): license for phrase, license in phrases.items()
                      if not phrase.startswith("SPDX")}


def smallest_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` neighbouring values."""
    done = 1
    while done * 2 <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return np.minimum(values[:len(values) - (width - done)], values[width - done:]) if width > done else values


class Phrases:
    """Short notices by their words, looked up where one of their first words stands."""

    def __init__(self, phrases: Mapping[str, str]):
        words = next(words_of(pa.array([*phrases, *VERBS], pa.string()), LETTERS, 1 << 30))
        parts = np.split(words.hashes, words.firsts[1:-1])
        self.known = {tuple(part.tolist()): license for part, license in zip(parts, phrases.values())}
        self.verbs = {int(part[0]) for part in parts[len(phrases):]}
        self.first = np.array(sorted({part[0] for part in self.known}), dtype=np.uint64)
        self.lengths = sorted({len(part) for part in self.known}, reverse=True)

    def find(self, hashes: np.ndarray, firsts: np.ndarray) -> Iterator[Found]:
        """The longest phrase at each place, with the verb before it."""
        places = np.flatnonzero(np.isin(hashes, self.first))
        texts = np.searchsorted(firsts, places, "right") - 1
        for place, text in zip(places.tolist(), texts.tolist()):
            start, end = int(firsts[text]), int(firsts[text + 1])
            words = tuple(hashes[place:min(end, place + self.lengths[0])].tolist())
            n = next((n for n in self.lengths if n <= len(words) and words[:n] in self.known), 0)
            if n:
                verb = place > start and int(hashes[place - 1]) in self.verbs
                yield Found(text, self.known[words[:n]], place - start - verb, n + verb, 1.0)


class Templates:
    """Licence texts cut into passages that overlap by half."""

    def __init__(self, texts: list[tuple[str, str]], containment: float = CONTAINMENT):
        words = next(words_of(pa.array([text for _, text in texts], pa.string()), LETTERS, 1 << 30))
        runs, starts = word_runs(words.hashes, words.firsts, RUN_WORDS)
        self.names = [name for name, _ in texts]
        self.runs = np.split(runs, starts[1:-1])
        self.containment = containment
        self.known = np.unique(runs)
        self.passages = []
        for i, part in enumerate(self.runs):
            last = len(part) - PASSAGE_RUNS
            offsets = [*range(0, last, PASSAGE_RUNS // 2), last] if last > 0 else [0]
            self.passages += [Passage(i, at, min(len(part), PASSAGE_RUNS), np.unique(part[at:at + PASSAGE_RUNS]))
                              for at in offsets if len(part)]
        self.widths = sorted({p.width for p in self.passages})
        self.smallest = {}  # by order and width: the smallest run of each passage, sorted, and the passages
        for order, width in product(range(ORDERS), self.widths):
            which = np.array([i for i, p in enumerate(self.passages) if p.width == width])
            least = np.array([mixed(self.passages[i].runs, order + 1).min() for i in which])
            by_rank = np.argsort(least, kind="stable")
            self.smallest[order, width] = least[by_rank], which[by_rank]

    def candidates(self, runs: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Distinct (text, passage) where a window and the passage have the same smallest run."""
        # Texts are set apart, so that a window reaching over a text's end sees nothing of the next.
        counts, widest = np.diff(starts), self.widths[-1]
        borders = starts[:-1] + np.arange(len(counts)) * widest
        at = np.arange(len(runs)) + np.repeat(np.arange(len(counts)) * widest, counts)
        spaced = np.full(len(runs) + widest * (len(counts) + 1), _NONE)
        found = []
        for order in range(ORDERS):
            spaced[at] = mixed(runs, order + 1)
            for width in self.widths:
                smallest = smallest_in_windows(spaced, width)
                places = np.flatnonzero(np.append(True, smallest[1:] != smallest[:-1]))
                least, passages = self.smallest[order, width]
                low = np.searchsorted(least, smallest[places])
                n = np.searchsorted(least, smallest[places], "right") - low
                places, low, n = places[n > 0], low[n > 0], n[n > 0]
                texts = np.searchsorted(borders, places, "right") - 1
                # A window that begins between two texts looks at the second.
                texts += (texts < 0) | (places >= borders[texts] + counts[texts])
                found.append(np.stack([np.repeat(texts, n), passages[positions(low, n)]], axis=1))
        return np.unique(np.concatenate(found), axis=0)

    def places(self, passage: Passage, at: np.ndarray, which: np.ndarray) -> Iterator[tuple[int, int]]:
        """First and last run of each window that holds the passage, from the places of its runs in order."""
        width, need = passage.width, self.containment * len(passage.runs) - 1e-9
        inside: dict[int, int] = {}
        best, left = None, 0
        at, which = at.tolist(), which.tolist()
        for place, run in zip(at, which):
            inside[run] = inside.get(run, 0) + 1
            while at[left] <= place - width:
                inside[which[left]] -= 1
                if not inside[which[left]]:
                    del inside[which[left]]
                left += 1
            if len(inside) < need:
                continue
            if best and at[left] - best[1] >= width:
                yield best[1:]
                best = None
            if not best or len(inside) > best[0]:
                best = len(inside), at[left], place
        if best:
            yield best[1:]

    def find(self, hashes: np.ndarray, firsts: np.ndarray) -> Iterator[tuple[int, Found]]:
        """Parts of texts that follow a template, each with the number of runs in common."""
        runs, starts = word_runs(hashes, firsts, RUN_WORDS)
        near = np.minimum(np.searchsorted(self.known, runs), len(self.known) - 1)
        hits = np.flatnonzero(self.known[near] == runs)
        texts = np.unique(np.searchsorted(starts, hits, "right") - 1)
        if not len(texts):
            return
        parts = [runs[starts[t]:starts[t + 1]] for t in texts]
        pairs = self.candidates(np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])]))
        for i in np.unique(pairs[:, 0]).tolist():
            order = np.argsort(parts[i], kind="stable")
            ranked = parts[i][order]
            found: dict[int, list[tuple[int, int, Passage]]] = {}
            for passage in (self.passages[p] for p in pairs[pairs[:, 0] == i, 1]):
                low = np.searchsorted(ranked, passage.runs)
                n = np.searchsorted(ranked, passage.runs, "right") - low
                at, which = order[positions(low, n)], np.repeat(np.arange(len(n)), n)
                by_place = np.argsort(at)
                for first, last in self.places(passage, at[by_place], which[by_place]):
                    found.setdefault(passage.template, []).append((first, last, passage))
            for template, places in found.items():
                for first, last, begin, end in _joined(places):
                    wanted = np.unique(self.runs[template][begin:end])
                    common = int(np.isin(wanted, parts[i][first:last + 1]).sum())
                    n_words = min(last + RUN_WORDS, int(np.diff(firsts)[texts[i]])) - first
                    yield common, Found(int(texts[i]), self.names[template], first, n_words, common / len(wanted))


def _joined(places: list[tuple[int, int, Passage]]) -> Iterator[tuple[int, int, int, int]]:
    """Passages that follow each other in text and template: first and last run in the text, range in the template."""
    open_: list[list[int]] = []  # first and last run, range in the template, and offset and shift of the last passage
    for first, last, passage in sorted(places, key=lambda p: (p[0], p[2].offset)):
        shift, end = first - passage.offset, passage.offset + passage.width
        for part in [part for part in open_ if part[1] + PASSAGE_RUNS < first]:
            open_.remove(part)
            yield tuple(part[:4])
        near = [part for part in open_ if passage.offset > part[4] and abs(shift - part[5]) <= PASSAGE_RUNS]
        if near:
            part = min(near, key=lambda part: abs(shift - part[5]))
            part[1:] = max(last, part[1]), part[2], end, passage.offset, shift
        else:
            open_.append([first, last, passage.offset, end, passage.offset, shift])
    yield from (tuple(part[:4]) for part in open_)


def without_overlaps(found: list[tuple[int, Found]]) -> list[Found]:
    """What is found in one text, without parts that mostly lie in others with more runs in common."""
    taken = np.zeros(max(f.first_word + f.n_words for _, f in found), dtype=bool)
    kept = []
    for _, f in sorted(found, key=lambda x: (-x[0], -x[1].containment, x[1].first_word, x[1].license)):
        words = taken[f.first_word:f.first_word + f.n_words]
        if 2 * words.sum() <= len(words):
            words[:] = True
            kept.append(f)
    return sorted(kept, key=lambda f: f.first_word)


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  notices: Mapping[str, str] | None = None, containment: float = CONTAINMENT) -> DataFrame:
    """One row per licence text or notice found: document id, license, first_word (from 0), n_words and containment.

    ``notices`` are texts to look for instead of the known licences, by name.
    """
    if notices is None:
        templates = Templates([*license_texts(), *HEADERS, *NOTICES.items()], containment)
        phrases = Phrases(short_notices())
    else:
        templates, phrases = Templates(list(notices.items()), containment), None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch.column("text"), LETTERS):
                by_text: dict[int, list[tuple[int, Found]]] = {}
                for common, f in templates.find(words.hashes, words.firsts):
                    by_text.setdefault(f.text, []).append((common, f))
                for f in phrases.find(words.hashes, words.firsts) if phrases else ():
                    by_text.setdefault(f.text, []).append((max(1, f.n_words - RUN_WORDS + 1), f))
                hits = [f for text in sorted(by_text) for f in without_overlaps(by_text[text])]
                if hits:
                    texts, names, places, lengths, shares = zip(*hits)
                    yield pa.record_batch(
                        [batch.column("id").take(pa.array([words.first_row + t for t in texts])),
                         pa.array(names), pa.array(places, pa.int64()), pa.array(lengths, pa.int64()),
                         pa.array(shares, pa.float64())],
                        names=["id", "license", "first_word", "n_words", "containment"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, f"id {id_type}, license string, first_word bigint, n_words bigint, containment double")
            .withColumnRenamed("id", id_col))

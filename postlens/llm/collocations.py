"""Collocations: phrases of two or three words that occur together far more often than apart.

Texts are read once and kept as blocks of word numbers, each with a word list of its own.  The
lists give the exact count of every word.  Words that are frequent enough to be in a phrase get ids, and
each block counts its phrases of ids in counting quotient filters (``quotient_filter``), whose
entries are exact.  Filters are merged in rounds: each round merges the filters of up to 1,024
neighbouring groups of blocks and cuts the result into as many ranges of quotients, so a task never
holds much more than one block's worth of phrases, however many blocks there are or however often a phrase occurs.

Upper-case A-Z counts as lower case.  ``.,;:!?`` and line breaks end a piece of text, and a phrase lies within
one piece; other words are cut at spaces and tabs only.  Null and empty texts have no words.  A null
language counts as ``und``.  An empty table gives no phrases.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import session
from . import quotient_filter as qf
from .numbering import numbered

SLICE_BYTES = 4 << 20
BLOCKS = "block long, lang string, words array<string>, counts array<long>, numbers binary"
FILTERS = "size int, block long, range long, entries binary"
PHRASES = "size int, a long, b long, c long, n long"
#: Lower case for A-Z, a full stop for whatever ends a piece, a space for a tab.
PLAIN = bytes.maketrans((string.ascii_uppercase + ",;:!?\n\v\f\r\t").encode(),
                        (string.ascii_lowercase + "." * 9 + " ").encode())
BREAK = b"."


class _Numbers(dict):
    """Numbers words in the order in which they are first looked up."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


class _Block:
    def __init__(self):
        self.numbers = _Numbers({BREAK: 0})
        self.parts, self.size = [], 0

    def add(self, text: bytes) -> int:
        """Append a text, a slice at a time, so that few words exist as objects at once.  Returns its length."""
        text = text.translate(PLAIN)
        start, before = 0, self.size
        while start < len(text):
            end = text.find(b" ", start + SLICE_BYTES)
            end = len(text) if end < 0 else end
            words = text[start:end].replace(BREAK, b" . ").split()
            self.parts.append(np.fromiter(map(self.numbers.__getitem__, words), dtype=np.uint32, count=len(words)))
            self.size += len(words)
            start = end
        self.parts.append(np.zeros(1, dtype=np.uint32))
        self.size += 1
        return self.size - before

    def row(self, block: int, lang: str) -> dict:
        numbers = np.concatenate(self.parts)
        return {"block": block, "lang": lang, "words": [word.decode() for word in self.numbers],
                "counts": np.bincount(numbers, minlength=len(self.numbers)), "numbers": _planes(numbers)}


def _planes(numbers: np.ndarray) -> bytes:
    """All lowest bytes, then all second ones and so on: common words have small numbers, so the upper planes pack well."""
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _from_planes(data: bytes) -> np.ndarray:
    return np.frombuffer(data, dtype=np.uint8).reshape(4, -1).T.copy().view("<u4").reshape(-1)


def _blocker(block_words: int) -> Callable:
    """Turns texts into blocks of word numbers; number 0 stands between pieces and texts."""
    schema = pa.schema([("block", pa.int64()), ("lang", pa.string()), ("words", pa.list_(pa.string())),
                        ("counts", pa.list_(pa.int64())), ("numbers", pa.binary())])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, made, size, growing = TaskContext.get().partitionId() << 32, 0, 0, {}
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                size += growing.setdefault(lang, _Block()).add(text.as_py())
                if size >= block_words:
                    largest = max(growing, key=lambda lang: growing[lang].size)
                    block = growing.pop(largest)
                    size -= block.size
                    made += 1
                    yield pa.RecordBatch.from_pylist([block.row(first + made, largest)], schema)
        for i, (lang, block) in enumerate(growing.items(), made + 1):
            yield pa.RecordBatch.from_pylist([block.row(first + i, lang)], schema)
    return blocks


def _pieces(entries: qf.Filter, size: int, bits: int, ranges: int, here: range) -> Iterator[tuple[int, bytes]]:
    """A filter cut at equal ranges of all quotients, of which it covers those numbered ``here``."""
    borders = np.array([-(-(r << bits) // ranges) for r in (*here, here.stop)], dtype=np.uint64)
    cuts = np.searchsorted(entries.quotients, borders)
    for r, start, end in zip(here, cuts[:-1], cuts[1:]):
        if end > start:
            yield r, qf.to_bytes(entries.part(start, end), size, bits)


def _counter(bits: int, ranges: int) -> Callable:
    """Counts the phrases of one block, given the ids of its frequent words."""
    def count(block: pa.Table, ids: pa.Table) -> pa.Table:
        rows = []
        for numbers in block["numbers"].to_pylist():
            numbers = _from_planes(numbers)
            id_of = np.zeros(int(numbers.max()) + 1, dtype=np.uint64)
            id_of[ids["number"].to_numpy()] = ids["id"].to_numpy()
            for size in (2, 3):
                pieces = _pieces(qf.phrase_filter(id_of[numbers], size, bits), size, bits, ranges, range(ranges))
                rows += [(size, block["place"][0].as_py(), r, entries) for r, entries in pieces]
        return _filter_table(rows)
    return count


def _filter_table(rows: list[tuple]) -> pa.Table:
    types = {"size": pa.int32(), "block": pa.int64(), "range": pa.int64(), "entries": pa.binary()}
    return pa.table({name: pa.array([row[i] for row in rows], kind) for i, (name, kind) in enumerate(types.items())})


def _merge(filters: pa.Table, size: int, bits: int) -> qf.Filter:
    return qf.merged([qf.from_bytes(data, size, bits) for data in filters["entries"].to_pylist()], bits, size)


def _merger(bits: int, ranges: int, merged: int) -> Callable:
    """Merges the filters of one range and group of blocks, and cuts the result into finer ranges."""
    def merge(filters: pa.Table) -> pa.Table:
        size, block, inside = (filters[c][0].as_py() for c in ("size", "block", "range"))
        pieces = _pieces(_merge(filters, size, bits), size, bits, ranges,
                         range(inside * merged, (inside + 1) * merged))
        return _filter_table([(size, block, r, entries) for r, entries in pieces])
    return merge


def _reader(bits: int, least: int) -> Callable:
    """Merges all filters of one range and lists the phrases that occur often enough."""
    def read(filters: pa.Table) -> pa.Table:
        size = filters["size"][0].as_py()
        found = _merge(filters, size, bits)
        keep = found.counts >= least
        found = qf.Filter(*(array[keep] for array in found))
        words = [ids.astype(np.int64) for ids in qf.phrases(found, size, bits)]
        words += [np.zeros(len(found.counts), dtype=np.int64)] * (3 - size)
        return pa.table({"size": pa.array(np.full(len(found.counts), size, dtype=np.int32)),
                         **dict(zip("abc", map(pa.array, words))), "n": pa.array(found.counts)})
    return read


def count_phrases(docs: DataFrame, least: int, lang_col: str = "lang", text_col: str = "text",
                  block_words: int = 1 << 20, merged: int = 1024) -> tuple[DataFrame, DataFrame]:
    """Exact counts of words, and of phrases that occur at least ``least`` times within a language.

    Words: (lang, word, n, id), with an id only where n is at least ``least``.  Phrases: (size, a, b, c, n), where
    a, b and c are ids of words, and c is 0 for two words.  ``block_words`` and ``merged`` set how much a task holds and how
    many filters it merges; they do not change the result.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"),
                        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    blocks = session.stored(texts.mapInArrow(_blocker(block_words), BLOCKS), "word_blocks")
    listed = (blocks.select("block", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("number", "word"))
              .where("number > 0").select("block", "lang", "number", F.col("word.words").alias("word"), "word.counts"))
    counts = session.stored(listed.groupBy("lang", "word").agg(F.sum("counts").alias("n")), "word_counts")
    frequent = numbered(counts.where(F.col("n") >= least), F.lit(0), ["lang", "word"], "frequent_words").select(
        "lang", "word", "n", (F.col("place") + 1).alias("id"))
    frequent = session.stored(frequent, "word_ids")
    bits = max(1, (frequent.count()).bit_length())
    groups, total = blocks.count(), counts.agg(F.sum("n")).first()[0] or 0
    # One round needs no more ranges than give each task a small part of a block.
    ranges = merged if groups > merged else min(merged, 1 + 16 * total // block_words)
    ids = listed.join(frequent, ["lang", "word"]).select(F.col("block").alias("of"), "number", "id")
    place = F.pmod(F.xxhash64("block"), F.lit(max(1, groups)))
    filters = (blocks.select("block", place.alias("place"), "numbers").groupBy("block")
               .cogroup(ids.groupBy("of")).applyInArrow(_counter(bits, ranges), FILTERS))
    while groups > merged:
        groups, ranges = -(-groups // merged), ranges * merged
        filters = (filters.withColumn("block", F.floor(F.col("block") / merged)).groupBy("size", "block", "range")
                   .applyInArrow(_merger(bits, ranges, merged), FILTERS))
    phrases = filters.groupBy("size", "range").applyInArrow(_reader(bits, least), PHRASES)
    words = counts.where(F.col("n") < least).withColumn("id", F.lit(None).cast("long")).unionByName(frequent)
    return words, session.stored(phrases, "phrases")


def _exact(column: Column) -> Column:
    return column.cast("decimal(19,0)")


def _score(a: Column, left: Column, right: Column) -> Column:
    """Millionths of a*a/(left*right), rounded down.  Products have up to 38 digits: counts up to 10**16 are exact."""
    square = a.cast("decimal(16,0)") * a.cast("decimal(16,0)")
    return F.call_function("div", square * F.lit(1000000).cast("decimal(7,0)"), _exact(left) * _exact(right))


def collocations(docs: DataFrame, least: int = 10, covered_percent: int = 50, top: int = 2000,
                 lang_col: str = "lang", text_col: str = "text", **sizes: int) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n and score.

    ``a`` counts the phrase, ``l`` and ``r`` its two parts at the cut that scores lowest (the first of equal ones), and ``n``
    all words of the language.  A phrase goes when a longer one that holds it occurs at least ``covered_percent`` percent
    as often.  Ties in score go by ``a``, then by the phrase's bytes.  ``sizes`` are those of ``count_phrases``.
    """
    words, phrases = count_phrases(docs, least, lang_col, text_col, **sizes)
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    pairs = phrases.where("size = 2").select("a", "b", F.col("n").alias("pair_n"))
    triples = phrases.where("size = 3")
    longest = (triples.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("c").alias("b"))))
                              .alias("pair"), "n")
               .groupBy("pair.a", "pair.b").agg(F.max("n").alias("longer")))
    pairs_left = (pairs.join(longest, ["a", "b"], "left")
                  .where(F.col("longer").isNull() | (100 * F.col("longer") < covered_percent * F.col("pair_n")))
                  .select("a", "b", F.lit(0).cast("long").alias("c"), F.col("pair_n").alias("n"),
                          F.lit(None).cast("long").alias("head"), F.lit(None).cast("long").alias("tail")))
    head = pairs.withColumnRenamed("pair_n", "head")
    tail = pairs.select(F.col("a").alias("b"), F.col("b").alias("c"), F.col("pair_n").alias("tail"))
    candidates = pairs_left.unionByName(
        triples.join(head, ["a", "b"]).join(tail, ["b", "c"]).select("a", "b", "c", "n", "head", "tail"))
    ids = words.where(F.col("id").isNotNull())
    for place in "abc":
        named = ids.select(F.col("id").alias(place), F.col("word").alias(f"word_{place}"), F.col("n").alias(f"n_{place}"),
                           *([F.col("lang")] if place == "a" else []))
        candidates = candidates.join(named, place, "left" if place == "c" else "inner")

    def cut_at(left: str, right: str) -> Column:
        return F.struct(F.col(left).alias("l"), F.col(right).alias("r"),
                        _score(F.col("n"), F.col(left), F.col(right)).alias("score"))

    first = F.when(F.col("c") == 0, cut_at("n_a", "n_b")).otherwise(cut_at("n_a", "tail"))
    scored = (candidates.withColumn("first", first).withColumn("second", F.when(F.col("c") > 0, cut_at("head", "n_c")))
              .withColumn("cut", F.when(F.col("second.score") < F.col("first.score"), F.col("second"))
                          .otherwise(F.col("first")))
              .select("lang", F.concat_ws(" ", "word_a", "word_b", "word_c").alias("phrase"), F.col("n").alias("a"),
                      "cut.l", "cut.r", "cut.score"))
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # Each share of a language's phrases is ranked first, so that no task sorts all phrases of a language.
    shares = F.pmod(F.xxhash64("phrase"), F.lit(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    best = (scored.withColumn("share", shares)
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "share").orderBy(*order)))
            .where(F.col("rank") <= top)
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
            .where(F.col("rank") <= top))
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r",
                                            F.col("total").alias("n"), "score")

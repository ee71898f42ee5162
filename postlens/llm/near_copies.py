"""Near copies of documents, by order min-hash and banded alignment.

A text is its words (letters and digits, lower case).  Its k-mers are its runs of three
words, labelled with their occurrence number, so repeats count.  A sketch takes the two
k-mers that come first in a random order and keeps them in text order; two texts share
a sketch with a probability that falls with their edit distance, which sees moved
passages that a plain min-hash does not.  Texts that share a sketch are aligned word by
word within a band, and are linked when at most a fifth of the longer one differs.  Of two
texts with a fifth of their words changed here and there, 98 % share one of the 32 sketches
or more; with fewer changes, nearly all do.

Equal word sequences are put together first.  Then each text is aligned with the most central text that it shares
a sketch with, the one whose sketches are shared most: edited copies of one original often differ more from each other
than from it, and this joins most of them.  What remains are texts that share a sketch but are in different groups.
All of those pairs are looked at, whatever the number of texts with a sketch.  Most are ruled out by how often each of
256 classes of words occurs in them, which bounds their edit distance from below.  The others are aligned where their
texts lie together, the closest first, and texts whose groups are joined by then need no more alignments; so what
leaves a task are the links that join groups, never more than it has texts.  Texts with a common sketch are compared in
blocks, so no task holds more than two blocks of them at once.

Texts without words link with nothing.  Texts of fewer than three words are one k-mer.
Word sequences are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import session
from ..operators.graph import connected_components
from .word_hashes import LETTERS, mixed, powers, word_runs, words_of

SIMILARITY = 0.8
KMER_WORDS = 3
SKETCHES = 32
SKETCH_KMERS = 2
WORD_CLASSES = 256
BLOCK = 1024
ALIGNED_ROWS = 500
_LAST = np.uint64(2**64 - 1)


def kmers(hashes: np.ndarray, firsts: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of k words with their occurrence number in the text, and where each text's begin."""
    runs, starts = word_runs(hashes, firsts, k)
    counts = np.diff(starts)
    keys = runs + np.repeat(np.arange(len(counts), dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15), counts)
    order = np.argsort(keys, kind="stable")
    new = np.ones(len(keys), dtype=bool)
    new[1:] = keys[order[1:]] != keys[order[:-1]]
    place = np.arange(len(keys))
    occurrence = np.empty(len(keys), dtype=np.uint64)
    occurrence[order] = place - np.maximum.accumulate(np.where(new, place, 0))
    return mixed(runs + occurrence * np.uint64(0xBF58476D1CE4E5B9)), starts


def sketches(runs: np.ndarray, starts: np.ndarray, n_sketches: int, n_kmers: int) -> np.ndarray:
    """For each text with k-mers, hashes of its first k-mers in each random order, kept in text order."""
    counts = np.diff(starts)
    counts, begins = counts[counts > 0], starts[:-1][counts > 0]
    out = np.zeros((len(counts), n_sketches), dtype=np.uint64)
    for s in range(n_sketches):
        ranks = mixed(runs, s + 1)
        places = np.full((len(counts), n_kmers), len(runs), dtype=np.int64)
        for j in range(n_kmers):
            least = np.minimum.reduceat(ranks, begins)
            found = np.flatnonzero(ranks == np.repeat(least, counts))
            found = found[ranks[found] != _LAST]
            places[np.searchsorted(begins, found, "right") - 1, j] = found
            ranks[found] = _LAST
        places.sort(axis=1)
        picked = np.append(runs, np.uint64(1))[places]
        out[:, s] = mixed((picked * powers(n_kmers + 1)[1:]).sum(axis=1, dtype=np.uint64))
    return out


def class_counts(hashes: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """How many words of each class every text has, up to 255."""
    n_texts = len(firsts) - 1
    text = np.repeat(np.arange(n_texts), np.diff(firsts))
    cells = text * WORD_CLASSES + (hashes >> np.uint64(20)).astype(np.int64) % WORD_CLASSES
    counts = np.bincount(cells, minlength=n_texts * WORD_CLASSES)
    return np.minimum(counts, 255).astype(np.uint8).reshape(n_texts, WORD_CLASSES)


def _lists(values: np.ndarray) -> pa.ListArray:
    """The rows of a table of 64-bit values as lists."""
    return pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1],
                                    pa.array(values.ravel().view(np.int64)))


def _sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in words_of(batch.column("text"), LETTERS):
            rows = batch.slice(words.first_row, len(words.firsts) - 1)
            n_words = np.diff(words.firsts)
            filled = n_words > 0
            place = np.arange(len(words.hashes)) - np.repeat(words.firsts[:-1], n_words)
            content = np.zeros(len(n_words), dtype=np.uint64)
            found = np.zeros((len(n_words), SKETCHES), dtype=np.uint64)
            if filled.any():
                terms = words.hashes * powers(place.max() + 2, 0xA0761D6478BD642F)[place + 1]
                content[filled] = mixed(np.add.reduceat(terms, words.firsts[:-1][filled]))
                found[filled] = sketches(*kmers(words.hashes, words.firsts, KMER_WORDS), SKETCHES, SKETCH_KMERS)
            counts = class_counts(words.hashes, words.firsts)
            yield pa.record_batch([rows.column("id"), rows.column("text_key"),
                                   pa.array(content.view(np.int64), mask=~filled), _lists(found),
                                   pa.array(n_words), _lists(counts.view(np.int64))],
                                  names=["id", "text_key", "node", "sketches", "n_words", "counts"])


def banded_distance(a: list[int], b: list[int], limit: int) -> int:
    """Edit distance of two sequences if at most ``limit``, else limit + 1.

    Bit-parallel: one integer holds the vertical differences of the cells within
    ``limit`` of the diagonal, and moves down with it.
    """
    while a and b and a[-1] == b[-1]:
        a, b = a[:-1], b[:-1]
    lead = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    a, b = a[lead:], b[lead:]
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > limit:
        return limit + 1
    if not a:
        return len(b)
    width = 2 * limit + 1
    mask = (1 << width) - 1
    # Bit i of the window at column j is row j - limit + i; rows above the first count as matching nothing.
    where: dict[int, int] = {}
    for i, x in enumerate(a):
        where[x] = where.get(x, 0) | 1 << i + limit
    plus, minus = mask ^ ((1 << limit) - 1), 0
    score = min(limit, len(a))
    for j, y in enumerate(b):
        equal = where.get(y, 0) >> j & mask
        diagonal = (((equal & plus) + plus) ^ plus | equal | minus) & mask
        right_plus = minus | ~(diagonal | plus) & mask
        right_minus = diagonal & plus
        bottom = j + limit
        if bottom < len(a):  # the window's last row moves down along its diagonal
            score += not diagonal >> width - 1 & 1
        else:  # the last row of the table lies inside the window and moves up in it
            at = width - 1 - (bottom - len(a) + 1)
            score += (right_plus >> at & 1) - (right_minus >> at & 1)
        shifted = diagonal >> 1
        plus = (right_minus | ~(shifted | right_plus)) & mask
        minus = shifted & right_plus
    return min(score, limit + 1)


def similar(a: np.ndarray, b: np.ndarray, similarity: float) -> bool:
    """Whether the edit distance of two word sequences leaves that share of the longer one."""
    longest = max(len(a), len(b))
    limit = int((1 - similarity) * longest + 1e-9)
    words, counts = np.unique(a, return_counts=True)
    others, other_counts = np.unique(b, return_counts=True)
    _, i, j = np.intersect1d(words, others, assume_unique=True, return_indices=True)
    if longest - np.minimum(counts[i], other_counts[j]).sum() > limit:
        return False
    return banded_distance(a.tolist(), b.tolist(), limit) <= limit


def _aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for start in range(0, len(whole), ALIGNED_ROWS):
            batch = whole.slice(start, ALIGNED_ROWS)
            sides = []
            for side in ("a", "b"):
                words = []
                for chunk in words_of(batch.column(side), LETTERS):
                    words.extend(np.split(chunk.hashes, chunk.firsts[1:-1]))
                sides.append(words)
            found = pa.array([similar(a, b, SIMILARITY) for a, b in zip(*sides)], pa.bool_())
            yield pa.record_batch([batch.column("node"), batch.column("leader")], names=["a", "b"]).filter(found)


def _links(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (node, leader) whose texts are similar, as (a, b)."""
    # Pairs are few bytes but long to align, so their number of tasks must not follow from their size.
    parts = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return session.stored(
        pairs.repartition(parts, "node", "leader").join(texts.select("node", F.col("text").alias("a")), "node")
        .join(texts.select(F.col("node").alias("leader"), F.col("text").alias("b")), "leader")
        .mapInArrow(_aligned, "a bigint, b bigint"), "links")


def _whole_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows that come sorted by part, in tables that hold all rows of their parts."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch] if rest is None else [rest, batch]).combine_chunks()
        parts = table["part"].to_numpy()
        end = int(np.searchsorted(parts, parts[-1])) if len(parts) else 0  # the last part may go on in the next batch
        if end:
            yield table.slice(0, end)
        rest = pa.Table.from_batches(table.slice(end).to_batches(), table.schema).combine_chunks().to_batches()
        rest = rest[0] if rest else None
    if rest is not None:
        yield pa.Table.from_batches([rest])


def _close_in(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of rows of one part, but different groups, whose word counts allow them to be similar, and how far apart
    they are at least.  A pair with several common sketches is found for just one of them."""
    part, node, group, band, block, n_words = (
        table[name].to_numpy() for name in ("part", "node", "group", "band", "block", "n_words"))
    counts = table["counts"].combine_chunks().flatten().to_numpy().view(np.uint8).reshape(-1, WORD_CLASSES)
    sketched = table["sketches"].combine_chunks().flatten().to_numpy().reshape(-1, SKETCHES)
    found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    one, step = np.arange(len(part)), 0
    while len(one):
        step += 1  # each row meets the one that many rows further on, while that is in its part
        one = one[:np.searchsorted(one, len(part) - step)]
        one = one[part[one] == part[one + step]]
        x = one[(group[one] != group[one + step]) & ((block[one] != block[one + step]) | (block[one] < 0))]
        longest = np.maximum(n_words[x], n_words[x + step])
        limit = ((1 - SIMILARITY) * longest + 1e-9).astype(np.int64)
        uneven = np.abs(n_words[x] - n_words[x + step])
        x, longest, limit, uneven = (v[uneven <= limit] for v in (x, longest, limit, uneven))
        a, b = counts[x], counts[x + step]
        # A changed word alters two counts by one, an added or missing word one.
        least = (uneven + (np.maximum(a, b) - np.minimum(a, b)).sum(axis=1, dtype=np.int64) + 1) // 2
        x, least, longest = (v[least <= limit] for v in (x, least, longest))
        if len(x):
            common = np.cumsum(sketched[x] == sketched[x + step], axis=1)
            turn = (node[x] ^ node[x + step]) % np.maximum(common[:, -1], 1) + 1
            here = common[np.arange(len(x)), band[x]] == turn
            found.append((x[here], x[here] + step, (least / longest)[here]))
    return tuple(np.concatenate(columns) for columns in zip(*found))


def _close_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows that are in a close pair."""
    for table in _whole_parts(batches):
        paired = np.zeros(len(table), dtype=bool)
        for rows in _close_in(table)[:2]:
            paired[rows] = True
        yield from table.filter(pa.array(paired)).to_batches()


def _joined_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of groups that a similar pair of texts joins, without those that earlier pairs have joined already."""
    into: dict[int, int] = {}

    def joined(group: int) -> int:
        while (up := into.get(group, group)) != group:
            into[group] = into.get(up, up)
            group = up
        return group

    for table in _whole_parts(batches):
        words = []
        for chunk in words_of(table["text"].combine_chunks(), LETTERS):
            words.extend(np.split(chunk.hashes, chunk.firsts[1:-1]))
        groups, links = table["group"].to_pylist(), []
        one, other, distance = _close_in(table)
        nearest = np.argsort(distance, kind="stable")
        for x, y in zip(one[nearest].tolist(), other[nearest].tolist()):
            a, b = joined(groups[x]), joined(groups[y])
            if a != b and similar(words[x], words[y], SIMILARITY):
                into[a] = b
                links.append((groups[x], groups[y]))
        yield pa.record_batch([pa.array([link[side] for link in links], pa.int64()) for side in (0, 1)], names=["a", "b"])


def _links_across_groups(members: DataFrame, groups: DataFrame, nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs of groups (a, b) that join all groups with similar texts among those with a common sketch."""
    grouped = session.stored(members.join(groups, "node"), "grouped")
    mixed_keys = grouped.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low != high")
    last = F.floor((F.col("n") - 1) / BLOCK)
    parts = (grouped.join(mixed_keys.select("key"), "key", "left_semi")
             .join(nodes.select("node", "n_words", "counts", "sketches"), "node")
             .withColumn("own", F.pmod(F.xxhash64("node"), last + 1))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), last)))
             .select(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("part"), "node", "group",
                     "band", F.when(F.col("own") == F.col("other"), -1).otherwise(F.col("own")).alias("block"),
                     "n_words", "counts", "sketches"))
    close = session.stored(parts.repartition("part").sortWithinPartitions("part").mapInArrow(_close_rows, parts.schema),
                           "close")
    # Rows are few bytes but long to align, so their number of tasks must not follow from their size.
    tasks = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return session.stored(close.join(texts, "node").repartition(tasks, "part").sortWithinPartitions("part")
                          .mapInArrow(_joined_groups, "a bigint, b bigint"), "joins")


def near_copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, text_key (a hash of its text), class_id (smallest id linked to it) and kept."""
    id_type = docs.schema[id_col].dataType.simpleString()
    keyed = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                        F.xxhash64(F.col(text_col)).alias("text_key"))
    rows = session.stored(
        keyed.mapInArrow(_sketch_batches, f"id {id_type}, text_key bigint, node bigint, sketches array<bigint>, "
                                          "n_words bigint, counts array<bigint>")
        .withColumn("row", F.monotonically_increasing_id()), "sketches")
    nodes = session.stored(rows.where("node is not null").groupBy("node").agg(
        F.min(F.struct("id", "text_key")).alias("first"),
        *[F.first(c).alias(c) for c in ("sketches", "n_words", "counts")]), "nodes")

    buckets = nodes.select("node", F.posexplode("sketches").alias("band", "sketch")).select(
        "node", "band", F.xxhash64("band", "sketch").alias("key"))
    sizes = buckets.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    members = session.stored(buckets.join(sizes, "key"), "members")
    central = session.stored(members.groupBy("node").agg(F.sum("n").alias("central")), "central")
    wanted = central.join(nodes, "node").select(
        "node", F.col("first.id").alias("id"), F.col("first.text_key").alias("text_key"))
    texts = session.stored(
        keyed.join(wanted, keyed["id"].eqNullSafe(wanted["id"]) & (keyed["text_key"] == wanted["text_key"]))
        .select("node", "text").dropDuplicates(["node"]), "texts")

    leaders = members.join(central, "node").groupBy("key").agg(F.max(F.struct("central", "node")).alias("leader"))
    best = members.join(leaders, "key").groupBy("node").agg(F.max("leader")["node"].alias("leader"))
    links = _links(best.where("node != leader"), texts)
    groups = session.stored(connected_components(links, central).withColumnRenamed("component", "group"), "groups")
    joined = connected_components(_links_across_groups(members, groups, nodes, texts),
                                  groups.select(F.col("group").alias("node")))
    groups = session.stored(groups.join(joined.withColumnRenamed("node", "group"), "group")
                            .select("node", F.col("component").alias("group")), "groups")
    named = rows.drop("sketches", "n_words", "counts").join(groups, "node", "left")
    # Documents without words are classes of their own.
    named = session.stored(named.withColumn("class", F.coalesce(F.concat(F.lit("="), F.coalesce("group", "node")),
                                                                F.col("row").cast("string"))), "classes")
    firsts = session.stored(named.groupBy("class").agg(
        F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "row")).alias("first")), "firsts")
    return named.join(firsts, "class").select("id", "text_key", F.col("first.id").alias("class_id"),
                                              (F.col("row") == F.col("first.row")).alias("kept"))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with one of each group of near copies: the one with the smallest id."""
    kept = session.stored(near_copy_groups(docs, id_col, text_col).where("kept")
                          .select(F.struct("id", "text_key").alias("key")), "kept")
    packed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"),
                         F.struct(docs[id_col].alias("id"), F.xxhash64(docs[text_col]).alias("text_key")).alias("key"))
    return packed.join(kept, packed["key"].eqNullSafe(kept["key"]), "left_semi").dropDuplicates(["key"]).select("row.*")

"""Toxicity scores from the nearest labelled examples.

Texts are compared by the exact cosine of their TF-IDF vectors.  Features are words and
their first 4 and 5 bytes, which catches inflected forms; only features that go with the
label far beyond chance are kept, so a long text is not drowned by its ordinary words.
The examples are indexed by feature in blocks, with the largest weight of each feature
in each block.  The products of those bound the similarity to any example of a block, and
a block is read only if it could hold a nearer example than those found.

The score is the share of toxic ones among the nearest examples, weighted by squared
cosine, drawn towards the share of the training rows where there is little evidence.
Texts without any kept feature, empty and null texts among them, get the toxic share of
training texts without any.

Training reads a bounded sample of labelled rows (``max_examples``, in hash order), so the
index has a bounded size and is sent to every worker.  Scoring reads all documents whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import session
from .word_hashes import LETTERS, words_of

MAX_EXAMPLES = 20_000
MAX_FEATURES = 512
PREFIX_BYTES = (4, 5)
BLOCK_EXAMPLES = 64
NEIGHBOURS = 20
PRIOR_WEIGHT = 0.5


def text_features(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For each chunk of texts: first row, number of rows, and the row and hash of every feature occurrence."""
    for words in words_of(texts, LETTERS):
        rows = np.repeat(np.arange(len(words.firsts) - 1), np.diff(words.firsts))
        all_rows, hashes = [rows], [words.hashes]
        for n in PREFIX_BYTES:
            longer = words.ends - words.starts > n
            starts = words.starts[longer]
            all_rows.append(rows[longer])
            hashes.append(words.parts(starts, starts + n) ^ np.uint64(n))
        yield words.first_row, len(words.firsts) - 1, np.concatenate(all_rows), np.concatenate(hashes)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
        for first, n, rows, hashes in text_features(batch.column("text")):
            order = np.lexsort((rows, hashes))
            rows, hashes = rows[order], hashes[order]
            new = np.ones(len(rows), dtype=bool)
            new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
            features, place = np.unique(hashes[new], return_inverse=True)
            bad = np.bincount(place, toxic[first:first + n][rows[new]], len(features)).astype(np.int64)
            yield pa.record_batch([pa.array(features.view(np.int64)), pa.array(bad),
                                   pa.array(np.bincount(place, minlength=len(features)))],
                                  names=["feature", "toxic_docs", "docs"])


class Index(NamedTuple):
    features: np.ndarray  # sorted hashes
    idf: np.ndarray
    blocks: list[tuple[np.ndarray, np.ndarray]]  # features of a block, and their weights per example
    largest: np.ndarray  # (feature, block)
    toxic: np.ndarray  # per example: toxic and all training rows with this vector
    rows: np.ndarray
    names: list
    toxic_share: float
    bare_share: float  # of texts without features


def term_counts(texts: pa.Array, features: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each chunk of texts: first row, and counts of the kept features as (row, feature)."""
    for first, n, rows, hashes in text_features(texts):
        at = np.searchsorted(features, hashes)
        at[at == len(features)] = 0
        hit = features[at] == hashes if len(features) else np.zeros(len(hashes), dtype=bool)
        yield first, np.bincount(rows[hit] * len(features) + at[hit],
                                 minlength=n * len(features)).reshape(n, len(features))


def weights(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF vectors of length 1 (0 for rows without features)."""
    out = np.log1p(counts) * idf
    length = np.linalg.norm(out, axis=1, keepdims=True)
    return out / np.where(length > 0, length, 1)


def build_index(vectors: np.ndarray, idf: np.ndarray, features: np.ndarray, toxic: np.ndarray, rows: np.ndarray,
                names: list, toxic_share: float, bare_share: float) -> Index:
    """Blocks of examples that weigh the same feature most, so that their bounds are tight."""
    order = np.lexsort((-vectors.max(axis=1, initial=0), vectors.argmax(axis=1))) if len(vectors) else np.arange(0)
    vectors = vectors[order]
    blocks = []
    for at in range(0, len(vectors), BLOCK_EXAMPLES):
        part = vectors[at:at + BLOCK_EXAMPLES]
        used = np.flatnonzero(part.any(axis=0))
        blocks.append((used, part[:, used]))
    largest = np.stack([vectors[at:at + BLOCK_EXAMPLES].max(axis=0) for at in range(0, len(vectors), BLOCK_EXAMPLES)],
                       axis=1) if blocks else np.zeros((len(features), 0))
    return Index(features, idf, blocks, largest, toxic[order], rows[order], [names[i] for i in order], toxic_share,
                 bare_share)


def nearest(index: Index, queries: np.ndarray, k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
    """Similarities and positions of the k nearest examples of each query, found exactly."""
    similarity, example = np.zeros((len(queries), k)), np.full((len(queries), k), -1)
    bounds = queries @ index.largest + 1e-12
    visits = np.argsort(-bounds, axis=1, kind="stable")
    active = np.arange(len(queries))
    for turn in range(len(index.blocks)):
        block = visits[active, turn]
        open_ = bounds[active, block] > np.maximum(similarity[active].min(axis=1), 1e-9)
        active, block = active[open_], block[open_]
        if not len(active):
            break
        for b in np.unique(block):
            rows = active[block == b]
            used, part = index.blocks[b]
            found = np.hstack([similarity[rows], queries[np.ix_(rows, used)] @ part.T])
            names = np.hstack([example[rows], np.broadcast_to(np.arange(len(part)) + b * BLOCK_EXAMPLES,
                                                              (len(rows), len(part)))])
            best = np.argsort(-found, axis=1, kind="stable")[:, :k]
            similarity[rows] = np.take_along_axis(found, best, axis=1)
            example[rows] = np.take_along_axis(names, best, axis=1)
    return similarity, example


def scores(index: Index, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scores of texts with features, and the position of the nearest example of each."""
    similarity, example = nearest(index, queries)
    votes = np.where(example >= 0, similarity ** 2, 0)
    toxic, rows = (votes * index.toxic[example]).sum(axis=1), (votes * index.rows[example]).sum(axis=1)
    return (toxic + PRIOR_WEIGHT * index.toxic_share) / (rows + PRIOR_WEIGHT), example[:, 0]


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        max_examples: int = MAX_EXAMPLES) -> Index:
    """Index of the documents that ``labels`` (id, toxic 0/1) marks.

    Without any, or without features that go with the label, all scores are the toxic share.
    """
    chosen = (labels.where("toxic is not null").select(F.col(id_col).alias("name"), F.col("toxic").cast("int"))
              .orderBy(F.xxhash64("name"), "name").limit(max_examples))
    # At most ``max_examples`` rows are broadcast, so the documents are filtered where they are read.
    examples = session.stored(docs.select(F.col(id_col).alias("name"), F.col(text_col).alias("text"))
                              .join(F.broadcast(chosen), "name"), "examples")
    total = examples.agg(F.count("*").alias("n"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("bad")).first()
    counted = session.stored(
        examples.select("text", "toxic").mapInArrow(_count_features, "feature bigint, toxic_docs bigint, docs bigint")
        .groupBy("feature").agg(F.sum("toxic_docs").alias("a"), F.sum("docs").alias("docs")), "features")
    n, bad = float(total["n"]), float(total["bad"])
    chi2 = n * F.pow(F.col("a") * n - F.col("docs") * bad, 2) / (
        F.col("docs") * (n - F.col("docs")) * F.lit(bad * (n - bad)) + 1e-9)
    # What chance alone gives grows with the number of features tried.
    chance = 10 + 2 * np.log(max(2, counted.count()))
    far = (F.col("a") * n > 3 * F.col("docs") * bad) | (3 * F.col("a") * n < F.col("docs") * bad)
    kept = counted.where(far & (chi2 > chance)).orderBy(chi2.desc(), "feature").limit(MAX_FEATURES).collect()
    features = np.array([r["feature"] for r in kept], dtype=np.int64).view(np.uint64)
    order = np.argsort(features)
    features = features[order]
    idf = np.log((n + 1) / (np.array([r["docs"] for r in kept], dtype=float)[order] + 1)) + 0.1 if kept else np.zeros(0)

    def vectors(batches):
        for batch in batches:
            for first, counts in term_counts(batch.column("text"), features):
                part = batch.slice(first, len(counts))
                yield pa.record_batch([part.column("name"), part.column("toxic"),
                                       pa.array([np.uint16(np.minimum(c, 65535)).tobytes() for c in counts])],
                                      names=["name", "toxic", "counts"])

    name_type = examples.schema["name"].dataType.simpleString()
    rows = (examples.mapInArrow(vectors, f"name {name_type}, toxic int, counts binary").groupBy("counts")
            .agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n"), F.min("name").alias("name")).collect())
    share = bad / n if n else 0.0
    counts = [np.frombuffer(r["counts"], dtype=np.uint16) for r in rows]
    bare = [r for r, c in zip(rows, counts) if not c.any()]
    full = [(r, c) for r, c in zip(rows, counts) if c.any()]
    stacked = np.stack([c for _, c in full]) if full else np.zeros((0, len(features)))
    return build_index(weights(stacked, idf), idf, features, np.array([r["toxic"] for r, _ in full], dtype=float),
                       np.array([r["n"] for r, _ in full], dtype=float), [r["name"] for r, _ in full], share,
                       bare[0]["toxic"] / bare[0]["n"] if bare else share)


def _scored(batch: pa.RecordBatch, text_col: str, index: Index) -> tuple[np.ndarray, list]:
    """Scores of a batch of texts, and the names of their nearest examples."""
    found, evidence = np.full(batch.num_rows, index.bare_share), [None] * batch.num_rows
    for first, counts in term_counts(batch.column(text_col), index.features):
        rows = np.flatnonzero(counts.any(axis=1))
        if len(rows) and index.blocks:
            found[first + rows], near = scores(index, weights(counts[rows], index.idf))
            for row, example in zip(rows, near):
                evidence[first + row] = str(index.names[example])
    return found, evidence


def with_toxicity(docs: DataFrame, index: Index, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's id with its score (0 to 1) and the name of the nearest example as evidence."""
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, evidence = _scored(batch, "text", shared.value)
            yield pa.record_batch([batch.column("id"), pa.array(found), pa.array(evidence, pa.string())],
                                  names=["id", "score", "evidence"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, f"id {id_type}, score double, evidence string"))


def drop_toxic(docs: DataFrame, index: Index, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """The documents that score below the threshold."""
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_scored(batch, text_col, shared.value)[0] < threshold))

    return docs.mapInArrow(run, docs.schema)

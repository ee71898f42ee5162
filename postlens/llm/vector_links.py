"""Links between embeddings of one label whose cosine reaches a threshold.

Equal vectors are first put together.  Vectors of a label are then dealt into blocks,
and every two blocks of a label form a tile.  A tile multiplies the vectors as 8-bit
integers.  Each vector knows the exact length of what rounding took from it, which
bounds the error of every product; only pairs that could reach the threshold within
that bound are computed again in double precision.  A tile returns the number of links
of each vector and a spanning forest of its links, never the links themselves, so a
group of thousands of near copies stays linear in size.

Vectors that are null, empty or zero, or hold null or non-finite components, and vectors
without a label link with nothing.  So do vectors of different lengths.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import session
from ..operators.graph import connected_components

COSINE = 0.93
BLOCK_ROWS = 2048
PAIRS_AT_ONCE = 1 << 16


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def quantised(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit codes, their scale, and the length of the rounding error of each unit vector."""
    scale = np.abs(unit).max(axis=1, keepdims=True) / 127
    codes = np.rint(unit / scale)
    return codes.astype(np.int8), scale[:, 0], np.linalg.norm(unit - codes * scale, axis=1)


def linked(a: np.ndarray, b: np.ndarray, cosine: float) -> np.ndarray:
    """Which unit vectors of ``a`` (rows) and ``b`` (columns) have at least that cosine."""
    (ca, sa, ea), (cb, sb, eb) = quantised(a), quantised(b)
    # Products of 8-bit codes are exact in float32 up to 1,040 dimensions, and in float64 beyond.
    wide = np.float32 if a.shape[1] <= 1040 else np.float64
    close = (ca.astype(wide) @ cb.astype(wide).T).astype(np.float64)
    close *= sa[:, None]
    close *= sb[None, :]
    # a.b = a'.b' + a'.(b - b') + (a - a').b, and a' is at most 1 + |a - a'| long.
    close += (1 + ea)[:, None] * eb[None, :] + ea[:, None] + 1e-9
    possible = close >= cosine
    rows, columns = np.nonzero(possible)
    for at in range(0, len(rows), PAIRS_AT_ONCE):
        i, j = rows[at:at + PAIRS_AT_ONCE], columns[at:at + PAIRS_AT_ONCE]
        possible[i, j] = np.einsum("ij,ij->i", a[i], b[j]) >= cosine
    return possible


def forest(links: np.ndarray) -> list[tuple[int, int]]:
    """A spanning forest, as (row, column) pairs, of a bipartite graph given as a matrix."""
    edges, new_rows, new_columns = [], links.any(axis=1), links.any(axis=0)
    while new_rows.any():
        frontier = [int(new_rows.argmax())]
        new_rows[frontier[0]] = False
        while frontier:
            row = frontier.pop()
            for column in np.flatnonzero(links[row] & new_columns):
                new_columns[column] = False
                edges.append((row, int(column)))
                reached = np.flatnonzero(links[:, column] & new_rows)
                new_rows[reached] = False
                edges.extend((int(r), int(column)) for r in reached)
                frontier.extend(int(r) for r in reached)
    return edges


def _packed(block: pa.Table) -> pa.Table:
    """One row for a block: its nodes, their copies, and their unit vectors in one binary."""
    vectors = block.column("vector").combine_chunks()
    unit = _unit(vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1))
    first = block.slice(0, 1)
    return pa.table({"label": first.column("label"), "width": first.column("width"), "block": first.column("block"),
                     "nodes": [block.column("node").to_pylist()], "copies": [block.column("copies").to_pylist()],
                     "vectors": [unit.tobytes()]})


def _tile_links(cosine: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tile in batch.to_pylist():
                a = np.frombuffer(tile["a_vectors"]).reshape(-1, tile["width"])
                b = np.frombuffer(tile["b_vectors"]).reshape(-1, tile["width"])
                links = linked(a, b, cosine)
                same = tile["a_block"] == tile["b_block"]
                if same:
                    np.fill_diagonal(links, False)
                nodes_a, nodes_b = tile["a_nodes"], tile["b_nodes"]
                counts = [(nodes_a, links @ np.array(tile["b_copies"], dtype=np.int64))]
                if not same:
                    counts.append((nodes_b, np.array(tile["a_copies"], dtype=np.int64) @ links))
                rows = [(nodes[i], None, int(n[i])) for nodes, n in counts for i in np.flatnonzero(n)]
                rows += [(nodes_a[i], nodes_b[j], 0) for i, j in forest(links) if nodes_a[i] != nodes_b[j]]
                if rows:
                    node, other, n = zip(*rows)
                    yield pa.record_batch([pa.array(node, pa.string()), pa.array(other, pa.string()),
                                           pa.array(n, pa.int64())], names=["node", "other", "n_links"])
    return run


def link_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                 cosine: float = COSINE, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """One row per vector: its id, n_links (other vectors linked directly), component_id and kept.

    ``component_id`` is the smallest id that links reach, and ``kept`` marks the vector of
    that id.  Rows without an id count as links of others and have their own n_links.
    """
    vector = F.col("vector")
    finite = ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))
    node = F.concat_ws(":", F.xxhash64("label", "vector"), F.xxhash64("vector", "label"))
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    rows = rows.withColumn("node", F.when(usable, node))
    distinct = session.stored(
        rows.where("node is not null").groupBy("node").agg(
            F.first("label").alias("label"), F.first("vector").alias("vector"), F.count(F.lit(1)).alias("copies"))
        .withColumn("width", F.size("vector")), "distinct_vectors")
    sizes = distinct.groupBy("label", "width").agg(F.ceil(F.count(F.lit(1)) / block_rows).alias("blocks"))
    blocks = session.stored(
        distinct.join(sizes, ["label", "width"])
        .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
        .select("label", "width", "block", "node", "copies", "vector").groupBy("label", "width", "block")
        .applyInArrow(_packed, f"label {distinct.schema['label'].dataType.simpleString()}, width int, block int, "
                               "nodes array<string>, copies array<bigint>, vectors binary"), "vector_blocks")
    side = lambda p: blocks.select("label", "width", *[F.col(c).alias(f"{p}_{c}")
                                                       for c in ("block", "nodes", "copies", "vectors")])
    tiles = side("a").join(side("b"), ["label", "width"]).where("a_block <= b_block").drop("label")
    tiles = tiles.repartition(F.col("a_block"), F.col("b_block"), F.xxhash64("a_nodes"))
    found = session.stored(tiles.mapInArrow(_tile_links(cosine), "node string, other string, n_links bigint"), "links")
    counts = found.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    components = connected_components(
        found.where("other is not null").select(F.col("node").alias("a"), F.col("other").alias("b")),
        distinct.select("node"))
    facts = session.stored(distinct.select("node", "copies").join(counts, "node", "left").join(components, "node"),
                           "vector_facts")
    members = session.stored(rows.drop("vector", "label").join(facts, "node", "left"), "members")
    smallest = session.stored(members.where("component is not null").groupBy("component")
                              .agg(F.min("id").alias("component_id")), "components")
    return members.join(smallest, "component", "left").select(
        F.col("id").alias(id_col),
        F.coalesce(F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1, F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.col("id") == F.coalesce("component_id", "id"), F.lit(False)).alias("kept"))

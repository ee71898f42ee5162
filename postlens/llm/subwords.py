"""Token ids of a SentencePiece model, from a lattice of pieces built with joins.

Texts are cut into units (spaces with the word after them, or one control character) that no
piece reaches across.  Every distinct unit is encoded once: its substrings are exploded,
joined with the table of pieces, and grouped again into the unit's lattice, which a fold
then walks.  For a unigram model the fold is Viterbi's: the best score of each position
and the piece that led there.  A BPE model's own segmentation is not the path of the best
total score, so for those the fold joins neighbouring pieces of the lattice in the order
of their scores, as the model defines.  Characters without a piece become their bytes.

The encoded units are kept as sorted arrays in shared storage, which workers map into
memory to put the documents' ids together.  The fold's work grows with the square of a
unit's length, so units of over 64 characters, which prose does not have, are left to the
SentencePiece library.

A null text is encoded like an empty one, as no ids.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from .. import session
from .shared_arrays import load_array, look_up, save_array
from .word_hashes import CASED, Words, byte_sums, chunks_of, positions

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
LONGEST_UNIT = 64
UNIGRAM = 1
SHARD_BYTES = 64 << 20
LATTICE_TASKS = 4
_CONTROL = np.isin(np.arange(256), range(0x09, 0x0E))


class Pieces(NamedTuple):
    model: bytes
    unigram: bool
    rows: list[tuple[str, int, float]]  # piece, id, score
    first_byte: int  # id of the byte 0
    longest: int


def load_pieces(path: str | None = None) -> Pieces:
    """The pieces of a model file, by default the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL), "rb") as file:
        data = file.read()
    model = sentencepiece_model_pb2.ModelProto.FromString(data)
    normal = [(p.piece, i, p.score) for i, p in enumerate(model.pieces) if p.type == p.NORMAL]
    first_byte = next((i for i, p in enumerate(model.pieces) if p.type == p.BYTE), -1)
    return Pieces(data, model.trainer_spec.model_type == UNIGRAM, normal, first_byte, max(len(p) for p, _, _ in normal))


def units_of(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each chunk of texts: first row, bytes, where each text's units begin, and all units' borders and hashes."""
    for row, chunk, borders in chunks_of(texts):
        space, control = chunk == 0x20, _CONTROL[chunk]
        new = control | space
        new[1:] = control[1:] | control[:-1] | (space[1:] & ~space[:-1])
        new[borders[:-1][borders[1:] > borders[:-1]]] = True
        starts = np.append(np.flatnonzero(new), len(chunk))
        words = Words(row, borders, starts, starts, starts, byte_sums(chunk, CASED))
        yield row, chunk, np.searchsorted(starts, borders), starts, words.parts(starts[:-1], starts[1:])


def _distinct_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen = np.empty(0, dtype=np.uint64)
    for batch in batches:
        for _, chunk, _, starts, hashes in units_of(batch.column("text")):
            found, at = np.unique(hashes, return_index=True)
            if len(seen):
                new = seen[np.minimum(np.searchsorted(seen, found), len(seen) - 1)] != found
                found, at = found[new], at[new]
            seen = np.sort(np.concatenate([seen, found]))
            data = chunk.tobytes()
            yield pa.record_batch([pa.array(found.view(np.int64)),
                                   pa.array([data[starts[i]:starts[i + 1]] for i in at], pa.binary()).cast(pa.string())],
                                  names=["unit", "text"])


def _bound(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _low_bits(n: Column) -> Column:
    """A long whose lowest ``n`` bits are set, from 1 to 64 of them."""
    return F.call_function("shiftrightunsigned", F.lit(-1).cast("long"), 64 - n)


def _cut(position: Column) -> Column:
    """A unit's cuts are the bits of one long: the bit of a position after the first character or a later one."""
    return F.when(position > 0, F.call_function("shiftleft", F.lit(1).cast("long"), position - 1)).otherwise(0)


def _between_cuts(cuts: Column, edge: Column) -> Column:
    return cuts.bitwiseAND(edge["ends"]) == edge["ends"]


def _merged(edges: Column, length: Column) -> Column:
    """Cuts of a unit after joining pieces by score, the leftmost first among equals; edges come in that order."""
    def step(pairs: Column, cuts: Column) -> Column:
        # An edge joins two pieces if a single cut lies inside it.
        joined = F.filter(pairs, lambda e: _between_cuts(cuts, e) & (F.bit_count(cuts.bitwiseAND(e["inside"])) == 1))
        return cuts.bitwiseAND(F.bitwise_not(F.coalesce(F.get(joined, 0)["inside"], F.lit(0).cast("long"))))

    return _bound(F.filter(edges, lambda e: e["inside"] != 0), lambda pairs: F.aggregate(
        F.slice(pairs, F.lit(1), length - 1), _low_bits(length), lambda cuts, _: step(pairs, cuts)))


def _best_path(edges: Column, length: Column, unknown: float) -> Column:
    """Cuts of a unit along the path of the best total score (Viterbi)."""
    def reach(best: Column, end: Column) -> Column:
        return F.concat(best, F.array(F.array_max(F.transform(
            F.filter(edges, lambda e: e["end"] == end), lambda e: F.struct(
                (F.get(best, e["start"])["score"] - F.coalesce(e["order"], F.lit(-unknown))).alias("score"),
                e["start"].alias("start"))))))

    ends = F.sequence(F.lit(1), length)
    best = F.aggregate(ends, F.array(F.struct(F.lit(0.0).alias("score"), F.lit(0).alias("start"))), reach)
    return _bound(best, lambda best: F.aggregate(
        ends, F.struct(length.alias("at"), F.lit(0).cast("long").alias("cuts")), lambda path, _: F.struct(
            F.get(best, path["at"])["start"].alias("at"), path["cuts"].bitwiseOR(_cut(path["at"])).alias("cuts")),
        lambda path: path["cuts"]))


def encode_units(units: DataFrame, pieces: Pieces) -> DataFrame:
    """Ids of each distinct unit: (unit, ids), from units (unit, text)."""
    # The table of pieces belongs to the model and does not grow with the corpus.
    table = F.broadcast(units.sparkSession.createDataFrame(pieces.rows, "piece string, id int, score double"))
    spans = (units.withColumn("text", F.replace("text", F.lit(" "), F.lit(SPACE)))
             .withColumn("start", F.explode(F.sequence(F.lit(0), F.char_length("text") - 1)))
             .withColumn("end", F.explode(F.sequence(F.col("start") + 1, F.least(
                 F.char_length("text"), F.col("start") + pieces.longest))))
             .withColumn("piece", F.substring("text", F.col("start") + 1, F.col("end") - F.col("start"))))
    # Single characters stay without a piece, so that no unit is lost.
    edges = spans.join(table, "piece", "left").where("id is not null or end = start + 1")
    start, end = F.col("start"), F.col("end")
    inside = F.when(end - start > 1, F.call_function("shiftleft", _low_bits(end - start - 1), start)).otherwise(0)
    lattices = edges.groupBy("unit", "text").agg(F.sort_array(F.collect_list(F.struct(
        (-F.col("score")).alias("order"), "start", "end", _cut(start).bitwiseOR(_cut(end)).alias("ends"),
        inside.alias("inside"), "id"))).alias("edges"))

    def ids(edge: Column) -> Column:
        char = F.hex(F.substring("text", edge["start"] + 1, F.lit(1)).cast("binary"))
        as_bytes = F.transform(F.sequence(F.lit(1), F.length(char), F.lit(2)), lambda at: (
            F.conv(F.substring(char, at, F.lit(2)), 16, 10).cast("int") + pieces.first_byte))
        return F.when(edge["id"].isNull(), as_bytes).otherwise(F.array(edge["id"]))

    def walked(edges: Column) -> Column:
        length = F.char_length("text")
        cuts = (_best_path(edges, length, min(s for _, _, s in pieces.rows) - 10) if pieces.unigram
                else _merged(edges, length))
        taken = _bound(cuts, lambda cuts: F.filter(
            edges, lambda e: _between_cuts(cuts, e) & (cuts.bitwiseAND(e["inside"]) == 0)))
        in_order = F.sort_array(F.transform(taken, lambda e: F.struct(e["start"].alias("start"), ids(e).alias("ids"))))
        return F.flatten(in_order["ids"])

    return lattices.select("unit", _bound(F.col("edges"), walked).alias("ids"))


class Encoded(NamedTuple):
    folder: str
    shards: int


def _save_units(folder: str):
    def run(group: pa.Table) -> pa.Table:
        ids = group.column("ids").combine_chunks()
        units = group.column("unit").to_numpy().view(np.uint64)
        shard, order = group.column("shard")[0].as_py(), np.argsort(units)
        ids = ids.take(pa.array(order))
        save_array(folder, f"units-{shard}", units[order])
        save_array(folder, f"ends-{shard}", np.concatenate([[0], np.cumsum(ids.value_lengths().to_numpy())]))
        save_array(folder, f"ids-{shard}", ids.flatten().to_numpy().astype(np.int32))
        return pa.table({"units": pa.array([len(units)], pa.int64())})
    return run


def encode_vocabulary(docs: DataFrame, pieces: Pieces, text_col: str = "text") -> Encoded:
    """Encode every distinct unit of the texts into a fresh folder of the session's shared storage."""
    texts = docs.select(_prefixed(F.col(text_col)).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = int(4 + size // SHARD_BYTES)
    borders = [(s << 64) // shards for s in range(1, shards)]
    # A unit becomes some twenty rows of its lattice, so the tasks that hold lattices get fewer units than others rows.
    tasks = LATTICE_TASKS * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    units = texts.mapInArrow(_distinct_units, "unit bigint, text string").repartition(tasks, "unit").distinct()
    coded = encode_units(units.where(F.char_length("text") <= LONGEST_UNIT), pieces)
    # Unsigned order, as the arrays are sorted.
    high = F.shiftrightunsigned("unit", 32)
    shard = F.size(F.filter(F.array(*[F.lit(b >> 32) for b in borders]), lambda b: b <= high)) if borders else F.lit(0)
    folder = session.new_work_dir(docs.sparkSession, "encoded_units")
    coded.withColumn("shard", shard).groupBy("shard").applyInArrow(_save_units(folder), "units bigint").collect()
    return Encoded(folder, shards)


def _prefixed(text: Column) -> Column:
    """The model reads a text as if it began with a space."""
    return F.when(F.length(text) > 0, F.concat(F.lit(" "), text)).otherwise("")


def _ids_of_units(encoded: Encoded, processor, hashes: np.ndarray, unit_text) -> tuple[np.ndarray, np.ndarray]:
    """All units' ids in one array, and where each unit's end."""
    distinct, back = np.unique(hashes, return_inverse=True)
    parts, firsts, lengths = [], np.zeros(len(distinct), dtype=np.int64), np.zeros(len(distinct), dtype=np.int64)
    order, shards, at = look_up(encoded.folder, "units", distinct, encoded.shards)
    size = 0
    for shard in np.unique(shards):
        held = np.flatnonzero((shards == shard) & (at >= 0))
        if len(held):
            ends, ids = (load_array(encoded.folder, f"{name}-{shard}") for name in ("ends", "ids"))
            firsts[order[held]], n = ends[at[held]], ends[at[held] + 1] - ends[at[held]]
            lengths[order[held]] = n
            parts.append(ids[positions(ends[at[held]], n)])
            firsts[order[held]] = size + np.cumsum(n) - n
            size += int(n.sum())
    for missing in order[at < 0]:  # longer than the lattice takes; a line end before it keeps it a unit of its own
        unit = unit_text(int(np.flatnonzero(back == missing)[0]))
        ids = np.array(processor.encode("\n" + unit)[len(processor.encode("\n")):], dtype=np.int32)
        parts.append(ids)
        firsts[missing], lengths[missing] = size, len(ids)
        size += len(ids)
    table = np.concatenate(parts) if parts else np.zeros(0, dtype=np.int32)
    return table[positions(firsts[back], lengths[back])], np.cumsum(lengths[back])


def with_ids(docs: DataFrame, pieces: Pieces, encoded: Encoded, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """Each document's id with its token ids, and whether they decode to the very same text."""
    model = docs.sparkSession.sparkContext.broadcast(pieces.model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model.value)
        surfaces = _surfaces(processor)
        for batch in batches:
            for row, chunk, firsts, starts, hashes in units_of(batch.column("text")):
                ids, ends = _ids_of_units(encoded, processor, hashes,
                                          lambda i: chunk[starts[i]:starts[i + 1]].tobytes().decode())
                borders = np.concatenate([[0], ends])[firsts]
                decoded, sizes = decode_bytes(ids, surfaces)
                same = _same_texts(decoded, np.concatenate([[0], np.cumsum(sizes)])[borders], chunk, starts[firsts])
                rows = batch.slice(row, len(borders) - 1)
                yield pa.record_batch(
                    [rows.column("id"), pa.ListArray.from_arrays(borders.astype(np.int32), pa.array(ids)), pa.array(same)],
                    names=["id", "ids", "round_trip"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), _prefixed(F.col(text_col)).alias("text"))
            .mapInArrow(run, f"id {id_type}, ids array<int>, round_trip boolean"))


def _surfaces(processor) -> tuple[np.ndarray, np.ndarray]:
    """The bytes that each id stands for, in one array, and where each id's end."""
    texts = [bytes([int(processor.id_to_piece(i)[3:5], 16)]) if processor.is_byte(i)
             else b"" if processor.is_control(i) else processor.id_to_piece(i).replace(SPACE, " ").encode()
             for i in range(processor.get_piece_size())]
    return np.frombuffer(b"".join(texts), dtype=np.uint8), np.concatenate([[0], np.cumsum([len(t) for t in texts])])


def decode_bytes(ids: np.ndarray, surfaces: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The text of the ids in UTF-8, and the number of bytes of each id."""
    data, ends = surfaces
    sizes = ends[ids + 1] - ends[ids]
    return data[positions(ends[ids], sizes)], sizes


def _same_texts(decoded: np.ndarray, decoded_at: np.ndarray, chunk: np.ndarray, at: np.ndarray) -> np.ndarray:
    if len(decoded) == len(chunk) and (decoded == chunk).all() and (decoded_at == at).all():
        return np.ones(len(at) - 1, dtype=bool)
    return np.array([np.array_equal(decoded[a:b], chunk[c:d]) for a, b, c, d in
                     zip(decoded_at[:-1], decoded_at[1:], at[:-1], at[1:])])


def encode(docs: DataFrame, model_path: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every document: (id, ids, round_trip)."""
    pieces = load_pieces(model_path)
    return with_ids(docs, pieces, encode_vocabulary(docs, pieces, text_col), id_col, text_col)


def decode(encoded: DataFrame, model_path: str | None = None, id_col: str = "id", ids_col: str = "ids") -> DataFrame:
    """Texts of token ids: (id, text)."""
    model = encoded.sparkSession.sparkContext.broadcast(load_pieces(model_path).model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        surfaces = _surfaces(sentencepiece.SentencePieceProcessor(model_proto=model.value))
        for batch in batches:
            texts = [decode_bytes(np.array(ids or [], dtype=np.int64), surfaces)[0].tobytes()[1:].decode("utf-8", "replace")
                     for ids in batch.column("ids").to_pylist()]
            yield pa.record_batch([batch.column("id"), pa.array(texts, pa.string())], names=["id", "text"])

    id_type = encoded.schema[id_col].dataType.simpleString()
    return (encoded.select(F.col(id_col).alias("id"), F.col(ids_col).alias("ids"))
            .mapInArrow(run, f"id {id_type}, text string"))

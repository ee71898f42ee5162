"""Corpora as files of compressed token ids, in document order.

Texts are encoded with a tokenizer that drops white space, so words are encoded one by
one.  The distinct words of all texts are encoded first, each once, into sorted arrays in
shared storage, where workers look up the ids.  An end id follows every text.  Documents are
sorted by id.  The files are Parquet tables whose rows hold about four million ids of
whole documents: the documents' ids and sizes, a frequency table of the token ids, and
those in blocks of ``id_coder``, each of which has a checksum and can be read alone.

A null text is encoded like an empty one, as a lone end id.  Documents without an id come first.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import cached_property
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import session
from .id_coder import BLOCK_IDS, BLOCKS_AT_ONCE, decode_blocks, encode_blocks
from .shared_arrays import load_array, look_up, save_array, shard_of
from .word_hashes import CASED, SPACED, positions, words_of

TOKENIZER = "word_bpe_49k.json"
END_ID = 2
ROW_IDS = BLOCKS_AT_ONCE * BLOCK_IDS
WORDS_HELD = 1 << 20
WORDS_AT_ONCE = 2048  # the tokenizer's results take a hundred times the memory of their ids
CHUNK_BYTES = 1 << 20
SHARD_BYTES = 64 << 20  # of text, for each shard of its distinct words
FILE_SCHEMA = ("part int, first bigint, names array<bigint>, sizes array<bigint>, n_ids bigint, "
               "table binary, blocks array<binary>")


class Vocabulary(NamedTuple):
    """Encoded words in shared storage."""
    folder: str
    shards: int

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of ids of some words, in the order of their hashes, and those ids.  Words not held have -1."""
        _, shards, at = look_up(self.folder, "words", hashes, self.shards)
        lengths, ids = np.full(len(hashes), -1), [np.empty(0, np.int32)]
        borders = np.searchsorted(shards, np.arange(self.shards + 1))
        for shard in np.flatnonzero(np.diff(borders)):
            some = slice(borders[shard], borders[shard + 1])
            ends, held = (load_array(self.folder, f"{name}-{shard}") for name in ("ends", "ids"))
            known = at[some][at[some] >= 0]
            sizes = ends[known + 1] - ends[known]
            lengths[some][at[some] >= 0] = sizes
            ids.append(held[positions(ends[known], sizes)])
        return lengths, np.concatenate(ids)


class _Words:
    """Ids of the words met so far."""

    def __init__(self, tokenizer: str, vocabulary: Vocabulary | None = None):
        self.model, self.vocabulary = tokenizer, vocabulary
        self.clear()

    @cached_property
    def tokenizer(self):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # tasks already share out the cores
        from tokenizers import Tokenizer  # its threads must not outlive a fork of the worker
        return Tokenizer.from_str(self.model)

    def clear(self) -> None:
        self.hashes, self.firsts = np.empty(0, np.uint64), np.empty(0, np.int64)
        self.lengths, self.ids = np.empty(0, np.int64), np.array([END_ID], dtype=np.int32)

    def encode(self, hashes: np.ndarray, word) -> tuple[np.ndarray, np.ndarray]:
        """Where each word's ids lie in ``ids``, and how many there are."""
        distinct, at, back = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.hashes) > WORDS_HELD:
            self.clear()
        place = np.searchsorted(self.hashes, distinct)
        known = self.hashes[np.minimum(place, len(self.hashes) - 1)] == distinct if len(self.hashes) else np.zeros(
            len(distinct), dtype=bool)
        new = np.flatnonzero(~known)
        if len(new):
            lengths, ids = self._looked_up(distinct[new], word, at[new])
            self.hashes = np.insert(self.hashes, place[new], distinct[new])
            self.firsts = np.insert(self.firsts, place[new], len(self.ids) + np.cumsum(lengths) - lengths)
            self.lengths = np.insert(self.lengths, place[new], lengths)
            self.ids = np.concatenate([self.ids, ids])
            place = np.searchsorted(self.hashes, distinct)
        return self.firsts[place][back], self.lengths[place][back]

    def _looked_up(self, hashes: np.ndarray, word, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if self.vocabulary:
            lengths, ids = self.vocabulary.find(hashes)
            if (lengths >= 0).all():
                return lengths, ids
        return self.tokenized(word, at)  # the texts were others when they were read before

    def tokenized(self, word, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of ids of some words, and those ids."""
        lengths, ids = [], []
        for start in range(0, len(at), WORDS_AT_ONCE):
            found = [e.ids for e in self.tokenizer.encode_batch_fast(
                [word(i) for i in at[start:start + WORDS_AT_ONCE]], add_special_tokens=False)]
            lengths.append(np.fromiter(map(len, found), np.int64, len(found)))
            ids.append(np.fromiter(chain.from_iterable(found), np.int32, lengths[-1].sum()))
        return np.concatenate(lengths), np.concatenate(ids)


def _distinct_words(shards: int):
    """The distinct words of a task's texts, in a row for each shard: hashes, numbers of bytes, and the bytes."""
    def rows(hashes: np.ndarray, lengths: np.ndarray, data: np.ndarray) -> pa.RecordBatch:
        order, firsts = np.argsort(hashes), np.cumsum(lengths) - lengths
        hashes, lengths, firsts = hashes[order], lengths[order], firsts[order]
        shard = shard_of(hashes, shards)
        names = np.unique(shard)
        parts = [slice(*np.searchsorted(shard, [name, name + 1])) for name in names]
        columns = [[hashes[part].tobytes() for part in parts], [lengths[part].tobytes() for part in parts],
                   [data[positions(firsts[part], lengths[part])].tobytes() for part in parts]]
        return pa.record_batch([pa.array(names, pa.int32()), *[pa.array(c, pa.binary()) for c in columns]],
                               names=["shard", "hashes", "lengths", "data"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, found = np.empty(0, np.uint64), []
        for batch in batches:
            for chunk in words_of(batch.column("text"), SPACED, CHUNK_BYTES, CASED):
                hashes, at = np.unique(chunk.hashes, return_index=True)
                if len(seen):
                    new = seen[np.minimum(np.searchsorted(seen, hashes), len(seen) - 1)] != hashes
                    hashes, at = hashes[new], at[new]
                data = np.frombuffer(chunk_bytes(batch.column("text"), chunk.first_row, len(chunk.firsts) - 1), np.uint8)
                lengths = chunk.ends[at] - chunk.starts[at]
                found.append((hashes, lengths, data[positions(chunk.starts[at], lengths)]))
                seen = np.sort(np.concatenate([seen, hashes]))
                if len(seen) > WORDS_HELD:
                    yield rows(*map(np.concatenate, zip(*found)))
                    seen, found = np.empty(0, np.uint64), []
        if len(seen):
            yield rows(*map(np.concatenate, zip(*found)))
    return run


def encode_words(texts: DataFrame, tokenizer) -> Vocabulary:
    """Encode the distinct words of all texts (text) into a new folder of the session's shared storage."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = int(4 + size // SHARD_BYTES)
    folder = session.new_work_dir(texts.sparkSession, "encoded_words")

    def save(group: pa.Table) -> pa.Table:
        shard = group.column("shard")[0].as_py()
        hashes, lengths = (np.concatenate([np.frombuffer(row.as_buffer(), kind) for row in group.column(name)])
                           for name, kind in (("hashes", np.uint64), ("lengths", np.int64)))
        data = b"".join(row.as_buffer() for row in group.column("data"))
        hashes, at = np.unique(hashes, return_index=True)
        ends = np.cumsum(lengths)
        sizes, ids = _Words(tokenizer.value).tokenized(lambda i: data[ends[i] - lengths[i]:ends[i]].decode(), at)
        save_array(folder, f"words-{shard}", hashes)
        save_array(folder, f"ends-{shard}", np.concatenate([[0], np.cumsum(sizes)]))
        save_array(folder, f"ids-{shard}", ids)
        return pa.table({"words": pa.array([len(hashes)], pa.int64())})

    words = texts.mapInArrow(_distinct_words(shards), "shard int, hashes binary, lengths binary, data binary")
    held = words.repartition(2 * shards, "shard").groupBy("shard").applyInArrow(save, "words bigint")
    held.agg(F.sum("words")).collect()
    return Vocabulary(folder, shards)


def _encoded(batches: Iterator[pa.RecordBatch], tokenizer: str,
             vocabulary: Vocabulary | None = None) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """Ids of some documents, the number of their token ids, and those."""
    words = _Words(tokenizer, vocabulary)
    for batch in batches:
        for chunk in words_of(batch.column("text"), SPACED, CHUNK_BYTES, CASED):
            data = chunk_bytes(batch.column("text"), chunk.first_row, len(chunk.firsts) - 1)
            firsts, lengths = words.encode(chunk.hashes, lambda i: data[chunk.starts[i]:chunk.ends[i]].decode())
            # An end after each text: the first of all held ids.
            firsts = np.insert(firsts, chunk.firsts[1:], 0)
            lengths = np.insert(lengths, chunk.firsts[1:], 1)
            ends = np.concatenate([[0], np.cumsum(lengths)])[chunk.firsts + np.arange(len(chunk.firsts))]
            names = batch.column("id").slice(chunk.first_row, len(chunk.firsts) - 1).to_pylist()
            yield names, np.diff(ends), words.ids[positions(firsts, lengths)]


def chunk_bytes(texts: pa.Array, first: int, n: int) -> bytes:
    return b"".join((text.as_buffer() or b"") if text.is_valid else b"" for text in texts.slice(first, n))


def write_ids(docs: DataFrame, path: str, tokenizer_path: str | None = None, id_col: str = "doc_id",
              text_col: str = "text") -> None:
    """Encode all documents into the files of a new folder."""
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())
    vocabulary = encode_words(docs.select(F.col(text_col).alias("text")), tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        part, first, row, size = TaskContext.get().partitionId(), 0, [], 0

        def coded() -> pa.RecordBatch:
            ids = np.concatenate([d[2] for d in row])
            table, blocks = encode_blocks(np.split(ids, np.arange(BLOCK_IDS, len(ids), BLOCK_IDS)))
            return pa.record_batch(
                [pa.array([part], pa.int32()), pa.array([first], pa.int64()),
                 pa.array([[name for d in row for name in d[0]]], pa.list_(pa.int64())),
                 pa.array([np.concatenate([d[1] for d in row])], pa.list_(pa.int64())),
                 pa.array([len(ids)], pa.int64()), pa.array([table], pa.binary()), pa.array([blocks], pa.list_(pa.binary()))],
                names=["part", "first", "names", "sizes", "n_ids", "table", "blocks"])

        for some in _encoded(batches, tokenizer.value, vocabulary):
            row.append(some)
            size += len(some[2])
            if size >= ROW_IDS:
                yield coded()
                first, row, size = first + size, [], 0
        if row:
            yield coded()

    (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
     .repartitionByRange("id").sortWithinPartitions("id", "text").mapInArrow(run, FILE_SCHEMA).write.parquet(path))


def read_ids(spark: SparkSession, path: str, with_tokens: bool = True) -> DataFrame:
    """Documents in the files of a folder: id, start (ids of all documents before it), n_tokens, ids_crc32 and tokens."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                ids = np.concatenate(decode_blocks(row["table"], row["blocks"]))
                ends = np.concatenate([[0], np.cumsum(row["sizes"])]).astype(np.int64)
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends[:-1], ends[1:])]
                columns = [pa.array(row["names"], pa.int64()), pa.array([row["part"]] * len(sums), pa.int32()),
                           pa.array(ends[:-1] + row["first"]), pa.array(np.diff(ends)), pa.array(sums, pa.int64())]
                if with_tokens:
                    columns.append(pa.ListArray.from_arrays(ends.astype(np.int32), pa.array(ids.astype(np.int32))))
                yield pa.record_batch(columns, names=["id", "part", "first", "n_tokens", "ids_crc32",
                                                      "tokens"][:len(columns)])

    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    # One row for each file, so a single window over them stays small.
    sizes = files.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("part", F.coalesce(before, F.lit(0)).alias("before"))
    tokens = ["tokens"] if with_tokens else []
    return (files.mapInArrow(run, "id bigint, part int, first bigint, n_tokens bigint, ids_crc32 bigint"
                             + ", tokens array<int>" * with_tokens)
            .join(starts, "part").select("id", (F.col("before") + F.col("first")).alias("start"), "n_tokens",
                                         "ids_crc32", *tokens))


def new_folder(spark: SparkSession) -> str:
    """A folder for token files in the session's shared storage."""
    return f"{session.new_work_dir(spark, 'token_ids')}/files"

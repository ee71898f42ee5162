"""Text scores under an interpolated modified Kneser-Ney bigram model.

Tokens are words cut at white space, in lower case, and one end per text; a text's first
token follows a start mark.  Tasks count the bigrams of their texts, and shards of the
bigrams' hash space, all of about the same size however frequent a word is, add those up.
Counts per word are added up in a second round.  The model is kept as sorted arrays of
hashes in shared storage, which workers map into memory to score texts.

Words are told apart by 48 bits and bigrams of one shard by 32, so about one unseen
bigram in a few thousand is taken for one seen.  The model grows with the distinct bigrams
of the training texts.

Null and empty texts are a single end.  An empty training table gives every word the
same probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import session
from .shared_arrays import load_array, look_up, save_array, shard_of, short_keys
from .word_hashes import SPACED, mixed, words_of

SHARD_BYTES = 16 << 20
ENTRIES_AT_ONCE = 1 << 22
_WORD_BITS = np.uint64(2**64 - 2**16)
START, END = (mixed(np.array([n], dtype=np.uint64))[0] & _WORD_BITS for n in (101, 102))
#: Per word: occurrences, different words before it, occurrences before another token, and how many
#: different tokens follow it once, twice, three, four and more times.
COLUMNS = 8


def token_pairs(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each chunk of texts: first row, where each text's tokens begin, all tokens and those before them."""
    for words in words_of(texts, SPACED):
        n = len(words.firsts) - 1
        firsts = words.firsts + np.arange(n + 1)
        tokens = np.full(firsts[-1], END)
        tokens[np.arange(len(words.hashes)) + np.repeat(np.arange(n), np.diff(words.firsts))] = words.hashes & _WORD_BITS
        before = np.concatenate([[START], tokens[:-1]]).astype(np.uint64)
        before[firsts[:-1]] = START
        yield words.first_row, firsts, tokens, before


def pair_hashes(before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return mixed(before * np.uint64(0x9E3779B97F4A7C15) + tokens)


def _summed(keys: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sorted distinct keys, the place of one row of each, and the summed columns."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.arange(0)
    return keys[first], order[first], *(np.add.reduceat(c[order], first) if len(first) else c[:0] for c in columns)


def _six_bytes(words: np.ndarray) -> bytes:
    """The upper 48 bits of each value."""
    return np.ascontiguousarray(words.view(np.uint8).reshape(-1, 8)[:, 2:]).tobytes()


def _from_six_bytes(parts: list[bytes]) -> np.ndarray:
    packed = np.frombuffer(b"".join(parts), dtype=np.uint8).reshape(-1, 6)
    out = np.zeros((len(packed), 8), dtype=np.uint8)
    out[:, 2:] = packed
    return out.view(np.uint64)[:, 0]


def _count_pairs(shards: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def counted() -> pa.RecordBatch:
            before, tokens = (np.concatenate([h[i] for h in held]) for i in (0, 1))
            held.clear()
            keys, at, counts = _summed(pair_hashes(before, tokens), np.ones(len(tokens), dtype=np.uint32))
            ends = np.searchsorted(shard_of(keys, shards), np.arange(shards + 1))
            parts = [slice(a, b) for a, b in zip(ends[:-1], ends[1:])]
            return pa.record_batch([pa.array(range(shards), pa.int32()),
                                    pa.array([_six_bytes(before[at[p]]) for p in parts], pa.binary()),
                                    pa.array([_six_bytes(tokens[at[p]]) for p in parts], pa.binary()),
                                    pa.array([counts[p].astype(np.uint32).tobytes() for p in parts], pa.binary())],
                                   names=["shard", "before", "tokens", "counts"])

        for batch in batches:
            for _, _, tokens, before in token_pairs(batch.column("text")):
                held.append((before, tokens))
                size += len(tokens)
                if size >= ENTRIES_AT_ONCE:
                    yield counted()
                    size = 0
        if held:
            yield counted()
    return run


def _merge_pairs(folder: str, shards: int, word_shards: int):
    """Writes the bigrams of a shard, those seen once apart from the others, and returns its counts per word."""
    def run(group: pa.Table) -> pa.Table:
        shard = group.column("shard")[0].as_py()
        before, tokens = (_from_six_bytes(group.column(c).to_pylist()) for c in ("before", "tokens"))
        counts = np.frombuffer(b"".join(group.column("counts").to_pylist()), dtype=np.uint32)
        keys, at, counts = _summed(pair_hashes(before, tokens), counts)
        before, tokens = before[at], tokens[at]
        short = short_keys(keys, shards)
        save_array(folder, f"once-{shard}", short[counts == 1])
        save_array(folder, f"often-{shard}", short[counts > 1])
        save_array(folder, f"often-counts-{shard}", counts[counts > 1])
        columns = np.zeros((len(keys) * 2, COLUMNS), dtype=np.uint32)
        columns[:len(keys), 0], columns[:len(keys), 1] = counts, 1
        columns[len(keys):, 2] = counts
        columns[np.arange(len(keys)) + len(keys), 2 + np.minimum(counts, 5)] = 1
        words, _, *sums = _summed(np.concatenate([tokens, before]), *columns.T)
        ends = np.searchsorted(shard_of(words, word_shards), np.arange(word_shards + 1))
        return pa.table({"shard": pa.array(range(word_shards), pa.int32()),
                         "words": [_six_bytes(words[a:b]) for a, b in zip(ends[:-1], ends[1:])],
                         "sums": [np.stack([s[a:b] for s in sums]).astype(np.uint32).tobytes() for a, b in zip(ends[:-1], ends[1:])]})
    return run


def _merge_words(folder: str):
    """Writes the counts of a shard's words and returns the totals that the model needs."""
    def run(group: pa.Table) -> pa.Table:
        shard = group.column("shard")[0].as_py()
        sums = np.concatenate([np.frombuffer(s, dtype=np.uint32).reshape(COLUMNS, -1)
                               for s in group.column("sums").to_pylist()], axis=1)
        words, _, *sums = _summed(_from_six_bytes(group.column("words").to_pylist()), *sums.astype(np.int64))
        save_array(folder, f"words-{shard}", words)
        save_array(folder, f"word-counts-{shard}", np.stack(sums, axis=1).astype(np.uint32 if max(
            s.max(initial=0) for s in sums) < 2**32 else np.uint64))
        spread = [int((sums[1] == n).sum()) for n in (1, 2, 3, 4)]
        return pa.table({"totals": [[int(sums[0].sum()), int((sums[0] > 0).sum()), int(sums[1].sum()),
                                     *(int(s.sum()) for s in sums[3:7]), *spread,
                                     int((sums[1] > 2).sum())]]})
    return run


def discounts(n1: int, n2: int, n3: int, n4: int) -> np.ndarray:
    """What is taken from counts of 0, 1, 2, and 3 or more; half a count each where there is too little to tell."""
    if not (n1 and n2 and n3 and n4):
        return np.array([0, 0.5, 1.0, 1.5])
    y = n1 / (n1 + 2 * n2)
    return np.array([0, *np.clip([1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], 0.05,
                                 [0.95, 1.95, 2.95])])


class Model(NamedTuple):
    folder: str
    shards: int
    word_shards: int
    n_tokens: int
    n_words: int
    n_pairs: int
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    unseen_weight: float  # what the distribution of single words leaves to all words alike


def train(docs: DataFrame, text_col: str = "text") -> Model:
    """Count all texts into a model in a fresh folder of the session's shared storage."""
    texts = docs.select(F.col(text_col).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = 12 + size // SHARD_BYTES
    word_shards = 4 + shards // 4
    folder = session.new_work_dir(docs.sparkSession, "language_model")
    totals = (texts.mapInArrow(_count_pairs(shards), "shard int, before binary, tokens binary, counts binary")
              .groupBy("shard").applyInArrow(_merge_pairs(folder, shards, word_shards),
                                             "shard int, words binary, sums binary")
              .groupBy("shard").applyInArrow(_merge_words(folder), "totals array<bigint>")
              .select(F.posexplode("totals").alias("place", "n")).groupBy("place").agg(F.sum("n").alias("n")).collect())
    found = [0] * 12
    for row in totals:
        found[row["place"]] = row["n"]
    tokens, words, pairs, n1, n2, n3, n4, w1, w2, w3, w4, w3_up = found
    less = discounts(w1, w2, w3, w4)
    left = float(less[1] * w1 + less[2] * w2 + less[3] * w3_up) / pairs if pairs else 1.0
    return Model(folder, int(shards), int(word_shards), tokens, words, pairs, discounts(n1, n2, n3, n4), less, left)


def _word_counts(model: Model, words: np.ndarray) -> np.ndarray:
    """The counts of each word, as (word, column)."""
    distinct, back = np.unique(words, return_inverse=True)
    out = np.zeros((len(distinct), COLUMNS))
    if model.n_tokens:
        order, shards, at = look_up(model.folder, "words", distinct, model.word_shards)
        for shard in np.unique(shards[at >= 0]):
            held = np.flatnonzero((shards == shard) & (at >= 0))
            out[order[held]] = load_array(model.folder, f"word-counts-{shard}")[at[held]]
    return out[back]


def _pair_counts(model: Model, hashes: np.ndarray) -> np.ndarray:
    out = np.zeros(len(hashes))
    if model.n_tokens:
        order, _, at = look_up(model.folder, "once", hashes, model.shards)
        out[order[at >= 0]] = 1
        order, shards, at = look_up(model.folder, "often", hashes, model.shards)
        for shard in np.unique(shards[at >= 0]):
            held = np.flatnonzero((shards == shard) & (at >= 0))
            out[order[held]] = load_array(model.folder, f"often-counts-{shard}")[at[held]]
    return out


def probabilities(model: Model, before: np.ndarray, words: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Of tokens with the counts ``words``, after tokens with the counts ``before``, seen together ``pairs`` times."""
    spread = words[:, 1]
    alone = model.unseen_weight / (model.n_words + 1)
    if model.n_pairs:
        alone = alone + (spread - model.word_discounts[np.minimum(spread, 3).astype(int)]) / model.n_pairs
    followed = before[:, 2]
    taken = pairs - model.pair_discounts[np.minimum(pairs, 3).astype(int)]
    less = model.pair_discounts
    left = less[1] * before[:, 3] + less[2] * before[:, 4] + less[3] * before[:, 5:].sum(axis=1)
    return np.where(followed > 0, (taken + left * alone) / np.maximum(followed, 1), alone)


def with_scores(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's id, n_tokens, n_known (tokens seen in training), base_score and score.

    ``score`` is the log10 probability of the text under the model, ``base_score`` that
    under counts of single words with one added to each.  Perplexity is 10 ** (-score / n_tokens).
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, firsts, tokens, before in token_pairs(batch.column("text")):
                counts = _word_counts(model, np.concatenate([tokens, before]))
                words, contexts = counts[:len(tokens)], counts[len(tokens):]
                found = probabilities(model, contexts, words, _pair_counts(model, pair_hashes(before, tokens)))
                base = np.log10((words[:, 0] + 1) / (model.n_tokens + model.n_words + 1))
                rows = batch.slice(first, len(firsts) - 1)
                yield pa.record_batch([rows.column("id"), pa.array(np.diff(firsts)),
                                       pa.array(np.add.reduceat((words[:, 0] > 0).astype(np.int64), firsts[:-1])),
                                       pa.array(np.add.reduceat(base, firsts[:-1])),
                                       pa.array(np.add.reduceat(np.log10(found), firsts[:-1]))],
                                      names=["id", "n_tokens", "n_known", "base_score", "score"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, f"id {id_type}, n_tokens bigint, n_known bigint, base_score double, score double"))

"""Token files against the tokenizers library, and exact round trips, on texts made up for the test."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from postlens.llm import id_coder, token_files


def test_blocks_come_back_exactly():
    rng = np.random.default_rng(15)
    blocks = [rng.zipf(1.3, size=n) % 49_000 for n in (0, 1, 31, 32, 33, 5000, 8192)]
    blocks += [np.zeros(3000, int), np.arange(3000) % 7, np.array([2**31 - 1, 0, 5]), rng.integers(0, 49_000, 4000)]
    table, coded = id_coder.encode_blocks(blocks)
    back = id_coder.decode_blocks(table, coded)
    assert len(back) == len(blocks) and all(a.tolist() == b.tolist() for a, b in zip(blocks, back))
    assert id_coder.decode_blocks(table, coded[5:6])[0].tolist() == blocks[5].tolist()  # blocks can be read alone
    assert len(coded[8]) < 700 and len(coded[6]) < 2 * 8192
    damaged = bytearray(coded[5])
    damaged[40] ^= 1
    with pytest.raises(ValueError):
        id_coder.decode_blocks(table, [bytes(damaged)])
    assert id_coder.decode_blocks(*id_coder.encode_blocks([])) == []


def test_more_blocks_than_are_coded_at_once():
    rng = np.random.default_rng(16)
    blocks = [rng.zipf(1.5, size=rng.integers(0, 40)) % 500 for _ in range(id_coder.BLOCKS_AT_ONCE + 50)]
    assert all(a.tolist() == b.tolist() for a, b in zip(blocks, id_coder.decode_blocks(*id_coder.encode_blocks(blocks))))


def test_codes_are_smaller_than_those_of_a_general_compressor():
    rng = np.random.default_rng(17)
    phrases = [rng.zipf(1.2, size=rng.integers(2, 9)) % 49_000 for _ in range(3000)]
    ids = np.concatenate([phrases[i] for i in rng.zipf(1.2, size=60_000) % 3000])
    blocks = np.split(ids, np.arange(id_coder.BLOCK_IDS, len(ids), id_coder.BLOCK_IDS))
    table, coded = id_coder.encode_blocks(blocks)
    general = sum(len(zlib.compress(b.astype("<u2").tobytes(), 9)) for b in blocks)
    assert len(table) + sum(map(len, coded)) < 0.9 * general


def test_files_hold_the_ids_of_the_library(spark, scratch):
    rng = random.Random(16)
    texts = [" ".join("".join(rng.choices("abcdeéßXYZ.,'1", k=rng.randrange(1, 9))) for _ in range(rng.randrange(300)))
             for _ in range(200)] + ["", None, " \n ", "don't # stop　me<|endoftext|>", "Éa", "a " * 30_000]
    rows = [(i * 7 % 1009, t, i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part int").repartition(5)
    token_files.write_ids(docs, f"{scratch}/ids")
    got = sorted(token_files.read_ids(spark, f"{scratch}/ids").collect())
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER))
    start = 0
    assert len(got) == len(rows)
    for (name, text, _), r in zip(sorted(rows), got):
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        assert (r.id, r.start, r.n_tokens, list(r.tokens)) == (name, start, len(ids), ids)
        assert r.ids_crc32 == zlib.crc32(np.array(ids, dtype="<u4").tobytes())
        start += len(ids)


def test_tokenizer_gets_few_words_at_once():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER), encoding="utf-8") as file:
        words = token_files._Words(file.read())
    library, sizes = words.tokenizer, []

    class Counted:
        def encode_batch_fast(self, some, **options):
            sizes.append(len(some))
            return library.encode_batch_fast(some, **options)

    words.tokenizer = Counted()
    n = 3 * token_files.WORDS_AT_ONCE + 1
    firsts, lengths = words.encode(np.arange(n, dtype=np.uint64), lambda i: f"word{i}")
    assert sum(sizes) == n and max(sizes) <= token_files.WORDS_AT_ONCE
    assert words.ids[firsts[-1]:firsts[-1] + lengths[-1]].tolist() == library.encode(f"word{n - 1}").ids


def test_documents_take_their_ids_from_the_encoded_words(spark):
    texts = ["one two one", None, "two\u3000 \u3000 three,four", ""]
    with open(os.environ["TOKENIZER_DIR"] + "/" + token_files.TOKENIZER, encoding="utf-8") as file:
        tokenizer = spark.sparkContext.broadcast(file.read())
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    vocabulary = token_files.encode_words(docs, tokenizer)
    batch = pa.record_batch([pa.array(range(4)), pa.array(texts)], names=["id", "text"])
    (names, sizes, ids), = token_files._encoded(iter([batch]), "no tokenizer", vocabulary)
    library = Tokenizer.from_str(tokenizer.value)
    want = [library.encode(t or "", add_special_tokens=False).ids + [2] for t in texts]
    assert names == [0, 1, 2, 3] and sizes.tolist() == list(map(len, want)) and ids.tolist() == sum(want, [])


def test_empty_table(spark, scratch):
    token_files.write_ids(spark.createDataFrame([], "doc_id long, text string"), f"{scratch}/none")
    assert token_files.read_ids(spark, f"{scratch}/none").count() == 0

"""Token ids against the SentencePiece library and all paths of a lattice, on texts made up for the test."""

import os
import random

import sentencepiece

from postlens.llm import subwords


def test_ids_match_the_library(spark):
    rng = random.Random(13)
    letters = "aeiounrstlthéß.,'"
    texts = ["Hello  world", " two   spaces   here ", "tabs\tand\nlines \n\n end", "漢字 and 🙂 emoji", "x", " ", "\n",
             "aaaa aaaaaaa", "The quick-brown fox; isn't it?", "z" * 300 + " tail", "▁odd", "a" + " " * 40 + "b"]
    texts += [" ".join("".join(rng.choices(letters, k=rng.randrange(1, 14))) for _ in range(rng.randrange(1, 60)))
              for _ in range(300)]
    docs = spark.createDataFrame([*enumerate(texts), (9000, None), (9001, ""), (0, texts[0])], "doc_id long, text string")
    got = subwords.encode(docs)
    rows = {r.id: r for r in got.collect()}
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], subwords.MODEL))
    wrong = [t for i, t in enumerate(texts) if list(rows[i].ids) != library.encode(t)]
    assert not wrong, wrong[:5]
    assert list(rows[9000].ids) == list(rows[9001].ids) == []
    assert all(r.round_trip for i, r in rows.items() if i >= len(texts) or "▁" not in texts[i])
    decoded = {r.id: r.text for r in subwords.decode(got).collect()}
    assert all(decoded[i] == t.replace("▁", " ") for i, t in enumerate(texts))


def test_unigram_path_has_the_best_score(spark):
    rng = random.Random(14)
    table = {p: rng.uniform(-9, -1) for p in ["a", "b", "c", "ab", "bc", "abc", "ca", "aa", "bb", "cab", "▁a"]}
    pieces = subwords.Pieces(b"", True, [(p, i + 300, s) for i, (p, s) in enumerate(table.items())], 3, 3)
    ids = {i: table[p] for p, i, _ in pieces.rows}

    def best(text):
        if not text:
            return 0
        return max(table[text[:n]] + best(text[n:]) for n in (1, 2, 3) if text[:n] in table)

    words = ["".join(rng.choices("abc", k=rng.randrange(1, 10))) for _ in range(60)]
    got = subwords.encode_units(spark.createDataFrame([*enumerate(words)], "unit long, text string"), pieces).collect()
    assert len(got) == 60
    surface = {i: p for p, i, _ in pieces.rows}
    for r in got:
        assert "".join(surface[i] for i in r.ids) == words[r.unit]
        assert abs(sum(ids[i] for i in r.ids) - best(words[r.unit])) < 1e-9


def test_empty_table(spark):
    assert subwords.encode(spark.createDataFrame([], "doc_id long, text string")).count() == 0

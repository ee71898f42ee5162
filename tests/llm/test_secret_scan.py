"""Secrets in plain and encoded text.  All credentials here are made up for the test."""

import base64
import bz2
import gzip
import lzma
import random
import re
import tracemalloc
import urllib.parse
import zlib

import pytest

from postlens.llm import secret_scan

ACCESS = "AKIA" + "Q7" * 8
ASSIGN = 'Api_Key": "abc.DEF-123'


def b64(data):
    return base64.b64encode(data if isinstance(data, bytes) else data.encode()).decode()


ENCODINGS = {
    "url": lambda text: "".join(f"%{byte:02X}" for byte in text.encode()),
    "unicode": lambda text: "".join(f"\\u{ord(c):04x}" for c in text),
    "unicode ": lambda text: "".join(f"&#{ord(c)};" for c in text),
    "base64": b64,
    "base64 ": lambda text: base64.encodebytes(text.encode() * 5).decode().rstrip("\n"),
    "base64/compressed": lambda text: b64(gzip.compress(text.encode())),
    "base64/compressed ": lambda text: b64(zlib.compress(text.encode())),
    "base64/compressed  ": lambda text: b64(bz2.compress(text.encode())),
    "base64/compressed   ": lambda text: b64(lzma.compress(text.encode())),
}


def covering(text, start, end):
    return [s for s in secret_scan.find_secrets(text) if s[1] >= start and s[2] <= end]


@pytest.mark.parametrize("outer", [None, *ENCODINGS])
@pytest.mark.parametrize("inner", ENCODINGS)
def test_encoded_secrets_are_found_at_their_place(inner, outer):
    code = ENCODINGS[inner](f"{ACCESS},")
    code = ENCODINGS[outer](code) if outer else code
    found = covering(f"é 50% off: {code} and more", 11, 11 + len(code))
    inside = "/".join(name.strip() for name in (outer, inner) if name)
    assert ("access", inside) in {(kind, way) for kind, _, _, way in found}


def test_exact_places():
    text = f"see p%61ssword%3Dabcdefgh%31 and {b64('xyz' * 4 + 'token=abcdefg' + 'é' * 9)}"
    start = text.index("eHl6") + 16
    assert secret_scan.find_secrets(f"{text} {ACCESS}.") == [
        ("assign", 4, 28, "url"), ("access", len(text) + 1, len(text) + 1 + len(ACCESS), "")]
    found = secret_scan.find_secrets(text.replace(b64('xyz' * 4 + 'token=abcdefg' + 'é' * 9),
                                                  b64('xyz' * 4 + 'token=abcdefgh' + 'é' * 9)))
    assert found[1] == ("assign", start, start + 20, "base64")


def test_plain_secrets_match_the_definition():
    """Against patterns that take whole runs first and check their length afterwards."""
    rng = random.Random(5)
    parts = ["password", "TOKEN", "secret", "apikey", "api_key", "=", ":", " ", '"', "'", "abcd", "12ef" * 3, "AKIA", "\n",
             "ZZ9Z" * 2, "ſecret", "Key", "é", "."]
    runs = {"assign": r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            "access": "()(AKIA[A-Z0-9]+)", "hex": "()([0-9a-f]+)"}
    for _ in range(1500):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(40)))
        expected = [(m.start(), i, m.end()) for i, (kind, run) in enumerate(runs.items())
                    for m in re.finditer(run, text, re.A | re.I if kind == "assign" else 0)
                    if len(m[2]) >= (8, 16, 32)[i]]
        found = [(start, list(runs).index(kind), end) for kind, start, end, inside in secret_scan.find_secrets(text)
                 if not inside]
        assert found == sorted(expected)


def test_data_that_unpacks_to_itself_ends(monkeypatch):
    code = b64(gzip.compress(b"made up"))
    monkeypatch.setattr(secret_scan, "_unpacked", lambda data: iter([code.encode()]))
    assert secret_scan.find_secrets(f"{code} {ACCESS}") == [("access", len(code) + 1, len(code) + 1 + len(ACCESS), "")]


def test_small_text_that_unpacks_to_a_large_one(monkeypatch):
    monkeypatch.setattr(secret_scan, "PIECE_BYTES", 1 << 14)
    data = b"".join(b"%d, " % i for i in range(500_000)) + f"<{ACCESS}>".encode() + b"(!)" * 10_000
    code = b64(zlib.compress(b64(zlib.compress(data, 9)).encode()))
    tracemalloc.start()
    found = secret_scan.find_secrets(code)
    assert tracemalloc.get_traced_memory()[1] < 12 * len(code) + 50 * (1 << 20)
    tracemalloc.stop()
    assert [(kind, inside) for kind, _, _, inside in found] == [("access", "base64/compressed/base64/compressed")]


def test_rows(spark):
    rows = [(1, f"{ASSIGN} {urllib.parse.quote(ASSIGN)}", "x"), (1, None, "y"), (None, "", "z"), (3, "a" * 300_000, "a")]
    got = secret_scan.scan_secrets(spark.createDataFrame(rows, "doc_id long, text string, spans string")).collect()
    assert sorted((str(r.id), len(r.spans)) for r in got) == [("1", 0), ("1", 2), ("3", 1), ("None", 0)]
    assert secret_scan.scan_secrets(spark.createDataFrame([], "doc_id long, text string")).count() == 0

"""Secrets in texts, also inside URL escapes, Unicode escapes, base64 and compressed data, nested to any depth.

Every text is the first layer on a worklist.  A layer is searched for secrets, then whatever is
encoded in it is decoded into further layers, until none is left that was not seen before at its place
(data can unpack to itself).  Each layer knows where its characters come from, so every
secret is reported at its place in the original text: escapes exactly, base64 in whole groups of four
characters, and compressed data as a whole.  Unpacked data is read in pieces of about a megabyte,
cut where no secret and no encoding can lie, so a small text that unpacks to a huge one needs little memory.

Positions are code points and ends are exclusive.  A null or empty text has no secrets.  Every row gives one
row, repeated ones too; an empty table gives none.
"""

from __future__ import annotations

import base64
import bz2
import hashlib
import lzma
import re
import zlib
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What counts as a secret: a pattern, the group whose length matters, and its least length.
KINDS = {
    "assign": (re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)"""), 2, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]{32,}"), 0, 32),
}
URL = re.compile(r"%([0-9A-Fa-f]{2})")
UNICODE = re.compile(r"\\u([0-9A-Fa-f]{4})|\\u\{([0-9A-Fa-f]{1,6})\}|\\U([0-9A-Fa-f]{8})|\\x([0-9A-Fa-f]{2})"
                     r"|%u([0-9A-Fa-f]{4})|&#[xX]([0-9A-Fa-f]{1,6});|&#([0-9]{1,7});")
BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])(?:[A-Za-z0-9+/_-]{60,}+\r?\n)*[A-Za-z0-9+/_-]{16,}+={0,2}")
#: The URL-safe alphabet of base64 turned into the standard one.
STANDARD = bytes.maketrans(b"-_", b"+/")
#: Characters that are in no secret and in no encoding, so that a text can be cut there.
INERT = re.compile(rb"""[^A-Za-z0-9+/_.=\-"':\x20\r\n%\\&#;{}]""")
PIECE_BYTES = 1 << 20
SPANS = "array<struct<kind: string, start: long, end: long, inside: string>>"


class Layer(NamedTuple):
    """A decoded text.  Runs of characters from ``begins[i]`` on come from ``starts[i]``; those with ``ends[i]`` from all up to there."""
    text: str
    inside: str = ""
    parent: Layer | None = None
    begins: Sequence[int] = ()
    starts: Sequence[int] = ()
    ends: Sequence[int | None] = ()

    def span(self, start: int, end: int) -> tuple[int, int]:
        """Where a range of the layer lies in the original text."""
        layer = self
        while layer.parent:
            first, last = (bisect_right(layer.begins, i) - 1 for i in (start, end - 1))
            start = layer.starts[first] + (start - layer.begins[first] if layer.ends[first] is None else 0)
            end = layer.ends[last] or layer.starts[last] + end - layer.begins[last]
            layer = layer.parent
        return int(start), int(end)


def _unescaped(layer: Layer, pattern: re.Pattern, name: str) -> Layer | None:
    """The layer with all escapes replaced by their characters; None without escapes."""
    parts, begins, starts, ends = [], [], [], []
    size = done = 0
    for escape in pattern.finditer(layer.text):
        code = int(escape[escape.lastindex], 10 if escape[0].startswith("&#") and escape[0][2] not in "xX" else 16)
        if code > 0x10FFFF:
            continue
        if escape.start() > done:
            parts.append(layer.text[done:escape.start()])
            begins.append(size), starts.append(done), ends.append(None)
            size += escape.start() - done
        parts.append(chr(code))
        begins.append(size), starts.append(escape.start()), ends.append(escape.end())
        size, done = size + 1, escape.end()
    if not parts:
        return None
    parts.append(layer.text[done:])
    begins.append(size), starts.append(done), ends.append(None)
    return Layer("".join(parts), f"{layer.inside}/{name}", layer, begins, starts, ends)


def _unpacked(data: bytes) -> Iterator[bytes]:
    """Decompressed gzip, zlib, bzip2 or xz data in parts; as far as it goes where it is cut off or damaged."""
    try:
        if data[:2] == b"\x1f\x8b" or data[:1] == b"x" and int.from_bytes(data[:2]) % 31 == 0:
            unpacker = zlib.decompressobj(47)
            while data and not unpacker.eof:
                yield unpacker.decompress(data, PIECE_BYTES)
                data = unpacker.unconsumed_tail
        elif data[:3] == b"BZh" or data[:6] == b"\xfd7zXZ\0":
            unpacker = bz2.BZ2Decompressor() if data[:1] == b"B" else lzma.LZMADecompressor()
            yield unpacker.decompress(data, PIECE_BYTES)
            while not unpacker.eof and not unpacker.needs_input:
                yield unpacker.decompress(b"", PIECE_BYTES)
    except (zlib.error, OSError, lzma.LZMAError):
        return


def _pieces(parts: Iterator[bytes]) -> Iterator[str]:
    """The parts joined and cut again after inert characters.  Bytes become characters of the same number."""
    rest = b""
    for part in parts:
        last = INERT.search(part[::-1])
        cut = len(part) - last.start() if last else 0
        if cut:
            yield (rest + part[:cut]).decode("latin-1")
            rest = b""
        rest += part[cut:]
    if rest:
        yield rest.decode("latin-1")


def _decoded(layer: Layer) -> Iterator[Layer]:
    """The layers directly inside a layer."""
    for run in BASE64.finditer(layer.text):
        code = np.frombuffer(run[0].encode(), dtype=np.uint8)
        places = np.flatnonzero((code != ord("\r")) & (code != ord("\n")) & (code != ord("=")))
        code = code[places].tobytes().translate(STANDARD)
        for skipped in range(4):  # other characters of the alphabet may stand in front, such as a path
            whole = (len(code) - skipped) // 4 * 4 + skipped
            tail = code[whole:].ljust(4, b"=") if len(code) - whole > 1 else b""
            data = base64.b64decode(code[skipped:whole] + tail)
            groups = np.arange(0, len(data), 3)
            starts = places[skipped::4][:len(groups)] + run.start()
            inner = Layer(data.decode("latin-1"), f"{layer.inside}/base64", layer, groups, starts,
                          np.append(starts[1:], run.end()))
            yield inner
            for text in _pieces(_unpacked(data)):
                yield Layer(text, f"{inner.inside}/compressed", inner, [0], [0], [len(data)])
    for pattern, signs, name in (URL, ["%"], "url"), (UNICODE, ["\\", "&#", "%u"], "unicode"):
        if any(sign in layer.text for sign in signs) and (inner := _unescaped(layer, pattern, name)):
            yield inner


def find_secrets(text: str) -> list[tuple[str, int, int, str]]:
    """(kind, start, end, inside) of all secrets, by place.  ``inside`` names the encodings around it, from the outermost."""
    found, seen = {}, set()
    work = [iter([Layer(text)])]  # layers not decoded yet, made one at a time
    while work:
        layer = next(work[-1], None)
        if layer is None:
            work.pop()
            continue
        key = (hashlib.sha256(layer.text.encode("utf-8", "surrogatepass")).digest(), layer.span(0, len(layer.text)))
        if key in seen:
            continue
        seen.add(key)
        for kind, (pattern, group, least) in KINDS.items():
            for match in pattern.finditer(layer.text):
                if match.end(group) - match.start(group) >= least:
                    place = (kind, *layer.span(*match.span()))
                    found[place] = min(found.get(place, layer.inside), layer.inside, key=lambda way: (len(way), way))
        work.append(inner for inner in _decoded(layer) if inner.text)
    order = list(KINDS)
    return sorted(((*place, inside.lstrip("/")) for place, inside in found.items()),
                  key=lambda span: (span[1], order.index(span[0]), span[2]))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("inside", pa.string())]))
    for batch in batches:
        spans = [[dict(zip(("kind", "start", "end", "inside"), span)) for span in find_secrets(text.as_py() or "")]
                 for text in batch["text"]]
        yield pa.RecordBatch.from_arrays([batch["id"], pa.array(spans, kind)], names=["id", "spans"])


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, spans) of every row; a span has a kind, its start and end in the text, and the encodings it is ``inside``."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(_scan, f"id {texts.schema['id'].dataType.simpleString()}, spans {SPANS}")

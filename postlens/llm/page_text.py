"""Main text of web pages, by differencing pages with their nearest neighbours.

Pages of one site share their menus, notices, adverts and footers.  Pages are ordered by
host and URL path, and each is compared with the next page before or after it that is of
its host and no copy of it, whichever path has more in common with its own.  The text lines
of the two are aligned by their longest common subsequence, and shared lines are deleted.  Lines inside an ``article`` or ``main``
element stay, as copies of an article share those too.  What a site does not repeat word
for word (forms, comments, adverts that change) is recognised by its element or class.
A form, or an element whose class only contains such a word (``header-fixed``), is a frame
around the page if it holds most of its text, and stays.

Hosts of any size are cut into ranges of paths, so no task gets a whole site.  A page that
is the only one of its host in its range has no neighbour, and only its elements speak.

A null or empty page has the empty text.  Copies of a page have the same neighbours, and one text.
Broken markup is read as far as it goes; character references are decoded.
"""

from __future__ import annotations

import html
import os
import re
from bisect import bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements that are never text, elements around other things than the article, and elements that end a line.
SILENT = "script style head title noscript template iframe svg object select textarea button".split()
ASIDE = "nav header footer aside form menu dialog".split()
BLOCKS = set("""address article aside blockquote body br caption dd details dialog div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol option p pre section summary table tbody td tfoot th
thead tr ul""".split())
#: Words in a class, id or role that name such things.
ASIDE_NAMES = re.compile(
    r"(?:^|[\s_\"'=-])(?:ads?|adverts?|advertisements?|advertising|sponsored|promo|promotion|banner|cookies?|consent|"
    r"notices?|alert|popup|modal|newsletter|subscribe|sidebar|widget|menu|nav|navbar|navigation|breadcrumbs?|header|"
    r"footer|masthead|comments?|disqus|replies|share|social|related|recommended|complementary|contentinfo)"
    r"(?=$|[\s_\"'-])", re.I)
NAMING = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
MARKUP = re.compile(r"<!--.*?(?:-->|$)|<(" + "|".join(SILENT) + r")\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</\1\s*>|$)|"
                    r"<[!?][^>]*>|<(/?)([a-z][a-z0-9:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>", re.I | re.S)
VOID = {"br", "hr", "img", "input", "meta", "link", "wbr", "source", "col", "area", "embed", "track"}
#: Of some elements, the end tag may be missing: those that a start tag ends, and those that it does not reach beyond.
ENDED_BY = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
            "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
            "tr": ({"tr"}, {"table"}), "option": ({"option"}, {"datalist"})}
FRAMES = ("html", "body", "article", "main")
COMMENT_NAMES = re.compile(r"comment|disqus|replies", re.I)
PLAIN, ARTICLE, OTHER = "p", "a", "o"


class _Part(NamedTuple):
    """An element around other things than the article, if it does not hold most of the page."""

    inside: int | None  # the part around it
    certain: bool  # whether it is one whatever it holds


def lines_of(page: str | None) -> list[tuple[str, str]]:
    """The text lines of a page, each marked PLAIN, ARTICLE (inside an article) or OTHER (menus and so on)."""
    page, text, at = page or "", [], 0
    found: list[tuple[int | None, bool, str]] = []  # lines, with their part and whether they are inside an article
    parts: list[_Part] = []
    open_: list[tuple[str, int | None, bool]] = [("", None, False)]  # name, part and whether inside an article

    def end_line():
        line = " ".join(html.unescape("".join(text)).split())
        if line:
            found.append((*open_[-1][1:], line))
        text.clear()

    def close(names: set[str], borders: set[str]):
        """End the innermost element of these names, and all inside it, unless a border lies between."""
        for i in range(len(open_) - 1, 0, -1):
            if open_[i][0] in names:
                if open_[i - 1][1:] != open_[-1][1:]:
                    end_line()
                del open_[i:]
                return
            if open_[i][0] in borders:
                return

    for mark in MARKUP.finditer(page):
        text.append(page[at:mark.start()])
        at = mark.end()
        closing, name, attributes = mark[2], (mark[3] or "").lower(), mark[4]
        if not name:
            continue
        if name in BLOCKS:
            end_line()
        if closing:
            close({name}, set() if name in BLOCKS else BLOCKS)
            continue
        if name in BLOCKS:
            close({"p"}, BLOCKS)
        if name in ENDED_BY:
            close(*ENDED_BY[name])
        if name in VOID or attributes and attributes.endswith("/") and name not in BLOCKS:
            continue
        _, part, article = open_[-1]
        words = [w for n in NAMING.findall(attributes or "") for w in n.partition("=")[2].strip(" \t\r\n\"'").split()]
        naming = [m for m in map(ASIDE_NAMES.search, words) if m] if name not in FRAMES else []
        if (name in ASIDE or naming) and not (part is not None and parts[part].certain):
            end_line()
            # A class like "header-fixed" may speak of the whole page; one like "header" does not.
            certain = (article or name in ASIDE and name != "form" or any(map(COMMENT_NAMES.search, words))
                       or any(m[0] == m.string for m in naming))
            parts.append(_Part(part, certain))
            part = len(parts) - 1
        if name in ("article", "main"):
            article = True
        open_.append((name, part, article))
    text.append(page[at:])
    end_line()

    sizes = [0] * len(parts)
    for part, _, line in found:
        if part is not None:
            sizes[part] += len(line)
    for i in range(len(parts) - 1, -1, -1):
        if parts[i].inside is not None:
            sizes[parts[i].inside] += sizes[i]
    half, other = sum(len(line) for *_, line in found) / 2, []
    for part, size in zip(parts, sizes):
        other.append(part.certain or size <= half or part.inside is not None and other[part.inside])
    return [(OTHER if part is not None and other[part] else ARTICLE if article else PLAIN, line)
            for part, article, line in found]


def shared_lines(a: list[str], b: list[str]) -> set[int]:
    """Positions in ``a`` of a longest common subsequence of two lists."""
    common = set(a) & set(b)
    rows = [i for i, x in enumerate(a) if x in common]
    b = [x for x in b if x in common]
    lead = 0
    while lead < min(len(rows), len(b)) and a[rows[lead]] == b[lead]:
        lead += 1
    shared, rows, b = set(rows[:lead]), rows[lead:], b[lead:]
    while rows and b and a[rows[-1]] == b[-1]:
        shared.add(rows.pop())
        b = b[:-1]
    lengths = [[0] * (len(b) + 1)]
    for i in rows:
        last, row = lengths[-1], [0]
        for j, x in enumerate(b):
            row.append(last[j] + 1 if a[i] == x else max(last[j + 1], row[j]))
        lengths.append(row)
    i, j = len(rows), len(b)
    while i and j:
        if a[rows[i - 1]] == b[j - 1]:
            i, j = i - 1, j - 1
            shared.add(rows[i])
        elif lengths[i - 1][j] >= lengths[i][j - 1]:
            i -= 1
        else:
            j -= 1
    return shared


def main_text(lines: list[tuple[str, str]], neighbour: list[tuple[str, str]] | None) -> str:
    """What is left of a page's lines without those it shares with its neighbour and those of other elements."""
    shared = shared_lines([x for _, x in lines], [x for _, x in neighbour]) if neighbour else ()
    kept = [(kind, line) for i, (kind, line) in enumerate(lines) if kind == ARTICLE or i not in shared]
    kinds = {ARTICLE} if any(kind == ARTICLE for kind, _ in kept) else {PLAIN}
    return " ".join(line for kind, line in kept if kind in kinds)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines instead of pages, compressed for the shuffle."""
    for batch in batches:
        lines = ["\n".join(kind + line for kind, line in lines_of(page.as_py())).encode("utf-8", "replace")
                 for page in batch.column("html")]
        columns = {name: batch.column(name) for name in batch.schema.names if name != "html"}
        yield pa.record_batch(columns | {
            "size": pa.array([len(x) for x in lines], pa.int32()),
            "lines": pa.array([pa.compress(x, "zstd", asbytes=True) for x in lines], pa.binary())})


def _difference(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of pages in order, each compared with the nearest page before or after it that is no copy."""
    def pages():
        for batch in batches:
            for row in batch.to_pylist():
                yield row, pa.decompress(row.pop("lines"), row["size"], "zstd", asbytes=True).decode()

    def near(row, other):
        return len(os.path.commonprefix([row["path"], other["path"]])) if other and row["host"] == other["host"] else -1

    def unpacked(packed):
        return [(x[0], x[1:]) for x in packed.split("\n") if x]

    def texts(copies, packed, before, after):
        """Texts of successive copies; of the pages around them, each has its last or first row and its lines."""
        lines, made = unpacked(packed), {}
        for row in copies:
            sides = [near(row, before[0]), near(row, after[0])]
            side = None if max(sides) < 0 else sides[1] > sides[0]
            if side not in made:
                made[side] = main_text(lines, None if side is None else unpacked((before, after)[side][1]))
            yield row["id"], row["url"], made[side]

    def all_texts():
        before, copies, packed = (None, ""), [], ""
        for row, lines in pages():
            if copies and (lines != packed or row["host"] != copies[0]["host"]):
                yield from texts(copies, packed, before, (row, lines))
                before, copies = (copies[-1], packed), []
            copies.append(row)
            packed = lines
        yield from texts(copies, packed, before, (None, ""))

    ready = []
    for text in all_texts():
        ready.append(text)
        if len(ready) == 500:
            yield _as_batch(ready)
            ready = []
    yield _as_batch(ready)


def _as_batch(rows: list[tuple]) -> pa.RecordBatch:
    ids, urls, texts = zip(*rows) if rows else ((), (), ())
    return pa.record_batch([pa.array(ids, pa.int64()), pa.array(urls, pa.string()), pa.array(texts, pa.string())],
                           names=["id", "url", "text"])


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                 keys_per_range: int = 50) -> DataFrame:
    """Each page's id (a whole number) and url with its main text."""
    url = F.coalesce(F.col("url"), F.lit(""))
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    rows = rows.withColumns({"host": F.lower(F.regexp_extract(url, r"^\w+://([^/?#]*)", 1)),
                             "path": F.regexp_extract(url, r"^(?:\w+://[^/?#]*)?([^?#]*)", 1)})
    # Ranges come from a sample of the keys, a set number for each range, so pages are read and cut up once.
    ranges = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = rows.select("host", "path", F.coalesce("id", F.lit(-1)).alias("id"))
    sample = sorted(tuple(r) for r in keys.orderBy(F.xxhash64("id", "path")).limit(ranges * keys_per_range).collect())
    borders = [sample[len(sample) * i // ranges] for i in range(1, ranges)] if sample else []

    def placed(batches):
        for batch in _pack(batches):
            keys = zip(*(batch.column(c).to_pylist() for c in ("host", "path", "id")))
            part = [bisect_right(borders, (host, path, -1 if i is None else i)) for host, path, i in keys]
            yield batch.append_column("part", pa.array(part, pa.int32()))

    return (rows.select("id", "url", "host", "path", "html")
            .mapInArrow(placed, "id long, url string, host string, path string, size int, lines binary, part int")
            .repartitionById(ranges, F.col("part")).sortWithinPartitions("host", "path", "id")
            .mapInArrow(_difference, "id long, url string, text string")
            .withColumnsRenamed({"id": id_col, "url": url_col}))

"""Main texts of pages made up for the test."""

import random

from postlens.llm import page_text


def test_longest_common_subsequence():
    rng = random.Random(11)
    for _ in range(300):
        a, b = ([rng.choice("abcd") for _ in range(rng.randrange(9))] for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        shared = page_text.shared_lines(a, b)
        assert len(shared) == table[-1][-1]
        rest = iter(b)
        assert all(any(a[i] == y for y in rest) for i in sorted(shared))


def test_pages_lose_shared_lines_and_other_elements(spark):
    def page(body):
        return ("<html><head><title>T</title><script>var a='</p>';</script></head><body><div>Best site</div>"
                f"<p>Read more</p>{body}<p>Imprint</p></body></html>")
    rows = [(1, "https://a.example/x/1", page("<p>One &amp; only\n  <b>te</b>xt<br>goes on</p>")),
            (2, "https://a.example/x/2?q=1", page("<p>Other text</p><form>Your name</form><div class='user-comments'>"
                                                  "<div>I agree</div>So do I</div><p>and its end</p>")),
            (3, "https://a.example/y", page("<article><h1>Head</h1><p>Read more</p><aside>Ad</aside>a &lt; b</article>")),
            (4, None, None), (5, "", ""), (6, "https://b.example/", "<p>Alone <a title='x>y'>here"),
            (7, "nonsense", "a < b > c &nbsp;&#233;"), (8, "https://a.example/z", "<div class='ad'>Buy</div>")]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, path string")
    got = {r.page_id: r.text for r in page_text.extract_text(pages.coalesce(1)).collect()}
    assert set(got) == {r[0] for r in rows}
    assert got[3] == "Head Read more a < b" and got[4] == got[5] == got[8] == ""
    assert got[6] == "Alone here" and got[7] == "a < b > c é"
    lines = {i: page_text.lines_of(html) for i, _, html in rows}
    assert page_text.main_text(lines[1], lines[2]) == "One & only text goes on"
    assert page_text.main_text(lines[2], lines[1]) == "Other text and its end"
    assert page_text.extract_text(pages.where("false")).count() == 0


def test_copied_pages_lose_only_what_other_pages_share(spark):
    def page(body):
        return f"<div>Best site</div><p>Read more</p>{body}<p>Imprint</p>"
    rows = [(1, "https://a.example/x/1", page("<p>First text")), (2, "https://a.example/x/1?from=mail", page("<p>First text")),
            (3, "https://a.example/x/1?from=home", page("<p>First text")), (4, "https://a.example/x/2", page("<p>Second text")),
            (5, "https://b.example/x/2", page("<p>Second text"))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        got = {r.page_id: r.text for r in page_text.extract_text(pages).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert got == {1: "First text", 2: "First text", 3: "First text", 4: "Second text",
                   5: "Best site Read more Second text Imprint"}


def test_frames_around_the_page_and_missing_end_tags():
    def text(page):
        return page_text.main_text(page_text.lines_of(page), None)
    long = "A long text that is what the page is about. " * 3
    assert text(f"<div class='page header-fixed'><div class='menu'>Home</div><p>{long}</div>") == long.strip()
    assert text(f"<form id=all><nav>Home</nav><article>{long}</article></form>") == long.strip()
    assert text(f"<p>Short text</p><div class='comments'>{long}</div>") == "Short text"
    assert text("<ul><li class='ad'>Buy<li>One<li>Two</ul><p class=share>Send<p>Three<div>Four</div>") == "One Two Three Four"
    assert text("<div><p class='share'>Send <b>it</b> now</div>Five") == "Five"
    assert text("<article>One <b>two<p class='ad'>Buy</b> now</p>three</article>") == "One two three"

"""Parsing, tokenising, scoring and geography on small hand-built posts.

All posts, accounts and word lists here are made up for the tests.
"""

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from postlens.functions.geo import geohash
from postlens.functions.wordsets import word_set
from postlens.operators import enrich
from postlens.sources import feed, lexicon

POSITIVE = ["good", "great", "love", "fast", "top-notch", "well-known", "mixed"]
NEGATIVE = ["bad", "awful", "slow", "poor", "mixed"]
STOP = ["rt", "the", "and", "me", "now", "more", "not", "well", "d", "", " "]


def make_feed(spark, payloads):
    base = dt.datetime(2026, 3, 10, 12, 0, tzinfo=dt.timezone.utc)
    rows = [("posts", i % 3, i, base + dt.timedelta(seconds=i), None, p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, feed.FEED_SCHEMA)


def post(text="hello", created_at="Tue Mar 10 12:00:00 +0000 2026", **extra):
    body = {"created_at": created_at, "id": 1, "text": text, "user": {"id": 7, "followers_count": 10}}
    body.update(extra)
    return json.dumps(body)


def lexicon_of(spark):
    rows = ([("positive", 1, i + 1, w) for i, w in enumerate(POSITIVE)]
            + [("negative", 1, i + 1, w) for i, w in enumerate(NEGATIVE)])
    table = spark.createDataFrame(rows, "list_name string, revision int, line_no int, line string")
    return lexicon.lexicon_sets(lexicon.load_lexicon(table))


def stop_of(spark):
    return word_set(spark.createDataFrame([(w,) for w in STOP], "word string"))


def valid_of(spark, texts):
    return feed.valid_posts(feed.parse_posts(make_feed(spark, [post(t) for t in texts])))


KEYWORD_CASES = [
    ("RT @bob: Spark-SQL isn't slow!! https://t.co/x #BigData2024", ["sparksql", "isnt", "slow", "bigdata"]),
    ("café don’t", ["caf", "don", "t"]),
    ("mail me@example.com now", ["mail"]),
    ("httpd rocks", ["rocks"]),
    ("spark spark SPARK", ["spark", "spark", "spark"]),
    ("the and 123", []),
    ("", []),
    ("b2b\tdeal\x0bdone", ["b", "b", "deal", "done"]),
]


def test_keywords(spark):
    stop = stop_of(spark)
    texts = [t for t, _ in KEYWORD_CASES]
    out = enrich.with_keywords(valid_of(spark, texts), stop).select("text", "keywords").collect()
    got = {r["text"]: r["keywords"] for r in out}
    for text, expected in KEYWORD_CASES:
        assert got[text] == expected, text


SENTIMENT_CASES = [
    ("good, GREAT!", 2, 0.964028, "Positive", "Positive"),
    ("#love @good", 2, 0.964028, "Positive", "Positive"),
    ("good good bad", 1, 0.761594, "Positive", "Positive"),
    ("not good", 1, 0.761594, "Positive", "Positive"),
    ("\ngood\n", 1, 0.761594, "Positive", "Positive"),
    ("good\ngreat", 0, 0.0, "Negative", "Neutral"),
    ("well-known", 0, 0.0, "Negative", "Neutral"),
    ("mixed", 0, 0.0, "Negative", "Neutral"),
    ("table", 0, 0.0, "Negative", "Neutral"),
    (" bad\t", -1, -0.761594, "Negative", "Negative"),
    ("good  bad", 0, 0.0, "Negative", "Neutral"),
]


def test_sentiment(spark):
    lex = lexicon_of(spark)
    valid = valid_of(spark, [c[0] for c in SENTIMENT_CASES])
    default = {r["text"]: r for r in enrich.with_sentiment(valid, lex).collect()}
    three = {r["text"]: r for r in enrich.with_sentiment(valid, lex, 0.3, -0.3).collect()}
    for text, net, score, label, label3 in SENTIMENT_CASES:
        row = default[text]
        assert row["pos_hits"] - row["neg_hits"] == net, text
        assert row["score"] == pytest.approx(score, abs=1e-6), text
        assert row["sentiment"] == label, text
        assert three[text]["sentiment"] == label3, text


def test_lexicon_loading_keeps_words_as_written(spark):
    rows = [("positive", 2, 1, "; comment"), ("positive", 2, 2, ""), ("positive", 2, 3, "   "),
            ("positive", 2, 4, "Good "), ("positive", 2, 5, "a+"), ("positive", 2, 6, "a+"),
            ("negative", 2, 1, "mixed"), ("positive", 2, 7, "mixed"), ("positive", 1, 1, "old")]
    table = spark.createDataFrame(rows, "list_name string, revision int, line_no int, line string")
    got = sorted(tuple(r) for r in lexicon.load_lexicon(table).collect())
    assert got == [("Good ", 1), ("a+", 1), ("mixed", -1), ("mixed", 1)]
    assert [tuple(r) for r in lexicon.load_lexicon(table, 1).collect()] == [("old", 1)]


def _geo_post(ring=None, point=None, country="Elsewhere"):
    extra = {"place": {"country": country, "bounding_box": {"coordinates": [ring]} if ring is not None else None}}
    if point is not None:
        extra["coordinates"] = {"coordinates": point}
    return post("here", **extra)


def test_place_centre_and_coordinates(spark):
    square = [[0, 0], [0, 10], [20, 10], [20, 0]]
    payloads = [_geo_post(square), _geo_post(square + [[0, 0]]), _geo_post([]),
                _geo_post(square, point=[-0.5, 51.5]), _geo_post(None, point=[0.0, 0.0]),
                _geo_post([[1, None], [3, 4]])]
    located = enrich.with_coordinates(feed.valid_posts(feed.parse_posts(make_feed(spark, payloads))))
    got = [(r["geo_lat"], r["geo_lon"], r["geo_source"]) for r in located.orderBy("msg_offset").collect()]
    assert got == [(5.0, 10.0, "place"), (4.0, 8.0, "place"), (None, None, None), (51.5, -0.5, "point"),
                   (0.0, 0.0, "point"), (None, None, None)]


@pytest.mark.parametrize("lat,lon,precision,expected", [
    (57.64911, 10.40744, 11, "u4pruydqqvj"), (42.6, -5.6, 5, "ezs42"),
    (0.0, 0.0, 2, "s0"), (90.0, 180.0, 2, "zz"), (-90.0, -180.0, 2, "00")])
def test_geohash_vectors(spark, lat, lon, precision, expected):
    df = spark.createDataFrame([(lat, lon)], "lat double, lon double")
    assert df.select(geohash(F.col("lat"), F.col("lon"), precision)).first()[0] == expected


def test_geohash_prefix_law(spark):
    df = spark.range(500).select((F.rand(1) * 180 - 90).alias("lat"), (F.rand(2) * 360 - 180).alias("lon"))
    cells = df.select(*[geohash(F.col("lat"), F.col("lon"), p).alias(f"g{p}") for p in range(1, 8)]).collect()
    for row in cells:
        for p in range(1, 7):
            assert row[f"g{p + 1}"].startswith(row[f"g{p}"])


def test_engagement_and_influence_never_wrap(spark):
    payloads = [post("a", retweet_count=1772, favorite_count=0, user={"id": 1, "followers_count": 1679912}),
                post("b", retweet_count=0, favorite_count=0, user={"id": 2, "followers_count": 1101}),
                post("c", retweet_count="2358935328", favorite_count=3000000000, user={"id": 3}),
                post("d", retweet_count=None, favorite_count=5)]
    scored = enrich.with_influence(feed.valid_posts(feed.parse_posts(make_feed(spark, payloads))))
    rows = {r["text"]: r for r in scored.collect()}
    assert rows["a"]["influence"] == pytest.approx(54575.505027, abs=1e-6)
    assert rows["b"]["influence"] == pytest.approx(33.196385, abs=1e-6)
    assert rows["c"]["engagement"] == 2358935328 + 3000000000
    assert math.isfinite(rows["c"]["influence"])
    assert rows["d"]["engagement"] == 5


def test_validity_and_reasons(spark):
    payloads = ["{oops", "", None, "null", "[1]", '{"delete":{}}', json.dumps({"created_at": "x", "text": None}),
                post(None), post("t", created_at="2026-03-11T20:48:50Z"), post("t", created_at="Thu Jan 01 00:00:00 2026"),
                post(""), post("t", created_at="Mon Jan 01 10:00:00 +0200 2024"),
                post("t", created_at="Wed Jan 01 10:00:00 +0200 2024"),
                json.dumps({"created_at": "Tue Mar 10 12:00:00 +0000 2026", "id": 2})]
    fed = make_feed(spark, payloads)
    valid = feed.valid_posts(feed.parse_posts(fed)).orderBy("msg_offset").collect()
    assert [r["msg_offset"] for r in valid] == [10, 11]
    assert valid[0]["text"] == ""
    assert int(valid[1]["created_at"].timestamp() * 1000) == 1704096000000
    reasons = {r["msg_offset"]: r["reason"] for r in feed.rejected_messages(fed).collect()}
    assert reasons == {0: "not_json", 1: "not_json", 2: "null_payload", 3: "not_json", 4: "not_json",
                       5: "notice", 6: "bad_time", 7: "no_text", 8: "bad_time", 9: "bad_time",
                       12: "bad_time", 13: "no_text"}
    assert len(valid) + len(reasons) == fed.count()


def test_text_fallback_and_entities(spark):
    payloads = [post("short &amp;lt; &lt;b&gt; &quot;q&quot; …", truncated=True,
                     extended_tweet={"full_text": "long &amp; whole", "entities": {"hashtags": [{"text": "A"}, {"text": "a"}]}},
                     entities={"hashtags": [{"text": "Shown"}]}),
                post("x &amp;lt;", entities={"hashtags": [{"text": "Deal"}, {"text": "Deal"}]}),
                json.dumps({"created_at": "Tue Mar 10 12:00:00 +0000 2026", "id": 3, "full_text": "top level"})]
    rows = feed.parse_posts(make_feed(spark, payloads)).orderBy("msg_offset").collect()
    assert rows[0]["text"] == "long & whole" and rows[0]["hashtags"] == ["A", "a"]
    assert rows[1]["text"] == "x &lt;" and rows[1]["hashtags"] == ["Deal", "Deal"]
    assert rows[2]["text"] == "top level" and rows[2]["hashtags"] == []

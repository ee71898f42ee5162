"""Iterative and approximate jobs checked against brute-force computations and their stated laws."""

import datetime as dt
import math
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from postlens.operators import approx, authors, clustering, graph, profiles
from postlens.plans import backfill, queries
from postlens.plans.inputs import Inputs
from postlens.sources import search_store
from tests.helpers import data_dir, normalized_rows, spark_frame


def rows(df):
    return normalized_rows(spark_frame(df))


def lloyd(points, k, rounds=100):
    """Plain k-means with the same start, tie and stop rules."""
    ids = sorted(points)
    xy = np.array([points[i] for i in ids], dtype=float)
    centres = xy[:k].copy()
    assign = None
    for _ in range(rounds):
        d = ((xy[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
        new = d.argmin(axis=1)
        for j in range(k):
            if (new == j).any():
                centres[j] = xy[new == j].mean(axis=0)
        if assign is not None and (new == assign).all():
            break
        assign = new
    return centres, np.bincount(assign, minlength=k)


def test_kmeans_matches_lloyd(spark, data_root):
    located = Inputs(spark, data_dir("sf0.001")).facts["locations"].collect()
    points = {}
    for r in sorted(located, key=lambda r: (r["id"], r["lat"], r["lon"])):
        points.setdefault(r["id"], (r["lat"], r["lon"]))
    centres, counts = lloyd(points, 8)
    got = queries.location_clusters(spark, data_dir("sf0.001")).orderBy("cluster").collect()
    assert [r["posts"] for r in got] == list(counts)
    for r, (lat, lon) in zip(got, centres):
        assert r["lat"] == pytest.approx(lat, abs=1e-9) and r["lon"] == pytest.approx(lon, abs=1e-9)


def test_kmeans_with_fewer_points_than_clusters(spark):
    pts = spark.createDataFrame([(3, 1.0, 2.0), (1, 5.0, 6.0)], "id long, lat double, lon double")
    got = [tuple(r) for r in clustering.kmeans(pts, 8).orderBy("cluster").collect()]
    assert got == [(0, 5.0, 6.0, 1), (1, 1.0, 2.0, 1)]


def exact_pagerank(edges, damping=0.85):
    nodes = sorted({a for a, _ in edges} | {b for _, b in edges})
    index = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    weights = Counter(edges)
    out = defaultdict(float)
    for (a, _), w in weights.items():
        out[a] += w
    m = np.zeros((n, n))
    for (a, b), w in weights.items():
        m[index[b], index[a]] += w / out[a]
    dangling = np.array([0.0 if out[v] else 1.0 for v in nodes])
    # rank = (1-d)/n + d * (M rank + (dangling . rank) / n), with sum(rank) = 1
    system = np.eye(n) - damping * (m + np.outer(np.ones(n), dangling) / n)
    rank = np.linalg.solve(system, np.full(n, (1 - damping) / n))
    return dict(zip(nodes, rank))


def test_pagerank_matches_linear_solve(spark, data_root):
    got = {r["author_id"]: r["rank"] for r in queries.retweet_influence_rank(spark, data_dir("odd")).collect()}
    distinct = Inputs(spark, data_dir("odd")).distinct
    edges = [(r["author_id"], r["retweeted_author_id"]) for r in distinct.where(
        F.col("is_retweet") & F.col("author_id").isNotNull() & F.col("retweeted_author_id").isNotNull()
        & (F.col("author_id") != F.col("retweeted_author_id"))).collect()]
    expected = exact_pagerank(edges)
    assert set(got) == set(expected)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)
    for node, rank in expected.items():
        assert got[node] == pytest.approx(rank, abs=1e-10)


def test_influence_rank_reads_only_the_repost_fields(spark, data_root, monkeypatch):
    edges = []
    monkeypatch.setattr(graph, "pagerank", lambda df: edges.append(df) or df.withColumnRenamed("src", "node").withColumn(
        "rank", F.lit(0.0)))
    queries.retweet_influence_rank(spark, data_dir("odd"))
    plan = edges[0]._jdf.queryExecution().optimizedPlan().toString()
    assert "retweeted_status" in plan
    assert not [field for field in ("bounding_box", "favorite_count", "retweet_count") if field in plan]
    grouped = next(line for line in plan.splitlines() if "Aggregate" in line)
    assert "text#" not in grouped and "hashtags" not in grouped


def test_pagerank_small_graph_with_dangling_node(spark):
    edges = [(1, 2), (1, 2), (2, 3), (3, 1), (1, 4)]
    df = spark.createDataFrame([(a, b, 1.0) for a, b in edges], "src long, dst long, w double")
    got = {r["node"]: r["rank"] for r in graph.pagerank(df).collect()}
    for node, rank in exact_pagerank(edges).items():
        assert got[node] == pytest.approx(rank, abs=1e-10)


def test_hashtag_communities_match_union_find(spark, data_root):
    folder = data_dir("odd")
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in Inputs(spark, folder).facts["hashtags"].collect():
        tags = sorted({t.lower() for t in r["hashtags"] if t is not None})
        for t in tags:
            find(t)
        for t in tags[1:]:
            parent[find(t)] = find(tags[0])
    members = defaultdict(list)
    for t in parent:
        members[find(t)].append(t)
    expected = {t: (min(m), len(m)) for m in members.values() for t in m}
    got = {r["term"]: (r["community"], r["size"]) for r in queries.hashtag_communities(spark, folder).collect()}
    assert got == expected


def test_estimates_within_allowances(spark, data_root):
    folder = data_dir("sf0.01")
    inputs = Inputs(spark, folder)
    exact_authors = {r["post_date"]: r["n"] for r in inputs.valid.where(F.col("author_id").isNotNull()).groupBy(
        F.to_date("created_at").alias("post_date")).agg(F.countDistinct("author_id").alias("n")).collect()}
    estimated = {r["post_date"]: r["authors"] for r in queries.approx_distinct_authors(spark, folder).collect()}
    assert set(estimated) == set(exact_authors)
    for day, n in exact_authors.items():
        assert abs(estimated[day] - n) <= (5 if n < 100 else 0.05 * n)

    terms = Counter(r["term"] for r in queries.post_terms(spark, folder).where("field = 'hashtags'").collect())
    n = inputs.facts["hashtags"].count()
    fifteenth = sorted(terms.values(), reverse=True)[14]
    top = {r["term"]: r["post_count"] for r in queries.approx_top_hashtags(spark, folder).collect()}
    assert len(top) <= 15
    for term, count in top.items():
        assert abs(count - terms[term]) <= 0.001 * n
        assert terms[term] >= fifteenth - 0.002 * n
    for term, count in terms.items():
        if count > fifteenth + 0.002 * n:
            assert term in top

    engagement = sorted(r["engagement"] for r in queries.engagement_score(spark, folder).join(
        inputs.distinct.select(F.col("post_id").alias("id"), "part_no", "msg_offset"), "id").dropDuplicates(
        ["id"]).collect())
    m = len(engagement)
    for r in queries.approx_engagement_quantiles(spark, folder).collect():
        target = math.ceil(r["probability"] * m)
        low = engagement.index(r["engagement"]) + 1
        high = m - engagement[::-1].index(r["engagement"])
        assert low - 0.001 * m <= target <= high + 0.001 * m


def test_misra_gries_error_bound_on_a_hot_term(spark):
    values = ["hot"] * 3000 + [f"t{i % 700}" for i in range(6000)]
    df = spark.createDataFrame([(v,) for v in values], "term string").repartition(4)
    got = {r["term"]: r["post_count"] for r in approx.heavy_hitters(df, 5, capacity=50).collect()}
    truth = Counter(values)
    assert "hot" in got
    for term, count in got.items():
        assert truth[term] - len(values) / 51 <= count <= truth[term]


def brute_sessions(posts, gap):
    by_author = defaultdict(list)
    for a, t in posts:
        by_author[a].append(t)
    out = []
    for a, times in by_author.items():
        times.sort()
        start = prev = times[0]
        n = 1
        for t in times[1:]:
            if (t - prev).total_seconds() > gap:
                out.append((a, start, prev, n))
                start, n = t, 0
            prev = t
            n += 1
        out.append((a, start, prev, n))
    return sorted(out)


def test_sessions_match_brute_force_across_bucket_edges(spark):
    base = dt.datetime(2026, 3, 13, 0, 50, tzinfo=dt.timezone.utc)
    minutes = [0, 5, 35, 65, 66, 200, 230, 260, 261, 400, 400, 430, 431 + 30]
    posts = [(1, base + dt.timedelta(minutes=m)) for m in minutes] + [(2, base), (2, base + dt.timedelta(minutes=31))]
    df = spark.createDataFrame([(a, i, t) for i, (a, t) in enumerate(posts)], "author_id long, post_id long, created_at timestamp")
    got = sorted((r["author_id"], r["session_start"], r["session_end"], r["posts"])
                 for r in authors.author_sessions(df, 1800).collect())
    expected = brute_sessions(posts, 1800)
    assert [(a, s.timestamp(), e.timestamp(), n) for a, s, e, n in got] == \
           [(a, s.timestamp(), e.timestamp(), n) for a, s, e, n in expected]


def test_profiles_merge_in_any_split_and_rerun(spark, data_root, scratch):
    folder = data_dir("odd")
    valid = Inputs(spark, folder).valid
    one = profiles.merge_profiles(spark, valid, os.path.join(scratch, "one"))
    root = os.path.join(scratch, "split")
    for part in ([0, 1, 2, 3], [4, 5, 6, 7, 8], [9, 10, 11]):
        merged = profiles.merge_profiles(spark, valid.where(F.col("part_no").isin(part)), root)
    assert rows(merged) == rows(one)
    again = profiles.merge_profiles(spark, valid.where(F.col("part_no").isin([4, 5, 6, 7, 8])), root)
    assert rows(again) == rows(one)


def test_backfill_reruns_replace_dates(spark, data_root, scratch):
    folder = data_dir("sf0.001")
    root = os.path.join(scratch, "facts")
    first = rows(backfill.backfill_fact_tables(spark, folder, root))
    assert rows(backfill.backfill_fact_tables(spark, folder, root)) == first
    assert rows(backfill.backfill_fact_tables(spark, folder, root, dates=["2026-03-13", "2026-03-14"])) == first


def test_legacy_merge_is_idempotent(spark, data_root, scratch):
    migrated = search_store.migrate_export(Inputs(spark, data_dir("odd")).table("index_export"))
    root = os.path.join(scratch, "legacy")
    first = rows(search_store.merge_legacy(spark, migrated, root))
    assert rows(search_store.merge_legacy(spark, migrated, root)) == first
    assert len(first) == migrated.count()


def test_classifier_is_deterministic_and_close_to_lexicon(spark, data_root, scratch):
    folder = data_dir("odd")
    held_out = (F.abs(F.xxhash64("post_id", F.lit(0))) % 5) == 0
    first = queries.train_sentiment_classifier(spark, folder, os.path.join(scratch, "m1"), held_out).collect()
    second = queries.train_sentiment_classifier(spark, folder, os.path.join(scratch, "m2"), held_out).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, second))
    lex = {r["id"]: r["sentiment"].lower() for r in queries.sentiment_label_three_way(spark, folder).collect()}
    model_acc = sum(r["gold"] == r["predicted"] for r in first) / len(first)
    lex_acc = sum(r["gold"] == lex[r["post_id"]] for r in first) / len(first)
    assert model_acc >= lex_acc - 0.05
    scored = queries.score_posts_with_classifier(spark, folder, os.path.join(scratch, "m1"))
    assert scored.count() == Inputs(spark, folder).valid.count()


def test_pagerank_round_leaves_the_edges_in_place(spark, monkeypatch):
    plans = []
    original = graph._checkpoint_round

    def spy(df, *metrics):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original(df, *metrics)

    monkeypatch.setattr(graph, "_checkpoint_round", spy)
    edges = spark.createDataFrame([(i % 40, (i * 7) % 43, 1.0) for i in range(400)], "src long, dst long, w double")
    graph.pagerank(edges, tol=1e-3).collect()
    # After the first round, only the rank flowing along the edges is shuffled.
    assert all(plan.count("Exchange") == 1 for plan in plans[1:]), plans[1]

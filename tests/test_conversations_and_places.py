"""Threads, nearest places and country names against plain computations, on rows made up for the tests."""

import random

import numpy as np
from pyspark.sql import functions as F

from postlens.operators import places, threads
from postlens.operators.nearest import nearest_label


def plain_roots(up):
    found = {}
    for node in up:
        seen, at = set(), node
        while at in up and at not in seen:
            seen.add(at)
            at = up[at]
        if at not in up:
            found[node] = (at, len(seen))
    return found


def test_roots_of_chains_trees_and_rings(spark):
    rng = random.Random(1)
    up = {i: i - 1 for i in range(1, 1001)}  # a chain of 1,000 replies below post 0
    up |= {i: rng.randrange(2000, i) for i in range(2001, 2400)}
    up |= {3000: 3000, 3001: 3002, 3002: 3003, 3003: 3001, 3004: 3003, 3005: 3004, 3006: 3000}  # rings, and posts below them
    up |= {4000: 9999}
    links = spark.createDataFrame(list(up.items()), "node long, up long")
    got = {row["node"]: (row["root"], row["steps"]) for row in threads.trace_to_roots(links).collect()}
    assert got == plain_roots(up)


def test_threads(spark):
    rows = [(1, 7, "2026-03-01", None), (2, 8, "2026-03-02", 1), (3, 7, "2026-03-05", 2), (4, None, "2026-03-03", 1),
            (5, 9, "2026-03-01", 404), (6, 9, "2026-03-01", 6), (7, 9, "2026-03-01", 6), (8, 1, "2026-03-01", 5),
            (9, 1, "2026-03-01", None)]
    posts = spark.createDataFrame(rows, "post_id long, author_id long, created_at string, reply_to long")
    assert sorted(map(tuple, threads.reply_threads(posts).collect())) == [
        (1, 3, 2, 2, "2026-03-05"), (5, 1, 1, 2, "2026-03-01")]
    assert threads.reply_threads(posts.where("post_id = 9")).count() == 0


def unit(lon, lat):
    lon, lat = np.radians(lon), np.radians(lat)
    return np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], -1)


def test_nearest_label_equals_all_pairs(spark):
    rng = np.random.default_rng(2)
    spread = np.column_stack([rng.uniform(-180, 180, 150), rng.uniform(-90, 90, 150)])
    crowded = np.column_stack([rng.normal(20, 1e-3, 400), rng.normal(50, 1e-3, 400)])
    edges = np.array([[180.0, 10.0], [-180.0, 10.0], [0.0, 90.0], [77.0, 90.0], [0.0, -90.0], [0.0, 0.0]])
    sites = np.concatenate([spread, crowded, edges])
    labels = [f"c{i % 7}" for i in range(len(sites))]
    points = np.concatenate([np.column_stack([rng.uniform(-180, 180, 200), rng.uniform(-90, 90, 200)]),
                             rng.normal([20, 50], 0.01, (50, 2)), edges, sites[:20]])
    got = nearest_label(spark.createDataFrame([*map(tuple, points.tolist()), (None, 1.0), (1.0, None)], "lon double, lat double"),
                        spark.createDataFrame([(*site, label) for site, label in zip(sites.tolist(), labels)],
                                              "lon double, lat double, label string"))
    found = {(row["lon"], row["lat"]): row["label"] for row in got.collect()}
    distances = np.linalg.norm(unit(*points.T)[:, None] - unit(*sites.T)[None], axis=2).round(12)
    expected = {tuple(point): min(label for label, d in zip(labels, row) if d == row.min())
                for point, row in zip(points.tolist(), distances)}
    assert found == expected


PLACED = [  # post_id, place_id, country, lon, lat, ring, profile_location
    (1, "a", "Norge", None, None, [[10.0, 60.0], [11.0, 60.0]], None),
    (2, "a", "Norway", None, None, None, None), (3, "b", "Norway", None, None, [[12.0, None]], None),
    (4, "b", "", None, None, None, None), (5, None, "Norway", None, None, None, None),
    (6, "c", None, None, None, None, " NORGE\t"), (7, None, None, 9.0, 59.0, None, "Suomi"),
    (8, "d", "Suomi", None, None, [[25.0, 61.0]], None), (9, None, None, 24.0, 61.0, None, None),
    (10, None, None, None, None, None, "the moon"), (11, None, "Suomi ", None, None, None, None), (12, None, " ", None, None, None, None)]


def test_country_names(spark):
    posts = spark.createDataFrame(PLACED, "post_id long, place_id string, country string, lon double, lat double, "
                                          "ring array<array<double>>, profile_location string")
    names = places.country_names(posts)[0].cache()
    assert sorted(map(tuple, names.collect()), key=repr) == sorted([
        ("a", "Norge", "Norway", 1), ("a", "Norway", "Norway", 1), ("b", "Norway", "Norway", 1), ("b", "", "Norway", 1),
        (None, "Norway", "Norway", 1), ("c", None, None, 1), ("d", "Suomi", "Suomi", 1), (None, "Suomi ", "Suomi ", 1),
        (None, " ", None, 1)], key=repr)
    assert [tuple(row) for row in places.top_canonical_countries(names, 1).collect()] == [("Norway", 5)]
    got = {row["post_id"]: (row["country"], row["source"]) for row in places.post_countries(posts).collect()}
    assert got == {1: ("Norway", "place"), 2: ("Norway", "place"), 3: ("Norway", "place"), 4: ("Norway", "place"),
                   5: (None, None), 6: ("Norway", "profile"), 7: ("Norway", "point"), 8: ("Suomi", "place"),
                   9: ("Suomi", "point"), 10: (None, None), 11: (None, None), 12: (None, None)}


def test_places_without_rows(spark):
    posts = spark.createDataFrame([], "post_id long, place_id string, country string, lon double, lat double, "
                                      "ring array<array<double>>, profile_location string")
    assert places.post_countries(posts).count() == 0
    assert nearest_label(posts, posts.select("lon", "lat", F.lit("x").alias("label"))).count() == 0

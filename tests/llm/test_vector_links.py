"""Vector links against all pairs in double precision, on vectors made up for the test."""

import numpy as np

from postlens.llm import vector_links


def brute_force(rows, cosine):
    good = {i: np.array(v, float) for i, v, label in rows
            if label is not None and v and None not in v and np.isfinite(np.array(v, float)).all() and any(v)}
    labels = {i: label for i, _, label in rows}
    parent, links = {i: i for i, _, _ in rows}, {i: 0 for i, _, _ in rows}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for i, a in good.items():
        for j, b in good.items():
            if i < j and labels[i] == labels[j] and len(a) == len(b):
                if a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= cosine:
                    links[i] += 1
                    links[j] += 1
                    x, y = sorted((root(i), root(j)))
                    parent[y] = x
    return sorted((i, links[i], root(i), root(i) == i) for i in parent)


def test_links_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16))
    rows = [(i, [float(x) for x in np.float32(centres[i % 12] + rng.normal(size=16) * 0.33)], int(i % 2))
            for i in range(240)]
    rows += [(300 + i, rows[5][1], 1) for i in range(30)] + [(400, [x * 3 for x in rows[5][1]], 1), (401, rows[5][1], 0)]
    rows += [(500, None, 1), (501, [0.0] * 16, 1), (502, [float("nan")] * 16, 1), (503, [None] + [1.0] * 15, 1),
             (504, rows[5][1], None), (505, [float("inf")] * 16, 1), (506, [], 1), (507, [1.0, 2.0], 1), (508, [2.0, 4.0], 1)]
    frame = spark.createDataFrame([(*r, 0, "x") for r in rows],
                                  "vec_id long, embedding array<float>, label int, node int, component string")
    for block_rows in (40, 2048):
        got = vector_links.link_vectors(frame, block_rows=block_rows).collect()
        assert sorted(tuple(r) for r in got) == brute_force(rows, vector_links.COSINE)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert vector_links.link_vectors(empty).count() == 0


def test_rounding_bound_loses_no_pair():
    rng = np.random.default_rng(4)
    a = vector_links._unit(rng.normal(size=(60, 8)))
    b = vector_links._unit(a + rng.normal(size=(60, 8)) * 0.15)
    exact = np.einsum("ik,jk->ij", a, b)
    for cosine in (0.9, 0.93, float(exact[3, 3])):
        sure = np.abs(exact - cosine) > 1e-12
        assert (vector_links.linked(a, b, cosine) == (exact >= cosine))[sure].all()

"""Near-duplicate vectors against all pairs."""

import math

import numpy as np

from pricelift.llm import embeddings
from pricelift.llm.components import connected_components


def test_links_and_groups_equal_all_pairs(spark):
    rng = np.random.default_rng(0)
    rows, key = [], 0
    for size in (1, 1, 2, 3, 40, 400, *[1] * 300):
        centre = rng.standard_normal(16)
        for _ in range(size):
            rows.append((key, [float(x) for x in centre + 0.04 * rng.standard_normal(16)]))
            key += 1
    rows += [(key, rows[0][1]), (key + 1, [2 * x for x in rows[0][1]])]
    odd = [(9001, None), (9002, [0.0] * 16), (9003, [math.nan] * 16), (9004, [1.0, None] * 8), (9005, [1.0])]
    found = {r.vec_id: r for r in embeddings.near_duplicate_vectors(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), queries=50).collect()}
    m = np.array([v for _, v in rows])
    m /= np.linalg.norm(m, axis=1, keepdims=True)
    links = m @ m.T >= 0.9
    np.fill_diagonal(links, False)
    for i, (key, _) in enumerate(rows):
        assert found[key].n_links == links[i].sum()
        assert found[key].component_id == min([key, *(rows[j][0] for j in np.flatnonzero(links[i]))])
    assert all(found[k].n_links == 0 and found[k].component_id == k for k, _ in odd)


def test_tight_groups_that_are_linked_become_one(spark):
    rng = np.random.default_rng(1)
    x, y = np.linalg.qr(rng.standard_normal((32, 2)))[0].T
    centres = [x, 0.93 * x + math.sqrt(1 - 0.93 ** 2) * y]
    m = np.concatenate([c + 0.015 * rng.standard_normal((100, 32)) for c in centres] + [rng.standard_normal((2000, 32))])
    m /= np.linalg.norm(m, axis=1, keepdims=True)
    links = m @ m.T >= 0.9
    np.fill_diagonal(links, False)
    assert links[:100, 100:200].any() and not links[:200, 200:].any()
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(m)], "vec_id long, embedding array<double>")
    found = {r.vec_id: r for r in embeddings.near_duplicate_vectors(rows, queries=1).collect()}
    assert all(found[i].component_id == 0 and found[i].n_links == links[i].sum() for i in range(200))


def test_lone_pairs_are_found_however_few_orders_a_step_adds(spark):
    rng = np.random.default_rng(2)
    m = rng.standard_normal((6000, 64))
    m /= np.linalg.norm(m, axis=1, keepdims=True)
    aside = m[300:600] - (m[:300] * m[300:600]).sum(axis=1, keepdims=True) * m[:300]
    m[300:600] = 0.91 * m[:300] + math.sqrt(1 - 0.91 ** 2) * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(m)], "vec_id long, embedding array<double>")
    found = {r.vec_id: r for r in embeddings.near_duplicate_vectors(rows, tables=4, queries=1).collect()}
    assert sum(found[i + 300].component_id == i for i in range(300)) >= 299
    assert all(found[i].n_links == 0 for i in range(600, 6000))


def test_empty_vectors(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert embeddings.near_duplicate_vectors(empty).count() == 0


def test_components_of_chains_stars_and_loops(spark):
    pairs = [(i, i + 1) for i in range(30)] + [(100, k) for k in range(101, 150)] + [(7, 7), (None, 3), (200, 201), (201, 200)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(31), 0), **dict.fromkeys(range(100, 150), 100), 200: 200, 201: 200}

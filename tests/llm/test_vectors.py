"""Near-duplicate vectors against all cosines."""

import numpy as np

from questlog.llm.vectors import near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain(rows, threshold=0.93, components=None):
    """{id: links} and the number of pairs, by comparing all vectors; fills `components` if given."""
    def usable(v):
        return v and all(x is not None and np.isfinite(x) for x in v) and any(v)

    good = [r for r in rows if r[2] is not None and usable(r[1])]
    x = np.array([r[1] for r in good], np.float32).astype(float)
    label = np.array([r[2] for r in good])
    norm = np.sqrt((x * x).sum(1))
    linked = (x @ x.T / np.outer(norm, norm) >= threshold) & (label[:, None] == label[None])
    np.fill_diagonal(linked, False)
    if components is not None:
        ids = np.array([r[0] for r in good])
        lowest, before = ids, None
        while before is None or (lowest != before).any():
            before = lowest
            lowest = np.minimum(lowest, np.where(linked, lowest, ids.max()).min(1))
        components.update(zip(ids.tolist(), lowest.tolist()))
    return {r[0]: int(n) for r, n in zip(good, linked.sum(1))}, linked.sum() / 2


def groups(rng, dims=32):
    """Random centres with close copies, some of them exact."""
    rows = []
    for _ in range(150):
        centre = rng.standard_normal(dims)
        for _ in range(rng.integers(1, 9)):
            rows.append((centre + rng.standard_normal(dims) * rng.choice([0, 0.1, 0.25, 0.4])).tolist())
    return [(i, v, int(rng.integers(2))) for i, v in enumerate(rows)]


def test_finds_nearly_all_links_and_no_others(spark):
    rows, components = groups(np.random.default_rng(3)), {}
    links, total = plain(rows, components=components)
    vectors = spark.createDataFrame(rows, SCHEMA)
    found = {r.vec_id: r for r in near_duplicate_vectors(vectors, leaf_rows=60).collect()}
    assert len(found) == len(rows)
    assert all(found[i].n_links <= n for i, n in links.items())
    assert sum(r.n_links for r in found.values()) / 2 >= 0.95 * total
    exact = {r.vec_id: r for r in near_duplicate_vectors(vectors).collect()}  # a single leaf
    assert {i: r.n_links for i, r in exact.items()} == links
    assert {i: r.component_id for i, r in exact.items()} == components
    assert all(r.kept == (r.component_id == i) for i, r in exact.items())


def test_deep_trees_keep_the_links_of_a_large_group(spark):
    rng = np.random.default_rng(5)
    x = rng.standard_normal((3000, 64))
    x[:1000] = rng.standard_normal(64) + 0.23 * x[:1000]  # different copies with a mean cosine of 0.95
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)]
    links, total = plain(rows)
    found = near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA), leaf_rows=6).collect()
    assert all(r.n_links <= links[r.vec_id] for r in found)
    assert sum(r.n_links for r in found) / 2 >= 0.9 * total


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (1, [1.0, 0.0], 0), (2, [2.0, 0.0], 0), (3, [1.0, 0.0], 0), (4, [1.0, 0.0], None), (5, None, 0),
        (6, [0.0, 0.0], 0), (7, [nan, 1.0], 0), (8, [inf, 1.0], 0), (9, [None, 1.0], 0), (10, [], 0),
        (11, [1.0, 0.0, 0.0], 0), (12, [1.0, 0.0], 1), (3, [1.0, 0.0], 0), (13, [0.0, 0.0], 0),
    ]
    vectors = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA + ", links string")
    found = sorted((r.vec_id, r.n_links, r.component_id) for r in near_duplicate_vectors(vectors).collect())
    linked = {(1, 3, 1), (2, 3, 1), (3, 3, 1)}
    assert found == sorted([*linked, (3, 3, 1)] + [(i, 0, i) for i in range(4, 14)])


def test_empty_table(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0

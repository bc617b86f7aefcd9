"""Vector links against all cosines in double precision."""

import numpy as np
import pytest

from meterdrop.llm import vector_index


@pytest.mark.parametrize("chunk", [1024, 7])
def test_links_equal_all_pairs(spark, monkeypatch, chunk):
    monkeypatch.setattr(vector_index, "CHUNK", chunk)
    monkeypatch.setattr(vector_index, "LIST_ROWS", 20)
    rng = np.random.default_rng(2)
    base = rng.normal(size=(60, 12))
    points = np.concatenate([base, base[:30] * 3, base[:30] + rng.normal(size=(30, 12)) * .25,
                             base[:9].repeat(12, 0) + rng.normal(size=(108, 12)) * .2,
                             base[:3], base[:3]]).astype(np.float32)
    rows = [(i * 3, p.tolist()) for i, p in enumerate(points)]
    rows += [(1, None), (2, []), (4, [0.0] * 12), (5, [float("nan")] * 12), (7, [None] * 12),
             (8, [1.0, 2.0]), (10, [float("inf")] * 12), (None, [1.0] * 12)]
    data = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {r.vec_id: r for r in vector_index.near_vectors(data).collect()}
    assert len(got) == len(rows)
    unit = points.astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    root = np.arange(len(points))
    for _ in root:
        root = np.array([root[n].min() for n in near])
    for i in range(len(points)):
        row = got[3 * i]
        assert (row.n_links, row.component_id) == (near[i].sum() - 1, 3 * root[i])
        assert row.kept == (root[i] == i)
    for i in (1, 2, 4, 5, 7, 8, 10, None):
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True)


def test_no_usable_vectors(spark):
    data = spark.createDataFrame([(1, None), (2, [0.0])], "vec_id long, embedding array<float>")
    assert vector_index.near_vectors(data).count() == 2
    assert vector_index.near_vectors(data.limit(0)).count() == 0


@pytest.mark.parametrize("sample", [20_000, 240])
def test_few_probes_find_nearly_all_links(spark, monkeypatch, sample):
    """Also with a sample too small for as many centres as lists are wanted."""
    monkeypatch.setattr(vector_index, "SAMPLE", sample)
    monkeypatch.setattr(vector_index, "LIST_ROWS", 20)
    rng = np.random.default_rng(4)
    base = rng.normal(size=(1500, 32))
    points = np.concatenate([base, base + rng.normal(size=base.shape) * .25,
                             base[:1] + rng.normal(size=(400, 32)) * .2]).astype(np.float32)
    data = spark.createDataFrame(list(enumerate(points.tolist())), "vec_id long, embedding array<float>")
    got = {r.vec_id: r.n_links for r in vector_index.near_vectors(data).where("vec_id % 100 = 0").collect()}
    unit = points.astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    asked = np.arange(0, len(points), 100)
    want = (unit[asked] @ unit.T >= 0.9).sum(1) - 1
    found = np.array([got[i] for i in asked])
    assert (found <= want).all() and found.sum() >= 0.95 * want.sum()
    assert (found[:30] > 0).sum() >= 0.95 * (want[:30] > 0).sum()

import numpy as np
import pytest

from shopwright.llm import embeddings

SCHEMA = "vec_id long, embedding array<float>, label int, size string"


def planted(rng, n, width):
    """Vectors with groups of close ones, near and far from the limit."""
    x = rng.normal(size=(n, width))
    for i in range(n // 3, n):
        if i % 3:
            x[i] = x[rng.integers(n // 3)] + rng.normal(size=width) * rng.choice([0.05, 0.2, 0.38, 0.5])
    return x.astype(np.float32)


@pytest.mark.parametrize(("list_size", "block"), [(2000, 4096), (60, 40)])
def test_links_match_brute_force(spark, monkeypatch, list_size, block):
    monkeypatch.setattr(embeddings, "LIST_SIZE", list_size)
    monkeypatch.setattr(embeddings, "BLOCK", block)
    rng = np.random.default_rng(7)
    x = planted(rng, 600, 20)
    x[-5:] = x[0]
    labels = [int(v) if v < 3 else None for v in rng.integers(0, 4, 600)]
    labels[-5:] = [labels[0]] * 5
    frame = spark.createDataFrame([(i, v.tolist(), k, "x") for i, (v, k) in enumerate(zip(x, labels, strict=True))], SCHEMA)
    rows = {r.vec_id: r for r in embeddings.near_duplicates(frame).collect()}
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    known = np.array([-1 if k is None else k for k in labels])
    linked = (unit @ unit.T >= 0.93) & (known[:, None] == known) & (known >= 0) & ~np.eye(600, dtype=bool)
    least = np.arange(600)
    for _ in range(20):
        least = np.minimum(least, np.where(linked, least, 600).min(1))
    links = np.array([rows[i].n_links for i in range(600)])
    assert (links == linked.sum(1)).all()
    assert [rows[i].component_id for i in range(600)] == least.tolist()
    assert all(r.kept == (r.vec_id == r.component_id) for r in rows.values())


def test_dense_families_in_different_lists_are_linked(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "LIST_SIZE", 40)
    centres = np.zeros((2, 16))
    centres[:, 0], centres[1, 1] = (1, 0.96), 0.28
    x = np.repeat(centres, 60, axis=0) + np.random.default_rng(3).normal(size=(120, 16)) * 0.01
    frame = spark.createDataFrame([(i, v.tolist(), 1, "x") for i, v in enumerate(x)], SCHEMA)
    found = embeddings.near_duplicates(frame).collect()
    assert {(r.n_links, r.component_id) for r in found} == {(119, 0)}


def test_unusable_vectors_link_with_nothing(spark):
    given = [None, [], [0.0, 0.0], [1.0, None], [float("nan"), 1.0], [float("inf"), 1.0], [1.0, 1.0], [2.0, 2.0], [1.0, 1.0]]
    given += [[1e-30, 1e-30], [1.0, 1.0, 0.0]]
    rows = [(i, v, 1, "") for i, v in enumerate(given)] + [(20, [1.0, 1.0], None, ""), (21, [1.0, 1.0], 2, "")]
    found = {r.vec_id: r for r in embeddings.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {i for i, r in found.items() if r.n_links} == {6, 7, 8, 9}
    assert {found[i].component_id for i in (6, 7, 8, 9)} == {6} and {found[i].n_links for i in (6, 7, 8, 9)} == {3}
    assert all(found[i].component_id == i for i in found if i not in (6, 7, 8, 9))
    assert embeddings.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0

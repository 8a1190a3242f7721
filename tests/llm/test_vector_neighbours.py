import numpy as np

from dayfold.llm.vector_neighbours import (
    LIST_LENGTH,
    _best,
    audited_recall,
    near_duplicate_embeddings,
    near_duplicate_groups,
    projections_for,
)


def brute_force(rows):
    """Links and smallest reachable id of every vector, from all pairs."""
    good = [(i, np.array(x, float)) for i, x in rows if x and None not in x and np.isfinite(np.array(x, float)).all() and any(x)]
    ids = np.array([i for i, _ in good])
    unit = np.array([x / np.linalg.norm(x) for _, x in good])
    near = unit @ unit.T >= 0.95
    root = ids.copy()
    while True:
        lower = np.where(near, root[None, :], 1 << 60).min(1)
        if (lower == root).all():
            break
        root = lower
    found = {i: (0, i, True) for i, _ in rows}
    return found | {int(i): (int(n) - 1, int(r), bool(i == r)) for i, n, r in zip(ids, near.sum(1), root, strict=True)}


def test_embeddings_equal_brute_force(spark, mid_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{mid_dir}/embeddings.parquet").select("vec_id", "embedding").collect()]
    found = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in near_duplicate_embeddings(spark, mid_dir).collect()}
    assert found == brute_force(rows)


def test_copies_chains_and_vectors_without_direction(spark):
    rng = np.random.default_rng(1)
    rows = [(i, [float(np.cos(i / 12)), float(np.sin(i / 12)), 0.0]) for i in range(10)]
    rows += [(100 + i, [0.0, 0.0, 1.0 + i % 2]) for i in range(30)]
    rows += [(200 + i, x.tolist()) for i, x in enumerate(rng.normal(size=(20, 3)) * 1e-200)]
    rows += [(300, None), (301, [0.0, 0.0, 0.0]), (302, [float("nan"), 1.0, 0.0]), (303, [None, 1.0, 0.0]), (304, [])]
    vectors = spark.createDataFrame([(i, x, 1) for i, x in rows], "vec_id long, embedding array<double>, copies int")
    scaled = [(i, [v * 1e200 for v in x] if 200 <= i < 300 else x) for i, x in rows]
    found = near_duplicate_groups(vectors)
    assert {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in found.collect()} == brute_force(scaled)
    assert near_duplicate_groups(vectors.limit(0)).count() == 0


def test_tight_groups_joined_by_few_links(spark):
    rng = np.random.default_rng(3)
    centers = np.array([[1, 0, 0, 0], [0.944, np.sqrt(1 - 0.944**2), 0, 0]])
    rows = [(i, (centers[i % 2] + rng.normal(size=4) * 0.006).tolist()) for i in range(60)]
    true = brute_force(rows)
    assert {root for _, root, _ in true.values()} == {0} and sum(n for n, _, _ in true.values()) < 60 * 29 + 60
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in near_duplicate_groups(vectors).collect()} == true


def test_audit_sees_a_missing_pair_beside_a_large_group(spark):
    rows = [(i, [1.0, 0.0, 0.0], 1) for i in range(200)] + [(500, [0.0, 1.0, 0.0], 1), (501, [0.0, 1.0, 0.0], 1)]
    units = spark.createDataFrame(rows, "vec_id long, unit array<double>, copies long")
    found = [(i, 199) for i in range(200)]
    assert audited_recall(units, spark.createDataFrame(found, "vec_id long, links long")) < 0.98
    assert audited_recall(units, spark.createDataFrame([*found, (500, 1), (501, 1)], "vec_id long, links long")) == 1


def test_larger_tables_get_more_projections():
    assert 12 <= projections_for(0) <= projections_for(10_000) < projections_for(1_000_000) < projections_for(10_000_000)


def test_vectors_that_all_lie_close_together(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(1500, 32))
    x = 2 * np.ones(32) / np.sqrt(32) + x / np.linalg.norm(x, axis=1, keepdims=True)
    x[:40] = x[100:140] + rng.normal(size=(40, 32)) * 0.02
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    assert 0.75 < np.median(unit @ unit.T) < 0.85
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    found = near_duplicate_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in found.collect()} == brute_force(rows)


def test_only_lists_full_of_links_grow(spark):
    edges = [(1, b, 0.8 + b / 1e4) for b in range(100, 200)] + [(2, b, 0.99 if b < 150 else 0.9 - b / 1e4) for b in range(100, 200)]
    lists = _best(spark.createDataFrame(edges, "a long, b long, cosine double")).collect()
    assert sorted(r["b"] for r in lists if r["a"] == 1) == list(range(200 - LIST_LENGTH, 200))
    assert sorted(r["b"] for r in lists if r["a"] == 2) == [*range(100, 100 + LIST_LENGTH), *range(150, 150 + LIST_LENGTH)]

import math
from fractions import Fraction

import numpy as np
import pytest

from dayfold.llm.whitening import fit_whitening, whiten_vectors, whitened_embeddings


def brute_force(vectors):
    """Whole vectors by id, and the mean and covariance of the distinct ones in exact fractions."""
    whole = {i: tuple(math.floor(256 * float(c)) for c in v) for i, v in vectors.items()
             if v and all(c is not None and math.isfinite(c) for c in v)}
    fit = sorted(set(whole.values()))
    mean = [Fraction(sum(column), len(fit)) for column in zip(*fit, strict=True)]
    away = [[c - m for c, m in zip(v, mean, strict=True)] for v in fit]
    columns = list(zip(*away, strict=True))
    covariance = np.array([[float(sum(a * b for a, b in zip(p, q, strict=True)) / len(fit)) for q in columns] for p in columns])
    return whole, len(fit), mean, covariance


def test_components_equal_exact_covariance(spark, odd_dir):
    rows = spark.read.parquet(f"{odd_dir}/embeddings.parquet").selectExpr("vec_id", "slice(embedding, 1, 12) AS embedding")
    vectors = {r["vec_id"]: r["embedding"] for r in rows.collect()}
    whole, n, mean, covariance = brute_force(vectors)
    values, directions = np.linalg.eigh(covariance)
    found = {r["vec_id"]: r for r in whiten_vectors(rows).collect()}
    assert found.keys() == whole.keys() and len(whole) < len(vectors)
    for i, x in whole.items():
        away = [c - m for c, m in zip(x, mean, strict=True)]
        expected = np.array(away, float) @ directions[:, :-5:-1] / np.sqrt(values[:-5:-1])
        assert np.abs(found[i]["whitened"]) == pytest.approx(np.abs(expected), abs=1e-8)
        assert found[i]["deviation"] == sum((n * a) ** 2 for a in away)
        assert found[i]["n"] == n and found[i]["identity_error"] < 1e-9
        assert found[i]["explained"] == pytest.approx(values[:-5:-1] / values.sum())


def test_registered_rows(spark, small_dir):
    out = whitened_embeddings(spark, small_dir).toPandas()
    assert len(out) == 4 * spark.read.parquet(f"{small_dir}/embeddings.parquet").count()
    assert set(out["component"]) == {1, 2, 3, 4}
    assert out.groupby("component")["whitened"].std(ddof=0).between(0.9, 1.1).all()


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    vectors = {1: [0.5, 1.0, 0.0], 2: [1.5, 1.0, 0.0], 3: None, 4: [], 5: [None, 1.0, 1.0], 6: [nan, 1.0, 1.0], 7: [1.0, inf, 1.0],
               8: [0.5, 1.0, 0.001], 9: [1e300, 0.0, 0.0]}
    rows = spark.createDataFrame([(i, v, "z") for i, v in vectors.items()] + [(1, vectors[1], "z")],
                                 "vec_id long, embedding array<double>, x string")
    out = whiten_vectors(rows).collect()
    assert sorted(r["vec_id"] for r in out) == [1, 1, 2, 8]
    assert all(r["n"] == 2 and abs(r["whitened"][0]) == pytest.approx(1) and r["whitened"][1:] == [None, None] for r in out)
    assert whiten_vectors(rows.limit(0)).count() == 0
    same = whiten_vectors(rows.where("vec_id = 1")).collect()
    assert [r["whitened"] for r in same] == [[None] * 3] * 2 and same[0]["deviation"] == 0


def test_sums_beyond_64_bits_stay_exact(spark):
    rows = [(2 ** 50 + i * i, -2 ** 50 + i) for i in range(2000)]
    fit = fit_whitening(spark.createDataFrame([(list(r),) for r in rows], "x array<long>"))
    _, _, _, covariance = brute_force({i: [c / 256 for c in r] for i, r in enumerate(rows)})
    assert fit.variances == pytest.approx(np.linalg.eigvalsh(covariance)[::-1], rel=1e-9)
    assert fit.sums == tuple(map(sum, zip(*rows, strict=True)))

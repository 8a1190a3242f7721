import math

from dayfold.llm.top_k import similar_embeddings, top_k_inner_product


def brute_force(rows, k, asked):
    found = set()
    for q, x in rows:
        if asked(q):
            scores = sorted((-sum(a * b for a, b in zip(x, y, strict=True)), i) for i, y in rows
                            if i != q and len(x) == len(y))
            found |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)}
    return found


def test_embeddings_equal_brute_force(spark, mid_dir, odd_dir):
    for folder in (mid_dir, odd_dir):
        rows = [(r["vec_id"], [math.floor(64 * x) for x in r["embedding"]])
                for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()
                if r["embedding"] and all(x is not None and math.isfinite(x) for x in r["embedding"])]
        found = [tuple(r) for r in similar_embeddings(spark, folder).collect()]
        assert len(found) == len(set(found))
        assert set(found) == brute_force(rows, 20, lambda q: q % 20 == 0)


def test_ties_nulls_and_few_vectors(spark):
    rows = [(i, [i % 3, -(i % 2), 0]) for i in range(200)] + [(300, [0, 0, 0])]
    odd = [(900, None), (901, [1, None, 2]), (902, []), (None, [1, 1, 1])]
    vectors = spark.createDataFrame([(i, v, "x") for i, v in rows + odd], "vec_id long, vector array<long>, score string")
    assert {tuple(r) for r in top_k_inner_product(vectors, vectors, 7).collect()} == brute_force(rows, 7, lambda q: True)
    few = vectors.where("vec_id < 3")
    assert {tuple(r) for r in top_k_inner_product(few, few, 7).collect()} == brute_force(rows[:3], 7, lambda q: True)
    assert top_k_inner_product(vectors.limit(0), vectors, 7).count() == 0

import zlib
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from dayfold.llm.sharding import shard_linked_rows, sharded_documents


def check_places(rows, shards):
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert set(slots) <= set(range(shards))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = [len(slots[shard]) for shard in range(shards)]
    assert max(sizes) - min(sizes) <= 1


def test_documents(spark, mid_dir):
    texts = {r["doc_id"]: (r["text"] or "").encode() for r in spark.read.parquet(f"{mid_dir}/documents.parquet").collect()}
    rows = sharded_documents(spark, mid_dir).collect()
    assert {r["doc_id"]: (r["size"], r["text_crc32"]) for r in rows} == {i: (len(t) + 8, zlib.crc32(t)) for i, t in texts.items()}
    assert len(rows) == len(texts)
    check_places(rows, 24)
    homes = defaultdict(set)
    for r in rows:
        homes[texts[r["doc_id"]]].add(r["shard"])
    assert all(len(h) == 1 for h in homes.values())


def test_a_group_larger_than_a_shard_fills_whole_shards(spark):
    rows = [(i, "big" if i < 60 else f"g{max(i, 150) if i > 89 else i // 2}", "x") for i in range(200)] + [(None, None, "x"), (7, None, "x"), (7, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, group string, votes string")
    found = shard_linked_rows(docs, 5).collect()
    assert Counter((r["doc_id"], r["group"], r["votes"]) for r in found) == Counter(rows)
    check_places(found, 5)
    assert len({r["shard"] for r in found if r["group"] == "big"}) == 2
    assert shard_linked_rows(docs.limit(0), 5).count() == 0


def divided_pairs(rows):
    """Linked pairs whose ends lie in different shards."""
    held = defaultdict(Counter)
    for r in rows:
        held[r["group"]][r["shard"]] += 1
    return sum(a * b for n in held.values() for a, b in combinations(n.values(), 2))


def fewest_divided_pairs(sizes, capacity):
    """The least possible, from all ways to spread the groups over the shards."""
    best = {tuple(sorted(capacity)): 0}
    for size in sizes:
        after = {}
        for free, cut in best.items():
            ways = [((), size)]
            for places in free:
                ways = [((*taken, k), left - k) for taken, left in ways for k in range(min(places, left) + 1)]
            for taken, left in ways:
                if left == 0:
                    state = tuple(sorted(f - k for f, k in zip(free, taken, strict=True)))
                    pairs = cut + sum(a * b for a, b in combinations(taken, 2))
                    after[state] = min(pairs, after.get(state, pairs))
        best = after
    return min(best.values())


def test_pairs_stay_together_in_full_shards(spark):
    found = shard_linked_rows(spark.range(480).selectExpr("id AS doc_id", "id % 240 AS group"), 24).collect()
    check_places(found, 24)
    assert divided_pairs(found) == 0


@pytest.mark.parametrize("sizes", [[3, 3, 2, 2], [5, 4, 4, 3, 3, 2], [7, 5, 3, 3], [4, 4, 4], [10, 2, 2, 1]])
def test_no_more_pairs_are_divided_than_must_be(spark, sizes):
    rows = [(i, f"g{g}") for g, size in enumerate(sizes) for i in range(size)]
    shards = 3 if sum(sizes) % 3 == 0 else 2
    found = shard_linked_rows(spark.createDataFrame(rows, "doc_id long, group string"), shards).collect()
    check_places(found, shards)
    capacity = [sum(sizes) // shards + (s < sum(sizes) % shards) for s in range(shards)]
    assert divided_pairs(found) == fewest_divided_pairs(sizes, capacity)


def test_given_columns_keep_their_values(spark):
    docs = spark.createDataFrame([(1, "a", 10, 99, 5), (2, "a", 20, 99, 6), (3, None, 30, 99, 7)],
                                 "doc_id long, group string, row int, shard int, size int")
    found = shard_linked_rows(docs, 2)
    assert found.columns == ["doc_id", "group", "row", "size", "shard", "slot"]
    assert {(r["doc_id"], r["row"], r["size"]) for r in found.collect()} == {(1, 10, 5), (2, 20, 6), (3, 30, 7)}
    check_places(found.collect(), 2)

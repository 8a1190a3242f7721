import hashlib
from collections import defaultdict

import duckdb
import numpy as np

from dayfold.llm.repeated_lines import (
    EDGE,
    REPEATED_LINES_SQL,
    PerfectHash,
    documents_without_repeated_lines,
    drop_repeated_lines,
)


def test_digests_equal_sql(spark, mid_dir, odd_dir):
    for folder in (mid_dir, odd_dir):
        db = duckdb.connect()
        db.sql(f"CREATE VIEW documents AS SELECT * FROM '{folder}/documents.parquet'")
        found = documents_without_repeated_lines(spark, folder).drop("most_documents").collect()
        assert sorted(map(tuple, found)) == sorted(db.sql(REPEATED_LINES_SQL).fetchall())
        assert any(r["n_dropped"] for r in found)


def brute_force(docs):
    holders = defaultdict(list)
    for doc, text in docs:
        for key in {line.strip(EDGE).lower() for line in (text or "").split("\n")}:
            if len(key) >= 40:
                holders[key].append(doc)
    keeper = {k: max((d for d in held if d is not None), default=None) for k, held in holders.items() if len(held) >= 5}

    def stays(doc, line):
        kept_by = keeper.get(line.strip(EDGE).lower())
        return doc is None or kept_by is None or kept_by == doc
    return sorted([(str(doc), "\n".join(x for x in (text or "").split("\n") if stays(doc, x))) for doc, text in docs])


def test_blocks_of_small_shards_and_odd_rows(spark):
    line = ["{} is one of the lines that several documents have".format("Word" * (i % 7) + str(i)) for i in range(60)]
    docs = [(i, "\n".join(["  " * (i % 2) + line[(i * j) % 60].upper() if i % 3 else line[j] for j in range(i % 11)]
                          + [f"line {i}", ""])) for i in range(80)]
    docs += [(80, None), (81, ""), (82, "\n" + line[1] * 5000), (None, line[1]), (None, "x\n" + line[2]), (7, line[3]), (7, line[3])]
    rows = spark.createDataFrame([(d, t, 1) for d, t in docs], "doc_id long, text string, n_lines int")
    for block_bytes in (1 << 20, 600):
        found = drop_repeated_lines(rows, shard_lines=10, block_bytes=block_bytes).collect()
        assert sorted((str(r["doc_id"]), r["text"]) for r in found) == brute_force(docs)
        assert sum(r["n_lines"] for r in found) == sum((t or "").count("\n") + 1 for _, t in docs)
        assert all((r["most_documents"] >= 5) == (r["n_dropped"] > 0) for r in found)
    assert drop_repeated_lines(rows.limit(0)).count() == 0
    assert hashlib.sha256(b"").hexdigest() == rows.sparkSession.sql("SELECT sha2('', 256)").first()[0]


def test_every_key_has_its_own_slot():
    rng = np.random.default_rng(1)
    for n in (0, 1, 2, 50_000):
        place, check = rng.integers(0, 1 << 63, (2, n)).astype(np.uint64)
        place[:n // 2] = 7  # equal in one half of the key only
        index = PerfectHash.build(place, check)
        assert np.array_equal(np.sort(index.slots(place, check)), np.arange(n))

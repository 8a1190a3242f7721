import re
from collections import defaultdict

from dayfold.llm.ngram_join import near_duplicate_texts, ngram_jaccard_groups


def brute_force(docs):
    """Set size and smallest reachable id of every text, from all pairs that share a shingle."""
    sets = {}
    for doc, text in docs.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    holders, parent = defaultdict(list), {doc: doc for doc in docs}
    for doc, shingles in sets.items():
        for s in shingles:
            holders[s].append(doc)

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in {(a, b) for held in holders.values() for a in held for b in held if a < b}:
        common = len(sets[a] & sets[b])
        if 100 * common >= 80 * (len(sets[a]) + len(sets[b]) - common):
            a, b = sorted((root(a), root(b)))
            parent[b] = a
    return {doc: (len(sets[doc]), root(doc)) for doc in docs}


def grouped(rows):
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows.collect()}


def test_groups_equal_brute_force(spark, mid_dir):
    docs = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{mid_dir}/documents.parquet").collect()}
    assert grouped(near_duplicate_texts(spark, mid_dir)) == brute_force(docs)


def test_large_group_of_different_copies(spark):
    # Made up for the test: a chain of edits, larger than one block, that links end to end.
    words = [f"w{i}" for i in range(900)]
    docs = {i: " ".join(words[i // 4:i // 4 + 60 + i % 3]) for i in range(1400)}
    rows = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    assert grouped(ngram_jaccard_groups(rows)) == brute_force(docs)


def test_short_texts_nulls_and_repeated_ids(spark):
    docs = {9: None, 8: "", 7: " \t\n ", 6: "One two", 5: "one  TWO", 4: "one two three", 3: "Ä b c d e", 2: "ä b c d e",
            1: "a b c d e f g h i", 0: "a b c d e f g h"}
    rows = spark.createDataFrame([(i, t, "z") for i, t in docs.items()], "doc_id long, text string, cluster string")
    assert grouped(ngram_jaccard_groups(rows)) == brute_force(docs)
    assert ngram_jaccard_groups(rows.limit(0)).count() == 0
    twice = spark.createDataFrame([(1, "a b c d e"), (1, "v w x y z"), (2, "v w x y z"), (3, "a b c d e"), (None, "a b c d e")],
                                  "doc_id long, text string")
    assert grouped(ngram_jaccard_groups(twice)) == {1: (1, 1), 2: (1, 1), 3: (1, 1)}

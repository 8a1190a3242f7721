import hashlib
import random

import numpy as np
import pytest

from dayfold.llm.periodic_runs import find_runs, lyndon_lengths, maximal_runs, summarize_runs, text_runs


def brute_force(words, least):
    found = []
    for period in range(1, len(words) // 2 + 1):
        start = None
        for i in range(len(words) - period + 1):
            same = i + period < len(words) and words[i] == words[i + period]
            if same and start is None:
                start = i
            elif not same and start is not None:
                run = (start, i + period - start, period)
                if run[1] >= max(least, 2 * period) and not any(
                        p < period and period % p == 0 and s <= start and start + run[1] <= s + n for s, n, p in found):
                    found.append(run)
                start = None
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up_words(rng):
    """Random words over few letters with repeated and nested stretches."""
    words = [rng.choice("abcd"[:rng.randint(1, 4)]) for _ in range(rng.randint(0, 30))]
    for _ in range(rng.randint(0, 3)):
        a, b = sorted(rng.choices(range(len(words) + 1), k=2))
        words[b:b] = words[a:b] * rng.randint(1, 4) + words[a:a + rng.randint(0, 3)]
    return words[:300]


def test_longest_lyndon_words():
    rng = random.Random(5)
    for _ in range(200):
        word = [rng.randint(0, 2) for _ in range(rng.randint(1, 25))]
        expected = []
        for i in range(len(word)):
            smaller = [j for j in range(i + 1, len(word)) if word[j:] < word[i:]]
            expected.append((smaller[0] if smaller else len(word)) - i)
        assert lyndon_lengths(np.array(word)).tolist() == expected


@pytest.mark.parametrize("least", [2, 5, 12])
def test_runs_equal_brute_force(least):
    rng = random.Random(least)
    for _ in range(400):
        words = made_up_words(rng)
        symbols = np.array([ord(w) - ord("a") for w in words], int)
        assert [tuple(r) for r in maximal_runs(symbols, least)] == brute_force(words, least)
        assert [tuple(r) for r in text_runs([w.encode() for w in words], least)] == brute_force(words, least)


def test_long_texts_with_few_or_nested_periods():
    thue = [0]
    for _ in range(14):
        thue += [1 - x for x in thue]
    assert all(r.length < 3 * r.period for r in maximal_runs(np.array(thue)))
    assert text_runs([b"a"] * 100_000) == [(0, 100_000, 1)]
    period = [b"%d" % (i * i % 977) for i in range(400)]
    assert (5, 400 * 250, 400) in text_runs([b"x%d" % i for i in range(5)] + period * 250)


def test_rows_of_documents(spark):
    texts = {1: None, 2: "", 3: " \t one  two\n", 4: "go stop " * 6 + "end", 5: "\x85 a\x1cb " * 12, 6: "Go go " * 6}
    rows = spark.createDataFrame([(i, t, 0) for i, t in texts.items()] + [(4, texts[4], 0)], "doc_id long, text string, runs int")
    out = {r["doc_id"]: r for r in find_runs(rows).collect()}
    assert {i: (r["n_words"], [tuple(x) for x in r["runs"]], r["collapsed"]) for i, r in out.items()} == {
        1: (0, [], ""), 2: (0, [], ""), 3: (2, [], "one two"), 4: (13, [(0, 12, 2)], "go stop end"),
        5: (24, [(0, 24, 2)], "\x85 a\x1cb"), 6: (12, [(0, 12, 2)], "Go go")}
    digests = summarize_runs(rows).collect()
    assert len(digests) == 7
    four = next(r for r in digests if r["doc_id"] == 4)
    assert four[1:6] == (1, 0, 12, 2, 6000)
    assert four["runs_sha256"] == hashlib.sha256(b"0,12,2\n").hexdigest()
    assert next(r for r in digests if r["doc_id"] == 1)[1:6] == (0, None, None, None, None)
    assert find_runs(rows.limit(0)).count() == 0

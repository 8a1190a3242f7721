"""Stretches of text that repeat with a period, found from Lyndon words.

Every maximal run starts, within its first period, with a word that is smaller
than all its own suffixes: its Lyndon root, in the usual order or in the reverse
one. The first phase of a linear suffix sorter groups suffixes by just these
words, so it gives their lengths for both orders; comparing a root with what lies
beside it then shows how far the run goes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayfold.llm.shingles import mix

# Words that a run has at least; it also has at least two periods.
LEAST_WORDS = 12

_PLACE = mix(np.arange(64, dtype=np.uint64)) | np.uint64(1)


class Run(NamedTuple):
    start: int
    length: int
    period: int


def lyndon_lengths(symbols: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word starting at each position; symbols count from 0.

    Suffixes form groups that share a known beginning, first a single symbol.
    Groups are visited from the largest down. Each member points to the nearest
    position before it that is not visited; that suffix's known beginning then
    goes on with the group's, once per pointer. Suffixes that grew alike move to
    a new group right above their old one. Once all groups are visited, the known
    beginnings are the longest Lyndon words.
    """
    n, n_symbols = len(symbols), int(symbols.max(initial=-1)) + 1
    group, length, visited = symbols.tolist(), [1] * n, [False] * n
    left = list(range(-1, n - 1))
    members: list[list[int]] = [[] for _ in range(n_symbols)]
    for i, symbol in enumerate(group):
        members[symbol].append(i)
    below, above = list(range(-1, n_symbols - 1)), [*range(1, n_symbols), -1]
    current = n_symbols - 1
    while current >= 0:
        here = [i for i in members[current] if group[i] == current]
        for i in here:
            visited[i] = True
        pointers: dict[int, int] = {}
        for i in here:
            near = left[i]
            while near >= 0 and visited[near]:
                near = left[near]
            left[i] = near
            if near >= 0:
                pointers[near] = pointers.get(near, 0) + 1
        grown = defaultdict(list)
        for i, count in pointers.items():
            length[i] += count * length[here[0]]
            grown[count, group[i]].append(i)
        for count, old in sorted(grown, reverse=True):
            new = len(members)
            members.append(sorted(grown[count, old]))
            for i in members[new]:
                group[i] = new
            below.append(old)
            above.append(above[old])
            below[above[old]] = new
            above[old] = new
        current = below[current]
    return np.array(length, np.int64)


def _equal_words(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading entries of two arrays agree."""
    size, start, step = min(len(a), len(b)), 0, 16
    while start < size:
        stop = min(start + step, size)
        differ = a[start:stop] != b[start:stop]
        first = int(differ.argmax())
        if differ[first]:
            return start + first
        start, step = stop, 4 * step
    return size


def maximal_runs(symbols: np.ndarray, least: int = LEAST_WORDS) -> list[Run]:
    """All maximal runs of at least ``least`` entries and two periods, by start and period."""
    roots = set()
    for order in (symbols, symbols.max(initial=0) - symbols):
        period = lyndon_lengths(order)
        at = np.flatnonzero(np.arange(len(order)) + period < len(order))
        at = at[symbols[at] == symbols[at + period[at]]]
        roots.update(zip(at.tolist(), period[at].tolist(), strict=True))
    back, found, ends = symbols[::-1], [], {}
    for i, period in sorted(roots):
        if i + period <= ends.get(period, 0):
            continue  # a later root of the run found last for this period
        right = _equal_words(symbols[i:], symbols[i + period:])
        left = _equal_words(back[len(back) - i:], back[len(back) - i - period:])
        if left + right >= period:
            ends[period] = i + period + right
            if left + right + period >= least:
                found.append(Run(i - left, left + right + period, period))
    return sorted(found, key=lambda run: (run.start, run.period))


def _repeating_stretches(words: list[bytes], least: int) -> Iterator[tuple[int, int]]:
    """Start and end of the stretches that can hold runs of at least ``least`` words.

    In such a run, each word lies in a group of half as many words that occurs in
    the text again, so all other words can be left out.
    """
    width = (least + 1) // 2
    n = len(words) - width + 1
    if n < 2:
        return
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    groups = np.zeros(n, np.uint64)
    for k in range(width):
        groups += hashes[k:k + n] * _PLACE[k % len(_PLACE)]
    order = np.argsort(groups)
    again = np.flatnonzero(groups[order[1:]] == groups[order[:-1]])
    if not len(again):
        return
    change = np.zeros(len(words) + 1, np.int64)
    starts = np.union1d(order[again], order[again + 1])
    change[starts] += 1
    change[starts + width] -= 1
    covered = np.append(np.cumsum(change)[:-1] > 0, False).astype(np.int8)
    edges = np.flatnonzero(np.diff(covered, prepend=0)).reshape(-1, 2)
    yield from map(tuple, edges.tolist())


def text_runs(words: list[bytes], least: int = LEAST_WORDS) -> list[Run]:
    """The maximal runs of at least ``least`` words of a text, by start and period."""
    found = []
    for start, end in _repeating_stretches(words, least):
        numbers: dict[bytes, int] = {}
        symbols = np.array([numbers.setdefault(w, len(numbers)) for w in words[start:end]])
        found += [run._replace(start=run.start + start) for run in maximal_runs(symbols, least)]
    return found


RUN_SCHEMA = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def find_runs(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """Find the periodic stretches of every text and collapse each to its first period.

    A run is a stretch of at least ``least`` consecutive words (bytes other than
    space and tab to carriage return) and at least two of its smallest period, in
    which words one period apart are equal and which no neighbouring word
    continues. Returns per row of ``docs`` its ``doc_id``, ``n_words``, the ``runs``
    by start and period, and ``collapsed``: the words that no run holds after its
    first period, joined by single spaces. Other columns are ignored.

    A null or empty text has no words and no runs. Repeated rows stay. A text is
    handled as a whole within one task, in time and memory that grow with its length.
    """
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, runs, collapsed = [], [], []
            for text in batch["text"]:
                words = (text.as_py() or "").encode().split()
                here = text_runs(words, least)
                counts.append(len(words))
                runs.append([run._asdict() for run in here])
                for start, length, period in here:
                    words[start + period:start + length] = [b""] * (length - period)
                collapsed.append(b" ".join(filter(None, words) if here else words).decode())
            one = pa.struct([(name, pa.int64()) for name in Run._fields])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(runs, pa.list_(one)), pa.array(collapsed, pa.string())],
                names=["doc_id", "n_words", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(found, RUN_SCHEMA)


def summarize_runs(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """Number of runs of every text, its longest run (the first of several), and digests of runs and collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = find_runs(docs, least).select("*", longest.alias("longest"), F.array_join(lines, "").alias("lines"))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.before")).alias("start"), "longest.length",
        (-F.col("longest.shorter")).alias("period"),
        F.expr("1000 * longest.length div -longest.shorter").alias("exponent_milli"),
        F.sha2(F.col("lines").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"), "n_words")

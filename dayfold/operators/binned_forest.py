"""A random forest over many rows, grown level by level from sums per bin.

Every input is cut into a few bins, so what a level of all trees needs to know of
the rows is two sums per tree, node, input and bin. Tasks add up their own rows,
and one shuffle of these sums finds the best split of every node.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayfold.operators.models import ForestPreset
from dayfold.operators.trees import FlatTrees

BINS = 32

# Rows from which the borders of the bins are taken; the trees learn from all rows.
BORDER_ROWS = 50_000

# Labels are rounded to this part of their unit, which makes their sums exact in any order.
LABEL_STEPS = 2.0 ** 20

# Whole numbers up to this one are exact as floating-point numbers.
EXACT = 2.0 ** 53

# So many equal rows are kept as one at most: a tree draws none more than 8 times, and the sum must fit a byte.
MOST_EQUAL = 31

# Rows are kept in blocks that outnumber the bins of most levels and whose columns still fit a processor's cache.
BLOCK_ROWS = 1 << 14
BLOCK_COLUMNS = ["codes", "label", "drawn"]
BLOCK_SCHEMA = "codes binary, label binary, drawn binary"

# Equal rows are looked for among so many.
COMPARED_ROWS = 4 * BLOCK_ROWS


def _poisson_weights() -> np.ndarray:
    """How often a bootstrap draws a row, for 65,536 equally likely cases."""
    chances = np.cumsum(np.exp(-1.0) / np.cumprod([1.0, *range(1, 9)]))
    return np.searchsorted(chances, (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.uint8)


def bin_borders(values: np.ndarray) -> np.ndarray:
    """Up to ``BINS - 1`` places to split one input, fine where rows are many and where values are."""
    known = np.unique(values)
    middles = (known[1:] + known[:-1]) / 2
    if len(middles) < BINS:
        return middles
    parts = np.linspace(0, 1, BINS // 2 + 1)[1:-1]
    at = np.concatenate([np.searchsorted(known, np.quantile(values, parts)), (parts * len(middles)).astype(int)])
    return middles[np.unique(np.minimum(at, len(middles) - 1))]


def _bytes(*tables: np.ndarray) -> list[pa.Array]:
    """One row of binary columns holding ``tables``."""
    return [pa.array([np.ascontiguousarray(t).tobytes()], pa.binary()) for t in tables]


def _blocks(batches: Iterator[pa.RecordBatch], inputs: int, trees: int) -> Iterator[tuple[np.ndarray, ...]]:
    """The tables of each block: bins by input, labels and draws by tree."""
    for batch in batches:
        for values in zip(*batch.columns, strict=True):
            codes, label, drawn = (np.frombuffer(v.as_buffer(), kind)
                                   for v, kind in zip(values, (np.uint8, float, np.uint8), strict=True))
            yield codes.reshape(inputs, -1), label, drawn.reshape(trees, -1)


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of ``batches`` in tables of about ``COMPARED_ROWS``."""
    parts, size = [], 0
    for batch in batches:
        parts, size = [*parts, batch], size + len(batch)
        if size >= COMPARED_ROWS:
            yield pa.Table.from_batches(parts)
            parts, size = [], 0
    if size:
        yield pa.Table.from_batches(parts)


def _binned(rows: DataFrame, features: Sequence[str], label: str, borders: Sequence[np.ndarray],
            factors: np.ndarray) -> DataFrame:
    """The rows in blocks: the bin of every input, the label, and how often each tree draws the row.

    Rows of a table that are equal in bins and label become one, drawn as often as all of them.
    """
    weights = _poisson_weights()
    mix = np.random.default_rng(0).integers(0, 1 << 63, len(borders) // 8 + 2, np.uint64) * np.uint64(2) + np.uint64(1)

    def to_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _gathered(batches):
            spare = np.zeros((len(table), -len(borders) % 8), np.uint8)
            *inputs, labels, row = (column.to_numpy() for column in table.columns)
            codes = np.column_stack([np.searchsorted(b, np.nan_to_num(x)) for b, x in zip(borders, inputs, strict=True)])
            codes = codes.astype(np.uint8)
            # Adding 0 turns -0 into 0, so that equal labels have equal bytes.
            labels = np.round(labels * LABEL_STEPS) + 0.0
            same = np.hstack([codes, spare, labels.view(np.uint8).reshape(-1, 8)]).view(np.uint64)
            # Equal rows get equal numbers and come to lie together; only neighbours that are equal in full are joined.
            order = np.argsort((same * mix[:same.shape[1]]).sum(axis=1, dtype=np.uint64))
            same, place = same[order], np.arange(len(same))
            new = np.append(True, (same[1:] != same[:-1]).any(axis=1))
            starts = np.flatnonzero((place - np.maximum.accumulate(np.where(new, place, 0))) % MOST_EQUAL == 0)
            row = row.view(np.uint64)[order]
            drawn = np.stack([np.add.reduceat(weights[(row * factor) >> np.uint64(48)], starts, dtype=np.uint8)
                              for factor in factors])
            for first in range(0, len(starts), BLOCK_ROWS):
                part = slice(first, first + BLOCK_ROWS)
                at = order[starts[part]]
                yield pa.RecordBatch.from_arrays(_bytes(codes[at].T, labels[at], drawn[:, part]), BLOCK_COLUMNS)

    columns = [F.col(c).cast("double").alias(c) for c in (*features, label)]
    return rows.select(*columns, "_row").mapInArrow(to_bins, BLOCK_SCHEMA)


def _nodes(codes: np.ndarray, feature: np.ndarray, border: np.ndarray) -> np.ndarray:
    """Each row's node, within its level, below the given splits of one tree."""
    rows = codes.shape[1]
    flat, place, first = codes.ravel(), np.arange(rows), feature * rows
    node = np.zeros(rows, np.intp)
    for _ in range(len(feature).bit_length()):
        # Every index is in range, and "clip" spares the check.
        cell = first.take(node, mode="clip")
        cell += place
        right = flat.take(cell, mode="clip") > border.take(node, mode="clip")
        node *= 2
        node += 1
        node += right
    return node - len(feature)


def _level_sums(blocks: DataFrame, inputs: int, chosen: np.ndarray, feature: np.ndarray, border: np.ndarray) -> DataFrame:
    """Each task's number of rows and sum of labels per tree and chosen input, for every node of a level and bin.

    ``feature`` and ``border`` hold the splits above the level. Rows go down from the
    root each time, which costs less than storing where they are in every tree.
    """
    cells, border = (feature.shape[1] + 1) * BINS, border.astype(np.uint8)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((*chosen.shape, 2, cells))
        for bins, label, drawn in _blocks(batches, inputs, len(chosen)):
            codes, size = bins.astype(np.intp), np.abs(label)
            for t, tried in enumerate(chosen):
                cell, times = _nodes(bins, feature[t], border[t]) * BINS, drawn[t].astype(float)
                # Labels add up to less than half of ``unit``, so one number can hold both sums: units count the rows.
                unit = 2.0 ** np.ceil(np.log2(2 * (times @ size) + 2))
                if unit * (times.sum() + 1) > EXACT:
                    for k, f in enumerate(tried):
                        sums[t, k] += [np.bincount(codes[f] + cell, w, cells) for w in (times, times * label)]
                    continue
                both = times * (label + unit)
                for k, f in enumerate(tried):
                    total = np.bincount(codes[f] + cell, both, cells)
                    n = np.rint(total / unit)
                    sums[t, k, 0] += n
                    sums[t, k, 1] += total - n * unit
        for t, tried in enumerate(chosen):
            yield pa.RecordBatch.from_pydict({"tree": pa.array([t] * len(tried), pa.int32()), "input": pa.array(tried, pa.int32()),
                                              "sums": [part.tobytes() for part in sums[t]]})

    return blocks.mapInArrow(add_up, "tree int, input int, sums binary")


def _best_splits(sums: DataFrame, min_leaf: int) -> pd.DataFrame:
    """The best border of each tree, node and input, with the sums of the node and of its left part."""
    def best(group: pd.DataFrame) -> pd.DataFrame:
        total = np.sum([np.frombuffer(part) for part in group["sums"]], axis=0).reshape(2, -1, BINS)
        (n, y), (left_n, left_y) = total.sum(axis=2), np.cumsum(total, axis=2)[:, :, :-1]
        right_n, right_y = n[:, None] - left_n, y[:, None] - left_y
        fits = (left_n >= min_leaf) & (right_n >= min_leaf)
        gain = np.where(fits, left_y ** 2 / np.maximum(left_n, 1) + right_y ** 2 / np.maximum(right_n, 1)
                        - (y ** 2 / np.maximum(n, 1))[:, None], 0.0)
        border, node = gain.argmax(axis=1), np.arange(len(n))
        return pd.DataFrame({"tree": group["tree"].iloc[0], "input": group["input"].iloc[0], "node": node, "border": border,
                             "gain": gain[node, border], "n": n, "y": y, "left_n": left_n[node, border],
                             "left_y": left_y[node, border]})

    found = sums.groupBy("tree", "input").applyInPandas(
        best, "tree int, input int, node int, border int, gain double, n double, y double, left_n double, left_y double")
    splits = found.toPandas().sort_values(["tree", "node", "gain", "input"], ascending=[True, True, False, True])
    return splits.drop_duplicates(["tree", "node"])


def fit_binned_forest(rows: DataFrame, features: Sequence[str], label: str, identity: Sequence[str],
                      preset: ForestPreset, count: int | None = None) -> FlatTrees:
    """Bagged regression trees on all of ``rows``.

    With ``split_inputs`` "onethird", each level of a tree chooses among its own third of the inputs.

    A missing value of ``features`` counts as 0. The columns ``identity`` tell rows apart; they
    decide how often a tree's bootstrap draws a row, so the same rows give the
    same forest however they are dealt. Without ``count``, the rows are counted first.
    """
    trees, depth, shares = preset.trees, preset.depth, {"all": 1, "onethird": 3}
    tried = -(-len(features) // shares[preset.split_inputs])
    rows = rows.withColumn("_row", F.xxhash64(*identity))
    share = min(BORDER_ROWS / max(rows.count() if count is None else count, 1), 1.0)
    some = rows.filter(F.pmod("_row", F.lit(1_000_000)) < share * 1_000_000).select(*features).toPandas()
    borders = [bin_borders(np.nan_to_num(some[f].to_numpy(float))) for f in features]
    random = np.random.default_rng(preset.seed)
    factors = random.integers(0, 1 << 63, trees, np.uint64) * np.uint64(2) + np.uint64(1)
    inner, every = (1 << depth) - 1, np.arange(trees)[:, None]
    feature, border = np.zeros((trees, inner), np.intp), np.full((trees, inner), BINS)
    value, gain = np.zeros((trees, 2 * inner + 1)), np.zeros((trees, len(features)))
    blocks = _binned(rows, features, label, borders, factors).persist(StorageLevel.MEMORY_AND_DISK)
    for level in range(depth):
        chosen = np.sort(random.permuted(np.tile(np.arange(len(features)), (trees, 1)), axis=1)[:, :tried])
        at, shape = np.arange((1 << level) - 1, (2 << level) - 1), (trees, 1 << level)
        best = _best_splits(_level_sums(blocks, len(features), chosen, feature[:, :at[0]], border[:, :at[0]]), preset.min_leaf)
        won, n, y, left_n, left_y = (best[c].to_numpy().reshape(shape) for c in ("gain", "n", "y", "left_n", "left_y"))
        if level == 0:
            value[:, :1] = y / np.maximum(n, 1)
        split = won > 0
        feature[:, at] = np.where(split, best["input"].to_numpy().reshape(shape), 0)
        border[:, at] = np.where(split, best["border"].to_numpy().reshape(shape), BINS)
        value[:, 2 * at + 1] = np.where(split, left_y / np.maximum(left_n, 1), value[:, at])
        value[:, 2 * at + 2] = np.where(split, (y - left_y) / np.maximum(n - left_n, 1), value[:, at])
        np.add.at(gain, (every, feature[:, at]), np.where(split, won, 0.0))
    blocks.unpersist()
    places = np.full((len(features), BINS + 1), np.inf)
    for known, found in zip(places, borders):
        known[:len(found)] = found
    gain /= np.maximum(gain.sum(axis=1, keepdims=True), np.finfo(float).tiny)
    return FlatTrees(np.full(trees, 1 / trees), feature.astype(np.int32), places[feature, border],
                     value[:, inner:] / LABEL_STEPS, gain)

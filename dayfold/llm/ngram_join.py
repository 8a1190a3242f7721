"""Exact join of texts whose five-word shingle sets have a Jaccard similarity of 0.8 or more.

Every shingle flips bits of a parity sketch, so two sketches differ in at most
as many segments as the sets differ in shingles. Sets within one band of sizes
share a segment count above the largest difference a link allows; by the
pigeonhole principle linked sets then agree in some segment. Texts that agree
in one are gathered into clusters, and the links inside each cluster are
verified on the sets themselves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayfold.llm.components import connected_components
from dayfold.llm.shingles import mix, shingle_sets
from dayfold.operators.lookup import broadcast_if_small
from dayfold.session import checkpoint_dir

# Sizes of a band grow by this factor.
BAND_GROWTH = 1.5
# Segments per band, as a multiple of the most a link lets two sets differ by.
# The surplus lets each text leave out its emptiest segments.
SEGMENT_SURPLUS = 1.5
# A cluster is verified in blocks of at most about this many texts and shingles.
BLOCK_TEXTS = 512
BLOCK_SHINGLES = 1 << 22
# Size bands for the blocks of large clusters; linked sizes differ by at most a quarter.
BLOCK_BAND = 1.2501
# Member lists up to this many rows are broadcast to the text scan; larger ones are shuffled.
BROADCAST_MEMBERS = 1_000_000

_U = np.uint64


def _band(size: int) -> int:
    return int(math.log(size) / math.log(BAND_GROWTH) + 1e-9)


def segment_keys(shingles: np.ndarray) -> np.ndarray:
    """Keys of the sketch segments that ``shingles`` offers for matching.

    Two sets with a Jaccard similarity of 0.8 or more differ in at most a ninth
    of their summed sizes, so enough segments agree that the fullest ones of
    each, ranked alike everywhere, have one in common. The highest-ranked key
    comes first; near copies mostly share it.
    """
    n = len(shingles)
    keys = []
    for band in dict.fromkeys((_band(n), _band(-(-4 * n // 5)))) if n else ():
        segments = int(SEGMENT_SURPLUS * (BAND_GROWTH ** (band + 1) / 4 + 2)) + 1
        larger = n * 5 // 4 if band == _band(n) else n
        keep = (n + larger) // 9 + 1
        segment = ((shingles >> _U(32)) * _U(segments)) >> _U(32)
        order = np.argsort(segment, kind="stable")
        segment = segment[order]
        heads = np.flatnonzero(np.diff(segment, prepend=_U(segments)))
        parity = np.bitwise_xor.reduceat(shingles[order], heads)
        filled = np.minimum(np.diff(heads, append=n), 15).astype(np.uint64)
        key = mix(parity + mix(segment[heads] + _U(band << 32)))
        key = key[np.argsort((filled << _U(60)) | (key >> _U(4)))[::-1]]
        if len(key) < keep:  # an empty segment may be the one in common
            key = np.append(key, mix(np.array([band], np.uint64)))
        key = key[:keep]
        keys.append(key)
    return np.concatenate(keys) if keys else np.empty(0, np.uint64)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        size, low, high, keys = [], [], [], []  # the sets' sizes, checksums and segment keys
        for s in shingle_sets(batch["text"]):
            size.append(len(s))
            low.append(np.bitwise_xor.reduce(s))
            high.append(mix(s).sum(dtype=np.uint64))
            keys.append(segment_keys(s))
        ends = np.cumsum([0, *map(len, keys)]).astype(np.int32)
        values = np.concatenate([np.empty(0, np.uint64), *keys]).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(size, pa.int64()),
             pa.array(np.array(low, np.uint64).view(np.int64)),
             pa.array(np.array(high, np.uint64).view(np.int64)),
             pa.ListArray.from_arrays(pa.array(ends), pa.array(values))],
            names=["doc_id", "n_shingles", "set_low", "set_high", "keys"])


def _meet(key: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows sorted by key and label: which are the first of their key, their labels, the first labels."""
    order = np.lexsort((label, key))
    key, label = key[order], label[order]
    lead = np.ones(len(key), bool)
    lead[1:] = key[1:] != key[:-1]
    heads = np.flatnonzero(lead)
    return lead, label, np.repeat(label[heads], np.diff(np.append(heads, len(key))))


def _offer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per key and batch, and a finished edge for every further label with that key.

    A text is known by its first key, its label, so near copies count once.
    """
    for batch in batches:
        lists = batch["keys"]
        key = lists.flatten().to_numpy(zero_copy_only=False)
        size = np.diff(lists.offsets.to_numpy())
        if not len(key):
            continue
        label = np.repeat(key[(np.cumsum(size) - size)[size > 0]], size[size > 0])
        lead, label, first = _meet(key, label)
        key = np.sort(key)[lead]
        pairs = _distinct(label, first)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([key, pairs[:, 0]])), pa.array(np.concatenate([label[lead], pairs[:, 0]])),
             pa.array(np.concatenate([label[lead], pairs[:, 1]]))], names=["key", "a", "b"])


def _match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges between the labels of each key; all rows of a key are in one partition."""
    rows = [(b["key"].to_numpy(), b["a"].to_numpy(), b["b"].to_numpy()) for b in batches]
    if rows:
        key, a, b = (np.concatenate(x) for x in zip(*rows, strict=True))
        del rows
        _, label, first = _meet(key[a == b], a[a == b])
        pairs = _distinct(np.concatenate([a[a != b], label]), np.concatenate([b[a != b], first]))
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])


def _distinct(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.unique(np.stack([a[a != b], b[a != b]], 1), axis=0)


def linked(sets: list[np.ndarray]) -> np.ndarray:
    """Matrix of which sets have a Jaccard similarity of 0.8 or more, by exact counts."""
    size = np.array([len(s) for s in sets])
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    owner, values = np.repeat(np.arange(len(sets)), size)[order], values[order]
    fresh = np.concatenate([[True], values[1:] != values[:-1]])
    column = np.cumsum(fresh) - 1
    shared = np.bincount(column)[column] > 1
    owner, column = owner[shared], np.cumsum(fresh[shared]) - 1
    common = np.zeros((len(sets), len(sets)))
    width = 4096
    for start in range(0, column[-1] + 1 if len(column) else 0, width):
        low, high = np.searchsorted(column, [start, start + width])
        present = np.zeros((len(sets), width), np.float32)
        present[owner[low:high], column[low:high] - start] = 1
        common += present @ present.T
    total = size[:, None] + size[None, :] - common
    return (100 * common >= 80 * total) & (size[:, None] > 0) & (size[None, :] > 0)


def _verify(group: pa.Table) -> pa.Table:
    """Edges that join the linked texts of each cluster in ``group``."""
    cluster = group["cluster"].to_numpy()
    doc = group["doc_id"].to_numpy()
    sets = list(shingle_sets(group["text"]))
    order = np.argsort(cluster, kind="stable")
    edges = []
    for members in np.split(order, np.flatnonzero(np.diff(cluster[order])) + 1):
        links = linked([sets[i] for i in members])
        label = np.arange(len(members))
        while True:
            lower = np.minimum(label, np.where(links, label[None, :], len(members)).min(1))
            lower = lower[lower]
            if (lower == label).all():
                break
            label = lower
        joined = label != np.arange(len(members))
        edges.append(np.stack([doc[members[joined]], doc[members[label[joined]]]], 1))
    edges = np.concatenate(edges)
    return pa.table({"a": edges[:, 0], "b": edges[:, 1]})


def _blocks(members: DataFrame) -> DataFrame:
    """Assign cluster members to blocks so that any two that could link share one.

    A small cluster is one block, several of them to a task. A large one is cut
    by size band and hash; its blocks are pairs of parts of equal or adjacent bands.
    """
    whole = members.groupBy("cluster").agg(
        ((F.count("*") <= BLOCK_TEXTS) & (F.sum("n_shingles") <= BLOCK_SHINGLES)).alias("small"))
    bins = members.count() // BLOCK_TEXTS * 4 + 1
    members = members.join(whole, "cluster")
    small = members.where("small").select(
        "doc_id", "cluster", F.expr(f"pmod(xxhash64(cluster), {bins})").alias("block"))
    large = members.where("not small").withColumn(
        "band", F.floor(F.log("n_shingles") / math.log(BLOCK_BAND)))
    parts = large.groupBy("cluster", "band").agg(F.ceil(F.greatest(
        F.count("*") / BLOCK_TEXTS, F.sum("n_shingles") / BLOCK_SHINGLES)).alias("parts"))
    for name, step in (("below", 1), ("above", -1)):
        parts = parts.join(parts.select("cluster", (F.col("band") + step).alias("band"),
                                        F.col("parts").alias(name)), ["cluster", "band"], "left")
    large = (large.join(parts, ["cluster", "band"])
             .withColumn("part", F.expr("pmod(xxhash64(doc_id), parts)"))
             .withColumn("pair", F.explode(F.expr("""concat(
                 transform(sequence(0, parts - 1), x -> struct(band AS b, least(part, x) AS p, greatest(part, x) AS q, 0 AS up)),
                 if(above IS NULL, array(), transform(sequence(0, above - 1), x -> struct(band AS b, part AS p, x AS q, 1 AS up))),
                 if(below IS NULL, array(), transform(sequence(0, below - 1), x -> struct(band - 1 AS b, x AS p, part AS q, 1 AS up))))"""))))
    return small.unionByName(large.select(
        "doc_id", "cluster", F.expr("xxhash64(cluster, pair)").alias("block")))


def ngram_jaccard_groups(docs: DataFrame) -> DataFrame:
    """Group the texts of ``docs`` that links of Jaccard similarity 0.8 or more connect.

    ``docs`` needs ``doc_id`` (bigint) and ``text``; other columns are ignored.
    Returns ``doc_id``, ``n_shingles`` (size of the text's shingle set) and
    ``component_id``, the smallest ``doc_id`` reachable by links, itself included.

    Null texts and texts without words have no shingles and no links. Rows that
    repeat a ``doc_id`` are one document, which has the links of all its texts
    and the largest of their sizes. Rows without a ``doc_id`` are left out. An
    empty table gives an empty result.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    sketches = docs.mapInArrow(
        _sketch, "doc_id long, n_shingles long, set_low long, set_high long, keys array<long>").checkpoint()

    # Equal sets are one class, represented by its smallest id.
    copies = sketches.select("doc_id", "n_shingles", "set_low", "set_high")
    classes = (sketches.where("n_shingles > 0").groupBy("n_shingles", "set_low", "set_high")
               .agg(F.min("doc_id").alias("head"), F.min(F.col("keys")[0]).alias("label")).checkpoint())

    near = (sketches.select("keys").mapInArrow(_offer, "key long, a long, b long")
            .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "key").mapInArrow(_match, "a long, b long"))
    clusters = connected_components(near)
    members = (classes.join(clusters, F.col("label") == F.col("id"), "left")
               .select(F.col("head").alias("doc_id"), "n_shingles", F.coalesce("component", "label").alias("cluster")))
    crowded = members.groupBy("cluster").count().where("count > 1").select("cluster")
    blocks = _blocks(members.join(crowded, "cluster").checkpoint()).checkpoint()
    edges = (docs.join(broadcast_if_small(blocks, BROADCAST_MEMBERS), "doc_id")
             .select("block", "cluster", "doc_id", "text")
             .groupBy("block").applyInArrow(_verify, "a long, b long"))
    groups = connected_components(edges.unionByName(_repeated_ids(copies, classes)))

    return (copies.join(classes, ["n_shingles", "set_low", "set_high"], "left")
            .join(groups, F.col("head") == F.col("id"), "left")
            .groupBy("doc_id").agg(
                F.max("n_shingles").alias("n_shingles"),
                F.min(F.coalesce("component", "head", "doc_id")).alias("component_id")))


def _repeated_ids(copies: DataFrame, classes: DataFrame) -> DataFrame:
    """Edges between the classes that the texts of one repeated id belong to."""
    ids = copies.groupBy("doc_id").agg(F.count("*").alias("rows")).where("rows > 1").select("doc_id")
    return (copies.join(ids, "doc_id").join(classes, ["n_shingles", "set_low", "set_high"])
            .select(F.col("doc_id").alias("a"), F.col("head").alias("b")))


def near_duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document in the folder."""
    return ngram_jaccard_groups(spark.read.parquet(f"{folder}/documents.parquet"))

"""Lines that many documents share, dropped everywhere but in one document.

The distinct repeated lines are indexed by minimal perfect hashes, one per
shard: a key's slot leads to its fingerprint, the number of documents that hold
the line and the document that keeps it. Such arrays take about 21 bytes a line,
so they travel to the documents, and no document or line is shuffled to be
cleaned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayfold.llm.shingles import mix
from dayfold.session import checkpoint_dir

# A line counts as repeated with this many characters and documents.
LEAST_LENGTH = 40
LEAST_DOCUMENTS = 5

# Repeated lines per shard, on average, and bytes of shards sent to the tasks at once.
SHARD_LINES = 1 << 17
BLOCK_BYTES = 64 << 20

EDGE = " \t\n\x0b\x0c\r"

_U = np.uint64

REPEATED_LINES_SQL = r"""
WITH lines AS (
  SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
  FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), keyed AS (
  SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key FROM lines
), repeated AS (
  SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 40
  GROUP BY key HAVING count(DISTINCT doc_id) >= 5
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (keeper <> doc_id) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (keeper IS NULL OR keeper = doc_id), ''))
         AS kept_sha256
FROM keyed LEFT JOIN repeated USING (key) GROUP BY doc_id
"""


@dataclass(frozen=True)
class PerfectHash:
    """Gives each of n known keys its own slot from 0 to n - 1.

    Every level has a bit array. A key sets the bit it hashes to if no other key
    of the level does; the rest move on to the next level. The slot is the
    number of set bits before the key's own.
    """
    words: np.ndarray
    before: np.ndarray
    level_words: tuple[int, ...]

    @staticmethod
    def build(place: np.ndarray, check: np.ndarray) -> PerfectHash:
        levels = []
        while len(place):
            size = len(place) // 32 + 1
            at = _bit(place, check, len(levels), size)
            alone = np.bincount(at, minlength=size * 64) == 1
            levels.append(np.packbits(alone, bitorder="little").view(_U))
            crowded = ~alone[at]
            place, check = place[crowded], check[crowded]
        words = np.concatenate(levels) if levels else np.empty(0, _U)
        before = np.cumsum(np.bitwise_count(words), dtype=np.uint32) - np.bitwise_count(words)
        return PerfectHash(words, before, tuple(map(len, levels)))

    def slots(self, place: np.ndarray, check: np.ndarray) -> np.ndarray:
        """The slot of each key; any slot or -1 for keys that were not indexed."""
        out = np.full(len(place), -1, np.int64)
        waiting, start = np.arange(len(place)), 0
        for level, size in enumerate(self.level_words):
            at = _bit(place[waiting], check[waiting], level, size)
            word, bit = start + (at >> 6), (at & 63).astype(_U)
            found = (self.words[word] >> bit & _U(1)).astype(bool)
            lower = np.bitwise_count(self.words[word] & ((_U(1) << bit) - _U(1)))
            out[waiting[found]] = (self.before[word] + lower)[found]
            waiting, start = waiting[~found], start + size
        return out


def _bit(place: np.ndarray, check: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(place ^ mix(check + _U(level))) % _U(size * 64)).astype(np.int64)


@dataclass(frozen=True)
class LineShard:
    """Fingerprint, number of documents and keeping document of each line of a shard, by slot."""
    hash: PerfectHash
    fingerprint: np.ndarray
    documents: np.ndarray
    keeper: np.ndarray

    @staticmethod
    def build(place: np.ndarray, check: np.ndarray, documents: np.ndarray, keeper: np.ndarray) -> LineShard:
        index = PerfectHash.build(place, check)
        order = np.argsort(index.slots(place, check))
        return LineShard(index, check[order], documents[order], keeper[order])

    def find(self, place: np.ndarray, check: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which lines are indexed, and the keeping document and number of documents of those."""
        slot = self.hash.slots(place, check)
        known = slot >= 0
        known[known] = self.fingerprint[slot[known]] == check[known]
        return np.flatnonzero(known), self.keeper[slot[known]], self.documents[slot[known]]


SHARD_SCHEMA = ("shard long, n_bytes long, words binary, before binary, level_words array<int>, "
                "fingerprint binary, documents binary, keeper binary")


def _shard_row(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
    """Build one shard's arrays from its lines."""
    place, check, keeper, documents = (rows[c].to_numpy() for c in ("place", "check", "keeper", "documents"))
    shard = LineShard.build(place.view(_U), check.view(_U), documents, keeper)
    arrays = [shard.hash.words, shard.hash.before, shard.fingerprint, shard.documents, shard.keeper]
    blobs = [a.tobytes() for a in arrays]
    return pa.table({
        "shard": [key[0].as_py()], "n_bytes": [sum(map(len, blobs))], "words": blobs[:1], "before": blobs[1:2],
        "level_words": pa.array([shard.hash.level_words], pa.list_(pa.int32())),
        "fingerprint": blobs[2:3], "documents": blobs[3:4], "keeper": blobs[4:]})


def _read_shard(row) -> LineShard:
    index = PerfectHash(np.frombuffer(row["words"], _U), np.frombuffer(row["before"], np.uint32),
                        tuple(row["level_words"]))
    return LineShard(index, np.frombuffer(row["fingerprint"], _U), np.frombuffer(row["documents"], np.int64),
                     np.frombuffer(row["keeper"], np.int64))


@dataclass(frozen=True)
class _Lines:
    """The lines of a batch of texts; ``row``, ``place`` and ``check`` describe the long ones only."""
    lists: pa.ListArray
    long: np.ndarray
    row: np.ndarray
    place: np.ndarray
    check: np.ndarray


def _split(texts: pa.Array, least_length: int) -> _Lines:
    """Split texts at line feeds and hash the keys of lines that are long enough."""
    lists = pc.split_pattern(texts.fill_null(""), "\n")
    keys = pc.ascii_lower(pc.utf8_trim(lists.flatten(), characters=EDGE))
    long = np.flatnonzero(pc.greater_equal(pc.utf8_length(keys), least_length).to_numpy(zero_copy_only=False))
    digests = b"".join(xxhash.xxh3_128_digest(k) for k in keys.take(pa.array(long)).cast(pa.binary()).to_pylist())
    place, check = np.frombuffer(digests, _U).reshape(-1, 2).T
    row = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())
    return _Lines(lists, long, row[long], place, check)


def line_index(docs: DataFrame, least_length: int = LEAST_LENGTH, least_documents: int = LEAST_DOCUMENTS,
               shard_lines: int = SHARD_LINES) -> tuple[DataFrame, int]:
    """Arrays of the lines that at least ``least_documents`` documents hold, and the number of shards.

    There is one row per shard that has lines. Each row of ``docs`` counts as a document. Lines are counted by 128-bit
    hashes and combined before they are shuffled, so a line of very many
    documents is no larger than others.
    """
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = _split(batch["text"], least_length)
            order = np.lexsort((lines.check, lines.place, lines.row))
            held = np.stack([lines.row.astype(_U), lines.place, lines.check])[:, order]
            first = np.ones(len(order), bool)
            first[1:] = (held[:, 1:] != held[:, :-1]).any(axis=0)
            row, place, check = held[:, first]
            yield pa.RecordBatch.from_arrays(
                [pa.array(place.view(np.int64)), pa.array(check.view(np.int64)),
                 batch["doc_id"].take(pa.array(row.view(np.int64)))], names=["place", "check", "doc_id"])

    checkpoint_dir(docs.sparkSession)
    repeated = (docs.select(F.col("doc_id").cast("long"), "text")
                .mapInArrow(keys, "place long, check long, doc_id long")
                .groupBy("place", "check").agg(F.count("*").alias("documents"), F.max("doc_id").alias("keeper"))
                .where((F.col("documents") >= least_documents) & F.col("keeper").isNotNull()).checkpoint())
    shards = repeated.count() // shard_lines + 1
    return (repeated.groupBy(F.pmod("place", F.lit(shards)).alias("shard"))
            .applyInArrow(_shard_row, SHARD_SCHEMA).checkpoint()), shards


def _blocks(index: DataFrame, block_bytes: int) -> Iterator[list[int]]:
    """Shard numbers in groups whose arrays take at most ``block_bytes``, or one shard."""
    block, size = [], 0
    for shard, n_bytes in index.select("shard", "n_bytes").orderBy("shard").toLocalIterator():
        if block and size + n_bytes > block_bytes:
            yield block
            block, size = [], 0
        block, size = [*block, shard], size + n_bytes
    yield block


def _remover(shards: Broadcast, n_shards: int, least_length: int):
    """Cleans batches of documents by the shards that were sent."""
    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = _split(batch["text"], least_length)
            doc_id = batch["doc_id"].to_numpy(zero_copy_only=False)[lines.row]
            has_id = pc.is_valid(batch["doc_id"]).to_numpy(zero_copy_only=False)[lines.row]
            home = lines.place.view(np.int64) % n_shards
            gone = np.zeros(len(lines.lists.flatten()), bool)
            most = np.zeros(len(batch), np.int64)
            for number, shard in shards.value.items():
                here = np.flatnonzero(home == number)
                known, keeper, documents = shard.find(lines.place[here], lines.check[here])
                here = here[known]
                drop = has_id[here] & (doc_id[here] != keeper)
                gone[lines.long[here[drop]]] = True
                np.maximum.at(most, lines.row[here[drop]], documents[drop])
            counts = pc.list_value_length(lines.lists).to_numpy()
            row = np.repeat(np.arange(len(batch)), counts)
            dropped = np.bincount(row[gone], minlength=len(batch))
            kept = pa.ListArray.from_arrays(
                np.append(0, np.cumsum(counts - dropped)).astype(np.int32), lines.lists.flatten().filter(pa.array(~gone)))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pc.binary_join(kept, "\n"),
                 pc.coalesce(batch["n_lines"], pa.array(counts, pa.int64())),
                 pc.add(batch["n_dropped"], pa.array(dropped)),
                 pc.max_element_wise(batch["most_documents"], pa.array(most))], names=batch.schema.names)

    return cleaned


def drop_repeated_lines(docs: DataFrame, least_length: int = LEAST_LENGTH, least_documents: int = LEAST_DOCUMENTS,
                        shard_lines: int = SHARD_LINES, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Drop lines that many documents hold from all but the document with the largest id.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Lines are
    compared without white space at their ends and with A-Z in lower case.
    Returns one row per input row: ``doc_id``, ``text`` with the other lines as
    they were, ``n_lines`` before dropping, ``n_dropped``, and ``most_documents``,
    the documents that held the most common line dropped here (0 if none was).

    A null or empty text is one empty line. Rows with the same id each count as a
    document, and all of them keep a line that their id keeps. Rows without an
    id count too, but lose no lines. A line that only such rows hold stays.

    The index is sent out in blocks of at most ``block_bytes`` (at least one
    shard), and each block is one pass over the documents, so memory is bounded
    however many lines repeat.
    """
    index, n_shards = line_index(docs, least_length, least_documents, shard_lines)
    zero = F.lit(0).cast("long")
    cleaned = docs.select(F.col("doc_id").cast("long"), "text", F.lit(None).cast("long").alias("n_lines"),
                          zero.alias("n_dropped"), zero.alias("most_documents"))
    for number, block in enumerate(_blocks(index, block_bytes)):
        if number:
            cleaned = cleaned.checkpoint()
        rows = index.where(F.col("shard").isin(block)).collect()
        sent = docs.sparkSession.sparkContext.broadcast({r["shard"]: _read_shard(r) for r in rows})
        cleaned = cleaned.mapInArrow(_remover(sent, n_shards, least_length), cleaned.schema)
    return cleaned


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines before and after dropping the repeated ones of every document, with a digest of the text left."""
    cleaned = drop_repeated_lines(spark.read.parquet(f"{folder}/documents.parquet"))
    return cleaned.select("doc_id", "n_lines", "n_dropped",
                          F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"), "most_documents")

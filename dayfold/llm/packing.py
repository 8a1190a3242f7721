"""Pack tokenized texts into as few fixed-length training sequences as possible.

Only the number of pieces of each length matters for a packing, so the plan is
made on those counts: a long piece is completed by the one, two or three
lengths that exactly fill its gap, as often as their counts allow, and what is
left goes best-fit into the fullest sequence with room. The pieces then look
up their places in the plan by length and number.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from dayfold.llm.numbering import number_rows
from dayfold.session import checkpoint_dir

SEQUENCE_TOKENS = 4096
END_OF_TEXT = 1
# Encodings of words seen before are kept up to this many, then dropped.
REMEMBERED_WORDS = 1_000_000
LONGEST_REMEMBERED = 64

_PLAIN_WORD = re.compile(r"([a-z]+)([.,;:!?]*)")


class WordEncoder:
    """Encode texts with a vocabulary that drops white space and never joins words across it."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[str, bytes] = {"": b""}

    def encode(self, text: str) -> bytes:
        """Ids of a whole text, as little-endian unsigned 32-bit integers."""
        if len(self._known) > REMEMBERED_WORDS:
            self._known = {"": b""}
        words = text.replace("\n", " ").split(" ")
        ids = list(map(self._known.get, words))
        if None in ids:
            ids = [self._word(word) if found is None else found
                   for word, found in zip(words, ids, strict=True)]
        return b"".join(ids)

    def _word(self, word: str) -> bytes:
        ids = self._known.get(word)
        if ids is None:
            plain = _PLAIN_WORD.fullmatch(word.lower()) if word.isascii() else None
            if plain and (plain[2] or word != plain[1]):  # letters and signs are encoded apart
                ids = self._word(plain[1]) + self._word(plain[2])
            else:
                ids = np.array(self._tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
            if len(word) <= LONGEST_REMEMBERED:
                self._known[word] = ids
        return ids


@lru_cache(maxsize=2)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Encode every whole text, end it with the end-of-text id and cut it to ``capacity``.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (the text's ids before the
    piece), ``length`` and ``ids`` (little-endian unsigned 32-bit integers). A
    null or empty text gives one piece that holds only the end-of-text id.
    Repeated rows are encoded each; a null ``doc_id`` stays null.
    """
    end = np.array([END_OF_TEXT], "<u4").tobytes()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, step = _encoder(vocabulary), 4 * capacity
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = encoder.encode(text.as_py() or "") + end
                rows += [(doc, at // step, at // 4, min(step, len(ids) - at) // 4, ids[at:at + step])
                         for at in range(0, len(ids), step)]
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)],
                names=["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encoded, "doc_id long, piece int, start long, length long, ids binary")


class _Lengths:
    """How many pieces of each length are left, with quick searches for exact sums."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.count, self.capacity = defaultdict(int, counts), capacity
        self.bits = sum(1 << length for length, n in counts.items() if n)
        self.mirror = sum(1 << capacity - length for length, n in counts.items() if n)

    def take(self, lengths: tuple[int, ...]) -> int:
        """Use up this combination as often as the counts allow."""
        need = Counter(lengths)
        times = min(self.count[length] // n for length, n in need.items())
        for length, n in need.items():
            self.count[length] -= times * n
            if not self.count[length]:
                self.bits &= ~(1 << length)
                self.mirror &= ~(1 << self.capacity - length)
        return times

    def enough(self, lengths: tuple[int, ...]) -> bool:
        return all(self.count[length] >= n for length, n in Counter(lengths).items())

    def pairs(self, total: int) -> Iterator[tuple[int, int]]:
        """Pairs of lengths left that sum to ``total``, the most uneven first."""
        both = self.bits & (self.mirror >> self.capacity - total)
        while both and (longer := both.bit_length() - 1) * 2 >= total:
            yield longer, total - longer
            both &= ~(1 << longer)

    def below(self, limit: int) -> Iterator[int]:
        bits = self.bits & ((1 << limit) - 1)
        while bits:
            yield (length := bits.bit_length() - 1)
            bits &= ~(1 << length)

    def completing(self, length: int) -> tuple[int, ...] | None:
        """The lengths, three at most, that fill a sequence holding ``length``."""
        gap = self.capacity - length
        if self.enough((length, gap)):
            return length, gap
        for pair in self.pairs(gap):
            if self.enough((length, *pair)):
                return length, *pair
        for third in self.below(gap):
            for pair in self.pairs(gap - third):
                if self.enough((length, third, *pair)):
                    return length, third, *pair
        return None


def plan_packing(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[tuple[int, ...], int]]:
    """Sequences to build from ``counts`` pieces of each length: their lengths, and how many alike."""
    left, plan = _Lengths(counts, capacity), []
    if left.count[capacity]:
        plan.append(((capacity,), left.take((capacity,))))
    for length in sorted(counts, reverse=True):
        while left.count[length] and (found := left.completing(length)):
            plan.append((found, left.take(found)))

    gaps: list[int] = []
    open_by_gap: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)

    def keep_open(lengths: tuple[int, ...], times: int) -> None:
        gap = capacity - sum(lengths)
        if times and not open_by_gap[gap]:
            insort(gaps, gap)
        if times:
            open_by_gap[gap].append((lengths, times))

    for length in sorted((x for x, n in left.count.items() if n), reverse=True):
        rest = left.count[length]
        while rest and (at := bisect_left(gaps, length)) < len(gaps):
            lengths, times = open_by_gap[gaps[at]].pop()
            if not open_by_gap[gaps[at]]:
                gaps.pop(at)
            filled = min(times, rest)
            rest -= filled
            keep_open(lengths, times - filled)
            keep_open((*lengths, length), filled)
        alike = capacity // length
        keep_open((length,) * alike, rest // alike)
        keep_open((length,) * (rest % alike), 1 if rest % alike else 0)
    return plan + [found for group in open_by_gap.values() for found in group]


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens.

    ``pieces`` needs ``doc_id``, ``piece`` and ``length``, keeps its other
    columns, and is read several times. Sequences are filled from offset 0
    without gaps. Repeated rows are packed each; no pieces give no sequences.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    numbered = number_rows(pieces, ["length"], ["doc_id", "piece"], "_number")
    used: Counter[int] = Counter()
    slots, sequences = [], 0
    for lengths, times in plan_packing(counts, capacity):
        offset = 0
        for length in lengths:
            slots.append((length, used[length], sequences, offset))
            used[length] += times
            offset += length
        sequences += times
    length, first, sequence, offset = np.array(sorted(slots), np.int64).reshape(-1, 4).T
    key = (length << 48) + first

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number = batch["_number"].to_numpy()
            slot = np.searchsorted(key, (batch["length"].to_numpy() << 48) + number, side="right") - 1
            yield (batch.append_column("sequence_id", pa.array(sequence[slot] + number - first[slot]))
                   .append_column("offset", pa.array(offset[slot])))

    schema = StructType([*numbered.schema, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return numbered.mapInArrow(placed, schema).drop("_number")


def pack_texts(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Where each piece of every text lies in the packed sequences, with a checksum of its ids.

    ``vocabulary`` defaults to ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR``.
    """
    checkpoint_dir(docs.sparkSession)
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = token_pieces(docs, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(pieces.checkpoint())


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Places of all documents of the folder in training sequences of 4096 tokens."""
    return pack_texts(spark.read.parquet(f"{folder}/documents.parquet"))

"""Streaming byte-pair encoding and decoding in constant memory.

The encoder reads bytes left to right and keeps, for every recent position,
the last token of the encoding of the text up to there. A later token can only
start within the longest token's length of the newest byte, so that length is
the lookahead: once the encodings of all positions within it share a
beginning, the shared tokens are final and leave the buffer.
"""

from __future__ import annotations

import codecs
import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Words, numbers, other signs and white space, each encoded on its own.
PRETOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
_EDGE_SPACE = regex.compile(r"^\p{White_Space}|\p{White_Space}$|^$")

# Encodings of words seen before, and boundaries tried, are each kept up to this
# many, then dropped.
REMEMBERED = 1_000_000
LONGEST_REMEMBERED = 64
# Ids are decoded this many at a time.
DECODE_BLOCK = 1 << 16

_NEVER = 1 << 60


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(256)) - set(shown))
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class StreamingBpe:
    """Encoder and decoder for a byte-level vocabulary file of the tokenizers library."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters = byte_letters()
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.text_of = {i: bytes(letters[c] for c in token) for token, i in vocab.items()
                        if token not in self.special}
        self.id_of = {text: i for i, text in self.text_of.items()}
        self.text_of |= {i: token.encode() for token, i in self.special.items()}
        self.rank, self.made, self.halves = {}, dict.fromkeys(vocab.values(), -1), {}
        for rank, pair in enumerate(merges):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            whole = vocab[left + right]
            self.rank[vocab[left], vocab[right]] = rank
            self.made[whole], self.halves[whole] = rank, (vocab[left], vocab[right])
        self.lookahead = max(map(len, self.id_of))
        # By its last three bytes: lengths that a token ending a text can have, longest first.
        lengths: dict[bytes, set[int]] = {}
        for text in self.id_of:
            lengths.setdefault(text[-3:], set()).add(len(text))
        self._lengths = {end: (*sorted(found | {n for n in (1, 2) if end[-n:] in self.id_of}, reverse=True),)
                         for end, found in lengths.items()}
        self._special = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        self._holds: dict[int, bool] = {}
        self._first: dict[str, bytes | None] = {}
        self._later: dict[str, bytes | None] = {}
        self._words: dict[str, bytes] = {}

    def boundary_holds(self, left: int, right: int) -> bool:
        """Whether two tokens stay apart when their joined text is encoded.

        Merges happen in rank order, so undoing the latest one first visits
        every pair of symbols that ever met at the boundary.
        """
        left_gone = right_gone = _NEVER
        while True:
            rank = self.rank.get((left, right), _NEVER)
            if rank < left_gone and rank <= right_gone and rank != _NEVER:
                return False
            left_made, right_made = self.made[left], self.made[right]
            if left_made > right_made:
                left_gone, left = left_made, self.halves[left][1]
            elif right_made >= 0:
                right_gone, right = right_made, self.halves[right][0]
            else:
                return True

    def encode_stream(self, blocks: Iterable[bytes]) -> Iterator[int]:
        """Token ids of one word that arrives in blocks, each id as soon as it is final."""
        text, last, full = b"", [-1], 4 * self.lookahead
        for block in blocks:
            text += block
            while len(last) <= len(text):
                last.append(self._last_token(text, last))
                if len(last) > full:
                    cut = self._settled(last)
                    yield from self._path(last, cut)
                    text, last = text[cut:], last[cut:]
                    full = len(last) + 3 * self.lookahead
        yield from self._path(last, len(text))

    def _last_token(self, text: bytes, last: list[int]) -> int:
        """The last token of the encoding that ends one byte after ``last`` does."""
        end = len(last)
        for length in self._lengths.get(text[max(end - 3, 0):end], (2, 1)):
            if length > end or (token := self.id_of.get(text[end - length:end])) is None:
                continue
            before = last[end - length]
            if before < 0:
                return token
            holds = self._holds.get(pair := before << 32 | token)
            if holds is None:
                holds = self._holds[pair] = self.boundary_holds(before, token)
            if holds:
                return token
        raise ValueError("the vocabulary has no token for a byte of the text")

    def _settled(self, last: list[int]) -> int:
        """The latest position that every continuation of the text passes through."""
        live = set(range(len(last) - self.lookahead, len(last)))
        while len(live) > 1:
            latest = max(live)
            live.remove(latest)
            live.add(max(latest - len(self.text_of[last[latest]]), 0))
        return live.pop()

    def _path(self, last: list[int], end: int) -> list[int]:
        tokens = []
        while end > 0:
            tokens.append(last[end])
            end -= len(self.text_of[last[end]])
        return tokens[::-1]

    def encode(self, text: str) -> bytes:
        """Ids of a whole text, as little-endian unsigned 32-bit integers."""
        for known in (self._first, self._later, self._words, self._holds):
            if len(known) > REMEMBERED:
                known.clear()
        out, start = [], 0
        for found in self._special.finditer(text):
            out += [self._plain(text[start:found.start()]), _packed([self.special[found.group()]])]
            start = found.end()
        return b"".join([*out, self._plain(text[start:])])

    def _plain(self, text: str) -> bytes:
        """Encode text without special tokens, space by space where words keep their bounds."""
        first, *later = text.split(" ")
        out = [self._piece(self._first, "", first), *map(self._later.get, later)]
        if None in out:
            out[1:] = [self._piece(self._later, " ", piece) for piece in later]
            if None in out:  # a run of white space belongs together
                out = map(self._word, PRETOKEN.findall(text))
        return b"".join(out)

    def _piece(self, known: dict[str, bytes | None], space: str, piece: str) -> bytes | None:
        """Encode what lies between two spaces, or None if white space lies at its edge."""
        ids = known.get(piece)
        if ids is None and not _EDGE_SPACE.search(piece):
            ids = b"".join(map(self._word, PRETOKEN.findall(space + piece)))
            if len(piece) <= LONGEST_REMEMBERED:
                known[piece] = ids
        return ids

    def _word(self, word: str) -> bytes:
        ids = self._words.get(word)
        if ids is None:
            data = word.encode()
            step = self.lookahead
            ids = _packed(list(self.encode_stream(data[i:i + step] for i in range(0, len(data), step))))
            if len(word) <= LONGEST_REMEMBERED:
                self._words[word] = ids
        return ids

    def decode(self, ids: bytes) -> Iterator[str]:
        """Text of packed ids in pieces; bytes of an unfinished character wait for the next ids."""
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        for start in range(0, len(ids), 4 * DECODE_BLOCK):
            block = np.frombuffer(ids[start:start + 4 * DECODE_BLOCK], "<u4").tolist()
            yield machine.decode(b"".join(map(self.text_of.__getitem__, block)))
        yield machine.decode(b"", final=True)


def _packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@lru_cache(maxsize=2)
def _codec(path: str) -> StreamingBpe:
    return StreamingBpe(path)


def encode_texts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode and decode every whole text of ``docs`` with the byte-level vocabulary file.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one
    row per input row, repeated ones included: ``doc_id``, ``n_tokens``, ``ids``
    (little-endian unsigned 32-bit integers) and ``decoded``. A null text counts
    as empty and has no ids; a null ``doc_id`` stays null. The vocabulary file
    must be readable under the same path on every executor.
    """
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(vocabulary)
        for batch in batches:
            ids = [codec.encode(text.as_py() or "") for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary()),
                 pa.array(["".join(codec.decode(x)) for x in ids], pa.string())],
                names=["doc_id", "n_tokens", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encoded, "doc_id long, n_tokens long, ids binary, decoded string")


def text_token_digests(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document.

    ``vocabulary`` defaults to ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR``.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    coded = encode_texts(spark.read.parquet(f"{folder}/documents.parquet"), path)
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))

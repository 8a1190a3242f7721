import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from dayfold.llm.packing import WordEncoder, pack_texts, packed_documents, plan_packing

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def check_packing(rows, docs):
    """Every text is whole, in order, and the sequences have no gaps or overlaps."""
    tokenizer = Tokenizer.from_file(VOCABULARY)
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r["doc_id"], []).append(r)
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert set(by_doc) == set(docs)
    for doc, text in docs.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        parts = sorted(by_doc[doc], key=lambda r: r["piece"])
        assert [r["piece"] for r in parts] == list(range(-(-len(ids) // 4096)))
        for r in parts:
            part = ids[r["start"]:r["start"] + r["length"]]
            assert r["start"] == 4096 * r["piece"] and len(part) == r["length"]
            assert r["ids_crc32"] == zlib.crc32(part.tobytes())
        assert sum(r["length"] for r in parts) == len(ids)
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 4096
    return len(by_sequence), sum(r["length"] for r in rows)


def test_documents_are_packed_whole_and_tightly(spark, mid_dir):
    docs = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{mid_dir}/documents.parquet").collect()}
    sequences, tokens = check_packing(packed_documents(spark, mid_dir).collect(), docs)
    assert sequences <= -(-tokens // 4096) + 1


def test_odd_texts(spark):
    docs = {1: None, 2: "", 3: " \n\t ", 4: "word " * 9000, 5: "It's 12 o'CLOCK,\x1cThé́ <|endoftext|>x", 6: "a", 7: "a"}
    rows = spark.createDataFrame([(i, t, "x") for i, t in docs.items()], "doc_id long, text string, length string")
    check_packing(pack_texts(rows).collect(), docs)
    assert pack_texts(rows.limit(0)).count() == 0


def test_word_encoder_equals_the_library():
    rng = random.Random(5)
    encoder, tokenizer = WordEncoder(VOCABULARY), Tokenizer.from_file(VOCABULARY)
    for _ in range(2000):
        text = "".join(rng.choice("abTH 'ÉéΣ.,1\n\t　\x85İ-") for _ in range(rng.randint(0, 40)))
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("seed", range(5))
def test_plan_uses_every_piece_once(seed):
    rng = random.Random(seed)
    counts = {rng.randint(1, 100): rng.choice([1, 3, 1000]) for _ in range(rng.randint(1, 60))}
    plan = plan_packing(counts, 100)
    used = {}
    for lengths, times in plan:
        assert sum(lengths) <= 100 and times > 0
        for length in lengths:
            used[length] = used.get(length, 0) + times
    assert used == counts

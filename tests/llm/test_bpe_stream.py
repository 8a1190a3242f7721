import hashlib
import os
import random

import numpy as np
from tokenizers import Tokenizer

from dayfold.llm.bpe_stream import StreamingBpe, encode_texts, text_token_digests

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")

# Made up for the tests: white space, signs, scripts and special tokens in odd places.
ODD = ["", "  a  b ", "a\n\n b\t\tc  ", "x<|endoftext|> y<|endoftext|>", "\x1c a\x1fb \x85c\xa0 d　e",
       "a" * 3000, "ab" * 900 + "!!" * 700, "it's we'll 'Re 12 345abc ... ?!", " " * 700 + "x",
       "日本語" * 200, "é​x \U0001f469‍\U0001f467", "\r\n\r\n a", " \n"]


def random_texts():
    rng = random.Random(3)
    texts = ["".join(rng.choice("abetn \n'ÀéA1.　") for _ in range(rng.randint(1, 60))) for _ in range(1500)]
    return texts + ["".join(rng.choice("aeiotn") for _ in range(900)) for _ in range(20)]


def test_ids_equal_the_library_and_decode_to_the_text():
    codec, tokenizer = StreamingBpe(VOCABULARY), Tokenizer.from_file(VOCABULARY)
    for text in ODD + random_texts():
        ids = codec.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        assert "".join(codec.decode(ids)) == text


def test_ids_leave_before_the_word_ends():
    codec, taken = StreamingBpe(VOCABULARY), []

    def blocks():
        for i in range(200):
            taken.append(i)
            yield b"abcdefghij" * 10

    next(codec.encode_stream(blocks()))
    assert len(taken) < 20


def test_documents(spark, small_dir):
    tokenizer = Tokenizer.from_file(VOCABULARY)
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    rows = text_token_digests(spark, small_dir).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = np.array(tokenizer.encode(texts[r["doc_id"]], add_special_tokens=False).ids, "<u4")
        assert (r["n_tokens"], r["ids_sha256"]) == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest())
        assert r["decoded_sha256"] == hashlib.sha256(texts[r["doc_id"]].encode()).hexdigest()


def test_nulls_repeats_clashing_columns_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, None, "a"), (2, "x", "b"), (2, "x", "b"), (None, "y", None)],
                                 "doc_id long, text string, ids string")
    rows = encode_texts(docs, VOCABULARY).orderBy("doc_id").collect()
    assert [(r["doc_id"], r["n_tokens"], r["decoded"]) for r in rows] == [(None, 1, "y"), (1, 0, ""), (2, 1, "x"), (2, 1, "x")]
    assert encode_texts(docs.limit(0), VOCABULARY).count() == 0

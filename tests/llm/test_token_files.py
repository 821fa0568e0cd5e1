"""Token files: ids equal the tokenizer's own, and the files give them back."""

import os
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from memberflow.llm.hashing import text_blocks
from memberflow.llm.token_files import WordEncoder, read_token_digests, read_token_ids, write_token_table

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
pytestmark = pytest.mark.skipif(not os.path.isfile(TOKENIZER), reason="no tokenizer file")

#: Made-up texts: case folding that changes length, loose combining marks, special tokens as text, marks after words.
TEXTS = ["İstanbul İ. É. é é. क़ I'm it's ΟΔΟΣ. a1b2 x y <|endoftext|> K. ſ. ẞ. ǅ.", None, "", " \n", "  .,. .", "end. End, END! a.b.c",
         "word " * 70000, "the same", "the same", "ét e ́t", "\x1f\x00a"]


def test_round_trip(spark, tmp_path):
    docs = [(k * 3 - 4, t) for k, t in enumerate(TEXTS)]
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    path = str(tmp_path / "tokens")
    write_token_table(df, path, TOKENIZER, 2)
    tokenizer = Tokenizer.from_file(TOKENIZER)
    want, start = {}, 0
    for doc_id, text in docs:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        want[doc_id] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()), ids)
        start += len(ids)
    assert {r.doc_id: r.ids for r in read_token_ids(spark, path).collect()} == {k: v[3] for k, v in want.items()}
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in read_token_digests(spark, path).collect()}
    assert got == {k: v[:3] for k, v in want.items()}


def test_odd_tables(spark, tmp_path):
    schema = "doc_id long, text string, ids string, part string"
    write_token_table(spark.createDataFrame([], schema), str(tmp_path / "none"), TOKENIZER, 2)
    assert read_token_digests(spark, str(tmp_path / "none")).count() == 0
    rows = [(None, "a", "x", "y"), (None, None, "x", "y"), (1, "b c", None, None), (1, "b c", None, None)]
    write_token_table(spark.createDataFrame(rows, schema), str(tmp_path / "odd"), TOKENIZER, 2)
    assert [(r.doc_id, r.start, r.n_tokens) for r in read_token_digests(spark, str(tmp_path / "odd")).orderBy("start").collect()] == [
        (None, 0, 1), (None, 1, 2), (1, 3, 3), (1, 6, 3)]


def test_known_words_take_little_memory():
    """A worker keeps them for its later tasks: tens of bytes for each of 200,000 made-up words, not hundreds."""
    encoder, n = WordEncoder(TOKENIZER), 200_000
    texts = pa.array([" ".join(f"w{i:x}" for i in range(k, k + 1000)) for k in range(0, n, 1000)])
    encoder.encode(np.frombuffer(b"w0", np.uint8), np.array([0, 2]))  # what all encoders share
    tracemalloc.start()
    try:
        for _, _, data, offsets in text_blocks(texts, 100_000):
            encoder.encode(data, offsets)
        kept = tracemalloc.get_traced_memory()[0]
    finally:
        tracemalloc.stop()
    assert encoder.count == n and kept < 80 * n

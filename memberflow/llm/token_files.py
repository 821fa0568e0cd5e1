"""Token ids of whole documents in a compact file format, and the reader for it.

A token table is a Parquet table with one row per segment.  A segment holds whole documents
in ascending ``doc_id`` order:

- ``part``, ``first``: the range partition, and the number of ids before the segment in it
- ``doc_ids``, ``lengths``: the documents and their id counts, the end id included
- ``block_bytes``: the chunk index, the compressed size of each block
- ``blocks``: the ids in blocks of BLOCK_IDS, each transposed into two or four byte planes
  (all low bytes, then all next bytes ...), each block compressed with zstandard
- ``planes``: byte planes per id

Spark commits the table, so a lost executor or a repeated task leaves no torn files.
Documents never span segments: any segment can be read alone.
"""

from __future__ import annotations

import os
import unicodedata
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from memberflow.llm.hashing import text_blocks, word_spans, word_symbols

#: Ids in one compressed block.
BLOCK_IDS = 1 << 16
#: A segment is closed after the document that brings it to this many ids.
SEGMENT_IDS = 1 << 20
#: Word encodings a task remembers before it starts anew; bounds memory, not results.
REMEMBERED_WORDS = 2_000_000

SEGMENT_SCHEMA = ("part int, first long, doc_ids array<long>, lengths array<long>, planes int, "
                  "block_bytes array<int>, blocks binary")
_SEGMENT_ARROW = pa.schema([
    ("part", pa.int32()), ("first", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
    ("planes", pa.int32()), ("block_bytes", pa.list_(pa.int32())), ("blocks", pa.binary())])
_IS_MARK, _IS_LETTER = np.zeros(256, dtype=bool), np.zeros(256, dtype=bool)
_IS_MARK[list(b".,;:!?")] = True
_IS_LETTER[list(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")] = True


def _is_plain(word: str) -> bool:
    """Letters alone, also once normalised and lower-cased: the tokenizer keeps such a word in one piece."""
    if word.isascii():
        return word.isalpha()
    low = word.lower()
    return word.isalpha() and low.isalpha() and all(unicodedata.is_normalized("NFC", w) for w in (word, low))


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space, each distinct word once.

    For such a tokenizer the ids of a text are those of its words in a row.  Known words are kept as
    sorted hashes and, for each, the place of its ids: a dict takes about ten times the memory.
    """

    def __init__(self, tokenizer_path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, normalizers, pre_tokenizers
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        # what the tokenizer's own steps come to for words of letters alone
        self.for_letters = Tokenizer.from_file(tokenizer_path)
        self.for_letters.normalizer = normalizers.Lowercase()
        self.for_letters.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        vocab = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocab.values()) + 1, dtype=bool)
        self.ends_word[[i for token, i in vocab.items() if token.endswith("</w>")]] = True
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.places = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int32)
        self.ids = np.zeros(1 << 20, dtype=np.uint32)
        self.bounds = np.zeros(1 << 18, dtype=np.int64)
        self.count = 0

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """The place of each word's ids, or -1."""
        if not len(self.hashes):
            return np.full(len(hashes), -1, dtype=np.int64)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.places[at], -1).astype(np.int64)

    def _add(self, ids: np.ndarray, lengths: np.ndarray) -> None:
        n, used = self.count, int(self.bounds[self.count])
        while n + len(lengths) + 1 > len(self.bounds):
            self.bounds = np.concatenate([self.bounds, np.zeros_like(self.bounds)])
        while used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[used:used + len(ids)] = ids
        self.bounds[n + 1:n + 1 + len(lengths)] = used + np.cumsum(lengths)
        self.count += len(lengths)

    def _encode_each(self, words: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Words of letters alone give one run of ids each, which ends with a word-end id: they are encoded in one go."""
        plain, other, added, first = [], [], [], self.count
        for k, w in enumerate(words):
            (plain if _is_plain(w) else other).append((k, w))
        for i in range(0, len(plain), 512):
            some = plain[i:i + 512]
            ids = np.array(self.for_letters.encode_batch_fast([" ".join(w for _, w in some)], add_special_tokens=False)[0].ids,
                           dtype=np.uint32)
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            if len(ends) == len(some) and ends[-1] == len(ids):
                self._add(ids, np.diff(ends, prepend=0))
                added += some
            else:
                other += some
        if other:
            each = self._encode_each([w for _, w in other])
            self._add(np.array([i for ids in each for i in ids], dtype=np.uint32),
                      np.array([len(ids) for ids in each], dtype=np.int64))
            added += other
        new = hashes[[k for k, _ in added]]
        order = np.argsort(new)
        at = np.searchsorted(self.hashes, new[order])
        self.hashes, self.places = np.insert(self.hashes, at, new[order]), np.insert(self.places, at, first + order)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the texts in a row, and the number of ids of each text."""
        cuts = np.zeros(len(data), dtype=bool)
        cuts[1:] = _IS_MARK[data[1:]] & _IS_LETTER[data[:-1]]  # "end." is "end" and "."
        starts, ends, before = word_spans(data, offsets, cuts)
        if self.count > REMEMBERED_WORDS:
            self._forget()
        hashes = word_symbols(data, starts, ends)
        codes, distinct = pd.factorize(hashes)
        index = self._find(distinct)
        new = np.flatnonzero(index < 0)
        if len(new):
            first = np.zeros(len(distinct), dtype=np.int64)
            first[codes[::-1]] = np.arange(len(codes) - 1, -1, -1)
            raw, at = data.tobytes(), first[new]
            words = [raw[a:b].decode("utf-8", "replace") for a, b in zip(starts[at].tolist(), ends[at].tolist())]
            self._learn(distinct[new], words)
            index[new] = self._find(distinct[new])
        index = index[codes]
        sizes = self.bounds[index + 1] - self.bounds[index]
        total = np.zeros(len(sizes) + 1, dtype=np.int64)
        np.cumsum(sizes, out=total[1:])
        ids = self.ids[np.arange(total[-1]) + np.repeat(self.bounds[index] - total[:-1], sizes)]
        return ids, np.diff(total[before])


@lru_cache(maxsize=2)
def word_encoder(tokenizer_path: str) -> WordEncoder:
    """One encoder per Python worker, whose known words serve its later tasks too."""
    return WordEncoder(tokenizer_path)


def pack_ids(ids: np.ndarray, planes: int, squeeze: zstandard.ZstdCompressor) -> list[bytes]:
    """Each block's byte planes one after the other, compressed."""
    raw = ids.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :planes]
    return [squeeze.compress(np.ascontiguousarray(raw[i:i + BLOCK_IDS].T).tobytes())
            for i in range(0, len(raw), BLOCK_IDS)]


def unpack_ids(blocks: bytes, block_bytes: np.ndarray, planes: int) -> np.ndarray:
    expand, out, at = zstandard.ZstdDecompressor(), [], 0
    for size in block_bytes:
        flat = np.frombuffer(expand.decompress(blocks[at:at + size]), dtype=np.uint8).reshape(planes, -1)
        ids = np.zeros((flat.shape[1], 4), dtype=np.uint8)
        ids[:, :planes] = flat.T
        out.append(ids.view("<u4").ravel())
        at += size
    return np.concatenate(out) if out else np.zeros(0, dtype="<u4")


def _segments(tokenizer_path: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, squeeze = word_encoder(tokenizer_path), zstandard.ZstdCompressor(level=1)
        part, first = TaskContext.get().partitionId(), 0
        planes = 2 if max(len(encoder.ends_word) - 1, end_id) < 1 << 16 else 4
        doc_ids, lengths, ids, held = [], [], [], 0

        def close() -> pa.RecordBatch:
            nonlocal first, held
            blocks = pack_ids(np.concatenate(ids), planes, squeeze)
            row = {"part": part, "first": first, "doc_ids": doc_ids[:], "lengths": lengths[:], "planes": planes,
                   "block_bytes": [len(b) for b in blocks], "blocks": b"".join(blocks)}
            first, held = first + held, 0
            for kept in (doc_ids, lengths, ids):
                kept.clear()
            return pa.RecordBatch.from_pylist([row], schema=_SEGMENT_ARROW)

        for batch in batches:
            keys = batch.column("doc_id").to_pylist()
            for start, _, data, offsets in text_blocks(batch.column("text")):
                found, counts = encoder.encode(data, offsets)
                with_end = np.insert(found, np.cumsum(counts), end_id)
                at = 0
                for k, n in enumerate((counts + 1).tolist()):
                    doc_ids.append(keys[start + k])
                    lengths.append(n)
                    held += n
                    if held >= SEGMENT_IDS:
                        stop = int(counts[:k + 1].sum()) + k + 1
                        ids.append(with_end[at:stop])
                        at = stop
                        yield close()
                ids.append(with_end[at:])
        if doc_ids:
            yield close()
    return run


def write_token_table(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Encode every text (null: empty), end each document with ``end_id``, and write the table to ``path``.

    Rows with equal ``doc_id`` stay next to each other, ordered by text; a null ``doc_id``
    comes first.  An empty table gives a table without segments.
    """
    parts = max(docs.rdd.getNumPartitions(), int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
     .repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(_segments(tokenizer_path, end_id), SEGMENT_SCHEMA)
     .write.option("compression", "uncompressed").parquet(path))


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(name)[i] for name in batch.schema.names}
            ids = unpack_ids(row["blocks"].as_py(), row["block_bytes"].values.to_numpy(), row["planes"].as_py())
            lengths = row["lengths"].values.to_numpy(zero_copy_only=False)
            stops, raw = np.cumsum(lengths), memoryview(ids.view(np.uint8))
            crcs = [zlib.crc32(raw[4 * (b - n):4 * b]) for b, n in zip(stops.tolist(), lengths.tolist())]
            yield pa.RecordBatch.from_arrays([
                pa.array([row["part"].as_py()] * len(crcs), pa.int32()), row["doc_ids"].values,
                pa.array(row["first"].as_py() + stops - lengths, pa.int64()), pa.array(lengths, pa.int64()),
                pa.array(crcs, pa.int64())], ["part", "doc_id", "start", "n_tokens", "ids_crc32"])


def read_token_digests(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of a token table: doc_id, start (ids before it), n_tokens and the crc32 of its ids."""
    table = spark.read.parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (table.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)).alias("ids"))
             .select("part", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("before")))
    found = table.mapInArrow(_documents, "part int, doc_id long, start long, n_tokens long, ids_crc32 long")
    return found.join(sizes, "part").select("doc_id", (F.col("start") + F.col("before")).alias("start"),
                                            "n_tokens", "ids_crc32")


def _ids_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(name)[i] for name in batch.schema.names}
            ids = unpack_ids(row["blocks"].as_py(), row["block_bytes"].values.to_numpy(), row["planes"].as_py())
            bounds = np.concatenate([[0], np.cumsum(row["lengths"].values.to_numpy(zero_copy_only=False))])
            yield pa.RecordBatch.from_arrays([
                row["doc_ids"].values, pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int64()))],
                ["doc_id", "ids"])


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """The ids of every document: doc_id, ids."""
    return spark.read.parquet(path).mapInArrow(_ids_of, "doc_id long, ids array<long>")

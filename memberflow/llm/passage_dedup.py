"""Remove long word passages that an earlier document already has."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberflow.llm.hashing import text_blocks, word_spans
from memberflow.llm.repeats import Windows, covered_spans, repeated_windows, struct_columns, with_repeats, words_of

#: Consecutive words that make a passage.
LENGTH = 50
#: Words of a reference block: every passage holds at least one whole block.
BLOCK = 25


def _cut(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, runs = batch.column("doc_id"), batch.column("runs")
            for start, stop, data, offsets in text_blocks(batch.column("text")):
                begins, ends, before = word_spans(data, offsets)
                raw = data.tobytes()
                n_removed, spans, kept = [], [], []
                for k in range(stop - start):
                    a, b = int(before[k]), int(before[k + 1])
                    keep = np.ones(b - a, dtype=bool)
                    found, listed = [], runs[start + k]
                    if listed.is_valid:
                        flat = struct_columns(listed.values)
                        for i, j in zip(*(x.tolist() for x in covered_spans(flat["first"], flat["windows"], length, b - a))):
                            keep[i:j] = False
                            if i < j:
                                found.append({"start": i, "stop": j})
                    left = np.flatnonzero(keep) + a
                    kept.append(b" ".join([raw[i:j] for i, j in zip(begins[left].tolist(), ends[left].tolist())]))
                    n_removed.append(b - a - len(left))
                    spans.append(found)
                yield pa.RecordBatch.from_arrays([
                    ids.slice(start, stop - start), pa.array(np.diff(before), pa.int64()), pa.array(n_removed, pa.int64()),
                    pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))),
                    pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "removed", "kept"])
    return run


def remove_repeated_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Cut every word under a run of ``length`` words that also starts in a document with a smaller doc_id.

    Returns doc_id, n_words, n_removed, removed (maximal cut runs of words: start, stop) and kept
    (the other words, joined by one space).  A null text has no words.  Repeats within one document
    stay.  Rows that share a doc_id share their cuts; a null doc_id is never later than another.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    runs = repeated_windows(docs, Windows(words_of, length, max(1, length // 2), cell=max(1, length // 10), within=False))
    return with_repeats(docs, runs).select("doc_id", "text", "runs").mapInArrow(
        _cut(length), "doc_id long, n_words long, n_removed long, removed array<struct<start:long,stop:long>>, kept string")

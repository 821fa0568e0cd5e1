"""Remove byte strings that repeat earlier text, across and within documents."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberflow.llm.repeats import Windows, bytes_of, covered_spans, repeated_windows, struct_columns, with_repeats

#: Strings of at least this many bytes count as repeats.
LENGTH = 100
#: Bytes of an anchor.
GRAM = 24


def _cut(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, text, runs in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.binary()), batch.column("runs")):
                data = text.as_py() or b""
                starts = stops = []
                if runs.is_valid:
                    flat = struct_columns(runs.values)
                    starts, stops = covered_spans(flat["first"], flat["windows"], length, len(data))
                    starts, stops = starts[starts < stops].tolist(), stops[starts < stops].tolist()
                kept = b"".join(data[a:b] for a, b in zip([0, *stops], [*starts, len(data)])) if len(starts) else data
                out.append((doc_id, len(data), len(data) - len(kept), list(zip(starts, stops)), kept))
            columns = list(zip(*out)) or [[]] * 5
            spans = pa.array([[{"start": a, "stop": b} for a, b in s] for s in columns[3]],
                             pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))
            yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                                              pa.array(columns[2], pa.int64()), spans, pa.array(columns[4], pa.binary())],
                                             ["doc_id", "n_bytes", "n_removed", "removed", "kept"])
    return run


def remove_repeated_bytes(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Cut every byte under a ``length``-byte string that also starts earlier.

    Returns doc_id, n_bytes, n_removed, removed (maximal cut runs: start, stop) and kept (binary).
    Null and empty texts come back empty.  Rows that share a doc_id share their cuts; rows with a
    null doc_id lose only what repeats an earlier part of the same text or a smaller id.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    runs = repeated_windows(docs, Windows(bytes_of, length, min(GRAM, length), cell=max(1, length // 6), within=True))
    return with_repeats(docs, runs).select("doc_id", "text", "runs").mapInArrow(
        _cut(length), "doc_id long, n_bytes long, n_removed long, removed array<struct<start:long,stop:long>>, kept binary")

"""Find every fixed-length window of symbols (bytes or words) that occurs earlier in the corpus.

1. Each text gives its stretches: runs of windows that share one anchor (see ``passages``).
2. Anchors are counted.  A window can only repeat where its anchor does, so all others go.
3. A stretch that occurs earlier as a whole repeats with all its windows.  Of each distinct
   stretch only the earliest copy is left.
4. Where an anchor stands in several distinct stretches (at edits and at the ends of shared
   passages), those earliest copies are cut into cells of a few windows with a common core.  Where
   even the core repeats, the windows are compared one by one.

The earliest copy of a window lies in the earliest copy of its stretch, so the result is
exact.  No step pairs up the members of a group: each is an aggregate to a minimum and a
join back, which combine on the map side and let Spark split skewed partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberflow.llm.hashing import Rolling, byte_symbols, combine, signed, text_blocks, word_spans, word_symbols
from memberflow.llm.passages import stretches
from memberflow.llm.storage import stored


def struct_columns(values: pa.StructArray) -> dict[str, np.ndarray]:
    return {f.name: a.to_numpy(zero_copy_only=False) for f, a in zip(values.type, values.flatten())}


def bytes_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return byte_symbols(data), offsets


def words_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, before = word_spans(data, offsets)
    return word_symbols(data, starts, ends), before


@dataclass(frozen=True)
class Windows:
    """What is compared: ``length`` consecutive symbols, anchored by runs of ``gram`` symbols."""

    symbols: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
    length: int
    gram: int
    cell: int  # windows compared at once, see ``_cells``
    within: bool  # whether a window may also repeat an earlier one of its own document


def _not_first(keys: np.ndarray) -> np.ndarray:
    again = np.ones(len(keys), dtype=bool)
    again[np.unique(keys, return_index=True)[1]] = False
    return again


def _stretch_rows(windows: Windows):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            for start, stop, data, offsets in text_blocks(batch.column("text")):
                anchor, whole, text, first, count, ahead = stretches(*windows.symbols(data, offsets), windows.length, windows.gram)
                again = (_not_first(combine(combine(whole, anchor), text)) if windows.within
                         else np.zeros(len(text), dtype=bool))
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(start, stop - start).take(pa.array(text)), pa.array(signed(anchor)), pa.array(signed(whole)),
                     pa.array(first.astype(np.int32)), pa.array(count.astype(np.int32)), pa.array(ahead.astype(np.int32)), pa.array(again)],
                    ["doc_id", "anchor", "stretch", "first", "windows", "ahead", "again"])
    return run


def _cells(windows: Windows):
    """The stretches listed for each document, cut into cells of at most ``windows.cell`` windows.

    Cells are counted back from the anchor.  All windows of a cell share its core, and differ in how
    many of the symbols before and after the core they take; these go along as bytes.
    """
    side = windows.cell - 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, listed = batch.column("doc_id"), batch.column("listed")
            for start, stop, data, offsets in text_blocks(batch.column("text")):
                symbols, bounds = windows.symbols(data, offsets)
                some = listed.slice(start, stop - start)
                flat = struct_columns(some.flatten())
                text = np.repeat(np.arange(stop - start), np.array([len(x) for x in some], dtype=np.int64))
                first, anchor_at = flat["first"].astype(np.int64), flat["first"] + flat["ahead"].astype(np.int64)
                nearest = (flat["ahead"] - flat["windows"] + 1) // windows.cell  # cell of the last window
                cells = flat["ahead"] // windows.cell - nearest + 1
                row = np.repeat(np.arange(len(cells)), cells)
                cell = np.arange(len(row)) - np.repeat(np.cumsum(cells) - cells, cells) + nearest[row]
                core = anchor_at[row] - cell * windows.cell  # also the start of the cell's last window
                last = np.minimum(core, (first + flat["windows"] - 1)[row])
                begin = np.maximum(core - side, first[row])
                text = text[row]
                fits = last + windows.length <= np.diff(bounds)[text]  # rows that share a doc_id may differ in length
                row, cell, core, begin, last, text = (x[fits] for x in (row, cell, core, begin, last, text))
                core_start = core + bounds[text]
                core_stop = core_start - side + windows.length
                rolling = Rolling(symbols)
                value = combine(rolling.spans(core_start, np.minimum(core_stop, len(symbols))), cell)
                padded = np.concatenate([np.zeros(side, symbols.dtype), symbols, np.zeros(side, symbols.dtype)])
                if windows.symbols is bytes_of:
                    padded = np.concatenate([np.zeros(side, np.uint8), data, np.zeros(side, np.uint8)])
                around = np.arange(side)
                sides = np.concatenate([padded[core_start[:, None] + around], padded[np.minimum(core_stop, len(symbols))[:, None] + side + around]], axis=1)
                width = sides.shape[1] * sides.itemsize
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(start, stop - start).take(pa.array(text)), pa.array(flat["anchor"][row]), pa.array(signed(value)),
                     pa.array(begin.astype(np.int32)), pa.array((last - begin + 1).astype(np.int32)), pa.array((core - begin).astype(np.int32)),
                     pa.FixedSizeBinaryArray.from_buffers(pa.binary(width), len(sides), [None, pa.py_buffer(sides.tobytes())]).cast(pa.binary())
                     if width else pa.array([b""] * len(sides), pa.binary())],
                    ["doc_id", "anchor", "core", "first", "windows", "back", "sides"])
    return run


def repeated_windows(docs: DataFrame, windows: Windows) -> DataFrame:
    """Runs of repeated windows: doc_id, first (start of the first window), windows (how many in a row).

    ``docs`` has doc_id (long, unique and not null for exact results) and text.  Earlier means
    a smaller doc_id or, with ``within``, an earlier start in the same document.
    """
    rows = docs.mapInArrow(_stretch_rows(windows), "doc_id long, anchor long, stretch long, first int, windows int, ahead int, again boolean")
    anchors = (rows.groupBy("anchor").agg(F.count("*").alias("n"), F.min("doc_id").alias("earliest"),
                                          F.min("stretch").alias("least"), F.max("stretch").alias("most"))
               .where("n > 1").select("anchor", "earliest", (F.col("least") != F.col("most")).alias("mixed")))
    shared = stored(rows.join(anchors, "anchor"), "shared-anchors")

    alike = shared.where("not mixed and (again or doc_id > earliest)").select("doc_id", "first", "windows")
    mixed = shared.where("mixed").drop("earliest")
    heads = mixed.groupBy("anchor", "stretch").agg(F.min("doc_id").alias("earliest"))
    mixed = stored(mixed.join(heads, ["anchor", "stretch"])
                   .select("doc_id", "anchor", "first", "windows", "ahead", (F.col("again") | (F.col("doc_id") > F.col("earliest"))).alias("copy")),
                   "mixed-anchors")

    listed = mixed.where("not copy").groupBy("doc_id").agg(F.collect_list(F.struct("first", "anchor", "windows", "ahead")).alias("listed"))
    cells = stored(docs.join(listed, "doc_id").select("doc_id", "text", "listed").mapInArrow(
        _cells(windows), "doc_id long, anchor long, core long, first int, windows int, back int, sides binary"), "cells")
    cores = cells.groupBy("anchor", "core").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    # a window that starts k symbols before the core takes k symbols of the left side and the others from the right
    side, width = windows.cell - 1, 1 if windows.symbols is bytes_of else 8
    single = (cells.join(cores, ["anchor", "core"]).withColumn("k", F.explode(F.expr("sequence(back - windows + 1, back)")))
              .select("doc_id", (F.col("first") + F.col("back") - F.col("k")).alias("first"), "anchor", F.xxhash64(
                  "core", "k", F.substring("sides", (side - F.col("k")) * width + 1, F.lit(side * width))).alias("value")))
    single = stored(single, "single-windows")
    place = F.struct("doc_id", "first") if windows.within else F.struct("doc_id")
    firsts = single.groupBy("anchor", "value").agg(F.min(place).alias("earliest"), F.count("*").alias("n")).where("n > 1")
    single = single.join(firsts, ["anchor", "value"]).where(place > F.col("earliest")).select("doc_id", "first", F.lit(1).alias("windows"))
    return alike.union(mixed.where("copy").select("doc_id", "first", "windows")).union(single)


def covered_spans(first: np.ndarray, count: np.ndarray, length: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Maximal runs of symbols under the given runs of windows, clipped to ``size`` symbols."""
    order = np.argsort(first, kind="stable")
    start = first[order].astype(np.int64)
    stop = np.minimum(np.maximum.accumulate(start + count[order] - 1 + length), size) if len(order) else start
    fresh = np.ones(len(start), dtype=bool)
    fresh[1:] = start[1:] > stop[:-1]
    heads = np.flatnonzero(fresh)
    return start[heads], stop[np.append(heads[1:], len(start)) - 1] if len(heads) else start


def with_repeats(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """``docs`` with the list ``runs`` of (first, windows); null where nothing repeats."""
    lists = runs.groupBy("doc_id").agg(F.collect_list(F.struct("first", "windows")).alias("runs"))
    return docs.join(lists, "doc_id", "left")

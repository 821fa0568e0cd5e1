"""Language identification by the nearest of several centroids per language.

A text is the vector of its byte n-grams (one to three bytes, A-Z folded), hashed to DIMENSIONS,
damped by the square root, weighted by inverse document frequency and scaled to length one.
Each language has CLUSTERS centroids, and a text takes the language of the centroid with the
largest cosine.  A text too far from every centroid is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from memberflow.llm.hashing import text_blocks

DIMENSIONS = 4096
CLUSTERS = 4
#: About this many labelled texts, shared evenly by the languages, place the centroids.
#: Document frequencies are counted over all of them.
SAMPLE = 4000
#: Texts whose best cosine is below this are rejected.
LEAST_COSINE = 0.1

_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] += 32


def _counted(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Counts by text and dimension.  They take some 60 bytes of memory for each byte of text."""
    folded, texts = _FOLD[data], len(bounds) - 1
    total = np.zeros(texts * DIMENSIONS, dtype=np.int64)
    row = np.repeat(np.arange(texts, dtype=np.int64) * DIMENSIONS, np.diff(bounds))
    gram = np.zeros(len(folded), dtype=np.uint32)
    left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(folded))  # bytes from here to the end of the text
    for n in (1, 2, 3):
        gram = gram[:len(folded) - n + 1] * np.uint32(0x01000193) + folded[n - 1:] + np.uint32(n)
        bucket = ((gram * np.uint32(0x9E3779B1)) >> np.uint32(20)).astype(np.int64) + row[:len(gram)]
        total += np.bincount(bucket[left[:len(gram)] >= n], minlength=len(total))
    return total.reshape(texts, DIMENSIONS)


def ngram_counts(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """(first text, counts by text and dimension), for some hundred texts at a time."""
    for first in range(0, len(offsets) - 1, 512):
        bounds = offsets[first:first + 513]
        total = np.empty((len(bounds) - 1, DIMENSIONS), dtype=np.int64)
        for low in range(0, len(total), 32):
            some = bounds[low:low + 33]
            total[low:low + 32] = _counted(data[some[0]:some[-1]], some - some[0])
        yield first, total


def _vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    v = np.sqrt(counts, dtype=np.float32) * idf
    return v / np.maximum(np.linalg.norm(v, axis=1, keepdims=True), 1e-9)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]  # one per centroid
    centroids: np.ndarray
    idf: np.ndarray

    def nearest(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cosine = _vectors(counts, self.idf) @ self.centroids.T
        best = cosine.argmax(axis=1)
        return best, np.clip(cosine[np.arange(len(best)), best], 0, 1)


def _clustered(vectors: np.ndarray, clusters: int) -> np.ndarray:
    """Spherical k-means from spread-out starting points."""
    centres = vectors[:1]
    while len(centres) < min(clusters, len(vectors)):
        centres = np.vstack([centres, vectors[(vectors @ centres.T).max(axis=1).argmin()]])
    for _ in range(10):
        own = (vectors @ centres.T).argmax(axis=1)
        sums = np.stack([vectors[own == k].sum(axis=0) if (own == k).any() else centres[k] for k in range(len(centres))])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return centres


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen, texts = np.zeros(DIMENSIONS, dtype=np.int64), 0
    for batch in batches:
        for _, _, data, offsets in text_blocks(batch.column("text")):
            for _, counts in ngram_counts(data, offsets):
                seen += (counts > 0).sum(axis=0)
                texts += len(counts)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, DIMENSIONS)), pa.array(np.append(texts, seen))], ["dimension", "texts"])


def _sample_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, _, data, offsets in text_blocks(batch.column("text")):
            for first, counts in ngram_counts(data, offsets):
                yield pa.RecordBatch.from_arrays([
                    batch.column("lang").slice(start + first, len(counts)), batch.column("order").slice(start + first, len(counts)),
                    pa.array([c.astype(np.float32).tobytes() for c in counts], pa.binary())], ["lang", "order", "counts"])


def fit_languages(labelled: DataFrame, sample: int = SAMPLE, clusters: int = CLUSTERS) -> LanguageModel:
    """Learn from ``labelled`` (doc_id, text, lang).  Rows without text or lang are left out; without any the model is empty.

    Rows are drawn by doc_id and text together, so copies of one text are drawn one by one.
    """
    labelled = labelled.where("text is not null and lang is not null").select("doc_id", "text", F.col("lang").cast("string").alias("lang"))
    seen = dict(labelled.select("text").mapInArrow(_document_frequencies, "dimension long, texts long")
                .groupBy("dimension").sum("texts").collect())
    texts = seen.get(-1, 0)
    idf = np.log((1 + texts) / (1 + np.array([seen.get(i, 0) for i in range(DIMENSIONS)]))).astype(np.float32) + 1
    if not texts:
        return LanguageModel([], np.zeros((0, DIMENSIONS), np.float32), idf)
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("n"))
    each = max(20, sample // sizes.count())
    order = F.xxhash64("doc_id", "text")
    # one row per language, and the model holds several centroids for each: broadcast, so that no text is shuffled
    some = (labelled.join(F.broadcast(sizes), "lang").where(F.pmod(order, F.lit(1_000_003)) < F.lit(1_000_003.0 * each) / F.col("n"))
            .select("text", "lang", order.alias("order")).mapInArrow(_sample_counts, "lang string, order long, counts binary")
            .toPandas().sort_values(["lang", "order"]))
    languages, centroids = [], []
    for lang, rows in some.groupby("lang"):
        found = _clustered(_vectors(np.stack([np.frombuffer(c, dtype=np.float32) for c in rows["counts"]]), idf), clusters)
        languages += [lang] * len(found)
        centroids.append(found)
    return LanguageModel(languages, np.vstack(centroids), idf)


def _predict(model: LanguageModel):
    names = np.array(model.languages or ["und"], dtype=object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.schema.get_field_index("text")
            for start, _, data, offsets in text_blocks(batch.column("text")):
                for first, counts in ngram_counts(data, offsets):
                    best, score = model.nearest(counts) if model.languages else (np.zeros(len(counts), int), np.zeros(len(counts)))
                    rows = batch.slice(start + first, len(counts))
                    kept = [c for i, c in enumerate(rows.columns) if i != place]
                    yield pa.RecordBatch.from_arrays(
                        [*kept, pa.array(names[best], pa.string()), pa.array(score.astype(np.float64))],
                        [n for n in batch.schema.names if n != "text"] + ["nearest", "cosine"])
    return run


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred, score (cosine, 0 to 1) and rejected, one row per row of ``docs`` (doc_id, text).

    A text that is null or has no letter is ``und`` with score 0, and rejected.  A rejected text with
    letters keeps its nearest language.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), has_letter(F.col("text")).alias("letters"))
    found = rows.mapInArrow(_predict(model), "doc_id long, letters boolean, nearest string, cosine double")
    return found.select("doc_id", F.when(F.col("letters"), F.col("nearest")).otherwise("und").alias("lang_pred"),
                        F.when(F.col("letters"), F.col("cosine")).otherwise(0.0).alias("score"),
                        (~F.col("letters") | (F.col("cosine") < LEAST_COSINE)).alias("rejected"))

"""Toxicity scores from averaged subword embeddings under a linear softmax.

A text is the bag of its words and of the character n-grams inside them, each hashed to one of
BUCKETS embeddings.  Their average goes through a linear softmax; embeddings and softmax are
trained together by gradient descent.  A misspelt insult keeps most n-grams of the known one.

Scoring needs no embeddings: the softmax of an average is linear in its parts, so each bucket
comes down to one number.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberflow.llm.hashing import text_blocks, word_spans, word_symbols
from memberflow.llm.storage import stored

BUCKETS = 1 << 17
SIZE = 8
#: Lengths in bytes of the n-grams; a word's first and last n-gram hold the space beside it.
GRAMS = (4, 6)
#: At most about this many toxic texts train the model, and twice as many others; either kind has about so many bytes at most.
SAMPLE, SAMPLE_BYTES = 1200, 32 << 20
#: Batches of 32 texts, however few texts there are; the step size of embeddings.
STEPS, RATE = 800, 0.4
#: Neutral n-grams added to every average, so that a few odd n-grams do not decide a short text.
NEUTRAL = 50
#: Texts are taken apart in blocks of about this many bytes.
BLOCK_BYTES = 1 << 19

_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] += 32
_FOLD[list(b"\t\n\x0b\x0c\r.,;:!?\"'()")] = 32


def features(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(text, bucket) of every word and n-gram, one array pair for each kind."""
    starts, ends, before = word_spans(_FOLD[data].astype(np.uint8), offsets)
    if len(starts):
        word = word_symbols(data, starts, ends, lower=True)
        yield np.repeat(np.arange(len(offsets) - 1), np.diff(before)), (word >> np.uint64(64 - 17)).astype(np.int64)
    folded = np.append(_FOLD[data], np.uint32(32))
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data)) + 1
    gram = np.zeros(len(folded), dtype=np.uint32)
    for n in range(1, max(GRAMS) + 1):
        if len(folded) < n:
            return
        gram = gram[:len(folded) - n + 1] * np.uint32(0x01000193) + folded[n - 1:]
        if n in GRAMS:
            own = left[:len(gram)] >= n
            bucket = (gram[:len(own)] * np.uint32(0x9E3779B1)) >> np.uint32(32 - 17)
            yield text[:len(own)][own], bucket[own].astype(np.int64)


@dataclass(frozen=True)
class ToxicityModel:
    weights: np.ndarray  # what each bucket adds to the log odds, before averaging
    bias: float

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        n = len(offsets) - 1
        total, count = np.zeros(n), np.zeros(n)
        for text, bucket in features(data, offsets):
            total += np.bincount(text, self.weights[bucket], minlength=n)
            count += np.bincount(text, minlength=n)
        return 1 / (1 + np.exp(-np.clip(total / (count + NEUTRAL) + self.bias, -30, 30)))


def _bags(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct buckets of each text and their shares in its average; text i has those from bounds[i] to bounds[i + 1]."""
    sizes, buckets, shares = [], [], []
    for start, stop, data, offsets in text_blocks(texts, BLOCK_BYTES):
        keys = [t * BUCKETS + b for t, b in features(data, offsets)]
        keys, count = np.unique(np.concatenate(keys) if keys else np.zeros(0, np.int64), return_counts=True)
        text = keys // BUCKETS
        sizes.append(np.bincount(text, minlength=stop - start))
        buckets.append((keys % BUCKETS).astype(np.int32))
        shares.append((count / (np.bincount(text, count, minlength=stop - start)[text] + NEUTRAL)).astype(np.float32))
    return np.concatenate([[0], np.cumsum(np.concatenate(sizes))]), np.concatenate(buckets), np.concatenate(shares)


def train(texts: pa.Array, toxic: np.ndarray, steps: int = STEPS) -> ToxicityModel:
    """Gradient descent with per-parameter steps over small batches; the same rows give the same model."""
    r = np.random.default_rng(7)
    bounds, bucket, share = _bags(texts)
    used = np.flatnonzero(np.bincount(bucket, minlength=BUCKETS))
    place = np.zeros(BUCKETS, dtype=np.int32)
    place[used] = np.arange(len(used))
    bucket, share = place[bucket], share[:, None]
    embedding = r.normal(0, 0.1, (len(used), SIZE)).astype(np.float32)
    softmax, bias = r.normal(0, 0.5, SIZE).astype(np.float32), 0.0
    seen_softmax, seen_bias = 1e-8, 1e-8
    # Short texts have larger shares: what a step changes in a text's score stays the same.
    rate = np.float32(RATE * len(toxic) / max(1e-9, float((share * share).sum())))
    weight = np.where(toxic == 1, (toxic == 0).sum() / (2 * max(1, (toxic == 1).sum())), 1).astype(np.float32)
    batches = max(1, len(toxic) // 32)
    for _ in range(-(-steps // batches)):
        for batch in np.array_split(r.permutation(len(toxic)), batches):
            sizes = bounds[batch + 1] - bounds[batch]
            at = np.concatenate([np.arange(a, b) for a, b in zip(bounds[batch], bounds[batch + 1])])
            doc = np.repeat(np.arange(len(batch)), sizes)
            ids, w = bucket[at], share[at]
            heads = np.cumsum(sizes) - sizes
            full = sizes > 0
            average = np.zeros((len(batch), SIZE), np.float32)
            if full.any():
                average[full] = np.add.reduceat(embedding[ids] * w, heads[full], axis=0)
            error = (1 / (1 + np.exp(-np.clip(average @ softmax + bias, -30, 30))) - toxic[batch]).astype(np.float32) * weight[batch]
            # all n-grams of a text are pushed along the softmax direction by their share
            push = np.bincount(ids, w[:, 0] * error[doc], minlength=len(used)).astype(np.float32)
            step = average.T @ error / len(batch)
            embedding -= np.outer(rate * push, softmax)
            seen_softmax += float(step @ step)
            softmax -= 0.05 * step / np.sqrt(seen_softmax)
            seen_bias += float(error.mean()) ** 2
            bias -= 0.05 * float(error.mean()) / np.sqrt(seen_bias)
    weights = np.zeros(BUCKETS)
    weights[used] = embedding @ softmax
    return ToxicityModel(weights, float(bias))


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, sample_bytes: int = SAMPLE_BYTES) -> ToxicityModel:
    """Learn from documents (doc_id, text) with labels (doc_id, toxic 0/1), of which a bounded sample trains the model.

    The sample is drawn from the labels by a hash of doc_id, so only its own texts are moved.  Rows with a
    null are left out.  With one label only, or none, every text scores near that label (none: 0).
    """
    labels = labels.where("doc_id is not null and toxic in (0, 1)").select(F.col("doc_id").alias("_of"), F.col("toxic").cast("int").alias("toxic")).distinct()
    n = {r.toxic: r["count"] for r in labels.groupBy("toxic").count().collect()}
    if len(n) < 2:
        return ToxicityModel(np.zeros(BUCKETS), 5.0 if 1 in n else -5.0)

    def drawn(rows: DataFrame, seed: int, rate: dict[int, float]) -> DataFrame:
        chance = F.when(F.col("toxic") == 1, rate[1]).otherwise(rate[0])
        return rows.where(F.pmod(F.xxhash64("_of", F.lit(seed)), F.lit(1_000_003)) < chance * 1_000_003)
    chosen = drawn(labels, 1, {1: sample / n[1], 0: 2 * sample / n[0]})  # some thousand ids
    texts = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_of")).where("text is not null")
                   .select("_of", "text", "toxic"), "training-texts")
    size = {r.toxic: r.bytes for r in texts.groupBy("toxic").agg(F.sum(F.octet_length("text")).alias("bytes")).collect()}
    if len(size) < 2:
        return ToxicityModel(np.zeros(BUCKETS), 5.0 if 1 in size else -5.0)
    rows = (drawn(texts, 2, {k: sample_bytes / max(1, size[k]) for k in (0, 1)}).withColumn("order", F.xxhash64("_of", "text"))
            .select("order", "text", "toxic").toArrow().sort_by([("order", "ascending"), ("toxic", "ascending")]))
    return train(rows["text"].combine_chunks(), rows["toxic"].to_numpy())


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score (0 to 1), one row per row of ``docs`` (doc_id, text); null and empty texts score the bias alone."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop, data, offsets in text_blocks(batch.column("text"), BLOCK_BYTES):
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(start, stop - start),
                                                  pa.array(shared.value.scores(data, offsets))], ["doc_id", "score"])
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(run, "doc_id long, score double"))

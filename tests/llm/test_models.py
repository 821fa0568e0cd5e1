"""Held-out accuracy of the classifiers on the document tables, and exact search against brute force."""

import random
import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from memberflow.llm import queries
from memberflow.llm.code_search import nearest_codes
from memberflow.llm.language_id import DIMENSIONS, fit_languages, identify_languages, ngram_counts
from memberflow.llm.toxicity import fit_toxicity, score_toxicity


def test_held_out_languages(spark, data_root):
    found = queries.document_languages(spark, f"{data_root}/sf0.01").where("held_out")
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "lang")
    right = found.join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.avg(F.col("rejected").cast("int"))).first()
    assert right[0] > 0.97 and right[1] < 0.02


def test_a_language_with_one_repeated_text_is_learnt(spark):
    docs = spark.range(10_000).selectExpr("id doc_id", "if(id % 2 = 0, 'der kleine vogel singt', concat('the bird sings ', id)) text",
                                          "if(id % 2 = 0, 'de', 'en') lang")
    model = fit_languages(docs, sample=40)
    assert set(model.languages) == {"de", "en"}
    assert {(x.doc_id % 2, x.lang_pred) for x in identify_languages(docs, model).collect()} == {(0, "de"), (1, "en")}


def test_counting_takes_little_more_than_the_counts():
    """Of 512 made-up texts, 4,000 bytes each."""
    data, offsets = np.random.default_rng(1).integers(97, 123, 512 * 4000).astype(np.uint8), np.arange(513) * 4000
    tracemalloc.start()
    try:
        (_, counts), = ngram_counts(data, offsets)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert counts.shape == (512, DIMENSIONS) and (counts.sum(axis=1) == 4000 + 3999 + 3998).all()
    assert peak < 2 * counts.nbytes


def test_held_out_toxicity(spark, data_root):
    tables = f"{data_root}/sf0.1"
    found = queries.document_toxicity(spark, tables).where("held_out").join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id")
    by_label = {r.toxic: r.p for r in found.groupBy("toxic").agg(F.avg("predicted").alias("p")).collect()}
    assert by_label[1] > 0.8 and by_label[0] < 0.05


def test_a_rare_toxic_word_is_learnt(spark):
    """The made-up word "zorgle" marks the only three toxic texts; misspelling it changes little."""
    words = "the cat sat on a mat and saw some birds in old trees by the river".split()
    r = random.Random(9)
    text = lambda: " ".join(r.choice(words) for _ in range(12))
    rows = [(i, text(), 0) for i in range(60)] + [(60 + i, f"{text()} you zorgle", 1) for i in range(3)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(labelled, labelled)
    new = [(0, f"{text()} you zorgle"), (1, f"{text()} you zorglee"), (2, text()), (3, text())]
    score = {s.doc_id: s.score for s in score_toxicity(spark.createDataFrame(new, "doc_id long, text string"), model).collect()}
    assert min(score[0], score[1]) > 0.2 > 0.01 > max(score[2], score[3])


def test_odd_texts(spark):
    schema = "doc_id long, text string, lang string, nearest string, toxic int"
    rows = [(None, None, None, None, None), (1, "", "en", "x", 0), (1, "", "en", "x", 0), (2, "123 ?!", "en", "x", 1),
            (3, "the cat and the dog " * 20, "en", "x", 0), (4, "le chat et le chien " * 20, "fr", "x", 1), (5, "é", None, "x", 1)]
    for some in (rows, []):
        df = spark.createDataFrame(some, schema)
        for learn in (df, df.limit(0)):
            got = identify_languages(df, fit_languages(learn)).collect()
            assert len(got) == len(some) and all(0 <= r.score <= 1 for r in got)
            assert all((r.lang_pred == "und") == (r.doc_id in (None, 1, 2)) for r in got if learn is df)
            assert all(0 <= r.score <= 1 for r in score_toxicity(df, fit_toxicity(learn, learn)).collect())


def test_search_matches_brute_force(spark):
    r = random.Random(8)
    centres = [r.getrandbits(64) for _ in range(5)]
    codes = [(i, r.choice(centres) ^ sum(1 << r.randrange(64) for _ in range(r.choice([0, 1, 9])))) for i in range(400)]
    codes = [(i, (c ^ (c >> 64)) % (1 << 64)) for i, c in codes] + [(400 + i, centres[0]) for i in range(50)]
    signed = [(i, c - (1 << 64) if c >> 63 else c) for i, c in codes]
    df = spark.createDataFrame(signed + signed[:3] + [(None, 1), (9999, None)], "vec_id long, code long")
    got = {}
    for row in nearest_codes(df, df.where("vec_id % 20 = 0"), 7).orderBy("query_id", "rank").collect():
        got.setdefault(row.query_id, []).append((row.distance, row.vec_id))
    assert got == {i: sorted(((c ^ d).bit_count(), j) for j, d in codes if j != i)[:7] for i, c in codes if i % 20 == 0}
    assert nearest_codes(df.limit(0), df, 3).count() == 0

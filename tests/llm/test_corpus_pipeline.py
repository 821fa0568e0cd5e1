"""The corpus pipeline on made-up documents: what each filter drops, and that nothing else goes missing."""

import random

import corpus_pipeline

WORDS = {"en": "the a house river stone walks under green light over many small birds and then it rains again",
         "de": "der die haus fluss stein geht unter dem licht viele kleine vögel und dann regnet es wieder auch"}
COPIES, LEAK, NO_LETTERS, NO_TEXT = [40, 41, 42], 43, 44, 45


def tables(spark, folder):
    r = random.Random(3)
    text = lambda lang, n: " ".join(r.choice(WORDS[lang].split()) + r.choice(["", "", "s", "en"]) for _ in range(n))
    docs = [(d, text(lang, 60), lang, f"source{d % 3}") for d in range(40) for lang in [("en", "de")[d % 2]]]
    first, item = docs[7][1].split(), text("en", 30)
    docs += [(d, " ".join(first[:d] + ["changed"] + first[d + 1:]) if d > 40 else docs[7][1], "de", "source0") for d in COPIES]
    docs += [(LEAK, f"{text('en', 20)} {item} {text('en', 20)}", "en", "source1"), (NO_LETTERS, "12 34 56 78", None, "source2"), (NO_TEXT, None, "en", None)]
    spark.createDataFrame([(*d, len(d[1] or "")) for d in docs], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_stages_drop_what_they_should_and_keep_the_rest(spark, tmp_path):
    folder = tables(spark, tmp_path)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, gone = docs.columns, set()
    for (_, stage), drops in zip(corpus_pipeline.STAGES, ([NO_LETTERS, NO_TEXT], COPIES, [LEAK])):
        stage(spark, docs, folder).write.parquet(f"{folder}/{stage.__name__}")
        docs = spark.read.parquet(f"{folder}/{stage.__name__}")
        gone |= set(drops)
        assert sorted(x.doc_id for x in docs.select("doc_id").collect()) == sorted(set(range(46)) - gone), stage.__name__
        assert docs.columns == columns


def test_token_files_hold_the_mix_of_clean_documents(spark, tmp_path):
    rows = corpus_pipeline.run(spark, tables(spark, tmp_path)).orderBy("start").collect()
    assert len({x.doc_id for x in rows}) > 20 and all(x.n_tokens > 1 for x in rows)
    assert {x.doc_id for x in rows} <= set(range(40))
    assert [x.start for x in rows] == [sum(y.n_tokens for y in rows[:k]) for k in range(len(rows))]

"""The document jobs: each takes (spark, tables_dir) and returns one digest row per document or match."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from memberflow.llm import (byte_dedup, clustering, code_search, decontamination, hard_negatives, language_id, line_dedup, mixing,
                            ngram_join, passage_dedup, token_files, toxicity, warc)
from memberflow.llm.vectors import integer_vector
from memberflow.session import new_work_dir, ship_package

#: The id that ends each document in token files.
END_ID = 2


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def token_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token ids and describe each from the files: start, number and crc32 of its ids."""
    path = f"{new_work_dir(spark, 'tokens')}/table"
    token_files.write_token_table(_table(spark, tables_dir, "documents"), path,
                                  os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), END_ID)
    return token_files.read_token_digests(spark, path)


def passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many words repeat 50-word passages of earlier documents, and the digest of what stays."""
    return (passage_dedup.remove_repeated_passages(_table(spark, tables_dir, "documents"))
            .select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"), "removed"))


def bytes_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many bytes repeat earlier 100-byte strings, in how many runs, and the digest of what stays."""
    return (byte_dedup.remove_repeated_bytes(_table(spark, tables_dir, "documents"))
            .select("doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"),
                    F.sha2("kept", 256).alias("kept_sha256"), "removed"))


def _held_out() -> Column:
    """One document in five, by its id, is kept from training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its words, the words and target of its source, and how many of its words the mix takes."""
    sizes = mixing.document_sizes(_table(spark, tables_dir, "documents"))
    targets = mixing.source_targets(sizes)
    taken = mixing.mix_pieces(sizes, targets).groupBy(F.col("row").alias("of")).agg(F.sum("n_words").alias("taken"))
    targets = targets.withColumnRenamed("source", "gives")
    return (sizes.join(targets, F.col("source").eqNullSafe(F.col("gives"))).join(taken, F.col("row") == F.col("of"), "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "source"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the place and similarity of the best match."""
    return decontamination.find_items(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from four fifths of the labelled ones."""
    docs = _table(spark, tables_dir, "documents")
    found = language_id.identify_languages(docs, language_id.fit_languages(docs.where(~_held_out() & F.col("doc_id").isNotNull())))
    return found.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score", "rejected")


def lines_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the lines that repeat earlier ones, exactly or but for one character, and the digest of what stays."""
    return (line_dedup.remove_repeated_lines(_table(spark, tables_dir, "documents"))
            .select("doc_id", "n_lines", F.size("removed").cast("long").alias("n_removed"), "removed",
                    F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256")))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity score of every document, learnt from four fifths of the labelled ones."""
    docs = _table(spark, tables_dir, "documents")
    labels = _table(spark, tables_dir, "labels").select("doc_id", "toxic").where(~_held_out())
    model = toxicity.fit_toxicity(docs, labels)
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten vectors whose sign codes are nearest to that of every twentieth vector."""
    codes = _table(spark, tables_dir, "embeddings").select("vec_id", code_search.sign_code(F.col("embedding")).alias("code"))
    return code_search.nearest_codes(codes, codes.where("vec_id % 20 = 0"), 10)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the size of its set of 4-word shingles and the first document of its near-duplicate group."""
    return ngram_join.link_documents(_table(spark, tables_dir, "documents"), size=4, percent=85)


def hard_negatives_of_anchors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every fiftieth vector, the rows of other labels that score just below each of its five best matches."""
    rows = _table(spark, tables_dir, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = rows.select("vec_id", label.alias("label"), integer_vector(F.col("embedding"), 256).alias("vector"))
    return hard_negatives.mine_hard_negatives(rows, F.col("vec_id") % 50 == 0)


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight clusters of the embeddings after ten rounds, with their inertia and a digest of each centroid."""
    rows = _table(spark, tables_dir, "embeddings").where(F.size("embedding") == 64)
    rows = rows.select("vec_id", integer_vector(F.col("embedding"), 1024).alias("vector")).where("vector is not null")
    drawn = F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    first = [row.vector for row in rows.orderBy(drawn.asc_nulls_last()).limit(8).collect()]
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ",").cast("binary"), 256)
    return clustering.cluster_vectors(rows, first, rounds=10).select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to web archives, repeated payloads as revisits, and describe each page from the archives."""
    files = warc.write_archives(_table(spark, tables_dir, "pages"), new_work_dir(spark, "archives"))
    number = lambda record_id: F.expr(f"try_cast(regexp_extract({record_id}, '^<urn:page:(-?[0-9]+)>$', 1) as long)")
    return warc.read_archives(files, payloads=False).select(
        number("record_id").alias("page_id"), "payload_bytes", F.regexp_replace("payload_digest", "^sha1:", "").alias("payload_digest"),
        "record_type", number("refers_to").alias("refers_to"))

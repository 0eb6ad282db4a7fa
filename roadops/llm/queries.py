"""The corpus operators applied to whole tables of a folder.

Each function takes (spark, tables_dir), reads ``<tables_dir>/<table>.parquet`` and returns one
row for each document or page.  Texts come back as a digest, so that runs can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadops.llm import (
    centroids, decontamination, language_id, line_dedup, mixing, near_copies, near_duplicates, quality,
    repeated_bytes, repeated_passages, token_counts, url_filter, vector_codes,
)
from roadops.llm.vectors import written
from roadops.sources.tables import read_table

# Action, host and path of each rule; a path may end within a name.
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def text_digest(text: Column) -> Column:
    """SHA-256 of the UTF-8 bytes in lower-case hex; a NULL text counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines each document loses to lines that ten or more documents hold."""
    out = line_dedup.drop_shared_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return out.select("doc_id", "n_lines", "n_dropped", text_digest(F.col("text")).alias("kept_sha256"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix of all sources weighing 1, 2, 3 in turn, each repeated three times at most."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    mixed = mixing.mix_sources(docs, mixing.rotating_weights(docs))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies", "source")


def page_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which rule decides on each page's address."""
    rules = spark.createDataFrame(URL_RULES, "verdict string, host string, path string")
    return url_filter.filter_urls(read_table(spark, tables_dir, "pages").select("page_id", "url"), rules).select(
        "page_id", "host", "path", "rule", "verdict")


def document_tokens(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Tokens of each document under a piece vocabulary, and whether they exceed a 4,096 context."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    counted = token_counts.count_tokens(docs, token_counts.PieceRanks.from_model(path))
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          "n_tokens", (F.col("n_tokens") > 4096).alias("over_limit"))


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by their id, that no model learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's language, learned from the labelled documents that are not held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    samples = language_id.language_samples(docs.where(~held_out(F.col("doc_id"))))
    return language_id.identify_language(docs, samples).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "accepted")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Figures on each document's words and repetitions, and whether it is worth keeping."""
    return quality.judge_quality(read_table(spark, tables_dir, "documents")).select(
        "doc_id", *quality.FIGURES, "base_failed", "kept", "surprise")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return decontamination.find_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near duplicates that each document belongs to, and its number of links."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return near_duplicates.near_duplicates(docs).select("doc_id", "class_id", "n_links", "n_copies")


def repeated_word_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words each document loses to passages that an earlier place already has."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return repeated_passages.drop_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", text_digest(F.col("text")).alias("kept_sha256"))


def repeated_byte_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many bytes each document loses to 50-byte strings of earlier documents."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return repeated_bytes.drop_repeated_bytes(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of each embedding after three rounds over 16 centroids, and how tight the clusters are."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return centroids.cluster_vectors(vectors)


def vector_codes_and_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding as eight bytes, with what that loses for the vector and for all of its label."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding", "label")
    coded, codebooks = vector_codes.compress_vectors(vectors)
    coded, _ = written(coded, "vector-codes")  # read for the labels and for the rows
    labels = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(vector_codes.codebook_digest(codebooks)).alias("codebooks_sha256"), "label")


def near_copy_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The component of nearly equal documents that each one belongs to, and whether it stays."""
    return near_copies.near_copies(read_table(spark, tables_dir, "documents").select("doc_id", "text"))

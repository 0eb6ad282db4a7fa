"""From raw documents to a training mix, in five stages.

Each stage takes (spark, docs, tables_dir) and returns the documents that stay, with the columns
of ``documents``; the last one adds how often each document enters the mix.  ``run`` writes every
stage's result as Parquet in the shared work folder and hands it to the next one, so a lost
executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadops.llm import decontamination, language_id, line_dedup, mixing, near_duplicates
from roadops.session import work_path
from roadops.sources.tables import read_table


def readable_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language shows; the labelled ones teach it."""
    told = language_id.identify_language(docs, language_id.language_samples(docs))
    return told.where("accepted").select(*docs.columns)


def unshared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that ten or more of them hold."""
    out = line_dedup.drop_shared_lines(docs)
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.keep_one(docs).select(*docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.drop_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def weighted_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """How often each document enters a mix in which sources weigh 1, 2, 3 in turn."""
    return mixing.mix_sources(docs, mixing.rotating_weights(docs))


STAGES = [
    ("language", readable_language),
    ("lines", unshared_lines),
    ("near duplicates", one_of_each),
    ("benchmark", without_benchmark),
    ("mix", weighted_mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages, one after the other, over the documents of a folder."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        path = work_path(spark, "corpus")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

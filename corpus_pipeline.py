"""Turn raw documents into a training mix, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns documents with the same columns. Its
result is written as a Parquet table and read back as the input of the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchdown.llm import decontaminate, language, line_dedup, mixing, shingle_join
from touchdown.session import materialize


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts without letters; fill in missing languages.

    However low, a score drops no text: short texts have few n-grams, and clean ones may have none
    that is usual. A missing language stays missing if no n-gram speaks for any.
    """
    model = language.fit_languages(docs)
    scored = language.with_language(docs, model, language="_lang", score="_score")
    kept = scored.where(F.col("_lang") != language.UNKNOWN)
    return kept.withColumn("lang", F.coalesce("lang", F.when(F.col("_score") > 0, F.col("_lang")))).select(docs.columns)


def own_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep every line that documents share in one of them only."""
    return line_dedup.drop_shared_lines(docs).withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return shingle_join.drop_near_duplicates(docs)


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target shares."""
    return mixing.mix_documents(docs)


STAGES = [
    ("language", known_languages),
    ("lines", own_lines),
    ("near duplicates", distinct_texts),
    ("benchmark passages", free_of_benchmarks),
    ("source mix", mixed_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training mix of the table ``documents``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs

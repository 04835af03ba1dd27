"""Corpus jobs over the tables ``documents``, ``pages``, ``benchmark``, ``labels`` and ``embeddings``.

Each job takes ``(spark, data_dir)``, applies one operator to its whole table with production
settings, and returns a narrow result: ids, counts and digests instead of texts.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchdown.llm import (
    decontaminate, exact_dedup, html_text, language, license_scan, line_dedup, mixing, pii, shingle_join, token_files, toxicity, vector_codes, whitening,
)
from touchdown.session import require_checkpoint_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines dropped from each document because another one holds them, and a digest of what stays."""
    out = line_dedup.drop_shared_lines(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return out.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, the one that stays of all with the same text."""
    out = exact_dedup.exact_copies(spark, f"{data_dir}/documents.parquet")
    return out.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix with source targets takes from each document."""
    chosen = mixing.choose_copies(_table(spark, data_dir, "documents"))
    return chosen.withColumn("_row", F.explode(F.sequence(F.lit(1), F.col("n_rows").cast("int")))).select(
        F.col("doc").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of shingles and near-duplicate component of each document."""
    out = shingle_join.near_duplicates(_table(spark, data_dir, "documents"))
    return out.select(F.col("id").alias("doc_id"), "n_shingles", "component_id")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages found in documents: one row per document and item."""
    out = decontaminate.find_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return out.select(F.col("id").alias("doc_id"), F.col("item").alias("item_id"), "start", "end", "edits")


def _held_out() -> Column:
    """Rows that no model may learn from: one in three by a hash of the id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each document."""
    docs = _table(spark, data_dir, "documents")
    model = language.fit_languages(docs.where(~_held_out()))
    return language.with_language(docs.select("doc_id", "text"), model).select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")


def licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and labels of each document."""
    return license_scan.scan_licenses(_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of each document."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    languages = language.fit_languages(docs.where(~_held_out()))
    return toxicity.score_corpus(docs, _table(spark, data_dir, "labels").where(~_held_out()), languages).select(
        F.col("id").alias("doc_id"), F.expr("crc32(cast(cast(id as string) as binary)) % 3 = 1").alias("held_out"), "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and places of personal data in each document."""
    found = pii.find_personal_data(_table(spark, data_dir, "documents"))

    def listed(spans: Column, kind: Column) -> Column:
        return F.transform(spans, lambda x: F.concat_ws(":", kind if kind is not None else x["kind"], x["start"], x["end"]))

    certain = F.concat(*[listed(F.col(kind), F.lit(kind)) for kind in pii.KINDS])
    added = listed(F.array_sort("added"), None)
    return found.select(
        F.col("id").alias("doc_id"), *[F.size(kind).cast("bigint").alias(f"n_{kind}") for kind in pii.KINDS],
        F.sha2(F.array_join(certain, ","), 256).alias("base_sha256"), F.array_join(F.concat(certain, added), ",").alias("spans"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of each web page."""
    return html_text.extract_text(_table(spark, data_dir, "pages").select("page_id", "url", "html")).withColumn("n_chars", F.length("text").cast("bigint"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitened components of each embedding vector: one row per vector and component.

    ``deviation`` is null where it exceeds a 64-bit integer.
    """
    out, model = whitening.whiten(_table(spark, data_dir, "embeddings"))
    explained = F.array(*[F.lit(float(v)) for v in model.explained] if model else []).cast("array<double>")
    return out.select(F.col("id").alias("vec_id"), F.expr("try_cast(deviation as bigint)").alias("deviation"), F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n if model else 0).cast("bigint").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("place")).alias("explained"), F.lit(model.identity_error if model else 0.0).alias("identity_error"))


def vector_codes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Short code and error of each embedding vector, with a digest of the codebooks."""
    coded, books = vector_codes.compress(_table(spark, data_dir, "embeddings"))
    digest = F.sha2(F.lit(",".join(map(str, books.ravel().tolist()))), 256)
    return vector_codes.error_by_label(coded).select(
        F.col("id").alias("vec_id"), F.lower(F.hex("code")).alias("code"), "error", "label_error", digest.alias("codebooks_sha256"))


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, number and checksum of each document's token ids, as read back from the token files.

    The vocabulary file is taken from the folder that ``TOKENIZER_DIR`` names.
    """
    path = f"{require_checkpoint_dir(spark).rstrip('/')}/tokens/{uuid.uuid4().hex}"
    token_files.write_tokens(_table(spark, data_dir, "documents"), path, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    return token_files.read_tokens(spark, path).select(F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))

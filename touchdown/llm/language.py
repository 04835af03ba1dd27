"""Predict the language of a text from n-gram filters of all languages at once.

A Bloom filter per language holds the byte n-grams that are usual in it. The filters are
bit-sliced: one table of 64-bit masks, in which bit ``l`` of a slot belongs to language ``l``, so
one lookup answers for all languages. For a text, the masks of all its n-grams are counted per
language, the counts are corrected for the filter's false positives, and the largest wins.

The model is fitted on at most about ``SAMPLE`` labelled texts per language, chosen by a hash of
the text; texts of rare languages are all used. N-grams are counted on the executors; only filter
slots reach the driver, at most ``2**SLOT_BITS``.

Null texts and texts without a letter are ``und`` with score 0. Ties go to the first language.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType

from touchdown.llm.wordhash import LOWER, mix, text_slices

N = 4
SLOT_BITS = 20
HASHES = 2
SAMPLE = 2000
USUAL = 0.02        # share of a language's texts that must hold an n-gram
UNKNOWN = "und"

_ASCII_LETTER = np.zeros(256, bool)
_ASCII_LETTER[65:91] = _ASCII_LETTER[97:123] = True


class LanguageFilters(NamedTuple):
    languages: list[str]
    masks: np.ndarray       # one row of slots for every 64 languages
    false_rate: np.ndarray  # chance that a language's filter holds an arbitrary n-gram


def ngrams(data: np.ndarray) -> np.ndarray:
    """The ``N`` bytes from each position on, as one number."""
    data = np.ascontiguousarray(data)
    return np.ndarray((len(data) - N + 1,), np.dtype("<u4"), data, strides=(1,)).copy() if len(data) >= N else np.zeros(0, np.uint32)


def slots(grams: np.ndarray) -> list[np.ndarray]:
    """Independent filter slots of each n-gram, from one hash."""
    hashed = mix(grams.astype(np.uint64) + np.uint64(1))
    return [((hashed >> np.uint64(64 - SLOT_BITS * (k + 1))) & np.uint64((1 << SLOT_BITS) - 1)).astype(np.int32) for k in range(HASHES)]


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of texts per language and n-gram, for one task."""
    found: dict[str, list[np.ndarray]] = {}
    for batch in batches:
        languages = batch.column(0).to_pylist()
        for first, end, data, offsets in text_slices(batch.column(1)):
            data = LOWER[data]
            for row in range(end - first):
                found.setdefault(languages[first + row], []).append(np.unique(ngrams(data[offsets[row]:offsets[row + 1]])))
    for language, parts in found.items():
        grams, counts = np.unique(np.concatenate(parts), return_counts=True)
        yield pa.RecordBatch.from_arrays([
            pa.array([language], pa.string()), pa.array([grams.astype(np.int64)], pa.list_(pa.int64())), pa.array([counts.astype(np.int64)], pa.list_(pa.int64()))],
            ["lang", "grams", "counts"])


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", sample: int = SAMPLE) -> LanguageFilters:
    """Fit the filters on rows of ``labelled`` with text and language."""
    known = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where("lang is not null and text is not null")
    sizes = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageFilters([], np.zeros((0, 1 << SLOT_BITS), np.uint64), np.zeros(0))
    share = F.create_map(*[F.lit(x) for name in languages for x in (name, min(1.0, sample / sizes[name]))])
    chosen = known.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < F.element_at(share, F.col("lang")) * (1 << 20))
    n_texts = {r["lang"]: r["n"] for r in chosen.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    least = F.create_map(*[F.lit(x) for name in languages for x in (name, USUAL * n_texts.get(name, 0))])
    number = F.create_map(*[F.lit(x) for k, name in enumerate(languages) for x in (name, k)])
    usual = (
        chosen.mapInArrow(_gram_counts, "lang string, grams array<bigint>, counts array<bigint>")
        .select("lang", F.explode(F.arrays_zip("grams", "counts")).alias("g")).groupBy("lang", F.col("g.grams").alias("gram")).agg(F.sum("g.counts").alias("n"))
        .where(F.col("n") >= F.element_at(least, F.col("lang"))).select(F.element_at(number, F.col("lang")).alias("language"), "gram"))

    def to_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own in slots(batch.column(1).to_numpy()):
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(own, pa.int32())], ["language", "slot"])

    rows = usual.mapInArrow(to_slots, "language int, slot int").groupBy("slot", F.expr("language div 64").cast("int").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, language % 64)")).alias("mask")).toPandas()
    masks = np.zeros((-(-len(languages) // 64), 1 << SLOT_BITS), np.uint64)
    masks[rows["word"].to_numpy(), rows["slot"].to_numpy()] = rows["mask"].to_numpy(np.int64).view(np.uint64)
    filled = [float(((masks[k // 64] >> np.uint64(k % 64)) & np.uint64(1)).mean()) for k in range(len(languages))]
    return LanguageFilters(languages, masks, np.array(filled) ** HASHES)


def language_scores(model: LanguageFilters, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Corrected share of each text's n-grams in each language's filter; one row per text."""
    grams = ngrams(LOWER[data])
    begins, ends = np.minimum(offsets[:-1], len(grams)), np.clip(offsets[1:] - N + 1, 0, len(grams))
    ends = np.maximum(begins, ends)
    own = slots(grams)
    out = np.zeros((len(offsets) - 1, len(model.languages)))
    for word, table in enumerate(model.masks):
        held = table[own[0]]
        for more in own[1:]:
            held &= table[more]
        for k in range(64 * word, min(64 * word + 64, len(model.languages))):
            bits = np.concatenate(([0], np.cumsum((held >> np.uint64(k % 64)).astype(np.uint8) & 1, dtype=np.int32)))
            out[:, k] = (bits[ends] - bits[begins]) / np.maximum(1, ends - begins)
    return np.clip((out - model.false_rate) / (1 - model.false_rate), 0, 1)


def predict(model: LanguageFilters, column: pa.Array) -> tuple[list[str], np.ndarray]:
    """Language and score of every text."""
    names, best = [], []
    for _, _, data, offsets in text_slices(column):
        scores = language_scores(model, data, offsets)
        letters = np.concatenate(([0], np.cumsum(_ASCII_LETTER[data], dtype=np.int64)))[offsets]
        for row, some in enumerate(np.diff(letters) > 0):
            if not some:
                some = any(c.isalpha() for c in data[offsets[row]:offsets[row + 1]].tobytes().decode("utf-8", "replace"))
            if not some or not model.languages:
                names.append(UNKNOWN)
                best.append(0.0)
            else:
                top = int(scores[row].argmax())
                names.append(model.languages[top])
                best.append(float(scores[row, top]))
    return names, np.array(best)


def with_language(docs: DataFrame, model: LanguageFilters, text: str = "text", language: str = "lang_pred", score: str = "score") -> DataFrame:
    """``docs`` with two more columns: predicted language and its score from 0 to 1."""
    at = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = predict(model, batch.column(at))
            yield batch.append_column(language, pa.array(names, pa.string())).append_column(score, pa.array(scores, pa.float64()))

    return docs.mapInArrow(run, StructType([*docs.schema, *StructType().add(language, StringType()).add(score, DoubleType())]))

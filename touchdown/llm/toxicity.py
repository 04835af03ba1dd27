"""Score the toxicity of texts with a small convolutional network, trained here in numpy.

Each word has an embedding, the sum of those of two hash buckets: the whole word and its first
``STEM`` bytes, so inflected forms share what was learned. Filters one, two and three words wide run
over the text, the strongest response of each filter is kept (max pooling), and a logistic layer
gives a probability. One dimension starts as the log-odds of the bucket in the training texts;
everything is then trained by gradient descent.

Thresholds are calibrated by language on all labelled texts kept out of training, at least a third.
Only histograms of their scores reach the driver. The language is predicted from the text. A language with fewer than ``LEAST_TOXIC`` toxic texts among them
has the threshold of all languages together. Scores are stretched so that every language's threshold lies at ``THRESHOLD`` (0.7).

The network is trained on at most about ``SAMPLE`` labelled texts, chosen by a hash, and reads them
whole. Copies of a text reach the driver as one row with their number, and the text is trained that
many times, or in proportion if copies would exceed the sample. Texts without words, empty or
null, get the score of a text in which no filter responds.

:func:`score_corpus` scores a corpus whose labels lie in a table of their own. Every text is scored once,
where it is read; only scores are joined with the labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchdown.llm.language import LanguageFilters, predict
from touchdown.llm.wordhash import ALNUM, LOWER, span_hashes, text_slices, word_bounds
from touchdown.session import materialize

BUCKETS = 1 << 16
DIMENSIONS = 8
WIDTHS = (1, 2, 3)
FILTERS = 8
STEM = 5
SAMPLE = 12_000
THRESHOLD = 0.7
LEAST_TOXIC = 10
BINS = 100          # of the score histograms, for each unit of log-odds
EPOCHS = 4


class ToxicityModel(NamedTuple):
    """``table``: response of every filter position to every bucket; then the output layer and thresholds."""
    table: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: float
    languages: LanguageFilters
    thresholds: dict[str, float]


def word_buckets(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Two buckets for each word of a slice of texts, and where each text's words begin."""
    for first, end, data, offsets in text_slices(column):
        data = LOWER[data]
        starts, ends, rows = word_bounds(data, offsets, ALNUM)
        whole = span_hashes(data, starts, ends) & np.uint64(BUCKETS // 2 - 1)
        stem = span_hashes(data, starts, np.minimum(ends, starts + STEM)) & np.uint64(BUCKETS // 2 - 1)
        yield np.stack([whole, stem + np.uint64(BUCKETS // 2)], 1).astype(np.int32), np.searchsorted(rows, np.arange(end - first + 1))


def _columns() -> list[tuple[int, int]]:
    """Width and position of each block of filter columns."""
    return [(width, k) for width in WIDTHS for k in range(width)]


def pooled(table: np.ndarray, buckets: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Strongest response of every filter in every text, at least 0."""
    out = np.zeros((len(at) - 1, FILTERS * len(WIDTHS)), np.float32)
    full = np.flatnonzero(np.diff(at) > 0)
    if not len(full):
        return out
    response = table[buckets[:, 0]] + table[buckets[:, 1]]
    rows = np.repeat(np.arange(len(at) - 1), np.diff(at))
    column = 0
    for i, width in enumerate(WIDTHS):
        total = response[:, column * FILTERS:(column + 1) * FILTERS].copy()
        for k in range(1, width):
            part = response[k:, (column + k) * FILTERS:(column + k + 1) * FILTERS]
            total[:len(part)] += part * (rows[k:] == rows[:len(part)])[:, None]
        out[full, i * FILTERS:(i + 1) * FILTERS] = np.maximum.reduceat(total, at[full], axis=0)
        column += width
    return out


def _probability(model_output: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(model_output, -30, 30)))


def train(texts: list[tuple[np.ndarray, int]], seed: int = 7) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Fit the network on (buckets of the words, label) pairs; returns table, bias, weights and offset."""
    rng = np.random.default_rng(seed)
    labels = np.array([y for _, y in texts], float)
    share = np.clip(labels.mean(), 0.01, 0.99) if len(labels) else 0.5
    seen = np.zeros((2, BUCKETS))
    for buckets, y in texts:
        seen[y, np.unique(buckets)] += 1
    odds = np.log((seen[1] + share) / (max(1, labels.sum()) + 1)) - np.log((seen[0] + 1 - share) / (max(1, (1 - labels).sum()) + 1))
    embedding = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    embedding[:, 0] = np.where(seen.sum(0) >= 5, odds, 0)
    blocks = _columns()
    kernel = rng.normal(0, 0.1, (DIMENSIONS, FILTERS * len(blocks))).astype(np.float32)
    kernel[0] = np.concatenate([np.full(FILTERS, 1 / width) for width, _ in blocks]) * rng.uniform(0.5, 1.0, FILTERS * len(blocks))
    bias = np.full(FILTERS * len(WIDTHS), -1.0, np.float32)
    weights = np.full(FILTERS * len(WIDTHS), 2 / (FILTERS * len(WIDTHS)), np.float32)
    offset = float(np.log(share / (1 - share))) - 1
    first_block = np.cumsum([0, *WIDTHS])
    for epoch in range(EPOCHS):
        rate = 0.05 / (1 + epoch)
        for i in rng.permutation(len(texts)):
            buckets, y = texts[i]
            if not len(buckets):
                continue
            words = embedding[buckets[:, 0]] + embedding[buckets[:, 1]]
            response = words @ kernel
            best, hidden = [], np.zeros(len(bias), np.float32)
            for w, width in enumerate(WIDTHS):
                block = first_block[w]
                total = response[:, block * FILTERS:(block + 1) * FILTERS].copy()
                for k in range(1, width):
                    total[:len(total) - k] += response[k:, (block + k) * FILTERS:(block + k + 1) * FILTERS]
                at = total.argmax(0)
                best.append(at)
                hidden[w * FILTERS:(w + 1) * FILTERS] = total[at, np.arange(FILTERS)]
            active = np.maximum(hidden + bias, 0)
            error = float(_probability(active @ weights + offset) - y)
            back = error * weights * (hidden + bias > 0)
            weights -= rate * error * active / 4
            offset -= rate * error
            bias -= rate * back
            for w, width in enumerate(WIDTHS):
                own = back[w * FILTERS:(w + 1) * FILTERS]
                for k in range(width):
                    at = best[w] + k
                    inside = (at < len(words)) & (own != 0)
                    if inside.any():
                        columns = (first_block[w] + k) * FILTERS + np.flatnonzero(inside)
                        gradient = own[inside][:, None] * kernel[:, columns].T
                        kernel[:, columns] -= rate * 0.1 * (own[inside] * words[at[inside]].T)
                        np.subtract.at(embedding, buckets[at[inside], 0], rate * gradient)
                        np.subtract.at(embedding, buckets[at[inside], 1], rate * gradient)
    return embedding @ kernel, bias, weights, offset


def _raw_scores(model: ToxicityModel, column: pa.Array) -> np.ndarray:
    parts = [np.maximum(pooled(model.table, buckets, at) + model.bias, 0) @ model.weights for buckets, at in word_buckets(column)]
    return _probability((np.concatenate(parts) if parts else np.zeros(0)) + model.offset)


def _best_threshold(bins: np.ndarray, toxic: np.ndarray, rows: np.ndarray) -> float:
    """Threshold with the best F1 for a histogram, halfway to the next lower bin that holds a score."""
    order = np.argsort(-bins)
    ranked, hits = bins[order], np.cumsum(toxic[order])
    at = int((2 * hits / (np.cumsum(rows[order]) + toxic.sum())).argmax())
    low = _probability(ranked[at] / BINS)
    below = _probability((ranked[at + 1] + 1) / BINS) if at + 1 < len(ranked) else 0.0
    return float(np.clip((low + below) / 2, 1e-6, 1 - 1e-6))


def _thresholds(scored: DataFrame) -> dict[str, float]:
    """Best threshold of each language, and of all rows as ``""``, on rows (lang, raw, label) that trained nothing."""
    raw = F.greatest(F.least("raw", F.lit(1 - 1e-7)), F.lit(1e-7))
    counts = scored.groupBy("lang", F.floor(BINS * F.ln(raw / (1 - raw))).alias("bin")).agg(      # equally wide in log-odds
        F.sum("label").alias("toxic"), F.count(F.lit(1)).alias("rows")).toPandas()
    every = counts.groupby("bin", as_index=False)[["toxic", "rows"]].sum()
    parts = {"": every} | {name: own for name, own in counts.groupby("lang") if own["toxic"].sum() >= LEAST_TOXIC}
    return {"": THRESHOLD} | {name: _best_threshold(*(own[c].to_numpy() for c in ("bin", "toxic", "rows"))) for name, own in parts.items() if own["toxic"].sum()}


def _sampled(key: str, sample: int, rows: int) -> Column:
    """True for about ``sample`` of the rows, two thirds at most, by a hash of ``key``."""
    return F.pmod(F.xxhash64(key), F.lit(1 << 20)) < min(2 / 3, sample / max(1, rows)) * (1 << 20)


def fit_network(rows: DataFrame, languages: LanguageFilters, sample: int = SAMPLE) -> tuple[ToxicityModel, list[int]]:
    """A network without thresholds, trained on ``text`` and ``label`` of all ``rows``, and the hashes of their texts."""
    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [own[a:b].tobytes() for own, at in word_buckets(batch.column(0)) for a, b in zip(at[:-1], at[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), *batch.columns[1:]], ["words", "label", "place", "copies"])

    found = (
        rows.groupBy(F.xxhash64("text").alias("place"), "label").agg(F.first("text").alias("text"), F.count(F.lit(1)).alias("copies"))
        .select("text", "label", "place", "copies").mapInArrow(prepare, "words binary, label int, place bigint, copies bigint").orderBy("place", "label").toPandas())
    times = np.maximum(1, np.round(found["copies"] * min(1, sample / max(1, found["copies"].sum())))).astype(int)
    texts = [one for w, y, n in zip(found["words"], found["label"], times) for one in [(np.frombuffer(w, np.int32).reshape(-1, 2), int(y))] * n]
    return ToxicityModel(*train(texts), languages, {}), found["place"].tolist()


def fit_toxicity(labelled: DataFrame, languages: LanguageFilters, text: str = "text", label: str = "toxic", sample: int = SAMPLE) -> ToxicityModel:
    """Fit on rows of ``labelled``: a sample trains the network, all others calibrate the thresholds."""
    known = labelled.where(F.col(label).isNotNull() & F.col(text).isNotNull()).select(F.col(text).alias("text"), F.col(label).cast("int").alias("label"))
    chosen = _sampled("text", sample, known.count())
    model, _ = fit_network(known.where(chosen), languages, sample)
    return model._replace(thresholds=_thresholds(_scored(known.where(~chosen), model, "label", "text").withColumnRenamed("id", "label")))


def _scored(docs: DataFrame, model: ToxicityModel, doc_id: str, text: str) -> DataFrame:
    """``id``, predicted language, uncalibrated score and text hash of every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, _ = predict(model.languages, batch.column(1))
            raw = _raw_scores(model, batch.column(1)).astype(float)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(raw), batch.column(2)], ["id", "lang", "raw", "place"])

    return docs.select(doc_id, text, F.xxhash64(text)).mapInArrow(run, f"id {dict(docs.dtypes)[doc_id]}, lang string, raw double, place bigint")


def _calibrated(scored: DataFrame, thresholds: dict[str, float]) -> DataFrame:
    """Scores stretched so that the threshold of each row's language lies at ``THRESHOLD``."""
    limits = F.create_map(*[F.lit(v) for pair in thresholds.items() for v in pair])
    limit, raw = F.coalesce(F.try_element_at(limits, F.col("lang")), F.lit(thresholds[""])), F.col("raw")
    score = F.when(raw < limit, THRESHOLD * raw / limit).otherwise(THRESHOLD + (1 - THRESHOLD) * (raw - limit) / (1 - limit))
    return scored.select("id", score.alias("score"))


def score_toxicity(docs: DataFrame, model: ToxicityModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id`` and ``score`` from 0 to 1 for every row; toxic from ``THRESHOLD`` on."""
    return _calibrated(_scored(docs, model, doc_id, text), model.thresholds)


def score_corpus(docs: DataFrame, labels: DataFrame, languages: LanguageFilters, doc_id: str = "doc_id", text: str = "text",
                 label: str = "toxic", sample: int = SAMPLE) -> DataFrame:
    """Fit on ``labels`` (``doc_id`` and ``label``) and score all ``docs``, as :func:`score_toxicity` does.

    The labels of the sample are broadcast, about ``sample`` rows at most, so only its texts leave
    the place where they are read. Texts equal to a trained one calibrate nothing. Null texts and ids and
    labels without a document are not learned from.
    """
    known = materialize(labels.where(F.col(label).isNotNull()).select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label")).distinct())
    drawn = F.broadcast(known.where(_sampled("id", sample, known.count())))
    texts = docs.where(F.col(text).isNotNull()).select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(drawn, "id")
    model, trained = fit_network(texts.select("text", "label"), languages, sample)
    scored = materialize(_scored(docs, model, doc_id, text))
    places = docs.sparkSession.createDataFrame([(p,) for p in trained], "place bigint")
    nothing = F.xxhash64(F.lit(None).cast("string"))
    kept_out = scored.where(F.col("place") != nothing).join(F.broadcast(places), "place", "left_anti").join(known, "id")
    return _calibrated(scored, _thresholds(kept_out))

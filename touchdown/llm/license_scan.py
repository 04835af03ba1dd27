"""Find licence texts in documents through a positional index of rare words.

Each template has mandatory key phrases and, for longer licences, a body. Every phrase is indexed
under its rarest word, by inverse document frequency over the whole corpus. Where a document has
that word, the positions of the phrase's other words must agree; this finds every place of every
phrase. A template with a body also needs most of its body words at about their relative positions.

Words are runs of ASCII letters and digits and of all non-ASCII characters; A-Z count as lower
case. Null texts have no words. Phrases do not cross documents.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from touchdown.llm.wordhash import ALNUM, LOWER, span_hashes, text_hash, text_slices, word_bounds

#: Phrases that decide a label by themselves.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Label, mandatory phrases, and the opening words of the licence or its notice.
TEMPLATES = (
    ("cc-by-nc", ("cc by nc",), ""),
    ("cc-by-sa", ("cc by sa",), ""),
    ("cc-by-nd", ("cc by nd",), ""),
    ("cc0", ("cc0 1 0",), ""),
    ("creative-commons", ("creative commons attribution",), ""),
    ("lgpl", ("lesser general public license",), ""),
    ("agpl", ("affero general public license",), ""),
    ("mpl-2.0", ("mozilla public license",), "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("apache-2.0", ("apache license version 2 0",), "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license"),
    ("mit", ("permission is hereby granted free of charge",), "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("mit", ("mit license",), ""),
    ("isc", ("permission to use copy modify and or distribute this software",), "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd", ("redistribution and use in source and binary forms",), "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("unlicense", ("released into the public domain",), "this is free and unencumbered software released into the public domain"),
)
COVERAGE = 0.7
DRIFT = 3


class Phrase(NamedTuple):
    words: np.ndarray
    anchor: int


def _hashes(phrase: str) -> np.ndarray:
    return np.array([text_hash(w) for w in phrase.split()], np.uint64)


def _words(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """First row, end row, word hashes of a slice of texts, and where each text's words begin."""
    for first, end, data, offsets in text_slices(column):
        data = LOWER[data]
        starts, ends, rows = word_bounds(data, offsets, ALNUM)
        yield first, end, span_hashes(data, starts, ends), np.searchsorted(rows, np.arange(end - first + 1))


def document_frequency(texts: DataFrame, words: Sequence[str]) -> dict[str, int]:
    """Number of texts that hold each of ``words``; counted over all of them."""
    ordered = sorted(set(words), key=text_hash)
    hashes = np.array([text_hash(w) for w in ordered], np.uint64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(hashes), np.int64)
        for batch in batches:
            for first, end, found, at in _words(batch.column(0)):
                place = np.minimum(np.searchsorted(hashes, found), len(hashes) - 1)
                hit = np.flatnonzero(hashes[place] == found)
                rows = np.searchsorted(at, hit, "right") - 1
                totals += np.bincount(np.unique(rows * len(hashes) + place[hit]) % len(hashes), minlength=len(hashes))
        yield pa.RecordBatch.from_arrays([pa.array(range(len(hashes)), pa.int32()), pa.array(totals)], ["word", "n"])

    rows = texts.mapInArrow(count, "word int, n bigint").groupBy("word").sum("n").collect()
    return dict.fromkeys(ordered, 0) | {ordered[word]: n for word, n in rows}


def _places(phrase: Phrase, hashes: np.ndarray, rows: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Starts of all places where the phrase's words stand one after another in one text."""
    starts = anchors - phrase.anchor
    starts = starts[(starts >= 0) & (starts + len(phrase.words) <= len(hashes))]
    for k, word in enumerate(phrase.words):
        starts = starts[hashes[starts + k] == word]
    return starts[rows[starts] == rows[starts + len(phrase.words) - 1]]


def _coverage(body: np.ndarray, hashes: np.ndarray, start: int) -> float:
    """Share of the body's words found within ``DRIFT`` of their place."""
    found = np.zeros(len(body), bool)
    for shift in range(-DRIFT, DRIFT + 1):
        at = start + shift + np.arange(len(body))
        inside = (at >= 0) & (at < len(hashes))
        found[inside] |= hashes[at[inside]] == body[inside]
    return float(found.mean())


def scan_licenses(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  phrases: dict[str, str] = PHRASES, templates: Sequence[tuple[str, Sequence[str], str]] = TEMPLATES) -> DataFrame:
    """One row per document: ``id``, ``n_words``, places and labels.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` describe the places of
    ``phrases``; ``labels`` adds those of ``templates``; ``score`` is the best coverage of any
    template or phrase found, else 0.
    """
    every = [*phrases, *(p for _, keys, _ in templates for p in keys)]
    common = document_frequency(docs.select(text), " ".join(every).split())

    def indexed(phrase: str) -> Phrase:
        words = phrase.split()
        return Phrase(_hashes(phrase), min(range(len(words)), key=lambda k: common[words[k]]))

    base = [(indexed(p), label) for p, label in phrases.items()]
    index = [(label, [indexed(p) for p in keys], keys[0], body, _hashes(body)) for label, keys, body in templates]
    offsets = [len(body[:body.find(key)].split()) if body else 0 for _, _, key, body, _ in index]
    rare = np.unique(np.array([p.words[p.anchor] for p in [*(p for p, _ in base), *(p for _, keys, *_ in index for p in keys)]], np.uint64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            words, places = np.zeros(n, np.int64), np.zeros(n, np.int64)
            first, last = np.full(n, np.iinfo(np.int64).max), np.full(n, -1)
            base_labels: dict[int, set[str]] = {}
            labels: dict[int, set[str]] = {}
            score = np.zeros(n)
            for begin, end, hashes, at in _words(batch.column(1)):
                words[begin:end] = np.diff(at)
                rows = np.repeat(np.arange(end - begin), np.diff(at))
                slot = np.minimum(np.searchsorted(rare, hashes), len(rare) - 1)
                hits = np.flatnonzero(rare[slot] == hashes)
                for phrase, label in base:
                    starts = _places(phrase, hashes, rows, hits[hashes[hits] == phrase.words[phrase.anchor]])
                    own = rows[starts] + begin
                    np.add.at(places, own, 1)
                    np.minimum.at(first, own, starts - at[rows[starts]])
                    np.maximum.at(last, own, starts - at[rows[starts]])
                    score[own] = 1.0
                    for row in np.unique(own).tolist():
                        base_labels.setdefault(row, set()).add(label)
                for (label, keys, _, _, body), offset in zip(index, offsets):
                    found = [_places(p, hashes, rows, hits[hashes[hits] == p.words[p.anchor]]) for p in keys]
                    for start in found[0].tolist():
                        row = int(rows[start])
                        cover = _coverage(body, hashes[at[row]:at[row + 1]], start - int(at[row]) - offset) if len(body) else 1.0
                        if cover >= COVERAGE and all((rows[f] == row).any() for f in found[1:]):
                            labels.setdefault(row + begin, set()).add(label)
                            score[row + begin] = max(score[row + begin], cover)
            none = places == 0
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(words), pa.array(places), pa.array(first, mask=none), pa.array(last, pa.int64(), mask=none),
                pa.array([",".join(sorted(base_labels.get(r, ()))) for r in range(n)], pa.string()),
                pa.array([",".join(sorted(base_labels.get(r, set()) | labels.get(r, set()))) for r in range(n)], pa.string()), pa.array(score)],
                ["id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])

    kind = dict(docs.dtypes)[doc_id]
    return docs.select(doc_id, text).mapInArrow(
        run, f"id {kind}, n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string, score double")

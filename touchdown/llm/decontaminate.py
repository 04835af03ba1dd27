"""Find benchmark passages in documents, also when they were slightly edited.

Benchmark items are cut into overlapping segments of at most ``SEGMENT`` bytes, one from every
``STEP`` bytes on. A document contains a segment if some region differs from it by at most
``BUDGET`` of its length in edits (inserted, deleted or changed bytes). Letter case A-Z and the
kind and amount of white space do not count. So every quote of ``SHORTEST_QUOTE`` bytes of an item
is found, wherever in the item it starts; of items shorter than a segment, only the whole.

The search follows the q-gram lemma: a region within ``k`` edits of a segment of length ``m``
shares at least ``m - q + 1 - k q`` of its q-grams, and these lie on diagonals (document position
minus item position) at most ``k`` apart. Shared q-grams are counted in half-overlapping
bands of diagonals ``2 k`` wide; bands that reach the bound are verified by an alignment that
stays within the band. Only items are indexed; a first count, in half-overlapping stretches of an
item, leaves few q-grams to be counted for each of their segments.

Documents are never shuffled or collected. The benchmark is read in blocks of ``BLOCK`` bytes;
each block is indexed and sent to all tasks, so any number of items works, one pass each. Common
q-grams stand at very many places of a block. Therefore a task counts at most ``PAIRS`` pairs of
places at a time: it halves the stretch of text, with an overlap as long as a match, and then the
items, until the pairs are few enough.

Null texts contain nothing. Short segments allow fewer edits, so that a match shares at least
``LEAST_SHARED`` q-grams or, without edits, all of them. What allows no edits must stand as whole
words: "New York" is not in "New Yorkshire". Items with fewer than ``Q`` bytes are looked up at the
beginning of each word. Such short items may be everyday words, so :func:`drop_contaminated` has a
least length for items that cost a document its place.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchdown.llm.wordhash import ALNUM, LOWER, SPACED, mix, text_slices
from touchdown.session import materialize

Q = 8
SEGMENT = 120
STEP = 15
SHORTEST_QUOTE = SEGMENT + STEP - 1
BUDGET = 0.1
LEAST_SHARED = 16
BLOCK = 8 << 20
PAIRS = 1 << 20
LEAST_BYTES = 32
_TABLE_BITS = 22


class Items(NamedTuple):
    """One block of benchmark items, and an index of their q-grams."""
    ids: list[int | None]
    texts: list[bytes]
    length: np.ndarray      # of an item's segments
    edits: np.ndarray       # budget of each of them
    first: np.ndarray       # number of the item's first segment, and of all segments at the end
    grams: np.ndarray       # distinct q-grams, sorted
    owned: np.ndarray       # of each occurrence: number of its gram, times the number of items, plus its item; sorted
    place: np.ndarray       # position of each occurrence in its item
    short: np.ndarray       # items under Q bytes as numbers, sorted; their ids follow those of the others


def normalised(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased bytes with runs of white space as one space; kept positions; row offsets."""
    solid = SPACED[data]
    kept = solid.copy()
    kept[1:] |= solid[:-1]
    firsts = offsets[:-1][offsets[:-1] < offsets[1:]]
    kept[firsts] = solid[firsts]
    at = np.flatnonzero(kept)
    out = LOWER[data[at]]
    out[~solid[at]] = 0x20
    return out, at, np.searchsorted(at, offsets)


def qgrams(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one number."""
    data = np.ascontiguousarray(data)
    return np.ndarray((max(0, len(data) - Q + 1),), np.dtype("<u8"), data, strides=(1,)).copy() if len(data) >= Q else np.zeros(0, np.uint64)


def index_items(items: list[tuple[int | None, str]]) -> Items:
    ids, texts, grams, short = [], [], [], []
    for item, text in items:
        raw = np.frombuffer((text or "").strip().encode(), np.uint8)
        data = normalised(raw, np.array([0, len(raw)]))[0]
        if len(data) >= Q:
            ids.append(item)
            texts.append(data.tobytes())
            grams.append(qgrams(data))
        elif len(data):
            short.append((int.from_bytes(data.tobytes(), "little"), item))
    short.sort(key=lambda s: s[0])
    sizes = np.array([len(t) for t in texts], np.int64)
    length = np.minimum(sizes, SEGMENT)
    edits = np.minimum((length * BUDGET).astype(np.int64), np.maximum(0, length - Q + 1 - LEAST_SHARED) // Q)
    first = np.concatenate(([0], np.cumsum(-(-(sizes - length) // STEP) + 1)))
    every = np.concatenate([np.zeros(0, np.uint64), *grams])
    order = np.argsort(every, kind="stable")
    distinct, gram = np.unique(every[order], return_inverse=True)
    counts = sizes - Q + 1
    owner = np.repeat(np.arange(len(texts)), counts)
    place = np.arange(len(every)) - np.repeat(np.cumsum(counts) - counts, counts)
    return Items(ids + [item for _, item in short], texts, length, edits, first, distinct, gram * len(texts) + owner[order],
                 place[order].astype(np.int32), np.array([key for key, _ in short], np.uint64))


def banded_distance(text: bytes, segment: bytes, start: int, k: int) -> int:
    """Fewest edits between ``segment`` and a region of ``text``, on diagonals ``start - k`` to ``start + k``.

    Returns ``k + 1`` if there is no such region within ``k`` edits.
    """
    if segment in text[max(0, start - k):start + k + len(segment)]:
        return 0
    data = np.frombuffer(text, np.uint8)
    width = 2 * k + 1
    steps = np.arange(width)
    row = np.zeros(width, np.int64)                    # the region may begin on any diagonal of the band
    for i, byte in enumerate(segment):
        at = start - k + i + steps
        inside = (at >= 0) & (at < len(data))
        same = np.zeros(width, bool)
        same[inside] = data[at[inside]] == byte
        row = np.minimum(np.where(inside, row + ~same, k + 1), np.append(row[1:], k + 1) + 1)
        row = np.minimum.accumulate(row - steps) + steps
        if row.min() > k:
            return k + 1
    return int(row.min())


def _repeated(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each index as often as ``counts`` says, and the number of the repetition."""
    index = np.repeat(np.arange(len(counts)), counts)
    return index, np.arange(len(index)) - (np.cumsum(counts) - counts)[index]


def _whole_words(text: bytes, begin: int, end: int) -> bool:
    """Whether no word goes on across either end of a part of ``text``."""
    return not any(0 < p < len(text) and ALNUM[text[p - 1]] and ALNUM[text[p]] for p in (begin, end))


def _short_items(flat: np.ndarray, rows: np.ndarray, short: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """(row, number in ``short``, first byte, end byte) of short items that stand as whole words."""
    inside = ALNUM[flat]
    begins = np.ones(len(flat), bool)
    begins[1:] = ~(inside[1:] & inside[:-1])
    begins[rows[:-1][rows[:-1] < len(flat)]] = True
    starts = np.flatnonzero(begins)
    grams = qgrams(np.append(flat, np.zeros(Q, np.uint8)))[starts]
    row = np.searchsorted(rows, starts, "right") - 1
    for length in range(1, Q):
        keys = grams & np.uint64((1 << 8 * length) - 1)
        low, high = np.searchsorted(short, keys), np.searchsorted(short, keys, "right")
        fits = (high > low) & (keys >> np.uint64(8 * length - 8) > 0) & (starts + length <= rows[row + 1])
        for k in np.flatnonzero(fits).tolist():
            begin, end = int(starts[k]), int(starts[k]) + length
            if end == rows[row[k] + 1] or not (inside[end - 1] and inside[end]):
                for item in range(int(low[k]), int(high[k])):
                    yield int(row[k]), item, begin, end


def find_segments(data: np.ndarray, offsets: np.ndarray, index: Items, table: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
    """(row, item, first byte, end byte, edits) of every segment found in a slice of texts."""
    flat, at, rows = normalised(data, offsets)
    if len(index.short):
        for row, item, begin, end in _short_items(flat, rows, index.short):
            yield row, len(index.texts) + item, int(at[begin]), int(at[end - 1]) + 1, 0
    keys = qgrams(flat)
    hits = np.flatnonzero(table[mix(keys) >> np.uint64(64 - _TABLE_BITS)])
    gram = np.searchsorted(index.grams, keys[hits])
    known = gram < len(index.grams)
    known[known] = index.grams[gram[known]] == keys[hits[known]]
    hits, gram = hits[known], gram[known]
    done: set[tuple[int, int]] = set()
    reach = SEGMENT + 2 * int(SEGMENT * BUDGET)          # no match is longer
    parts = [(0, len(hits), 0, len(index.texts))]
    while parts:
        begin, end, low, high = parts.pop()
        if begin == end:
            continue
        own = gram[begin:end] * len(index.texts)
        first, last = np.searchsorted(index.owned, own + low), np.searchsorted(index.owned, own + high)
        if (last - first).sum() > PAIRS:
            middle = int(hits[begin] + hits[end - 1]) // 2
            if hits[end - 1] - hits[begin] > 4 * reach:
                parts += [(begin, int(np.searchsorted(hits, middle + reach)), low, high), (int(np.searchsorted(hits, middle)), end, low, high)]
                continue
            if high - low > 1:
                parts += [(begin, end, low, (low + high) // 2), (begin, end, (low + high) // 2, high)]
                continue
        yield from _matches(flat, at, rows, index, hits[begin:end], first, last, done)


def _matches(flat: np.ndarray, at: np.ndarray, rows: np.ndarray, index: Items, hits: np.ndarray, first: np.ndarray, last: np.ndarray,
             done: set[tuple[int, int]]) -> Iterator[tuple[int, int, int, int, int]]:
    """Matches among the q-grams at ``hits``, each with the occurrences ``first`` to ``last`` of the index."""
    hit, nth = _repeated(last - first)
    occurrence = first[hit] + nth
    owner, place = index.owned[occurrence] % max(1, len(index.texts)), index.place[occurrence].astype(np.int64)
    shift = max(map(len, index.texts), default=0) + 2 * SEGMENT
    band = (hits[hit] - place + shift) // np.maximum(index.edits, 1)[owner]
    needed = index.length - Q + 1 - index.edits * Q

    # every shared q-gram counts for two bands; a coarse count, also for two stretches, first drops most of them
    owner, place, band = np.tile(owner, 2), np.tile(place, 2), np.concatenate([band, band - 1])
    coarse = [((owner << 40) + ((place // SEGMENT + k) << 32) + band) * 0x9E3779B97F4A7C1 >> 24 & 0xFFFFF for k in (0, 1)]
    counts = np.bincount(np.concatenate(coarse), minlength=1)
    likely = np.maximum(counts[coarse[0]], counts[coarse[1]]) >= needed[owner]
    owner, place, band = owner[likely], place[likely], band[likely]

    # the segments that hold each q-gram; an item's last segment ends with the item
    last, end = (index.first[1:] - index.first[:-1] - 1)[owner], np.array([len(t) for t in index.texts], np.int64)[owner] - index.length[owner]
    low = np.maximum(0, -((index.length[owner] - Q - place) // STEP))
    high = np.where(place >= end, last, np.minimum(place // STEP, last - 1))
    gram, nth = _repeated(high - low + 1)
    segment = index.first[owner[gram]] + low[gram] + nth
    offset = place[gram] - np.minimum((low[gram] + nth) * STEP, end[gram])
    found, counts = np.unique(np.unique(((segment << 32) | band[gram]) * SEGMENT + offset) // SEGMENT, return_counts=True)
    owner = np.searchsorted(index.first, found >> 32, "right") - 1
    enough = counts >= needed[owner]
    for key, owner in zip(found[enough].tolist(), owner[enough].tolist()):
        segment, band = key >> 32, key & ((1 << 32) - 1)
        budget, length = int(index.edits[owner]), int(index.length[owner])
        start = min((segment - int(index.first[owner])) * STEP, len(index.texts[owner]) - length)
        text = index.texts[owner][start:start + length]
        begin = (band + 1) * max(budget, 1) - shift + start      # middle of the band
        for row in {int(np.searchsorted(rows, max(0, p), "right")) - 1 for p in (begin, begin + length - 1)}:
            if row >= len(rows) - 1 or (row, segment) in done:
                continue
            whole = flat[rows[row]:rows[row + 1]].tobytes()
            edits = banded_distance(whole, text, begin - int(rows[row]), max(budget, 1))
            if not budget and not edits:
                near = range(max(0, begin - int(rows[row]) - 1), begin - int(rows[row]) + 2)
                if not any(whole.startswith(text, p) and _whole_words(whole, p, p + length) for p in near):
                    continue
            if edits <= budget:
                done.add((row, segment))
                if not edits:
                    begin = int(rows[row]) + whole.index(text, max(0, begin - int(rows[row]) - max(budget, 1)))
                first = min(max(begin, int(rows[row])), int(rows[row + 1]) - 1)
                final = min(max(begin + length, int(rows[row]) + 1), int(rows[row + 1])) - 1
                yield row, owner, int(at[first]), int(at[final]) + 1, edits


def _lookup(index: Items) -> np.ndarray:
    table = np.zeros(1 << _TABLE_BITS, bool)
    table[mix(index.grams.astype(np.uint64)) >> np.uint64(64 - _TABLE_BITS)] = True
    return table


def _search(index: Items):
    """(id, text) to (id, item, start, end, edits), one row per document and item found."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _lookup(index)
        for batch in batches:
            found: dict[tuple[int, int | None, int | None], list[int]] = {}
            for first, _, data, offsets in text_slices(batch.column(1)):
                for row, item, begin, end, edits in find_segments(data, offsets, index, table):
                    text = data[offsets[row]:offsets[row + 1]]
                    begin, end = (int(np.count_nonzero((text[:p - offsets[row]] & 0xC0) != 0x80)) for p in (begin, end))
                    known = index.ids[item]
                    own = found.setdefault((first + row, known, item if known is None else None), [begin, end, 0])
                    own[:] = min(own[0], begin), max(own[1], end), max(own[2], edits)
            rows = [r for r, *_ in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array([i for _, i, _ in found], pa.int64()),
                 *[pa.array([v[k] for v in found.values()], pa.int64()) for k in range(3)]], ["id", "item", "start", "end", "edits"])
    return run


def _clean(index: Items, text: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _lookup(index)
        for batch in batches:
            keep = np.ones(batch.num_rows, bool)
            for first, _, data, offsets in text_slices(batch.column(batch.schema.get_field_index(text))):
                for row, *_ in find_segments(data, offsets, index, table):
                    keep[first + row] = False
            yield batch.filter(pa.array(keep))
    return run


def benchmark_blocks(benchmark: DataFrame, item_id: str = "item_id", text: str = "text", block: int = BLOCK) -> Iterator[Items]:
    """Indexes over the items, each of about ``block`` bytes of text."""
    items, size = [], 0
    for item, content in benchmark.select(item_id, text).where(F.col(text).isNotNull()).toLocalIterator():
        items.append((item, content))
        size += len(content)
        if size >= block:
            yield index_items(items)
            items, size = [], 0
    if items:
        yield index_items(items)


def find_passages(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document and benchmark item that it contains: ``id``, ``item``, ``start``, ``end``, ``edits``.

    ``start`` and ``end`` are code points around all parts found; inexact parts may be off by the
    edit budget. ``edits`` is the largest number of edits of a part. Items without an id are found
    too, each with a row of its own, in which ``item`` is null.
    """
    docs = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    layout = f"id {dict(docs.dtypes)['id']}, item bigint, start bigint, end bigint, edits bigint"
    out = None
    for index in benchmark_blocks(benchmark):
        found = docs.mapInArrow(_search(index), layout)
        out = found if out is None else materialize(out).unionByName(found)
    return docs.sparkSession.createDataFrame([], layout) if out is None else out


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", least_bytes: int = LEAST_BYTES) -> DataFrame:
    """``docs`` without the rows that contain a benchmark passage; no shuffle.

    Items of fewer than ``least_bytes`` bytes drop nothing: a short answer or a name stands in many clean documents.
    """
    for index in benchmark_blocks(benchmark.where(F.octet_length(F.trim("text")) >= least_bytes)):
        docs = docs.mapInArrow(_clean(index, text), docs.schema)
    return docs

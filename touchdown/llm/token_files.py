"""Token ids of a corpus in binary files that give any single token without decoding its neighbours.

An id is cut into chunks of eight bits. The lowest chunks of all ids form level 0; a continuation bit
beside each says whether the id goes on in level 1, and so on. The place of an id's next chunk is the number
of continuation bits set before it, which a rank directory answers from one stored count and a few bytes of
bitmap. Small ids thus take one byte and one bit.

Documents are written in ascending order of their id (null ids first, equal ids by text). Spark
sorts them by ranges and each task writes its range as files of bounded size through Spark's own
file output, so the target may be any store that Spark can write to and the files of a lost executor never
become visible. Each file, all integers little-endian:

* ``MAGIC``; then as int64: range, tokens in earlier files of the range, documents, documents with
  a null id, tokens, levels;
* int64 for each document: its id; then, one more than there are documents: where its tokens start;
* for each level: its number of chunks (int64), the chunks, the continuation bits (lowest bit
  first) and the rank directory: int64 count of bits set before each block of 512. Chunks and bits
  are filled up to eight bytes;
* one line feed, which Spark's text output adds.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterator, Sequence
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAGIC = b"TOKENDAC"
BLOCK = 512
END = 1
# A file is closed once it holds this many tokens; a single longer document still gets one file.
FILE_TOKENS = 1 << 24
# Longer texts are encoded in pieces of about this many characters, always cut at white space.
PIECE = 1 << 17
# Characters of encoded words that a task keeps, each word counted with 64 more for its ids; up to as many again from before.
KNOWN = 3 << 23

_ONES = np.array([bin(k).count("1") for k in range(256)], np.uint8)


def _filled(data: bytes) -> bytes:
    return data + bytes(-len(data) % 8)


def encode_file(ids: np.ndarray, docs: Sequence[int | None], starts: Sequence[int], place: tuple[int, int] = (0, 0)) -> bytes:
    """One file of ``ids``; document k has the ids from ``starts[k]`` to ``starts[k + 1]``. Null documents come first."""
    levels, rest = [], np.asarray(ids, np.int64)
    while not levels or len(rest):
        more = rest >= 256
        bits = np.packbits(more, bitorder="little").tobytes()
        before = np.append(0, np.cumsum(np.add.reduceat(more, np.arange(0, len(more), BLOCK)))[:-1]) if len(more) else np.zeros(0)
        levels.append(np.int64(len(rest)).tobytes() + _filled((rest & 255).astype(np.uint8).tobytes()) + _filled(bits) + before.astype("<i8").tobytes())
        rest = rest[more] >> 8
    head = [*place, len(docs), sum(d is None for d in docs), len(ids), len(levels)]
    return MAGIC + np.array([*head, *(d or 0 for d in docs), *starts], "<i8").tobytes() + b"".join(levels)


class TokenFile:
    """Reads a file, given as bytes or as a memory map (``np.memmap``), of which it touches only what is asked for."""

    def __init__(self, data):
        self._data = np.frombuffer(data, np.uint8)
        if self._data[:8].tobytes() != MAGIC:
            raise ValueError("not a token file")
        self.range, self.before, n_docs, n_null, self.n_tokens, n_levels = self._longs(8, 6).tolist()
        at = 56
        self.docs = [None] * n_null + self._longs(at, n_docs)[n_null:].tolist()
        self.starts = self._longs(at + 8 * n_docs, n_docs + 1)
        at += 8 * (2 * n_docs + 1)
        self._levels = []
        for _ in range(n_levels):
            size = int(self._longs(at, 1)[0])
            chunks, bits = at + 8, at + 8 + size + -size % 8
            ranks = bits + (size + 63) // 64 * 8
            blocks = -(-size // BLOCK)
            self._levels.append((self._data[chunks:chunks + size], self._data[bits:ranks], self._longs(ranks, blocks)))
            at = ranks + 8 * blocks

    def _longs(self, at: int, count: int) -> np.ndarray:
        return self._data[at:at + 8 * count].view("<i8")

    def _rank(self, level: int, place: int) -> int:
        """Number of continuation bits set before ``place``."""
        chunks, bits, ranks = self._levels[level]
        if place >= len(chunks) and place % BLOCK == 0:         # just past the last block
            if not place:
                return 0
            return self._rank(level, place - 1) + int(bits[(place - 1) // 8] >> (place - 1) % 8 & 1)
        block = place // BLOCK
        count = int(ranks[block]) + int(_ONES[bits[block * BLOCK // 8:place // 8]].sum())
        return count + (int(_ONES[bits[place // 8] & (1 << place % 8) - 1]) if place % 8 else 0)

    def __len__(self) -> int:
        return self.n_tokens

    def __getitem__(self, place: int) -> int:
        """The token at ``place``: one chunk, one bit and one rank for each level it reaches."""
        if not 0 <= place < self.n_tokens:
            raise IndexError(place)
        token = 0
        for level, (chunks, bits, _) in enumerate(self._levels):
            token |= int(chunks[place]) << 8 * level
            if not bits[place // 8] >> place % 8 & 1:
                break
            place = self._rank(level, place)
        return token

    def read(self, start: int, stop: int) -> np.ndarray:
        """Tokens from ``start`` to ``stop``, touching no others."""
        out, own = np.zeros(max(0, stop - start), np.uint32), slice(None)
        places = np.arange(len(out))
        for level, (chunks, bits, _) in enumerate(self._levels):
            if not len(places):
                break
            out[places] |= chunks[start:stop].astype(np.uint32) << np.uint32(8 * level)
            first = start // 8
            more = np.unpackbits(bits[first:-(-stop // 8)], bitorder="little")[start - 8 * first:stop - 8 * first].astype(bool)
            places = places[more]
            start = self._rank(level, start)
            stop = start + len(places)
        return out


def _pieces(text: str) -> Iterator[str]:
    """``text`` in pieces of about ``PIECE`` characters that begin at a blank; a longer word stays whole."""
    at = 0
    while len(text) - at > PIECE:
        cut = text.find(" ", at + PIECE)
        if cut < 0:
            break
        yield text[at:cut]
        at = cut
    yield text[at:]


class _Words(dict):
    """Ids of words. A word not met yet is taken from ``before``, from a word that shares its ids, or encoded."""

    def __init__(self, encode: Callable[[str], bytes], marks: set[str], small: bool, before: dict[str, bytes]):
        super().__init__({"": b""})
        self._new, self._before, self.room = (encode, marks, small), before, KNOWN

    def __missing__(self, word: str) -> bytes:
        encode, marks, small = self._new
        ids = self._before.get(word)
        if ids is None:
            if word[-1] in marks and (last := word[-2:-1]).isalnum() and last.isascii():
                ids = self[word[:-1]] + self[word[-1]]
            elif small and word.isascii() and word.isalnum() and word != (lower := word.lower()):
                ids = self[lower]
            else:
                ids = encode(word)
        self.room -= len(word) + 64
        self[word] = ids
        return ids


class WordEncoder:
    """Encodes texts word by word and remembers the ids of words it has met.

    This is exact for tokenizers that drop white space, as their ids never depend on what stands beyond
    it; for any other the constructor raises. If the tokenizer also cuts off marks behind words or makes letters small,
    words of ASCII characters that differ only by that are encoded once. When ``KNOWN`` is reached, words not met again since the last
    time are forgotten.
    """

    def __init__(self, tokenizer):
        first, second, both = (tokenizer.encode(t, add_special_tokens=False).ids for t in ("Two", "words,", "  Two\n words, "))
        if first + second != both:
            raise ValueError("the tokenizer does not drop white space")
        cut, normal = tokenizer.pre_tokenizer, tokenizer.normalizer
        marks = {m for m in ".,;:!?" if cut and all(len(cut.pre_tokenize_str(w + m)) == 2 for w in ("a", "Z", "words", "7"))}
        small = bool(normal) and normal.normalize_str(ascii_uppercase) == ascii_lowercase
        self._new = lambda word: array("I", tokenizer.encode(word, None, False, False).ids).tobytes(), marks, small
        self._known = _Words(*self._new, {})

    def encode(self, text: str) -> np.ndarray:
        for blank in "\t\n\v\f\r":
            text = text.replace(blank, " ")
        if self._known.room < 0:
            self._known = _Words(*self._new, dict(self._known))
        return np.frombuffer(b"".join(map(self._known.__getitem__, text.split(" "))), np.uint32)


def write_tokens(docs: DataFrame, path: str, tokenizer: str, id: str = "doc_id", text: str = "text", end: int = END) -> None:
    """Encode every text with the tokenizer file ``tokenizer`` and write the ids below ``path``.

    ``path`` must not exist yet. Each document's ids are followed by ``end``; a null or empty text has
    only that. Repeated rows are written as often as they occur. The file is read where this is
    called and sent to the executors. It must describe a tokenizer that drops white space; see
    :class:`WordEncoder`.
    """
    with open(tokenizer, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast({"vocabulary": file.read()})

    def files(batches):
        import os

        from pyspark import TaskContext
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"      # Spark runs one task on each core
        coder, place, before = None, TaskContext.get().partitionId(), 0
        ids, names, starts = [], [], [0]

        def closed() -> pa.RecordBatch:
            nonlocal before, ids, names, starts
            content = encode_file(np.concatenate(ids), names, starts, (place, before))
            before += starts[-1]
            ids, names, starts = [], [], [0]
            return pa.RecordBatch.from_arrays([pa.array([content], pa.binary())], ["content"])

        for batch in batches:
            if coder is None:       # the value outlives the task in its Python process, and so do the words met there
                coder = shared.value.get("coder") or WordEncoder(Tokenizer.from_str(shared.value["vocabulary"]))
                shared.value["coder"] = coder
            for name, whole in zip(batch.column(0).to_pylist(), batch.column(1)):
                own = [coder.encode(piece) for piece in _pieces(whole.as_py() or "")]
                ids.extend([*own, np.array([end], np.uint32)])
                names.append(name)
                starts.append(starts[-1] + sum(map(len, own)) + 1)
                if starts[-1] >= FILE_TOKENS:
                    yield closed()
        if names:
            yield closed()

    ordered = docs.select(F.col(id).cast("bigint").alias("id"), F.col(text).alias("text")).repartitionByRange("id").sortWithinPartitions("id", "text")
    # Spark's text output writes a string's bytes as they are; one row makes one file.
    ordered.mapInArrow(files, "content binary").select(F.col("content").cast("string").alias("value")).write.option("maxRecordsPerFile", 1).text(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Documents of the files below ``path``: ``id``, ``start``, ``n_tokens`` and ``tokens``.

    ``start`` is the number of tokens in all documents before, and ``tokens`` holds the ids as
    little-endian unsigned 32-bit integers. Only token counts by range reach Spark's driver.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")

    def counted(batches):
        for batch in batches:
            heads = np.array([np.frombuffer(h, "<i8")[1:] for h in batch.column(0).to_pylist()], np.int64).reshape(-1, 6)
            yield pa.RecordBatch.from_arrays([pa.array(heads[:, 0]), pa.array(heads[:, 1] + heads[:, 4])], ["range", "tokens"])

    # A range's last file knows the tokens before it, so the greatest sum is the range's total.
    totals = files.select(F.substring("content", 1, 56)).mapInArrow(counted, "range bigint, tokens bigint").groupBy("range").agg(F.max("tokens")).collect()
    offsets, done = {}, 0
    for place, tokens in sorted(map(tuple, totals)):
        offsets[place], done = done, done + tokens

    def documents(batches):
        for batch in batches:
            for content in batch.column(0):
                file = TokenFile(content.as_buffer())
                start, sizes = offsets[file.range] + file.before + file.starts[:-1], np.diff(file.starts)
                cuts = np.flatnonzero(np.diff(file.starts[:-1] // PIECE)) + 1          # bounded batches, whole documents
                for own in np.split(np.arange(len(sizes)), cuts):
                    tokens = [file.read(int(file.starts[k]), int(file.starts[k + 1])).astype("<u4").tobytes() for k in own]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([file.docs[k] for k in own], pa.int64()), pa.array(start[own]), pa.array(sizes[own]), pa.array(tokens, pa.binary())],
                        ["id", "start", "n_tokens", "tokens"])

    return files.mapInArrow(documents, "id bigint, start bigint, n_tokens bigint, tokens binary")

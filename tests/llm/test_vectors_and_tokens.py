"""Whitening, vector codes and token files against plain numpy and exact round trips, on made-up rows."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from touchdown.llm import corpus, token_files, vector_codes, vectors, whitening

KIND = "vec_id bigint, embedding array<float>, label int, x int, weight string"


@pytest.fixture(scope="module")
def made():
    """Vectors in a few directions of very different strength, a third of them equal, and unusable ones."""
    rng = np.random.default_rng(1)
    base = (rng.normal(size=(700, 32)) * np.linspace(0.05, 2, 32) + 3).astype(np.float32)
    base[200:430] = base[7]
    rows = [(int(k) * 3, v.tolist(), int(k) % 4 if k % 5 else None) for k, v in zip(rng.permutation(len(base)), base)]
    rows += [rows[3], rows[3], (None, base[9].tolist(), 1)]
    bad = [(9001, None, 1), (9002, [], 1), (9003, [float("nan")] * 32, 1), (9004, [None] + [0.5] * 31, 2), (9005, [float("inf")] * 32, 1), (9006, [1.0, 2.0], 1)]
    return rows, bad


@pytest.fixture(scope="module")
def table(spark, made):
    return spark.createDataFrame([(*r, 5, "clash") for r in made[0] + made[1]], KIND).repartition(5).cache()


@pytest.fixture(scope="module")
def no_rows(spark):
    return spark.createDataFrame([], KIND)


def test_whole_number_rows_survive_packing():
    import pyarrow as pa
    rows = np.array([[0, 0], [-128, 127], [-129, 0], [1 << 15, 3], [-(1 << 31), 5], [1 << 40, -7]])
    packed = vectors.pack(rows)
    assert [len(p) for p in packed] == [2, 2, 4, 8, 8, 16]
    assert (vectors.unpack(pa.array(packed), 2) == rows).all()


@pytest.mark.parametrize("count_copies", [True, False])
def test_whitening_matches_numpy(table, made, count_copies):
    out, model = whitening.whiten(table, count_copies=count_copies)
    got = defaultdict(list)
    for r in out.collect():
        got[r.id].append(r)
    x = np.floor(64 * np.array([v for _, v, _ in made[0]], float)).astype(int)
    fit = x if count_copies else np.unique(x, axis=0)
    assert sum(map(len, got.values())) == len(x) and model.n == len(fit)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert np.allclose(model.explained, values[::-1] / values.sum(), rtol=1e-9) and model.identity_error < 1e-9
    want = (x - fit.mean(0)) @ axes[:, ::-1] / np.sqrt(values[::-1])
    sign = np.sign(want[0]) * np.sign(got[made[0][0][0]][0].whitened)
    for (k, _, _), own, white in zip(made[0], x.tolist(), want * sign):
        assert np.allclose(got[k][0].whitened, white, atol=1e-7)
        assert int(got[k][0].deviation) == sum((len(fit) * a - int(s)) ** 2 for a, s in zip(own, fit.sum(0)))


def test_large_deviations_are_exact(spark):
    rows = [(k, [float(k * 100_000), float(k % 3)]) for k in range(400)]
    out, model = whitening.whiten(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"))
    sums = [64 * sum(int(v[k]) for _, v in rows) for k in (0, 1)]
    assert {r.id: int(r.deviation) for r in out.collect()} == {k: sum((400 * 64 * int(a) - s) ** 2 for a, s in zip(v, sums)) for k, v in rows}


def test_equal_vectors_have_no_direction(spark, no_rows):
    same = spark.createDataFrame([(k, [1.0, 2.0]) for k in range(3)], "vec_id bigint, embedding array<float>")
    assert [(r.id, r.whitened, r.deviation) for r in whitening.whiten(same)[0].orderBy("id").collect()] == [(k, [], 0) for k in range(3)]
    assert whitening.whiten(no_rows)[0].count() == 0


def _books(rows, parts, entries, rounds):
    """Codes by comparing every part with every entry."""
    x = np.floor(256 * np.array([v for _, v, _ in rows], float)).astype(int).reshape(len(rows), parts, -1)
    first = sorted(range(len(rows)), key=lambda k: (rows[k][0] is None, rows[k][0], rows[k][1]))[:entries]
    books = x[first].transpose(1, 0, 2).copy()
    for k in range(rounds + 1):
        apart = ((x[:, :, None] - books[None]) ** 2).sum(-1)
        code = apart.argmin(2)
        for p in range(parts if k < rounds else 0):
            for e in set(code[:, p].tolist()):
                own = x[code[:, p] == e, p]
                books[p, e] = own.sum(0) // len(own)
    return code, apart.min(2).sum(1), books


@pytest.mark.parametrize("rounds", [0, 2, 5])
def test_codes_match_a_full_comparison(table, made, rounds):
    coded, books = vector_codes.compress(table, entries=40, rounds=rounds)
    code, error, want = _books(made[0], 16, 40, rounds)
    assert (books == want).all()
    assert Counter((r.id, r.label, bytes(r.code), r.error) for r in coded.collect()) == Counter(
        (i, label, bytes(c.tolist()), int(e)) for (i, _, label), c, e in zip(made[0], code, error))
    by_label = Counter()
    for (_, _, label), e in zip(made[0], error):
        by_label[label] += int(e)
    assert {(r.label, r.label_error) for r in vector_codes.error_by_label(coded).collect()} == set(by_label.items())


def test_balls_agree_with_a_full_comparison_on_ties():
    rng = np.random.default_rng(2)
    for _ in range(50):
        points, entries = rng.integers(-3, 4, (300, 2)), rng.integers(-3, 4, (12, 2))       # small grid: many ties and equal entries
        want = vector_codes.nearest_of_all(points, entries)
        got = vector_codes.nearest_by_balls(points, entries, rng.integers(0, 12, 300))
        assert (got[1] == want[1]).all()
        settled = vector_codes.nearest_by_balls(points, entries, want[0])
        assert (settled[0] == want[0]).all() and (got[0] == want[0]).all()


def test_codes_of_few_or_no_vectors(spark, no_rows):
    coded, books = vector_codes.compress(no_rows)
    assert vector_codes.error_by_label(coded).count() == 0 and books.size == 0
    few = spark.createDataFrame([(k, [float(k)] * 16, None) for k in range(3)], "vec_id bigint, embedding array<double>, label int")
    assert [(bytes(r.code), r.error) for r in vector_codes.compress(few)[0].orderBy("id").collect()] == [(bytes([k] * 16), 0) for k in range(3)]


@pytest.mark.parametrize("n", [0, 1, 511, 512, 513, 3000])
def test_any_token_can_be_read_alone(n):
    rng = np.random.default_rng(n)
    ids = (2.0 ** rng.uniform(0, 26, n)).astype(int)
    file = token_files.TokenFile(token_files.encode_file(ids, [None, 3], [0, n // 2, n]) + b"\n")
    assert file.docs == [None, 3] and len(file) == n and [file[k] for k in range(n)] == ids.tolist()
    for a, b in np.sort(rng.integers(0, n + 1, (50, 2))):
        assert (file.read(a, b) == ids[a:b]).all()
    with pytest.raises(IndexError):
        file[n]


@pytest.fixture(scope="module")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return f"{folder}/word_bpe_49k.json"


def test_token_files_round_trip(spark, scratch_dir, vocabulary, monkeypatch):
    monkeypatch.setattr(token_files, "PIECE", 300)
    monkeypatch.setattr(token_files, "FILE_TOKENS", 500)
    texts = [None, "", "It's one\r\nTWO  three", "x" * 3000, "naïve café 12345 ΣΑΣ <|endoftext|> 漢字 \x00 \ud83d".encode("utf-8", "ignore").decode(),
             " ".join(f"word{k}'s, and\n\tmore" for k in range(900))]
    rows = [(k * 7 - 40, texts[k % len(texts)], "extra") for k in range(60)] + [(None, "no id", ""), (None, None, ""), (2, texts[2], ""), (2, texts[2], "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, tokens string").repartition(4)
    token_files.write_tokens(docs, f"{scratch_dir}/tokens", vocabulary)
    got = sorted(token_files.read_tokens(spark, f"{scratch_dir}/tokens").collect(), key=lambda r: r.start)
    coder, at = Tokenizer.from_file(vocabulary), 0
    for r, (name, text, _) in zip(got, sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or "")), strict=True):
        ids = coder.encode(text or "", add_special_tokens=False).ids + [token_files.END]
        assert (r.id, r.start, r.n_tokens) == (name, at, len(ids)) and np.frombuffer(r.tokens, "<u4").tolist() == ids
        at += len(ids)
    assert len([f for f in os.listdir(f"{scratch_dir}/tokens") if f.startswith("part-")]) > 10
    token_files.write_tokens(docs.limit(0), f"{scratch_dir}/none", vocabulary)
    assert token_files.read_tokens(spark, f"{scratch_dir}/none").count() == 0


def test_words_have_the_ids_of_their_text(vocabulary, monkeypatch):
    monkeypatch.setattr(token_files, "KNOWN", 3000)
    coder = Tokenizer.from_file(vocabulary)
    own, rng = token_files.WordEncoder(coder), np.random.default_rng(3)
    signs = list("aé 'stIl ,.\n\t\r\v\f\x1c\x85\xa0\u3000\u200b\u0301\u0327İΣ漢7½🙂<|>") + ["<|endoftext|>", "don't "]
    for _ in range(400):
        text = "".join(rng.choice(signs, rng.integers(0, 60)))
        assert own.encode(text).tolist() == coder.encode(text, add_special_tokens=False).ids
    with pytest.raises(ValueError):
        token_files.WordEncoder(Tokenizer.from_file(vocabulary.replace("word_bpe_49k", "byte_bpe_50k")))


def test_words_that_share_their_ids_are_encoded_once(vocabulary):
    class Counting:
        """The tokenizer, with a list of the texts it was given."""

        def __init__(self):
            self.own, self.given = Tokenizer.from_file(vocabulary), []
            self.pre_tokenizer, self.normalizer = self.own.pre_tokenizer, self.own.normalizer

        def encode(self, text, *args, **more):
            self.given.append(text)
            return self.own.encode(text, *args, **more)

        def encode_batch_fast(self, texts, **more):
            self.given.extend(texts)
            return self.own.encode_batch_fast(texts, **more)

    counting = Counting()
    coder, text = token_files.WordEncoder(counting), "Harbour harbour harbour, HARBOUR. harbour"
    del counting.given[:]
    assert coder.encode(text).tolist() == counting.own.encode(text, add_special_tokens=False).ids
    assert sorted(counting.given) == [",", ".", "harbour"]


def test_token_job_checks_sums_of_ids(spark, scratch_dir, vocabulary):
    spark.createDataFrame([(5, "Hello, world"), (2, None)], "doc_id bigint, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    ids = Tokenizer.from_file(vocabulary).encode("Hello, world", add_special_tokens=False).ids + [1]
    crc = lambda own: zlib.crc32(np.array(own, "<u4").tobytes())
    assert sorted(map(tuple, corpus.token_ids(spark, scratch_dir).collect())) == [(2, 0, 1, crc([1])), (5, 1, len(ids), crc(ids))]


def test_vector_jobs_return_the_stated_columns(spark, table, no_rows, made, scratch_dir):
    for name, rows in (("some", table), ("none", no_rows)):
        rows.write.parquet(f"{scratch_dir}/{name}/embeddings.parquet")
        white, codes = corpus.whitened_vectors(spark, f"{scratch_dir}/{name}"), corpus.vector_codes_job(spark, f"{scratch_dir}/{name}")
        assert white.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
        assert codes.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
        count = len(made[0]) if name == "some" else 0
        assert (white.count(), codes.count()) == (32 * count, count)

"""Corpus operators against brute force, on small texts made up for the tests."""

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from touchdown.llm import components, decontaminate, exact_dedup, html_text, language, license_scan, line_dedup, mixing, pii, shingle_join, toxicity
from touchdown.llm.boosting import predict_trees

SPACE = " \t\n\x0b\x0c\r"
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(3)
    vocabulary = [f"w{k}" for k in range(400)]
    base = [" ".join(rng.choice(vocabulary, 60)) for _ in range(12)]
    shared = "\n \tA line that Several documents hold\x0b\n"
    rows = [(k, t + (shared if k % 3 == 0 else "")) for k, t in enumerate(base)]
    rows += [(100 + k, t.replace("w1 ", "x ", 1) + " end") for k, t in enumerate(base[:6])]
    rows += [(200, base[0].upper()), (201, None), (202, ""), (203, " \n\n "), (204, "two words"), (205, "Two words"), (206, "É é É"), (207, "é é é")]
    rows += [(12, base[3]), (12, base[3]), (None, base[4])]        # repeated rows and a missing id
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "s") for i, t in texts], "doc_id bigint, text string, dropped string").repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id bigint, text string, source string")


def test_shared_lines_stay_in_the_smallest_document(docs, texts):
    holders = defaultdict(set)
    for i, t in texts:
        for line in (t or "").split("\n"):
            holders[line.strip(SPACE).translate(UPPER)].add(-1 if i is None else i)
    want = Counter()
    for i, t in texts:
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(k := x.strip(SPACE).translate(UPPER)) < 10 or min(holders[k]) == (-1 if i is None else i)]
        want[i, len(lines), len(lines) - len(kept), "\n".join(kept)] += 1
    out = line_dedup.drop_shared_lines(docs)
    assert {"doc_id", "text", "dropped"} < set(out.columns)
    assert Counter((r.doc_id, r.n_lines, r.n_dropped, r.text) for r in out.collect()) == want


def test_exact_copies_keep_one_row_of_each_text(spark, docs, texts, scratch_dir):
    docs.write.parquet(path := f"{scratch_dir}/documents.parquet")
    groups = defaultdict(list)
    for i, t in texts:
        groups[(t or "").translate(UPPER)].append(i)
    out = exact_dedup.exact_copies(spark, path).collect()
    want = Counter((i, max((x for x in own if x is not None), default=None), len(own)) for own in groups.values() for i in own)
    assert Counter((r.id, r.keep_id, r.group_size) for r in out) == want
    assert sum(r.kept for r in out) == len(groups)


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(UPPER))
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_all_pairs(docs, texts):
    rows = [(i, _shingles(t)) for i, t in texts if i is not None]
    parent = {i: i for i, _ in rows}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, x in rows:
        for j, y in rows:
            if x and y and 100 * len(x & y) >= 75 * len(x | y):
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    out = shingle_join.near_duplicates(docs.where("doc_id is not null")).collect()
    assert Counter((r.id, r.n_shingles, r.component_id) for r in out) == Counter((i, len(s), root(i)) for i, s in rows)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(90, 91), (91, 91)], "a bigint, b bigint")
    got = {r.node: r.component for r in components.connected_components(links).collect()}
    assert got == {k: 0 for k in range(41)} | {90: 90, 91: 90}


def test_passages_are_found_with_few_edits(spark):
    rng = np.random.default_rng(5)
    words = ["".join(rng.choice(list("abcdefghij"), 6)) for _ in range(300)]
    item = " ".join(words[:30])
    changed = item.upper().replace(" ", "\n  ", 4).replace(words[7].upper(), "zz", 1)
    rows = [(1, " ".join(words[100:180]) + " " + changed + " " + " ".join(words[180:])), (2, " ".join(words[100:])), (3, None), (4, item), (5, " ".join(words[:6]))]
    found = decontaminate.find_passages(spark.createDataFrame(rows, "doc_id bigint, text string"), spark.createDataFrame([(9, item), (8, None), (7, "")], "item_id bigint, text string"))
    assert {(r.id, r.item) for r in found.collect()} == {(1, 9), (4, 9)}


def test_quotes_are_found_wherever_they_start(spark):
    rng = np.random.default_rng(6)
    item, other = ("".join(rng.choice(list("abcdefghij"), 700)) for _ in range(2))
    length = decontaminate.SHORTEST_QUOTE
    rows = [(k, other[:k] + item[k:k + length] + other[k:]) for k in range(0, 700 - length + 1)] + [(1000, other), (1001, other + item[50:110])]
    docs, items = spark.createDataFrame(rows, "doc_id bigint, text string"), spark.createDataFrame([(8, "short item"), (9, item)], "item_id bigint, text string")
    assert sorted((r.id, r.item) for r in decontaminate.find_passages(docs, items).collect()) == [(k, 9) for k in range(700 - length + 1)]
    assert sorted(r.doc_id for r in decontaminate.drop_contaminated(docs, items).collect()) == [1000, 1001]


def test_short_items_are_found_as_whole_words_and_drop_nothing(spark):
    items = spark.createDataFrame([(1, "New York"), (2, "42"), (3, "42"), (4, "É"), (5, "of New Jersey")], "item_id bigint, text string")
    rows = [(1, "In new\n york, 42."), (2, "New Yorkshire has 420 of 142"), (3, "É"), (4, "Été of new jerseys"), (5, ""), (6, "(42)"), (6, "(42)")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = sorted((r.id, r.item, r.start, r.end) for r in decontaminate.find_passages(docs, items).collect())
    assert found == [(1, 1, 3, 12), (1, 2, 14, 16), (1, 3, 14, 16), (3, 4, 0, 1), (6, 2, 1, 3), (6, 2, 1, 3), (6, 3, 1, 3), (6, 3, 1, 3)]
    assert decontaminate.drop_contaminated(docs, items).count() == len(rows)
    assert decontaminate.drop_contaminated(docs, items, least_bytes=8).count() == len(rows) - 1


def _fewest_edits(text, part):
    """Fewest edits between ``part`` and any region of ``text``, over all of them."""
    row = [0] * (len(text) + 1)
    for i, letter in enumerate(part, 1):
        above, row = row, [i]
        for j, other in enumerate(text, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (letter != other)))
    return min(row)


@pytest.mark.parametrize("pairs", [200, 1 << 20])
def test_common_words_are_counted_in_parts(monkeypatch, pairs):
    monkeypatch.setattr(decontaminate, "PAIRS", pairs)
    rng = np.random.default_rng(8)
    items = [(k, " ".join(rng.choice(["common", "words", "again"], 12))) for k in range(12)]
    texts = [" ".join(rng.choice(["common", "words", "again"], 60)) for _ in range(3)]
    texts += [texts[0][:150] + items[3][1].replace("words", "wurds", 2) + texts[1][:150], "", texts[2] + " " + items[5][1]]
    index = decontaminate.index_items(items)
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    offsets = np.cumsum([0, *map(len, texts)])
    found = {(row, index.ids[item]) for row, item, *_ in decontaminate.find_segments(data, offsets, index, decontaminate._lookup(index))}
    budget = {k: int(index.edits[k]) for k, _ in items}
    assert found == {(row, k) for row, text in enumerate(texts) for k, item in items if _fewest_edits(text, item) <= budget[k]}
    assert {(3, 3), (5, 5)} <= found


def test_passages_of_items_without_an_id_are_found(spark):
    items = spark.createDataFrame([(None, "the first question of the quiz, and its answer"), (None, "a second question, which has no answer")], "item_id bigint, text string")
    rows = [(1, "So: the first question of the quiz, and its answer. Then a second question, which has no answer!"), (2, "neither of them")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert [(r.id, r.item) for r in decontaminate.find_passages(docs, items).collect()] == [(1, None)] * 2
    assert [r.doc_id for r in decontaminate.drop_contaminated(docs, items).collect()] == [2]


def test_mix_meets_its_targets(spark, empty):
    rows = [(k, "w " * (k % 50 + 1), (None, "a", "b", "c")[k % 4 if k % 7 else 0]) for k in range(900)]
    out = mixing.choose_copies(spark.createDataFrame(rows, "doc_id bigint, text string, source string"), fan_in=40).collect()
    taken, target = Counter(), {}
    for r in out:
        assert 0 <= r.copies <= 2
        taken[r.source] += r.size * r.copies
        target[r.source] = r.target
    assert len(out) == 900 and all(abs(taken[s] - target[s]) <= 5 for s in target)
    assert abs(sum(target.values()) - 1.5 * sum(r.size for r in out)) < 1e-6
    assert mixing.choose_copies(empty).count() == 0


def test_rounding_keeps_words_and_expectation():
    rng = np.random.default_rng(0)
    size, copies = np.array([3.0, 5, 2, 9, 4]), np.full(5, 1.3)
    runs = np.array([mixing.round_group(size, copies, rng) for _ in range(4000)])
    assert np.allclose(runs @ size, copies @ size) and ((runs % 1 > 1e-9).sum(1) <= 1).all()
    assert np.abs(runs.mean(0) - 1.3).max() < 0.04


def test_personal_data_rules_and_learned_candidates(spark):
    rows = [(k, f"call phone +49 30 1234{k:03d}5 or mail a.b{k}@host.example.org now") for k in range(40)]
    rows += [(100, "call phone 49 30 12340125 today"), (101, None), (102, "1" * 50_000 + " " + "a" * 50_000), (103, "4111 1111 1111 1111, 10.0.0.256, 10.0.0.25")]
    out = {r.id: r for r in pii.find_personal_data(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert all(len(out[k].phone) == len(out[k].email) == 1 for k in range(40))
    assert [(s.kind, s.start, s.end) for s in out[100].added] == [("number", 11, 25)]
    assert (len(out[103].card), [(s.start, s.end) for s in out[103].ip]) == (1, [(33, 42)])
    assert not any(out[101][k] or out[102][k] for k in pii.KINDS)


def test_languages_on_held_out_texts(spark):
    rng = np.random.default_rng(2)
    parts = {"aa": ["ka", "lo", "mi", "ru"], "bb": ["sch", "ein", "ung", "ver"], "cc": ["ção", "nho", "lhe", "que"]}
    make = lambda own: " ".join("".join(rng.choice(own, 3)) for _ in range(40))
    rows = [(k, make(own), name) for name, own in parts.items() for k in range(60)]
    model = language.fit_languages(spark.createDataFrame(rows, "k int, text string, lang string"))
    names, scores = language.predict(model, pa.array([make(own) for own in parts.values()] + [None, "", "12 %", "é"]))
    assert names[:6] == ["aa", "bb", "cc", "und", "und", "und"] and names[6] != "und" and (scores[:3] > 0.8).all()


def test_short_clean_texts_stay_in_the_mix(spark):
    rows = [(k, f"the weather of day {k} was fair and the wind came from the west", "en") for k in range(60)]
    rows += [(100, "Re.", "en"), (101, "Ok", None), (102, "Quick jab!", "en"), (103, "the weather was fair", None), (104, "12 %", "en"), (105, None, "en")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    kept = {r.doc_id: r.lang for r in corpus_pipeline.known_languages(spark, docs, "").collect()}
    assert kept == {k: "en" for k in (*range(60), 100, 102, 103)} | {101: None}


def test_pipeline_keeps_clean_texts_once_or_twice(spark, scratch_dir):
    rng = np.random.default_rng(12)
    vocabulary = ["".join(rng.choice(list("abcdefghij"), 5)) for _ in range(500)]
    texts = {k: " ".join(rng.choice(vocabulary, 50)) for k in range(40)}
    item = " ".join(rng.choice(vocabulary, 25))
    footer = "\nThis footer stands in several texts"
    rows = {**texts, 3: texts[3] + footer, 5: texts[5] + footer, 50: texts[7] + " more", 51: texts[8].replace(" ", "  ", 9), 60: texts[9][:90] + " " + item, 61: "1, 2, 3", 62: "", 63: None}
    table = [(k, t, "en", "web", len(t or ""), k) for k, t in rows.items()]
    spark.createDataFrame(table, "doc_id bigint, text string, lang string, source string, n_chars bigint, extra int").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, item), (2, vocabulary[0])], "item_id bigint, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    out = corpus_pipeline.run(spark, scratch_dir)
    assert {"doc_id", "text", "lang", "source", "n_chars", "extra"} <= set(out.columns)
    mix = out.collect()
    assert {r.doc_id: r.text for r in mix} == {**texts, 3: texts[3] + footer}
    assert set(Counter(r.doc_id for r in mix).values()) == {1, 2} and all(r.extra == r.doc_id for r in mix)


def test_licences_are_counted_at_every_place(spark):
    rows = [(1, "CC BY-NC 4.0. All rights  reserved; all Rights reserved"), (2, None), (3, "all rights"), (4, "reserved"),
            (5, "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files")]
    out = {r.id: r for r in license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(1)).collect()}
    assert tuple(out[1])[1:7] == (11, 3, 0, 8, "cc-by,reserved", "cc-by,cc-by-nc,reserved")
    assert tuple(out[2])[1:] == (0, 0, None, None, "", "", 0.0) and out[3].n_base == out[4].n_base == 0 and out[5].labels == "mit"


def test_main_text_of_unseen_pages():
    model, rng, wrong = html_text.fit_main_text(400), np.random.default_rng(77), 0
    for _ in range(100):
        page = html_text.parse_page(html_text.training_page(rng))
        wrong += html_text.main_text(page, predict_trees(model, html_text.features(page))) != "\n\n".join(t for _, t in page.texts if t[0] == "m")
    assert wrong <= 12
    page = html_text.parse_page("<body><nav><a>x</a></nav><article><h1>A &amp; B</h1><p>one\n two<p>three</article><p")
    assert html_text.main_text(page, np.array([1, 1, 0, 1, 1, 1, 1])) == "A & B\n\none two\n\nthree"
    assert html_text.main_text(html_text.parse_page(None), np.ones(1)) == ""


@pytest.mark.parametrize("html, texts", [
    ("<p>one</p><![foo]><p>two</p>", ["one", "two"]),
    ("<p>one</p><![ <p>two</p><p>three", ["one", "two", "three"]),
    ("<p>one</p><!--[if IE]><p>old</p><![endif]--><p>two</p><![endif]--><p>three</p>", ["one", "two", "three"]),
    ("<html><head><title>t</title><meta name='a'><script>x</script><p>one</p><p>two</p>", ["one", "two"]),
    ("<head><title>t</title> one <b>two</b>", ["one two"]),
    ("<head><noscript><p>x</p></noscript><style>p {}</style></head><p>one</p>", ["one"]),
    ("<p>one</p><button>x<p>two</p>", ["one", "two"]),
    ("<div><div>one</div><select><option>x</div><div>two</div>", ["one", "two"]),
    ("<div><button><div>x<div>y</div></div>z</button>one</div>", ["one"]),
])
def test_pages_are_read_to_their_end(html, texts):
    assert [text for _, text in html_text.parse_page(html).texts] == texts


def test_toxicity_network_learns_words():
    rng = np.random.default_rng(4)
    texts = [" ".join(rng.choice([f"w{k}" for k in range(300)], 50)) + (" vile" if k % 4 == 0 else "") for k in range(600)]
    parts = [own[a:b] for own, at in toxicity.word_buckets(pa.array(texts)) for a, b in zip(at[:-1], at[1:])]
    table, bias, weights, offset = toxicity.train([(t, int(k % 4 == 0)) for k, t in enumerate(parts[:400])])
    scores = [np.maximum(toxicity.pooled(table, t, np.array([0, len(t)]))[0] + bias, 0) @ weights + offset for t in parts[400:]]
    assert min(scores[::4]) > max(s for k, s in enumerate(scores) if k % 4)


def test_toxicity_thresholds_use_all_labels_kept_out_of_training(spark):
    # made-up words; the rare language has too few toxic texts for a sample to calibrate it
    rng = np.random.default_rng(8)
    words = {"aa": ["kalo", "miru", "loka", "rumi"], "bb": ["schein", "verung", "einver", "ungsch"]}
    rows = []
    for k in range(1500):
        lang = "bb" if k % 25 < 2 else "aa"
        rows.append((" ".join(rng.choice(words[lang], 30)) + (" vile" if k % 4 == 0 else ""), int(k % 4 == 0), lang))
    labelled = spark.createDataFrame(rows, "text string, toxic int, lang string")
    model = toxicity.fit_toxicity(labelled, language.fit_languages(labelled), sample=300)
    assert set(model.thresholds) == {"", "aa", "bb"}
    out = toxicity.score_toxicity(spark.createDataFrame([(k, t) for k, (t, *_) in enumerate(rows)], "doc_id bigint, text string"), model).collect()
    assert sum((r.score >= toxicity.THRESHOLD) != bool(rows[r.id][1]) for r in out) <= 15


def test_copies_of_a_text_do_not_swell_the_training_sample(spark, monkeypatch):
    trained, train = [], toxicity.train
    monkeypatch.setattr(toxicity, "train", lambda texts: trained.extend(texts) or train(texts))
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 20))
    common = spark.range(5000).select(F.concat(F.lit("common text "), "id").alias("text")).orderBy(place).first().text      # surely in the sample
    rows = [(common, 0)] * 2000 + [(f"text number {k}", k % 2) for k in range(4000)]
    toxicity.fit_toxicity(spark.createDataFrame(rows, "text string, toxic int"), language.LanguageFilters([], np.zeros((0, 1 << language.SLOT_BITS), np.uint64), np.zeros(0)), sample=300)
    assert 300 <= len(trained) <= 600 and {y for _, y in trained} == {0, 1}


def test_toxicity_of_a_corpus_with_labels_in_a_table(spark):
    # made-up words; one text in four has the toxic one, in long texts far from their start
    rng = np.random.default_rng(9)
    words = [f"w{k}" for k in range(300)]
    rows = [(k, " ".join(rng.choice(words, 6000 if k % 50 < 2 else 40)) + (" vile" if k % 4 == 0 else ""), "clash") for k in range(1600)]
    rows += [(2000, None, ""), (2001, "", ""), (2001, "", ""), (None, rows[4][1], "")]
    labels = [(k, int(k % 4 == 0)) for k in range(0, 1600) if k % 3] + [(1, None), (5000, 1), (None, 1), (2000, 1), (2, 0), (2, 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, raw string")
    none = language.LanguageFilters([], np.zeros((0, 1 << language.SLOT_BITS), np.uint64), np.zeros(0))
    out = toxicity.score_corpus(docs, spark.createDataFrame(labels, "doc_id bigint, toxic int"), none, sample=700).collect()
    assert len(out) == len(rows) and all(0 <= r.score <= 1 for r in out)
    learned = [r for r in out if r.id is not None and r.id < 1600]
    assert sum((r.score >= toxicity.THRESHOLD) != (r.id % 4 == 0) for r in learned) <= 16
    unlabelled = toxicity.score_corpus(docs, spark.createDataFrame([], "doc_id bigint, toxic int"), none)
    assert unlabelled.count() == len(rows)

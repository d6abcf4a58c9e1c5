"""Corpus operators on small made-up documents, compared with plain Python versions of each job."""

import collections
import hashlib
import itertools
import math
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from webdigest.llm import encoding, language, licenses, mixing, near, nearest, quality, scoring, substrings, surrogates

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, lang string, source string, n_words string, score string, size string, ids string"


def made_up_texts():
    """Invented words: plain texts, edge cases, copies with and without changes, and a very long text."""
    rng = random.Random(7)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(300)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 120))) for _ in range(40)]
    words = texts[3].split() + rng.choices(vocabulary, k=80)
    near_copy = [*words]
    near_copy[50] = "changed"
    return [
        *texts, None, "", " \n\t ", "one", "one", texts[5], texts[5], " ".join(words), " ".join(near_copy),
        "a b c d e f g h " * 6, "same line here\nsame line here\nother\n\n", "x" * 70_000, "y" + " " * 5_000 + "z" * 10,
        " ".join(rng.choices(vocabulary, k=40_000)), texts[0][:60] + "Ünïcode space" + texts[1][:60], "#*$ % & | <b>",
    ]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    # The last columns clash with names of results.
    rows = [(i, t, "en" if i % 3 else None, [None, "a", "b", "ü"][i % 4], "x", "x", "x", "x") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def by_id(df):
    rows = df.collect()
    found = {r.doc_id: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_mix_comes_near_its_targets(spark, docs, texts):
    found = by_id(mixing.mix_sources(docs))
    assert {i: r["size"] for i, r in found.items()} == {i: len(WORD.findall(t or "")) for i, t in texts.items()}
    total = sum(r["size"] for r in found.values())
    targets = {r.source: (r.target, r.source_size) for r in found.values()}
    assert math.isclose(sum(t for t, _ in targets.values()), 1.5 * total)
    assert all(t <= 2 * size + 1e-6 for t, size in targets.values())
    assert all(r.taken == r.copies * r["size"] and r.copies <= 2 for r in found.values())
    many = spark.range(30_000).select(F.col("id").alias("doc_id"), F.lit("one two").alias("text"), F.when(F.col("id") % 3 == 0, "a").when(F.col("id") % 3 == 1, "b").alias("source"))
    mixed = mixing.mix_sources(many)
    for r in mixed.groupBy("source", "target").agg(F.sum("taken").alias("taken")).collect():
        assert abs(r.taken - r.target) < 0.03 * r.target
    assert mixing.repeat_documents(mixed).count() == mixed.agg(F.sum("copies")).first()[0]


def test_license_places_and_templates(docs, texts, spark):
    wording = {
        0: "Licensed under the Apache License, Version 2.0.", 1: "MIT License mit-license", 2: "the mit licenses",
        3: "Neither the name of Some Company nor the names of its contributors may be used to endorse or promote products"
        " derived from this software without specific prior written permission", 4: None,
        5: "Licensed under the Creative Commons CC BY 4.0",
    }
    found = by_id(licenses.scan_licenses(spark.createDataFrame(list(wording.items()), "doc_id bigint, text string")))
    assert (found[0].labels, found[0].n_base, found[0].first_word, found[0].score) == ("apache,apache-2.0", 1, 3, 1.0)
    assert (found[1].base_labels, found[1].n_base, found[1].first_word, found[1].last_word) == ("mit", 2, 0, 2)
    assert (found[2].labels, found[2].first_word, found[2].score) == ("", None, 0.0)
    assert found[3].labels == "bsd-3-clause-clause"
    assert (found[4].n_words, found[4].labels) == (0, "")
    assert found[5].labels == "cc-by,cc-by-4.0"
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    plain = {i: len(word.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))) for i, t in texts.items()}
    assert {i: r.n_words for i, r in by_id(licenses.scan_licenses(docs)).items()} == plain


@pytest.mark.parametrize("label, text", [
    ("gpl-3.0", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free"
     " Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("lgpl-2.1", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either\nversion 2.1 of the License"),
    ("agpl-3.0", "under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("apache-2.0", "Apache License\nVersion 2.0, January 2004\nhttp://www.apache.org/licenses/"),
    ("cc-by-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("cc-by-nc-sa-4.0", "licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"),
])
def test_published_license_notices(label, text):
    automata = [(name, licenses.compile_template(t)) for name, several in licenses.TEMPLATES.items() for t in several.split("|")]
    found = licenses.scan(text.encode(), {}, automata)
    assert found[5] == label


@pytest.mark.parametrize("template, text, end", [
    ("a [b c] d", "a d", 2), ("a [b c] d", "a b c d", 4), ("a [b c] d", "a b d", -1), ("a {2} d", "a x y d z", 4),
    ("a {2} d", "a x y z d", -1), ("[a] b", "b", 1), ("a {0} b", "a b", 2),
])
def test_automata(template, text, end):
    assert licenses.compile_template(template).match(text.encode().split(), 0) == end


def test_encoding_round_trip(docs, texts, rank_file):
    encoder, _ = encoding.load_encoder(rank_file)
    found = by_id(encoding.encoding_digests(docs, rank_file))
    ids = by_id(encoding.decode_documents(encoding.encode_documents(docs, rank_file), rank_file))
    for i, text in texts.items():
        text = text or ""
        assert found[i].decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert bytes(ids[i].decoded) == text.encode() and len(ids[i].ids) == found[i].n_tokens
        if " " * 1000 not in text:
            assert ids[i].ids == encoder.encode_ordinary(text)


def test_cut_texts_encode_like_whole_ones(rank_file):
    encoder, _ = encoding.load_encoder(rank_file)
    rng = random.Random(3)
    for _ in range(100):
        text = "".join(rng.choices(["ab", "é", " ", "  ", "\n", " ", "\x1c", "1", "'s", "!?"], k=200))
        parts = list(encoding.safe_parts(text, 10))
        assert "".join(parts) == text
        assert [i for p in parts for i in encoder.encode_ordinary(p)] == encoder.encode_ordinary(text)


def test_language_is_found_on_held_out_texts(spark):
    rng = random.Random(5)
    sounds = {"xa": ["ka", "to", "mi", "ru"], "yb": ["schl", "ung", "ein", "ä"]}
    rows = [(i, " ".join("".join(rng.choices(sounds[lang], k=3)) for _ in range(30)), lang) for i in range(300) for lang in [("xa", "yb")[i % 2]]]
    docs = spark.createDataFrame([*rows, (300, None, "xa"), (301, "12 !?", None), (302, "Жук и жаба " * 20, None)], "doc_id bigint, text string, lang string")
    held = language.held_out(F.col("doc_id"))
    found = by_id(language.identify(docs, language.train(docs.where(~held))))
    assert all(found[i].lang_pred == lang and found[i].accepted for i, _, lang in rows)
    assert [(found[i].lang_pred, found[i].score) for i in (300, 301)] == [("und", 0.0)] * 2
    assert not found[302].accepted
    none = language.identify(docs, language.train(docs.where("false")))
    assert {r.lang_pred for r in none.collect()} == {"und"}


def test_letter_chances_sum_to_one():
    grams, _ = language.letter_grams(np.frombuffer(b"abacabad abab", np.uint8), np.array([0, 13]))
    keys, counts = np.unique(grams, return_counts=True)
    models = language.LanguageModels(["x"], [keys], [counts])
    letters = np.unique(grams & np.uint64(0xFFFF))
    for context in np.unique(grams >> np.uint64(16)):
        seen = np.exp(models.log_chances((context << np.uint64(16)) | letters, language.ORDER)).sum()
        new = np.exp(models.log_chances(np.array([(context << np.uint64(16)) | np.uint64(ord("z"))]), language.ORDER)).sum()
        assert abs(seen + new * (65536 - len(letters)) - 1) < 1e-3


def test_quality_measures(docs, texts):
    for i, r in by_id(quality.quality_verdicts(docs)).items():
        text = texts[i] or ""
        words = WORD.findall(text)
        windows = collections.Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        repeated = {k + j for k in range(len(words) - 7) if windows[tuple(words[k : k + 8])] > 1 for j in range(8)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (r["n_words"], r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))


def test_shared_lines_deplete_documents(spark):
    menu = "Home About Contact " * 5
    rows = [(i, f"{menu}\nstory {i} " + ("long " * 25 if i % 2 else ""), "h") for i in range(12)] + [(99, menu + "and more " * 3, None)]
    found = by_id(quality.quality_verdicts(spark.createDataFrame(rows, "doc_id bigint, text string, source string"), most_documents=10, most_repeated=100))
    assert {i for i, r in found.items() if r.kept} == {i for i in range(12) if i % 2} | {99}


def test_shared_lines_are_judged_by_the_size_of_the_host(spark):
    line = " ".join(f"menu{c}" for c in "abcdefghijklmnopqrst")
    letters = lambda n: "".join("abcdefghij"[int(d)] for d in str(n))
    own = lambda i: " ".join(f"{letters(i)}x{letters(k)}" for k in range(15))
    rows = [(i, f"{line}\n{own(i)}", "small") for i in range(50)]
    rows += [(i, f"{line if i < 1_120 else own(7 * i)}\n{own(i)}", "large") for i in range(1_000, 5_000)]
    found = by_id(quality.quality_verdicts(spark.createDataFrame(rows, "doc_id bigint, text string, source string")))
    assert {r.n_shared_words for i, r in found.items() if i < 50} == {20} and not any(found[i].kept for i in range(50))
    assert all(found[i].kept for i in range(1_000, 5_000))  # 120 of 4,000 documents


def test_near_duplicate_classes(spark, docs, texts):
    sets = {i: {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} for i, t in texts.items() if (w := WORD.findall(t or ""))}
    label = {i: i for i in texts}
    for _ in range(3):
        for a, b in itertools.combinations(sets, 2):
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                label[a] = label[b] = min(label[a], label[b])
    found = by_id(near.near_duplicates(docs))
    assert {i: r.class_id for i, r in found.items()} == label
    # A group of near copies over several blocks: each is linked with each other one.
    base = [f"w{i}" for i in range(200)]
    group = [(i, " ".join([*base[:100], f"v{i}", *base[101:]])) for i in range(600)]
    found = by_id(near.near_duplicates(spark.createDataFrame(group, "doc_id bigint, text string")))
    assert {(r.class_id, r.n_links) for r in found.values()} == {(0, 599)}


def test_repeated_passages(docs, texts):
    first = {}
    found = by_id(substrings.remove_repeats(docs))
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        for k in range(len(data) - 49):
            first.setdefault(data[k : k + 50], i)
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 49):
            if first[data[k : k + 50]] < i:
                gone[k : k + 50] = True
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = int((gone & ~np.append([False], gone[:-1])[: len(gone)]).sum())
        assert (bytes(found[i].kept), found[i].n_bytes, found[i].n_removed, found[i].n_spans) == (kept, len(data), int(gone.sum()), spans)


def test_different_surroundings_of_a_frequent_string_are_no_repeats():
    # One string that is the anchor of 400,000 different texts; the last text is there twice.
    rng = np.random.default_rng(4)
    short = 51 - substrings.stretches(50)
    strings = rng.integers(97, 123, 1 << 21, dtype=np.uint8)
    common = int(substrings.Spans(strings).grams(short).argmin())
    n = 400_000
    texts = rng.integers(97, 123, (n, 50), dtype=np.uint8)
    texts[:, 15 : 15 + short] = strings[common : common + short]
    texts[-1] = texts[-2]
    text, _, names, around = substrings.anchors(texts.ravel(), np.arange(n + 1) * 50, 50)
    order = np.lexsort((text, around, names))
    rows = pa.table({"name": names[order].view(np.int64), "around": around[order].view(np.int64), "doc_id": text[order], "at": text[order]})
    assert np.unique(names, return_counts=True)[1].max() == n
    found = pa.Table.from_batches(substrings._sort_out(rows.to_batches(max_chunksize=10_000)))
    assert set(found.filter(found.column("whole")).column("doc_id").to_pylist()) == {n - 1}
    assert sorted(set(found.column("doc_id").to_pylist())) == list(range(n))


@pytest.mark.parametrize("most", [20, 50_000])
def test_parts_of_surroundings_are_repeats(spark, most):
    # Hundreds of texts share a middle of 40 to 60 bytes; their ends are random.
    rng = random.Random(3)
    middle = "".join(rng.choices("abcdefgh", k=60))
    texts = []
    for _ in range(400):
        a, b = rng.randint(0, 10), rng.randint(50, 60)
        texts.append("".join(rng.choices("abcdefgh", k=rng.randint(0, 30))) + middle[a:b] + "".join(rng.choices("abcdefgh", k=rng.randint(0, 30))))
    first = {}
    found = by_id(substrings.remove_repeats(spark.createDataFrame(enumerate(texts), "doc_id bigint, text string"), most=most))
    for i, text in enumerate(texts):
        gone = {j for k in range(len(text) - 49) if first.setdefault(text[k : k + 50], i) < i for j in range(k, k + 50)}
        assert (bytes(found[i].kept).decode(), found[i].n_removed) == ("".join(c for j, c in enumerate(text) if j not in gone), len(gone))


def test_repeats_of_rows_without_an_id(spark):
    text = "a passage of well over fifty bytes that every one of these rows holds"
    rows = substrings.remove_repeats(spark.createDataFrame([(None, text), (1, text), (2, text), (None, None)], "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_bytes, r.n_removed, r.n_spans) for r in rows) == [
        (0, 0, 0, 0), (0, len(text), 0, 0), (1, len(text), 0, 0), (2, len(text), len(text), 1)]


def test_best_matches(spark):
    rng = np.random.default_rng(2)
    vectors = {i: [float(x) for x in rng.normal(size=6)] for i in range(300)}
    vectors |= {i: [0.5] * 6 for i in range(300, 420)} | {500: None, 501: [1.0, None] * 3, 502: [float("nan")] * 6, 503: [float("inf")] * 6}
    df = spark.createDataFrame(list(vectors.items()), "vec_id bigint, embedding array<float>")
    found = collections.defaultdict(list)
    for r in nearest.best_matches(df, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    whole = {i: np.floor(256 * np.float32(v).astype(float)) for i, v in vectors.items() if i < 500}
    for q in range(0, 500, 50):
        if q in whole:
            scores = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
            assert found[q] == [(i, -s) for s, i in scores]
    assert len(found) == 9


def test_document_scores(docs, texts):
    held = F.col("doc_id") % 10 == 0
    found = by_id(scoring.score_documents(docs, held))
    tokens = {i: [*(re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(t or "")), None] for i, t in texts.items()}
    counts = collections.Counter(w for i, t in tokens.items() if i % 10 for w in t)
    n, v = sum(counts.values()), len(counts)
    for i, t in tokens.items():
        r = found[i]
        assert (r.n_tokens, r.n_known, r.train_tokens, r.held_out) == (len(t), sum(counts[w] > 0 for w in t), n, i % 10 == 0)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in t), rel_tol=1e-9)
        assert r["score"] < 0


def test_word_order_is_learned_from_all_documents(spark):
    # Each document holds one of 3,000 runs of two words, and its tokens count once.
    docs = spark.range(3_000).select(F.concat_ws(" ", F.lit("a"), F.col("id"), F.lit("b " * 300)).alias("text"))
    counts = scoring.frequent(scoring.word_counts(docs), scoring.SENT)
    lexicon = scoring.Lexicon(counts.word.to_numpy(np.int64).view(np.uint64), counts.n.to_numpy())
    model = scoring.RecurrentModel(counts.n.to_numpy()[:100], 3_000, 3_000)
    assert scoring.train_model(docs, lexicon, model, 3_000 * 303) == 3_000 * 303
    # After "b" comes "b" or, one time in 300, the end.
    b, end = 0, model.words + 1
    assert model.score(np.array([b] * 50 + [end]), np.array([0, 51]))[0] > -20


def test_surrogates_keep_format_and_identity(spark):
    # Invented people and numbers.
    text = "Mr. Smith and Anna Müller: call +1 (974) 555-3436 or mail a.b@mail.example.com; Müller pays with 4111 1111 1111 1111"
    rows = [(1, text), (2, None), (3, "nothing private, version 2.0"), (4, "Anna Müller at 10.20.30.40, token = \"0123456789abcdef01\"")]
    found = by_id(surrogates.replace_personal_data(spark.createDataFrame(rows, "doc_id bigint, text string"), b"key"))
    new = found[1].text
    assert found[1].kinds == "card,email,first,last,phone" and found[2].text is None and found[3].text == rows[2][1]
    for entity in ("Smith", "Anna", "Müller", "974", "a.b@mail", "4111 1111"):
        assert entity not in new
    first, last = re.search(r"and (\S+) (\S+):", new).groups()
    assert new.count(last) == 2 and f"{first} {last} at " in found[4].text
    card = re.search(r"\d{4} \d{4} \d{4} \d{4}", new)[0].replace(" ", "")
    assert surrogates._check_digit(card[:-1]) == int(card[-1])


@pytest.mark.parametrize("text, private", [
    # Invented or well-known people, and numbers from documentation.
    ("Ask Kevin Brown today", ["Kevin", "Brown"]), ("When John F. Kennedy spoke", ["John", "Kennedy"]), ("Mr İnönü wrote", ["İnönü"]),
    ("Mr 田中 wrote", ["田中"]), ("call +33 1 42 68 53 00 now", ["42 68 53 00"]), ("call 415 555 2671 now", ["415 555 2671"]),
    ("Yesterday, Anna Müller came", ["Anna", "Müller"]), ("He left. Kevin Brown stayed", ["Kevin", "Brown"]),
    ("So (Anna Müller) said", ["Anna", "Müller"]), ('So "Anna Müller" said', ["Anna", "Müller"]), ("So: Anna Müller; then", ["Anna", "Müller"]),
    ("Ask Kevin James today", ["Kevin", "James"]), ("Ask Mr Scott today", ["Scott"]), ("Mr さくら wrote", ["さくら"]), ("Mr ธนา wrote", ["ธนา"]),
    ("When Anna Müller came. Later Anna left", ["Anna", "Müller"]), ("Ask Mary Ann Smith today", ["Mary", "Ann ", "Smith"]),
    ("Dear Priya Patel, thanks", ["Priya", "Patel"]), ("Yesterday, Wei Zhang said so", ["Wei", "Zhang"]), ("My name is Grace Hopper indeed", ["Grace", "Hopper"]),
    ("from 2001:db8::8a2e:370:7334 today", ["2001:db8::8a2e:370:7334"]), ("pay to DE89 3704 0044 0532 0130 00 now", ["3704 0044 0532 0130 00"]),
])
def test_private_data_is_found(text, private):
    new, kinds = surrogates.replace_entities(text, surrogates.Surrogates(b"key"))
    assert kinds and not any(entity in new for entity in private)
    assert (new.split()[0], new.split()[-1], len(new.split())) == (text.split()[0], text.split()[-1], len(text.split()))


def test_a_person_has_one_surrogate_in_a_text():
    text = "Anna Müller came with Mary Ann Smith. Later Anna left; Ms Müller phoned Smith."  # made up
    new, _ = surrogates.replace_entities(text, surrogates.Surrogates(b"key"))
    anna, mueller, _, _, _, _, smith, _, again, _, _, last, _, phoned = new.replace(".", "").replace(";", "").split()
    assert (anna, mueller, smith) == (again, last, phoned) and len({anna, mueller, smith}) == 3


@pytest.mark.parametrize("text", ["The sun said Nothing at all.", "Peter left. Then it rained.", "A New Day was born", "See Berlin and Paris, Texas"])
def test_other_capitals_stay(text):
    assert surrogates.replace_entities(text, surrogates.Surrogates(b"key")) == (text, [])


def test_surrogates_are_distinct():
    made = surrogates.Surrogates(b"key")
    three = ["".join(d) for d in itertools.product("0123456789", repeat=3)]
    new = [made.characters("x", d) for d in three]
    assert sorted(new) == three and all(a != b for a, b in zip(three, new))


def test_empty_tables(spark, docs, rank_file):
    none = docs.where("false")
    results = [
        mixing.mix_sources(none), licenses.scan_licenses(none), encoding.encoding_digests(none, rank_file), quality.quality_verdicts(none),
        near.near_duplicates(none), substrings.remove_repeats(none), scoring.score_documents(none, F.lit(False)),
        surrogates.replace_personal_data(none, b"key"), language.identify(none, language.train(none)),
        nearest.best_matches(spark.createDataFrame([], "vec_id bigint, embedding array<float>"), F.lit(True)),
    ]
    assert [df.count() for df in results] == [0] * len(results)


def test_one_of_each_keeps_texts_without_an_id_of_their_own(spark):
    import corpus_pipeline

    rows = [(None, "no id here"), (None, "nor is one here"), (1, "first text"), (1, "second text"), (2, "first text"), (None, "first text"), (3, "third"), (3, "third")]
    kept = corpus_pipeline.one_of_each(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), "").collect()
    assert sorted((r.text, r.doc_id) for r in kept) == [("first text", 1), ("no id here", None), ("nor is one here", None), ("second text", 1), ("third", 3)]


def test_stages_keep_the_columns(spark, docs):
    import corpus_pipeline

    table = docs.select("doc_id", "text", "lang", "source", F.length("text").cast("long").alias("n_chars"))
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, table, "")
        if name != "encoding":
            assert kept.columns == table.columns and kept.schema == table.schema or name == "source_mix"
            table = kept.cache()
        assert kept.count() > 0


def test_stages_leave_other_columns_alone(spark, docs):
    import corpus_pipeline

    # Columns that have the names of what the operators work with.
    clashing = ["copy", "size", "target", "taken", "copies", "source_size", "n_replaced", "kinds", "_key", "class_id", "score", "row"]
    table = docs.select("doc_id", "text", "lang", "source", *[F.concat(F.lit(c), F.col("doc_id").cast("string")).alias(c) for c in clashing])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        table = stage(spark, table, "").cache()
        rows = table.collect()
        assert rows and all(r[c] == f"{c}{r.doc_id}" for r in rows for c in clashing), name

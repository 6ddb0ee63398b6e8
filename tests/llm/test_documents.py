"""Document operators against brute force, on rows made up for the tests."""

import hashlib
import random
import re
import time

import pytest
from pyspark.sql import functions as F

from boletim.llm import language_model
from boletim.llm.decontamination import benchmark_hits
from boletim.llm.language_id import language_of, read_vocabulary, train_language_models
from boletim.llm.language_model import score_texts
from boletim.llm.licences import scan_licences
from boletim.llm.near_dedup import near_duplicates
from boletim.llm.personal_data import KINDS, Tagger, find_personal_data, pattern_spans
from boletim.llm.quality import train_quality, quality_of

SCHEMA = "doc_id long, text string, lang string, component_id long, score string"
ENGLISH = "the river runs over the old stones while children walk along the water and sing".split()
GERMAN = "der alte Mann geht mit seinem Hund durch den Wald und singt ein Lied über die Berge".split()


def frame(spark, texts, langs=None):
    """Documents with extra columns whose names clash with those of the results."""
    rows = [(i, t, langs[i] if langs else None, -1, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, None, None, None, None)], SCHEMA)


def sentences(words, n, seed=1, length=40):
    pick = random.Random(seed)
    return [" ".join(pick.choices(words, k=length)) for _ in range(n)]


def edited(text, pick, share):
    return " ".join(w if pick.random() > share else w + "x" for w in text.split())


def test_near_duplicates_equal_all_pairs(spark):
    pick = random.Random(4)
    vocabulary = [f"w{k}" for k in range(400)]
    bases = sentences(vocabulary, 6, length=120)
    texts = [edited(b, pick, e) for b in bases for e in (0, 0, 0.01, 0.02, 0.03, 0.05, 0.08)]
    texts += ["", "  ", "one two", "One  two", "x " * 5000, None]
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(a):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = {r.doc_id: r for r in near_duplicates(frame(spark, texts)).collect()}
    assert [found[i].component_id for i in range(len(texts))] == group
    assert [found[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert found[None].kept and found[None].component_id is None


def test_near_duplicates_of_an_empty_table(spark):
    assert near_duplicates(frame(spark, []).where("false")).count() == 0


def test_benchmark_hits_equal_every_window(spark):
    words = [f"t{k}" for k in range(300)]
    items = [*sentences(words, 4, 2, 30), "short item, here", "", None]
    texts = [" ".join([*sentences(words, 1, k, 25), *items[k % 4].split()[k : k + 8 + k]]) for k in range(12)]
    texts += ["a short ITEM here too", "short item", "", None]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    expected = []
    for text in texts:
        own, hit, met = split(text), set(), set()
        for number, item in enumerate(items):
            w = split(item)
            n = min(10, len(w))
            for k in range(len(w) - n + 1 if n else 0):
                for at in range(len(own) - n + 1):
                    if own[at : at + n] == w[k : k + n]:
                        hit |= set(range(at, at + n))
                        met.add(number)
        expected.append((len(own), len(hit), hashlib.sha256(",".join(sorted(map(str, met))).encode()).hexdigest()))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    rows = {r.doc_id: r for r in benchmark_hits(frame(spark, texts), benchmark).collect()}
    assert [(rows[i].n_words, rows[i].n_hit, rows[i].items_sha256) for i in range(len(texts))] == expected
    assert len(rows) == len(texts) + 1


def test_pattern_spans_and_rows(spark):
    # Invented addresses and numbers; the card number is a published test number.
    text = "mail a.b@c.example.org or +1 (555) 010-1234; 10.0.0.256 and 10.0.0.25, 4111 1111 1111 1111 or 4111 1111 1111 1112"
    found = [(KINDS[k], text[a:b]) for a, k, b in pattern_spans(text)]
    assert found == [("email", "a.b@c.example.org"), ("phone", "+1 (555) 010-1234"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111")]
    rows = {r.doc_id: r for r in find_personal_data(frame(spark, [text, "", "no data", "9" * 3000])).collect()}
    assert (rows[0].n_email, rows[0].n_ip, rows[0].n_card, rows[0].n_phone) == (1, 1, 1, 1)
    assert all(rows[k].spans == "" for k in (1, 2, 3, None))


def test_a_tag_comes_from_the_window_that_sees_most_around_it():
    import numpy as np

    class Edgy(Tagger):
        """Sees a phone number at the left edge of its second window alone."""

        def decode(self, x):
            tags = np.zeros(x.shape, int)
            tags[1, :12] = [7] + [8] * 11
            return tags

    # The number is made up for the test.
    assert Edgy().spans("x" * 32 + "555 010-1234", []) == []


def test_numbers_with_thousands_of_zeros_are_read():
    text = "at " + "0" * 5000 + "10.0.0.1 and " + "9" * 5000 + ".1.1.1"
    assert pattern_spans(text) == [(3, 1, 5011)]


def test_a_long_list_of_numbers_takes_time_in_proportion():
    import time

    import numpy as np

    class Eager(Tagger):
        """Takes every character for the start of a phone number."""

        def decode(self, x):
            return np.full(x.shape, 7)

    # Phone numbers made up for the test.
    text = "+55 11 91234-5678\n" * 100_000
    base = pattern_spans(text)
    assert len(base) == 100_000
    began = time.time()
    assert Eager().spans(text, base) == []
    assert time.time() - began < 30


def test_the_tagger_finds_what_the_patterns_miss(spark):
    # Phone numbers and texts made up for the test.
    pick = random.Random(6)

    def number():
        return f"({pick.randrange(10, 99)}) {pick.randrange(90000, 99999)}-{pick.randrange(1000, 9999)}"

    texts = [f"{' '.join(pick.choices(ENGLISH, k=9))} +55 {number()} {' '.join(pick.choices(ENGLISH, k=9))}" for _ in range(400)]
    plain = [f"{' '.join(pick.choices(ENGLISH, k=6))} {number()} {' '.join(pick.choices(ENGLISH, k=6))}" for _ in range(40)]
    rows = {r.doc_id: r for r in find_personal_data(frame(spark, texts + plain)).collect()}
    found = [rows[k] for k in range(400, 440)]
    assert all(r.n_phone == 0 for r in found)
    exact = [f"phone:{t.index('(')}:{t.index('(') + 15}" for t in plain]
    assert sum(r.spans == e for r, e in zip(found, exact, strict=True)) >= 36


def test_tagger_gradient_is_that_of_its_likelihood():
    import numpy as np

    draw = np.random.default_rng(0)
    tagger, x, y = Tagger(), draw.integers(0, 10, (3, 7)), draw.integers(0, 9, (3, 7))

    def loss():
        s, total = tagger.scores(x)[0], 0.0
        for row, tags in zip(s, y, strict=True):
            a = row[0]
            for t in range(1, len(row)):
                a = np.log(np.exp(a[:, None] + tagger.p["next"]).sum(axis=0)) + row[t]
            path = row[np.arange(len(row)), tags].sum() + tagger.p["next"][tags[:-1], tags[1:]].sum()
            total += np.log(np.exp(a).sum()) - path
        return total / len(x)

    gradient = tagger.gradient(x, y)
    for name, at in (("hf", (2, 5)), ("hb", (3, 40)), ("xf", (int(x[0, 0]), 7)), ("out", (4, 2)), ("next", (1, 3))):
        tagger.p[name][at] += 1e-5
        up = loss()
        tagger.p[name][at] -= 2e-5
        assert gradient[name][at] == pytest.approx((up - loss()) / 2e-5, rel=1e-3, abs=1e-7)
        tagger.p[name][at] += 1e-5


def test_languages_of_held_out_texts(spark):
    texts = [*sentences(ENGLISH, 30), *sentences(GERMAN, 30)]
    models = train_language_models(frame(spark, texts, ["en"] * 30 + ["de"] * 30), read_vocabulary())
    tests = frame(spark, [*sentences(ENGLISH, 5, 9, 6), *sentences(GERMAN, 5, 9, 6), "", "12 !?", "a" * 5000])
    rows = {r.doc_id: r.p for r in tests.select("doc_id", language_of(models, F.col("text")).alias("p")).collect()}
    assert [rows[i].lang_pred for i in range(12)] == ["en"] * 5 + ["de"] * 5 + ["und"] * 2
    assert rows[None].lang_pred == "und" and all(0 <= r.score <= 1 for r in rows.values())


def test_a_word_scores_the_sum_over_all_segmentations():
    import numpy as np

    from boletim.llm.language_id import PieceModels

    pieces = ["a", "ab", "abcabcabcabc", "b", "bc", "bca", "c", "ca"]
    weights = np.random.default_rng(1).random((len(pieces), 2))
    table = dict(zip(pieces, weights, strict=True))

    def total(word):
        if not word:
            return np.ones(2)
        cuts = [table[word[:k]] * total(word[k:]) for k in range(1, len(word) + 1) if word[:k] in table]
        return sum(cuts, np.zeros(2))

    words = ["a", "abc", "abcabc", "abcabcabcabca", "ccab"]
    assert np.allclose(np.exp(PieceModels(["x", "y"], pieces, weights).score(words)), [total(w) for w in words])


def test_a_rare_language_is_learned(spark):
    texts = [*sentences(ENGLISH, 400), *sentences(GERMAN, 2)]
    models = train_language_models(frame(spark, texts, ["en"] * 400 + ["de"] * 2), read_vocabulary(), 20)
    assert models.languages == ["de", "en"]


def test_word_frequencies_and_a_proper_model(spark):
    import math
    from collections import Counter

    texts = [*sentences(ENGLISH, 20), "unseen zebra", ""]
    docs = frame(spark, texts).withColumn("train", F.coalesce(F.col("doc_id") < 20, F.lit(False)))
    counts = Counter(w for t in texts[:20] for w in [*t.split(), ""])
    n, v = sum(counts.values()), len(counts)
    rows = {r.doc_id: r for r in score_texts(docs).collect()}
    for i, text in enumerate(texts):
        words = [*text.split(), ""]
        assert rows[i].base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in words))
        assert (rows[i].n_tokens, rows[i].n_known) == (len(words), sum(counts[w] > 0 for w in words))
        assert rows[i].score < 0
    assert rows[20].score < rows[21].score == rows[None].score


def test_a_text_is_likelier_than_its_words_shuffled(spark):
    line = "one old river runs over seven grey stones"
    shuffled = "stones grey over one runs seven river old"
    docs = frame(spark, [line] * 30 + sentences(ENGLISH, 5) + [line, shuffled]).withColumn("train", F.coalesce(F.col("doc_id") < 35, F.lit(False)))
    rows = {r.doc_id: r for r in score_texts(docs).collect()}
    assert rows[35].base_score == pytest.approx(rows[36].base_score)
    assert rows[35].score > rows[36].score + 3


def test_rare_spellings_keep_their_contexts(spark, monkeypatch):
    pick = random.Random(3)
    words = sorted({"".join(pick.choices("abcdeé", k=8)) for _ in range(60)})
    counts = spark.createDataFrame([(k, bytearray(w.encode()), 1) for k, w in enumerate(words)], "key long, word binary, c long")
    whole = {r.key: r.p for r in language_model.fit_words(counts).collect()}
    monkeypatch.setattr(language_model, "DEEP_DISHES", 20)
    assert {r.key: r.p for r in language_model.fit_words(counts).collect()} == pytest.approx(whole)


def test_words_of_many_texts_at_once():
    import pyarrow as pa

    from boletim.llm.words import space_words

    texts = [" a  B\tc\n", "", " \n", None, "É\u00a0x\x1cy Z\x0b\x0c\rz", "a b a"]
    words, tokens, sizes = language_model.split_words(pa.array(texts, pa.string()))
    found = [words.split(b" ")[k] for k in tokens]
    assert found == [w for t in texts for w in [*space_words(t), b""]]
    assert sizes.tolist() == [len(space_words(t)) + 1 for t in texts]


def test_scores_without_training_texts_or_any_texts(spark):
    docs = frame(spark, ["old stones", ""]).withColumn("train", F.lit(False))
    rows = {r.doc_id: r for r in score_texts(docs).collect()}
    assert all(r.n_known == r.train_tokens == 0 and r.score < 0 for r in rows.values())
    assert rows[0].n_tokens == 3 and rows[0].score < rows[1].score == rows[None].score
    assert score_texts(docs.where("false")).count() == 0


def test_files_of_finished_steps_are_removed(spark):
    from boletim.llm.housekeeping import drop_old_shuffles

    def shuffled():
        files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {n for n in (files.apply(k).getName() for k in range(files.size())) if n.startswith("shuffle_") and n.endswith(".data")}

    before = shuffled()
    counts = spark.range(10_000).groupBy((F.col("id") % 100).alias("k")).count().checkpoint()
    own = shuffled() - before
    assert own
    drop_old_shuffles(spark)
    deadline = time.time() + 5
    while own & shuffled() and time.time() < deadline:
        time.sleep(0.1)
    assert not own & shuffled() and counts.count() == 100


def test_quality_of_held_out_texts(spark):
    good = [". ".join(sentences(ENGLISH, 5, k, 12)) + "." for k in range(30)]
    bad = [" ".join(f"{w}$$$ ###" for w in s.split()) for s in sentences(ENGLISH, 30, 3)]
    labels = spark.createDataFrame([(k, int(k < 30)) for k in range(50)], "doc_id long, quality int")
    field = train_quality(frame(spark, good + bad), labels)
    rows = frame(spark, [good[0], bad[-1], ""]).select(quality_of(field, "text").alias("q")).collect()
    assert rows[0].q > 0.7 and rows[1].q < 0.3 and all(0 <= r.q <= 1 for r in rows)


def test_quality_learned_from_long_texts_alone(spark):
    good = "\n".join(f"{s}." for s in sentences(ENGLISH, 3000, 2, 12))
    bad = "\n".join(" ".join(f"{w}$$$ ###" for w in s.split()) for s in sentences(ENGLISH, 3000, 3, 12))
    # The third document has both labels and teaches nothing.
    labels = spark.createDataFrame([(0, 1), (1, 0), (2, 0), (2, 1), (None, 1), (3, None)], "doc_id long, quality int")
    docs = frame(spark, [good, bad, good])
    rows = docs.select("doc_id", quality_of(train_quality(docs, labels), "text").alias("q")).where("doc_id is not null").orderBy("doc_id").collect()
    assert rows[0].q > 0.8 and rows[1].q < 0.2


def test_licence_notices(spark):
    texts = ["intro\nReleased under the MIT License.\nend", "\n".join(sentences(ENGLISH, 9)), "All rights reserved.", "", "all the rights of a reserved man in the old wood"]
    rows = {r.doc_id: r for r in scan_licences(frame(spark, texts)).collect()}
    assert [rows[i].families for i in range(5)] == [["mit"], [], ["proprietary"], [], []]
    assert (rows[0].notices[0].start, rows[0].notices[0].end) == (6, 37)


def test_notices_of_common_licences(spark):
    gpl = "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General\nPublic License as published by the Free Software Foundation."
    notices = {
        gpl: "gpl",
        "SPDX-License-Identifier: MIT": "mit",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "mpl",
        "Released under CC0 1.0.": "cc0",
        "Licensed under the GNU Lesser General Public License, version 2.1.": "lgpl",
        "Licensed under CC BY-SA 4.0.": "cc-by-sa",
        "Licensed under CC BY 4.0.": "cc-by",
        "This work is licensed under the Old River License, version 7.": "unknown",
    }
    texts = [f"{ENGLISH[1]} {ENGLISH[5]}\n{n}\n{' '.join(ENGLISH)}" for n in notices] + sentences(ENGLISH, 30)
    rows = {r.doc_id: r for r in scan_licences(frame(spark, texts)).collect()}
    assert [rows[i].families for i in range(len(texts))] == [[f] for f in notices.values()] + [[]] * 30


def test_licences_granted_and_only_mentioned(spark):
    # Made-up sentences, some close to wordings used in training: the first ones put a work under a
    # licence, the others only speak of licences.
    notices = {
        "The sources of this tool are free to use under the terms of the GNU GPL.": ["gpl"],
        "Unless stated otherwise, the content of this page is licensed under CC BY-SA 4.0.": ["cc-by-sa"],
        "This module is distributed under the ISC License.": ["isc"],
        "Licensed under the MIT License or the Apache License, Version 2.0.": ["apache", "mit"],
        "GPLv3": ["gpl"],
        "Everything here is made available under the Mozilla Public License 2.0.": ["mpl"],
        "This firmware is released under the Green Hill Public License.": ["unknown"],
        "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files, to deal\nin the software without restriction.": ["mit"],
    }
    mentions = [
        "She failed the exam of the MIT license office in Boston", "Our blog compares the Apache License with the MIT License.", "The MIT License is popular because it is short.",
        "We moved away from the BSD License after a long debate.", "Lawyers argue about the GNU General Public License.", "My brother lost his driving licence in June.",
        "A friend of mine teaches at MIT.", "Copyright holders met in Paris.", "",
    ]
    texts = [*notices, *mentions, *sentences(ENGLISH, 30), None]
    rows = {r.doc_id: r for r in scan_licences(frame(spark, texts)).collect()}
    assert [rows[i].families for i in range(len(notices))] == list(notices.values())
    assert [t for i, t in enumerate(texts) if i >= len(notices) and t and rows[i].families] == []


def test_licences_of_no_documents(spark):
    assert scan_licences(frame(spark, ["a"]).where("false")).collect() == []

"""Licence notices in texts: a trained paragraph classifier, confirmed by template comparison.

Sparse word n-gram logistic regression judges every paragraph: no notice, a notice of one of the
families, or a notice of an unknown licence.  It learns from whole notices and also from sentences that
only mention a licence.  The family it predicts stands if the paragraph holds the family's name or most
of its standard text, and is ``unknown`` otherwise.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boletim.llm.housekeeping import tidy
from boletim.llm.words import WordHashes, gram_hashes

# Licence families and the names that notices give them.
NAMES = {
    "agpl": ["GNU Affero General Public License", "GNU AGPL", "AGPL", "AGPLv3", "AGPL-3.0"],
    "apache": ["Apache License, Version 2.0", "Apache License", "Apache Software License", "Apache 2.0", "Apache-2.0 license"],
    "boost": ["Boost Software License", "Boost Software License, Version 1.0", "BSL-1.0"],
    "bsd": ["BSD License", "BSD-style license", "3-Clause BSD License", "2-Clause BSD License", "BSD-3-Clause", "BSD-2-Clause", "0BSD"],
    "cc0": ["CC0", "CC0 1.0", "CC0 1.0 Universal", "Creative Commons Zero"],
    "epl": ["Eclipse Public License", "Eclipse Public License 2.0", "EPL-2.0"],
    "gpl": ["GNU General Public License", "GNU General Public License, version 3", "GNU GPL", "GPL", "GPLv2", "GPLv3", "GPL-3.0", "GPL version 2"],
    "isc": ["ISC License", "ISC"],
    "lgpl": ["GNU Lesser General Public License", "GNU Lesser General Public License, version 2.1", "GNU Library General Public License", "GNU LGPL", "LGPL", "LGPLv3", "LGPL-2.1"],
    "mit": ["MIT License", "MIT Licence", "MIT"],
    "mpl": ["Mozilla Public License", "Mozilla Public License, v. 2.0", "MPL 2.0"],
    "proprietary": [],
    "unlicense": ["Unlicense"],
}
for _codes, _names in (("", ""), ("-NC", "-NonCommercial"), ("-NC-ND", "-NonCommercial-NoDerivatives"), ("-NC-SA", "-NonCommercial-ShareAlike"), ("-ND", "-NoDerivatives"), ("-SA", "-ShareAlike")):
    NAMES[f"cc-by{_codes.lower()}"] = [f"CC BY{_codes}", f"CC BY{_codes} 4.0", f"Creative Commons Attribution{_names}", f"Creative Commons Attribution{_names} 4.0 International License"]
# Standard texts that need not name their licence.
TEXTS = {
    "apache": [
        "You may not use this file except in compliance with the License. You may obtain a copy of the License at",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an as is basis.",
    ],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met."],
    "cc0": ["To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."],
    "gpl": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation."],
    "isc": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."],
    "mit": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the software without restriction."],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License. If a copy of the MPL was not distributed with this file, you can obtain one."],
    "proprietary": ["All rights reserved."],
    "unlicense": ["This is free and unencumbered software released into the public domain."],
    # Terms that stand in many licences and name none.
    "unknown": [
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the software.",
        "The software is provided as is, without warranty of any kind, express or implied, including the warranties of merchantability and fitness for a particular purpose.",
        "Without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the software.",
    ],
}
# Wordings that put a work under a licence, for training.
GRANTS = [
    "{}", "{}.", "Licensed under {}.", "Licensed under the {}.", "Released under the {}.", "Released under {}.", "License: {}", "SPDX-License-Identifier: {}",
    "This work is licensed under the {}.", "This work is licensed under a {}.", "This program is licensed under the {}.", "Distributed under the {}.",
    "Distributed under the terms of the {}.", "This project is available under the {}, see the file LICENSE.", "The code is released under the terms of the {}.",
    "Use of this source code is governed by a {}.", "This file is subject to the terms of the {}.", "This program is made available under the terms of the {}.",
    "This library is free software under the {}.", "All content of this site is published under {} unless noted otherwise.", "You may use and share this text under the {}.",
    "The accompanying materials are made available under the {}.", "The data are provided under {}.", "Copyright 2020 the authors. {}.",
    "Licensed under either the {} or the {}.", "Dual-licensed under {} and {}.", "You can copy, change and pass on this tool under the conditions of the {}.",
    "The photos are licensed {} by their owners.", "These sources are free software, licensed under the terms of the {}.", "This package is open source under the {}.",
]
# Sentences that speak of licences and grant nothing, for training.
MENTIONS = [
    "Our article compares the {} with the {}.", "She wrote her thesis about the {}.", "The {} is older than the {}.", "Many companies avoid the {} for legal reasons.",
    "What is the difference between the {} and the {}?", "He gave a talk on the history of the {}.", "The office of the {} is closed on Monday.",
    "Most developers prefer the {} to the {}.", "The court had to decide what the {} means.", "I never understood the {}.", "They asked a lawyer about the {} last week.",
    "Is the {} compatible with the {}?", "The exam had a question on the {}.", "A survey counts how many projects use the {}.", "The book explains the {} in simple words.",
    "In those years the {} was still new and few people knew it.", "The team left the {} behind and chose another one.", "Critics of the {} say that it is too long.",
    "This chapter looks at the {} and at the {}.", "The students read the {} aloud in class.", "We discussed whether the {} would be a good choice.", "The author of the {} lives in a small town.",
    "Her driving licence expired in May.", "The bar lost its licence to sell beer.", "The licence fee rises again this year.", "He is a licensed doctor in two states.",
    "Copyright law differs from country to country.", "The police checked his licence and let him go.", "A fishing license costs ten dollars at the office.", "The rights of workers were the subject of the meeting.",
    "The table by the window was reserved for all of us.", "The museum has the copyright to the picture.", "They sold the license for the game to a larger company.", "You need a permit or a license to work here.",
    "The shop was licensed under the old law.", "Copyright was the topic of the day.", "The club works under the rules of the public.", "With.", "Mit.",
]
UNKNOWN = "unknown"
CLASSES = ["", UNKNOWN, *sorted(NAMES)]
BITS = 16
BACKGROUND, SHORT = 4_000, 2_000
ROUNDS, RATE, DECAY = 50, 0.08, 1e-3
PROBABILITY, SHARE = 0.5, 0.75
_WORDS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
_CUES = {b"license", b"licence", b"licensed", b"licenced", b"licensing", b"copyright", b"copyleft", b"spdx", b"reserved"}
_BREAK = re.compile(r"\n|[.!?] +(?=[^\W\d_a-z])")


def notice_words(paragraph: str) -> list[bytes]:
    return paragraph.encode().lower().translate(_WORDS).split()


def paragraphs(text: str) -> list[tuple[int, int]]:
    """Start and end of every sentence or line, whichever is shorter."""
    cuts = [(m.start() + (m.group() != "\n"), m.end()) for m in _BREAK.finditer(text)]
    return list(zip([0, *(b for _, b in cuts)], [*(a for a, _ in cuts), len(text)], strict=True))


def features(paragraphs: list[list[bytes]], hashes: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """Slots of the words and word pairs of all paragraphs, and their number in each.

    Pairs with the paragraph's edges count too: they tell a bare name from a name in a sentence.
    """
    edge = [b""]
    flat = hashes.of([*chain.from_iterable(chain(edge, p) for p in paragraphs), b""])
    slots = np.stack([gram_hashes(flat[:-1], 1), gram_hashes(flat, 2)], axis=1) >> np.uint64(64 - BITS)
    return slots.ravel().astype(np.int64), np.array([2 * len(p) + 2 for p in paragraphs])


@cache
def _names() -> tuple[re.Pattern, dict[bytes, str]]:
    families = {b" ".join(notice_words(n)): family for family, names in NAMES.items() for n in names}
    longest = sorted(families, key=len, reverse=True)
    return re.compile(b"(?<= )(?:%b)(?= )" % b"|".join(longest)), families


def confirmed(words: list[bytes]) -> set[str]:
    """Families whose name, or most of whose standard text, is in the words.

    ``unknown`` is among them if the words speak of a licence or hold terms common to many.
    """
    pattern, families = _names()
    own, line = set(words), b" %b " % b" ".join(words)
    found = {families[name] for name in pattern.findall(line)}
    if not _CUES.isdisjoint(own):
        found.add(UNKNOWN)
    for family, texts in TEXTS.items():
        for wanted in map(notice_words, texts):
            if b" %b " % b" ".join(wanted) in line or len(wanted) > 3 and len(own.intersection(wanted)) >= SHARE * len(set(wanted)):
                found.add(family)
    return found


def lessons(plain: list[list[bytes]], draw: np.random.Generator) -> list[tuple[list[bytes], int, int]]:
    """Words, class and wording of every training paragraph.

    Notices come in every wording under every name; those of unknown licences bear invented names.
    Standard texts come whole and in the pieces that line breaks leave of them.  Paragraphs of a
    few words, known and new, teach that a word by itself is no sign of a licence.
    """
    out = []
    known = [(n, CLASSES.index(family)) for family, names in NAMES.items() for n in names]
    vocabulary = np.array(sorted({w.decode() for p in plain for w in p if w.isalpha()} or {"plain", "sample", "words"}))
    for wording, grant in enumerate(GRANTS):
        for name, label in known:
            other, second = known[draw.integers(len(known))]
            # A bare word of three letters can mean anything.
            if wording > 1 or len(name) > 3:
                words = notice_words(grant.format(name, other))
                out += [(words, k, wording) for k in ([label, second] if grant.count("{}") > 1 else [label])]
        for kind in ("License", "Public License", "License, version 7", "Software License 1.0", "Community Licence", "Source License 3") * 4:
            name = f"{draw.bytes(4).hex()} {draw.choice(vocabulary)} {kind}"
            if wording > 1:  # A bare name may just as well be a heading about it.
                out.append((notice_words(grant.format(name, name)), 1, wording))
    for wording, mention in enumerate(MENTIONS):
        pairs = [(n, known[draw.integers(len(known))][0]) for n, _ in known] if "{}" in mention else [()] * 20
        out += [(notice_words(mention.format(*pair)), 0, wording) for pair in pairs]
    for family, texts in TEXTS.items():
        for words in map(notice_words, texts):
            for size in {len(words), min(len(words), 12), min(len(words), 9)}:
                for k in range(len(words) - size + 1):
                    out += [(words[k : k + size], CLASSES.index(family), k)] * (6 if size == len(words) else 1)
    new = [([draw.bytes(8) for _ in range(draw.integers(1, 16))], 0, k) for k in range(SHORT)]
    short = [(notice_words(" ".join(draw.choice(vocabulary, draw.integers(1, 4)))), 0, k) for k in range(2 * SHORT)]
    bare = {tuple(words) for words, label, _ in out if label}
    alone = [([w], 0, k) for k, w in enumerate(sorted({w for words, _, _ in out for w in words})) if (w,) not in bare]
    return out + new + short + 2 * alone + [(p, 0, k) for k, p in enumerate(plain)]


class NoticeClassifier:
    """Softmax regression over hashed words and word pairs."""

    def __init__(self):
        self.weights = np.zeros((1 << BITS, len(CLASSES)), np.float32)
        self.heat = 1.0

    def scores(self, slots: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Summed weights of each paragraph's slots over the root of their number."""
        return np.add.reduceat(self.weights[slots], np.cumsum(sizes) - sizes) / np.sqrt(sizes)[:, None]

    def probabilities(self, paragraphs: list[list[bytes]], hashes: WordHashes) -> np.ndarray:
        return _softmax(self.scores(*features(paragraphs, hashes)) / self.heat)

    def learn(self, slots: np.ndarray, sizes: np.ndarray, labels: np.ndarray) -> None:
        """Adam on the log-loss; paragraphs without a notice weigh as much as all others together."""
        self.weights[:] = 0
        used, at = np.unique(slots, return_inverse=True)
        owner, root = np.repeat(np.arange(len(sizes)), sizes), np.sqrt(sizes)[:, None]
        truth = np.eye(len(CLASSES))[labels]
        share = 1 / np.maximum(1, truth.sum(axis=0))
        share[0] *= len(CLASSES) - 1
        share = (truth @ share)[:, None] / share.dot(truth.sum(axis=0))
        own = np.zeros((len(used), len(CLASSES)))
        mean, spread = np.zeros_like(own), np.zeros_like(own)
        for step in range(1, ROUNDS + 1):
            miss = (truth - _softmax(self.scores(slots, sizes))) * share / root
            slope = np.stack([np.bincount(at, miss[owner, k], len(used)) for k in range(len(CLASSES))], axis=1) - DECAY / len(used) * own
            mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
            own += RATE * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-7)
            self.weights[used] = own

    def fit(self, background: list[str]) -> NoticeClassifier:
        """Learn notices and mentions against other paragraphs.

        A first round without a fifth of the wordings finds the temperature under which those are
        likeliest, which calibrates the probabilities; the second learns from all.
        """
        words, labels, wordings = zip(*lessons([w for p in background if (w := notice_words(p))], np.random.default_rng(3)), strict=True)
        slots, sizes = features(words, WordHashes())
        labels, test = np.array(labels), np.array(wordings) % 5 == 4
        held_out = np.repeat(test, sizes)
        self.learn(slots[~held_out], sizes[~test], labels[~test])
        scores = self.scores(slots[held_out], sizes[test])
        self.heat = max((0.25, 0.5, 0.7, 1.0, 1.4, 2.0, 4.0), key=lambda heat: np.log(_softmax(scores / heat)[np.arange(len(scores)), labels[test]] + 1e-12).sum())
        self.learn(slots, sizes, labels)
        return self


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train_notices(docs: DataFrame) -> NoticeClassifier:
    """Fit the classifier with at most 4,000 paragraphs of the corpus as background, chosen by a hash.

    Paragraphs that speak of licences or hold most of a standard text are no background.
    """
    share = int(1_000_000 * min(1.0, 4 * BACKGROUND / max(1, docs.count()))) + 1
    lines = (
        docs.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share)
        .select(F.explode(F.split("text", "\n")).alias("p"))
        .where("length(p) between 1 and 2000")
        .distinct()
    )
    found = [r.p for r in lines.orderBy(F.xxhash64("p"), "p").limit(BACKGROUND).collect()]
    parts = [p[a:b] for p in found for a, b in paragraphs(p)[:1]]
    return NoticeClassifier().fit([p for p in parts if _CUES.isdisjoint(words := notice_words(p)) and not any(f in TEXTS for f in confirmed(words))])


def predicted_families(model: NoticeClassifier, words: list[bytes], hashes: WordHashes) -> tuple[set[str], float]:
    """Confirmed families of a notice and its probability of being one.

    The likeliest family's names are taken out and the rest is judged again, so that a notice can
    offer several licences.
    """
    pattern, families = _names()
    found: set[str] = set()
    first = None
    while True:
        p = model.probabilities([words], hashes)[0]
        first = 1 - float(p[0]) if first is None else first
        family = CLASSES[2 + int(p[2:].argmax())]
        if 1 - p[0] < PROBABILITY or family in found or family not in confirmed(words):
            return found, first
        found.add(family)
        words = pattern.sub(lambda m, f=family: b"" if families[m.group()] == f else m.group(), b" %b " % b" ".join(words)).split()


def notices(model: NoticeClassifier, text: str, hashes: WordHashes) -> list[dict]:
    """Families, places and probabilities of the notices in a text.

    A notice that runs on over line ends is judged as a whole.  What reads like a part of a licence next
    to a named notice belongs to that notice.
    """
    spans = [(a, b, words) for a, b in paragraphs(text) if (words := notice_words(text[a:b]))]
    if not spans:
        return []
    chances = 1 - model.probabilities([words for _, _, words in spans], hashes)[:, 0]
    joined: list[dict] = []
    for k in np.flatnonzero(chances >= PROBABILITY).tolist():
        start, end, words = spans[k]
        before = joined[-1] if joined and joined[-1]["last"] == k - 1 else None
        if before and text[before["end"] - 1] not in ".!?" and text[before["end"] : start].strip(" \t\r") == "\n":
            before |= {"end": end, "last": k, "words": before["words"] + words}
        else:
            joined.append({"start": start, "end": end, "first": k, "last": k, "words": words})
    found: list[dict] = []
    weak = {UNKNOWN, "proprietary"}
    for notice in joined:
        families, chance = predicted_families(model, notice["words"], hashes)
        if chance < PROBABILITY:
            continue
        # Open licences reserve all other rights too.
        notice |= {"families": families - {"proprietary"} or families or {UNKNOWN}, "probability": chance}
        before = found[-1] if found and found[-1]["last"] == notice["first"] - 1 else None
        if before and (notice["families"] <= weak or notice["families"] == before["families"]):
            before |= {k: notice[k] for k in ("end", "last")}
        elif before and before["families"] <= weak:
            found[-1] = notice | {"start": before["start"]}
        elif notice["families"] != {UNKNOWN} or UNKNOWN in confirmed(notice["words"]):
            found.append(notice)
    return [{"family": f} | {k: r[k] for k in ("start", "end", "probability")} for r in found for f in sorted(r["families"])]


def licences_in(model: NoticeClassifier, text: str | Column) -> Column:
    """Number of notices, their families (sorted, distinct) and places in a text column."""

    @tidy
    def scan(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hashes = WordHashes()
        for batch in texts:
            found = [notices(model, text.as_py() or "", hashes) for text in batch]
            yield pa.array([{"n_notices": len(f), "families": sorted({n["family"] for n in f}), "notices": f} for f in found], _FOUND)

    return F.arrow_udf(scan, "n_notices long, families array<string>, notices array<struct<family:string,start:long,end:long,probability:double>>")(text)


_NOTICE = pa.struct([("family", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("probability", pa.float64())])
_FOUND = pa.struct([("n_notices", pa.int64()), ("families", pa.list_(pa.string())), ("notices", pa.list_(_NOTICE))])


def scan_licences(docs: DataFrame) -> DataFrame:
    """Licence notices of every row of ``docs``.

    Needs ``doc_id`` and ``text``.  A notice takes whole sentences or lines, several if it is wrapped; one that
    names several licences has an entry for each.  Null and empty texts hold no notice, and repeated rows each keep theirs.
    """
    docs = docs.select("doc_id", "text")
    return docs.select("doc_id", licences_in(train_notices(docs), "text").alias("l")).select("doc_id", "l.*")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of the ``documents`` table."""
    return scan_licences(spark.read.parquet(f"{data_dir}/documents.parquet"))

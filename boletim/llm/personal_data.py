"""Personal data in texts: exact patterns plus a character-level BiLSTM with a CRF on top.

The patterns find e-mail and IP addresses, payment cards and international phone numbers.
The tagger, trained in numpy from labelled spans, adds forms that the patterns miss, such as
phone numbers without a country code.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boletim.llm.housekeeping import tidy

KINDS = ("email", "ip", "card", "phone")
TAGS = 1 + 2 * len(KINDS)
WINDOW, STRIDE = 64, 32
HIDDEN = 12
TRAINING_WINDOWS, TRAINING_DOCUMENTS = 2_000, 20_000
STEPS, BATCH = 160, 64

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_MARKS = " \n@.-+()_%:/,"


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [int(d) * 2 - 9 * (int(d) > 4) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _fits(kind: str, text: str) -> bool:
    digits = _digits(text)
    if kind == "ip":
        parts = text.split(".")
        return len(parts) == 4 and all(re.fullmatch("0*[0-9]{1,3}", p) and int(p[-3:]) <= 255 for p in parts)
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn(digits)
    return 10 <= len(digits) <= 15 if kind == "phone" else True


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind number and end of everything that the patterns find, in order."""
    found = []
    at, last = text.find("@"), 0
    while at >= 0:
        begin = at
        while begin > last and (text[begin - 1].isascii() and (text[begin - 1].isalnum() or text[begin - 1] in "._%+-")):
            begin -= 1
        domain = _DOMAIN.match(text, at + 1) if begin < at else None
        if domain:
            found.append((begin, 0, domain.end()))
        last = domain.end() if domain else at + 1
        at = text.find("@", last)
    for kind, pattern in enumerate((_IP, _CARD, _PHONE), 1):
        found += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if _fits(KINDS[kind], m.group())]
    return sorted(found)


def _classes() -> np.ndarray:
    table = np.full(0x300, 4, np.int64)
    for k in range(0x300):
        c = chr(k)
        table[k] = 0 if c in "0123456789" else 1 if c.islower() else 2 if c.isupper() else 3
    for k, mark in enumerate(_MARKS):
        table[ord(mark)] = 5 + k
    return table


CLASSES = _classes()
N_CLASSES = 5 + len(_MARKS) + 1
_PAD = N_CLASSES - 1


def window_starts(text: str) -> list[int]:
    """Starts of the overlapping windows that hold a digit or an at sign.

    Every kind has one of the two, so no other window can hold personal data.
    """
    cells = {m.start() // STRIDE for m in re.finditer("[0-9@]", text)}
    return sorted({c * STRIDE for c in cells} | {(c - 1) * STRIDE for c in cells if c})


def encoded_windows(text: str, starts: list[int]) -> np.ndarray:
    points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    out = np.full((len(starts), WINDOW), _PAD)
    for k, s in enumerate(starts):
        part = points[s : s + WINDOW]
        out[k, : len(part)] = np.where(part < len(CLASSES), CLASSES[np.minimum(part, len(CLASSES) - 1)], 4)
    return out


class Tagger:
    """Bidirectional LSTM over character classes, with a linear-chain CRF over its tags."""

    def __init__(self, seed: int = 5):
        draw = np.random.default_rng(seed)
        self.p = {}
        for way in "fb":
            self.p[f"x{way}"] = draw.normal(0, 0.4, (N_CLASSES, 4 * HIDDEN))
            self.p[f"h{way}"] = draw.normal(0, 0.25, (HIDDEN, 4 * HIDDEN))
        self.p["out"] = draw.normal(0, 0.3, (2 * HIDDEN, TAGS))
        self.p["bias"] = np.zeros(TAGS)
        self.p["next"] = np.zeros((TAGS, TAGS))

    def _run(self, x: np.ndarray, way: str):
        """Hidden states of one direction and what the backward pass needs."""
        h = c = np.zeros((len(x), HIDDEN))
        states, trace = np.zeros((len(x), x.shape[1], HIDDEN)), []
        for t in range(x.shape[1]) if way == "f" else range(x.shape[1] - 1, -1, -1):
            z = self.p[f"x{way}"][x[:, t]] + h @ self.p[f"h{way}"]
            gates = 1 / (1 + np.exp(-z[:, : 3 * HIDDEN]))
            i, f, o = np.split(gates, 3, axis=1)
            g = np.tanh(z[:, 3 * HIDDEN :])
            new = f * c + i * g
            trace.append((t, h, c, i, f, o, g, np.tanh(new)))
            c, h = new, o * np.tanh(new)
            states[:, t] = h
        return states, trace

    def scores(self, x: np.ndarray):
        (ahead, tf), (behind, tb) = self._run(x, "f"), self._run(x, "b")
        states = np.concatenate([ahead, behind], axis=2)
        return states @ self.p["out"] + self.p["bias"], states, {"f": tf, "b": tb}

    def marginals(self, s: np.ndarray):
        """Tag and tag-pair probabilities of the CRF by forward and backward sums."""
        n, length, _ = s.shape
        e = np.exp(s - s.max(axis=2, keepdims=True))
        step = np.exp(self.p["next"])
        a, b = np.zeros_like(e), np.ones_like(e)
        a[:, 0] = e[:, 0] / e[:, 0].sum(axis=1, keepdims=True)
        for t in range(1, length):
            a[:, t] = (a[:, t - 1] @ step) * e[:, t]
            a[:, t] /= a[:, t].sum(axis=1, keepdims=True)
        for t in range(length - 2, -1, -1):
            b[:, t] = (e[:, t + 1] * b[:, t + 1]) @ step.T
            b[:, t] /= b[:, t].sum(axis=1, keepdims=True)
        one = a * b
        one /= one.sum(axis=2, keepdims=True)
        two = a[:, :-1, :, None] * step * (e * b)[:, 1:, None, :]
        return one, two / two.sum(axis=(2, 3), keepdims=True)

    def gradient(self, x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the negative log-likelihood of the tag sequences ``y``."""
        s, states, traces = self.scores(x)
        one, two = self.marginals(s)
        d = {k: np.zeros_like(v) for k, v in self.p.items()}
        ds = one - np.eye(TAGS)[y]
        d["next"] = two.sum(axis=(0, 1))
        np.subtract.at(d["next"], (y[:, :-1], y[:, 1:]), 1)
        d["out"] = np.einsum("bth,btk->hk", states, ds)
        d["bias"] = ds.sum(axis=(0, 1))
        dstates = ds @ self.p["out"].T
        for way, cut in (("f", slice(0, HIDDEN)), ("b", slice(HIDDEN, None))):
            dh = dc = np.zeros((len(x), HIDDEN))
            for t, h, c, i, f, o, g, tanh_new in reversed(traces[way]):
                dh = dh + dstates[:, t, cut]
                dc = dc + dh * o * (1 - tanh_new**2)
                dz = np.concatenate([dc * g * i * (1 - i), dc * c * f * (1 - f), dh * tanh_new * o * (1 - o), dc * i * (1 - g**2)], axis=1)
                np.add.at(d[f"x{way}"], x[:, t], dz)
                d[f"h{way}"] += h.T @ dz
                dh, dc = dz @ self.p[f"h{way}"].T, dc * f
        return {k: v / len(x) for k, v in d.items()}

    def fit(self, x: np.ndarray, y: np.ndarray, steps: int = STEPS, seed: int = 1) -> Tagger:
        draw = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.p.items()}
        square = {k: np.zeros_like(v) for k, v in self.p.items()}
        for n in range(1, steps + 1):
            rows = draw.integers(len(x), size=min(BATCH, len(x)))
            for k, g in self.gradient(x[rows], y[rows]).items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.98 * square[k] + 0.02 * g**2
                self.p[k] -= 0.03 * (mean[k] / (1 - 0.9**n)) / (np.sqrt(square[k] / (1 - 0.98**n)) + 1e-6)
        return self

    def decode(self, x: np.ndarray) -> np.ndarray:
        """Best tag sequence of every window."""
        s = self.scores(x)[0]
        best, back = s[:, 0], []
        for t in range(1, s.shape[1]):
            paths = best[:, :, None] + self.p["next"]
            back.append(paths.argmax(axis=1))
            best = paths.max(axis=1) + s[:, t]
        tags = [best.argmax(axis=1)]
        for step in reversed(back):
            tags.append(step[np.arange(len(x)), tags[-1]])
        return np.stack(tags[::-1], axis=1)

    def spans(self, text: str, base: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
        """Spans beyond the base ones, from the tags of all windows taken together.

        Each character takes its tag from the window in which it lies farthest from an edge.  A
        span stays if it meets no base span and its content is possible for its kind.
        """
        starts = window_starts(text)
        if not starts:
            return []
        tags, far = np.zeros(len(text) + WINDOW, np.int8), np.full(len(text) + WINDOW, -1, np.int8)
        depth = np.minimum(np.arange(WINDOW), np.arange(WINDOW)[::-1])
        for k in range(0, len(starts), 1024):
            for s, row in zip(starts[k : k + 1024], self.decode(encoded_windows(text, starts[k : k + 1024])), strict=True):
                own = slice(s, s + WINDOW)
                nearer = depth > far[own]
                tags[own] = np.where(nearer, row, tags[own])
                far[own] = np.maximum(far[own], depth)
        found, open_at, last, kind = [], None, None, 0
        for place in [*np.flatnonzero(tags[: len(text)]).tolist(), None]:
            tag = int(tags[place]) if place is not None else 0
            if open_at is not None and (place is None or place != last + 1 or (tag - 1) // 2 != kind or tag % 2):
                found.append((open_at, kind, last + 1))
                open_at = None
            if open_at is None and place is not None:
                open_at, kind = place, (tag - 1) // 2
            last = place
        starts = [start for start, _, _ in base]
        reached = [0, *accumulate((end for _, _, end in base), max)]
        free = (f for f in found if reached[bisect_left(starts, f[2])] <= f[0])
        return [f for f in free if _possible(KINDS[f[1]], text[f[0] : f[2]])]


def _possible(kind: str, text: str) -> bool:
    if kind == "email":
        return bool(re.fullmatch(r"[^\s@]+@[^\s@]+\.[^\s@]+", text))
    return _fits(kind, text) and (kind != "phone" or bool(re.fullmatch(r"[(+]?[0-9][ ().0-9-]*[ ().-][ ().0-9-]*[0-9]", text)))


def labelled_windows(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Windows around digits and at signs with their tags, both as bytes.

    A phone number also appears without its plus sign and country code, with the same label.
    """
    for batch in texts:
        out = []
        for text in batch.to_pylist():
            rows = []
            plain = re.sub(r"\+[0-9]{1,3} ?(?=\()", "", text or "")
            for shown, source in ((text or "", True), (plain, False)):
                if not source and plain == text:
                    continue
                spans = pattern_spans(shown)
                if not source:
                    spans += [(m.start(), 3, m.end()) for m in re.finditer(r"\([0-9]{2,4}\) ?[0-9]{3,5}[ -][0-9]{4}", shown)]
                tags = np.zeros(len(shown) + WINDOW, np.uint8)
                for begin, kind, end in spans:
                    tags[begin:end] = 2 + 2 * kind
                    tags[begin] = 1 + 2 * kind
                starts = window_starts(shown)[:50]
                rows += [w.astype(np.uint8).tobytes() + tags[s : s + WINDOW].tobytes() for s, w in zip(starts, encoded_windows(shown, starts), strict=True)]
            out.append(rows)
        yield pa.array(out, pa.list_(pa.binary()))


def train_tagger(docs: DataFrame) -> Tagger | None:
    """Fit the tagger on at most 2,000 labelled windows of about 20,000 documents.

    Both bounds concern training alone.  Gives None where no text holds a digit or an at sign.
    """
    share = int(1_000_000 * min(1.0, TRAINING_DOCUMENTS / max(1, docs.count()))) + 1
    sample = docs.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share)
    windows = sample.select(F.explode(F.arrow_udf(labelled_windows, "array<binary>")("text")).alias("w")).distinct()
    rows = [bytes(r.w) for r in windows.orderBy(F.xxhash64("w")).limit(TRAINING_WINDOWS).collect()]
    if not rows:
        return None
    both = np.frombuffer(b"".join(rows), np.uint8).reshape(len(rows), 2 * WINDOW).astype(np.int64)
    return Tagger().fit(both[:, :WINDOW], both[:, WINDOW:])


def _joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{begin}:{end}" for begin, kind, end in spans)


def personal_data_in(tagger: Tagger | None, text: str | Column, mask: bool = False) -> Column:
    """Personal data of a text column, or with ``mask`` the texts with each span as ``[KIND]``."""

    @tidy
    def find(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            out = []
            for value in batch:
                content = value.as_py()
                base = pattern_spans(content or "")
                spans = sorted(base + (tagger.spans(content, base) if tagger and content else []))
                out.append(masked(content, spans) if mask else _row(base, spans))
            yield pa.array(out, pa.string() if mask else _ROW)

    return F.arrow_udf(find, "string" if mask else ", ".join(f"n_{k} long" for k in KINDS) + ", base_sha256 string, spans string")(text)


_ROW = pa.struct([*((f"n_{k}", pa.int64()) for k in KINDS), ("base_sha256", pa.string()), ("spans", pa.string())])


def _row(base: list, spans: list) -> dict:
    counts = {f"n_{name}": sum(s[1] == k for s in base) for k, name in enumerate(KINDS)}
    return counts | {"base_sha256": hashlib.sha256(_joined(base).encode()).hexdigest(), "spans": _joined(spans)}


def masked(text: str | None, spans: list[tuple[int, int, int]]) -> str | None:
    """The text with its spans replaced; spans that overlap become one."""
    if not spans:
        return text
    parts, last = [], 0
    for begin, kind, end in spans:
        if begin >= last:
            parts += [text[last:begin], f"[{KINDS[kind].upper()}]"]
        last = max(last, end)
    return "".join([*parts, text[last:]])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of every row of ``docs``: counts of the base kinds, their digest and all spans.

    Needs ``doc_id`` and ``text``.  Null and empty texts hold nothing; rows that repeat each keep
    their row.
    """
    docs = docs.select("doc_id", "text")
    return docs.select("doc_id", personal_data_in(train_tagger(docs), "text").alias("p")).select("doc_id", "p.*")


def personal_data_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in the ``documents`` table."""
    return find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))

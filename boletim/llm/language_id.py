"""Language identification by unigram piece models that sum over all segmentations.

Every language has a probability for each piece of a fixed public vocabulary.  A word's
probability in a language is the sum over all ways to cut it into pieces, found by the
forward algorithm; a text's is the product over its words.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from boletim.llm.housekeeping import tidy

TRAINING_ROWS, LANGUAGE_ROWS = 8_000, 2_000
SWEEPS = 3
WORD_MEMO, WORDS_AT_ONCE = 400_000, 10_000
UNKNOWN = "und"
_BASE = np.uint64(0x100000001B3)
# Anything in ASCII but letters parts words.
_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))
_FLOOR = 1e-7


def letter_words(text: str) -> list[bytes]:
    """Lower-cased words of a text, between ASCII characters that are no letters."""
    return text.lower().encode().translate(_LETTERS).split()


def read_vocabulary(folder: str | None = None, name: str = "piece_bpe_32k.model") -> list[str]:
    """Lower-cased pieces of letters; the folder defaults to the variable ``TOKENIZER_DIR``."""
    pieces = SentencePieceProcessor(model_file=os.path.join(folder or os.environ["TOKENIZER_DIR"], name))
    found = {pieces.id_to_piece(k).strip("▁").lower() for k in range(pieces.get_piece_size())}
    return sorted(p for p in found if p.isalpha())


class PieceModels:
    """Piece log-probabilities of several languages and the forward algorithm over them."""

    def __init__(self, languages: list[str], pieces: list[str], weights: np.ndarray):
        self.languages, self.pieces, self.weights = languages, pieces, weights
        keys = np.array([_hash(p) for p in pieces], np.uint64)
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.longest = max(map(len, pieces), default=1)

    def _spans(self, words: list[str]):
        """Piece number of every substring, for each length and position; -1 for none."""
        points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.uint64)
        sizes = np.array([len(w) for w in words])
        ends = np.cumsum(sizes)
        left = np.repeat(ends, sizes) - np.arange(len(points))
        rolled = np.zeros(len(points), np.uint64)
        spans = []
        for size in range(1, self.longest + 1):
            n = len(points) - size + 1
            if n <= 0:
                break
            rolled = rolled[:n] * _BASE + points[size - 1 :] + np.uint64(1)
            at = np.minimum(np.searchsorted(self.keys, rolled), len(self.keys) - 1)
            spans.append(np.where((self.keys[at] == rolled) & (left[:n] >= size), self.order[at], -1))
        return spans, sizes, ends - sizes

    def _walk(self, spans, sizes, starts, backward: bool = False) -> np.ndarray:
        """Scaled sums over all segmentations up to each position of each word."""
        longest = int(sizes.max())
        sums = np.zeros((len(sizes), longest + 1, len(self.languages)))
        sums[np.arange(len(sizes)), sizes if backward else 0] = 1
        for step in range(1, longest + 1):
            rows = np.flatnonzero(sizes >= step)
            to = sizes[rows] - step if backward else np.full(len(rows), step)
            total = np.zeros((len(rows), len(self.languages)))
            for size in range(1, min(step, len(spans)) + 1):
                begin = to if backward else to - size
                piece = spans[size - 1][starts[rows] + begin]
                weight = self.weights[piece]
                weight[piece < 0] = _FLOOR if size == 1 else 0
                total += weight * sums[rows, to + size if backward else begin]
            sums[rows, to] = total
        return sums

    def score(self, words: list[str]) -> np.ndarray:
        """Log-probability of each word (at most 64 letters long) in each language."""
        spans, sizes, starts = self._spans(words)
        return np.log(self._walk(spans, sizes, starts)[np.arange(len(sizes)), sizes] + 1e-300)

    def expected(self, words: list[str], counts: np.ndarray) -> np.ndarray:
        """Expected uses of each piece, for words counted by language."""
        spans, sizes, starts = self._spans(words)
        ahead, behind = self._walk(spans, sizes, starts), self._walk(spans, sizes, starts, True)
        share = counts / (ahead[np.arange(len(sizes)), sizes] + 1e-300)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        place = np.arange(len(owner)) - starts[owner]
        out = np.zeros_like(self.weights)
        for size, found in enumerate(spans, 1):
            hit = np.flatnonzero(found >= 0)
            w, p = owner[hit], place[hit]
            np.add.at(out, found[hit], ahead[w, p] * self.weights[found[hit]] * behind[w, p + size] * share[w])
        return out


def _hash(piece: str) -> int:
    value = 0
    for char in piece:
        value = (value * int(_BASE) + ord(char) + 1) % (1 << 64)
    return value


def _cut(words: list[bytes]) -> list[str]:
    """Words of over 64 letters in parts of 64, which keeps their sums within range."""
    return [t[k : k + 64] for t in (w.decode() for w in words) for k in range(0, len(t), 64)]


def train_language_models(docs: DataFrame, vocabulary: list[str], rows: int = TRAINING_ROWS) -> PieceModels:
    """Fit piece probabilities by expectation maximisation over ``text`` and ``lang``.

    Learns from about ``rows`` rows spread over the table by a hash of their text, and from about
    2,000 rows of each language at least, or all it has; rows with a null text or lang are left out.
    """
    known = docs.where("text is not null and lang is not null").select("text", "lang")
    sizes = known.groupBy("lang").agg(F.count("*").alias("size"))
    share = F.greatest(F.lit(rows / max(1, known.count())), F.lit(LANGUAGE_ROWS) / F.col("size"))
    sample = known.join(F.broadcast(sizes), "lang").where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.floor(share * 1_000_000) + 1).select("text", "lang")

    def part_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, lang in zip(batch["text"].to_pylist(), batch["lang"].to_pylist(), strict=True):
                words = _cut(letter_words(text))
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(words), pa.string()), pa.array(words, pa.string())], ["lang", "word"])

    counts = sample.mapInArrow(part_words, "lang string, word string").groupBy("lang", "word").count().checkpoint()
    languages = sorted(r.lang for r in counts.select("lang").distinct().collect())
    weights = np.full((len(vocabulary), max(1, len(languages))), 1 / max(1, len(vocabulary)))
    models = PieceModels(languages, vocabulary, weights)
    for _ in range(SWEEPS if languages else 0):

        def part_uses(batches: Iterator[pa.RecordBatch], models=models) -> Iterator[pa.RecordBatch]:
            uses = np.zeros_like(models.weights)
            for batch in batches:
                at = np.searchsorted(models.languages, batch["lang"].to_pylist())
                amounts = np.zeros((len(at), len(models.languages)))
                amounts[np.arange(len(at)), at] = batch["count"].to_numpy()
                if len(at):
                    uses += models.expected(batch["word"].to_pylist(), amounts)
            piece, lang = np.nonzero(uses)
            yield pa.RecordBatch.from_arrays([pa.array(piece), pa.array(lang), pa.array(uses[piece, lang])], ["piece", "lang", "uses"])

        # One number for each piece and language: bounded by the vocabulary.
        table = counts.mapInArrow(part_uses, "piece long, lang long, uses double").groupBy("piece", "lang").agg(F.sum("uses").alias("uses")).toPandas()
        uses = np.full(weights.shape, 0.01)
        uses[table["piece"], table["lang"]] += table["uses"]
        models = PieceModels(languages, vocabulary, uses / uses.sum(axis=0))
    return models


def language_of(models: PieceModels, text: str | Column) -> Column:
    """``lang_pred`` and ``score`` of a text column.

    The score is the language's posterior probability with equal priors.  Texts that are null or
    hold no letter get ``und`` and 0.
    """

    @tidy
    def predict(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        rows: dict[bytes, int] = {}
        table = np.zeros((WORD_MEMO, len(models.languages)))
        for batch in texts:
            names, scores = [], []
            for start in range(0, len(batch), 200):
                part = [letter_words(t or "") for t in batch[start : start + 200].to_pylist()]
                new = list(set().union(*part) - rows.keys())
                if len(rows) + len(new) > len(table):
                    rows.clear()
                    new = list(set().union(*part))
                    table = table if len(new) <= len(table) else np.zeros((len(new), len(models.languages)))
                # Words of about one length together: the sums take room for the longest one each.
                new.sort(key=len)
                for k in range(0, len(new) if models.languages else 0, WORDS_AT_ONCE):
                    words = new[k : k + WORDS_AT_ONCE]
                    pieces = [_cut([w]) for w in words]
                    logs = models.score([p for cut in pieces for p in cut])
                    firsts = np.cumsum([0] + [len(cut) for cut in pieces[:-1]])
                    table[len(rows) : len(rows) + len(words)] = np.add.reduceat(logs, firsts)
                    rows.update(zip(words, range(len(rows), len(rows) + len(words)), strict=True))
                for text, words in zip(batch[start : start + 200].to_pylist(), part, strict=True):
                    if not words or not models.languages or not any(map(str.isalpha, text)):
                        names.append(UNKNOWN)
                        scores.append(0.0)
                        continue
                    total = table[np.fromiter(map(rows.__getitem__, words), np.int64, len(words))].sum(axis=0)
                    best = int(total.argmax())
                    names.append(models.languages[best])
                    scores.append(float(1 / np.exp(total - total[best]).sum()))
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    return F.arrow_udf(predict, "lang_pred string, score double")(text)


def remainder(divisor: int) -> Column:
    """The fold of a row: the checksum of its doc_id as text, modulo ``divisor``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def document_models(docs: DataFrame) -> PieceModels:
    """Models learned from the documents outside the held-out fold."""
    return train_language_models(docs.where(remainder(4) != 2), read_vocabulary())


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; ``held_out`` marks the rows that taught nothing."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = docs.select("doc_id", "text").withColumn("p", language_of(document_models(docs), "text"))
    return found.select("doc_id", F.coalesce(remainder(4) == 2, F.lit(False)).alias("held_out"), "p.*")

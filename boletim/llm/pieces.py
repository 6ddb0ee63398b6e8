"""SentencePiece encoding and decoding with byte-pair merges in vectorised rounds.

The words of a batch lie in one flat array of symbols.  Each round finds every word's best
pair, merges its occurrences from the left, and closes the gaps, until no word has a
pair left.  Only words that a task has not met before go through the rounds.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from boletim.llm.housekeeping import tidy

MEMO = 200_000
WORDS_AT_ONCE = 10_000
_SPACE = "▁"


class PieceCodec:
    """Encodes and decodes text exactly as the model's own library does.

    Covers byte-pair models with byte fallback, no text normalisation, a dummy leading
    space and kept white space; other models raise ``ValueError``.
    """

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        norm, kinds = proto.normalizer_spec, [p.type for p in proto.pieces]
        if (
            proto.trainer_spec.model_type != 2
            or not proto.trainer_spec.byte_fallback
            or norm.precompiled_charsmap
            or norm.remove_extra_whitespaces
            or not norm.add_dummy_prefix
            or 4 in kinds
        ):
            raise ValueError("only byte-pair models with byte fallback and plain normalisation are supported")
        self.pieces = [p.piece for p in proto.pieces]
        self.ids = {p.piece: k for k, p in enumerate(proto.pieces) if p.type == 1}
        self.byte_id = {int(p.piece[3:5], 16): k for k, p in enumerate(proto.pieces) if p.type == 6}
        self.byte_of = {k: b for b, k in self.byte_id.items()}
        self.size = len(self.pieces)
        self.numbers = [str(k) for k in range(self.size)]
        self.surfaces = [p.replace(_SPACE, " ") for p in self.pieces]
        self.first = np.full(0x110000, -1, np.int64)
        for piece, k in self.ids.items():
            if len(piece) == 1:
                self.first[ord(piece)] = k
        ranks = np.zeros(self.size)
        pairs = {}
        for piece, k in self.ids.items():
            ranks[k] = -proto.pieces[k].score
            for cut in range(1, len(piece)):
                left, right = self.ids.get(piece[:cut]), self.ids.get(piece[cut:])
                if left is not None and right is not None:
                    pairs[left * self.size + right] = k
        self.keys = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[k] for k in self.keys.tolist()], np.int64)
        self.ranks = ranks[self.merged]
        runs = [len(p) for p in self.ids if not p.strip(_SPACE)]
        longest = max(runs)
        # Spaces merge last and from the left, so all but the end of a long run of them
        # comes apart in runs of the longest length.
        spaces_last = sorted(runs) == list(range(1, longest + 1)) and len({ranks[self.ids[_SPACE * n]] for n in range(2, longest + 1)}) == 1
        head = f"{_SPACE}{{{longest}}}(?={_SPACE}{{{longest + 1}}})|" if spaces_last else ""
        if any(_SPACE in p.lstrip(_SPACE) for p in self.ids):
            raise ValueError("a piece continues after a space")
        # Punctuation, with every character that a piece puts next to it, stands apart from words.
        marks, more = set(), set("!\"#$%&'()*+,-./:;<=>?@[\\]^`{|}~")
        while more - marks:
            marks |= more
            more = {c for p in self.ids if marks & set(p) for c in p if c != _SPACE}
        inside = re.escape("".join(sorted(marks)))
        body = f"(?:[^{inside}{_SPACE}]+|[{inside}]+)"
        self.words = re.compile(f"{head}{_SPACE}*{body}|{_SPACE}+")
        self.memo: dict[str, tuple] = {}

    def split(self, text: str) -> list[str]:
        """Words with their leading spaces; no piece reaches over their borders."""
        return self.words.findall(_SPACE + text.replace(" ", _SPACE)) if text else []

    def encode_words(self, words: list[str]) -> list[tuple[int, str, str]]:
        """Number of ids, the ids joined by commas, and the decoded text of each word."""
        points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.int64)
        flat = self.first[points]
        flat = np.where(flat >= 0, flat, -1 - points)
        owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
        whole, places = [], []
        while len(flat):
            rank, merged = self._ranked(flat[:-1], flat[1:], owner[:-1] == owner[1:])
            rank, merged = np.append(rank, np.inf), np.append(merged, 0)
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            lengths = np.diff(starts, append=len(flat))
            best = np.repeat(np.minimum.reduceat(rank, starts), lengths)
            keep = np.isfinite(best)
            whole.append(flat[~keep])
            places.append(owner[~keep])
            spots = np.flatnonzero((rank == best) & keep)
            if not len(spots):
                break
            spots = self._leftmost(spots, flat, owner, merged, best)
            flat[spots] = merged[spots]
            keep[spots + 1] = False
            flat, owner = flat[keep], owner[keep]
        owner = np.concatenate(places)
        flat = np.concatenate(whole)[np.argsort(owner, kind="stable")].tolist()
        numbers, surfaces = self.numbers, self.surfaces
        out, at = [], 0
        for size in np.bincount(owner, minlength=len(words)).tolist():
            ids = flat[at : at + size]
            at += size
            if min(ids) < 0 or max(ids) in self.byte_of or min(ids) in self.byte_of:
                ids = [i for k in ids for i in ([k] if k >= 0 else [self.byte_id[b] for b in chr(-1 - k).encode()])]
                out.append((len(ids), ",".join(map(str, ids)), self._surface(ids)))
            else:
                out.append((size, ",".join([numbers[k] for k in ids]), "".join([surfaces[k] for k in ids])))
        return out

    def _ranked(self, left: np.ndarray, right: np.ndarray, joined: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and result of merging each pair; the rank is infinite where none exists."""
        key = np.where(joined & (left >= 0) & (right >= 0), left * self.size + right, -1)
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        hit = self.keys[at] == key
        return np.where(hit, self.ranks[at], np.inf), self.merged[at]

    def _leftmost(self, spots, flat, owner, merged, best) -> np.ndarray:
        """The occurrences that merge in this round: from the left, without overlap.

        A merge can open a pair at least as good as the current one; the word's later
        occurrences then wait for the next round, as they would one by one.
        """
        fresh = np.diff(spots, prepend=-2) != 1
        run = np.arange(len(spots)) - np.maximum.accumulate(np.where(fresh, np.arange(len(spots)), 0))
        spots = spots[run % 2 == 0]
        word, result = owner[spots], merged[spots]
        before, after = np.maximum(spots - 1, 0), np.minimum(spots + 2, len(flat) - 1)
        chained = np.diff(spots, prepend=-9) == 2
        left = np.where(chained, np.roll(result, 1), flat[before])
        rank_left, _ = self._ranked(left, result, (spots > 0) & (owner[before] == word))
        rank_right, _ = self._ranked(result, flat[after], (spots + 2 < len(flat)) & (owner[after] == word))
        opens = np.minimum(rank_left, rank_right) <= best[spots]
        seen = np.cumsum(opens) - opens
        first = np.concatenate([[True], word[1:] != word[:-1]])
        base = seen[np.maximum.accumulate(np.where(first, np.arange(len(spots)), 0))]
        return spots[seen == base]

    def learn(self, words: set[str]) -> None:
        """Put the ids and the decoded text of new words into the memo."""
        new = [w for w in words if w not in self.memo]
        if len(self.memo) + len(new) > MEMO:
            self.memo.clear()
            new = list(words)
        for start in range(0, len(new), WORDS_AT_ONCE):
            part = new[start : start + WORDS_AT_ONCE]
            self.memo.update(zip(part, self.encode_words(part), strict=True))

    def encode(self, text: str | None) -> list[int]:
        words = self.split(text or "")
        self.learn(set(words))
        return [int(k) for w in words for k in self.memo[w][1].split(",")]

    def decode(self, ids: list[int]) -> str:
        """Text of the ids, without the dummy leading space."""
        return self._surface(ids).removeprefix(" ")

    def _surface(self, ids: list[int]) -> str:
        out, raw = [], bytearray()
        for k in ids:
            if k in self.byte_of:
                raw.append(self.byte_of[k])
                continue
            if raw:
                out.append(raw.decode(errors="replace"))
                raw = bytearray()
            out.append(self.pieces[k])
        return "".join(out).replace(_SPACE, " ") + raw.decode(errors="replace")


def encoded(model: bytes, as_ids: bool = False):
    """An Arrow UDF that encodes a text column and decodes it again.

    Gives ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` for each text, or its
    array of ids.  Null counts as the empty text, which has no ids.
    """

    @tidy
    def digests(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = PieceCodec(model)
        for batch in texts:
            out = []
            for start in range(0, len(batch), 500):
                split = [codec.split(t or "") for t in batch[start : start + 500].to_pylist()]
                codec.learn(set().union(*split))
                for words in split:
                    found = [codec.memo[w] for w in words]
                    ids = ",".join([f[1] for f in found])
                    if as_ids:
                        out.append(np.fromstring(ids, np.int32, sep=",") if ids else np.empty(0, np.int32))
                        continue
                    text = "".join([f[2] for f in found]).removeprefix(" ")
                    out.append((
                        sum([f[0] for f in found]),
                        hashlib.sha256(ids.encode()).hexdigest(),
                        hashlib.sha256(text.encode()).hexdigest(),
                    ))
            if as_ids:
                ends = np.cumsum([0, *map(len, out)]).astype(np.int32)
                yield pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int32), *out]))
            else:
                columns = list(zip(*out, strict=True)) or [[], [], []]
                yield pa.StructArray.from_arrays(
                    [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.string()), pa.array(columns[2], pa.string())],
                    ["n_tokens", "ids_sha256", "decoded_sha256"],
                )

    kind = "array<int>" if as_ids else "n_tokens long, ids_sha256 string, decoded_sha256 string"
    return F.arrow_udf(digests, kind)


def read_model(folder: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """The tokenizer model; the folder defaults to the variable ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, one row per row of ``docs``."""
    return docs.select("doc_id", encoded(model)("text").alias("e")).select("doc_id", "e.*")


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every text of the ``documents`` table."""
    return encode_texts(spark.read.parquet(f"{data_dir}/documents.parquet"), read_model())

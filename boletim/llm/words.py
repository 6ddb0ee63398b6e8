"""Words of a text as numbers, for tasks that compare texts by their words."""

from __future__ import annotations

import numpy as np
import xxhash

WORD_MEMO = 250_000


class WordHashes(dict):
    """64-bit hashes of words, remembered while a task runs.

    The memo is emptied once it holds ``WORD_MEMO`` words, which bounds its memory and
    changes no hash.
    """

    def __missing__(self, word: bytes) -> int:
        if len(self) >= WORD_MEMO:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def space_words(text: str | None) -> list[bytes]:
    """The text's words between ASCII white space, A-Z lower-cased, as UTF-8."""
    return text.encode().lower().split() if text else []


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (the splitmix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` words, by the position of its first word."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.full(n, size, np.uint64)
    for k in range(size):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + words[k : k + n])
    return out

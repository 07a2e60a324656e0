"""Word codes and word n-gram hashes shared by the text operators."""

from __future__ import annotations

import numpy as np
import xxhash

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WordCodes(dict):
    """64-bit code of every lower-case word, remembered from text to text.

    The memory is emptied when it holds ``limit`` words, so a task's use of
    memory does not grow with its vocabulary.
    """

    def __init__(self, limit: int = 300_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: str) -> int:
        if len(self) >= self.limit:
            self.clear()
        code = self[word] = xxhash.xxh3_64_intdigest(word.encode("utf-8", "surrogatepass"))
        return code

    def of(self, text: str | None) -> np.ndarray:
        """Codes of the words of a text (runs without white space, lower case); null counts as empty."""
        words = text.lower().split() if text else []
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def ngram_codes(codes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the n words that start at each position; one hash of all words if there are fewer than n."""
    if len(codes) == 0:
        return codes
    n = min(n, len(codes))
    size = len(codes) - n + 1
    h = codes[:size].copy()
    for i in range(1, n):
        h *= MULTIPLIER
        h += codes[i : i + size]
    h ^= h >> np.uint64(29)
    h *= MULTIPLIER
    h ^= h >> np.uint64(32)
    return h

"""Token ids of whole texts for a lower-casing word BPE vocabulary, at corpus speed.

The vocabulary file is the one the ``tokenizers`` library reads, and the ids
are the same. Its pre-tokens never hold white space, so a text's ids are those
of its words in a row: each distinct word is encoded once and remembered. New
words go through a byte-pair encoder built from the vocabulary; words outside
the Latin letters are left to the library itself.
"""

from __future__ import annotations

import json
import os
import unicodedata
from functools import cache

import numpy as np
import regex
import tiktoken

WORD_VOCABULARY = "word_bpe_49k.json"
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
PLAIN = regex.compile(r"[\x01-ɏ]*")
END, STOP = "</w>", "\0"
WORD_BYTES = 200  # what a known word takes besides its letters and ids


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder`` or the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: itself if printable, else the next from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(rest)}


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids with the vocabulary at ``path``."""

    def __init__(self, path: str, limit: int = 32 << 20):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.library = Tokenizer.from_file(path)
        self.library.encode_special_tokens = True
        with open(path, encoding="utf-8") as f:
            vocabulary = json.load(f)["model"]["vocab"]
        letters = byte_letters()
        ranks = {bytes(letters[c] for c in token.removesuffix(END)) + STOP.encode() * token.endswith(END): i for token, i in vocabulary.items()}
        self.pairs = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})
        self.is_end = np.zeros(max(ranks.values()) + 1, bool)
        self.is_end[[i for token, i in vocabulary.items() if token.endswith(END)]] = True
        self.limit = limit
        self.forget()

    def forget(self) -> None:
        """Give back the memory of known words, as a task should when it ends."""
        self.known: dict[str, bytes] = {"": b""}
        self.held = 0

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of new words."""
        plain = [w for w in words if PLAIN.fullmatch(w)]
        for w in set(words).difference(plain):
            self.known[w] = np.array(self.library.encode(w, add_special_tokens=False).ids, "<u4").tobytes()
        pieces = [PIECES.findall(unicodedata.normalize("NFC", w).lower()) for w in plain]
        ids = np.array(self.pairs.encode_ordinary("".join(p + STOP for word in pieces for p in word)), "<u4")
        ends = np.r_[0, np.flatnonzero(self.is_end[ids]) + 1][np.cumsum([0, *map(len, pieces)])] * 4
        data = ids.tobytes()
        for w, a, b in zip(plain, ends.tolist(), ends[1:].tolist()):
            self.known[w] = data[a:b]

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text; none for null and empty texts."""
        if not text:
            return b""
        words = text.replace("\n", " ").split(" ")
        known = self.known
        if new := {w for w in words if w not in known}:
            if self.held > self.limit:
                self.forget()
                known, new = self.known, set(words)
            self._learn([*new])
            self.held += sum(WORD_BYTES + 2 * len(w) + len(known[w]) for w in new)
        return b"".join(map(known.__getitem__, words))


@cache
def word_encoder(path: str) -> WordEncoder:
    """One encoder per Python worker and file."""
    return WordEncoder(path)

"""Token ids of whole texts with a word cache in front of a tokenizer.

Made for lower-casing tokenizers that drop white space and never join letters
with anything else: there a text's ids are the ids of its white-space
separated pieces in a row, and a piece of lower-case letters goes to the
vocabulary as it is. Natural text repeats most pieces, so the tokenizer sees
few of them; the rest is array look-ups.
"""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from marquee.llm import words

CACHE_PIECES = 1_500_000
"""The cache starts anew at this many pieces, about 60 MB."""

MARKS = ",.;:!?"

# Byte-level vocabularies write bytes that are no printable Latin-1 character as characters from 256 on.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_LETTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


class TokenCache:
    """Ids of texts as unsigned 32-bit integers."""

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.marks = {m: self.tokenizer.encode(m, add_special_tokens=False).ids for m in MARKS}
        self._forget()

    def _forget(self) -> None:
        self.piece = np.zeros(0, dtype=np.uint64)  # sorted hashes; aligned with start and size
        self.start = self.size = np.zeros(0, dtype=np.int64)
        self.ids = np.zeros(0, dtype="<u4")

    def _piece_ids(self, piece: str) -> list[int]:
        """Ids of one white-space separated piece; most are a word with at most one mark after it."""
        word, mark = (piece[:-1], piece[-1]) if piece[-1] in MARKS else (piece, "")
        if word.isascii():
            plain = word.isalpha()
        else:
            plain = word.isalpha() and word == word.lower() and unicodedata.is_normalized("NFC", word)
            word = word.encode().decode("latin-1").translate(BYTE_LETTERS)
        if not plain:
            return self.tokenizer.encode(piece, add_special_tokens=False).ids
        ids = [token.id for token in self.model.tokenize(word)]
        return ids + self.marks[mark] if mark else ids

    def _learn(self, w: words.Words, hashes: np.ndarray, first: np.ndarray) -> None:
        data = w.data.tobytes().lower()
        flat: list[int] = []
        ends = [0]
        for a, b in zip(w.start[first].tolist(), w.end[first].tolist()):
            flat += self._piece_ids(data[a:b].decode())
            ends.append(len(flat))
        at = np.searchsorted(self.piece, hashes)
        self.piece = np.insert(self.piece, at, hashes)
        self.start = np.insert(self.start, at, len(self.ids) + np.array(ends[:-1]))
        self.size = np.insert(self.size, at, np.diff(ends))
        self.ids = np.concatenate([self.ids, np.array(flat, dtype="<u4")])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and where each text's ids begin (one more entry ends the last); null texts have none."""
        if any("<|" in (t or "") for t in texts.to_pylist()):  # special tokens are matched as written
            found = [e.ids for e in self.tokenizer.encode_batch_fast([t or "" for t in texts.to_pylist()], add_special_tokens=False)]
            return np.array([i for ids in found for i in ids], dtype="<u4"), np.cumsum([0, *map(len, found)])
        if len(self.piece) > CACHE_PIECES:
            self._forget()
        w = words.split(texts, words.SPACED_LOWER)
        if not len(w.hash):
            return np.zeros(0, dtype="<u4"), np.zeros(len(texts) + 1, dtype=np.int64)
        pieces, first, which = np.unique(w.hash, return_index=True, return_inverse=True)
        at = np.searchsorted(self.piece, pieces)
        new = np.ones(len(pieces), dtype=bool)
        inside = at < len(self.piece)
        new[inside] = self.piece[at[inside]] != pieces[inside]
        if new.any():
            self._learn(w, pieces[new], first[new])
            at = np.searchsorted(self.piece, pieces)
        size, start = self.size[at][which], self.start[at][which]
        end = np.cumsum(size)
        ids = self.ids[np.repeat(start - end + size, size) + np.arange(end[-1])]
        return ids, np.concatenate([[0], end])[w.first]

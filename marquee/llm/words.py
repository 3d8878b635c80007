"""Words, word hashes and word-window hashes of whole texts, vectorised.

Works on the UTF-8 bytes of an Arrow string column. Word separators are
ASCII bytes, so every other byte (all of any non-ASCII character) belongs to
a word and no text needs decoding. Hashes are the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
"""Texts are handled in runs of about this many bytes, which bounds memory; a longer text forms its own run."""

_BASE = np.uint64(0x9E3779B97F4A7C15 | 5)
_SPACE = [0x20, *range(0x09, 0x0E)]


class Alphabet(NamedTuple):
    """Which bytes belong to words, and a random code for every byte."""

    in_word: np.ndarray
    code: np.ndarray


def _alphabet(separators: Iterable[int], ignore_case: bool) -> Alphabet:
    in_word = np.ones(256, dtype=bool)
    in_word[list(separators)] = False
    code = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 256, dtype=np.uint64)
    if ignore_case:
        code[ord("A") : ord("Z") + 1] = code[ord("a") : ord("z") + 1]
    return Alphabet(in_word, code)


SPACED = _alphabet(_SPACE, ignore_case=False)
"""Words are runs of anything but ASCII white space, compared unchanged."""

SPACED_LOWER = _alphabet(_SPACE, ignore_case=True)
"""Like ``SPACED``, but A-Z equal a-z."""

ALPHANUMERIC = _alphabet([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)], ignore_case=True)
"""Words are runs of ASCII letters, digits and non-ASCII characters; A-Z equal a-z."""


class Words(NamedTuple):
    """Words of a run of texts: text ``i`` has words ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray  # UTF-8 bytes of all texts
    first: np.ndarray
    start: np.ndarray  # byte positions of each word in data
    end: np.ndarray
    hash: np.ndarray


_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and their inverses modulo 2**64, up to ``n``."""
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, SLICE_BYTES + SLICE_BYTES // 4)
        inverse = np.uint64(pow(int(_BASE), -1, 2**64))
        tables = []
        for factor in (_BASE, inverse):
            table = np.full(size, factor, dtype=np.uint64)
            table[0] = 1
            tables.append(np.multiply.accumulate(table))
        _powers, _inverses = tables
    return _powers, _inverses


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def hash_spans(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each ``values[start:end]``, from one running sum."""
    powers, inverses = _power_tables(len(values) + 1)
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers[: len(values)], out=total[1:])
    return mix((total[end] - total[start]) * inverses[start])


def split(texts: pa.Array, alphabet: Alphabet) -> Words:
    """Words of an Arrow string array; null texts have none."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    edges = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", dtype=np.uint8)[edges[0] : edges[-1]]
    edges = edges - edges[0]
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = alphabet.in_word[data]
    starts = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    cuts = edges[(edges > 0) & (edges < len(data))]  # a word ends where its text ends
    starts[cuts] = inside[cuts + 1]
    ends[cuts - 1] = inside[cuts]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return Words(data, np.searchsorted(start, edges), start, end, hash_spans(alphabet.code[data], start, end))


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of ``size`` words within one text."""
    n = len(words.hash)
    text_end = np.repeat(words.first[1:], np.diff(words.first))
    at = np.flatnonzero(np.arange(n) + size <= text_end)
    return at, hash_spans(words.hash, at, at + size)


def text_of(words: Words, n: np.ndarray) -> np.ndarray:
    """Which text each word number belongs to."""
    return np.searchsorted(words.first, n, side="right") - 1


def slices(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows of about ``size`` bytes of text each."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = batch.column(column).cast(pa.large_string()).fill_null("")
        offsets = np.frombuffer(sizes.buffers()[1], dtype=np.int64)[sizes.offset : sizes.offset + len(sizes) + 1]
        at = 0
        while at < batch.num_rows:
            to = int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1
            to = min(max(to, at + 1), batch.num_rows)
            yield batch.slice(at, to - at)
            at = to

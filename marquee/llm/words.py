"""Word hashes of whole texts, computed on Arrow buffers.

A word is a run of bytes of one class, with A-Z lower-cased.  Both classes
split at ASCII bytes only, so working on UTF-8 bytes gives the same words as
working on characters.  Hashes have 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Words between white space: everything but space, tab, line feed, vertical tab, form feed, return.
SPACED = np.array([b not in b" \t\n\v\f\r" for b in range(256)])
#: Words of letters and digits: ASCII letters and digits and every non-ASCII character.
LETTERS = np.array([b > 127 or chr(b).isalnum() for b in range(256)])

_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)
_BASE = 0x9E3779B97F4A7C15
#: Bytes hashed at a time; bounds the working memory however long a text is.
_SLICE = 1 << 20


def text_batches(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The batches in smaller ones, which bounds what is held for their words."""
    for batch in batches:
        for k in range(0, batch.num_rows, rows):
            yield batch.slice(k, rows)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit integers over all their bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    p = np.full(n, _BASE, dtype=np.uint64)
    p[0] = 1
    return np.multiply.accumulate(p)


def _slices(data: np.ndarray, begin: int, end: int, kept: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of about ``_SLICE`` bytes that end where no word goes on."""
    while begin < end:
        stop = min(begin + _SLICE, end)
        while stop < end and kept[data[stop]]:
            gaps = np.flatnonzero(~kept[data[stop : stop + 4096]])
            stop = min(stop + (int(gaps[0]) if gaps.size else 4096), end)
        yield begin, stop
        begin = stop


def word_hashes(texts: pa.Array, kept: np.ndarray, prefix: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a column, and the index of each text's first word.

    The second array has one entry more than there are texts.  A null text
    has no words.  With ``prefix``, only that many bytes of a word count.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)
    hashes, starts = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for begin, stop in _slices(data, int(offsets[0]), int(offsets[-1]), kept):
        raw = _LOWER[data[begin:stop]]
        inside = kept[raw]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        edges = offsets[np.searchsorted(offsets, begin) : np.searchsorted(offsets, stop)] - begin
        first[edges] = inside[edges]
        at = np.flatnonzero(first)
        if not at.size:
            continue
        places = np.flatnonzero(inside)
        heads = (np.cumsum(inside) - 1)[at]
        within = places - np.repeat(at, np.diff(np.append(heads, places.size)))
        values = (raw[places].astype(np.uint64) + np.uint64(1)) * _powers(int(within.max()) + 1)[within]
        if prefix:
            values[within >= prefix] = 0
        hashes.append(mix(np.add.reduceat(values, heads)))
        starts.append(at + begin)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; a shorter sequence counts whole, as one run."""
    if not words.size:
        return words
    if words.size < size:
        words = np.concatenate([words, np.zeros(size - words.size, np.uint64)])
    n = words.size - size + 1
    out = words[:n].copy()
    for k in range(1, size):
        out = mix(out * np.uint64(_BASE) + words[k : k + n])
    return out

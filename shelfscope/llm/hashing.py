"""Words and word shingles of whole Arrow columns as 64-bit hashes, with numpy.

Text is hashed as bytes, a few megabytes at a time, without a Python object per
word, so very long texts need no more memory than their hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK = 1 << 17
SLICE = 1 << 20
SHINGLE = 5

_seeds = np.random.default_rng(20240229)
_LETTER = _seeds.integers(1, 2**63, 256, dtype=np.uint64)
_LETTER[65:91] = _LETTER[97:123]    # A-Z count as a-z
_PLACE = (_seeds.integers(1, 2**63, SHINGLE, dtype=np.uint64) << np.uint64(1)) | np.uint64(1)
_STEP = 0x9E3779B97F4A7C15


def _powers(step: int, n: int) -> np.ndarray:
    powers = np.full(n, step, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers)


#: Powers of an odd number and of its inverse modulo 2 to the 64th.
_POWER, _INVERSE = _powers(_STEP, CHUNK), _powers(pow(_STEP, -1, 1 << 64), CHUNK)


def separators(characters: bytes) -> np.ndarray:
    """For each byte, whether it belongs to a word."""
    word = np.ones(256, dtype=bool)
    word[list(characters)] = False
    return word


#: Blank and the control characters from tab to carriage return separate words.
BLANKS = separators(b" \t\n\x0b\x0c\r")


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of a hash over all bits."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


def column_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and where each text begins (and the last ends)."""
    texts = pa.concat_arrays([texts.fill_null("")])
    _, ends, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    at = np.frombuffer(ends, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def slices(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Runs of texts of about a megabyte, each with the place of its first text."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + SLICE, "right")))
        yield start, texts.slice(start, end - start)
        start = end


def _cut(data: np.ndarray, at: np.ndarray, start: int, word: np.ndarray) -> int:
    """An end for the piece from ``start`` that splits no word."""
    end = start + CHUNK
    while end < len(data):
        text_start = at[np.searchsorted(at, end, "right") - 1]
        gaps = np.flatnonzero(~word[data[start:end]])
        cut = max(text_start, start + gaps[-1] + 1 if len(gaps) else start)
        if cut > start:
            return int(cut)
        end += CHUNK
    return len(data)


def _piece_hashes(piece: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the words of a piece: differences of one running sum over its
    letters, each times the power of its place, moved back to place 0."""
    more = len(piece) > CHUNK    # a single word may be longer
    power = _powers(_STEP, len(piece)) if more else _POWER[:len(piece)]
    back = _powers(pow(_STEP, -1, 1 << 64), len(piece)) if more else _INVERSE
    sums = np.zeros(len(piece) + 1, np.uint64)
    np.cumsum(_LETTER[piece] * power, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * back[starts])


def word_hashes(texts: pa.Array, word: np.ndarray = BLANKS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the number of words of each text."""
    data, at = column_bytes(texts)
    hashes, counts, start = [], np.zeros(len(texts), np.int64), 0
    while start < len(data):
        end = _cut(data, at, start, word)
        piece = data[start:end]
        inside = word[piece]
        low, high = np.searchsorted(at, (start, end))
        begins = at[low:high] - start
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        first[begins] = inside[begins]
        last[:-1] &= ~inside[1:]
        before = begins[begins > 0] - 1
        last[before] = inside[before]
        starts = np.flatnonzero(first)
        hashes.append(_piece_hashes(piece, starts, np.flatnonzero(last) + 1))
        # The first words may belong to a text that began in an earlier piece.
        edges = np.searchsorted(starts, np.append(begins, len(piece)))
        if low and edges[0]:
            counts[low - 1] += edges[0]
        counts[low:high] += np.diff(edges)[:len(counts) - low]
        start = end
    return np.concatenate(hashes) if hashes else np.zeros(0, np.uint64), counts


def shingles(words: np.ndarray) -> np.ndarray:
    """The shingles of one text in order. A text with fewer words than a shingle has
    its whole sequence as the only one; no words, no shingle."""
    if not len(words):
        return words
    size = min(SHINGLE, len(words))
    total = np.zeros(len(words) - size + 1, np.uint64)
    for j in range(size):
        total += words[j:len(words) - size + 1 + j] * _PLACE[j]
    return mix(total + np.uint64(size))


def short_shingles(words: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The only shingle of each text with fewer words than a shingle, from where its
    words start in ``words`` and how many they are."""
    total = sizes.astype(np.uint64)
    for j in range(SHINGLE - 1):
        more = sizes > j
        total[more] += words[starts[more] + j] * _PLACE[j]
    return mix(total)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The shingle set of every text of a column."""
    hashes, counts = word_hashes(texts)
    ends = np.cumsum(counts)
    return [np.unique(shingles(hashes[end - n:end])) for end, n in zip(ends, counts)]

"""Words and word shingles as 64-bit hashes, for whole batches of texts at once.

A word is a run of letters, digits and marks; case doesn't count. In scripts that write no spaces between words,
every character is a word. Punctuation, symbols and spaces of all scripts part words.
"""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rankline.llm.frames import text_bytes

SHINGLE_WORDS = 5

# Thai and Lao, Burmese, Khmer, Japanese kana, and Chinese characters.
UNSPACED = ((0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3040, 0x30FF), (0x31F0, 0x31FF), (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0xFF66, 0xFF9F))

_U = np.uint64
_APART, _JOINED, _ALONE = 0, 1, 2
_PLANES = 0x20000  # characters beyond the first two planes are Chinese


def _kinds() -> np.ndarray:
    """How each character takes part in words."""
    kinds = np.array([_JOINED if unicodedata.category(chr(c))[0] in "LMN" else _APART for c in range(_PLANES)] + [_ALONE], np.uint8)
    for first, last in UNSPACED:
        kinds[first : last + 1][kinds[first : last + 1] == _JOINED] = _ALONE
    return kinds


_KINDS = _kinds()


def mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """A well spread 64-bit hash of each 64-bit integer."""
    x = (x ^ _U(salt * 0x9E3779B97F4A7C15 % 2**64)) * _U(0xBF58476D1CE4E5B9)
    x ^= x >> _U(31)
    x *= _U(0x94D049BB133111EB)
    x ^= x >> _U(29)
    return x


# A word's hash sums one random value per character, each multiplied by an odd number that depends on its place.
_VALUES = np.where(_KINDS == _APART, _U(0), mix(np.arange(_PLANES + 1, dtype=_U), 1))
_PLACES = mix(np.arange(4096, dtype=_U), 2) | _U(1)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and the offsets at which each text's words start."""
    texts = pc.utf8_lower(texts)
    data, _ = text_bytes(texts)
    letters = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    offsets = np.concatenate([[0], np.cumsum(pc.fill_null(pc.utf8_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)])
    common = np.minimum(letters, _PLANES)
    kinds = _KINDS[common]
    joined = kinds == _JOINED
    starts = kinds != _APART
    starts[1:] &= ~(joined[1:] & joined[:-1])
    edges = offsets[:-1][offsets[:-1] < len(letters)]
    starts[edges] = kinds[edges] != _APART
    begins = np.flatnonzero(starts)
    if not len(begins):
        return np.zeros(0, _U), np.zeros(len(texts) + 1, np.int64)
    place = np.arange(len(letters), dtype=np.int32)
    place[begins[0] :] -= np.repeat(begins.astype(np.int32), np.diff(np.append(begins, len(letters))))
    values, rare = _VALUES[common], np.flatnonzero(letters > _PLANES)
    values[rare] = mix(letters[rare].astype(_U), 1)
    hashes = np.add.reduceat(values * _PLACES[place & 4095], begins)
    return mix(hashes), np.searchsorted(begins, offsets)


def shingle_hashes(texts: pa.Array, words: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``words`` words, and each text's offsets.

    A text with fewer words, but at least one, has a single shingle of all of them.
    """
    hashes, offsets = word_hashes(texts)
    counts = np.diff(offsets)
    sizes = np.where(counts >= words, counts - words + 1, np.minimum(counts, 1))
    out_offsets = np.concatenate([[0], np.cumsum(sizes)])
    padded = np.concatenate([hashes, np.zeros(words, _U)])
    first = np.arange(out_offsets[-1]) + np.repeat(offsets[:-1] - out_offsets[:-1], sizes)
    rest = np.repeat(offsets[1:], sizes) - first  # words from here to the end of the text
    total = np.zeros(len(first), _U)
    for k in range(words):
        total += np.where(rest > k, padded[first + k], _U(0)) * _PLACES[k]
    return mix(total), out_offsets


def distinct_by_text(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct values in ascending order, how often each occurs, and the new offsets."""
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    first = np.ones(len(values), bool)
    first[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    at = np.flatnonzero(first)
    counts = np.diff(np.append(at, len(values)))
    return values[at], counts, np.searchsorted(owner[at], np.arange(len(offsets)))

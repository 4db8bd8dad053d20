"""Hashes of all words of a batch of texts, computed with array operations on the UTF-8 bytes.

The hash of a word is the sum of a number per byte times a power of ``BASE`` per position. Running
sums over all bytes give it for every word at once, as the difference between the word's ends.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

from weir.llm.expressions import WHITE

MIX = np.uint64(0x9E3779B97F4A7C15)
BASE = 0x2545F4914F6CDD1D
#: Bytes that are worked on at a time; a longer text is taken alone.
SLICE = 1 << 20

_IS_WORD = np.ones(256, bool)
_IS_WORD[[ord(c) for c in WHITE]] = False


def mixed(numbers: np.ndarray) -> np.ndarray:
    numbers = (numbers ^ (numbers >> np.uint64(32))) * MIX
    return numbers ^ (numbers >> np.uint64(29))


_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * MIX)
_VALUES[65:91] = _VALUES[97:123]  # A-Z count as a-z


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse modulo 2**64."""
    up = lambda base: np.cumprod(np.concatenate([[1], np.full(size, base)]).astype(np.uint64), dtype=np.uint64)
    return up(BASE), up(pow(BASE, -1, 1 << 64))


def hash_words(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words (A-Z in lower case) of all texts in order, and how many each text has."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks() if texts.num_chunks != 1 else texts.chunk(0)
    _, places, content = texts.buffers()
    wide = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(places, wide)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(content, np.uint8) if content is not None else np.zeros(0, np.uint8)
    hashes, counts, at = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE, side="right")) - 1)
        found, n = _hash_slice(data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at])
        hashes.append(found)
        counts.append(n)
        at = end
    return np.concatenate(hashes), np.concatenate(counts)


def _hash_slice(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets) - 1, np.int64)
    inside = _IS_WORD[data]
    # A word begins where its text begins or white space ends, and ends likewise.
    follows = np.concatenate([[False], inside[:-1]])
    follows[offsets[:-1][offsets[:-1] < len(data)]] = False
    leads = np.concatenate([inside[1:], [False]])
    leads[offsets[1:][offsets[1:] > 0] - 1] = False
    starts, ends = np.nonzero(inside & ~follows)[0], np.nonzero(inside & ~leads)[0] + 1
    power, inverse = _powers(max(SLICE, 1 << (len(data) - 1).bit_length()))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_VALUES[data] * power[: len(data)], dtype=np.uint64)])
    return mixed((sums[ends] - sums[starts]) * inverse[starts]), np.diff(np.searchsorted(starts, offsets))

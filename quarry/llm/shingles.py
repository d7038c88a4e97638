"""Word shingles of whole texts as 64-bit hashes, many documents at a time.

Words are runs of anything but ASCII white space, with A-Z in lower case.  The
hash of a word is a polynomial over its bytes, read off running sums, so that no
step works on single documents or words.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quarry.llm.shared import mixed

WIDTH = 5
BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


class Shingles(NamedTuple):
    """Distinct shingles of document after document; ``starts[d]:starts[d + 1]`` are those of document ``d``, sorted."""

    hashes: np.ndarray
    starts: np.ndarray


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(n + 1, BASE, np.uint64)
    down = np.full(n + 1, np.uint64(pow(int(BASE), -1, 1 << 64)), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words, the place of each text's first word, and the bytes of the texts with their bounds."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    docs = len(texts)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + docs + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    n = len(raw)

    # word starts and ends; the edge of a document ends a word, too
    solid = ~SPACE[raw]
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], solid))[:n]
    starts = np.flatnonzero(solid & (~before | edge[:n]))
    after = np.concatenate((solid[1:], [False]))[:n] if n else solid
    ends = np.flatnonzero(solid & (~after | edge[1:])) + 1

    up, down = _powers(n)
    running = np.zeros(n + 1, np.uint64)
    np.cumsum((LOWER[raw].astype(np.uint64) + np.uint64(1)) * up[:n], out=running[1:])
    words = mixed((running[ends] - running[starts]) * down[starts] + (ends - starts).astype(np.uint64))
    return words, np.searchsorted(starts, offsets), raw, offsets


def shingle_sets(texts: pa.Array, width: int = WIDTH) -> Shingles:
    """The set of ``width``-word shingles of each text; a shorter text is one shingle, an empty or null one has none."""
    words, first, _, _ = word_hashes(texts)
    docs = len(texts)
    # a shingle starts at every word that has enough words of its document after it, or at the first of a short one
    counts = np.diff(first)
    shingles = np.where(counts > 0, np.maximum(1, counts - width + 1), 0)
    bounds = np.concatenate(([0], np.cumsum(shingles)))
    of = np.repeat(np.arange(docs), shingles)
    at = np.arange(bounds[-1]) - bounds[of] + first[of]
    last = first[of + 1]
    hashes = np.zeros(len(at), np.uint64)
    for k in range(width):
        there = at + k < last
        word = np.where(there, words[np.minimum(at + k, max(0, len(words) - 1))], np.uint64(k + 1)) if len(at) else hashes
        hashes = mixed(hashes * BASE + word)

    kept, sizes = [], np.zeros(docs + 1, np.int64)
    for d in np.flatnonzero(shingles):
        own = np.sort(hashes[bounds[d] : bounds[d + 1]])
        own = own[np.concatenate(([True], own[1:] != own[:-1]))]
        kept.append(own)
        sizes[d + 1] = len(own)
    return Shingles(np.concatenate(kept) if kept else np.zeros(0, np.uint64), np.cumsum(sizes))

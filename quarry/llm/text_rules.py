"""Quality rules for whole texts: counts of words, lines and repeats, and bands of compression ratios.

Ordinary prose compresses about as well as other prose of its length.  Text that
repeats itself compresses far better, and encoded or random data hardly at all.
So each whole text and each chunk of it must keep to the band of its length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, functions as F

from quarry.llm.shared import text_slices

SLICE_BYTES = 1_000_000
SPACES = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
#: Words of a window that counts as repeated when it is found twice in a text.
WINDOW = 8

#: From this many UTF-8 bytes on, the lowest and highest ratio of plain to compressed size.
#: Shorter texts say too little: they are never rejected.
BANDS = ((256, 1.15, 2.5), (1_024, 1.3, 3.0), (4_096, 1.4, 3.5), (16_384, 1.4, 4.0), (65_536, 1.4, 4.5))
CHUNK_BYTES = 4_096
#: Share of a text's chunks that may lie outside their band.
ODD_CHUNKS = 0.2
LEVEL = 3

SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "ratio double, odd_chunks double, in_bands boolean"
)


def repeated_words(words: list[list[bytes]], window: int = WINDOW) -> np.ndarray:
    """Per text, the words that lie in a window of ``window`` words found twice or more in that text.

    Windows of twice the width are numbered by the pair of windows that make
    them up, so equal numbers mean equal words and no hash can collide.
    """
    sizes = np.array([len(w) for w in words], dtype=np.int64)
    total = int(sizes.sum())
    out = np.zeros(len(words), dtype=np.int64)
    if total < window:
        return out
    flat = pa.array([w for own in words for w in own], pa.binary())
    codes = flat.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
    width = 1
    while width < window:
        step = min(width, window - width)
        codes = codes[: len(codes) - step] * total + codes[step:]
        codes = pd.factorize(codes)[0]
        width += step
    text = np.repeat(np.arange(len(words)), sizes)
    inside = np.flatnonzero(text[: len(codes)] == text[window - 1 :])
    owned = pd.factorize(codes[inside] * len(words) + text[inside])[0]
    starts = inside[np.bincount(owned, minlength=1)[owned] > 1]
    change = np.zeros(total + 1, dtype=np.int64)
    change[starts] += 1
    change[starts + window] -= 1
    return np.bincount(text, weights=np.cumsum(change)[:-1] > 0, minlength=len(words)).astype(np.int64)


def band(size: int, bands: Sequence[tuple[int, float, float]]) -> tuple[float, float]:
    """Lowest and highest ratio for a text of ``size`` bytes."""
    fitting = [(low, high) for least, low, high in bands if size >= least]
    return fitting[-1] if fitting else (0.0, float("inf"))


def compressed(data: bytes, packer: zstandard.ZstdCompressor, bands: Sequence, chunk_bytes: int) -> tuple[float, float, bool]:
    """A text's ratio, the share of its chunks outside their band, and whether the whole text is within its own.

    The last chunk is joined to the one before, so that none is too short to judge.
    """

    def within(part: bytes) -> tuple[float, bool]:
        ratio = len(part) / len(packer.compress(part))
        low, high = band(len(part), bands)
        return ratio, low <= ratio <= high

    ratio, good = within(data)
    chunks = len(data) // chunk_bytes
    if chunks < 2:
        return ratio, float(not good), good
    cuts = [k * chunk_bytes for k in range(chunks)] + [len(data)]
    odd = sum(not within(data[a:b])[1] for a, b in zip(cuts, cuts[1:]))
    return ratio, odd / chunks, good


def _measured(
    bands: Sequence, chunk_bytes: int, odd_chunks: float
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=LEVEL)
        for part in (part for whole in batches for part in text_slices(whole, 1, SLICE_BYTES)):
            column = pc.fill_null(part.column(1), "")
            texts = column.cast(pa.binary()).to_pylist()
            words = [t.split() for t in texts]  # at ASCII white space
            lines = [[x for x in t.split(b"\n") if x.strip()] for t in texts]
            spaces = np.array([len(t) - len(t.translate(None, SPACES)) for t in texts], dtype=np.int64)
            found = [compressed(t, packer, bands, chunk_bytes) for t in texts]
            columns = [
                part.column(0),
                pa.array([len(w) for w in words], pa.int64()),
                pa.array(pc.utf8_length(column).to_numpy(zero_copy_only=False) - spaces, pa.int64()),
                pa.array([len(t) - len(t.translate(None, SYMBOLS)) for t in texts], pa.int64()),
                pa.array([len(x) - len(set(x)) for x in lines], pa.int64()),
                pa.array(repeated_words(words), pa.int64()),
                pa.array([r for r, _, _ in found], pa.float64()),
                pa.array([o for _, o, _ in found], pa.float64()),
                pa.array([good and o <= odd_chunks for _, o, good in found], pa.bool_()),
            ]
            yield pa.record_batch(columns, ["id", *(f.split()[0] for f in SCHEMA.split(", "))])

    return run


def measured(
    df: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    bands: Sequence[tuple[int, float, float]] = BANDS,
    chunk_bytes: int = CHUNK_BYTES,
    odd_chunks: float = ODD_CHUNKS,
) -> DataFrame:
    """Counts and compression of each whole text: ``id`` and the columns of ``SCHEMA``.

    Words are what ASCII white space leaves apart; ``word_chars`` are their code
    points.  ``n_dup_lines`` counts lines with a word that equal an earlier line.
    ``in_bands`` is false where the whole text compresses too well or too badly
    for its length, or more than ``odd_chunks`` of its chunks do.

    A null text is an empty one: all counts are 0 and it is within its band.
    Repeated rows give repeated results, and no other column is read.
    """
    kind = df.schema[id].dataType.simpleString()
    rows = df.select(F.col(id).alias("id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(_measured(bands, chunk_bytes, odd_chunks), f"id {kind}, {SCHEMA}").withColumnRenamed("id", id)


def too_poor(least_words: int = 20, most_repeated: int = 30) -> F.Column:
    """Whether ``measured`` columns show too few words, or more than ``most_repeated`` percent in repeated windows."""
    return (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))

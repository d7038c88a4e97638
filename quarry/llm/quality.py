"""A document quality score learned from preference pairs (Bradley-Terry).

A labelled good document is preferred to a labelled bad one.  The model gives
every document a worth, linear in features of its whole text, and the chance that
one is preferred is the logistic function of the difference of their worths.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from quarry.llm.shared import staged, text_slices
from quarry.llm.shingles import word_hashes

SLICE_BYTES = 400_000
CUT = 0.3
#: Labelled documents that are paired up with each other, about, and pairs for each at least.
PAIRED_AT_ONCE = 20_000
TIMES_PAIRED = 4
#: Characters whose shares are features, each as a set.
CLASSES = (
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".,;:'\"()-", "!?", "#$%&*@^~=_+<>{}[]\\/", "|", "\n", " \t\r",
)
FEATURES = len(CLASSES) + 6


def text_features(texts: pa.Array) -> np.ndarray:
    """Features of each text (texts x features): shares of character classes, word lengths and repetition."""
    words, first, raw, offsets = word_hashes(texts)
    docs, size = len(texts), np.maximum(1, np.diff(offsets))
    columns = []

    def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
        return total[bounds[1:]] - total[bounds[:-1]]

    for chars in CLASSES:
        table = np.zeros(256, bool)
        table[list(chars.encode())] = True
        columns.append(np.sqrt(sums(table[raw], offsets) / size))
    counts = np.diff(first)
    many = np.maximum(1, counts)
    columns.append(np.log1p(size / many))
    columns.append(np.minimum(counts, 50) / 50)
    of = np.repeat(np.arange(docs), counts)
    for lag in (1, 2):
        same = np.zeros(len(words), bool)
        same[lag:] = (words[lag:] == words[:-lag]) & (of[lag:] == of[:-lag])
        columns.append(np.sqrt(sums(same, first) / many))
    order = np.lexsort((words, of))
    new = np.ones(len(words), bool)
    new[1:] = (words[order][1:] != words[order][:-1]) | (of[order][1:] != of[order][:-1])
    distinct = np.bincount(of[order][new], minlength=docs)
    columns.append(1 - np.log1p(distinct) / np.log1p(many))
    columns.append((counts == 0).astype(float))
    return np.stack(columns, axis=1)


def _described(keep: bool, into: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Add features to rows whose first column is the text, which only stays if ``keep`` holds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, 0, SLICE_BYTES):
                found = text_features(part.column(0))
                offsets = pa.array(np.arange(0, found.size + 1, FEATURES), pa.int32())
                lists = pa.ListArray.from_arrays(offsets, pa.array(found.reshape(-1)))
                start = 0 if keep else 1
                yield pa.record_batch([*part.columns[start:], lists], [*part.schema.names[start:], into])

    return run


def described(df: DataFrame, text: str = "text", keep: bool = False, into: str = "features") -> DataFrame:
    """``df`` with the features of each whole text in the column ``into``, which replaces any column of that name.

    The text itself stays only if ``keep`` holds.  A null text counts as an empty one.
    """
    rows = df.select(text, *(c for c in df.columns if c not in (text, into)))
    fields = [f for f in rows.schema if keep or f.name != text]
    schema = StructType([*fields, StructField(into, ArrayType(DoubleType()))])
    return rows.mapInArrow(_described(keep, into), schema)


class Ranking(NamedTuple):
    """Worth = weights . features - offset; its logistic function is ``CUT`` where good and bad part."""

    weights: list[float]
    offset: float

    def worth(self, features: str = "features") -> F.Column:
        products = F.zip_with(features, F.array(*map(F.lit, self.weights)), lambda a, b: a * b)
        return F.aggregate(products, F.lit(-self.offset), lambda a, b: a + b)

    def score(self, features: str = "features") -> F.Column:
        return 1 / (1 + F.exp(-self.worth(features)))


def _paired(group: pa.Table) -> pa.Table:
    """Differences of features, good minus bad, that put every document of a group into ``TIMES_PAIRED`` pairs or more.

    Every second difference is turned round, with the label 0.
    """
    found = group.column("features").combine_chunks().flatten().to_numpy().reshape(-1, FEATURES)
    order = np.lexsort(found.T)  # whatever order the rows came in
    found, marks = found[order], group.column("_label").to_numpy()[order]
    good, bad = found[marks == 1], found[marks == 0]
    pairs = TIMES_PAIRED * max(len(good), len(bad)) if len(good) and len(bad) else 0
    rng = np.random.default_rng(5)

    def dealt(rows: np.ndarray) -> np.ndarray:
        turns = [rng.permutation(len(rows)) for _ in range(-(-pairs // max(1, len(rows))))]
        return rows[np.concatenate(turns)[:pairs]] if pairs else rows[:0]

    side = np.arange(pairs) % 2
    gaps = (dealt(good) - dealt(bad)) * (2 * side - 1)[:, None]
    offsets = pa.array(np.arange(0, gaps.size + 1, FEATURES), pa.int32())
    return pa.table({"gap": pa.ListArray.from_arrays(offsets, pa.array(gaps.reshape(-1))), "label": pa.array(side.astype(float))})


def learned(df: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "quality") -> Ranking:
    """Fit to the documents of all labels.

    Documents are dealt to groups by a hash of their id and paired up there; the
    pairs stay in Spark.  The threshold is the quantile of worths below which the
    share of bad documents among the labelled ones lies.  Ids with no label or with
    contradicting ones are left out.  Without both good and bad documents every
    text scores one half.
    """
    known = labels.where(F.col(id).isNotNull()).groupBy(id).agg(F.min(label).alias("_label"), F.max(label).alias("_most"))
    known = known.where("_label = _most and _label in (0, 1)").select(id, F.col("_label").cast("int").alias("_label"))
    found = described(df.select(id, text), text).join(known, id)  # features are small; texts aren't shuffled
    rows = staged(found.select("features", "_label", F.xxhash64(id).alias("_hash")), "labelled")
    every, good = rows.agg(F.count("_label"), F.sum("_label")).first()
    if not every or good in (0, every):
        return Ranking([0.0] * FEATURES, 0.0)
    group = F.pmod("_hash", F.lit(-(-every // PAIRED_AT_ONCE))).alias("_group")
    pairs = rows.groupBy(group).applyInArrow(_paired, "gap array<double>, label double")
    fit = LogisticRegression(featuresCol="gaps", fitIntercept=False, regParam=1e-3, maxIter=50)
    weights = fit.fit(pairs.select(array_to_vector("gap").alias("gaps"), "label")).coefficients.toArray().tolist()
    worth = rows.select(Ranking(weights, 0.0).worth().alias("worth"))
    cut = worth.approxQuantile("worth", [1 - good / every], 1e-4)[0]
    return Ranking(weights, cut - float(np.log(CUT / (1 - CUT))))

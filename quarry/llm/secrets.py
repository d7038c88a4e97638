"""Find secrets in whole texts: known forms, and strings of high entropy."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
#: Strings without blanks that are long enough for a secret.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
KINDS = ("assign", "access", "hex", "entropy")

#: Character classes with the bits per character from which a window counts as random.
CLASSES = {"hex": (re.compile(r"[0-9a-f]{20,}|[0-9A-F]{20,}"), 3.0), "base64": (re.compile(r"[A-Za-z0-9+/_-]{20,}"), 3.9)}
WINDOW = 20
#: Random-looking strings that are no secrets: UUIDs, alphabets, and checksums that name their algorithm.
ALLOWED = (
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
    r".*(?i:abcdefghij|0123456789|qwertyuiop).*",
    r"(?i:md5|sha1|sha256|sha512)[-=_].*",
)

LOGS = [0.0] + [n * math.log2(n) for n in range(1, WINDOW + 1)]


def random_stretches(text: str, least: float) -> Iterator[tuple[int, int]]:
    """Stretches covered by windows of 20 characters with an entropy of ``least`` bits or more.

    Entropy is log2(20) less the mean of log2(count); moving the window by one
    character changes two counts.
    """
    counts: dict[str, int] = {}
    total, start, end = 0.0, -1, -1
    for k, char in enumerate(text):
        n = counts.get(char, 0)
        counts[char] = n + 1
        if k >= WINDOW:
            old = text[k - WINDOW]
            m = counts[old]
            counts[old] = m - 1
            if old != char:
                total += LOGS[n + 1] - LOGS[n] + LOGS[m - 1] - LOGS[m]
        else:
            total += LOGS[n + 1] - LOGS[n]
        if k >= WINDOW - 1 and math.log2(WINDOW) - total / WINDOW >= least:
            if k - WINDOW + 1 > end:
                if end > 0:
                    yield start, end
                start = k - WINDOW + 1
            end = k + 1
    if end > 0:
        yield start, end


def secret_spans(text: str, allowed: re.Pattern) -> list[tuple[int, int, int]]:
    """Start, end and kind (as in ``KINDS``) of each secret, in order; entropy only where no known form lies."""
    found = [(m.start(), m.end(), 0) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), m.end(), 1) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    candidates = list(CANDIDATE.finditer(text))
    for m in candidates:
        found += [(h.start(), h.end(), 2) for h in HEX.finditer(text, m.start(), m.end()) if h.end() - h.start() >= 24]
    known = list(found)
    for m in candidates:
        if allowed.fullmatch(m[0]):
            continue
        spans = sorted(
            (m.start() + run.start() + a, m.start() + run.start() + b)
            for pattern, least in CLASSES.values()
            for run in pattern.finditer(m[0])
            for a, b in random_stretches(run[0], least)
        )
        end = -1
        for a, b in spans:
            if a >= end and not any(a < y and x < b for x, y, _ in known):
                found.append((a, b, 3))
                end = b
    return sorted(found, key=lambda x: (x[0], x[2]))


def _scanned(allow: tuple[str, ...]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        allowed = re.compile("|".join(f"(?:{x})" for x in allow) or r"(?!)", re.DOTALL)
        for batch in batches:
            spans = [
                [{"kind": KINDS[k], "start": a, "end": b} for a, b, k in secret_spans(text.as_py() or "", allowed)]
                for text in batch.column(1)
            ]
            yield pa.record_batch([batch.column(0), pa.array(spans, kind)], ["id", "spans"])

    return run


def find_secrets(df: DataFrame, id: str = "doc_id", text: str = "text", allow: tuple[str, ...] = ALLOWED) -> DataFrame:
    """The secrets in each whole text: ``id`` and ``spans`` (``kind``, ``start``, ``end``; code points, end exclusive).

    Kinds: ``assign`` (a named value of 6 or more characters), ``access`` (an
    access key id), ``hex`` (24 or more hex digits) and ``entropy`` (other strings
    whose characters are as random as a key's).  ``allow`` holds patterns for whole
    strings that entropy doesn't report.  A null or empty text has no spans; each
    row is scanned on its own, repeated or not.
    """
    rows = df.select(F.col(id).alias("id"), F.col(text).cast("string").alias("text"))
    schema = f"id {df.schema[id].dataType.simpleString()}, spans array<struct<kind:string,start:long,end:long>>"
    return rows.mapInArrow(_scanned(tuple(allow)), schema).withColumnRenamed("id", id)

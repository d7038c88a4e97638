"""Find personal data in whole texts: strict forms, and a semi-Markov conditional random field for the rest.

The strict forms (e-mail and IP addresses, payment cards, international phone
numbers) are always reported.  Around what is left and looks like an address or a
number, the random field scores whole spans by their shape and surroundings, and
dynamic programming picks boundaries and kinds together.  It is trained on the
strict finds of a bounded sample, also rewritten in ways that strict forms miss.
"""

from __future__ import annotations

import math
import random
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from quarry.llm.shared import hashed_sample, text_slices

SLICE_BYTES = 1_000_000
KINDS = ("email", "ip", "card", "phone")

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: Where the random field looks: an @, a spelled-out address, or 7 digits with separators between them.
TRIGGER = re.compile(r"@|[\[(\x20]at[\])\x20]\S+[\[(\x20]+dot[\])\x20]|[0-9](?:[\x20().-]{0,2}[0-9]){6,}")
#: An address that is spelled out, with brackets or with a name that no plain word is.
SPELLED = re.compile(r"(?:[\[(]at[\])]|[A-Za-z0-9][._0-9][A-Za-z0-9._]*\x20at\x20).*[^A-Za-z]dot[^A-Za-z]")
TOKEN = re.compile(r"[0-9]+|[A-Za-z]+|\s|[^0-9A-Za-z\s]")
REACH = 40
#: Tokens that one entity may have.
LONGEST = 20
OTHER = len(KINDS)


def luhn(digits: str) -> bool:
    total = sum(int(d) if k % 2 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(reversed(digits), 1))
    return total % 10 == 0


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, end and kind of each strict find, ordered by start, then kind; leftmost and non-overlapping per kind."""
    found = []
    at, free = text.find("@"), 0
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (m := DOMAIN.match(text, at)):
            found.append((start, m.end(), 0))
            free = m.end()
        else:
            free = at + 1
        at = text.find("@", free)
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")):
            found.append((m.start(), m.end(), 1))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = re.sub("[^0-9]", "", m[0])
            if 12 <= len(digits) <= 19 and luhn(digits):
                found.append((m.start(), m.end(), 2))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
                found.append((m.start(), m.end(), 3))
    return sorted(found, key=lambda x: (x[0], x[2]))


def regions(text: str, taken: list[tuple[int, int, int]]) -> Iterator[tuple[int, int]]:
    """Stretches around triggers in what strict finds leave; those that touch are one."""
    free = 0
    for start, end in [*sorted((a, b) for a, b, _ in taken), (len(text), len(text))]:
        low = high = free
        for m in TRIGGER.finditer(text, free, max(free, start)):
            if m.start() - REACH > high:
                if high > low:
                    yield low, high
                low = m.start() - REACH
            high = min(start, m.end() + REACH)
        if high > low:
            yield low, high
        free = max(free, end)


def features(text: str, start: int, end: int) -> list[str]:
    """What a whole span looks like, and the words before it."""
    span = text[start:end]
    digits = sum(c.isdigit() for c in span)
    letters = sum(c.isalpha() for c in span)
    before = re.findall(r"[a-z]+", text[max(0, start - 16) : start].lower())[-1:]
    shape = re.sub(r"(.)\1+", r"\1", re.sub("[A-Za-z]", "a", re.sub("[0-9]", "0", span)))
    signs = "".join(sorted({c for c in span if not c.isalnum()}))
    out = [
        f"digits={digits}" if not letters else "letters",
        f"first={'0' if span[0].isdigit() else 'a' if span[0].isalpha() else span[0]}",
        f"at={span.count('@')}",
        f"cut={text[start - 1 : start] in LOCAL}{text[end : end + 1].isalnum()}",
    ]
    if letters:  # an address that is spelled out: how many plain words it has, and whether it ends as a domain does
        words = re.findall("[a-z0-9.]+", span.lower())
        joints = words.count("at"), min(words.count("dot"), 1)
        name = re.split(r"\bat\b", span.lower())[0].strip(" [(")
        out += [f"joints={joints}", f"name={min(3, len(name.split()))}"]
        out.append(f"domain={bool(re.search(r'(@|[^a-z]at[^a-z]).*(\.|[^a-z]dot[^a-z]+)[a-z]{2,6}$', span.lower()))}")
        out.append(f"gaps={bool(re.search(r'[a-z0-9]{1,30} (?!at |dot )[a-z0-9]', re.sub(r'(at|dot)[])]? ', '', span.lower())))}")
    else:
        out += [f"shape={shape}", f"signs={signs}", f"groups={'-'.join(map(str, map(len, re.findall('[0-9]+', span))))}"]
    if 12 <= digits <= 19 and not letters:
        out.append(f"luhn={luhn(re.sub('[^0-9]', '', span))}")
    return out + [f"before={w}" for w in before]


def segments(text: str, low: int, high: int) -> tuple[list[int], Iterator[tuple[int, int, list[str]]]]:
    """Token bounds of a region, and the spans of bounded length that could be an entity, with their features.

    The spans come one by one, since a region can be as long as its text.
    """
    tokens = [m.span() for m in TOKEN.finditer(text, low, high)]
    bounds = [a for a, _ in tokens] + [tokens[-1][1]] if tokens else [low]
    digits = [0]
    for a, b in tokens:
        digits.append(digits[-1] + (b - a) * text[a].isdigit())

    def spans() -> Iterator[tuple[int, int, list[str]]]:
        for i, (a, _) in enumerate(tokens):
            if not (text[a].isalnum() or text[a] in "+("):
                continue
            for j in range(i + 3, min(len(tokens), i + LONGEST) + 1):
                b = tokens[j - 1][1]
                if not text[b - 1].isalnum():
                    continue
                if digits[j] - digits[i] < 7:
                    span = text[a:b]
                    if not ("@" in span and "." in span or SPELLED.search(span)):
                        continue
                yield i, j, features(text, a, b)

    return bounds, spans()


class SpanModel:
    """Weights of the random field, by kind and feature."""

    def __init__(self) -> None:
        self.weights: dict[tuple[int, str], float] = {}

    def score(self, kind: int, found: list[str]) -> float:
        get = self.weights.get
        return get((kind, ""), -2.0) + sum(get((kind, f), 0.0) for f in found)

    def learn(self, text: str, low: int, high: int, truth: set[tuple[int, int, int]], rate: float) -> None:
        """One step up the likelihood of the true segmentation, by forward and backward sums over segments."""
        bounds, arcs = segments(text, low, high)
        n = len(bounds) - 1
        scored = [(i, j, kind, self.score(kind, f), f) for i, j, f in arcs for kind in range(OTHER)]
        into: list[list[int]] = [[] for _ in range(n + 1)]
        out: list[list[int]] = [[] for _ in range(n + 1)]
        for k, (i, j, *_rest) in enumerate(scored):
            into[j].append(k)
            out[i].append(k)

        def total(values: list[float]) -> float:
            top = max(values)
            return top + math.log(sum(math.exp(v - top) for v in values))

        ahead = [0.0] * (n + 1)
        for j in range(1, n + 1):
            ahead[j] = total([ahead[j - 1]] + [ahead[scored[k][0]] + scored[k][3] for k in into[j]])
        behind = [0.0] * (n + 1)
        for i in range(n - 1, -1, -1):
            behind[i] = total([behind[i + 1]] + [behind[scored[k][1]] + scored[k][3] for k in out[i]])
        for i, j, kind, score, found in scored:
            gap = ((bounds[i], bounds[j], kind) in truth) - math.exp(ahead[i] + score + behind[j] - ahead[n])
            if abs(gap) > 1e-4:
                for f in ("", *found):
                    self.weights[kind, f] = self.weights.get((kind, f), -2.0 if f == "" else 0.0) + rate * gap

    def best(self, text: str, low: int, high: int) -> list[tuple[int, int, int]]:
        """The segmentation with the best total score; tokens outside entities score 0."""
        bounds, arcs = segments(text, low, high)
        n = len(bounds) - 1
        ending: list[list[tuple[float, int, int]]] = [[] for _ in range(n + 1)]
        for i, j, found in arcs:
            score, kind = max((self.score(kind, found), kind) for kind in range(OTHER))
            if score > 0:
                ending[j].append((score, i, kind))
        top: list[tuple[float, int, int]] = [(0.0, 0, OTHER)]
        for j in range(1, n + 1):
            top.append(max([(top[j - 1][0], j - 1, OTHER)] + [(top[i][0] + s, i, kind) for s, i, kind in ending[j]]))
        found, j = [], n
        while j:
            _, i, kind = top[j]
            if kind != OTHER:
                found.append((bounds[i], bounds[j], kind))
            j = i
        return found[::-1]


def _rewritten(rng: random.Random, value: str, kind: int) -> str:
    """The same datum in a form that strict patterns miss."""
    if kind == 0:
        at, dot = rng.choice([(" at ", " dot "), (" [at] ", " [dot] "), ("(at)", "(dot)")])
        name, _, domain = value.partition("@")
        return name + at + domain.replace(".", dot)
    if kind == 3:
        return rng.choice(["00", ""]) + value[1:]
    return value


def train(texts: list[str], passes: int = 3, seed: int = 7) -> SpanModel:
    """Fit the field to the strict finds in ``texts``, half of them rewritten, and to their other numbers as they are."""
    rng, model, examples = random.Random(seed), SpanModel(), []
    for text in texts:
        found = strict_spans(text)
        for k, (a, b, kind) in enumerate(found):
            low = max([0, a - REACH, *(y for x, y, _ in found if x < a)])
            high = min([len(text), b + REACH, *(x for x, y, _ in found if y > b)])
            if low > a or high < b or any((x, y) != (a, b) and x < b and a < y for x, y, _ in found):
                continue  # finds that overlap have no single kind to learn
            value = text[a:b] if rng.random() < 0.5 else _rewritten(rng, text[a:b], kind)
            examples.append((text[low:a] + value + text[b:high], {(a - low, a - low + len(value), kind)}))
        examples += [(text[a:b], set()) for a, b in regions(text, found)]
    for step in range(passes):
        rng.shuffle(examples)
        for text, truth in examples:
            model.learn(text, 0, len(text), truth, 0.2 / (1 + step))
    return model


def personal_spans(text: str, model: SpanModel) -> list[tuple[int, int, int, bool]]:
    """Strict finds and those of the random field, in order: start, end, kind, and whether it is a strict one."""
    found = strict_spans(text)
    more = [(*x, False) for low, high in regions(text, found) for x in model.best(text, low, high)]
    found = [(*x, True) for x in found]
    return sorted(found + more, key=lambda x: (x[0], x[2])) if more else found


def trained_on(df: DataFrame, text: str = "text", sample: int = 1_000, most_chars: int = 20_000) -> SpanModel:
    """Train on ``sample`` texts at most that have an @ or a long number and at most ``most_chars`` characters.

    They are chosen by a hash, so that the same rows give the same model.
    """
    rows = df.select(F.col(text).cast("string").alias("text")).where(F.length("text") <= most_chars)
    rows = rows.where(F.col("text").contains("@") | F.col("text").rlike("[0-9]{4}"))
    return train(sorted(r.text for r in hashed_sample(rows, ["text"], sample).collect()))


def _scanned(model: SpanModel, redact: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("strict", pa.bool_())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole, whole.schema.get_field_index("text"), SLICE_BYTES)):
            if redact:
                at = batch.schema.get_field_index("text")
                texts = pa.array([redacted(t.as_py(), model) for t in batch.column(at)], pa.string())
                yield batch.set_column(at, "text", texts)
                continue
            spans = [
                [{"kind": KINDS[k], "start": a, "end": b, "strict": s} for a, b, k, s in personal_spans(text.as_py() or "", model)]
                for text in batch.column(1)
            ]
            yield pa.record_batch([batch.column(0), pa.array(spans, kind)], ["id", "spans"])

    return run


def redacted(text: str | None, model: SpanModel) -> str | None:
    """``text`` with each find replaced by its kind in brackets; what overlaps an earlier find goes with it."""
    if not text:
        return text
    out, at = [], 0
    for a, b, kind, _ in personal_spans(text, model):
        if a >= at:
            out += [text[at:a], f"[{KINDS[kind]}]"]
        at = max(at, b)
    return "".join([*out, text[at:]]) if out else text


def find_personal_data(df: DataFrame, model: SpanModel, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The personal data in each whole text: ``id`` and ``spans`` (``kind``, ``start``, ``end``; code points, end exclusive).

    ``strict`` tells the finds of the strict forms from those that the random
    field adds, which have 20 words, numbers and signs at most.  A null or empty text has no spans; each row is scanned on its own, repeated or not.
    """
    rows = df.select(F.col(id).alias("id"), F.col(text).cast("string").alias("text"))
    schema = f"id {df.schema[id].dataType.simpleString()}, spans array<struct<kind:string,start:long,end:long,strict:boolean>>"
    return rows.mapInArrow(_scanned(model, False), schema).withColumnRenamed("id", id)


def redact_personal_data(df: DataFrame, model: SpanModel) -> DataFrame:
    """``df`` with the personal data in its column ``text`` replaced by ``[email]``, ``[ip]``, ``[card]`` or ``[phone]``."""
    return df.mapInArrow(_scanned(model, True), df.schema)

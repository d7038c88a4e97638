"""Encode whole texts with a SentencePiece BPE model, keep where each piece lies, and decode.

The model file is read as the library defines it.  Normalization follows the
compiled character map by longest prefix and records, for each character it
gives, the bytes of the text that it stands for.  Merging works on stretches of
text that no piece crosses, each of which is merged once and then looked up.
New stretches are merged many at a time, a row of an array each.
"""

from __future__ import annotations

import heapq
import re
import struct
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StringType, StructField, StructType

from quarry.llm.shared import text_slices

SPACE = "▁"
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
#: Stretches that a task remembers before it forgets those that it hasn't met since as many others.
REMEMBERED = 200_000
#: Characters of a stretch that is merged together with others.
SHORT = 32
SLICE_BYTES = 1_000_000


class CharacterMap:
    """The compiled map: a double array over UTF-8 bytes, and the strings its values point to."""

    def __init__(self, blob: bytes) -> None:
        size = struct.unpack_from("<I", blob)[0] if blob else 0
        self.units = struct.unpack_from(f"<{size // 4}I", blob, 4) if size else ()
        self.strings = blob[4 + size :]

    def longest(self, data: bytes, at: int) -> tuple[int, str] | None:
        """Length and replacement of the longest entry that ``data`` has at ``at``."""

        def jump(unit: int) -> int:
            return (unit >> 10) << ((unit & 512) >> 6)

        units, found = self.units, None
        if not units:
            return None
        node = jump(units[0])
        for k in range(at, len(data)):
            node ^= data[k]
            if node >= len(units) or units[node] & 0x800000FF != data[k]:
                break
            leaf = units[node] >> 8 & 1
            node ^= jump(units[node])
            if leaf:
                found = (k + 1 - at, units[node] & 0x7FFFFFFF)
        if found is None:
            return None
        start = found[1]
        return found[0], self.strings[start : self.strings.index(b"\0", start)].decode()


class PieceModel:
    """A BPE model: its pieces, character map and spacing rules."""

    def __init__(self, data: bytes) -> None:
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto.FromString(data)
        kinds = {p.type for p in proto.pieces}
        if proto.trainer_spec.model_type != 2 or not kinds <= {NORMAL, UNKNOWN, CONTROL, BYTE}:
            raise ValueError("only BPE models without user-defined or unused pieces are read")
        if proto.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("models that put white space after words aren't read")
        rules = proto.normalizer_spec
        self.map = CharacterMap(rules.precompiled_charsmap)
        self.prefix, self.squeeze, self.escape = rules.add_dummy_prefix, rules.remove_extra_whitespaces, rules.escape_whitespaces
        self.ids = {p.piece: k for k, p in enumerate(proto.pieces) if p.type == NORMAL}
        self.cost = {p.piece: -p.score for p in proto.pieces if p.type == NORMAL}
        self.bytes = {int(p.piece[3:5], 16): k for k, p in enumerate(proto.pieces) if p.type == BYTE}
        named = {p.piece: k for k, p in enumerate(proto.pieces)}
        self.unknown = next(k for k, p in enumerate(proto.pieces) if p.type == UNKNOWN)
        self.begin, self.end = named["<s>"], named["</s>"]
        surface = [
            b"" if p.type == CONTROL else " ⁇ ".encode() if p.type == UNKNOWN
            else bytes([int(p.piece[3:5], 16)]) if p.type == BYTE else p.piece.replace(SPACE, " ").encode()
            for p in proto.pieces
        ]
        self.surface = np.frombuffer(b"".join(surface), np.uint8)
        self.sizes = np.array([len(x) for x in surface])
        self.places = np.cumsum(self.sizes) - self.sizes
        self.spaced = [p.type == NORMAL and p.piece.startswith(SPACE) for p in proto.pieces]
        long = [p for p in self.ids if len(p) > 1]
        # no piece goes on after a word's end: merge word by word, and line breaks and tabs on their own where no piece has them
        apart = "".join(c for c in "\n\t\r" if not any(c in p for p in long))
        crosses = any(SPACE in p.lstrip(SPACE) for p in long)
        self.stretch = re.compile(r"(?s).+" if crosses else rf"{SPACE}*[^{SPACE}{apart}]+|{SPACE}+" + (f"|[{apart}]" if apart else ""))

    def normalized(self, text: str) -> tuple[str, list[int]]:
        """The text that is cut into pieces, and the byte of ``text`` at which each of its characters starts, and the end."""
        data = text.encode()
        out: list[str] = []
        at: list[int] = []
        k = 0
        while k < len(data):
            width = 1 if data[k] < 128 else 2 if data[k] < 224 else 3 if data[k] < 240 else 4
            took, new = self.map.longest(data, k) or (width, data[k : k + width].decode())
            out += new
            at += [k] * len(new)
            k += took
        if self.squeeze:
            keep = [k for k, c in enumerate(out) if c != " " or (k and out[k - 1] != " ")]
            while keep and out[keep[-1]] == " ":
                keep.pop()
            stop = at[keep[-1] + 1] if keep and keep[-1] + 1 < len(at) else len(data)
            out, at = [out[k] for k in keep], [at[k] for k in keep]
        else:
            stop = len(data)
        if self.prefix and out:
            out, at = [" ", *out], [at[0], *at]
        whole = "".join(out)
        return whole.replace(" ", SPACE) if self.escape else whole, [*at, stop]

    def quick(self, text: str) -> str | None:
        """What ``normalized`` gives where characters map to themselves one by one; else None."""
        if self.map.units or self.squeeze or not self.escape:
            return None
        return (SPACE + text if self.prefix and text else text).replace(" ", SPACE)

    def merged(self, text: str) -> list[str]:
        """BPE: the neighbours whose joint piece has the best score merge first, the leftmost on a tie."""
        parts, cost, none = list(text), self.cost, float("inf")
        if len(parts) > 48:
            return self._merged_long(parts)
        costs = [cost.get(a + b, none) for a, b in zip(parts, parts[1:])]
        while costs:
            low = min(costs)
            if low == none:
                break
            k = costs.index(low)
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
            del costs[k]
            if k:
                costs[k - 1] = cost.get(parts[k - 1] + parts[k], none)
            if k < len(costs):
                costs[k] = cost.get(parts[k] + parts[k + 1], none)
        return parts

    def _merged_long(self, parts: list[str | None]) -> list[str]:
        cost, n = self.cost, len(parts)
        left, right = list(range(-1, n - 1)), list(range(1, n + 1))
        heap = [(cost[p], k, k + 1, p) for k in range(n - 1) if (p := parts[k] + parts[k + 1]) in cost]
        heapq.heapify(heap)
        while heap:
            _, a, b, piece = heapq.heappop(heap)
            if parts[a] is None or right[a] != b or parts[b] is None or parts[a] + parts[b] != piece:
                continue
            parts[a], parts[b], right[a] = piece, None, right[b]
            if right[a] < n:
                left[right[a]] = a
            for x, y in ((left[a], a), (a, right[a])):
                if x >= 0 and y < n and (p := parts[x] + parts[y]) in cost:
                    heapq.heappush(heap, (cost[p], x, y, p))
        return [p for p in parts if p is not None]

    def decoded(self, ids: np.ndarray) -> str:
        """The text that ids stand for."""
        ids = ids[self.sizes[ids] > 0]  # control pieces have no text
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.places[ids] - ends + sizes, sizes)
        cut = len(ids) and self.spaced[ids[0]] and (self.prefix or self.squeeze)
        return self.surface[at[1:] if cut else at].tobytes().decode(errors="replace")

    def numbered(self, piece: str) -> list[int]:
        """A piece's id, or those of its bytes."""
        if (k := self.ids.get(piece)) is not None:
            return [k]
        return [self.bytes[b] for b in piece.encode()] if self.bytes else [self.unknown]


class Merger:
    """Merges many short stretches at once: every step merges the best pair of every row."""

    def __init__(self, model: PieceModel) -> None:
        pieces = model.ids
        self.none = max(pieces.values()) + 1
        self.symbol = np.full(0x110000, -1, np.int64)
        self.width = np.zeros(self.none, np.int64)
        joints = []
        for piece, k in pieces.items():
            self.width[k] = len(piece.replace(SPACE, " ").encode())
            if len(piece) == 1:
                self.symbol[ord(piece)] = k
            for cut in range(1, len(piece)):
                left, right = pieces.get(piece[:cut]), pieces.get(piece[cut:])
                if left is not None and right is not None:
                    joints.append((left * (self.none + 1) + right, k, model.cost[piece]))
        self.symbol[0] = self.none  # fills rows up
        joints.sort()
        self.joints, self.joint = np.array([j for j, _, _ in joints] or [-1]), np.array([k for _, k, _ in joints] or [0])
        self.cost = np.array([c for _, _, c in joints] or [np.inf])

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cost and number of the piece that each pair makes; the cost of none is infinite."""
        pair = left * (self.none + 1) + right
        at = np.minimum(np.searchsorted(self.joints, pair), len(self.joints) - 1)
        return np.where(self.joints[at] == pair, self.cost[at], np.inf), self.joint[at]

    def merged(self, stretches: list[str]) -> Iterator[tuple[str, bytes]]:
        """Each stretch with its pieces: pairs of id and bytes, as little-endian 32-bit integers.

        Stretches with characters that are no pieces are left out.
        """
        for low, high in ((0, 8), (8, 16), (16, SHORT)):
            own = [s for s in stretches if low < len(s) <= high and "\0" not in s]
            if not own:
                continue
            rows = self.symbol[np.array(own, f"U{high}").view(np.uint32).reshape(-1, high)]
            known = (rows >= 0).all(axis=1)
            rows, at = rows[known], np.flatnonzero(known)
            done = np.full((len(own), high), self.none)
            cost, joint = self._pairs(rows[:, :-1], rows[:, 1:])
            columns = np.arange(high)
            while len(rows):
                best = cost.argmin(axis=1)
                going = cost[np.arange(len(rows)), best] < np.inf
                done[at[~going]] = rows[~going]
                rows, at, cost, joint, best = rows[going], at[going], cost[going], joint[going], best[going]
                n = np.arange(len(rows))
                rows[n, best] = joint[n, best]
                left = np.minimum(columns + (columns > best[:, None]), high - 1)
                rows = np.take_along_axis(rows, left, axis=1)
                rows[:, -1] = self.none
                after = np.minimum(columns[:-1] + (columns[:-1] >= best[:, None]), high - 2)
                cost, joint = np.take_along_axis(cost, after, axis=1), np.take_along_axis(joint, after, axis=1)
                cost[:, -1] = np.inf
                for k in (np.maximum(best - 1, 0), np.minimum(best, high - 2)):
                    cost[n, k], joint[n, k] = self._pairs(rows[n, k], rows[n, k + 1])
            sizes = (done < self.none).sum(axis=1).tolist()
            widths = np.append(self.width, 0)[done]
            data, row = np.stack([done, widths], axis=2).astype("<u4").tobytes(), high * 8
            for k, (stretch, size) in enumerate(zip(own, sizes)):
                if size:
                    yield stretch, data[k * row : k * row + size * 8]


class Remembered:
    """Pieces of each stretch of text: pairs of id and bytes, as little-endian 32-bit integers."""

    def __init__(self, model: PieceModel) -> None:
        self.model, self.merger = model, Merger(model)
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _alone(self, stretch: str) -> bytes:
        out = []
        for piece in self.model.merged(stretch):
            ids = self.model.numbered(piece)
            widths = [1] * len(ids) if len(ids) > 1 else [len(piece.replace(SPACE, " ").encode())]
            out += [x for pair in zip(ids, widths) for x in pair]
        return struct.pack(f"<{len(out)}I", *out)

    def covering(self, stretches: set[str]) -> dict[str, bytes]:
        """What is known, with all of ``stretches``."""
        if len(self.recent) > REMEMBERED:
            self.older, self.recent = self.recent, {}
        recent, older = self.recent, self.older
        new = [s for s in stretches if s not in recent]
        recent.update((s, older[s]) for s in new if s in older)
        recent.update(self.merger.merged([s for s in new if s not in older]))
        recent.update([(s, self._alone(s)) for s in new if s not in recent])
        return recent


def _spans(model: PieceModel, text: str) -> tuple[list[int], list[int], list[int]]:
    """Ids of one text with the first and last byte of each piece."""
    whole, at = model.normalized(text)
    ids, starts, ends, k = [], [], [], 0
    for stretch in model.stretch.findall(whole):
        for piece in model.merged(stretch):
            own = model.numbered(piece)
            a, b = at[k], at[k + len(piece)]
            single = len(own) == b - a  # each byte piece has its own byte where the character stands as it was
            for n, x in enumerate(own):
                ids.append(x)
                starts.append(a + n if len(own) > 1 and single else a)
                ends.append(a + n + 1 if len(own) > 1 and single else b)
            k += len(piece)
    return ids, starts, ends


def _aligned(known: Remembered, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """What ``_spans`` gives of each text, from remembered stretches where characters map to themselves."""
    model = known.model
    wholes = [None if SPACE in t or SPACE not in model.ids else model.quick(t) for t in texts]
    cut = [None if w is None else model.stretch.findall(w) for w in wholes]
    pieces = known.covering(set().union(*(c for c in cut if c)))
    for text, own in zip(texts, cut):
        if own is None:
            yield tuple(np.array(x, "<u4") for x in _spans(model, text))
            continue
        found = np.frombuffer(b"".join([pieces[x] for x in own]), "<u4").reshape(-1, 2)
        widths = found[:, 1].copy()
        if model.prefix and len(widths):
            widths[0] -= 1  # the space put before the text has no bytes there
        ends = np.cumsum(widths, dtype="<u4")
        yield found[:, 0], ends - widths, ends


def _encoded(data: bytes, decoded: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = PieceModel(data)
        known = Remembered(model)
        for part in (part for whole in batches for part in text_slices(whole, 1, SLICE_BYTES)):
            rows = []
            for ids, starts, ends in _aligned(known, [x or "" for x in part.column(1).to_pylist()]):
                ids = np.concatenate(([model.begin], ids, [model.end])).astype("<u4")
                rows.append((ids.tobytes(), starts.tobytes(), ends.tobytes(), *([model.decoded(ids)] if decoded else [])))
            columns = [pa.array(c, pa.string() if k == 3 else pa.binary()) for k, c in enumerate(zip(*rows))]
            yield pa.record_batch([part.column(0), *columns], ["id", "ids", "starts", "ends", "decoded"][: len(columns) + 1])

    return run


def encode(df: DataFrame, model_file: str, id: str = "doc_id", text: str = "text", decoded: bool = False) -> DataFrame:
    """Encode whole texts, with begin and end ids, as the sentencepiece library does.

    Returns ``id``, ``ids``, and ``starts`` and ``ends``, the UTF-8 bytes of the
    text that each piece between the begin and end ids stands for; all three are
    little-endian unsigned 32-bit integers.  ``decoded`` adds the text that the ids
    stand for, as ``decode`` gives it.  A null text is an empty one and gives the
    two ids alone.  ``model_file`` is read where the job starts.
    """
    kind = df.schema[id].dataType.simpleString()
    schema = f"id {kind}, ids binary, starts binary, ends binary" + (", decoded string" if decoded else "")
    rows = df.select(F.col(id).alias("id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(_encoded(Path(model_file).read_bytes(), decoded), schema).withColumnRenamed("id", id)


def decode(df: DataFrame, model_file: str, ids: str = "ids", into: str = "decoded") -> DataFrame:
    """Add the text that ``ids`` (as ``encode`` gives them) stand for; null ids give null."""
    data = Path(model_file).read_bytes()
    columns = [c for c in df.columns if c != into]
    schema = StructType([*(df.schema[c] for c in columns), StructField(into, StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = PieceModel(data)
        for batch in (part for whole in batches for part in text_slices(whole, columns.index(ids), SLICE_BYTES)):
            values = batch.column(columns.index(ids)).to_pylist()
            texts = [None if v is None else model.decoded(np.frombuffer(v, "<u4")) for v in values]
            yield pa.record_batch([*batch.columns, pa.array(texts, pa.string())], [*columns, into])

    return df.select(*columns).mapInArrow(run, schema)

"""Repair the turn structure of conversations with the cheapest edits, by precomputed block tables.

A repaired conversation is empty, or has pairs of a user and an assistant turn,
after a system turn or not.  The costs of finishing from each state of that
pattern form a vector.  Less its smallest entry, only a few vectors ever occur, so
what a block of turns does to each of them is worked out once and looked up from
then on.  Costs run from the end of a conversation to its start.  The edits are
then read from the start, block by block, with the vectors inside a block worked
out again from its end, and the least letter that keeps the cost is taken.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from quarry.llm.shared import staged

RETITLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
WHITE = " \t\n\v\f\r"

#: States of the pattern: nothing yet, after a system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The role that comes next when it isn't a system turn, and the state after it.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLE = {USER: "user", ASSISTANT: "assistant"}

#: A turn's symbol: 0 where it must go, else 1 + twice the place of its role's initial here, and 1 more if truncated.
INITIALS = "sua"
SYMBOLS = 1 + 2 * (len(INITIALS) + 1)
BLOCK = 4


class BlockTables:
    """Transitions of cost vectors: one turn to the left, and a whole block of turns to the left."""

    def __init__(self, width: int = BLOCK) -> None:
        self.width = width
        self.vectors = [tuple(INSERT * k for k in (0, 2, 1, 0))]
        known = {self.vectors[0]: 0}
        steps: list[list[tuple[int, int]]] = []
        self.edits: list[list[list[tuple[str, int]]]] = []  # by vector to the right, symbol and state
        while len(steps) < len(self.vectors):
            right = self.vectors[len(steps)]
            steps.append([])
            self.edits.append([])
            for symbol in range(SYMBOLS):
                costs, edits = self._turn(right, symbol)
                low = min(costs)
                left = tuple(c - low for c in costs)
                if left not in known:
                    known[left] = len(self.vectors)
                    self.vectors.append(left)
                steps[-1].append((known[left], low))
                self.edits[-1].append(edits)
        self.steps = steps
        after, cost = (np.array([[s[k] for s in row] for row in steps]) for k in (0, 1))
        one_after, one_cost = after, cost
        for _ in range(width - 1):  # put one more turn before the block
            total = cost[:, None, :] + one_cost[after].transpose(0, 2, 1)
            joint = one_after[after].transpose(0, 2, 1)
            after, cost = joint.reshape(len(steps), -1), total.reshape(len(steps), -1)
        self.after, self.cost = after.tolist(), cost.tolist()

    @staticmethod
    def _turn(right: tuple[int, ...], symbol: int) -> tuple[list[int], list[tuple[str, int]]]:
        """Costs from each state before a turn, given those after it, and the least edits with the state they lead to."""
        role, late = divmod(symbol - 1, 2) if symbol else (None, 0)
        ways: list[list[tuple[int, str, int]]] = []
        for state in range(4):
            own = [(DELETE + right[state], "D", state)]
            if symbol:
                after = NEXT[state]
                if role == after - 1 or (role == 0 and state == START):
                    after = role + 1
                    own.append((TRUNCATED * late + right[after], "K", after))
                own.append((RETITLE + TRUNCATED * late + right[NEXT[state]], "R", NEXT[state]))
            ways.append(own)
        best = []
        for state in range(4):
            every, at = list(ways[state]), state
            for inserted in (1, 2):  # a third insertion would come back to the state after the first
                at = NEXT[at]
                every += [(INSERT * inserted + c, "I" * inserted + e, end) for c, e, end in ways[at]]
            best.append(min(every))
        return [c for c, _, _ in best], [(e, end) for _, e, end in best]

    def repaired(self, symbols: bytes) -> tuple[int, str]:
        """The least cost, and the edits that have it: of several, the first in ASCII order."""
        width, lead = self.width, len(symbols) % self.width
        codes = np.frombuffer(symbols, np.uint8)[lead:].reshape(-1, width).astype(np.int64)
        codes = (codes @ SYMBOLS ** np.arange(width - 1, -1, -1)).tolist()
        vector, cost, right = 0, 0, []
        for code in reversed(codes):
            right.append(vector)
            cost += self.cost[vector][code]
            vector = self.after[vector][code]
        right.append(vector)
        for symbol in reversed(symbols[:lead]):
            cost += self.steps[vector][symbol][1]
            vector = self.steps[vector][symbol][0]
        cost += self.vectors[vector][START]

        edits, state, start = [], START, 0
        for end in range(lead, len(symbols) + 1, width):
            block, vectors = symbols[start:end], [right.pop()]
            for symbol in reversed(block[1:]):
                vectors.append(self.steps[vectors[-1]][symbol][0])
            for symbol in block:
                own, state = self.edits[vectors.pop()][symbol][state]
                edits.append(own)
            start = end
        edits.append("I" * (self.vectors[0][state] // INSERT))
        return cost, "".join(edits)


def _turns(df: DataFrame, id: str, turn: str, role: str, text: str) -> DataFrame:
    own_role, own_text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role, text))
    digest = F.unhex(F.md5(F.concat(F.length(own_role).cast("string"), F.lit(":"), own_role, own_text)))
    return df.where(F.col(id).isNotNull()).select(
        F.col(id).cast("long").alias("id"),
        F.col(turn).cast("long").alias("turn"),
        own_role.alias("role"),
        digest.alias("digest"),
        own_text.alias("text"),
    )


def _symbol() -> Column:
    """A turn's symbol (as in ``SYMBOLS``), but for repeats."""
    kept = F.rtrim("text", F.lit(WHITE))
    place = F.instr(F.lit(INITIALS), F.left("role", F.lit(1)))
    initial = F.when((F.col("role") == "") | (place == 0), len(INITIALS)).otherwise(place - 1)
    truncated = (~F.right(kept, F.lit(1)).isin(".", "!", "?")).cast("int")
    return F.when(kept == "", 0).otherwise(1 + 2 * initial + truncated)


REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
LEGAL = {"su", "ua", "au"}


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tables = BlockTables()
    names = [f.split()[0] for f in REPORT.split(", ")]
    schema = pa.schema([(n, pa.string() if n == "audit" else pa.int64()) for n in names])
    own = None

    def finished() -> tuple:
        cost, audit = tables.repaired(bytes(symbols))
        span = numbers[2] - numbers[1] + 1 - numbers[0] if numbers else 0
        return own, span, *faults, illegal, cost, audit

    for batch in batches:
        done = []
        for id, turn, initial, digest, symbol in zip(*(c.to_pylist() for c in batch.columns)):
            if id != own:
                if own is not None:
                    done.append(finished())
                own, symbols, seen, faults, illegal, before, numbers = id, bytearray(), set(), [0, 0, 0], 0, None, None
            if digest is None:
                continue  # names a conversation, but is no turn
            if turn is not None:  # how many different numbers so far, the least and the greatest
                numbers = (numbers[0] + (turn != numbers[2]), numbers[1], turn) if numbers else (1, turn, turn)
            illegal += before is not None and before + initial not in LEGAL
            before = initial
            if symbol == 0:
                faults[0] += 1
            elif digest in seen:
                faults[1] += 1
                symbol = 0
            elif symbol % 2 == 0:
                faults[2] += 1
            seen.add(digest)
            symbols.append(symbol)
        yield pa.RecordBatch.from_pylist([dict(zip(names, x)) for x in done], schema)
    if own is not None:
        yield pa.RecordBatch.from_pylist([dict(zip(names, finished()))], schema)


def _rewritten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply the edits that come in the first row of each conversation to the turns that follow it."""
    names = ["conv_id", "position", "edit", "role", "text"]
    id, audit, at, position, state = None, "", 0, 0, START
    for batch in batches:
        ids, roles, edits = (batch.column(k).to_pylist() for k in range(3))
        out: list[tuple] = []  # conversation, position, edit, role, row of the text

        def insert() -> None:
            nonlocal at, position, state
            while at < len(audit) and audit[at] == "I":
                state = NEXT[state]
                out.append((id, position, "I", ROLE[state], None))
                at, position = at + 1, position + 1

        for row, (own, role, new) in enumerate(zip(ids, roles, edits)):
            if new is not None:
                id, audit, at, position, state = own, new, 0, 0, START
                insert()
                continue
            edit = audit[at]
            at += 1
            if edit != "D":
                state = SYSTEM if edit == "K" and state == START and role[:1] == "s" else NEXT[state]
                out.append((id, position, edit, role if edit == "K" else ROLE[state], row))
                position += 1
            insert()
        columns = [pa.array([x[k] for x in out], t) for k, t in enumerate([pa.int64(), pa.int64(), pa.string(), pa.string()])]
        texts = pc.fill_null(batch.column(3).take(pa.array([x[4] for x in out], pa.int64())), "")
        yield pa.record_batch([*columns, texts], names)


def repair_turns(
    df: DataFrame,
    conversations: DataFrame | None = None,
    id: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Faults of each conversation with the cheapest repair, and the repaired turns.

    Faults, the first that a turn has: ``blank`` text, ``duplicate`` of an earlier
    role and text, ``truncated`` text that doesn't end in ``.``, ``!`` or ``?``.
    ``gaps`` are missing turn numbers; ``illegal`` counts neighbours whose roles
    may not follow each other.

    Edits: ``K`` keeps a turn, ``R`` gives it the role user or assistant, ``D``
    deletes it (blank ones and duplicates must go), ``I`` inserts an empty turn.
    ``audit`` holds the edits in order; of equally cheap ones, the first in ASCII
    order.  The repaired turns (``conv_id``, ``position``, ``edit``, ``role``,
    ``text``) of a conversation lie together, in order, within one partition.

    Turns are taken in order of ``turn``, nulls first, ties by role and a digest
    of the text.  A null role or text is an empty one, and a role other than
    system, user and assistant (by initial) can't be kept.  Rows without an id are
    left out.  ``conversations`` may name ids that are reported even without turns.
    A task keeps a digest of each turn of a conversation, but never its texts.
    """
    turns = _turns(df, id, turn, role, text)
    light = turns.select("id", "turn", F.left("role", F.lit(1)).alias("initial"), "role", "digest", _symbol().alias("symbol"))
    if conversations is not None:
        ids = conversations.select(F.col(id).cast("long").alias("id")).where("id is not null").distinct()
        light = light.unionByName(ids, allowMissingColumns=True)
    order = ["id", "turn", "role", "digest"]
    in_order = light.repartition("id").sortWithinPartitions(*order)
    report = staged(in_order.select("id", "turn", "initial", "digest", "symbol").mapInArrow(_reports, REPORT), "turn-repairs")

    # the edits come first, then the turns that they apply to
    edits = report.select(F.col("conv_id").alias("id"), F.col("audit"), F.lit(0).alias("kind"))
    both = turns.withColumn("kind", F.lit(1)).unionByName(edits, allowMissingColumns=True)
    rows = both.repartition("id").sortWithinPartitions("id", "kind", *order[1:]).select("id", "role", "audit", "text")
    repaired = rows.mapInArrow(_rewritten, "conv_id long, position long, edit string, role string, text string")
    return report, repaired

"""Aggregates and table functions that the caller defines in Python."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

#: Groups whose states a task holds before it passes them on.
GROUPS_AT_ONCE = 100_000


@dataclass(frozen=True)
class Aggregate:
    """An aggregate in four parts: an empty state, adding a value to a state, joining two states, and a state's result.

    Joining must not depend on order; states can be any values that pickle.
    """

    empty: Callable[[], Any]
    add: Callable[[Any, Any], Any]
    join: Callable[[Any, Any], Any]
    result: Callable[[Any], Any]


def aggregate_by(df: DataFrame, key: str, value: str, how: Aggregate, result_type: str, out: str = "result") -> DataFrame:
    """``how`` applied to the values of each key: columns ``key`` and ``out``.

    A task joins the values it reads into one state per key, and only states are
    shuffled, so a key with most of the rows sends one row per task.  NULL keys
    form a group of their own; NULL values are passed to ``add`` like others.
    """
    key_type = df.schema[key].dataType.simpleString()

    def states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def passed_on() -> pa.RecordBatch:
            return pa.record_batch([pa.array(list(held), kind), pa.array([pickle.dumps(s) for s in held.values()], pa.binary())], ["key", "state"])

        held: dict[Any, Any] = {}
        kind = None
        for batch in batches:
            kind = batch.schema.field(0).type
            for k, v in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                held[k] = how.add(held[k] if k in held else how.empty(), v)
            if len(held) >= GROUPS_AT_ONCE:
                yield passed_on()
                held = {}
        if held:
            yield passed_on()

    def results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """States of a key follow each other; one is held at a time."""
        current, state, started = None, None, False
        for batch in batches:
            done = []
            for k, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if started and k == current:
                    state = how.join(state, pickle.loads(data))
                    continue
                if started:
                    done.append({"key": current, "result": how.result(state)})
                current, state, started = k, pickle.loads(data), True
            kind = batch.schema.field(0).type
            yield from _rows(done, kind)
        if started:
            yield from _rows([{"key": current, "result": how.result(state)}], kind)

    def _rows(rows: list[dict], kind: pa.DataType) -> Iterator[pa.RecordBatch]:
        if rows:
            yield pa.record_batch([pa.array([r["key"] for r in rows], kind), pa.array([r["result"] for r in rows])], ["key", "result"])

    parts = df.select(F.col(key).alias("key"), F.col(value).alias("value")).mapInArrow(states, f"key {key_type}, state binary")
    together = parts.repartition("key").sortWithinPartitions("key")
    return together.mapInArrow(results, f"key {key_type}, result {result_type}").toDF(key, out)


def register_significant_changes(spark: SparkSession, name: str, columns: str, value: str) -> None:
    """Offer a table function in SQL that keeps a row when its ``value`` has moved far enough from that of the last row kept.

    ``columns`` declares the table's columns, which the result has as well.  Call
    it with a table that is divided and in order, and the least change::

        SELECT * FROM significant_changes(TABLE(t) PARTITION BY user_id ORDER BY (pos), 2000)

    The first row of each part is kept, rows with a NULL value aren't.  Rows go by
    one at a time; only the last value kept is held.
    """

    class SignificantChanges:
        def __init__(self) -> None:
            self.kept = None

        def eval(self, row: Row, least: int) -> Iterator[tuple]:
            now = row[value]
            if now is not None and (self.kept is None or abs(now - self.kept) >= least):
                self.kept = now
                yield tuple(row)

    spark.udtf.register(name, F.udtf(SignificantChanges, returnType=columns))

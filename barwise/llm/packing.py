"""Pack token sequences of documents into fixed-length training windows.

Bounded-space online packing: every task keeps a fixed number of open windows
and puts each piece where it leaves the least room.  If a piece fits nowhere,
it is cut to fill the fullest window, which is then emitted.  A task thus
leaves less than one window of padding, and the windows that the tasks leave
unfilled are merged at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barwise.context import reuse
from barwise.llm.tokenizing import word_encoder
from barwise.llm.words import each_slice

WINDOW_TOKENS = 4096
OPEN_WINDOWS = 32
# Unfilled windows merged by one task.
MERGE_WINDOWS = 4096
# Sequence numbers a task may give: the task's number is kept in the bits above.
_TASK_BITS = 36

_PLACED = "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


class _Windows:
    """Open windows of one task; pieces are rows of (document row, start, length)."""

    def __init__(self, size: int, slots: int, first_id: int):
        self.size, self.next_id = size, first_id
        self.room = [size] * slots
        self.ids = [self._new_id() for _ in range(slots)]

    def _new_id(self) -> int:
        self.next_id += 1
        return self.next_id - 1

    def place(self, length: int) -> Iterator[tuple[int, int, int, int]]:
        """Pieces (start, length, sequence, offset) that hold ``length`` tokens in a row."""
        start = 0
        while length - start >= self.size:
            yield start, self.size, self._new_id(), 0
            start += self.size
        while start < length:
            left = length - start
            fits = [r for r in self.room if r >= left]
            slot = self.room.index(min(fits) if fits else min(self.room))
            taken = min(left, self.room[slot])
            yield start, taken, self.ids[slot], self.size - self.room[slot]
            start += taken
            self.room[slot] -= taken
            if not self.room[slot]:
                self.room[slot], self.ids[slot] = self.size, self._new_id()


def pack_tokens(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    text: str = "text",
    window: int = WINDOW_TOKENS,
    open_windows: int = OPEN_WINDOWS,
) -> DataFrame:
    """One row per piece of a document: the columns of ``docs`` but its text, and where the piece lies.

    A document's tokens are those of its text (none if null or empty) and
    ``end_id``.  New columns: ``start`` and ``length`` of the piece in them,
    ``doc_tokens``, the ``sequence_id`` and ``offset`` it is placed at, and its
    ``ids`` as little-endian unsigned 32-bit integers.  Existing columns of
    these names are replaced.  ``merge_unfilled`` then joins the windows that
    the tasks left open.
    """
    added = T.StructType.fromDDL(_PLACED)
    others = [f for f in docs.schema.fields if f.name != text and f.name not in added.names]
    schema = T.StructType(others + added.fields)
    names = [f.name for f in others]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        windows = _Windows(window, open_windows, TaskContext.get().partitionId() << _TASK_BITS)
        end = np.array([end_id], "<u4")

        def work(rows: pa.RecordBatch, texts: pa.Array) -> pa.RecordBatch:
            at, spans, ids = [], [], []
            for i, found in enumerate(encoder.encode(texts)):
                tokens = np.concatenate([found, end])
                for start, length, sequence, offset in windows.place(len(tokens)):
                    at.append(i)
                    spans.append((start, length, len(tokens), sequence, offset))
                    ids.append(tokens[start : start + length].tobytes())
            columns = np.array(spans, np.int64).reshape(-1, 5).T
            kept = [rows.column(n).take(pa.array(at, pa.int64())) for n in names]
            return pa.record_batch([*kept, *map(pa.array, columns), pa.array(ids, pa.binary())], schema.names)

        yield from each_slice(batches, text, work)

    return docs.select(*[F.col(f"`{n}`") for n in [*names, text]]).mapInArrow(pack, schema)


def merge_unfilled(pieces: DataFrame, window: int = WINDOW_TOKENS) -> DataFrame:
    """Move the contents of unfilled windows together, whole, best fit first; other rows stay.

    Windows are merged in groups of bounded size, so a task never holds more
    than ``MERGE_WINDOWS`` of them, whatever the number of tasks that packed.
    """
    pieces = reuse(pieces)
    unfilled = (
        pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("used"))
        .where(F.col("used") < window)
    )
    groups = max(1, -(-unfilled.count() // MERGE_WINDOWS))

    def merge(key, rows):
        rows = rows.sort_values(["used", "sequence_id"], ascending=[False, True])
        room = np.zeros(0, np.int64)
        homes: list[int] = []
        into, shift = [], []
        for sequence, used in zip(rows.sequence_id, rows.used, strict=True):
            fits = np.flatnonzero(room >= used)
            if len(fits):
                slot = fits[np.argmin(room[fits])]
            else:
                slot = len(homes)
                homes.append(sequence)
                room = np.append(room, window)
            into.append(homes[slot])
            shift.append(window - room[slot])
            room[slot] -= used
        return rows.assign(into=into, shift=shift)[["sequence_id", "into", "shift"]]

    moves = (
        unfilled.withColumn("part", F.pmod(F.xxhash64("sequence_id"), F.lit(groups)))
        .groupBy("part")
        .applyInPandas(merge, "sequence_id long, into long, shift long")
    )
    return (
        pieces.join(moves, "sequence_id", "left")
        .withColumn("sequence_id", F.coalesce("into", "sequence_id"))
        .withColumn("offset", F.col("offset") + F.coalesce("shift", F.lit(0)))
        .select(*pieces.columns)
    )

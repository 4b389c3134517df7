"""Remove long byte strings that occur more than once in a corpus.

All strings of the wanted length that share their smallest short hash (their
anchor) form a run of starts in a text.  Equal strings have equal anchors, so
only runs with an anchor seen elsewhere can hold repeats.  Runs with equal
content are settled as a whole.  Of the others, one run of each content goes
to an index of all that share its anchor: a run-length compressed
Burrows-Wheeler transform, which gives the longest match at every start.

An anchor inside a very common passage can have any number of different
surroundings, and in periodic text one anchor can hold for a very long stretch.
Strings around such anchors are counted by Spark instead, one by one, so that no
task holds them all.  Long texts are cut into runs block by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barwise.llm.run_index import Hashes, repeated_starts
from barwise.llm.tables import written

MIN_BYTES = 400
# Short strings recur by chance in prose, and each that does sends its surroundings to an index.
_ANCHOR_BYTES = 64
# Bytes of text that one index holds, about; an anchor with more, or with more than CROWD contexts, has its strings
# counted one by one.
INDEX_BYTES = 1 << 20
CROWD = 2000
# Starts in a text that are cut into runs at one time; no run is longer.
BLOCK = 1 << 18


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` values in a row."""
    n = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def runs_of(text: bytes, length: int) -> tuple[np.ndarray, ...]:
    """First and last start, anchor, content hash of each run of a text, and whether it may repeat within itself."""
    if len(text) < length:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, bool),)
    hashes = Hashes(np.frombuffer(text, np.uint8))
    short = min(_ANCHOR_BYTES, length)
    pieces = hashes.all(short)
    anchors = sliding_minimum(pieces, length - short + 1)
    first = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
    last = np.append(first[1:], len(anchors)) - 1
    # Two equal strings in one run both hold its anchor, so the text has that at two places.
    known = np.unique(anchors[first])
    near = np.minimum(np.searchsorted(known, pieces), len(known) - 1)
    places = np.flatnonzero(known[near] == pieces)
    places = places[np.argsort(near[places], kind="stable")]
    close = np.diff(near[places]) == 0
    inner = np.isin(anchors[first], known[near[places[1:][close]]])
    return first, last, anchors[first], hashes.at(first, last + length), inner


def spans(marks: np.ndarray) -> list[tuple[int, int]]:
    """First and last positions of the stretches of True."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], marks, [False]]).astype(np.int8)))
    return list(zip(edges[::2].tolist(), (edges[1::2] - 1).tolist(), strict=True))


def joined_starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches of starts in a row, from sorted rows of (anchor, content, from)."""
    for batch in batches:
        anchor, content, start = (c.to_numpy() for c in batch.columns)
        new = (np.diff(start) != 1) | (np.diff(anchor) != 0) | (np.diff(content) != 0)
        first = np.flatnonzero(np.append(True, new)[: len(start)])
        last = np.append(first[1:], len(start))[: len(first)] - 1
        columns = [anchor[first], content[first], start[first], start[last]]
        yield pa.record_batch(columns, ["anchor", "content", "from", "to"])


def stretches(removed: list[dict], length: int) -> list[tuple[int, int]]:
    """Where the bytes of all strings that start in ``removed`` begin and end, without overlaps."""
    if not removed:
        return []
    edges = np.array(sorted((r["a"], r["b"] + length) for r in removed))
    reach = np.maximum.accumulate(edges[:, 1])
    apart = edges[1:, 0] > reach[:-1]
    return list(zip(edges[np.append(True, apart), 0].tolist(), reach[np.append(apart, True)].tolist(), strict=True))


def drop_long_repeats(docs: DataFrame, text: str = "text", length: int = MIN_BYTES) -> DataFrame:
    """``docs`` with ``kept``, the bytes of each text outside of repeated strings of ``length`` bytes.

    A string is repeated if it also starts anywhere else, in the same text or
    another; all its copies go.  Also adds ``n_bytes``, ``n_removed`` and
    ``n_spans``, the stretches removed.  Null and short texts stay whole (null
    as empty).  Existing columns of these names are replaced.  Strings are
    compared by 64-bit hashes.

    ``docs`` is read three times and no copy of it is kept, so it has to give the
    same rows each time; write it to a table first if it does not.  Rows are
    known by a hash of their columns; equal rows lose the same bytes.
    """
    added = T.StructType.fromDDL("n_bytes long, n_removed long, n_spans long, kept binary")
    others = [f for f in docs.schema.fields if f.name not in added.names]
    names = [f.name for f in others]
    known_by = [F.col(f"`{f.name}`") for f in others if "map<" not in f.dataType.simpleString()]
    docs = docs.select(
        F.struct(F.xxhash64(*known_by).alias("long"), F.hash(*known_by).alias("short")).alias("row"),
        F.struct(*[F.col(f"`{n}`") for n in names]).alias("doc"),
        F.col(text).cast("binary").alias("text"),
    )
    texts = docs.select("row", "text").where(F.octet_length("text") >= length)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, value in enumerate(batch.column("text")):
                value = value.as_py()
                for at in range(0, len(value) - length + 1, BLOCK):
                    first, last, anchors, content, inner = runs_of(value[at : at + BLOCK + length - 1], length)
                    rows = batch.column("row").take(pa.array(np.full(len(first), i)))
                    columns = [first + at, last + at, anchors.view(np.int64), content.view(np.int64), inner]
                    yield pa.record_batch([rows, *map(pa.array, columns)], ["row", "first", "last", "anchor", "content", "inner"])

    row = "row struct<long: long, short: int>"
    runs = written(texts.mapInArrow(cut, f"{row}, first long, last long, anchor long, content long, inner boolean"))
    contents = written(
        runs.groupBy("anchor", "content").agg(
            F.count("*").alias("n"), F.max(F.col("last") - F.col("first")).alias("to"), F.max("inner").alias("inner")
        )
    )
    # Anchors with a content seen once, of which a part may still be found elsewhere.
    open_anchors = written(
        contents.groupBy("anchor")
        .agg(
            F.count("*").alias("contents"),
            F.min("n").alias("least"),
            F.max("inner").alias("inner"),
            F.sum(F.col("to") + length).alias("bytes"),
        )
        .where("least = 1 and (contents > 1 or inner)")
        .select("anchor", ((F.col("contents") > CROWD) | (F.col("bytes") > INDEX_BYTES)).alias("crowded"))
    )
    # One run stands for all of its content; it is cut out where its text is read, and only that part moves on.
    chosen = written(
        runs.join(open_anchors, "anchor")
        .groupBy("anchor", "content", "crowded")
        .agg((F.count("*") == 1).alias("single"), F.min(F.struct("row", "first", "last")).alias("one"))
        .groupBy("one.row")
        .agg(F.collect_list(F.struct("anchor", "content", "crowded", "single", "one.first", "one.last")).alias("runs"))
    )

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for value, wanted in zip(batch.column("text"), batch.column("runs"), strict=True):
                value, wanted = value.as_py(), wanted.as_py()
                columns = [[r[c] for r in wanted] for c in ("anchor", "content", "crowded", "single")]
                parts = [value[r["first"] : r["last"] + length] for r in wanted]
                yield pa.record_batch(
                    [*map(pa.array, columns), pa.array(parts, pa.binary())], ["anchor", "content", "crowded", "single", "part"]
                )

    parts = written(
        texts.join(chosen, "row")
        .select("text", "runs")
        .mapInArrow(extract, "anchor long, content long, crowded boolean, single boolean, part binary")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def settle(held: list) -> pa.RecordBatch:
            again = repeated_starts([part for *_, part in held], length)
            rows = [(a, c, x, y) for (a, c, single, _), marks in zip(held, again, strict=True) if single for x, y in spans(marks)]
            columns = np.array(rows, np.int64).reshape(-1, 4).T
            return pa.record_batch([*map(pa.array, columns)], ["anchor", "content", "from", "to"])

        held: list = []
        size = 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if held and row[0] != held[-1][0] and size > INDEX_BYTES:
                    yield settle(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[3])
        if held:
            yield settle(held)

    def starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for anchor, content, part in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                hashes = Hashes(np.frombuffer(part, np.uint8)).all(length).view(np.int64)
                same = [np.full(len(hashes), x) for x in (anchor, content)]
                yield pa.record_batch([*same, np.arange(len(hashes)), hashes], ["anchor", "content", "from", "hash"])

    def strings(parts: DataFrame) -> DataFrame:
        schema = "anchor long, content long, from long, hash long"
        return parts.select("anchor", "content", "part").mapInArrow(starts, schema)

    indexed = (
        parts.where("not crowded")
        .select("anchor", "content", "single", "part")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(compare, "anchor long, content long, from long, to long")
    )
    again = strings(parts.where("crowded")).groupBy("hash").agg(F.count("*").alias("n")).where("n > 1")
    counted = (
        strings(parts.where("crowded and single"))
        .join(again, "hash")
        .select("anchor", "content", "from")
        .repartition("anchor", "content")
        .sortWithinPartitions("anchor", "content", "from")
        .mapInArrow(joined_starts, "anchor long, content long, from long, to long")
    )
    whole = contents.where("n > 1").select("anchor", "content", F.lit(0).cast("long").alias("from"), "to")
    found = written(whole.union(indexed).union(counted))
    span = F.struct((F.col("first") + F.col("from")).alias("a"), (F.col("first") + F.col("to")).alias("b"))
    removed = written(runs.join(found, ["anchor", "content"]).groupBy("row").agg(F.collect_set(span).alias("spans")))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            doc = batch.column("doc")
            for value, removed in zip(doc.field(names.index(text)), batch.column("spans"), strict=True):
                value = value.as_py() or b""
                data = value.encode() if isinstance(value, str) else value
                gone = stretches(removed.as_py(), length)
                edges = [0, *(x for stretch in gone for x in stretch), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                rows.append((len(data), len(data) - len(kept), len(gone), kept))
            columns = [pa.array(c, f) for c, f in zip(zip(*rows, strict=True), [pa.int64()] * 3 + [pa.binary()], strict=True)]
            yield pa.record_batch([*doc.flatten(), *columns], schema.names)

    schema = T.StructType(others + added.fields)
    return docs.join(removed, "row", "left").select("doc", "spans").mapInArrow(keep, schema)

"""Drop lines that many documents share, keeping them in one document.

Most lines of a corpus occur once.  Two Bloom filters, of line keys seen at
least once and at least twice, are built where the documents lie and merged
bit by bit.  Only lines in the second filter are shuffled, as 128-bit digests,
to count their documents exactly and choose the one that keeps them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barwise.context import reuse

MIN_CHARS = 20
MIN_DOCS = 3
# The filters grow with the text, up to this size; a fuller filter only lets more lines be checked.
MAX_FILTER_BITS = 1 << 31
_SEGMENT_BITS = 16  # a filter is handled in segments of 2**16 bits
_NO_ID = -(1 << 63)  # stands for a null id: all such rows count as one document, before all others


def line_digests(text: bytes, min_chars: int) -> list[bytes | None]:
    """A digest of the key of each line: stripped of ASCII white space and A-Z lower-cased; None if short."""
    keys = (line.strip() for line in text.lower().split(b"\n"))
    return [
        xxhash.xxh3_128_digest(k) if len(k) >= min_chars and len(k.decode()) >= min_chars else None for k in keys
    ]


def _bits(digests: np.ndarray, n_bits: int) -> np.ndarray:
    """The two filter positions of each digest, given as pairs of 64-bit numbers."""
    return digests % np.uint64(n_bits)


def _distinct_digests(text: bytes | None, min_chars: int) -> set[bytes]:
    return set(line_digests(text, min_chars)) - {None} if text else set()


def _twice_seen(docs: DataFrame, min_chars: int, n_bits: int) -> np.ndarray:
    """Bits of the filter of line keys that at least two documents hold."""

    def seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [
            b"".join(_distinct_digests(text, min_chars)) for batch in batches for text in batch.column(0).to_pylist()
        ]
        pairs = np.frombuffer(b"".join(found), "<u8").reshape(-1, 2)
        del found
        pairs = pairs[np.argsort(pairs[:, 0], kind="stable")]
        again = np.append(pairs[1:, 0] == pairs[:-1, 0], False) if len(pairs) else np.zeros(0, bool)
        for level, part in ((1, pairs), (2, pairs[again])):
            bits = np.unique(_bits(part, n_bits))
            segments = (bits >> np.uint64(_SEGMENT_BITS)).astype(np.int64)
            names, firsts = np.unique(segments, return_index=True)
            low = (bits & np.uint64((1 << _SEGMENT_BITS) - 1)).astype("<u2")
            rows = [x.tobytes() for x in np.split(low, firsts[1:])] if len(names) else []
            yield pa.record_batch(
                [pa.array(names), pa.array(np.full(len(names), level, np.int32)), pa.array(rows, pa.binary())],
                ["segment", "level", "bits"],
            )

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(segment, twice):
            return pa.record_batch([pa.array([segment]), pa.array([np.packbits(twice).tobytes()])], ["segment", "bits"])

        current, once, twice = None, None, None
        for batch in batches:
            for segment, level, bits in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if segment != current:
                    if current is not None and twice.any():
                        yield packed(current, twice)
                    current = segment
                    once, twice = np.zeros((2, 1 << _SEGMENT_BITS), bool)
                at = np.frombuffer(bits, "<u2")
                if level == 1:
                    twice[at[once[at]]] = True
                    once[at] = True
                else:
                    twice[at] = True
        if current is not None and twice.any():
            yield packed(current, twice)

    parts = (
        docs.select("text")
        .mapInArrow(seen, "segment long, level int, bits binary")
        .repartition("segment")
        .sortWithinPartitions("segment")
        .mapInArrow(merged, "segment long, bits binary")
    )
    filter_bits = np.zeros((n_bits >> _SEGMENT_BITS, (1 << _SEGMENT_BITS) // 8), np.uint8)
    for row in parts.collect():  # at most MAX_FILTER_BITS in all
        filter_bits[row.segment] = np.frombuffer(row.bits, np.uint8)
    return filter_bits.reshape(-1)


def drop_shared_lines(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    min_chars: int = MIN_CHARS,
    min_docs: int = MIN_DOCS,
) -> DataFrame:
    """``docs`` without the lines that at least ``min_docs`` documents hold, but for the largest id holding them.

    Lines are compared without ASCII white space at their ends and without
    ASCII case; lines of fewer than ``min_chars`` characters stay.  A null or
    empty text is one empty line and comes back empty.  Rows that share an id
    are one document; so are rows with a null id.  Adds ``n_lines`` (before
    dropping) and ``n_dropped``, replacing columns of these names.
    """
    spark = docs.sparkSession
    keyed = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(_NO_ID)).alias("id"), F.col(text).cast("binary").alias("text"))
    size = keyed.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_bits = min(MAX_FILTER_BITS, max(1 << 20, 1 << (size // 16).bit_length()))
    twice = spark.sparkContext.broadcast(_twice_seen(keyed, min_chars, n_bits))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, lines = [], []
            for i, value in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                found = _distinct_digests(value, min_chars)
                ids += [i] * len(found)
                lines += found
            at = _bits(np.frombuffer(b"".join(lines), "<u8").reshape(-1, 2), n_bits)
            hit = (twice.value[at >> np.uint64(3)] >> (np.uint64(7) - (at & np.uint64(7))).astype(np.uint8)) & 1
            hit = pa.array(hit.all(axis=1))
            yield pa.record_batch(
                [pa.array(ids, pa.int64()).filter(hit), pa.array(lines, pa.binary()).filter(hit)], ["id", "line"]
            )

    repeated = reuse(keyed.mapInArrow(suspects, "id long, line binary").distinct())
    # Written apart, so that the join below may split the rows of a very common line.
    shared = reuse(
        repeated.groupBy("line")
        .agg(F.count("*").alias("docs"), F.max("id").alias("keeper"))
        .where(F.col("docs") >= min_docs)
    )
    drops = (
        repeated.join(shared, "line")
        .where(F.col("id") != F.col("keeper"))
        .groupBy("id")
        .agg(F.collect_list("line").alias("__drops"))
    )

    others = [f for f in docs.schema.fields if f.name not in ("n_lines", "n_dropped")]
    names = [f.name for f in others]
    added = [T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())]

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, dropped = [], [], []
            for value, drop in zip(batch.column(text).to_pylist(), batch.column("__drops").to_pylist(), strict=True):
                value = value or ""
                n = value.count("\n") + 1
                if drop:
                    drop = set(drop)
                    digests = line_digests(value.encode(), min_chars)
                    kept = [x for x, d in zip(value.split("\n"), digests, strict=True) if d not in drop]
                    dropped.append(n - len(kept))
                    value = "\n".join(kept)
                else:
                    dropped.append(0)
                texts.append(value)
                counts.append(n)
            columns = [pa.array(texts, pa.string()) if n == text else batch.column(n) for n in names]
            yield pa.record_batch([*columns, pa.array(counts, pa.int64()), pa.array(dropped, pa.int64())], schema.names)

    schema = T.StructType(others + added)
    plain = docs.select(*[F.col(f"`{n}`") for n in names], F.coalesce(F.col(doc_id).cast("long"), F.lit(_NO_ID)).alias("__id"))
    joined = plain.join(drops.withColumnRenamed("id", "__id"), "__id", "left").drop("__id")
    return joined.mapInArrow(rebuild, schema)

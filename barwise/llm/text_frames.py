"""Texts as independent Zstandard frames that can be cut without unpacking the whole.

A text is stored as frames of bounded size, each with the number of lines that
end before it.  A cut after any line unpacks the one frame that holds it; a
rearranged text reuses all others as they are.  A digest unpacks one frame
after the other, so a worker never holds a whole long text unpacked beyond the
row that it came with.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bytes of text in a frame.
FRAME_BYTES = 1 << 17

FRAMES = "array<struct<lines_before:long, chars:long, data:binary>>"


def pack(part: bytes) -> bytes:
    return zstandard.compress(part, 3)


def unpack(data: bytes) -> bytes:
    return zstandard.decompress(data)


def _frame(lines_before: int, part: bytes) -> dict:
    # Code points are the bytes that do not continue one.
    chars = int(np.count_nonzero(np.frombuffer(part, np.int8) > -65))
    return {"lines_before": lines_before, "chars": chars, "data": pack(part)}


def frames_of(text: bytes, size: int = FRAME_BYTES) -> list[dict]:
    """Frames of about ``size`` bytes of UTF-8, cut between code points; none for an empty text."""
    frames, start, lines = [], 0, 0
    while start < len(text):
        end = start + size
        while end < len(text) and text[end] & 0xC0 == 0x80:
            end += 1
        frames.append(_frame(lines, text[start:end]))
        lines += text.count(b"\n", start, end)
        start = end
    return frames


def split_after_line(frames: list[dict], line: int) -> tuple[list[dict], list[dict]]:
    """Frames up to the end of the given line (from 1; 0 is the start of the text), and those of the rest."""
    if not line:
        return [], frames
    at = bisect_left(frames, line, key=lambda f: f["lines_before"]) - 1
    before = frames[at]["lines_before"]
    part, end = unpack(frames[at]["data"]), 0
    for _ in range(line - before):
        end = part.find(b"\n", end) + 1 or len(part)
    head, tail = _frame(before, part[:end]), _frame(line, part[end:])
    return [*frames[:at], head], [tail] * (end < len(part)) + frames[at + 1 :]


def store_texts(docs: DataFrame, text: str = "text", size: int = FRAME_BYTES) -> DataFrame:
    """``docs`` with ``frames`` in place of its text column; null and empty texts have no frames."""
    kind = pa.list_(pa.struct([("lines_before", pa.int64()), ("chars", pa.int64()), ("data", pa.binary())]))

    def framed(texts: pa.Array) -> pa.Array:
        return pa.array((frames_of(t.as_buffer().to_pybytes() if t.is_valid else b"", size) for t in texts), kind)

    others = [F.col(f"`{c}`") for c in docs.columns if c != text]
    return docs.select(*others, F.arrow_udf(framed, FRAMES)(F.col(text)).alias("frames"))


def frames_sha256(frames: Column) -> Column:
    """SHA-256, in hex, of the text of packed frames (an array of binaries)."""

    def digest(packed: Sequence[bytes]) -> str:
        found = hashlib.sha256()
        for data in packed:
            found.update(unpack(data))
        return found.hexdigest()

    def digests(column: pa.Array) -> pa.Array:
        return pa.array(map(digest, column.to_pylist()), pa.string())

    return F.arrow_udf(digests, "string")(frames)


def frames_text(frames: Column) -> Column:
    """The text of packed frames (an array of binaries)."""

    def texts(column: pa.Array) -> pa.Array:
        return pa.array((b"".join(map(unpack, packed)) for packed in column.to_pylist()), pa.binary()).cast(pa.string())

    return F.arrow_udf(texts, "string")(frames)

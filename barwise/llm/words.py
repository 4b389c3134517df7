"""Words of many texts at once, as integer codes over a small dictionary.

Splitting and coding run in Arrow's kernels, so Python only ever looks at the
distinct words of a slice of texts.  Slices are bounded in bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Bytes of text held as words at one time by a task.
SLICE_BYTES = 8 << 20


@dataclass
class CodedWords:
    """Word ``codes`` of texts in a row; text i has codes[starts[i]:starts[i + 1]]."""

    codes: np.ndarray
    starts: np.ndarray
    distinct: list[str]

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word, equal on every machine."""
        found = np.fromiter(map(xxhash.xxh3_64_intdigest, self.distinct), np.uint64, len(self.distinct))
        return found[self.codes]


def slices_by_bytes(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Slices of an Arrow string array of about ``limit`` bytes; a longer text is a slice of its own."""
    if not len(texts):
        return
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + limit, "right")))
        yield texts.slice(start, stop - start)
        start = stop


def code_pieces(pieces: pa.ListArray, keep_empty: bool = False) -> CodedWords:
    """Codes for lists of strings; empty strings are left out unless asked for."""
    starts = pieces.offsets.to_numpy().astype(np.int64)
    starts = starts - starts[0]
    coded = pc.dictionary_encode(pieces.flatten())
    codes = coded.indices.to_numpy()
    distinct = coded.dictionary.to_pylist()
    if not keep_empty and "" in distinct:
        real = codes != distinct.index("")
        starts = np.concatenate([[0], np.cumsum(real)])[starts]
        codes = codes[real]
    return CodedWords(codes, starts, distinct)


def spaced_words(texts: pa.Array) -> CodedWords:
    """Words between white space (U+0020, U+0009 to U+000D), with A-Z lower-cased; null has none."""
    return code_pieces(pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, ""))))


def each_slice(
    batches: Iterator[pa.RecordBatch], text: str, work: Callable, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Apply ``work(slice of the batch, its texts)`` to byte-bounded slices of record batches."""
    for batch in batches:
        start = 0
        for texts in slices_by_bytes(batch.column(text), limit):
            yield work(batch.slice(start, len(texts)), texts)
            start += len(texts)

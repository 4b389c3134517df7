"""Score texts with an interpolated modified Kneser-Ney model of a corpus.

Spark counts sequences of words.  They are dealt out by a hash of the whole
sequence, so a common word is spread over all tasks, and what is known of
shorter sequences is added up from partial sums.  The counts are kept as sorted
arrays of hashes in a shared folder.  Each task appends its share piece by
piece to files of its own, whose number does not grow with the corpus.  Python
workers map the files into memory, so all workers of a machine share one copy.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from functools import lru_cache
from itertools import groupby
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barwise.context import run_dir
from barwise.llm.words import each_slice, spaced_words

START, END = np.uint64(1), np.uint64(2)
PART_BYTES = 16 << 20  # training text for each part of the model, which a task holds at one time
FILES = 128  # most files for each array of the model
_FACTORS = np.random.default_rng(3).integers(1 << 62, 1 << 63, 16, np.uint64) * np.uint64(2) + np.uint64(1)
# What is known of a sequence shorter than the longest: how many words come before it, how often it occurs, and as a
# context, the sum of the counts of what follows and how many of these are 1, 2 and more.
_FACTS = 6


def token_sequences(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``order`` words up to each token as columns of hashes, and where texts start; a text ends in END."""
    words = spaced_words(texts)
    # Seven bytes of a hash tell words apart; the eighth is left to START and END.
    tokens = np.insert(words.hashes() & ~np.uint64(0xFF), words.starts[1:], END)
    starts = words.starts + np.arange(len(words.starts))
    place = np.arange(len(tokens)) - np.repeat(starts[:-1], np.diff(starts))
    return np.stack([np.where(place < k, START, np.roll(tokens, k)) for k in range(order - 1, -1, -1)]), starts


def _keys(words: np.ndarray) -> np.ndarray:
    return (words * _FACTORS[: len(words), None]).sum(axis=0, dtype=np.uint64)


def _parts(keys: np.ndarray, parts: int) -> np.ndarray:
    """Parts are ranges of keys, in order."""
    return ((keys >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)


def _summed(words: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys of sequences in order, their words, and the sums of ``values`` over them."""
    keys = _keys(words)
    order = np.argsort(keys)
    keys = keys[order]
    firsts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else order
    sums = [np.add.reduceat(v[order], firsts) if len(keys) else v for v in values]
    return keys[firsts], words[:, order[firsts]], np.stack(sums)


def _packed(table: np.ndarray) -> bytes:
    """Numbers with their first bytes together, then their second ones: most of these rows compress to nothing."""
    return np.ascontiguousarray(table)[..., None].view(np.uint8).transpose(0, 2, 1).tobytes()


def _unpacked(data: bytes, rows: int) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(rows, 8, -1).transpose(0, 2, 1)).view(np.uint64)[..., 0]


def _dealt(words: np.ndarray, values: np.ndarray, files: int, parts: int) -> pa.RecordBatch:
    """A row for each part, with the sums of its sequences."""
    keys, words, values = _summed(words, values)
    part = _parts(keys, parts)
    # In the order of first words, which then compress well in the shuffle.
    order = np.argsort((part << np.uint64(40)) | (words[0] >> np.uint64(24)))
    table = np.concatenate([words, values.astype(np.uint64)])[:, order]
    found, firsts = np.unique(part, return_index=True)
    data = [_packed(table[:, a:b]) for a, b in zip(firsts, [*firsts[1:], len(part)], strict=True)]
    file = (found // np.uint64(parts // files)).astype(np.int32)
    return pa.record_batch([file, found.astype(np.int64), pa.array(data, pa.binary())], ["file", "part", "data"])


def _write(folder: str, level: int, file: int, tables: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[None]:
    """Append keys and values to two files that appear whole or not at all, so that a task may run twice."""
    paths = [os.path.join(folder, f"{name}-{level}-{file}") for name in ("keys", "values")]
    parts = [f"{p}.{uuid.uuid4().hex}" for p in paths]
    with ExitStack() as stack:
        out = [stack.enter_context(open(p, "wb")) for p in parts]
        for arrays in tables:
            for f, array in zip(out, arrays, strict=True):
                f.write(np.ascontiguousarray(array).data)
            yield
    for part, path in zip(parts, paths, strict=True):
        os.replace(part, path)


def _tally(folder: str, level: int, order: int, files: int, parts: int) -> Callable:
    """Write the sums of sequences of ``level`` words; gives what they tell of those one word shorter."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, bytes]]:
        for batch in batches:
            for file, part, data in zip(*batch.columns, strict=True):
                yield file.as_py(), part.as_py(), data.as_py()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, of_file in groupby(rows(batches), key=lambda r: r[0]):
            totals = np.zeros(8, np.int64)
            shorter: list[pa.RecordBatch] = []

            def tables(of_file=of_file, totals=totals, shorter=shorter) -> Iterator[tuple[np.ndarray, np.ndarray]]:
                for _, of_part in groupby(of_file, key=lambda r: r[1]):
                    width = level + (1 if level == order else _FACTS)
                    table = np.concatenate([_unpacked(r[2], width) for r in of_part], axis=1)
                    keys, words, values = _summed(table[:level], table[level:].view(np.int64))
                    del table
                    counts, uses = values[0], values[min(1, len(values) - 1)]
                    # Only a shorter context stands before the first words of a text.
                    opening = words[1] == START if level > 1 else np.zeros(len(keys), bool)
                    real = (counts > 0) & ~opening
                    totals[:2] += counts.sum(), uses.sum()
                    totals[2:] += np.bincount(np.minimum(counts[real], 5), minlength=6)
                    if level > 1:
                        none = np.zeros(len(keys), np.int64)
                        ends = np.stack([np.where(opening, counts, 1), uses, none, none, none, none])
                        shorter.append(_dealt(words[1:], ends, files, parts))
                        n, none = counts[real], none[: real.sum()]
                        contexts = np.stack([none, none, n, n == 1, n == 2, n > 2])
                        shorter.append(_dealt(words[:-1, real], contexts, files, parts))
                    yield keys, np.minimum(counts, (1 << 32) - 1).astype(np.uint32) if level == order else values.T

            for _ in _write(folder, level, file, tables()):
                yield from shorter
                shorter.clear()
            with open(part := os.path.join(folder, f".{uuid.uuid4().hex}"), "wb") as out:
                np.save(out, totals)
            os.replace(part, os.path.join(folder, f"totals-{level}-{file}"))

    return work


def count_model(texts: DataFrame, folder: str, order: int, size: int) -> None:
    """Count the sequences of ``texts`` (one column of ``size`` bytes) and write the model's arrays to ``folder``."""
    parts = 1 + size * (order - 1) // PART_BYTES
    files = min(FILES, parts)
    parts = files * -(-parts // files)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def work(_rows, part: pa.Array) -> pa.RecordBatch:
            words, _ = token_sequences(part, order)
            return _dealt(words, np.ones((1, words.shape[1]), np.int64), files, parts)

        yield from each_slice(batches, "text", work)

    schema = "file int, part long, data binary"
    sums = texts.toDF("text").mapInArrow(cut, schema)
    for level in range(order, 0, -1):
        dealt = sums.repartitionById(files, F.col("file")).sortWithinPartitions("part")
        sums = dealt.mapInArrow(_tally(folder, level, order, files, parts), schema)
    sums.collect()  # no rows: nothing is shorter than one word
    np.save(os.path.join(folder, "shape.npy"), [order, files, parts])


def discounts(kinds: np.ndarray) -> np.ndarray:
    """Modified Kneser-Ney discounts of counts 0, 1, 2 and more, from how many items occur 1, 2, 3 and 4 times."""
    n = np.maximum(kinds[1:5].astype(float), 1)
    y = n[0] / (n[0] + 2 * n[1])
    return np.array([0.0, *(np.clip(k - (k + 1) * y * n[k] / n[k - 1], 0.05 * k, 0.95 * k) for k in (1, 2, 3))])


class KneserNey:
    """A model whose arrays stay in files that are mapped into memory."""

    def __init__(self, folder: str):
        self.order, self.files, self.parts = np.load(os.path.join(folder, "shape.npy")).tolist()

        def mapped(name: str, level: int, kind: type, width: int = 1) -> list[np.ndarray]:
            paths = [os.path.join(folder, f"{name}-{level}-{f}") for f in range(self.files)]
            found = [np.memmap(p, kind, "r") if os.path.exists(p) else np.zeros(0, kind) for p in paths]
            return [np.asarray(x).reshape(-1, width) if width > 1 else np.asarray(x) for x in found]

        self.keys, self.values, self.discounts = {}, {}, {}
        for level in range(self.order, 0, -1):
            self.keys[level] = mapped("keys", level, np.uint64)
            self.values[level] = mapped("values", level, *((np.uint32,) if level == self.order else (np.int64, _FACTS)))
            paths = [os.path.join(folder, f"totals-{level}-{f}") for f in range(self.files)]
            totals = np.sum([np.zeros(8), *(np.load(p) for p in paths if os.path.exists(p))], axis=0)
            self.discounts[level] = discounts(totals[2:])
        # Those of single words.
        self.distinct_pairs, self.tokens = totals[:2]
        self.vocabulary = totals[3:].sum()
        kinds = np.array([totals[3], totals[4], totals[5:].sum()])
        self.rest = (self.discounts[1][1:] @ kinds) / self.distinct_pairs if self.distinct_pairs else 1.0

    def _find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What is known of each distinct sequence, and which of these each column is."""
        keys, values = self.keys[len(words)], self.values[len(words)]
        wanted, which = np.unique(_keys(words), return_inverse=True)
        out = np.zeros((len(wanted), *values[0].shape[1:]), np.int64)
        file = _parts(wanted, self.parts) // np.uint64(self.parts // self.files)
        bounds = np.searchsorted(file, np.arange(self.files + 1, dtype=np.uint64))
        for f in np.flatnonzero(np.diff(bounds)):
            if len(keys[f]):
                rows = slice(bounds[f], bounds[f + 1])
                at = np.minimum(np.searchsorted(keys[f], wanted[rows]), len(keys[f]) - 1)
                same = keys[f][at] == wanted[rows]
                out[rows][same] = values[f][at[same]]
        return out, which

    def score(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of the last word of each column after the others, and how often that word was seen."""
        known, which = self._find(words[-1:])
        followed, uses = known[:, 0], known[which, 1]
        taken = self.discounts[1][np.minimum(followed, 3)]
        chances = ((followed - taken) / max(self.distinct_pairs, 1) + self.rest / (self.vocabulary + 1))[which]
        for level in range(2, self.order + 1):
            less = self.discounts[level]
            known, which = self._find(words[-level:-1])
            total = np.maximum(known[:, 2], 1)
            back = np.where(known[:, 2] > 0, known[:, 3:] @ less[1:] / total, 1.0)[which]
            share = np.where(known[:, 2] > 0, 1 / total, 0.0)[which]
            known, which = self._find(words[-level:])
            seen = known if level == self.order else known[:, 0]
            chances = (seen - less[np.minimum(seen, 3)])[which] * share + back * chances
        return chances, uses


@lru_cache(maxsize=1)
def opened(folder: str) -> KneserNey:
    return KneserNey(folder)


def shared_path(url: str) -> str:
    """The path under which every machine sees a shared folder."""
    parsed = urlparse(url)
    if parsed.scheme not in ("", "file"):
        raise ValueError(f"{url} cannot be mapped into memory: give a folder that all machines mount")
    return parsed.path


def with_model_scores(
    docs: DataFrame, corpus: DataFrame, text: str = "text", folder: str | None = None, order: int = 2
) -> DataFrame:
    """``docs`` with the log10 probability ``score`` of each whole text under a model of ``corpus``.

    The model looks at ``order`` words at a time, at least two: each word and
    those before it.  Its size grows with the order.
    Words are separated by white space and A-Z lower-cased; a text ends in an
    end token, which is all that a null or blank text has.  Also adds
    ``n_tokens``, ``n_known`` tokens that the corpus has, ``train_tokens`` of
    the corpus, and ``base_score`` under single words with add-one smoothing.
    Existing columns of these names are replaced.  ``folder`` must be mounted
    by all machines; by default it lies in the session's checkpoint folder.
    """
    if not 2 <= order <= len(_FACTORS):
        raise ValueError(f"order must be from 2 to {len(_FACTORS)}, not {order}")
    folder = shared_path(folder or run_dir(docs.sparkSession, "model"))
    os.makedirs(folder)
    size = corpus.agg(F.sum(F.octet_length(text))).first()[0] or 0
    count_model(corpus.select(text), folder, order, size)
    added = T.StructType.fromDDL(
        "n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
    others = [f for f in docs.schema.fields if f.name not in added.names]
    names = [f.name for f in others]
    schema = T.StructType(others + added.fields)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = opened(folder)

        def work(rows: pa.RecordBatch, texts: pa.Array) -> pa.RecordBatch:
            words, starts = token_sequences(texts, order)
            chances, uses = model.score(words)
            base = np.log10((uses + 1) / (model.tokens + model.vocabulary + 1))
            sums = [np.add.reduceat(x, starts[:-1]) for x in ((uses > 0).astype(np.int64), base, np.log10(chances))]
            total = np.full(len(texts), int(model.tokens), np.int64)
            return pa.record_batch(
                [*(rows.column(n) for n in names), np.diff(starts), sums[0], total, *sums[1:]], schema.names
            )

        yield from each_slice(batches, text, work)

    return docs.select(*[F.col(f"`{n}`") for n in names]).mapInArrow(score, schema)

"""Token ids and token counts of whole texts, by a tokenizer file, inside Spark tasks.

Byte-pair tokenizers treat every white-space separated stretch of text on its
own, so a text may be cut there ("safe boundaries") without changing its
tokens.  Stretches repeat a lot in any language: each Python worker encodes
the ones it has not met yet, in calls of bounded size, and looks up the rest.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barwise.llm.words import code_pieces, slices_by_bytes, spaced_words

# Characters handed to the tokenizer in one call; stretches and characters that a
# worker remembers before it starts afresh; and the longest stretch it remembers,
# since sentences of scripts without spaces hardly repeat.  All bound memory only.
CALL_CHARS = 1 << 20
REMEMBERED = 800_000
REMEMBERED_CHARS = 16 << 20
LONGEST_REMEMBERED = 64

# A space with white space or a text end on both sides may belong to a longer token.
LOOSE_SPACE = r"\s (?:\s|\z)"
_SAFE_SPACE = re.compile(r"(?<=\S) (?=\S)")
# White space beyond ASCII, and controls that some libraries count as white space.
ODD_SPACE = r"[\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def tokenizer_path(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def by_size(texts: Iterable[str], limit: int = CALL_CHARS) -> Iterator[list[str]]:
    """Lists of texts of about ``limit`` characters each; a longer text is a list of its own."""
    batch: list[str] = []
    size = 0
    for text in texts:
        if batch and size + len(text) > limit:
            yield batch
            batch, size = [], 0
        batch.append(text)
        size += len(text)
    if batch:
        yield batch


class _Remembering:
    """A tokenizer with the results of the stretches it has met."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.specials = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict = {}
        self.known_chars = 0

    def result(self, texts: list[str]) -> list:
        raise NotImplementedError

    def results(self, pieces: list[str], before: str = "") -> list:
        """The result of each piece, encoded with ``before`` in front of it."""
        if len(self.known) > REMEMBERED or self.known_chars > REMEMBERED_CHARS:
            self.known.clear()
            self.known_chars = 0
        known, long = self.known, {}
        for batch in by_size([p for p in pieces if p not in known]):
            for piece, result in zip(batch, self.result([before + p for p in batch]), strict=True):
                if len(piece) > LONGEST_REMEMBERED:
                    long[piece] = result
                elif piece not in known:
                    known[piece] = result
                    self.known_chars += len(piece)
        return [long[p] if p in long else known[p] for p in pieces]

    def has_special(self, texts: pa.Array) -> np.ndarray:
        """Which texts hold the string of a special token, in any case of letters."""
        found = np.zeros(len(texts), bool)
        for s in self.specials:
            found |= pc.match_substring(texts, s, ignore_case=True).to_numpy(zero_copy_only=False)
        return found


class SpacedCounter(_Remembering):
    """Token counts under a byte-level tokenizer that joins a space to the word after it."""

    def result(self, texts: list[str]) -> list[int]:
        return [len(e) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def count(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text; a null text has none."""
        texts = pc.fill_null(texts, "")
        whole = self.has_special(texts)
        odd = pc.match_substring_regex(texts, f"{LOOSE_SPACE}|{ODD_SPACE}").to_numpy(zero_copy_only=False) & ~whole
        plain = ~odd & ~whole
        out = np.zeros(len(texts), np.int64)
        at = np.flatnonzero(plain)
        lists = pc.split_pattern(texts.filter(pa.array(plain)), " ")
        words = code_pieces(lists, keep_empty=True)
        sizes = np.array(self.results(words.distinct, " "), np.int64)
        sums = np.concatenate([[0], np.cumsum(sizes[words.codes])])
        out[at] = np.diff(sums[words.starts])
        firsts = [words.distinct[c] for c in words.codes[words.starts[:-1]]]
        out[at] -= sizes[words.codes[words.starts[:-1]]]
        self._add(out, at, firsts)
        for i in np.flatnonzero(odd):
            first, *rest = _SAFE_SPACE.split(texts[i].as_py())
            out[i] = sum(self.results(rest, " "))
            self._add(out, [i], [first])
        self._add(out, np.flatnonzero(whole), texts.filter(pa.array(whole)).to_pylist())
        return out

    def _add(self, out: np.ndarray, at, texts: list[str]) -> None:
        start = 0
        for batch in by_size(texts):
            out[at[start : start + len(batch)]] += self.result(batch)
            start += len(batch)


class WordEncoder(_Remembering):
    """Token ids under a tokenizer that drops white space and ignores ASCII case.

    Ids come as little-endian unsigned 32-bit integers.
    """

    def result(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of each text; none for a null text."""
        texts = pc.fill_null(texts, "")
        words = spaced_words(texts)
        ids = self.results(words.distinct)
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        flat = np.frombuffer(b"".join(ids), "<u4")
        firsts = (np.cumsum(sizes) - sizes)[words.codes]
        sizes = sizes[words.codes]
        ends = np.cumsum(sizes)
        joined = flat[np.repeat(firsts - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)]
        bounds = np.concatenate([[0], ends])[words.starts]
        out = [joined[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        for i in np.flatnonzero(self.has_special(texts)):
            out[i] = np.frombuffer(self.result([texts[i].as_py()])[0], "<u4")
        return out


# Python workers are reused between tasks, and so are the tokenizers they loaded.
@lru_cache(maxsize=2)
def spaced_counter(path: str) -> SpacedCounter:
    return SpacedCounter(path)


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def with_token_counts(docs: DataFrame, tokenizer: str, text: str = "text", name: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of every whole text, without special tokens.

    ``tokenizer`` is the path of a byte-level tokenizer file on every machine.
    Only counts return from Python; a null or empty text counts 0.
    """

    @F.arrow_udf("long")
    def counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = spaced_counter(tokenizer)
        for batch in batches:
            found = [counter.count(texts) for texts in slices_by_bytes(batch)]
            yield pa.array(np.concatenate(found) if found else np.zeros(0, np.int64))

    return docs.withColumn(name, counts(F.col(text)))

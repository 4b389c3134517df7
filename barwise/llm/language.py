"""Language of texts by a bidirectional gated recurrent network over bytes.

A text is read in windows of bytes, from both ends at once.  The network gives
every byte position probabilities of each language; a document's are their
mean.  It is small, written in numpy, and trained by backpropagation through
time on a bounded sample of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barwise.llm.words import each_slice

WINDOW = 64  # bytes
PAD = 256
UNITS = 8
# Texts per language, and windows of each text, that the network learns from.
TRAIN_TEXTS = 300
TRAIN_WINDOWS = 6
STEPS = 160
BATCH = 256
_ROWS_AT_ONCE = 4096


@dataclass
class Direction:
    """Weights of one reading direction; the gates' part of ``inputs`` and ``states`` is kept halved."""

    inputs: np.ndarray  # a row for each byte and the padding: update gate, reset gate, candidate
    states: np.ndarray
    out: np.ndarray

    def step(self, codes: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, ...]:
        """The next state, and what backpropagation needs."""
        k = h.shape[1]
        given, past = self.inputs[codes], h @ self.states
        gates = np.tanh(given[:, : 2 * k] + past[:, : 2 * k])
        gates += 1
        gates *= 0.5
        z, r = gates[:, :k], gates[:, k:]
        candidate = np.tanh(given[:, 2 * k :] + r * past[:, 2 * k :])
        return candidate + z * (h - candidate), z, r, candidate, past[:, 2 * k :]


@dataclass
class ByteNetwork:
    languages: list[str]
    forward: Direction
    backward: Direction
    bias: np.ndarray

    def position_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Probability of each language at each byte: positions x windows x languages."""
        n, length = windows.shape
        scores = np.empty((length, n, len(self.languages)), np.float32)
        scores[:] = self.bias
        for direction, order in ((self.forward, range(length)), (self.backward, range(length - 1, -1, -1))):
            h = np.zeros((n, direction.states.shape[0]), np.float32)
            for t in order:
                h = direction.step(windows[:, t], h)[0]
                scores[t] += h @ direction.out
        scores -= scores.max(axis=2, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=2, keepdims=True)
        return scores

    def text_probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Mean over all positions of each text; texts must not be empty."""
        windows, sizes = cut_windows(texts)
        sums = np.concatenate(
            [
                (self.position_probabilities(part) * (part.T != PAD)[:, :, None]).sum(axis=0)
                for part in np.array_split(windows, -(-len(windows) // _ROWS_AT_ONCE))
            ]
        )
        counts = -(-sizes // WINDOW)
        return np.add.reduceat(sums, np.cumsum(counts) - counts, axis=0) / sizes[:, None]


def cut_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of non-empty texts in rows of ``WINDOW`` codes, each text's last row padded, and text sizes."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    room = -(-sizes // WINDOW) * WINDOW
    codes = np.full(room.sum(), PAD, np.int16)
    shift = np.repeat(np.cumsum(room) - room - (np.cumsum(sizes) - sizes), sizes)
    codes[np.arange(len(shift)) + shift] = np.frombuffer(b"".join(texts), np.uint8)
    return codes.reshape(-1, WINDOW), sizes


def train(windows: np.ndarray, labels: np.ndarray, languages: list[str], seed: int = 0) -> ByteNetwork:
    """Fit by Adam on random batches, with the loss taken at every position."""
    rng = np.random.default_rng(seed)

    def weights(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.3, shape).astype(np.float32)

    sides = [Direction(weights(257, 3 * UNITS), weights(UNITS, 3 * UNITS), weights(UNITS, len(languages))) for _ in "fb"]
    network = ByteNetwork(languages, *sides, np.zeros(len(languages), np.float32))
    values = [v for side in sides for v in (side.inputs, side.states, side.out)] + [network.bias]
    means = [(np.zeros_like(v), np.zeros_like(v)) for v in values]
    for step in range(1, STEPS + 1):
        rows = rng.integers(0, len(windows), BATCH)
        rate = 0.02 * (1 - 0.9 * step / STEPS)
        for value, slope, (first, second) in zip(values, gradients(network, windows[rows], labels[rows]), means, strict=True):
            first += 0.1 * (slope - first)
            second += 0.01 * (slope**2 - second)
            value -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return network


def gradients(network: ByteNetwork, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    """Slopes of the mean cross-entropy over the positions that hold a byte, in the order ``train`` keeps weights."""
    real = (windows.T != PAD)[:, :, None]
    error = network.position_probabilities(windows)
    error[:, np.arange(len(labels)), labels] -= 1
    error *= real / real.sum()
    found = []
    length = windows.shape[1]
    for side, order in ((network.forward, range(length)), (network.backward, range(length - 1, -1, -1))):
        k = side.states.shape[0]
        h = np.zeros((len(windows), k), np.float32)
        trace = []
        for t in order:
            new, *parts = side.step(windows[:, t], h)
            trace.append((t, h, new, *parts))
            h = new
        inputs, states, out = np.zeros_like(side.inputs), np.zeros_like(side.states), np.zeros_like(side.out)
        later = np.zeros_like(h)
        for t, before, new, z, r, candidate, past in reversed(trace):
            out += new.T @ error[t]
            slope = later + error[t] @ side.out.T
            to_candidate = slope * (1 - z) * (1 - candidate**2)
            # A gate is (tanh(a) + 1) / 2, so its slope in a is 2 g (1 - g).
            to_z = slope * (before - candidate) * 2 * z * (1 - z)
            to_r = to_candidate * past * 2 * r * (1 - r)
            np.add.at(inputs, windows[:, t], np.concatenate([to_z, to_r, to_candidate], axis=1))
            to_past = np.concatenate([to_z, to_r, to_candidate * r], axis=1)
            states += before.T @ to_past
            later = slope * z + to_past @ side.states.T
        found += [inputs, states, out]
    return [*found, error.sum(axis=(0, 1))]


def fit_network(labelled: DataFrame, text: str, lang: str, texts: int = TRAIN_TEXTS) -> ByteNetwork | None:
    """Train on windows spread over about ``texts`` texts of each language; None without any labelled text."""
    usable = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    # Copies of a text count once, so that they neither displace other texts nor add to the sample.
    key = F.xxhash64("text")
    distinct = usable.select("lang", key.alias("key")).distinct()
    counts = {r.lang: r["count"] for r in distinct.groupBy("lang").count().collect()}
    if not counts:
        return None
    share = F.lit(0.0)
    for name, n in counts.items():
        share = F.when(F.col("lang") == name, min(1.0, texts / n)).otherwise(share)
    chance = F.pmod(key, F.lit(1 << 20)) / (1 << 20)
    # Windows start at even steps through the text; a window has at most WINDOW characters.
    spread = F.transform(
        F.sequence(F.lit(0), F.lit(TRAIN_WINDOWS - 1)),
        lambda i: F.substring("text", (F.length("text") * i / TRAIN_WINDOWS).cast("int") + 1, F.lit(WINDOW)),
    )
    chosen = usable.where(chance < share).distinct()
    found = chosen.select("lang", F.explode(spread).alias("part")).where("part != ''")
    rows = found.toPandas().sort_values(["lang", "part"])
    languages = sorted(counts)
    names, counted = np.unique(rows.lang, return_counts=True)
    # Languages weigh alike: rows of rarer ones are repeated.
    index = np.concatenate([np.resize(np.flatnonzero(rows.lang == n), counted.max()) for n in names])
    parts = [p.encode()[:WINDOW] for p in rows.part.iloc[index]]
    labels = np.array([languages.index(x) for x in rows.lang.iloc[index]])
    return train(cut_windows(parts)[0], labels, languages)


def with_language(docs: DataFrame, labelled: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """``docs`` with ``lang_pred`` and its probability ``score``, from whole texts alone.

    The network learns from the texts of ``labelled`` whose ``lang`` is known.
    A text that is null or has no letter is ``und`` with score 0, and so is
    every text if there is nothing to learn from.  Existing columns of these
    names are replaced.
    """
    network = docs.sparkSession.sparkContext.broadcast(fit_network(labelled, text, lang))
    others = [f for f in docs.schema.fields if f.name not in ("lang_pred", "score")]
    names = [f.name for f in others]
    schema = T.StructType([*others, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = network.value

        def work(rows: pa.RecordBatch, texts: pa.Array) -> pa.RecordBatch:
            spoken = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            found, scores = np.full(len(texts), "und", object), np.zeros(len(texts))
            if model and spoken.any():
                chances = model.text_probabilities(texts.filter(pa.array(spoken)).cast(pa.binary()).to_pylist())
                found[spoken] = np.array(model.languages, object)[chances.argmax(axis=1)]
                scores[spoken] = np.minimum(chances.max(axis=1), 1)
            return pa.record_batch([*(rows.column(n) for n in names), pa.array(found, pa.string()), scores], schema.names)

        yield from each_slice(batches, text, work)

    return docs.select(*[F.col(f"`{n}`") for n in names]).mapInArrow(predict, schema)

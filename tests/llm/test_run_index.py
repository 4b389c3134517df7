"""Matches from the runs of a Burrows-Wheeler transform against comparing all strings."""

import random
from collections import Counter

import numpy as np
import pytest

from barwise.llm import long_repeats
from barwise.llm.run_index import matching_statistics, repeated_starts, suffix_order


def texts_of(letters: str, seed: int) -> list[bytes]:
    rng = random.Random(seed)
    parts = ["".join(rng.choices(letters, k=rng.randint(1, 30))) for _ in range(6)]
    return ["".join(rng.choices(parts, k=rng.randint(0, 6))).encode() for _ in range(12)]


@pytest.mark.parametrize("letters", ["a", "ab", "abcdé"])
def test_longest_matches_equal_comparing_all_suffixes(letters):
    for seed in range(5):
        text = b"".join(texts_of(letters, seed)) or b"x"
        symbols = np.frombuffer(text, np.uint8)
        order = sorted(range(len(text)), key=lambda i: text[i:])
        assert suffix_order(symbols).tolist() == order
        shared = [next((k for k in range(len(text)) if text[a : a + k + 1] != text[b : b + k + 1] or b + k >= len(text)
                        or a + k >= len(text)), len(text)) for a, b in zip(order, order[1:], strict=False)]
        expected = np.zeros(len(text), int)
        expected[order] = np.maximum([0, *shared], [*shared, 0])
        assert matching_statistics(symbols).tolist() == expected.tolist()


@pytest.mark.parametrize("letters", ["a", "ab", "abcdé"])
def test_repeated_strings_do_not_cross_texts(letters):
    for seed in range(20):
        texts = texts_of(letters, seed)
        counts = Counter(t[k : k + 9] for t in texts for k in range(len(t) - 8))
        expected = [[counts[t[k : k + 9]] > 1 for k in range(len(t) - 8)] for t in texts]
        assert [x.tolist() for x in repeated_starts(texts, 9)] == expected


def test_crowded_anchors_give_the_same_result(spark, monkeypatch):
    rng = random.Random(4)

    def noise(n: int) -> str:
        return "".join(rng.choices("abcdefgh", k=n))

    passage, longer = noise(50), noise(90)
    texts = [noise(40) + (passage if i % 3 else longer) + noise(40) for i in range(60)]
    docs = spark.createDataFrame(list(enumerate([*texts, *texts[:3]])), "doc_id long, text string")
    all_texts = [*texts, *texts[:3]]
    counts = Counter(t[k : k + 60] for t in all_texts for k in range(len(t) - 59))
    expected = {}
    for i, t in enumerate(all_texts):
        gone = {k + j for k in range(len(t) - 59) if counts[t[k : k + 60]] > 1 for j in range(60)}
        expected[i] = "".join(c for k, c in enumerate(t) if k not in gone).encode()
    for crowd in (2000, 5):
        monkeypatch.setattr(long_repeats, "CROWD", crowd)
        found = long_repeats.drop_long_repeats(docs, length=60).collect()
        assert {r.doc_id: r.kept for r in found} == expected
    assert expected[60] == b"" and len(expected[7]) == 130 and len(expected[9]) <= 80


def test_periodic_texts_do_not_fill_an_index(spark, monkeypatch):
    def bounded(texts: list[bytes], length: int) -> list[np.ndarray]:
        assert sum(map(len, texts)) <= 2 * 3000
        return repeated_starts(texts, length)

    texts = [f"{i:03} " * 20 + "ab " * (100 + 7 * i) + f" {i:03}" * 20 for i in range(30)] + [" " * 9000 + "end"]
    counts = Counter(t[k : k + 60] for t in texts for k in range(len(t) - 59))
    expected = {}
    for i, t in enumerate(texts):
        gone = {k + j for k in range(len(t) - 59) if counts[t[k : k + 60]] > 1 for j in range(60)}
        expected[i] = ("".join(c for k, c in enumerate(t) if k not in gone).encode(), len(gone))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    monkeypatch.setattr(long_repeats, "INDEX_BYTES", 3000)
    monkeypatch.setattr(long_repeats, "repeated_starts", bounded)
    for block in (long_repeats.BLOCK, 500):
        monkeypatch.setattr(long_repeats, "BLOCK", block)
        found = long_repeats.drop_long_repeats(docs, length=60).collect()
        assert {r.doc_id: (r.kept, r.n_removed) for r in found} == expected

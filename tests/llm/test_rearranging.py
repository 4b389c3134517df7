"""Rearranged documents, shards and spelling variants against plain Python, on made-up texts with odd rows."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from barwise.llm import fill_in_middle, shards, spelling, text_frames

SCHEMA = "doc_id long, text string, shard string, frames string, n_lines string"


def frame_of(spark, rows):
    return spark.createDataFrame([(i, t, "x", None, "y") for i, t in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    texts = ["".join(rng.choices("ab é\n日😀\r", k=rng.randint(1, 120))) for _ in range(80)]
    texts += [None, "", "\n", "\n\n\n", "no line end", "holds <M> itself\nand more", "<P", "ends with <\n<S", "x" * 3000 + "\n" + "é" * 900]
    return [*enumerate(texts), (None, "no id\nbut lines\n"), (3, texts[3])]


def rearranged(doc_id, text):
    """Form, lengths and text, from the definition."""
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")):
        return len(lines), "plain", None, None, text
    if h[3] % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("size", [7, 1 << 17])
def test_rearranged_documents_follow_their_definition(spark, rows, size):
    store = fill_in_middle.store_documents(frame_of(spark, rows), size=size)
    made = fill_in_middle.fill_in_middle(store)
    back = fill_in_middle.restored_frames(F.col("output"), F.col("form"))
    found = made.select("*", text_frames.frames_text(F.col("output")).alias("new"), text_frames.frames_text(back).alias("old"),
                        text_frames.frames_sha256(F.col("output")).alias("sha")).collect()
    key = lambda r: (r[0] is None, r[0] or 0)
    wanted = sorted(((i, *rearranged(i, t), t or "") for i, t in rows), key=key)
    assert sorted(((r.doc_id, r.n_lines, r.form, r.prefix_chars, r.middle_chars, r.new, r.old) for r in found), key=key) == wanted
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert all(r.sha == hashlib.sha256(r.new.encode()).hexdigest() for r in found)


def test_a_share_of_documents_stays_as_it_is(spark, rows):
    store = fill_in_middle.store_documents(frame_of(spark, rows))
    assert fill_in_middle.fill_in_middle(store, percent=0).where("form != 'plain'").isEmpty()
    forms = fill_in_middle.fill_in_middle(store, suffix_first=100).select("form").distinct().collect()
    assert {r.form for r in forms} == {"plain", "spm"}
    assert fill_in_middle.fill_in_middle(store.limit(0)).count() == 0


def test_a_cut_unpacks_one_frame_only(monkeypatch):
    text = "".join(f"line {i}\n" for i in range(500)).encode()
    frames = text_frames.frames_of(text, 100)
    seen = []
    unpack = text_frames.unpack
    monkeypatch.setattr(text_frames, "unpack", lambda data: seen.append(data) or unpack(data))
    left, right = text_frames.split_after_line(frames, 321)
    assert len(seen) == 1 and len(frames) > 30
    assert b"".join(unpack(f["data"]) for f in left) == b"".join(text.splitlines(True)[:321])
    assert b"".join(unpack(f["data"]) for f in left + right) == text


def placed(spark, rows, count):
    """Shards of (size, a, b, tie) rows, a column named as one of the results included."""
    docs = spark.createDataFrame([(i, *r, "old") for i, r in enumerate(rows)], "id long, size long, a double, b double, tie long, shard string")
    return shards.with_shards(docs, F.col("size"), [F.col("a"), F.col("b")], F.col("tie"), count).collect()


def test_shards_hold_equal_bytes_whatever_is_common(spark):
    rng = random.Random(8)
    rows = [(rng.randint(1, 20), rng.choice([1.0, 5.0, None, float("nan")]), rng.random() ** 9, rng.randint(0, 400)) for _ in range(4000)]
    rows += [(10, 5.0, 0.5, 77)] * 2500  # a third of all rows are copies
    found = placed(spark, rows, 13)
    assert sorted(r.id for r in found) == list(range(len(rows)))
    held, slots = Counter(), defaultdict(list)
    for r in found:
        held[r.shard] += r.size
        slots[r.shard].append(r.slot)
    share = sum(held.values()) / 13
    assert set(held) == set(range(13))
    assert max(abs(n - share) for n in held.values()) < 60
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_shards_follow_the_widest_dimension_and_keep_equal_ties(spark):
    rows = [(1, float(i // 50), 0.0, i % 50) for i in range(400)]
    found = placed(spark, rows, 8)
    assert all(r.shard == int(r.a) for r in found)
    same = placed(spark, [(1, 0.0, 0.0, i // 10) for i in range(400)], 4)
    together = defaultdict(set)
    for r in same:
        together[r.tie].add(r.shard)
    assert sum(len(s) - 1 for s in together.values()) <= 3


def test_few_or_weightless_rows_still_get_a_shard(spark):
    assert placed(spark, [], 5) == []
    found = placed(spark, [(None, None, None, None), (0, 1.0, 1.0, 1), (7, 2.0, 1.0, 2)], 5)
    assert len(found) == 3 and all(0 <= r.shard < 5 for r in found)


def one_edit(a, b):
    """Whether two different words differ by one code point put in, left out or replaced."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


@pytest.mark.parametrize("trie_letters", [5, 8, 40])
def test_near_words_are_all_pairs_one_edit_apart(spark, trie_letters):
    rng = random.Random(4)
    words = {"".join(rng.choices("abé", k=rng.randint(6, 10))) for _ in range(250)} | {"a" * n for n in range(6, 12)}
    found = spelling.near_words(spark.createDataFrame([(w,) for w in words], "word string"), trie_letters)
    wanted = sorted((a, b) for a in words for b in words if one_edit(a, b))
    assert sorted((r.word, r.near) for r in found.collect()) == wanted


def test_variants_lead_to_the_most_common_form(spark):
    long = "q" * 3000
    counts = {"national": 700, "nationnal": 100, "natonnal": 8, "natonal": 30, "rationally": 5, "Écoles": 6, "école": 99, long: 50, long + "q": 6}
    texts = [f"{w.upper() if w.isascii() and i % 2 else w}, 1" for w, n in counts.items() for i in range(n)] + [None, "", "seldom"]
    docs = frame_of(spark, list(enumerate(texts)))
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.group_variants(docs).collect()}
    assert found == {
        "national": (None, "national", 700, 2, None),
        "nationnal": ("national", "national", 100, 2, 700),
        "natonnal": ("nationnal", "national", 8, 2, 100),
        "natonal": ("national", "national", 30, 2, 700),
        "rationally": (None, "rationally", 5, 0, None),
        "Écoles": (None, "Écoles", 6, 0, None),
        long: (None, long, 50, 1, None),
        long + "q": (long, long, 6, 1, 50),
    }
    assert spelling.group_variants(docs.limit(0)).count() == 0

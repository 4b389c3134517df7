"""Corpus operators against plain Python on small made-up texts, odd rows included."""

import random
import re
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import functions as F

from barwise.llm import (
    contamination,
    language,
    language_model,
    lines,
    long_repeats,
    near_copies,
    packing,
    quality_rules,
    rule_ensemble,
    tokenizing,
)

SCHEMA = "doc_id long, text string, score string, n_lines string"


def made_up_texts() -> list[str | None]:
    """Random words with shared lines, exact and near copies, and texts that are null, blank or odd."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 7))) for _ in range(300)]

    def text(n: int) -> str:
        return "".join(rng.choice(vocabulary) + rng.choice([" "] * 9 + ["\n"]) for _ in range(n))

    shared = text(12).replace("\n", " ") + "a line that many documents share"
    texts: list[str | None] = [text(rng.randint(1, 300)) for _ in range(60)]
    texts += [f"{text(20)}\n  {shared.upper()}\t\n{text(20)}" for _ in range(6)]
    for original in texts[:8]:
        words = original.split(" ")
        texts += [original, " ".join([*words[:-2], "changed", "end"])]
    period = "the same words again and again " * 40
    return [*texts, None, "", " \n\t ", "one", "日本 語", period, text(6000), "<|endoftext|> x \n <|endoftext|>"]


@pytest.fixture(scope="module")
def rows():
    return list(enumerate(made_up_texts())) + [(None, "a row without an id " * 5)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    frame = spark.createDataFrame([(i, t, "x", None) for i, t in rows], SCHEMA)
    return frame.repartition(3).persist()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(frame, *columns):
    return {r.doc_id: tuple(r[c] for c in columns) for r in frame.collect()}


def test_token_counts_equal_direct_encoding(docs, nothing, rows):
    path = tokenizing.tokenizer_path("byte_bpe_50k.json")
    counter = tokenizing.SpacedCounter(path)
    found = by_id(tokenizing.with_token_counts(docs, path), "n_tokens")
    assert found == {i: (len(counter.tokenizer.encode(t or "", add_special_tokens=False)),) for i, t in rows}
    assert tokenizing.with_token_counts(nothing, path).count() == 0


def test_random_spacing_does_not_change_tokens():
    rng = random.Random(1)
    parts = ["a", "Bc", "é", " ", " ", "\n", "\t", "'s", "12", "...", "\x1c", "　", "́", "<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(3000)]
    counter = tokenizing.SpacedCounter(tokenizing.tokenizer_path("byte_bpe_50k.json"))
    encoder = tokenizing.WordEncoder(tokenizing.tokenizer_path("word_bpe_49k.json"))
    direct = counter.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert counter.count(pa.array(texts)).tolist() == [len(e) for e in direct]
    direct = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [x.tolist() for x in encoder.encode(pa.array(texts))] == [e.ids for e in direct]


def test_tokenizers_remember_short_stretches_within_a_bound(monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_CHARS", 5000)
    rng = random.Random(9)
    texts = [" ".join("".join(rng.choices("天地玄黄宇宙洪荒", k=rng.choice([3, 40, 2000]))) for _ in range(20)) for _ in range(60)]
    counter = tokenizing.SpacedCounter(tokenizing.tokenizer_path("byte_bpe_50k.json"))
    for text in texts:
        assert counter.count(pa.array([text, text]))[1] == len(counter.tokenizer.encode(text, add_special_tokens=False))
        assert counter.known_chars == sum(map(len, counter.known)) <= 5000 + 20 * 40
        assert max(map(len, counter.known)) <= tokenizing.LONGEST_REMEMBERED


def test_packing_places_every_token_once(docs, nothing, rows):
    path = tokenizing.tokenizer_path("word_bpe_49k.json")
    encode = tokenizing.WordEncoder(path).tokenizer.encode
    pieces = packing.merge_unfilled(packing.pack_tokens(docs, path, 2, window=256), window=256).collect()
    tokens, windows = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length
        tokens[p.doc_id].append((p.start, ids))
        windows[p.sequence_id].append((p.offset, p.length))
    for i, t in rows:
        joined = [x for start, ids in sorted(tokens[i]) for x in ids]
        assert joined == [*encode(t or "", add_special_tokens=False).ids, 2]
    for placed in windows.values():
        ends = np.cumsum([n for _, n in sorted(placed)])
        assert [o for o, _ in sorted(placed)] == [0, *ends[:-1]] and ends[-1] <= 256
    total = sum(p.length for p in pieces)
    assert len(windows) <= 1.05 * total / 256 + 1
    assert packing.merge_unfilled(packing.pack_tokens(nothing, path, 2)).count() == 0


def test_shared_lines_stay_in_the_last_document(docs, nothing, rows):
    holders = defaultdict(set)

    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))

    order = {i: -1 if i is None else i for i, _ in rows}
    for i, t in rows:
        for line in (t or "").split("\n"):
            holders[key(line)].add(order[i])
    expected = {}
    for i, t in rows:
        all_lines = (t or "").split("\n")
        kept = [
            x for x in all_lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == order[i]
        ]
        expected[i] = ("\n".join(kept), len(all_lines), len(all_lines) - len(kept))
    assert sum(x[2] for x in expected.values()) >= 5
    assert by_id(lines.drop_shared_lines(docs), "text", "n_lines", "n_dropped") == expected
    assert lines.drop_shared_lines(nothing).count() == 0


def test_near_copies_equal_comparing_all_pairs(docs, nothing, rows):
    sets = {}
    for i, t in rows:
        words = (t or "").encode().lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets if i is not None}
    changed = True
    while changed:
        changed = False
        for a in group:
            for b in group:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]) and group[a] < group[b]:
                    group[b], changed = group[a], True
    found = by_id(near_copies.group_near_copies(docs), "n_shingles", "component_id")
    assert found == {i: (len(s), group.get(i)) for i, s in sets.items()}
    assert len(set(group.values())) < len(group) - 8
    assert near_copies.group_near_copies(nothing).count() == 0


def made_up_families():
    """Copies of 40 texts, each with up to a tenth of its words replaced, and 300 further ones of a single text."""
    rng = random.Random(11)
    texts = []
    for family in range(41):
        words = [f"w{rng.randint(0, 5000)}" for _ in range(rng.randint(30, 120))]
        for _ in range(300 if family == 40 else rng.randint(2, 12)):
            rate = rng.choice([0.0, 0.01, 0.03, 0.1])
            texts.append([f"x{rng.randint(0, 10**9)}" if rng.random() < rate else w for w in words])
    return texts


@pytest.mark.parametrize("block", [300, 1 << 20])
def test_families_of_near_copies_are_found_whole(spark, block):
    texts = made_up_families()
    sets = [{tuple(t[k : k + 5]) for k in range(len(t) - 4)} for t in texts]
    group = list(range(len(texts)))

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if 5 * both >= 4 * (len(a) + len(sets[j]) - both) and top(i) != top(j):
                group[max(top(i), top(j))] = min(top(i), top(j))
    frame = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = by_id(near_copies.group_near_copies(frame, block=block), "component_id")
    missed = [i for i in range(len(texts)) if found[i] != (top(i),)]
    assert not missed, len(missed)


def test_a_task_returns_links_and_no_pairs():
    rng = np.random.default_rng(3)
    common = np.arange(60, dtype=np.uint64)
    # 200 sets that share 60 of about 100 elements with each other, two close pairs, and a copy joined before.
    sets = [np.unique(np.concatenate([common, rng.integers(100, 1 << 60, 20).astype(np.uint64)])) for _ in range(200)]
    sets += [sets[5][1:], sets[9][2:], sets[7]]
    roots = np.arange(203)
    roots[202] = 7
    links = near_copies.links_in_node(np.arange(203), roots, sets, 80)
    assert sorted(tuple(sorted(map(int, link))) for link in links) == [(5, 200), (9, 201)]


def test_passages_of_items_are_found_word_for_word(spark, docs, nothing, rows):
    words = {i: re.findall(r"[a-z0-9\x80-\U0010ffff]+", (t or "").lower()) for i, t in rows}
    items = [(1, " ".join(words[3][5:30])), (2, "one"), (3, None), (2, "one"), (4, "words no text has in this order")]
    frame = spark.createDataFrame(items, "item_id long, text string")
    expected = {}
    for i, w in words.items():
        hit, owners = set(), set()
        for item, text in items:
            terms = (text or "").split()
            for start in range(max(1, len(terms) - 9) if terms else 0):
                window = terms[start : start + 10]
                for k in range(len(w) - len(window) + 1):
                    if w[k : k + len(window)] == window:
                        hit.update(range(k, k + len(window)))
                        owners.add(item)
        expected[i] = (len(w), hit, owners)
    found = contamination.find_test_passages(docs, frame).collect()
    got = {r.doc_id: (r.n_words, {k for s in r.spans for k in range(s.first, s.end)}, set(r["items"])) for r in found}
    assert got == expected
    assert contamination.find_test_passages(nothing, frame).count() == 0
    assert all(not r.spans for r in contamination.find_test_passages(docs, frame.limit(0)).collect())


def test_an_index_is_stored_in_small_pieces(spark, tmp_out):
    # Every text has 3 MB of words of 7 letters, so a shard holds one text, and a row group a few shards.
    texts = spark.range(0, 24, 1, 1).select("id", F.expr("repeat(concat('word', 100 + id, ' '), 375000)").alias("text"))
    index = contamination.store_index(texts, f"{tmp_out}/index", "id")
    sizes = [r[0] for r in index.select(F.octet_length("positions")).collect()]
    assert sizes == [4 * 375_000] * 24
    (file,) = Path(tmp_out, "index").glob("*.parquet")
    stored = pq.ParquetFile(file).metadata
    assert max(stored.row_group(i).num_rows for i in range(stored.num_row_groups)) < 24


def test_proximity_allows_words_to_be_displaced():
    low, high = contamination.occurrences([np.array([4, 20]), np.array([6, 30])], slop=1)
    assert (low.tolist(), high.tolist()) == ([4], [6])
    assert not len(contamination.occurrences([np.array([4, 20]), np.array([6, 30])], slop=0)[0])


def test_long_repeats_equal_comparing_all_strings(docs, nothing, rows):
    seen = Counter()
    for _, t in rows:
        data = (t or "").encode()
        seen.update(data[k : k + 60] for k in range(len(data) - 59))
    expected = {}
    for i, t in rows:
        data = (t or "").encode()
        gone = set()
        for k in range(len(data) - 59):
            if seen[data[k : k + 60]] > 1:
                gone.update(range(k, k + 60))
        expected[i] = (bytes(b for k, b in enumerate(data) if k not in gone), len(gone))
    assert by_id(long_repeats.drop_long_repeats(docs, length=60), "kept", "n_removed") == expected
    assert long_repeats.drop_long_repeats(nothing).count() == 0


def test_rule_statistics_and_verdicts(spark, docs, nothing, rows):
    found = by_id(quality_rules.with_rule_statistics(docs), "n_words", "n_repeat_words", "n_dup_lines")
    for i, t in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        windows = list(zip(words, words[1:], words[2:], strict=False))
        counts = Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if counts[w] > 1 for j in range(3)}
        filled = [x for x in (t or "").split("\n") if x.strip(" \t\n\x0b\x0c\r")]
        assert found[i] == (len(words), len(covered), len(filled) - len(set(filled)))
    bad = spark.createDataFrame([(1, "### $$$ *** %%% " * 30), (2, "plain words of a clean text")], "doc_id long, text string")
    verdicts = by_id(quality_rules.apply_rules(quality_rules.with_rule_statistics(bad)), "broken_rule")
    assert verdicts[1][0] and verdicts[2] == (None,)
    assert quality_rules.apply_rules(quality_rules.with_rule_statistics(nothing)).count() == 0


def test_rule_ensemble_separates_made_up_junk(spark, docs, nothing):
    rng = random.Random(2)

    def text(good: bool) -> str:
        return " ".join("".join(rng.choices("abcdefgh", k=5)) + ("" if good else "$$") for _ in range(40))

    sample = [(i, text(i % 3 > 0), int(i % 3 > 0)) for i in range(400)]
    frame = spark.createDataFrame(sample, "doc_id long, text string, quality int").repartition(2)
    labels = frame.where("doc_id < 300").select("doc_id", "quality")
    scored = rule_ensemble.with_quality_score(frame.select("doc_id", "text"), labels)
    found = by_id(scored, "score")
    assert all((found[i][0] >= 0.7) == bool(q) for i, _, q in sample)
    odd = rule_ensemble.with_quality_score(docs, labels.limit(0), name="chance").collect()
    assert {r.chance for r in odd} == {0.5}
    assert rule_ensemble.with_quality_score(nothing, labels, name="chance").count() == 0


def test_slopes_of_the_network_equal_differences():
    rng = np.random.default_rng(1)
    sides = [language.Direction(*(rng.normal(0, 0.5, s) for s in ((257, 12), (4, 12), (4, 2)))) for _ in "fb"]
    network = language.ByteNetwork(["a", "b"], *sides, rng.normal(0, 1, 2))
    windows, labels = rng.integers(97, 101, (4, 20)).astype(np.int16), np.array([0, 1, 1, 0])
    windows[2, 12:] = language.PAD

    def loss():
        chances = network.position_probabilities(windows)[:, np.arange(4), labels]
        real = windows.T != language.PAD
        return -(np.log(chances) * real).sum() / real.sum()

    weights = [v for s in (network.forward, network.backward) for v in (s.inputs, s.states, s.out)] + [network.bias]
    for value, slope in zip(weights, language.gradients(network, windows, labels), strict=True):
        at = np.unravel_index(abs(slope).argmax(), slope.shape)
        before = value[at]
        value[at] = before + 0.01
        above = loss()
        value[at] = before - 0.01
        below = loss()
        value[at] = before
        assert slope[at] == pytest.approx((above - below) / 0.02, abs=1e-3)


def test_languages_of_texts_not_learned_from(spark, docs, nothing):
    rng = random.Random(3)
    letters = {"xa": "abcdef", "xb": "defghi"}
    sample = [
        (i, " ".join("".join(rng.choices(letters[n], k=5)) for _ in range(20)), n)
        for i, n in enumerate(["xa", "xb"] * 60)
    ]
    frame = spark.createDataFrame(sample, "doc_id long, text string, lang string")
    found = by_id(language.with_language(frame.drop("lang"), frame.where("doc_id < 80")), "lang_pred", "score")
    assert np.mean([found[i][0] == n for i, _, n in sample if i >= 80]) > 0.9
    untaught = language.with_language(docs, frame.limit(0)).collect()
    assert {(r.lang_pred, r.score) for r in untaught} == {("und", 0.0)}


def test_copies_do_not_crowd_out_training_texts(spark, monkeypatch):
    rng = random.Random(6)
    texts = [("xa", "the same text again")] * 3000
    texts += [(n, "".join(rng.choices("abcdefgh ", k=60))) for n in ["xa", "xb"] * 60]
    monkeypatch.setattr(language, "train", lambda windows, labels, languages: (windows, labels))
    windows, labels = language.fit_network(spark.createDataFrame(texts, "lang string, text string"), "text", "lang", 30)
    distinct = [len(np.unique(windows[labels == k], axis=0)) for k in (0, 1)]
    assert min(distinct) > 20


@pytest.mark.parametrize("order", [2, 3, 4])
def test_model_scores_match_counts_and_sum_to_one(docs, nothing, rows, tmp_path, order):
    corpus = docs.where("doc_id % 3 > 0")
    folder = str(tmp_path / "model")
    scored = language_model.with_model_scores(docs, corpus, folder=folder, order=order)
    found = by_id(scored, "n_tokens", "n_known", "train_tokens")
    tokens = {i: [*(t or "").encode().lower().split(), 0] for i, t in rows}
    counts = Counter(w for i, t in tokens.items() if i is not None and i % 3 > 0 for w in t)
    total = sum(counts.values())
    assert found == {i: (len(t), sum(counts[w] > 0 for w in t), total) for i, t in tokens.items()}
    model = language_model.KneserNey(folder)
    # Every known word and an unknown one.
    words = np.array([xxhash.xxh3_64_intdigest(w) & ~0xFF if w else language_model.END for w in counts] + [12345], np.uint64)
    seen, _ = language_model.token_sequences(pa.array([rows[1][1], rows[2][1]]), order)
    for before in [*seen[:-1].T[:4], *seen[:-1].T[-4:], np.full(order - 1, words[-1])]:
        chances, _ = model.score(np.stack([*(np.full(len(words), w) for w in before), words]))
        assert chances.min() > 0 and chances.sum() == pytest.approx(1, abs=1e-6)
    assert language_model.with_model_scores(nothing, nothing, order=order).count() == 0


def test_a_common_word_is_spread_over_the_model(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(language_model, "PART_BYTES", 4096)
    texts = [" ".join(f"the w{k}" for k in range(i, i + 400)) for i in range(0, 4000, 400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    language_model.with_model_scores(docs, docs, folder=str(tmp_path / "model")).collect()
    sizes = [len(k) for k in language_model.KneserNey(str(tmp_path / "model")).keys[2]]
    assert len(sizes) > 8 and max(sizes) < 1.5 * np.mean(sizes)


def test_more_text_does_not_mean_more_model_files(docs, tmp_path, monkeypatch):
    whole = by_id(language_model.with_model_scores(docs, docs), "score", "base_score")
    monkeypatch.setattr(language_model, "FILES", 3)
    for size in (10_000, 500):
        monkeypatch.setattr(language_model, "PART_BYTES", size)
        folder = tmp_path / str(size)
        found = by_id(language_model.with_model_scores(docs, docs, folder=str(folder)), "score", "base_score")
        assert all(found[i] == pytest.approx(whole[i]) for i in whole)
        assert len(list(folder.iterdir())) == 3 * 3 * 2 + 1


def test_longer_contexts_tell_words_apart(spark):
    texts = ["a x c", "b x d"] * 20 + ["a x d"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pairs, triples = (by_id(language_model.with_model_scores(docs, docs.limit(40), order=n), "score") for n in (2, 3))
    assert triples[0][0] > pairs[0][0] and triples[40][0] < pairs[40][0]


def test_scores_equal_the_model_written_out_in_plain_python(spark):
    rng = random.Random(9)
    texts = [" ".join(rng.choices("abcdefgh", [8, 7, 6, 5, 4, 3, 2, 1], k=rng.randint(0, 30))) for _ in range(50)]
    learned, pairs = Counter(), Counter()
    for t in texts[:40]:
        tokens = [*t.split(), "END"]
        learned.update(tokens)
        pairs.update(zip(["START", *tokens], tokens))

    def discount(counts):
        n = [max(1, sum(c == k for c in counts)) for k in (1, 2, 3, 4)]
        y = n[0] / (n[0] + 2 * n[1])
        return [0, *(min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.05 * k), 0.95 * k) for k in (1, 2, 3))]

    before = Counter(b for _, b in pairs)
    high, low = discount(pairs.values()), discount(before.values())
    spare = sum(low[min(c, 3)] for c in before.values()) / len(pairs)

    def chance(a, b):
        single = max(0, before[b] - low[min(before[b], 3)]) / len(pairs) + spare / (len(learned) + 1)
        after = [n for (x, _), n in pairs.items() if x == a]
        if not after:
            return single
        return (pairs[a, b] - high[min(pairs[a, b], 3)] + sum(high[min(n, 3)] for n in after) * single) / sum(after)

    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = by_id(language_model.with_model_scores(frame, frame.where("doc_id < 40")), "base_score", "score")
    total = sum(learned.values())
    for i, t in enumerate(texts):
        tokens = [*t.split(), "END"]
        base = sum(np.log10((learned[w] + 1) / (total + len(learned) + 1)) for w in tokens)
        score = sum(np.log10(chance(a, b)) for a, b in zip(["START", *tokens], tokens))
        assert found[i] == pytest.approx((base, score), abs=1e-6)

import random
import zlib

import corpus_pipeline
from barwise.llm import jobs


def test_each_stage_takes_out_what_it_is_for(spark, tmp_path):
    """The texts are made up: random words, and junk with symbols after each word."""
    rng = random.Random(8)

    def words(n: int, mark: str = "") -> str:
        return " ".join("".join(rng.choices("abcdefgh", k=5)) + mark for _ in range(n))

    good = {i: words(60) for i in range(200) if i % 3}
    junk = {i: words(60, "$$") for i in range(200) if i % 3 == 0}
    line, passage = words(8), words(14)
    shared = {i: f"{words(40)}\n{line}\n{words(40)}" for i in (300, 301, 302)}
    original = words(80)
    copies = {400: original, 401: f"{original.rsplit(' ', 1)[0]} {words(1)}", 402: original}
    leaked = {500: f"{words(40)} {passage} {words(40)}"}
    texts = good | junk | shared | copies | leaked
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    rows = [(i, t, "xx", "made up", len(t)) for i, t in texts.items()]
    root = str(tmp_path)
    spark.createDataFrame(rows, columns).write.parquet(f"{root}/documents.parquet")
    labels = [(i, int(i in good), 0) for i in [*good, *junk]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")

    docs = jobs.read_table(spark, root, "documents")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = corpus_pipeline.written(stage(spark, docs, root))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append({r.doc_id: r.text for r in docs.collect()})
    clean = good | shared | copies | leaked
    assert kept[0] == clean
    assert kept[1] == clean | {i: shared[i].replace(f"{line}\n", "") for i in (300, 301)}
    assert kept[2] == {i: t for i, t in kept[1].items() if i not in (401, 402)}
    assert kept[3] == {i: t for i, t in kept[2].items() if i != 500}
    assert all(r.n_chars == len(r.text) for r in docs.collect())


def test_held_out_documents_are_chosen_by_their_id(spark):
    ids = [*range(50), None]
    found = spark.createDataFrame([(i,) for i in ids], "doc_id long").select("doc_id", jobs.held_out().alias("apart"))
    expected = {i: i is not None and zlib.crc32(str(i).encode()) % 4 == 2 for i in ids}
    assert {r.doc_id: r.apart for r in found.collect()} == expected

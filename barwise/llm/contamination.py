"""Find passages of test items in a corpus with a positional inverted index.

The index is stored in shards of documents: for each term of a shard, the
sorted positions where it occurs.  A window of consecutive item words is looked
up from its rarest terms: their lists, shifted by the term's place in the
window, are intersected until nothing or only occurrences are left.  Test items
are sent to the shards in blocks of bounded size.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.context import run_dir
from barwise.llm.words import CodedWords, code_pieces, each_slice

WINDOW_WORDS = 10
# Bytes of item text that are looked up at one time.
BLOCK_BYTES = 8 << 20
# Bytes of text in a shard of the index.  A shard is one row, and Spark holds many rows at a time.
SHARD_BYTES = 4 << 20
# Parquet looks at the size of a page only after 100 rows unless told otherwise, and would hold 100 shards in one.
# The terms of a shard are distinct, so a dictionary of them saves nothing.
_LARGE_ROWS = {
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 4,
    "parquet.block.size": 32 << 20,
    "parquet.enable.dictionary": False,
}

# Letters, digits and everything beyond ASCII make words; A-Z are lower-cased.
_WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def plain_words(texts: list[str | None]) -> CodedWords:
    """Words of ASCII letters and digits and of any other characters; null has none."""
    cleaned = [(t or "").encode().translate(_WORD_BYTES) for t in texts]
    return code_pieces(pc.ascii_split_whitespace(pa.array(cleaned, pa.binary()).cast(pa.string())))


def store_index(docs: DataFrame, path: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Write a positional index of ``docs`` to ``path`` and return it, one row per shard of documents."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = itertools.count(TaskContext.get().partitionId() << 32)

        def shard(rows: pa.RecordBatch, texts: pa.Array) -> pa.RecordBatch:
            words = plain_words(texts.to_pylist())
            order = np.argsort(words.codes, kind="stable").astype("<u4")
            counts = np.bincount(words.codes, minlength=len(words.distinct))
            row = {
                "shard": next(numbers),
                "doc_ids": rows.column("id").to_pylist(),
                "starts": words.starts.tolist(),
                "terms": words.distinct,
                "counts": counts.tolist(),
                "positions": order.tobytes(),
            }
            return pa.RecordBatch.from_pylist([row], schema=_SHARD)

        yield from each_slice(batches, "text", shard, SHARD_BYTES)

    rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    schema = "shard long, doc_ids array<long>, starts array<long>, terms array<string>, counts array<long>, positions binary"
    rows.mapInArrow(index, schema).write.options(**_LARGE_ROWS).parquet(path)
    return docs.sparkSession.read.schema(schema).parquet(path)


_SHARD = pa.schema(
    [
        ("shard", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("starts", pa.list_(pa.int64())),
        ("terms", pa.list_(pa.string())),
        ("counts", pa.list_(pa.int64())),
        ("positions", pa.binary()),
    ]
)


class Windows:
    """Distinct windows of consecutive item words, and the items each comes from."""

    def __init__(self, item_ids: list, texts: list[str | None], size: int):
        words = plain_words(texts)
        self.terms = pa.array(words.distinct, pa.string())
        found = defaultdict(set)
        for item, a, b in zip(item_ids, words.starts[:-1], words.starts[1:], strict=True):
            codes = words.codes[a:b].tolist()
            for i in range(max(1, len(codes) - size + 1) if codes else 0):
                found[tuple(codes[i : i + size])].add(item)
        self.lengths = [len(codes) for codes in found]
        # Codes of each window in a row; short ones repeat their first word.
        rows = (codes + codes[:1] * (size - len(codes)) for codes in found)
        self.codes = np.fromiter(itertools.chain.from_iterable(rows), np.int32, len(found) * size).reshape(-1, size)
        self.items = [sorted(x for x in items if x is not None) for items in found.values()]

    def within(self, terms: pa.Array) -> Iterator[tuple[list[int], list]]:
        """Windows with all their words among ``terms``, as places there, and the items of each."""
        places = pc.fill_null(pc.index_in(self.terms, terms), -1).to_numpy(zero_copy_only=False)
        known = np.ones(len(self.codes), bool)
        for column in self.codes.T:
            known &= (places >= 0)[column]
        for i in np.flatnonzero(known).tolist():
            yield places[self.codes[i, : self.lengths[i]]].tolist(), self.items[i]


def occurrences(lists: list[np.ndarray], slop: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last positions of places where term i lies i after the start, give or take ``slop``.

    ``lists`` holds the sorted positions of each term of a window, in order.
    """
    rarest = sorted(range(len(lists)), key=lambda i: len(lists[i]))
    starts = lists[rarest[0]].astype(np.int64) - rarest[0]
    low = high = starts + rarest[0]
    for i in rarest[1:]:
        if not len(starts):
            break
        wanted = starts + i
        after = np.minimum(np.searchsorted(lists[i], wanted), len(lists[i]) - 1)
        near = lists[i][after].astype(np.int64)
        if slop:
            before = lists[i][np.maximum(after - 1, 0)].astype(np.int64)
            near = np.where(abs(before - wanted) <= abs(near - wanted), before, near)
        ok = abs(near - wanted) <= slop
        starts, low, high = starts[ok], np.minimum(low, near)[ok], np.maximum(high, near)[ok]
    return low, high


def search_index(index: DataFrame, items: DataFrame, item_id: str, text: str, window: int, slop: int) -> DataFrame:
    """Documents of the index with their words, hit spans and items; documents without hits appear as well."""
    queries = items.select(F.col(item_id).cast("long").alias("item"), F.col(text).alias("text"))
    size = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    found = None
    for block in range(blocks):
        part = queries.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        wanted = index.sparkSession.sparkContext.broadcast(
            Windows([r.item for r in part], [r.text for r in part], window)
        )
        hits = _search_block(index, wanted, slop, block == 0)
        found = hits if found is None else found.unionByName(hits)
    return found


def _search_block(index: DataFrame, wanted, slop: int, all_docs: bool) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query = wanted.value
        for batch in batches:
            for at in range(len(batch)):
                row = {name: batch.column(name)[at] for name in _SHARD.names}
                yield look_up(row, query)

    def look_up(row: dict, query: Windows) -> pa.RecordBatch:
        starts = row["starts"].values.to_numpy()
        ends = np.cumsum(row["counts"].values.to_numpy())
        positions = np.frombuffer(row["positions"].as_buffer(), "<u4")
        spans, items = defaultdict(list), defaultdict(set)
        for terms, owners in query.within(row["terms"].values):
            low, high = occurrences([positions[ends[t - 1] if t else 0 : ends[t]] for t in terms], slop)
            docs = np.searchsorted(starts, low, "right") - 1
            for doc, a, b in zip(docs.tolist(), low.tolist(), high.tolist(), strict=True):
                if b < starts[doc + 1]:
                    spans[doc].append((a - int(starts[doc]), b + 1 - int(starts[doc])))
                    items[doc].update(owners)
        ids = row["doc_ids"].as_py()
        rows = range(len(ids)) if all_docs else sorted(spans)
        return pa.RecordBatch.from_pylist(
            [
                {
                    "shard": row["shard"].as_py(),
                    "row": i,
                    "doc_id": ids[i],
                    "n_words": int(starts[i + 1] - starts[i]),
                    "spans": [{"first": a, "end": b} for a, b in joined_spans(spans.get(i, []))],
                    "items": sorted(items.get(i, [])),
                }
                for i in rows
            ],
            schema=_HITS,
        )

    return index.mapInArrow(
        search,
        "shard long, row long, doc_id long, n_words long, spans array<struct<first: long, end: long>>, items array<long>",
    )


_HITS = pa.schema(
    [
        ("shard", pa.int64()),
        ("row", pa.int64()),
        ("doc_id", pa.int64()),
        ("n_words", pa.int64()),
        ("spans", pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))),
        ("items", pa.list_(pa.int64())),
    ]
)


def joined_spans(spans: list[tuple[int, int]]) -> list[list[int]]:
    """Spans (first, end) in order, with overlapping and touching ones joined."""
    out: list[list[int]] = []
    for first, end in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([first, end])
    return out


def find_test_passages(
    docs: DataFrame,
    items: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """For every row of ``docs``: its words, and which of them lie in passages of test items.

    A passage is any ``window`` consecutive words of an item, or the whole item
    if it is shorter.  With ``slop`` 0 it must occur word for word; otherwise
    each word may lie that many places off.  Returns ``doc_id``, ``n_words``,
    ``spans`` of hit words (first, end), joined where they touch, and the
    distinct ``items`` found, null item ids left out.  Null and empty texts
    have no words and no hits; repeated rows are answered one by one.
    """
    index = store_index(docs, run_dir(docs.sparkSession, "index"), doc_id, text)
    hits = search_index(index, items, item_id, item_text, window, slop)
    spans = F.array_sort(F.flatten(F.collect_list("spans")))
    reached = F.aggregate(
        spans,
        F.array().cast("array<struct<first: long, end: long>>"),
        lambda done, s: F.when(
            (F.size(done) > 0) & (s["first"] <= F.element_at(done, -1)["end"]),
            F.concat(
                F.slice(done, 1, F.size(done) - 1),
                F.array(
                    F.struct(
                        F.element_at(done, -1)["first"].alias("first"),
                        F.greatest(F.element_at(done, -1)["end"], s["end"]).alias("end"),
                    )
                ),
            ),
        ).otherwise(F.concat(done, F.array(s))),
    )
    return hits.groupBy("shard", "row").agg(
        F.first("doc_id").alias("doc_id"),
        F.first("n_words").alias("n_words"),
        reached.alias("spans"),
        F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"),
    ).drop("shard", "row")

"""Rearrange documents so that a model learns to fill in their middle.

A document is cut after two of its lines into prefix, middle and suffix, and
the parts are put in the order that the model is to read, each behind a mark.
Where the cuts fall depends on the document's id and a seed only, so every run
and every machine makes the same ones.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.llm.text_frames import FRAME_BYTES, pack, split_after_line, store_texts

# Marks before the prefix, the suffix and the middle, and their order in each form.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
ORDERS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
_PACKED = {mark: pack(mark.encode()) for mark in (PREFIX, SUFFIX, MIDDLE)}


def _draws(doc_id: Column, seed: int) -> list[Column]:
    """Four unsigned 32-bit numbers for a document: the first digits of the SHA-256 of ``seed:doc_id``."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def store_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = FRAME_BYTES) -> DataFrame:
    """Documents ready to be rearranged, any number of times: ``doc_id``, ``n_lines``, ``marked``, ``frames``.

    Lines end with a line feed or the text.  ``marked`` says that a text holds
    one of the marks itself, so it has to stay as it is.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    feeds = F.length(whole) - F.length(F.translate(whole, "\n", ""))
    marked = F.contains(whole, F.lit(PREFIX)) | F.contains(whole, F.lit(SUFFIX)) | F.contains(whole, F.lit(MIDDLE))
    return store_texts(
        docs.select(
            F.col(doc_id).alias("doc_id"),
            (feeds + ((whole != "") & ~F.endswith(whole, F.lit("\n"))).cast("int")).cast("long").alias("n_lines"),
            marked.alias("marked"),
            F.col(text).alias("text"),
        ),
        size=size,
    )


def _rearranged(frames: pa.Array, form: pa.Array, first: pa.Array, last: pa.Array) -> pa.Array:
    found = []
    for parts, order, a, b in zip(*(column.to_pylist() for column in (frames, form, first, last)), strict=True):
        if order not in ORDERS:
            found.append({"output": [f["data"] for f in parts]})
            continue
        start, suffix = split_after_line(parts, b)
        prefix, middle = split_after_line(start, a)
        placed = {PREFIX: prefix, SUFFIX: suffix, MIDDLE: middle}
        found.append(
            {
                "prefix_chars": sum(f["chars"] for f in prefix),
                "middle_chars": sum(f["chars"] for f in middle),
                "output": [d for mark in ORDERS[order] for d in (_PACKED[mark], *(f["data"] for f in placed[mark]))],
            }
        )
    kind = pa.struct([("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output", pa.list_(pa.binary()))])
    return pa.array(found, kind)


def restored_frames(output: Column, form: Column) -> Column:
    """Frames of the text that a rearranged one was made from, given its frames and form.

    A mark is a frame of its own, and no frame of a rearranged text equals one.
    """

    def restore(frames: list[bytes], order: str) -> list[bytes]:
        if order not in ORDERS:
            return frames
        starts = [frames.index(_PACKED[mark]) for mark in ORDERS[order]]
        part = {m: frames[a + 1 : b] for m, a, b in zip(ORDERS[order], starts, [*starts[1:], len(frames)], strict=True)}
        return part[PREFIX] + part[MIDDLE] + part[SUFFIX]

    def restored(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        return pa.array(map(restore, outputs.to_pylist(), forms.to_pylist()), pa.list_(pa.binary()))

    return F.arrow_udf(restored, "array<binary>")(output, form)


def fill_in_middle(store: DataFrame, seed: int = 7, percent: int = 100, suffix_first: int = 50) -> DataFrame:
    """Rearranged documents of a ``store``: ``doc_id``, ``n_lines``, ``form``, ``prefix_chars``, ``middle_chars``, ``output``.

    ``percent`` of the documents are rearranged, ``suffix_first`` percent of
    these with the suffix first (form ``spm``, else ``psm``).  The rest, empty
    texts and those that hold a mark keep their text (form ``plain``, null
    counts).  ``output`` is the new text as packed frames; joined, they are one
    Zstandard stream.  Both cuts may fall on one line, and any part may be
    empty.  Rows that share an id are cut by the same draws; a null id counts as
    an empty one.
    """
    first, second, chosen, order = _draws(F.col("doc_id"), seed)
    a, b = first % (F.col("n_lines") + 1), second % (F.col("n_lines") + 1)
    plain = (F.col("n_lines") == 0) | F.col("marked") | (chosen % 100 >= percent)
    form = F.when(plain, "plain").when(order % 100 < suffix_first, "spm").otherwise("psm")
    made = store.select("doc_id", "n_lines", form.alias("form"), "frames", F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
    rearranged = F.arrow_udf(_rearranged, "struct<prefix_chars:long, middle_chars:long, output:array<binary>>")
    made = made.withColumn("made", rearranged("frames", "form", "a", "b"))
    return made.select("doc_id", "n_lines", "form", "made.prefix_chars", "made.middle_chars", "made.output")

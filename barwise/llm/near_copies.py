"""Group documents whose word shingles largely agree, by a chosen-path similarity join.

Each document has a signature of minwise tokens.  Independent trees branch the
documents by tokens chosen along the path, so that similar ones tend to stay
together.  The documents of a small node are compared exhaustively, on their full
sets of shingles and inside one task: only links that join two components leave
it, never pairs.  Larger nodes are compared in blocks and branch again.

Copies with equal sets are one class from the start, and nodes whose documents
are joined already are left out, so large groups cost little after the first trees.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.llm.components import component_roots
from barwise.llm.tables import written
from barwise.llm.words import each_slice, spaced_words

SHINGLE_WORDS = 5
MIN_PERCENT = 80
# Two-byte tokens in a signature; each tree starts with two of its own, the rest serve further branching.
TOKENS = 128
TREES = 20
FIRST_TREES = 4
# Shingles that a task compares at one time; nodes with more are dealt in blocks, and branch again.
BLOCK = 1 << 20
MAX_LEVELS = 12  # what is left of larger nodes then is compared block by block

_MULTIPLIERS = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Sorted distinct 64-bit hashes of the shingles of each text.

    A text of fewer words has its whole sequence as one shingle, one without words none.
    """
    words = spaced_words(texts)
    hashes = words.hashes()
    rolled = np.zeros(max(0, len(hashes) - width + 1), np.uint64)
    for i in range(width):
        rolled += hashes[i : i + len(rolled)] * _MULTIPLIERS[i]
    rolled ^= rolled >> np.uint64(31)
    rolled *= _MULTIPLIERS[width]
    found = []
    for a, b in zip(words.starts[:-1], words.starts[1:], strict=True):
        if b - a >= width:
            found.append(np.unique(rolled[a : b - width + 1]))
        else:
            found.append(np.array([xxhash.xxh3_64_intdigest(hashes[a:b].tobytes())] if b > a else [], np.uint64))
    return found


def signature(shingles: np.ndarray) -> bytes:
    """For each of ``TOKENS`` random orders of all shingles, a two-byte token of the first one."""
    least = np.full(TOKENS, np.iinfo(np.uint64).max)
    for part in np.array_split(shingles, -(-len(shingles) // 4096)) if len(shingles) else []:
        mixed = (part ^ (part >> np.uint64(29)))[:, None] * _MULTIPLIERS[-TOKENS:]
        least = np.minimum(least, mixed.min(axis=0))
    # The high bits of a minimum say how small it is, the middle ones which shingle it was.
    return (least >> np.uint64(16)).astype("<u2").tobytes()


def with_signatures(docs: DataFrame, width: int) -> DataFrame:
    """From (id, text): id, number of shingles, a 128-bit key of their set, and its signature."""

    def sign(rows: pa.RecordBatch, texts: pa.Array) -> pa.RecordBatch:
        sets = shingle_sets(texts, width)
        return pa.record_batch(
            [
                rows.column("id"),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                pa.array([signature(s) for s in sets], pa.binary()),
            ],
            ["id", "n_shingles", "set_key", "tokens"],
        )

    return docs.mapInArrow(
        lambda batches: each_slice(batches, "text", sign),
        "id long, n_shingles long, set_key binary, tokens binary",
    )


def with_shingles(docs: DataFrame, width: int) -> DataFrame:
    """From (id, text): id and the packed hashes of its set of shingles."""

    def pack(rows: pa.RecordBatch, texts: pa.Array) -> pa.RecordBatch:
        sets = pa.array([s.tobytes() for s in shingle_sets(texts, width)], pa.binary())
        return pa.record_batch([rows.column("id"), sets], ["id", "shingles"])

    return docs.mapInArrow(lambda batches: each_slice(batches, "text", pack), "id long, shingles binary")


def links_in_node(ids: np.ndarray, roots: np.ndarray, sets: list[np.ndarray], min_percent: int) -> list[tuple[int, int]]:
    """Links between documents with different roots that join all of them that belong together.

    Each document is compared with all others at once.  Those in the component
    of an anchor need no turn of their own: all documents outside it have one.
    """
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    distinct, codes = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    component = np.unique(roots, return_inverse=True)[1]
    own, links, anchor = np.zeros(len(distinct), bool), [], None
    for i, (start, size) in enumerate(zip(starts, sizes, strict=True)):
        apart = component != component[i]
        if (anchor is not None and component[i] == component[anchor]) or not apart.any():
            continue
        mine = codes[start : start + size]
        own[mine] = True
        both = np.add.reduceat(own[codes], starts, dtype=np.int64)
        own[mine] = False
        for j in np.flatnonzero(apart & (100 * both >= min_percent * (sizes + size - both))):
            if component[j] != component[i]:
                links.append((ids[i], ids[j]))
                component[component == component[j]] = component[i]
        if anchor is None:
            anchor = int(np.argmax(np.bincount(component)[component]))
    return links


def _groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of each key, from batches that are sorted by it."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        bounds = [0, *(np.flatnonzero(np.diff(table[key].to_numpy())) + 1)]
        for start, end in zip(bounds[:-1], bounds[1:], strict=True):
            yield table.slice(start, end - start)
        rest = table.slice(bounds[-1])
    if rest is not None and len(rest):
        yield rest


def compared(dealt: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """Links (a, b) among documents (node, id, root) that are in one node; only links come out of a task."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _groups(batches, "node"):
            found = [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()]
            links = links_in_node(table["id"].to_numpy(), table["root"].to_numpy(), found, min_percent)
            if links:
                yield pa.record_batch(list(map(pa.array, zip(*links, strict=True))), ["a", "b"])

    rows = dealt.join(sets, "id").select("node", "id", "root", "shingles")
    return written(rows.repartition("node").sortWithinPartitions("node").mapInArrow(compare, "a long, b long"))


def _rooted(members: DataFrame, roots: DataFrame | None) -> DataFrame:
    """Members (path, id, n) with the smallest id that each is linked with so far."""
    if roots is None:
        return members.withColumn("root", F.col("id"))
    return members.join(roots.toDF("id", "__root"), "id", "left").select("path", "id", "n", F.coalesce("__root", "id").alias("root"))


def _parts(weight: Column | str, block: int) -> Column:
    return F.ceil(F.col(weight) / block).cast("int")


def link_blocks(rooted: DataFrame, sets: DataFrame, min_percent: int, block: int) -> tuple[DataFrame, DataFrame]:
    """Links inside blocks of each node, and the paths of nodes that have more than one block.

    All blocks of a node share one of its documents, which joins most of a large group of copies.
    """
    pick = F.min(F.struct(F.xxhash64("path", "id"), F.col("id").alias("id")))["id"].alias("pivot")
    nodes = rooted.groupBy("path").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.sum("n").alias("weight"), pick)
    nodes = written(nodes.where("low < high").select("path", "pivot", _parts("weight", block).alias("parts")))
    own = F.array(F.pmod(F.xxhash64("id", "path"), "parts").cast("int"))
    places = F.when(F.col("id") == F.col("pivot"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(own)
    dealt = rooted.join(nodes, "path").select("path", "id", "root", F.explode(places).alias("part"))
    return compared(dealt.withColumn("node", F.xxhash64("path", "part")), sets, min_percent), nodes.where("parts > 1").select("path")


def link_outside(there: DataFrame, sets: DataFrame, min_percent: int, block: int) -> DataFrame:
    """Links of members outside their node's largest component with all members, in blocks of both."""
    weights = there.groupBy("path").agg(F.sum("n").alias("all"), F.sum(F.when(F.col("root") != F.col("top"), F.col("n"))).alias("some"))
    parts = there.join(weights.select("path", _parts("all", block).alias("cols"), _parts("some", block).alias("rows")), "path")
    col, row = F.pmod(F.xxhash64("id", "path"), "cols"), F.pmod(F.xxhash64("path", "id"), "rows")
    every_row = F.transform(F.sequence(F.lit(0), F.col("rows") - 1), lambda r: F.struct(r.cast("long").alias("r"), col.alias("c")))
    every_col = F.transform(F.sequence(F.lit(0), F.col("cols") - 1), lambda c: F.struct(row.alias("r"), c.cast("long").alias("c")))
    places = F.when(F.col("root") == F.col("top"), every_row).otherwise(F.array_union(every_row, every_col))
    dealt = parts.select("path", "id", "root", F.explode(places).alias("at"))
    return compared(dealt.withColumn("node", F.xxhash64("path", "at.r", "at.c")), sets, min_percent)


def link_classes(signed: DataFrame, docs: DataFrame, width: int, min_percent: int, block: int = BLOCK) -> DataFrame | None:
    """The smallest linked id for each id of ``signed`` (id, n, tokens) that has links; None if there are none."""
    starts = F.transform(
        F.sequence(F.lit(0), F.lit(TREES - 1)),
        lambda tree: F.struct(tree.alias("tree"), F.xxhash64(tree, F.substring("tokens", tree * 4 + 1, F.lit(4))).alias("path")),
    )
    placed = signed.select("id", "n", F.explode(starts).alias("start")).select("start.*", "id", "n")
    several = placed.groupBy("path").agg(F.count("*").alias("size")).where("size > 1").select("path")
    placed = written(placed.join(several, "path"))
    sets = written(with_shingles(placed.select("id").distinct().join(docs, "id").select("id", "text"), width))
    links = roots = None

    def add(found: DataFrame) -> None:
        nonlocal links, roots
        if not found.isEmpty():
            links = found if links is None else links.union(found)
            roots = component_roots(links)
            links = roots.toDF("a", "b")

    # What the first trees join, the others need not compare again.
    for trees in (F.col("tree") < FIRST_TREES, F.col("tree") >= FIRST_TREES):
        members = placed.where(trees).select("path", "id", "n")
        found, large = link_blocks(_rooted(members, roots), sets, min_percent, block)
        add(found)
        level = 0
        while not large.isEmpty():
            level += 1
            rooted = written(_rooted(members.join(large, "path"), roots))
            weights = rooted.groupBy("path", "root").agg(F.sum("n").alias("n")).groupBy("path")
            nodes = weights.agg(F.max(F.struct("n", "root"))["root"].alias("top"), (F.sum("n") - F.max("n")).alias("outside"))
            there = written(rooted.join(nodes.where("outside > 0"), "path"))
            small = (F.col("outside") <= block) | F.lit(level > MAX_LEVELS)
            add(link_outside(there.where(small), sets, min_percent, block))
            members = written(_branched(there.where(~small).select("path", "id", "n"), signed))
            found, large = link_blocks(_rooted(members, roots), sets, min_percent, block)
            add(found)
    return roots


def _branched(members: DataFrame, signed: DataFrame) -> DataFrame:
    """Members of large nodes in the nodes below: by one further token, in every fourth node also by a second one.

    Two documents that share 80 percent stay together in one node below on
    average, and pairs that share less thin out from level to level.
    """
    spare = TOKENS - 2 * TREES
    at = F.filter(F.array(F.lit(0), F.lit(1)), lambda i: (i == 0) | (F.pmod(F.xxhash64("path"), F.lit(4)) == 0))
    chosen = F.transform(at, lambda i: F.pmod(F.xxhash64("path", i), F.lit(spare)).cast("int") + 2 * TREES)
    paths = F.transform(chosen, lambda k: F.xxhash64("path", k, F.substring("tokens", k * 2 + 1, F.lit(2))))
    tokens = signed.select("id", "tokens")
    return members.join(tokens, "id").select(F.explode(F.array_distinct(paths)).alias("path"), "id", "n").distinct()


def group_near_copies(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    width: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
    block: int = BLOCK,
) -> DataFrame:
    """For each row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id of its group.

    Two documents are linked if their sets of ``width``-word shingles (white
    space separated, A-Z lower-cased) share ``min_percent`` of their union, and
    groups are what links connect.  Texts without words are linked with nothing.
    Two linked documents are compared with a chance of above 0.9999, or are joined by others.
    Rows that share an id count as one document.  A null id stays on its own,
    with a null group.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    sets = written(with_signatures(texts, width))
    classes = written(
        sets.where("n_shingles > 0 and id is not null")
        .groupBy("set_key")
        .agg(F.min("id").alias("class"), F.first("tokens").alias("tokens"), F.first("n_shingles").alias("n"))
    )
    roots = link_classes(classes.select(F.col("class").alias("id"), "n", "tokens"), texts, width, min_percent, block)
    grouped = classes.select("set_key", F.col("class").alias("root"))
    if roots is not None:
        grouped = grouped.join(roots.toDF("root", "linked"), "root", "left").select(
            "set_key", F.coalesce("linked", "root").alias("root")
        )
    found = sets.select("id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_key")).alias("set_key"))
    return found.join(written(grouped), "set_key", "left").select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        F.when(F.col("id").isNotNull(), F.coalesce("root", "id")).alias("component_id"),
    )

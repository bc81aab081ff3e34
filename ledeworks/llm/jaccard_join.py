"""Near-duplicate documents: an exact Jaccard join over word shingles.

The join is a blocked sparse product of the document-by-shingle matrix with
its transpose.  Bounds that follow from the set sizes keep it small:

1. Equal shingle sets become one *node*, so exact copies cost nothing more.
2. Blocks of shingles find those that two nodes or more share.  A node whose
   shared shingles are fewer than the least overlap with any partner is out.
3. Two linked nodes share one of their rarest shingles (as many as may be
   missing from the overlap, plus one).  Nodes that meet there form bundles;
   every link lies inside a bundle.
4. Each bundle's rows are multiplied: overlap counts accumulate shingle by
   shingle, and pairs below their bound are dropped.  A bundle of more than
   ``block`` nodes is split, and every two of its parts are multiplied.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledeworks.llm.annotate import slices
from ledeworks.llm.components import connected_components
from ledeworks.llm.words import SPACED, joined, mix, shingles, utf8, word_hashes
from ledeworks.session import fresh_dir, shared_dir
from ledeworks.sources.tables import read_table

ENTRIES = "part int, keys binary, nodes binary, sizes binary"
PART = 1_000_000  # entries of the incidence matrix that one task holds


def _set(text: bytes | None, words: int) -> tuple[np.ndarray, int]:
    """A text's shingles and the node that stands for this set."""
    found = shingles(word_hashes((text or b"").translate(SPACED).split()), words)
    node = int(np.bitwise_xor.reduce(mix(found + np.uint64(len(found))))) if len(found) else 0
    return found, node - (1 << 64) if node >> 63 else node


def shingle_sets(docs: DataFrame, id_column: str, text_column: str, words: int) -> DataFrame:
    """Per document: doc, n_shingles and node, equal for equal sets (null
    without words)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [_set(t, words) for t in utf8(batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s, _ in sets], pa.int64()),
                 pa.array([n if len(s) else None for s, n in sets], pa.int64())],
                ["doc", "n_shingles", "node"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(run, f"doc {kind}, n_shingles long, node long")


def _dealt(parts: np.ndarray, *columns: np.ndarray) -> Iterator[list]:
    """Rows of (part, packed column...), one for each part that occurs."""
    order = np.argsort(parts, kind="stable")
    parts, columns = parts[order], [c[order] for c in columns]
    cuts = np.flatnonzero(np.r_[True, parts[1:] != parts[:-1]]) if len(parts) else []
    for a, b in zip(cuts, [*cuts[1:], len(parts)]):
        yield [int(parts[a]), *(c[a:b].tobytes() for c in columns)]


def _table(rows: list[list], names: list[str], kinds: list[pa.DataType]) -> pa.Table:
    columns = list(zip(*rows)) or [[]] * len(names)
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def _entries(docs: DataFrame, text_column: str, words: int, parts: int) -> DataFrame:
    """The incidence matrix, packed: rows of one part hold one range of
    shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, 0, 8 << 20)):
            sets = {node: s for s, node in (_set(t, words) for t in utf8(batch.column(0))) if len(s)}
            if sets:
                sizes = np.fromiter(map(len, sets.values()), np.int32, len(sets))
                keys = np.concatenate(list(sets.values()))
                nodes = np.repeat(np.fromiter(sets, np.int64, len(sets)), sizes)
                rows = list(_dealt((keys % np.uint64(parts)).astype(np.int32), keys, nodes, np.repeat(sizes, sizes)))
                yield from _table(rows, ["part", "keys", "nodes", "sizes"], [pa.int32(), *[pa.binary()] * 3]).to_batches()
            del sets
        pa.default_memory_pool().release_unused()

    return docs.select(text_column).mapInArrow(run, ENTRIES)


def _shared(parts: int):
    """Keep the shingles of one part that two nodes or more have, with their
    number of nodes, dealt out by node."""

    def run(table: pa.Table) -> pa.Table:
        keys, nodes, sizes = (joined(table.column(c).to_pylist(), k)
                              for c, k in (("keys", np.uint64), ("nodes", np.int64), ("sizes", np.int32)))
        order = np.lexsort((nodes, keys))
        keys, nodes = keys[order], nodes[order]
        new = np.r_[True, (keys[1:] != keys[:-1]) | (nodes[1:] != nodes[:-1])]
        keys, nodes, sizes = keys[new], nodes[new], sizes[order[new]]
        del order, new
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        counts = np.diff(np.r_[starts, len(keys)])
        counts = np.repeat(counts, counts).astype(np.int32)
        kept = counts > 1
        rows = list(_dealt((nodes[kept] % parts).astype(np.int32), keys[kept], nodes[kept], sizes[kept], counts[kept]))
        return _table(rows, ["part", "keys", "nodes", "sizes", "counts"], [pa.int32(), *[pa.binary()] * 4])

    return run


def _candidates(percent: int):
    """Nodes with enough shared shingles for a link: all of these, and the
    rarest ones, of which every partner has at least one."""

    def run(table: pa.Table) -> pa.Table:
        keys, nodes, sizes, counts = (joined(table.column(c).to_pylist(), k) for c, k in (
            ("keys", np.uint64), ("nodes", np.int64), ("sizes", np.int32), ("counts", np.int32)))
        order = np.lexsort((keys, counts, nodes))
        keys, nodes, sizes = keys[order], nodes[order], sizes[order]
        cuts = np.flatnonzero(np.r_[True, nodes[1:] != nodes[:-1]]) if len(nodes) else []
        rows = []
        for a, b in zip(cuts, [*cuts[1:], len(nodes)]):
            size = int(sizes[a])
            spare = b - a - -(-percent * size // 100)  # shared shingles that an overlap can do without
            if spare >= 0:
                rows.append([int(nodes[a]), size, np.sort(keys[a:b]).tobytes(), keys[a : a + spare + 1].view(np.int64)])
        return _table(rows, ["node", "size", "keys", "rarest"], [pa.int64(), pa.int32(), pa.binary(), pa.list_(pa.int64())])

    return run


def link_sets(sets: list[np.ndarray], sizes: np.ndarray, percent: int) -> np.ndarray:
    """For each set, the first set of its component, where sets link if
    100 * overlap >= percent * union.

    Overlaps are one row of the sparse product at a time, against the sets
    that no component has yet; a group of similar sets is so found in few
    rows.  ``sizes`` are the full set sizes: shingles that only one set has
    may be missing from ``sets``."""
    n = len(sets)
    lengths = np.fromiter(map(len, sets), np.int64, n)
    _, columns = np.unique(np.concatenate(sets), return_inverse=True)
    owners = np.repeat(np.arange(n), lengths)
    starts = np.r_[0, np.cumsum(lengths)]
    root = np.full(n, -1)

    def index() -> tuple[np.ndarray, np.ndarray, int]:
        free = root[owners] < 0
        order = np.argsort(columns[free], kind="stable")
        ends = np.cumsum(np.bincount(columns[free], minlength=columns.max() + 1))
        return owners[free][order], np.r_[0, ends], int((root < 0).sum())

    posting, offset, indexed = index()
    for first in range(n):
        if root[first] >= 0:
            continue
        root[first], queue, left = first, [first], int((root < 0).sum()) - 1
        while queue and left:
            if left < indexed // 2:
                posting, offset, indexed = index()
            x = queue.pop()
            own = columns[starts[x] : starts[x + 1]]
            overlap = np.bincount(np.concatenate([posting[offset[c] : offset[c + 1]] for c in own]), minlength=n)
            near = np.flatnonzero((100 * overlap >= percent * (sizes[x] + sizes - overlap)) & (root < 0))
            root[near] = first
            queue.extend(near.tolist())
            left = int((root < 0).sum())
    return root


def _links(percent: int):
    def run(table: pa.Table) -> pa.Table:
        nodes = table.column("node").to_numpy()
        sets = [np.frombuffer(k, np.uint64) for k in table.column("keys").to_pylist()]
        root = link_sets(sets, table.column("size").to_numpy().astype(np.int64), percent)
        other = root != np.arange(len(root))
        return pa.table([pa.array(nodes[other]), pa.array(nodes[root[other]])], ["a", "b"])

    return run


def similar_sets(docs: DataFrame, text_column: str, words: int, percent: int, block: int, parts: int) -> DataFrame:
    """Nodes that link with another one, and the smallest node of their
    component: node, root.  The matrix is cut into ``parts`` blocks of
    shingles, and then of nodes."""
    shared_dir(docs.sparkSession)
    rows = (
        _entries(docs, text_column, words, parts)
        .groupBy("part").applyInArrow(_shared(parts), ENTRIES + ", counts binary")
        .groupBy("part").applyInArrow(_candidates(percent), "node long, size int, keys binary, rarest array<long>")
        .checkpoint()
    )
    meet = rows.select("node", F.explode("rarest").alias("key"))
    first = meet.groupBy("key").agg(F.min("node").alias("b"), F.count("*").alias("n")).where("n > 1")
    bundles = connected_components(meet.join(first, "key").select(F.col("node").alias("a"), "b")).checkpoint()
    bundles = bundles.union(bundles.select("root", "root").distinct()).distinct()
    count = bundles.groupBy("root").agg(F.ceil(F.count("*") / block).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("node"), "parts").cast("int")
    pairs = F.when(F.col("parts") == 1, F.array(F.lit("0"))).otherwise(F.transform(
        F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: p != own),
        lambda p: F.concat_ws("-", F.least(p, own), F.greatest(p, own))))
    placed = bundles.join(count, "root").select("node", "root", F.explode(pairs).alias("pair"))
    links = (
        rows.select("node", "size", "keys").join(placed, "node")
        .groupBy("root", "pair").applyInArrow(_links(percent), "a long, b long")
    )
    return connected_components(links)


def jaccard_components(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    words: int = 5, percent: int = 75, block: int = 2048,
) -> DataFrame:
    """One row per document: its id, n_shingles and component_id.

    Documents link when their sets of distinct ``words``-word shingles have a
    Jaccard similarity of ``percent`` / 100 or more.  component_id is the
    smallest id reachable by links.  Words are lower-cased (A-Z) runs without
    white space; a text of fewer words is one shingle.  Null, empty and blank
    texts have no shingles and link with nothing.  Repeated rows each give a
    row.  A null id is never a component_id unless all its documents have
    none.  Other columns are ignored."""
    spark = docs.sparkSession
    path = fresh_dir(spark, "shingle-sets")  # a few numbers for each document, read several times below
    shingle_sets(docs, id_column, text_column, words).write.parquet(path)
    sets = spark.read.parquet(path).withColumn("node", F.coalesce("node", F.xxhash64("doc", F.lit("no words"))))
    entries = sets.agg(F.sum("n_shingles")).first()[0] or 0
    found = similar_sets(docs, text_column, words, percent, block, entries // PART + 1)
    least = sets.groupBy("node").agg(F.min("doc").alias("least"))
    roots = least.join(found, "node", "left").select("node", "least", F.coalesce("root", "node").alias("root"))
    ids = roots.groupBy("root").agg(F.min("least").alias("component_id"))
    named = roots.join(ids, "root").select("node", "component_id")
    return sets.join(named, "node", "left").select(F.col("doc").alias(id_column), "n_shingles", "component_id")


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate groups of the documents table."""
    return jaccard_components(read_table(spark, base, "documents"))

"""Near-duplicate documents: SimHash fingerprints linked through covering hash tables.

A fingerprint has 64 bits; documents whose fingerprints differ in at most ``radius`` bits are
linked, and linked documents form one group.  The tables follow the covering construction: every
bit position gets a random non-zero code of ``radius + 1`` bits, and the table of a code ``v``
compares the positions whose code has an odd overlap with ``v``.  However ``radius`` positions
are chosen, some ``v`` overlaps evenly with all of their codes, so in that table both fingerprints
agree: no pair within the radius is ever missed.

Copies share one fingerprint and are folded before any comparison.  Buckets of a table are cut into
cells of bounded size, each cell is compared in one piece, and a piece returns a spanning forest of
the links it found rather than the links themselves, so the output stays in proportion to the input.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancylens.llm.components import connected_components, forest
from vacancylens.session import materialize, new_work_dir

BITS = 64
HASH_SEED = 42
# Fingerprints of one cell side, and rows that one task compares at a time.
CELL = 1024
LOT_ROWS = 100_000


def simhash(text: bytes, words: int) -> int:
    """The fingerprint of one text; a text without words has fingerprint zero."""
    tokens = text.lower().split()  # of bytes: A-Z only, and ASCII white space
    if not tokens:
        return 0
    if len(tokens) > words:
        tokens = [b" ".join(x) for x in zip(*(tokens[i:] for i in range(words)), strict=False)]
    else:
        tokens = [b" ".join(tokens)]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(t, HASH_SEED) for t in tokens), "<u8", len(tokens))
    votes = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start : start + (1 << 16)]
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    bits = (2 * votes > len(hashes)).astype(np.uint8)
    return int(np.packbits(bits, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, words: int) -> DataFrame:
    """``(doc_id, fingerprint long)`` for every row; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [simhash(t.as_py() or b"", words) for t in batch.column(1)]
            signed = np.array(prints, dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(signed)], ["doc_id", "fingerprint"])

    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return source.mapInArrow(run, "doc_id long, fingerprint long")


def covering_masks(radius: int, seed: int = 7) -> list[int]:
    """The compared bit positions of each of the ``2 ** (radius + 1) - 1`` tables, as signed masks."""
    codes = np.random.default_rng(seed).integers(1, 1 << (radius + 1), BITS)
    masks = []
    for v in range(1, 1 << (radius + 1)):
        mask = sum(1 << i for i, code in enumerate(codes) if bin(int(code) & v).count("1") % 2)
        masks.append(mask - (1 << BITS) if mask >> (BITS - 1) else mask)
    return masks


def close_pairs_forest(cells: np.ndarray, prints: np.ndarray, radius: int) -> np.ndarray:
    """Spanning forest of the links inside the cells, as rows ``(fingerprint, fingerprint)``.

    Rows are sorted by cell.  Rows of a cell are compared at growing distance within the sorted
    order, all cells at once, so a pass costs one vector operation.
    """
    found = []
    _, start, counts = np.unique(cells, return_index=True, return_counts=True)
    order = np.argsort(-counts, kind="stable")
    start, counts = start[order], counts[order]
    small = counts <= 32
    for s, n in zip(start[~small], counts[~small], strict=True):
        p = prints[s : s + n]
        for i in range(0, n, 256):
            a, b = np.nonzero(np.bitwise_count(p[i : i + 256, None] ^ p[None, :]) <= radius)
            a += i
            keep = a < b
            found.append(forest(np.stack([a[keep], b[keep]], 1) + s))
    start, counts = start[small], counts[small]
    for step in range(1, int(counts.max(initial=1))):
        start, counts = start[counts > step], counts[counts > step]
        offsets = np.arange(int((counts - step).sum())) - np.repeat(np.cumsum(counts - step) - (counts - step), counts - step)
        a = np.repeat(start, counts - step) + offsets
        close = np.bitwise_count(prints[a] ^ prints[a + step]) <= radius
        found.append(np.stack([a[close], a[close] + step], 1))
    edges = np.concatenate(found) if found else np.empty((0, 2), np.int64)
    return np.unique(forest(prints[edges].view(np.int64)), axis=0)


def links(prints: DataFrame, radius: int) -> DataFrame:
    """Edges ``(a, b)`` that connect all distinct fingerprints within the radius of each other."""
    spark = prints.sparkSession
    masks = F.array(*[F.lit(m).cast("long") for m in covering_masks(radius)])
    keyed = prints.select("fingerprint", F.posexplode(masks).alias("table", "mask")).select(
        "fingerprint", "table", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("key")
    )
    sizes = keyed.groupBy("table", "key").count().where("count > 1")
    sizes = sizes.withColumn("chunks", F.ceil(F.col("count") / CELL))
    sizes = materialize(sizes, new_work_dir(spark, "buckets"))
    rows = sizes.agg(F.sum(F.col("count") * F.col("chunks"))).first()[0] or 0
    lots = int(rows // LOT_ROWS + 1)
    own = F.pmod(F.xxhash64("fingerprint"), F.col("chunks"))
    cells = (
        keyed.join(sizes, ["table", "key"])
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)))
        .select("fingerprint", F.xxhash64("table", "key", F.least("own", "other"), F.greatest("own", "other")).alias("cell"))
        .withColumn("lot", F.pmod(F.col("cell"), F.lit(lots)))
    )

    def compare(lot: pa.Table) -> pa.Table:
        cell, prints = lot.column("cell").to_numpy(), lot.column("fingerprint").to_numpy()
        order = np.argsort(cell, kind="stable")
        edges = close_pairs_forest(cell[order], prints[order].view(np.uint64), radius)
        return pa.table({"a": edges[:, 0], "b": edges[:, 1]})

    return cells.groupBy("lot").applyInArrow(compare, "a long, b long")


def near_duplicate_groups(
    docs: DataFrame, words: int, radius: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``: one row per document with its group.

    ``words`` is the shingle length, ``radius`` the largest number of differing bits of a link, and
    ``component_id`` the smallest id of the group (null when the group has null ids only).  Repeated
    rows are repeated in the result; null and empty texts share fingerprint zero; an empty table
    gives an empty result.  Other columns of ``docs`` are not read.
    """
    spark = docs.sparkSession
    prints = materialize(fingerprints(docs, id_col, text_col, words), new_work_dir(spark, "fingerprints"))
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(links(distinct, radius))
    rooted = distinct.join(groups, distinct.fingerprint == groups.node, "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("root")
    )
    first = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    component = rooted.join(first, "root").select("fingerprint", "component_id")
    return prints.join(component, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, words: int, radius: int) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: one with the lowest ``doc_id`` of the group.

    A row is judged by its text, so different documents that share an id stay, and of rows that repeat
    both one stays.  Rows with a null id are all kept, as no order holds among them.  All columns are kept.
    """
    digest = F.xxhash64(F.coalesce("text", F.lit(""))).alias("digest")
    groups = near_duplicate_groups(docs.select(digest, "text"), words, radius, id_col="digest")
    group_of = groups.groupBy(F.col("doc_id").alias("digest")).agg(F.min("component_id").alias("component"))
    lowest = docs.where("doc_id is not null").select("doc_id", digest).groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    first = lowest.join(group_of, "digest").groupBy("component").agg(F.min(F.struct("doc_id", "digest")).alias("first"))
    # The rows are kept whole in one column, whatever their own columns are called.
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), "doc_id", digest)
    kept = rows.join(first.select("first.*"), ["doc_id", "digest"], "left_semi").dropDuplicates(["doc_id", "digest"])
    return kept.unionByName(rows.where("doc_id is null")).select("row.*")

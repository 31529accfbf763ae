"""Near-duplicate embeddings, found by NN-descent on a neighbour graph.

Vectors start with neighbours from small cells of random hyperplanes.  Each round then introduces the
neighbours of every vector to one another and keeps the nearest ones, until a brute-force audit of
some vectors finds no more than a few missing links.  A list that is full of links is saturated: it
may have more.  Lists are therefore enlarged at the end to everything that is linked to them directly
or through others, compared in blocks, so links are counted in full without being listed.  Before that, groups that full
lists keep apart are searched for links between them.
Equal vectors are folded first.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vacancylens.llm.components import connected_components
from vacancylens.session import materialize, new_work_dir

# Neighbours kept per vector, start tables, vectors compared in one piece, rows of one task's piece.
NEAREST = 8
TABLES = 4
CELL = 512
LOT_ROWS = 20_000
# Vectors audited, how many of them should have links, the share of their links that must be found, and
# the rounds after which new start tables are added and after which the search has failed.
AUDITED = 200
WITH_LINKS = 20
RECALL = 0.99
ROUNDS = 8
MOST_ROUNDS = 32


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Unit vectors in double precision from packed doubles; equal to the stored ones up to scale."""
    raw = np.frombuffer(b"".join(column.to_pylist()), "<f8").reshape(len(column), -1)
    return raw / np.linalg.norm(raw, axis=1, keepdims=True)


def runs(keys: np.ndarray) -> list[tuple[int, int]]:
    """Begin and end of each run of equal keys."""
    borders = np.flatnonzero(keys[1:] != keys[:-1]) + 1
    return list(zip([0, *borders.tolist()], [*borders.tolist(), len(keys)], strict=True)) if len(keys) else []


def usable_vectors(rows: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """``(id, label, packed)`` of the vectors that can have links; of rows that repeat an id, one."""
    numbers = F.col(vector_col).cast("array<double>")
    finite = F.forall(numbers, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & finite & F.exists(numbers, lambda v: v != 0))

    def pack(batches):
        for batch in batches:
            packed = [np.array(v, "<f8").tobytes() for v in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(packed, pa.binary())], ["id", "label", "packed"])

    packed = usable.select(F.col(id_col).cast("long"), F.col(label_col).cast("string"), numbers).mapInArrow(
        pack, "id long, label string, packed binary"
    )
    return packed.groupBy("id").agg(F.min(F.struct("label", "packed")).alias("v")).select("id", "v.label", "v.packed")


def in_cells(members: DataFrame, keys: list[str]) -> DataFrame:
    """``members`` with a column ``cell``: groups by ``keys``, large ones dealt into cells of about ``CELL``."""
    sizes = members.groupBy(*keys).agg(F.ceil(F.count("*") / CELL).alias("parts"))
    part = F.pmod(F.xxhash64("node", *keys), F.col("parts"))
    return members.join(sizes, keys).withColumn("cell", F.xxhash64(*keys, part)).drop("parts")


def nearest_in_groups(members: DataFrame, rows: int) -> DataFrame:
    """``(a, b, cosine)``: for each node the nearest of its group ``cell`` that are not of its ``family``."""
    lots = rows // LOT_ROWS + 1

    def compare(lot: pa.Table) -> pa.Table:
        lot = lot.sort_by([("cell", "ascending"), ("node", "ascending")])
        nodes, vectors, found = lot.column("node").to_numpy(), matrix(lot.column("packed")), []
        families = lot.column("family").to_numpy()
        for start, end in runs(lot.column("cell").to_numpy()):
            if end - start < 2:
                continue
            own, cosine = nodes[start:end], vectors[start:end] @ vectors[start:end].T
            cosine[families[start:end, None] == families[None, start:end]] = -2
            k = min(NEAREST, end - start - 1)
            near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
            found.append((np.repeat(own, k), own[near].ravel(), np.take_along_axis(cosine, near, 1).ravel()))
        a, b, cosine = (np.concatenate(c) for c in zip(*found, strict=True)) if found else ([], [], [])
        table = pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64()), "cosine": pa.array(cosine, pa.float64())})
        return table.filter(pa.array(np.asarray(cosine) > -1.5, pa.bool_()))

    lotted = members.select("node", "packed", "family", "cell", F.pmod(F.col("cell"), F.lit(lots)).alias("lot"))
    return lotted.groupBy("lot").applyInArrow(compare, "a long, b long, cosine double")


def keep_nearest(edges: DataFrame) -> DataFrame:
    order = Window.partitionBy("a").orderBy(F.desc("cosine"), "b")
    distinct = edges.groupBy("a", "b").agg(F.max("cosine").alias("cosine"))
    return distinct.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= NEAREST).drop("rank")


def start_graph(vectors: DataFrame, count: int, dimensions: int, draw: int = 0) -> DataFrame:
    """Neighbours within cells of vectors on the same side of some random hyperplanes."""
    planes = np.random.default_rng(5 + draw).standard_normal((TABLES, max(0, (count // CELL).bit_length() - 2), dimensions))

    def keyed(batches):
        for batch in batches:
            unit, n = matrix(batch.column("packed")), batch.num_rows
            for table in range(TABLES):
                sides = (unit @ planes[table].T > 0) @ (1 << np.arange(planes.shape[1]))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(np.full(n, draw * TABLES + table)), pa.array(sides.astype(np.int64))], [*batch.schema.names, "table", "side"]
                )

    sided = vectors.select("node", "label", "packed", "family").mapInArrow(
        keyed, "node long, label string, packed binary, family long, table long, side long"
    )
    return keep_nearest(nearest_in_groups(in_cells(sided, ["label", "table", "side"]), count * TABLES))


def introduce(graph: DataFrame, vectors: DataFrame, count: int, within: DataFrame | None = None) -> DataFrame:
    """One round: the neighbours of each node, in both directions, meet each other.

    ``within`` has neighbours of the same family, who are introduced as well.
    """
    pairs = graph.select("a", "b").union(within.select("a", "b")) if within else graph
    meetings = pairs.select(F.col("a").alias("host"), F.col("b").alias("node")).union(
        pairs.select(F.col("b").alias("host"), F.col("a").alias("node"))
    )
    meetings = meetings.union(vectors.select(F.col("node").alias("host"), "node")).distinct()
    members = in_cells(meetings.join(vectors.select("node", "packed", "family"), "node"), ["host"])
    return keep_nearest(graph.union(nearest_in_groups(members, count * 2 * NEAREST)))


def audit(graph: DataFrame, vectors: DataFrame, count: int, threshold: float) -> float:
    """The share of links, of some vectors against all, that the graph knows or needs no more.

    A node whose list is full of links counts as complete: it is enlarged later.  If few of the vectors
    have links, more are audited.
    """
    known = graph.where(F.col("cosine") >= threshold).groupBy("a").agg(F.count("*").alias("known"))
    for size in (AUDITED, 16 * AUDITED):
        true = true_links(vectors, count, threshold, size)
        reached = F.least(F.coalesce("known", F.lit(0)), F.lit(NEAREST)) / F.least("true", F.lit(NEAREST))
        recall, linked = true.join(known, "a", "left").agg(F.avg(reached), F.count("*")).first()
        if linked >= WITH_LINKS or size >= count:
            break
    return 1.0 if recall is None else recall


def true_links(vectors: DataFrame, count: int, threshold: float, size: int) -> DataFrame:
    """``(a, true)``: the number of links to other families of about ``size`` vectors, if they have any."""
    asked = vectors.where(F.pmod(F.xxhash64("node"), F.lit(count)) < size).select("node", "label", "packed", "family").toPandas()
    ids, labels, families = asked["node"].to_numpy(np.int64), asked["label"].to_numpy(), asked["family"].to_numpy()
    units = matrix(pa.chunked_array([pa.array(asked["packed"], pa.binary())])) if len(asked) else None

    def compare(batches):
        for piece in (batch.slice(i, 1000) for batch in batches for i in range(0, batch.num_rows, 1000)):
            if units is None:
                continue
            cosine = units @ matrix(piece.column("packed")).T
            others, own = piece.column("family").to_numpy(), np.array(piece.column("label").to_pylist(), object)
            i, j = np.nonzero(cosine >= threshold)
            i = i[(labels[i] == own[j]) & (families[i] != others[j])]
            yield pa.RecordBatch.from_arrays([pa.array(ids[i]), pa.array(np.ones(len(i), np.int64))], ["a", "n"])

    return vectors.mapInArrow(compare, "a long, n long").groupBy("a").agg(F.sum("n").alias("true"))


def search(vectors: DataFrame, count: int, dimensions: int, threshold: float, within: DataFrame | None = None) -> DataFrame:
    """The graph of neighbours of other families, refined until the audit is passed and links hardly grow."""
    spark, graph = vectors.sparkSession, None
    for step in range(MOST_ROUNDS):
        if step % ROUNDS == 0:
            start = start_graph(vectors, count, dimensions, step // ROUNDS)
            graph = materialize(keep_nearest(graph.union(start)) if graph else start, new_work_dir(spark, "graph"))
            links = graph.where(F.col("cosine") >= threshold).count()
        graph = materialize(introduce(graph, vectors, count, within), new_work_dir(spark, "graph"))
        before, links = links, graph.where(F.col("cosine") >= threshold).count()
        if links <= 1.01 * before and audit(graph, vectors, count, threshold) >= RECALL:
            return graph
    raise RuntimeError(f"after {MOST_ROUNDS} rounds the neighbour graph still lacks links of the audited vectors")


def merge_linked(groups: DataFrame, links: DataFrame, vectors: DataFrame, dimensions: int, threshold: float) -> DataFrame:
    """``groups (node, component)``, merged until no link is found between two of them.

    A link that ``links`` lacks is one of two vectors whose lists are full of nearer ones, so only those
    are searched, for neighbours outside their own component.
    """
    full = links.groupBy("a").count().where(F.col("count") >= NEAREST).select(F.col("a").alias("node"))
    while True:
        crowded = vectors.drop("family").join(full, "node").join(groups.withColumnRenamed("component", "family"), "node")
        crowded = materialize(crowded, new_work_dir(vectors.sparkSession, "crowded"))
        if crowded.groupBy("label").agg(F.min("family").alias("low"), F.max("family").alias("high")).where("low < high").isEmpty():
            return groups
        between = search(crowded, crowded.count(), dimensions, threshold, links).where(F.col("cosine") >= threshold)
        if between.isEmpty():
            return groups
        known = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
        groups = connected_components(known.union(between.select("a", "b")))


def count_links(members: DataFrame, threshold: float) -> DataFrame:
    """``(node, links)``: linked vectors, copies included, within each component, compared in blocks."""
    sizes = members.groupBy("component").agg(F.ceil(F.count("*") / CELL).alias("parts"))
    dealt = members.join(sizes, "component").withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")))
    columns = ["component", "node", "packed", "copies"]
    others = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    # Cell (i, j) compares the askers of part i with all of part j.
    askers = dealt.select(*columns, "part", others.alias("other"), F.lit(True).alias("asks"))
    asked = dealt.select(*columns, others.alias("part"), F.col("part").alias("other"), F.lit(False).alias("asks"))
    cells = askers.union(asked).withColumn("cell", F.xxhash64("component", "part", "other"))
    lots = members.count() // LOT_ROWS + 1

    def compare(lot: pa.Table) -> pa.Table:
        lot = lot.sort_by([("cell", "ascending"), ("asks", "ascending")])
        vectors, asks, copies = matrix(lot.column("packed")), lot.column("asks").to_numpy(), lot.column("copies").to_numpy()
        links = np.zeros(len(asks), np.int64)
        for start, end in runs(lot.column("cell").to_numpy()):
            cut = start + int((~asks[start:end]).sum())
            links[cut:end] = (vectors[cut:end] @ vectors[start:cut].T >= threshold) @ copies[start:cut]
        return pa.table({"node": lot.column("node").filter(pa.array(asks)), "links": pa.array(links[asks])})

    dealt_lots = cells.withColumn("lot", F.pmod(F.col("cell"), F.lit(lots)))
    return dealt_lots.groupBy("lot").applyInArrow(compare, "node long, links long").groupBy("node").agg(F.sum("links").alias("links"))


def embedding_duplicates(
    rows: DataFrame, threshold: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)``: links of cosine ``threshold`` or more within a label.

    ``n_links`` counts the other rows linked directly, ``component_id`` is the lowest id reached by
    links and ``kept`` marks the row that has it.  Rows with a null label or id, and vectors that are
    null, zero or hold null or non-finite numbers, link with nothing.  Vectors of different lengths are an error.
    Other columns are not read.
    """
    spark = rows.sparkSession
    usable = materialize(usable_vectors(rows, id_col, vector_col, label_col), new_work_dir(spark, "vectors"))
    sizes = usable.agg(F.min(F.length("packed")), F.max(F.length("packed"))).first()
    if sizes[0] != sizes[1]:
        raise ValueError(f"vectors have {sizes[0] // 8} to {sizes[1] // 8} numbers")
    vectors = usable.groupBy("label", "packed").agg(F.min("id").alias("node"), F.count("*").alias("copies"))
    vectors = materialize(vectors.withColumn("family", F.col("node")), new_work_dir(spark, "distinct"))
    count, ids = vectors.count(), rows.select(F.col(id_col).cast("long").alias("vec_id"))
    if not count:
        return ids.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    dimensions = len(vectors.first()["packed"]) // 8
    graph = search(vectors, count, dimensions, threshold)
    near = graph.where(F.col("cosine") >= threshold).select("a", "b")
    groups = merge_linked(connected_components(near), near, vectors, dimensions, threshold)
    linked = vectors.join(groups, "node")
    links = count_links(linked, threshold)
    # A vector's own copies are among its links, itself not.
    results = (
        vectors.join(groups, "node", "left")
        .join(links, "node", "left")
        .select("label", "packed", F.coalesce("component", "node").alias("component"), (F.coalesce("links", "copies") - 1).alias("links"))
    )
    by_id = usable.join(results, ["label", "packed"]).select(F.col("id").alias("vec_id"), "component", "links")
    component = F.coalesce("component", "vec_id")
    return ids.join(by_id, "vec_id", "left").select(
        "vec_id",
        F.coalesce("links", F.lit(0).cast("long")).alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )

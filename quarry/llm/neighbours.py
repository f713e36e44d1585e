"""Embedding near-duplicates on a robust-pruned flat graph.

Vectors go to the shards of their nearest centroids, so shards overlap.
Centroids keep a distance from each other, so a dense group shares one shard.
Each shard builds a graph whose edges are pruned to well spread directions; the
edges of a vector from all its shards are united.  A greedy search walks the
graph from the shard's medoid towards each vector and then expands through
everything in range.  In a dense group pruning leaves nearly all edges, so
shards of more than one block compare their vectors directly instead.  Links
are verified by exact cosine, and the whole is audited against brute force on a
bounded set of vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.links import in_cells, roots
from quarry.operators.components import components
from quarry.session import run_folder
from quarry.sources.tables import read_table

THRESHOLD = 0.95
SHARDS_PER_VECTOR = 3
SHARD_VECTORS = 512
BLOCK_VECTORS = 1_024
# Centroids are drawn from the vectors themselves, so many at most.
MAX_CENTROIDS = 4_096
AUDITED = 256
MIN_RECALL = 0.95
# Edges are dropped where a neighbour is nearer to the target by this factor.
ALPHA = 1.2
# Queries that expand together; their frontier is what the search holds in memory.
QUERIES_AT_ONCE = 64
# The search also walks through vectors this much out of range.
MARGIN = 0.05


def scaled_vectors(vectors: DataFrame) -> DataFrame:
    """``(vec_id, v)`` in double precision, divided by the largest component, so that squares neither overflow
    nor vanish.  Null, empty and zero vectors and those with null or non-finite components are left out."""
    doubles = vectors.where("vec_id is not null and embedding is not null").select(
        "vec_id", F.transform("embedding", lambda x: x.cast("double")).alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    peak = F.array_max(F.transform("v", lambda x: F.abs(x)))
    # Adding zero makes -0.0 and 0.0 the same value.
    return doubles.where(finite).withColumn("peak", peak).where("peak > 0").select(
        "vec_id", F.transform("v", lambda x: x / F.col("peak") + F.lit(0.0)).alias("v"))


def usable(vectors: DataFrame) -> DataFrame:
    """Distinct usable vectors: v, vec_id (the smallest of its copies), copies."""
    return scaled_vectors(vectors).groupBy("v").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))


def _matrix(column: pa.Array) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    x = np.asarray(column.flatten(), dtype=np.float64).reshape(len(column), -1)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def pruned_edges(unit: np.ndarray, alpha: float = ALPHA) -> tuple[np.ndarray, np.ndarray]:
    """Edges ``(from, to)`` of the robust-pruned graph over the rows of ``unit``.

    Each vector keeps its nearest one and drops all that are nearer to it by
    ``alpha``, then the nearest of the rest, and so on.
    """
    n = len(unit)
    distance = np.sqrt(np.maximum(2 - 2 * unit @ unit.T, 0))
    np.fill_diagonal(distance, np.inf)
    left, (sources, targets) = distance.copy(), ([], [])
    rows = np.arange(n)
    while len(rows):
        nearest = left[rows].argmin(axis=1)
        alive = left[rows, nearest] < np.inf
        rows, nearest = rows[alive], nearest[alive]
        sources.append(rows)
        targets.append(nearest)
        covered = alpha * distance[nearest] <= distance[rows]
        covered[np.arange(len(rows)), nearest] = True
        left[rows] = np.where(covered, np.inf, left[rows])
    return np.concatenate(sources), np.concatenate(targets)


def search(unit: np.ndarray, offsets: np.ndarray, edges: np.ndarray, threshold: float,
           margin: float = MARGIN) -> tuple[np.ndarray, np.ndarray]:
    """Pairs ``(query, found)`` at a cosine of ``threshold`` or more, every row being a query.

    ``edges[offsets[i]:offsets[i + 1]]`` are row i's neighbours.  All queries
    walk at once: greedily from the medoid to the nearest vector they can
    reach, then from there and from their own place outwards through all
    vectors in range.
    """
    n, degree = len(unit), np.diff(offsets)

    def neighbours(queries: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        count = degree[nodes]
        at = np.repeat(offsets[nodes] - np.cumsum(count) + count, count) + np.arange(count.sum())
        return np.repeat(queries, count), edges[at]

    def cosine(queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return np.concatenate([np.einsum("ij,ij->i", unit[queries[i:i + 65536]], unit[nodes[i:i + 65536]])
                               for i in range(0, len(queries), 65536)] or [np.zeros(0)])

    medoid = int((unit @ unit.mean(axis=0)).argmax())
    place, best, moving = np.full(n, medoid), unit @ unit[medoid], np.arange(n)
    while len(moving):
        q, to = neighbours(moving, place[moving])
        c = cosine(q, to)
        order = np.lexsort((-c, q))
        lead = np.ones(len(q), bool)
        lead[1:] = q[order][1:] != q[order][:-1]
        step = order[lead]
        step = step[c[step] > best[q[step]]]
        place[q[step]], best[q[step]] = to[step], c[step]
        moving = q[step]
    found = []
    for start in range(0, n, QUERIES_AT_ONCE):
        own = np.arange(start, min(n, start + QUERIES_AT_ONCE))
        seen = np.zeros(len(own) * n, bool)
        q, to = np.concatenate([own - start] * 2), np.concatenate([place[own], own])
        while len(q):
            new = np.zeros(len(own) * n, bool)
            new[q * n + to] = True
            new &= ~seen
            seen |= new
            q, to = np.divmod(np.flatnonzero(new), n)
            c = cosine(q + start, to)
            found.append(np.stack([q + start, to])[:, c >= threshold])
            near = c >= threshold - margin
            q, to = neighbours(q[near], to[near])
    q, to = np.concatenate(found, axis=1)
    return q[q != to], to[q != to]


def first_common(own: np.ndarray, p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """The smallest shard that vectors ``p`` and ``q`` share, given each vector's shards."""
    out = np.full(len(p), np.iinfo(np.int64).max)
    for column in own.T:
        shared = (own[q] == column[p][:, None]).any(axis=1)
        out = np.where(shared, np.minimum(out, column[p]), out)
    return out


def spread_centroids(vectors: DataFrame, threshold: float) -> np.ndarray:
    """Unit vectors drawn from ``vectors``, no two within twice the angle of ``threshold``.

    Whatever links with a centroid is then nearer to it than to any other.
    """
    wanted = max(1, min(MAX_CENTROIDS, vectors.count() * SHARDS_PER_VECTOR // SHARD_VECTORS))
    drawn = vectors.select("v").orderBy(F.xxhash64(F.lit("centroid"), "vec_id")).limit(wanted).collect()
    unit = np.array([r[0] for r in drawn], dtype=np.float64)
    unit /= np.sqrt((unit * unit).sum(axis=1, keepdims=True))
    apart = np.ones(len(unit), bool)
    for i in range(len(unit)):
        if apart[i]:
            apart[i + 1:] &= unit[i + 1:] @ unit[i] < 2 * threshold ** 2 - 1
    return unit[apart]


def shards(vectors: DataFrame, centroids: np.ndarray, per_vector: int) -> DataFrame:
    """Each vector once for each of its ``per_vector`` nearest centroids: adds shard and shards (all of them)."""
    shared = vectors.sparkSession.sparkContext.broadcast(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = _matrix(batch.column("v")) @ shared.value.T
            k = min(per_vector, near.shape[1])
            chosen = np.sort(np.argpartition(-near, k - 1, axis=1)[:, :k], axis=1).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(near) + 1) * k, pa.int32()), pa.array(chosen.ravel()))
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in ("vec_id", "copies", "v")], lists],
                                             ["vec_id", "copies", "v", "shards"])

    dealt = vectors.select("vec_id", "copies", "v").mapInArrow(
        assign, "vec_id bigint, copies bigint, v array<double>, shards array<int>")
    return dealt.withColumn("shard", F.explode("shards"))


def found_links(vectors: DataFrame, threshold: float, centroids: np.ndarray, per_vector: int | None,
                folder: str) -> DataFrame:
    """Links of distinct vectors: rows of vec_id, root (a linked vector or itself) and links (copies counted).

    Without ``per_vector`` all vectors share one shard and are compared directly.
    """
    spark = vectors.sparkSession
    dealt = shards(vectors, centroids, per_vector) if per_vector else shards(vectors, centroids[:1], 1)
    dealt.write.parquet(f"{folder}/shards")
    members = spark.read.parquet(f"{folder}/shards")
    sizes = members.groupBy("shard").agg(F.ceil(F.count("*") / BLOCK_VECTORS).cast("int").alias("blocks")).withColumn(
        "direct", (F.col("blocks") > 1) | F.lit(per_vector is None))
    cells = in_cells(members.join(sizes, "shard"), "vec_id", "blocks")

    def build(cell: pa.Table) -> pa.Table:
        ids = np.asarray(cell["vec_id"])
        a, b = pruned_edges(_matrix(cell["v"]))
        # Both ways, so that whatever is near can be reached.
        return pa.table({"vec_id": np.concatenate([ids[a], ids[b]]), "to": np.concatenate([ids[b], ids[a]])})

    (cells.where("not direct").groupBy("shard", "left", "right").applyInArrow(build, "vec_id bigint, to bigint")
     .groupBy("vec_id").agg(F.collect_set("to").alias("edges")).write.parquet(f"{folder}/graph"))
    graph = spark.read.parquet(f"{folder}/graph").withColumn("direct", F.lit(False))

    def walk(cell: pa.Table, order: np.ndarray, ids: np.ndarray, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        lists = cell["edges"].combine_chunks().take(pa.array(order))
        to = np.asarray(lists.flatten())
        owner = np.repeat(np.arange(len(ids)), [len(x) if x.is_valid else 0 for x in lists])
        place = np.minimum(np.searchsorted(ids, to), len(ids) - 1)
        here = ids[place] == to
        owner, place = owner[here], place[here]
        p, q = search(unit, np.searchsorted(owner, np.arange(len(ids) + 1)), place, threshold)
        return np.divmod(np.unique(np.minimum(p, q) * len(ids) + np.maximum(p, q)), len(ids))

    def link(cell: pa.Table) -> pa.Table:
        ids = np.asarray(cell["vec_id"])
        order = np.argsort(ids)
        ids, unit = ids[order], _matrix(cell["v"])[order]
        copies, block = np.asarray(cell["copies"])[order], np.asarray(cell["block"])[order]
        if cell["direct"][0].as_py():
            p, q = np.nonzero(np.triu(unit @ unit.T >= threshold, 1))
        else:
            p, q = walk(cell, order, ids, unit)
        # A pair that shares several shards counts in the first of them, and in one cell of it.
        if cell["left"][0] != cell["right"][0]:
            across = block[p] != block[q]
            p, q = p[across], q[across]
        own = np.array(cell["shards"].combine_chunks().take(pa.array(order)).to_pylist())
        counts = first_common(own, p, q) == cell["shard"][0].as_py()
        p, q = p[counts], q[counts]
        n = np.bincount(p, copies[q], len(ids)) + np.bincount(q, copies[p], len(ids))
        root, hit = roots(len(ids), p, q), n > 0
        return pa.table({"vec_id": ids[hit], "root": ids[root[hit]], "links": n[hit].astype(np.int64)})

    (cells.join(graph, ["vec_id", "direct"], "left").groupBy("shard", "left", "right")
     .applyInArrow(link, "vec_id bigint, root bigint, links bigint").write.parquet(f"{folder}/links"))
    return spark.read.parquet(f"{folder}/links")


def audit_recall(vectors: DataFrame, links: DataFrame, threshold: float, most: int = AUDITED) -> float | None:
    """Share of the true links of up to ``most`` vectors that were found (None if they have none).

    Half of the audited vectors are drawn from those with links, so that groups
    are audited however rare they are, and half from all.  They go to every
    task and are compared with all vectors.
    """
    spark = vectors.sparkSession
    linked = vectors.join(links.select("vec_id"), "vec_id", "left_semi")
    drawn = {r["vec_id"]: r["v"] for some, n in ((linked, most // 2), (vectors, most - most // 2))
             for r in some.select("vec_id", "v").orderBy(F.xxhash64(F.lit("audit"), "vec_id")).limit(n).collect()}
    ids = np.array(list(drawn), np.int64)
    units = np.array(list(drawn.values()), np.float64)
    shared = spark.sparkContext.broadcast((ids, units / np.sqrt((units * units).sum(axis=1, keepdims=True))))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, queries = shared.value
        for batch in batches:
            own, copies = np.asarray(batch.column("vec_id")), np.asarray(batch.column("copies"))
            near = (queries @ _matrix(batch.column("v")).T >= threshold) & (names[:, None] != own[None, :])
            yield pa.RecordBatch.from_pydict({"vec_id": pa.array(names), "links": pa.array(near @ copies, pa.int64())})

    true = vectors.select("vec_id", "copies", "v").mapInArrow(compare, "vec_id bigint, links bigint").groupBy(
        "vec_id").agg(F.sum("links").alias("true"))
    found = links.groupBy("vec_id").agg(F.sum("links").alias("found"))
    row = true.join(found, "vec_id", "left").agg(F.sum("true"), F.sum(F.coalesce("found", F.lit(0)))).first()
    return row[1] / row[0] if row[0] else None


def link_vectors(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id, kept, recall.

    ``n_links`` counts the other vectors at a cosine of ``threshold`` or more,
    equal vectors included; ``component_id`` is the smallest vec_id that links
    lead to.  Vectors that are null, zero or not finite link with nothing.
    ``recall`` is the audited share of true links found, null where the audit
    saw no true link.  Below 0.95 the search is repeated with twice and four
    times the overlap between shards, and at last all vectors are compared with
    each other.
    """
    spark = vectors.sparkSession
    folder = run_folder(spark, "neighbours")
    usable(vectors).write.parquet(f"{folder}/vectors")
    distinct = spark.read.parquet(f"{folder}/vectors")
    everyone = vectors.select("vec_id")
    if distinct.isEmpty():
        return everyone.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                               F.lit(True).alias("kept"), F.lit(None).cast("double").alias("recall"))
    centroids = spread_centroids(distinct, threshold)
    for overlap in (SHARDS_PER_VECTOR, 2 * SHARDS_PER_VECTOR, 4 * SHARDS_PER_VECTOR, None):
        links = found_links(distinct, threshold, centroids, overlap, f"{folder}/{overlap or 'all'}")
        recall = audit_recall(distinct, links, threshold)
        if recall is None or recall >= MIN_RECALL:
            break
    classes = components(links.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    about = distinct.join(links.groupBy("vec_id").agg(F.sum("links").alias("links")), "vec_id", "left").join(
        classes.withColumnRenamed("node", "vec_id"), "vec_id", "left").select(
        "v", F.col("vec_id").alias("first"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"))
    about.write.parquet(f"{folder}/classes")
    same = scaled_vectors(vectors).join(spark.read.parquet(f"{folder}/classes"), "v").select(
        "vec_id", "n_links", "component_id")
    return everyone.join(same, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
        "kept", F.col("component_id") == F.col("vec_id")).withColumn("recall", F.lit(recall).cast("double"))


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Link all embeddings at a cosine of 0.95 or more."""
    return link_vectors(read_table(spark, tables, "embeddings"))

"""Near-duplicate vectors, found with a forest of random-projection trees.

A tree halves the vectors again and again along random directions; vectors near
the cut go to both sides. Similar vectors end up in the same leaf of most trees,
so comparing within leaves of several trees finds nearly all similar pairs. The
upper levels of a tree are fitted to a bounded sample and deal the vectors out to
tasks; the rest of the tree is grown inside each task, from all of its vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxlake.llm.common import components, local_forest, read, stored, whole_groups

SIMILARITY = 0.9
TREES = 12
SPILL = 0.1
LEAF = 256
SAMPLE = 20_000
TASK_ROWS = 20_000
TILE = 2048

Cut = tuple[np.ndarray, float, float]


def cut(vectors: np.ndarray, rng: np.random.Generator, spill: float = SPILL) -> Cut:
    """A random direction with the band around the median that goes to both sides."""
    direction = rng.standard_normal(vectors.shape[1]).astype(np.float32)
    low, high = np.quantile(vectors @ direction, [0.5 - spill / 2, 0.5 + spill / 2])
    return direction, float(low), float(high)


def sides(vectors: np.ndarray, by: Cut) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers left and right of a cut; rows in its band are in both."""
    at = vectors @ by[0]
    return np.flatnonzero(at <= by[2]), np.flatnonzero(at >= by[1])


def grow(sample: np.ndarray, depth: int, rng: np.random.Generator) -> list[Cut]:
    """Cuts of the upper levels; those of node i are followed by nodes 2i + 1 and 2i + 2."""
    parts, cuts = [sample], []
    for i in range(2 ** depth - 1):
        rows = parts[i]
        cuts.append(cut(rows if len(rows) else sample, rng))
        parts += [rows[side] for side in sides(rows, cuts[-1])]
    return cuts


def route(vectors: np.ndarray, cuts: list[Cut]) -> Iterator[tuple[int, np.ndarray]]:
    """(leaf, row numbers) for the leaves below the cuts."""
    open_ = [(0, np.arange(len(vectors)))]
    while open_:
        node, rows = open_.pop()
        if node >= len(cuts):
            yield node, rows
        elif len(rows):
            open_ += [(2 * node + 1 + i, rows[side]) for i, side in enumerate(sides(vectors[rows], cuts[node]))]


def leaves(vectors: np.ndarray, rng: np.random.Generator, size: int = LEAF) -> Iterator[np.ndarray]:
    """Row numbers of the leaves of one tree over the vectors."""
    open_ = [np.arange(len(vectors))]
    while open_:
        rows = open_.pop()
        parts = sides(vectors[rows], cut(vectors[rows], rng)) if len(rows) > size else ()
        if not parts or max(map(len, parts)) > 0.9 * len(rows):
            yield rows  # small enough, or so alike that no cut divides it
        else:
            open_ += [rows[p] for p in parts]


def matrix(column: pa.ChunkedArray | pa.Array, kind: type) -> np.ndarray:
    """Rows of a list column as a matrix; all must have the same length."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length one in double precision, scaled first so that no square overflows."""
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(1, keepdims=True))


def similar(a: np.ndarray, b: np.ndarray, similarity: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of the pairs of unit vectors with at least that cosine, in blocks."""
    for at in range(0, len(a), 1024):
        x, y = np.nonzero(a[at:at + 1024] @ b.T >= similarity)
        yield x + at, y


def distinct_vectors(embeddings: DataFrame) -> DataFrame:
    """(node, vector, copies, least): one row per different vector that can be compared."""
    vector = F.col("vector")
    usable = (F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists(vector, lambda x: x != 0))
    rows = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    rows = rows.where("vec_id is not null").where(usable)
    return stored(rows.groupBy("vector").agg(F.count("*").alias("copies"), F.min("vec_id").alias("least"))
                  .withColumn("node", F.monotonically_increasing_id()), "embeddings")


def candidate_links(vectors: DataFrame, similarity: float, trees: int, seed: int) -> DataFrame:
    """Edges (a, b) that connect whatever the forest finds similar, without listing all pairs."""
    found = None
    for size, n in sorted(tuple(r) for r in vectors.groupBy(F.size("vector")).count().collect()):
        same = vectors.where(F.size("vector") == size)
        sample = same.orderBy(F.xxhash64("node")).limit(SAMPLE).select("vector").toArrow()
        points = unit(matrix(sample.column("vector"), np.float64)).astype(np.float32)
        depth = max(0, int(np.ceil(np.log2(max(1, min(n / TASK_ROWS, len(points) / 16))))))
        rng = np.random.default_rng(seed)
        forest = vectors.sparkSession.sparkContext.broadcast([grow(points, depth, rng) for _ in range(trees)])

        def deal(batches: Iterator[pa.RecordBatch], forest=forest) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not batch.num_rows:
                    continue
                points = unit(matrix(batch.column("vector"), np.float64))
                for tree, cuts in enumerate(forest.value):
                    for leaf, rows in route(points.astype(np.float32), cuts):
                        if len(rows):
                            take = batch.take(pa.array(rows))
                            bucket = pa.array(np.full(len(rows), tree << 32 | leaf))
                            yield pa.RecordBatch.from_arrays([bucket, *take.columns], names=["bucket", "node", "vector"])

        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for table in whole_groups(batches, least=1):
                bucket, node = table.column("bucket").to_numpy(), table.column("node").to_numpy()
                points = unit(matrix(table.column("vector"), np.float64))
                for start, end in zip(*_runs(bucket)):
                    part, ids = points[start:end], node[start:end]
                    for rows in leaves(part.astype(np.float32), np.random.default_rng([seed, int(bucket[start])])):
                        for x, y in similar(part[rows], part[rows], similarity):
                            a, b = local_forest(ids[rows[x]], ids[rows[y]])
                            if len(a):
                                yield pa.record_batch({"a": a, "b": b})

        part = (same.select("node", "vector").mapInArrow(deal, "bucket long, node long, vector array<double>")
                .repartition("bucket").sortWithinPartitions("bucket").mapInArrow(compare, "a long, b long"))
        found = part if found is None else found.union(part)
    return found if found is not None else vectors.sparkSession.createDataFrame([], "a long, b long")


def _runs(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    start = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
    return start, np.append(start[1:], len(key))


def count_links(members: DataFrame, similarity: float) -> DataFrame:
    """(node, n_links): similar vectors of each vector, all of which are in its group.

    A large group is compared in tiles of two blocks of its vectors, so no task
    holds it whole and no pair is written out.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "tile", 2 * TILE):
            tile, node, copies, right = (table.column(c).to_numpy(zero_copy_only=False)
                                         for c in ("tile", "node", "copies", "right"))
            points = unit(matrix(table.column("vector"), np.float64))
            for start, end in zip(*_runs(tile)):
                side = right[start:end]
                a, b = np.flatnonzero(~side) + start, np.flatnonzero(side) + start
                total = np.zeros(len(a), np.int64)
                for x, y in similar(points[a], points[b], similarity):
                    total += np.bincount(x, copies[b[y]] * (node[a[x]] != node[b[y]]), len(a)).astype(np.int64)
                yield pa.record_batch({"node": node[a], "n_links": total})

    sizes = stored(members.groupBy("root").agg(F.ceil(F.count("*") / TILE).cast("int").alias("blocks")), "embeddings")
    own = F.pmod(F.xxhash64("node"), "blocks").cast("int")
    others = F.sequence(F.lit(0), F.col("blocks") - 1)
    tiles = F.concat(F.transform(others, lambda j: F.struct(F.xxhash64("root", own, j).alias("tile"), F.lit(False).alias("right"))),
                     F.transform(others, lambda i: F.struct(F.xxhash64("root", i, own).alias("tile"), F.lit(True).alias("right"))))
    dealt = members.join(sizes, "root").select("node", "vector", "copies", F.explode(tiles).alias("t"))
    dealt = dealt.select("t.tile", "t.right", "node", "copies", "vector").repartition("tile").sortWithinPartitions("tile")
    return dealt.mapInArrow(count, "node long, n_links long").groupBy("node").agg(F.sum("n_links").alias("n_links"))


def link_vectors(embeddings: DataFrame, similarity: float = SIMILARITY, trees: int = TREES,
                 seed: int = 11) -> DataFrame:
    """One row per row of ``embeddings``: vec_id, n_links, component_id and kept.

    Vectors that are null, zero or hold null or non-finite numbers, vectors of
    different length, and rows without vec_id link with nothing. Equal vectors
    always link.
    """
    vectors = distinct_vectors(embeddings)
    joined = components(candidate_links(vectors, similarity, trees, seed), "embeddings")
    rooted = stored(vectors.join(joined, vectors.node == joined.node, "left")
                    .select(vectors.node, "vector", "copies", "least",
                            F.coalesce("component_id", vectors.node).alias("root")), "embeddings")
    first = rooted.groupBy("root").agg(F.min("least").alias("component_id"), F.count("*").alias("n"))
    first = stored(first, "embeddings")
    links = count_links(rooted.join(first.where("n > 1").select("root"), "root", "left_semi"), similarity)
    each = stored(rooted.join(first, "root").join(links, "node", "left").select(
        "vector", "component_id", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "embeddings")
    rows = embeddings.select("vec_id", F.when(F.col("vec_id").isNotNull(), F.col("embedding").cast("array<double>"))
                             .alias("vector"))
    component = F.coalesce("component_id", "vec_id")
    return rows.join(each, "vector", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings, whatever their labels."""
    return link_vectors(read(spark, folder, "embeddings"))

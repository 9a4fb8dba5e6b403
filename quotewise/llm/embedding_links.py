"""Near-duplicate embeddings by int8 tile products with proven error bounds.

All vectors are packed into tiles, and every tile meets every other one.  Inside
a pair of tiles the vectors, rounded to 8-bit integers, are multiplied as
matrices.  Each vector knows the length of what rounding took from it, which
bounds the error of every product; only pairs that may reach the threshold
within that bound are computed again in double precision, so no link is missed.

Where that is too much work, a caller may ask for a lower recall.  Vectors are
then dealt into cells by the signs of random projections, in as many tables as
the recall takes, and only tiles of one cell meet.

Equal vectors meet in one row first.  A tile pair returns link counts and a
spanning forest, never the pairs themselves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewise.llm.components import connected_components, merge_sets, saved
from quotewise.sources.tables import read_table

#: Cosine from which vectors link.
THRESHOLD = 0.9
#: Vectors in a tile, and in a cell on average.
TILE = 2048
#: Bytes of vectors in a packed tile, and in a partition of them; long vectors make smaller tiles.
TILE_BYTES, PART_BYTES = 8 << 20, 32 << 20
#: Chance that a pair right at the threshold shares a cell, where cells are asked for; closer pairs have a higher one.
RECALL = 0.995


def hash_tables(n_vectors: int, threshold: float = THRESHOLD, recall: float = RECALL) -> tuple[int, int]:
    """Sign bits of a cell, and tables needed for the recall; few vectors, or a recall of 1, need one cell only."""
    if recall >= 1:
        return 0, 1
    bits = max(0, math.ceil(math.log2(max(n_vectors, 1) / TILE)))
    shared = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, 1 if not bits else math.ceil(math.log(1 - recall) / math.log(1 - shared))


def _matrix(column: pa.ChunkedArray | pa.Array, kind=np.float64) -> np.ndarray:
    """The vectors of a column, which all have one length."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def _cells(batches: Iterator[pa.RecordBatch], bits: int, tables: int) -> Iterator[pa.RecordBatch]:
    """Add each vector's cell number in every table."""
    for batch in batches:
        sizes = batch.column("vector").value_lengths().to_numpy(zero_copy_only=False)
        cells = np.zeros((len(sizes), tables), np.int64)
        for size in np.unique(sizes) if bits else ():
            rows = np.flatnonzero(sizes == size)
            planes = np.random.default_rng(size).standard_normal((size, tables * bits))
            signs = _matrix(batch.column("vector").take(pa.array(rows))) @ planes > 0
            cells[rows] = signs.reshape(len(rows), tables, bits) @ (1 << np.arange(bits))
        listed = pa.ListArray.from_arrays(np.arange(0, cells.size + 1, tables, dtype=np.int32), cells.ravel())
        yield pa.RecordBatch.from_arrays([*batch.columns, listed], ["id", "copies", "vector", "cells"])


def possible_pairs(left: np.ndarray, right: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of unit vectors whose int8 product, with its error bound, may reach the threshold."""
    def rounded(unit):
        step = np.abs(unit).max(axis=1, keepdims=True) / 127
        whole = np.rint(unit / step)
        return whole.astype(np.int8), step, np.linalg.norm(unit - whole * step, axis=1, keepdims=True)

    (a, a_step, a_lost), (b, b_step, b_lost) = rounded(left), rounded(right)
    # |uv - u'v'| <= |u - u'| |v| + |u'| |v - v'|; the last term covers single precision.
    least = ((threshold - a_lost - b_lost.max() * (1 + a_lost) - 1e-5) / a_step).astype(np.float32)
    b_step = b_step.astype(np.float32).T
    found = np.empty((len(a), len(b)), bool)
    for k in range(0, len(a), 256):  # products of so few rows stay in the processor's cache
        part = a[k:k + 256]
        product = part[:, :1024].astype(np.float32) @ b[:, :1024].astype(np.float32).T
        for i in range(1024, a.shape[1], 1024):  # up to 1,040 products of int8 values sum exactly in single precision
            product += part[:, i:i + 1024].astype(np.float32) @ b[:, i:i + 1024].astype(np.float32).T
        product *= b_step
        np.greater_equal(product, least[k:k + 256], out=found[k:k + 256])
    return np.divmod(np.flatnonzero(found), len(b))


def _links(ids: np.ndarray, copies: np.ndarray, vectors: np.ndarray, left: np.ndarray, right: np.ndarray,
           threshold: float, met: np.ndarray) -> dict[str, np.ndarray]:
    """Per vector of two tiles, the vectors it links to and the root of its linked set.

    `left` and `right` are the positions of the tiles' vectors, the same ones for
    a tile with itself.  Pairs that agree in a column of `met` count elsewhere.
    """
    norms = np.linalg.norm(vectors, axis=1)
    unit = vectors / norms[:, None]
    links, parent = np.zeros(len(ids), np.int64), np.arange(len(ids))
    for i in range(0, len(left) if len(right) else 0, 1024):
        part = left[i:i + 1024]
        a, b = possible_pairs(unit[part], unit[right], threshold)
        a, b = part[a], right[b]
        if left is right:
            a, b = a[a < b], b[a < b]
        for k in range(0, len(a), 1 << 18):
            x, y = a[k:k + (1 << 18)], b[k:k + (1 << 18)]
            cosine = np.einsum("ij,ij->i", vectors[x], vectors[y]) / (norms[x] * norms[y])
            found = (cosine >= threshold) & ~(met[x] == met[y]).any(axis=1)
            x, y = x[found], y[found]
            links += np.bincount(x, copies[y], len(ids)).astype(np.int64)
            links += np.bincount(y, copies[x], len(ids)).astype(np.int64)
            parent = merge_sets(parent, x, y)
    linked = links > 0
    return {"id": ids[linked], "links": links[linked], "root": ids[parent[linked]]}


def _cell_links(key: tuple, rows: pa.Table, threshold: float) -> pa.Table:
    """Links between two tiles of a cell; a pair counts in the first table that brings it together."""
    table, low, high = (k.as_py() for k in key[-3:])
    ids, copies, tile = (rows.column(c).to_numpy() for c in ("id", "copies", "tile"))
    left = np.flatnonzero(tile == low)
    return pa.table(_links(ids, copies, _matrix(rows.column("vector")), left,
                           left if low == high else np.flatnonzero(tile == high), threshold,
                           _matrix(rows.column("cells"), np.int64)[:, :table]))


def _links_in_cells(distinct: DataFrame, threshold: float, recall: float) -> DataFrame:
    """Links between vectors that share a cell in some table."""
    bits, tables = hash_tables(distinct.count(), threshold, recall)
    kind = "id long, copies long, vector array<double>, cells array<long>"
    placed = distinct.mapInArrow(lambda b: _cells(b, bits, tables), kind).select(
        "*", F.size("vector").alias("length"), F.posexplode("cells").alias("table", "cell"))
    cell = ["length", "table", "cell"]
    sizes = placed.groupBy(*cell).agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
    tile, other = F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int"), F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    tiled = (placed.join(sizes, cell).withColumn("tile", tile).withColumn("other", other)
             .withColumn("low", F.least("tile", "other")).withColumn("high", F.greatest("tile", "other")))
    return tiled.groupBy("length", "cell", "table", "low", "high").applyInArrow(
        lambda key, rows: _cell_links(key, rows, threshold), "id long, links long, root long")


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tiles of vectors of one length, each in one row."""
    for batch in batches:
        sizes = batch.column("vector").value_lengths().to_numpy(zero_copy_only=False)
        for size in np.unique(sizes).tolist():
            rows, most = np.flatnonzero(sizes == size), max(1, min(TILE, TILE_BYTES // (8 * size)))
            for i in range(0, len(rows), most):
                tile = batch.take(pa.array(rows[i:i + most]))
                ids, copies = (pa.ListArray.from_arrays([0, len(tile)], tile.column(name)) for name in ("id", "copies"))
                yield pa.RecordBatch.from_pydict({"length": pa.array([size], pa.int32()), "ids": ids, "copies": copies,
                                                  "vectors": [_matrix(tile.column("vector")).tobytes()]})


def _tile_links(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    """Links between the two tiles of each row."""
    for batch in batches:
        for length, tile, ids, copies, vectors, other, *others in zip(*batch.columns):
            sides = [(ids, copies, vectors)] + ([others] if tile != other else [])
            ids, copies = (np.concatenate([side[k].values.to_numpy() for side in sides]) for k in (0, 1))
            vectors = np.concatenate([np.frombuffer(side[2].as_buffer()).reshape(-1, length.as_py()) for side in sides])
            left = np.arange(len(sides[0][0]))
            yield pa.RecordBatch.from_pydict(_links(
                ids, copies, vectors, left, left if tile == other else np.arange(len(left), len(ids)), threshold,
                np.empty((len(ids), 0))))


def _all_links(distinct: DataFrame, threshold: float) -> DataFrame:
    """Links between all vectors.

    Each task reads two partitions of packed tiles from the checkpoint folder, so
    nothing is copied for the comparison, however many tiles there are.
    """
    size = 8 * (distinct.agg(F.sum(F.size("vector"))).first()[0] or 0)
    parts = max(math.ceil(size / PART_BYTES), math.ceil(2 * math.sqrt(distinct.sparkSession.sparkContext.defaultParallelism)))
    tiles = saved(distinct.repartition(parts).mapInArrow(
        _packed, "length int, ids array<long>, copies array<long>, vectors binary").select(
        "length", F.monotonically_increasing_id().alias("tile"), "ids", "copies", "vectors"))
    others = tiles.toDF("other_length", "other", "other_ids", "other_copies", "other_vectors")
    pairs = tiles.join(others.hint("shuffle_replicate_nl"),
                       (F.col("length") == F.col("other_length")) & (F.col("tile") <= F.col("other")))
    return pairs.drop("other_length").mapInArrow(lambda b: _tile_links(b, threshold), "id long, links long, root long")


def linked_embeddings(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                      threshold: float = THRESHOLD, recall: float = 1) -> DataFrame:
    """Links of every vector to all others with a cosine of `threshold` or more.

    Returns `id`, `n_links` (vectors linked directly, equal ones included) and
    `component`, the smallest id reachable by links, itself included.  A vector
    that is null, empty or zero, or that holds a null or non-finite component,
    links with nothing; neither do vectors of different length.

    Every link is found, whatever the number of vectors, at a cost that grows with
    its square.  A lower `recall`, such as `RECALL`, is the chance that a pair
    right at the threshold is found; it costs less on very many vectors.
    """
    vector = F.transform(F.col(vector_col), lambda x: x.cast("double") + 0.0)
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(
        vector, lambda x: x != 0)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"),
                          F.when(F.coalesce(usable, F.lit(False)), vector).alias("vector"))
    distinct = saved(rows.filter("vector is not null").groupBy("vector")
                     .agg(F.min("id").alias("id"), F.count("*").alias("copies")).select("id", "copies", "vector"))
    found = saved(_all_links(distinct, threshold) if recall >= 1 else _links_in_cells(distinct, threshold, recall))
    roots = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    groups = (distinct.join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left").join(roots, "id", "left")
              .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "id").alias("component")))
    return rows.join(groups, "vector", "left").select(
        "id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "id").alias("component"))


def embedding_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link count and component of every stored embedding; `kept` marks one vector of each component."""
    found = linked_embeddings(read_table(spark, tables_dir, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"),
                        (F.col("id") == F.col("component")).alias("kept"))

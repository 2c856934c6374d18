"""Detect near-duplicate vectors by cosine similarity within spherical k-means cells.

Each vector is assigned to the *primary* cell of its nearest centroid and *replicated* to cells whose boundaries are
nearby. Of two similar vectors in different cells, at least one is within half their distance of the boundary, so it
is replicated to the other's cell and no pair is missed.

The work is partitioned into *tiles*. For each tile, a task buffers one block of a cell's primary vectors and streams
a slice of the cell's other vectors against it. The matrix products are reduced to link counts and a spanning forest;
the full edge list is never emitted. A typical cell fits in one tile, so its vectors are shuffled once. Oversized
cells are split into as many tiles as needed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.graph.components import connected_components
from feedloom.llm.arrays import (
    lengths_to_offsets,
    is_run_start,
    concat_ranges,
    spanning_forest_edges,
)
from feedloom.llm.frames import bounded_sample, share
from feedloom.operators.deltas import MAX_BROADCAST_KEYS
from feedloom.operators.skew import join_skewed, materialize_with_hot_keys
from feedloom.session import get_shuffle_partitions
from feedloom.sources.scratch import (
    materialize,
    materialize_with_metrics,
    releases_scratch,
)

MIN_COSINE = 0.98
CELL_SIZE = 512
BLOCK_SIZE = 1024
SAMPLE_ROWS_PER_CELL = 100
# Maximum centroid count times dimensions. Caps the collected and broadcast data at 64 MB.
MAX_CENTRE_VALUES = 1 << 23

_FITTING_ROUNDS = 4
_BLOCKS_PER_SLICE = 32
_PRODUCTS_PER_STEP = 1 << 21
# Dot products of unit vectors on this grid are exact in float64, so task retries assign the same cells on any machine.
_GRID = 2.0**-26
_ROUNDING_ALLOWANCE = 1e-7


@releases_scratch
def near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    cell_size: int = CELL_SIZE,
    block_size: int = BLOCK_SIZE,
    border_share: float = 1.0,
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and ``kept`` for each row of ``vec_id``, ``embedding`` and ``label``.

    Two rows are linked if they have the same label and dimension and their double-precision cosine similarity is at
    least ``min_cosine``. ``component_id`` is the minimum id in the connected component, and that row is marked
    ``kept``. A row has no links if its id or label is null, or if its vector is null, zero, or contains a null or
    non-finite value. Duplicate rows count as separate vectors that link to each other and get the same result.

    Cells target ``cell_size`` primary vectors of the most frequent label and are fitted on about
    ``SAMPLE_ROWS_PER_CELL`` vectors each. Neither the cells nor ``block_size`` affect the result, but more cells mean
    more replicas per vector. A ``border_share`` below 1 narrows the replication margin, which avoids most replicas
    but no longer guarantees full recall. In high dimensions, 0.4 still finds nearly every link.
    """
    df = vectors.select("vec_id", "label", F.col("embedding").alias("vector"))
    is_finite_nonzero = F.forall("vector", lambda x: F.abs(x) < math.inf) & F.exists(
        "vector", lambda x: x != 0
    )
    is_valid = F.isnotnull("vec_id") & F.isnotnull("label") & is_finite_nonzero
    content_hash = F.concat_ws(
        " ", *(F.hex(F.xxhash64(F.lit(seed), "label", "vector")) for seed in range(2))
    )
    df = df.withColumn("content", F.when(is_valid, content_hash))
    members, hot_hashes = materialize_with_hot_keys(
        df.select("vec_id", "content"), "content"
    )

    # Collapse identical vectors into one weighted node so that exact duplicates are compared only once.
    distinct = df.filter(F.isnotnull("content")).groupBy("content", "label", "vector")
    distinct = distinct.agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("least_id")
    )
    nodes, [total] = materialize_with_metrics(
        distinct.withColumn("node", F.monotonically_increasing_id()), F.count("*")
    )
    centroids = _fit_centroids(nodes, total, cell_size)
    margin = border_share * math.sqrt(max(2 - 2 * min_cosine, 0)) / 2
    matches = materialize(
        _compare_within_cells(
            _assign_cells(nodes, centroids, margin), min_cosine, block_size
        )
    )

    components = connected_components(
        matches.filter("node <> root").selectExpr("node AS source", "root AS target")
    )
    degrees = matches.groupBy("node").agg(F.sum("links").alias("links"))
    node_stats = nodes.join(degrees, "node", "left").join(components, "node", "left")
    node_stats, hot_components = materialize_with_hot_keys(
        node_stats.selectExpr(
            "content",
            "least_id",
            "copies - 1 + coalesce(links, 0) AS n_links",
            "coalesce(group, node) AS group",
        ),
        "group",
    )
    component_ids = node_stats.groupBy("group").agg(
        F.min("least_id").alias("component_id")
    )
    with_component_ids = join_skewed(
        node_stats, component_ids, "group", hot=hot_components
    )
    result = join_skewed(
        members, with_component_ids, "content", hot=hot_hashes
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
    )
    return result.withColumn("kept", F.expr("vec_id <=> component_id"))


def spherical_kmeans(
    points: DataFrame, total: int, count: int, num_iterations: int = _FITTING_ROUNDS
) -> np.ndarray:
    """Fit up to ``count`` unit centroids (cluster mean directions) to ``total`` rows with a non-zero ``vector``.

    Tasks sum their points by nearest centroid, and only those sums are collected. The centroids use the most common
    vector dimension and contain at most ``MAX_CENTRE_VALUES`` values in total.
    """
    dim = points.agg(F.mode(F.size("vector"), True)).first()[0]
    seeds = bounded_sample(
        points.select("vector"), total, max(min(count, MAX_CENTRE_VALUES // dim), 1)
    )
    centroids = _normalize_vectors(seeds.toArrow()["vector"].combine_chunks(), dim)
    for _ in range(num_iterations if len(centroids) > 1 else 0):
        sum_partition = partial(
            _sum_by_nearest_centroid, shared=share(points.sparkSession, centroids)
        )
        partial_sums = points.select("vector").mapInArrow(
            sum_partition, "place bigint, sum double"
        )
        totals = partial_sums.groupBy("place").agg(F.sum("sum").alias("sum")).toArrow()
        sums = np.zeros_like(centroids)
        sums.flat[totals["place"].to_numpy()] = totals["sum"].to_numpy()
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.divide(sums, norms, out=centroids.copy(), where=norms > 0)
    return centroids


def _sum_by_nearest_centroid(
    batches: Iterator[pa.RecordBatch], shared: Callable[[], np.ndarray]
) -> Iterator[pa.RecordBatch]:
    centroids = shared()
    sums = np.zeros_like(centroids)
    for vectors in (
        batch["vector"][rows]
        for batch in batches
        for rows in _iter_row_chunks(len(batch), len(centroids))
    ):
        unit_vectors = _normalize_vectors(vectors, centroids.shape[1])
        np.add.at(sums, (unit_vectors @ centroids.T).argmax(axis=1), unit_vectors)
    nonzero_indices = np.flatnonzero(sums)
    yield pa.record_batch({"place": nonzero_indices, "sum": sums.flat[nonzero_indices]})


def _fit_centroids(nodes: DataFrame, total: int, cell_size: int) -> np.ndarray:
    max_label_count = nodes.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    num_cells = math.ceil(max_label_count / cell_size)
    if num_cells <= 1:
        return np.ones((1, 1))
    sample = nodes.sample(
        min(num_cells * SAMPLE_ROWS_PER_CELL / total, 1.0), seed=0
    ).select("vector")
    sample, [sample_size] = materialize_with_metrics(sample, F.count("*"))
    return spherical_kmeans(sample, sample_size, num_cells)


def _assign_cells(nodes: DataFrame, centroids: np.ndarray, margin: float) -> DataFrame:
    get_centroids = share(nodes.sparkSession, _quantize(centroids))
    nearby_cells_udf = F.arrow_udf(
        lambda vectors: _find_nearby_cells(vectors, get_centroids(), margin),
        "array<int>",
    )
    # Mark the UDF nondeterministic so that the filter Spark infers from exploding the cells does not run it twice.
    return nodes.withColumn("cells", nearby_cells_udf.asNondeterministic()("vector"))


def _compare_within_cells(
    nodes: DataFrame, min_cosine: float, block_size: int
) -> DataFrame:
    """Compare vectors per cell, returning rows of ``node``, a partial ``links`` count and a connected ``root``."""
    assignments = nodes.select(
        "label",
        "node",
        "copies",
        "cells",
        "vector",
        F.posexplode("cells").alias("rank", "cell"),
    )
    assignments = assignments.withColumn("length", F.array_size("vector"))
    tile_keys = ["cell", "label", "length", "block", "slice"]
    tiles = _replicate_to_tiles(assignments, block_size).repartition(
        get_shuffle_partitions(nodes.sparkSession), *tile_keys
    )
    tiles = tiles.sortWithinPartitions(*tile_keys, "passing")
    tiles = tiles.select(
        F.xxhash64(*tile_keys).alias("tile"),
        "slice",
        "passing",
        "node",
        "copies",
        "cells",
        "vector",
    )
    return tiles.mapInArrow(
        partial(_compare_tiles, min_cosine=min_cosine),
        "node bigint, links bigint, root bigint",
    )


def _replicate_to_tiles(assignments: DataFrame, block_size: int) -> DataFrame:
    """Emit each vector once per ``block`` and ``slice`` in which it is buffered or streamed (``passing``).

    A primary vector is buffered in every slice of its own block and streamed against all earlier blocks. A replica
    from another cell is streamed against all blocks.
    """
    assignments = assignments.withColumn("crowd", F.xxhash64("cell", "label", "length"))
    tile_counts = assignments.groupBy("crowd").agg(
        F.ceil(F.count_if(F.col("rank") == 0) / block_size).alias("blocks"),
        F.ceil(F.count("*") / (block_size * _BLOCKS_PER_SLICE)).alias("slices"),
    )
    oversized_cells, [count] = materialize_with_metrics(
        tile_counts.filter("blocks > 1 OR slices > 1"), F.count("*")
    )
    if count <= MAX_BROADCAST_KEYS:
        with_tile_counts = assignments.join(
            F.broadcast(oversized_cells), "crowd", "left"
        )
    else:
        with_tile_counts = join_skewed(assignments, oversized_cells, "crowd")

    num_blocks, num_slices = (
        F.coalesce(name, F.lit(1)) for name in ("blocks", "slices")
    )
    own_block = F.when(
        F.col("rank") == 0, F.pmod(F.xxhash64("node"), num_blocks)
    ).otherwise(num_blocks)
    own_slice = F.pmod(F.xxhash64("node", "cell"), num_slices)
    target_slices = F.when(F.col("passing"), F.array(own_slice)).otherwise(
        F.sequence(F.lit(0), num_slices - 1)
    )
    return (
        with_tile_counts.filter(num_blocks > 0)
        .withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.least(own_block, num_blocks - 1)))
        )
        .withColumn("passing", F.col("block") < own_block)
        .withColumn("slice", F.explode(target_slices))
    )


def _find_nearby_cells(
    vectors: pa.ListArray, centroids: np.ndarray, margin: float
) -> pa.Array:
    """Return each vector's primary cell, then the cells whose boundary with it is within ``margin`` of the vector."""
    chunks = []
    tolerance = _ROUNDING_ALLOWANCE * math.sqrt(centroids.shape[1])
    for rows in _iter_row_chunks(len(vectors), len(centroids)):
        cosines = (
            _quantize(_normalize_vectors(vectors[rows], centroids.shape[1]))
            @ centroids.T
        )
        primary_cells = cosines.argmax(axis=1)
        centroid_distances = np.sqrt(
            np.maximum(2 - 2 * centroids[primary_cells] @ centroids.T, 0) + tolerance
        )
        is_near = (
            cosines.max(axis=1, keepdims=True) - cosines
            <= margin * centroid_distances + tolerance
        )
        is_near[np.arange(len(primary_cells)), primary_cells] = False
        num_replicas = is_near.sum(axis=1)
        cells = np.insert(
            np.nonzero(is_near)[1], lengths_to_offsets(num_replicas)[:-1], primary_cells
        )
        chunks.append(
            pa.ListArray.from_arrays(
                lengths_to_offsets(num_replicas + 1).astype(np.int32),
                cells.astype(np.int32),
            )
        )
    return pa.concat_arrays(chunks)


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], min_cosine: float
) -> Iterator[pa.RecordBatch]:
    """Compare rows sorted by tile, buffered rows first. Each block is self-joined only in its first slice."""
    for _, tile in groupby(
        _split_batches_by_tile(batches), lambda run: run["tile"][0].as_py()
    ):
        buffered = None
        for is_streamed, runs in groupby(tile, lambda run: run["passing"][0].as_py()):
            if not is_streamed:
                primary_rows = pa.concat_batches(list(runs))
                buffered = _VectorBlock(primary_rows)
                if primary_rows["slice"][0].as_py() == 0:
                    yield from _compare_blocks(buffered, primary_rows, min_cosine)
            elif buffered:
                for run in runs:
                    yield from _compare_blocks(buffered, run, min_cosine)


def _split_batches_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split the batches wherever ``tile`` or ``passing`` changes."""
    for batch in batches:
        new_tile, new_side = (
            is_run_start(batch[name].to_numpy(zero_copy_only=False))
            for name in ("tile", "passing")
        )
        boundaries = np.flatnonzero(new_tile | new_side).tolist()
        yield from (
            batch[start:end] for start, end in pairwise([*boundaries, len(batch)])
        )


def _compare_blocks(
    left: _VectorBlock, right_batch: pa.RecordBatch, min_cosine: float
) -> Iterator[pa.RecordBatch]:
    for right in (
        _VectorBlock(right_batch[rows])
        for rows in _iter_row_chunks(len(right_batch), len(left.nodes))
    ):
        src, dst = np.nonzero(
            (left.units @ right.units.T >= min_cosine) & left.counts_pairs_with(right)
        )
        if not len(src):
            continue
        nodes = np.concatenate([left.nodes, right.nodes])
        copies = np.concatenate([left.copies, right.copies])
        dst = dst + len(left.nodes)
        link_counts = np.zeros(len(nodes), np.int64)
        roots = nodes.copy()
        np.add.at(link_counts, src, copies[dst])
        np.add.at(link_counts, dst, copies[src])
        child_indices, root_indices = spanning_forest_edges(src, dst, len(nodes))
        roots[child_indices] = nodes[root_indices]
        yield pa.record_batch(
            {"node": nodes, "links": link_counts, "root": roots}
        ).filter(link_counts > 0)


class _VectorBlock:
    """Vectors from one tile that are either all buffered or all streamed."""

    def __init__(self, members: pa.RecordBatch):
        self.nodes = members["node"].to_numpy()
        self.copies = members["copies"].to_numpy()
        self.passing = members["passing"][0].as_py()
        self.units = _normalize_vectors(members["vector"], len(members["vector"][0]))
        counts = members["cells"].value_lengths().to_numpy()
        self._cells = members["cells"].flatten().to_numpy()
        self._owners = np.repeat(np.arange(len(counts)), counts)
        self.homes = self._cells[lengths_to_offsets(counts)[:-1]]

    def counts_pairs_with(self, other: _VectorBlock) -> np.ndarray:
        """Return a mask of the pairs between this buffered block and ``other`` to count, avoiding double counting."""
        if not other.passing:
            return self.nodes[:, None] < other.nodes
        # Vectors replicated to each other's cells are compared in both. Count the pair in the lower-numbered cell.
        other_cells, cell_indices = np.unique(other.homes, return_inverse=True)
        counted_elsewhere = np.isin(self._cells, other_cells) & (
            self._cells < self.homes[0]
        )
        mask = np.ones((len(self.nodes), len(other_cells)), bool)
        mask[
            self._owners[counted_elsewhere],
            np.searchsorted(other_cells, self._cells[counted_elsewhere]),
        ] = False
        return mask[:, cell_indices]


def _quantize(unit_vectors: np.ndarray) -> np.ndarray:
    return np.rint(unit_vectors / _GRID) * _GRID


def _normalize_vectors(vectors: pa.ListArray, dim: int) -> np.ndarray:
    """L2-normalize non-zero vectors, then truncate or zero-pad them to ``dim`` dimensions."""
    values = vectors.flatten().to_numpy().astype(np.float64)
    lengths = vectors.value_lengths().to_numpy()
    starts = lengths_to_offsets(lengths)[:-1]
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    values = np.ldexp(
        values,
        -np.repeat(np.frexp(np.maximum.reduceat(np.abs(values), starts))[1], lengths),
    )
    values /= np.repeat(np.sqrt(np.add.reduceat(values**2, starts)), lengths)
    matrix = np.zeros((len(lengths), dim))
    clipped_lengths = np.minimum(lengths, dim)
    matrix[np.arange(dim) < clipped_lengths[:, None]] = values[
        concat_ranges(starts, clipped_lengths)
    ]
    return matrix


def _iter_row_chunks(rows: int, columns: int) -> Iterator[slice]:
    step = max(_PRODUCTS_PER_STEP // columns, 1)
    return (slice(start, start + step) for start in range(0, rows, step))

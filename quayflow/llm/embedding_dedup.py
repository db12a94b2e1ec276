"""Near-duplicate detection for embeddings, using an exact range join on the unit sphere.

A cosine threshold is equivalent to a Euclidean radius between unit vectors. Each vector is assigned
to the cell of its nearest pivot (its home cell) and replicated to the other cells that the triangle
inequality cannot rule out. Each cell then joins its home vectors (the build side, ``resident`` in
column names) with its home vectors and replicas (the probe side, ``guest`` in column names).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayflow.llm.arrays import lengths_to_offsets
from quayflow.llm.classes import assign_component_ids
from quayflow.llm.vectors import is_finite, to_padded_matrix
from quayflow.operators.components import label_components
from quayflow.operators.skew import skew_aware_lookup
from quayflow.scratch import materialize

MIN_COSINE = 0.95

# Pivots are broadcast, so their number is capped. Oversized cells are joined in tiles.
_MAX_PIVOTS = 4_096
_ROWS_PER_BLOCK = 512
_TOLERANCE = 1e-6


def group_similar_vectors(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    *,
    vectors_per_cell: int = 4_096,
    vectors_per_tile: int = 16_384,
) -> DataFrame:
    """Cluster near-duplicate vectors by cosine similarity.

    Returns ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row. Two rows match if
    their cosine similarity, computed in doubles, is at least ``min_cosine``; no match is missed.
    ``component_id`` is the smallest ``vec_id`` in the connected component, and that row is kept.
    Identical vectors are deduplicated before the join, and tasks return counts and a spanning
    forest instead of pairs, so large duplicate groups stay cheap. Each task gets about
    ``vectors_per_tile`` vectors per join side.

    Vectors that are null, empty, zero, or contain a null or non-finite component match nothing.
    Shorter vectors are zero-padded. Duplicate rows are preserved and match each other. A row with a
    null ``vec_id`` is matched normally but is never kept.
    """
    vector = F.col("embedding").cast("array<double>")
    is_valid = is_finite(vector) & F.exists(vector, lambda component: component != 0)
    node = F.when(is_valid, F.unhex(F.md5(F.col("embedding").cast("string"))))
    keyed_df = vectors.select("vec_id", "embedding", node.alias("node"))
    nodes = materialize(
        keyed_df.dropna(subset="node")
        .groupBy("node")
        .agg(
            F.first("embedding").alias("embedding"),
            F.count("*").alias("copies"),
            F.min("vec_id").alias("first_id"),
        )
    )
    matches = materialize(
        _range_join(nodes, min_cosine, vectors_per_cell, vectors_per_tile)
    )
    edges = (
        matches.filter(F.col("node") != F.col("root"))
        .select("node", "root")
        .toDF("src", "dst")
    )
    counts = matches.groupBy("node").agg(F.sum("partners").alias("partners"))
    components = assign_component_ids(
        nodes.drop("embedding").join(counts, "node", "left"), edges
    )

    valid_df = skew_aware_lookup(
        keyed_df.dropna(subset="node").drop("embedding"), components, ["node"]
    )
    invalid_df = keyed_df.filter(F.isnull("node")).select(
        "vec_id", F.col("vec_id").alias("component_id")
    )
    return valid_df.unionByName(invalid_df, allowMissingColumns=True).select(
        "vec_id",
        (F.zeroifnull("partners") + F.zeroifnull(F.col("copies") - 1)).alias("n_links"),
        "component_id",
        (F.col("vec_id") == F.col("component_id")).eqNullSafe(True).alias("kept"),
    )


def _range_join(
    nodes: DataFrame, min_cosine: float, cell_size: int, tile_size: int
) -> DataFrame:
    """Return each matched ``node`` per tile, with its match count and component ``root``."""
    count, dim = nodes.agg(
        F.count("*"), F.zeroifnull(F.max(F.size("embedding")))
    ).first()
    pivots_df = nodes.orderBy("node").limit(
        min(math.ceil(count / cell_size), _MAX_PIVOTS)
    )
    pivots = _normalize_vectors(pivots_df.toArrow()["embedding"], dim)
    pivots_bc = nodes.sparkSession.sparkContext.broadcast(pivots)
    radius = math.sqrt(max(2 - 2 * min_cosine, 0))

    @F.arrow_udf("array<int>")
    def find_cells(embeddings: pa.Array) -> pa.Array:
        points = _normalize_vectors(embeddings, dim)
        blocks = np.array_split(points, len(points) // _ROWS_PER_BLOCK + 1)
        return pa.concat_arrays(
            [assign_cells(block, pivots_bc.value, radius) for block in blocks]
        )

    def join_tile(build_side: pa.Table, probe_side: pa.Table) -> pa.Table:
        return _join_tile(build_side, probe_side, min_cosine, dim)

    assigned_df = materialize(
        nodes.drop("first_id").withColumn("cells", find_cells("embedding"))
    )
    build_df, probe_df = _build_tiles(assigned_df, tile_size)
    tile_keys = ["cell", "resident_part", "guest_part"]
    tiles = build_df.groupBy(*tile_keys).cogroup(probe_df.groupBy(*tile_keys))
    return tiles.applyInArrow(join_tile, "node binary, partners long, root binary")


def assign_cells(points: np.ndarray, pivots: np.ndarray, radius: float) -> pa.ListArray:
    """Return each unit vector's home cell, followed by the cells it must be replicated to.

    A match in the cell of pivot p is no closer to the home pivot than to p. By the triangle
    inequality, the vector is then at most two radii farther from p than from its home pivot, and
    within one radius of their bisecting plane. Each pair of cells replicates in one direction only.
    """
    cosines = points @ pivots.T
    home_cells = cosines.argmax(axis=1)
    distances = _cosine_to_euclidean(cosines)
    is_candidate = (
        distances - distances.min(axis=1, keepdims=True) <= 2 * radius + _TOLERANCE
    )
    cosine_gap = cosines.max(axis=1, keepdims=True) - cosines
    is_candidate &= (
        cosine_gap
        <= radius * _cosine_to_euclidean(pivots[home_cells] @ pivots.T) + _TOLERANCE
    )
    index_diff = np.arange(len(pivots)) - home_cells[:, None]
    is_candidate &= (index_diff != 0) & ((index_diff > 0) == (index_diff % 2 == 0))
    replica_counts = is_candidate.sum(axis=1)
    cells = np.insert(
        is_candidate.nonzero()[1], lengths_to_offsets(replica_counts)[:-1], home_cells
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets(replica_counts + 1), cells.astype(np.int32)
    )


def _cosine_to_euclidean(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def _build_tiles(assigned_df: DataFrame, tile_size: int) -> tuple[DataFrame, DataFrame]:
    """Salt and replicate each cell's build and probe sides, giving one tile per pair of salts."""
    probe_df = assigned_df.select(
        "*", F.posexplode("cells").alias("place", "cell")
    ).drop("cells")
    is_home = F.col("place") == 0
    salt_counts = probe_df.groupBy("cell").agg(
        F.ceil(F.count_if(is_home) / tile_size).alias("resident_parts"),
        F.ceil(F.count("*") / tile_size).alias("guest_parts"),
    )
    probe_df = probe_df.join(
        F.broadcast(salt_counts.filter(F.col("resident_parts") > 0)), "cell"
    )

    def add_salts(df: DataFrame, salt_col: str, other_col: str) -> DataFrame:
        salt = F.pmod(F.xxhash64("node"), F.col(f"{salt_col}s")).alias(salt_col)
        other_salts = F.explode(
            F.sequence(F.lit(0).cast("long"), F.col(f"{other_col}s") - 1)
        ).alias(other_col)
        # Re-alias the columns to avoid ambiguous references, as both sides share the same lineage.
        columns = [
            F.col(name).alias(name) for name in ("cell", "node", "embedding", "copies")
        ]
        return df.select(*columns, is_home.alias("is_home"), salt, other_salts)

    build_df = add_salts(probe_df.filter(is_home), "resident_part", "guest_part")
    return build_df, add_salts(probe_df, "guest_part", "resident_part")


def _join_tile(
    build_side: pa.Table, probe_side: pa.Table, min_cosine: float, dim: int
) -> pa.Table:
    all_nodes = pa.chunked_array(
        build_side["node"].chunks + probe_side["node"].chunks, pa.binary()
    )
    nodes = all_nodes.combine_chunks().dictionary_encode()
    build_nodes, probe_nodes = np.split(nodes.indices.to_numpy(), [len(build_side)])
    # Two home vectors are compared twice, once in each direction; a replica and a home vector once.
    replica_copies = probe_side["copies"].to_numpy() * ~probe_side["is_home"].to_numpy()
    build_copies = build_side["copies"].to_numpy()

    n_nodes = len(nodes.dictionary)
    match_counts = np.zeros(n_nodes, np.int64)
    roots = np.arange(n_nodes)
    for probe_idx, build_idx, is_match in _iter_similar_blocks(
        probe_side, build_side, min_cosine, dim
    ):
        rows = probe_nodes[probe_idx]
        columns = build_nodes[build_idx]
        is_match &= rows[:, None] != columns
        match_counts[rows] += is_match @ build_copies[build_idx]
        match_counts[columns] += np.einsum(
            "g,gr->r", replica_copies[probe_idx], is_match
        )
        # Skip edges between already connected nodes; in a dense cluster that is almost all of them.
        row, column = np.nonzero(is_match & (roots[rows, None] != roots[columns]))
        roots = label_components(n_nodes, roots[rows[row]], roots[columns[column]])[
            roots
        ]
    matched_idx = np.flatnonzero((match_counts > 0) | (roots != np.arange(n_nodes)))
    return pa.table(
        {
            "node": nodes.dictionary.take(matched_idx),
            "partners": match_counts[matched_idx],
            "root": nodes.dictionary.take(roots[matched_idx]),
        }
    )


def _iter_similar_blocks(
    probe_side: pa.Table, build_side: pa.Table, min_cosine: float, dim: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield matching probe indices, build indices and their match mask, in size-bounded blocks."""
    left, right = (
        _normalize_vectors(side["embedding"], dim) for side in (probe_side, build_side)
    )
    step = max(2**20 // max(len(right), 1), 1)
    for start in range(0, len(left), step):
        is_match = left[start : start + step] @ right.T >= min_cosine
        probe_idx, build_idx = (np.flatnonzero(is_match.any(axis)) for axis in (1, 0))
        if len(probe_idx):
            yield start + probe_idx, build_idx, is_match[probe_idx].take(
                build_idx, axis=1
            )


def _normalize_vectors(embeddings: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """L2-normalize embeddings, first scaling by a power of two to avoid overflow when squaring."""
    points = to_padded_matrix(embeddings, dim)
    points = np.ldexp(
        points, -np.frexp(np.abs(points).max(axis=1, initial=0, keepdims=True))[1]
    )
    return points / np.linalg.norm(points, axis=1, keepdims=True)

"""Near-duplicate detection for embeddings, based on Abbas et al., "SemDeDup" (2023).

Spherical k-means partitions the vectors into cells, and large cells are split into blocks. Each pair of blocks is
compared by matrix multiplication unless their centroids and radii rule out a match, so no match is lost at a cell
boundary. Identical vectors are deduplicated first, and tasks return link counts and a spanning forest instead of
all matching pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.llm.frames import hash_fraction, stored
from millwright.llm.groups import find_connected_components, find_component_roots
from millwright.operators.joins import join_aggregate

COSINE_THRESHOLD = 0.9

_KMEANS_ITERATIONS = 5
_SAMPLE_ROWS_PER_CELL = 16
_PRODUCTS_PER_STEP = 2**22
# In radians; well above the floating-point error in a sum of angles.
_ANGLE_TOLERANCE = 1e-5


@dataclass(frozen=True)
class IndexConfig:
    """Index settings that affect the cost of the search but not its result.

    Centroids are fitted on a sample of at most ``max_sample_values`` vector components, 64 MB by default.
    ``block_rows`` limits the number of vectors on each side of a matrix multiplication.
    """

    max_sample_values: int = 2**24
    block_rows: int = 1024


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    cells: IndexConfig = IndexConfig(),
) -> DataFrame:
    """Link rows whose ``embedding``s have a cosine similarity of at least ``threshold``, in double precision.

    Returns one row per input row: ``vec_id``, ``n_links`` (the number of other rows linked directly),
    ``component_id`` (the smallest ID in the connected component) and ``kept`` (whether that is the row's own ID).

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked, nor are vectors of
    different dimensions. Rows with null or duplicate IDs are compared as usual, but ``component_id`` is null only if
    every ID in the component is null. Other columns are ignored, and empty input produces an empty result.
    """
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(
        vector, lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    valid_vector = F.when(
        is_finite & F.exists(vector, lambda value: value != 0), vector
    )
    df = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), valid_vector.alias("vector")
    )
    digest = F.struct(
        F.xxhash64("vector").alias("low"), F.xxhash64(F.lit(1), "vector").alias("high")
    )
    df = df.withColumn("digest", digest)

    grouped_by_vector = df.filter(F.isnotnull("vector")).groupBy("digest", "vector")
    distinct_vectors = grouped_by_vector.agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("first_id")
    )
    nodes = stored(
        distinct_vectors.withColumn("node", F.monotonically_increasing_id()), "vectors"
    )

    blocks = stored(
        _build_blocks(_assign_cells(nodes, cells), cells.block_rows), "blocks"
    )
    matches = stored(_compare_blocks(blocks, threshold), "found")
    link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
    roots = find_connected_components(matches.select("node", "root"))
    with_roots = (
        nodes.drop("vector")
        .join(link_counts, "node", "left")
        .join(roots, "node", "left")
    )
    with_roots = with_roots.withColumn("root", F.coalesce("root", "node"))
    with_component_ids = join_aggregate(
        with_roots,
        with_roots.groupBy("root").agg(F.min("first_id").alias("component_id")),
        "root",
    )
    per_vector = with_component_ids.select(
        "digest",
        "component_id",
        (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links"),
    )

    component_id = F.coalesce("component_id", "vec_id")
    return df.join(per_vector, "digest", "left").select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def spherical_kmeans(points: np.ndarray, num_clusters: int) -> np.ndarray:
    """Fit ``num_clusters`` unit centroids to randomly ordered unit vectors. Empty clusters keep their centroid."""
    centroids = points[:num_clusters].copy()
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, _find_nearest_centroids(points, centroids), points)
        update_mask = sums.any(axis=1)
        centroids[update_mask] = _l2_normalize(sums[update_mask])
    return centroids


def _assign_cells(nodes: DataFrame, cells: IndexConfig) -> DataFrame:
    """Assign each distinct vector to the ``cell`` with the nearest centroid."""
    num_vectors, max_dim = nodes.agg(
        F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))
    ).first()
    target_cells = math.ceil(num_vectors / cells.block_rows)
    sample_size = max(
        1, min(target_cells * _SAMPLE_ROWS_PER_CELL, cells.max_sample_values // max_dim)
    )
    sample_key = hash_fraction("digest")
    sample = (
        nodes.filter(sample_key * num_vectors < 2 * sample_size + 20)
        .orderBy(sample_key)
        .limit(sample_size)
        .select("vector")
        .toArrow()
    )
    points = _l2_normalize(
        _to_padded_matrix(sample["vector"].combine_chunks(), max_dim)
    ).astype(np.float32)
    centroids = (
        spherical_kmeans(points, max(1, len(points) // _SAMPLE_ROWS_PER_CELL))
        if num_vectors
        else points
    )

    def add_cell_column(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            nearest = _find_nearest_centroids(
                _l2_normalize(_to_padded_matrix(batch["vector"], max_dim)).astype(
                    np.float32
                ),
                centroids,
            )
            yield batch.append_column("cell", pa.array(nearest, pa.int32()))

    schema = "node long, copies long, vector array<double>, cell int"
    return stored(
        nodes.select("node", "copies", "vector").mapInArrow(add_cell_column, schema),
        "cells",
    )


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    chunk_size = max(1, _PRODUCTS_PER_STEP // len(centroids))
    nearest = np.empty(len(points), np.int64)
    for start in range(0, len(points), chunk_size):
        nearest[start : start + chunk_size] = (
            points[start : start + chunk_size] @ centroids.T
        ).argmax(axis=1)
    return nearest


def _to_padded_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padded to ``dim`` columns."""
    matrix = np.zeros((len(vectors), dim))
    matrix[np.arange(dim) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    """Scale rows to unit length. Prescaling by a power of two is exact and prevents overflow and underflow."""
    scaled = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _build_blocks(assignments: DataFrame, block_rows: int) -> DataFrame:
    """Return one row per block with its packed ``members``, centroid (``centre``) and bounding angular ``radius``."""

    def pack_block(table: pa.Table) -> pa.Table:
        node_ids, copy_counts = (table[name].to_numpy() for name in ("node", "copies"))
        unit_vectors = _l2_normalize(
            _to_padded_matrix(
                table["vector"].combine_chunks(), table["width"][0].as_py()
            )
        )
        vector_sum = unit_vectors.sum(axis=0, keepdims=True)
        centroid = _l2_normalize(vector_sum)[0] if vector_sum.any() else unit_vectors[0]
        radius = np.arccos(np.clip((unit_vectors @ centroid).min(), -1, 1))
        members = {
            "node": node_ids.tobytes(),
            "copies": copy_counts.tobytes(),
            "units": unit_vectors.tobytes(),
        }
        packed = pa.array([members], pa.struct(dict.fromkeys(members, pa.binary())))
        return pa.table(
            {
                "block": [node_ids.min()],
                "centre": [centroid],
                "radius": [radius],
                "members": packed,
            }
        )

    partition_counts = assignments.groupBy("cell").agg(
        F.ceil(F.count("*") / block_rows).alias("parts")
    )
    # Safe to broadcast: the sample size limit also bounds the number of cells.
    with_counts = assignments.join(F.broadcast(partition_counts), "cell")
    salted = with_counts.withColumns(
        {"part": F.pmod(F.xxhash64("node"), "parts"), "width": F.size("vector")}
    )
    members_schema = "struct<node: binary, copies: binary, units: binary>"
    schema = (
        f"block long, centre array<double>, radius double, members {members_schema}"
    )
    return salted.groupBy("cell", "width", "part").applyInArrow(pack_block, schema)


def _unpack_members(
    members: pa.StructScalar,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    node_ids, copy_counts = (
        np.frombuffer(members[name].as_buffer(), np.int64)
        for name in ("node", "copies")
    )
    return (
        node_ids,
        copy_counts,
        np.frombuffer(members["units"].as_buffer(), np.float64).reshape(
            len(node_ids), -1
        ),
    )


def _compare_blocks(blocks: DataFrame, threshold: float) -> DataFrame:
    """Return each linked ``node`` with its ``links`` count and component ``root``, computed per pair of blocks."""

    def compare_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in zip(*batch.columns):
                ids_by_block, copy_counts, (left_vectors, right_vectors) = zip(
                    *map(_unpack_members, pair)
                )
                is_match = left_vectors @ right_vectors.T >= threshold
                if not is_match.any():
                    continue
                if ids_by_block[0][0] == ids_by_block[1][0]:
                    src, dst = np.nonzero(np.triu(is_match, 1))
                else:
                    src, dst = np.nonzero(is_match)
                    dst = dst + len(left_vectors)
                node_ids = np.concatenate(ids_by_block)
                copy_counts = np.concatenate(copy_counts)
                link_counts = np.bincount(
                    src, copy_counts[dst], len(node_ids)
                ) + np.bincount(dst, copy_counts[src], len(node_ids))
                roots = node_ids[find_component_roots(len(node_ids), src, dst)]
                yield pa.record_batch(
                    {
                        "node": node_ids,
                        "root": roots,
                        "links": link_counts.astype(np.int64),
                    }
                ).filter(link_counts > 0)

    cosine = F.aggregate(
        F.zip_with("one.centre", "other.centre", lambda a, b: a * b),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )
    # By the triangle inequality, blocks whose centroids are further apart than this cannot share a match.
    max_angle = (
        F.col("one.radius")
        + F.col("other.radius")
        + math.acos(np.clip(threshold, -1, 1))
        + _ANGLE_TOLERANCE
    )
    is_candidate = (F.size("one.centre") == F.size("other.centre")) & (
        (max_angle >= math.pi) | (cosine >= F.cos(max_angle))
    )
    # A nested loop join rereads the materialized blocks, whereas a shuffle would write each block once per pair.
    right_blocks = blocks.hint("shuffle_replicate_nl").alias("other")
    candidates = blocks.alias("one").join(
        right_blocks, (F.col("one.block") <= F.col("other.block")) & is_candidate
    )
    pairs = candidates.select(
        F.col("one.members").alias("ones"), F.col("other.members").alias("others")
    )
    return pairs.mapInArrow(compare_pairs, "node long, root long, links long")

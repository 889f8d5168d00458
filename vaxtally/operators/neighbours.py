"""Exact k-nearest-neighbour search on low-dimensional vectors, without comparing all pairs.

A k-d tree built from a sample partitions the space into cells with roughly equal point counts.
Each vector is first queried against its home cell (the one containing it), which bounds its search
radius. It is then replicated to every cell within that radius. Inside a task, each cell is
partitioned the same way.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from vaxtally.operators.arrow import flatten, register_pickle_by_value
from vaxtally.operators.ranking import top_k_per_group
from vaxtally.workspace import materialize_and_count

register_pickle_by_value(__name__)

# Vectors are perturbed by up to _JITTER so that duplicates can be split across cells.
# Distances that differ by less than _TOLERANCE count as tied.
_JITTER = 1e-9
_TOLERANCE = 1e-7
# The sample has at most 2 ** _MAX_DEPTH * _SAMPLE_PER_CELL vectors. Beyond that, cells get larger.
_MAX_DEPTH = 16
_SAMPLE_PER_CELL = 32
_LEAF_SIZE = 256
_QUERY_BATCH_SIZE = 8192

_CELL_ASSIGNMENT_SCHEMA = "id long, vector array<double>, nudge double, cell long, reach double, at_home boolean"


def find_nearest_neighbours(
    df: DataFrame, key: str, vector_col: str, k: int, cell_size: int = 16_384
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each integer ``key``, excluding itself.

    Uses Euclidean distance on ``vector_col``, whose coordinates should be of the order of 1. The
    output columns are the key, ``place``, ``neighbour`` and ``distance``.
    """
    jitter = xxhash64(key) * (_JITTER / 2**63)
    points, num_points = materialize_and_count(
        df.select(col(key).cast("long"), vector_col, jitter).toDF(
            "id", "vector", "nudge"
        ),
        "vectors",
    )
    num_points = max(num_points, 1)
    points_per_core = num_points / df.sparkSession.sparkContext.defaultParallelism
    depth = min(
        _tree_depth(num_points, min(cell_size, max(points_per_core, _LEAF_SIZE))),
        _MAX_DEPTH,
    )
    sample = points.sample(min(1.0, 2**depth * _SAMPLE_PER_CELL / num_points), seed=0)
    cells = _Cells.cut(_jittered_vectors(sample.toArrow()), depth)

    candidates = (
        points.mapInArrow(partial(_assign_home_cells, cells), _CELL_ASSIGNMENT_SCHEMA)
        .repartition(2**depth, "cell")
        .groupBy("cell")
        .applyInArrow(
            lambda cell_points: _assign_candidate_cells(cells, cell_points, k + 1),
            _CELL_ASSIGNMENT_SCHEMA,
        )
        .repartition(2**depth, "cell")
        .groupBy("cell")
        .applyInArrow(
            lambda queries: _find_neighbours_in_cell(queries, k + 1),
            "id long, other long, distance double",
        )
        .where(col("id") != col("other"))
    )
    nearest = top_k_per_group(candidates, ["id"], ["distance", "other"], k)
    return nearest.select("id", "place", "other", "distance").toDF(
        key, "place", "neighbour", "distance"
    )


class _Cells(NamedTuple):
    """The splits of a balanced k-d tree. Node ``i`` has children ``2i + 1`` and ``2i + 2``."""

    axes: np.ndarray
    cuts: np.ndarray

    @classmethod
    def cut(cls, vectors: np.ndarray, depth: int) -> "_Cells":
        axes = np.zeros(2**depth - 1, int)
        cuts = np.full(2**depth - 1, np.inf)
        pending = {0: vectors}
        for node in range(len(axes)):
            members = pending.pop(node, ())
            if len(members):
                axes[node] = members.var(axis=0).argmax()
                cuts[node] = np.median(members[:, axes[node]])
                is_right = members[:, axes[node]] > cuts[node]
                pending[2 * node + 1], pending[2 * node + 2] = (
                    members[~is_right],
                    members[is_right],
                )
        return cls(axes, cuts)

    def within(
        self, vectors: np.ndarray, radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (vector index, cell) pairs for all cells within ``radius``, home cells first."""
        query_idx = np.arange(len(vectors))
        node = np.zeros(len(vectors), int)
        sq_offsets = np.zeros_like(vectors)
        sq_radius = np.maximum(radius - _TOLERANCE, 0) ** 2
        for _ in range(len(self.axes).bit_length()):
            axis = self.axes[node]
            offset = vectors[query_idx, axis] - self.cuts[node]
            near_child = 2 * node + 1 + (offset > 0)
            far_child = 2 * node + 2 - (offset > 0)
            far_sq_offsets = sq_offsets.copy()
            far_sq_offsets[np.arange(len(axis)), axis] = offset**2
            crosses_split = far_sq_offsets.sum(axis=1) < sq_radius[query_idx]
            query_idx = np.concatenate([query_idx, query_idx[crosses_split]])
            node = np.concatenate([near_child, far_child[crosses_split]])
            sq_offsets = np.concatenate([sq_offsets, far_sq_offsets[crosses_split]])
        return query_idx, node - len(self.axes)

    def members(self, vectors: np.ndarray, radius: np.ndarray) -> dict[int, np.ndarray]:
        """Map each cell to the indices of the vectors whose search radius overlaps it."""
        query_idx, cell_ids = self.within(vectors, radius)
        order = np.argsort(cell_ids)
        unique_ids, starts = np.unique(cell_ids[order], return_index=True)
        return dict(zip(unique_ids, np.split(query_idx[order], starts[1:])))


def _assign_to_cells(cells: _Cells, points: pa.Table, radius: np.ndarray) -> pa.Table:
    query_idx, cell_ids = cells.within(_jittered_vectors(points), radius)
    columns = {name: points[name].take(query_idx) for name in ("id", "vector", "nudge")}
    is_home_cell = np.arange(len(cell_ids)) < len(points)
    return pa.table(
        {
            **columns,
            "cell": cell_ids,
            "reach": radius[query_idx],
            "at_home": is_home_cell,
        }
    )


def _assign_home_cells(
    cells: _Cells, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _assign_to_cells(
            cells, pa.table(batch), np.zeros(len(batch))
        ).to_batches()


def _assign_candidate_cells(cells: _Cells, cell_points: pa.Table, k: int) -> pa.Table:
    vectors = _jittered_vectors(cell_points)
    radius = _knn_search(vectors, vectors, k, _leaf_search_radius(vectors, k))[0].max(
        axis=1
    )
    return _assign_to_cells(cells, cell_points, radius)


def _leaf_search_radius(vectors: np.ndarray, k: int) -> np.ndarray:
    return _knn_search(vectors, vectors, k)[0].max(axis=1)


def _find_neighbours_in_cell(queries: pa.Table, k: int) -> pa.Table:
    cell_points = queries.filter(queries["at_home"])
    if len(cell_points) == 0:
        return cell_points.select(["id", "cell", "reach"]).rename_columns(
            ["id", "other", "distance"]
        )
    # The search can prune ties at the radius, so home-cell queries need the wider leaf radius.
    vectors = _jittered_vectors(cell_points)
    radius = queries["reach"].to_numpy().copy()
    radius[queries["at_home"].to_numpy()] = _leaf_search_radius(vectors, k)
    _, indices = _knn_search(vectors, _jittered_vectors(queries), k, radius)
    query_idx = np.nonzero(indices >= 0)[0]
    neighbour_idx = indices[indices >= 0]
    distance = np.linalg.norm(
        _extract_vectors(queries)[query_idx]
        - _extract_vectors(cell_points)[neighbour_idx],
        axis=1,
    )
    return pa.table(
        {
            "id": queries["id"].take(query_idx),
            "other": cell_points["id"].take(neighbour_idx),
            "distance": distance,
        }
    )


def _knn_search(
    points: np.ndarray, queries: np.ndarray, k: int, radius: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distances and indices of each query's ``k`` nearest points (index -1 if missing).

    Searches within each query's ``radius`` if given, otherwise only the leaf containing the query.
    """
    tree = _Cells.cut(points, _tree_depth(len(points), _LEAF_SIZE))
    points_by_leaf = tree.members(points, np.zeros(len(points)))
    best_sq_dists = np.full((len(queries), k), np.inf)
    best_indices = np.full((len(queries), k), -1)
    if radius is None:
        radius = np.zeros(len(queries))
    else:
        best_sq_dists[:] = (radius[:, None] + _TOLERANCE) ** 2

    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch_slice = slice(start, start + _QUERY_BATCH_SIZE)
        queries_by_leaf = tree.members(queries[batch_slice], radius[batch_slice])
        for leaf in queries_by_leaf.keys() & points_by_leaf.keys():
            query_idx = queries_by_leaf[leaf] + start
            point_idx = points_by_leaf[leaf]
            a, b = queries[query_idx], points[point_idx]
            sq_dists = (a * a).sum(axis=1)[:, None] - 2 * a @ b.T + (b * b).sum(axis=1)
            has_closer = sq_dists.min(axis=1) < best_sq_dists[query_idx].max(axis=1)
            query_idx = query_idx[has_closer]
            sq_dists = np.hstack([best_sq_dists[query_idx], sq_dists[has_closer]])
            indices = np.hstack(
                [best_indices[query_idx], np.tile(point_idx, (len(query_idx), 1))]
            )
            nearest = np.argpartition(sq_dists, k - 1, axis=1)[:, :k]
            best_sq_dists[query_idx] = np.take_along_axis(sq_dists, nearest, axis=1)
            best_indices[query_idx] = np.take_along_axis(indices, nearest, axis=1)
    return np.sqrt(np.maximum(best_sq_dists, 0)), best_indices


def _extract_vectors(points: pa.Table) -> np.ndarray:
    return flatten(points["vector"])[0].reshape(len(points), -1 if len(points) else 0)


def _jittered_vectors(points: pa.Table) -> np.ndarray:
    return _extract_vectors(points) + points["nudge"].to_numpy()[:, None]


def _tree_depth(num_points: int, leaf_size: float) -> int:
    return max(0, math.ceil(math.log2(num_points / leaf_size)))

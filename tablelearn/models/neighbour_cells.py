"""An inverted file (IVF) vector index: each vector is assigned to the *cell* of its nearest centroid.

Centroids are fitted by k-means on a sample of about 32 vectors per cell, with at most ``MAX_CELLS`` cells. Every vector
is indexed, and a search probes the nearest cells. Vectors are ordered by cell and split into equal-sized *shards*, so
skew from duplicates cannot overload a task. A query is sent to a shard once, however many cells it probes there.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.functions.columns import integer_array, is_in
from tablelearn.models.arrays import grouped_lists, lists_to_matrix
from tablelearn.operators.joins import sliced_cogroup
from tablelearn.runtime import materialize

NEIGHBOURS_SCHEMA = "id bigint, neighbours array<struct<distance double, neighbour_id bigint, label int>>"
MAX_CELLS = 4_096
MAX_SHARD_VECTORS = 120_000

_SAMPLE_PER_CELL = 32
_K_MEANS_ITERATIONS = 5
_MIN_TASK_QUERIES = 1_000
_MAX_TASK_QUERIES = 60_000
_VECTORS_PER_BATCH = 2_048


@dataclass(frozen=True)
class CellIndex:
    """Vectors indexed by cell and shard.

    Attributes:
        rows: Each vector's ``id``, ``vector``, ``label``, ``cell`` and ``shard``.
        shard_cells: The first and last cell of each shard.
    """

    rows: DataFrame
    total: int
    centres: np.ndarray
    shard_cells: np.ndarray

    @classmethod
    def fit(cls, vectors: DataFrame, total: int, seed: int) -> Self:
        """Index all ``total`` vectors, given as rows of ``id``, ``vector`` and ``label``."""
        num_cells = min(MAX_CELLS, math.isqrt(total))
        hashed = vectors.withColumn(
            "draw", F.pmod(F.xxhash64(F.lit("cells"), F.lit(seed), "id"), total)
        )
        sample = (
            hashed.filter(F.col("draw") < num_cells * _SAMPLE_PER_CELL)
            .toArrow()
            .sort_by("id")
            .sort_by("draw")
        )
        centroids = _k_means(lists_to_matrix(sample["vector"]), num_cells)

        @F.arrow_udf("int")
        def assign_cell(batch: pa.Array) -> pa.Array:
            return pa.array(
                _assign_cells(lists_to_matrix(batch), centroids), pa.int32()
            )

        assigned = materialize(vectors.withColumn("cell", assign_cell("vector")))
        sizes = np.zeros(len(centroids), int)
        for cell, size in assigned.groupBy("cell").count().collect():
            sizes[cell] = size
        ends = sizes.cumsum()
        shard_size = math.ceil(total / math.ceil(total / MAX_SHARD_VECTORS))
        start, size = (
            integer_array(values)[F.col("cell")] for values in (ends - sizes, sizes)
        )
        shard = F.floor((start + F.pmod(F.xxhash64("id"), size)) / shard_size).cast(
            "int"
        )
        shard_cells = ends.searchsorted(
            np.arange(0, total, shard_size)[:, None] + [0, shard_size - 1], "right"
        )
        return cls(assigned.withColumn("shard", shard), total, centroids, shard_cells)

    def visits_needed(
        self, probes: np.ndarray, neighbour_ids: np.ndarray, recall: float
    ) -> int:
        """Return the number of cells to probe to reach the target ``recall`` on a sample of queries.

        ``probes`` holds the query vectors and ``neighbour_ids`` their true neighbours, one row per query.
        """
        neighbour_cells = self.rows.filter(
            is_in("id", np.unique(neighbour_ids))
        ).select("id", "cell")
        cells = np.vectorize(dict(neighbour_cells.collect()).get)(neighbour_ids)
        ranks = (
            _relative_distances(probes, self.centres).argsort(axis=1).argsort(axis=1)
        )
        return (
            int(
                np.quantile(
                    np.take_along_axis(ranks, cells, axis=1), recall, method="higher"
                )
            )
            + 1
        )

    def search(self, graph: DataFrame, nprobe: int, k: int) -> DataFrame:
        """Search each vector's ``nprobe`` nearest cells for neighbours closer than its k-th neighbour in ``graph``.

        Returns up to ``k`` neighbours per vector and shard, as ``NEIGHBOURS_SCHEMA`` rows.
        """
        centroids = self.centres
        shard_cells = self.shard_cells

        @F.arrow_udf("array<int>")
        def find_shards(batch: pa.Array) -> pa.Array:
            shard_masks = []
            for chunk in _split_into_batches(lists_to_matrix(batch)):
                probed = _probed_cell_mask(chunk, centroids, nprobe)
                shard_masks.append(
                    np.column_stack(
                        [
                            probed[first : last + 1].any(axis=0)
                            for first, last in shard_cells
                        ]
                    )
                )
            query_idx, shard = np.nonzero(np.vstack(shard_masks))
            return grouped_lists(
                len(batch), query_idx, {"shards": shard.astype(np.int32)}
            )["shards"]

        def search_shard(query_table: pa.Table, held: pa.Table) -> pa.Table:
            if not (len(query_table) and len(held)):
                return pa.table({})
            return pa.Table.from_batches(
                _search_shard(query_table, held, centroids, nprobe, k)
            )

        radius = F.coalesce(
            F.get("neighbours", k - 1)["distance"], F.lit(math.inf)
        ).alias("reach")
        query_vectors = self.rows.select("id", "vector").join(
            graph.select("id", radius).filter(F.col("reach") > 0), "id"
        )
        routed = materialize(query_vectors.withColumn("shards", find_shards("vector")))
        queries = routed.select(
            "id", "vector", "reach", F.explode("shards").alias("shard")
        )
        queries_per_core = math.ceil(
            self.total / graph.sparkSession.sparkContext.defaultParallelism
        )
        queries_per_task = min(
            _MAX_TASK_QUERIES, max(_MIN_TASK_QUERIES, queries_per_core)
        )
        cogrouped = sliced_cogroup(
            queries, self.rows, "shard", F.lit(1), queries_per_task, len(shard_cells)
        )
        return cogrouped.applyInArrow(search_shard, NEIGHBOURS_SCHEMA)


def _search_shard(
    query_table: pa.Table, held: pa.Table, centroids: np.ndarray, nprobe: int, k: int
) -> Iterator[pa.RecordBatch]:
    held = held.sort_by([("cell", "ascending"), ("id", "ascending")])
    points = lists_to_matrix(held["vector"])
    ids, labels, cells = (np.asarray(held[name]) for name in ("id", "label", "cell"))
    starts = np.flatnonzero(
        (np.arange(len(cells)) - cells.searchsorted(cells)) % _VECTORS_PER_BATCH == 0
    )
    for batch in query_table.combine_chunks().to_batches(_VECTORS_PER_BATCH):
        queries = lists_to_matrix(batch["vector"])
        query_ids = np.asarray(batch["id"])
        probed = _probed_cell_mask(queries, centroids, nprobe)
        nearest = np.full((len(batch), k), -1)
        best_sq_dists = np.repeat(np.asarray(batch["reach"])[:, None] ** 2, k, axis=1)
        for start, end in pairwise([*starts, len(cells)]):
            active_idx = np.flatnonzero(probed[cells[start]])
            match_idx, sq_dists = _queries_within_limit(
                queries[active_idx], points[start:end], best_sq_dists[active_idx, -1]
            )
            update_idx = active_idx[match_idx]
            sq_dists[query_ids[update_idx, None] == ids[start:end]] = np.inf
            merged_sq_dists = np.hstack([best_sq_dists[update_idx], sq_dists])
            top_k = np.argpartition(merged_sq_dists, k - 1, axis=1)[:, :k]
            previous_nearest = np.take_along_axis(
                nearest[update_idx], np.minimum(top_k, k - 1), axis=1
            )
            best_sq_dists[update_idx] = np.take_along_axis(
                merged_sq_dists, top_k, axis=1
            )
            nearest[update_idx] = np.where(
                top_k < k, previous_nearest, start + top_k - k
            )
        query_idx = np.nonzero(nearest >= 0)[0]
        point_idx = nearest[nearest >= 0]
        fields = [
            np.sqrt(((queries[query_idx] - points[point_idx]) ** 2).sum(axis=1)),
            ids[point_idx],
            labels[point_idx],
        ]
        entries = pa.StructArray.from_arrays(
            fields, ["distance", "neighbour_id", "label"]
        )
        offsets = query_idx.searchsorted(np.arange(len(batch) + 1)).astype(np.int32)
        yield pa.record_batch(
            {
                "id": batch["id"],
                "neighbours": pa.ListArray.from_arrays(offsets, entries),
            }
        )


def _queries_within_limit(
    queries: np.ndarray, points: np.ndarray, limit: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find the queries that have a point at a squared distance below their ``limit``.

    Returns their indices and their squared distances to all points.
    """
    queries = queries - points[0]
    points = points - points[0]
    sq_norms = np.einsum("ij,ij->i", queries, queries)
    partial_sq_dists = queries @ (-2 * points.T)
    partial_sq_dists += np.einsum("ij,ij->i", points, points)
    match_idx = np.flatnonzero(partial_sq_dists.min(axis=1) + sq_norms < limit)
    return match_idx, partial_sq_dists[match_idx] + sq_norms[match_idx, None]


def _k_means(sample: np.ndarray, num_cells: int) -> np.ndarray:
    """Fit up to ``num_cells`` centroids, initialised from the first distinct vectors of a shuffled sample."""
    centroids = sample[
        np.sort(np.unique(sample, axis=0, return_index=True)[1])[:num_cells]
    ]
    for _ in range(_K_MEANS_ITERATIONS):
        _, cells = np.unique(_assign_cells(sample, centroids), return_inverse=True)
        centroids = (
            np.column_stack([np.bincount(cells, coords) for coords in sample.T])
            / np.bincount(cells)[:, None]
        )
    return centroids


def _assign_cells(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [
            _relative_distances(batch, centroids).argmin(axis=1)
            for batch in _split_into_batches(vectors)
        ]
    )


def _probed_cell_mask(
    vectors: np.ndarray, centroids: np.ndarray, nprobe: int
) -> np.ndarray:
    """Return a (cells, vectors) boolean mask marking each vector's ``nprobe`` nearest cells."""
    distances = _relative_distances(vectors, centroids)
    kth = min(nprobe, len(centroids)) - 1
    return np.ascontiguousarray(
        distances.T <= np.partition(distances, kth, axis=1)[:, kth]
    )


def _relative_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return a (vectors, centroids) score matrix whose rows rank centroids in the same order as true distance."""
    origin = centroids.mean(axis=0)
    return ((centroids - origin) ** 2).sum(axis=1) / 2 - (vectors - origin) @ (
        centroids - origin
    ).T


def _split_into_batches(vectors: np.ndarray) -> list[np.ndarray]:
    return np.split(
        vectors, range(_VECTORS_PER_BATCH, len(vectors), _VECTORS_PER_BATCH)
    )

"""Approximate nearest neighbour search for vectors too high-dimensional for a spatial index.

Vectors are sorted by their random projection signatures, which tends to place similar vectors together (Charikar,
2002), then split into equal-sized blocks that are searched exactly. Equal-sized blocks prevent dense clusters or
duplicates from causing task skew. This produces an initial k-NN graph. If its recall is high enough,
``neighbour_join`` refines it for a few iterations by comparing each vector's neighbours with each other. A low-recall
graph would need many more such joins, each shuffling every vector dozens of times, so ``neighbour_cells`` searches an
index for the remaining neighbours.

Sweeps continue until both recall and distance error meet their targets, allowing for sampling error. Both are
measured against the exact neighbours of a sample of probe vectors.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.functions.columns import column, is_in
from tablelearn.models.arrays import to_fixed_length_lists, lists_to_matrix
from tablelearn.models.neighbour_cells import NEIGHBOURS_SCHEMA, CellIndex
from tablelearn.models.neighbour_join import neighbours_of_neighbours
from tablelearn.models.newton import NotConvergedError
from tablelearn.operators.ordering import first_rows, number_rows
from tablelearn.operators.sampling import DEFAULT_SEED, random_order
from tablelearn.runtime import materialize, materialize_with_stats, task_count

MAX_BLOCK_VECTORS = 2_048
_MIN_BLOCKS = 8
_NUM_PROBES = 500
_STANDARD_ERRORS = 3
_ORDERS_PER_SWEEP = 6
_SIGNATURE_BITS = 62
# Keep more than k neighbours per vector, since the join finds few new candidates in a sparse graph.
_CANDIDATE_MULTIPLIER = 3
_MAX_JOINS = 3
_MIN_RECALL_FOR_JOINS = 0.6


def approximate_neighbours(
    rows: DataFrame,
    key: str,
    vector: str,
    label: str,
    k: int,
    max_excess: float = 0.04,
    seed: int = DEFAULT_SEED,
    max_sweeps: int = 200,
    min_recall: float = 0.9,
) -> DataFrame:
    """Find the ``k`` approximate nearest neighbours of each row, or all other rows if there are fewer than ``k``.

    Args:
        rows: Input with a unique integer key, an integer label and finite vectors of equal length.
        max_excess: Maximum fraction by which the total neighbour distance may exceed the exact total.
        min_recall: Minimum fraction of neighbours that must be no farther away than the true k-th neighbour.

    Returns:
        A DataFrame with columns ``key, neighbour_no, neighbour_id, distance, predicted``. Distances are exact
        Euclidean distances. ``predicted`` is the most frequent neighbour label, with ties going to the smallest.

    Raises:
        NotConvergedError: If the recall and distance targets are not met within ``max_sweeps`` sweeps.
    """
    typed_df = rows.select(
        column(key).cast("bigint"), column(vector), column(label).cast("int")
    )
    vectors, total, *_ = materialize_with_stats(typed_df.toDF("id", "vector", "label"))
    graph = rows.sparkSession.createDataFrame([], NEIGHBOURS_SCHEMA)
    if total > 1:
        probes = vectors.orderBy(*random_order("id", seed)).limit(_NUM_PROBES).toArrow()
        (exact_distances, exact_ids), degree = (
            _exact_neighbours(vectors, probes, k),
            _CANDIDATE_MULTIPLIER * k,
        )
        queries = lists_to_matrix(probes["vector"])
        recall = 0.0
        index = None
        num_visits = 0
        for sweep in range(max_sweeps):
            if not sweep:
                candidates = _sweep(
                    vectors,
                    total,
                    np.median(queries, axis=0),
                    degree,
                    np.random.default_rng([seed, 0]),
                )
            elif (
                index is None
                and sweep <= _MAX_JOINS
                and np.mean(recall) >= _MIN_RECALL_FOR_JOINS
            ):
                candidates = neighbours_of_neighbours(vectors, graph, total, degree)
            else:
                index = index or CellIndex.fit(vectors, total, seed)
                # Target a recall above min_recall, since the same probes are used for tuning and evaluation.
                num_visits = 2 * num_visits or index.visits_needed(
                    queries, exact_ids, (1 + min_recall) / 2
                )
                candidates = index.search(graph, num_visits, k)
            merged = F.sort_array(
                F.array_distinct(F.flatten(F.collect_list("neighbours")))
            )
            candidates = candidates.unionByName(graph) if sweep else candidates
            graph = materialize(
                candidates.groupBy("id").agg(
                    F.slice(merged, 1, degree).alias("neighbours")
                )
            )
            approx_distances = _current_neighbour_distances(graph, probes, k)
            excess = approx_distances.sum(axis=1) - (
                1 + max_excess
            ) * exact_distances.sum(axis=1)
            recall = (approx_distances <= exact_distances[:, -1:]).mean(axis=1)
            if _is_within_tolerance(excess, total) and _is_within_tolerance(
                min_recall - recall, total
            ):
                break
        else:
            raise NotConvergedError(
                f"{max_sweeps} sweeps found too few true neighbours, or left them too far away."
            )
        graph = graph.withColumn("neighbours", F.slice("neighbours", 1, k))

    labels = F.col("neighbours.label")
    votes = F.transform(
        labels,
        lambda x: F.struct(
            -F.array_size(F.filter(labels, lambda y: y == x)), x.alias("label")
        ),
    )
    return (
        graph.withColumn("predicted", F.array_min(votes)["label"])
        .select(
            "id", "predicted", F.posexplode("neighbours").alias("position", "neighbour")
        )
        .select(
            F.col("id").alias(key),
            (F.col("position") + 1).alias("neighbour_no"),
            "neighbour.neighbour_id",
            "neighbour.distance",
            "predicted",
        )
    )


def _sweep(
    vectors: DataFrame, total: int, centre: np.ndarray, k: int, rng: np.random.Generator
) -> DataFrame:
    """Find each vector's nearest neighbours within its block, for several random projection orderings."""
    directions = rng.standard_normal((len(centre), _ORDERS_PER_SWEEP * _SIGNATURE_BITS))

    @F.arrow_udf("array<bigint>")
    def compute_signatures(batch: pa.Array) -> pa.Array:
        signs = ((lists_to_matrix(batch) - centre) @ directions > 0).reshape(
            -1, _SIGNATURE_BITS
        )
        # Decode the sign bits as a Gray code so that consecutive signatures differ in a single sign.
        signatures = (signs.cumsum(axis=1) % 2) @ (
            1 << np.arange(_SIGNATURE_BITS)[::-1]
        )
        return to_fixed_length_lists(signatures, _ORDERS_PER_SWEEP)

    def search_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("id")
        indices, distances = _find_k_nearest(block, block, min(k, len(block) - 1))
        fields = [
            distances.ravel(),
            *(np.asarray(block[name])[indices.ravel()] for name in ("id", "label")),
        ]
        entries = pa.StructArray.from_arrays(
            fields, ["distance", "neighbour_id", "label"]
        )
        return pa.table(
            {
                "id": block["id"],
                "neighbours": to_fixed_length_lists(entries, indices.shape[1]),
            }
        )

    block_size = max(4 * k, min(MAX_BLOCK_VECTORS, total // _MIN_BLOCKS))
    num_blocks = max(1, total // block_size)
    signatures_df = vectors.select(
        "id", F.posexplode(compute_signatures("vector")).alias("order", "signature")
    )
    # Each ordering contains every vector once, so equal splits of the global row number never span two orderings.
    ranked = number_rows(
        signatures_df,
        ["order", "signature", F.xxhash64("order", "id"), "id"],
        "position",
    )
    ranked = ranked.select(
        "id",
        F.expr(f"cast(position - 1 as decimal(19,0)) * {num_blocks} div {total}").alias(
            "block"
        ),
    )
    num_partitions = task_count(vectors.sparkSession, _ORDERS_PER_SWEEP * num_blocks)
    partitioned_df = vectors.join(ranked, "id").repartition(num_partitions, "block")
    return partitioned_df.groupBy("block").applyInArrow(search_block, NEIGHBOURS_SCHEMA)


def _is_within_tolerance(excess: np.ndarray, total: int) -> bool:
    """Check that the sample's upper confidence bound on the mean excess of ``total`` vectors is at most zero."""
    standard_error = excess.std(ddof=1) * math.sqrt(1 / len(excess) - 1 / total)
    return excess.mean() + _STANDARD_ERRORS * standard_error <= 0


def _current_neighbour_distances(
    graph: DataFrame, probes: pa.Table, k: int
) -> np.ndarray:
    """Return the distances from each probe to its nearest neighbours in the current graph, in ascending order."""
    probe_ids = probes["id"].to_pylist()
    distances = dict(
        graph.filter(is_in("id", probe_ids))
        .select("id", "neighbours.distance")
        .collect()
    )
    return np.array([distances[probe_id][:k] for probe_id in probe_ids])


def _exact_neighbours(
    vectors: DataFrame, probes: pa.Table, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the distances and ids of each probe's exact nearest neighbours in one scan, nearest first."""

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indices, distances = _find_k_nearest(probes, batch, min(k, len(batch)))
            fields = [
                np.indices(distances.shape)[0],
                distances,
                np.asarray(batch["id"])[indices],
            ]
            yield pa.record_batch(
                [field.ravel() for field in fields], ["probe", "distance", "id"]
            )

    candidates = vectors.mapInArrow(
        search_batches, "probe bigint, distance double, id bigint"
    )
    nearest = first_rows(
        candidates.filter(F.col("distance") < math.inf),
        ["distance", "id"],
        k,
        "place",
        by=["probe"],
    )
    _, distances, ids, _ = zip(*sorted(nearest.collect()))
    return np.reshape(distances, (len(probes), -1)), np.reshape(ids, (len(probes), -1))


def _find_k_nearest(
    queries: pa.Table, corpus: pa.Table | pa.RecordBatch, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each query's k nearest vectors. Self-matches get infinite distance."""
    query_matrix = lists_to_matrix(queries["vector"])
    corpus_matrix = lists_to_matrix(corpus["vector"])
    is_self = np.asarray(queries["id"])[:, None] == np.asarray(corpus["id"])
    centre = corpus_matrix.mean(axis=0)
    similarity = (query_matrix - centre) @ (corpus_matrix - centre).T - (
        (corpus_matrix - centre) ** 2
    ).sum(axis=1) / 2
    indices = np.argpartition(np.where(is_self, np.inf, -similarity), k - 1, axis=1)[
        :, :k
    ]
    distances = np.sqrt(
        ((query_matrix[:, None] - corpus_matrix[indices]) ** 2).sum(axis=2)
    )
    return indices, np.where(
        np.take_along_axis(is_self, indices, axis=1), np.inf, distances
    )

"""NN-Descent refinement of a k-NN graph: a neighbour of a neighbour is likely a neighbour (Dong et al., 2011).

Each vector is the ``host`` of a local join over its neighbours and its nearest reverse neighbours. The members'
vectors are shuffled to one task, which compares them pairwise. This shuffles a few vectors per edge rather than
one per pair, and the task only emits pairs that are closer than a member's current farthest neighbour.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.models.arrays import lists_to_matrix
from tablelearn.operators.joins import lookup_join
from tablelearn.operators.ordering import first_rows
from tablelearn.runtime import materialize, task_count

_MEMBERS_PER_BATCH = 20_000
_PAIRS_PER_BATCH = 50_000
_CANDIDATES_SCHEMA = "id bigint, distance double, neighbour_id bigint, label int"


def neighbours_of_neighbours(
    vectors: DataFrame, graph: DataFrame, num_vectors: int, k: int
) -> DataFrame:
    """Return up to ``k`` two-hop ``neighbours`` per vector that are closer than its current farthest neighbour.

    Vectors with no such candidates are omitted.

    Args:
        vectors: All ``num_vectors`` vectors, as rows of ``id``, ``vector`` and ``label``.
        graph: Materialized rows of ``id`` and ``neighbours`` (``distance, neighbour_id, label``), nearest first.
    """
    edges = graph.select("id", F.inline("neighbours"))
    # A hub has many reverse neighbours. Limit its local join to the nearest; it still takes part in all of theirs.
    reverse_edges = first_rows(
        edges, ["distance", "id"], k, "place", by=["neighbour_id"]
    ).select("neighbour_id", "id")
    member_ids = materialize(
        edges.select("id", "neighbour_id")
        .union(reverse_edges)
        .toDF("host", "id")
        .distinct()
    )
    radius = F.coalesce(F.get("neighbours", k - 1)["distance"], F.lit(math.inf)).alias(
        "reach"
    )
    members = lookup_join(
        member_ids,
        vectors.join(graph.select("id", radius), "id"),
        "id",
        "inner",
        keys_from=member_ids,
    )

    num_groups = math.ceil(num_vectors * 2 * k / _MEMBERS_PER_BATCH)
    grouped = members.withColumn("group", F.pmod(F.xxhash64("host"), num_groups))
    partitioned = grouped.repartition(
        task_count(vectors.sparkSession, num_groups), "group"
    )
    candidates = (
        partitioned.groupBy("group")
        .applyInArrow(lambda table: _nearest_candidates(table, k), _CANDIDATES_SCHEMA)
        .distinct()
    )
    top_k = first_rows(candidates, ["distance", "neighbour_id"], k, "place", by=["id"])
    return top_k.groupBy("id").agg(
        F.collect_list(F.struct("distance", "neighbour_id", "label")).alias(
            "neighbours"
        )
    )


def _nearest_candidates(members: pa.Table, k: int) -> pa.Table:
    """Run a batch of local joins and return each member's ``k`` nearest candidates within its search radius."""
    members = members.sort_by("host")
    hosts, ids, labels, radii = (
        np.asarray(members[name]) for name in ("host", "id", "label", "reach")
    )
    _, first_idx, inverse_idx = np.unique(ids, return_index=True, return_inverse=True)
    points = lists_to_matrix(members["vector"])
    pair_keys = []
    for member_idx in np.split(
        first_idx[inverse_idx], np.flatnonzero(np.diff(hosts)) + 1
    ):
        centred = points[member_idx] - points[member_idx[0]]
        gram = centred @ centred.T
        sq_dists = gram.diagonal()[:, None] + gram.diagonal() - 2 * gram
        src, dst = np.nonzero(np.maximum(sq_dists, 0) < radii[member_idx, None] ** 2)
        pair_keys.append((member_idx[src] * len(ids) + member_idx[dst])[src != dst])
    src, dst = np.divmod(np.unique(np.concatenate(pair_keys)), len(ids))
    batches = np.array_split(np.arange(len(src)), len(src) // _PAIRS_PER_BATCH + 1)
    distances = np.concatenate(
        [
            np.sqrt(((points[src[idx]] - points[dst[idx]]) ** 2).sum(axis=1))
            for idx in batches
        ]
    )
    order = np.lexsort((ids[dst], distances, src))
    idx = order[np.arange(len(order)) - src.searchsorted(src) < k]
    fields = [ids[src[idx]], distances[idx], ids[dst[idx]], labels[dst[idx]]]
    return pa.table(fields, ["id", "distance", "neighbour_id", "label"])

"""Exact k-nearest-neighbour classification for low-dimensional data, implemented as a spatial join.

Rows are first aggregated by coordinates, so a heavily duplicated position becomes a single weighted point.
Space is partitioned into tiles with similar numbers of points. Each query searches its own tile, which bounds the
distance to its k-th neighbour, and then only the tiles within that distance. A single search at the largest
k covers every smaller k and every fold.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelearn.functions.categories import ordinal_code
from tablelearn.functions.columns import column, columns
from tablelearn.functions.numeric import all_finite
from tablelearn.models.arrays import grouped_lists, to_matrix
from tablelearn.models.persistence import saveable
from tablelearn.models.selection import FoldCount
from tablelearn.models.tiling import Tiling, nearest_points
from tablelearn.operators.encoding import class_labels
from tablelearn.operators.joins import lookup_join, sliced_cogroup
from tablelearn.runtime import materialize, materialize_with_stats

MAX_TILE_POINTS = 50_000
# Approximate limit on the (query, neighbour) pairs that one task aggregates and sorts.
MAX_TASK_NEIGHBOURS = 1_000_000
# Number of query groups per vote-counting task. Only one group is in memory at a time.
_GROUPS_PER_TASK = 8
_QUERY_HASH_COLUMN = "_query_hash"
_MIN_TILE_POINTS = 200
_SAMPLE_PER_TILE = 64
_MAX_SAMPLE = 4_000_000
_TILE_RESULT_SCHEMA = "radius double, other_tiles array<int>, distance array<double>, label array<int>, count array<bigint>"
_OUTCOME_SCHEMA = "first_k int, last_k int, predicted int, votes bigint, voters bigint"


@saveable("neighbour vote")
@dataclass(frozen=True)
class NeighbourVotes:
    """Voting results for every query point and every k up to ``max_k``.

    The k nearest training rows vote, along with all rows tied with the farthest of them. Tied votes resolve to
    the smallest label. Training rows in the same ``fold`` as the query are excluded.

    Attributes:
        outcomes: Each query's features and ``fold``, with the ``predicted``, ``votes`` and ``voters`` values that
            apply to every k from ``first_k`` to ``last_k``.
        queries: The number of distinct queries.
    """

    outcomes: DataFrame
    features: Sequence[str]
    label: str
    max_k: int
    queries: int = 0

    @classmethod
    def search(
        cls,
        train: DataFrame,
        queries: DataFrame,
        features: Sequence[str],
        label: str,
        max_k: int,
    ) -> Self:
        """Find the neighbours of all queries with finite features. Both inputs need a ``fold``, which may be null."""
        is_finite = all_finite(features)
        train = train.filter(is_finite & column(label).isNotNull())
        queries = queries.filter(is_finite)
        axes = [f"_x{i}" for i in range(len(features))]
        coords = [
            column(name).cast("double").alias(axis)
            for name, axis in zip(features, axes)
        ]
        point_counts = materialize_with_stats(
            train.groupBy(*coords, "fold", column(label).alias("label")).count()
        )
        classes = class_labels(point_counts.rows, "label")
        points = point_counts.rows.withColumn(
            "label", ordinal_code("label", classes, start=0)
        )
        distinct_queries = queries.select(*coords, "fold").distinct()
        candidates, num_queries = _find_neighbours(
            points, point_counts.size, distinct_queries, axes, max_k
        )
        outcomes = _count_votes(
            candidates, [*axes, "fold"], num_queries, classes, max_k
        )
        return cls(
            materialize(outcomes.withColumnsRenamed(dict(zip(axes, features)))),
            features,
            label,
            max_k,
            num_queries,
        )

    def classify(self, rows: DataFrame, k: int) -> DataFrame:
        """Add ``predicted``, its ``votes`` and the number of ``voters`` to rows that were among the queries."""
        if not 1 <= k <= self.max_k:
            raise ValueError(f"The search covers k from 1 to {self.max_k}, not {k}.")
        predictions = self.outcomes.filter(
            F.lit(k).between(F.col("first_k"), F.col("last_k"))
        ).drop("first_k", "last_k")
        return lookup_join(rows, predictions, [*self.features, "fold"]).fillna(
            0, ["votes", "voters"]
        )

    def cross_validate(self, rows: DataFrame) -> dict[int, list[FoldCount]]:
        """Count the correctly classified labelled rows in each fold, for every k."""
        keys = [*self.features, "fold"]
        label_counts = rows.groupBy(
            *columns(keys), column(self.label).alias("predicted")
        ).count()
        outcomes = self.outcomes.drop("votes", "voters")
        combined = outcomes.unionByName(label_counts, allowMissingColumns=True).dropna(
            subset=["fold", "predicted"]
        )
        # A join would shuffle both sides into the session's fixed number of partitions, regardless of their size.
        # The hash lets the window reuse this partitioning. Double keys alone would reshuffle, as Spark normalises them.
        match_window = Window.partitionBy(
            _QUERY_HASH_COLUMN, *columns(keys), "predicted"
        )
        correct_counts = (
            combined.withColumn(_QUERY_HASH_COLUMN, F.xxhash64(*columns(keys)))
            .repartition(
                _num_tasks(rows.sparkSession, self.queries * self.max_k),
                _QUERY_HASH_COLUMN,
            )
            .withColumn("count", F.sum("count").over(match_window))
            .dropna(subset=["count", "first_k"])
            .select(
                "fold", "count", F.explode(F.sequence("first_k", "last_k")).alias("k")
            )
            .groupBy("k", "fold")
            .sum("count")
        )
        correct = defaultdict(
            int, {(k, fold): count for k, fold, count in correct_counts.collect()}
        )
        sizes = sorted(rows.groupBy("fold").count().collect())
        return {
            k: [FoldCount(fold, size, correct[k, fold]) for fold, size in sizes]
            for k in range(1, self.max_k + 1)
        }


def _find_neighbours(
    points: DataFrame, total: int, queries: DataFrame, axes: Sequence[str], k: int
) -> tuple[DataFrame, int]:
    """Return one row per query and searched tile, with the distances, labels and counts of the nearest points.

    Also returns the number of queries.
    """
    num_cores = points.sparkSession.sparkContext.defaultParallelism
    points_per_tile = min(
        MAX_TILE_POINTS, max(_MIN_TILE_POINTS, 8 * k, total // num_cores)
    )
    # The sample only determines tile boundaries; results are exact wherever those fall.
    fraction = min(_SAMPLE_PER_TILE / points_per_tile, _MAX_SAMPLE / max(total, 1))
    sample = points.select(*axes).sample(fraction, seed=0).toArrow()
    tiling = Tiling(to_matrix(sample, axes), max(8, round(points_per_tile * fraction)))

    @F.arrow_udf("int")
    def assign_tile(coords: pa.Array) -> pa.Array:
        return pa.array(
            tiling.home(to_matrix(pa.RecordBatch.from_struct_array(coords), axes))
        )

    def search_tile(query_table: pa.Table, point_table: pa.Table) -> pa.Table:
        query_matrix = to_matrix(query_table, [*axes, "fold"])
        point_matrix = to_matrix(point_table, [*axes, "fold"])
        query_idx, point_idx, distances, radii = nearest_points(
            query_matrix, point_matrix, np.asarray(query_table["radius"]), k
        )
        overlap_query_idx, tiles = tiling.within(query_matrix[:, :-1], radii)
        is_other_tile = tiles != np.asarray(query_table["tile"])[overlap_query_idx]
        neighbours = {"distance": distances} | {
            name: np.asarray(point_table[name])[point_idx]
            for name in ("label", "count")
        }
        return pa.table(
            {name: query_table[name] for name in [*axes, "fold"]}
            | {"radius": radii}
            | grouped_lists(
                len(query_table),
                overlap_query_idx[is_other_tile],
                {"other_tiles": tiles[is_other_tile]},
            )
            | grouped_lists(len(query_table), query_idx, neighbours)
        )

    def search(probes: DataFrame) -> DataFrame:
        index = points.withColumn("tile", assign_tile(F.struct(*axes)))
        cogrouped = sliced_cogroup(
            probes, index, "tile", F.lit(1), 2 * points_per_tile, tiling.size
        )
        return cogrouped.applyInArrow(
            search_tile,
            "".join(f"{axis} double, " for axis in axes)
            + f"fold int, {_TILE_RESULT_SCHEMA}",
        )

    assigned = materialize_with_stats(
        queries.withColumns(
            {"tile": assign_tile(F.struct(*axes)), "radius": F.lit(math.inf)}
        )
    )
    own_tile_results = materialize(search(assigned.rows))
    other_tile_results = search(
        own_tile_results.select(
            *axes, "fold", "radius", F.explode("other_tiles").alias("tile")
        )
    )
    return own_tile_results.unionByName(other_tile_results), assigned.size


def _num_tasks(spark: SparkSession, neighbours: int) -> int:
    return max(
        spark.sparkContext.defaultParallelism,
        math.ceil(neighbours / MAX_TASK_NEIGHBOURS),
    )


def _count_votes(
    candidates: DataFrame,
    key_cols: Sequence[str],
    num_queries: int,
    classes: Sequence[str],
    max_k: int,
) -> DataFrame:
    """Count votes per query without exploding its neighbour arrays, so Spark never sorts individual neighbours."""

    def count_group_votes(table: pa.Table) -> pa.Table:
        return _vote_by_distance(table, key_cols, max_k)

    num_tasks = _num_tasks(candidates.sparkSession, num_queries * max_k)
    group = F.pmod(F.xxhash64(*key_cols), num_tasks * _GROUPS_PER_TASK).cast("int")
    predicted = (
        F.get(F.lit(list(classes)), "predicted")
        if classes
        else F.lit(None).cast("string")
    )
    return (
        candidates.select(
            *key_cols,
            "distance",
            "label",
            "count",
            group.alias("_group"),
            (group % num_tasks).alias("_task"),
        )
        .filter(F.size("distance") > 0)
        .repartitionById(num_tasks, "_task")
        .groupBy("_task", "_group")
        .applyInArrow(
            count_group_votes,
            f"{candidates.select(*key_cols).schema.toDDL()}, {_OUTCOME_SCHEMA}",
        )
        .withColumn("predicted", predicted)
    )


def _vote_by_distance(table: pa.Table, key_cols: Sequence[str], max_k: int) -> pa.Table:
    """Return the class with the most cumulative votes at each distinct neighbour distance, for each query."""
    keys = np.nan_to_num(to_matrix(table, key_cols), nan=math.inf, posinf=math.inf)
    _, first_row_idx, query_idx = np.unique(
        keys, axis=0, return_index=True, return_inverse=True
    )
    query_idx = query_idx.repeat(pc.list_value_length(table["distance"]))
    distances, labels, counts = (
        np.asarray(pc.list_flatten(table[name]))
        for name in ("distance", "label", "count")
    )
    order = np.lexsort((distances, query_idx))
    query_idx, distances, labels, counts = (
        values[order] for values in (query_idx, distances, labels, counts)
    )
    starts = np.flatnonzero(
        np.append(
            True, (query_idx[1:] != query_idx[:-1]) | (distances[1:] != distances[:-1])
        )
    )
    ends = np.append(starts[1:], len(query_idx))
    query_starts = query_idx.searchsorted(query_idx[starts])

    def sum_query_prefix(offsets: np.ndarray, weights: np.ndarray) -> np.ndarray:
        prefix_sums = np.append(0, weights.cumsum())
        return prefix_sums[offsets] - prefix_sums[query_starts]

    predicted = np.zeros(len(starts), np.int32)
    votes = np.zeros(len(starts), np.int64)
    for class_idx in np.unique(labels):
        class_votes = sum_query_prefix(ends, counts * (labels == class_idx))
        predicted[class_votes > votes], votes = class_idx, np.maximum(
            votes, class_votes
        )
    first_k = sum_query_prefix(starts, counts) + 1
    voters = sum_query_prefix(ends, counts)
    last_k = np.where(
        np.diff(query_idx[starts], append=-1) != 0, max_k, np.minimum(voters, max_k)
    )
    return pa.table(
        {name: table[name].take(first_row_idx[query_idx[starts]]) for name in key_cols}
        | {"first_k": first_k.astype(np.int32), "last_k": last_k.astype(np.int32)}
        | {"predicted": predicted, "votes": votes, "voters": voters}
    ).filter(first_k <= max_k)

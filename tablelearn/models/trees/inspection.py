"""Expose fitted trees as queryable DataFrames."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.functions.categories import ordinal_code
from tablelearn.models.trees.features import (
    INDICATORS,
    MISSING,
    ORDERED,
    FeatureSpace,
    FeatureLayout,
)
from tablelearn.models.trees.nodes import Nodes
from tablelearn.operators.joins import lookup_join
from tablelearn.operators.ordering import number_rows
from tablelearn.runtime import materialize

NODE_SCHEMA = (
    "tree_no int, depth int, node bigint, left bigint, feature_no bigint, threshold double, missing_left boolean,"
    " left_codes array<bigint>, gain double, weight double, value double"
)


def to_node_batch(
    nodes: Nodes, layout: FeatureLayout, tree_no: np.ndarray
) -> pa.RecordBatch:
    """Convert nodes to a ``NODE_SCHEMA`` record batch. A node's seed identifies it within its tree and depth."""
    is_leaf = nodes.left < 0
    kind = np.array(layout.kinds)[nodes.column]
    seed = nodes.seed.view(np.int64)
    no_threshold = is_leaf | (kind != ORDERED)
    level = np.where(kind == INDICATORS, nodes.low, 1).astype(np.int64)
    feature_no = np.array(layout.first_features)[nodes.column] + level - 1
    offsets = nodes.members.searchsorted(np.arange(len(seed) + 1) << 32).astype(
        np.int32
    )
    return pa.record_batch(
        {
            "tree_no": tree_no,
            "depth": nodes.depth,
            "node": seed,
            "left": pa.array(seed[nodes.left], mask=is_leaf),
            "feature_no": pa.array(feature_no, mask=is_leaf),
            "threshold": pa.array(nodes.high, mask=no_threshold),
            "missing_left": pa.array(nodes.low == MISSING, mask=no_threshold),
            "left_codes": pa.ListArray.from_arrays(offsets, nodes.members % 2**32),
            "gain": pa.array(nodes.gain, mask=is_leaf),
            "weight": nodes.sums[:, 1].copy(),
            "value": pa.array(nodes.value, mask=~is_leaf),
        }
    )


def compute_feature_importance(nodes: DataFrame, space: FeatureSpace) -> DataFrame:
    """Return each ``feature`` with its ``splits`` count and share of all splits (``frequency``), ``gain`` and ``cover``.

    Cover is the total weight at split nodes. Rows are sorted by descending gain, and unused features have zeros.
    """
    splits = nodes.dropna(subset="left").select(
        "feature_no", F.lit(1).alias("splits"), "gain", "weight"
    )
    aggs = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in ("splits", "gain", "weight")
    ]
    totals = materialize(
        space.names.join(
            splits.groupBy("feature_no").agg(*aggs), "feature_no", "left"
        ).fillna(0)
    )
    grand_totals = totals.agg(*aggs).first()
    source_cols = {"frequency": "splits", "gain": "gain", "cover": "weight"}
    shares = [
        (F.col(source) / (grand_totals[source] or 1)).alias(name)
        for name, source in source_cols.items()
    ]
    return totals.select("feature", "column", "level", "splits", *shares).orderBy(
        F.desc("gain"), "feature"
    )


def number_nodes(nodes: DataFrame, first: int) -> DataFrame:
    """Number each tree's nodes breadth-first from ``first``, adding ``node_no``, ``left_child`` and ``right_child``."""
    nodes = number_rows(nodes, ["depth", "node"], "node_no", by=["tree_no"])
    nodes = materialize(nodes.withColumn("node_no", F.col("node_no") + (first - 1)))
    # Siblings differ only in the last bit of their seeds, so the right child directly follows the left.
    children = nodes.selectExpr(
        "tree_no",
        "depth - 1 AS depth",
        "node AS `left`",
        "node_no AS left_child",
        "node_no + 1 AS right_child",
    )
    return nodes.join(children, ["tree_no", "depth", "left"], "left")


def add_split_names(nodes: DataFrame, space: FeatureSpace) -> DataFrame:
    """Add the ``feature`` name and ``left_levels`` columns to numbered nodes."""
    named_nodes = lookup_join(nodes, space.names, "feature_no")
    if not space.features.nominal:
        return named_nodes.withColumn("left_levels", F.lit(None).cast("array<string>"))

    feature_no = ordinal_code(
        "feature", space.features.nominal, start=len(space.features.ordered)
    ).cast("bigint")
    levels = space.dictionary.table.select(
        feature_no.alias("feature_no"), "level_no", F.col("level").cast("string")
    )
    levels = levels.dropna(subset="feature_no")
    left_codes = nodes.select(
        "tree_no", "node_no", "feature_no", F.explode("left_codes").alias("level_no")
    )
    left_levels = (
        lookup_join(
            left_codes, levels, ["feature_no", "level_no"], small=space.dictionary.small
        )
        .groupBy("tree_no", "node_no")
        .agg(
            F.sort_array(F.collect_list(F.struct("level")))["level"].alias(
                "left_levels"
            )
        )
    )
    return named_nodes.join(left_levels, ["tree_no", "node_no"], "left")

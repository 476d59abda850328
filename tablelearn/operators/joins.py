"""Skew-resistant joins between a large DataFrame and a keyed lookup table.

Key matching is null-safe throughout, because null is treated as a category of its own.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from tablelearn.functions.columns import column, columns, is_in, unique_column_name
from tablelearn.runtime import (
    collect_bounded,
    materialize,
    shuffle_partitions,
    small_table,
    materialize_with_stats,
    task_count,
)

# A key is salted if it may account for this fraction of the rows; there are at most 1 / HOT_KEY_SHARE such keys.
HOT_KEY_SHARE = 0.002
MAX_SLICED_KEYS = 500_000
# Approximate limit, needed because a task sorts all of its slices before processing the first.
MAX_SLICES_PER_TASK = 4


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    small: bool | None = None,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` with a lookup table that has one row per join key.

    The lookup is materialized, then broadcast if its size is within the session's broadcast threshold. Otherwise
    both sides are shuffled, and hot keys are salted across all shuffle partitions.

    Args:
        how: ``left``, ``inner``, ``left_semi`` or ``left_anti``.
        small: Whether the lookup can be broadcast. Pass it if the lookup comes from a materialized table of known size.
        keys_from: A DataFrame, such as the source of ``df``, whose key columns are cheap to scan and have the same
            hot keys. If omitted, ``df`` is materialized before salting so that it is computed only once.
    """
    if small is None:
        materialized = materialize_with_stats(lookup_df)
        lookup_df, small = materialized.rows, materialized.small
    keys = [on] if isinstance(on, str) else list(on)
    base_names = [
        "key_hash",
        "salt",
        "copy",
        *(f"lookup_key_{i}" for i in range(len(keys))),
    ]
    key_hash, salt, replica, *aliases = (
        unique_column_name(name, df.columns + lookup_df.columns) for name in base_names
    )
    conditions = [
        column(key).eqNullSafe(F.col(alias)) for key, alias in zip(keys, aliases)
    ]
    renamed_df = lookup_df.withColumnsRenamed(dict(zip(keys, aliases)))
    if small:
        return df.join(F.broadcast(renamed_df), conditions, how).drop(*aliases)

    num_salts = shuffle_partitions(df.sparkSession)
    cast_keys = [
        F.col(alias).try_cast(df.schema[key].dataType)
        for key, alias in zip(keys, aliases)
    ]
    if keys_from is None:
        keys_from = df = materialize(df)
    hash_expr = F.xxhash64(*columns(keys)).alias(key_hash)
    is_hot = is_in(
        key_hash,
        keys_from.select(hash_expr).freqItems([key_hash], HOT_KEY_SHARE).first()[0],
    )
    salted_df = df.select("*", hash_expr).withColumn(
        salt, F.when(is_hot, _row_bucket(df, num_salts)).otherwise(0)
    )
    replicated_df = (
        renamed_df.withColumn(key_hash, F.xxhash64(*cast_keys))
        .withColumn(
            replica,
            F.explode(F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))),
        )
        .drop(key_hash)
    )
    return (
        salted_df.drop(key_hash)
        .join(replicated_df, [*conditions, F.col(salt) == F.col(replica)], how)
        .drop(*aliases, salt, replica)
    )


def semi_join(
    df: DataFrame, other_df: DataFrame, on: str, keys_from: DataFrame | None = None
) -> DataFrame:
    """Return the rows whose join key exists in ``other_df``."""
    return lookup_join(
        df, _distinct_keys(other_df, on), on, "left_semi", keys_from=keys_from
    )


def anti_join(
    df: DataFrame, other_df: DataFrame, on: str, keys_from: DataFrame | None = None
) -> DataFrame:
    """Return the rows whose join key does not exist in ``other_df``."""
    return lookup_join(
        df, _distinct_keys(other_df, on), on, "left_anti", keys_from=keys_from
    )


def mark_matches(
    df: DataFrame, other_df: DataFrame, on: str, output_col: str
) -> DataFrame:
    """Add a boolean column indicating whether each row's join key exists in ``other_df``."""
    flagged_df = lookup_join(
        df, _distinct_keys(other_df, on).withColumn(output_col, F.lit(True)), on
    )
    return flagged_df.withColumn(output_col, column(output_col).isNotNull())


def update_join(df: DataFrame, updates_df: DataFrame, on: str) -> DataFrame:
    """Overwrite columns of matched rows, even with nulls, and leave unmatched rows unchanged.

    ``updates_df`` must have one row per key. Columns missing from ``df`` are added, with nulls for unmatched rows.
    """
    update_cols = [name for name in updates_df.columns if name != on]
    joined_df = lookup_join(
        df,
        updates_df.select(column(on), F.struct(*columns(update_cols)).alias("_update")),
        on,
    )
    update = F.col("_update")
    merged_cols = {
        name: F.when(update.isNotNull(), update[name]).otherwise(
            column(name) if name in df.columns else None
        )
        for name in update_cols
    }
    return joined_df.withColumns(merged_cols).drop("_update")


def flatten_hierarchy(
    df: DataFrame,
    parents: Sequence[tuple[DataFrame, str]],
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Left-join ``df`` with a chain of ``(table, key)`` parents, each on a key from the previous level.

    Orphaned rows are kept. The parents are joined with each other first, so the large leaf table is joined only once.
    """
    (parent, key), *ancestors = parents
    return lookup_join(
        df,
        flatten_hierarchy(parent, ancestors, parent) if ancestors else parent,
        key,
        keys_from=keys_from,
    )


def join_group_summary(
    df: DataFrame, summary_df: DataFrame, by: Sequence[str] = (), small: bool = False
) -> DataFrame:
    """Join each group's aggregates onto ``df``, which should be materialized. Without ``by``, there is a single group.

    Args:
        small: The groups are inherently low-cardinality, like splits or folds, so broadcast without a size check.
    """
    if by:
        return lookup_join(df, summary_df, by, small=small or None, keys_from=df)
    (stats,) = collect_bounded(summary_df, 1, "summary rows")
    return df.withColumns(
        {
            field.name: F.lit(stats[field.name]).cast(field.dataType)
            for field in summary_df.schema
        }
    )


def sliced_cogroup(
    probe_df: DataFrame,
    index_df: DataFrame,
    key: str,
    load: Column,
    max_load: int,
    keys: int,
) -> PandasCogroupedOps:
    """Cogroup probe rows with the index rows that share their key, splitting skewed keys across tasks.

    If a key's total ``load`` exceeds ``max_load``, its probe rows are split into slices and its index rows are
    replicated to each slice. ``key`` is an ``int`` column in both DataFrames with about ``keys`` consecutive
    values. The task count scales with the number of slices, even if the session has few shuffle partitions.
    """
    skew_df = (
        probe_df.groupBy(key)
        .agg(F.ceil(F.sum(load) / max_load).alias("slices"))
        .filter(F.col("slices") > 1)
    )
    hot_keys = collect_bounded(skew_df, MAX_SLICED_KEYS, "overloaded keys")
    # A key's slices get consecutive IDs after the key range, so no two of them land in the same task.
    *offsets, num_groups = accumulate((row.slices for row in hot_keys), initial=keys)
    group_id = column(key)
    if hot_keys:
        slice_rows = [(*row, offset) for row, offset in zip(hot_keys, offsets)]
        slices_df = F.broadcast(
            small_table(
                probe_df.sparkSession, slice_rows, f"{key} int, _slices int, _first int"
            )
        )
        slices, group_id = F.coalesce("_slices", F.lit(1)), F.coalesce(
            "_first", group_id
        ) + F.col("_slice")
        probe_df = probe_df.join(slices_df, key, "left").withColumn(
            "_slice", _row_bucket(probe_df, slices)
        )
        index_df = index_df.join(slices_df, key, "left").withColumn(
            "_slice", F.explode(F.sequence(F.lit(0), slices - 1))
        )
    max_slices = max((row.slices for row in hot_keys), default=1)
    num_tasks = max(
        max_slices,
        task_count(probe_df.sparkSession, num_groups),
        math.ceil(num_groups / MAX_SLICES_PER_TASK),
    )

    def partition_and_group(df: DataFrame) -> GroupedData:
        # Re-alias the columns, because Spark rejects a cogroup whose sides share columns from the same lineage.
        aliased_cols = [column(name).alias(name) for name in df.columns]
        df = df.select(*aliased_cols, F.pmod(group_id, num_tasks).alias("_task"))
        # Groups are few and compute-heavy, so neither hash partitioning nor size-based coalescing would balance them.
        return df.repartitionById(num_tasks, "_task").groupBy("_task", key)

    return partition_and_group(probe_df).cogroup(partition_and_group(index_df))


def _distinct_keys(df: DataFrame, key: str) -> DataFrame:
    return df.select(column(key)).distinct()


def _row_bucket(df: DataFrame, num_buckets: Column | int) -> Column:
    """Return a deterministic hash bucket for each row, so that task retries send it to the same partition."""
    hashable_cols = [name for name, sql_type in df.dtypes if "map<" not in sql_type]
    return F.pmod(F.xxhash64(*columns(hashable_cols)), num_buckets).cast("int")

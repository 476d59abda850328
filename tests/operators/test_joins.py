import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tablelearn.operators.joins import (
    anti_join,
    lookup_join,
    semi_join,
    sliced_cogroup,
    update_join,
)
from tablelearn.runtime import small_table
from tests.support import assert_same_rows, physical_plan


@pytest.fixture(params=["broadcast", "salted"])
def either_strategy(request):
    if request.param == "salted":
        request.getfixturevalue("no_broadcast")


@pytest.fixture
def rows(spark):
    return small_table(
        spark,
        [(1, "a", 10), (2, "a", 20), (3, None, 30), (4, "z", 40)],
        "id int, `k.ey` string, v int",
    )


def test_update_join_overwrites_with_nulls_and_matches_null_keys(
    spark, rows, either_strategy
):
    updates_df = small_table(
        spark,
        [("a", None, "x"), (None, 5, "y"), ("b", 6, "z")],
        "`k.ey` string, v int, new string",
    )
    expected = [
        (1, "a", None, "x"),
        (2, "a", None, "x"),
        (3, None, 5, "y"),
        (4, "z", 40, None),
    ]
    assert_same_rows(update_join(rows, updates_df, "k.ey"), expected)


def test_lookup_join_preserves_columns_that_collide_with_internal_names(
    spark, rows, either_strategy
):
    left_df = rows.withColumns(
        dict.fromkeys(["_key_hash", "_SALT", "_lookup_key_0"], F.lit(7))
    )
    lookup_df = small_table(
        spark, [("a", 8, 9)], "`k.ey` string, _copy int, __salt int"
    )
    expected = [(*row, 7, 7, 7, 8, 9) for row in rows.head(2)]
    assert_same_rows(lookup_join(left_df, lookup_df, "k.ey", "inner"), expected)


def test_semi_and_anti_joins_are_complementary(spark, rows, either_strategy):
    right_df = small_table(spark, [("a",), ("a",), (None,)], "`k.ey` string")
    assert_same_rows(semi_join(rows, right_df, "k.ey").select("id"), [(1,), (2,), (3,)])
    assert_same_rows(anti_join(rows, right_df, "k.ey").select("id"), [(4,)])


def test_hot_key_is_salted_when_lookup_is_too_large_to_broadcast(
    spark, no_broadcast, many_partitions
):
    facts_df = spark.range(21_000).withColumn(
        "key", F.when(F.col("id") % 2 == 0, F.col("id"))
    )
    lookup_df = facts_df.select(
        F.col("key").cast("int"), F.coalesce("key", F.lit(-1)).alias("value")
    ).distinct()
    joined_df = lookup_join(facts_df, lookup_df, "key")
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert "Broadcast" not in physical_plan(joined_df)
    assert sum(partition_sizes) == 21_000 and max(partition_sizes) < 7_000
    assert (
        joined_df.filter(F.col("value") == F.coalesce("key", F.lit(-1))).count()
        == 21_000
    )


def test_hot_key_detection_does_not_recompute_input(spark, no_broadcast):
    rows_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_computed.add(len(batch))
            yield batch

    assert (
        lookup_join(
            spark.range(100).mapInArrow(count_rows, "id bigint"),
            spark.range(50),
            "id",
            "inner",
        ).count()
        == 50
    )
    assert rows_computed.value == 100


def test_sliced_cogroup_splits_hot_key_and_replicates_index_rows(spark):
    probes_df = spark.range(3_000).withColumn(
        "key", F.least(F.col("id"), F.lit(2)).cast("int")
    )
    index_df = small_table(spark, [(1, 10), (2, 20), (2, 21)], "key int, value int")

    def count_group_rows(left, right):
        return pa.table(
            {
                "key": [left["key"][0].as_py()],
                "probes": [len(left)],
                "held": [len(right)],
            }
        )

    cogrouped = sliced_cogroup(
        probes_df, index_df, "key", F.lit(1), max_load=500, keys=3
    )
    groups = cogrouped.applyInArrow(
        count_group_rows, "key bigint, probes bigint, held bigint"
    ).collect()
    assert sum(group.probes for group in groups) == 3_000
    assert all(group.probes < 650 and group.held == group.key for group in groups)


@pytest.mark.parametrize("keys", [6, 60])
def test_sliced_cogroup_limits_slices_per_task(spark, keys):
    probes_df, index_df = (
        spark.range(size).selectExpr("id", f"int(id % {keys}) AS key")
        for size in (3_000, keys)
    )

    def count_group_rows(left, right):
        return pa.table({"probes": [len(left)], "held": [len(right)]})

    cogrouped = sliced_cogroup(
        probes_df, index_df, "key", F.lit(1), max_load=80, keys=keys
    )
    groups_df = cogrouped.applyInArrow(
        count_group_rows, "probes bigint, held bigint"
    ).withColumn("task", F.spark_partition_id())
    probe_counts, index_counts, task_ids = zip(*groups_df.collect())
    assert (
        sum(probe_counts) == 3_000
        and set(index_counts) == {1}
        and max(map(task_ids.count, task_ids)) <= 4
    )

import pickle
from functools import partial
from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlparse

import numpy as np
import pytest

from tablelearn.models import blocks
from tablelearn.models.blocks import Blocks, add_up
from tablelearn.session import session_setting


@pytest.mark.parametrize("fan_in", [32, 2])
def test_each_pass_uses_its_own_parameters_and_survives_cache_eviction(
    spark, monkeypatch, fan_in
):
    monkeypatch.setattr(blocks, "FAN_IN", fan_in)
    large_request = np.random.default_rng(0).random(200_000)
    with Blocks(
        spark.range(100), lambda table: np.asarray(table["id"]), ["id"], min_task_rows=1
    ) as cached:
        run_pass = partial(
            cached.aggregate, lambda block, factor: [block.sum() * factor]
        )
        assert [run_pass(factor)[0] for factor in (1, 2)] == [4_950, 9_900]
        assert run_pass(large_request)[0] == pytest.approx(4_950 * large_request)
        cached.update(np.ones_like, np.add)
        cached.update(lambda block: 2 * block, np.add)
        for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            rdd.unpersist(True)
        assert run_pass(1) == (4_950 + 2 * 5_050,)
        actual = cached.aggregate_each(
            lambda block, n: [len(block) * n],
            [1, 2, 3],
            add_up,
            lambda sums, n: [n, *sums],
        )
        assert actual == [(1, 100), (2, 200), (3, 300)]


@pytest.mark.parametrize("fan_in", [32, 2])
def test_results_are_merged_in_block_order(spark, monkeypatch, fan_in):
    def concat_results(results, _request):
        return [np.concatenate([result[0] for result in results])]

    def add_offset(block, offset):
        return [block + offset]

    monkeypatch.setattr(blocks, "FAN_IN", fan_in)
    df = spark.range(100).repartition(3)
    with Blocks(
        df,
        lambda table: np.asarray(table["id"]),
        ["id"],
        min_task_rows=1,
        by_range=True,
    ) as cached:
        actual = [cached.aggregate(add_offset, 0, concat_results)]
        actual += cached.aggregate_each(
            add_offset, [1, 2], concat_results, lambda merged, _offset: merged
        )
    assert [ids.tolist() for (ids,) in actual] == [
        list(range(offset, offset + 100)) for offset in range(3)
    ]


def test_small_requests_reuse_rdd_and_clear_local_property(spark):
    sc = spark.sparkContext
    with Blocks(
        spark.range(100), lambda table: np.asarray(table["id"]), ["id"], min_task_rows=1
    ) as cached:
        run_pass = partial(
            cached.aggregate, lambda block, factor: [len(block) * factor]
        )
        run_pass(1)
        rdd_id_before = sc.emptyRDD().id()
        assert [run_pass(factor) for factor in (2, 3)] == [(200,), (300,)]
        assert sc.emptyRDD().id() == rdd_id_before + 1
    assert sc.getLocalProperty("tablelearn.requests") is None


def test_steps_are_cached_recomputed_after_eviction_and_cleared_by_reset(spark):
    def sum_block(block, _request):
        return [block.sum()]

    rdd_ids_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    with Blocks(
        spark.range(100), lambda table: np.asarray(table["id"]), ["id"], min_task_rows=1
    ) as cached:
        for increment, expected in [(1, 5_050), (2, 5_250)]:
            cached.advance(np.add, increment)
            assert cached.aggregate(sum_block, None) == (expected,)
        (latest_rdd_id,) = (
            set(persisted_rdds := spark.sparkContext._jsc.getPersistentRDDs())
            - rdd_ids_before
        )
        persisted_rdds[latest_rdd_id].unpersist(True)
        assert cached.aggregate(sum_block, None) == (5_250,)
        cached.reset()
        assert cached.aggregate(sum_block, None) == (4_950,)


def test_uncached_step_is_sent_with_each_request_and_reuses_rdd(spark):
    def sum_block(block, _request):
        return [block.sum()]

    sc = spark.sparkContext
    with Blocks(
        spark.range(100), lambda table: np.asarray(table["id"]), ["id"], min_task_rows=1
    ) as cached:
        cached.advance(np.add, 1, keep=False)
        assert [cached.aggregate(sum_block, None) for _ in range(2)] == [(5_050,)] * 2
        rdd_id_before = sc.emptyRDD().id()
        cached.advance(np.add, 2, keep=False)
        assert cached.aggregate(sum_block, None) == (5_150,)
        assert sc.emptyRDD().id() == rdd_id_before + 1
        assert cached.aggregate(sum_block, bytes(2 * blocks.MAX_PROPERTY_BYTES)) == (
            5_150,
        )
        cached.advance(np.add, 3)
        assert cached.aggregate(sum_block, None) == (5_250,)


def test_aggregate_returns_large_results_and_propagates_task_errors(spark):
    def fill_array(block, size):
        return [np.full(size, len(block))]

    with Blocks(
        spark.range(100), lambda table: np.asarray(table["id"]), ["id"], min_task_rows=1
    ) as cached:
        with pytest.raises(Exception, match="negative dimensions"):
            cached.aggregate(fill_array, -1)
        assert np.array_equal(
            cached.aggregate(fill_array, 1_000_000)[0], np.full(1_000_000, 100)
        )


def test_update_checkpoints_only_new_state(spark):
    with Blocks(
        spark.range(200_000),
        lambda table: (np.asarray(table["id"]), 0),
        ["id"],
        min_task_rows=1,
    ) as cached:
        checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
        files_before = set(checkpoint_dir.rglob("part-*"))
        cached.update(lambda block: 1, lambda block, state: (block[0], state))
        assert (
            0
            < sum(
                file.stat().st_size
                for file in set(checkpoint_dir.rglob("part-*")) - files_before
            )
            < 10_000
        )


def test_bound_method_kernel_is_broadcast_once(spark):
    class Counter:
        def count(self, block, _request):
            return [len(block)]

    counter, sc = Counter(), spark.sparkContext
    with Blocks(
        spark.range(100), lambda table: np.asarray(table["id"]), ["id"], min_task_rows=1
    ) as cached:
        with patch.object(sc, "broadcast", wraps=sc.broadcast) as broadcast_spy:
            assert [cached.aggregate(counter.count, None) for _ in range(3)] == [
                (100,)
            ] * 3
    assert broadcast_spy.call_count == 1


def test_empty_input_raises(spark):
    with pytest.raises(ValueError, match="no rows"):
        Blocks(spark.range(0), list, ["id"], min_task_rows=1)


def test_aggregate_each_does_not_leak_shuffles(spark):
    def get_shuffle_ids():
        statuses = (
            spark._jvm.org.apache.spark.SparkEnv.get()
            .mapOutputTracker()
            .shuffleStatuses()
        )
        return set(statuses.keys().mkString(" ").split())

    with Blocks(
        spark.range(100), lambda table: np.asarray(table["id"]), ["id"], min_task_rows=1
    ) as cached:
        shuffle_ids_before = get_shuffle_ids()
        assert cached.aggregate_each(
            lambda block, n: [len(block) * n], [2], add_up, lambda sums, n: sums
        ) == [(200,)]
        assert get_shuffle_ids() <= shuffle_ids_before


def test_task_streams_blocks_and_merges_incrementally(spark):
    def merge_counts(results, _request):
        row_counts, max_fan_ins = zip(*results)
        return [sum(row_counts), max(len(results), *max_fan_ins)]

    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "10"):
        cached = Blocks(
            spark.range(320), len, ["id"], min_task_rows=1_000, block_rows=10
        )
    with cached:
        assert cached.tasks == 2
        assert cached.aggregate(
            lambda block, _request: [block, 0], None, merge_counts
        ) == (320, 3)


def test_multiple_task_waves_send_one_compressed_result_to_driver(spark, monkeypatch):
    received = []

    def collect(rdd):
        received.extend(rdd.collect())
        return received

    monkeypatch.setattr(blocks, "quick_collector", lambda sc: collect)
    with Blocks(spark.range(100), len, ["id"], min_task_rows=1, block_rows=1) as cached:
        assert cached.tasks > spark.sparkContext.defaultParallelism
        (total,) = cached.aggregate(lambda block, size: [np.full(size, block)], 100_000)
    assert (
        (total == 100).all()
        and len(received) == 1
        and len(pickle.dumps(received)) < total.nbytes / 10
    )


def test_large_task_results_are_merged_incrementally_in_order(spark):
    def concat_results(results, _request):
        ids, max_fan_ins, padding = zip(*results)
        return [np.concatenate(ids), max(len(results), *max_fan_ins), padding[0]]

    df = spark.range(100)
    with Blocks(
        df,
        lambda table: np.asarray(table["id"]),
        ["id"],
        min_task_rows=1,
        by_range=True,
    ) as cached:
        assert cached.tasks == 4
        ((ids, max_fan_in),) = cached.aggregate_each(
            lambda block, size: [block, 0, bytes(size)],
            [10 * 2**20],
            concat_results,
            lambda merged, _size: merged[:2],
        )
    assert ids.tolist() == list(range(100)) and max_fan_in == 2

"""Training data cached on the executors as NumPy blocks for iterative model fitting.

Each pass runs a kernel on every block and combines the results by tree aggregation, as MLlib's optimisers do. Only
results from adjacent partitions are merged, in partition order, so merge functions can rely on the row order and sums
do not depend on task completion order.

Blocks are stored in an RDD to avoid query planning on each pass. Kernels are broadcast once and the request is sent
as a job property, so the same RDD is reused across passes. Results are serialized as compressed plain tuples,
without class definitions.
"""

import gc
import math
import pickle
from base64 import b64decode, b64encode
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any, Self

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel, TaskContext, cloudpickle
from pyspark.sql import DataFrame

from tablelearn.functions.columns import ColumnOrName, columns
from tablelearn.runtime import materialize, materialize_with_stats
from tablelearn.session import job_property, unbatch_rdd, quick_collector

BLOCK_ROWS = 60_000
MAX_BLOCKS_PER_TASK = 16
# Approximate maximum number of partial results merged at one node of the aggregation tree.
FAN_IN = 32
# Job properties are written to the event log, so larger requests are sent in the closure of a new RDD.
MAX_PROPERTY_BYTES = 32 * 2**10
# If long-running tasks return more than this in total, the next pass of that type merges on the executors.
MAX_UNMERGED_BYTES = 2**20
# Approximate limit on decompressed task results buffered before merging them into the running result.
MAX_EXPANDED_BYTES = 16 * 2**20

_LONG_TASK_ROWS = 150_000
_REQUESTS_PROPERTY = "tablelearn.requests"
_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK
_ALLOCATOR_WARMUP_BYTES = 30 * 2**20
_RESULTS_PER_BATCH = 3

Kernel = Callable[[Any, Any], Any]
# Takes the ordered results of consecutive block ranges and their request.
Merge = Callable[[Sequence, Any], Any]
# (request index, position of the block range within its tree level, compressed result)
_PartialResult = tuple[int, int, tuple[int, bytes]]


def add_up(results: Sequence[Sequence[np.ndarray]], _request: Any) -> list[np.ndarray]:
    """Sum the corresponding arrays across results."""
    return [sum(arrays) for arrays in zip(*results)]


class Blocks:
    """Checkpointed and cached blocks of training rows. Use as a context manager to unpersist on exit.

    Attributes:
        size: Number of rows.
        tasks: Number of partitions.
    """

    def __init__(
        self,
        rows: DataFrame,
        pack: Callable[[pa.Table], Any],
        order: Sequence[ColumnOrName],
        min_task_rows: int,
        block_rows: int = BLOCK_ROWS,
        by_range: bool = False,
    ):
        """Repartition the rows evenly and use ``pack`` to build blocks of about ``block_rows`` rows.

        Args:
            order: Expressions that uniquely identify a row, used as the partition and sort keys.
            min_task_rows: Row count below which a task's startup overhead outweighs its work.
            by_range: Use range instead of hash partitioning, so each block covers a contiguous range of ``order``.
        """
        materialized = materialize_with_stats(rows)
        if not materialized.size:
            raise ValueError("There are no rows to train on.")
        self.size = materialized.size
        cores = rows.sparkSession.sparkContext.defaultParallelism
        parallelism = min(cores, math.ceil(self.size / min_task_rows))
        min_tasks = math.ceil(self.size / (block_rows * MAX_BLOCKS_PER_TASK))
        # Round up to full waves, since a small final wave would leave most cores idle on every pass.
        self.tasks = max(
            2,
            parallelism,
            min_tasks if min_tasks <= cores else cores * math.ceil(min_tasks / cores),
        )
        # With more than one wave of tasks, an extra stage is cheap and bounds the data sent to the driver.
        self._most_parts = FAN_IN if self.tasks <= max(2, cores) else 1
        self._was_bulky: dict[int, bool] = {}
        repartition = (
            materialized.rows.repartitionByRange
            if by_range
            else materialized.rows.repartition
        )
        partitioned_df = repartition(self.tasks, *columns(order)).sortWithinPartitions(
            *columns(order)
        )

        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for table in _rebatch(batches, block_rows):
                yield pa.record_batch({"block": [cloudpickle.dumps(pack(table))]})

        self._stored = materialize(
            partitioned_df.mapInArrow(pack_batches, "block binary")
        )
        self._cached = self._as_packed()
        self._repeated_step = None
        self._set_aside: dict[Callable, RDD] = {}
        self._collect = quick_collector(self._cached.context)
        _warm_up_allocator()
        self._code, self._numbers = None, {}
        self._scan, self._scanned = None, None
        self._superseded: list[RDD | Broadcast] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.release()

    def release(self) -> None:
        """Unpersist the cached RDDs and broadcast variables to free executor memory."""
        caches = [self._cached, *self._set_aside.values(), *self._superseded]
        for resource in filter(None, [*caches, self._code and self._code.broadcast]):
            resource.unpersist()

    def aggregate(self, kernel: Kernel, request: Any, merge: Merge = add_up) -> tuple:
        """Run ``kernel(block, request)`` on every block in one pass and merge the results."""
        code, pass_id = self._shared(kernel, merge)
        partials, encoded_requests = self._parts(code, pass_id, [request])
        with job_property(partials.context, _REQUESTS_PROPERTY, encoded_requests):
            merged = self._merged_down(
                partials,
                code,
                pass_id,
                [request],
                1 if self._was_bulky.get(pass_id) else self._most_parts,
            )
            collected = (
                self._collect(partials)
                if merged is partials
                else self._collect_shuffled(merged)
            )
        unmerged_bytes = self.tasks * max(
            len(payload) for *_, (_, payload) in collected
        )
        self._was_bulky[pass_id] = (
            unmerged_bytes > MAX_UNMERGED_BYTES
            and self.size >= self.tasks * _LONG_TASK_ROWS
        )
        return self._after_pass(code.value[pass_id].merged(collected, request))

    def aggregate_each(
        self, kernel: Kernel, requests: Sequence, merge: Merge, finalize: Kernel
    ) -> list[tuple]:
        """Aggregate multiple requests on the executors in one pass, collecting only ``finalize(sums, request)``."""
        code, pass_id = self._shared(kernel, merge, finalize)

        def finalize_result(result: _PartialResult) -> tuple:
            request_id, _, sums = result
            return request_id, tuple(
                code.value[pass_id].conclude(
                    _deserialize_result(sums), requests[request_id]
                )
            )

        partials, encoded_requests = self._parts(code, pass_id, requests)
        with job_property(partials.context, _REQUESTS_PROPERTY, encoded_requests):
            results = dict(
                self._collect_shuffled(
                    self._merged_down(partials, code, pass_id, requests, 1).map(
                        finalize_result
                    )
                )
            )
        return self._after_pass(
            [results[request_id] for request_id in range(len(requests))]
        )

    def exchange(
        self, kernel: Kernel, request: Any, merge: Merge, num_groups: int
    ) -> list:
        """Shuffle the ``(group, value)`` pairs that ``kernel`` emits for each block and merge each group in one task.

        Group ids start at 0. Returns the results of the non-empty groups in group order.
        """
        (code, pass_id), step = self._shared(kernel, merge), self._repeated_step

        def emit_pairs(blocks: Iterable) -> Iterator[tuple[int, Any]]:
            return (
                pair
                for block in _apply_step(code, step, blocks)
                for pair in code.value[pass_id].kernel(block, request)
            )

        def merge_partition(pairs: Iterable[tuple[int, Any]]) -> list:
            values = [value for _, value in pairs]
            return [code.value[pass_id].merge(values, request)] if values else []

        results = (
            self._cached.mapPartitions(emit_pairs)
            .partitionBy(num_groups, int)
            .mapPartitions(merge_partition)
        )
        return self._after_pass(self._collect_shuffled(results))

    def advance(self, step: Kernel, request: Any, keep: bool = True) -> None:
        """Lazily replace each block with ``step(block, request)``. The next pass computes and caches the result.

        If an executor is lost, its blocks are recomputed by replaying the steps since the last :meth:`update`.

        Args:
            keep: If false, every pass recomputes the step, and the next transformation starts from the blocks as
                they were before this call.
        """
        code, pass_id = self._shared(step)
        self._repeated_step = None if keep else (pass_id, request)
        if keep:
            self._superseded.append(self._cached)
            self._cached = _cache(
                self._cached.map(
                    lambda block: code.value[pass_id].kernel(block, request)
                )
            )

    def advance_with(
        self, extract: Callable[[Any], Any], step: Kernel, request: Any
    ) -> None:
        """Like :meth:`advance`, but ``step`` receives the pair ``(block, extract(original_block))``.

        The extracted data is cached separately, so ``step`` can drop it from the blocks and other passes can skip it.
        """
        if extract not in self._set_aside:
            self._set_aside[extract] = _cache(self._packed().map(extract))
        (code, pass_id), pairs = self._shared(step), self._cached.zip(
            self._set_aside[extract]
        )
        self._superseded.append(self._cached)
        self._cached, self._repeated_step = (
            _cache(pairs.map(lambda pair: code.value[pass_id].kernel(pair, request))),
            None,
        )

    def reset(self) -> None:
        """Restore the original packed blocks."""
        self._superseded.append(self._cached)
        self._cached, self._repeated_step = self._as_packed(), None

    def update(
        self, compute: Callable[[Any], Any], attach: Callable[[Any, Any], Any]
    ) -> None:
        """Replace each block with ``attach(original_block, compute(block))``.

        Only the output of ``compute`` is checkpointed. The rest of the block is never rewritten.
        """
        state = _cache(self._cached.map(compute))
        state.checkpoint()
        updated = _cache(
            unbatch_rdd(self._packed()).zip(state).map(lambda pair: attach(*pair))
        )
        self._superseded += [state, self._cached]
        self._after_pass(updated.count())
        self._cached, self._repeated_step = updated, None

    def to_rows(
        self, unpack: Callable[[Any], pa.RecordBatch], schema: str
    ) -> DataFrame:
        """Build a DataFrame by applying ``unpack`` to each original packed block."""

        def unpack_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                unpack(pickle.loads(block.as_buffer()))
                for batch in batches
                for block in batch["block"]
            )

        return self._stored.mapInArrow(unpack_batches, schema)

    def _as_packed(self) -> RDD:
        return _cache(self._packed())

    def _packed(self) -> RDD:
        return self._stored.rdd.map(lambda row: pickle.loads(row.block))

    def _parts(
        self, code: "_Code", pass_id: int, requests: Sequence
    ) -> tuple[RDD, str | None]:
        """Return an RDD of per-task partial results and the job property value needed to compute it, if any."""
        pickled = cloudpickle.dumps((self._repeated_step, pass_id, requests))
        if len(pickled) > MAX_PROPERTY_BYTES:
            return (
                self._cached.mapPartitionsWithIndex(partial(_scan_task, code, pickled)),
                None,
            )
        if self._scanned != (cache_key := (self._cached, code.broadcast)):
            self._scan, self._scanned = (
                self._cached.mapPartitionsWithIndex(partial(_scan_task, code, None)),
                cache_key,
            )
        return self._scan, b64encode(pickled).decode()

    def _merged_down(
        self,
        partials: RDD,
        code: "_Code",
        pass_id: int,
        requests: Sequence,
        max_partials: int,
    ) -> RDD:
        """Tree-reduce adjacent partial results to at most ``max_partials`` per request, with one shuffle per level."""

        def get_group_key(level_width: int, result: _PartialResult) -> int:
            return result[0] * level_width + result[1] // FAN_IN

        level_width = self.tasks
        while level_width > max_partials:
            level_width = math.ceil(level_width / FAN_IN)
            grouped = partials.groupBy(
                partial(get_group_key, level_width), len(requests) * level_width
            )
            partials = grouped.map(
                lambda group: code.value[pass_id].combine(list(group[1]), requests)
            )
        return partials

    def _collect_shuffled(self, results: RDD) -> list:
        """Collect the results and clean up their shuffle files, which would otherwise accumulate until a JVM GC."""
        collected = self._collect(results)
        results.cleanShuffleDependencies()
        return collected

    def _after_pass(self, result: Any) -> Any:
        while self._superseded:
            self._superseded.pop().unpersist()
        return result

    def _shared(self, *functions: Callable) -> tuple["_Code", int]:
        """Register a pass's functions and return the broadcast code for all passes, with this pass's index.

        Workers keep only their latest task's broadcasts, so separate broadcasts would be reloaded repeatedly.
        """
        if functions not in self._numbers:
            self._numbers[functions] = len(self._numbers)
            self._superseded += [self._code.broadcast] if self._code else []
            passes = [_PassFunctions(*registered) for registered in self._numbers]
            self._code = _Code(
                passes, self._cached.context.broadcast(_CodeBundle(passes))
            )
        return self._code, self._numbers[functions]


@dataclass(frozen=True)
class _PassFunctions:
    """The functions that define one type of pass."""

    kernel: Kernel
    merge: Merge = add_up
    conclude: Kernel | None = None

    def scan(
        self, task: int, blocks: Iterable, requests: Sequence
    ) -> Iterator[_PartialResult]:
        """Yield this task's partial result for each request, or nothing if the partition is empty.

        Only one block and a few results per request are held in memory at a time.
        """
        buffers = [[] for _ in requests]
        for block in blocks:
            for results, request in zip(buffers, requests):
                if len(results) == _RESULTS_PER_BATCH:
                    results[:] = [self.merge(results, request)]
                results.append(self.kernel(block, request))
        for request_id, request in enumerate(requests):
            if results := buffers.pop(0):
                yield request_id, task, _serialize_result(
                    tuple(self.merge(results, request))
                )

    def combine(
        self, neighbours: Sequence[_PartialResult], requests: Sequence
    ) -> _PartialResult:
        """Combine up to ``FAN_IN`` adjacent partial results for the same request into one."""
        request_id, position, _ = neighbours[0]
        return (
            request_id,
            position // FAN_IN,
            _serialize_result(self.merged(neighbours, requests[request_id])),
        )

    def merged(self, partials: Iterable[_PartialResult], request: Any) -> tuple:
        """Merge adjacent partial results in order, decompressing them incrementally to bound memory use."""
        results, buffered_bytes = [], 0
        for *_, (size, payload) in sorted(partials, key=lambda result: result[1]):
            if len(results) > 1 and buffered_bytes + size > MAX_EXPANDED_BYTES:
                results = [self.merge(results, request)]
                buffered_bytes = 0
            results.append(_deserialize_result((size, payload)))
            buffered_bytes += size
        return tuple(self.merge(results, request))

    def __setstate__(self, state: dict) -> None:
        """Restore state on a worker and reduce per-task GC and allocation overhead, which can dominate a short pass."""
        vars(self).update(state)
        if not gc.get_freeze_count():
            # Workers run a full GC after each task, which would otherwise rescan all imported libraries.
            gc.freeze()
            _warm_up_allocator()


@dataclass(frozen=True)
class _Code:
    """Driver-side handle to the pass functions. Pickles as ``broadcast``, whose ``value`` is a copy of them.

    The driver must not unpickle that copy, as doing so would overwrite the methods of its own classes.
    """

    value: list[_PassFunctions]
    broadcast: Broadcast

    def __reduce__(self) -> tuple:
        return self.broadcast.__reduce__()


@dataclass(frozen=True)
class _CodeBundle:
    """Wrapper that unpickles as ``content``, even on executors without this package installed."""

    content: Any

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.content),)


def _serialize_result(result: tuple) -> tuple[int, bytes]:
    pickled = cloudpickle.dumps(result)
    return len(pickled), pa.compress(pickled, "zstd", asbytes=True)


def _deserialize_result(compressed: tuple[int, bytes]) -> tuple:
    size, payload = compressed
    return pickle.loads(pa.decompress(payload, size, "zstd", asbytes=True))


def _cache(blocks: RDD) -> RDD:
    return unbatch_rdd(blocks).persist(_STORAGE_LEVEL)


def _scan_task(
    code: Broadcast, pickled: bytes | None, task: int, blocks: Iterable
) -> Iterator[_PartialResult]:
    """Compute a task's partial results, reading the step, pass id and requests from ``pickled`` or the job property."""
    step, pass_id, requests = pickle.loads(
        pickled or b64decode(TaskContext.get().getLocalProperty(_REQUESTS_PROPERTY))
    )
    return code.value[pass_id].scan(task, _apply_step(code, step, blocks), requests)


def _apply_step(
    code: Broadcast, step: tuple[int, Any] | None, blocks: Iterable
) -> Iterable:
    """Apply the uncached step that is recomputed on every pass, if there is one."""
    if step is None:
        return blocks
    pass_id, request = step
    return (code.value[pass_id].kernel(block, request) for block in blocks)


def _warm_up_allocator() -> None:
    """Allocate and free a large buffer so the C allocator reuses smaller ones instead of mapping new pages for each."""
    np.empty(_ALLOCATOR_WARMUP_BYTES, np.uint8)


def _rebatch(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        pending.append(batch)
        if sum(map(len, pending)) >= rows:
            yield pa.Table.from_batches(pending)
            pending = []
    if pending:
        yield pa.Table.from_batches(pending)

"""Helpers for intermediate data: large results go to shared storage, and in-memory use requires a size check."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DataType, NumericType, StructType

from tablelearn.functions.columns import column

MAX_CONCURRENT_STEPS = 8

_ROW_OVERHEAD_BYTES = 16
_FIELD_BYTES = 8
_FIXED_WIDTH = (NumericType, BooleanType)
_BYTE_UNITS = {"": 1, "k": 2**10, "m": 2**20, "g": 2**30, "t": 2**40, "p": 2**50}


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset, and then gets a temporary folder.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tablelearn-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{shared_folder(spark)}/tablelearn-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and save it as a reliable checkpoint, which survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


class MaterializedTable(NamedTuple):
    """A checkpointed DataFrame, its row count and in-memory size, and whether it is ``small`` enough to broadcast."""

    rows: DataFrame
    size: int
    size_bytes: int
    small: bool


def materialize_with_stats(df: DataFrame) -> MaterializedTable:
    """Materialize ``df`` and compute its row count and estimated size."""
    stored = materialize(df)
    ((row_count, size_bytes),) = stored.agg(
        F.count("*"), F.coalesce(F.sum(row_bytes(stored)), F.lit(0))
    ).collect()
    return MaterializedTable(
        stored,
        row_count,
        size_bytes,
        within_broadcast_limit(df.sparkSession, size_bytes),
    )


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small result to the driver, raising an error instead of truncating if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(
            f"Found more than {limit:,} {description}, which is more than this operator supports."
        )
    return rows


def small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from in-memory rows, such as fitted parameters or summary statistics."""
    struct = StructType.fromDDL(schema)
    columns = list(zip(*rows)) or [()] * len(struct)
    return spark.createDataFrame(
        pa.table([pa.array(values) for values in columns], names=struct.names), struct
    )


def repartition_if_few_files(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` if there are fewer input files than cores. Use before expensive per-row work."""
    spark = df.sparkSession
    if len(df.inputFiles()) >= spark.sparkContext.defaultParallelism:
        return df
    return df.repartition(shuffle_partitions(spark), *keys)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def task_count(spark: SparkSession, num_items: int) -> int:
    """Return the task count for expensive work items: one per item, capped at the session's parallelism."""
    return max(
        1,
        min(
            num_items,
            max(shuffle_partitions(spark), spark.sparkContext.defaultParallelism),
        ),
    )


def row_bytes(df: DataFrame) -> Column:
    """Estimate the size in bytes of each row in a join's hash table."""
    sizes = (_value_bytes(column(field.name), field.dataType) for field in df.schema)
    return sum(sizes, F.lit(_ROW_OVERHEAD_BYTES).cast("bigint"))


def within_broadcast_limit(spark: SparkSession, size_bytes: int) -> bool:
    """Whether a measured size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    amount, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", threshold.strip().lower()
    ).groups()
    return size_bytes <= int(amount) * _BYTE_UNITS[unit]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent steps in a thread pool so their Spark jobs can use otherwise idle cores."""
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def _value_bytes(value: Column, data_type: DataType) -> Column | int:
    if isinstance(data_type, _FIXED_WIDTH):
        return _FIELD_BYTES
    if isinstance(data_type, StructType):
        return sum(
            (_value_bytes(value[field.name], field.dataType) for field in data_type),
            _FIELD_BYTES,
        )
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, _FIXED_WIDTH
    ):
        payload_bytes = _FIELD_BYTES * F.array_size(value)
    else:
        payload_bytes = F.octet_length(value.cast("string"))
    return _FIELD_BYTES + F.coalesce(payload_bytes, F.lit(0))

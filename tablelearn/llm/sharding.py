"""Shuffling a table of any size into equal shards, in two passes.

The first pass scatters the records into buckets that fit in memory, by a seeded hash. The second shuffles each bucket
by Fisher and Yates and writes it. The buckets, one after another, are then a uniformly random order of all records
(Rao 1961; Sandelius 1962), which is cut into shards. The records cross the network once.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.functions.columns import columns
from tablelearn.operators.joins import anti_join, semi_join
from tablelearn.operators.ordering import number_rows
from tablelearn.runtime import materialize, row_bytes

BUCKET_BYTES = 64 * 2**20
MIN_BUCKETS = 16
_ROWS_PER_BATCH = 1024


def write_shards(
    rows: DataFrame,
    path: str,
    shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write the rows in random order to the folders ``shard=N`` of a new ``path``, and return them as they read back.

    Every row gets a ``shard`` from 0 and a ``slot``, its place in that shard from 0 without gaps; columns of these
    names are replaced. The shards' counts are at most one apart, and a shard's files hold its rows by slot when they
    are read by name. The order depends on the rows, ``seed`` and ``bucket_bytes``, but not on how ``rows`` is
    partitioned or on any retry. ``rows`` is read twice, first to be measured, and must give the same rows each time.

    Nulls and empty texts are values like any other, and a text may be longer than a bucket. Repeated rows are all
    kept and are scattered independently. With fewer rows than shards, some shards have none.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    records, census = _assign_random_keys(rows.drop("shard", "slot"), seed)
    buckets = max(
        MIN_BUCKETS,
        math.ceil((census.agg(F.sum("bytes")).first()[0] or 0) / bucket_bytes),
    )
    bucket = F.pmod("key", buckets).cast("int")
    # One number for each task of the second pass.
    counts = dict(census.groupBy(bucket).count().collect())
    starts = np.cumsum([0, *(counts.get(number, 0) for number in range(buckets))])

    shuffled = records.repartitionById(buckets, bucket).mapInArrow(
        partial(_shuffle_bucket, starts=starts, shards=shards, seed=seed),
        records.select("record")
        .schema.toNullable()
        .add("shard", "integer")
        .add("slot", "long"),
    )
    placed = shuffled.select("record.*", "shard", "slot")
    placed.sortWithinPartitions("shard", "slot").write.parquet(
        path, partitionBy="shard"
    )
    return (
        rows.sparkSession.read.schema(placed.schema)
        .parquet(path)
        .select(*columns(placed.columns))
    )


def fisher_yates(size: int, generator: np.random.Generator) -> np.ndarray:
    """The numbers below ``size`` in an order of which each is equally likely."""
    order = list(range(size))
    for place, other in enumerate(generator.integers(np.arange(size), size).tolist()):
        order[place], order[other] = order[other], order[place]
    return np.array(order, np.int64)


def _assign_random_keys(rows: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Each ``record`` with a random ``key`` of its own, and a stored table of the keys and the records' ``bytes``."""
    hashable = columns(name for name, sql_type in rows.dtypes if "map<" not in sql_type)
    key = F.xxhash64(F.lit(seed).cast("bigint"), *hashable).alias("key")
    keyed = rows.select(
        F.struct(*columns(rows.columns)).alias("record"),
        key,
        row_bytes(rows).alias("bytes"),
    )
    census = materialize(
        keyed.groupBy("key").agg(
            F.sum("bytes").alias("bytes"), F.count("*").alias("copies")
        )
    )
    repeated = census.filter(F.col("copies") > 1)
    if not repeated.isEmpty():
        # Equal rows hash alike and would all land in one bucket, so their copies are numbered and hashed again.
        copies = semi_join(keyed, repeated, "key", keys_from=keyed)
        copies = materialize(
            copies.withColumn("arrival", F.monotonically_increasing_id())
        )
        copies = number_rows(copies, ["key", "arrival"], "copy").withColumn(
            "key", F.xxhash64("key", "copy")
        )
        keyed = anti_join(keyed, repeated, "key", keys_from=keyed).unionByName(
            copies.select(*keyed.columns)
        )
        census = (
            census.filter(F.col("copies") == 1)
            .drop("copies")
            .unionByName(copies.select("key", "bytes"))
        )
    return keyed.drop("bytes"), census


def _shuffle_bucket(
    batches: Iterator[pa.RecordBatch], starts: np.ndarray, shards: int, seed: int
) -> Iterator[pa.RecordBatch]:
    arrived = list(batches)
    if not arrived:
        return
    records = pa.concat_batches(arrived)
    arrived.clear()
    keys = records["key"].to_numpy()
    total = starts[-1]
    bucket = keys[0] % (len(starts) - 1)
    if len(keys) != starts[bucket + 1] - starts[bucket]:
        raise RuntimeError(
            "The rows changed between the two passes. Store them before they are sharded."
        )
    # Sorted first, because the order in which a shuffle delivers rows differs from one attempt to the next.
    order = np.argsort(keys)[
        fisher_yates(len(keys), np.random.default_rng([seed % 2**64, bucket]))
    ]
    for first in range(0, len(order), _ROWS_PER_BATCH):
        chosen = order[first : first + _ROWS_PER_BATCH]
        position = starts[bucket] + first + np.arange(len(chosen))
        shard = position * shards // total
        slot = position - (shard * total + shards - 1) // shards
        yield pa.record_batch(
            {
                "record": records["record"].take(chosen),
                "shard": shard.astype(np.int32),
                "slot": slot,
            }
        )

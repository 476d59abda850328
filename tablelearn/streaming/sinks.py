"""Helpers for running incremental streaming queries and writing their results to batch-readable tables."""

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tablelearn.operators.joins import lookup_join
from tablelearn.operators.ordering import latest_rows
from tablelearn.runtime import small_table, materialize_with_stats
from tablelearn.session import session_setting
from tablelearn.sources.filesystem import (
    folder_size_bytes,
    list_child_names,
    create_marker,
    exists,
    read_text,
    rename,
    write_text,
)
from tablelearn.sources.outputs import current_run, publish

# Compact a table once its pending changes reach this fraction of the snapshot size in bytes. This bounds write
# amplification to a constant factor.
COMPACTION_SHARE = 0.25

# Duplicate and late records can arrive after any delay, so state never expires and must live on disk, not on the heap.
_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_COMPACTION_MARKER_PREFIX = "_MERGED_UP_TO_"
_METADATA_FILE = "table.json"


def run_available_now(
    spark: SparkSession, writer: DataStreamWriter, output_dir: str
) -> None:
    """Process all new data since the last checkpoint in ``output_dir``, then stop."""
    with session_setting(
        spark, "spark.sql.streaming.stateStore.providerClass", _STATE_STORE
    ):
        query = (
            writer.option("checkpointLocation", f"{output_dir}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()


def append_idempotent(df: DataFrame, path: str, batch_id: int) -> None:
    """Append a micro-batch to the Parquet table at ``path`` as a ``batch`` partition, unless it already exists."""
    spark = df.sparkSession
    partition_path = f"{path}/batch={batch_id}"
    if not exists(spark, partition_path):
        # Readers skip names that start with an underscore, so they never see a partially written batch.
        staging_path = f"{path}/_staged-{uuid.uuid4().hex}"
        df.write.parquet(staging_path)
        rename(spark, staging_path, partition_path)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, maintained by micro-batch upserts.

    Each batch only appends its changes, so write cost is independent of table size. Reads merge the changes with the
    latest snapshot and keep the highest version per key, which makes replaying a batch after a crash idempotent.

    Attributes:
        name: The name under which snapshots are published in ``folder``.
        schema: The table schema as a DDL string.
        version: The columns that order rows with the same key. Ties go to the later batch.
    """

    spark: SparkSession
    folder: str
    name: str
    schema: str
    keys: Sequence[str]
    version: Sequence[str] = ()

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Self:
        """Open the existing table in ``folder`` from its metadata file."""
        return cls(
            spark, folder, **json.loads(read_text(spark, f"{folder}/{_METADATA_FILE}"))
        )

    def upsert(self, changes_df: DataFrame, batch_id: int) -> None:
        """Append one micro-batch of upserts to the change log."""
        if not exists(self.spark, f"{self.folder}/{_METADATA_FILE}"):
            metadata = {
                "name": self.name,
                "schema": self.schema,
                "keys": self.keys,
                "version": self.version,
            }
            write_text(
                self.spark, f"{self.folder}/{_METADATA_FILE}", json.dumps(metadata)
            )
        changes_df.write.mode("append").parquet(f"{self._changes}/batch={batch_id}")

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        snapshot_path, pending_batches = self._parts()
        snapshot_df = (
            self.spark.read.schema(self.schema).parquet(snapshot_path)
            if snapshot_path
            else None
        )
        if not pending_batches:
            return (
                small_table(self.spark, [], self.schema)
                if snapshot_df is None
                else snapshot_df
            )
        changes_df = (
            self.spark.read.schema(self.schema)
            .option("basePath", self._changes)
            .parquet(*pending_batches.values())
        )
        return (
            self._latest(changes_df)
            if snapshot_df is None
            else self._merged(snapshot_df, changes_df)
        )

    def compact(self, min_change_ratio: float = COMPACTION_SHARE) -> Self:
        """Publish a new snapshot if pending changes have reached ``min_change_ratio`` of the last snapshot's size."""
        snapshot_path, pending_batches = self._parts()
        pending_bytes = sum(
            folder_size_bytes(self.spark, batch_path)
            for batch_path in pending_batches.values()
        )
        if pending_batches and (
            snapshot_path is None
            or pending_bytes
            >= min_change_ratio * folder_size_bytes(self.spark, snapshot_path)
        ):
            with publish(self.spark, self.folder) as run:
                run.table(self.name, self.read())
                create_marker(
                    self.spark,
                    f"{run.folder}/{_COMPACTION_MARKER_PREFIX}{max(pending_batches)}",
                )
        return self

    @property
    def _changes(self) -> str:
        return f"{self.folder}/changes"

    def _parts(self) -> tuple[str | None, dict[int, str]]:
        """Return the latest snapshot path, if any, and the paths of uncompacted batches keyed by batch ID."""
        run_dir, last_compacted_id = current_run(self.spark, self.folder), -1
        if run_dir is not None:
            (marker,) = [
                child
                for child in list_child_names(self.spark, run_dir)
                if child.startswith(_COMPACTION_MARKER_PREFIX)
            ]
            last_compacted_id = int(marker.removeprefix(_COMPACTION_MARKER_PREFIX))
        batch_ids = [
            int(child.removeprefix("batch="))
            for child in list_child_names(self.spark, self._changes)
        ]
        pending_batches = {
            batch_id: f"{self._changes}/batch={batch_id}"
            for batch_id in batch_ids
            if batch_id > last_compacted_id
        }
        return run_dir and f"{run_dir}/{self.name}.parquet", pending_batches

    def _merged(self, snapshot_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Merge changes into the snapshot. If the changed keys can be broadcast, only their rows are shuffled."""
        changed_keys = materialize_with_stats(changes_df.select(*self.keys).distinct())
        if not changed_keys.small:
            return self._latest(
                changes_df.unionByName(snapshot_df, allowMissingColumns=True)
            )
        matched_df, unchanged_df = (
            lookup_join(snapshot_df, changed_keys.rows, self.keys, how, True)
            for how in ("left_semi", "left_anti")
        )
        return self._latest(
            changes_df.unionByName(matched_df, allowMissingColumns=True)
        ).unionByName(unchanged_df)

    def _latest(self, df: DataFrame) -> DataFrame:
        return latest_rows(df, self.keys, [*self.version, "batch"]).select(
            *df.drop("batch").columns
        )


def maintain_aggregate(
    agg_df: DataFrame, keys: Sequence[str], output_dir: str, name: str
) -> DataFrame:
    """Upsert a streaming aggregate into the :class:`KeyedTable` ``name`` and return the table's current rows."""
    table = KeyedTable(
        agg_df.sparkSession, output_dir, name, agg_df.schema.toNullable().toDDL(), keys
    )
    run_available_now(
        agg_df.sparkSession,
        agg_df.writeStream.outputMode("update").foreachBatch(table.upsert),
        output_dir,
    )
    return table.compact().read()

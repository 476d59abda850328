"""Atomic publishing of a job's output tables and files.

Each run writes to its own subdirectory of the output directory and commits by creating a success marker. Readers use
the latest completed run, so a rerun replaces all previous outputs atomically, a failed run replaces nothing, and a
job can read its own previous output. For readers outside this library, the ``LATEST`` file contains the name of that
run. Cleanup of superseded runs is left to the storage retention policy.
"""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.operators.reshape import union_tables
from tablelearn.runtime import run_concurrently, scratch_folder
from tablelearn.sources.csv_files import read_csv, write_csv
from tablelearn.sources.filesystem import (
    list_child_names,
    create_marker,
    exists,
    write_text,
)
from tablelearn.sources.tables import SPLITS

logger = logging.getLogger(__name__)

_RUN_PREFIX = "run-"
_STARTED, _COMPLETE = "_STARTED", "_SUCCESS"
_LATEST_POINTER = "LATEST"


@dataclass(frozen=True)
class Run:
    """The output directory of a single run. It uses the input directory layout so that jobs can be chained."""

    spark: SparkSession
    folder: str

    def table(self, name: str, df: DataFrame | Callable[[], DataFrame]) -> DataFrame:
        """Write ``<name>.parquet`` from a DataFrame, or a function that builds one, and return the written table."""
        df = df() if callable(df) else df
        path = f"{self.folder}/{name}.parquet"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def tables(
        self, **tables: DataFrame | Callable[[], DataFrame]
    ) -> dict[str, DataFrame]:
        """Build and write several tables concurrently, using each keyword as the table name."""
        steps = [partial(self.table, name, df) for name, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, *steps)))

    def csv(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` to the ``<name>.csv`` directory and read it back."""
        path = f"{self.folder}/{name}.csv"
        write_csv(df, path)
        types = dict(df.dtypes)
        return read_csv(
            self.spark,
            path,
            types,
            multi_line="string" in types.values(),
            whole_files=True,
        )

    def csv_per_split(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``<name>/train.csv`` and ``<name>/test.csv`` by ``split``, and read them back as one DataFrame."""
        outputs = {
            f"{name}/{split}": df.filter(F.col("split") == split).drop("split")
            for split in SPLITS
        }
        written = run_concurrently(
            self.spark, *[partial(self.csv, *output) for output in outputs.items()]
        )
        return union_tables(dict(zip(SPLITS, written)), "split")


@contextmanager
def publish(spark: SparkSession, output_dir: str | None) -> Iterator[Run]:
    """Start a run that supersedes previous runs in ``output_dir`` if the ``with`` block exits without error.

    Without ``output_dir``, the run is written to a scratch directory in the session's shared storage.
    """
    output_dir = output_dir or scratch_folder(spark)
    paths = (
        _run_folder(output_dir, run_id)
        for run_id in count(max(_run_numbers(spark, output_dir), default=0) + 1)
    )
    # Creating the marker reserves the directory, so concurrent runs do not share one.
    run = Run(
        spark,
        next(path for path in paths if create_marker(spark, f"{path}/{_STARTED}")),
    )
    yield run
    create_marker(spark, f"{run.folder}/{_COMPLETE}")
    write_text(
        spark,
        f"{output_dir}/{_LATEST_POINTER}",
        current_run(spark, output_dir).rpartition("/")[2],
    )
    logger.info("Published %s", run.folder)


def current_run(spark: SparkSession, output_dir: str) -> str | None:
    """Return the directory of the latest completed run, or None if no run has completed."""
    paths = (
        _run_folder(output_dir, run_id)
        for run_id in sorted(_run_numbers(spark, output_dir), reverse=True)
    )
    return next((path for path in paths if exists(spark, f"{path}/{_COMPLETE}")), None)


def read_output(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read a table published by the latest completed run."""
    run_dir = current_run(spark, output_dir)
    if run_dir is None:
        raise FileNotFoundError(f"Nothing has been published in {output_dir}.")
    return spark.read.parquet(f"{run_dir}/{name}.parquet")


def _run_folder(output_dir: str, run_id: int) -> str:
    return f"{output_dir}/{_RUN_PREFIX}{run_id:06d}"


def _run_numbers(spark: SparkSession, output_dir: str) -> list[int]:
    names = [
        name
        for name in list_child_names(spark, output_dir)
        if name.startswith(_RUN_PREFIX)
    ]
    return [
        int(run_id)
        for name in names
        if (run_id := name.removeprefix(_RUN_PREFIX)).isdecimal()
    ]

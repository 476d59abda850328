"""Shared test fixtures: a Spark session, an input directory and DuckDB views over its tables."""

import os
from contextlib import chdir
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tablelearn.session import build_session, session_setting
from tests.odd_rows import EDGE_CASE_ROWS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # The tests run thousands of tiny jobs, which are too short to benefit from the JVM's optimising JIT compiler.
    jvm_options = (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    )
    settings = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": jvm_options,
    }
    # Start in a temp directory so that, as on a cluster, workers cannot import the package from the working directory.
    with chdir(tmp_path_factory.mktemp("spark")):
        session = build_session(local_cores=4, settings=settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def input_dir(tmp_path_factory) -> str:
    """Return a directory containing the sample tables with edge-case rows appended."""
    source_dir = Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"
    target_dir = tmp_path_factory.mktemp("input")
    for name, rows in EDGE_CASE_ROWS.items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        edge_cases = pa.Table.from_pylist(
            [dict(zip(table.column_names, row, strict=True)) for row in rows],
            table.schema,
        )
        pq.write_table(
            pa.concat_tables([table, edge_cases]), target_dir / f"{name}.parquet"
        )
    return str(target_dir)


@pytest.fixture(scope="session")
def tiny_input_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def db(input_dir):
    connection = duckdb.connect()
    for name in EDGE_CASE_ROWS:
        connection.sql(
            f"CREATE VIEW {name} AS SELECT * FROM '{input_dir}/{name}.parquet'"
        )
    return connection


@pytest.fixture
def no_broadcast(spark):
    """Treat every table as too large to broadcast."""
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


@pytest.fixture
def many_partitions(spark):
    """Use several shuffle partitions and disable AQE coalescing to mimic a large dataset."""
    with (
        session_setting(
            spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
        ),
        session_setting(spark, "spark.sql.shuffle.partitions", "7"),
    ):
        yield

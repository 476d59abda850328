"""Spark session setup tuned for these jobs. Any other session works too; the settings only affect performance."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark import RDD, SparkContext
from pyspark.serializers import BatchedSerializer, CPickleSerializer
from pyspark.sql import SparkSession
from pyspark.util import _load_from_socket

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Training runs hundreds of short passes, and loopback TCP adds about 40 ms to each of them.
    "spark.python.unix.domain.socket.enabled": "true",
    # Every stage allocates a full block to broadcast a task binary of only a few kilobytes.
    "spark.broadcast.blockSize": "256k",
    # A single job has more distinct stages than fit in the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression dominates the time to build wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session on ``local_cores`` threads or, by default, on the master given to ``spark-submit``."""
    builder = SparkSession.builder.appName("tablelearn").config(map=SETTINGS)
    if local_cores is not None:
        builder = builder.master(f"local[{local_cores}]").config(
            "spark.sql.shuffle.partitions", local_cores
        )
    return builder.config(map=dict(settings or {})).getOrCreate()


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a Spark SQL setting for the duration of a ``with`` block."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


@contextmanager
def job_property(context: SparkContext, name: str, value: str | None) -> Iterator[None]:
    """Set a local property on jobs this thread submits in a ``with`` block, visible to all their tasks and retries."""
    context.setLocalProperty(name, value)
    try:
        yield
    finally:
        context.setLocalProperty(name, None)


def unbatch_rdd(rdd: RDD) -> RDD:
    """Reserialize with a batch size of 1. PySpark zips such RDDs directly, but reserializes any others first."""
    return rdd._reserialize(BatchedSerializer(CPickleSerializer(), 1))


def quick_collector(context: SparkContext) -> Callable[[RDD], list]:
    """Return a low-overhead ``RDD.collect`` for thousands of short jobs, backed by the JVM's ``collectAsync``.

    Before each job, ``collect`` scans the bytecode of two large Spark classes to check Spark's own closures. This takes
    about as long as a short job. ``collectAsync`` avoids the scan, but PySpark does not expose it.
    """
    as_scala = context._jvm.scala.jdk.javaapi.CollectionConverters.asScala
    serve = context._jvm.PythonRDD.serveIterator

    def collect(rdd: RDD) -> list:
        batches = as_scala(rdd._jrdd.collectAsync().get().iterator())
        return list(
            _load_from_socket(serve(batches, "serve results"), rdd._jrdd_deserializer)
        )

    return collect

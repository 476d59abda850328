"""File operations that DataFrame readers and writers do not provide, for any Hadoop-compatible filesystem."""

from contextlib import closing

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing directory."""
    filesystem, hadoop_path = _resolve(spark, path)
    return (
        filesystem.exists(hadoop_path)
        and filesystem.getFileStatus(hadoop_path).isDirectory()
    )


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a directory's immediate children, or an empty list if it does not exist."""
    filesystem, hadoop_path = _resolve(spark, path)
    if not filesystem.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
    )


def folder_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.getContentSummary(hadoop_path).getLength()


def create_marker(spark: SparkSession, path: str) -> bool:
    """Create an empty marker file, returning False if it already exists."""
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.createNewFile(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory to an unused path, atomically if the filesystem supports it."""
    filesystem, hadoop_path = _resolve(spark, path)
    if not filesystem.rename(hadoop_path, _resolve(spark, new_path)[1]):
        raise OSError(f"Could not rename {path} to {new_path}.")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to a small file, overwriting any existing content."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> str:
    """Write ``content`` to a small file and return its fully qualified URI."""
    filesystem, hadoop_path = _resolve(spark, path)
    with closing(filesystem.create(hadoop_path)) as stream:
        stream.write(bytearray(content))
    return filesystem.makeQualified(hadoop_path).toUri().toString()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    filesystem, hadoop_path = _resolve(spark, path)
    with closing(filesystem.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()

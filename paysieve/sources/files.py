"""File utilities for any Hadoop-compatible file system."""

from pyspark.sql import SparkSession

# Write in chunks because each buffer is copied several times when passed to the JVM.
BYTES_PER_WRITE = 2**18


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file, raising an error if it already exists."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        for offset in range(0, len(content), BYTES_PER_WRITE):
            stream.write(content[offset : offset + BYTES_PER_WRITE])
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def delete_owned_folder(spark: SparkSession, own_path: str) -> None:
    """Recursively delete a folder. Use only on folders that the current run both named and created."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, own_path)
    file_system.delete(hadoop_path, True)

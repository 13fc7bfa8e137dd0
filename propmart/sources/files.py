"""File utilities for any Hadoop file system, covering what Spark's readers and writers lack."""

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def get_file_sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    """Return the size in bytes of each file directly under ``folder``, keyed by file name."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    file_statuses = (
        status for status in file_system.listStatus(hadoop_path) if status.isFile()
    )
    return {status.getPath().getName(): status.getLen() for status in file_statuses}


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Move a file or folder to a new path on the same file system."""
    file_system, hadoop_path = resolve_hadoop_path(spark, source)
    if not file_system.rename(hadoop_path, resolve_hadoop_path(spark, destination)[1]):
        raise OSError(f"cannot move {source} to {destination}")


def write_text_file(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small text file, creating its parent folder if needed."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small binary file, creating its parent folder if needed."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_first_bytes(spark: SparkSession, path: str, size: int) -> bytes:
    """Read up to ``size`` bytes from the start of a file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readNBytes(size))
    finally:
        stream.close()


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()

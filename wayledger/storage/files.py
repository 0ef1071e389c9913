"""Small-file operations on any file system that Spark is configured for."""

from threading import Lock
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_RENAME_LOCK = Lock()


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def names(spark: SparkSession, folder: str) -> list[str]:
    """List a folder's non-hidden entries in sorted order. A missing folder is treated as empty."""
    fs, pattern = _get_fs_and_path(spark, f"{folder}/[^.]*")
    return [entry.getPath().getName() for entry in fs.globStatus(pattern)]


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a folder. Succeeds even if another process has already performed the same move."""
    fs, source = _get_fs_and_path(spark, path)
    _, target = _get_fs_and_path(spark, new_path)
    with _RENAME_LOCK:
        fs.mkdirs(target.getParent())
        if not (fs.exists(target) or fs.rename(source, target) or fs.exists(target)):
            raise OSError(f"Could not move {path} to {new_path}.")


def size(spark: SparkSession, folder: str) -> int:
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path with its scheme and authority, so it resolves identically on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def read_text(spark: SparkSession, path: str) -> str:
    return read_bytes(spark, path).decode()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def create_text(spark: SparkSession, folder: str, name: str, text: str) -> None:
    create_bytes(spark, folder, name, text.encode())


def create_bytes(spark: SparkSession, folder: str, name: str, content: bytes) -> None:
    """Create a file atomically, or raise ``FileExistsError`` if it already exists.

    Exclusivity across processes depends on the file system's rename semantics. HDFS guarantees it;
    local disks and S3 have a short race window and require a single writer process per folder.
    """
    fs, temp_path = _get_fs_and_path(spark, f"{folder}/.{uuid4().hex}")
    _, target = _get_fs_and_path(spark, f"{folder}/{name}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    with _RENAME_LOCK:
        renamed = not fs.exists(target) and fs.rename(temp_path, target)
    if not renamed:
        fs.delete(temp_path, False)
        raise FileExistsError(f"{folder}/{name}")


class ManagedFolder:
    """A randomly named folder that is owned and written by its creator.

    These are the only folders that the library ever deletes.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self._spark = spark
        self.name = f"{prefix}-{uuid4().hex}"
        self.path = f"{parent}/{self.name}"

    def remove(self) -> None:
        fs, hadoop_path = _get_fs_and_path(self._spark, self.path)
        fs.delete(hadoop_path, True)

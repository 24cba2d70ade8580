"""File utilities built on the Hadoop FileSystem API, so paths resolve the same way as in Spark."""

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path with its scheme and authority, so it resolves identically on every node."""
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def resolve_path(spark: SparkSession, path: str) -> str:
    """Like `qualify_path`, but also resolve mount points to the underlying location. The path must exist."""
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.resolvePath(hadoop_path).toString()


def get_content_summary(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the number of files at or under `path` and their total size in bytes."""
    filesystem, hadoop_path = _resolve(spark, path)
    summary = filesystem.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def read_text(spark: SparkSession, path: str) -> str:
    filesystem, hadoop_path = _resolve(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write `text` to a new file. Fails if the file already exists."""
    filesystem, hadoop_path = _resolve(spark, path)
    stream = filesystem.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. Fails if `target` already exists."""
    filesystem, target_path = _resolve(spark, target)
    if filesystem.exists(target_path):
        raise FileExistsError(target)
    filesystem.mkdirs(target_path.getParent())
    if not filesystem.rename(_resolve(spark, source)[1], target_path):
        raise OSError(f"could not rename {source} to {target}")


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a scratch directory. Only the run that created it may call this."""
    filesystem, hadoop_path = _resolve(spark, path)
    filesystem.delete(hadoop_path, True)


def remove_at_exit(spark: SparkSession, path: str) -> None:
    """Mark a scratch directory for deletion on application exit. Only the run that created it may call this."""
    filesystem, hadoop_path = _resolve(spark, path)
    filesystem.deleteOnExit(hadoop_path)

"""File and directory operations on any file system Spark supports: local, HDFS or an object store."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which is independent of the default file system and working directory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or directory in bytes, or 0 if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        file_system.getContentSummary(hadoop_path).getLength()
        if file_system.exists(hadoop_path)
        else 0
    )


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
    )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file. Fails if the file already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, source)
    if exists(spark, target) or not file_system.rename(
        hadoop_path, _resolve_hadoop_path(spark, target)[1]
    ):
        raise OSError(f"could not move {source} to {target}")


def list_files(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Recursively list each data file's ``path``, ``name``, ``length`` and ``changed_at``, skipping missing paths.

    Spark lists large directories on the executors and does not open any files.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = reader.load([str(path) for path in paths if exists(spark, path)])
    name_expr = "substring_index(path, '/', -1) AS name"
    return files.selectExpr(
        "path", name_expr, "length", "modificationTime AS changed_at"
    )


def stamp(spark: SparkSession, paths: Iterable[str]) -> str:
    """Return a short fingerprint of the path, size and modification time of every data file under ``paths``."""
    checksum = (
        list_files(spark, paths)
        .selectExpr("bit_xor(xxhash64(path, length, changed_at))")
        .first()[0]
    )
    return f"{(checksum or 0) % 2**64:016x}"

"""Intermediate results. Materialized data goes to the shared checkpoint directory, so it survives executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rebasket.session import scoped_defaults

# Shuffle files are unused once a query's result is written, so remove them without waiting for garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="rebasket-")
    atexit.register(shutil.rmtree, root, ignore_errors=True)
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a uniquely named directory that is deleted when the Spark application exits."""
    scratch_dir = spark._jvm.org.apache.hadoop.fs.Path(
        _shared_root(spark), f"rebasket-{uuid.uuid4().hex}"
    )
    file_system = scratch_dir.getFileSystem(spark._jsc.hadoopConfiguration())
    file_system.mkdirs(scratch_dir)
    file_system.deleteOnExit(scratch_dir)
    return scratch_dir.toString()


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once by writing it to a scratch directory as Parquet and reading it back.

    Unlike caching, this truncates lineage, survives executor loss and gives Spark accurate size statistics
    for broadcast decisions.
    """
    path = f"{create_scratch_folder(df.sparkSession)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """Context manager that stores intermediate tables and deletes them on exit.

    Any result needed after the ``with`` block must be saved with ``materialize`` before the block exits.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark

    def __enter__(self) -> "Scratch":
        self._folder = create_scratch_folder(self._spark)
        return self

    def __exit__(self, *_) -> None:
        scratch_dir = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        scratch_dir.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
            scratch_dir, True
        )

    def new_path(self) -> str:
        """Return a unique path for a new intermediate table."""
        return f"{self._folder}/{uuid.uuid4().hex}"

    def store(self, df: DataFrame) -> DataFrame:
        """Compute ``df`` once, as ``materialize`` does, and clean up its shuffle files."""
        path = self.new_path()
        with scoped_defaults(self._spark, _SHUFFLE_CLEANUP_CONF):
            df.write.option("parquet.compression.codec.zstd.level", 1).parquet(
                path, compression="zstd"
            )
        return self._spark.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    df = df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame with known size statistics from a few driver-side rows, such as model weights."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )

"""Materialize intermediate DataFrames to shared storage so that they survive executor loss."""

import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from chatmood.sources import filesystem

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"

# Codec for chat text and hex digests, which compress poorly with Spark's default codec.
HIGH_COMPRESSION_CODEC = "zstd"

_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless running in local mode."""
    shared_dir = (
        spark.conf.get(SHARED_DIR_CONFIG_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share."
        )
    return tempfile.gettempdir()


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create an empty temporary directory under the shared directory. It lasts until the application ends."""
    return filesystem.create_temp_dir(
        spark, get_shared_dir(spark), f"{prefix}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Eagerly write ``df`` to Parquet and return a DataFrame that reads it back.

    Use this for results with multiple consumers and to truncate lineage in iterative algorithms. Unlike
    a cache, the copy survives executor loss and gives the optimizer accurate size statistics.
    """
    spark = df.sparkSession
    scratch_dir = create_scratch_dir(spark, "table")
    df.write.parquet(f"{scratch_dir}/rows", compression=compression)
    materialized_df = spark.read.schema(df.schema).parquet(f"{scratch_dir}/rows")
    _materialized_paths[materialized_df] = scratch_dir
    return materialized_df


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files of ``materialize`` results that will not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if scratch_dir := _materialized_paths.pop(df, None):
            filesystem.remove_temp_dir(df.sparkSession, scratch_dir)

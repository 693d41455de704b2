"""SparkSession helpers and the default configuration that the jobs are tuned for."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # The logs consist of many small files, and parsing one costs far more than opening it.
    "spark.sql.files.openCostInBytes": "512k",
    # Listing a batch's files is fast and does not justify one task per file.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    # Split skewed join partitions for hot channels or emotes, even if that adds a shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Exact distinct counts need more streaming state than fits on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording a Python call site for every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative and streaming jobs rerun the same plans, so let them reuse the generated code.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to ``spark-submit``.

    The library works with any session and never modifies the configuration of one passed to it.
    """
    builder = SparkSession.builder.appName("chatmood").config(
        map={**DEFAULT_SPARK_CONF, **(overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, defaults: Mapping[str, str]) -> SparkSession:
    """Create a new session with the configuration of ``spark``, using ``defaults`` for unset keys."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in {**defaults, **spark.conf.getAll}.items():
        if inherited_conf.get(key) != value:
            session.conf.set(key, value)
    return session


def bind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Bind ``df`` to ``spark``. Its file splits still follow the configuration of the session that listed them."""
    null_cols = (
        lit(None).cast(field.dataType).alias(field.name, metadata=field.metadata)
        for field in df.schema
    )
    return spark.range(0).select(*null_cols).limit(0).union(df)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, for shuffles that adaptive execution must not coalesce."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))

"""Exact streaming deduplication and distinct counts, backed by Spark's state store."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from chatmood.functions.hashing import fingerprint, pack_user_hash, unpack_user_hash


def deduplicate_stream(df: DataFrame, pseudonyms: Sequence[str] = ()) -> DataFrame:
    """Emit each distinct row of a stream once, in the batch in which it first occurs.

    Streaming deduplication has no map-side step, so a heavily duplicated row would skew a single
    task. Each Arrow batch is therefore deduplicated before the shuffle. The state store holds only
    a fingerprint of each row, and the user hash columns in ``pseudonyms`` are shuffled as binary.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    pre_deduped_df = df.mapInArrow(deduplicate_batches, df.schema.toNullable())
    keyed_df = pre_deduped_df.withColumns(
        {"seen": fingerprint(*df.columns)}
        | {name: pack_user_hash(name) for name in pseudonyms}
    )
    return (
        keyed_df.dropDuplicates(["seen"])
        .drop("seen")
        .withColumns({name: unpack_user_hash(name) for name in pseudonyms})
    )


def aggregate_with_distinct_count(
    df: DataFrame, key: str, value: str, sum_columns: Sequence[str] = ()
) -> DataFrame:
    """Aggregate a stream by ``key`` into ``n_rows``, the sums of ``sum_columns`` and ``n_distinct`` values.

    Structured Streaming does not support distinct counts, so this counts the first occurrence of each
    key-value pair instead. Pairs are pre-aggregated within Arrow batches and shuffled once. The totals and
    the deduplication reuse that shuffle, so each batch is scanned, parsed and scored only once.
    """
    measure_names = ["n_rows", *sum_columns]

    def pre_aggregate_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by([key, "pair"], use_threads=False)
            sums = groups.aggregate([(name, "sum") for name in measure_names])
            yield from sums.rename_columns(batch.schema.names).to_batches()

    measure_exprs = [
        lit(1).cast("bigint").alias("n_rows"),
        *(col(name).cast("double") for name in sum_columns),
    ]
    pairs = df.select(key, fingerprint(key, value).alias("pair"), *measure_exprs)
    pairs = pairs.mapInArrow(
        pre_aggregate_pairs, pairs.schema.toNullable()
    ).repartition("pair")
    distinct_pairs = pairs.dropDuplicates(["pair"]).withColumn("is_sighting", lit(True))
    events = pairs.withColumn("is_sighting", lit(False)).union(distinct_pairs)
    totals = (
        F.sum(when(~col("is_sighting"), col(name))).alias(name)
        for name in measure_names
    )
    return events.groupBy(key).agg(*totals, count_if("is_sighting").alias("n_distinct"))

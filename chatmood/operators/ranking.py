"""Top-k selection and global ranking without moving a whole DataFrame into a single partition.

``order_by`` must define a total ordering, so end it with a unique key.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    desc_nulls_last,
    explode,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from chatmood.operators.reshape import union_with_label
from chatmood.scratch import materialize

SortOrder = Sequence[Column | str]

# Number of low bits in which monotonically_increasing_id() stores the row index within a partition.
_ROW_BITS = 33


def highest_first(metric_col: str, key_col: str) -> SortOrder:
    """Return a descending sort order on ``metric_col``, with nulls last and ties broken by ascending key."""
    return [desc_nulls_last(metric_col), asc(key_col)]


def lowest_first(metric_col: str, key_col: str) -> SortOrder:
    """Return an ascending sort order on ``metric_col``, with nulls last and ties broken by ascending key."""
    return [asc_nulls_last(metric_col), asc(key_col)]


def top_k(df: DataFrame, order_by: SortOrder, k: int) -> DataFrame:
    """Return the top ``k`` rows with a leading ``place`` rank column. Each task emits only its local top ``k``."""
    top_df = df.orderBy(*order_by).limit(k)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("place"), "*"
    )


def top_k_per_group(
    df: DataFrame, group_col: str, order_by: SortOrder, k: int
) -> DataFrame:
    """Return the top ``k`` rows per group, ranked in ``place``. Spark applies the group limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("place", row_number).where(col("place") <= k)


def sentiment_leaderboards(df: DataFrame, key_col: str, k: int = 10) -> DataFrame:
    """Return the top and bottom ``k`` rows by ``avg_sentiment``, labeled positive and negative in ``side``."""
    return union_with_label(
        "side",
        {
            "positive": top_k(df, highest_first("avg_sentiment", key_col), k),
            "negative": top_k(df, lowest_first("avg_sentiment", key_col), k),
        },
    )


def with_row_number(
    df: DataFrame, order_by: SortOrder, output_col: str = "place"
) -> DataFrame:
    """Add a global 1-based row number by numbering each range partition and adding its offset."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    row_num = monotonically_increasing_id().bitwiseAND(2**_ROW_BITS - 1) + 1
    return _add_partition_offsets(
        sorted_df.withColumns({"_range": spark_partition_id(), output_col: row_num}),
        output_col,
    )


def with_running_count(
    df: DataFrame, order_by: SortOrder, count_col: str, output_col: str
) -> DataFrame:
    """Add the inclusive cumulative sum of ``count_col``, which must contain positive integers."""
    partitioned_df = df.repartitionByRange(*order_by).withColumn(
        "_range", spark_partition_id()
    )
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return _add_partition_offsets(
        partitioned_df.withColumn(output_col, F.sum(count_col).over(window)), output_col
    )


def drop_last_rows(
    df: DataFrame, order_by: SortOrder, tail_sizes: Sequence[int]
) -> DataFrame:
    """Return a copy of ``df`` per ``tail_size``, with that many trailing rows dropped. Sorts only once."""
    ranked_df = with_row_number(df, order_by, "_place")
    rows_after = ranked_df.count() - col("_place")
    exploded_df = ranked_df.select(
        explode(lit(list(tail_sizes))).alias("tail_size"), "*"
    )
    return exploded_df.where(rows_after >= col("tail_size")).drop("_place")


def _add_partition_offsets(df: DataFrame, count_col: str) -> DataFrame:
    """Convert a running count within each ``_range`` partition into a global running count.

    Range boundaries are sampled, so the rows are materialized before anything depends on them. Only
    one value per range, at most one per shuffle partition, is collected to the driver.
    """
    materialized_df = materialize(df)
    totals = dict(materialized_df.groupBy("_range").agg(F.max(count_col)).collect())
    offsets = accumulate(
        (totals.get(partition_id, 0) for partition_id in range(max(totals, default=0))),
        initial=0,
    )
    offset = get(lit(list(offsets)).cast("array<bigint>"), "_range")
    return materialized_df.withColumn(count_col, offset + col(count_col)).drop("_range")

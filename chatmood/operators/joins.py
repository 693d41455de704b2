"""Join strategies for lookup tables that grow with the data.

A lookup table is broadcast only after its size has been measured. Above the limit it uses a shuffle
join, in which adaptive query execution (AQE) splits skewed partitions. When most rows have no match,
a Bloom filter of bounded size drops them before the shuffle. When hot keys are expected,
``HotKeys`` salts them, which works regardless of partition byte size and session settings.
``join_lookup`` chooses between a broadcast join and a salted join.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    broadcast,
    ceil,
    coalesce,
    count,
    explode,
    expr,
    get,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from chatmood.session import get_shuffle_partitions

BROADCAST_LIMIT_SETTING = "spark.chatmood.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 128 * 2**20

# Per-row overhead in a broadcast hash table, excluding string and array contents.
_ROW_OVERHEAD_BYTES = 48
_VALUE_BYTES = 8

# Number of 64-bit words per Bloom filter row. Four keys per word give a 1% false positive rate.
_FILTER_WORDS = 16
_KEYS_PER_WORD = 4
_FILTER_ROW_BYTES = _ROW_OVERHEAD_BYTES + (2 + _FILTER_WORDS) * _VALUE_BYTES

# The target rows per task is the average row count of a shuffle partition, with this lower bound.
_MIN_ROWS_PER_TASK = 500
_SAMPLES_PER_TASK = 50
# Salt buckets can hash to the same partition, so each is sized at a fraction of the target rows per task.
_SALTS_PER_TASK = 4


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum broadcast size per table in bytes, or 0 if the session has disabled broadcasts."""
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return 0
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def fits_broadcast(df: DataFrame, extra_bytes: Column | int = 0) -> bool:
    """Return whether a DataFrame of numbers, strings, arrays and structs fits within ``broadcast_limit``.

    The planner's own estimate is unreliable: it uses compressed file sizes and ignores ``explode``.
    ``extra_bytes`` is any additional per-row cost, such as index overhead.
    """
    limit = broadcast_limit(df.sparkSession)
    row_bytes = _ROW_OVERHEAD_BYTES + sum(
        _estimate_bytes(df[field.name], field.dataType) for field in df.schema
    )
    return (
        limit > 0 and (df.agg(F.sum(row_bytes + extra_bytes)).first()[0] or 0) <= limit
    )


def _estimate_bytes(col: Column, data_type: DataType) -> Column:
    base_size = lit(_VALUE_BYTES).cast("bigint")
    match data_type:
        case StringType() | BinaryType():
            return base_size + zeroifnull(octet_length(col))
        case ArrayType(elementType=NumericType()):
            return base_size + base_size * zeroifnull(array_size(col))
        case ArrayType(elementType=item_type):
            return coalesce(
                aggregate(
                    col, base_size, lambda acc, x: acc + _estimate_bytes(x, item_type)
                ),
                base_size,
            )
        case StructType():
            return base_size + sum(
                _estimate_bytes(col[field.name], field.dataType) for field in data_type
            )
    return base_size


def with_join_hint(df: DataFrame, small: bool | None = None) -> DataFrame:
    """Add a broadcast or sort-merge join hint based on size. Pass ``small`` if ``df`` was already measured."""
    small = fits_broadcast(df) if small is None else small
    return broadcast(df) if small else prepare_for_skew_join(df).hint("merge")


def prepare_for_skew_join(df: DataFrame) -> DataFrame:
    """Rebalance an aggregate before joining it, on its grouping key, to a table that may have hot keys.

    AQE splits a skewed join only if both sides come directly from a shuffle. The aggregate would
    otherwise be computed in the same stage as the join, which silently disables that optimization.
    """
    return df.hint("rebalance")


class HotKeys:
    """Detects values of ``key`` in ``rows`` that exceed the target rows per task, and salts them in joins.

    Hot keys are detected by sampling, which affects only partitioning, never the join result. At most
    one is kept per shuffle partition, which bounds the broadcast size. ``rows`` is scanned twice.
    """

    def __init__(self, rows: DataFrame, key: str):
        self._key, self._salts = key, None
        n_rows = rows.count()
        n_partitions = get_shuffle_partitions(rows.sparkSession)
        rows_per_task = max(n_rows / n_partitions, _MIN_ROWS_PER_TASK)
        if n_rows > rows_per_task:
            sample = rows.select(key).sample(_SAMPLES_PER_TASK / rows_per_task, seed=0)
            skewed = (
                sample.groupBy(key)
                .agg((count("*") / _SAMPLES_PER_TASK).alias("_shares"))
                .where("_shares > 1")
            )
            hot = (
                skewed.select(
                    key, ceil(F.col("_shares") * _SALTS_PER_TASK).alias("_salts")
                )
                .limit(n_partitions)
                .toArrow()
            )
            self._salts = (
                broadcast(rows.sparkSession.createDataFrame(hot)) if len(hot) else None
            )

    def join(
        self,
        rows: DataFrame,
        lookup: DataFrame,
        salt_by: Column | str,
        how: str = "inner",
        hint: str | None = None,
    ) -> DataFrame:
        """Run an inner, left, semi or anti join of ``rows`` to a ``lookup`` that has few rows per key.

        Rows with a hot key are salted by a hash of ``salt_by``, and matching lookup rows are replicated per salt.
        """
        join_keys = [self._key]
        if self._salts is not None:
            rows, lookup = (
                side.join(self._salts, self._key, "left") for side in (rows, lookup)
            )
            n_salts = coalesce("_salts", lit(1))
            rows = rows.withColumn("_salt", pmod(xxhash64(salt_by), n_salts)).drop(
                "_salts"
            )
            lookup = lookup.withColumn(
                "_salt", explode(sequence(lit(0), n_salts - 1))
            ).drop("_salts")
            join_keys.append("_salt")
        return rows.join(lookup.hint(hint) if hint else lookup, join_keys, how).drop(
            "_salt"
        )

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into those with a hot key and all others. Key comparison is null-safe."""
        if self._salts is None:
            return rows.limit(0), rows
        hot_keys = self._salts.select(F.col(self._key).alias("_hot"))
        is_hot = F.col(self._key).eqNullSafe(F.col("_hot"))
        return rows.join(hot_keys, is_hot, "semi"), rows.join(hot_keys, is_hot, "anti")


def join_lookup(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join to a materialized ``lookup`` with few rows per ``key``. Broadcast it if it fits, else salt hot keys.

    The salt is derived from a row's partition id, so even identical rows are distributed across tasks.
    """
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), key, how)
    return HotKeys(rows, key).join(
        rows, lookup, spark_partition_id(), how, hint="merge"
    )


def build_key_filter(
    lookup: DataFrame, key: Sequence[str], also: Column | None = None
) -> Callable[[DataFrame], DataFrame]:
    """Build a transform that keeps rows whose key is in ``lookup`` or that satisfy ``also``, plus false positives.

    It joins to a Bloom filter whose row count is capped by ``broadcast_limit``. A lookup table of
    any size is supported, but the false positive rate rises once the cap is reached.
    """
    max_rows = broadcast_limit(lookup.sparkSession) // _FILTER_ROW_BYTES
    if max_rows <= 0:
        return lambda rows: rows
    n_rows = min(
        max_rows, math.ceil(lookup.count() / (_FILTER_WORDS * _KEYS_PER_WORD)) + 1
    )

    # Disjoint bit ranges of one hash select the filter row, a word in that row, and three bits in that word.
    key_hash = F.col("_hash")
    row_idx = shiftrightunsigned(key_hash, 24) % n_rows
    word_idx = pmod(key_hash, lit(_FILTER_WORDS))
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))"
            for shift in (6, 12, 18)
        )
    )
    masks = (
        lookup.select(xxhash64(*key).alias("_hash"))
        .select(row_idx, word_idx, mask)
        .toDF("_row", "word", "mask")
    )
    words = (expr(f"bit_or(if(word = {i}, mask, 0))") for i in range(_FILTER_WORDS))
    bloom = broadcast(masks.groupBy("_row").agg(array(*words).alias("_words")))
    might_contain = get("_words", word_idx).bitwiseAND(mask) == mask

    def apply_filter(rows: DataFrame) -> DataFrame:
        probed = rows.withColumn("_hash", xxhash64(*key)).join(
            bloom, row_idx == F.col("_row"), "left"
        )
        return probed.where(
            might_contain if also is None else might_contain | also
        ).select(*rows.columns)

    return apply_filter

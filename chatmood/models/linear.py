"""Linear bag-of-words classifiers.

Weights are looked up per Arrow batch in the scan stage. Exploding the words and joining them
to the weights would require shuffling every message to aggregate the sums.
"""

from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, exp, struct, when

from chatmood.models.scoring import NEGATIVE, POSITIVE, Classifier

# Limit the model size because every Python worker holds its own copy.
MODEL_LIMIT_SETTING = "spark.chatmood.modelLimitBytes"
DEFAULT_MODEL_LIMIT = 256 * 2**20

# Divisor that converts ``weight`` in a word-weight table to log-odds.
WEIGHT_UNITS = 1000

# Memory overhead per dict entry, excluding the bytes of the word itself.
_BYTES_PER_WEIGHT = 128


def word_weight_classifier(weights: DataFrame) -> Classifier:
    """Build a classifier from a table of ``word`` and ``weight``, in thousandths of the positive-class log-odds.

    Texts are tokenized into lowercased runs of ASCII letters. Every occurrence counts; unknown words have weight 0.
    """

    def tokenize(texts: pa.Array) -> pa.ListArray:
        # A single table lookup per byte lowercases letters and replaces everything else with a space.
        byte_map = np.full(256, ord(" "), np.uint8)
        letters = np.arange(ord("a"), ord("z") + 1)
        byte_map[letters] = byte_map[letters - ord("a") + ord("A")] = letters
        validity, offsets, data = texts.buffers()
        buffers = [
            validity,
            offsets,
            pa.py_buffer(byte_map[np.frombuffer(data, np.uint8)]),
        ]
        normalized = pa.Array.from_buffers(
            texts.type, len(texts), buffers, offset=texts.offset
        )
        return pc.ascii_split_whitespace(normalized)

    spark = weights.sparkSession
    valid_weights = weights.where(
        (col("word") != "") & col("weight").isNotNull()
    ).select("word", "weight")
    table = valid_weights.limit(
        min(_get_model_limit(spark) // _BYTES_PER_WEIGHT + 1, 2**31 - 1)
    ).toArrow()
    _check_model_size(spark, table.nbytes + table.num_rows * _BYTES_PER_WEIGHT)
    model = spark.sparkContext.broadcast(
        dict(zip(*(column.to_numpy().tolist() for column in table), strict=True))
    )

    def lookup_weights(words: pa.Array) -> np.ndarray:
        encoded = words.dictionary_encode()
        vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(model.value.get, vocabulary, repeat(0)), float)[
            encoded.indices.to_numpy()
        ]

    sum_weights = _weight_sum_udf(tokenize, lookup_weights)
    return lambda text: _to_prediction(sum_weights(text) / WEIGHT_UNITS)


def hashed_classifier(
    weights: DataFrame, n_slots: int, to_slots: Callable[[Column], Column]
) -> Classifier:
    """Build a classifier from a table of ``slot`` and ``log_odds``. ``to_slots`` maps a text to an array of slots."""
    _check_model_size(weights.sparkSession, n_slots * np.dtype(float).itemsize)
    table = weights.select("slot", "log_odds").toArrow()
    dense_weights = np.bincount(
        table["slot"].to_numpy(), table["log_odds"].to_numpy(), n_slots
    )
    model = weights.sparkSession.sparkContext.broadcast(dense_weights)
    sum_weights = _weight_sum_udf(
        lambda slot_lists: slot_lists, lambda slots: model.value[slots.to_numpy()]
    )
    return lambda text: _to_prediction(sum_weights(to_slots(text)))


def _get_model_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(MODEL_LIMIT_SETTING, str(DEFAULT_MODEL_LIMIT)))


def _check_model_size(spark: SparkSession, n_bytes: int) -> None:
    if n_bytes > _get_model_limit(spark):
        raise ValueError(
            f"The model needs more than {_get_model_limit(spark):,} bytes; raise {MODEL_LIMIT_SETTING}."
        )


def _to_prediction(log_odds: Column) -> Column:
    return struct(
        when(log_odds < 0, NEGATIVE).when(log_odds >= 0, POSITIVE).alias("label"),
        (1 / (1 + exp(-F.abs(log_odds)))).cast("float").alias("confidence"),
    )


def _weight_sum_udf(
    extract_features: Callable[[pa.Array], pa.ListArray],
    lookup_weights: Callable[[pa.Array], np.ndarray],
) -> Callable[[Column], Column]:
    """Build a UDF that sums the weights of the features that ``extract_features`` returns for each row."""

    @arrow_udf("double")
    def weight_sum(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            features = extract_features(batch)
            weights = lookup_weights(features.flatten())
            row_idx = np.repeat(
                np.arange(len(batch)), features.value_lengths().fill_null(0).to_numpy()
            )
            sums = np.bincount(row_idx, weights=weights, minlength=len(batch))
            yield pa.array(
                sums, pa.float64(), mask=batch.is_null().to_numpy(zero_copy_only=False)
            )

    return weight_sum

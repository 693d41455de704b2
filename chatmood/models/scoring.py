"""The two model interfaces that jobs accept.

A *classifier* maps a text column to a struct of ``label`` and ``confidence``. A *scorer* maps a
text column to a float32 sentiment between -1 and 1. Both are plain column functions, so Spark
prunes the model call when a query does not use its output.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import cache

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, when
from pyspark.sql.types import FloatType, StringType, StructType

from chatmood.functions.hashing import uniform_hash

POSITIVE = "POSITIVE"
NEGATIVE = "NEGATIVE"

Classifier = Callable[[Column], Column]
Scorer = Callable[[Column], Column]
Predict = Callable[[list[str]], Sequence[tuple[str, float]]]


def signed_confidence(prediction: Column) -> Column:
    """Return the prediction's confidence, negated if its label is ``NEGATIVE``."""
    sign = when(prediction["label"] == NEGATIVE, -1.0).otherwise(1.0)
    return (sign * prediction["confidence"]).cast("float")


def as_scorer(classifier: Classifier) -> Scorer:
    """Wrap a classifier as a scorer that returns its signed confidence."""
    return lambda text: signed_confidence(classifier(text))


def baseline_scorer(seed: int = 7) -> Scorer:
    """Return a random baseline scorer: uniform between -1 and 1, and deterministic for a given text."""
    return lambda text: (2 * uniform_hash(text, seed) - 1).cast("float")


def batch_classifier(load_model: Callable[[], Predict]) -> Classifier:
    """Build a classifier that runs any Python model on the executors, one Arrow batch at a time.

    ``load_model`` is called once per Python worker, and the model is reused across tasks. It must
    return a function that maps a list of texts to one ``(label, confidence)`` each. Chat messages often
    repeat, so texts are deduplicated within each batch before inference. Null texts are never passed to
    the model and get a null prediction.
    """

    @cache
    def get_classifier_udf(sc: SparkContext) -> Classifier:
        # Workers reuse their copy of a broadcast value across tasks, so it serves as a per-worker model cache.
        model_cache = sc.broadcast([])

        @arrow_udf(
            StructType().add("label", StringType()).add("confidence", FloatType())
        )
        def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            if not model_cache.value:
                model_cache.value.append(load_model())
            [predict] = model_cache.value
            prediction_type = pa.struct(
                [("label", pa.string()), ("confidence", pa.float32())]
            )
            for texts in batches:
                encoded = texts.dictionary_encode()
                unique_texts = encoded.dictionary.to_pylist()
                yield pa.array(
                    predict(unique_texts) if unique_texts else [], prediction_type
                ).take(encoded.indices)

        return classify

    return lambda text: get_classifier_udf(SparkSession.active().sparkContext)(text)


def with_sentiment(messages: DataFrame, scorer: Scorer) -> DataFrame:
    """Add a ``sentiment`` column by scoring ``message``."""
    return messages.withColumn("sentiment", scorer(col("message")).cast("float"))


def ensure_sentiment(messages: DataFrame, scorer: Scorer) -> DataFrame:
    """Apply ``with_sentiment`` unless the ``sentiment`` column already exists."""
    return (
        messages
        if "sentiment" in messages.columns
        else with_sentiment(messages, scorer)
    )


def with_prediction(messages: DataFrame, classifier: Classifier) -> DataFrame:
    """Add ``label``, ``confidence`` and signed ``sentiment`` columns by classifying ``message``."""
    prediction = classifier(col("message"))
    return messages.withColumns(
        {
            "label": prediction["label"],
            "confidence": prediction["confidence"].cast("float"),
            "sentiment": signed_confidence(prediction),
        }
    )

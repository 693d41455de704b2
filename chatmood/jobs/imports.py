"""Import channel, emote and user results written by other tools, matching columns by name."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructField, StructType

from chatmood.concurrency import run_together
from chatmood.operators.reshape import empty_table
from chatmood.sources.results import (
    MissingColumnsError,
    read_csv,
    read_json_lines,
    require_json_fields,
)

RESULTS_SCHEMA = (
    "kind string, subject string, avg_sentiment double, total_chatters bigint, name_sentiment float, "
    "total_messages bigint, uniq_messages bigint, uniqueness double"
)

# For each kind of result, maps the required source columns to their target columns.
COLUMN_MAPPINGS = {
    "channels": {
        "channel": "subject",
        "avg_sentiment": "avg_sentiment",
        "total_chatters": "total_chatters",
    },
    "emotes": {
        "emote": "subject",
        "avg(sentiment)": "avg_sentiment",
        "actual_sent": "name_sentiment",
    },
    "users": {
        "user": "subject",
        **{
            name: name
            for name in (
                "avg_sentiment",
                "total_messages",
                "uniq_messages",
                "uniqueness",
            )
        },
    },
}

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ResultSource:
    """A file or directory containing one ``kind`` of result, as JSON Lines or as CSV with a header."""

    kind: str
    path: str
    is_json: bool = False


def import_results(
    spark: SparkSession, sources: Iterable[ResultSource]
) -> tuple[DataFrame, dict[str, list[str]]]:
    """Return the union of all valid sources and a mapping of each rejected path to its missing columns.

    A source with missing columns is logged and rejected entirely rather than filled with nulls.
    """
    results, rejected = empty_table(spark, StructType.fromDDL(RESULTS_SCHEMA)), {}

    def try_read(source: ResultSource, schema: StructType) -> DataFrame | None:
        try:
            return _read(spark, source, schema)
        except MissingColumnsError as error:
            log.warning("Rejected a source of %s: %s", source.kind, error)
            rejected[source.path] = error.columns
            return None

    for df in run_together(
        spark, [partial(try_read, source, results.schema) for source in sources]
    ):
        if df is not None:
            results = results.unionByName(df, allowMissingColumns=True)
    return results, rejected


def _read(spark: SparkSession, source: ResultSource, schema: StructType) -> DataFrame:
    mapping = COLUMN_MAPPINGS[source.kind]
    source_schema = StructType(
        [StructField(name, schema[target].dataType) for name, target in mapping.items()]
    )
    if source.is_json:
        require_json_fields(spark, source.path, source_schema.names)
    df = (read_json_lines if source.is_json else read_csv)(
        spark, source.path, source_schema
    )
    return df.toDF(*mapping.values()).withColumn("kind", lit(source.kind))

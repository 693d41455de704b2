"""Readers for the two channel reference CSV files: audience metadata and emote lists."""

from pyspark.sql import DataFrame, SparkSession

from chatmood.sources.results import CSV_QUOTE_OPTIONS
from chatmood.sources.tables import SCHEMAS

# Maps metadata file headers to the library's column names, where they differ.
METADATA_COLUMN_MAPPING = {"Channel": "channel", "Average viewers": "average_viewers"}


def read_channel_metadata(
    spark: SparkSession, path: str, multi_line: bool = True
) -> DataFrame:
    """Read the comma-separated channel metadata file using its header, with all columns as strings.

    Unknown columns are passed through. Disable ``multi_line`` for a very large file with no line
    breaks inside fields, so that Spark can read it in parallel splits.
    """
    df = spark.read.csv(path, header=True, multiLine=multi_line, **CSV_QUOTE_OPTIONS)
    return df.withColumnsRenamed(METADATA_COLUMN_MAPPING)


def read_emote_lists(
    spark: SparkSession, path: str, multi_line: bool = True
) -> DataFrame:
    """Read the headerless, semicolon-separated emote file as the string columns ``channel, emotelist``."""
    return spark.read.csv(
        path,
        schema=SCHEMAS["emote_lists"],
        sep=";",
        multiLine=multi_line,
        **CSV_QUOTE_OPTIONS
    )

"""Schemas and readers for a dataset, which is a directory with one Parquet table per study input."""

from pyspark.sql import DataFrame, SparkSession

from chatmood.sources.logs import create_file_stream_reader

SCHEMAS = {
    "chat_lines": "file_name string, line_no bigint, raw_line string",
    "log_files": "file_name string, arrived_at timestamp_ntz",
    "channel_metadata": (
        "channel string, watchtime string, stream_minutes string, peak_viewers string, "
        "average_viewers string, followers string, mature string, lang string"
    ),
    "emote_lists": "channel string, emotelist string",
    "model_weights": "word string, weight int",
    "labeled_messages": "example_id bigint, message string, verdict string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_chat_lines(
    spark: SparkSession, path: str, files_per_batch: int
) -> DataFrame:
    """Stream ``chat_lines`` rows from Parquet files as they arrive in ``path`` or its subdirectories."""
    return (
        create_file_stream_reader(spark, files_per_batch)
        .schema(SCHEMAS["chat_lines"])
        .parquet(path, recursiveFileLookup=True)
    )

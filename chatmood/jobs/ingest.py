"""Ingest raw logs into a table of parsed, pseudonymized and scored messages."""

from collections.abc import Iterator
from itertools import batched, chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count, lit

from chatmood.models.scoring import Scorer, with_sentiment
from chatmood.operators.parsing import (
    MESSAGE_FIELDS,
    MESSAGE_SCHEMA,
    LineCounter,
    LineCounts,
    extract_messages,
)
from chatmood.scratch import HIGH_COMPRESSION_CODEC
from chatmood.sources import filesystem
from chatmood.sources.logs import LogFolder, read_raw_lines
from chatmood.sources.stored import AppendTable

FILES_PER_BATCH = 10_000

# Parquet dictionary encoding costs time and saves no space on these high-cardinality columns.
_NO_DICTIONARY_OPTIONS = {
    f"parquet.enable.dictionary#{name}": "false"
    for name in ("log_time", "user_hash", "message")
}
# At its default level, zstd wastes time searching for matches in hashes, which barely compress.
_FAST_COMPRESSION_OPTIONS = {"parquet.compression.codec.zstd.level": "1"}


def ingest_chat_logs(
    spark: SparkSession,
    log_dir: str,
    table_dir: str,
    scorer: Scorer,
    escaped_names: bool = False,
) -> LineCounts:
    """Overwrite the Parquet table in ``table_dir`` with the messages from the ``.txt`` files in ``log_dir``.

    Runs in a single pass without a shuffle.
    """
    filesystem.validate_output_path(spark, log_dir, table_dir)
    counter = LineCounter(read_raw_lines(spark, log_dir, escaped_names))
    messages = with_sentiment(extract_messages(counter.lines), scorer)
    writer = filesystem.create_overwrite_writer(
        messages.select(*MESSAGE_FIELDS, "sentiment"), table_dir
    )
    writer.options(**_NO_DICTIONARY_OPTIONS, **_FAST_COMPRESSION_OPTIONS).parquet(
        table_dir, compression=HIGH_COMPRESSION_CODEC
    )
    return counter.report()


def read_messages(
    spark: SparkSession, table_dir: str, with_line_key: bool = False
) -> DataFrame:
    """Read the table written by ``ingest_chat_logs``.

    Operators that group by message need a ``LINE_KEY``. Set ``with_line_key`` to derive one from
    each row's Parquet file name and row index.
    """
    messages = spark.read.schema(f"{MESSAGE_SCHEMA}, sentiment float").parquet(
        table_dir
    )
    line_key = (
        ["_metadata.file_name AS file_name", "_metadata.row_index AS line_no"]
        if with_line_key
        else []
    )
    return messages.selectExpr(*line_key, "*")


class MessageArchive:
    """A message table loaded incrementally from a log directory, so committed files are never rescored.

    Files are loaded in batches. Each batch writes its messages first, then commits by writing its
    file names. An interrupted batch is therefore invisible to readers and is overwritten by the
    next one. Log files must not change once they are in the directory.
    """

    def __init__(self, spark: SparkSession, path: str, escaped_names: bool = False):
        self._spark = spark
        self._escaped_names = escaped_names
        self._messages = AppendTable(
            spark,
            f"{path}/messages",
            f"file_name string, {MESSAGE_SCHEMA}, sentiment float",
        )
        self._finished = AppendTable(
            spark, f"{path}/finished", "file_name string, load_run int"
        )

    def load(
        self,
        log_dir: str,
        scorer: Scorer,
        run_id: int,
        files_per_batch: int = FILES_PER_BATCH,
    ) -> int:
        """Load all pending files, regardless of extension, under ``run_id`` and return the file count."""
        return sum(self.load_batches(log_dir, scorer, run_id, files_per_batch))

    def load_batches(
        self, log_dir: str, scorer: Scorer, run_id: int, files_per_batch: int
    ) -> Iterator[int]:
        """Like ``load``, but yield each committed batch's file count so the caller can stop between batches."""
        folder = LogFolder(
            self._spark, log_dir, suffix="", escaped_names=self._escaped_names
        )
        pending_files = folder.files().join(
            self._finished.read(), "file_name", "left_anti"
        )
        for files in batched(
            pending_files.toLocalIterator(prefetchPartitions=True), files_per_batch
        ):
            names, uris = zip(*files, strict=True)
            batch_id = self._finished.next_batch()
            counter = LineCounter(
                folder.lines(chain.from_iterable(uris)).drop("line_no")
            )
            self._messages.write(
                batch_id, with_sentiment(extract_messages(counter.lines), scorer)
            )
            loaded_files = self._spark.createDataFrame(pa.table({"file_name": names}))
            self._finished.write(
                batch_id, loaded_files.withColumn("load_run", lit(run_id))
            )
            counter.report()
            yield len(names)

    def messages(self) -> DataFrame:
        """Return the messages from all committed files, including their ``file_name``."""
        return self._messages.read(self._finished.batches()).drop("batch")

    def files(self) -> DataFrame:
        """Return the ``load_run``, message count and mean sentiment for each committed file."""
        by_file = self.messages().groupBy("file_name")
        totals = by_file.agg(
            count("*").alias("n_messages"), avg("sentiment").alias("avg_sentiment")
        )
        return (
            self._finished.read()
            .drop("batch")
            .join(totals, "file_name", "left")
            .fillna({"n_messages": 0})
        )

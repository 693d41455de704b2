"""Readers for directories of chat logs, which are UTF-8 text files with LF as the only line separator.

A carriage return inside a message must not split the line, so every reader here sets the line
separator explicitly. Spark silently skips files whose names start with ``_`` or ``.``, so the readers
reject a directory that contains one. Rename the file, or percent-encode all names (``%5Fname.txt``)
and pass ``escaped_names``. Without that option, a ``%`` in a name is treated literally.

With ``escaped_names``, a large log can be split into part files so that it can be written in parallel.
Parts are named by ``format_part_name`` and read as a single file: the unprefixed file first, if any,
then the rest by part number. All parts of a log must exist before the directory is read.
"""

import re
from collections.abc import Iterable
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    row_number,
    size,
    sort_array,
    split,
    split_part,
    struct,
    substr,
    substring_index,
    try_url_decode,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamReader

from chatmood.concurrency import run_together
from chatmood.functions.text import BYTE_ORDER_MARK
from chatmood.session import bind_to_session, clone_session
from chatmood.sources import filesystem

LOG_SUFFIX = ".txt"

# Success marker and checksum files written by Hadoop.
_METADATA_FILE_PATTERN = re.compile(r"_SUCCESS|\..+\.crc")
_MAX_NAMES_IN_ERROR = 20
# Opening a log costs about as much as parsing this many bytes. Whole-file reads skip the line reader and cost far less.
_OPEN_COST_BYTES = "64k"
_WHOLE_FILE_OPEN_COST_BYTES = "8k"
# Logs up to this size may be loaded fully into memory.
_SMALL_LOG_BYTES = 4 * 2**20
# "%pa" is not a valid percent-escape, so this prefix cannot collide with an encoded file name.
_PART_MARKER = "%part"
_PART_PREFIX_PATTERN = f"^{_PART_MARKER}([0-9]+)-"


class HiddenLogFilesError(OSError):
    """Raised when a log directory contains hidden files that Spark would skip."""


class LogFolder:
    """Reader for the files directly under ``path`` whose names end in ``suffix``. An empty suffix matches all.

    The directory is listed once, on construction. File name filters are pushed down to that
    listing, so excluded files are never opened.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        suffix: str = LOG_SUFFIX,
        escaped_names: bool = False,
    ):
        self._spark = spark
        self._reading = _create_small_file_session(spark)
        self._folder = filesystem.get_dir_uri_path(spark, path)
        _check_no_hidden_files(spark, path, suffix)
        # Recursive lookup disables partition discovery, which would read a "year=2022" subdirectory instead of the logs.
        self._text = self._reading.read.text(
            filesystem.glob_escape(path), lineSep="\n", recursiveFileLookup=True
        )
        self._suffix = suffix
        self._escaped_names = escaped_names

    def files(self) -> DataFrame:
        """Return ``file_name, uris`` for each log, including empty ones. Only multi-part logs have several URIs."""
        uri_name = substring_index("uri", "/", -1)
        log_files = self._own_rows(
            filesystem.list_input_files(self._text), col("uri"), uri_name
        )
        if not self._escaped_names:
            return log_files.select("file_name", array("uri").alias("uris"))
        return log_files.groupBy("file_name").agg(
            sort_array(collect_list("uri")).alias("uris")
        )

    def first_files(self, count: int) -> list[str]:
        """Return all URIs of the first ``count`` logs, sorted by file name in code-point order."""
        return [
            uri
            for file in self.files().orderBy("file_name").limit(count).collect()
            for uri in file.uris
        ]

    def lines(self, uris: Iterable[str] | None = None) -> DataFrame:
        """Return ``file_name, line_no, raw_line`` for each line of all files, or only of ``uris`` if given.

        Large files are read in parallel splits, so ``line_no`` is not a sequential line number. It is
        a sort key that is unique within its file and preserves line order.
        """
        text_df = self._text
        if uris is not None:
            text_df = self._reading.read.text(
                [filesystem.glob_escape(unquote(uri)) for uri in uris], lineSep="\n"
            )
        text_df = self._own_rows(
            text_df, col("_metadata.file_path"), col("_metadata.file_name")
        )
        line_no = (
            _line_sort_key(_extract_part_number())
            if self._escaped_names
            else _line_sort_key()
        )
        lines = text_df.select(
            "file_name", line_no.alias("line_no"), col("value").alias("raw_line")
        )
        return bind_to_session(self._spark, lines)

    def _own_rows(self, df: DataFrame, uri: Column, uri_name: Column) -> DataFrame:
        decoded_df = df.withColumn(
            "file_name", _decode_file_name(uri_name, self._escaped_names)
        )
        return decoded_df.where(
            _is_direct_child(self._folder, uri, uri_name)
            & col("file_name").endswith(self._suffix)
        )


def read_raw_lines(
    spark: SparkSession, path: str, escaped_names: bool = False
) -> DataFrame:
    """Read each ``raw_line`` of the ``LogFolder`` at ``path``, for jobs that do not need file names or line order.

    Initializing Spark's line reader takes longer than reading a small log, and an executor initializes only one
    at a time. Small logs are therefore read whole and split into lines; large ones are read in parallel splits.
    """
    dir_path = filesystem.get_dir_uri_path(spark, path)
    read_session = _create_small_file_session(spark, _WHOLE_FILE_OPEN_COST_BYTES)
    load_files = partial(
        read_session.read.load,
        filesystem.glob_escape(path),
        "binaryFile",
        recursiveFileLookup=True,
    )
    _, files = run_together(
        spark, [partial(_check_no_hidden_files, spark, path, LOG_SUFFIX), load_files]
    )
    uri = col("_metadata.file_path")
    uri_name = col("_metadata.file_name")
    is_log = _is_direct_child(dir_path, uri, uri_name) & _decode_file_name(
        uri_name, escaped_names
    ).endswith(LOG_SUFFIX)
    is_small = col("_metadata.file_size") <= _SMALL_LOG_BYTES

    lines = _split_into_lines(files.where(is_small & is_log))
    # Select ``is_log`` instead of filtering on it: a filter would make Spark serially recompute every small file's path.
    large_files = files.where(~is_small).select(uri, is_log.alias("is_log")).collect()
    if paths := [
        filesystem.glob_escape(unquote(file.file_path))
        for file in large_files
        if file.is_log
    ]:
        lines = (
            read_session.read.text(paths, lineSep="\n").toDF("raw_line").union(lines)
        )
    return bind_to_session(spark, lines)


def format_part_name(escaped_name: str, part_number: int) -> str:
    """Return the file name for one part of a log. Part numbers may have gaps, and part 0 has no prefix."""
    return (
        f"{_PART_MARKER}{part_number}-{escaped_name}" if part_number else escaped_name
    )


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    """Return a file stream reader that accepts late files. By default Spark skips any a week older than the newest."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def stream_log_folder(
    spark: SparkSession,
    path: str,
    files_per_batch: int,
    suffix: str = LOG_SUFFIX,
    escaped_names: bool = False,
) -> DataFrame:
    """Stream ``file_name, raw_line`` from completed log files as they are moved into ``path``.

    The check for hidden files runs each time the stream is created, not while it is running.
    """
    _check_no_hidden_files(spark, path, suffix)
    text_df = create_file_stream_reader(spark, files_per_batch).text(
        path, lineSep="\n", pathGlobFilter=f"*{suffix}"
    )
    file_name = _decode_file_name(col("_metadata.file_name"), escaped_names)
    return text_df.select(file_name.alias("file_name"), col("value").alias("raw_line"))


def read_merged_logs(spark: SparkSession, path: str) -> DataFrame:
    """Read ``channel, line_position, log_line`` from the output of ``jobs.merge.merge_channel_logs``.

    Lines are numbered within each part file and offset by the line counts of the channel's preceding
    parts, so no task has to hold a whole channel.
    """
    if not filesystem.count_glob_matches(spark, f"{path}/channel=*"):
        # Without partition directories, Spark would expect ``channel`` to be a data column in the text files.
        empty_df = spark.read.text(path).limit(0)
        return empty_df.selectExpr(
            "value AS channel", "0L AS line_position", "value AS log_line"
        )
    text_df = (
        _create_small_file_session(spark)
        .read.schema("value string, channel string")
        .text(path, lineSep="\n")
    )
    lines = text_df.select(
        # Spark reads an empty partition value back as null.
        coalesce("channel", lit("")).alias("channel"),
        split_part("_metadata.file_name", lit("-"), lit(2)).cast("int").alias("part"),
        _line_sort_key().alias("line_no"),
        col("value").alias("log_line"),
        "_metadata.file_size",
    )
    lines = bind_to_session(spark, lines)
    # The text reader strips a leading U+FEFF as a BOM. Here it is data, so detect the loss from the file size.
    bom_stripped = F.max("file_size") - F.sum(octet_length("log_line") + 1) == len(
        BYTE_ORDER_MARK.encode()
    )
    part_stats = lines.groupBy("channel", "part").agg(
        F.count("*").alias("count"), bom_stripped.alias("lost_mark")
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("channel").orderBy("part")
    )
    part_stats = part_stats.withColumn("lines_before", cumulative_count - col("count"))
    position_in_part = row_number().over(
        Window.partitionBy("channel", "part").orderBy("line_no")
    )
    numbered_lines = lines.join(part_stats, ["channel", "part"], "left").withColumn(
        "in_part", position_in_part
    )
    bom_prefix = when(
        col("lost_mark") & (col("in_part") == 1), BYTE_ORDER_MARK
    ).otherwise("")
    return numbered_lines.select(
        "channel",
        expr("lines_before + in_part AS line_position"),
        concat(bom_prefix, "log_line").alias("log_line"),
    )


def _create_small_file_session(
    spark: SparkSession, open_cost: str = _OPEN_COST_BYTES
) -> SparkSession:
    """Return a clone of ``spark`` tuned for scanning many small files. The original session is not modified.

    By default Spark lists each path in a separate task and assumes an open cost of 4 MiB per file when packing
    scan partitions. The number of tasks and output files would then grow with the number of logs.
    """
    conf_overrides = {
        "spark.sql.files.openCostInBytes": open_cost,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            2 * spark.sparkContext.defaultParallelism
        ),
    }
    return clone_session(spark, conf_overrides)


def _split_into_lines(files: DataFrame) -> DataFrame:
    """Split file contents like Spark's line reader: strip a leading BOM and treat the final newline as optional."""
    text = col("content").cast("string")
    text_without_bom = when(
        text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))
    ).otherwise(text)
    split_df = files.select(split(text_without_bom, "\n").alias("pieces"))
    n_lines = size("pieces") - (element_at("pieces", -1) == "").cast("int")
    return split_df.select(explode(F.slice("pieces", 1, n_lines)).alias("raw_line"))


def _is_direct_child(dir_path: str, uri: Column, uri_name: Column) -> Column:
    return uri.endswith(concat(lit(dir_path), uri_name))


def _check_no_hidden_files(spark: SparkSession, path: str, suffix: str) -> None:
    pattern = f"{filesystem.glob_escape(path.rstrip('/'))}/[_.]*"
    names = (
        file_path.rpartition("/")[2]
        for file_path in filesystem.glob(spark, pattern, files_only=True)
    )
    if hidden := sorted(
        name
        for name in names
        if name.endswith(suffix) and not _METADATA_FILE_PATTERN.fullmatch(name)
    ):
        raise HiddenLogFilesError(
            f"Spark cannot read {len(hidden)} log files in {path}, as their names start with '_' or '.': "
            f"{', '.join(hidden[:_MAX_NAMES_IN_ERROR])}. Rename them, or store all names percent-escaped."
        )


def _decode_file_name(uri_name: Column, escaped_names: bool) -> Column:
    """Undo Spark's URI encoding of a file name. With ``escaped_names``, also strip the part prefix and decode again."""
    on_disk_name = _url_decode(uri_name)
    name = (
        _url_decode(regexp_replace(on_disk_name, _PART_PREFIX_PATTERN, ""))
        if escaped_names
        else on_disk_name
    )
    return when(uri_name.contains("%"), name).otherwise(uri_name)


def _url_decode(name: Column) -> Column:
    return coalesce(try_url_decode(replace(name, lit("+"), lit("%2B"))), name)


def _extract_part_number() -> Column:
    uri_name = col("_metadata.file_name")
    digits = when(
        uri_name.startswith("%"),
        regexp_extract(_url_decode(uri_name), _PART_PREFIX_PATTERN, 1),
    )
    return zeroifnull(digits.try_cast("bigint")).alias("part")


def _line_sort_key(*leading_columns: Column) -> Column:
    return struct(
        *leading_columns,
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("row"),
    )

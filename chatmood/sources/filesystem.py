"""File system operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import re
from contextlib import closing

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def get_dir_uri_path(spark: SparkSession, path: str) -> str:
    """Return the URI path of an existing directory: absolute, percent-encoded and with a trailing slash."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.isDirectory(hadoop_path):
        raise NotADirectoryError(f"There is no folder {path}.")
    return fs.makeQualified(hadoop_path).toUri().getRawPath().rstrip("/") + "/"


def glob_escape(path: str) -> str:
    """Escape glob metacharacters in ``path``. Spark's readers treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def glob(spark: SparkSession, pattern: str, files_only: bool = False) -> list[str]:
    """Return the paths that match a Hadoop glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    statuses = fs.globStatus(hadoop_path) or ()
    return [
        status.getPath().toString()
        for status in statuses
        if not files_only or status.isFile()
    ]


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``uri`` of each input file of ``df``, including empty files. The listing stays in the JVM."""
    spark = df.sparkSession
    uris = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    uri_dataset = spark._jsparkSession.createDataset(
        uris, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(uri_dataset.toDF(), spark).toDF("uri")


def count_glob_matches(spark: SparkSession, pattern: str) -> int:
    """Count the paths that match a Hadoop glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return len(fs.globStatus(hadoop_path) or ())


def create_temp_dir(spark: SparkSession, parent: str, name: str) -> str:
    """Create a directory that is deleted when the application exits. Fail if it already exists."""
    path = f"{parent.rstrip('/')}/{name}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path) or not fs.mkdirs(hadoop_path):
        raise OSError(f"Cannot create the new folder {path}.")
    fs.deleteOnExit(hadoop_path)
    return path


def remove_temp_dir(spark: SparkSession, path: str) -> None:
    """Delete a directory immediately, but only if ``create_temp_dir`` created it in this application."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.cancelDeleteOnExit(hadoop_path):
        fs.delete(hadoop_path, True)


def create_file(spark: SparkSession, path: str, content: bytes = b"") -> None:
    """Write a small file. Fail if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def create_overwrite_writer(
    table: DataFrame, path: str, partition_by: str | None = None
) -> DataFrameWriter:
    """Return a writer that overwrites previous output in ``path``.

    Overwrite mode deletes everything at the path, so raise ``FileExistsError`` if it holds anything but Spark output.
    """
    spark = table.sparkSession
    fs, hadoop_path = _get_fs_and_path(spark, path)
    output_pattern = f"{partition_by}=*" if partition_by else "part-*"
    n_output_paths = count_glob_matches(
        spark, f"{path}/{{{output_pattern},_SUCCESS,_temporary,.*.crc}}"
    )
    if (
        fs.isFile(hadoop_path)
        or count_glob_matches(spark, f"{path}/*") > n_output_paths
    ):
        raise FileExistsError(
            f"{path} holds something other than earlier output, and is left as it is."
        )
    writer = table.write.mode("overwrite")
    return (
        writer.partitionBy(partition_by).option("partitionOverwriteMode", "static")
        if partition_by
        else writer
    )


def validate_output_path(spark: SparkSession, source: str, output: str) -> None:
    """Raise ``ValueError`` if ``output`` equals or contains ``source``, since writing would overwrite the input."""
    source_path, output_path = (
        qualify_path(spark, path).rstrip("/") + "/" for path in (source, output)
    )
    if source_path.startswith(output_path):
        raise ValueError(f"Writing to {output} would overwrite the input {source}.")

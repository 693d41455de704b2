"""CSV and JSON Lines readers and writers that round-trip result tables losslessly.

Files with named columns are read by column name, regardless of column order or which tool wrote them.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    explode,
    format_string,
    from_json,
    inline,
    json_object_keys,
    lit,
    monotonically_increasing_id,
    raise_error,
    size,
    to_json,
    trim,
    when,
)
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from chatmood.functions.text import BYTE_ORDER_MARK
from chatmood.sources import filesystem

# RFC 4180: a quote is escaped by doubling it, and there is no other escape character.
CSV_QUOTE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

# By default Spark would trim fields and treat a carriage return as a line separator.
_CSV_DIALECT = {
    **CSV_QUOTE_OPTIONS,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
INDEX_COLUMN = "index"

# Spark distinguishes "" from an empty field only if ``nullValue`` is a sentinel that never occurs in the data.
_NULL_MARKER = uuid.uuid4().hex


class MissingColumnsError(ValueError):
    """Raised when a source is missing required columns."""

    def __init__(self, path: str, columns: Sequence[str]):
        super().__init__(f"{path} lacks the columns {', '.join(columns)}.")
        self.path = path
        self.columns = list(columns)


def write_csv(
    df: DataFrame,
    path: str,
    header: bool = True,
    index: bool = False,
    sep: str = ",",
    gzip: bool = False,
) -> None:
    """Overwrite ``path`` with a directory of CSV files, compressed as ``.csv.gz`` if ``gzip`` is set.

    Nulls are written as empty fields, empty strings as ``""`` and arrays as JSON. With ``index``, a
    column of unique row IDs is prepended.
    """
    columns = [
        (
            to_json(_column(field)).alias(field.name)
            if _is_array_field(field)
            else _column(field)
        )
        for field in df.schema
    ]
    index_columns = [monotonically_increasing_id().alias(INDEX_COLUMN)] if index else []
    writer = filesystem.create_overwrite_writer(
        df.select(*index_columns, *columns), path
    )
    if gzip:
        writer = writer.option("compression", "gzip").option(
            "zlib.compress.level", "BEST_SPEED"
        )
    # Readers strip a leading U+FEFF as a BOM. Making it the comment character forces that field to be quoted.
    writer.options(**_CSV_DIALECT, comment=BYTE_ORDER_MARK).csv(
        path, header=header, sep=sep
    )


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str, header: bool = True
) -> DataFrame:
    """Read the columns of ``schema`` from a CSV file, or from a directory of files with the same columns.

    With a header, columns are matched by name: extra ones, such as an index, are ignored, and a missing one
    raises ``MissingColumnsError``. A malformed row or a file with a different header fails the job.
    """
    fields = _to_struct_type(schema).fields
    csv_types = {
        field.name: StringType() if _is_array_field(field) else field.dataType
        for field in fields
    }
    column_names = (header and _read_csv_header(spark, path)) or list(csv_types)
    if missing := [name for name in csv_types if name not in column_names]:
        raise MissingColumnsError(path, missing)
    file_schema = StructType(
        [StructField(name, csv_types.get(name, StringType())) for name in column_names]
    )
    df = _create_csv_reader(spark, header).csv(
        path, schema=file_schema, header=header, enforceSchema=False
    )
    return df.select(
        *(
            (
                from_json(_column(field), field.dataType).alias(field.name)
                if _is_array_field(field)
                else _column(field)
            )
            for field in fields
        )
    )


def write_json_lines(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with a directory of JSON Lines files, one per partition. Null fields are included."""
    filesystem.create_overwrite_writer(df, path).json(path, ignoreNullFields=False)


def read_json_lines(
    spark: SparkSession, paths: str | list[str], schema: StructType | str
) -> DataFrame:
    """Read JSON Lines files or directories into one DataFrame, keeping duplicate rows.

    Fields may be null, but a line that omits one or is not a JSON object fails the job with an error naming the file.
    """
    schema = _to_struct_type(schema)
    lines = _scan_json_lines(spark, paths, schema.names)
    error_message = format_string(
        "A line of %s lacks the fields %s.", "file_path", array_join("missing", ", ")
    )
    validated_json = when(size("missing") == 0, col("value")).otherwise(
        raise_error(error_message)
    )
    return lines.select(
        inline(array(from_json(validated_json, schema, {"mode": "FAILFAST"})))
    )


def require_json_fields(
    spark: SparkSession, path: str, field_names: Sequence[str]
) -> None:
    """Eagerly scan a JSON Lines source and raise ``MissingColumnsError`` if any line omits one of the fields."""
    missing = (
        _scan_json_lines(spark, path, field_names)
        .select(explode("missing").alias("name"))
        .distinct()
        .collect()
    )
    if missing:
        raise MissingColumnsError(path, sorted(row.name for row in missing))


def _scan_json_lines(
    spark: SparkSession, paths: str | list[str], field_names: Sequence[str]
) -> DataFrame:
    missing = array_except(
        lit(list(field_names)), coalesce(json_object_keys("value"), array())
    )
    lines = spark.read.text(paths).where(trim("value") != "")
    return lines.select("value", "_metadata.file_path", missing.alias("missing"))


def _create_csv_reader(spark: SparkSession, header: bool) -> DataFrameReader:
    """Return a fail-fast CSV reader. With a header, Spark detects the line separator from the header line."""
    dialect = {
        option: value
        for option, value in _CSV_DIALECT.items()
        if not (header and option == "lineSep")
    }
    return spark.read.options(
        **dialect, nullValue=_NULL_MARKER, multiLine=True, mode="FAILFAST"
    )


def _read_csv_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names in the first record. Blank names become ``_NULL_MARKER``, as the parser reports them."""
    header_row = _create_csv_reader(spark, header=True).csv(path).first()
    return [_NULL_MARKER if name is None else name for name in header_row or ()]


def _to_struct_type(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def _is_array_field(field: StructField) -> bool:
    return isinstance(field.dataType, ArrayType)


def _column(field: StructField) -> Column:
    """Return a backtick-quoted column. Header names may contain dots, which Spark would parse as nested fields."""
    return col("`" + field.name.replace("`", "``") + "`")

"""Small DataFrame helpers that run no Python on the executors."""

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, translate
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def literal_table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from literal rows via Arrow, so reading it needs no Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def pack_rows(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select ``text`` and ``extra_columns``, packing the rest into a struct to avoid column name collisions."""
    return docs.select(
        "text", *extra_columns, struct("*").withField("text", lit("")).alias("packed")
    )


def unpack_rows(packed_df: DataFrame, text_column: str = "text") -> DataFrame:
    """Restore the columns packed by ``pack_rows``, taking ``text`` from ``text_column``."""
    return packed_df.select(
        col("packed").withField("text", col(text_column)).alias("row")
    ).select("row.*")

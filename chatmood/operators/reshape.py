"""DataFrame reshaping helpers shared by the reports."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, count, inline, lit, struct
from pyspark.sql.types import StructType


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(1)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in schema))
        .limit(0)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_label(
    label_col: str, dfs_by_label: Mapping[str, DataFrame]
) -> DataFrame:
    """Union the DataFrames, adding a leading ``label_col`` that identifies each row's source."""
    return union_all(
        df.select(lit(label).alias(label_col), "*")
        for label, df in dfs_by_label.items()
    )


def summarize(
    df: DataFrame, label_col: str, summaries: Mapping[str, Column]
) -> DataFrame:
    """Compute one row per named struct of aggregates in a single pass, even if ``df`` is empty."""
    structs = (
        struct(lit(name).alias(label_col), value.alias("summary"))
        for name, value in summaries.items()
    )
    return (
        df.agg(array(*structs).alias("rows"))
        .select(inline("rows"))
        .select(label_col, "summary.*")
    )


def table_shape(df: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Return a single row with ``n_rows``, ``n_columns`` and any extra aggregates."""
    return df.agg(
        count("*").alias("n_rows"),
        lit(len(df.columns)).alias("n_columns"),
        *extra_aggregates
    )

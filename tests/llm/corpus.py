"""Building small corpora. All texts are made up for the tests."""

import random
import re
import string
from collections.abc import Iterable

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import assert_rows_equal, create_df, collect_sorted_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f",
    "x",
    "two  spaces\tand a tab \n\n then   more \n",
    "it's we'll THEY'RE 'tis ''s 12345 3.14 a1b2",
    "no\u00a0break \u00a0 \u2003em \u3000wide \u0085next \u2028line \x1c\x00 \ufeffmark",
    "ΣΊΣΥΦΟΣ İstanbul \u212aelvin Straße e\u0301 \u0301 ǅ",
    "日本語のテキスト 한국어 русский 🎉👩‍👩‍👧 \U0010ffff",
    "a <|endoftext|> b\u00a0 <|endoftext|>\n<|startoftext|>c <|ENDOFTEXT|>",
    "a" * 3001 + " " + "ab" * 700 + " " + "!" * 129,
]

# Names that collide with the operators' output and intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = [
    *"row row_key id node group kept score digest content salt key host words blocks ids count packed".split(),
    *"n_words clean_text winner place piece length host_key _0 _hash _salt _salts".split(),
    "Lang_Pred",
    "odd.name",
]


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_df(spark, "doc_id bigint, text string", rows)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES))


def generate_random_words(seed: int, n_words: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))
        for _ in range(n_words)
    ]


def ascii_lower(text: str) -> str:
    return text.encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return collect_sorted_rows(
        pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    )


def assert_matches_sql(
    actual: DataFrame, data_dir: str, table_name: str, query: str
) -> None:
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(table_name)
        expected = conn.sql(query).to_arrow_table()
    assert actual.columns == expected.column_names
    assert_rows_equal(actual, collect_sorted_rows(expected))

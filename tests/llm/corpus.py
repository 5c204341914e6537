"""Helpers for small test corpora. All texts, names and identifiers are synthetic."""

import random
import re
import string
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.specification import read_sql_statement
from shelfcast.sources.tables import create_small_dataframe
from tests.comparison import assert_same_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE two",
    "Émile émile ÉMILE 😀 x\u00a0y \x00 \ufeff",
    "... --- !!!",
    "a b c\na b c\n\n \n \na b c\r\n",
]
# Names that collide with the operators' temporary or output columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "doc",
    "_doc",
    "row",
    "_record",
    "_facts",
    "_word",
    "_bits",
    "key",
    "range",
    "a.b",
]

_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_words(count: int, seed: int, vocabulary: int = 5000) -> list[str]:
    """Generate `count` random words that contain no digits."""
    rng = random.Random(seed)
    numbers = (str(rng.randrange(vocabulary)) for _ in range(count))
    return [
        "w" + number.translate(str.maketrans(string.digits, "abcdefghij"))
        for number in numbers
    ]


def text_of(*parts: Iterable[str]) -> str:
    return " ".join(word for part in parts for word in part)


def make_documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a multi-partition documents DataFrame with sequential IDs starting at 0."""
    return make_documents_with_ids(spark, enumerate(texts))


def make_documents_with_ids(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_small_dataframe(spark, rows, "doc_id long, text string")


def add_conflicting_columns(docs: DataFrame, *extra_columns: str) -> DataFrame:
    return docs.select(
        "*",
        *(F.lit("mine").alias(name) for name in [*CONFLICTING_COLUMNS, *extra_columns]),
    )


def assert_conflicting_columns_preserved(result: DataFrame) -> None:
    assert len(set(result.columns)) == len(result.columns)
    rows = result.collect()
    assert rows
    assert all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)


def collect_by_doc_id(result: DataFrame) -> dict[int | None, Row]:
    return {row.doc_id: row for row in result.collect()}


def split_on_whitespace(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(_ASCII_LOWERCASE_MAP if lower else {}),
    )


def plain_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_ASCII_LOWERCASE_MAP)
    )


def run_reference_sql(data_dir: str, query_name: str) -> pa.Table:
    """Run the named reference query in DuckDB against the Parquet tables in `data_dir`."""
    connection = duckdb.connect()
    for table in ("documents", "benchmark", "pages"):
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return pa.table(connection.sql(read_sql_statement(query_name)))


def assert_matches_reference_sql(
    result: DataFrame, data_dir: str, query_name: str
) -> None:
    """Assert that the leading columns of `result` match the reference query's columns and rows."""
    expected = run_reference_sql(data_dir, query_name)
    assert result.columns[: expected.num_columns] == expected.column_names
    assert_same_rows(result.select(*expected.column_names), expected)


def assert_no_python_udfs(result: DataFrame) -> None:
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow", plan)

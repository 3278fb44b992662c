"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.compare import data_dir

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)
PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "row key content hash place kept words lines size count shard epoch document host path rule verdict page "
    "payload matches task new _salt _bits _address a.b"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, n_words: int = 120) -> str:
    """Generate text that passes the quality rules and shares no shingles with text from other seeds."""
    rng = random.Random(seed)
    return " ".join(
        "the" if i % 6 == 0 else "".join(rng.choices("ghklmnoprstu", k=6))
        for i in range(n_words)
    )


def replace_words(text: str, positions: list[int], tag: str) -> str:
    return " ".join(
        f"{tag}x{i}" if i in positions else word for i, word in enumerate(text.split())
    )


def frame(
    spark: SparkSession, rows: list[tuple], schema: pa.Schema = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a DataFrame from null-padded rows, with an extra column for each of ``CONFLICTING_COLUMN_NAMES``."""
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def check_and_strip_extra_columns(df: DataFrame, n_columns: int = 2) -> list[tuple]:
    """Assert that the extra columns added by ``frame`` are unchanged, and return the first ``n_columns`` of each row."""
    assert df.columns[3:] == CONFLICTING_COLUMN_NAMES
    rows = df.collect()
    assert all(list(row[3:]) == CONFLICTING_COLUMN_NAMES for row in rows)
    return [row[:n_columns] for row in rows]


def sample_rows(table_name: str, *columns: str, scale: str = "sf0.01") -> list[tuple]:
    table = pq.read_table(
        f"{data_dir(scale)}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*table.to_pydict().values()))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()

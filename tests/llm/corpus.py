"""Small corpora for tests. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.comparison import table_to_tuples

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "doc",
    "row",
    "start",
    "size",
    "digest",
    "blob",
    "version",
    "secrets",
    "score",
    "position",
    "part",
)

EDGE_CASE_DOCUMENTS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\x0c\r "),
    (9004, "twice the same row"),
    (9004, "twice the same row"),
    (9005, "one id"),
    (9005, "with two texts"),
    (None, "a text without an id"),
    (-7, "Ünïcode 😀 東京\xa0and a \0 byte"),
]


def create_test_df(
    spark: SparkSession, rows: Iterable[tuple], **column_types: pa.DataType
) -> DataFrame:
    """Create a multi-partition DataFrame with an extra column for each of ``CONFLICTING_COLUMN_NAMES``."""
    table = pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
    )
    return (
        spark.createDataFrame(table)
        .repartition(3)
        .withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_test_df(
        spark,
        rows,
        doc_id=pa.int64(),
        text=pa.string(),
        lang=pa.string(),
        n_chars=pa.int64(),
    )


def prose(rng: random.Random, num_words: int, vocabulary: int = 5000) -> list[str]:
    """Generate random words containing only letters."""
    digits_to_letters = str.maketrans("0123456789", "ghklmnoprs")
    return [
        f"w{rng.randrange(vocabulary)}".translate(digits_to_letters)
        for _ in range(num_words)
    ]


def read_sample_rows(sample_dir: str, table: str, *columns: str) -> list[tuple]:
    return table_to_tuples(
        pq.read_table(Path(sample_dir) / f"{table}.parquet", columns=list(columns))
    )


def smallest_linked(num_nodes: int, edges: Iterable[tuple[int, int]]) -> list[int]:
    """Return the smallest node ID in each node's connected component."""
    components = [{node} for node in range(num_nodes)]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return [min(component) for component in components]

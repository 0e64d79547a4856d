"""Builders for small synthetic test corpora."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "asks bigrams block cell component_id fingerprint hits host ids item length licence passage "
    "path place position prefix rank row row_id rule score seed share start text_hash toxic "
    "verdict words"
).split()


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``rows``, adding columns that collide with operator column names."""
    structs = pa.array(list(rows), to_arrow_type(DataType.fromDDL(schema)))
    df = spark.createDataFrame(pa.Table.from_struct_array(structs), schema)
    extra_cols = [
        lit("extra").alias(name)
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    ]
    return df.select("*", *extra_cols)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text)`` rows."""
    return make_df(spark, "doc_id bigint, text string", rows)


def generate_text(seed: int, num_words: int, vocabulary: int = 5_000) -> str:
    """Generate random words with a skewed distribution: a few are frequent and most are rare."""
    rng = Random(seed)
    return " ".join(f"w{int(vocabulary ** rng.random())}x" for _ in range(num_words))


def make_edge_case_documents() -> list[tuple]:
    """Return rows covering null, empty, wordless and very long texts, duplicates and null IDs."""
    duplicate_row = (905, generate_text(905, 40))
    wordless_rows = [
        (900, None),
        (901, ""),
        (902, " \t\n"),
        (903, "?! \N{THUMBS UP SIGN}"),
    ]
    return [
        *wordless_rows,
        (904, generate_text(904, 70_000)),
        duplicate_row,
        duplicate_row,
        (None, generate_text(906, 9)),
        (None, None),
    ]

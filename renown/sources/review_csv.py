"""Read and write labelled reviews as CSV, with positional columns: polarity, headline, text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, nullif

REVIEW_COLUMNS = ("polarity", "recommendations", "reviews")
_SCHEMA = "polarity int, recommendations string, reviews string"
# Text is double-quoted, embedded quotes are escaped by doubling, and whitespace is preserved.
_CSV_OPTIONS = {
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_review_csv(
    spark: SparkSession, path: str, header: bool = False, line_end: str = "\n"
) -> DataFrame:
    """Read reviews from multiline CSV files, converting empty strings to null.

    ``line_end`` is set explicitly rather than auto-detected to preserve embedded line breaks.
    Multiline CSV files are not splittable, so large datasets should be supplied as many files.
    """
    reader = spark.read.schema(_SCHEMA).options(**_CSV_OPTIONS)
    reviews_df = reader.csv(path, header=header, multiLine=True, lineSep=line_end)
    return reviews_df.withColumns(
        {name: nullif(name, lit("")) for name in REVIEW_COLUMNS[1:]}
    )


def write_review_csv(reviews_df: DataFrame, path: str, header: bool = False) -> None:
    """Write reviews to a new directory in the format that ``read_review_csv`` expects."""
    writer = reviews_df.select(*REVIEW_COLUMNS).write.options(**_CSV_OPTIONS)
    writer.csv(path, header=header, quoteAll=True, lineSep="\n")

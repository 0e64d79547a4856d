"""Encode comments as JSON key-value records, and decode, deduplicate and audit consumed records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, sha2, unhex, when

from renown.functions.compute_once import with_computed_columns
from renown.functions.json_text import to_json_object, parse_flat_object
from renown.operators.groups import get_latest_records, get_top_n_per_group
from renown.operators.joins import lookup_join

KEY_SCHEMA = "index bigint, product string, run_id bigint"
VALUE_SCHEMA = "text string, country string, updated_at string"
UNNAMED_PRODUCT = "DefaultProduct"
DEFAULT_COMMENT_LIMIT = 100

RECORD_ID_COLUMNS = ("partition_no", "record_offset")
COMMENT_KEY = ("product", "run_id", "seq")
CONTENT_COLUMNS = ("text", "country", "updated_at")


def encode_records(comments: DataFrame, run_id: int) -> DataFrame:
    """Serialize each comment of a collection run to a binary ``record_key`` and ``record_value``."""
    run_id_col = lit(run_id).cast("bigint").alias("run_id")
    key = to_json_object(col("seq").alias("index"), "product", run_id_col)
    value = to_json_object("updated_at", "text", "country")
    return comments.select(
        key.cast("binary").alias("record_key"),
        value.cast("binary").alias("record_value"),
    )


def decode_keys(
    records: DataFrame, default_product: str = UNNAMED_PRODUCT
) -> DataFrame:
    """Add ``product``, ``run_id`` and ``seq``, which are null unless the key has an integer index.

    Legacy producers send only the index. Their records default to run 0 of ``default_product``.
    """
    key = parse_flat_object("try_validate_utf8(string(record_key))", KEY_SCHEMA)
    has_index = col("_key.index").isNotNull()
    return with_computed_columns(records, _key=key).select(
        *records.columns,
        when(has_index, coalesce("_key.product", lit(default_product))).alias(
            "product"
        ),
        when(has_index, coalesce("_key.run_id", lit(0))).alias("run_id"),
        col("_key.index").alias("seq"),
    )


def decode_values(records: DataFrame) -> DataFrame:
    """Add the comment fields and ``is_readable``, which is true if the value is a JSON object."""
    value = parse_flat_object("try_validate_utf8(string(record_value))", VALUE_SCHEMA)
    return with_computed_columns(records, _value=value).select(
        *records.columns, "_value.*", col("_value").isNotNull().alias("is_readable")
    )


def decode_records(
    records: DataFrame, default_product: str = UNNAMED_PRODUCT
) -> DataFrame:
    """Add the decoded key and value columns and ``is_valid``, which is true if both parsed."""
    decoded = decode_values(decode_keys(records, default_product))
    is_valid = col("seq").isNotNull() & col("is_readable")
    return decoded.withColumn("is_valid", is_valid).drop("is_readable")


def clear_valid_raw_bytes(decoded: DataFrame) -> DataFrame:
    """Null out the raw key and value of valid records, where the decoded columns replace them."""
    is_invalid = ~col("is_valid")
    raw_columns = {
        name: when(is_invalid, col(name)) for name in ("record_key", "record_value")
    }
    return decoded.withColumns(raw_columns)


def get_valid_comments(decoded: DataFrame) -> DataFrame:
    """Return the comments from valid records, with their topic partition and offset."""
    return decoded.filter("is_valid").select(
        *RECORD_ID_COLUMNS, *COMMENT_KEY, *CONTENT_COLUMNS
    )


def get_comments_for_run(records: DataFrame, run_id: int) -> DataFrame:
    """Return one run's valid comments, prefiltering raw keys on a nonzero run ID before parsing."""
    if run_id != 0:
        records = records.filter(col("record_key").cast("string").contains(str(run_id)))
    return get_valid_comments(decode_records(records)).filter(col("run_id") == run_id)


def invalid_reason() -> Column:
    """Return the rejection reason for a decoded record, or null if it is valid."""
    has_invalid_key = col("seq").isNull()
    return when(has_invalid_key, "unusable key").when(
        ~col("is_valid"), "unreadable value"
    )


def get_rejected_records(decoded: DataFrame, reason: Column | None = None) -> DataFrame:
    """Return records that are invalid or have a non-null ``reason``, with their raw bytes."""
    reason = invalid_reason() if reason is None else coalesce(invalid_reason(), reason)
    return decoded.filter(reason.isNotNull()).select(
        *RECORD_ID_COLUMNS, reason.alias("reason"), "record_key", "record_value"
    )


def deduplicate_comments(comments: DataFrame) -> DataFrame:
    """Deduplicate by product and ``seq``, keeping the last delivery from the latest run."""
    return get_latest_records(
        comments, ["product", "seq"], ["run_id", "record_offset", "partition_no"]
    )


def get_latest_run_ids(df: DataFrame) -> DataFrame:
    """Return the maximum ``run_id`` for each product."""
    return df.groupBy("product").agg(F.max("run_id").alias("run_id"))


def filter_to_latest_runs(df: DataFrame, runs: DataFrame | None = None) -> DataFrame:
    """Keep rows with their product's maximum ``run_id``, using precomputed ``runs`` if given."""
    runs = get_latest_run_ids(df) if runs is None else runs
    return lookup_join(df, runs, ["product", "run_id"], "left_semi").select(*df.columns)


def get_latest_run_comments(
    comments: DataFrame, budget: int | None = None, runs: DataFrame | None = None
) -> DataFrame:
    """Return the comments from each product's latest run, deduplicated by ``seq``.

    ``budget`` limits the comments per product, keeping the lowest ``seq`` values. If ``runs`` is
    the result of ``get_latest_run_ids``, earlier runs are dropped before any text is shuffled.
    """
    deduplicated = deduplicate_comments(
        comments if runs is None else filter_to_latest_runs(comments, runs)
    )
    if budget is not None:
        deduplicated = get_top_n_per_group(
            deduplicated, ["product", "run_id"], ["seq"], budget, "place"
        ).drop("place")
    return filter_to_latest_runs(deduplicated) if runs is None else deduplicated


def content_digest() -> Column:
    """Return a 32-byte hash of a comment's content, so comparisons avoid shuffling its text."""
    return unhex(sha2(to_json_object(*CONTENT_COLUMNS), 256))


def audit_deliveries(decoded: DataFrame) -> DataFrame:
    """Count unreadable, duplicate, conflicting and missing records per published run."""
    version_counts = (
        decoded.filter(col("seq").isNotNull())
        .groupBy(*COMMENT_KEY, when(col("is_valid"), content_digest()).alias("content"))
        .agg(count("*").alias("records"), count_if("is_valid").alias("valid"))
    )
    key_counts = version_counts.groupBy(*COMMENT_KEY).agg(
        F.sum("records").alias("records"),
        F.sum("valid").alias("valid"),
        count("content").alias("contents"),
    )
    has_valid_record = col("valid") > 0
    received_seq = when(has_valid_record & (col("seq") >= 0), col("seq"))
    return key_counts.groupBy("product", "run_id").agg(
        F.sum("records").alias("records"),
        (F.sum("records") - F.sum("valid")).alias("unreadable"),
        count_if(has_valid_record).alias("comments"),
        (F.sum("valid") - count_if(has_valid_record)).alias("repeats"),
        count_if(col("contents") > 1).alias("conflicts"),
        coalesce(F.max(received_seq) - count(received_seq) + 1, lit(0)).alias(
            "missing"
        ),
    )

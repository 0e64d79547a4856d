"""Skew-tolerant per-group selection and numbering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lit,
    max_by,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

ROW_BLOCK_BITS = 12
SUMMARY_BLOCK_BITS = 20
_TOP_N_SALTS = 256


def get_latest_records(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    optional: Sequence[str] = (),
) -> DataFrame:
    """Return the row with the highest ``order_by`` per key. Each task shuffles one row per key.

    The ``optional`` columns are aggregated separately so that Spark can prune unused ones
    instead of computing and shuffling them.
    """
    sort_key = struct(*order_by)
    values = struct(*[name for name in df.columns if name not in (*keys, *optional)])
    optional_aggs = [max_by(name, sort_key).alias(name) for name in optional]
    # This aggregation sorts by its keys, and a leading hash avoids most string comparisons.
    latest = df.groupBy(F.hash(*keys), *keys).agg(
        max_by(values, sort_key).alias("_row"), *optional_aggs
    )
    return latest.select(*keys, "_row.*", *optional).select(*df.columns)


def get_most_frequent(df: DataFrame, columns: Sequence[str], n: int = 1) -> list[Row]:
    """Return the ``n`` most frequent combinations of ``columns``, with ties in ascending order."""
    counts = df.groupBy(*columns).agg(count("*").alias("_rows"))
    return counts.orderBy(desc("_rows"), *columns).select(*columns).take(n)


def get_top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    ``order_by`` must define a total order. For small ``n``, Spark applies the limit in each task
    before the shuffle, so no task receives a whole group. Above the threshold for that
    optimization, the limit is applied to salted subgroups first.
    """

    def limit_per_group(
        source: DataFrame, partition_by: Sequence[Column | str]
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_by).orderBy(*order_by)
        )
        return source.withColumn(rank_col, row_number).filter(col(rank_col) <= n)

    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        salt = pmod(xxhash64(*df.columns), lit(_TOP_N_SALTS))
        df = limit_per_group(df, [*keys, salt])
    return limit_per_group(df, keys)


def exclusive_prefix_sum(
    weight: Column, keys: Sequence[str], order_by: Sequence[Column | str]
) -> Column:
    """Sum ``weight`` over the preceding rows in each group. Use only for groups of bounded size."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(weight).over(window), lit(0))


def get_range_bit_length(df: DataFrame, column: str) -> int:
    """Return the bit length of an integer column's range (max - min)."""
    low, high = df.agg(F.min(column), F.max(column)).first()
    return 0 if low is None else (high - low).bit_length()


def with_exclusive_prefix_sum(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    weight: Column,
    output_col: str,
    position_bits: int = 64,
    block_bits: int = ROW_BLOCK_BITS,
) -> DataFrame:
    """Add ``output_col``, the sum of ``weight`` over preceding rows, for groups of any size.

    ``position_col`` holds integers that are unique within a group and whose range fits in
    ``position_bits``. Each group is split into blocks of ``2 ** block_bits`` positions, which are
    summed in parallel. Block offsets are computed recursively from the block totals, so no window
    partition exceeds ``2 ** SUMMARY_BLOCK_BITS`` rows, however sparse the positions are.
    """
    if position_bits <= block_bits:
        return df.withColumn(
            output_col, exclusive_prefix_sum(weight, keys, [position_col])
        )
    block_col = f"_block_{position_bits}"
    offset_col = f"_offset_{position_bits}"
    block_keys = [*keys, block_col]
    with_blocks = df.withColumn(block_col, shiftright(position_col, block_bits))
    totals = with_blocks.groupBy(*block_keys).agg(F.sum(weight).alias("_total"))
    offsets = with_exclusive_prefix_sum(
        totals,
        keys,
        block_col,
        col("_total"),
        offset_col,
        position_bits - block_bits,
        SUMMARY_BLOCK_BITS,
    )
    prefix_sum = col(offset_col) + exclusive_prefix_sum(
        weight, block_keys, [position_col]
    )
    with_offsets = with_blocks.join(offsets.select(*block_keys, offset_col), block_keys)
    return with_offsets.select(*df.columns, prefix_sum.alias(output_col))

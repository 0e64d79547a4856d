"""Skew-tolerant joins that spread a hot key over many tasks.

Neither join forces a broadcast. Spark broadcasts a side only when its file size or its measured
shuffle size is under the session's threshold, and shuffles both sides otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    try_divide,
)

from renown.session import get_shuffle_partitions
from renown.sources.scratch import materialize

PAIRS_PER_CELL = 2_000
_CELLS_PER_TASK = 4


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a lookup table with few rows per key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides were shuffled for
    that join and no downstream operator relies on the partitioning. Grouping by the join keys
    directly before or after the join would prevent that. Adding the keys' hash as a join key
    gives the join its own partitioning, so the split is always possible. It also makes the
    join's sort compare integers rather than strings.
    """
    left, right = (side.withColumn("_route", F.hash(*keys)) for side in (df, lookup_df))
    return left.join(right, ["_route", *keys], how).drop("_route")


def fan_out_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_id_cols: Sequence[str],
    right_id_cols: Sequence[str],
    pairs_per_cell: int = PAIRS_PER_CELL,
) -> DataFrame:
    """Perform a salted inner join on a key that may be skewed on both sides.

    Such a key produces a large output from a small input, which AQE does not detect. Each hot
    key is therefore salted over a grid of cells: a left record is replicated across one grid
    row, chosen by ``left_id_cols``, and a right record across one grid column, so each pair
    matches in exactly one cell (Okcan and Riedewald, "Processing theta-joins using MapReduce",
    2011). The join key of both sides is scanned once beforehand to find the hot keys.
    """
    num_partitions = get_shuffle_partitions(left.sparkSession)
    grid_shapes = _compute_salt_grid_shapes(
        left, right, key, pairs_per_cell, _CELLS_PER_TASK * num_partitions
    )
    hot_keys = materialize(grid_shapes, "hot-keys")
    salted_key = [key, "_line", "_column"]

    def add_salt(
        side: DataFrame, id_cols: Sequence[str], salt_col: str, replica_col: str
    ) -> DataFrame:
        num_salts, num_replicas = (
            coalesce(f"{axis}s", lit(1)) for axis in (salt_col, replica_col)
        )
        return (
            lookup_join(side, hot_keys, [key], "left")
            .select(
                *side.columns,
                pmod(F.hash(*id_cols), num_salts).alias(salt_col),
                explode(sequence(lit(0), num_replicas - 1)).alias(replica_col),
            )
            .repartition(num_partitions, *salted_key)
        )

    salted_left = add_salt(left, left_id_cols, "_line", "_column")
    salted_right = add_salt(right, right_id_cols, "_column", "_line")
    return salted_left.join(salted_right, salted_key).drop("_line", "_column")


def _compute_salt_grid_shapes(
    left: DataFrame, right: DataFrame, key: str, pairs_per_cell: int, max_cells: int
) -> DataFrame:
    """Compute ``_lines`` and ``_columns`` for keys needing several cells, minimizing replication."""
    tagged_keys = left.select(key, lit(True).alias("is_left")).union(
        right.select(key, lit(False))
    )
    left_count = count_if("is_left").cast("double")
    right_count = count_if(~col("is_left")).cast("double")
    grid_sizes = tagged_keys.groupBy(key).agg(
        least(left_count * right_count / pairs_per_cell, lit(max_cells)).alias("cells"),
        try_divide(left_count, right_count).alias("aspect"),
    )
    num_cells = col("cells")
    grid_rows = ceil(least(sqrt(num_cells * col("aspect")), num_cells))
    return grid_sizes.filter(num_cells > 1).select(
        key,
        grid_rows.cast("int").alias("_lines"),
        ceil(num_cells / grid_rows).cast("int").alias("_columns"),
    )

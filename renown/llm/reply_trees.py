"""Select the highest-scoring root-to-leaf paths in reply trees.

Uses pointer jumping: each self-join doubles the distance of a message's ancestor pointer, so a
tree of depth n takes log2(n) iterations. The joins carry only the sums needed to rank the leaves.
The same pointers are then used to enumerate the messages on the selected paths. Message text is
excluded from the traversal, and a tree is never collected into a single task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    desc,
    desc_nulls_last,
    inline,
    lit,
    nanvl,
    nullif,
    row_number,
    shiftright,
    struct,
    try_divide,
)

from renown.operators.groups import (
    ROW_BLOCK_BITS,
    exclusive_prefix_sum,
    get_top_n_per_group,
)
from renown.operators.joins import lookup_join
from renown.sources.scratch import materialize

_MESSAGE = ["conv_id", "message_id"]


def turns_as_replies(turns: DataFrame) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into linear reply chains.

    Duplicate rows are preserved. Ties on turn are broken by role and text, and null turns sort
    last. Rows with a null ``conv_id`` are dropped, and other columns are ignored. Long
    conversations are split into blocks of turns, which are numbered in parallel.
    """
    block = coalesce(shiftright(col("turn").cast("bigint"), ROW_BLOCK_BITS), lit(2**62))
    keys = ["conv_id", "block"]
    with_block = turns.select("conv_id", block.alias("block"), "turn", "role", "text")
    block_offset = exclusive_prefix_sum(col("count"), ["conv_id"], ["block"]).alias(
        "earlier"
    )
    offsets = with_block.groupBy(*keys).count().select(*keys, block_offset)
    block_window = Window.partitionBy(*keys).orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    message_id = (col("earlier") + row_number().over(block_window)).alias("message_id")
    numbered = with_block.join(offsets, keys).select(
        "conv_id", message_id, "role", "text"
    )
    parent_id = nullif(col("message_id") - 1, lit(0))
    return numbered.withColumns(
        {"parent_id": parent_id, "score": lit(None).cast("double")}
    )


def best_paths(messages: DataFrame, paths_per_tree: int = 1) -> DataFrame:
    """Return the messages on each conversation's top-ranked paths, one row per path and message.

    ``messages`` has ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``;
    other columns are ignored. Paths are ranked by highest mean score (``path_score``), then by
    greatest length, then by smallest ``leaf_id``. The output columns are ``conv_id``, ``path_rank``
    (1-based), ``leaf_id``, ``path_score``, ``position`` (0-based), ``role`` and ``text``.

    Null and NaN scores are ignored, and paths with no scores rank last. A message whose parent is
    null or missing is a root. Messages with a null ``conv_id`` or ``message_id`` are excluded, as
    are messages in a cycle and their descendants. Rows with the same id are deduplicated by keeping
    the maximum by score, parent, role and text. Empty input produces no rows.
    """
    score = nanvl(col("score").cast("double"), lit(None)).alias("score")
    projected = messages.select(*_MESSAGE, score, "parent_id", "role", "text")
    messages = materialize(projected.dropna(subset=_MESSAGE), "messages")
    edges = materialize(_greatest(messages, "score", "parent_id"), "replies")
    path_sums, jump_tables = _climb(edges)
    parents = edges.select("conv_id", col("parent_id").alias("message_id")).distinct()
    leaves = path_sums.join(parents, _MESSAGE, "left_anti").select(
        *_MESSAGE, "length", try_divide("total", "scored").alias("path_score")
    )
    sort_keys = [desc_nulls_last("path_score"), desc("length"), "message_id"]
    top_leaves = get_top_n_per_group(
        leaves, ["conv_id"], sort_keys, paths_per_tree, "path_rank"
    )
    path_cols = ["conv_id", "path_rank", "leaf_id", "path_score"]
    path_nodes = top_leaves.withColumns(
        {"leaf_id": col("message_id"), "position": col("length") - 1}
    )
    # Apply the longest jumps first to keep intermediate results small until the final joins.
    for level, pointers in reversed(list(enumerate(jump_tables))):
        current = struct("message_id", "position")
        ancestor = struct(
            col("above").alias("message_id"),
            (col("position") - 2**level).alias("position"),
        )
        path_nodes = (
            lookup_join(path_nodes, pointers, _MESSAGE, "left")
            .select(*path_cols, inline(array(current, ancestor)))
            .filter(col("position") >= 0)
        )
    texts = _greatest(messages, "score", "parent_id", "role", "text")
    return path_nodes.join(texts, _MESSAGE).select(
        *path_cols, "position", "role", "text"
    )


def _greatest(messages: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate messages, keeping the maximum row by ``columns`` for each message key."""
    content = F.max(struct(*columns)).alias("content")
    return messages.groupBy(*_MESSAGE).agg(content).select(*_MESSAGE, "content.*")


def _climb(messages: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return the root-to-message path sums and the ancestor pointers from each iteration.

    In iteration r, a row aggregates at most ``2 ** r`` messages, and ``above`` points to the next
    ancestor not yet included.
    """
    pending = messages.select(
        *_MESSAGE,
        col("parent_id").alias("above"),
        lit(1).cast("bigint").alias("length"),
        col("score").isNotNull().cast("bigint").alias("scored"),
        coalesce("score", lit(0.0)).alias("total"),
    )
    sum_cols = ["length", "scored", "total"]
    reached_root = col("above").isNull()
    resolved = [pending.filter(reached_root)]
    jump_tables = []
    while True:
        pending = pending.filter(~reached_root)
        jump_tables.append(pending.select(*_MESSAGE, "above"))
        ancestors = reduce(DataFrame.union, resolved, pending).select(
            "conv_id",
            col("message_id").alias("above"),
            struct("above", *sum_cols).alias("next"),
        )
        sums = [
            (col(name) + coalesce(f"next.{name}", lit(0))).alias(name)
            for name in sum_cols
        ]
        joined = lookup_join(pending, ancestors, ["conv_id", "above"], "left")
        pending = materialize(
            joined.select(*_MESSAGE, "next.above", *sums), "ancestors"
        )
        resolved.append(pending.filter(reached_root))
        # Stop when all pending messages reached a root, or none did. In a tree, every iteration
        # resolves at least one message, so a lack of progress indicates a cycle.
        if not all(
            pending.agg(count_if(reached_root), count_if(~reached_root)).first()
        ):
            return reduce(DataFrame.union, resolved), jump_tables

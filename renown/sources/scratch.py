"""Scratch space in the cluster's shared checkpoint directory.

Intermediate results are written there as Parquet, so they survive executor failures, support
column pruning, and give Spark accurate size statistics for choosing join strategies.
"""

from __future__ import annotations

import tempfile
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from renown.session import is_local
from renown.sources.files import get_fs_and_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Small row groups let readers split a file across tasks and skip data using row group statistics.
# Size checks start at the first row, since a single row may be several megabytes.
PARQUET_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}
_APPLICATION_TOKEN = uuid4().hex


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="renown-"))
    return sc.getCheckpointDir()


def _get_app_scratch_dir(spark: SparkSession, parent_dir: str) -> str:
    """Get or create this application's scratch directory, which is deleted on exit."""
    scratch_dir = f"{parent_dir.rstrip('/')}/renown-{_APPLICATION_TOKEN}"
    fs, hadoop_path = get_fs_and_path(spark, scratch_dir)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
    return scratch_dir


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path accessible to all executors, valid until the application exits."""
    return f"{_get_app_scratch_dir(spark, get_checkpoint_dir(spark))}/{prefix}-{uuid4().hex[:12]}"


def materialize(
    df: DataFrame, prefix: str = "rows", partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` to scratch space as Parquet and return a DataFrame that reads it back."""
    spark = df.sparkSession
    path = scratch_path(spark, prefix)
    df.write.options(**PARQUET_OPTIONS).partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)

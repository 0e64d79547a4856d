"""The common interface that sentiment models expose to jobs."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame


class Scorer(Protocol):
    """A document-level sentiment classifier that runs on the executors."""

    def score(self, df: DataFrame) -> DataFrame:
        """Set ``sentiment`` from ``text``: 1, 0, or null for a null or blank text.

        Other columns are preserved, and a model may add columns with its raw output.
        """

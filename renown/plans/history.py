"""Verdict history, retained after runs are removed from the store and the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from renown.operators.groups import get_latest_records
from renown.operators.joins import lookup_join
from renown.operators.records import COMMENT_KEY, RECORD_ID_COLUMNS
from renown.operators.reports import count_sentiments, with_verdict
from renown.sources.versioned import VersionedTable

_RUN_SCHEMA = "product string, run_id bigint, verdicts array<struct<country string, color string>>"


class VerdictHistory:
    """Stores one row per product and run, with a verdict for each known country.

    Periods are derived from these rows, so adding runs is idempotent and order-independent.
    """

    def __init__(self, spark: SparkSession, path: str, compact_after: int = 30) -> None:
        self._runs = VersionedTable(spark, path, _RUN_SCHEMA, ["product", "run_id"])
        self._compact_after = compact_after

    def add(self, scored_records: DataFrame, countries: DataFrame) -> None:
        """Upsert complete runs from scored topic records, using each comment's latest delivery."""
        sentiments = scored_records.select(
            *RECORD_ID_COLUMNS, *COMMENT_KEY, "country", "sentiment"
        )
        deduplicated = get_latest_records(
            sentiments, COMMENT_KEY, ["record_offset", "partition_no"]
        )
        country_verdicts = with_verdict(
            count_sentiments(deduplicated, [*self._runs.key, "country"])
        )
        known_countries = countries.select("country", lit(True).alias("is_known"))
        verdict = when(col("is_known"), struct("country", "color"))
        by_run = lookup_join(
            country_verdicts, known_countries, ["country"], "left"
        ).groupBy(*self._runs.key)
        self._runs.upsert(by_run.agg(collect_list(verdict).alias("verdicts")))
        self._runs.fold_upserts(self._compact_after)

    def periods(self) -> DataFrame:
        """Group consecutive runs with the same ``color`` into periods, per product and country.

        A run without a verdict for the country ends a period. ``is_current`` marks the periods
        that include the product's latest run.
        """
        newest_first = Window.partitionBy("product").orderBy(desc("run_id"))
        runs = self._runs.read().withColumn("age", row_number().over(newest_first))
        group_keys = ["product", "country", "color"]
        # Gaps and islands: the difference between the two row numbers is constant within a period.
        period_id = col("age") - row_number().over(
            Window.partitionBy(*group_keys).orderBy("age")
        )
        return (
            runs.select("product", "run_id", "age", inline("verdicts"))
            .withColumn("period", period_id)
            .groupBy(*group_keys, "period")
            .agg(
                F.min("run_id").alias("first_run_id"),
                F.max("run_id").alias("last_run_id"),
                count("*").alias("run_count"),
                (F.min("age") == 1).alias("is_current"),
            )
            .select(
                *group_keys[:2],
                "first_run_id",
                "last_run_id",
                "run_count",
                "color",
                "is_current",
            )
        )

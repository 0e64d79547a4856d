"""Result store for scored comments, with per-product replacement."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    lit,
    shiftright,
    sort_array,
    struct,
)

from renown.operators.joins import lookup_join
from renown.operators.records import get_latest_run_ids, get_latest_run_comments
from renown.operators.requests import filter_by_products
from renown.schemas import TABLE_SCHEMAS
from renown.sources.tables import create_products_df
from renown.sources.topic import open_reject_table
from renown.sources.versioned import BucketVersion, TableLayout, VersionedTable

COMMENT_COLUMNS = ("product", "seq", "text", "country", "updated_at", "sentiment")
LINEAGE_COLUMNS = ("run_id", "partition_no", "record_offset")
ALL_COLUMNS = (*COMMENT_COLUMNS, *LINEAGE_COLUMNS)

_SLICE_BITS = 14
_SCHEMA = f"{TABLE_SCHEMAS['stored_comments']}, run_id bigint, partition_no int, record_offset bigint"
_RUN_SCHEMA = "product string, run_id bigint, has_rows boolean"


class ProductStore(VersionedTable):
    """Parquet table of scored comments, with lineage to the source topic record where available.

    Data is partitioned by a hash bucket of the product rather than by its name, which preserves
    arbitrary names and bounds the number of directories. A single-product read scans one bucket
    and uses file statistics for data skipping. A small run index, stored alongside the data,
    lists the products and their runs. An empty run is stored as a tombstone row with a null
    ``seq``, hidden from readers. On upsert, a product's latest run supersedes all its other rows.
    """

    def __init__(
        self, spark: SparkSession, path: str, buckets: int | None = None
    ) -> None:
        super().__init__(
            spark, path, _SCHEMA, ["product"], get_latest_run_comments, buckets
        )

    @cached_property
    def rejects(self) -> VersionedTable:
        """Dead-letter table of topic records that could not be stored."""
        return open_reject_table(self.spark, f"{self.versions.path}/rejects")

    @cached_property
    def refresh_log(self) -> VersionedTable:
        """Table of each product's last scheduled refresh time."""
        schema = "product string, refreshed_at timestamp_ntz"
        return VersionedTable(
            self.spark, f"{self.versions.path}/refresh_log", schema, ["product"]
        )

    def read(
        self,
        products: DataFrame | str | None = None,
        columns: Sequence[str] = COMMENT_COLUMNS,
    ) -> DataFrame:
        """Read comments for the given products, or all by default. Unknown products are ignored."""
        return self._comments(products, columns)

    def runs(self, products: DataFrame | None = None) -> DataFrame:
        """Return each product's current ``run_id`` and ``has_rows`` flag from the run index.

        Adopted buckets are not indexed yet, so their product names are read from the data files.
        """
        layout = self._layout_around(products)
        adopted_runs = self._adopted_rows(layout).select(
            "product", lit(None), lit(True)
        )
        all_runs = self._listed_runs(layout.own_folders()).union(
            adopted_runs.distinct()
        )
        latest_run = F.max(struct("run_id", "has_rows")).alias("run")
        by_product = filter_by_products(all_runs, products).groupBy("product")
        return by_product.agg(latest_run).select("product", "run.*")

    def products(self) -> DataFrame:
        """Return the products that have a stored result."""
        return self.runs().filter("has_rows").select("product")

    def inventory(self, products: DataFrame | None = None) -> DataFrame:
        """Return ``row_count``, ``file_count`` and ``files`` for each product with a result.

        Paths are relative to the store, except for those of an adopted table.
        """
        per_file = (
            self._comments(products, ["product", "file"])
            .groupBy("product", "file")
            .count()
        )
        return per_file.groupBy("product").agg(
            F.sum("count").alias("row_count"),
            count("*").alias("file_count"),
            sort_array(collect_list("file")).alias("files"),
        )

    def replace(self, comments: DataFrame, products: DataFrame | None = None) -> None:
        """Replace the result of each product in ``comments`` and clear the other ``products``.

        Either DataFrame may include a ``run_id``. An older run never replaces a newer one, even
        if the newer run is empty. Rows without a run ID always replace the stored result.
        """
        df = self._typed(comments)
        if products is not None:
            tombstones = products.select(
                *{"product", "run_id"}.intersection(products.columns)
            )
            df = df.union(self._typed(tombstones.distinct()))
        if folders := self.layout().own_folders():
            by_product = self._listed_runs(folders).groupBy("product")
            stored_runs = by_product.agg(F.max("run_id").alias("stored_run"))
            joined_df = lookup_join(df, stored_runs, ["product"], "left")
            df = joined_df.filter("(run_id < stored_run) IS NOT TRUE")
        super().replace(df)

    def rewrite(self, comments: DataFrame) -> None:
        """Overwrite the store with ``comments``, preserving the tombstones of empty runs."""
        empty_runs = self.runs().filter(~col("has_rows"))
        self.overwrite(self._typed(comments).union(self._typed(empty_runs)))

    def _comments(
        self, products: DataFrame | str | None, columns: Sequence[str]
    ) -> DataFrame:
        keys = (
            create_products_df(self.spark, [products])
            if isinstance(products, str)
            else products
        )
        df = self._current(
            self._layout_around(keys), unused={"file"}.difference(columns)
        )
        if isinstance(products, str):
            df = df.filter(col("product") == products)
        else:
            df = filter_by_products(df, products)
        return df.filter(col("seq").isNotNull()).select(*columns)

    def _typed(self, df: DataFrame) -> DataFrame:
        missing_columns = set(ALL_COLUMNS).difference(df.columns)
        return super()._typed(
            df.withColumns({name: lit(None) for name in missing_columns})
        )

    def _together(self) -> list[Column | str]:
        return ["product", shiftright("seq", _SLICE_BITS)]

    def _commit(self, layout: TableLayout) -> None:
        """Write the run index for new folders before committing the layout."""
        if added := set(layout.own_folders()).difference(self.layout().own_folders()):
            by_run = self._scan(list(added), "rows", _SCHEMA).groupBy(
                "version", "product", "run_id"
            )
            runs = by_run.agg(
                (count("seq") > 0).alias("has_rows"), self._bucket(layout.buckets)
            )
            writer = runs.hint("rebalance", "bucket").write.partitionBy(
                "version", "bucket"
            )
            writer.mode("append").parquet(f"{self.versions.path}/runs")
        super()._commit(layout)

    def _merged(self, layout: TableLayout, unused: Sequence[str]) -> DataFrame:
        """Look up the latest runs in the run index and merge only their rows.

        Any upsert supersedes adopted rows without run IDs, so those rows are not read here.
        """
        if self._may_have_unlisted_runs(layout):
            return super()._merged(layout, unused)
        base_runs = filter_by_products(
            self._listed_runs(layout.settled), self._keys(layout.upserts)
        )
        latest_runs = get_latest_run_ids(
            base_runs.union(self._listed_runs(layout.upserts))
        )
        base_df = self._scan(layout.settled, "rows", _SCHEMA)
        upserts_df = self._scan(layout.upserts, "rows", _SCHEMA)
        return get_latest_run_comments(
            base_df.union(upserts_df).drop(*unused), runs=latest_runs
        )

    def _may_have_unlisted_runs(self, layout: TableLayout) -> bool:
        """Return whether the layout uses adopted files that may have a ``run_id`` column."""
        if not layout.adopted_buckets():
            return False
        try:
            columns = self.spark.read.parquet(layout.adopted, mergeSchema=True).columns
        except (AnalysisException, Py4JJavaError):
            # Either there are no files or their schemas cannot be merged.
            return True
        return "run_id" in map(str.lower, columns)

    def _keys(self, folders: Sequence[BucketVersion]) -> DataFrame:
        return self._listed_runs(folders).select("product").distinct()

    def _listed_runs(self, folders: Sequence[BucketVersion]) -> DataFrame:
        return self._scan(folders, "runs", _RUN_SCHEMA).drop("version", "file")

"""Versioned Parquet outputs. Writes add folders and never modify or delete existing ones.

Data is written to ``<path>/<part>/version=<name>`` and becomes visible once a commit file in
``<path>/_committed`` references it. Writes are therefore atomic: an interrupted write has no
effect, and readers never see partial results. Each output supports only one writer at a time.
"""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, format_string, lit, pmod, xxhash64
from pyspark.sql.types import DataType

from renown.operators.groups import get_latest_records
from renown.operators.joins import lookup_join
from renown.session import get_shuffle_partitions
from renown.sources.files import (
    create_file,
    folder_size,
    get_qualified_path,
    list_dir,
    read_file,
)
from renown.sources.scratch import PARQUET_OPTIONS, materialize
from renown.sources.tables import create_empty_df

DEFAULT_BUCKETS = 8
_ADOPTED_VERSION = "0-adopted"
_MAX_METADATA_BYTES = 64 << 20


@dataclass(frozen=True)
class VersionLog:
    """Commit log for one output path. Version names sort from oldest to newest."""

    spark: SparkSession
    path: str

    def folder(self, part: str, version: str) -> str:
        """Return the path of one part of a version."""
        return f"{self.path}/{part}/version={version}"

    def committed(self) -> list[str]:
        """List all committed versions."""
        return list_dir(self.spark, f"{self.path}/_committed")

    def latest(self) -> str:
        """Return the latest committed version."""
        versions = self.committed()
        if not versions:
            raise FileNotFoundError(f"Nothing has been written to {self.path}")
        return versions[-1]

    def new_name(self) -> str:
        """Generate a unique version name that sorts after all committed versions."""
        latest_version = max(self.committed(), default="0-")
        return f"{int(latest_version.split('-')[0]) + 1:010d}-{uuid4().hex[:8]}"

    def commit(self, version: str, metadata: str = "") -> None:
        """Commit a version, making it visible to readers."""
        create_file(self.spark, f"{self.path}/_committed/{version}", metadata.encode())

    def note(self, version: str) -> str:
        """Read a version's commit metadata."""
        return read_file(
            self.spark, f"{self.path}/_committed/{version}", _MAX_METADATA_BYTES
        ).decode()


# Identifies a bucket folder by its bucket ID and the version that wrote it.
BucketVersion = tuple[int, str]


class TableLayout(NamedTuple):
    """A table snapshot: base folders (``settled``) and upsert folders pending a merge."""

    buckets: int
    settled: Sequence[BucketVersion] = ()
    upserts: Sequence[BucketVersion] = ()
    adopted: str | None = None

    def own_folders(self) -> list[BucketVersion]:
        """Return the folders managed by this table, excluding adopted ones."""
        folders = (*self.settled, *self.upserts)
        return [
            (bucket, version)
            for bucket, version in folders
            if version != _ADOPTED_VERSION
        ]

    def adopted_buckets(self) -> list[int]:
        """Return the buckets whose base rows are still stored in the adopted table."""
        return [
            bucket for bucket, version in self.settled if version == _ADOPTED_VERSION
        ]

    def only(self, buckets: Collection[int]) -> TableLayout:
        """Return the layout pruned to ``buckets``."""
        return self._replace(
            settled=[folder for folder in self.settled if folder[0] in buckets],
            upserts=[folder for folder in self.upserts if folder[0] in buckets],
        )

    def rewritten(
        self, buckets: Collection[int], base_folders: Sequence[BucketVersion] = ()
    ) -> TableLayout:
        """Return the layout with all folders of ``buckets`` replaced by ``base_folders``."""
        unchanged = self.only(set(range(self.buckets)) - set(buckets))
        return unchanged._replace(settled=[*unchanged.settled, *base_folders])


class PackedRows(NamedTuple):
    """Keyed rows shuffled in compact form to ``tasks`` partitions, then expanded by ``unpack``."""

    rows: DataFrame
    unpack: Callable[[DataFrame], DataFrame]
    tasks: int


class VersionedTable:
    """A merge-on-read table, hash-bucketed by its first key column.

    A write affects only the buckets of its keys. ``merge`` receives all rows for the upserted
    keys, with their ``version``, and returns the rows to keep; the default is last write wins.
    ``buckets`` applies on creation, overwrite and compaction; other writes keep the existing count.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str] = (),
        merge: Callable[[DataFrame], DataFrame] | None = None,
        buckets: int | None = None,
    ) -> None:
        self.spark = spark
        self.versions = VersionLog(spark, path.rstrip("/"))
        self.key = list(key)
        self._schema = schema
        self._casts = [
            f"CAST(`{field.name}` AS {field.dataType.simpleString()})"
            for field in DataType.fromDDL(schema)
        ]
        self._merge = merge or (lambda df: get_latest_records(df, key, ["version"]))
        self._buckets = buckets

    def layout(self) -> TableLayout:
        """Return the current layout. Unreferenced folders can expire once no reader uses them."""
        if versions := self.versions.committed():
            return TableLayout(**json.loads(self.versions.note(versions[-1])))
        return TableLayout(self._buckets or DEFAULT_BUCKETS)

    def read(self, pruning_keys: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally only from the buckets containing ``pruning_keys``."""
        return self._typed(self._current(self._layout_around(pruning_keys)))

    def overwrite(self, rows: DataFrame | PackedRows) -> None:
        """Overwrite the entire table with ``rows``."""
        buckets = self._buckets or self.layout().buckets
        self._commit(TableLayout(buckets, self._write(rows, buckets)))

    def adopt(self, path: str) -> None:
        """Register existing Parquet files in place as the entire table. They are never modified."""
        buckets = self._buckets or self.layout().buckets
        base_folders = [(bucket, _ADOPTED_VERSION) for bucket in range(buckets)]
        self._commit(
            TableLayout(
                buckets, base_folders, adopted=get_qualified_path(self.spark, path)
            )
        )

    def upsert(self, df: DataFrame) -> None:
        """Upsert ``df``. Its rows are merged with existing rows by key at read time."""
        layout = self.layout()
        self._commit(
            layout._replace(upserts=[*layout.upserts, *self._write(df, layout.buckets)])
        )

    def replace(
        self,
        rows: DataFrame | PackedRows,
        keys: DataFrame | None = None,
        all_keys: bool = False,
    ) -> None:
        """Replace all data for the keys in ``rows``, and delete any additional ``keys``.

        Affected buckets are rewritten (copy-on-write), so readers never scan replaced rows.
        Set ``all_keys`` if ``keys`` is materialized, distinct and includes every key in
        ``rows``. This avoids reading the new rows back to find their keys.
        """
        layout = self.layout()
        new_folders = self._write(rows, layout.buckets)
        affected_buckets = {bucket for bucket, _ in new_folders}
        if keys is not None:
            affected_buckets |= self._buckets_of(keys, layout.buckets)
        existing = layout.only(affected_buckets)
        if existing.settled or existing.upserts:
            replaced_keys = keys if all_keys else self._replaced_keys(new_folders, keys)
            unchanged_df = lookup_join(
                self._current(existing), replaced_keys, self.key, "left_anti"
            )
            new_folders += self._write(unchanged_df, layout.buckets)
        self._commit(layout.rewritten(affected_buckets, new_folders))

    def pending_changes(self) -> int:
        """Return the maximum number of pending upserts in any bucket."""
        return max(
            Counter(bucket for bucket, _ in self.layout().upserts).values(), default=0
        )

    def pending_bytes(self) -> int:
        """Return the total on-disk size of pending upserts."""
        layout = self.layout()
        return self._sizes(layout, layout.upserts).total()

    def compact(self) -> None:
        """Rewrite buckets that have upserts or adopted rows so that reads are plain scans."""
        layout = self.layout()
        if self._buckets not in (None, layout.buckets):
            self.overwrite(self.read())
        else:
            adopted_folders = [
                folder for folder in layout.settled if folder[1] == _ADOPTED_VERSION
            ]
            self._settle({bucket for bucket, _ in (*layout.upserts, *adopted_folders)})

    def fold_upserts(self, min_upserts: int) -> None:
        """Compact each bucket's upserts into one folder if it has at least ``min_upserts``.

        Base rows are rewritten only once the upserts reach a quarter of their size, which limits
        write amplification when streaming small changes into a large table.
        """
        layout = self.layout()
        counts = Counter(bucket for bucket, _ in layout.upserts)
        eligible = layout.only(
            {bucket for bucket, count in counts.items() if count >= min_upserts}
        )
        if not eligible.upserts:
            return
        compacted = self._write(
            self._current(eligible._replace(settled=[])), layout.buckets
        )
        remaining = [
            folder for folder in layout.upserts if counts[folder[0]] < min_upserts
        ]
        self._commit(layout._replace(upserts=remaining + compacted))
        upsert_sizes = self._sizes(layout, compacted)
        base_sizes = self._sizes(layout, eligible.settled)
        self._settle(
            {
                bucket
                for bucket in upsert_sizes
                if 4 * upsert_sizes[bucket] >= base_sizes[bucket]
            }
        )

    def _settle(self, buckets: set[int]) -> None:
        if buckets:
            layout = self.layout()
            new_folders = self._write(
                self._current(layout.only(buckets)), layout.buckets
            )
            self._commit(layout.rewritten(buckets, new_folders))

    def _commit(self, layout: TableLayout) -> None:
        self.versions.commit(self.versions.new_name(), json.dumps(layout._asdict()))

    def _bucket(self, buckets: int) -> Column:
        bucket_id = pmod(xxhash64(self.key[0]), lit(buckets)) if self.key else lit(0)
        return bucket_id.cast("int").alias("bucket")

    def _buckets_of(self, keys: DataFrame, buckets: int) -> set[int]:
        return set(keys.agg(collect_set(self._bucket(buckets))).first()[0])

    def _layout_around(self, keys: DataFrame | None) -> TableLayout:
        layout = self.layout()
        return (
            layout
            if keys is None
            else layout.only(self._buckets_of(keys, layout.buckets))
        )

    def _path(self, folder: BucketVersion, part: str = "rows") -> str:
        return f"{self.versions.folder(part, folder[1])}/bucket={folder[0]}"

    def _sizes(
        self, layout: TableLayout, folders: Sequence[BucketVersion]
    ) -> Counter[int]:
        """Return bytes per bucket for ``folders``, assuming adopted data is evenly distributed."""
        sizes = Counter()
        adopted_bucket_size = (
            layout.adopted and folder_size(self.spark, layout.adopted) / layout.buckets
        )
        for bucket, version in folders:
            path = self._path((bucket, version))
            sizes[bucket] += (
                adopted_bucket_size
                if version == _ADOPTED_VERSION
                else folder_size(self.spark, path)
            )
        return sizes

    def _typed(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(*self._casts)

    def _together(self) -> list[Column | str]:
        """Return the clustering columns used to co-locate rows in one write task."""
        return self.key

    def _slice(self, num_slices: int) -> Column:
        return pmod(F.hash(*self._together()), lit(num_slices))

    def _deal(self, df: DataFrame, buckets: int) -> DataFrame:
        """Rebalance rows for writing, splitting buckets into enough slices for full parallelism."""
        df = self._typed(df).withColumn("bucket", self._bucket(buckets))
        if not self.key:
            return df
        num_slices = math.ceil(2 * get_shuffle_partitions(self.spark) / buckets)
        sliced_df = df.withColumn("_slice", self._slice(num_slices))
        return sliced_df.hint("rebalance", "bucket", "_slice").drop("_slice")

    def _deal_packed(self, packed: PackedRows, buckets: int) -> DataFrame:
        """Repartition packed rows into equal bucket ranges, one per task, and unpack them.

        A rebalance would size partitions by their packed bytes, causing the sorts to spill.
        """
        slice_id = self._bucket(buckets).cast("bigint") * packed.tasks + self._slice(
            packed.tasks
        )
        shuffled_df = packed.rows.repartitionById(
            packed.tasks, (slice_id / buckets).cast("int")
        )
        return self._typed(packed.unpack(shuffled_df)).withColumn(
            "bucket", self._bucket(buckets)
        )

    def _write(self, rows: DataFrame | PackedRows, buckets: int) -> list[BucketVersion]:
        """Write an uncommitted version with each file sorted by key, and return its folders."""
        version = self.versions.new_name()
        distribute = self._deal_packed if isinstance(rows, PackedRows) else self._deal
        rows = distribute(rows, buckets)
        if self.key:
            rows = rows.sortWithinPartitions("bucket", *self.key)
        path = self.versions.folder("rows", version)
        rows.write.options(**PARQUET_OPTIONS).partitionBy("bucket").parquet(path)
        entries = (entry.partition("=") for entry in list_dir(self.spark, path))
        return [
            (int(value), version) for column, _, value in entries if column == "bucket"
        ]

    def _scan(
        self, folders: Sequence[BucketVersion], part: str, schema: str
    ) -> DataFrame:
        """Read the non-adopted ``folders`` with each row's ``version`` and relative ``file``."""
        paths = [
            self._path(folder, part)
            for folder in folders
            if folder[1] != _ADOPTED_VERSION
        ]
        if not paths:
            return create_empty_df(self.spark, f"{schema}, version string, file string")
        reader = self.spark.read.schema(f"{schema}, version string, bucket int")
        df = reader.option("basePath", f"{self.versions.path}/{part}").parquet(*paths)
        path_columns = "version", "bucket", "_metadata.file_name"
        relative_path = format_string(f"{part}/version=%s/bucket=%d/%s", *path_columns)
        return df.withColumn("file", relative_path).drop("bucket")

    def _keys(self, folders: Sequence[BucketVersion]) -> DataFrame:
        return self._scan(folders, "rows", self._schema).select(*self.key).distinct()

    def _replaced_keys(
        self, folders: Sequence[BucketVersion], extra_keys: DataFrame | None
    ) -> DataFrame:
        keys = self._scan(folders, "rows", self._schema).select(*self.key)
        if extra_keys is not None:
            keys = keys.union(extra_keys.select(*self.key))
        # Otherwise Spark estimates the keys' size from the source rows and shuffles the whole table.
        return materialize(keys.distinct(), "replaced-keys")

    def _adopted_rows(self, layout: TableLayout) -> DataFrame:
        buckets = layout.adopted_buckets()
        if not buckets:
            return self._scan([], "rows", self._schema)
        df = self.spark.read.schema(self._schema).parquet(layout.adopted)
        lineage_columns = {
            "version": lit(_ADOPTED_VERSION),
            "file": col("_metadata.file_path"),
        }
        return df.withColumns(lineage_columns).filter(
            self._bucket(layout.buckets).isin(buckets)
        )

    def _settled_rows(self, layout: TableLayout) -> DataFrame:
        return self._scan(layout.settled, "rows", self._schema).union(
            self._adopted_rows(layout)
        )

    def _current(
        self, layout: TableLayout, unused: Sequence[str] = ("file",)
    ) -> DataFrame:
        """Return the current rows of ``layout``, merging only those with upserted keys."""
        changed_buckets = {bucket for bucket, _ in layout.upserts}
        df = self._settled_rows(layout.rewritten(changed_buckets)).drop(*unused)
        if not changed_buckets:
            return df
        changed = layout.only(changed_buckets)
        base_df = self._settled_rows(changed).drop(*unused)
        unchanged_df = lookup_join(
            base_df, self._keys(changed.upserts), self.key, "left_anti"
        )
        return df.unionByName(unchanged_df).unionByName(self._merged(changed, unused))

    def _merged(self, layout: TableLayout, unused: Sequence[str]) -> DataFrame:
        """Merge the base and upsert rows for the upserted keys."""
        base_df = self._settled_rows(layout).drop(*unused)
        upserts_df = self._scan(layout.upserts, "rows", self._schema).drop(*unused)
        keys = self._keys(layout.upserts)
        return self._merge(
            lookup_join(base_df, keys, self.key, "left_semi").unionByName(upserts_df)
        )

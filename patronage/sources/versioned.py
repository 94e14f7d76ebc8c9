"""Versioned Parquet tables with atomic commits.

Each version has its own folder and becomes visible only once its commit marker exists. An interrupted write therefore
leaves the table unchanged, and replaying a micro-batch with the same batch ID is idempotent. Only one writer at a
time is supported.

Each folder is hash-partitioned on the table key into buckets of bounded size, so a lookup of a few keys reads only a
few buckets regardless of table size. Deltas of similar age are compacted together, so each row is rewritten only a
logarithmic number of times. A writer deletes only the superseded folders that it wrote itself.
"""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from patronage.operators.groups import union_all
from patronage.operators.joins import matching, anti_join
from patronage.sources import files
from patronage.sources.parquet import COMPRESSION
from patronage.sources.scratch import drop_materialized, materialize_and_measure

ROWS_PER_BUCKET = 250_000
# Compact once this many deltas each span the same number of versions.
COMPACT_AFTER = 8

_FOLDER_NAME = re.compile(r"(full|delta)-([0-9]+)-([0-9]+)")
_COMMIT_MARKER_PREFIX = "_complete-with-buckets-"
_VERSION_COLUMN = "_version"


class _VersionFolder(NamedTuple):
    """A delta covering versions ``first`` through ``last``, or a full snapshot as of ``last``."""

    path: str
    is_full: bool
    first: int
    last: int
    buckets: int
    entries: frozenset[str]


class VersionedTable:
    """A table that supports overwrite and append, stored as its latest full snapshot plus subsequent deltas."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.key = list(key)
        self._written: set[str] = set()

    def read(self, *, before: int | None = None) -> DataFrame:
        """Read the current table, or its state before the latest version. An unwritten table is empty."""
        return self._scan([folder.path for folder in self._live_folders(before)]).drop(
            _VERSION_COLUMN
        )

    def lookup(self, keys: DataFrame, *, before: int | None = None) -> DataFrame:
        """Return the rows whose key appears in ``keys`` (null-safe), reading only the buckets for those keys."""
        return self._current(
            matching(self._scan_buckets(keys, before), keys, *self.key)
        ).drop(_VERSION_COLUMN)

    def buckets_of(self, keys: DataFrame, *, before: int | None = None) -> DataFrame:
        """Return all rows in the buckets for ``keys``. Avoids :meth:`lookup`'s shuffles before a join on the key."""
        return self._current(self._scan_buckets(keys, before)).drop(_VERSION_COLUMN)

    def replace(self, rows: DataFrame, version: int | None = None) -> None:
        """Overwrite the table with the given rows."""
        self._commit(rows, "full", version)

    def append(self, rows: DataFrame, version: int | None = None) -> None:
        """Append the rows to the table."""
        self._commit(rows, "delta", version)

    def compact(self) -> None:
        """Compact all versions into one full snapshot that can be read as plain Parquet."""
        if len(folders := list(self._live_folders())) > 1:
            self._fold(folders, "full")

    def last_version(self) -> int:
        """Return the latest committed version number, or -1 if there is none."""
        return next((folder.last for folder in self._live_folders()), -1)

    def _current(self, rows: DataFrame) -> DataFrame:
        """Return the rows that have not been superseded by a later version."""
        return rows

    def _commit(self, rows: DataFrame, kind: str, version: int | None) -> None:
        latest_version = self.last_version()
        version = latest_version + 1 if version is None else version
        if version > latest_version:
            self._write(
                rows.to(self.schema.toNullable()).withColumn(
                    _VERSION_COLUMN, F.lit(version)
                ),
                kind,
                version,
                version,
            )
        while True:
            deltas = [folder for folder in self._live_folders() if not folder.is_full][
                :COMPACT_AFTER
            ]
            if (
                len(deltas) < COMPACT_AFTER
                or deltas[-1].last - deltas[-1].first > deltas[0].last - deltas[0].first
            ):
                break
            self._fold(deltas, "delta")

        # Retain the table's state before this version in case the batch is replayed.
        retained_paths = {
            folder.path
            for before in (None, version)
            for folder in self._live_folders(before)
        }
        for path in self._written - retained_paths:
            file_system, hadoop_path = files.resolve_filesystem_path(self.spark, path)
            file_system.delete(hadoop_path, True)
        self._written &= retained_paths

    def _fold(self, folders: Sequence[_VersionFolder], kind: str) -> None:
        rows = self._current(self._scan([folder.path for folder in folders]))
        self._write(rows, kind, folders[-1].first, folders[0].last)

    def _write(self, rows: DataFrame, kind: str, first: int, last: int) -> None:
        path = f"{self.path}/{kind}-{first:08d}-{last:08d}"
        if self.key:
            staged_df, metrics = materialize_and_measure(rows, size=F.count("*"))
            num_buckets = 2 ** (metrics["size"] // ROWS_PER_BUCKET).bit_length()
            bucketed_df = staged_df.withColumn(
                "bucket", self._bucket(num_buckets)
            ).hint("rebalance", "bucket")
            bucketed_df.write.parquet(
                path, mode="overwrite", partitionBy="bucket", compression=COMPRESSION
            )
            drop_materialized(staged_df)
        else:
            num_buckets = 1
            rows.write.parquet(path, mode="overwrite", compression=COMPRESSION)
        files.touch(self.spark, f"{path}/{_COMMIT_MARKER_PREFIX}{num_buckets}")
        self._written.add(path)

    def _bucket(self, num_buckets: int) -> Column:
        key_columns = (
            F.col(name).cast(self.schema[name].dataType) for name in self.key
        )
        return F.pmod(F.xxhash64(*key_columns), F.lit(num_buckets))

    def _live_folders(self, before: int | None = None) -> Iterator[_VersionFolder]:
        """Yield the table's active committed folders, newest first, skipping any covered by a compacted folder."""
        matches = filter(
            None, map(_FOLDER_NAME.fullmatch, files.list_names(self.spark, self.path))
        )
        candidates = [
            (
                f"{self.path}/{match[0]}",
                match[1] == "full",
                int(match[2]),
                int(match[3]),
            )
            for match in matches
        ]
        for path, is_full, first, last in sorted(
            candidates, key=lambda folder: (-folder[3], not folder[1], folder[2])
        ):
            if before is not None and last >= before:
                continue
            entries = frozenset(files.list_names(self.spark, path))
            if marker := next(
                (name for name in entries if name.startswith(_COMMIT_MARKER_PREFIX)),
                None,
            ):
                yield _VersionFolder(
                    path,
                    is_full,
                    first,
                    last,
                    int(marker.removeprefix(_COMMIT_MARKER_PREFIX)),
                    entries,
                )
                if is_full:
                    return
                before = first

    def _scan_buckets(self, keys: DataFrame, before: int | None) -> DataFrame:
        folders = list(self._live_folders(before))
        # Bucket counts are powers of two, so a key's bucket ID at the largest count determines it in every folder.
        max_buckets = max((folder.buckets for folder in folders), default=1)
        bucket_ids = (
            [
                bucket_id
                for (bucket_id,) in keys.select(self._bucket(max_buckets))
                .distinct()
                .collect()
            ]
            if folders
            else []
        )
        paths = [
            f"{folder.path}/{name}"
            for folder in folders
            for name in sorted(
                folder.entries
                & {f"bucket={bucket_id % folder.buckets}" for bucket_id in bucket_ids}
            )
        ]
        return self._scan(paths)

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        schema = StructType([*self.schema]).add(_VERSION_COLUMN, "integer")
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)


class KeyedTable(VersionedTable):
    """A merge-on-read table. Each delta replaces all rows for its keys, so an upsert writes only those keys."""

    def read(self, *, before: int | None = None) -> DataFrame:
        """Return each key's rows from the latest version that contains it. Null is treated as a regular key."""
        paths = [folder.path for folder in self._live_folders(before)]
        if len(paths) <= 1:
            return self._scan(paths).drop(_VERSION_COLUMN)
        deltas_df = self._scan(paths[:-1])
        unchanged_df = anti_join(
            self._scan(paths[-1:]), deltas_df, *self.key, salted=True
        )
        return unchanged_df.unionByName(self._current(deltas_df)).drop(_VERSION_COLUMN)

    def together_with(self, rows: DataFrame, *, before: int | None = None) -> DataFrame:
        """Union ``rows`` with this table's current rows for the same keys.

        ``rows`` should be materialized and have few rows per key. Grouping the result by key needs no extra shuffle.
        """
        combined_df = union_all([self._scan_buckets(rows, before), rows])
        key_window = Window.partitionBy(*self.key)
        is_incoming = F.isnull(_VERSION_COLUMN)
        is_latest_match = F.bool_or(is_incoming).over(key_window) & (
            F.col(_VERSION_COLUMN) == F.max(_VERSION_COLUMN).over(key_window)
        )
        return (
            combined_df.withColumn("_counts", is_incoming | is_latest_match)
            .filter("_counts")
            .drop("_counts", _VERSION_COLUMN)
        )

    def upsert(self, rows: DataFrame, version: int | None = None) -> None:
        """Insert the given rows, replacing all existing rows with the same keys."""
        self.append(rows, version)

    def _current(self, rows: DataFrame) -> DataFrame:
        is_latest = F.col(_VERSION_COLUMN) == F.max(_VERSION_COLUMN).over(
            Window.partitionBy(*self.key)
        )
        return (
            rows.withColumn("_is_newest", is_latest)
            .filter("_is_newest")
            .drop("_is_newest")
        )

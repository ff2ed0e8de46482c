"""Upserts on plain Parquet whose cost scales with the size of the change rather than the table."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.filesystem import Location
from tallyhouse.sources.lake import create_empty_df
from tallyhouse.sources.tables import Table

_CHANGES = "changes"
_SNAPSHOT = "snapshot"
_BUCKETS_FILE = "_buckets.json"

# Directory of each hash bucket, relative to the table directory; ``None`` for an empty bucket.
Buckets = list[str | None]


@dataclass(frozen=True)
class MergeTable:
    """A keyed merge-on-read table at ``<root>/<name>``, stored as a snapshot plus later changes.

    ``merge`` reduces rows to one per key, for example by keeping the latest or by summing them.
    Each version is written to a new directory and only becomes visible once its commit marker
    exists, so readers still see the previous version if a write is interrupted. Concurrent writers
    are not supported.

    The snapshot is hash-partitioned by key into buckets of about ``bucket_bytes``. Lookups only
    read, and compactions only rewrite, the buckets that their keys hash to.
    """

    spark: SparkSession
    root: str
    table: Table
    key: Sequence[str]
    merge: Callable[[DataFrame], DataFrame]
    compact_after: int = 16
    bucket_bytes: int = 64 << 20

    def last_version(self) -> int | None:
        """Return the latest committed version, or ``None`` if there are no commits."""
        return max(map(_parse_version, self._committed()), default=None)

    def read(self) -> DataFrame:
        """Return the current row for each key, merging only the keys that changed."""
        buckets, change_dirs = self._state(before=None)
        changed_bucket_ids = self._touched(self._scan(change_dirs), buckets)
        unchanged_df = self._scan(
            directory
            for i, directory in enumerate(buckets)
            if i not in changed_bucket_ids
        )
        return unchanged_df.unionByName(
            self._merged([buckets[i] for i in changed_bucket_ids], change_dirs)
        )

    def unmerged(self, before: int, near: DataFrame | None = None) -> DataFrame:
        """Return unmerged rows from versions below ``before``, so callers can filter, then merge.

        If ``near`` is given, buckets that none of its keys hash to are pruned.
        """
        buckets, change_dirs = self._state(before)
        selected_buckets = (
            buckets
            if near is None
            else [buckets[i] for i in self._touched(near, buckets)]
        )
        return self._scan([*selected_buckets, *change_dirs])

    def upsert(self, changes_df: DataFrame, version: int) -> DataFrame:
        """Commit ``changes_df`` as ``version`` and return a scan of the committed changes.

        Replaying the latest version, as a stream does after a restart, does not write it again.
        """

        def write_changes(part: str) -> None:
            changes_df.select(*self.table.columns).write.parquet(
                self._path(part), "overwrite"
            )

        committed_df = self._scan([self._commit(version, _CHANGES, write_changes)])
        if len(self._live(before=None)) > self.compact_after:
            self._compact(version)
        return committed_df

    def replace(self, df: DataFrame, version: int, expected_bytes: int = 0) -> None:
        """Replace the entire table with ``df``, which must have one row per key."""
        self._snapshot(df, version, [None] * (expected_bytes // self.bucket_bytes + 1))

    def superseded(self) -> list[str]:
        """List the directories that can be expired because no read or replay needs them."""
        version_bounds = None, self.last_version()
        oldest_live_part = min(
            (part for before in version_bounds for part in self._live(before)),
            default="",
        )
        bucket_dirs = [
            directory
            for before in version_bounds
            for directory in self._state(before)[0]
            if directory
        ]
        referenced_parts = {directory.partition("/")[0] for directory in bucket_dirs}
        return [
            self._path(p)
            for p in self._committed()
            if p < oldest_live_part and p not in referenced_parts
        ]

    def _compact(self, version: int) -> None:
        """Merge the changes into their buckets, or rebucket the table once it has doubled in size."""
        buckets, change_dirs = self._state(before=None)
        total_bytes = sum(
            self._location(directory).size()
            for directory in [*buckets, *change_dirs]
            if directory
        )
        if total_bytes >= 2 * len(buckets) * self.bucket_bytes:
            self.replace(self.read(), version, total_bytes)
            return
        changed_bucket_ids = self._touched(self._scan(change_dirs), buckets)
        reused_buckets = [
            None if i in changed_bucket_ids else directory
            for i, directory in enumerate(buckets)
        ]
        self._snapshot(
            self._merged([buckets[i] for i in changed_bucket_ids], change_dirs),
            version,
            reused_buckets,
        )

    def _merged(self, buckets: Buckets, change_dirs: list[str]) -> DataFrame:
        snapshot_df = self._scan(buckets)
        changes_df = self._scan(change_dirs)
        if not any(buckets):
            return self.merge(changes_df)
        changed_keys_df = changes_df.select(*self.key)
        merged_df = self.merge(
            lookup_join(
                snapshot_df, changed_keys_df, self.key, "left_semi"
            ).unionByName(changes_df)
        )
        return lookup_join(
            snapshot_df, changed_keys_df, self.key, "left_anti"
        ).unionByName(merged_df)

    def _snapshot(self, df: DataFrame, version: int, reused_buckets: Buckets) -> None:
        """Commit ``df`` as a bucketed snapshot whose manifest also references ``reused_buckets``."""

        def write_snapshot(part: str) -> None:
            bucketed_df = df.select(
                *self.table.columns, self._bucket(reused_buckets).alias("bucket")
            )
            rebalanced_df = (
                bucketed_df.hint("rebalance", "bucket")
                if len(reused_buckets) > 1
                else bucketed_df
            )
            writer = rebalanced_df.write.option("partitionOverwriteMode", "static")
            writer.parquet(self._path(part), "overwrite", partitionBy="bucket")
            written_names = set(self._location(part).child_names())
            bucket_names = (f"bucket={i}" for i in range(len(reused_buckets)))
            manifest = [
                f"{part}/{name}" if name in written_names else old_dir
                for name, old_dir in zip(bucket_names, reused_buckets)
            ]
            self._location(f"{part}/{_BUCKETS_FILE}").write_text(json.dumps(manifest))

        self._commit(version, _SNAPSHOT, write_snapshot)

    def _commit(
        self, version: int, commit_type: str, write_fn: Callable[[str], None]
    ) -> str:
        committed_parts = self._committed()
        if committed_parts and version < _parse_version(committed_parts[-1]):
            raise ValueError(f"{self.table.name} is already beyond version {version}")
        part = f"{version:012d}-{commit_type}"
        if part not in committed_parts:
            write_fn(part)
            self._location(f"_commits/{part}").write_text("")
        return part

    def _bucket(self, buckets: Buckets) -> Column:
        typed_key_cols = [col(name).cast(self.table.columns[name]) for name in self.key]
        return pmod(xxhash64(*typed_key_cols), lit(len(buckets)))

    def _touched(self, df: DataFrame, buckets: Buckets) -> set[int]:
        if len(buckets) < 2:
            return set(range(len(buckets)))
        return {
            bucket_id
            for (bucket_id,) in df.select(self._bucket(buckets)).distinct().collect()
        }

    def _committed(self) -> list[str]:
        return self._location("_commits").child_names()

    def _live(self, before: int | None) -> list[str]:
        """Return the directory names of the latest snapshot and all subsequent changes."""
        parts = [
            part
            for part in self._committed()
            if before is None or _parse_version(part) < before
        ]
        snapshot_indices = [
            i for i, part in enumerate(parts) if part.endswith(_SNAPSHOT)
        ]
        return parts[max(snapshot_indices, default=0) :]

    def _state(self, before: int | None) -> tuple[Buckets, list[str]]:
        """Return the latest snapshot's buckets and the directories of all subsequent changes."""
        live_parts = self._live(before)
        if not live_parts or not live_parts[0].endswith(_SNAPSHOT):
            return [], live_parts
        manifest_json = self._location(f"{live_parts[0]}/{_BUCKETS_FILE}").read_text()
        return (
            json.loads(manifest_json) if manifest_json else live_parts[:1]
        ), live_parts[1:]

    def _scan(self, directories: Iterable[str | None]) -> DataFrame:
        if not (
            paths := [self._path(directory) for directory in directories if directory]
        ):
            return create_empty_df(self.spark, self.table)
        return self.spark.read.schema(self.table.ddl).parquet(*paths)

    def _location(self, part: str) -> Location:
        return Location(self.spark, self._path(part))

    def _path(self, part: str) -> str:
        return f"{self.root}/{self.table.name}/{part}"


def _parse_version(part: str) -> int:
    return int(part.partition("-")[0])

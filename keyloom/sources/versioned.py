"""Parquet tables stored as immutable, numbered versions.

Each version is a ``version=<n>`` directory, committed by a marker file that is created last. An
interrupted job therefore leaves the table unchanged, and a job can read the table it is replacing.
A *full* version replaces all earlier versions; a *patch* changes part of the table.

Each append also gets its own directory. In a shared one, output from the completed tasks of a killed
application would be committed along with the rerun, producing duplicate rows.

For optimistic concurrency control, a write can specify its base version and is rejected if another
has been committed since. Committed data is never deleted: see ``superseded``. Each full version
starts a new *generation*, a directory for its commit marker and those of its patches, so superseded
markers are never listed again.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, suppress
from threading import Lock
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keyloom.errors import ConcurrentWriteError
from keyloom.functions.keys import quoted
from keyloom.operators.relational import latest_per_key, null_safe_join
from keyloom.sources.files import Folder, glob_one_of
from keyloom.sources.parquet import (
    create_local_dataframe,
    observe_metrics,
    read_partitions,
    write_parquet,
)

_FULL, _PATCH = "_full", "_patch"
_SCHEMA_FILE = "_schema.json"

# Makes the conflict check and marker creation atomic across this application's threads.
_PUBLISH_LOCK = Lock()


def _number(name: str) -> int:
    return int(name.rpartition("=")[2])


def _generation_path(generation: int, name: str) -> str:
    return f"_generation-{generation}/{name}" if generation else name


class _CommitMarker(NamedTuple):
    """A ``<kind>=<folder>=<sequence>`` marker file. Commit order may differ from directory reservation order."""

    sequence: int
    folder: int
    is_full: bool


class VersionedTable:
    """A table that is replaced in full. Reads return ``initial`` until the first version is committed."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        partition_by: Sequence[str] = (),
        initial: DataFrame | None = None,
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.partition_by = tuple(partition_by)
        self.initial = initial

    def read(self) -> DataFrame:
        """Return a snapshot of the current table, unaffected by later writes."""
        if versions := self.live_versions():
            return self._combine(versions)
        if self.initial is None:
            raise FileNotFoundError(
                f"No version has been written to {self.folder.path}"
            )
        return self.initial

    def write(self, df: DataFrame, *, based_on: int | None = None) -> DataFrame:
        """Replace the table and return the stored result."""
        self.publish(df, based_on=based_on)
        return self.read()

    def publish(
        self, df: DataFrame, *, patch: bool = False, based_on: int | None = None
    ) -> None:
        """Write and commit a version."""
        with self.writing(df, patch=patch, based_on=based_on):
            pass

    @contextmanager
    def writing(
        self, df: DataFrame, *, patch: bool = False, based_on: int | None = None
    ) -> Iterator[str]:
        """Write a version, yield its directory name, and commit it if the block succeeds.

        ``based_on`` is the table's ``version`` from before it was read. If that has changed by commit
        time, raise ``ConcurrentWriteError`` rather than overwrite or duplicate the other job's changes.
        """
        version_number = self._write(df)
        yield f"version={version_number}"
        self._mark(version_number, patch, based_on)

    def append(
        self, df: DataFrame, *, based_on: int | None = None, among: str = "*"
    ) -> None:
        """Atomically append ``df`` as a patch. Empty input creates no version.

        A concurrent patch conflicts only if it has a partition directory matching the glob ``among``.
        """
        observed_df, observation = observe_metrics(df, {"row_qty": F.count("*")})
        version_number = self._write(observed_df)
        if observation.get["row_qty"]:
            self._mark(version_number, True, based_on, among)
        else:
            self.folder.withdraw(f"version={version_number}")

    def live_versions(self, after: int = 0) -> list[str]:
        """List directory names of the latest full version and its patches, oldest first, since version ``after``."""
        return [
            f"version={marker.folder}"
            for marker in self._markers()
            if marker.sequence > after
        ]

    def version(self) -> int:
        """Return the latest commit's monotonically increasing sequence number, or 0 if there is none."""
        return max((marker.sequence for marker in self._markers()), default=0)

    def was_replaced(self) -> bool:
        """Return whether a full version has been committed."""
        return any(marker.is_full for marker in self._markers())

    def superseded(self) -> list[str]:
        """List directories that new readers no longer need, for a retention job to delete. Markers must be kept."""
        oldest = (
            min(map(_number, self.live_versions()), default=0)
            if self.was_replaced()
            else 0
        )
        return [
            f"{self.folder.path}/{name}"
            for name in self.folder.find("version=*")
            if _number(name) < oldest
        ]

    def _generation(self) -> int:
        """Find the latest generation by exponential search, relying on consecutive numbering."""

        def is_missing(generation: int) -> bool:
            return not self.folder.find(_generation_path(generation, f"{_FULL}=*"))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _markers(self) -> list[_CommitMarker]:
        """Return the markers of the live versions in commit order."""
        marker_paths = self.folder.find(_generation_path(self._generation(), "_*=*"))
        fields = [path.rpartition("/")[2].split("=") for path in marker_paths]
        markers = sorted(
            _CommitMarker(int(parts[-1]), int(parts[1]), parts[0] == _FULL)
            for parts in fields
        )
        return markers[
            max(
                (index for index, marker in enumerate(markers) if marker.is_full),
                default=0,
            ) :
        ]

    def _write(self, df: DataFrame) -> int:
        """Write ``df`` to a new version directory and return its number. The schema file reserves the directory."""
        version_number = self.version() + 1
        while not self._claim(f"version={version_number}", df.schema):
            version_number += 1
        write_parquet(
            df,
            f"{self.folder.path}/version={version_number}",
            partition_by=self.partition_by,
            claimed=True,
        )
        return version_number

    def _claim(self, version_dir: str, schema: StructType) -> bool:
        with suppress(FileExistsError), _PUBLISH_LOCK:
            if not self.folder.find(version_dir):
                self.folder.create_file(
                    f"{version_dir}/{_SCHEMA_FILE}", schema.json().encode()
                )
                return True
        return False

    def _mark(
        self, version_number: int, patch: bool, based_on: int | None, among: str = "*"
    ) -> None:
        """Commit a written version, or delete it and raise if it conflicts with a concurrent write."""
        with _PUBLISH_LOCK:
            markers = self._markers()
            new_markers = (
                []
                if based_on is None
                else [marker for marker in markers if marker.sequence > based_on]
            )
            if any(
                marker.is_full or self.folder.find(f"version={marker.folder}/{among}")
                for marker in new_markers
            ):
                self.folder.withdraw(f"version={version_number}")
                raise ConcurrentWriteError(
                    f"Another job changed {self.folder.path} while this one ran"
                )
            sequence = max(
                [version_number, *(marker.sequence + 1 for marker in markers)]
            )
            kind, generation = (
                (_PATCH, self._generation())
                if patch
                else (_FULL, self._generation() + 1)
            )
            self.folder.create_file(
                _generation_path(generation, f"{kind}={version_number}={sequence}")
            )

    def _combine(self, versions: list[str]) -> DataFrame:
        return self._read_parts(versions, versions[-1]).drop("version")

    def _read_parts(self, partitions: Sequence[str], latest_version: str) -> DataFrame:
        schema_json = json.loads(
            self.folder.read_file(f"{latest_version}/{_SCHEMA_FILE}")
        )
        schema = StructType.fromJson(schema_json).add("version", "long")
        df = read_partitions(self.spark, self.folder.path, partitions, schema)
        return df.selectExpr(*map(quoted, schema.names))


class AppendOnlyTable(VersionedTable):
    """An initially empty table that grows by appends."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        *,
        partition_by: Sequence[str] = (),
    ) -> None:
        super().__init__(
            spark,
            path,
            partition_by=partition_by,
            initial=create_local_dataframe(spark, [], schema),
        )


class SessionPartitionedTable(VersionedTable):
    """A table partitioned by load session, whose sessions can be replaced individually."""

    def __init__(
        self, spark: SparkSession, path: str, *, then_by: Sequence[str] = ()
    ) -> None:
        super().__init__(spark, path, partition_by=("ssn", *then_by))

    def sessions(self) -> set[int]:
        """Return the stored sessions, including empty ones."""
        versions = self.live_versions()
        return (
            set(map(_number, self.folder.find(f"{glob_one_of(versions)}/ssn=*")))
            if versions
            else set()
        )

    def replace_sessions(self, df: DataFrame, emptied: Iterable[int] = ()) -> None:
        """Replace the sessions present in ``df`` and truncate any others listed in ``emptied``."""
        with self.writing(df, patch=True) as version_dir:
            for session in emptied:
                self.folder.make_folder(f"{version_dir}/ssn={session}")

    def _combine(self, versions: list[str]) -> DataFrame:
        latest_path_by_session = {
            path.partition("/")[2]: path
            for version in versions
            for path in self.folder.find(f"{version}/ssn=*")
        }
        return self._read_parts(
            list(latest_path_by_session.values()), versions[-1]
        ).drop("version")


class UpsertTable(VersionedTable):
    """A merge-on-read table with one row per key, where upsert cost scales with the changed rows.

    Reads keep the row with the greatest ``newest_by`` values per key, breaking ties by latest write,
    so upserts are idempotent. After ``max_patches`` upserts, the table is compacted to keep reads fast.
    If ``bucket_by`` (a subset of the keys) is set, the table is hash-partitioned into ``buckets``
    directories, so a lookup of a few keys reads only their buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        *,
        newest_by: Sequence[str] = (),
        max_patches: int = 30,
        bucket_by: Sequence[str] = (),
        buckets: int = 16,
    ) -> None:
        partition_by = ["bucket"] if bucket_by else []
        super().__init__(
            spark,
            path,
            partition_by=partition_by,
            initial=create_local_dataframe(spark, [], schema),
        )
        self.keys = tuple(keys)
        self.newest_by = tuple(newest_by)
        self.max_patches = max_patches
        self._bucket: Column | None = (
            F.pmod(F.xxhash64(*bucket_by), buckets) if bucket_by else None
        )

    def upsert(self, df: DataFrame) -> None:
        """Insert or replace rows. Keys must be unique within ``df``."""
        self.append(self._bucketed(df))
        if len(self.live_versions()) > self.max_patches:
            self.publish(self._bucketed(self.read()))

    def read_among(self, keys_df: DataFrame) -> DataFrame:
        """Return rows matching ``keys_df``, which holds distinct keys with at least the ``bucket_by`` columns."""
        versions = self.live_versions()
        return self._combine(versions, keys_df) if versions else self.initial

    def _bucketed(self, df: DataFrame) -> DataFrame:
        return (
            df
            if self._bucket is None
            else df.withColumn("bucket", self._bucket).hint("rebalance", "bucket")
        )

    def _combine(
        self, versions: list[str], keys_df: DataFrame | None = None
    ) -> DataFrame:
        df = self._read_parts(versions, versions[-1])
        if keys_df is not None:
            if self._bucket is not None:
                df = df.where(
                    F.col("bucket").isin(
                        keys_df.agg(F.collect_set(self._bucket)).first()[0]
                    )
                )
            df = null_safe_join(df, keys_df, keys_df.columns, "left_semi")
        if len(versions) > 1:
            df = latest_per_key(df, self.keys, (*self.newest_by, "version"))
        return df.drop("version", *self.partition_by)

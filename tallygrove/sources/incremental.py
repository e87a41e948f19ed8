"""An incremental Parquet table with exactly-once batch commits."""

import json
import threading
import uuid
from bisect import bisect_left
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallygrove.session import create_small_dataframe
from tallygrove.sources.storage import exists, list_names, publish_file, read_file

# Tiered compaction: every 8th batch is merged with the previous 7, every 64th with the previous
# 63, and so on. Both the directories per read and the rewrites per row grow only logarithmically.
_MERGE_FAN_IN = 8


class _Commit(NamedTuple):
    """A commit log entry. `folder` holds the data for `batches`; commit `number` added the last."""

    number: int
    folder: str
    batches: list[str]


class IncrementalTable:
    """A Parquet table with atomic, idempotent batch updates.

    Each batch is written to a new directory under `data/` and becomes visible when the marker for
    the next version is published under `commits/`. A failure before then leaves the table
    unchanged. Only one writer can publish a given version, so a conflicting writer fails without
    corrupting the table. Any number of processes may read concurrently. Data is never deleted:
    `unused_folders` lists the directories that a retention job can remove.

    Args:
        schema: the table schema as a DDL string.
        merge: combines rows from multiple batches into rows with the same schema, for example by
            summing counts per key. Must be associative: merging incrementally must give the same
            result as merging all at once. If omitted, batches are appended.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._merge = merge or (lambda df: df)
        self._lock = threading.Lock()
        self._live = self._read_live_commits()

    def applied_batches(self) -> list[str]:
        """Return the IDs of the committed batches, oldest first."""
        return [batch_id for commit in self._live for batch_id in commit.batches]

    def apply(self, batch_id: str, df: DataFrame, compact: bool = False) -> bool:
        """Commit a batch and return True, or return False if `batch_id` was already applied.

        The rows within `df` must already be merged. With `compact`, the whole table is rewritten
        into one directory, so later reads are a plain scan with no merge.
        """
        with self._lock:
            applied_ids = self.applied_batches()
            if batch_id in applied_ids:
                return False
            version = len(applied_ids) + 1
            max_retained_version = 0 if compact else version - _merge_span(version)
            retained = [
                commit for commit in self._live if commit.number <= max_retained_version
            ]
            if to_compact := self._live[len(retained) :]:
                df = self._merge(df.unionByName(self._scan(to_compact)))
            compacted_ids = [
                prior_id for commit in to_compact for prior_id in commit.batches
            ]
            commit = _Commit(
                version, f"{version}-{uuid.uuid4().hex}", [*compacted_ids, batch_id]
            )
            df.write.parquet(self._data_path(commit.folder))
            if not publish_file(
                self._spark, self._marker(version), json.dumps(commit._asdict())
            ):
                raise RuntimeError(
                    f"another writer has changed {self._path} since it was opened"
                )
            self._live = [*retained, commit]
            return True

    def read(self) -> DataFrame:
        """Return a snapshot of the table as of the last commit this instance loaded or wrote."""
        commits = self._live
        if not commits:
            return create_small_dataframe(self._spark, [], self._schema)
        return (
            self._merge(self._scan(commits))
            if len(commits) > 1
            else self._scan(commits)
        )

    def unused_folders(self) -> list[str]:
        """Return data directories superseded by compaction or orphaned by a failed commit."""
        commits = self._live
        live_folders = {commit.folder for commit in commits}
        latest_version = commits[-1].number if commits else 0
        return [
            self._data_path(folder)
            for folder in list_names(self._spark, f"{self._path}/data")
            if folder not in live_folders
            and int(folder.partition("-")[0]) <= latest_version
        ]

    def _read_live_commits(self) -> list[_Commit]:
        """Read the live commits, which together cover every batch exactly once, oldest first."""
        commits, version = [], self._latest_number()
        while version:
            commits.insert(
                0, _Commit(**json.loads(read_file(self._spark, self._marker(version))))
            )
            version -= len(commits[0].batches)
        return commits

    def _latest_number(self) -> int:
        """Find the latest version by exponential search, relying on contiguous marker numbers."""

        def is_uncommitted(version: int) -> bool:
            return not exists(self._spark, self._marker(version))

        upper_bound = 1
        while not is_uncommitted(upper_bound):
            upper_bound *= 2
        if upper_bound > 1:
            return (
                bisect_left(
                    range(upper_bound),
                    True,
                    lo=upper_bound // 2 + 1,
                    key=is_uncommitted,
                )
                - 1
            )
        if any(
            name[0] != "." for name in list_names(self._spark, f"{self._path}/commits")
        ):
            raise RuntimeError(
                f"{self._path} has commits, but its first is lost or unreadable"
            )
        return 0

    def _marker(self, version: int) -> str:
        return f"{self._path}/commits/{version:010d}.json"

    def _scan(self, commits: list[_Commit]) -> DataFrame:
        paths = [self._data_path(commit.folder) for commit in commits]
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _data_path(self, folder: str) -> str:
        return f"{self._path}/data/{folder}"


def _merge_span(version: int) -> int:
    """Return the largest power of the merge fan-in that divides `version`."""
    span = 1
    while version % (span * _MERGE_FAN_IN) == 0:
        span *= _MERGE_FAN_IN
    return span

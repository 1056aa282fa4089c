"""Table commit log: one small JSON commit file per completed write."""

from __future__ import annotations

import hashlib
import json
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tracelake.sources.storage import Folder, to_uri

COMMIT_SCHEMA = "version long, operation string, write_mode string, num_rows long, written_at timestamp"
_LAST_VERSION_FILE = "_last_version"


class CommitLog:
    """The commit log of the table at ``table_location``. Supports one writer at a time.

    The log is stored next to the table's folder, so it survives table overwrites. A write is
    committed once its commit file exists. Hint files for the latest version and for each source's
    version avoid listing the log. They are validated against the commits, so stale hints are safe.
    """

    def __init__(self, table_location: str):
        self._location = f"{to_uri(table_location)}.history"
        self._folder = Folder(self._location)

    def latest(self) -> dict[str, Any] | None:
        """Return the latest commit, or None if the table has never been written."""
        latest_commit = None
        version = self._load(_LAST_VERSION_FILE) or 0
        while commit := self._load(_commit_file_name(version)):
            latest_commit, version = commit, version + 1
        return latest_commit

    def has_source(self, source: str) -> bool:
        """Return whether a write of ``source`` has been committed."""
        version = self._load(_source_marker_path(source))
        commit = None if version is None else self._load(_commit_file_name(version))
        return commit is not None and commit["source"] == source

    def record(
        self,
        operation: str,
        write_mode: str,
        num_rows: int,
        source: str = "",
        **details: Any,
    ) -> None:
        """Record the commit for a successful write. ``source`` identifies the data written."""
        previous = self.latest() or {"version": -1, "written_at": ""}
        version = previous["version"] + 1
        now = datetime.now(timezone.utc).isoformat(timespec="microseconds")
        self._save(_source_marker_path(source), version)
        self._save(
            _commit_file_name(version),
            {
                "version": version,
                "operation": operation,
                "write_mode": write_mode,
                "num_rows": num_rows,
                # Keep timestamps monotonic despite clock skew between successive writers.
                "written_at": max(now, previous["written_at"]),
                "source": source,
                **details,
            },
        )
        self._save(_LAST_VERSION_FILE, version)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the log as a DataFrame with one row per commit."""
        if not self._folder.exists():
            return spark.createDataFrame([], COMMIT_SCHEMA)
        return spark.read.schema(COMMIT_SCHEMA).json(self._location)

    def _load(self, path: str) -> Any:
        try:
            return json.loads(self._folder.read(path))
        except FileNotFoundError:
            return None

    def _save(self, path: str, value: Any) -> None:
        self._folder.write(path, json.dumps(value).encode())


def _commit_file_name(version: int) -> str:
    return f"{version:012d}.json"


def _source_marker_path(source: str) -> str:
    return f"_sources/{hashlib.sha256(source.encode()).hexdigest()}"

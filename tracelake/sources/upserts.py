"""Plain Parquet tables with idempotent writes: a batch applies exactly once, even if replayed."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tracelake.functions.columns import quoted
from tracelake.sources.history import CommitLog
from tracelake.sources.storage import Folder, to_uri


class BatchTable:
    """An append-only table partitioned by batch ID, so a replay overwrites its own partition."""

    def __init__(self, spark: SparkSession, location: str, schema: StructType | str):
        self.location = to_uri(location)
        self._spark = spark
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Overwrite the partition for ``batch_id`` with ``rows``."""
        rows.select(*map(quoted, self._schema.names)).write.parquet(
            f"{self.location}/batch_id={batch_id}", mode="overwrite"
        )

    def read(self) -> DataFrame:
        """Read the rows of all batches."""
        if not Folder(self.location).exists():
            return self._spark.createDataFrame([], self._schema)
        return (
            self._spark.read.schema(self._schema)
            .parquet(self.location)
            .drop("batch_id")
        )


class UpsertTable:
    """A merge-on-read table: upserts add folders of changes, and reads take each key's latest row.

    A folder becomes visible once it is recorded in the commit log. A job that fails midway
    therefore leaves the previous version readable, and an already committed source is not applied
    again. Supports one writer at a time.

    A read scans at most ``most_folders`` folders. Above that limit, the newest folders are
    compacted, along with each older folder that is at most twice their combined size. The whole
    table is therefore rewritten only once the changes reach half its size. A superseded folder is
    retained for active readers for ``most_folders`` more upserts, then deleted if this instance
    wrote it.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType | str,
        keys: Sequence[str],
        most_folders: int = 16,
    ):
        self.location = to_uri(location)
        self.history = CommitLog(location)
        self._spark = spark
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._keys = list(keys)
        self._most_folders = most_folders
        self._last_needed_by: dict[str, int] = {}

    @classmethod
    def find(cls, spark: SparkSession, location: str) -> UpsertTable | None:
        """Load the existing upsert table at ``location``, or return None if there is none."""
        commit = CommitLog(location).latest()
        if not commit or commit["write_mode"] != "upsert":
            return None
        return cls(
            spark, location, StructType.fromJson(commit["schema"]), commit["keys"]
        )

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the current snapshot, which stays valid for the next ``most_folders`` upserts.

        ``matching`` filters the rows with a semi join on the key columns it contains. Like a
        filter on key columns, it is applied before the deduplication shuffle.
        """
        return self._read(self._folders(), matching)

    def register(self, view_name: str) -> None:
        """Register the current snapshot as a catalog view. Requires at least one commit."""
        quoted_paths = (
            quoted(f"{self.location}/{folder}") for folder in self._folders()
        )
        union_query = " UNION ALL ".join(
            f"SELECT * FROM parquet.{path}" for path in quoted_paths
        )
        columns = ", ".join(map(quoted, self._schema.names))
        dedup_query = self._newest_of(f"({union_query})")
        self._spark.sql(
            f"CREATE OR REPLACE VIEW {view_name} AS SELECT {columns} FROM ({dedup_query}) WHERE NOT _removed"
        )

    def upsert(
        self,
        rows: DataFrame,
        source: str,
        removed: Column | bool = False,
        **details: Any,
    ) -> None:
        """Upsert ``rows``, which must be unique by key, deleting keys where ``removed`` is true.

        ``source`` is the batch's idempotency key, so a replay is a no-op. ``details`` are stored
        in the commit and become visible atomically with the rows.
        """
        if self.history.has_source(source):
            return
        latest_commit = self.history.latest() or {"version": -1, "folders": {}}
        version = latest_commit["version"] + 1
        changes_df = rows.select(
            *(F.col(quoted(field.name)).cast(field.dataType) for field in self._schema),
            F.lit(removed).alias("_removed"),
        )
        folder, num_rows = self._write(changes_df, "changes", version)
        row_counts = self._merged_down(
            latest_commit["folders"] | {folder: num_rows}, version
        )
        metadata = {
            "folders": row_counts,
            "schema": self._schema.jsonValue(),
            "keys": self._keys,
        }
        self.history.record("MERGE", "upsert", num_rows, source, **metadata, **details)
        self._expire(row_counts, version)

    def superseded_folders(self) -> list[str]:
        """Return locations outside the current snapshot, e.g. folders compacted by earlier runs."""
        existing = {
            entry.path for entry in Folder(self.location).entries() if entry.is_folder
        }
        return [
            f"{self.location}/{folder}"
            for folder in sorted(existing - set(self._folders()))
        ]

    def _merged_down(self, row_counts: dict[str, int], version: int) -> dict[str, int]:
        """Compact the newest folders if over the limit; return rows per folder, oldest first."""
        if len(row_counts) <= self._most_folders:
            return row_counts
        to_compact = dict(row_counts.popitem() for _ in range(2))
        while row_counts and next(reversed(row_counts.values())) <= 2 * sum(
            to_compact.values()
        ):
            to_compact.update([row_counts.popitem()])
        df = self._spark.sql(
            self._newest_of("{rows}"), rows=self._scan(list(to_compact))
        )
        # Keep tombstones as long as an older folder may still contain their keys.
        df = df if row_counts else df.filter(~F.col("_removed"))
        return row_counts | dict([self._write(df, "merged", version)])

    def _write(self, rows: DataFrame, prefix: str, version: int) -> tuple[str, int]:
        folder = f"{prefix}-{version:012d}"
        observation = Observation()
        rows.withColumn("_version", F.lit(version).cast("long")).observe(
            observation, F.count("*").alias("rows")
        ).write.parquet(f"{self.location}/{folder}", mode="overwrite")
        self._last_needed_by[folder] = version
        return folder, observation.get["rows"]

    def _expire(self, active_folders: Collection[str], version: int) -> None:
        for folder, last_version in list(self._last_needed_by.items()):
            if folder in active_folders:
                self._last_needed_by[folder] = version
            elif version - last_version > self._most_folders:
                Folder(f"{self.location}/{folder}").remove_tree()
                del self._last_needed_by[folder]

    def _folders(self) -> list[str]:
        latest_commit = self.history.latest()
        return list(latest_commit["folders"]) if latest_commit else []

    def _scan(self, folders: list[str]) -> DataFrame:
        file_schema = (
            StructType(list(self._schema))
            .add("_removed", "boolean")
            .add("_version", "long")
        )
        return self._spark.read.schema(file_schema).parquet(
            *(f"{self.location}/{f}" for f in folders)
        )

    def _read(self, folders: list[str], matching: DataFrame | None = None) -> DataFrame:
        df = self._scan(folders)
        if matching is not None:
            join_keys = [quoted(key) for key in self._keys if key in matching.columns]
            join_condition = [df[key].eqNullSafe(matching[key]) for key in join_keys]
            df = df.join(
                matching.select(*join_keys).distinct(), join_condition, "left_semi"
            )
        if len(folders) > 1:
            df = self._spark.sql(self._newest_of("{rows}"), rows=df)
        return df.filter(~F.col("_removed")).drop("_removed", "_version")

    def _newest_of(self, relation: str) -> str:
        columns = ", ".join(map(quoted, self._schema.names))
        keys = ", ".join(map(quoted, self._keys))
        return f"""
            SELECT {columns}, _removed
            FROM (
                SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY _version DESC) AS _age
                FROM {relation}
            )
            WHERE _age = 1
        """

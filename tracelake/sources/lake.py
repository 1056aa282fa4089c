"""Data lake layout: a root folder divided into zones, with one catalog database per table zone."""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tracelake.scratch import new_scratch_folder
from tracelake.sources import storage
from tracelake.sources.catalog import table_details
from tracelake.sources.upserts import UpsertTable

RAW = "Raw"
BRONZE = "Bronze"
SILVER = "Silver"
GOLD = "Gold"
STAGE, OUTPUTS = "Stage", "Outputs"
TABLE_ZONES = (BRONZE, SILVER, GOLD)

_NAME_PATTERN = re.compile(r"[a-z0-9_]{1,120}")


class Lake:
    """A data lake with zones under ``root`` and databases named ``<name>_bronze`` and so on."""

    def __init__(self, spark: SparkSession, root: str, name: str = "lake"):
        self.spark = spark
        self.root = storage.to_uri(root)
        self.name = _validate_name(name)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Create an empty lake in the shared scratch folder, for one-off runs."""
        return cls(
            spark, new_scratch_folder(spark, "lake"), f"lake_{uuid.uuid4().hex[:16]}"
        )

    def create_zones(self) -> None:
        """Create any missing data zones, leaving existing ones unchanged."""
        for zone in (RAW, *TABLE_ZONES):
            storage.Folder(self.zone(zone)).create()

    def zone(self, zone: str) -> str:
        """Return the location of a zone."""
        return storage.join(self.root, zone)

    def folder(self, zone: str, path: str) -> str:
        """Return the location of ``path`` in a zone, rejecting paths that escape the zone."""
        return storage.join(self.zone(zone), path)

    def database(self, zone: str) -> str:
        """Return the name of a zone's database, creating the database on first use."""
        name = f"{self.name}_{zone.lower()}"
        if not self.spark.catalog.databaseExists(name):
            statement = f"CREATE DATABASE IF NOT EXISTS {name} LOCATION :folder"
            self.spark.sql(statement, {"folder": self.zone(zone)})
        return name

    def table_name(self, zone: str, table: str) -> str:
        """Return the qualified name of a table in a zone."""
        return f"{self.database(zone)}.{_validate_name(table)}"

    def table(self, zone: str, table: str) -> DataFrame:
        """Read a zone's table through the catalog."""
        return self.spark.table(self.table_name(zone, table))

    def overwrite_table(
        self, zone: str, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a managed table's data and schema with ``df``, and return the table."""
        name = self.table_name(zone, table)
        location = self.folder(zone, table)
        writer = df.write.format("parquet").mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        # Spark refuses to create a managed table over files left by an earlier session's catalog.
        if storage.Folder(location).exists() and not self._is_managed(name):
            writer = writer.option("path", location)
        writer.option("partitionOverwriteMode", "static").saveAsTable(name)
        return self.spark.table(name)

    def append_table(self, zone: str, table: str, df: DataFrame) -> None:
        """Append ``df`` to an existing table."""
        df.write.format("parquet").mode("append").saveAsTable(
            self.table_name(zone, table)
        )

    def attach(self) -> None:
        """Register tables written by earlier sessions that are missing from the catalog.

        An upsert table is registered as a view of its current snapshot.
        """
        for zone in TABLE_ZONES:
            for entry in storage.Folder(self.zone(zone)).entries():
                if entry.is_folder and _NAME_PATTERN.fullmatch(entry.path):
                    self._attach(
                        self.table_name(zone, entry.path), self.folder(zone, entry.path)
                    )

    def _attach(self, name: str, location: str) -> None:
        catalog = self.spark.catalog
        if upsert_table := UpsertTable.find(self.spark, location):
            upsert_table.register(name)
        elif not catalog.tableExists(name):
            paths = [entry.path for entry in storage.Folder(location).entries()]
            is_partitioned = any("=" in path for path in paths)
            if is_partitioned or any(path.endswith(".parquet") for path in paths):
                catalog.createTable(name, location, "parquet")
            if is_partitioned:
                catalog.recoverPartitions(name)

    def _is_managed(self, name: str) -> bool:
        return (
            self.spark.catalog.tableExists(name)
            and table_details(self.spark, name)["Type"] == "MANAGED"
        )


def sanitize_table_name(text: str) -> str:
    """Return ``text`` if it is a valid table name, otherwise a slug with a unique hash suffix."""
    if _NAME_PATTERN.fullmatch(text):
        return text
    slug = re.sub("[^a-z0-9]+", "_", text.lower())[:40]
    return f"{slug}_{hashlib.sha256(text.encode()).hexdigest()[:16]}"


def _validate_name(name: str) -> str:
    if not _NAME_PATTERN.fullmatch(name):
        raise ValueError(
            f"names may hold lower-case letters, digits and underscores: {name!r}"
        )
    return name

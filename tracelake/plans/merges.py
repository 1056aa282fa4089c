"""Gold summary tables that are updated incrementally as new reports arrive."""

from __future__ import annotations

import itertools
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelake import schemas
from tracelake.operators.incidents import daily_account_counts
from tracelake.operators.traces import IP_ATTRIBUTE, IP_COLUMN, project_attribute
from tracelake.scratch import store
from tracelake.sources.documents import parse_documents
from tracelake.sources.files import FolderLike, filter_data_files, open_export
from tracelake.sources.lake import GOLD, Lake, sanitize_table_name
from tracelake.sources.storage import join, to_uri
from tracelake.sources.upserts import UpsertTable


class CountSummary:
    """A gold table of counts by key. Merges are idempotent: each source is applied at most once."""

    def __init__(self, lake: Lake, name: str, keys: dict[str, str], count: str):
        self._lake = lake
        self._name = name
        self._keys = list(keys)
        self._count = count
        column_types = {
            **keys,
            count: "long",
            "last_added": "long",
            "last_source": "string",
        }
        schema = ", ".join(
            f"{column} {data_type}" for column, data_type in column_types.items()
        )
        self.table = UpsertTable(
            lake.spark, lake.folder(GOLD, name), schema, self._keys
        )

    def add(self, counts_df: DataFrame, source: str, **metadata: object) -> None:
        """Add ``counts_df`` to the stored counts, upserting only the keys it contains."""
        # Materialize the new counts so that Spark knows their size. If they are small enough, Spark
        # broadcasts them and only the matching stored rows are shuffled.
        increments_df = store(counts_df.withColumn("last_added", F.col(self._count)))
        matched_df = self.table.read(matching=increments_df)
        totals_df = (
            increments_df.unionByName(
                matched_df.select(*self._keys, self._count), allowMissingColumns=True
            )
            .groupBy(*self._keys)
            .agg(
                *(F.sum(column).alias(column) for column in (self._count, "last_added"))
            )
        )
        self.table.upsert(
            totals_df.withColumn("last_source", F.lit(source)), source, **metadata
        )
        self.table.register(self._lake.table_name(GOLD, self._name))

    def effect_of(self, source: str | None) -> DataFrame:
        """Return each key's ``old_count``, ``added_count``, count and ``change_type`` after a merge.

        ``source`` must be the source of the latest merge, or ``None`` if it had nothing to add.
        """
        added_count = F.when(
            F.col("last_source") == source, F.col("last_added")
        ).otherwise(0)
        old_count = F.col(self._count) - added_count
        change_type = (
            F.when(old_count == 0, "inserted")
            .when(added_count == 0, "unchanged")
            .otherwise("updated")
        )
        return self.table.read().select(
            *self._keys,
            old_count.alias("old_count"),
            added_count.alias("added_count"),
            self._count,
            change_type.alias("change_type"),
        )


class IpSummary(CountSummary):
    """Report counts per client IP address."""

    def __init__(self, lake: Lake, name: str = "ip_summary"):
        super().__init__(lake, name, {IP_COLUMN: "string"}, "IpCount")

    def merge_reports(self, reports_df: DataFrame, source: str) -> None:
        """Count the rows of ``reports_df`` by IP address and merge the counts into the summary."""
        counts_df = (
            project_attribute(reports_df)
            .groupBy(IP_COLUMN)
            .agg(F.count("*").alias("IpCount"))
        )
        self.add(counts_df, source)

    def merge_export(
        self, export: FolderLike, export_id: str | None = None
    ) -> DataFrame:
        """Merge the export's unprocessed files into the summary and return the changes per key.

        An export is identified by ``export_id``, which defaults to its location. Each merge first
        writes a checkpoint of its files, which only takes effect once the merge is committed to
        the table history.
        """
        spark = self._lake.spark
        export_key = export_id or to_uri(export)
        checkpoint_dir = join(
            f"{self.table.location}.files", sanitize_table_name(export_key)
        )
        candidate_sources = (
            f"{export_key} merge {merge_no}" for merge_no in itertools.count()
        )
        merge_no, source = next(
            candidate
            for candidate in enumerate(candidate_sources)
            if not self.table.history.has_source(candidate[1])
        )
        committed_paths = [f"{checkpoint_dir}/{i}" for i in range(merge_no)]
        processed_df = (
            spark.read.schema("path string").parquet(*committed_paths)
            if committed_paths
            else None
        )
        files_df = filter_data_files(open_export(spark, export, without=processed_df))
        reports_df = parse_documents(
            files_df, schemas.prune_schema(schemas.REPORT_SCHEMA, IP_ATTRIBUTE)
        )
        reports_df.write.parquet(f"{checkpoint_dir}/{merge_no}", mode="overwrite")
        reports_df = spark.read.schema(reports_df.schema).parquet(
            f"{checkpoint_dir}/{merge_no}"
        )
        if reports_df.isEmpty():
            return self.effect_of(None)
        self.merge_reports(reports_df, source)
        return self.effect_of(source)


class DailyAccountSummary(CountSummary):
    """Error counts per account and day, with support for late-arriving reports."""

    def __init__(self, lake: Lake, name: str = "account_daily_errors"):
        super().__init__(
            lake, name, {"account": "string", "event_date": "date"}, "error_count"
        )

    def merge_arrivals(
        self, staged_df: DataFrame, before: datetime | None = None
    ) -> DataFrame:
        """Merge reports received since the last merge, up to ``before``; return the changes per key.

        A late report updates the count for its event date. Duplicates of a report share its arrival
        time, so they fall into the same merge and are counted once. The stage must already contain
        everything received up to its latest arrival time or ``before``.
        """
        received_at = F.col("received_at")
        if last_commit := self.table.history.latest():
            staged_df = staged_df.filter(
                received_at > _timestamp_literal(last_commit["merged_through"])
            )
        if before:
            staged_df = staged_df.filter(received_at < before)
        high_watermark = staged_df.agg(F.unix_micros(F.max(received_at))).first()[0]
        if high_watermark is None:
            return self.effect_of(None)
        source = f"arrivals through {high_watermark}"
        new_reports_df = staged_df.filter(
            received_at <= _timestamp_literal(high_watermark)
        )
        self.add(
            daily_account_counts(new_reports_df), source, merged_through=high_watermark
        )
        return self.effect_of(source)


def _timestamp_literal(micros: int) -> Column:
    return F.timestamp_micros(F.lit(micros))

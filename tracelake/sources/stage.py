"""Append-only staging area between the raw files and the published tables."""

from __future__ import annotations

import uuid
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tracelake.sources import csv_files
from tracelake.sources.storage import Folder, join, to_uri


@dataclass(frozen=True)
class Stage:
    """A staging area's location and file format. ``header`` applies to CSV only."""

    location: str
    file_format: str = "parquet"
    compression: str = "snappy"
    header: bool = True

    def exists(self) -> bool:
        """Return whether the stage has been initialized."""
        return any(
            not e.path.startswith(("_", ".")) for e in Folder(self.location).entries()
        )

    def append(self, df: DataFrame, max_records_per_file: int = 0) -> Stage:
        """Append ``df`` as a new chunk and return a stage that points at that chunk.

        Each append writes to its own subfolder, named like a partition so that any reader
        discovers it. In a shared folder, Hadoop would commit the finished tasks of a killed write
        along with the next write, producing duplicate rows.
        """
        chunk = replace(
            self, location=join(to_uri(self.location), f"append_id={uuid.uuid4()}")
        )
        self._write(
            df, chunk.location, "append", maxRecordsPerFile=max_records_per_file
        )
        return chunk

    def start_over(self, spark: SparkSession, schema: StructType) -> None:
        """Overwrite the stage with an empty dataset that has the given schema."""
        null_columns = (
            F.lit(None).cast(field.dataType).alias(field.name) for field in schema
        )
        self._write(
            spark.range(0).select(*null_columns), to_uri(self.location), "overwrite"
        )

    def read(self, spark: SparkSession, schema: StructType | None = None) -> DataFrame:
        """Read all staged data.

        Without ``schema``, the chunks' schemas are merged and fields missing from a chunk are
        null. Pass the schema when it is known to avoid reading every file footer.
        """
        reader = spark.read.format(self.file_format)
        reader = reader.options(mergeSchema=True, recursiveFileLookup=True)
        if self.file_format == "csv":
            reader = reader.option("header", self.header)
            num_columns = len(schema or reader.load(to_uri(self.location)).schema)
            reader = reader.options(**csv_files.read_options(num_columns))
        return reader.load(to_uri(self.location), schema=schema)

    def _write(self, df: DataFrame, folder: str, mode: str, **options: object) -> None:
        options["compression"] = self.compression
        if self.file_format == "csv":
            options |= csv_files.write_options(len(df.columns)) | {
                "header": self.header
            }
        elif self.file_format == "json":
            options["ignoreNullFields"] = False
        df.write.save(folder, self.file_format, mode, **options)

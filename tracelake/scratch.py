"""Checkpoints and scratch tables for intermediate results that must survive executor loss.

All data is written to the shared directory configured by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import atexit
import logging
import posixpath
import shutil
import tempfile
import uuid
from collections.abc import Mapping
from typing import Any
from urllib.parse import urlsplit
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tracelake.sources.storage import Folder

SCRATCH_DIR_CONFIG_KEY = "spark.checkpoint.dir"

_SCRATCH_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def scratch_root(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, as a full URI.

    A single-machine session without the setting gets a temporary folder that is removed on exit.
    A cluster must name a folder, because its executors share no temporary one.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SCRATCH_DIR_CONFIG_KEY, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if posixpath.normpath(urlsplit(configured_dir).path or "/") not in (
            current_dir or ""
        ):
            sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SCRATCH_DIR_CONFIG_KEY} to a folder that all executors share"
            )
        temp_dir = tempfile.mkdtemp(prefix="tracelake-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and truncate its lineage with a reliable checkpoint."""
    scratch_root(rows.sparkSession)
    return rows.checkpoint()


def store(
    rows: DataFrame,
    partition_by: str | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back.

    Unlike a checkpoint, the table supports column and row group pruning, and the optimizer sees
    its actual size instead of an estimate that grows with every join of an iterative job.
    """
    path = new_scratch_folder(rows.sparkSession, "table")
    rows.write.options(**options or {}).parquet(path, partitionBy=partition_by)
    table = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _SCRATCH_PATHS[table] = path
    return table


def store_measured(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`store`, but also return aggregate ``metrics`` observed during the write."""
    observation = Observation()
    table = store(
        rows.observe(
            observation, *(column.alias(name) for name, column in metrics.items())
        )
    )
    return table, observation.get


def release(*tables: DataFrame) -> None:
    """Delete scratch tables created by :func:`store` in this run. They must not be read again."""
    for table in tables:
        path = _SCRATCH_PATHS.pop(table)
        try:
            Folder(path).remove_tree()
        except (OSError, ValueError) as error:
            logging.getLogger(__name__).warning(
                "left the scratch table %s: %s", path, error
            )

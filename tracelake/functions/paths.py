"""Column expressions for ``/``-separated relative file paths and object keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_hidden(path: Column) -> Column:
    """Check whether the base name starts with ``_`` or ``.``, as marker and editor files do."""
    return F.substring(F.substring_index(path, "/", -1), 1, 1).isin("_", ".")


def is_data_file(path: Column, size_bytes: Column) -> Column:
    """Check whether the file should be ingested, i.e. is neither empty nor hidden."""
    return (size_bytes > 0) & ~is_hidden(path)


def is_top_level_json(path: Column) -> Column:
    """Check whether the path is a top-level file with a lowercase ``.json`` extension."""
    return path.endswith(".json") & ~path.contains("/")


def is_folder_marker(key: Column) -> Column:
    """Check whether the key is a directory marker, an empty object that some tools create."""
    return key.endswith("/")


def folder_at_depth(key: Column, depth: int) -> Column:
    """Return the folder name at ``depth`` (1-based), or null if the key has fewer folders."""
    prefix = F.substring_index(key, "/", depth)
    return F.when(prefix != key, F.substring_index(prefix, "/", -1))


def is_safe_file_name(name: Column) -> Column:
    """Check whether ``name`` can be used in a file name without path traversal. Never null."""
    return name.isNotNull() & (name != "") & ~name.contains("/") & ~name.contains("\\")


def storable_name(name: Column) -> Column:
    """Return ``name`` if it is a portable file or folder name, otherwise its SHA-256 hash."""
    is_portable = (
        (F.octet_length(name) <= 255) & ~name.contains("\0") & ~name.isin(".", "..")
    )
    return F.when(is_safe_file_name(name) & is_portable, name).otherwise(
        F.sha2(name, 256)
    )

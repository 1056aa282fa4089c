"""Single-file access to mounted file systems and object stores, usable on executors.

A location is a URI that Spark understands, such as ``s3a://bucket/key`` or ``hdfs://host/path``.
Without a scheme it is a path on a file system mounted on every node. Credentials come from each
store's standard environment and never pass through this library.
"""

from __future__ import annotations

import os
import posixpath
import re
import sys
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyarrow import fs
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SCHEME_PATTERN = re.compile(r"[A-Za-z][A-Za-z0-9+.-]*:/")
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_IN_PROGRESS_SUFFIX = ".tracelake-unfinished"
_MAX_CONCURRENT_REQUESTS = 32


class Entry(NamedTuple):
    """A file or subfolder, with its path relative to the :class:`Folder` that listed it."""

    path: str
    is_folder: bool
    size_bytes: int
    modified_micros: int


def to_uri(location: str) -> str:
    """Normalize ``location`` to a URI, so Spark and Python tasks use the same file system."""
    location = re.sub("^file:/+", "/", os.fspath(location))
    return (
        location.rstrip("/")
        if _SCHEME_PATTERN.match(location)
        else f"file:{os.path.abspath(location)}"
    )


def join(location: str, path: str) -> str:
    """Join a relative ``path`` to ``location``, rejecting path traversal."""
    if any(part in ("", ".", "..") for part in path.split("/")):
        raise ValueError(f"not a path inside the folder: {path!r}")
    return f"{location}/{path}"


class Folder:
    """Access to the files under a location, addressed by relative path."""

    def __init__(self, location: str):
        scheme, _, remainder = to_uri(location).partition(":")
        self._mounted = scheme == "file"
        if self._mounted:
            self._store = fs.LocalFileSystem()
            self._root = remainder
        else:
            authority, _, path = remainder.removeprefix("//").partition("/")
            scheme = _ARROW_SCHEMES.get(scheme, scheme)
            self._store, base_path = fs.FileSystem.from_uri(f"{scheme}://{authority}/")
            self._root = f"{base_path.rstrip('/')}/{path}".rstrip("/")

    def exists(self, path: str = "") -> bool:
        """Return whether ``path`` exists. Defaults to the folder itself."""
        full_path = join(self._root, path) if path else self._root
        return self._store.get_file_info(full_path).type != fs.FileType.NotFound

    def create(self) -> None:
        self._store.create_dir(self._root)

    def size(self, path: str) -> int:
        return self._store.get_file_info(join(self._root, path)).size

    def entries(self, subfolder: str = "") -> Iterator[Entry]:
        """Yield the direct children of ``subfolder``, unordered; nothing if it does not exist."""
        full_path = join(self._root, subfolder) if subfolder else self._root
        children = (
            self._mounted_entries(full_path)
            if self._mounted
            else self._stored_entries(full_path)
        )
        for name, *metadata in children:
            yield Entry(posixpath.join(subfolder, name), *metadata)

    def read(self, path: str) -> bytes:
        with self._store.open_input_file(join(self._root, path)) as source:
            return source.read()

    def write(
        self, path: str, content: bytes, modified_micros: int | None = None
    ) -> None:
        self.write_pieces(path, [content], modified_micros)

    def read_pieces(self, path: str, chunk_size: int = 8 << 20) -> Iterator[bytes]:
        """Stream a file that may not fit in memory, in chunks of up to ``chunk_size`` bytes."""
        with self._store.open_input_file(join(self._root, path)) as source:
            while chunk := source.read(chunk_size):
                yield chunk

    def write_pieces(
        self, path: str, chunks: Iterable[bytes], modified_micros: int | None = None
    ) -> None:
        """Atomically create or replace a file. No partial file is visible, even if the task dies.

        ``modified_micros`` applies only to mounted file systems; remote stores set their own time.
        """
        target = join(self._root, path)
        # Object store uploads are atomic. File systems need a temporary file and a rename.
        needs_rename = self._store.type_name in ("local", "hdfs")
        parent = posixpath.dirname(target)
        write_path = (
            f"{parent}/.{uuid.uuid4().hex}{_IN_PROGRESS_SUFFIX}"
            if needs_rename
            else target
        )
        if self._mounted and not os.path.isdir(parent):
            os.makedirs(parent, exist_ok=True)
        with self._store.open_output_stream(write_path, compression=None) as sink:
            for chunk in chunks:
                sink.write(chunk)
        if self._mounted and modified_micros is not None:
            os.utime(write_path, ns=(modified_micros * 1000,) * 2)
        if needs_rename:
            self._store.move(write_path, target)

    def remove(self, path: str) -> None:
        self._store.delete_file(join(self._root, path))

    def remove_tree(self) -> None:
        """Recursively delete the folder. Use only on folders created by the current run."""
        self._store.delete_dir(self._root)

    def each(self, func: Callable, *iterables: Iterable) -> list:
        """Map a file operation over ``iterables``, using a thread pool for remote stores."""
        if self._mounted:
            return list(map(func, *iterables))
        with ThreadPoolExecutor(_MAX_CONCURRENT_REQUESTS) as pool:
            return list(pool.map(func, *iterables))

    @staticmethod
    def _mounted_entries(path: str) -> Iterator[tuple]:
        if not os.path.isdir(path):
            return
        with os.scandir(path) as dir_entries:
            for entry in dir_entries:
                if not entry.name.endswith(_IN_PROGRESS_SUFFIX):
                    stat = entry.stat()
                    yield entry.name, entry.is_dir(), stat.st_size, stat.st_mtime_ns // 1000

    def _stored_entries(self, path: str) -> Iterator[tuple]:
        for info in self._store.get_file_info(
            fs.FileSelector(path, allow_not_found=True)
        ):
            if not info.base_name.endswith(_IN_PROGRESS_SUFFIX):
                yield info.base_name, not info.is_file, info.size or 0, (
                    info.mtime_ns or 0
                ) // 1000

"""Byte-range file reads from Python code running in a Spark task.

Spark's built-in readers load a binary file as a single value, which is limited to 2 GB. Tasks
therefore access storage directly through Arrow file systems and fetch only the ranges they need.
"""

from __future__ import annotations

import errno
import io
import re
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache, lru_cache

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType

# Files are fetched in aligned blocks of this size, with a small LRU cache per file.
BLOCK_BYTES = 4 << 20
MAX_CACHED_BLOCKS = 3

# Hadoop URI schemes mapped to their Arrow equivalents, where the two differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_FULL_PATH_PATTERN = re.compile(r"([^:/]+):(?://([^/]*))?(.*)", re.DOTALL)


class StorageError(Exception):
    """A storage access failure. Distinct from `OSError`, which decoders raise for corrupt data."""


@cache
def _connect(scheme: str, authority: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/")


def resolve_arrow_path(path: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified path to an Arrow file system and a path within it."""
    scheme, authority, uri_path = _FULL_PATH_PATTERN.fullmatch(path).groups("")
    fs, root = _connect(scheme, authority)
    return fs, root.rstrip("/") + uri_path


def is_reachable(path: str) -> bool:
    """Return whether a fully qualified path exists and Arrow has a driver and credentials for it."""
    try:
        fs, fs_path = resolve_arrow_path(path)
        return fs.get_file_info(fs_path).type != FileType.NotFound
    except (OSError, pa.ArrowException):
        return False


class RangedFile(io.RawIOBase):
    """A constant-memory reader for files of any size, supporting file-like reads and slicing."""

    def __init__(self, path: str, block_bytes: int = BLOCK_BYTES):
        self._path = path
        self._block_bytes = block_bytes
        self._position = 0
        self._block = lru_cache(MAX_CACHED_BLOCKS)(self._fetch)
        self._file = None
        with self._from_storage():
            fs, fs_path = resolve_arrow_path(path)
            self._file = fs.open_input_file(fs_path)
            self._size = self._file.size()

    @contextmanager
    def _from_storage(self) -> Iterator[None]:
        try:
            yield
        except Exception as error:
            raise StorageError(f"Cannot read {self._path}: {error}") from error

    def _fetch(self, start: int) -> bytes:
        with self._from_storage():
            return self._file.read_at(min(self._block_bytes, self._size - start), start)

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, byte_range: slice) -> bytes:
        start, stop, _ = byte_range.indices(self._size)
        offsets = range(start - start % self._block_bytes, stop, self._block_bytes)
        return b"".join(
            self._block(pos)[max(start - pos, 0) : stop - pos] for pos in offsets
        )

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = offset + (0, self._position, self._size)[whence]
        if position < 0:
            raise OSError(errno.EINVAL, "A position before the start of the file.")
        self._position = position
        return position

    def read(self, size: int = -1) -> bytes:
        content = self[self._position : self._position + size if size >= 0 else None]
        self._position += len(content)
        return content

    def close(self) -> None:
        self._block.cache_clear()
        if self._file is not None:
            self._file.close()
        super().close()

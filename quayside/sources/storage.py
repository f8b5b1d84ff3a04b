"""Executor-side directory listing and file access for any file system that PyArrow supports."""

from __future__ import annotations

import io
import os
import sys
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

READ_AHEAD_BYTES = 1 << 18


class StorageError(Exception):
    """A storage I/O failure. It does not imply a corrupt file, so the task should fail and be retried."""


class FileEntry(NamedTuple):
    """Metadata for a file or subdirectory. ``modified`` is in microseconds since the Unix epoch."""

    name: str
    is_folder: bool
    size: int
    modified: int


class StorageRoot:
    """A root directory identified by URI. Paths are relative to it, and the empty path is the root itself."""

    def __init__(self, uri: str):
        self.storage, self.path = FileSystem.from_uri(uri)

    def entries(self, folder: str = "") -> Iterator[FileEntry]:
        """Yield a directory's direct children. Directory symlinks are not followed, to avoid cycles."""
        path = f"{self.path}/{folder}"
        if isinstance(self.storage, LocalFileSystem):
            yield from _iter_local_entries(path)
            return
        for info in self.storage.get_file_info(FileSelector(path)):
            is_folder = info.type == FileType.Directory
            yield FileEntry(
                info.base_name, is_folder, info.size or 0, (info.mtime_ns or 0) // 1000
            )

    def open(self, path: str) -> BinaryIO:
        """Open a file as a buffered, seekable stream that fetches data on demand."""
        try:
            return io.BufferedReader(
                _RemoteFile(self.storage.open_input_file(f"{self.path}/{path}")),
                READ_AHEAD_BYTES,
            )
        except FileNotFoundError:
            raise
        except OSError as error:
            raise StorageError(f"cannot open {path}: {error}") from error


class _RemoteFile(io.RawIOBase):
    """File wrapper that distinguishes storage failures from out-of-range seeks caused by decoding a corrupt file."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._size = file.size()
        self._position = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        if (position := offset + (0, self._position, self._size)[whence]) < 0:
            raise OSError("seek before the start of the file")
        self._position = position
        return position

    def readall(self) -> bytes:
        return self._fetch(self._size)

    def readinto(self, buffer) -> int:
        content = self._fetch(len(buffer))
        buffer[: len(content)] = content
        return len(content)

    def close(self) -> None:
        self._file.close()
        super().close()

    def _fetch(self, max_bytes: int) -> bytes:
        if (num_bytes := min(max_bytes, self._size - self._position)) <= 0:
            return b""
        try:
            content = self._file.read_at(num_bytes, self._position)
        except OSError as error:
            raise StorageError(f"cannot read: {error}") from error
        self._position += len(content)
        return content


def _iter_local_entries(path: str) -> Iterator[FileEntry]:
    """Yield local entries lazily, since PyArrow would load the full listing. Skip files deleted during the scan."""
    with os.scandir(path) as entries:
        for entry in entries:
            name = os.fsencode(entry.name).decode(errors="replace")
            try:
                if entry.is_dir(follow_symlinks=False):
                    yield FileEntry(name, True, 0, 0)
                elif entry.is_file():
                    yield FileEntry(
                        name,
                        False,
                        entry.stat().st_size,
                        entry.stat().st_mtime_ns // 1000,
                    )
            except FileNotFoundError:
                continue

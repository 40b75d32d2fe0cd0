"""The storage that holds the music, as a task reaches it: through a mount, or by URI through Arrow's file systems.

Entries are named by their path ``relative`` to the library's root, which is empty for the root and otherwise starts
with a slash. A volume only ever reads.
"""

import io
import os
import posixpath
import re
import stat
from abc import ABC, abstractmethod
from collections.abc import Iterator
from functools import cached_property
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType, LocalFileSystem

# The extended attribute in which Linux shows the DOS attributes of a file on an SMB share.
DOS_ATTRIBUTES_XATTR = "user.cifs.dosattrib"

# A request for a range fetches at least the first of these sizes. While reading goes straight on, that doubles.
INITIAL_RANGE_BYTES = 1 << 16
MAX_RANGE_BYTES = 4 << 20

_URI_PATTERN = re.compile(r"[A-Za-z][A-Za-z0-9+.-]+:/")


class Entry(NamedTuple):
    """A file or folder. ``is_hidden`` is None as long as only its name and kind are known."""

    relative: str
    is_dir: bool | None = None
    is_hidden: bool | None = None
    size_bytes: int | None = None
    modified_micros: int | None = None
    error: str | None = None


class Volume(ABC):
    """Every method raises OSError if the storage cannot serve it."""

    @abstractmethod
    def children(self, folder: str) -> Iterator[Entry]:
        """What is directly in a folder, with as many details as come without a further request."""

    @abstractmethod
    def describe(self, relative: str) -> Entry:
        """All details of one entry."""

    @abstractmethod
    def open(self, relative: str) -> BinaryIO:
        """A file in which a reader can seek, and of which only the parts that it reads are fetched."""


def open_volume(root: str | Volume) -> Volume:
    """The volume for a URI, such as ``s3://bucket/music``, or for a folder that every executor has mounted."""
    if isinstance(root, Volume):
        return root
    return (
        UriVolume(root)
        if _URI_PATTERN.match(root := str(root))
        else MountedVolume(root)
    )


class MountedVolume(Volume):
    """A folder of the operating system. Symbolic links are listed but not followed."""

    def __init__(self, root: str):
        self._root = os.path.abspath(root)

    def children(self, folder: str) -> Iterator[Entry]:
        with os.scandir(os.fsencode(self._root + folder)) as entries:
            for entry in entries:
                try:
                    yield Entry(
                        f"{folder}/{entry.name.decode()}",
                        entry.is_dir(follow_symlinks=False),
                    )
                except UnicodeDecodeError as error:
                    yield _make_invalid_name_entry(folder, error)

    def describe(self, relative: str) -> Entry:
        status = os.lstat(path := self._root + relative)
        is_dir = stat.S_ISDIR(status.st_mode)
        size = None if is_dir else status.st_size
        return Entry(
            relative, is_dir, _is_hidden(path, status), size, status.st_mtime_ns // 1000
        )

    def open(self, relative: str) -> BinaryIO:
        return open(self._root + relative, "rb")


class UriVolume(Volume):
    """A folder or key prefix on any file system that Arrow knows: ``file``, ``hdfs``, ``s3``, ``gs`` or ``abfs``.

    Each task connects by itself, with the credentials that Arrow finds on its machine. To use others, or another
    kind of storage, pass a ``filesystem``; ``root`` is then a path within it. An object store has no times for its
    folders, and knows no hidden flag but the leading dot. Arrow leaves out symbolic links that lead nowhere, and
    hands over the entries of a folder all at once, which takes some hundred bytes of memory for each.
    """

    def __init__(self, root: str, filesystem: FileSystem | None = None):
        self._root, self._filesystem = root, filesystem

    @cached_property
    def _connection(self) -> tuple[FileSystem, str]:
        if self._filesystem is not None:
            return self._filesystem, self._root.rstrip("/")
        system, path = FileSystem.from_uri(quote(self._root, safe="%/:@?=&"))
        return system, path.rstrip("/")

    def children(self, folder: str) -> Iterator[Entry]:
        system, root = self._connection
        for found in system.get_file_info(FileSelector(root + folder)):
            try:
                relative = f"{folder}/{found.base_name}"
            except UnicodeDecodeError as error:
                yield _make_invalid_name_entry(folder, error)
                continue
            if isinstance(system, LocalFileSystem):
                # Arrow follows links and does not see hidden flags, so the details of a local entry are fetched later.
                yield Entry(
                    relative,
                    found.type == FileType.Directory and not os.path.islink(found.path),
                )
            else:
                yield _file_info_to_entry(relative, found)

    def describe(self, relative: str) -> Entry:
        system, root = self._connection
        if isinstance(system, LocalFileSystem):
            return MountedVolume(root).describe(relative)
        if (found := system.get_file_info(root + relative)).type == FileType.NotFound:
            raise FileNotFoundError(f"there is no {relative}")
        return _file_info_to_entry(relative, found)

    def open(self, relative: str) -> BinaryIO:
        system, root = self._connection
        return RangedFile(system.open_input_file(root + relative))


class RangedFile(io.RawIOBase):
    """A remote file that serves many small reads from few requests, and holds only the last range in memory."""

    def __init__(self, remote: pa.NativeFile):
        self._remote, self._size = remote, remote.size()
        self._at, self._start, self._range = 0, 0, b""

    def read(self, size: int = -1) -> bytes:
        end = self._size if size < 0 else min(self._at + size, self._size)
        if end <= self._at:
            return b""
        if self._at < self._start or end > self._start + len(self._range):
            goes_on = (
                0 <= self._at - self._start <= len(self._range) + INITIAL_RANGE_BYTES
            )
            ahead = max(
                INITIAL_RANGE_BYTES,
                min(2 * len(self._range), MAX_RANGE_BYTES) if goes_on else 0,
            )
            length = min(max(end - self._at, ahead), self._size - self._at)
            self._start, self._range = self._at, self._remote.read_at(length, self._at)
        data = self._range[self._at - self._start : end - self._start]
        self._at = end
        return data

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        self._at = (
            offset
            + {io.SEEK_SET: 0, io.SEEK_CUR: self._at, io.SEEK_END: self._size}[whence]
        )
        return self._at

    def close(self) -> None:
        self._remote.close()
        super().close()


def _file_info_to_entry(relative: str, found: FileInfo) -> Entry:
    is_dir = found.type == FileType.Directory
    micros = None if found.mtime_ns is None else found.mtime_ns // 1000
    return Entry(
        relative,
        is_dir,
        posixpath.basename(relative).startswith("."),
        None if is_dir else found.size,
        micros,
    )


def _make_invalid_name_entry(folder: str, error: UnicodeDecodeError) -> Entry:
    return Entry(
        f"{folder}/{error.object.decode(errors='replace')}",
        error="the name is not UTF-8",
    )


def _is_hidden(path: str, status: os.stat_result) -> bool:
    """Hidden by a leading dot, or by the flag that macOS, Windows or an SMB share keeps."""
    if (
        os.path.basename(path).startswith(".")
        or getattr(status, "st_flags", 0) & stat.UF_HIDDEN
    ):
        return True
    try:
        attributes = int.from_bytes(
            os.getxattr(path, DOS_ATTRIBUTES_XATTR, follow_symlinks=False), "little"
        )
    except (AttributeError, OSError):
        attributes = getattr(status, "st_file_attributes", 0)
    return bool(attributes & stat.FILE_ATTRIBUTE_HIDDEN)

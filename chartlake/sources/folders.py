"""Folder operations on any file system that Spark can access, using the Hadoop FileSystem API.

Local and mounted file systems are listed and renamed directly from Python. These operations run several times per
batch, and the Hadoop client needs dozens of JVM calls for them and spawns a process for each file it creates.
"""

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import cached_property
from itertools import islice
from pathlib import Path

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Spark's readers skip files and folders whose names start with these prefixes.
HIDDEN_PREFIXES = ("_", ".")

_LINES_PER_CHUNK = 10_000


def validate_folder_name(name: str) -> None:
    """Raise `ValueError` if a batch or load name is not a single path segment or would be hidden from readers."""
    if not name or name.startswith(HIDDEN_PREFIXES) or "/" in name or ":" in name:
        raise ValueError(
            f"{name!r} cannot name a batch: it is empty, starts with _ or ., or contains / or :"
        )


@dataclass(frozen=True)
class Folder:
    """A path on HDFS, a mounted share or an object store."""

    spark: SparkSession
    path: str
    within: "Folder | None" = field(default=None, compare=False, repr=False)

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}", self)

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def exists(self) -> bool:
        if self._mounted:
            return os.path.exists(self._mounted)
        fs, path = self.hadoop
        return fs.exists(path)

    def names(self, hidden: bool = False) -> list[str]:
        """List the entry names in sorted order, excluding hidden entries by default."""
        if not self.exists():
            return []
        if self._is_mounted_folder():
            # Skip Hadoop's checksum files, as its own listings do.
            names = (
                name
                for name in os.listdir(self._mounted)
                if not (name[0] == "." and name.endswith(".crc"))
            )
        else:
            fs, path = self.hadoop
            # Concatenate the paths in the JVM so that a long listing reaches Python in one Py4J call.
            paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
                fs.listStatus(path)
            )
            joined_paths = (
                self._java("scala.Predef").genericWrapArray(paths).mkString("\0")
            )
            names = (
                child_path.rpartition("/")[2]
                for child_path in joined_paths.split("\0")
                if child_path
            )
        return sorted(
            name for name in names if hidden or not name.startswith(HIDDEN_PREFIXES)
        )

    def data_files(self) -> Iterator[tuple[str, int]]:
        """Recursively yield the relative path and size in bytes of each file visible to Spark's readers."""
        for name, size in self._visible_entries():
            if size is None:
                yield from (
                    (f"{name}/{relative_path}", size)
                    for relative_path, size in (self / name).data_files()
                )
            else:
                yield name, size

    def files(self) -> list[tuple[str, int, int]]:
        """Return sorted (name, size, mtime) tuples for this file, or for this folder's visible direct children."""
        fs, path = self.hadoop
        entries = (
            (status.getPath().getName(), status.getLen(), status.getModificationTime())
            for status in fs.listStatus(path)
        )
        return sorted(
            entry for entry in entries if not entry[0].startswith(HIDDEN_PREFIXES)
        )

    def touch(self) -> None:
        """Create an empty file at this path if none exists."""
        fs, path = self.hadoop
        fs.createNewFile(path)

    def write_lines(self, lines: Iterable[str]) -> None:
        """Write lines to a new text file at this path."""
        if self._mounted:
            self._mounted.parent.mkdir(parents=True, exist_ok=True)
            with self._mounted.open("xb") as file:
                file.writelines(f"{line}\n".encode() for line in lines)
            return
        fs, path = self.hadoop
        stream, lines = fs.create(path, False), iter(lines)
        try:
            while chunk := "".join(
                f"{line}\n" for line in islice(lines, _LINES_PER_CHUNK)
            ):
                stream.write(chunk.encode())
        finally:
            stream.close()

    def read_text(self) -> str:
        fs, path = self.hadoop
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def move_to(self, target: "Folder") -> None:
        """Move to `target` with a single rename. Raise `FileExistsError` rather than overwrite an existing target."""
        if target.exists():
            raise FileExistsError(target.path)
        if self._is_mounted_folder() and target._mounted:
            target._mounted.parent.mkdir(parents=True, exist_ok=True)
            self._mounted.rename(target._mounted)
            return
        fs, path = self.hadoop
        _, target_path = target.hadoop
        fs.mkdirs(target_path.getParent())
        if not fs.rename(path, target_path):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def first_bytes(self, limit: int) -> bytes:
        """Read up to `limit` bytes from this file or this folder's first non-empty file; empty if there is none."""
        fs, path = self.hadoop
        if not fs.exists(path):
            return b""
        if fs.getFileStatus(path).isDirectory():
            return next(
                filter(
                    None, ((self / name).first_bytes(limit) for name in self.names())
                ),
                b"",
            )
        stream = fs.open(path)
        try:
            return bytes(stream.readNBytes(limit))
        finally:
            stream.close()

    @property
    def location(self) -> str:
        """The fully qualified URI. A catalog would resolve a relative path against its warehouse directory."""
        fs, path = self.hadoop
        return fs.makeQualified(path).toString()

    @cached_property
    def hadoop(self) -> tuple[JavaObject, JavaObject]:
        """The JVM's `FileSystem` and `Path` objects for this folder."""
        path = self._java("org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    @cached_property
    def _mounted(self) -> Path | None:
        """The local path on a mounted file system, or None on any other. Only the top-level folder queries Hadoop."""
        if self.within is not None:
            relative_path = self.path.removeprefix(self.within.path.rstrip("/")).lstrip(
                "/"
            )
            return self.within._mounted and self.within._mounted / relative_path
        fs, path = self.hadoop
        uri = fs.makeQualified(path).toUri()
        return Path(uri.getPath()) if uri.getScheme() == "file" else None

    def _is_mounted_folder(self) -> bool:
        return self._mounted is not None and os.path.isdir(self._mounted)

    def _visible_entries(self) -> Iterator[tuple[str, int | None]]:
        """Yield the name and size in bytes of each visible direct child. The size is None for folders."""
        if self._is_mounted_folder():
            for entry in list(os.scandir(self._mounted)):
                if not entry.name.startswith(HIDDEN_PREFIXES):
                    yield entry.name, None if entry.is_dir() else entry.stat().st_size
            return
        fs, path = self.hadoop
        for entry in fs.listStatus(path):
            if not (name := entry.getPath().getName()).startswith(HIDDEN_PREFIXES):
                yield name, None if entry.isDirectory() else entry.getLen()

    def _java(self, class_name: str) -> JavaObject:
        return getattr(self.spark._jvm, class_name)

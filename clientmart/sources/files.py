"""Utilities for small control files on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import re
import threading
import uuid
from collections.abc import Iterable
from typing import Any

from pyspark.sql import SparkSession


def without_globbing(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


class ConcurrentWriteError(Exception):
    """Raised when another job commits first. No changes were applied, so the job is safe to retry."""


class Folder:
    """A folder on a Hadoop-compatible file system; it need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._to_path(str(path))
        self._file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._location = self._file_system.makeQualified(hadoop_path)
        self.path: str = self._location.toString()

    def contains(self, name: str) -> bool:
        """Return whether this folder contains a file or subfolder with the given name."""
        return self._file_system.exists(self._to_path(self._location, name))

    def find(self, pattern: str) -> list[str]:
        """Return the paths under this folder that match a glob pattern."""
        statuses = (
            self._file_system.globStatus(self._to_path(self._location, pattern)) or ()
        )
        return [status.getPath().toString() for status in statuses]

    def size(self) -> int:
        """Return the total size in bytes of all files in this folder and its subfolders."""
        exists = self._file_system.exists(self._location)
        return (
            self._file_system.getContentSummary(self._location).getLength()
            if exists
            else 0
        )

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._file_system.open(self._to_path(self._location, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _write_hidden(self, text: str) -> Any:
        temp_path = self._to_path(self._location, f"_{uuid.uuid4().hex}")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return temp_path

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small file. Raise ``ConcurrentWriteError`` if it already exists."""
        temp_path = self._write_hidden(text)
        if self.contains(name) or not self._file_system.rename(
            temp_path, self._to_path(self._location, name)
        ):
            raise ConcurrentWriteError(
                f"{self.path}/{name} was written by another job."
            )

    def set_text(self, name: str, text: str) -> None:
        """Overwrite a small file by renaming a temporary file, so that readers never see a partial write."""
        hadoop_fs = self._spark._jvm.org.apache.hadoop.fs
        gateway = self._spark.sparkContext._gateway
        rename_options = gateway.new_array(hadoop_fs.Options.Rename, 1)
        rename_options[0] = hadoop_fs.Options.Rename.OVERWRITE
        file_context = hadoop_fs.FileContext.getFileContext(
            self._location.toUri(), self._spark._jsc.hadoopConfiguration()
        )
        file_context.rename(
            self._write_hidden(text),
            self._to_path(self._location, name),
            rename_options,
        )

    def new_temporary_child(self, name: str) -> TemporaryFolder:
        """Create a subfolder that is deleted on application exit."""
        if self.contains(name):
            raise FileExistsError(f"{self.path}/{name}")
        child = TemporaryFolder(self._spark, f"{self.path}/{name}")
        self._file_system.mkdirs(child._location)
        self._file_system.deleteOnExit(child._location)
        return child


class TemporaryFolder(Folder):
    """A temporary folder owned by this application, and therefore the only kind of folder it may delete."""

    def remove(self) -> None:
        """Delete the folder immediately instead of on application exit."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)


class TemporaryFolderTracker:
    """Tracks temporary folders, retaining each only while a consumer references it or a path under it."""

    def __init__(self) -> None:
        self._folders: list[TemporaryFolder] = []
        self._used_by: dict[str, list[str]] = {}
        self._lock = threading.Lock()

    def keep_for(self, consumer: str, paths: Iterable[str]) -> None:
        """Register the paths that ``consumer`` references, replacing its previous references."""
        with self._lock:
            self._used_by[consumer] = [f"{path}/" for path in paths]

    def free_unused(self, new_folders: Iterable[TemporaryFolder] = ()) -> None:
        """Start tracking ``new_folders``, then delete all unreferenced folders."""
        with self._lock:
            referenced_paths = [
                path for paths in self._used_by.values() for path in paths
            ]
            folders, self._folders = [*self._folders, *new_folders], []
            for folder in folders:
                if any(path.startswith(f"{folder.path}/") for path in referenced_paths):
                    self._folders.append(folder)
                else:
                    folder.remove()


class Journal:
    """An append-only log stored as a folder of JSON entries, numbered consecutively from 1."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    @staticmethod
    def _file_name(number: int) -> str:
        return f"{number:012d}.json"

    def last_number(self) -> int:
        """Return the latest entry number, or 0 if empty. Uses exponential search because large listings are slow."""
        last, step = 0, 1
        while step:
            if self._folder.contains(self._file_name(last + step)):
                last, step = last + step, step * 2
            else:
                step //= 2
        return last

    def read(self, number: int) -> dict[str, Any]:
        """Read the entry with the given number."""
        return json.loads(self._folder.read_text(self._file_name(number)))

    def write(self, number: int, entry: dict[str, Any]) -> None:
        """Append an entry. Raise ``ConcurrentWriteError`` if the entry number already exists."""
        self._folder.create_text(self._file_name(number), json.dumps(entry))

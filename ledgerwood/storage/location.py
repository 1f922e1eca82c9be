"""File and directory operations on any file system accessible to Spark."""

import hashlib
import json
import re
import time
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import cached_property
from os import PathLike
from typing import Any
from urllib.parse import quote

from pyspark.sql import SparkSession

_MAX_NAME_LENGTH = 160
_FINISHED = "_FINISHED"


def folder_name(text: str) -> str:
    """Encode a string, such as a run ID, as a unique, non-hidden path segment."""
    name = (
        re.sub(r"\A[._]", lambda match: f"%{ord(match[0]):X}", quote(text, safe=""))
        or "%"
    )
    if len(name) > _MAX_NAME_LENGTH:
        return f"{name[:_MAX_NAME_LENGTH]}-{hashlib.sha256(name.encode()).hexdigest()[:32]}"
    return name


def java_array_to_strings(spark: SparkSession, array) -> list[str]:
    """Convert a Java array to strings in bulk, avoiding one Py4J call per element."""
    joined = getattr(spark._jvm, "scala.Predef").genericWrapArray(array).mkString("\0")
    return joined.split("\0") if joined else []


class Location:
    """A path with file system operations that Spark's readers and writers don't provide."""

    def __init__(self, spark: SparkSession, uri: "Path"):
        self.spark = spark
        self.uri = str(uri).rstrip("/")
        if not self.uri:
            raise ValueError("a location must not be empty")

    def __str__(self) -> str:
        return self.uri

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.uri}/{name}")

    @cached_property
    def _path(self):
        return self._java("org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _fs(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    @property
    def parent(self) -> "Location":
        """The parent directory."""
        return Location(
            self.spark, self._fs.makeQualified(self._path).getParent().toString()
        )

    @property
    def name(self) -> str:
        """The last segment of the path."""
        return self.uri.rpartition("/")[2]

    def absolute(self) -> "Location":
        """Return the fully qualified location, valid from any working directory."""
        return self.parent / self.name

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        """Return whether this path is a directory."""
        return self._fs.isDirectory(self._path)

    def holds(self, pattern: str) -> bool:
        """Return whether any entry in this directory matches a glob pattern."""
        return bool(self._fs.globStatus((self / pattern)._path))

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding those that Spark treats as hidden."""
        if not self.exists():
            return []
        names = (
            path.rpartition("/")[2]
            for path in self._paths(self._fs.listStatus(self._path))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def folders_with(self, file_name: str) -> list[str]:
        """Return the sorted names of subdirectories that contain `file_name`."""
        statuses = self._fs.globStatus((self / "*" / file_name)._path)
        return (
            sorted(path.split("/")[-2] for path in self._paths(statuses))
            if statuses
            else []
        )

    def _paths(self, statuses) -> list[str]:
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        return java_array_to_strings(self.spark, paths)

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        return self._fs.getContentSummary(self._path).getLength()

    def create(self) -> "Location":
        """Create this directory and any missing parents."""
        self._fs.mkdirs(self._path)
        return self

    def move_to(self, target: "Location") -> None:
        """Rename this path to `target`, which must not exist."""
        if target.exists():
            raise FileExistsError(target.uri)
        self._fs.mkdirs(self._fs.makeQualified(target._path).getParent())
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def copy_to(self, target: "Location") -> None:
        """Copy a small file or directory. Use Spark to copy datasets."""
        self._java("org.apache.hadoop.fs.FileUtil").copy(
            self._fs, self._path, target._fs, target._path, False, self._fs.getConf()
        )

    def read_bytes(self) -> bytes:
        """Read a small file into memory."""
        with closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readAllBytes())

    def write_bytes(self, content: bytes) -> None:
        """Atomically write a small new file."""
        with self.parent.temporary() as temp_file:
            with closing(self._fs.create(temp_file._path, False)) as stream:
                stream.write(content)
            temp_file.move_to(self)

    def read_json(self) -> Any:
        """Read and parse a small JSON file."""
        return json.loads(self.read_bytes())

    def write_json(self, content: Any) -> None:
        """Atomically write a small new file as single-line JSON."""
        self.write_bytes(json.dumps(content).encode())

    def is_unfinished(self) -> bool:
        """Return whether a directory move to or from this path started but did not complete."""
        return (
            self._claim.exists()
            and self.is_folder()
            and not (self / _FINISHED).exists()
        )

    def require_finished(self) -> "Location":
        """Return this location, or raise `FileNotFoundError` if the directory is incomplete."""
        if self.is_unfinished():
            raise FileNotFoundError(
                f"{self} is unfinished: run the job that writes it again"
            )
        return self

    def take_in(self, source_dir: "Location") -> None:
        """Commit a fully written directory by moving it to this path.

        Object stores move directories file by file, so a claim marker is written first and a
        completion marker last. This lets `is_unfinished` detect a partial move.
        """
        if not self._claim.exists():
            self._claim.write_bytes(b"")
        source_dir.move_to(self)
        if not (self / _FINISHED).exists():
            (self / _FINISHED).write_bytes(b"")

    def set_aside(self) -> None:
        """Move this directory into the sibling `_superseded` directory, which readers ignore."""
        backup_dir = self.parent / "_superseded" / str(time.time_ns())
        if (self / _FINISHED).exists():
            (self / _FINISHED).move_to(backup_dir / _FINISHED)
        self.move_to(backup_dir / self.name)

    @cached_property
    def _claim(self) -> "Location":
        return self.parent / "_claims" / self.name

    @contextmanager
    def drafted(self) -> Iterator["Location"]:
        """Yield a hidden staging path and commit it to this location if the block succeeds."""
        if self.is_unfinished():
            self.set_aside()
        if self.exists():
            raise FileExistsError(self.uri)
        with self.parent.temporary() as temp_dir:
            yield temp_dir / "draft"
            self.take_in(temp_dir / "draft")

    @contextmanager
    def temporary(self) -> Iterator["Location"]:
        """Yield a unique hidden path in this directory and delete it on exit."""
        temp_path = self / f"_temporary-{uuid.uuid4().hex}"
        try:
            yield temp_path
        finally:
            self._fs.delete(temp_path._path, True)

    def until_exit(self, prefix: str) -> "Location":
        """Create a unique subdirectory that is deleted when the Spark application exits."""
        temp_dir = (self / f"{prefix}-{uuid.uuid4().hex}").create()
        self._fs.deleteOnExit(temp_dir._path)
        return temp_dir


Path = str | PathLike | Location

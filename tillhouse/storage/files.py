"""Helpers for small metadata files on any file system that Spark is configured for."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession


class HadoopPath:
    """A file or directory, accessed through the Hadoop FileSystem API with Spark's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        jvm_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(jvm_path)

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self._spark, f"{self}/{name}")

    def __str__(self) -> str:
        return self._path.toString()

    @property
    def parent(self) -> HadoopPath:
        return HadoopPath(self._spark, self._path.getParent().toString())

    @property
    def name(self) -> str:
        return self._path.getName()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def matches(self) -> list[str]:
        """Expand this path as a glob pattern and return the matching paths."""
        return [
            status.getPath().toString()
            for status in self._fs.globStatus(self._path) or ()
        ]

    def last_match(self) -> HadoopPath | None:
        """Return the last glob match by name, without fetching the others from the JVM."""
        statuses = self._fs.globStatus(self._path)
        return (
            HadoopPath(self._spark, statuses[-1].getPath().toString())
            if statuses
            else None
        )

    def holds_data(self) -> bool:
        """Return whether this path, as a glob pattern, matches a directory or a non-empty file."""
        statuses = self._fs.globStatus(self._path) or ()
        return any(status.isDirectory() or status.getLen() > 0 for status in statuses)

    def overlooked_files(self) -> Iterator[tuple[str, int]]:
        """Yield the path and size of each file at or under this glob pattern that Spark ignores.

        Spark skips empty files and names that start with an underscore. Dotfiles, hidden
        subdirectories and ``_SUCCESS`` markers are not data, so they are not reported.
        """
        stack = [iter(self._fs.globStatus(self._path) or ())]
        while stack:
            status = next(stack[-1], None)
            if status is None:
                stack.pop()
                continue
            path = status.getPath().toString()
            name = path.rpartition("/")[2]
            if status.isDirectory():
                if len(stack) == 1 or name[:1] not in "._":
                    stack.append(iter(self._fs.listStatus(status.getPath())))
            elif not name.startswith((".", "_SUCCESS")) and (
                name[0] == "_" or not status.getLen()
            ):
                yield path, status.getLen()

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        statuses = self._fs.listStatus(self._path) if self.exists() else ()
        return sorted(status.getPath().getName() for status in statuses)

    def read_json(self) -> Any:
        stream = self._fs.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, value: Any) -> None:
        """Atomically create this file with ``value`` as a single line of JSON."""
        temp_path = self.parent / f".{uuid.uuid4().hex}"
        stream = self._fs.create(temp_path._path, False)
        try:
            stream.write(bytearray(json.dumps(value, default=str) + "\n", "utf-8"))
        finally:
            stream.close()
        temp_path.move_to(self)

    def write_joined(
        self, header: str, part_files: Iterable[HadoopPath], footer: str
    ) -> None:
        """Create this file by concatenating ``header``, streamed ``part_files`` and ``footer``.

        Each part file must start with a one-byte separator. The first separator is dropped.
        """
        stream = self._fs.create(self._path, False)
        bytes_to_skip = 1
        try:
            stream.write(bytearray(header, "utf-8"))
            for part_file in part_files:
                with closing(self._fs.open(part_file._path)) as source:
                    bytes_to_skip -= len(source.readNBytes(bytes_to_skip))
                    source.transferTo(stream)
            stream.write(bytearray(footer, "utf-8"))
        finally:
            stream.close()

    def move_to(self, target: HadoopPath) -> None:
        """Rename this file or directory. The target must not exist, but its parent must."""
        if target.exists():
            raise FileExistsError(f"{target} exists already; is there a second writer?")
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")


class TempDirectory(HadoopPath):
    """A uniquely named temporary directory. It is not shared, so it is safe to delete."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, f"{parent}/{label}-{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._fs.delete(self._path, True)

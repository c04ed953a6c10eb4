"""File utilities for any file system that Spark supports."""

import json
import os
from bisect import bisect_left
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for a path: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self, path: str) -> str:
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def names_in(self, directory: str) -> list[str]:
        statuses = (
            self._system.listStatus(self._path(directory))
            if self.exists(directory)
            else []
        )
        return [status.getPath().getName() for status in statuses]

    def move_once(self, staging_path: str, path: str) -> None:
        """Rename ``staging_path`` to ``path``, unless a concurrent job does so first."""
        self._system.mkdirs(self._path(path).getParent())
        try:
            self._system.rename(self._path(staging_path), self._path(path))
        except Py4JJavaError:
            if self.exists(staging_path):
                raise
        if not self.exists(path):
            raise OSError(f"could not move {staging_path} to {path}")

    def create_whole(self, path: str, staging_path: str, text: str) -> bool:
        """Atomically create a file via ``staging_path``. Return False if it already exists."""
        self.write_text(staging_path, text)
        source = self._path(staging_path)
        target = self._path(path)
        self._system.mkdirs(target.getParent())
        if self._system.getUri().getScheme() != "file":
            return not self.exists(path) and self._system.rename(source, target)
        # A local rename would overwrite a concurrently created file, whereas a hard link fails.
        try:
            os.link(source.toUri().getPath(), target.toUri().getPath())
        except FileExistsError:
            return False
        return True


class SequentialJsonLog:
    """Append-only log of small JSON files, numbered consecutively from 1. Each has one writer."""

    def __init__(self, spark: SparkSession, log_dir: str):
        self._files = HadoopFileSystem(spark, log_dir)
        self._folder = log_dir

    def last(self) -> int:
        """Return the latest entry number, or 0. Binary search avoids a long directory listing."""
        return bisect_left(
            range(1, 2**31), True, key=lambda n: not self._files.exists(self._at(n))
        )

    def read(self, number: int) -> object:
        return json.loads(self._files.read_text(self._at(number)))

    def create(self, number: int, content: object) -> bool:
        """Write the next entry. Return False if another writer has already used that number."""
        staging_path = f"{self._folder}/_drafts/{uuid4().hex}"
        return self._files.create_whole(
            self._at(number), staging_path, json.dumps(content)
        )

    def _at(self, number: int) -> str:
        return f"{self._folder}/{number:010d}.json"

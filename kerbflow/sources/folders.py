"""JSON metadata files, directory listings and moves on the file system Spark is configured for."""

from __future__ import annotations

import json
import posixpath
import uuid
from typing import Any

from pyspark.sql import SparkSession

# New files stay under STAGING until fully written, and the files they replace are archived under RETIRED.
STAGING, RETIRED = "_staging", "_retired"

# Marks a folder as written by one of this library's jobs, and therefore safe to overwrite.
OWNER_MARKER_FILE = "_kerbflow.json"


class Folder:
    """A folder on a Hadoop file system. Path arguments are relative to its root."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = str(root).rstrip("/")
        self._to_path = spark.sparkContext._gateway.jvm.org.apache.hadoop.fs.Path
        self._files = self._to_path(self.root).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        return self._files.exists(self._resolve(name))

    def make(self, name: str) -> str:
        """Create a subfolder and return its path."""
        self._files.mkdirs(self._resolve(name))
        return self.path(name)

    def children(self, name: str) -> list[str]:
        """Return the sorted non-hidden entries of a subfolder, or an empty list if it does not exist."""
        statuses = (
            self._files.listStatus(self._resolve(name)) if self.exists(name) else []
        )
        names = (status.getPath().getName() for status in statuses)
        return sorted(child for child in names if not child.startswith("."))

    def data_files(self, name: str) -> list[str]:
        """List the data files of a Spark-written table in a subfolder, relative to that subfolder."""
        entries = [child for child in self.children(name) if not child.startswith("_")]
        partition_files = (
            f"{child}/{file}"
            for child in entries
            if "=" in child
            for file in self.data_files(f"{name}/{child}")
        )
        return [*(child for child in entries if "=" not in child), *partition_files]

    def read_note(self, name: str) -> dict[str, Any] | None:
        if not self.exists(name):
            return None
        stream = self._files.open(self._resolve(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_note(self, name: str, payload: dict[str, Any]) -> None:
        """Atomically write a new JSON metadata file by renaming a temporary file.

        Existing files are never overwritten, as that cannot be atomic on file systems with sidecar checksum files.
        """
        if self.exists(name):
            raise FileExistsError(self.path(name))
        temp_path = posixpath.join(posixpath.dirname(name), f".{uuid.uuid4().hex}")
        stream = self._files.create(self._resolve(temp_path))
        try:
            stream.write(json.dumps(payload, indent=2).encode())
        finally:
            stream.close()
        self.move_into(temp_path, name)

    def move_into(self, source: str, target: str) -> None:
        """Recursively move `source` into `target` without overwriting. A retry moves any remaining files."""
        if not self.exists(source):
            return
        if not self.exists(target):
            self._files.mkdirs(self._resolve(target).getParent())
            if not self._files.rename(self._resolve(source), self._resolve(target)):
                raise OSError(
                    f"could not move {self.path(source)} to {self.path(target)}"
                )
        elif self._files.getFileStatus(self._resolve(target)).isDirectory():
            for child in self.children(source):
                self.move_into(f"{source}/{child}", f"{target}/{child}")

    def _resolve(self, name: str):
        return self._to_path(self.path(name))


class ManagedFolder:
    """A randomly named subfolder of `base_dir`. These are the only paths this library deletes."""

    def __init__(self, parent: Folder, base_dir: str):
        self._parent = parent
        self.name = f"{base_dir}/{uuid.uuid4().hex}"

    def discard(self) -> None:
        self._parent._files.delete(self._parent._resolve(self.name), True)

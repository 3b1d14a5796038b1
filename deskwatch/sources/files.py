"""Path utilities for any Hadoop-compatible file system."""

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Self
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Location:
    """A file or folder path, with file system operations that Spark's readers and writers lack."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Location({self.path!r})"

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def pattern(self) -> str:
        """The path with glob characters escaped, so that Spark's readers treat it literally."""
        return re.sub(r"([\\*?\[\]{}])", r"\\\1", self.path)

    @property
    def address(self) -> str:
        """The fully qualified path, including the file system scheme."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toString()

    @property
    def parent(self) -> "Location":
        file_system, path = self._resolve()
        return Location(
            self.spark, file_system.makeQualified(path).getParent().toString()
        )

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(f"{self.path}/")
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def create(self) -> Self:
        """Create this folder and its parents if they do not exist."""
        file_system, path = self._resolve()
        if not file_system.mkdirs(path):
            raise OSError(f"cannot create {self.path}")
        return self

    def names(self) -> list[str]:
        """Return this folder's sorted entry names, excluding those Spark treats as hidden."""
        return sorted(self._entries())

    def versions(self) -> dict[str, str]:
        """Return the size and modification time of each entry listed by ``names``."""
        entries = sorted(self._entries().items())
        return {
            name: f"{status.getLen()}@{status.getModificationTime()}"
            for name, status in entries
        }

    def _entries(self) -> dict[str, JavaObject]:
        file_system, path = self._resolve()
        statuses = file_system.listStatus(path) if file_system.exists(path) else []
        entries = ((status.getPath().getName(), status) for status in statuses)
        return {
            name: status for name, status in entries if not name.startswith(("_", "."))
        }

    def move_to(self, target: "Location") -> None:
        """Rename to ``target``. The target must not exist, but its parent must."""
        file_system, path = self._resolve()
        _, target_path = target._resolve()
        if file_system.exists(target_path) or not file_system.rename(path, target_path):
            raise OSError(f"cannot move {self.path} to {target.path}")

    @contextmanager
    def staging(self) -> Iterator["Location"]:
        """Yield a unique hidden path in this folder. Anything left there is deleted on exit."""
        temp_dir = TemporaryFolder(self / "_staging", "change")
        try:
            yield temp_dir / uuid4().hex
        finally:
            temp_dir.discard()

    def retire(self) -> None:
        """Archive this path, if it exists, under the hidden ``_superseded`` folder."""
        if self.exists():
            self.move_to(
                (self.parent / "_superseded" / uuid4().hex).create() / self.name
            )

    def supersede(self, target: "Location") -> None:
        """Archive ``target`` and replace it with this path."""
        target.retire()
        self.move_to(target)

    def publish(self, write_fn: Callable[[str], None]) -> None:
        """Call ``write_fn`` with a hidden staging path, then rename that path to this folder."""
        with self.parent.staging() as staging_dir:
            write_fn(staging_dir.path)
            staging_dir.supersede(self)


class TemporaryFolder(Location):
    """A uniquely named folder under ``parent`` that is deleted when the application exits.

    Temporary folders are the only paths that the library ever deletes.
    """

    def __init__(self, parent: Location, prefix: str):
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid4().hex}")
        file_system, path = self.create()._resolve()
        file_system.deleteOnExit(path)

    def discard(self) -> None:
        """Delete the folder immediately."""
        file_system, path = self._resolve()
        file_system.delete(path, True)
        file_system.cancelDeleteOnExit(path)

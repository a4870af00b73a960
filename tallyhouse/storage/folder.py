"""Folder operations for any Hadoop file system that supports atomic renames."""

import json
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A file system path and the Spark session used to access it."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def create(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)

    def children(self) -> list[str]:
        """Return the sorted entry names visible to Spark readers, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._file_system.listStatus(self._hadoop_path)
        )
        return sorted(name for name in names if not _is_hidden(name))

    def numbered(self, key: str) -> list[int]:
        """Return the numbers of the entries named `<key>=<number>`, in ascending order."""
        prefix = f"{key}="
        return sorted(
            int(name.removeprefix(prefix))
            for name in self.children()
            if name.startswith(prefix)
        )

    def write_note(self, name: str, content: object) -> None:
        """Atomically write a small JSON file, unless it already exists."""
        if not (self / name).exists():
            with self.publishing(name) as staging, closing(
                self._file_system.create(staging._hadoop_path)
            ) as stream:
                stream.write(json.dumps(content).encode())

    def read_note(self, name: str):
        """Read a small JSON file, or return None if it does not exist."""
        if not (self / name).exists():
            return None
        with closing(self._file_system.open((self / name)._hadoop_path)) as stream:
            return json.loads(stream.readAllBytes())

    def move_to(self, target: "Folder") -> None:
        """Rename the folder to `target`, which must not exist."""
        self._file_system.mkdirs(target._hadoop_path.getParent())
        if target.exists() or not self._file_system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise OSError(
                f"could not publish {target.path}; is another process writing the same table?"
            )

    def copy_to(self, target: "Folder") -> None:
        """Copy a small file within the same file system."""
        fs = self._file_system
        file_util = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil")
        file_util.copy(
            fs, self._hadoop_path, fs, target._hadoop_path, False, False, fs.getConf()
        )

    def date_like(self, other: "Folder") -> None:
        """Set this path's modification time to that of `other`."""
        mtime = other._file_system.getFileStatus(
            other._hadoop_path
        ).getModificationTime()
        self._file_system.setTimes(self._hadoop_path, mtime, -1)

    @contextmanager
    def temporary(self, prefix: str = "_draft") -> Iterator["Folder"]:
        """Yield a uniquely named temporary subfolder and delete it on exit if it still exists.

        This is the only place where the library deletes anything.
        """
        folder = self / f"{prefix}-{uuid.uuid4().hex}"
        try:
            yield folder
        finally:
            self._file_system.delete(folder._hadoop_path, True)

    @contextmanager
    def publishing(self, name: str) -> Iterator["Folder"]:
        """Yield a hidden staging path, then atomically rename it to `name` so readers never see a partial write."""
        with self.temporary() as staging:
            yield staging
            staging.move_to(self / name)

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())


def _is_hidden(name: str) -> bool:
    return name.startswith(".") or (name.startswith("_") and "=" not in name)

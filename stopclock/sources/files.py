"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

import time
from datetime import timedelta
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or a local disk. Entry names are relative to the folder."""

    def __init__(self, spark: SparkSession, uri: str):
        self.uri = uri.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path().getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _path(self, name: str = ""):
        return self._hadoop_path(f"{self.uri}/{name}")

    def _matching(self, pattern: str):
        return self._files.globStatus(self._path(pattern)) or []

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        depth = pattern.count("/") + 1
        return [
            "/".join(entry.getPath().toString().split("/")[-depth:])
            for entry in self._matching(pattern)
        ]

    def exists(self, name: str) -> bool:
        return self._files.exists(self._path(name))

    def sizes(self, pattern: str) -> list[int]:
        """Return the size in bytes of each file that matches a glob pattern."""
        return [entry.getLen() for entry in self._matching(pattern)]

    def size(self, pattern: str) -> int:
        return sum(self.sizes(pattern))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raises FileExistsError if it already exists."""
        temp_path = self._path(f"_draft-{uuid4().hex}")
        target_path = self._path(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            self._files.delete(temp_path, False)
            raise FileExistsError(f"{self.uri}/{name}")

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry, creating parent folders as needed. Never overwrites an existing entry."""
        target_path = self._path(new_name)
        self._files.mkdirs(target_path.getParent())
        if self._files.exists(target_path) or not self._files.rename(
            self._path(name), target_path
        ):
            raise OSError(f"Could not move {name} to {new_name} in {self.uri}.")

    def remove(self, name: str) -> None:
        """Delete an entry recursively. Use only for uniquely named entries that the caller created in this run."""
        if not name:
            raise ValueError("A folder never removes itself.")
        self._files.delete(self._path(name), True)

    def create_temporary_folder(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        name = f"{prefix}-{uuid4().hex}"
        self._files.mkdirs(self._path(name))
        self._files.deleteOnExit(self._path(name))
        return f"{self.uri}/{name}"


class OwnedFileRegistry:
    """Tracks the uniquely named files and folders that this run wrote to tables. The run may delete only these."""

    def __init__(self) -> None:
        self._in_use: set[str] = set()
        self._retired_at: dict[str, float] = {}

    def add(self, path: str) -> None:
        self._in_use.add(path)

    def retire(self, path: str, moved_to: str | None = None) -> None:
        """Mark a path as no longer referenced by any table. Paths from other runs are left for the user to clean up."""
        if path in self._in_use:
            self._in_use.remove(path)
            self._retired_at[moved_to or path] = time.time()

    def free(self, spark: SparkSession, root: str, grace_period: timedelta) -> None:
        """Delete the paths under `root` that have been retired for at least `grace_period`."""
        cutoff = time.time() - grace_period.total_seconds()
        for path, retired_at in list(self._retired_at.items()):
            if retired_at <= cutoff and path.startswith(root.rstrip("/") + "/"):
                parent, _, name = path.rpartition("/")
                Folder(spark, parent).remove(name)
                self._retired_at.pop(path, None)

    def forget(self) -> None:
        """Reset the registry for a new run, which owns none of the previously written paths."""
        self._in_use.clear()
        self._retired_at.clear()


OWNED_FILES = OwnedFileRegistry()

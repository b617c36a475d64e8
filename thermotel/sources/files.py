"""Directory listing and marker file utilities, built on the same Hadoop FileSystem API that Spark uses."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A directory on cluster storage, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = self._java_class("org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def path_of(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self) -> bool:
        return self._fs.exists(self._hadoop_path(self.path))

    def has(self, name: str) -> bool:
        return self._fs.exists(self._hadoop_path(self.path_of(name)))

    def glob(self, *patterns: str) -> list[str]:
        """Return sorted paths matching any pattern, relative to this directory. Patterns must have the same depth."""
        if not patterns:
            return []
        pattern = patterns[0] if len(patterns) == 1 else "{" + ",".join(patterns) + "}"
        statuses = self._fs.globStatus(self._hadoop_path(self.path_of(pattern)))
        if statuses is None:
            return []
        # Fetch the listing as a single string to avoid a JVM round trip per path.
        paths = self._java_class("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = (
            self._java_class("scala.collection.immutable.ArraySeq")
            .unsafeWrapArray(paths)
            .mkString("\n")
        )
        depth = patterns[0].count("/") + 1
        return sorted(
            "/".join(path.split("/")[-depth:]) for path in listing.splitlines()
        )

    def touch(self, name: str) -> None:
        self._fs.create(self._hadoop_path(self.path_of(name)), True).close()

    def write_json(self, name: str, content: Any) -> None:
        """Create a JSON file atomically by writing to a temporary file and renaming it."""
        target_path = self._hadoop_path(self.path_of(name))
        temp_path = self._hadoop_path(
            target_path.getParent(), f".draft-{uuid.uuid4().hex}"
        )
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        if not self._fs.rename(temp_path, target_path):
            raise OSError(f"could not create {self.path_of(name)}")

    def read_json(self, name: str) -> Any:
        stream = self._fs.open(self._hadoop_path(self.path_of(name)))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def temporary(self, prefix: str) -> "TemporaryFolder":
        return TemporaryFolder(self, prefix)

    def _java_class(self, name: str) -> Any:
        return getattr(self.spark._jvm, name)


class TemporaryFolder(Folder):
    """A temporary directory created with a random name. These are the only directories this library can delete."""

    def __init__(self, parent: Folder, prefix: str):
        super().__init__(parent.spark, parent.path_of(f"{prefix}-{uuid.uuid4().hex}"))
        self._fs.mkdirs(self._hadoop_path(self.path))

    def remove(self) -> None:
        self._fs.delete(self._hadoop_path(self.path), True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._hadoop_path(self.path))


def require_paths_absent(spark: SparkSession, *paths: str) -> None:
    """Fail fast with ``FileExistsError`` if any of a job's output paths already exists."""
    for path in paths:
        if Folder(spark, path).exists():
            raise FileExistsError(f"{path} exists already")

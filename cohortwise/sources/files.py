"""Storage for small files, such as commit markers and saved statistics, on any Hadoop-compatible file system."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class JsonDirectory:
    """A directory of JSON documents, each written atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_of = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._path = self._path_of(str(path))
        self._files = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        statuses = self._files.listStatus(self._path) if self.exists() else []
        names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in names if not name.startswith((".", "_")))

    def read(self, name: str) -> Any:
        stream = self._files.open(self._path_of(self._path, name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def add(self, name: str, document: Any) -> None:
        """Write a new document to a hidden temporary file, then rename it into place."""
        temp_path = self._path_of(self._path, f".{name}.{uuid.uuid4().hex}")
        stream = self._files.create(temp_path)
        try:
            stream.write(json.dumps(document).encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._path_of(self._path, name)):
            raise OSError(
                f"Could not add {name} to {self._path}; is another writer running?"
            )


class VersionedDocumentStore:
    """An append-only store of JSON documents keyed by version number."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = JsonDirectory(spark, path)

    def numbers(self) -> list[int]:
        return sorted(int(name.removesuffix(".json")) for name in self._folder.names())

    def read(self, version: int) -> Any:
        return self._folder.read(f"{version}.json")

    def add(self, version: int, document: Any) -> None:
        self._folder.add(f"{version}.json", document)

"""Read and write small metadata files on any Spark-supported file system: local, HDFS or an object store."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory accessed through the session's Hadoop configuration. Files are never overwritten or deleted."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._locate("").getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, name: str = "") -> bool:
        """Return whether the directory, or the named entry in it, exists."""
        return self._fs.exists(self._locate(name))

    def names(self, subdir: str = "") -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists(subdir):
            return []
        entries = self._fs.listStatus(self._locate(subdir))
        return sorted(entry.getPath().getName() for entry in entries)

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching a glob pattern, without fetching the other names."""
        sorted_matches = self._fs.globStatus(self._locate(pattern))
        return sorted_matches[-1].getPath().getName() if sorted_matches else None

    def qualified(self, name: str = "") -> str:
        """Return the fully qualified path of the directory or the named entry."""
        return self._fs.makeQualified(self._locate(name)).toString()

    def size(self) -> int:
        """Return the total size in bytes of all files at or below the path, or 0 if it does not exist."""
        return (
            self._fs.getContentSummary(self._locate("")).getLength()
            if self.exists()
            else 0
        )

    def read_json(self, name: str) -> Any:
        """Read and parse a JSON file."""
        stream = self._fs.open(self._locate(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, name: str, content: Any) -> None:
        """Create a new JSON file atomically by writing a temporary file and renaming it."""
        temp_path = self._locate(f"_draft-{uuid.uuid4().hex}")
        target_path = self._locate(name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(json.dumps(content, default=str, ensure_ascii=False).encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.path}/{name} was created by another writer")

    def _locate(self, name: str) -> Any:
        return self._hadoop_path(f"{self.path}/{name}")

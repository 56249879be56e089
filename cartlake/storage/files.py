"""Hadoop file system helpers for the small metadata files stored alongside the data."""

import json
import uuid

from pyspark.sql import SparkSession

# IDs make up most of the stored bytes, and Spark's default codec, Snappy, does not compress them.
PARQUET_CODEC = "zstd"


class Folder:
    """A local, HDFS or object store folder, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str, parent: "Folder | None" = None):
        self.spark = spark
        self.path = str(path).rstrip("/")
        if parent:
            self._path_class = parent._path_class
            self._fs = parent._fs
        else:
            self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
            self._fs = self._path_class(self.path).getFileSystem(
                spark._jsc.hadoopConfiguration()
            )

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}", parent=self)

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    @property
    def uri(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._fs.makeQualified(self._entry()).toString()

    def _entry(self, name: str = ""):
        return self._path_class(f"{self.path}/{name}")

    def exists(self, name: str = "") -> bool:
        """Return whether the folder, or its child `name`, exists."""
        return self._fs.exists(self._entry(name))

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._fs.mkdirs(self._entry())

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        paths = self._paths(self._fs.listStatus(self._entry()))
        return sorted(path.rpartition("/")[2] for path in paths)

    def glob(self, pattern: str) -> list[str]:
        """Return the full paths of entries under this folder that match a glob pattern."""
        statuses = self._fs.globStatus(self._entry(pattern))
        return self._paths(statuses) if statuses else []

    def _paths(self, statuses) -> list[str]:
        # Concatenate paths in the JVM: a Py4J call per entry is much slower for large listings.
        jvm = self.spark._jvm
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        return (
            getattr(jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\n")
            .splitlines()
        )

    def read_json(self, name: str) -> dict:
        stream = self._fs.open(self._entry(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, name: str, record: dict, indent: int | None = None) -> None:
        """Atomically create a JSON file. Raise `FileExistsError` if it already exists."""
        temp_path = self._entry(f".draft-{uuid.uuid4().hex}")
        target_path = self._entry(name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(
                bytearray(
                    json.dumps(record, default=str, indent=indent) + "\n", "utf-8"
                )
            )
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            self._fs.delete(temp_path, False)
            raise FileExistsError(f"{self.path}/{name} was written by another run")

    def new_child(self, prefix: str) -> "OwnFolder":
        """Return a uniquely named subfolder, which is not created until the first write."""
        return OwnFolder(
            self.spark, f"{self.path}/{prefix}-{uuid.uuid4().hex[:12]}", parent=self
        )


class OwnFolder(Folder):
    """A uniquely named folder owned by this run. The library never deletes any other folder."""

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def remove(self) -> None:
        self._fs.delete(self._entry(), True)

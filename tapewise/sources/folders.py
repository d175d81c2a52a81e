"""Folder operations on any Hadoop-compatible file system."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


class Folder:
    """A minimal Hadoop FileSystem wrapper for publishing completed Spark output."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.location = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self.file_system = self.location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self.file_system.exists(self.location)

    def create(self) -> "Folder":
        self.file_system.mkdirs(self.location)
        return self

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        entries = self.file_system.listStatus(self.location) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def note(self, name: str, default_factory: Callable[[], object]) -> str:
        """Return a short metadata value, computed on first access and persisted for the lifetime of the folder."""
        marker_folder = self / f"_{name}"
        if not marker_folder.names():
            (marker_folder / str(default_factory())).create()
        return marker_folder.names()[0]

    def identity(self) -> str:
        """Return the folder's persistent random ID, which is independent of the path used to access it."""
        return self.note("identity", lambda: uuid.uuid4().hex)

    def publish_as(self, target: "Folder") -> None:
        """Publish the folder by renaming it to ``target``, so that readers never see partial output."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self.file_system.rename(self.location, target.location):
            raise OSError(f"could not publish {self.path} as {target.path}")

"""Directory operations on any Hadoop-compatible file system (HDFS, object stores, local disk)."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the session's Hadoop configuration. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def _locate(self, name: str = "."):
        sc = self.spark.sparkContext
        path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(f"{self.path}/{name}")
        return path.getFileSystem(sc._jsc.hadoopConfiguration()), path

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries, excluding hidden ones."""
        file_system, path = self._locate()
        if not file_system.exists(path):
            return []
        names = (entry.getPath().getName() for entry in file_system.listStatus(path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        file_system, path = self._locate(name)
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small UTF-8 file via a temporary file and rename, so partial writes are never visible."""
        file_system, temp_path = self._locate(f"_{name}.{uuid.uuid4().hex}")
        stream = file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not file_system.rename(temp_path, self._locate(name)[1]):
            raise OSError(f"could not create {self.path}/{name}")


class ScratchFolder(Folder):
    """A uniquely named temporary directory under ``parent``, deleted on application exit unless removed earlier."""

    def __init__(self, parent: Folder):
        super().__init__(parent.spark, f"{parent.path}/scratch-{uuid.uuid4().hex}")
        file_system, path = self._locate()
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        file_system, path = self._locate()
        file_system.delete(path, True)
        file_system.cancelDeleteOnExit(path)

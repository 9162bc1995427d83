"""Folder access through the Hadoop FileSystem API, supporting any location Spark can read."""

from pyspark.sql import SparkSession


class Folder:
    """A folder on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self.location = str(location).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.location)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self._spark, f"{self.location}/{name}")

    def absolute(self) -> str:
        """Return the fully qualified path, including its scheme and independent of the working directory."""
        return self._file_system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def shares_store_with(self, other: "Folder") -> bool:
        return self._file_system.getUri().equals(other._file_system.getUri())

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._path)
        )

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry in the folder; ``new_name`` must not already exist."""
        if not self._file_system.rename((self / name)._path, (self / new_name)._path):
            raise OSError(f"can't rename {self.location}/{name} to {new_name}")

    def size(self) -> int:
        """Return the total size of all files in the folder, in bytes."""
        return self._file_system.getContentSummary(self._path).getLength()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._file_system.create((self / name)._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        stream = self._file_system.open((self / name)._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


class ManagedFolder(Folder):
    """A folder created by this application. The library can only delete managed folders."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location)
        if self.exists():
            raise FileExistsError(self.location)
        self._file_system.mkdirs(self._path)

    def remove(self) -> None:
        self._file_system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._file_system.deleteOnExit(self._path)

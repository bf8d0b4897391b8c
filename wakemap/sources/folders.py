"""Directory listing and small-file I/O on any file system in the session's Hadoop configuration."""

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A Hadoop directory that may not exist yet. Its methods never delete or overwrite files."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark.sparkContext._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(str(path))
        self._system = hadoop_path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self._path = self._system.makeQualified(hadoop_path)

    @property
    def uri(self) -> str:
        """The fully qualified path, including the scheme."""
        return self._path.toString()

    def create(self) -> None:
        """Create the directory, raising ``FileExistsError`` if it already exists."""
        if self.exists():
            raise FileExistsError(self.uri)
        self._system.mkdirs(self._path)

    def exists(self, name: str | None = None) -> bool:
        """Return whether the directory, or the named entry under it, exists."""
        return self._system.exists(
            self._new_path(self._path, name) if name else self._path
        )

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )

    def read_text(self, name: str) -> str:
        """Read a small text file into memory."""
        stream = self._system.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, content: str) -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        temp_path = self._new_path(self._path, f"{name}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content.encode())
        finally:
            stream.close()
        if not self._system.rename(temp_path, self._new_path(self._path, name)):
            raise OSError(f"could not create {self.uri}/{name}")

    def move(self, name: str, new_name: str) -> None:
        """Move an entry to another path under this directory. The target must not exist."""
        target_path = self._new_path(self._path, new_name)
        self._system.mkdirs(target_path.getParent())
        if self._system.exists(target_path) or not self._system.rename(
            self._new_path(self._path, name), target_path
        ):
            raise OSError(f"could not move {name} to {self.uri}/{new_name}")


class ManagedParquetFolders:
    """Writes Parquet tables to new directories and can delete only the directories it created."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._made: set[str] = set()

    def write(self, df: DataFrame, path: str, **options: object) -> None:
        """Write a Parquet table to ``path``, which must not exist."""
        df.write.options(**options).mode("errorifexists").parquet(path)
        self._made.add(path)

    def remove(self, *paths: str) -> None:
        """Delete the given ``paths``, skipping any that were not created by :meth:`write`."""
        for path in self._made.intersection(paths):
            folder = Folder(self._spark, path)
            folder._system.delete(folder._path, True)
            self._made.remove(path)

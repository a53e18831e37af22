"""Basic file operations for any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


class Location:
    """A file or folder path, resolved using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, uri: str):
        sc = spark.sparkContext
        self._path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(uri)
        self._files = self._path.getFileSystem(sc._jsc.hadoopConfiguration())

    def absolute(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._path)

    def children(self, prefix: str = "") -> list[str]:
        """Return sorted child names starting with ``prefix``; empty if the folder is missing."""
        statuses = self._files.listStatus(self._path) if self.exists() else ()
        names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in names if name.startswith(prefix))

    def make_folder(self) -> None:
        """Create the folder and its parents, if they are missing."""
        self._files.mkdirs(self._path)

    def create(self, content: str | bytes) -> None:
        """Write a new file, failing if it already exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()

    def text(self) -> str:
        """Read a small file into a string."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def remove(self) -> None:
        """Delete the folder recursively. Use only on folders created by this run."""
        self._files.delete(self._path, True)

    def remove_on_exit(self) -> None:
        """Delete the folder on application exit. Use only on folders created by this run."""
        self._files.deleteOnExit(self._path)

"""File operations missing from the DataFrame API, for any file system Spark is configured to use."""

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``. It creates and reads files but never deletes them."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._fs.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def is_file(self, path: str) -> bool:
        """Return whether the path exists and is a file."""
        return self._fs.isFile(self._path(path))

    def names(self, directory: str) -> list[str]:
        """List the entry names in a directory, or return an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._fs.listStatus(self._path(directory))
        )
        # Join the paths in the JVM to avoid one Py4J call per entry.
        listing = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
        return [path.rpartition("/")[2] for path in listing.splitlines()]

    def write_text(self, path: str, text: str) -> None:
        """Write UTF-8 text using :meth:`write_bytes`."""
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Atomically create a small file. The path must not already exist."""
        staging_path = f"{path}.draft"
        stream = self._fs.create(self._path(staging_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.reveal(staging_path, path)

    def reveal(self, staging_path: str, path: str) -> None:
        """Rename a fully written file or directory to its final path, which must not already exist."""
        if not self._fs.rename(self._path(staging_path), self._path(path)):
            raise OSError(f"could not create {path}")

    def read_text(self, path: str) -> str:
        """Read a small file as UTF-8 text."""
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

"""File system operations that PySpark does not expose."""

from contextlib import closing

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``path``, using the session's configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._files.exists(self._path(path))

    def names_in(self, directory: str) -> list[str]:
        """List the entry names in a directory, or return an empty list if it does not exist."""
        statuses = (
            self._files.listStatus(self._path(directory))
            if self.exists(directory)
            else []
        )
        return [statuses[i].getPath().getName() for i in range(len(statuses))]

    def size(self, directory: str) -> int:
        """Return the total size of a directory in bytes, including subdirectories."""
        return self._files.getContentSummary(self._path(directory)).getLength()

    def qualified(self, path: str) -> str:
        """Return the fully qualified ``path``, in the form Spark reports for input files."""
        return self._files.makeQualified(self._path(path)).toString()

    def matching(self, directory: str, pattern: str) -> list[str]:
        """Return the paths under ``directory`` that match a glob, relative to that directory."""
        statuses = self._files.globStatus(self._path(f"{directory}/{pattern}")) or []
        split_paths = (
            statuses[i].getPath().toString().split("/") for i in range(len(statuses))
        )
        return ["/".join(parts[-1 - pattern.count("/") :]) for parts in split_paths]

    def read_text(self, path: str) -> str:
        """Read a small text file into memory."""
        with closing(self._files.open(self._path(path))) as file:
            return bytes(file.readAllBytes()).decode()

    def write_text(self, path: str, text: str) -> None:
        """Create a small text file, along with any missing parent directories."""
        with closing(self._files.create(self._path(path), False)) as file:
            file.write(text.encode())

    def make_folder(self, directory: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._files.mkdirs(self._path(directory))

    def rename(self, source: str, target: str) -> None:
        """Rename a directory. Raise ``OSError`` if ``target`` exists or the rename fails."""
        self.make_folder(target.rpartition("/")[0])
        if self.exists(target) or not self._files.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"cannot create {target}: is another job writing there?")

    def remove(self, directory: str) -> None:
        """Delete a directory recursively."""
        self._files.delete(self._path(directory), True)

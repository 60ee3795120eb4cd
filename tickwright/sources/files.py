"""Hadoop FileSystem wrappers for file operations that Spark's readers and writers do not provide."""

from contextlib import suppress
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or a local disk. Methods take paths relative to this folder."""

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        self._path_type = sc._jvm.org.apache.hadoop.fs.Path
        self._system = self._path_type(path).getFileSystem(
            sc._jsc.hadoopConfiguration()
        )
        self.path = self._system.makeQualified(self._path_type(path)).toString()

    def _at(self, name: str):
        return self._path_type(f"{self.path}/{name}")

    def _matches(self, pattern: str):
        return self._system.globStatus(self._at(pattern)) or []

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a folder. Some file systems reject lookups under a file."""
        return self._system.isFile(self._at(""))

    def exists(self, name: str) -> bool:
        """Return whether the named file or folder exists."""
        return self._system.exists(self._at(name))

    def count(self, pattern: str) -> int:
        """Count the entries that match a glob pattern."""
        return len(self._matches(pattern))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted basenames of the entries that match a glob pattern."""
        return sorted(entry.getPath().getName() for entry in self._matches(pattern))

    def size(self, name: str) -> int:
        """Return the total size of a file or folder in bytes."""
        return self._system.getContentSummary(self._at(name)).getLength()

    def read_text(self, name: str) -> str:
        """Return the contents of a small text file."""
        stream = self._system.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        temp_name = f"_draft-{uuid4().hex}"
        stream = self._system.create(self._at(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.make(name.rpartition("/")[0])
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or folder, raising `FileExistsError` if the destination exists."""
        if self.exists(new_name) or not self._system.rename(
            self._at(name), self._at(new_name)
        ):
            error_type = FileExistsError if self.exists(new_name) else OSError
            raise error_type(f"could not rename {name} to {new_name} in {self.path}")

    def move_files(self, pattern: str, target_dir: str) -> None:
        """Move files that match a glob pattern into a subfolder, tolerating concurrent moves of the same files."""
        for name in self.names(pattern):
            source = f"{pattern.rpartition('/')[0]}/{name}"
            target = f"{target_dir}/{name}"
            with suppress(Py4JJavaError):
                self._system.rename(self._at(source), self._at(target))
            if not self.exists(target):
                raise OSError(f"could not rename {source} to {target} in {self.path}")

    def make(self, name: str) -> str:
        """Create a subfolder if it does not exist and return its path."""
        self._system.mkdirs(self._at(name))
        return f"{self.path}/{name}"


class NewFolder(Folder):
    """A folder that this instance creates with a unique `name` and can therefore safely delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")
        self.make("")

    def discard(self) -> None:
        """Delete the folder and its contents immediately."""
        self._system.delete(self._at(""), True)
        self._system.cancelDeleteOnExit(self._at(""))


class TemporaryFolder(NewFolder):
    """A new folder that is deleted on `discard()` or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, parent, prefix)
        self._system.deleteOnExit(self._at(""))

"""Basic file operations on any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


class Folder:
    """A path on HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._spark = spark
        self._location = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self._spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def is_file(self) -> bool:
        return self._files.isFile(self._location)

    def names(self) -> set[str]:
        """Return the names of the direct children, or an empty set if the folder is missing."""
        if not self.exists():
            return set()
        return {
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        }

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        if not self._files.mkdirs(self._location):
            raise OSError(f"cannot create {self.path}")

    def mark(self, name: str) -> None:
        """Create an empty marker file in this folder."""
        self._files.createNewFile((self / name)._location)

    def scratch(self, name: str) -> "ScratchFolder":
        """Create a new scratch subfolder that the caller may delete."""
        folder = ScratchFolder(self._spark, f"{self.path}/{name}")
        if folder.exists():
            raise FileExistsError(folder.path)
        folder.create()
        return folder


class ScratchFolder(Folder):
    """A folder created by `Folder.scratch` in this run. Only these folders can be deleted."""

    def discard(self) -> None:
        if not self._files.delete(self._location, True):
            raise OSError(f"cannot remove {self.path}")

    def discard_at_exit(self) -> None:
        """Delete the folder when the application shuts down cleanly."""
        self._files.deleteOnExit(self._location)

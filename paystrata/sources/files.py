"""Path operations for any Hadoop-compatible file system: HDFS, an object store or a local disk."""

import uuid
from functools import cached_property

from pyspark.sql import SparkSession

WRITE_BYTES = 1 << 20


class Location:
    """A file or folder accessed through the Hadoop FileSystem API."""

    def __init__(self, path_class, file_system, text: str):
        self._path_class = path_class
        self._fs = file_system
        self._text = text
        self._made_here = False

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "Location":
        path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = path_class(str(path))
        return cls(
            path_class,
            hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()),
            hadoop_path.toString(),
        )

    @cached_property
    def _path(self):
        return self._path_class(self._text)

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "Location":
        return Location(self._path_class, self._fs, f"{self}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def sizes(self, pattern: str) -> dict[str, int]:
        """Map the name of each entry matching a glob pattern to its size in bytes."""
        entries = self._fs.globStatus((self / pattern)._path) or []
        return {entry.getPath().getName(): entry.getLen() for entry in entries}

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_file(self, name: str, content: bytes) -> None:
        """Atomically create a file in this folder by writing a temporary file and renaming it."""
        temp_file = self / f".draft-{uuid.uuid4().hex}"
        target = self / name
        stream = self._fs.create(temp_file._path, False)
        try:
            for offset in range(0, len(content), WRITE_BYTES):
                stream.write(bytearray(content[offset : offset + WRITE_BYTES]))
        finally:
            stream.close()
        if target.exists() or not self._fs.rename(temp_file._path, target._path):
            raise FileExistsError(str(target))

    def make_new_folder(self) -> None:
        if self.exists():
            raise FileExistsError(str(self))
        self._fs.mkdirs(self._path)
        self._made_here = True

    def _require_own(self) -> None:
        if not self._made_here:
            raise PermissionError(
                f"{self} was not made by this run and will not be removed"
            )

    def discard(self) -> None:
        """Recursively delete this folder. Raise ``PermissionError`` if this instance did not create it."""
        self._require_own()
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)

    def discard_on_exit(self) -> None:
        """Mark a folder created by this instance for deletion on application exit."""
        self._require_own()
        self._fs.deleteOnExit(self._path)

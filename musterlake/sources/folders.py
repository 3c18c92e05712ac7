"""File operations missing from the DataFrame API, for any Hadoop file system the session can access."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

_TEXT = "content"


class Folder:
    """A folder on a Hadoop file system. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._new_path(str(path))
        self._system = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path: str = self._system.makeQualified(hadoop_path).toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    @property
    def mounted_at(self) -> str | None:
        """The folder's local file system path, or None if it is only accessible through Hadoop."""
        uri = self._new_path(self.path).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def exists(self, name: str) -> bool:
        return self._system.exists(self._at(name))

    def make(self, name: str = ".") -> None:
        self._system.mkdirs(self._at(name))

    def list(self, name: str = ".") -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        entries = self._system.listStatus(self._at(name))
        return sorted(
            entries[index].getPath().getName() for index in range(len(entries))
        )

    def move(self, source: str, target: str) -> None:
        if self.exists(target):
            raise FileExistsError(self / target)
        if not self._system.rename(self._at(source), self._at(target)):
            error_type = FileExistsError if self.exists(target) else OSError
            raise error_type(f"could not move {self / source} to {self / target}")

    def remove(self, name: str) -> None:
        """Recursively delete a subfolder. Callers must only pass paths they generated and wrote in the current run."""
        if self.exists(name) and not self._system.delete(self._at(name), True):
            raise OSError(f"could not remove {self / name}")

    def has_text(self, name: str) -> bool:
        return self.exists(f"{name}/{_TEXT}")

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._at(f"{name}/{_TEXT}"))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Write ``text`` atomically. Raises ``FileExistsError`` if ``name`` already exists.

        A file rename may overwrite a concurrent writer's file, but a folder rename never replaces a non-empty folder.
        The text is therefore staged in its own folder, and read back after the rename to detect a write conflict.
        """
        staging_folder = f"{name}.{uuid.uuid4().hex}.unfinished"
        stream = self._system.create(self._at(f"{staging_folder}/{_TEXT}"), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(staging_folder, name)
        if self.read_text(name) != text:
            raise FileExistsError(self / name)

    def _at(self, name: str):
        return self._new_path(self / name)

"""File and folder operations through the Hadoop FileSystem API, using the session's Hadoop configuration."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession


class Folder:
    """A folder on shared storage. Entry names are relative to its path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._entry().getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _entry(self, name: str = ""):
        return self._hadoop_path(f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The folder's fully qualified URI, for non-Hadoop clients."""
        return self._files.makeQualified(self._entry()).toUri().toASCIIString()

    def create(self) -> None:
        self._files.mkdirs(self._entry())

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._entry(name))

    def is_file(self, name: str = "") -> bool:
        return self._files.isFile(self._entry(name))

    def size(self, name: str = "") -> int:
        """Return the total size in bytes of an entry and its contents."""
        return self._files.getContentSummary(self._entry(name)).getLength()

    def names(self) -> Iterator[str]:
        """Yield entry names, skipping those that Spark ignores (names starting with ``_`` or ``.``)."""
        if not self.exists():
            return
        entries = self._files.listStatusIterator(self._entry())
        while entries.hasNext():
            name = entries.next().getPath().getName()
            if not name.startswith(("_", ".")):
                yield name

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry in a single operation. Never overwrites an existing entry."""
        if self.exists(new_name) or not self._files.rename(
            self._entry(name), self._entry(new_name)
        ):
            raise OSError(
                f"cannot rename {name} to {new_name} in {self.path}; is another job writing there?"
            )

    @contextmanager
    def replacing(self, name: str) -> Iterator[str]:
        """Yield a staging path that is renamed to ``name`` if the block succeeds.

        A failed rerun therefore leaves the previous output intact. Replaced output is archived under ``_previous``,
        where it is hidden from readers of the folder.
        """
        suffix = uuid.uuid4().hex
        yield f"{self.path}/_draft-{suffix}"
        if self.exists(name):
            self._files.mkdirs(self._entry("_previous"))
            self.rename(
                name, f"_previous/{name}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{suffix}"
            )
        self.rename(f"_draft-{suffix}", name)

    def remove(self, name: str) -> None:
        """Recursively delete an entry that the caller wrote earlier in this run."""
        if not name:
            raise ValueError("only an entry inside the folder can be removed")
        self._files.delete(self._entry(name), True)

    def write_text(self, name: str, text: str) -> None:
        """Write a new file under a temporary name, then rename it so that readers never see a partial write."""
        stream = self._files.create(self._entry(f"_{name}"), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(f"_{name}", name)

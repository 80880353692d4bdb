"""File utilities built on the Hadoop FileSystem API, to support any storage Spark can write to."""

import random
import time
from threading import Lock
from uuid import uuid4

from pyspark.sql import SparkSession

# File systems where rename fails if the destination exists.
ATOMIC_RENAME_SCHEMES = ("hdfs", "webhdfs", "swebhdfs")
# Older temp files are treated as left over from a crashed writer and don't block commits.
TEMP_FILE_TTL_SECONDS = 600
COMMIT_ATTEMPTS = 6

# Parquet codec for data that is mostly random IDs, which Snappy cannot compress.
HIGH_COMPRESSION_CODEC = "zstd"

# Serialize commits within an application so its threads don't conflict with each other.
_COMMIT_LOCK = Lock()


class ConflictingWrite(RuntimeError):
    """A write conflicted with a concurrent job. Nothing was changed, so it is safe to retry."""


class Folder:
    """A directory on shared storage. File names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._hadoop_path(path).getFileSystem(hadoop_conf)

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def is_mounted(self) -> bool:
        """Return whether the directory is on a mounted file system, such as a local disk or NFS."""
        return self._system.getUri().getScheme() == "file"

    def exists(self, name: str) -> bool:
        """Return whether a file or subdirectory exists."""
        return self._system.exists(self._child(name))

    def names(self, pattern: str) -> list[str]:
        """Return the base names of paths matching a glob pattern, in ascending order."""
        matches = self._system.globStatus(self._child(pattern)) or []
        return [match.getPath().getName() for match in matches]

    def last_name(self, pattern: str) -> str | None:
        """Return the last entry of :meth:`names` without fetching the others from the JVM."""
        matches = self._system.globStatus(self._child(pattern))
        return matches[-1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        """Read the contents of a small text file."""
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Atomically create a text file. Return ``False`` if it already exists.

        Where rename can overwrite, as on object stores, each writer writes a temp file and then
        checks for competing ones. Of two concurrent writers, at least one sees the other and backs
        off, raising :class:`ConflictingWrite` once its retries are exhausted. This only requires
        list-after-write consistency.
        """
        for attempt in range(COMMIT_ATTEMPTS):
            with _COMMIT_LOCK:
                temp_file = f"_drafts/for{name}-{uuid4().hex}"
                stream = self._system.create(self._child(temp_file), False)
                try:
                    stream.write(text.encode())
                finally:
                    stream.close()
                is_only_writer = self._is_only_draft(temp_file, name)
                if (
                    is_only_writer
                    and not self.exists(name)
                    and self._rename(temp_file, name)
                ):
                    return True
                self.discard(temp_file)
            if self.exists(name):
                return False
            time.sleep(random.uniform(0, 0.05 * 2**attempt))
        raise ConflictingWrite(f"Another writer is committing {self.path}/{name}")

    def _is_only_draft(self, temp_file: str, name: str) -> bool:
        if self._system.getUri().getScheme() in ATOMIC_RENAME_SCHEMES:
            return True
        statuses = self._system.globStatus(self._child(f"_drafts/for{name}-*"))
        mtimes = {
            f"_drafts/{st.getPath().getName()}": st.getModificationTime()
            for st in statuses
        }
        expiry_cutoff = mtimes.pop(temp_file) - 1000 * TEMP_FILE_TTL_SECONDS
        return all(mtime < expiry_cutoff for mtime in mtimes.values())

    def _rename(self, name: str, new_name: str) -> bool:
        return self._system.rename(self._child(name), self._child(new_name))

    def move(self, name: str, new_name: str) -> None:
        """Rename staged output to its final name, which must not already exist."""
        if self.exists(new_name) or not self._rename(name, new_name):
            raise OSError(f"Cannot create {self.path}/{new_name}")

    def discard(self, name: str) -> None:
        """Delete a file or subdirectory. Only use on paths the caller created in this run."""
        self._system.delete(self._child(name), True)

    def new_temporary(self) -> str:
        """Create a temporary subdirectory, deleted on application exit, and return its path."""
        name = f"temporary-{uuid4().hex}"
        self._system.mkdirs(self._child(name))
        self._system.deleteOnExit(self._child(name))
        return f"{self.path}/{name}"

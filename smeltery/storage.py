"""File operations not covered by the DataFrame API, for any Hadoop-compatible file system.

These helpers handle only paths, headers and small records, and delete only folders that they created.
"""

import re
import uuid
from collections.abc import Collection, Iterable
from contextlib import closing

from pyspark.sql import SparkSession


def escape_glob_paths(paths: Iterable[str]) -> list[str]:
    """Escape glob metacharacters in `paths`, since Spark's readers treat every path as a glob pattern."""
    return [re.sub(r"([\\*?\[\]{}])", r"\\\1", path) for path in paths]


class Storage:
    """File system client that uses a Spark session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._own_folders: set[str] = set()

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at `path`."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def glob(self, folder: str, pattern: str) -> list[str]:
        """Return the sorted full paths under `folder` that match `pattern`."""
        fs, hadoop_path = self._locate(f"{escape_glob_paths([folder])[0]}/{pattern}")
        return sorted(
            status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
        )

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def qualified(self, path: str) -> str:
        """Return the fully qualified form of `path`, including its scheme."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def make_folder(self, path: str) -> None:
        """Create a folder and its parents if they do not exist."""
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)

    def make_transient_folder(self, parent: str) -> str:
        """Create a uniquely named temporary folder in `parent`. Only that folder is deleted on application exit."""
        path = f"{parent}/smeltery-{uuid.uuid4().hex}"
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        return path

    def make_own_folder(self, prefix: str) -> str:
        """Create a folder at `prefix` plus a random suffix, and track it for cleanup."""
        path = f"{prefix}{uuid.uuid4()}"
        self.make_folder(path)
        self._own_folders.add(path)
        return path

    def remove_own_folders(self, but: Collection[str]) -> None:
        """Delete the folders that this instance created with `make_own_folder`, except those listed in `but`."""
        for path in self._own_folders.difference(but):
            fs, hadoop_path = self._locate(path)
            fs.delete(hadoop_path, True)
            self._own_folders.remove(path)

    def move(self, source: str, target: str) -> None:
        """Rename a file. An existing target is never overwritten."""
        fs, hadoop_path = self._locate(target)
        if fs.exists(hadoop_path):
            raise FileExistsError(target)
        fs.mkdirs(hadoop_path.getParent())
        if not fs.rename(self._path(source), hadoop_path):
            raise OSError(f"Could not move {source} to {target}")

    def read_text(self, path: str) -> str:
        """Read the contents of a small UTF-8 file."""
        fs, hadoop_path = self._locate(path)
        with closing(fs.open(hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def publish_text(self, path: str, text: str) -> None:
        """Atomically write a small text file. `path` must not already exist."""
        folder, name = path.rsplit("/", 1)
        temp_path = f"{folder}/.{name}.draft"
        fs, hadoop_path = self._locate(temp_path)
        with closing(fs.create(hadoop_path)) as stream:
            stream.write(text.encode())
        self.move(temp_path, path)

    def last_text(self, folder: str) -> str | None:
        """Return the latest text written to `folder` by `add_text`, or None if there is none."""
        paths = self.glob(folder, "*.json")
        return self.read_text(paths[-1]) if paths else None

    def add_text(self, folder: str, text: str) -> None:
        """Write the JSON `text` to the next numbered file in `folder` if it has changed. Earlier versions are kept."""
        if text != self.last_text(folder):
            self.publish_text(
                f"{folder}/{len(self.glob(folder, '*.json')):010d}.json", text
            )

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

"""Basic file operations for any file system that Spark can access."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper for the Hadoop file system of ``location``. Only paths and small records pass through it."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._jvm = spark._jvm
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = self._java("org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(self._settings)

    def _java(self, class_name: str):
        return getattr(self._jvm, class_name)

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def mounted(self, path: str) -> str | None:
        """Return the local OS path, or None if the path is accessible only through Hadoop."""
        uri = self._system.makeQualified(self._path(path)).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._system.isDirectory(self._path(path))

    def names(self, directory: str) -> list[str]:
        """Return the sorted names of a directory's non-hidden entries, or an empty list if it doesn't exist."""
        if not self.exists(directory):
            return []
        # Fetch all paths from the JVM as one string, "{a,b}", to avoid several Py4J calls per path.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._system.listStatus(self._path(directory))
        )
        joined_paths = self._java("org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )[1:-1]
        names = f",{joined_paths}".split(f",{self.qualified(directory).rstrip('/')}/")[
            1:
        ]
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def first_line(self, path: str) -> str | None:
        """Read the first line of a UTF-8 file, which may be compressed. Return None if the file is empty."""
        stream = self._system.open(self._path(path))
        codec_factory = self._java(
            "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )(self._settings)
        codec = codec_factory.getCodec(self._path(path))
        stream_reader = self._java("java.io.InputStreamReader")(
            codec.createInputStream(stream) if codec else stream, "UTF-8"
        )
        with closing(self._java("java.io.BufferedReader")(stream_reader)) as reader:
            return reader.readLine()

    def create(self, path: str, line: str) -> None:
        """Create a file containing a single line. Fail if the file already exists."""
        with closing(self._system.create(self._path(path), False)) as stream:
            stream.write(f"{line}\n".encode())

    def move(self, source: str, target: str) -> bool:
        """Rename a file or directory, creating the target's parents. Return False if the rename is rejected."""
        self._system.mkdirs(self._path(target).getParent())
        return self._system.rename(self._path(source), self._path(target))

    def remove(self, directory: str) -> None:
        """Delete a directory recursively. Callers should use this only on a directory they have just created."""
        self._system.delete(self._path(directory), True)

"""File operations on any file system that Spark supports, using the Hadoop FileSystem API."""

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from typing import Any

from pyspark.sql import SparkSession

_COPY_BUFFER_BYTES = 1 << 20


class Storage:
    """File system operations for committing output that DataFrame writers do not provide."""

    def __init__(self, spark: SparkSession):
        sc = spark.sparkContext
        self._gateway = sc._gateway
        self._conf = sc._jsc.hadoopConfiguration()
        self._apache = sc._jvm.org.apache
        self._path = self._apache.hadoop.fs.Path

    def _locate(self, path: str) -> tuple[Any, Any]:
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def is_folder(self, path: str) -> bool:
        """Return whether the path is a directory."""
        fs, hadoop_path = self._locate(path)
        return fs.isDirectory(hadoop_path)

    def matches(self, pattern: str) -> bool:
        """Return whether any path matches the glob pattern."""
        fs, hadoop_path = self._locate(pattern)
        return bool(fs.globStatus(hadoop_path))

    def names(self, directory: str) -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it does not exist."""
        fs, hadoop_path = self._locate(directory)
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def first_bytes(self, pattern: str, num_bytes: int) -> bytes:
        """Read the start of the first non-empty data file at or under a path or glob, if any."""
        fs, hadoop_path = self._locate(pattern)
        stack = [iter(fs.globStatus(hadoop_path) or [])]
        while stack:
            status = next(stack[-1], None)
            if status is None:
                stack.pop()
            elif len(stack) > 1 and status.getPath().getName().startswith(("_", ".")):
                continue
            elif status.isDirectory():
                stack.append(iter(fs.listStatus(status.getPath())))
            elif status.getLen() > 0:
                with closing(fs.open(status.getPath())) as stream:
                    return bytes(stream.readNBytes(num_bytes))
        return b""

    def partition_values(self, directory: str, column: str) -> list[str]:
        """List the values of a partition column from its ``column=value`` subdirectories."""
        prefix = f"{column}="
        return [
            name.removeprefix(prefix)
            for name in self.names(directory)
            if name.startswith(prefix)
        ]

    def create_new(self, path: str) -> None:
        """Create an empty file, failing if it exists."""
        fs, hadoop_path = self._locate(path)
        fs.create(hadoop_path, False).close()

    def read_json(self, path: str) -> Any:
        """Read and parse a small JSON file."""
        fs, hadoop_path = self._locate(path)
        with closing(fs.open(hadoop_path)) as stream:
            return json.loads(self._apache.commons.io.IOUtils.toString(stream, "UTF-8"))

    def write_json(self, path: str, content: Any) -> None:
        """Write a small JSON file atomically."""
        directory, name = path.rsplit("/", 1)
        temp_path = f"{directory}/_{name}.{uuid.uuid4().hex}"
        fs, hadoop_path = self._locate(temp_path)
        with closing(fs.create(hadoop_path, False)) as stream:
            stream.write(json.dumps(content, indent=2).encode())
        self.put_in_place(temp_path, path)

    def concatenate(
        self,
        target: str,
        part_files: Sequence[str],
        opening: bytes,
        ending: bytes,
        skip: int = 0,
    ) -> None:
        """Stream part files into a new file, omitting the first ``skip`` bytes of their content."""
        fs, hadoop_path = self._locate(target)
        copy_bytes = self._apache.hadoop.io.IOUtils.copyBytes
        with closing(fs.create(hadoop_path, False)) as output:
            output.write(opening)
            for part_file in part_files:
                with closing(fs.open(self._path(part_file))) as stream:
                    while skip and stream.read() >= 0:
                        skip -= 1
                    copy_bytes(stream, output, _COPY_BUFFER_BYTES)
            output.write(ending)

    def put_in_place(self, temp_path: str, target: str) -> None:
        """Rename a fully written temporary file to ``target``, overwriting any existing file."""
        fs, hadoop_path = self._locate(target)
        if fs.isDirectory(hadoop_path):
            raise IsADirectoryError(target)
        if not fs.rename(self._path(temp_path), hadoop_path):
            # On HDFS, renaming onto an existing file requires FileContext with OVERWRITE.
            fs_package = self._apache.hadoop.fs
            options = self._gateway.new_array(fs_package.Options.Rename, 1)
            options[0] = fs_package.Options.Rename.OVERWRITE
            file_context = fs_package.FileContext.getFileContext(
                fs.getUri(), self._conf
            )
            file_context.rename(self._path(temp_path), hadoop_path, options)

    @contextmanager
    def staging(self, directory: str) -> Iterator[str]:
        """Yield a new hidden staging directory under ``directory`` and delete it on exit."""
        path = f"{directory}/_staging-{uuid.uuid4().hex}"
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)
        try:
            yield path
        finally:
            fs.delete(hadoop_path, True)

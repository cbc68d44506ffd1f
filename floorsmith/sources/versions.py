"""Versioned storage for job output.

Each version is written to its own numbered directory and is committed once its manifest exists. An
interrupted job therefore leaves earlier versions intact and can safely be rerun. Nothing is ever
overwritten or deleted. A version store supports only one writer at a time.
"""

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from floorsmith.sources.storage import Storage

Manifest = dict[str, Any]

_MANIFEST = "manifest.json"
_VERSION_NAME = re.compile(r"v([0-9]{8})")

MANIFEST_PATTERN = f"v{'[0-9]' * 8}/{_MANIFEST}"


@dataclass(frozen=True)
class Version:
    """A committed version."""

    number: int
    path: str
    manifest: Manifest


def version_number(path: str) -> int | None:
    """Parse the number from a version directory's name, or return None for any other path."""
    match = _VERSION_NAME.fullmatch(path.rstrip("/").rpartition("/")[2])
    return int(match[1]) if match else None


class VersionStore:
    """Manages the versions under a root directory."""

    def __init__(self, spark: SparkSession, directory: str):
        self._storage = Storage(spark)
        self._folder = directory.rstrip("/")

    def path(self, number: int) -> str:
        """Return the directory of a version."""
        return f"{self._folder}/v{number:08d}"

    def relative(self, path: str) -> str:
        """Return a root-relative path for use in a manifest, so that the store can be moved."""
        return path.removeprefix(f"{self._folder}/")

    def resolve(self, relative_paths: Iterable[str]) -> list[str]:
        """Resolve a manifest's relative paths against the root directory."""
        return [f"{self._folder}/{path}" for path in relative_paths]

    def get(self, number: int) -> Version | None:
        """Return the version with this number, or None if it is missing or uncommitted."""
        manifest_path = f"{self.path(number)}/{_MANIFEST}"
        if not self._storage.exists(manifest_path):
            return None
        return Version(
            number, self.path(number), self._storage.read_json(manifest_path)
        )

    def __iter__(self) -> Iterator[Version]:
        """Iterate over the committed versions, newest first."""
        return filter(None, map(self.get, reversed(self._numbers())))

    def latest(self) -> Version | None:
        """Return the latest committed version, if any."""
        return next(iter(self), None)

    def add(self, write_fn: Callable[[str], Manifest]) -> Version:
        """Call ``write_fn`` with a new version's directory, then commit the manifest it returns."""
        number = max(self._numbers(), default=0) + 1
        path = self.path(number)
        self._storage.create_new(f"{path}/_started")
        manifest = write_fn(path)
        self._storage.write_json(f"{path}/{_MANIFEST}", manifest)
        return Version(number, path, manifest)

    def _numbers(self) -> list[int]:
        numbers = map(version_number, self._storage.names(self._folder))
        return [number for number in numbers if number is not None]

"""A partitioned Parquet table with atomic commits.

Overwriting partitions in place would leave the table partially updated if a job were interrupted.
Instead, each commit writes the affected partitions as a new version, whose manifest lists the
directories that now make up each partition.
"""

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from itertools import chain, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from floorsmith.plans.joins import prefilter_by_keys, distinct_anti_join
from floorsmith.plans.materialize import checkpoint
from floorsmith.sources.storage import Storage
from floorsmith.sources.tables import read_parquet
from floorsmith.sources.versions import Manifest, Version, VersionStore

# A partition with more directories than this is compacted into one before the next append.
MAX_FOLDERS = 8

PartitionFolders = Mapping[str, list[str]]
BatchId = int | str


class StoredTable:
    """A table in ``directory``, partitioned by a date or numeric expression.

    With ``fold``, the stored rows are partial aggregates, such as per-batch sums, and ``fold``
    merges them by key. It is applied on read and during compaction, so the table can be kept up
    to date with appends alone.

    Set ``is_gathered`` when each partition's incoming rows are already clustered in a few tasks,
    to skip the shuffle before writing.
    """

    def __init__(
        self,
        spark: SparkSession,
        directory: str,
        schema: str,
        partition_expr: Column | None = None,
        fold: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        is_gathered: bool = False,
    ):
        self._spark = spark
        self._versions = VersionStore(spark, directory)
        self._schema = schema
        self._columns = StructType.fromDDL(schema).names
        self._must_gather = partition_expr is not None and not is_gathered
        self._partition = (
            F.lit("all") if partition_expr is None else partition_expr.cast("string")
        )
        self._fold = fold

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._versions.latest() is not None

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current rows, optionally restricted to the given partitions."""
        folders = self._folders(self._parts() if partitions is None else partitions)
        return self._fold(self._read(sorted(folders)))

    def read_near(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Read the current rows that share a key with ``rows``, possibly with false positives.

        Only the partitions that ``rows`` belong to are scanned. ``rows`` is evaluated twice.
        """
        if not self._parts():
            return self.read()
        return prefilter_by_keys(self.read(self.partitions_of(rows)), rows, keys)

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct partition values of ``rows``."""
        return [name for (name,) in rows.select(self._partition).distinct().collect()]

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the entire table with ``rows``."""
        self._commit(rows, dropped=self._folders(self._parts()))

    def merge(
        self,
        incoming: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch_id: BatchId | None = None,
    ) -> None:
        """Rewrite the partitions affected by ``incoming`` as ``merge_fn(existing, incoming)``.

        If ``batch_id`` is given, replaying the last batch is a no-op.
        """
        if batch_id is not None and self._written_by(batch_id):
            return
        affected_partitions = []
        if self._parts():
            incoming = checkpoint(incoming)
            affected_partitions = self.partitions_of(incoming)
        self._commit(
            merge_fn(self.read(affected_partitions), incoming),
            self._folders(affected_partitions),
            batch_id,
        )

    def append(self, rows: DataFrame, batch_id: BatchId) -> DataFrame:
        """Append the rows and return them as stored.

        Replaying a stream's last batch is idempotent and returns the originally appended rows.
        """
        version = self._written_by(batch_id)
        if version is None:
            self._compact()
            version = self._commit(rows, batch_id=batch_id)
        return self._read(version.manifest["written"])

    def append_unseen(
        self, incoming: DataFrame, keys: Sequence[str], batch_id: int
    ) -> DataFrame:
        """Deduplicate by ``keys`` and :meth:`append` the rows whose key is not yet in the table."""
        if self._parts():
            incoming = checkpoint(incoming)
        return self.append(
            distinct_anti_join(incoming, self.read_near(incoming, keys), keys), batch_id
        )

    def _compact(self) -> None:
        fragmented_partitions = [
            name
            for name, folders in self._parts().items()
            if len(folders) > MAX_FOLDERS
        ]
        if fragmented_partitions:
            self._commit(
                self.read(fragmented_partitions), self._folders(fragmented_partitions)
            )

    def _written_by(self, batch_id: BatchId) -> Version | None:
        latest = self._versions.latest()
        return latest if latest and latest.manifest["batch_id"] == batch_id else None

    def _parts(self) -> PartitionFolders:
        version = self._versions.latest()
        return version.manifest["parts"] if version else {}

    def _folders(self, partitions: Iterable[str]) -> set[str]:
        partition_dirs = self._parts()
        return {
            directory
            for name in partitions
            for directory in partition_dirs.get(name, [])
        }

    def _read(self, folders: Iterable[str]) -> DataFrame:
        return read_parquet(self._spark, self._versions.resolve(folders), self._schema)

    def _commit(
        self,
        rows: DataFrame,
        dropped: Collection[str] = (),
        batch_id: BatchId | None = None,
    ) -> Version:
        """Commit a new version that adds ``rows`` and excludes the ``dropped`` directories."""

        def write_version(path: str) -> Manifest:
            output_df = rows.select(*self._columns, self._partition.alias("part"))
            if self._must_gather:
                # Rebalance so a small partition becomes one file while a large one is still split.
                output_df = output_df.hint("rebalance", "part")
            output_df.write.partitionBy("part").parquet(f"{path}/rows")
            new_dirs = {
                name: self._versions.relative(f"{path}/rows/part={name}")
                for name in Storage(self._spark).partition_values(
                    f"{path}/rows", "part"
                )
            }
            existing_dirs = [
                (name, data_dir)
                for name, folders in self._parts().items()
                for data_dir in folders
            ]
            partition_dirs = {}
            for name, directory in [*existing_dirs, *new_dirs.items()]:
                if directory not in dropped:
                    partition_dirs.setdefault(name, []).append(directory)
            return {
                "schema": self._schema,
                "parts": partition_dirs,
                "written": list(new_dirs.values()),
                "batch_id": batch_id,
            }

        return self._versions.add(write_version)


def find_expired_folders(
    spark: SparkSession, directory: str, keep_versions: int = 2
) -> list[str]:
    """List the data directories not referenced by the latest ``keep_versions`` committed versions.

    They can be deleted without affecting readers of those versions or a write in progress.
    Deletion is left to the storage system's own tools.
    """
    if keep_versions < 1:
        raise ValueError("the newest version must be kept")
    versions = VersionStore(spark, directory)
    storage = Storage(spark)
    retained = list(islice(versions, keep_versions))
    referenced_dirs = chain.from_iterable(
        dirs for version in retained for dirs in version.manifest["parts"].values()
    )
    live_dirs = set(versions.resolve(referenced_dirs))
    older_roots = [
        f"{versions.path(n)}/rows"
        for n in range(1, retained[0].number if retained else 0)
    ]
    candidate_dirs = [
        f"{root}/part={name}"
        for root in older_roots
        for name in storage.partition_values(root, "part")
    ]
    return [path for path in candidate_dirs if path not in live_dirs]

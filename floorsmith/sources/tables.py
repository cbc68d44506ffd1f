"""Read and write plain Parquet tables."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from floorsmith.plans.concurrency import run_concurrently
from floorsmith.plans.materialize import create_local_dataframe
from floorsmith.sources.storage import Storage


def table_path(directory: str, name: str) -> str:
    """Return the path of a named Parquet table in a directory."""
    return f"{str(directory).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read a named Parquet table from a directory."""
    return spark.read.parquet(table_path(directory, name))


def read_parquet(spark: SparkSession, paths: Sequence[str], schema: str) -> DataFrame:
    """Read Parquet paths with an explicit schema, or return an empty DataFrame if there are none."""
    if not paths:
        return create_local_dataframe(spark, [], schema)
    return spark.read.schema(schema).parquet(*paths)


def write_tables(
    spark: SparkSession, directory: str, tables: Mapping[str, DataFrame]
) -> None:
    """Write named Parquet tables to a new directory, coalescing each local relation to one file."""

    def write_table(name: str, df: DataFrame) -> None:
        (df.coalesce(1) if df.isLocal() else df).write.parquet(
            table_path(directory, name)
        )

    run_concurrently(
        spark, *[partial(write_table, name, df) for name, df in tables.items()]
    )


def read_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a directory of Parquet files, or a single Parquet file, as a stream."""
    storage = Storage(spark)
    if storage.exists(path) and not storage.is_folder(path):
        # The file source accepts a glob matching a single file, but not its literal path.
        directory, separator, name = path.rpartition("/")
        path = f"{directory}{separator}{{{name}}}"
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)

"""Materialise intermediate results so that they survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

# Tables within both limits are small enough to embed in the query plan and broadcast.
SMALL_TABLE_ROWS = 100_000
SMALL_TABLE_BYTES = 32 << 20


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="floorsmith-"))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared directory, truncating its lineage."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(df.sparkSession))
    return df.checkpoint()


def materialize_to_storage(df: DataFrame) -> DataFrame:
    """Write the DataFrame to the shared directory as Parquet and read it back.

    Use this for iterative self-joins. :func:`checkpoint` preserves the plan's size estimate,
    which would be squared on every iteration.
    """
    path = new_scratch_folder(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fetch_if_small(df: DataFrame, row_bytes: int = 1) -> pa.Table | None:
    """Collect the DataFrame as an Arrow table, or return None if it exceeds the size limits.

    The size check itself stays within both limits: for rows over the per-row byte budget,
    executors send only the size. A second job fetches the data once the table is known to be
    small. Set ``row_bytes`` to the expected maximum row size to avoid that second job.
    """
    max_rows = min(SMALL_TABLE_ROWS, SMALL_TABLE_BYTES // row_bytes)
    renamed_df = df.toDF(*[f"_{index}" for index in range(len(df.columns))])
    row_size = sum(
        _estimate_bytes(F.col(field.name), field.dataType)
        for field in renamed_df.schema
    )
    max_row_bytes = SMALL_TABLE_BYTES // max_rows
    masked_exprs = [
        f"if(width <= {max_row_bytes}, {name}, null) AS {name}"
        for name in renamed_df.columns
    ]
    sized_df = renamed_df.withColumn("width", row_size).selectExpr(
        "width", *masked_exprs
    )
    arrow_table = sized_df.limit(max_rows + 1).toArrow()
    row_sizes = arrow_table["width"].to_numpy()
    if len(row_sizes) > max_rows or row_sizes.sum() > SMALL_TABLE_BYTES:
        return None
    if (row_sizes > max_row_bytes).any():
        return df.toArrow()
    return arrow_table.drop_columns("width").rename_columns(df.columns)


def _estimate_bytes(value: Column, kind: DataType) -> Column:
    """Estimate a value's size as eight bytes plus any variable-length or nested content."""
    base_bytes = F.lit(8).cast("bigint")
    if isinstance(kind, StringType | BinaryType):
        return base_bytes + F.nvl(F.octet_length(value), F.lit(0))
    if isinstance(kind, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in kind),
            base_bytes,
        )
    if isinstance(kind, MapType):
        key_bytes = _estimate_bytes(F.map_keys(value), ArrayType(kind.keyType))
        return key_bytes + _estimate_bytes(
            F.map_values(value), ArrayType(kind.valueType)
        )
    if isinstance(kind, ArrayType):
        array_bytes = F.aggregate(
            value,
            base_bytes,
            lambda acc, item: acc + _estimate_bytes(item, kind.elementType),
        )
        return F.nvl(array_bytes, base_bytes)
    return base_bytes


def pin(df: DataFrame, row_bytes: int = 1) -> DataFrame:
    """Materialise a table that is usually small, such as a vocabulary or a set of weights.

    A small table becomes a local relation, for which ``isLocal()`` is true. A larger table is
    checkpointed in full.
    """
    if df.isLocal():
        return df
    arrow_table = fetch_if_small(df, row_bytes)
    return (
        checkpoint(df)
        if arrow_table is None
        else df.sparkSession.createDataFrame(arrow_table, df.schema)
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a local relation from a few Python rows. Reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    columns = list(zip(*rows)) or [()] * len(struct_type)
    return spark.createDataFrame(
        pa.table(dict(zip(struct_type.names, map(list, columns)))), struct_type
    )


def repartition_across_cores(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition a small but compute-intensive DataFrame across all cores.

    Adaptive query execution sizes partitions by bytes and would coalesce it into a single task.
    Directly after grouping by the same keys, pass their hash instead, or Spark will optimise the
    repartition away.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)


def with_column_computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like ``withColumn``, evaluating an expensive expression only once per row.

    Spark inlines a projected expression into every filter and loop that uses it, but does not
    inline the output of a generator.
    """
    return df.withColumn(name, F.explode(F.array(value)))

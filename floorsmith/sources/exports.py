"""Read CSV exports as a table of lines, so that parsing a file is not limited to a single task.

The table has ``file_name``, ``line_no`` (1-based), ``text``, and the file's header as ``names`` and
``positions``. Line 1 is always present; later lines are dropped if they are empty.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floorsmith.functions.csv_lines import header_names, feedback_column_indices
from floorsmith.plans.joins import broadcast_if_small
from floorsmith.plans.materialize import (
    checkpoint,
    create_local_dataframe,
    pin,
    with_column_computed_once,
)

LINE_COLUMNS = ["file_name", "line_no", "text", "names", "positions"]

_BYTE_ORDER_MARK = "\ufeff"
_LINES_PER_CHUNK = 1000
_SPLIT_KEY = ["file_name", "split_start"]
_CSV_LISTING_OPTIONS = {
    "pathGlobFilter": "*.[cC][sS][vV]{,.gz,.bz2,.zst}",
    "recursiveFileLookup": True,
}


def stream_file_names(spark: SparkSession, directory: str) -> DataFrame:
    """Stream the paths of new CSV files under a directory without opening the files."""
    binary_file_schema = (
        "path string, modificationTime timestamp, length bigint, content binary"
    )
    return spark.readStream.load(
        directory, "binaryFile", binary_file_schema, **_CSV_LISTING_OPTIONS
    ).select("path")


def explode_file_lines(files: DataFrame) -> DataFrame:
    """Explode ``(file_name, content)`` rows into one row per line."""
    content = F.col("content")
    without_bom = F.when(
        content.startswith(_BYTE_ORDER_MARK), F.substr(content, F.lit(2))
    )
    chunks = F.transform(
        F.sequence(F.lit(1), F.size("lines"), F.lit(_LINES_PER_CHUNK)),
        lambda start: F.slice("lines", start, _LINES_PER_CHUNK),
    )
    # These arrays are never empty. A non-outer explode would check that, splitting each file twice.
    chunks_df = (
        files.select(
            "file_name",
            F.split(without_bom.otherwise(content), r"\r?\n").alias("lines"),
        )
        .select("file_name", F.get("lines", 0).alias("header"), chunks.alias("chunks"))
        .select(
            "file_name",
            "header",
            F.posexplode_outer("chunks").alias("chunk_no", "chunk"),
        )
        .repartition("file_name", "chunk_no")
    )
    chunks_with_header = _with_header(chunks_df)
    lines = chunks_with_header.select(
        "*", F.posexplode_outer("chunk").alias("index", "text")
    )
    line_no = F.col("chunk_no") * _LINES_PER_CHUNK + F.col("index") + 1
    return _drop_blank_lines(lines.withColumn("line_no", line_no))


def read_folder_lines(
    spark: SparkSession, directory: str, skip: DataFrame | None = None
) -> DataFrame:
    """Read the lines of plain or compressed ``.csv`` files under a directory, including empty files.

    Files whose ``file_name`` is in ``skip`` are not opened.
    """
    raw_lines = spark.read.text(directory, lineSep="\n", **_CSV_LISTING_OPTIONS)
    file_names = [(path.replace(":///", ":/", 1),) for path in raw_lines.inputFiles()]
    files = create_local_dataframe(spark, file_names, "file_name string")
    if skip is not None:
        files = checkpoint(files.join(skip, "file_name", "left_anti"))
        # Safe to collect: the result is no larger than Spark's own listing of the directory.
        new_file_names = [name for (name,) in files.collect()]
        raw_lines = raw_lines.filter(F.col("_metadata.file_path").isin(new_file_names))
    raw_lines = _with_sequence_ids(raw_lines)
    splits = _summarize_splits(raw_lines)
    empty_files = files.join(splits, "file_name", "left_anti").withColumn(
        "content", F.lit("")
    )
    return _with_line_numbers(raw_lines, splits).unionByName(
        explode_file_lines(empty_files)
    )


def read_path_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of a file, or of all files in a directory, regardless of extension."""
    raw_lines = _with_sequence_ids(spark.read.text(path, lineSep="\n"))
    return _with_line_numbers(raw_lines, _summarize_splits(raw_lines))


def _with_sequence_ids(raw_lines: DataFrame) -> DataFrame:
    """Tag each line with its input split and a sequence ID in a single scan of the files.

    The result is checkpointed because splits depend on the executor count, which can change any time.
    """
    line = F.col("value")
    trimmed = F.when(line.endswith("\r"), F.left(line, F.length(line) - 1))
    return checkpoint(
        raw_lines.select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("split_start"),
            F.monotonically_increasing_id().alias("serial"),
            trimmed.otherwise(line).alias("text"),
        )
    )


def _summarize_splits(raw_lines: DataFrame) -> DataFrame:
    """Return each split's header and the offset (``shift``) from sequence IDs to line numbers."""
    file_window = Window.partitionBy("file_name").orderBy("split_start")
    # Aggregating a string column would sort all lines, so look up headers by sequence ID instead.
    splits = pin(
        raw_lines.groupBy(*_SPLIT_KEY)
        .agg(F.count("*").alias("size"), F.min("serial").alias("first"))
        .select(
            *_SPLIT_KEY,
            F.first("first").over(file_window).alias("serial"),
            (F.sum("size").over(file_window) - F.col("size") - F.col("first")).alias(
                "shift"
            ),
        ),
        row_bytes=512,
    )
    splits_with_header = raw_lines.select("serial", F.col("text").alias("header")).join(
        broadcast_if_small(splits, row_bytes=512), "serial"
    )
    return pin(_with_header(splits_with_header).drop("serial", "header"), row_bytes=512)


def _with_line_numbers(raw_lines: DataFrame, splits: DataFrame) -> DataFrame:
    line_no = (F.col("serial") + F.col("shift") + 1).cast("int")
    lines = raw_lines.join(broadcast_if_small(splits, row_bytes=512), _SPLIT_KEY)
    return _drop_blank_lines(lines.withColumn("line_no", line_no))


def _with_header(df: DataFrame) -> DataFrame:
    with_names = with_column_computed_once(df, "names", header_names(F.col("header")))
    return with_column_computed_once(
        with_names, "positions", feedback_column_indices(F.col("names"))
    )


def _drop_blank_lines(lines: DataFrame) -> DataFrame:
    return lines.filter((F.col("line_no") == 1) | (F.col("text") != "")).select(
        *LINE_COLUMNS
    )

"""Ingest CSV exports into a typed feedback table, a quarantine table and a per-file load log."""

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorsmith.operators.exports import classify_lines, load_record
from floorsmith.schema import FEEDBACK_SCHEMA
from floorsmith.sources.exports import explode_file_lines, read_folder_lines
from floorsmith.sources.storage import Storage
from floorsmith.sources.tables import read_parquet
from floorsmith.sources.versions import Manifest, VersionStore

_LINES_SCHEMA = f"file_name string, line_no int, status string, {FEEDBACK_SCHEMA}"
_LOAD_RECORD_SCHEMA = (
    "file_name string, header_ok boolean, data_lines bigint, ok_lines bigint, "
    "rejected_lines bigint, start_date date, end_date date"
)


class ExportStore:
    """Versioned store of ingested CSV exports.

    Each load appends to all three tables atomically and skips files that are already in the
    load log, so an interrupted or repeated load neither loses nor duplicates rows.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._loads = VersionStore(spark, folder)

    def load_folder(self, folder: str) -> None:
        """Load the plain and compressed ``.csv`` files under a folder."""
        self._load(read_folder_lines(self._spark, folder, skip=self.load_record()))

    def load_contents(self, files_df: DataFrame) -> None:
        """Load files from ``(file_name, content)`` rows. File names must be unique."""
        self._load(
            explode_file_lines(
                files_df.join(self.load_record(), "file_name", "left_anti")
            )
        )

    def feedback(self) -> DataFrame:
        """Return the typed rows with status ``ok``, with their file name and line number."""
        return self._read("feedback", _LINES_SCHEMA).drop("status")

    def quarantine(self) -> DataFrame:
        """Return the rejected lines with their ``status``, raw ``text`` and any parsed values."""
        return self._read("quarantine", f"{_LINES_SCHEMA}, text string")

    def lines(self) -> DataFrame:
        """Return all non-header lines, accepted or rejected, with their status and values."""
        return self._read("feedback", _LINES_SCHEMA).unionByName(
            self._read("quarantine", _LINES_SCHEMA)
        )

    def load_record(self) -> DataFrame:
        """Return the load log: one row per loaded file, with its header status and line counts."""
        return self._read("files", _LOAD_RECORD_SCHEMA)

    def _folders(self) -> dict[str, list[str]]:
        """Return each table's data folders from the latest manifest."""
        latest = self._loads.latest()
        return defaultdict(list, latest.manifest["tables"] if latest else {})

    def _read(self, table: str, schema: str) -> DataFrame:
        return read_parquet(
            self._spark, self._loads.resolve(self._folders()[table]), schema
        )

    def _load(self, lines_df: DataFrame) -> None:
        is_ok = F.col("status") == "ok"
        target_table = (
            F.when(F.col("line_no") == 1, "headers")
            .when(is_ok, "feedback")
            .otherwise("quarantine")
        )
        rejected_text = F.when(~is_ok, F.col("text"))
        routed_df = classify_lines(lines_df).withColumns(
            {"table": target_table, "text": rejected_text}
        )

        def write_version(path: str) -> Manifest:
            routed_df.write.partitionBy("table").parquet(f"{path}/lines")
            written_df = read_parquet(self._spark, [f"{path}/lines"], _LINES_SCHEMA)
            load_record(written_df).write.parquet(f"{path}/files")

            tables = self._folders()
            relative_path = self._loads.relative(path)
            tables["files"].append(f"{relative_path}/files")
            for table in Storage(self._spark).partition_values(
                f"{path}/lines", "table"
            ):
                tables[table].append(f"{relative_path}/lines/table={table}")
            # The schema and parts let other jobs read the store's folder as a feedback report.
            return {
                "tables": tables,
                "schema": FEEDBACK_SCHEMA,
                "parts": {"all": tables["feedback"]},
            }

        self._loads.add(write_version)

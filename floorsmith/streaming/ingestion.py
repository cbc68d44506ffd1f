"""Streaming ingestion of exports and feedback rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from floorsmith.functions.calendar import period_start
from floorsmith.jobs.ingestion import ExportStore
from floorsmith.operators.cleaning import parse_valid_rows
from floorsmith.plans.joins import distinct_anti_join
from floorsmith.plans.materialize import checkpoint
from floorsmith.schema import FEEDBACK_SCHEMA, FEEDBACK_COLUMNS
from floorsmith.sources.exports import stream_file_names
from floorsmith.sources.stored_table import StoredTable
from floorsmith.streaming.runner import start_foreach_batch


class ExportLoader:
    """Loads incoming CSV exports into its ``store``."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self._spark = spark
        self._folder = output_dir
        self.store = ExportStore(spark, f"{output_dir}/loads")

    def start(self, files: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the job on a stream of ``(file_name, content)`` rows."""
        return start_foreach_batch(
            files,
            lambda batch_df, _: self.store.load_contents(batch_df),
            self._folder,
            interval,
        )

    def watch(self, exports_dir: str, interval: str | None = None) -> StreamingQuery:
        """Start or resume the job on a directory. Files of any size are read in splits.

        The stream only triggers a load; the load log determines which files are new.
        """
        file_stream = stream_file_names(self._spark, exports_dir)
        return start_foreach_batch(
            file_stream,
            lambda *_: self.store.load_folder(exports_dir),
            self._folder,
            interval,
        )


class FeedbackDeduplicator:
    """Deduplicates valid feedback rows across batches and against a static history.

    Duplicates can arrive arbitrarily late, so no watermark could bound a state store. The output
    table serves as the state instead, and each batch reads only the partitions for its periods.
    """

    def __init__(self, spark: SparkSession, output_dir: str, period: str = "day"):
        self._folder = output_dir
        partition_expr = period_start(F.col("date"), period)
        self._table = StoredTable(
            spark, f"{output_dir}/rows", FEEDBACK_SCHEMA, partition_expr
        )
        self._history = StoredTable(
            spark, f"{output_dir}/history", FEEDBACK_SCHEMA, partition_expr
        )

    def start(
        self, feedback: DataFrame, history: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the job.

        ``history`` may be raw. The first run parses it and stores it partitioned by period, and
        later runs ignore the argument.
        """
        if not self._history.exists():
            self._history.replace(parse_valid_rows(history, FEEDBACK_COLUMNS))

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            incoming = checkpoint(batch_df)
            history_rows = self._history.read_near(incoming, FEEDBACK_COLUMNS)
            new_rows = distinct_anti_join(incoming, history_rows, FEEDBACK_COLUMNS)
            self._table.append_unseen(new_rows, FEEDBACK_COLUMNS, batch_id)

        valid_rows = parse_valid_rows(feedback, FEEDBACK_COLUMNS)
        return start_foreach_batch(valid_rows, process_batch, self._folder, interval)

    def read(self) -> DataFrame:
        """Read the deduplicated rows written so far."""
        return self._table.read()

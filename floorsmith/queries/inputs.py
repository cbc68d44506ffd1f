"""Batch and streaming readers for the standard tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from floorsmith import schema
from floorsmith.operators.cleaning import clean_feedback
from floorsmith.plans.materialize import pin
from floorsmith.sources.tables import read_parquet, read_stream, read_table, table_path


def log_paths(data_dir: str) -> list[str]:
    """Return the paths of the earlier and new training logs."""
    return [
        table_path(data_dir, "floor_feedback"),
        table_path(data_dir, "new_feedback"),
    ]


def read_earlier_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw rows of the earlier training log."""
    return read_table(spark, data_dir, "floor_feedback")


def new_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw rows of the new training log."""
    return read_table(spark, data_dir, "new_feedback")


def read_clean_earlier_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the earlier log."""
    return clean_feedback(read_earlier_feedback(spark, data_dir))


def read_clean_new_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the new log."""
    return clean_feedback(new_feedback(spark, data_dir))


def read_all_clean_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean both logs, deduplicating rows across them."""
    return clean_feedback(
        read_earlier_feedback(spark, data_dir), new_feedback(spark, data_dir)
    )


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw slot pricing requests."""
    return read_table(spark, data_dir, "floor_requests")


def read_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV exports pending ingestion, one row per file."""
    return read_table(spark, data_dir, "feedback_files")


def read_schedule_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the previously published schedules."""
    return read_table(spark, data_dir, "published_schedules")


def feature_vocab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored policy's feature vocabulary."""
    return pin(
        read_parquet(
            spark, [table_path(data_dir, "feature_vocab")], schema.FEATURE_VOCAB_SCHEMA
        )
    )


def action_vocab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored policy's action vocabulary, which maps action IDs to floors."""
    return read_parquet(
        spark, [table_path(data_dir, "action_vocab")], schema.ACTION_VOCAB_SCHEMA
    )


def read_feedback_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the new log as a stream."""
    return read_stream(
        spark, table_path(data_dir, "new_feedback"), schema.RAW_DELIVERIES_SCHEMA
    )


def read_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the requests as a stream."""
    return read_stream(
        spark, table_path(data_dir, "floor_requests"), schema.RAW_REQUESTS_SCHEMA
    )


def read_export_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV exports as a stream."""
    return read_stream(
        spark, table_path(data_dir, "feedback_files"), schema.EXPORT_FILES_SCHEMA
    )

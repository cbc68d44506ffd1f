"""Queries for feedback ingestion, storage and data quality checks."""

from pyspark.sql import DataFrame, SparkSession

from floorsmith.analysis import coverage, quality
from floorsmith.jobs.history import RestatedFeedback, TrainingHistory
from floorsmith.jobs.ingestion import ExportStore
from floorsmith.operators.exports import infer_column_types
from floorsmith.operators.features import public_holiday_calendar
from floorsmith.plans.materialize import new_scratch_folder
from floorsmith.queries import inputs
from floorsmith.sources.exports import explode_file_lines
from floorsmith.sources.tables import read_table


def ingest_feedback_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV exports and return each stored line with its status and parsed values."""
    store = ExportStore(spark, new_scratch_folder(spark, "exports"))
    store.load_contents(inputs.read_export_files(spark, data_dir))
    return store.lines()


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each CSV export."""
    return infer_column_types(
        explode_file_lines(inputs.read_export_files(spark, data_dir))
    )


def merge_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the earlier and new logs and return the stored training history."""
    history = TrainingHistory(spark, new_scratch_folder(spark, "history"))
    history.merge(inputs.read_earlier_feedback(spark, data_dir), origin="earlier")
    history.merge(inputs.new_feedback(spark, data_dir), origin="new")
    return history.read()


def upsert_restated_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert both logs so that restatements replace earlier values, and return the stored table."""
    table = RestatedFeedback(spark, new_scratch_folder(spark, "restated"))
    table.upsert(inputs.read_earlier_feedback(spark, data_dir))
    table.upsert(inputs.new_feedback(spark, data_dir))
    return table.read()


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and malformed values in each column of the earlier log."""
    return quality.null_counts(inputs.read_earlier_feedback(spark, data_dir))


def input_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the three input reports as SQL views and return a summary of each."""
    table_names = ["floor_feedback", "new_feedback", "floor_requests"]
    quality.register_views(
        {name: read_table(spark, data_dir, name) for name in table_names}
    )
    return quality.summarise_views(spark, table_names)


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten cleaned rows of the earlier log, ordered by slot."""
    return quality.preview(inputs.read_clean_earlier_feedback(spark, data_dir))


def weekday_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows in the earlier log whose weekday does not match their date, grouped by date."""
    return quality.weekday_audit(inputs.read_earlier_feedback(spark, data_dir))


def holiday_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each Dutch public holiday with its row count in the earlier log."""
    feedback = inputs.read_earlier_feedback(spark, data_dir)
    return quality.holiday_feedback(feedback, public_holiday_calendar(spark))


def adunit_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page type and ad position of every ad unit in the earlier log."""
    return quality.adunit_inventory(inputs.read_earlier_feedback(spark, data_dir))


def propensity_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare propensities under the cleaning rules for initial training and for retraining."""
    return coverage.compare_propensity_rules(
        inputs.read_earlier_feedback(spark, data_dir)
    )


def exploration_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each ad unit has enough floor exploration for training."""
    return coverage.exploration_coverage(
        inputs.read_clean_earlier_feedback(spark, data_dir)
    )


def floor_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in each ad unit's floor distribution and rewards, as a retraining signal."""
    earlier_df = inputs.read_earlier_feedback(spark, data_dir)
    new_df = inputs.new_feedback(spark, data_dir)
    return coverage.floor_mix_drift(earlier_df, new_df)


def approx_context_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of ad units, contexts and logged floors to size a training run."""
    return coverage.approximate_sizes(inputs.read_earlier_feedback(spark, data_dir))


def heavy_adunit_floors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent (ad unit, floor) pairs in the earlier log."""
    return coverage.frequent_adunit_floors(
        inputs.read_earlier_feedback(spark, data_dir)
    )

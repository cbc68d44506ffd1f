"""Jobs that export examples to an external bandit learner and publish its predictions."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorsmith.functions.example_lines import format_features, format_label
from floorsmith.jobs.publishing import Publication, publish_slots
from floorsmith.operators.cleaning import clean_requests, date_range, parse_valid_rows
from floorsmith.operators.encoding import decode_actions
from floorsmith.operators.features import with_holiday_flag
from floorsmith.operators.preparation import TrainingTable, prepare_requests
from floorsmith.operators.pricing import price_slots
from floorsmith.plans.materialize import checkpoint
from floorsmith.schema import FEATURES, REQUEST_COLUMNS, REQUESTS_SCHEMA, SLOT_KEY
from floorsmith.sources.bundles import load_policy, open_bundle
from floorsmith.sources.reports import read_report
from floorsmith.sources.schedule_files import FILE_PREFIX
from floorsmith.sources.stored_table import StoredTable
from floorsmith.sources.tables import read_parquet, table_path


@dataclass(frozen=True)
class ExternalPublication:
    """A schedule published from external predictions.

    Attributes:
        publication: The schedule's date range and path.
        slots: Each slot's ``upr``, and whether that floor ``fell_back`` to the stored policy.
        fallbacks: The persisted fallback requests, each with its floor and ``problem``.
    """

    publication: Publication
    slots: DataFrame
    fallbacks: DataFrame


def export_training_examples(
    table: TrainingTable, output_path: str, first_action: int = 0, named: bool = False
) -> DataFrame:
    """Write labelled examples to ``<output_path>/examples``, alongside the action vocabulary.

    Args:
        table: The encoded training rows.
        output_path: A new folder to write to.
        first_action: The action index of the lowest floor; some learners use 1-based actions.
        named: Write features as ``name=code`` instead of bare codes.

    Returns:
        The written lines, read back into an ``example`` column.
    """
    action = F.col("action") + first_action
    label = format_label(
        action, F.col("cost"), F.col("action_rows"), F.col("context_rows")
    )
    lines = table.counted_rows.select(
        F.concat_ws(" ", label, format_features(FEATURES, named))
    )
    lines.write.text(f"{output_path}/examples")
    table.action_vocab.withColumn("action", action).write.parquet(
        table_path(output_path, "action_vocab")
    )
    return lines.sparkSession.read.text(f"{output_path}/examples").toDF("example")


def export_scoring_examples(
    prepared_df: DataFrame, output_path: str, named: bool = False
) -> DataFrame:
    """Write unlabelled examples with their request keys to a new folder and read them back."""
    examples_df = prepared_df.select(
        *REQUEST_COLUMNS, format_features(FEATURES, named).alias("example")
    )
    examples_df.write.parquet(output_path)
    return read_parquet(
        prepared_df.sparkSession, [output_path], f"{REQUESTS_SCHEMA}, example string"
    )


def export_requests(
    spark: SparkSession,
    requests_path: str,
    bundle_path: str,
    output_path: str,
    named: bool = False,
) -> DataFrame:
    """Encode requests with a stored feature vocabulary and call :func:`export_scoring_examples`."""
    bundle = open_bundle(spark, bundle_path)
    requests = read_report(spark, requests_path).select(REQUEST_COLUMNS)
    prepared_df = prepare_requests(requests, bundle.feature_vocab(), bundle.rules)
    return export_scoring_examples(prepared_df, output_path, named)


def attach_predictions(
    requests: DataFrame,
    predictions: DataFrame,
    action_vocab: DataFrame,
    strict: bool = False,
) -> DataFrame:
    """Left-join an external learner's predicted ``action`` and its ``upr`` onto typed requests.

    The join key is the four request columns, so row order is irrelevant and requests are never
    duplicated. Duplicate predictions, null actions and unmatched predictions are ignored.
    For requests without a floor, ``problem`` marks the action as ``missing``, ``conflicting`` or
    ``unknown``. If ``strict`` is set, conflicting actions fail the job instead.
    """
    action = F.col("action").try_cast("bigint")
    predicted_actions = (
        parse_valid_rows(predictions, REQUEST_COLUMNS, keep=["action"])
        .groupBy(*REQUEST_COLUMNS)
        .agg(
            F.min(action).alias("action"),
            (F.min(action) < F.max(action)).alias("conflicting"),
        )
        .withColumn("action", F.when(~F.col("conflicting"), F.col("action")))
    )
    message = F.format_string(
        "conflicting actions for %s", F.to_json(F.struct(*REQUEST_COLUMNS))
    )
    problem = (
        F.when(
            F.col("conflicting"), F.raise_error(message) if strict else "conflicting"
        )
        .when(F.isnull("action"), "missing")
        .when(F.isnull("upr"), "unknown")
    )
    joined_df = requests.join(
        decode_actions(predicted_actions, action_vocab), REQUEST_COLUMNS, "left"
    )
    return joined_df.select(
        *requests.columns, "action", "upr", problem.alias("problem")
    )


def publish_predictions(
    spark: SparkSession,
    requests_path: str,
    predictions_path: str,
    bundle_path: str,
    output_path: str,
    prefix: str = FILE_PREFIX,
    strict: bool = False,
) -> ExternalPublication:
    """Publish external floors, falling back to the stored policy where no prediction is usable.

    For each slot, non-holiday dates take priority, then external floors, then the lowest floor.
    Fallback requests are written under ``<output_path>/fallbacks``.
    """
    report = read_report(spark, requests_path)
    policy = load_policy(spark, bundle_path)
    predictions = read_report(spark, predictions_path)
    dates = date_range(report)
    requests = with_holiday_flag(clean_requests(report), policy.rules)
    joined_df = attach_predictions(requests, predictions, policy.action_vocab, strict)
    floors = checkpoint(
        price_slots(joined_df.drop("action"), policy, "stored_upr").select(
            *requests.columns, F.coalesce("upr", "stored_upr").alias("upr"), "problem"
        )
    )
    preferred_floor = F.min(
        F.struct("is_holiday", F.isnotnull("problem").alias("fell_back"), "upr")
    )
    slots = checkpoint(
        floors.filter(F.isnotnull("upr"))
        .groupBy(*SLOT_KEY)
        .agg(
            preferred_floor["upr"].alias("upr"),
            preferred_floor["fell_back"].alias("fell_back"),
        )
    )
    fallbacks_path = (
        f"{output_path}/fallbacks/{prefix}_{dates.start_date}_{dates.end_date}"
    )
    fallbacks_table = StoredTable(
        spark, fallbacks_path, f"{REQUESTS_SCHEMA}, upr double, problem string"
    )
    fallbacks_table.replace(floors.filter(F.isnotnull("problem")))
    publication = publish_slots(slots, dates, output_path, prefix=prefix)
    return ExternalPublication(publication, slots, fallbacks_table.read())

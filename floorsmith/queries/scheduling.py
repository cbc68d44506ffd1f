"""Queries for pricing requests and for publishing and auditing schedules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorsmith.analysis import archive, recommendations
from floorsmith.jobs import examples
from floorsmith.jobs.cycle import run_weekly_cycle
from floorsmith.jobs.publishing import LiveFloors, export_archive, publish_schedule
from floorsmith.jobs.segments import publish_segment_schedules
from floorsmith.learning.shortlist import shortlist_floors
from floorsmith.operators import features, preparation
from floorsmith.operators.cleaning import clean_requests
from floorsmith.operators.encoding import decode_actions
from floorsmith.operators.exploration import EXPLORATION_RATE, explore
from floorsmith.operators.pricing import price_requests, scheduled_slots
from floorsmith.operators.schedules import collect_dense_weekly_floors
from floorsmith.plans.materialize import new_scratch_folder
from floorsmith.queries import inputs
from floorsmith.schema import REQUEST_COLUMNS
from floorsmith.settings import FeatureRules
from floorsmith.sources.bundles import load_policy
from floorsmith.sources.schedule_files import read_schedule_files, write_schedule_lines
from floorsmith.sources.tables import read_table, table_path


def prepare_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate requests and encode them with the features used in training."""
    vocab = inputs.feature_vocab(spark, data_dir)
    return preparation.prepare_requests(inputs.requests(spark, data_dir), vocab)


def custom_holiday_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag requests using both the public and the publisher's custom holiday calendars.

    The weekend flag covers both Saturday and Sunday.
    """
    rules = FeatureRules(weekend_days=(5, 6))
    calendar = features.union_holiday_calendars(
        read_table(spark, data_dir, "extra_holidays"), rules
    )
    flagged_df = features.with_calendar(
        clean_requests(inputs.requests(spark, data_dir)), calendar
    )
    return features.with_weekend_flag(flagged_df, rules).select(
        *REQUEST_COLUMNS, "is_holiday", "is_weekend", "holidays"
    )


def scoring_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the encoded requests as unlabelled text lines with their keys."""
    prepared_df = prepare_requests(spark, data_dir)
    return examples.export_scoring_examples(
        prepared_df, new_scratch_folder(spark, "scoring-examples")
    )


def attach_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the external learner's floor, or the reason it is missing, to each scoring example."""
    predictions = read_table(spark, data_dir, "outside_predictions")
    examples_df = scoring_examples(spark, data_dir)
    return examples.attach_predictions(
        examples_df, predictions, inputs.action_vocab(spark, data_dir)
    )


def publish_outside_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export scoring examples, publish the external predictions and read back the schedule."""
    requests_path = table_path(data_dir, "floor_requests")
    output_dir = new_scratch_folder(spark, "outside")
    examples.export_requests(spark, requests_path, data_dir, f"{output_dir}/examples")
    predictions_path = table_path(data_dir, "outside_predictions")
    result = examples.publish_predictions(
        spark,
        requests_path,
        predictions_path,
        data_dir,
        f"{output_dir}/schedules",
        prefix="outside_floors",
    )
    slot_counts = result.slots.groupBy("adunit").agg(
        F.count_if(~F.col("fell_back")).cast("int").alias("outside_slots"),
        F.count_if("fell_back").cast("int").alias("fallback_slots"),
    )
    path = result.publication.path
    schedule = read_schedule_files(spark, [path] if path else []).select(
        "adunit", "floors"
    )
    file_name = F.substring_index(F.lit(path).cast("string"), "/", -1)
    return schedule.join(slot_counts, "adunit").withColumn("file_name", file_name)


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the floor that the stored policy selects for each dated request."""
    priced_df = price_requests(
        inputs.requests(spark, data_dir), load_policy(spark, data_dir)
    )
    return priced_df.select(
        *REQUEST_COLUMNS, "is_holiday", "action", "upr", "predicted_cost"
    )


def weekly_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the weekly JSON schedule and read it back, one row per ad unit."""
    publication = publish_schedule(
        spark,
        table_path(data_dir, "floor_requests"),
        data_dir,
        new_scratch_folder(spark, "schedules"),
    )
    schedule = read_schedule_files(
        spark, [publication.path] if publication.path else []
    )
    return schedule.select("adunit", "floors", "start_date", "end_date")


def retrain_and_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weekly retrain-and-publish cycle and return the priced slots."""
    return _weekly_cycle_slots(spark, data_dir)


def explore_and_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weekly cycle with exploration and return the priced slots.

    Training uses the recorded propensities.
    """
    predictions = read_table(spark, data_dir, "outside_predictions")
    propensity_log = decode_actions(predictions, inputs.action_vocab(spark, data_dir))
    return _weekly_cycle_slots(
        spark,
        data_dir,
        exploration_rate=EXPLORATION_RATE,
        seed=0,
        prefix="explored",
        record=propensity_log,
    )


def device_schedules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the exports, publish one schedule per device and return the scheduled slots."""
    output_dir = new_scratch_folder(spark, "device-schedules")
    input_paths = table_path(data_dir, "feedback_files"), table_path(
        data_dir, "floor_requests"
    )
    result = publish_segment_schedules(
        spark,
        *input_paths,
        f"{output_dir}/bundles",
        f"{output_dir}/schedules",
        "device",
        "device_floors",
    )
    return result.slots.withColumnRenamed("segment", "device")


def dense_weekly_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the schedule as dense 7 x 24 grids in JSON Lines and read it back."""
    schedule = collect_dense_weekly_floors(_stored_policy_slots(spark, data_dir))
    output_dir = new_scratch_folder(spark, "dense-schedule")
    write_schedule_lines(schedule, output_dir)
    return spark.read.schema(schedule.schema).json(output_dir)


def epsilon_greedy_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scheduled slots with epsilon-greedy exploration and each chosen floor's propensity."""
    return explore(
        _stored_policy_slots(spark, data_dir), inputs.action_vocab(spark, data_dir)
    )


def next_week_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly floors for each requested ad unit over the next seven days."""
    policy = load_policy(spark, data_dir)
    return recommendations.price_next_week(inputs.requests(spark, data_dir), policy)


def upsert_live_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert this run's slots into the latest published floors and return the live table."""
    live_floors = LiveFloors(spark, new_scratch_folder(spark, "live-floors"))
    live_floors.start_from(inputs.read_schedule_archive(spark, data_dir))
    live_floors.upsert(_stored_policy_slots(spark, data_dir))
    return live_floors.read()


def schedule_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the archive as one JSON file per date range and read the files back."""
    paths = export_archive(
        inputs.read_schedule_archive(spark, data_dir),
        new_scratch_folder(spark, "schedules"),
    )
    return read_schedule_files(spark, paths)


def predicted_floor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count recommendations per floor to detect a policy that collapses onto a few prices."""
    policy = load_policy(spark, data_dir)
    return recommendations.floor_counts(inputs.requests(spark, data_dir), policy)


def top_floors_per_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three floors for each requested feature combination."""
    policy = load_policy(spark, data_dir)
    return recommendations.top_floors(inputs.requests(spark, data_dir), policy)


def holiday_slot_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find holiday requests that conflict with the weekly schedule and need a dated override."""
    policy = load_policy(spark, data_dir)
    return recommendations.holiday_conflicts(inputs.requests(spark, data_dir), policy)


def request_history_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much data in the earlier log supports each recommended floor."""
    requests = inputs.requests(spark, data_dir)
    history = inputs.read_clean_earlier_feedback(spark, data_dir)
    return recommendations.history_coverage(
        requests, history, load_policy(spark, data_dir)
    )


def floor_shortlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the set of ten floors that performs best across the requests."""
    policy = load_policy(spark, data_dir)
    requests = inputs.requests(spark, data_dir)
    return shortlist_floors(
        preparation.count_requests_by_features(requests, policy.feature_vocab), policy
    )


def schedule_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure floor changes between each ad unit's consecutive published schedules."""
    return archive.schedule_changes(inputs.read_schedule_archive(spark, data_dir))


def schedule_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether logged floors matched the schedule in effect, along with their rewards."""
    logs = inputs.read_earlier_feedback(spark, data_dir), inputs.new_feedback(
        spark, data_dir
    )
    return archive.schedule_compliance(
        inputs.read_schedule_archive(spark, data_dir), *logs
    )


def _stored_policy_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    return scheduled_slots(
        inputs.requests(spark, data_dir), load_policy(spark, data_dir)
    )


def _weekly_cycle_slots(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    output_dir = new_scratch_folder(spark, "weekly-cycle")
    return run_weekly_cycle(
        spark,
        "latest",
        *inputs.log_paths(data_dir),
        requests_path=table_path(data_dir, "floor_requests"),
        bundle_path=f"{output_dir}/bundles",
        output_path=f"{output_dir}/schedules",
        base_path=data_dir,
        **options,
    ).slots

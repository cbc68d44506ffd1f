"""Queries that expose the intermediate tables of training and scheduling for inspection."""

from pyspark.sql import DataFrame, SparkSession

from floorsmith.analysis import quality
from floorsmith.learning import ridge
from floorsmith.operators import cleaning, encoding, schedules
from floorsmith.operators.features import union_holiday_calendars
from floorsmith.operators.preparation import count_requests_by_features
from floorsmith.operators.pricing import predict_floors, scheduled_slots
from floorsmith.operators.propensity import distinct_with_propensity, find_hot_slots
from floorsmith.queries import inputs
from floorsmith.schema import FEEDBACK_COLUMNS, SLOT_KEY
from floorsmith.sources.bundles import load_policy
from floorsmith.sources.schedule_files import json_entry
from floorsmith.sources.tables import read_table


def drop_null_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the earlier log and drop rows with a missing or invalid yield or fill rate."""
    parsed_df = cleaning.parse_report(
        inputs.read_earlier_feedback(spark, data_dir), FEEDBACK_COLUMNS
    )
    return parsed_df.filter(cleaning.all_not_null(["yield", "fill_rate"]))


def distinct_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned, deduplicated rows of the earlier log."""
    return inputs.read_clean_earlier_feedback(spark, data_dir)


def union_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned union of both logs, which is the input to retraining."""
    return inputs.read_all_clean_feedback(spark, data_dir)


def distinct_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned, deduplicated requests."""
    return cleaning.clean_requests(inputs.requests(spark, data_dir))


def sql_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned requests and distinct ad units per date by querying a registered SQL view."""
    quality.register_views({"floor_requests": inputs.requests(spark, data_dir)})
    return spark.sql("""
        SELECT date, count(*) AS requests, count(DISTINCT adunit) AS adunits
        FROM clean_floor_requests
        GROUP BY date
        """)


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum date across both logs, before any rows are dropped."""
    earlier_df = inputs.read_earlier_feedback(spark, data_dir)
    new_df = inputs.new_feedback(spark, data_dir)
    return cleaning.date_bounds(earlier_df, new_df)


def union_calendars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the public and custom holiday calendars and count the earlier log's rows per entry."""
    calendar = union_holiday_calendars(read_table(spark, data_dir, "extra_holidays"))
    return quality.holiday_feedback(
        inputs.read_earlier_feedback(spark, data_dir), calendar
    )


def action_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned row of the earlier log with its propensity and the underlying counts."""
    feedback = inputs.read_earlier_feedback(spark, data_dir)
    return distinct_with_propensity(
        cleaning.typed_feedback(feedback), hot=find_hot_slots(feedback)
    )


def fit_feature_vocab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a new vocabulary of the page types and positions in the earlier log."""
    counts = encoding.placement_counts(
        inputs.read_clean_earlier_feedback(spark, data_dir)
    )
    return encoding.fit_feature_vocab(counts)


def fit_action_vocab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign action IDs to the distinct floors of the earlier log in ascending order."""
    return encoding.fit_action_vocab(
        inputs.read_clean_earlier_feedback(spark, data_dir)
    )


def encode_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the floors in the cleaned new log with the stored policy's action IDs, where known."""
    actions = encoding.actions_by_floor(inputs.action_vocab(spark, data_dir))
    return encoding.encode_actions(
        inputs.read_clean_new_feedback(spark, data_dir), actions
    )


def fit_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a policy on the earlier log and return its weights with their floors."""
    vocab = inputs.feature_vocab(spark, data_dir)
    policy = ridge.fit_policy(
        inputs.read_clean_earlier_feedback(spark, data_dir), vocab
    )
    return encoding.decode_actions(policy.weights, policy.action_vocab)


def score_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored policy's floor for each requested combination of feature codes."""
    policy = load_policy(spark, data_dir)
    return predict_floors(
        count_requests_by_features(
            inputs.requests(spark, data_dir), policy.feature_vocab
        ),
        policy,
    )


def dedupe_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one scheduled floor per requested slot, ordered by slot."""
    return (
        _stored_policy_slots(spark, data_dir)
        .select(*SLOT_KEY, "upr")
        .orderBy(*SLOT_KEY)
    )


def collect_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the scheduled floors into an array per ad unit and weekday, sorted by those keys."""
    return schedules.collect_daily_floors(
        _stored_policy_slots(spark, data_dir)
    ).orderBy("adunit", "day")


def collect_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the scheduled floors into an array of daily arrays per ad unit."""
    return schedules.collect_weekly_floors(_stored_policy_slots(spark, data_dir))


def schedule_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialise each ad unit's schedule as an entry of the published JSON object."""
    return collect_weekly(spark, data_dir).select("adunit", json_entry().alias("entry"))


def _stored_policy_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    return scheduled_slots(
        inputs.requests(spark, data_dir), load_policy(spark, data_dir)
    )

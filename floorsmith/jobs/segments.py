"""Train on CSV exports and publish one schedule per value of an extra feature, such as device."""

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorsmith.jobs.training import train_on_exports
from floorsmith.operators.cleaning import date_range
from floorsmith.operators.encoding import encode_slot_features
from floorsmith.operators.extras import feature_name
from floorsmith.operators.preparation import aggregate_requests_by_slot
from floorsmith.operators.pricing import predict_floors
from floorsmith.operators.schedules import collect_weekly_floors
from floorsmith.plans.joins import join_lookup
from floorsmith.plans.materialize import checkpoint
from floorsmith.schema import CONTEXT_KEY, UNKNOWN_CODE
from floorsmith.settings import (
    DEFAULT_RIDGE,
    DEFAULT_RULES,
    FeatureRules,
    RidgeSettings,
)
from floorsmith.sources.bundles import Bundle
from floorsmith.sources.reports import read_exports, read_report
from floorsmith.sources.schedule_files import FILE_PREFIX, write_labelled_files

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class SegmentSchedules:
    """The trained bundle, with the priced slots and schedule file path for each ``segment``."""

    bundle: Bundle
    slots: DataFrame
    paths: dict[str | None, str]


def publish_segment_schedules(
    spark: SparkSession,
    exports_path: str,
    requests_path: str,
    bundle_path: str,
    output_path: str,
    segment_column: str,
    prefix: str = FILE_PREFIX,
    rules: FeatureRules = DEFAULT_RULES,
    settings: RidgeSettings = DEFAULT_RIDGE,
) -> SegmentSchedules:
    """Train on the exports and publish every requested slot once per segment.

    Segments are the training values of the extra column ``segment_column``, plus None for traffic
    where it is unknown. Values may be unsafe in file names, so each file is named after the
    value's code: ``<prefix>_<code>_<start>_<end>.json``, with ``unknown`` for None.
    """
    bundle = train_on_exports(
        read_exports(spark, exports_path), bundle_path, rules, settings
    )
    feature = feature_name(segment_column)
    policy = bundle.policy().knowing([feature])
    segments_df = policy.feature_vocab.filter(F.col("feature") == feature)
    segments_df = segments_df.select(
        F.col("code").alias(feature), F.col("value").alias("segment")
    )

    requests_df = read_report(spark, requests_path)
    slots_df = aggregate_requests_by_slot(requests_df, policy.rules)
    encoded_df = encode_slot_features(
        slots_df, policy.feature_vocab, replace(policy.rules, extra_features=())
    )
    segment_codes = F.explode(
        F.sequence(F.lit(UNKNOWN_CODE), F.lit(segments_df.count() - 1))
    )
    priced_df = predict_floors(
        encoded_df.withColumn(feature, segment_codes), policy
    ).filter(F.isnotnull("upr"))
    priced_df = checkpoint(
        priced_df.select(feature, *CONTEXT_KEY, "upr", "predicted_cost")
    )

    dates = date_range(requests_df)
    code = F.when(F.col(feature) != UNKNOWN_CODE, F.col(feature).cast("string"))
    label = F.concat(
        code.otherwise("unknown"), F.lit(f"_{dates.start_date}_{dates.end_date}")
    )
    paths_by_label = write_labelled_files(
        collect_weekly_floors(priced_df, by=[feature]), label, output_path, prefix
    )
    segments_by_label = dict(segments_df.select(label, "segment").collect())
    paths = {
        segments_by_label.get(file_label): path
        for file_label, path in paths_by_label.items()
    }
    logger.info("Published a schedule for each %s: %s", segment_column, paths)
    decoded_df = join_lookup(priced_df, segments_df, [feature]).select(
        "segment", *priced_df.columns[1:]
    )
    return SegmentSchedules(bundle, decoded_df, paths)

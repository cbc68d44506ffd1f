"""Publish schedules and maintain the live floors table."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorsmith.operators.cleaning import DateRange, date_range
from floorsmith.operators.exploration import (
    EXPLORED_SLOTS_SCHEMA,
    EXPLORATION_LOG_SCHEMA,
    explore,
    deduplicate_exploration_log,
    build_exploration_log,
)
from floorsmith.operators.pricing import scheduled_slots
from floorsmith.operators.schedules import (
    collect_dense_weekly_floors,
    get_latest_published,
    explode_schedules,
    collect_weekly_floors,
)
from floorsmith.plans.concurrency import run_concurrently
from floorsmith.schema import SLOT_KEY
from floorsmith.settings import FeatureRules
from floorsmith.sources.bundles import load_policy
from floorsmith.sources.schedule_files import (
    FILE_PREFIX,
    write_schedule_file,
    write_schedule_files,
)
from floorsmith.sources.stored_table import StoredTable
from floorsmith.sources.reports import read_report

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Publication:
    """A published schedule. If no request has a valid date, there is no file and ``path`` is None."""

    dates: DateRange
    path: str | None


def publish_schedule(
    spark: SparkSession,
    requests_path: str,
    bundle_path: str,
    output_path: str,
    dense: bool = False,
    exploration_rate: float = 0.0,
    prefix: str = FILE_PREFIX,
) -> Publication:
    """Price the requests (Parquet or CSV with a header) and publish the weekly JSON schedule.

    If ``exploration_rate`` is set, that fraction of the slots gets a random floor, seeded by
    the start date. Each slot's sampled floor is stored in :func:`exploration_record`, and the
    propensities needed for retraining are stored in :class:`PublishedProbabilities`.
    """
    requests_df = read_report(spark, requests_path)
    policy = load_policy(spark, bundle_path)
    slots_df, dates = run_concurrently(
        spark,
        lambda: scheduled_slots(requests_df, policy),
        lambda: date_range(requests_df),
    )
    check_holiday_years(policy.rules, dates)
    if exploration_rate and dates.start_date:
        seed = dates.start_date.toordinal()
        exploration_table = exploration_record(spark, output_path, dates)
        exploration_table.replace(
            explore(slots_df, policy.action_vocab, exploration_rate, seed)
        )
        slots_df = exploration_table.read()
        PublishedProbabilities(spark, output_path).add(requests_df, slots_df)
    return publish_slots(slots_df, dates, output_path, dense, prefix)


def check_holiday_years(rules: FeatureRules, dates: DateRange) -> None:
    """Warn if a schedule ends in a year whose holidays would be priced as non-holidays."""
    if dates.end_date and dates.end_date.year not in rules.holiday_years:
        logger.warning("The policy knows no public holidays in %s", dates.end_date.year)


def exploration_record(
    spark: SparkSession, output_path: str, dates: DateRange
) -> StoredTable:
    """Return the table of slots and floor propensities for a schedule that uses exploration."""
    folder = f"{output_path}/exploration/{dates.start_date}_{dates.end_date}"
    return StoredTable(spark, folder, EXPLORED_SLOTS_SCHEMA)


class PublishedProbabilities:
    """Log of every floor published for a request with exploration enabled, and its propensity.

    The table is stored in ``<output_path>/probabilities`` and is the ``record`` for retraining.
    """

    def __init__(self, spark: SparkSession, output_path: str):
        self._table = StoredTable(
            spark, f"{output_path}/probabilities", EXPLORATION_LOG_SCHEMA, F.col("date")
        )

    def read(self) -> DataFrame | None:
        """Return the exploration log, or None if exploration has never run."""
        return self._table.read() if self._table.exists() else None

    def add(
        self, requests_df: DataFrame, explored_df: DataFrame, run_id: str | None = None
    ) -> None:
        """Idempotently log the explored slots' floors for the given raw requests."""

        def union_and_deduplicate(
            existing_df: DataFrame, incoming_df: DataFrame
        ) -> DataFrame:
            return deduplicate_exploration_log(existing_df.unionByName(incoming_df))

        self._table.merge(
            build_exploration_log(requests_df, explored_df),
            union_and_deduplicate,
            run_id,
        )


def publish_slots(
    slots_df: DataFrame,
    dates: DateRange,
    output_path: str,
    dense: bool = False,
    prefix: str = FILE_PREFIX,
) -> Publication:
    """Publish priced slots as the schedule for a date range, overwriting any existing one.

    Unpriced slots are omitted, or keep their position as nulls if ``dense`` is set.
    """
    if dates.start_date is None:
        logger.warning("The requests have no usable date, so nothing was published")
        return Publication(dates, None)
    schedule_df = (
        collect_dense_weekly_floors(slots_df)
        if dense
        else collect_weekly_floors(slots_df)
    )
    path = write_schedule_file(schedule_df, dates, output_path, prefix)
    logger.info("Published the floors for %s to %s as %s", *dates, path)
    return Publication(dates, path)


def export_archive(archive_df: DataFrame, output_path: str) -> list[str]:
    """Write the latest schedules for each date range as JSON files and return their paths."""
    latest_df = get_latest_published(archive_df, ["start_date", "end_date", "adunit"])
    return write_schedule_files(latest_df, output_path)


class LiveFloors:
    """Table of each slot's current floor and its change type from the last upsert."""

    SCHEMA = "adunit string, day int, hour int, upr double, previous_upr double, change string"

    def __init__(self, spark: SparkSession, folder: str):
        self._table = StoredTable(spark, folder, self.SCHEMA)

    def read(self) -> DataFrame:
        """Return all slots. ``change`` is ``inserted``, ``updated``, ``unchanged`` or ``kept``."""
        return self._table.read()

    def start_from(self, archive_df: DataFrame) -> None:
        """Create the table from each ad unit's last published schedule, unless it exists."""
        if not self._table.exists():
            self.upsert(explode_schedules(get_latest_published(archive_df, ["adunit"])))

    def upsert(self, slots_df: DataFrame) -> None:
        """Insert or update the floors of the given slots, leaving all other floors unchanged."""
        previous_upr = F.col("previous_upr")
        new_upr = F.col("new_upr")
        change_type = (
            F.when(previous_upr.isNull(), "inserted")
            .when(new_upr.isNull(), "kept")
            .when(new_upr == previous_upr, "unchanged")
            .otherwise("updated")
        )
        self._table.replace(
            self.read()
            .select(*SLOT_KEY, F.col("upr").alias("previous_upr"))
            .join(
                slots_df.select(*SLOT_KEY, F.col("upr").alias("new_upr")),
                SLOT_KEY,
                "full",
            )
            .withColumns(
                {"upr": F.coalesce(new_upr, previous_upr), "change": change_type}
            )
        )

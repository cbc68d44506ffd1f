"""Weekly schedules, where ``floors`` holds one array of hourly floors per day of the week."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorsmith.functions.parsing import is_finite
from floorsmith.schema import DAYS_PER_WEEK, HOURS_PER_DAY


def _collect_sorted(*fields: str | Column) -> Column:
    """Collect structs sorted by their first field, since grouping does not preserve row order."""
    return F.sort_array(F.collect_list(F.struct(*fields)))


def collect_daily_floors(slots: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``(adunit, day, floors)`` with the floors of each day's priced hours, in order."""
    hourly_floors = _collect_sorted("hour", "upr")["upr"]
    return slots.groupBy(*by, "adunit", "day").agg(hourly_floors.alias("floors"))


def collect_weekly_floors(slots: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``(adunit, floors)`` in the published format, which omits missing hours and days.

    ``by`` lists additional grouping columns that identify separate schedules.
    """
    weekly_floors = _collect_sorted("day", "floors")["floors"]
    return (
        collect_daily_floors(slots, by)
        .groupBy(*by, "adunit")
        .agg(weekly_floors.alias("floors"))
    )


def collect_dense_weekly_floors(slots: DataFrame) -> DataFrame:
    """Return ``(adunit, floors)`` with 7 arrays of 24 entries, using null for unpriced slots.

    ``filled_slots`` counts the priced slots. ``shifted_slots`` counts those that would shift to
    another day or hour if gaps were omitted, as in :func:`collect_weekly_floors`.
    """
    daily_df = (
        slots.groupBy("adunit", "day")
        .agg(_collect_sorted(F.col("hour").alias("index"), "upr").alias("entries"))
        .select(
            "adunit",
            F.col("day").alias("index"),
            _to_dense_array("upr", HOURS_PER_DAY, F.lit(None)).alias("floors"),
            F.size("entries").alias("filled"),
            F.size(_contiguous_prefix()).alias("unmoved"),
        )
    )
    empty_day = F.array_repeat(F.lit(None).cast("double"), HOURS_PER_DAY)
    unshifted_count = F.aggregate(
        _contiguous_prefix()["unmoved"], F.lit(0), lambda acc, count: acc + count
    )
    return (
        daily_df.groupBy("adunit")
        .agg(
            _collect_sorted("index", "floors", "unmoved").alias("entries"),
            F.sum("filled").cast("int").alias("filled_slots"),
        )
        .select(
            "adunit",
            _to_dense_array("floors", DAYS_PER_WEEK, empty_day).alias("floors"),
            "filled_slots",
            (F.col("filled_slots") - unshifted_count).alias("shifted_slots"),
        )
    )


def _to_dense_array(field: str, length: int, fill_value: Column) -> Column:
    """Build an array of ``field`` from the indexed ``entries``, using ``fill_value`` for gaps."""
    values_by_index = F.map_from_arrays("entries.index", f"entries.{field}")
    return F.transform(
        F.sequence(F.lit(0), F.lit(length - 1)),
        lambda index: F.coalesce(F.try_element_at(values_by_index, index), fill_value),
    )


def _contiguous_prefix() -> Column:
    """Return the sorted ``entries`` that precede the first missing index."""
    return F.filter("entries", lambda entry, position: entry["index"] == position)


def explode_schedules(schedules: DataFrame) -> DataFrame:
    """Explode schedules to ``(adunit, day, hour, upr)``, using array positions as day and hour.

    Null and non-finite entries, and positions outside the week, are dropped.
    """
    return (
        schedules.select("adunit", F.posexplode("floors").alias("day", "hours"))
        .select("adunit", "day", F.posexplode("hours").alias("hour", "upr"))
        .filter(
            (F.col("day") < DAYS_PER_WEEK)
            & (F.col("hour") < HOURS_PER_DAY)
            & is_finite(F.col("upr"))
        )
    )


def get_latest_published(archive: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest published ``floors`` per key, breaking ties by highest ``schedule_id``."""
    latest_floors = F.max_by("floors", F.struct("published_at", "schedule_id"))
    return archive.groupBy(*keys).agg(latest_floors.alias("floors"))

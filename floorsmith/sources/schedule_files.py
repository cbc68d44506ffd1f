"""Published schedules: one JSON object per date range, mapping ad units to floors.

Executors write the object's entries in parallel, one per line. The part files are then streamed
into one file, so no process holds a whole schedule in memory and the file is splittable on read.
"""

import re
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floorsmith.functions.parsing import is_finite
from floorsmith.operators.cleaning import DateRange
from floorsmith.plans.concurrency import run_concurrently
from floorsmith.plans.materialize import create_local_dataframe
from floorsmith.sources.storage import Storage

FILE_PREFIX = "floors"
SCHEDULE_SCHEMA = "adunit string, floors array<array<double>>"

_FILE_DATES_PATTERN = (
    r"_([0-9]{4}-[0-9]{2}-[0-9]{2})_([0-9]{4}-[0-9]{2}-[0-9]{2})\.json$"
)


def json_entry() -> Column:
    """Serialize a row as the JSON entry ``"adunit":floors``. Non-finite numbers become null."""
    floors = F.transform(
        "floors", lambda day: F.transform(day, lambda x: F.when(is_finite(x), x))
    )
    return F.btrim(F.to_json(F.create_map("adunit", floors)), F.lit("{}"))


def write_schedule_file(
    schedule: DataFrame,
    date_range: DateRange,
    directory: str,
    prefix: str = FILE_PREFIX,
) -> str:
    """Publish ``(adunit, floors)`` rows as ``<prefix>_<start>_<end>.json`` and return its path.

    The write is atomic and replaces any existing file for the same date range.
    """
    storage = Storage(schedule.sparkSession)
    target = schedule_path(
        directory, prefix, f"{date_range.start_date}_{date_range.end_date}"
    )
    with storage.staging(directory) as staging_dir:
        schedule.select(_entry_line()).write.text(
            f"{staging_dir}/parts", compression="none"
        )
        return _merge_part_files(storage, f"{staging_dir}/parts", target)


def write_schedule_files(
    schedules: DataFrame, directory: str, prefix: str = FILE_PREFIX
) -> list[str]:
    """Publish one file per distinct ``(start_date, end_date)`` and return the paths."""
    date_label = F.concat_ws("_", "start_date", "end_date")
    return list(write_labelled_files(schedules, date_label, directory, prefix).values())


def write_labelled_files(
    schedules: DataFrame, label: Column, directory: str, prefix: str
) -> dict[str, str]:
    """Publish ``<prefix>_<label>.json`` for each distinct label and return the paths by label."""
    spark = schedules.sparkSession
    storage = Storage(spark)
    with storage.staging(directory) as staging_dir:
        parts_dir = f"{staging_dir}/parts"
        lines = schedules.select(_entry_line(), label.alias("label"))
        lines.write.partitionBy("label").text(parts_dir, compression="none")
        labels = storage.partition_values(parts_dir, "label")
        paths = {name: schedule_path(directory, prefix, name) for name in labels}
        merge_tasks = [
            partial(
                _merge_part_files, storage, f"{parts_dir}/label={name}", paths[name]
            )
            for name in labels
        ]
        run_concurrently(spark, *merge_tasks)
        return paths


def schedule_path(directory: str, prefix: str, label: str) -> str:
    """Return a schedule's output path, rejecting prefixes that would prevent reading it back."""
    if not re.fullmatch(r"[^\W_][\w.-]*", prefix):
        raise ValueError(
            f"a file prefix starts with a letter or digit and is one word: {prefix!r}"
        )
    return f"{directory}/{prefix}_{label}.json"


def _entry_line() -> Column:
    return F.concat(F.lit(","), json_entry()).alias("line")


def _merge_part_files(storage: Storage, parts: str, target: str) -> str:
    """Merge part files into one JSON object, adding braces and dropping the leading comma."""
    part_files = [
        f"{parts}/{name}" for name in storage.names(parts) if name.startswith("part-")
    ]
    storage.concatenate(
        f"{parts}/schedule", part_files, opening=b"{\n", ending=b"}\n", skip=1
    )
    storage.put_in_place(f"{parts}/schedule", target)
    return target


def read_schedule_files(
    spark: SparkSession, paths: Sequence[str], whole_files: bool = False
) -> DataFrame:
    """Read schedules as ``(start_date, end_date, adunit, floors)``, parsing dates from file names.

    Each line must contain complete entries, as in the files written here and in compact JSON. Use
    ``whole_files`` for indented JSON. A malformed entry fails the job.
    """
    if not paths:
        return create_local_dataframe(
            spark, [], f"start_date date, end_date date, {SCHEDULE_SCHEMA}"
        )
    start_date, end_date = (
        F.regexp_extract("_metadata.file_name", _FILE_DATES_PATTERN, group).cast("date")
        for group in (1, 2)
    )
    entries = F.from_json(
        F.concat(F.lit("{"), F.btrim("value", F.lit("{}, \t\r\n")), F.lit("}")),
        "map<string, array<array<double>>>",
        {"mode": "FAILFAST"},
    )
    return spark.read.text(list(paths), wholetext=whole_files).select(
        start_date.alias("start_date"),
        end_date.alias("end_date"),
        F.explode(entries).alias("adunit", "floors"),
    )


def write_schedule_lines(schedule: DataFrame, directory: str) -> None:
    """Write a schedule to a new directory as JSON Lines, one line per ad unit, preserving nulls."""
    schedule.write.json(directory, ignoreNullFields=False)

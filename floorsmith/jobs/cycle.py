"""The weekly cycle: retrain, price the requests with the new bundle, and publish the schedule."""

import re
import zlib
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from floorsmith.jobs.publishing import (
    PublishedProbabilities,
    check_holiday_years,
    publish_slots,
)
from floorsmith.jobs.training import retrain
from floorsmith.operators.cleaning import date_range
from floorsmith.operators.exploration import explore, parse_exploration_log
from floorsmith.operators.pricing import scheduled_slots
from floorsmith.settings import DEFAULT_RIDGE, RidgeSettings
from floorsmith.sources.bundles import Bundle, find_bundle
from floorsmith.sources.reports import read_report
from floorsmith.sources.schedule_files import FILE_PREFIX
from floorsmith.sources.storage import Storage
from floorsmith.sources.stored_table import StoredTable

_SLOTS_SCHEMA = "adunit string, day int, hour int, is_holiday int, upr double, predicted_cost double"
_EXPLORED_SLOTS_SCHEMA = (
    "adunit string, day int, hour int, is_holiday int, greedy_upr double, predicted_cost double, "
    "explored boolean, upr double, probability double"
)


@dataclass(frozen=True)
class CycleResult:
    """The trained bundle, priced slots and published schedule path of a weekly cycle."""

    bundle: Bundle
    slots: DataFrame
    schedule_path: str | None


def run_weekly_cycle(
    spark: SparkSession,
    run_id: str,
    earlier_path: str,
    new_path: str,
    requests_path: str,
    bundle_path: str,
    output_path: str,
    base_path: str | None = None,
    settings: RidgeSettings = DEFAULT_RIDGE,
    exploration_rate: float = 0.0,
    seed: int | None = None,
    prefix: str = FILE_PREFIX,
    record: DataFrame | None = None,
) -> CycleResult:
    """Run the weekly cycle, skipping any stages already completed under the same ``run_id``.

    ``<output_path>/runs/<run_id>`` stores the priced slots and a ``receipt.json`` that links
    the schedule to the bundle version that produced it.

    If ``exploration_rate`` is set, that fraction of the slots gets a random floor, and each
    request's floor is logged with its probability. ``seed`` defaults to a hash of the run ID.
    Later cycles with the same output path train on this exploration log, plus any additional
    log passed as ``record``.
    """
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9._-]*", run_id):
        raise ValueError(f"run_id names a folder, so it cannot be {run_id!r}")
    run_folder = f"{output_path}/runs/{run_id}"
    probability_store = PublishedProbabilities(spark, output_path)

    bundle = find_bundle(spark, bundle_path, run_id=run_id)
    if bundle is None:
        exploration_logs = [
            parse_exploration_log(df)
            for df in (probability_store.read(), record)
            if df is not None
        ]
        record = (
            reduce(DataFrame.unionByName, exploration_logs)
            if exploration_logs
            else None
        )
        paths = earlier_path, new_path, bundle_path, base_path
        bundle = retrain(spark, *paths, settings, run_id, record=record)

    schema = _EXPLORED_SLOTS_SCHEMA if exploration_rate else _SLOTS_SCHEMA
    slots_table = StoredTable(spark, f"{run_folder}/slots", schema)
    if not slots_table.exists():
        priced_df = scheduled_slots(read_report(spark, requests_path), bundle.policy())
        if exploration_rate:
            seed = zlib.crc32(run_id.encode()) if seed is None else seed
            passthrough_cols = ["is_holiday", "predicted_cost"]
            priced_df = explore(
                priced_df,
                bundle.action_vocab(),
                exploration_rate,
                seed,
                passthrough_cols,
            )
        slots_table.replace(priced_df)

    storage = Storage(spark)
    receipt_path = f"{run_folder}/receipt.json"
    if not storage.exists(receipt_path):
        requests = read_report(spark, requests_path)
        dates = date_range(requests)
        check_holiday_years(bundle.rules, dates)
        if exploration_rate:
            probability_store.add(requests, slots_table.read(), run_id)
        publication = publish_slots(
            slots_table.read(), dates, output_path, prefix=prefix
        )
        lineage = {"bundle_version": bundle.version, "bundle_path": bundle.path}
        storage.write_json(
            receipt_path,
            {"schedule_path": publication.path, **lineage, **dates.as_text()},
        )

    return CycleResult(
        bundle, slots_table.read(), storage.read_json(receipt_path)["schedule_path"]
    )

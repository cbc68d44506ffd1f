"""Read feedback and request reports from Parquet, CSV with a header, or a job-managed table."""

import logging
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floorsmith.functions.csv_lines import type_inference_checks
from floorsmith.functions.parsing import parse_date
from floorsmith.operators.exports import get_field_by_name, with_csv_fields
from floorsmith.sources.exports import (
    explode_file_lines,
    read_folder_lines,
    read_path_lines,
)
from floorsmith.sources.storage import Storage
from floorsmith.sources.tables import read_parquet
from floorsmith.sources.versions import MANIFEST_PATTERN, VersionStore

logger = logging.getLogger(__name__)

_PARQUET_MAGIC = b"PAR1"
_CANDIDATE_TYPES = ["int", "bigint", "double", "date", "boolean"]
_INFERENCE_SAMPLE_ROWS = 1000


class Report(NamedTuple):
    """A report's rows and the number of malformed CSV lines that were rejected."""

    rows: DataFrame
    rejected_lines: int = 0


def read_csv(spark: SparkSession, path: str, infer_types: bool = False) -> Report:
    """Read a CSV file or directory with headers. Columns are strings unless types are inferred.

    Each file's columns are resolved by its own header, and empty or missing values become null.
    A line with invalid quoting, or a different field count than its header, is rejected because
    truncating or padding it would shift values into the wrong columns.
    """
    lines = with_csv_fields(read_path_lines(spark, path))
    is_header = F.col("line_no") == 1
    headers, rejected_count = lines.agg(
        F.collect_set(F.when(is_header, F.col("names"))),
        F.count_if(~is_header & ~F.col("fits")),
    ).first()
    if rejected_count:
        logger.warning(
            "Rejected %d lines of %s that do not fit their header", rejected_count, path
        )
    columns = list(dict.fromkeys(chain.from_iterable(sorted(headers))))
    df = lines.filter(~is_header & F.col("fits")).select(
        [
            get_field_by_name(name).alias(f"_{index}")
            for index, name in enumerate(columns)
        ]
    )
    return Report(
        (_cast_to_inferred_types(df) if infer_types and columns else df).toDF(*columns),
        rejected_count,
    )


def open_report(spark: SparkSession, path: str) -> Report:
    """Open a Parquet or CSV report, detecting the format from its content.

    The path may also be a job-managed table, such as loaded exports or the training history.
    """
    storage = Storage(spark)
    if storage.matches(f"{path}/{MANIFEST_PATTERN}"):
        versions = VersionStore(spark, path)
        manifest = versions.latest().manifest
        data_dirs = versions.resolve(chain.from_iterable(manifest["parts"].values()))
        return Report(read_parquet(spark, data_dirs, manifest["schema"]))
    if storage.first_bytes(path, len(_PARQUET_MAGIC)) in (_PARQUET_MAGIC, b""):
        return Report(spark.read.parquet(path))
    return read_csv(spark, path)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Return the rows of the report opened by :func:`open_report`."""
    return open_report(spark, path).rows


def read_exports(spark: SparkSession, path: str) -> DataFrame:
    """Read lines from a directory of CSV exports or a Parquet table of ``(file_name, content)``."""
    if Storage(spark).first_bytes(path, len(_PARQUET_MAGIC)) == _PARQUET_MAGIC:
        return explode_file_lines(spark.read.parquet(path))
    return read_folder_lines(spark, path)


def _cast_to_inferred_types(df: DataFrame) -> DataFrame:
    """Cast each column to the narrowest type that can represent all its values.

    A sample of the first rows is used only to rule types out. The narrowest remaining candidate is
    validated against every row, and the wider ones only if it fails.
    """
    sample_checks = _check_candidate_types(
        df.limit(_INFERENCE_SAMPLE_ROWS), dict.fromkeys(df.columns, _CANDIDATE_TYPES)
    )
    candidates = {
        name: [
            dtype
            for dtype in _CANDIDATE_TYPES
            if sample_checks[name][dtype] is not False
        ]
        for name in sample_checks
    }
    full_checks = _check_candidate_types(
        df, {name: dtypes[:1] for name, dtypes in candidates.items()}
    )
    failed_columns = [
        name for name in full_checks if False in full_checks[name].values()
    ]
    full_checks |= _check_candidate_types(
        df, {name: candidates[name][1:] for name in failed_columns}
    )
    valid_types = {
        name: [dtype for dtype in candidates[name] if full_checks[name].get(dtype)]
        for name in candidates
    }
    return df.select(
        [F.col(name).cast([*valid_types[name], "string"][0]) for name in df.columns]
    )


def _check_candidate_types(
    df: DataFrame, candidates: dict[str, list[str]]
) -> dict[str, dict[str, bool | None]]:
    """Return whether all values of a column cast to each candidate type, or None if all are null."""
    agg_exprs = [
        F.struct(
            *[F.every(_is_castable(name, dtype)).alias(dtype) for dtype in dtypes]
        ).alias(name)
        for name, dtypes in candidates.items()
        if dtypes
    ]
    return df.agg(*agg_exprs).first().asDict(recursive=True) if agg_exprs else {}


def _is_castable(name: str, dtype: str) -> Column:
    checks = type_inference_checks(name)
    value = F.col(name)
    if dtype == "double":
        is_valid = checks["double"]
    elif dtype == "date":
        is_valid = parse_date(name).isNotNull()
    elif dtype == "boolean":
        is_valid = F.lower(value).isin("true", "false")
    else:
        is_valid = checks["integer"] & value.try_cast(dtype).isNotNull()
    return F.when(value.isNotNull(), is_valid)

"""Strict parsing of individual CSV lines.

Spark's CSV reader repairs stray quotes and applies one header to all files. Neither suits
exports, where malformed lines must be detected and each file has its own header.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from floorsmith.functions.parsing import is_finite
from floorsmith.schema import FEEDBACK_COLUMNS

# A field is either enclosed in double quotes, with inner quotes doubled, or contains no quotes.
_FIELD_PATTERN = r'(?>"(?:[^"]++|"")*+"|[^",]*+)'
_LINE_PATTERN = rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
# Failed casts are slow and every date would fail, so only cast strings matching this pattern.
_DECIMAL_PATTERN = r"^ *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields, returning null if its quoting is malformed."""
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_LINE_PATTERN), F.transform(raw_fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def header_names(line: Column) -> Column:
    """Parse a header line into column names, returning null if it is empty or misquoted."""
    return F.when(line != "", split_fields(line))


def feedback_column_indices(header: Column) -> Column:
    """Return the feedback columns' 0-based indices, or null if any is missing or duplicated."""
    required_cols = F.lit(FEEDBACK_COLUMNS)
    is_valid_header = F.forall(
        required_cols,
        lambda name: F.array_size(F.array_remove(header, name))
        == F.array_size(header) - 1,
    )
    indices = F.transform(
        required_cols, lambda name: F.array_position(header, name).cast("int") - 1
    )
    return F.when(is_valid_header, indices)


def type_inference_checks(col_name: str) -> dict[str, Column]:
    """Return a predicate for each candidate type narrower than string, narrowest first."""
    field = F.col(col_name)
    is_nan_or_inf = F.trim(field).isin("NaN", "Infinity", "-Infinity")
    number = F.when(field.rlike(_DECIMAL_PATTERN), field.try_cast("double"))
    return {
        "empty": field == "",
        "integer": field.rlike(r"^ *+[+-]?[0-9]++ *+\z"),
        "double": F.coalesce(is_finite(number), is_nan_or_inf),
    }

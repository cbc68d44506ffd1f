"""Column groups and table schemas shared by the whole library."""

DAYS_PER_WEEK = 7
HOURS_PER_DAY = 24

REQUEST_COLUMNS = ["date", "adunit", "day", "hour"]
FEEDBACK_COLUMNS = [*REQUEST_COLUMNS, "upr", "yield", "fill_rate"]

# A slot is one entry of a weekly schedule. A context is the grouping key for propensities
# (logging probabilities): the slot key plus the holiday flag.
SLOT_KEY = ["adunit", "day", "hour"]
CONTEXT_KEY = [*SLOT_KEY, "is_holiday"]

CALENDAR_FEATURES = ["day", "hour", "is_holiday", "is_weekend"]
PLACEMENT_FEATURES = ["page_type", "ad_position"]
FEATURES = [*CALENDAR_FEATURES, *PLACEMENT_FEATURES]

INTERCEPT = "intercept"
UNKNOWN_CODE = -1

# Cardinalities of the features that are encoded without a vocabulary.
FIXED_CARDINALITIES = {
    INTERCEPT: 1,
    "day": DAYS_PER_WEEK,
    "hour": HOURS_PER_DAY,
    "is_holiday": 2,
    "is_weekend": 2,
}

RAW_REQUESTS_SCHEMA = "date string, adunit string, day string, hour string"
RAW_FEEDBACK_SCHEMA = (
    f"{RAW_REQUESTS_SCHEMA}, upr string, yield string, fill_rate string"
)
RAW_DELIVERIES_SCHEMA = f"{RAW_FEEDBACK_SCHEMA}, delivered_at timestamp_ntz"
EXPORT_FILES_SCHEMA = "file_name string, delivered_at timestamp_ntz, content string"

REQUESTS_SCHEMA = "date date, adunit string, day int, hour int"
FEEDBACK_SCHEMA = f"{REQUESTS_SCHEMA}, upr double, yield double, fill_rate double"

FEATURE_VOCAB_SCHEMA = "feature string, value string, code int"
ACTION_VOCAB_SCHEMA = "action bigint, upr double"
POLICY_WEIGHTS_SCHEMA = "action bigint, feature string, code int, weight double"

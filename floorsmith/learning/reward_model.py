"""Ad-unit-level reward model with smoothing across similar floor prices.

A prediction is the global mean reward multiplied by four sequentially fitted factors:

1. time of week (weekday, hour, holiday);
2. ad unit;
3. floor band, a bucket of floors within about 15% of each other;
4. a per-ad-unit curve over bands, smoothed with down-weighted neighbouring bands.

Each factor is the ratio of observed to expected reward, shrunk towards 1 by a small pseudo-count.
Sparse data therefore has little effect on a prediction, and unseen values default to a factor of 1.
"""

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floorsmith.functions.rewards import reward
from floorsmith.operators.features import with_holiday_flag
from floorsmith.operators.propensity import cell_totals
from floorsmith.plans.joins import broadcast_if_small, join_lookup
from floorsmith.plans.materialize import checkpoint, pin
from floorsmith.schema import CONTEXT_KEY
from floorsmith.settings import DEFAULT_RULES, FeatureRules
from floorsmith.sources.tables import read_parquet, table_path, write_tables
from floorsmith.sources.versions import Manifest, VersionStore

PRIOR_ROWS = 5.0

_TIME_COLUMNS = ["day", "hour", "is_holiday"]
_BAND_WIDTH = 0.15
_WEIGHT_BY_BAND_DISTANCE = (1.0, 0.4, 0.1)
_TABLE_SCHEMAS = {
    "times": "day int, hour int, is_holiday int, time_factor double",
    "adunits": "adunit string, adunit_factor double, curve map<int, double>",
    "bands": "band int, band_factor double",
    "floors": "upr double, floor_reward double",
}


@dataclass(frozen=True)
class RewardModel:
    """A fitted multiplicative reward model.

    Attributes:
        tables: The ``times``, ``adunits`` and ``bands`` factor tables, and ``floors`` with the
            unadjusted mean reward per floor.
        mean_reward: Mean training reward, or None if the training set was empty.
        last_date: Date of the latest training row, as ``yyyy-MM-dd``.
        rules: Feature rules defining the holidays used in training.
    """

    tables: dict[str, DataFrame]
    mean_reward: float | None
    last_date: str | None
    rules: FeatureRules

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_reward`` and ``baseline`` (the floor's mean reward) to typed rows."""
        times, bands, floors = (
            broadcast_if_small(self.tables[name])
            for name in ("times", "bands", "floors")
        )
        mean_reward = F.lit(self.mean_reward).cast("double")
        prediction = mean_reward
        curve_factor = F.try_element_at("curve", F.col("band"))
        for factor in ("time_factor", "adunit_factor", "band_factor", curve_factor):
            prediction *= F.coalesce(factor, F.lit(1.0))
        with_adunits = join_lookup(
            df, self.tables["adunits"], ["adunit"], row_bytes=1024
        )
        return (
            with_holiday_flag(with_adunits, self.rules)
            .withColumn("band", _floor_band())
            .join(times, _TIME_COLUMNS, "left")
            .join(bands, "band", "left")
            .join(floors, "upr", "left")
            .select(
                *df.columns,
                F.coalesce("floor_reward", mean_reward).alias("baseline"),
                prediction.alias("predicted_reward"),
            )
        )

    def test(self, df: DataFrame) -> DataFrame:
        """Return predictions and the actual ``reward`` for cleaned rows after the training period."""
        test_df = df.filter(F.col("date") > F.lit(self.last_date).cast("date"))
        return self.predict(test_df.withColumn("reward", reward()))


def _floor_band() -> Column:
    """Bucket floors using asinh, which is logarithmic for typical floors and defined for <= 0."""
    return F.rint(F.asinh(F.col("upr") * 10) / _BAND_WIDTH).try_cast("int")


def _smoothed_factor(observed: Column, expected: Column) -> Column:
    return F.greatest((observed + PRIOR_ROWS) / (expected + PRIOR_ROWS), F.lit(0.0))


def fit_reward_model(df: DataFrame, rules: FeatureRules = DEFAULT_RULES) -> RewardModel:
    """Fit the reward model in a single pass over cleaned rows."""
    cells = checkpoint(
        cell_totals(df, rules).select(
            *CONTEXT_KEY, "upr", "examples", "reward_sum", "last_date"
        )
    )
    mean_expr = F.sum("reward_sum") / F.sum("examples")
    mean_reward, last_date = cells.agg(
        mean_expr, F.max("last_date").cast("string")
    ).first()

    # Normalise rewards by the global mean, so an average row has a reward of 1.
    observed = F.try_divide(F.sum("reward_sum"), F.lit(mean_reward).cast("double"))
    times = pin(
        cells.groupBy(*_TIME_COLUMNS).agg(
            _smoothed_factor(observed, F.sum("examples")).alias("time_factor")
        )
    )

    adunit_window = Window.partitionBy("adunit")
    adunit_band_totals = checkpoint(
        cells.join(broadcast_if_small(times), _TIME_COLUMNS)
        .groupBy("adunit", _floor_band().alias("band"))
        .agg(
            observed.alias("observed"),
            F.sum(F.col("examples") * F.col("time_factor")).alias("expected"),
        )
        .withColumn(
            "adunit_factor",
            _smoothed_factor(
                F.sum("observed").over(adunit_window),
                F.sum("expected").over(adunit_window),
            ),
        )
    )
    expected = F.col("expected") * F.col("adunit_factor")
    bands = pin(
        adunit_band_totals.groupBy("band").agg(
            _smoothed_factor(F.sum("observed"), F.sum(expected)).alias("band_factor")
        )
    )
    residuals = adunit_band_totals.join(broadcast_if_small(bands), "band").withColumn(
        "expected", expected * F.col("band_factor")
    )
    tables = {
        "times": times,
        "adunits": _adunit_curves(residuals),
        "bands": bands,
        "floors": cells.groupBy("upr").agg(mean_expr.alias("floor_reward")),
    }
    return RewardModel(tables, mean_reward, last_date, rules)


def _adunit_curves(residuals: DataFrame) -> DataFrame:
    radius = len(_WEIGHT_BY_BAND_DISTANCE) - 1
    weight = F.get(F.lit(list(_WEIGHT_BY_BAND_DISTANCE)), F.abs("offset"))
    factor = _smoothed_factor(
        F.sum(weight * F.col("observed")), F.sum(weight * F.col("expected"))
    )
    return (
        residuals.repartition("adunit")
        .withColumn("offset", F.explode(F.sequence(F.lit(-radius), F.lit(radius))))
        .groupBy(
            "adunit", "adunit_factor", (F.col("band") + F.col("offset")).alias("band")
        )
        .agg(factor.alias("factor"))
        .groupBy("adunit", "adunit_factor")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("band", "factor"))).alias(
                "curve"
            )
        )
    )


def save_reward_model(model: RewardModel, model_dir: str) -> str:
    """Save the model as a new version under ``model_dir`` and return the version's path."""
    spark = model.tables["adunits"].sparkSession

    def write_version(path: str) -> Manifest:
        write_tables(spark, path, model.tables)
        return {
            "mean_reward": model.mean_reward,
            "last_date": model.last_date,
            "rules": asdict(model.rules),
        }

    return VersionStore(spark, model_dir).add(write_version).path


def load_reward_model(spark: SparkSession, model_dir: str) -> RewardModel:
    """Load the latest complete model version from ``model_dir``."""
    version = VersionStore(spark, model_dir).latest()
    if version is None:
        raise FileNotFoundError(f"there is no finished reward model at {model_dir}")
    tables = {
        name: read_parquet(spark, [table_path(version.path, name)], schema)
        for name, schema in _TABLE_SCHEMAS.items()
    }
    manifest = version.manifest
    rules = FeatureRules.from_json(manifest["rules"])
    return RewardModel(tables, manifest["mean_reward"], manifest["last_date"], rules)

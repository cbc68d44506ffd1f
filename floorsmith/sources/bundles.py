"""Policy bundles: the weights, both vocabularies and the settings, stored as one version.

Scoring reads the version that training wrote, so weights are never decoded with another
training run's floors or applied to features derived with different rules.
"""

import logging
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from floorsmith import schema
from floorsmith.plans.materialize import pin
from floorsmith.policy import Policy
from floorsmith.settings import FeatureRules
from floorsmith.sources.storage import Storage
from floorsmith.sources.tables import read_parquet, table_path, write_tables
from floorsmith.sources.versions import Manifest, VersionStore, version_number

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Bundle:
    """A stored policy.

    Attributes:
        spark: The session used to read the bundle.
        path: The directory containing the bundle's tables.
        version: The version number, or None for an unversioned directory of tables.
        manifest: The feature rules and the metadata recorded by the job that wrote the bundle.
    """

    spark: SparkSession
    path: str
    version: int | None
    manifest: Manifest

    @property
    def rules(self) -> FeatureRules:
        """The feature rules used in training, or the defaults if none were recorded."""
        return FeatureRules.from_json(self.manifest.get("rules", {}))

    def feature_vocab(self) -> DataFrame:
        """The feature vocabulary alone, which is all that a refit takes from a bundle."""
        return pin(self._table("feature_vocab", schema.FEATURE_VOCAB_SCHEMA))

    def action_vocab(self) -> DataFrame:
        """Load the action vocabulary."""
        return self._table("action_vocab", schema.ACTION_VOCAB_SCHEMA)

    def policy(self) -> Policy:
        """Load the policy for scoring."""
        weights = self._table("policy_weights", schema.POLICY_WEIGHTS_SCHEMA)
        return Policy(weights, self.feature_vocab(), self.action_vocab(), self.rules)

    def trained_weights(self) -> DataFrame:
        """Return the weights with their floor and, if recorded, training ``examples`` count."""
        return (
            self._table(
                "policy_weights", f"{schema.POLICY_WEIGHTS_SCHEMA}, examples bigint"
            )
            .join(self.action_vocab(), "action")
            .select("action", "upr", "feature", "code", "examples", "weight")
        )

    def described_weights(self) -> DataFrame:
        """Return :meth:`trained_weights` with the decoded ``value`` of each text feature code."""
        return (
            self.trained_weights()
            .join(
                self._table("feature_vocab", schema.FEATURE_VOCAB_SCHEMA),
                ["feature", "code"],
                "left",
            )
            .select("action", "upr", "feature", "code", "value", "examples", "weight")
        )

    def _table(self, name: str, table_schema: str) -> DataFrame:
        return read_parquet(self.spark, [table_path(self.path, name)], table_schema)


def save_bundle(policy: Policy, directory: str, **metadata: Any) -> Bundle:
    """Save the policy as the directory's next version, recording ``metadata`` in its manifest."""
    tables = {
        "policy_weights": policy.weights,
        "feature_vocab": policy.feature_vocab,
        "action_vocab": policy.action_vocab,
    }
    return _add_version(tables, policy.rules, directory, metadata)


def save_vocabulary(
    vocab: DataFrame, rules: FeatureRules, directory: str, **metadata: Any
) -> Bundle:
    """Save only a feature vocabulary as the directory's next version, for use in a later refit."""
    return _add_version({"feature_vocab": vocab}, rules, directory, metadata)


def _add_version(
    tables: Mapping[str, DataFrame],
    rules: FeatureRules,
    directory: str,
    metadata: Manifest,
) -> Bundle:
    spark = tables["feature_vocab"].sparkSession

    def write_version(path: str) -> Manifest:
        write_tables(spark, path, tables)
        return {"rules": asdict(rules), **metadata}

    version = VersionStore(spark, directory).add(write_version)
    logger.info(
        "Wrote %s", ", ".join(table_path(version.path, name) for name in tables)
    )
    return Bundle(spark, version.path, version.number, version.manifest)


def find_bundle(spark: SparkSession, directory: str, **metadata: Any) -> Bundle | None:
    """Return the latest committed bundle whose manifest matches ``metadata``, if any."""
    for version in VersionStore(spark, directory):
        if all(version.manifest.get(key) == value for key, value in metadata.items()):
            return Bundle(spark, version.path, version.number, version.manifest)
    return None


def open_bundle(spark: SparkSession, path: str) -> Bundle:
    """Open a store's latest committed version, a specific version, or an unversioned directory.

    The latter holds ``policy_weights``, ``feature_vocab`` and ``action_vocab`` as Parquet.
    """
    path = str(path).rstrip("/")
    number = version_number(path)
    if number is not None:
        version = VersionStore(spark, path.rpartition("/")[0] or ".").get(number)
    elif Storage(spark).exists(table_path(path, "feature_vocab")):
        return find_bundle(spark, path) or Bundle(spark, path, None, {})
    else:
        version = VersionStore(spark, path).latest()
    if version is None:
        raise FileNotFoundError(f"there is no finished policy bundle at {path}")
    return Bundle(spark, version.path, version.number, version.manifest)


def load_policy(spark: SparkSession, path: str) -> Policy:
    """Load the policy from the bundle resolved by :func:`open_bundle`."""
    return open_bundle(spark, path).policy()

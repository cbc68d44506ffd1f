"""Production settings for the corpus, and steps shared by the queries and the pipeline."""

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorsmith.llm.mixing import MixSettings, plan_mix, cyclic_source_weights
from floorsmith.llm.quality import QualityModel, fit_quality_model
from floorsmith.llm.sharding import ShardSettings
from floorsmith.llm.token_files import read_tokens, write_tokens
from floorsmith.plans.materialize import new_scratch_folder

SOURCE_WEIGHT_CYCLE = (3, 1, 2)
MIX = MixSettings(budget=1.5, max_epochs=2)
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
SHARDS = ShardSettings(shards=40)
COSINE_THRESHOLD = 0.93
TOKENIZER = "byte_bpe_50k.json"
END_ID = 2


def is_quality_holdout() -> Column:
    """Return a predicate for the third of documents held out from quality classifier training."""
    return _fold(3) == 1


def is_language_model_holdout() -> Column:
    """Return a predicate for the seventh of documents held out from language model training."""
    return _fold(7) == 2


def quality_model(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit the quality classifier, excluding labels in the holdout set."""
    return fit_quality_model(documents, labels.filter(~is_quality_holdout()))


def mix_plan(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the production sampling plan and targets for documents with one ``source`` each."""
    weights = cyclic_source_weights(documents, SOURCE_WEIGHT_CYCLE)
    return plan_mix(documents, F.array("source"), weights, MIX)


def build_token_dataset(
    documents: DataFrame, path: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the documents' token ids to a new directory and read the files back.

    ``path`` defaults to a new directory in the shared scratch location, and ``tokenizer_dir``
    to the ``TOKENIZER_DIR`` environment variable.
    """
    spark = documents.sparkSession
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    path = path or new_scratch_folder(spark, "tokens")
    write_tokens(documents, path, tokenizer_file, END_ID)
    return read_tokens(spark, path)


def _fold(num_folds: int) -> Column:
    return F.crc32(F.nvl(F.col("doc_id").cast("string"), F.lit(""))) % num_folds

"""Convert raw documents to token files: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the directory containing the ``documents``, ``labels`` and ``benchmark`` tables. All
stages except the last preserve the columns of ``docs``, regardless of their names, and return an
empty DataFrame for empty input.

Usage: ``spark-submit corpus_pipeline.py TABLES OUTPUT``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorsmith.llm import recipe
from floorsmith.llm.decontamination import drop_contaminated
from floorsmith.llm.frames import use_small_batches, workspace
from floorsmith.llm.quality import drop_low_quality
from floorsmith.llm.selection import select_documents
from floorsmith.llm.text_dedup import drop_near_duplicates
from floorsmith.llm.token_files import token_checksums
from floorsmith.session import create_session
from floorsmith.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the quality classifier.

    Null text is scored as an empty string. If there are no labels, all documents are kept.
    Scoring is lazy and runs when the caller writes the result, so the session stays configured
    for small batches.
    """
    use_small_batches(spark)
    return drop_low_quality(
        docs, recipe.quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest ID in each near-duplicate cluster.

    Documents with no words form a single cluster.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents according to the source mixing plan, returning one row per draw.

    Repeated documents keep their original ID. Null is treated as a separate source.
    """
    draws, _ = recipe.mix_plan(docs)
    return select_documents(docs, draws, F.sum(F.size("drawn_for")))


def write_token_files(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write token IDs for every row, including duplicates.

    Return each row's position, length and checksum.
    """
    return token_checksums(recipe.build_token_dataset(docs, output))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("minhash_near_dedup", keep_one_of_each),
    ("benchmark_decontamination", keep_uncontaminated),
    ("source_mixing", mix_sources),
    ("token_output", write_token_files),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the stages in order on ``documents``, materializing intermediate results as Parquet.

    Token files are written to the new directory ``output``, which defaults to a subdirectory of
    ``spark.checkpoint.dir``.
    """
    docs = read_table(spark, sf_dir, "documents")
    *preprocessing_stages, (_, output_stage) = STAGES
    with workspace(spark) as materialize:
        for _, stage in preprocessing_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return output_stage(spark, docs, sf_dir, output)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Turn raw documents into token files.")
    parser.add_argument(
        "tables", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the token files")
    arguments = parser.parse_args()
    run(create_session("corpus pipeline"), arguments.tables, arguments.output)

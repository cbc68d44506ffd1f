"""Queries that apply each corpus operator to a full table, as functions of ``(spark, data_dir)``.

``data_dir`` contains the Parquet tables ``documents``, ``labels``, ``benchmark``, ``embeddings``
and ``pages``. Settings come from :mod:`floorsmith.llm.recipe`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorsmith.llm import recipe
from floorsmith.llm.decontamination import benchmark_overlap
from floorsmith.llm.embedding_dedup import near_duplicate_vectors
from floorsmith.llm.frames import skew_join
from floorsmith.llm.language_model import score_documents, train_language_model
from floorsmith.llm.sharding import assign_shards, equal_value_edges
from floorsmith.llm.text_dedup import near_duplicate_classes
from floorsmith.llm.token_files import token_checksums
from floorsmith.plans.materialize import checkpoint
from floorsmith.sources.tables import read_table


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count, along with its source's size and target."""
    samples, targets = recipe.mix_plan(read_table(spark, data_dir, "documents"))
    targets = targets.withColumn("sources", F.array("source"))
    max_source_bytes = targets.agg(F.max(F.octet_length("source"))).first()[0] or 0
    num_copies = F.size("drawn_for")
    return skew_join(
        samples, targets, ["sources"], "doc_id", row_bytes=96 + 2 * max_source_bytes
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * num_copies).alias("taken"),
        "source",
        num_copies.alias("copies"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing row counts and co-locating identical texts."""
    text = F.col("text").cast("binary")
    digests = checkpoint(
        read_table(spark, data_dir, "documents").select(
            "doc_id",
            (F.nvl(F.octet_length(text), F.lit(0)).cast("bigint") + 16).alias("size"),
            F.nvl(F.crc32(text), F.lit(0)).alias("text_crc32"),
            F.unhex(F.sha2(text, 256)).alias("digest"),
        )
    )
    edges = equal_value_edges(digests, "digest")
    return assign_shards(digests.drop("digest"), edges, recipe.SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's calibrated probability of being high quality."""
    documents = read_table(spark, data_dir, "documents")
    model = recipe.quality_model(documents, read_table(spark, data_dir, "labels"))
    return documents.select(
        "doc_id",
        recipe.is_quality_holdout().alias("held_out"),
        model.score().alias("score"),
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the language model and a unigram baseline."""
    documents = read_table(spark, data_dir, "documents")
    is_holdout = recipe.is_language_model_holdout()
    model = train_language_model(documents.filter(~is_holdout))
    return score_documents(documents, model).select(
        "doc_id",
        is_holdout.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token files and read back each document's position, length and checksum."""
    return token_checksums(
        recipe.build_token_dataset(read_table(spark, data_dir, "documents"))
    )


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether deduplication keeps it."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents")).drop(
        "row_hash"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edges to same-label near duplicates, and its connected component."""
    vectors = read_table(spark, data_dir, "embeddings")
    return near_duplicate_vectors(vectors, recipe.COSINE_THRESHOLD, within="label")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a digest of the matched item ids."""
    documents = read_table(spark, data_dir, "documents")
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return benchmark_overlap(
        documents, read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )

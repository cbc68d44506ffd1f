"""Filter or replicate documents based on an operator's results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorsmith.llm.frames import broadcast_if_fits
from floorsmith.plans.materialize import checkpoint


def row_hash() -> Column:
    """Hash the id and text to distinguish documents even when ids are duplicated or null."""
    return F.xxhash64(F.col("doc_id").cast("bigint"), "text").alias("row_hash")


def select_documents(
    documents: DataFrame, results: DataFrame, num_copies: Column
) -> DataFrame:
    """Return the requested number of copies of each document, preserving all columns.

    ``results`` has ``doc_id`` and ``row_hash`` for every row of ``documents``. ``num_copies`` is an
    aggregate over the results for rows with the same id and text, and gives that group's output
    row count. Only groups whose count changes are joined, which avoids shuffling the text when
    the changes are small enough to broadcast.
    """
    count_changes = checkpoint(
        results.groupBy(
            "row_hash", F.struct(F.col("doc_id").cast("bigint")).alias("id")
        )
        .agg(num_copies.cast("int").alias("copies"), F.count("*").alias("present"))
        .filter(F.col("copies") != F.col("present"))
    )
    joined = documents.select(
        row_hash(),
        F.struct(F.col("doc_id").cast("bigint")).alias("id"),
        F.struct("*").alias("row"),
    ).join(broadcast_if_fits(count_changes), ["row_hash", "id"], "left")
    has_duplicates = F.coalesce(F.col("present") > 1, F.lit(False))
    if not count_changes.filter(has_duplicates).isEmpty():
        deduplicated = joined.filter(has_duplicates).dropDuplicates(["row_hash", "id"])
        joined = joined.filter(~has_duplicates).unionByName(deduplicated)
    exploded_copies = F.explode(
        F.array_repeat(F.lit(0), F.coalesce("copies", F.lit(1)))
    )
    return joined.select("row", exploded_copies).select("row.*")

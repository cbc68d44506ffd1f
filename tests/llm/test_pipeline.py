"""Tests for the pipeline on a synthetic corpus and the queries on the sample tables."""

from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from floorsmith.llm import queries
from floorsmith.plans.materialize import checkpoint, create_local_dataframe
from floorsmith.sources.tables import read_table, write_tables
from tests.llm.corpus import replace_random_words, generate_text, table
from tests.support import to_sorted_rows

CLEAN = range(150)
JUNK = range(200, 260)
COPIES = range(300, 320)
LEAKED = range(400, 405)


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory):
    texts = {doc_id: generate_text(doc_id, 100 + doc_id) for doc_id in CLEAN}
    # Synthetic text, deliberately corrupted for the test.
    texts |= {doc_id: f"BUY{doc_id}!!! " * doc_id for doc_id in JUNK}
    texts |= {
        doc_id: replace_random_words(texts[doc_id - 300], doc_id, doc_id % 2)
        for doc_id in COPIES
    }
    texts |= {
        doc_id: f"{generate_text(doc_id, 100)} {generate_text(999, 30)}"
        for doc_id in LEAKED
    }
    rows = [
        (doc_id, text, ["a", "b", None][doc_id % 3]) for doc_id, text in texts.items()
    ]
    labels = [(doc_id, int(doc_id in CLEAN)) for doc_id in [*CLEAN, *JUNK]]
    data_dir = str(tmp_path_factory.mktemp("planted"))
    tables = {
        "documents": table(
            spark, rows + rows[:3], "doc_id bigint, text string, source string"
        ),
        "labels": create_local_dataframe(spark, labels, "doc_id bigint, quality int"),
        "benchmark": create_local_dataframe(
            spark, [(1, generate_text(999, 30))], "item_id bigint, text string"
        ),
    }
    write_tables(spark, data_dir, tables)
    return data_dir


def test_each_stage_removes_expected_documents(spark, planted_dir):
    docs_df, id_counts_by_stage = read_table(spark, planted_dir, "documents"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes, docs_df = docs_df.dtypes, checkpoint(
            stage(spark, docs_df, planted_dir)
        )
        assert docs_df.dtypes == input_dtypes
        id_counts_by_stage.append(
            Counter(doc_id for (doc_id,) in docs_df.select("doc_id").collect())
        )
    high_quality, deduplicated, decontaminated, mixed = id_counts_by_stage
    assert set(high_quality) == {*CLEAN, *COPIES, *LEAKED}
    assert deduplicated == Counter([*CLEAN, *LEAKED])
    assert decontaminated == Counter(CLEAN)
    assert set(mixed) < set(CLEAN) and set(mixed.values()) == {1, 2}

    token_rows = to_sorted_rows(corpus_pipeline.run(spark, planted_dir))
    doc_ids, offsets, lengths, _ = zip(*token_rows)
    assert Counter(doc_ids) == mixed
    assert list(offsets) == list(accumulate(lengths[:-1], initial=0))


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_handle_empty_tables_and_all_null_rows(spark, planted_dir, name, stage):
    schema = "doc_id bigint, text string, source string"
    assert stage(spark, table(spark, [], schema), planted_dir).count() == 0
    result_df = stage(spark, table(spark, [(None, None, None)], schema), planted_dir)
    assert result_df.count() == (0 if name == "source_mixing" else 1)


def test_classifier_is_accurate_on_held_out_sample_labels(spark, larger_dir):
    scored_df = queries.quality_scores(spark, larger_dir).filter("held_out")
    labeled_df = scored_df.join(read_table(spark, larger_dir, "labels"), "doc_id")
    assert (
        labeled_df.agg(
            F.avg((F.col("predicted") == F.col("quality")).cast("int"))
        ).first()[0]
        > 0.97
    )


def test_language_model_beats_unigram_baseline_on_held_out_sample_texts(
    spark, larger_dir
):
    held_out_df = queries.language_model_scores(spark, larger_dir).filter("held_out")
    score, base_score = held_out_df.agg(F.sum("score"), F.sum("base_score")).first()
    assert score > base_score

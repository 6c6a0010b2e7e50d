"""End-to-end tests for the corpus pipeline, with a synthetic case for every stage."""

import pytest
from pyspark import TaskContext

import corpus_pipeline
from tests.llm.support import generate_text
from tests.support import (
    assert_rows_equal,
    losing_shuffle_files,
    collect_sorted_rows,
    sample_dir,
)
from tunemart.llm.queries import read_table


def test_applies_each_stage_and_keeps_clean_documents(
    spark, rng, write_corpus, tmp_path
):
    clean_text, unique_text, passage, benchmark_text = (
        generate_text(rng, size) for size in (80, 30, 60, 20)
    )
    texts = {
        1: clean_text,
        2: f"{passage}\n{generate_text(rng, 30)}",
        3: "buy now " * 40,
        4: f"{unique_text}\n{passage}",
        5: clean_text,
        6: clean_text.upper().replace(" ", "\n", 3),
        7: f"{generate_text(rng, 30)} {benchmark_text}",
    }
    data_dir = write_corpus(
        documents=[(n, text, "en", "site", len(text)) for n, text in texts.items()],
        benchmark=[(1, benchmark_text)],
    )
    packed_df = corpus_pipeline.run(spark, data_dir, str(tmp_path))

    expected_ids_by_stage = [
        [1, 2, 4, 5, 6, 7],
        [1, 2, 4, 6, 7],
        [1, 2, 4, 7],
        [1, 2, 4],
    ]
    for (name, _), expected_ids in zip(corpus_pipeline.STAGES, expected_ids_by_stage):
        docs_df = spark.read.parquet(str(tmp_path / name))
        assert docs_df.dtypes == read_table(spark, data_dir, "documents").dtypes
        assert_rows_equal(docs_df.select("doc_id"), zip(expected_ids))
    assert_rows_equal(
        docs_df.select("text", "n_chars"),
        [(x, len(x)) for x in (clean_text, texts[2], unique_text)],
    )
    assert_rows_equal(
        packed_df.select("doc_id", "sequence_id"), [(1, 0), (2, 0), (4, 0)]
    )
    assert (
        corpus_pipeline.run(spark, data_dir, str(tmp_path)).inputFiles()
        == packed_df.inputFiles()
    )


def test_every_stage_handles_edge_case_rows(spark, odd_corpus):
    docs_df = read_table(spark, odd_corpus, "documents")
    stage_outputs = [
        stage(spark, docs_df, odd_corpus) for _, stage in corpus_pipeline.STAGES
    ]
    stage_outputs[-1] = stage_outputs[-1].filter("token_start = 0")
    assert [len(df.collect()) for df in stage_outputs] == [4, 13, 8, 9, 13]


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_task_retries_do_not_change_results(spark, stage):
    def fail_on_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise InterruptedError

    data_dir = sample_dir("sf0.001")
    docs_df = read_table(spark, data_dir, "documents")
    retried_df = stage(
        spark, docs_df.mapInArrow(fail_on_first_attempt, docs_df.schema), data_dir
    )
    assert_rows_equal(retried_df, collect_sorted_rows(stage(spark, docs_df, data_dir)))


def test_lost_shuffle_files_do_not_change_results(spark):
    data_dir = sample_dir("sf0.001")
    with losing_shuffle_files(spark):
        recovered_df = corpus_pipeline.run(spark, data_dir)
    assert_rows_equal(
        recovered_df, collect_sorted_rows(corpus_pipeline.run(spark, data_dir))
    )


def test_empty_input(spark, write_corpus):
    assert collect_sorted_rows(corpus_pipeline.run(spark, write_corpus())) == []

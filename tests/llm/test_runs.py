import pytest

from starhouse.llm.runs import find_dropped_ids, run_stages, summarize_stage_sizes
from tests.llm.texts import documents
from tests.support import assert_same_rows


@pytest.fixture
def small_corpus(spark, tmp_path):
    corpus_dir = str(tmp_path / "corpus")
    rows = [(1, "né"), (2, None), (2, "kept"), (3, None), (3, None), (None, "x")]
    documents(spark, rows, 1).write.parquet(f"{corpus_dir}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return corpus_dir


def make_filter_stage(condition, calls):
    def stage(spark, docs_df, corpus_dir):
        calls.append(condition)
        return docs_df.where(condition)

    return stage


def test_run_resumes_from_stage_that_failed_during_write(spark, small_corpus, tmp_path):
    calls, output_dir = [], tmp_path / "out"
    first_stage = ("filled", make_filter_stage("text IS NOT NULL", calls))
    with pytest.raises(Exception, match="disk full"):
        failing_stage = make_filter_stage(
            "assert_true(length(text) > 1, 'disk full') IS NULL", []
        )
        run_stages(
            spark, [first_stage, ("long", failing_stage)], small_corpus, str(output_dir)
        )
    assert not (output_dir / "long").exists()

    results = run_stages(
        spark,
        [first_stage, ("long", make_filter_stage("length(text) > 1", calls))],
        small_corpus,
        str(output_dir),
    )
    assert calls == ["text IS NOT NULL", "length(text) > 1"]
    assert summarize_stage_sizes(results).collect() == [
        (0, "documents", 6, 8),
        (1, "filled", 3, 8),
        (2, "long", 2, 7),
    ]
    assert_same_rows(find_dropped_ids(results), [(3, "filled"), (None, "long")])


def test_resume_rejects_changed_inputs_or_unrelated_output_directory(
    spark, small_corpus, tmp_path
):
    stages = [("none", make_filter_stage("false", []))]
    output_dir = str(tmp_path / "out")
    assert summarize_stage_sizes(
        run_stages(spark, stages, small_corpus, output_dir)
    ).collect()[1] == (1, "none", 0, 0)
    documents(spark, [(9, "late")], 1).write.mode("append").parquet(
        f"{small_corpus}/documents.parquet"
    )
    for target_dir in (output_dir, small_corpus):
        with pytest.raises(FileExistsError):
            run_stages(spark, stages, small_corpus, target_dir)

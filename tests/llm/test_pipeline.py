import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

import corpus_pipeline
from marketlens.llm.decontamination import find_leaks
from marketlens.llm.simhash import near_duplicate_groups
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    preserves_conflicting_columns,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples


def test_each_stage_produces_expected_output(spark, sample, corpus, tmp_path):
    tokens_df = corpus_pipeline.run(spark, sample.folder, str(tmp_path))
    filtered_df, line_deduped_df, doc_deduped_df, clean_df = output_dfs = [
        spark.read.parquet(f"{tmp_path}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    for output_df in output_dfs:
        assert output_df.dtypes == corpus("documents").dtypes
        assert output_df.filter("n_chars != length(text)").isEmpty()

    grouped_by_quality = (
        corpus("labels").join(filtered_df, "doc_id", "left").groupBy("quality")
    )
    (_, low_quality_retention), (_, high_quality_retention) = collect_sorted_tuples(
        grouped_by_quality.agg(F.count("text") / F.count("*"))
    )
    assert low_quality_retention < 0.1 and high_quality_retention > 0.98

    lines_df = line_deduped_df.select(
        "doc_id", F.explode(F.split("text", "\n")).alias("line")
    ).distinct()
    assert (
        lines_df.filter("length(line) > 20")
        .groupBy("line")
        .count()
        .filter("count > 1")
        .isEmpty()
    )
    assert line_deduped_df.count() == filtered_df.count()

    component_ids_df = (
        near_duplicate_groups(line_deduped_df).select("component_id").distinct()
    )
    assert (
        collect_sorted_tuples(doc_deduped_df, "doc_id")
        == collect_sorted_tuples(component_ids_df)
        and doc_deduped_df.count() < line_deduped_df.count()
    )

    leaks_before_df, leaks_after_df = (
        find_leaks(df, corpus("benchmark")) for df in (doc_deduped_df, clean_df)
    )
    assert (
        leaks_before_df.filter("n_hit > 0").count()
        > 0
        == leaks_after_df.filter("n_hit > 0").count()
    )
    assert (
        leaks_before_df.filter("n_hit = 0")
        .select(clean_df.columns)
        .subtract(clean_df)
        .isEmpty()
    )

    assert collect_sorted_tuples(
        tokens_df.filter("round_trip"), "doc_id"
    ) == collect_sorted_tuples(clean_df, "doc_id")


def test_pipeline_resumes_from_failed_stage(spark, small, tmp_path, monkeypatch):
    def run_pipeline(**stages):
        monkeypatch.setattr(corpus_pipeline, "STAGES", list(stages.items()))
        return corpus_pipeline.run(spark, small.folder, str(tmp_path))

    def make_column_stage(column_name, value):
        return lambda spark, docs_df, sf_dir: docs_df.withColumn(column_name, value)

    with pytest.raises(PySparkException, match="crash"):
        run_pipeline(
            first=make_column_stage("a", F.lit(1)),
            second=make_column_stage("b", F.raise_error("crash").cast("int")),
        )
    resumed_df = run_pipeline(
        first=make_column_stage("a", F.lit(-1)), second=make_column_stage("b", F.lit(2))
    )
    assert (
        collect_sorted_tuples(resumed_df, "a", "b")
        == [(1, 2)] * small.read("documents").num_rows
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_case_rows_extra_columns_and_empty_input(spark, small, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    sample_texts = small.read("documents")["text"].to_pylist()[:9]
    rows = [
        *enumerate([*sample_texts, *EDGE_CASE_TEXTS]),
        (0, sample_texts[0]),
        (None, sample_texts[1]),
    ]
    docs_df = with_conflicting_columns(make_documents(spark, rows)).withColumn(
        "n_lines", F.lit("mine")
    )
    result_df = stage(spark, docs_df, small.folder)
    assert preserves_conflicting_columns(result_df.filter("n_lines = 'mine'"))
    assert stage(spark, docs_df.limit(0), small.folder).collect() == []

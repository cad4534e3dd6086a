import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm import queries
from marketlens.llm.classifier import ClassifierSettings, fit_classifier
from marketlens.llm.isolation import IsolationForest
from marketlens.llm.labels import is_held_out, clean_labels
from marketlens.llm.quality_rules import fit_rules, measure
from marketlens.session import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def compute_expected_statistics(text):
    def tokenize_words(text):
        return re.findall(r"[^\x20\x09-\x0D]+", text)

    words = tokenize_words(text)
    lines = [line for line in text.split("\n") if tokenize_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def compute_retention_rates(verdicts_df, is_retained, labels_df):
    """Return the retention rates of held-out low- and high-quality documents, in that order."""
    held_out_df = verdicts_df.filter(is_held_out("doc_id")).join(labels_df, "doc_id")
    return [
        rate
        for _, rate in collect_sorted_tuples(
            held_out_df.groupBy("quality").agg(F.avg(is_retained.cast("int")))
        )
    ]


def test_statistics_match_brute_force(spark):
    texts = [*EDGE_CASE_TEXTS, "a a a a", "a b c", "a b c", "#x\n \n#x\n \n#x \n<é>"]
    texts.append(generate_text(1, 100_000, vocabulary=60))
    texts += [
        generate_text(seed, seed, vocabulary=4).replace("w0", "\n")
        for seed in range(60)
    ]
    stat_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    actual = collect_sorted_tuples(
        measure(make_documents(spark, enumerate(texts))), "doc_id", *stat_columns
    )
    assert actual == [
        (doc_id, *compute_expected_statistics(text or ""))
        for doc_id, text in enumerate(texts)
    ]


def test_anomaly_score_increases_with_distance_from_training_data():
    points = np.random.default_rng(0).normal(size=(1_000, 3))
    forest = IsolationForest(points, trees=50, tree_rows=128, seed=1)
    scores = forest.scores(
        np.array([[distance, 0, 0] for distance in (0.0, 2, 4, 8, 100)])
    )
    assert scores[0] < 0.5 and (np.diff(scores) > 0).all() and scores[-1] < 1
    for degenerate_points in (points[:0], points[:1], points[:2], np.ones((9, 3))):
        assert np.isfinite(
            IsolationForest(degenerate_points, 5, 128, 1).scores(points)
        ).all()


def test_isolation_forest_separates_held_out_documents_by_quality(spark, large):
    documents_df, labels_df = (
        queries.read_table(spark, large.folder, n) for n in ("documents", "labels")
    )
    stats_df = materialize(measure(documents_df).drop("text"))
    verdicts_df = fit_rules(stats_df, labels_df.filter(~is_held_out("doc_id"))).judge(
        stats_df
    )
    bad_retention, good_retention = compute_retention_rates(
        verdicts_df.filter("NOT base_failed"), F.col("kept"), labels_df
    )
    assert bad_retention < 0.02 and good_retention > 0.99


@pytest.mark.parametrize("known", [[], [(1, 1)], [(1, 0), (None, 1), (2, None)]])
def test_only_base_rules_apply_when_a_label_class_is_missing(spark, known):
    repeated_text = f"{generate_text(5, 15)} " * 2
    texts = [
        generate_text(1, 49),
        generate_text(1, 50),
        repeated_text + generate_text(6, 30),
        repeated_text + generate_text(6, 29),
    ]
    rows = [*enumerate([*texts, None]), (1, texts[1]), (None, texts[1])]
    stats_df = measure(with_conflicting_columns(make_documents(spark, rows)))
    rules = fit_rules(stats_df, labels(spark, known))
    verdicts_df = rules.judge(stats_df)
    assert collect_sorted_tuples(verdicts_df.filter("kept"), "doc_id") == [
        (None,),
        (1,),
        (1,),
        (2,),
    ]
    assert collect_sorted_tuples(verdicts_df.filter("base_failed"), "doc_id") == [
        (0,),
        (3,),
        (4,),
    ]
    assert preserves_conflicting_columns(verdicts_df)
    assert rules.judge(stats_df.limit(0)).collect() == []


def test_rule_report_covers_every_document(spark, small):
    actual = collect_sorted_tuples(queries.rule_verdicts(spark, small.folder))
    documents = sorted(
        (row["doc_id"], row["text"]) for row in small.read("documents").to_pylist()
    )
    assert [row[:6] for row in actual] == [
        (i, *compute_expected_statistics(text)) for i, text in documents
    ]
    assert {row[6:8] for row in actual} == {
        (True, False),
        (False, False),
        (False, True),
    }


def test_classifier_separates_held_out_documents_by_quality(spark, large):
    scores_df = materialize(queries.quality_scores(spark, large.folder))
    labels_df = queries.read_table(spark, large.folder, "labels")
    bad_retention, good_retention = compute_retention_rates(
        scores_df, F.col("predicted"), labels_df
    )
    assert bad_retention < 0.1 and good_retention > 0.99
    for doc_id, held_out, score, predicted in scores_df.collect():
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.3)


def test_scores_are_independent_of_held_out_labels_and_row_order(
    spark, sample, corpus, tmp_path
):
    flipped_quality = F.when(is_held_out("doc_id"), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    corpus("labels").withColumn("quality", flipped_quality).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    documents_df = corpus("documents").select("doc_id", "text")
    documents_df.repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    baseline_df, perturbed_df = (
        queries.quality_scores(spark, folder) for folder in (sample.folder, tmp_path)
    )
    assert collect_sorted_tuples(baseline_df) == collect_sorted_tuples(perturbed_df)


def test_classifier_does_not_truncate_long_texts(spark, corpus):
    classifier = fit_classifier(corpus("documents"), corpus("labels"))
    labelled_rows = (
        corpus("documents").join(corpus("labels"), "doc_id").orderBy("doc_id").collect()
    )
    bad_text, good_text = (
        "\n".join(row.text for row in labelled_rows if row.quality == q) for q in (0, 1)
    )
    documents_df = make_documents(
        spark, enumerate([good_text[:20_000], good_text[:20_000] + bad_text * 3])
    )
    (_, prefix_score), (_, full_score) = collect_sorted_tuples(
        documents_df.select("doc_id", classifier.score("text"))
    )
    assert full_score < 0.3 < prefix_score


@pytest.mark.parametrize(
    ("qualities", "lowest", "highest"),
    [
        ([], 0.5, 0.5),
        ([1] * 11, 0.6, 1),
        ([0] * 11, 0, 0.4),
        ([0, 1, None, 7] * 3, 0, 1),
    ],
)
def test_edge_case_texts_are_scored_for_any_label_distribution(
    spark, qualities, lowest, highest
):
    documents_df = with_conflicting_columns(
        make_documents(spark, [*enumerate(EDGE_CASE_TEXTS), (4, "one"), (None, "")])
    )
    classifier = fit_classifier(documents_df, labels(spark, list(enumerate(qualities))))
    scores = [
        score
        for _, score in collect_sorted_tuples(
            documents_df.select("doc_id", classifier.score("text"))
        )
    ]
    assert all(lowest <= score <= highest for score in scores)
    assert scores[0] == scores[1] == scores[2]


def test_labels_are_cleaned_and_sample_size_is_bounded(spark):
    labels_df = labels(
        spark, [(1, 1), (1, 0), (2, 1), (2, 1), (3, None), (4, 7), (None, 1)]
    )
    assert collect_sorted_tuples(clean_labels(labels_df)) == [(1, 0), (2, 1)]
    assert fit_classifier(make_documents(spark, []), labels_df).intercept == 0
    with pytest.raises(ValueError, match="sample"):
        fit_classifier(
            make_documents(spark, []), labels_df, ClassifierSettings(sample_rows=10**9)
        )

"""Tests for language identification and quality scoring: held-out accuracy and worked examples."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, expr, lit, when

from tests.llm.corpus import (
    make_document,
    make_documents,
    make_edge_case_documents,
    generate_text,
    create_docs_df,
)
from tests.support.compare import collect_records, values
from tidebook.llm import queries
from tidebook.llm.language import identify_languages, filter_by_language, learn_profiles
from tidebook.llm.quality import fit_discriminant, fit_quality_model, score_quality
from tidebook.llm.tasks import held_out
from tidebook.llm.text_statistics import STATISTIC_NAMES, compute_text_statistics

LABELS_SCHEMA = "doc_id long, quality int"


def fraction_matching(df, condition):
    return df.agg(avg(expr(condition).cast("int"))).first()[0]


def test_language_accuracy_on_held_out_set(spark, medium_dir):
    predictions = queries.document_languages(spark, medium_dir).filter("held_out")
    eval_df = predictions.join(queries.read_table(spark, medium_dir), "doc_id")
    assert (
        fraction_matching(eval_df, "lang = lang_pred AND score BETWEEN 0.2 AND 1")
        >= 0.99
    )


def test_quality_recall_per_class_on_held_out_set(spark, medium_dir):
    predictions = queries.quality_scores(spark, medium_dir).filter("held_out")
    eval_df = predictions.join(
        queries.read_table(spark, medium_dir, "labels"), "doc_id"
    )
    for quality in (0, 1):
        assert (
            fraction_matching(
                eval_df.filter(col("quality") == quality), "predicted = quality"
            )
            >= 0.93
        )


def test_held_out_labels_do_not_leak_into_training(spark, small_dir, tmp_path):
    for table_name, label_col, wrong_label in (
        ("documents", "lang", "xx"),
        ("labels", "quality", 0),
    ):
        corrupted_label = when(held_out(), wrong_label).otherwise(col(label_col))
        df = queries.read_table(spark, small_dir, table_name).withColumn(
            label_col, corrupted_label
        )
        df.write.parquet(str(tmp_path / f"{table_name}.parquet"))
    for query in (queries.document_languages, queries.quality_scores):
        baseline, corrupted = (
            query(spark, data_dir) for data_dir in (small_dir, str(tmp_path))
        )
        assert values(baseline, *baseline.columns) == values(
            corrupted, *baseline.columns
        )


def test_profiles_rank_ngrams_by_count_then_length_then_code_point(spark):
    rows = [
        make_document(1, "Aa, 1 a"),
        make_document(2, "b"),
        make_document(3, "zz", lang=None),
    ]
    assert learn_profiles(create_docs_df(spark, rows), size=5) == {
        "aa": ["a", " a", "a ", "b", " b"]
    }


def test_language_score_uses_out_of_place_distance(spark):
    # The profile of "a" is "a", " a", "a ", " a ", with rank distances 1, 1, 4 (missing) and 0.
    near_profile = [" a", "a", "q", " a "]
    profiles = {"tied": near_profile, "near": near_profile, "far": ["x", "y", "z", "a"]}
    result = identify_languages(
        create_docs_df(spark, make_documents(["A!", "12 ́ ?", None, "日本"])), profiles
    )
    assert values(result, "doc_id", "lang_pred", "score") == [
        (0, "near", 1 - 6 / 16),
        (1, "und", 0),
        (2, "und", 0),
        (3, "far", 0),
    ]


def test_filter_keeps_edge_case_rows_with_known_language(spark):
    unknown_lang_doc = make_document(5, "это не тот язык", lang=None)
    docs = create_docs_df(
        spark, [*make_edge_case_documents(), unknown_lang_doc], clashing=True
    )
    filtered_df = filter_by_language(docs, learn_profiles(docs))

    assert filtered_df.columns == docs.columns
    assert values(docs.exceptAll(filtered_df), "doc_id") == [5, 1002, 1003, 1004]


def test_empty_training_set_yields_default_predictions(spark):
    empty_df = create_docs_df(spark, [])
    single_doc_df = create_docs_df(spark, make_documents(["some words"]))
    profiles = learn_profiles(empty_df)
    model = fit_quality_model(empty_df, spark.createDataFrame([], LABELS_SCHEMA))

    assert values(
        identify_languages(single_doc_df, profiles), "lang_pred", "score"
    ) == [("und", 0)]
    assert values(score_quality(single_doc_df, model), "score") == [0.5]
    assert identify_languages(empty_df, profiles).isEmpty()
    assert score_quality(empty_df, model).isEmpty()


def test_text_statistics_match_worked_example():
    stats, *empty_stats = compute_text_statistics(
        pa.array(["Go go go, 4ever!\nab ab\nab ab", "", None])
    )
    actual = dict(zip(STATISTIC_NAMES, [*np.expm1(stats[:3]), *np.sin(stats[3:]) ** 2]))
    assert not np.any(empty_stats)
    assert actual == pytest.approx(
        {
            "log_words": 8,
            "log_word_length": 21 / 8,
            "log_words_per_line": 8 / 3,
            **dict.fromkeys(
                ["capitals", "digits", "prose_punctuation", "symbols"], 1 / 28
            ),
            "short_words": 7 / 8,
            "distinct_words": 5 / 8,
            "commonest_word": 4 / 8,
            "doubled_words": 3 / 8,
            "repeated_lines": 1 / 3,
        }
    )


def test_scores_match_gaussian_posterior_with_covariance_shrinkage():
    rng = np.random.default_rng(0)
    class_samples = [
        rng.normal(size=(count, 3)) @ rng.normal(size=(3, 3)) for count in (29, 69)
    ]
    with_intercept = [np.insert(rows, 0, 1, axis=1) for rows in class_samples]
    model = fit_discriminant(
        np.array([rows.T @ rows for rows in with_intercept]), 0.25, 0.5
    )

    class_covs = [np.cov(rows.T, bias=True) for rows in class_samples]
    pooled_cov = 0.3 * class_covs[0] + 0.7 * class_covs[1]
    diag_cov = np.diag(np.vstack(class_samples).var(axis=0))
    points = rng.normal(size=(20, 3))
    joint_densities = []
    for prior, rows, class_cov in zip((0.3, 0.7), class_samples, class_covs):
        shrunk_cov = (0.75 * class_cov + 0.25 * pooled_cov + diag_cov) / 2
        centered = points - rows.mean(axis=0)
        mahalanobis_sq = (centered @ np.linalg.inv(shrunk_cov) * centered).sum(axis=1)
        joint_densities.append(
            prior * np.exp(-mahalanobis_sq / 2) / np.sqrt(np.linalg.det(shrunk_cov))
        )
    assert model.probability(points) == pytest.approx(
        joint_densities[1] / sum(joint_densities)
    )


def test_quality_scoring_handles_edge_case_rows_and_labels(spark):
    # The spam texts are synthetic test data.
    texts = [
        generate_text(n, 40 + n) if n % 2 else "BUY!! NOW$$ " * (9 + n)
        for n in range(20)
    ]
    rows = [*make_documents(texts), *make_edge_case_documents()]
    labels = [
        *((n, n % 2) for n in range(20)),
        (1, 1),
        (None, 0),
        (1001, None),
        (1002, 7),
        (77, 0),
    ]
    docs = create_docs_df(spark, rows, clashing=True).withColumn(
        "quality", lit("theirs")
    )
    model = fit_quality_model(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    scored_rows = collect_records(score_quality(docs, model))
    scores = {row["doc_id"]: row["score"] for row in scored_rows}

    assert len(scored_rows) == len(rows) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert (
        scores[1002] == scores[1003]
        and scores[1001] == scores[2**63 - 1] > 0.9 > scores[0]
    )
